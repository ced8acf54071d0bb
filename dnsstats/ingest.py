"""Command line: ingest a folder of captures into the stored packet table.

    python -m dnsstats.ingest <captures> <table folder>

Reads the deliveries not yet in the table (new paths, or newer copies of
paths already there), decodes each once, and commits them; files that
cannot be read are recorded in the table's quarantine.  Running it again,
also after a stop, reads only what is still missing.
"""

from __future__ import annotations

import sys

USAGE = "usage: python -m dnsstats.ingest <path to capture files> <packet table folder>"


def main(argv: list[str] | None = None, spark=None) -> int:
    args = sys.argv[1:] if argv is None else argv
    if len(args) < 2:
        print(USAGE)
        return 0
    captures, root = args[:2]

    from pyspark.sql import functions as F

    from dnsstats.plans import ingest as I
    from dnsstats.session import build_session
    from dnsstats.sources.captures import READABLE, list_capture_files

    spark = spark or build_session()
    run_id = I.ingest(list_capture_files(spark, captures), root)
    manifest = I.read_manifest(spark, root)
    by = {}
    if manifest is not None:
        this_run = manifest.where(F.col("run") == F.lit(run_id))
        counts = this_run.groupBy(F.col("status").isin(*READABLE).alias("readable")).count().collect()
        by = {r.readable: r["count"] for r in counts}
    print(f"run {run_id}: {by.get(True, 0)} deliveries read, {by.get(False, 0)} quarantined")
    return 0


if __name__ == "__main__":
    sys.exit(main())
