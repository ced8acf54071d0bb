"""Command line: the entropy report from a folder of packet captures.

    python -m dnsstats.cli <captures> <k> <output folder>

Prints the global name entropy, the ten level-``k`` suffixes with the most
varied names and the named-packet total, lists capture files it could not
read, and saves the ranking as one text file of ``(suffix,entropy)`` lines
in the output folder, which must not exist yet.
"""

from __future__ import annotations

import sys

USAGE = "usage: python -m dnsstats.cli <path to capture files> <suffix level k> <output folder>"


def parse_level(text: str) -> int:
    """The suffix level: a non-negative integer, checked before any data is read."""
    try:
        k = int(text, 10)
    except ValueError:
        raise ValueError(f"suffix level must be a non-negative integer, got {text!r}") from None
    if k < 0:
        raise ValueError(f"suffix level must be a non-negative integer, got {text!r}")
    return k


def main(argv: list[str] | None = None, spark=None) -> int:
    args = sys.argv[1:] if argv is None else argv
    if len(args) < 3:
        print(USAGE)
        return 0
    captures, level, out = args[:3]
    try:
        k = parse_level(level)
    except ValueError as exc:
        print(exc, file=sys.stderr)
        return 2

    from pyspark.sql import functions as F

    from dnsstats.plans.report import entropy_report_from_captures
    from dnsstats.session import build_session
    from dnsstats.sources.captures import list_capture_files
    from dnsstats.sources.sinks import ranking_line

    spark = spark or build_session()
    files = list_capture_files(spark, captures)
    report, skipped = entropy_report_from_captures(files, k, 10, out=out)
    rows = report.select(
        F.col("fqdn_entropy").cast("string").alias("fqdn_entropy"),
        "total_packets",
        F.when(F.col("suffix").isNotNull(), ranking_line()).alias("line"),
        "entropy",
        "suffix",
    ).collect()
    rows.sort(key=lambda r: (r.line is None, -round(r.entropy or 0.0, 9), r.suffix or ""))
    print(f"Entropy of all names (bits): {rows[0].fqdn_entropy}")
    print("Suffixes with the most varied names:")
    for r in rows:
        if r.line is not None:
            print(r.line)
    print(f"Packets with a name: {rows[0].total_packets}")
    for r in skipped.orderBy("path").toLocalIterator():
        print(f"SKIPPED {r.path}: {r.status} ({r.reason})", file=sys.stderr)
    return 0


if __name__ == "__main__":
    sys.exit(main())
