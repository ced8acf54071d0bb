"""Every packet-table job against its DuckDB statement of the same result."""

import os

import pytest

from compare import assert_same_rows, duckdb_over, spark_pdf
from dnsstats.jobs import packets as P

JOBS = sorted(n[:-4].lower() for n in dir(P) if n.endswith("_SQL") and not n.startswith("_"))


def _folders(root):
    out = [os.path.join(root, "sf0.01")]
    odd = os.path.join(os.path.dirname(root.rstrip("/")), "odd")
    if os.path.isdir(os.path.join(root, "odd")):
        out.append(os.path.join(root, "odd"))
    elif os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.fixture(scope="module")
def connections(data_root):
    return {folder: duckdb_over(folder) for folder in _folders(data_root)}


@pytest.mark.parametrize("job", JOBS)
def test_job_matches_sql(spark, connections, job):
    for folder, con in connections.items():
        got = spark_pdf(getattr(P, job)(spark, folder))
        want = con.execute(getattr(P, job.upper() + "_SQL")).df()
        assert_same_rows(got, want)


def test_ranking_text_sink(spark, connections):
    for folder, con in connections.items():
        lines = getattr(P, "ranking_text_sink")(spark, folder).orderBy("line_no").collect()
        want = con.execute(P.TOP_SUFFIXES_SQL).fetchall()
        assert [r.line_no for r in lines] == list(range(1, len(want) + 1))
        for line, (rank, suffix, entropy) in zip(lines, want):
            assert line.value.startswith("(" + suffix + ",") and line.value.endswith(")")
            assert float(line.value[len(suffix) + 2 : -1]) == pytest.approx(entropy, rel=1e-9, abs=1e-12)


def test_daily_report_writes_one_folder_per_day(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    out = os.path.join(scratch, "daily")
    report = P.daily_entropy_report(spark, folder, out=out).collect()
    days = sorted({r.day.isoformat() for r in report if r.suffix is not None})
    written = sorted(d[len("day="):] for d in os.listdir(out) if d.startswith("day="))
    assert written == days
    for day in days:
        parts = [f for f in os.listdir(os.path.join(out, "day=" + day)) if f.startswith("part-")]
        assert len(parts) == 1
        lines = open(os.path.join(out, "day=" + day, parts[0])).read().splitlines()
        ranked = sorted((r for r in report if r.day.isoformat() == day and r.suffix), key=lambda r: (-round(r.entropy, 9), r.suffix))
        assert [line.split(",")[0][1:] for line in lines] == [r.suffix for r in ranked]
    with pytest.raises(FileExistsError):
        P.daily_entropy_report(spark, folder, out=out).collect()
