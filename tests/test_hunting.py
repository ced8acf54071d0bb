"""Lookups, beacons, fresh domains and the passive DNS store over rows written by hand."""

import datetime as dt
import os
import random
import statistics

import pytest

from compare import assert_same_rows, duckdb_over, spark_pdf
from dnsstats.jobs import hunting as H
from dnsstats.operators.clients import beacon_report
from dnsstats.operators.lookups import lookup_times
from dnsstats.plans import new_domains as ND

START = dt.datetime(2026, 3, 2, 12, 0, 0, tzinfo=dt.timezone.utc)
JOBS = sorted(n[:-4].lower() for n in dir(H) if n.endswith("_SQL") and not n.startswith("_"))
PACKETS = (
    "packet_id long, ts timestamp, protocol string, src string, dst string, src_port int, dst_port int, "
    "dns_queryid int, dns_qr boolean, dns_qname string"
)


def at(seconds: float) -> dt.datetime:
    return START + dt.timedelta(microseconds=round(seconds * 1e6))


@pytest.mark.parametrize("job", JOBS)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, job, folder):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip("no table of odd rows")
    want = duckdb_over(path).execute(getattr(H, job.upper() + "_SQL")).df()
    assert_same_rows(spark_pdf(getattr(H, job)(spark, path)), want)


def query(i, seconds, number=7, client="c", port=1000):
    return (i, at(seconds), "UDP", client, "s", port, 53, number, False, "a.example.")


def response(i, seconds, number=7, client="c", port=1000):
    return (i, at(seconds), "UDP", "s", client, 53, port, number, True, "a.example.")


def test_lookup_times(spark):
    rows = [
        query(1, 0), response(2, 5),  # the last moment that counts
        query(3, 10, 8), response(4, 15.000001, 8),  # a microsecond late
        query(5, 20, 9), response(6, 20, 9),  # at once
        query(7, 30, 10), query(8, 31, 10), query(8, 31, 10), response(9, 32, 10), response(10, 33, 10),  # repeats
        query(11, 40, 11), response(12, 39.999999, 11),  # before the query
        query(13, 50, 12), response(14, 51, 12, port=1001),  # another port
        query(15, 59, 13), response(16, 61, 13),  # over the end of a minute
        query(17, 70, None), response(18, 71, None), query(19, 70, 14, None), response(20, 71, 14, None),  # nulls
    ]
    random.Random(1).shuffle(rows)
    found = {r.packet_id: r.wait_us for r in lookup_times(spark.createDataFrame(rows, PACKETS)).collect()}
    assert found == {
        1: 5_000_000, 3: None, 5: 0, 7: 2_000_000, 8: 1_000_000, 11: None, 13: None, 15: 2_000_000, 17: None, 19: None,
    }


def test_beacons_against_plain_python(spark):
    rng = random.Random(2)
    contacts = {
        ("even", "x.org"): [at(600 * i) for i in range(40)],
        ("odd", "x.org"): [at(rng.uniform(0, 200_000)) for _ in range(300)],
        ("twice", "x.org"): [at(5), at(6)],
    }
    rows = [(c, t, f"{rng.choice(['A', 'b'])}.{d.upper()}.", False) for (c, d), ts in contacts.items() for t in ts]
    rows += rng.sample(rows, 50) + [(None, at(1), "x.org", False), ("even", at(1), None, False), ("even", at(2), "x.org", True)]
    found = {(r.client, r.domain): r for r in beacon_report(spark.createDataFrame(rows, "src string, ts timestamp, dns_qname string, dns_qr boolean")).collect()}
    assert set(found) == {("even", "x.org"), ("odd", "x.org")}
    assert found["even", "x.org"].variation == 0.0 and found["even", "x.org"].mean_gap == 600.0
    times = sorted(contacts["odd", "x.org"])
    gaps = [(b - a).total_seconds() for a, b in zip(times, times[1:])]
    got = found["odd", "x.org"]
    assert got.contacts == len(times)
    assert got.mean_gap == pytest.approx(statistics.mean(gaps))
    assert got.variation == pytest.approx(statistics.pstdev(gaps) / statistics.mean(gaps))


def test_new_domains_day_by_day(spark, scratch):
    root, day = scratch + "/known", 86400
    rows = [(at(0), "a.old.com"), (at(day), "b.OLD.com."), (at(day), "x.new.com"), (at(day + 1), "y.New.com."), (at(day), "single")]
    later = [(at(2 * day), "x.new.com"), (at(2 * day), "late.org"), (at(day), "missed.org")]

    def run(some):
        days = ND.record_new_domains(spark.createDataFrame(some, "ts timestamp, dns_qname string"), root)
        return len(days), sorted((r.day.day, r.domain, r.packets, r.names, r.entropy) for r in ND.new_domains(spark, root).collect())

    first = [(3, "new.com", 2, 2, 1.0)]
    assert run(rows) == (2, first)
    assert run(rows) == (0, first)
    both = first + [(4, "late.org", 1, 1, 0.0)]
    assert run(rows + later) == (1, both)
    assert run(later) == (0, both)
