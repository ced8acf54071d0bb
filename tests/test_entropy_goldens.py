"""Entropy operators on a hand-sized packet table with known answers."""

import math

import pytest
from pyspark.sql import functions as F

from dnsstats.operators import counts as C
from dnsstats.operators import entropy as E
from dnsstats.operators.ranking import top_n

# (src, dns_qname, copies); 19 rows in all.
ROWS = [
    ("10.0.0.1", "www.example.com.", 2),
    ("10.0.0.2", "www.example.com.", 1),
    ("10.0.0.2", "www.example.com", 1),
    ("10.0.0.1", "mail.example.com.", 2),
    ("10.0.0.1", "a.b.example.com.", 2),
    ("10.0.0.2", "example.com.", 1),
    ("10.0.0.3", "x1.tunnel.net.", 1),
    ("10.0.0.3", "x2.tunnel.net.", 1),
    ("10.0.0.3", "x3.tunnel.net.", 1),
    ("10.0.0.3", "x4.tunnel.net.", 1),
    ("10.0.0.1", "only.quiet.org.", 2),
    ("10.0.0.2", ".", 1),
    ("10.0.0.1", None, 2),
    ("10.0.0.4", None, 1),
]


@pytest.fixture(scope="module")
def packets(spark):
    data = [(s, n) for s, n, c in ROWS for _ in range(c)]
    assert len(data) == 19
    return spark.createDataFrame(data, "src string, dns_qname string")


def _by_suffix(df):
    return {r.suffix: r.entropy for r in df.collect()}


def test_global(packets):
    assert C.name_counts(packets).count() == 11
    row = E.fqdn_entropy(packets).collect()[0]
    assert row.total_packets == 16
    assert row.entropy == pytest.approx(3.327820, abs=1e-6)


@pytest.mark.parametrize(
    "k,expected",
    [
        (0, {"": 2.973557}),
        (1, {"net": 2.0, "com": 1.836592, "org": 0.0}),
        (2, {"tunnel.net": 2.0, "example.com": 1.5, "quiet.org": 0.0}),
        (3, {"b.example.com": 0.0}),
        (4, {}),
    ],
)
def test_conditional_entropy(packets, k, expected):
    got = _by_suffix(E.conditional_entropy(packets, k))
    assert set(got) == set(expected)
    for s, h in expected.items():
        assert got[s] == pytest.approx(h, abs=1e-6)
        assert math.copysign(1.0, got[s]) == 1.0


def test_suffix_counts_and_contributions(packets):
    counts = {r.suffix: r.suffix_count for r in C.suffix_counts(packets, 2).collect()}
    assert counts == {"example.com": 8, "tunnel.net": 4, "quiet.org": 2}
    contrib = E.name_contributions(packets, 2).where(F.col("suffix") == "example.com").collect()
    assert sorted(r.name_count for r in contrib) == [2, 2, 4]
    assert all(r.contribution == pytest.approx(0.5) for r in contrib)
    summed = {r.suffix: r.s for r in E.name_contributions(packets, 2).groupBy("suffix").agg(F.sum("contribution").alias("s")).collect()}
    assert summed == pytest.approx(_by_suffix(E.conditional_entropy(packets, 2)))


def test_joint(packets):
    assert C.source_name_counts(packets).count() == 14
    assert E.source_name_entropy(packets).collect()[0].entropy == pytest.approx(3.721612, abs=1e-6)
    assert E.source_name_entropy(packets, drop_null=True).collect()[0].entropy == pytest.approx(3.5, abs=1e-6)


def test_ties_break_by_suffix(spark):
    data = [("a.x.com",), ("b.x.com",), ("a.y.com",), ("b.y.com",), ("a.w.com",)]
    df = spark.createDataFrame(data, "dns_qname string")
    top = top_n(E.conditional_entropy(df, 2), 2).collect()
    assert [(r.rank, r.suffix) for r in top] == [(1, "x.com"), (2, "y.com")]


def test_weighted_counts_equal_expanded_rows(packets):
    counts = C.name_counts(packets)
    for k in (0, 1, 2, 3):
        plain = _by_suffix(E.conditional_entropy(packets, k))
        weighted = _by_suffix(E.conditional_entropy(counts, k, weight_col="name_count"))
        assert weighted == pytest.approx(plain)
    a = E.fqdn_entropy(packets).collect()[0]
    b = E.fqdn_entropy(counts, weight_col="name_count").collect()[0]
    assert (a.total_packets, a.entropy) == (b.total_packets, pytest.approx(b.entropy))
