"""Label splitting, canonical names and suffixes on hand-made edge cases."""

import pytest
from pyspark.sql import functions as F

from dnsstats.functions import names as N

# name, labels, canonical, level-2 suffix if deeper than 2 else None
CASES = [
    ("www.example.com.", ["www", "example", "com"], "www.example.com", "example.com"),
    ("WWW.Example.com.", ["WWW", "Example", "com"], "WWW.Example.com", "Example.com"),
    ("a.b..", ["a", "b"], "a.b", None),
    ("a..b", ["a", "", "b"], "a..b", ".b"),
    (".a.b", ["", "a", "b"], ".a.b", "a.b"),
    ("a\\.b.c.", ["a\\", "b", "c"], "a\\.b.c", "b.c"),
    ("localhost", ["localhost"], "localhost", None),
    (".", [], "", None),
    ("..", [], "", None),
    ("", [""], "", None),
    ("\twww.x.com ", ["\twww", "x", "com "], "\twww.x.com ", "x.com "),
    ("bücher.example.de.", ["bücher", "example", "de"], "bücher.example.de", "example.de"),
]


@pytest.fixture(scope="module")
def names_df(spark):
    return spark.createDataFrame([(c[0],) for c in CASES], "dns_qname string")


def test_labels_canonical_suffix(names_df):
    rows = names_df.select(
        "dns_qname",
        N.labels("dns_qname").alias("labels"),
        N.canonical("dns_qname").alias("fqdn"),
        N.depth("dns_qname").alias("depth"),
        F.when(N.deeper_than("dns_qname", 2), N.suffix("dns_qname", 2)).alias("suffix"),
    ).collect()
    got = {r.dns_qname: r for r in rows}
    for name, labels, fqdn, suffix in CASES:
        r = got[name]
        assert r.labels == labels, name
        assert r.fqdn == fqdn, name
        assert r.depth == len(labels), name
        assert r.suffix == suffix, name


def test_level_zero_and_one(names_df):
    rows = names_df.where(N.deeper_than("dns_qname", 0)).select(N.suffix("dns_qname", 0).alias("s")).collect()
    assert {r.s for r in rows} == {""}
    assert len(rows) == len([c for c in CASES if len(c[1]) > 0])
    one = dict(
        names_df.where(N.deeper_than("dns_qname", 1))
        .select("dns_qname", N.suffix("dns_qname", 1).alias("s"))
        .collect()
    )
    assert one["www.example.com."] == "com"
    assert one["a..b"] == "b"


def test_bad_level_rejected():
    for k in (-1, 1.5, "2", True):
        with pytest.raises(ValueError):
            N.check_level(k)


def test_label_arrays(spark):
    df = spark.createDataFrame([(["a", "b", "c"],), (["", "x", "y"],)], "labels array<string>")
    rows = df.select(N.label_array_name("labels").alias("n"), N.label_array_suffix("labels", 2).alias("s")).collect()
    assert [(r.n, r.s) for r in rows] == [("a.b.c", "b.c"), (".x.y", "x.y")]


def test_source_prefix(spark):
    from dnsstats.functions.addresses import source_prefix

    addrs = ["10.20.0.53", "2001:db8::1", "fd12:3456:789a:4898::1512", "::1", "2001:db8:1:2:3:4:5:6", None]
    rows = spark.createDataFrame([(a,) for a in addrs], "src string").select(source_prefix("src").alias("p")).collect()
    assert [r.p for r in rows] == [
        "10.20.0.0/24", "2001:db8:0::/48", "fd12:3456:789a::/48", "0:0:0::/48", "2001:db8:1::/48", None,
    ]


def test_conditional_entropy_takes_label_arrays(spark):
    from dnsstats.operators import entropy as E

    arrays = spark.createDataFrame(
        [(["a", "x", "com"],), (["b", "x", "com"],), (["x", "com"],), (None,), (["c", None, "com"],)],
        "labels array<string>",
    )
    got = {r.suffix: r.entropy for r in E.conditional_entropy(arrays, 2, name_col="labels").collect()}
    assert got == {"x.com": 1.0}


def test_url_host_takes_any_authority(spark):
    urls = {
        "http://a_b.example.com:80/x y|z%": "a_b.example.com",
        "https://user:pw@bücher.example/?q=a@b": "bücher.example",
        "ftp://[2001:db8::1]:21/": "[2001:db8::1]",
        "http:///nothing": None,
        "no url": None,
    }
    table = spark.createDataFrame([(u,) for u in urls], "url string")
    assert {r.url: r.host for r in table.select("url", N.url_host("url").alias("host")).collect()} == urls
