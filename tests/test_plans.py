"""Plan shape and properties of the entropy operators."""

import datetime
import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import pcapgen as G
from dnsstats.operators import entropy as E


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_suffix_entropy_plan_is_two_aggregations(spark):
    df = spark.createDataFrame([("a.b.c",), ("d.b.c",)], "dns_qname string")
    plan = _plan(E.conditional_entropy(df, 2))
    assert "Python" not in plan and "ArrowEval" not in plan and "MapInArrow" not in plan
    assert "Join" not in plan and "Window" not in plan
    assert plan.count("HashAggregate") >= 4


names = st.lists(
    st.sampled_from(["a.x.com.", "b.x.com.", "c.x.com", "a.y.org.", "b.y.org.", "w.x.com.", ".", "", "q.z.net."]),
    min_size=1,
    max_size=40,
)


@settings(max_examples=15, deadline=None)
@given(names)
def test_entropy_laws(spark, data):
    df = spark.createDataFrame([(n,) for n in data], "dns_qname string")
    base = {r.suffix: r.entropy for r in E.conditional_entropy(df, 2).collect()}
    doubled = {r.suffix: r.entropy for r in E.conditional_entropy(df.unionAll(df).repartition(3), 2).collect()}
    assert base.keys() == doubled.keys()
    for s in base:
        assert base[s] == pytest.approx(doubled[s], abs=1e-12)
    distinct = (
        df.where(F.col("dns_qname").isNotNull())
        .select(F.rtrim("dns_qname", F.lit(".")).alias("f"))
        .where(F.size(F.split("f", r"\.")) > 2)
        .select("f", F.substring_index("f", ".", -2).alias("s"))
        .distinct()
        .groupBy("s")
        .count()
        .collect()
    )
    for r in distinct:
        assert 0.0 <= base[r.s] <= math.log2(r["count"]) + 1e-12
    g = E.fqdn_entropy(df).collect()[0]
    assert 0.0 <= g.entropy <= math.log2(max(1, len(set(data)))) + 1e-12


pairs = st.lists(
    st.tuples(st.sampled_from(["10.0.0.1", "10.0.0.2", "fd00::1", None]), st.sampled_from(["a.x.com.", "b.x.com.", "c.y.org.", None])),
    min_size=1,
    max_size=30,
)


@settings(max_examples=10, deadline=None)
@given(pairs)
def test_information_laws(spark, data):
    df = spark.createDataFrame(data, "src string, dns_qname string")
    r = E.source_name_mutual_information(df).collect()[0]
    assert r.mutual_information >= -1e-9
    assert r.h_joint >= max(r.h_name, r.h_src) - 1e-9
    assert r.h_joint <= r.h_name + r.h_src + 1e-9
