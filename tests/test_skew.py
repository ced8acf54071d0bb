"""Hot keys: one name and one suffix each hold a third of the rows."""

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from dnsstats.operators import counts as C
from dnsstats.operators import entropy as E
from dnsstats.operators.ranking import top_n


@pytest.fixture(scope="module")
def skewed(spark):
    # Made-up traffic for this test: a hot name, a tunnel-like suffix with
    # thousands of distinct names, and a long tail of small zones.
    names = ["www.hot.com."] * 3000
    names += [f"x{i}.tunnel.net." for i in range(3000)]
    names += [f"h{i % 7}.z{i % 300}.org." for i in range(3000)]
    return spark.createDataFrame([(n,) for n in names], "dns_qname string").repartition(6), names


def _brute_force(names, k=2):
    df = pd.DataFrame({"fqdn": [n.rstrip(".") for n in names]})
    df["suffix"] = df["fqdn"].str.split(".").str[-k:].str.join(".")
    out = {}
    for s, g in df.groupby("suffix"):
        c = g["fqdn"].value_counts().to_numpy()
        p = c / c.sum()
        out[s] = float(-(p * pd.Series(p).map(math.log2)).sum()) if len(c) > 1 else 0.0
    return out


def test_suffix_entropy_under_skew(skewed):
    df, names = skewed
    got = {r.suffix: r.entropy for r in E.conditional_entropy(df, 2).collect()}
    want = _brute_force(names)
    assert got.keys() == want.keys()
    for s in want:
        assert got[s] == pytest.approx(want[s], abs=1e-9)
    assert got["tunnel.net"] == pytest.approx(math.log2(3000))


def test_join_and_top_names_under_skew(skewed):
    df, names = skewed
    joined = E.name_suffix_join(df, 2)
    assert joined.count() == len({n.rstrip(".") for n in names})
    totals = {r.suffix: r.s for r in joined.groupBy("suffix").agg({"name_count": "sum"}).withColumnRenamed("sum(name_count)", "s").collect()}
    assert totals["hot.com"] == 3000 and totals["tunnel.net"] == 3000
    top = top_n(C.name_suffix_counts(df, 2), 3, score="name_count", key="fqdn", by=["suffix"])
    hot = [r.fqdn for r in top.where("suffix = 'tunnel.net'").orderBy("rank").collect()]
    assert hot == sorted(f"x{i}.tunnel.net" for i in range(3000))[:3]


def test_a_hot_suffix_meets_its_total_in_several_tasks(spark, skewed):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        hot = E.name_suffix_join(skewed[0], 2).where("suffix = 'tunnel.net'")
        rows = hot.groupBy(F.spark_partition_id()).count().collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert sum(r["count"] for r in rows) == 3000
    assert len(rows) > 3 and max(r["count"] for r in rows) < 1500


def test_counts_are_combined_before_the_shuffle(skewed):
    df, _ = skewed
    plan = E.conditional_entropy(df, 2)._jdf.queryExecution().executedPlan().toString()
    first_exchange = plan.rfind("Exchange hashpartitioning")
    assert "partial_count" in plan[first_exchange:]
