"""Bounded-memory estimates against exact answers."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import duckdb_over
from dnsstats.jobs import estimates as X
from dnsstats.jobs import packets as P
from dnsstats.operators import sketches as S


def _exact_entropy(counts):
    counts = np.asarray(counts, dtype=float)
    p = counts / counts.sum()
    return float(-(p * np.log2(p)).sum())


@pytest.fixture(scope="module")
def zipf(spark):
    rng = np.random.default_rng(7)
    names = rng.zipf(1.3, 60000) % 5000
    groups = names % 3
    rows = [(f"g{g}", f"n{n}") for g, n in zip(groups.tolist(), names.tolist())]
    return spark.createDataFrame(rows, "grp string, name string").repartition(4)


def test_hashed_entropy_holds_for_groups_of_every_size(spark, zipf):
    one_name = spark.createDataFrame([("single", "n")] * 3, zipf.schema)
    many = spark.range(200_000).select(F.lit("many").alias("grp"), F.col("id").cast("string").alias("name"))
    rows = S.hashed_entropy(zipf.unionByName(one_name).unionByName(many), F.col("grp"), S.item_hash("name")).collect()
    got = {r.grp: (r.packets, r.entropy) for r in rows}
    for g, part in zipf.toPandas().groupby("grp"):
        assert got[g] == (len(part), pytest.approx(_exact_entropy(part["name"].value_counts().to_numpy()), abs=1e-9))
    assert got["single"] == (3, 0.0)
    assert got["many"] == (200_000, pytest.approx(math.log2(200_000), abs=1e-6))


def test_heavy_hitters_guarantee(zipf):
    pdf = zipf.toPandas()
    n = len(pdf)
    exact = pdf["name"].value_counts()
    counters = 50
    got = {r.name: r.name_count for r in S.heavy_hitters(zipf, "name", 0.01, counters).collect()}
    for name, c in exact.items():
        if c >= 0.01 * n:
            assert name in got
        if name in got:
            assert c - n / (counters + 1) <= got[name] <= c
        if c < 0.01 * n - 2 * n / (counters + 1):
            assert name not in got


@pytest.fixture(scope="module")
def sf(data_root):
    folder = os.path.join(data_root, "sf0.01")
    return folder, duckdb_over(folder)


def test_estimating_jobs_within_tolerance(spark, sf):
    folder, con = sf
    (n, h), = con.execute(P.FQDN_ENTROPY_SQL).fetchall()
    row = X.approx_fqdn_entropy(spark, folder).collect()[0]
    assert row.total_packets == n and abs(row.entropy - h) <= max(0.02 * h, 0.05)
    (n, h), = con.execute(P.SOURCE_NAME_ENTROPY_SQL).fetchall()
    row = X.approx_source_name_entropy(spark, folder).collect()[0]
    assert row.total_packets == n and abs(row.entropy - h) <= max(0.02 * h, 0.05)
    exact = dict(con.execute(P.CONDITIONAL_ENTROPY_SQL).fetchall())
    got = {r.suffix: r.entropy for r in X.approx_suffix_entropy(spark, folder).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[s] - exact[s]) <= max(0.05 * exact[s], 0.1) for s in exact)
    distinct = {r[0]: r[1] for r in con.execute(P.DISTINCT_NAMES_PER_SUFFIX_SQL).fetchall()}
    for r in X.approx_distinct_names_per_suffix(spark, folder).collect():
        tol = 0.05 * distinct[r.suffix] if distinct[r.suffix] >= 40 else 2
        assert abs(r.names - distinct[r.suffix]) <= tol
    top = X.approx_top_suffixes(spark, folder).orderBy("rank").collect()
    e10 = sorted(exact.values(), reverse=True)[min(9, len(exact) - 1)]
    assert len(top) == min(10, len(exact))
    assert all(abs(r.entropy - exact[r.suffix]) <= 0.1 and exact[r.suffix] >= e10 - 0.2 for r in top)


def test_sampled_suffix_entropy_full_sample_is_exact(spark, sf):
    folder, con = sf
    exact = dict(con.execute(P.CONDITIONAL_ENTROPY_SQL).fetchall())
    got = X.sampled_suffix_entropy(spark, folder, fraction=1.0).collect()
    assert {r.suffix for r in got} == set(exact)
    assert all(math.isclose(r.plugin_entropy, exact[r.suffix], abs_tol=1e-9) for r in got)


def test_sampled_entropy_held_out_accuracy(spark, sf):
    folder, con = sf
    exact = dict(con.execute(P.CONDITIONAL_ENTROPY_SQL).fetchall())
    rows = [r for r in X.sampled_suffix_entropy(spark, folder, fraction=0.5).collect() if r.sampled_packets >= 100]
    assert rows
    corrected = sum(abs(r.entropy - exact[r.suffix]) for r in rows) / len(rows)
    plugin = sum(abs(r.plugin_entropy - exact[r.suffix]) for r in rows) / len(rows)
    assert corrected < plugin
    assert corrected < 0.25
