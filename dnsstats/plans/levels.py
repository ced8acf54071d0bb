"""Suffix entropy across levels: per-level summaries and the drill-down.

Both start from ``conditional_entropy_all_levels``, which computes every
level in one aggregation, so no driver loop re-scans the input per level.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dnsstats.operators import counts as C
from dnsstats.operators import entropy as E
from dnsstats.operators.ranking import rank_key
from dnsstats.session import written


def entropy_levels(df: DataFrame, name_col: str = C.NAME) -> DataFrame:
    """One row per level ``k = 1, 2, ...`` that some name is deep enough for:
    distinct suffixes, eligible packets, the highest suffix entropy and its
    suffix (ties by suffix ascending).

    A name deep enough for level ``k`` is deep enough for every lower level,
    so the levels with rows are exactly ``1 .. max depth - 1`` and the first
    level with no eligible name ends the sequence.
    """
    levels = E.conditional_entropy_all_levels(df, name_col, min_level=1)
    best = F.struct((-rank_key("entropy")).alias("neg"), F.col("suffix"))
    return levels.groupBy("k").agg(
        F.count(F.lit(1)).alias("suffixes"),
        F.sum("packets").cast("bigint").alias("eligible_packets"),
        F.max("entropy").alias("max_entropy"),
        F.min_by("suffix", best).alias("top_suffix"),
    )


def high_entropy_drilldown(df: DataFrame, threshold: float = 3.0, name_col: str = C.NAME) -> DataFrame:
    """Suffixes kept by following high-entropy zones downward.

    Level 1 keeps each suffix with entropy above ``threshold``; level
    ``k + 1`` keeps a suffix above the threshold whose last ``k`` labels were
    kept at level ``k``.  Equivalently a suffix is kept when it and every
    ancestor suffix are above the threshold.  Each hot suffix lists its
    ancestors (one row per level above it), those are matched against the hot
    suffixes with an equi-join, and a suffix is kept when all of them match.
    The hot suffixes are computed once and saved.  Most of them can share one
    ancestor, such as ``com``, so they meet it under several join keys.
    """
    levels = E.conditional_entropy_all_levels(df, name_col, min_level=1)
    hot = written(
        levels.where(rank_key("entropy") > F.lit(float(threshold))).select("k", "suffix", "entropy"), "hot-suffixes"
    )
    ancestors = hot.where(F.col("k") > F.lit(1)).select(
        "k",
        "suffix",
        F.pmod(F.xxhash64("suffix"), F.lit(E.SALTS)).cast("int").alias("salt"),
        F.explode(F.sequence(F.lit(1), F.col("k") - F.lit(1))).alias("j"),
    ).withColumn("ancestor", F.call_function("substring_index", F.col("suffix"), F.lit("."), -F.col("j")))
    hot_keys = hot.select(
        F.col("k").alias("j"),
        F.col("suffix").alias("ancestor"),
        F.explode(F.sequence(F.lit(0), F.lit(E.SALTS - 1))).alias("salt"),
    )
    matched = ancestors.join(hot_keys, ["j", "ancestor", "salt"], "inner").groupBy("k", "suffix").agg(
        F.count(F.lit(1)).alias("hot_ancestors")
    )
    deep = hot.join(matched, ["k", "suffix"], "inner").where(F.col("hot_ancestors") == F.col("k") - F.lit(1))
    kept = hot.where(F.col("k") == F.lit(1)).unionByName(deep.select("k", "suffix", "entropy"))
    parent = F.when(F.col("k") <= F.lit(1), F.lit(None).cast("string")).otherwise(
        F.call_function("substring_index", F.col("suffix"), F.lit("."), -(F.col("k") - F.lit(1)))
    )
    return kept.select("k", "suffix", parent.alias("parent"), "entropy")
