"""Frequency tables over DNS names.

Each function takes any DataFrame with a name column (``dns_qname`` by
default) and returns a lazy DataFrame.  All counts are 64-bit and every row
counts, repeated rows included.  Keyed counts are hash aggregations with a
map-side partial step, so a name or suffix holding a large share of the rows
is combined before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dnsstats.functions import names as N

NAME = "dns_qname"


def _cols(by: Sequence[str]) -> list[str]:
    return [by] if isinstance(by, str) else list(by)


def _tally(weight_col: str | None):
    """Rows counted one each, or summed by a weight column holding counts."""
    if weight_col is None:
        return F.count(F.lit(1))
    return F.coalesce(F.sum(F.col(weight_col)), F.lit(0)).cast("bigint")


def dns_names(df: DataFrame, name_col: str = NAME, keep: Sequence[str] = ()) -> DataFrame:
    """Packets that carry a name: drops rows whose name is null."""
    return df.select(*_cols(keep), name_col).where(F.col(name_col).isNotNull())


def eligible(df: DataFrame, k: int, name_col: str = NAME, keep: Sequence[str] = ()) -> DataFrame:
    """Rows whose name has strictly more than ``k`` labels, with ``fqdn``
    (the canonical name) and ``suffix`` (its last ``k`` labels)."""
    k = N.check_level(k)
    name = F.col(name_col)
    return (
        df.where(N.deeper_than(name, k))
        .select(*_cols(keep), name_col, N.canonical(name).alias("fqdn"))
        .withColumn("suffix", N.suffix_of_canonical(F.col("fqdn"), k))
    )


def name_counts(
    df: DataFrame, name_col: str = NAME, by: Sequence[str] = (), weight_col: str | None = None
) -> DataFrame:
    """Packets per exact raw name (case, dots and white space matter).

    With ``weight_col`` each row stands for that many packets, so tables of
    counts aggregate further without expanding them.
    """
    keys = _cols(by)
    keep = keys + ([weight_col] if weight_col else [])
    return dns_names(df, name_col, keep).groupBy(*keys, name_col).agg(_tally(weight_col).alias("name_count"))


def packet_total(df: DataFrame, name_col: str = NAME) -> DataFrame:
    """One row: the number of packets that carry a name (0 for no input)."""
    return df.agg(F.count(name_col).alias("total_packets"))


def eligible_name_counts(
    df: DataFrame, k: int, name_col: str = NAME, by: Sequence[str] = (), weight_col: str | None = None
) -> DataFrame:
    """Packets per canonical name among names deeper than ``k``.

    ``a.b.c.`` and ``a.b.c`` merge into one ``fqdn``.  The suffix is derived
    after the aggregation, from far fewer rows.  ``weight_col`` as in
    ``name_counts``.
    """
    k = N.check_level(k)
    keys = _cols(by)
    name = F.col(name_col)
    return (
        df.where(N.deeper_than(name, k))
        .groupBy(*keys, N.canonical(name).alias("fqdn"))
        .agg(_tally(weight_col).alias("name_count"))
    )


def name_suffix_counts(
    df: DataFrame, k: int, name_col: str = NAME, by: Sequence[str] = (), weight_col: str | None = None
) -> DataFrame:
    """``eligible_name_counts`` with the level-``k`` suffix of each name."""
    counts = eligible_name_counts(df, k, name_col, by, weight_col)
    return counts.withColumn("suffix", N.suffix_of_canonical(F.col("fqdn"), k))


def suffix_counts(df: DataFrame, k: int, name_col: str = NAME, by: Sequence[str] = ()) -> DataFrame:
    """Packets per level-``k`` suffix among names deeper than ``k``."""
    k = N.check_level(k)
    keys = _cols(by)
    name = F.col(name_col)
    return (
        df.where(N.deeper_than(name, k))
        .groupBy(*keys, N.suffix(name, k).alias("suffix"))
        .agg(F.count(F.lit(1)).alias("suffix_count"))
    )


def distinct_names_per_suffix(df: DataFrame, k: int, name_col: str = NAME) -> DataFrame:
    """Per suffix: distinct canonical names under it and its eligible packets."""
    return (
        name_suffix_counts(df, k, name_col)
        .groupBy("suffix")
        .agg(F.count(F.lit(1)).alias("names"), F.sum("name_count").alias("packets"))
    )


def name_depth_histogram(df: DataFrame, name_col: str = NAME) -> DataFrame:
    """Per label count: named packets and distinct canonical names.

    Distinct names are counted with a two-step aggregation (by depth and
    name, then by depth) instead of a collected set.
    """
    name = F.col(name_col)
    per_name = (
        df.where(name.isNotNull())
        .groupBy(N.depth(name).alias("depth"), N.canonical(name).alias("fqdn"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_name.groupBy("depth").agg(
        F.sum("n").alias("packets"), F.count(F.lit(1)).alias("names")
    )


def source_name_pairs(df: DataFrame, src_col: str = "src", name_col: str = NAME) -> DataFrame:
    """Source address and name of every packet, nulls kept."""
    return df.select(src_col, name_col)


def source_name_counts(
    df: DataFrame, src_col: str = "src", name_col: str = NAME, drop_null: bool = False
) -> DataFrame:
    """Packets per (source, name) pair.  A null in either column is a value
    of its own unless ``drop_null`` keeps only packets with a name."""
    pairs = source_name_pairs(df, src_col, name_col)
    if drop_null:
        pairs = pairs.where(F.col(name_col).isNotNull())
    return pairs.groupBy(src_col, name_col).agg(F.count(F.lit(1)).alias("pair_count"))


def label_length_profile(df: DataFrame, k: int, name_col: str = NAME) -> DataFrame:
    """Per level-``k`` suffix: eligible packets, distinct canonical names, the
    mean length of the leftmost label over those names and the longest label.

    Tunnelled data rides in long, random leftmost labels, so these sit next
    to the suffix entropy as a second signal.  Lengths are in characters.
    """
    per_name = name_suffix_counts(df, k, name_col)
    first = F.length(F.substring_index(F.col("fqdn"), ".", 1))
    longest = F.array_max(F.transform(F.split(F.col("fqdn"), r"\.", -1), lambda x: F.length(x)))
    return per_name.groupBy("suffix").agg(
        F.sum("name_count").cast("bigint").alias("packets"),
        F.count(F.lit(1)).alias("names"),
        F.avg(first).alias("mean_first_label"),
        F.max(longest).cast("int").alias("max_label"),
    )
