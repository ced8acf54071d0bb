"""Entropy of DNS name distributions.

Global name entropy, suffix ("conditional") entropy at a level ``k``, per
name contributions, joint and per-source entropies.  Every entropy is one
aggregation over a frequency table using ``log2(N) - sum(n log2 n) / N``
(see ``dnsstats.functions.entropy``), so no group total is joined back and
no window puts a hot suffix on one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dnsstats.functions import entropy as E
from dnsstats.functions.addresses import source_prefix
from dnsstats.functions import names as N
from dnsstats.operators import counts as C

NAME = C.NAME
SALTS = 32  # join keys that the rows of one suffix are dealt over


def _cols(by) -> list[str]:
    return [by] if isinstance(by, str) else list(by)


def fqdn_entropy(
    df: DataFrame, name_col: str = NAME, by: Sequence[str] = (), weight_col: str | None = None
) -> DataFrame:
    """Entropy of the raw-name distribution over named packets.

    Without ``by`` this is one row, ``total_packets`` and ``entropy``, and an
    empty input gives ``0`` and ``0.0``.  With ``by`` there is one row per
    group that has a named packet.  With ``weight_col`` each row counts as
    that many packets (for tables of counts).
    """
    keys = _cols(by)
    counts = C.name_counts(df, name_col, keys, weight_col)
    return entropy_of_counts(counts, "name_count", keys)


def entropy_of_counts(counts: DataFrame, count_col: str, by: Sequence[str] = ()) -> DataFrame:
    """``total_packets`` and ``entropy`` of a frequency table, per group."""
    keys = _cols(by)
    return counts.groupBy(*keys).agg(
        F.coalesce(F.sum(count_col), F.lit(0)).cast("bigint").alias("total_packets"),
        E.entropy_of(count_col).alias("entropy"),
    )


def entropy_terms(df: DataFrame, name_col: str = NAME) -> DataFrame:
    """Each distinct raw name's term ``-p log2 p`` of the global entropy.

    The named-packet total is a scalar subquery over the same counts, so it
    is computed once and never joined row by row.
    """
    counts = C.name_counts(df, name_col)
    total = counts.agg(F.sum("name_count")).scalar()
    return counts.select(name_col, "name_count", E.entropy_term(F.col("name_count"), total).alias("term"))


def conditional_entropy(
    df: DataFrame,
    k: int,
    name_col: str = NAME,
    by: Sequence[str] = (),
    with_packets: bool = False,
    weight_col: str | None = None,
) -> DataFrame:
    """For each level-``k`` suffix, the entropy of the canonical names under it.

    Only names with more than ``k`` labels count.  ``by`` adds grouping
    columns (sensor, hour, ...) so that each group gets its own suffix
    entropies; ``with_packets`` adds the suffix's eligible packet count;
    ``weight_col`` makes each row count as that many packets.  A name column
    of type ``array<string>`` is taken as names already split into labels
    (see ``label_list_entropy``).
    """
    keys = _cols(by)
    if isinstance(df.schema[name_col].dataType, T.ArrayType):
        if keys or with_packets or weight_col:
            raise ValueError("label arrays are supported without by, with_packets or weight_col")
        return label_list_entropy(df, k, name_col)
    counts = C.name_suffix_counts(df, k, name_col, keys, weight_col)
    return suffix_entropy_of_counts(counts, keys, with_packets)


def suffix_entropy_of_counts(counts: DataFrame, by: Sequence[str] = (), with_packets: bool = False) -> DataFrame:
    """Suffix entropy from a table of ``(by..., suffix, fqdn, name_count)``."""
    keys = _cols(by)
    aggs = [E.entropy_of("name_count").alias("entropy")]
    if with_packets:
        aggs.insert(0, F.sum("name_count").cast("bigint").alias("packets"))
    return counts.groupBy(*keys, "suffix").agg(*aggs)


def name_suffix_join(df: DataFrame, k: int, name_col: str = NAME) -> DataFrame:
    """Each eligible canonical name's count with the total of its suffix.

    An inner equi-join of the name counts with the suffix totals derived from
    them.  The names of a suffix are dealt over ``SALTS`` join keys by their
    hash, so one that holds a large share of all names meets its total in many
    tasks.  A total is repeated only for the keys that its names use.
    """
    salt = F.pmod(F.xxhash64("fqdn"), F.lit(SALTS)).cast("int")
    names = C.name_suffix_counts(df, k, name_col).withColumn("salt", salt)
    used = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("salt")))
    totals = names.groupBy("suffix").agg(F.sum("name_count").alias("suffix_count"), used.alias("used"))
    salts = F.filter(
        F.sequence(F.lit(0), F.lit(SALTS - 1)),
        lambda i: F.call_function("shiftright", F.col("used"), i).bitwiseAND(F.lit(1)) == F.lit(1),
    )
    repeated = totals.select("suffix", "suffix_count", F.explode(salts).alias("salt"))
    return names.join(repeated, ["suffix", "salt"], "inner").select("suffix", "fqdn", "name_count", "suffix_count")


def name_contributions(df: DataFrame, k: int, name_col: str = NAME) -> DataFrame:
    """Each canonical name's share ``-(n/s) log2(n/s)`` of its suffix's entropy."""
    joined = name_suffix_join(df, k, name_col)
    return joined.withColumn("contribution", E.entropy_term(F.col("name_count"), F.col("suffix_count")))


def conditional_entropy_all_levels(df: DataFrame, name_col: str = NAME, min_level: int = 0) -> DataFrame:
    """Suffix entropy at every level at once: ``(k, suffix, packets, entropy)``.

    Each distinct canonical name is counted once, then expanded into one row
    per level it is deep enough for (``k`` from ``min_level`` to its depth
    minus one).  The expansion is bounded by the names' label counts, and a
    single aggregation by ``(k, suffix)`` gives every level.
    """
    name = F.col(name_col)
    per_name = (
        df.where(name.isNotNull())
        .groupBy(N.depth(name).alias("depth"), N.canonical(name).alias("fqdn"))
        .agg(F.count(F.lit(1)).alias("name_count"))
        .where(F.col("depth") > F.lit(min_level))
    )
    levels = per_name.select(
        "fqdn",
        "name_count",
        F.explode(F.sequence(F.lit(min_level), F.col("depth") - F.lit(1))).alias("k"),
    )
    with_suffix = levels.withColumn(
        "suffix",
        F.when(F.col("k") == F.lit(0), F.lit("")).otherwise(
            F.call_function("substring_index", F.col("fqdn"), F.lit("."), -F.col("k"))
        ),
    )
    return with_suffix.groupBy("k", "suffix").agg(
        F.sum("name_count").cast("bigint").alias("packets"),
        E.entropy_of("name_count").alias("entropy"),
    ).withColumn("k", F.col("k").cast("int"))


def label_list_entropy(df: DataFrame, k: int, labels_col: str = "labels") -> DataFrame:
    """Suffix entropy from names already split into label arrays.

    Rows with a null array, or an array holding a null label, are ignored;
    arrays with more than ``k`` elements count (empty labels included).  The
    name is the labels joined by dots and its suffix the last ``k`` labels.
    """
    k = N.check_level(k)
    arr = F.col(labels_col)
    usable = df.where(arr.isNotNull() & F.forall(arr, lambda x: x.isNotNull()) & (F.size(arr) > F.lit(k)))
    counts = usable.groupBy(
        N.label_array_suffix(arr, k).alias("suffix"), N.label_array_name(arr).alias("fqdn")
    ).agg(F.count(F.lit(1)).alias("name_count"))
    return suffix_entropy_of_counts(counts)


def source_name_entropy(
    df: DataFrame, src_col: str = "src", name_col: str = NAME, drop_null: bool = False
) -> DataFrame:
    """One joint entropy over (source, name) pairs, nulls as values of their own."""
    pairs = C.source_name_counts(df, src_col, name_col, drop_null)
    return entropy_of_counts(pairs, "pair_count")


def source_conditional_entropy(df: DataFrame, src_col: str = "src", name_col: str = NAME) -> DataFrame:
    """Per source address: its packets, distinct names and name entropy."""
    pairs = df.where(F.col(src_col).isNotNull() & F.col(name_col).isNotNull()).groupBy(src_col, name_col).agg(
        F.count(F.lit(1)).alias("n")
    )
    return pairs.groupBy(src_col).agg(
        F.sum("n").cast("bigint").alias("packets"),
        F.count(F.lit(1)).alias("names"),
        E.entropy_of("n").alias("entropy"),
    )


def source_name_mutual_information(df: DataFrame, src_col: str = "src", name_col: str = NAME) -> DataFrame:
    """Name, source and joint entropies over named packets and the mutual
    information ``h_name + h_src - h_joint``.

    The pair counts are computed once; the name and source distributions are
    re-aggregated from them, and the three one-row results are combined as
    scalar subqueries.
    """
    pairs = (
        df.where(F.col(name_col).isNotNull())
        .groupBy(src_col, name_col)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    h_joint = pairs.agg(E.entropy_of("n").alias("h_joint"))
    h_name = pairs.groupBy(name_col).agg(F.sum("n").alias("n")).agg(E.entropy_of("n")).scalar()
    h_src = pairs.groupBy(src_col).agg(F.sum("n").alias("n")).agg(E.entropy_of("n")).scalar()
    return h_joint.select(
        h_name.alias("h_name"),
        h_src.alias("h_src"),
        "h_joint",
    ).withColumn("mutual_information", F.col("h_name") + F.col("h_src") - F.col("h_joint"))


def source_prefix_entropy(df: DataFrame, src_col: str = "src", name_col: str = NAME) -> DataFrame:
    """Per source network (IPv4 /24, IPv6 /48): packets, distinct sources,
    distinct names and the entropy of the names asked from it.

    Counts per (network, source, name) are computed once; the name
    distribution and the distinct sources are both aggregated from them.
    """
    base = (
        df.where(F.col(src_col).isNotNull() & F.col(name_col).isNotNull())
        .groupBy(source_prefix(F.col(src_col)).alias("src_prefix"), src_col, name_col)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    names = base.groupBy("src_prefix", name_col).agg(F.sum("n").alias("n")).groupBy("src_prefix").agg(
        F.sum("n").cast("bigint").alias("packets"),
        F.count(F.lit(1)).alias("names"),
        E.entropy_of("n").alias("entropy"),
    )
    sources = base.groupBy("src_prefix", src_col).agg(F.lit(1).alias("one")).groupBy("src_prefix").agg(
        F.count(F.lit(1)).alias("sources")
    )
    return names.join(sources, "src_prefix", "inner").select("src_prefix", "packets", "sources", "names", "entropy")
