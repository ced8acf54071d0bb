"""Estimating jobs for inputs too large to count every distinct name.

Each job takes ``(spark, folder)`` and reads ``dns_packets``.  Entropies count
name hashes in aggregations that spill to disk; the heavy-hitter summaries
hold a fixed number of counters per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dnsstats.functions import entropy as EF
from dnsstats.operators import counts as C
from dnsstats.operators import sketches as S
from dnsstats.operators.ranking import top_n
from dnsstats.sources.tables import read_table

K = 2
TOP = 10
HEAVY_SHARE = 0.01
SAMPLE_FRACTION = 0.1
SAMPLE_SEED = 20260302


def _packets(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "dns_packets")


def approx_distinct_names_per_suffix(spark: SparkSession, folder: str, k: int = K) -> DataFrame:
    """Eligible packets (exact) and distinct names (HLL++) per suffix."""
    eligible = C.eligible(_packets(spark, folder), k)
    return S.approx_distinct(eligible, "suffix", "fqdn").select("suffix", "packets", "names")


def approx_fqdn_entropy(spark: SparkSession, folder: str) -> DataFrame:
    """Named-packet total (exact) and an estimate of the name entropy."""
    named = C.dns_names(_packets(spark, folder))
    return S.global_hashed_entropy(named, S.item_hash("dns_qname"))


def approx_source_name_entropy(spark: SparkSession, folder: str) -> DataFrame:
    """Packet total (exact) and an estimate of the joint (source, name) entropy."""
    pairs = _packets(spark, folder).select("src", "dns_qname")
    return S.global_hashed_entropy(pairs, S.item_hash("src", "dns_qname"))


def _suffix_estimates(spark: SparkSession, folder: str, k: int) -> DataFrame:
    eligible = C.eligible(_packets(spark, folder), k)
    return S.hashed_entropy(eligible, F.col("suffix"), S.item_hash("fqdn")).withColumnRenamed("grp", "suffix")


def approx_suffix_entropy(spark: SparkSession, folder: str, k: int = K) -> DataFrame:
    """Eligible packets (exact) and an estimate of each suffix's entropy."""
    return _suffix_estimates(spark, folder, k).select("suffix", "packets", "entropy")


def approx_top_suffixes(spark: SparkSession, folder: str, k: int = K, n: int = TOP) -> DataFrame:
    """A top-``n`` suffix ranking from the estimated entropies."""
    est = _suffix_estimates(spark, folder, k)
    return top_n(est, n).select("rank", "suffix", "entropy")


def approx_top_names(spark: SparkSession, folder: str) -> DataFrame:
    """Names holding at least one percent of named packets, with estimated counts."""
    return S.heavy_hitters(_packets(spark, folder), "dns_qname", HEAVY_SHARE)


def sampled_suffix_entropy(
    spark: SparkSession, folder: str, k: int = K, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Suffix entropy from a Bernoulli sample of packets.

    Columns: ``suffix``, ``sampled_packets``, ``names_seen`` (distinct names
    in the sample), ``plugin_entropy`` (the entropy of the sampled counts)
    and ``entropy``, the plug-in value with the Miller-Madow correction
    ``(m - 1) / (2 n ln 2)`` for the bias of small samples.
    """
    sample = _packets(spark, folder).select("dns_qname").sample(fraction=fraction, seed=seed)
    counts = C.name_suffix_counts(sample, k)
    per = counts.groupBy("suffix").agg(
        F.sum("name_count").cast("bigint").alias("sampled_packets"),
        F.count(F.lit(1)).alias("names_seen"),
        EF.entropy_of("name_count").alias("plugin_entropy"),
    )
    correction = (F.col("names_seen") - F.lit(1)) / (F.lit(2.0) * F.col("sampled_packets") * F.log(F.lit(2.0)))
    return per.withColumn("entropy", F.col("plugin_entropy") + correction)
