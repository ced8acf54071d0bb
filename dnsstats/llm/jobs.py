"""Ready-made jobs over a folder of Parquet tables; each takes ``(spark, folder)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dnsstats.llm import additive, blocks, decontamination, language_model, licenses, mixing, quality, simhash, suffixes, surrogates


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and near-duplicate component."""
    return simhash.near_duplicates(documents(spark, folder))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    return mixing.document_mix(documents(spark, folder))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of each document and whether the quality rules keep it."""
    return quality.document_quality(documents(spark, folder))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items that each document holds, also with other numbers and names."""
    return decontamination.benchmark_leaks(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def surrogate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents with surrogates for personal data."""
    return surrogates.replace_personal_data(documents(spark, folder), spark.conf.get("spark.dnsstats.surrogateKey", None))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 20 words that occur earlier."""
    return blocks.repeated_passage_digests(documents(spark, folder))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probabilities of each document under a unigram and a neural language model."""
    return language_model.scored(documents(spark, folder))


def repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without runs of 100 bytes that occur earlier."""
    return suffixes.repeated_text_digests(documents(spark, folder))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The licence notices in each document, by family."""
    return licenses.license_notices(documents(spark, folder))


def quality_classes(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is of good quality; a fifth of the labels is held out to measure that."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    return additive.quality_scores(documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"), held_out)
