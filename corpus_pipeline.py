"""From raw documents to a training mix, in five stages.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame, which is
written and read again as the next stage's documents, so a failed run repeats
at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dnsstats.llm import decontamination, mixing, quality, simhash, surrogates
from dnsstats.llm.tables import saved

SURROGATE_KEY_SETTING = "spark.dnsstats.surrogateKey"


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return quality.keep_good_documents(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.keep_one_of_each(docs, shingle=4, distance=4)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark question."""
    return decontamination.remove_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by surrogates, keyed by the session's own secret."""
    return surrogates.replace_personal_data(docs, spark.conf.get(SURROGATE_KEY_SETTING, None))


def source_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents so that sources reach their target weights; ``copies`` says how often."""
    return mixing.take_mix(docs)


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", one_of_each),
    ("benchmark decontamination", without_benchmarks),
    ("personal data", without_personal_data),
    ("source mix", source_mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
