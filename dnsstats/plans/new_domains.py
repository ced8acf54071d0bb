"""Domains on the first day they are seen, kept in a stored table.

Days are run in order, each against the domains of all earlier days.  The
table holds one row per domain with its first day's traffic, written when that
day is run.  A day is closed once it, or a later one, has been committed:
running it again, or running it with rows that arrived since, changes nothing.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dnsstats.functions import names as N
from dnsstats.functions.entropy import entropy_of
from dnsstats.functions.time import utc_day
from dnsstats.plans.ingest import new_run_id
from dnsstats.plans.runs import commit, committed, read_runs, run_folder
from dnsstats.session import new_work_dir

TABLE = "domains"
SCHEMA = "day date, domain string, first_seen timestamp, packets bigint, names bigint, entropy double"


def record_new_domains(packets: DataFrame, root: str) -> list[date]:
    """Run every open day of ``packets`` against the table at ``root``; returns these days.

    Packets are counted per day and name in one pass; the days then read their
    own part of these counts.
    """
    spark = packets.sparkSession
    counted = new_work_dir(spark, "names-by-day")
    named = packets.where(F.col("dns_qname").isNotNull() & N.under_a_domain("dns_qname"))
    per_name = named.groupBy(utc_day("ts").alias("day"), N.folded("dns_qname").alias("name")).agg(
        F.count(F.lit(1)).alias("n"), F.min("ts").alias("first")
    )
    per_name.write.partitionBy("day").parquet(counted)
    counts = spark.read.schema("name string, n bigint, first timestamp, day date").parquet(counted)
    closed = max(_days(committed(spark, root)), default=date.min)
    days = sorted(r.day for r in counts.select("day").distinct().collect() if r.day > closed)
    for day in days:
        _run_day(counts.where(F.col("day") == F.lit(day)), day, root)
    return days


def _run_day(counts: DataFrame, day: date, root: str) -> None:
    spark = counts.sparkSession
    known = read_runs(spark, root, TABLE, SCHEMA, committed(spark, root)).select("domain")
    seen = counts.groupBy(N.domain("name").alias("domain")).agg(
        F.min("first").alias("first_seen"),
        F.sum("n").alias("packets"),
        F.count(F.lit(1)).alias("names"),
        entropy_of("n").alias("entropy"),
    )
    run = new_run_id(f"{day.isoformat()}-")
    seen.join(known, "domain", "left_anti").select(
        F.lit(day).alias("day"), "domain", "first_seen", "packets", "names", "entropy"
    ).write.parquet(run_folder(root, TABLE, run))
    commit(spark, root, run)


def _days(runs: list[str]) -> list[date]:
    return [date.fromisoformat(run[:10]) for run in runs]


def new_domains(spark: SparkSession, root: str) -> DataFrame:
    """The domains first seen after the earliest recorded day, which only fills the history."""
    runs = committed(spark, root)
    first = min(_days(runs), default=date.min)
    return read_runs(spark, root, TABLE, SCHEMA, [r for r, day in zip(runs, _days(runs)) if day > first])
