"""A passive DNS store: which name led to which data, how often, first and last when.

Each run takes in the responses that the store does not hold yet and writes
three tables: ``responses`` (the packets taken in), ``records`` (counts and
times per record) and ``unreadable`` (answers without the form of a record).
Reading the store adds the runs' counts up.  A packet delivered again, in the
same run or a later one, counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dnsstats.functions.answers import readable, record_parts
from dnsstats.operators.dedup import packet_dedup
from dnsstats.plans.ingest import new_run_id
from dnsstats.plans.runs import commit, committed, read_runs, run_folder

RECORD = ["rrname", "rrtype", "rdata"]
RESPONSES = "packet_id bigint, ts timestamp, dns_answer array<string>"
RECORDS = "rrname string, rrtype string, rdata string, responses bigint, first_seen timestamp, last_seen timestamp"
UNREADABLE = "packet_id bigint, answer string"


def add_responses(packets: DataFrame, root: str) -> str:
    """Add the responses among ``packets`` to the store at ``root``; returns the run's name."""
    spark = packets.sparkSession
    runs, run = committed(spark, root), new_run_id()
    fresh = packet_dedup(packets.where("dns_qr").select("packet_id", "ts", "dns_answer"))
    if runs:
        known = read_runs(spark, root, "responses", RESPONSES, runs).select("packet_id")
        fresh = fresh.join(known, "packet_id", "left_anti")
    fresh.write.parquet(run_folder(root, "responses", run))
    taken = read_runs(spark, root, "responses", RESPONSES, [run])
    answers = taken.select("packet_id", "ts", F.explode("dns_answer").alias("answer"))
    answers.where(~readable("answer")).select("packet_id", "answer").write.parquet(run_folder(root, "unreadable", run))
    held = F.array_distinct(F.transform(F.filter("dns_answer", readable), record_parts))
    records = taken.select("ts", F.inline(held)).groupBy(*RECORD).agg(
        F.count(F.lit(1)).alias("responses"), F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen")
    )
    records.write.parquet(run_folder(root, "records", run))
    commit(spark, root, run)
    return run


def passive_dns(spark: SparkSession, root: str) -> DataFrame:
    """One row per record: the responses that hold it, and the first and last of their times."""
    records = read_runs(spark, root, "records", RECORDS, committed(spark, root))
    return records.groupBy(*RECORD).agg(
        F.sum("responses").alias("responses"), F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")
    )


def unreadable_answers(spark: SparkSession, root: str) -> DataFrame:
    """Answers that are no records, with the packet that held them."""
    return read_runs(spark, root, "unreadable", UNREADABLE, committed(spark, root))
