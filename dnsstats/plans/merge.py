"""Merging export batches of packet rows into a stored packet table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dnsstats.operators import dedup as D


def merge_packet_batch(spark: SparkSession, table: str, batch: DataFrame, key: str = "packet_id") -> str:
    """Append to the Parquet table at ``table`` each batch row whose ``key``
    the table does not hold yet, once; stored rows are left unchanged.

    The batch is deduplicated on the key, then anti-joined with the stored
    keys.  Only the key column is read from the table, and only keys within
    the batch's own key range (two numbers fetched first), so Parquet
    statistics skip the row groups that cannot match; new rows are written
    sorted by key to keep those statistics tight.  Merging the same batch
    again appends nothing.  The append is one job commit, so a failed merge
    leaves the table as it was.  Returns the table path.
    """
    bounds = batch.agg(F.min(key).alias("lo"), F.max(key).alias("hi")).first()
    if bounds is None or bounds.lo is None:
        return table
    stored = spark.read.parquet(table).select(key).where(F.col(key).between(bounds.lo, bounds.hi))
    new_rows = D.packet_dedup(batch, key).join(stored, key, "left_anti")
    new_rows = new_rows.select(*spark.read.parquet(table).columns)
    new_rows.sortWithinPartitions(key).write.mode("append").parquet(table)
    return table
