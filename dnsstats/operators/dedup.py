"""Removing redelivered copies of packet rows."""

from __future__ import annotations

from pyspark.sql import DataFrame


def packet_dedup(df: DataFrame, key: str = "packet_id") -> DataFrame:
    """One row per distinct ``key``; copies under one key are identical.

    Rows with different keys all stay, even if every other column matches (a
    packet seen by two sensors is two observations).  Copies being equal in
    every column, a batch takes its distinct rows: a hash aggregation whose
    map-side step drops copies before the shuffle.  A stream keeps only the
    keys it has seen.
    """
    return df.dropDuplicates([key]) if df.isStreaming else df.distinct()
