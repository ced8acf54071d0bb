"""Estimates for very large inputs: entropies over hashed items, heavy hitters, distinct counts.

Entropies count 64-bit hashes instead of the items themselves, so the
aggregation moves and keeps 8 bytes per distinct item, however long the names
are, and spills to disk when a task has more than fit in memory.  Two items
that share a hash count as one; even among a billion distinct items that
touches only a handful.

Heavy hitters use mergeable Misra-Gries summaries (Agarwal et al., 2012):
each task keeps at most ``M`` counters, the summaries are added, and every
estimate undercounts by at most ``N / (M + 1)``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dnsstats.functions import entropy as E
from dnsstats.session import checkpointed
from dnsstats.sources._shipping import ship_library


def item_hash(*cols) -> Column:
    """A 64-bit hash of the item's columns in which a null differs from
    every string, computed in the JVM."""
    parts = []
    for c in cols:
        col = F.col(c) if isinstance(c, str) else c
        parts += [F.coalesce(col.cast("string"), F.lit("")), col.isNull()]
    return F.xxhash64(*parts)


def hashed_entropy(df: DataFrame, group: Column, item: Column) -> DataFrame:
    """``grp, packets, entropy`` per group: the entropy in bits of its hashed items."""
    counts = df.select(group.alias("grp"), item.alias("h")).groupBy("grp", "h").agg(F.count("*").alias("n"))
    return counts.groupBy("grp").agg(F.sum("n").alias("packets"), E.entropy_of("n").alias("entropy"))


def global_hashed_entropy(df: DataFrame, item: Column) -> DataFrame:
    """One row, ``total_packets, entropy``; ``0, 0.0`` for no input."""
    return hashed_entropy(df, F.lit(""), item).agg(
        F.coalesce(F.sum("packets"), F.lit(0)).alias("total_packets"),
        F.coalesce(F.max("entropy"), F.lit(0.0)).alias("entropy"),
    )


# --- Heavy hitters -----------------------------------------------------------------


def _misra_gries_task(col: str, counters: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summary = pd.Series(dtype=np.int64)
        rows = 0
        for batch in batches:
            if batch.num_rows == 0:
                continue
            rows += batch.num_rows
            counts = batch.column(0).to_pandas().value_counts()
            summary = summary.add(counts, fill_value=0).astype(np.int64)
            if len(summary) > counters:
                cut = np.partition(summary.to_numpy(), len(summary) - counters - 1)[len(summary) - counters - 1]
                summary = summary - cut
                summary = summary[summary > 0]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(["m"] * len(summary) + ["t"]),
                pa.array(summary.index.tolist() + [None], type=pa.string()),
                pa.array(summary.to_numpy().tolist() + [rows], type=pa.int64()),
            ],
            names=["kind", col, "c"],
        )

    return run


def heavy_hitters(df: DataFrame, col: str, share: float = 0.01, counters: int = 1000) -> DataFrame:
    """Items of ``col`` (nulls ignored) holding at least ``share`` of the
    ``N`` non-null rows, with estimated counts.

    Every estimate undercounts by at most ``N / (counters + 1)``.  An item
    is reported when its estimate reaches ``share * N`` minus that bound, so
    no item with ``share * N`` rows is missed, and an item with fewer than
    ``share * N - 2 N / (counters + 1)`` rows is never reported.  Each task
    sends at most ``counters`` counters and its row total; the input is read
    once and the small merged summaries are checkpointed.
    """
    ship_library()
    if counters < 1:
        raise ValueError("counters must be positive")
    named = df.select(col).where(F.col(col).isNotNull())
    summaries = checkpointed(
        named.mapInArrow(_misra_gries_task(col, counters), f"kind string, {col} string, c bigint")
        .groupBy("kind", col)
        .agg(F.sum("c").alias("c"))
    )
    total = summaries.where(F.col("kind") == F.lit("t")).agg(F.sum("c")).scalar()
    estimates = summaries.where(F.col("kind") == F.lit("m")).select(col, F.col("c").alias("name_count"))
    error = total / F.lit(counters + 1)
    return estimates.where(F.col("name_count") >= F.lit(share) * total - error).select(col, "name_count")


def approx_distinct(df: DataFrame, group: str, item: str, rsd: float = 0.01) -> DataFrame:
    """``group, packets, names``: rows and an HLL++ estimate of the distinct
    items per group (relative standard error ``rsd``)."""
    return df.groupBy(group).agg(
        F.count(F.lit(1)).alias("packets"), F.approx_count_distinct(item, rsd).alias("names")
    )
