"""Places of rows in sorted groups of any size."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dnsstats.llm.tables import matched, saved


def numbered(rows: DataFrame, group: str, order: list[str], running: Mapping[str, Column] | None = None) -> DataFrame:
    """``rows`` with ``place``, their number from 0 within ``group`` by ``order``, and ``group_size``.

    ``running`` maps new columns to long values (of the sorted row, with its
    place) whose exclusive or over the rows up to this one is wanted.  All
    rows are sorted together and numbered by stretches, each the part of a
    group within one task; a stretch then starts where the earlier ones end.
    So one group may hold most rows.
    """
    running = running or {}
    sorted_rows = saved(rows.orderBy(group, *order).withColumn("_row", F.monotonically_increasing_id()), "sorted")
    stretch = [group, "_task"]
    sorted_rows = sorted_rows.withColumn("_task", F.shiftright("_row", 33))
    ends = sorted_rows.groupBy(*stretch).agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    whole = Window.partitionBy(group)
    earlier = whole.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = ends.select(
        *stretch,
        (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"),
        F.sum("_rows").over(whole).alias("group_size"),
    )
    placed = matched(sorted_rows, saved(starts, "stretches"), stretch).withColumn("place", F.col("_row") + F.col("_shift"))
    if running:
        so_far = Window.partitionBy(*stretch).orderBy("_row").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        placed = placed.withColumns({f"_own_{name}": value for name, value in running.items()})
        placed = saved(placed.withColumns({name: F.bit_xor(f"_own_{name}").over(so_far) for name in running}), "running")
        totals = placed.groupBy(*stretch).agg(*[F.bit_xor(f"_own_{name}").alias(name) for name in running])
        before = totals.select(*stretch, *[F.coalesce(F.bit_xor(name).over(earlier), F.lit(0)).alias(f"_before_{name}") for name in running])
        placed = matched(placed, saved(before, "stretches"), stretch)
        placed = placed.withColumns({name: F.col(name).bitwiseXOR(F.col(f"_before_{name}")) for name in running})
    return placed.drop(*[c for c in placed.columns if c.startswith("_")])
