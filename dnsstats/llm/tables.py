"""Helpers shared by the operators: saved intermediate tables and null-safe lookups."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from dnsstats.session import new_work_dir


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` computed once, written to the shared folder and read back.

    Later steps neither repeat the work nor lose it with an executor, and
    Spark plans joins with the table's real size.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def by_sorting(table: DataFrame) -> DataFrame:
    """``table`` marked to meet whole texts in a sort-merge join, however small it is.

    Decisions on documents grow with the documents.  A join that is a
    broadcast on small inputs and a shuffle on large ones would hide its cost until it matters.
    """
    return table.hint("merge")


def matched(rows: DataFrame, table: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    """``rows`` with the other columns of ``table``'s row of equal ``keys``; null keys match each other."""
    other = table.withColumnsRenamed({k: f"{k}_matched" for k in keys})
    same = reduce(lambda a, b: a & b, [rows[k].eqNullSafe(other[f"{k}_matched"]) for k in keys])
    return rows.join(other, same, how).drop(*[f"{k}_matched" for k in keys])
