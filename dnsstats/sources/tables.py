"""Reading the stored Parquet tables by name."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    """The Parquet location of table ``name`` in ``folder``."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` (one Parquet file or folder) from ``folder``.

    Reading is lazy: Catalyst prunes the columns a query does not use and
    pushes its filters into the scan.
    """
    return spark.read.parquet(table_path(folder, name))
