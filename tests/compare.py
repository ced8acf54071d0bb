"""Compare a Spark result with a DuckDB result over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["dns_packets", "sensors", "label_lists", "pages", "capture_files", "capture_frames"]


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each table of ``folder`` as a view of its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return pd.Timestamp(v).to_datetime64()
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm_value(x) for x in v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_datetime64()
    if hasattr(v, "tzinfo") and hasattr(v, "year") and hasattr(v, "hour"):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.to_datetime64()
    if isinstance(v, np.generic):
        return v.item()
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    return [tuple(_norm_value(v) for v in row) for row in pdf.itertuples(index=False, name=None)]


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, float) else round(x, 6)) for x in row)


def assert_same_rows(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, tol: float = 1e-9, ordered: bool = False):
    """Equal multisets of rows (or equal sequences), floats within ``tol``."""
    assert list(spark_pdf.columns) == list(duck_pdf.columns), (list(spark_pdf.columns), list(duck_pdf.columns))
    a, b = rows_of(spark_pdf), rows_of(duck_pdf)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs duckdb {len(b)}"
    if not ordered:
        a, b = sorted(a, key=_sort_key), sorted(b, key=_sort_key)
    for i, (ra, rb) in enumerate(zip(a, b)):
        for x, y in zip(ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None, (i, ra, rb)
                assert abs(x - y) <= tol * max(1.0, abs(y)), (i, ra, rb)
            else:
                assert x == y, (i, ra, rb)


def spark_pdf(df) -> pd.DataFrame:
    """Collect a small Spark result to pandas without the Arrow timestamp
    conversion differences."""
    rows = df.collect()
    return pd.DataFrame([list(r) for r in rows], columns=df.columns)
