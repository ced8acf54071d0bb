"""Entropy over capture-time buckets and its change from one hour to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dnsstats.functions.time import HOUR, floor_time
from dnsstats.operators import counts as C
from dnsstats.operators import entropy as E


def with_window(df: DataFrame, seconds: int = HOUR, ts_col: str = "ts") -> DataFrame:
    """Adds ``window_start``: the UTC bucket of ``ts``, counted by capture
    time however late the row arrived."""
    return df.withColumn("window_start", floor_time(F.col(ts_col), seconds))


def windowed_fqdn_entropy(df: DataFrame, seconds: int = HOUR, name_col: str = C.NAME, ts_col: str = "ts") -> DataFrame:
    """``window_start, total_packets, entropy`` per bucket with a named packet."""
    return E.fqdn_entropy(with_window(df.select(ts_col, name_col), seconds, ts_col), name_col, by=["window_start"])


def windowed_suffix_entropy(
    df: DataFrame, k: int = 2, seconds: int = HOUR, name_col: str = C.NAME, ts_col: str = "ts"
) -> DataFrame:
    """``window_start, suffix, packets, entropy`` per bucket and suffix."""
    dated = with_window(df.select(ts_col, name_col), seconds, ts_col)
    return E.conditional_entropy(dated, k, name_col, by=["window_start"], with_packets=True)


def entropy_change(windowed: DataFrame, seconds: int = HOUR) -> DataFrame:
    """Each ``(window_start, suffix)`` with the suffix's entropy in the bucket
    just before (``previous``, null if it had none) and ``delta``.

    A window over each suffix's buckets in time order gives the preceding
    bucket; its value counts only if that bucket is exactly ``seconds``
    earlier, so a gap gives null.  A suffix has at most one row per bucket,
    so the rows one task sorts are bounded by the time span covered, not by
    the traffic, and the input is read once.
    """
    w = Window.partitionBy("suffix").orderBy("window_start")
    prev_start = F.lag("window_start").over(w)
    prev_entropy = F.lag("entropy").over(w)
    adjacent = prev_start == F.col("window_start") - F.make_dt_interval(secs=F.lit(seconds))
    previous = F.when(adjacent, prev_entropy)
    out = windowed.select("window_start", "suffix", "entropy", previous.alias("previous"))
    return out.withColumn("delta", F.col("entropy") - F.col("previous"))
