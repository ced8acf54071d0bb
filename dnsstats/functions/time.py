"""Time bucketing that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dnsstats.functions._util import as_column

HOUR = 3600
DAY = 86400


def floor_time(ts, seconds: int) -> Column:
    """Start of the ``seconds``-long UTC bucket holding ``ts``.

    Buckets start at multiples of ``seconds`` since the Unix epoch, so an
    hour bucket is a UTC clock hour whatever the session time zone.
    """
    step = int(seconds) * 1_000_000
    micros = F.unix_micros(as_column(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))


def hour_start(ts) -> Column:
    """The UTC hour ``[start, start + 1 h)`` holding ``ts``."""
    return floor_time(ts, HOUR)


def utc_day(ts) -> Column:
    """The UTC calendar date of ``ts``."""
    micros = F.unix_micros(as_column(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(DAY * 1_000_000)).cast("int"))
