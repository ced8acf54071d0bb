"""Answer records as text: ``NAME TTL IN TYPE DATA``, separated by single spaces.

The name and the data may hold spaces themselves; the leftmost place where
``TTL IN TYPE`` fits counts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dnsstats.functions import names as N
from dnsstats.functions._util import as_column

RECORD = r"(?s)\A(.+?) [0-9]+ IN (\S+) (.+)\z"


def readable(record) -> Column:
    """True for an answer that has all parts of a record."""
    return F.coalesce(as_column(record).rlike(RECORD), F.lit(False))


def record_parts(record) -> Column:
    """``rrname`` (A-Z in lower case), ``rrtype`` and ``rdata`` of a readable answer."""
    c = as_column(record)
    return F.struct(
        F.translate(F.regexp_extract(c, RECORD, 1), N.UPPER, N.LOWER).alias("rrname"),
        F.regexp_extract(c, RECORD, 2).alias("rrtype"),
        F.regexp_extract(c, RECORD, 3).alias("rdata"),
    )
