"""UTC buckets do not depend on the session time zone."""

import datetime

from pyspark.sql import functions as F

from dnsstats.functions.time import floor_time, hour_start, utc_day


def test_buckets_are_utc_in_any_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        df = spark.sql("SELECT TIMESTAMP '2026-03-06 13:47:12.5 UTC' AS ts")
        row = df.select(
            F.unix_seconds(hour_start("ts")).alias("h"),
            F.unix_seconds(floor_time("ts", 300)).alias("w"),
            utc_day("ts").alias("d"),
        ).collect()[0]
        base = int(datetime.datetime(2026, 3, 6, 13, 0, tzinfo=datetime.timezone.utc).timestamp())
        assert row.h == base
        assert row.w == base + 45 * 60
        assert row.d == datetime.date(2026, 3, 6)
        late = spark.sql("SELECT TIMESTAMP '2026-03-06 23:30:00 UTC' AS ts").select(utc_day("ts").alias("d")).collect()[0]
        assert late.d == datetime.date(2026, 3, 6)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
