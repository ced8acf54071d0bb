"""Lookups that get no response, reported while packets stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dnsstats.operators.lookups import FLOW, LOOKUP_COLUMNS, WAIT_SECONDS, with_flow

HOUR = 3600


def start_unanswered_lookups(
    stream: DataFrame,
    sink: str,
    checkpoint: str,
    wait_seconds: int = WAIT_SECONDS,
    lateness_seconds: int = 24 * HOUR,
    clock_ahead_seconds: int = HOUR,
    available_now: bool = True,
) -> StreamingQuery:
    """Write each query that no response answers to ``sink``, once, as soon as none can.

    What answers a query is as in ``lookup_times``.  A packet counts if it
    arrives (``received_at``) at most ``lateness_seconds`` after its ``ts``.
    Queries and responses meet in an outer join of two streams; its state, and
    that of the repeated queries to drop, goes once the watermark has passed.

    The watermark follows the earlier of ``ts`` and ``received_at``, so a
    packet that still counts is never late.  Only a clock that runs ahead by
    more than ``clock_ahead_seconds`` moves it too far, by the excess.
    """
    ahead = F.make_dt_interval(secs=F.lit(clock_ahead_seconds))
    seen = F.greatest(F.least("ts", "received_at"), F.col("ts") - ahead)
    counted = F.unix_micros("received_at") - F.unix_micros("ts") <= lateness_seconds * 1_000_000
    packets = with_flow(stream).where(counted).withColumn("seen", seen).withWatermark("seen", f"{lateness_seconds + 60} seconds")
    queries = packets.where("not dns_qr").dropDuplicates(["packet_id", "seen"])
    responses = packets.where("dns_qr").select(*[F.col(c).alias(f"r_{c}") for c in (*FLOW, "ts", "seen")])
    matches = [F.col(c) == F.col(f"r_{c}") for c in FLOW] + [
        F.expr(f"r_ts between ts and ts + interval {wait_seconds} seconds"),
        F.expr(f"r_seen >= seen - interval {clock_ahead_seconds} seconds"),
        F.expr(f"r_seen <= seen + interval {clock_ahead_seconds + wait_seconds} seconds"),
    ]
    unanswered = queries.join(responses, matches, "left_outer").where("r_ts is null").select(*LOOKUP_COLUMNS)
    writer = unanswered.writeStream.outputMode("append").format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()
