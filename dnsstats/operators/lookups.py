"""Matching DNS queries with their responses."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The longest a response may take, and the length of the parts a flow is cut into.
WAIT_SECONDS = 5
PART_WAITS = 12

FLOW = ["protocol", "dns_queryid", "client", "server", "client_port", "server_port"]
LOOKUP_COLUMNS = ["packet_id", "ts", "src", "dst", "dns_qname"]


def with_flow(packets: DataFrame) -> DataFrame:
    """DNS packets with their flow as the client sees it, the same for a query and its response."""
    response = F.col("dns_qr")
    ends = {"client": ("src", "dst"), "server": ("dst", "src"), "client_port": ("src_port", "dst_port"), "server_port": ("dst_port", "src_port")}
    return packets.where(response.isNotNull()).withColumns(
        {end: F.when(response, F.col(back)).otherwise(F.col(there)) for end, (there, back) in ends.items()}
    )


def known_flow():
    """True if no part of the flow is null."""
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in FLOW])


def lookup_times(packets: DataFrame, wait_seconds: int = WAIT_SECONDS) -> DataFrame:
    """Each query with its earliest response within ``wait_seconds``.

    A response belongs to a query if protocol and query id are equal and the
    addresses and ports are swapped, none of them null.  Returns one row per
    ``packet_id`` of a query: ``packet_id, ts, src, dst, dns_qname,
    response_ts, wait_us``; the last two are null for an unanswered query.

    Queries and responses are sorted together by flow, latest first, so the
    last response passed is the earliest one still to come.  One sort finds
    all answers, and a flow with many repeats makes no pairs.  Busy flows are
    cut into parts of ``PART_WAITS`` waiting times; a response early in its
    part also counts in the part before.  Queries without a full flow can't be
    answered and are spread by their id.
    """
    wait, response = wait_seconds * 1_000_000, F.col("dns_qr")
    def part(micros):
        return F.floor(micros / F.lit(wait * PART_WAITS))

    at = F.unix_micros("ts")
    rows = (
        with_flow(packets)
        .where(~response | known_flow())
        .select(
            "packet_id", "ts", "dns_qr", *FLOW, F.when(~response, F.col("dns_qname")).alias("dns_qname"),
            F.when(~known_flow(), F.col("packet_id")).alias("lone"),
            F.explode(F.when(response, F.array_distinct(F.array(part(at - wait), part(at)))).otherwise(F.array(part(at)))).alias("part"),
        )
    )
    latest_first = Window.partitionBy(*FLOW, "part", "lone").orderBy(F.desc("ts"), F.desc("dns_qr"), "packet_id")
    so_far = latest_first.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    matched = rows.withColumns(
        {
            "next_response": F.min(F.when(response, F.col("ts"))).over(so_far),
            "before": F.lag(F.when(~response, F.col("packet_id"))).over(latest_first),
        }
    )
    waited = F.unix_micros("next_response") - at
    answered = waited <= wait
    return matched.where(~response & ~F.col("before").eqNullSafe(F.col("packet_id"))).select(
        "packet_id", "ts", F.col("client").alias("src"), F.col("server").alias("dst"), "dns_qname",
        F.when(answered, F.col("next_response")).alias("response_ts"), F.when(answered, waited).alias("wait_us"),
    )
