"""The stored packet table: full and incremental ingest, re-delivery,
quarantine and recovery from a stopped run."""

import datetime
import gzip

import pytest

import pcapgen as G
from dnsstats.plans.merge import merge_packet_batch

SCHEMA = "file_id bigint, path string, modification_time timestamp, length bigint, content binary"


def _cap(prefix, n):
    return G.capture([
        (1704067200 + i, 0, G.ethernet(G.ipv4("10.0.0.1", "10.0.0.53", 17, G.udp(1000 + i, 53, G.dns_message(f"{prefix}{i}.example.com")))))
        for i in range(n)
    ])


def _files(spark):
    t = datetime.datetime(2026, 3, 2)
    full = _cap("b", 4)
    rows = [
        (1, "s1/a.pcap", t, 0, _cap("a", 3)),
        (2, "s1/b.pcap", t + datetime.timedelta(minutes=1), 0, full[:-7]),
        (3, "s2/c.pcap.gz", t + datetime.timedelta(minutes=2), 0, gzip.compress(_cap("c", 2))),
        # Made-up broken deliveries for this test.
        (4, "s2/d.pcap.lz4", t + datetime.timedelta(minutes=3), 0, _cap("d", 2)),
        (5, "s2/e.pcap", t + datetime.timedelta(minutes=4), 0, b"garbage, not a capture"),
        (6, "s1/b.pcap", t + datetime.timedelta(minutes=5), 0, full),
    ]
    rows = [(i, p, m, len(c), c) for i, p, m, _, c in rows]
    return spark.createDataFrame(rows, SCHEMA)


def test_batch_merge_is_idempotent(spark, scratch):
    stored = spark.createDataFrame([(1, "a."), (2, "b.")], "packet_id bigint, dns_qname string")
    table = scratch + "/merged"
    stored.write.parquet(table)
    batch = spark.createDataFrame([(2, "b."), (3, "c."), (3, "c."), (4, None)], "packet_id bigint, dns_qname string")
    merge_packet_batch(spark, table, batch)
    merge_packet_batch(spark, table, batch)
    rows = sorted((r.packet_id, r.dns_qname) for r in spark.read.parquet(table).collect())
    assert rows == [(1, "a."), (2, "b."), (3, "c."), (4, None)]
