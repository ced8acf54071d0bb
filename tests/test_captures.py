"""Capture reading and decoding on captures assembled byte by byte."""

import bz2
import datetime
import gzip
import os
import random
import struct
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import pcapgen as G
from dnsstats.sources import pcap

# One query for www.example.com from 192.0.2.1:40000 to 192.0.2.53:53 at
# 2024-01-01 00:00:00 UTC: file header, record header, Ethernet, IPv4, UDP, DNS.
LITERAL_CAPTURE = bytes.fromhex(
    "d4c3b2a1020004000000000000000000ffff000001000000"
    "80009265000000004b0000004b000000"
    "0200000000020200000000010800"
    "4500003d000100004011f678c0000201c0000235"
    "9c40003500290000"
    "12340100000100000000000003777777076578616d706c6503636f6d0000010001"
)
EXPECTED = ("192.0.2.1", "192.0.2.53", "UDP", 40000, 53, "www.example.com.")
T0 = 1704067200


def _query(name="www.example.com"):
    return G.ipv4("192.0.2.1", "192.0.2.53", 17, G.udp(40000, 53, G.dns_message(name)))


def _files_df(spark, files):
    rows = [
        (i + 1, path, datetime.datetime(2026, 3, 2, 0, 0, i), len(content), content)
        for i, (path, content) in enumerate(files)
    ]
    return spark.createDataFrame(rows, "file_id bigint, path string, modification_time timestamp, length bigint, content binary")


def _mixed_folder():
    plain = G.capture([(T0, 0, G.ethernet(_query()))])
    return [
        ("c/plain.pcap", plain),
        ("c/z.pcap.gz", gzip.compress(plain)),
        ("c/z.pcap.bz2", bz2.compress(plain)),
        ("c/z.pcap.deflate", zlib.compress(plain)),
    ]


@pytest.mark.parametrize("codec", [gzip.compress, bz2.compress])
@pytest.mark.parametrize("before", [0, 1, 2])
def test_members_that_end_at_a_chunk_boundary(codec, before):
    first, second = codec(_capture_of(3)[:60]), codec(_capture_of(3)[60:])
    packed, cut = first + second, len(first) + before
    name = "x.pcap.gz" if codec is gzip.compress else "x.pcap.bz2"
    reader = pcap.CaptureReader(name, [packed[:cut], packed[cut:]])
    assert len(list(reader.records())) == 3 and reader.status == "ok"


def test_long_records_do_not_end_a_file():
    long = b"x" * (300 << 20)
    head, record = _capture_of(1)[:24], _capture_of(1)[24:]
    chunks = [head, struct.pack("<IIII", 1, 0, len(long), len(long)), long, record]
    assert [len(frame) for _, _, frame in pcap.CaptureReader("x.pcap", chunks).records()][0] == len(long)


def _capture_of(n: int) -> bytes:
    return G.capture([(i, 0, _query()) for i in range(n)])
