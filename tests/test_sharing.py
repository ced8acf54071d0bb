"""Anonymised packets and domains related through their clients, over made-up packets."""

import datetime as dt
import ipaddress
import os
import random

import numpy as np
import pytest

from compare import assert_same_rows, spark_pdf
from dnsstats.jobs import hunting as H
from dnsstats.operators import entropy as E
from dnsstats.operators.anonymise import Replacements, anonymised
from dnsstats.operators.related import related_suffixes
from dnsstats.sources.tables import read_table


def same_bits(a: str, b: str) -> int:
    x, y = ipaddress.ip_address(a), ipaddress.ip_address(b)
    return x.max_prefixlen - (int(x) ^ int(y)).bit_length()


@pytest.mark.parametrize("kind, bits", [(ipaddress.IPv4Address, 32), (ipaddress.IPv6Address, 128)])
def test_addresses_keep_their_networks(kind, bits):
    rng, new = random.Random(3), Replacements("k")
    found = [kind(rng.getrandbits(bits)) for _ in range(40)]
    found += [kind(int(a) ^ (1 << rng.randrange(bits))) for a in found] + [kind(0), kind(2**bits - 1)]
    table = {str(a): new.address(str(a).encode()) for a in found}
    assert all(str(kind(b)) == b for b in table.values())
    assert all(same_bits(a, b) == same_bits(table[a], table[b]) for a in table for b in table)


def test_anonymised_rows(spark):
    names = ["www.Example.com.", "www.example.com", "a..b. ", ".", "", None, "com.www"]
    addresses = ["10.0.0.1", "10.0.0.2", "2001:db8::1", "fe80::1%eth0", "no address", None, "2001:DB8:0::1"]
    rows = [(i, a, None, n, i) for i, (a, n) in enumerate(zip(addresses, names, strict=True))]
    packets = spark.createDataFrame(rows + rows[:3], "packet_id long, src string, dst string, dns_qname string, other int")
    first, again, other = (
        {r.packet_id: r for r in anonymised(packets, key).collect()} for key in ("one key", "one key", "another")
    )
    assert first == again and first[0].src != other[0].src and first[0].dns_qname != other[0].dns_qname
    assert sorted(first) == list(range(7)) and all(r.dst is None and r.other == i for i, r in first.items())
    assert [first[i].src is None for i in range(7)] == [False, False, False, True, True, True, False]
    assert first[2].src == first[6].src
    assert [first[i].dns_qname for i in (3, 4, 5)] == [".", "", None]
    www, example, com, end = first[0].dns_qname.split(".")
    assert end == "" and first[1].dns_qname.split(".")[::2] == [www, com] and first[1].dns_qname.split(".")[1] != example
    assert first[6].dns_qname == f"{com}.{www}"
    assert [bool(label) for label in first[2].dns_qname.split(".")] == [True, False, True, True]
    assert anonymised(packets.limit(0)).collect() == []
    assert anonymised(packets).first().src != anonymised(packets).first().src
    with pytest.raises(ValueError):
        anonymised(packets, "")


def test_anonymised_packets_keep_entropies_and_hide_the_key(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    new = H.anonymised_packets(spark, folder, "secret-key")
    assert "secret-key" not in new._jdf.queryExecution().toString()
    old = read_table(spark, folder, "dns_packets").dropDuplicates(["packet_id"])
    assert spark_pdf(E.fqdn_entropy(new)).equals(spark_pdf(E.fqdn_entropy(old))) or np.allclose(
        spark_pdf(E.fqdn_entropy(new)).astype(float), spark_pdf(E.fqdn_entropy(old)).astype(float)
    )
    rename = Replacements("secret-key").name
    want = spark_pdf(E.conditional_entropy(old, 2))
    want["suffix"] = [rename(s.encode()) for s in want["suffix"]]
    assert_same_rows(spark_pdf(E.conditional_entropy(new, 2)), want)


def test_related_suffixes_solve_the_definition(spark):
    rng = random.Random(8)
    pairs = {(f"s{rng.randrange(30)}", f"c{rng.randrange(25)}") for _ in range(60)}
    pairs |= {(f"s{i % 2}", f"hot{i}") for i in range(100)} | {("apart", "alone"), ("near", "alone")}
    pairs |= {(f"row{i + j}", f"link{i}") for i in range(12) for j in (0, 1)} | {("row0", "hot0")}
    suffixes, clients = sorted({s for s, _ in pairs}), sorted({c for _, c in pairs})
    linked = np.zeros((len(suffixes), len(clients)))
    for s, c in pairs:
        linked[suffixes.index(s), clients.index(c)] = 1
    start = np.array([s in ("s0", "s3") for s in suffixes]) / 2
    moves = (linked / linked.sum(0)) @ (linked / linked.sum(1, keepdims=True)).T
    want = np.linalg.solve(np.eye(len(suffixes)) - 0.5 * moves, 0.5 * start)

    links = spark.createDataFrame([*pairs, *list(pairs)[:40], ("s0", None), ("lonely", None), (None, "c1")], "suffix string, client string")
    suspects = spark.createDataFrame([("s0",), ("s3",), ("lonely",)], "suffix string")
    got = {r.suffix: r for r in related_suffixes(links, suspects).collect()}
    assert sorted(got) == suffixes
    assert np.allclose([got[s].score for s in suffixes], want, rtol=0, atol=1e-12)
    assert abs(sum(r.score for r in got.values()) - 1) < 1e-12 and got["apart"].score == got["near"].score == 0.0
    assert {s for s in got if got[s].suspect} == {"s0", "s3"}
    assert [got[s].clients for s in suffixes] == linked.sum(1).tolist()
    assert {r.score for r in related_suffixes(links, suspects.where("suffix = 'lonely'")).collect()} == {0.0}
    assert related_suffixes(links.limit(0), suspects).collect() == []
