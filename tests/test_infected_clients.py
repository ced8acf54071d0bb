"""Alias chains, random domains, clients alike and unanswered lookups over made-up packets."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from dnsstats.functions import names as N
from dnsstats.operators.aliases import alias_chains, alias_records
from dnsstats.operators.generated import generated_domains
from dnsstats.operators.similar import alike, similar_clients
from dnsstats.sources.tables import read_table

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def at(seconds):
    return START + dt.timedelta(seconds=seconds)


def test_alias_chains(spark):
    long = [(f"N{i}.", f"n{i + 1}", at(i)) for i in range(300)]
    circle = [("a", "b", at(0)), ("b", "c", at(0)), ("c", "b", at(0)), ("self", "SELF.", at(0))]
    latest = [("w", "old", at(0)), ("w", "z", at(9)), ("W.", "n298", at(9)), (None, "x", at(0)), ("x", None, at(0))]
    records = spark.createDataFrame(long + circle + latest + long[:50], "name string, target string, ts timestamp")
    found = {r.name: (r.alias, r.final_name, r.hops) for r in alias_chains(records).collect()}
    want = {f"n{i}": (f"n{i + 1}", "n300", 300 - i) for i in range(300)}
    want |= {"a": ("b", None, None), "b": ("c", None, None), "c": ("b", None, None), "self": ("self", None, None)}
    assert found == want | {"w": ("n298", "n300", 3)}
    assert alias_chains(records.limit(0)).collect() == []


def test_alias_records(spark):
    answers = ["Www.x. 300 IN CNAME cdn.y.", "cdn.y. 300 IN A 10.0.0.1", "unreadable", None]
    packets = spark.createDataFrame([(at(1), True, answers), (at(2), False, answers)], "ts timestamp, dns_qr boolean, dns_answer array<string>")
    assert [(r.name, r.target, r.ts) for r in alias_records(packets).collect()] == [("www.x.", "cdn.y.", at(1).replace(tzinfo=None))]


def test_random_domains_stand_apart_from_real_ones(spark, data_root):
    """Half of the real domains are only asked for once, so the model has not learned them."""
    packets = read_table(spark, os.path.join(data_root, "sf0.01"), "dns_packets")
    named = packets.where(~F.col("dns_qr") & F.col("src").isNotNull() & N.under_a_domain("dns_qname"))
    real = named.select(F.col("src").alias("client"), N.domain("dns_qname").alias("domain"), "ts")
    once = real.where(F.crc32(F.col("domain").cast("binary")) % 2 == 0).dropDuplicates(["domain"])
    taught = real.where(F.crc32(F.col("domain").cast("binary")) % 2 == 1)
    rng = random.Random(1)
    letters = ["abcdefghijklmnopqrstuvwxyz", "0123456789abcdef", "bcdfghjklmnpqrstvwxz0123456789"]
    made = [("bot", "".join(rng.choices(rng.choice(letters), k=rng.randint(9, 24))) + rng.choice([".com", ".org"]), at(i)) for i in range(300)]
    found = generated_domains(taught.unionByName(once).unionByName(spark.createDataFrame(made, taught.schema)))
    listed = {r.domain for r in found.collect()}
    held_out = {r.domain for r in once.collect()}
    assert len(listed & {d for _, d, _ in made}) > 0.97 * len(made)
    assert len(held_out) > 300 and len(listed & held_out) < 0.05 * len(held_out)
    assert generated_domains(taught.limit(0)).collect() == []


def test_similar_clients_against_all_pairs(spark):
    rng, sets = random.Random(6), {}
    for family in range(40):
        core = rng.sample(range(3000), 12)
        for member in range(6):
            sets[f"{family}-{member}"] = set(rng.sample(core, rng.randint(2, 12))) | set(rng.sample(range(3000), rng.randint(0, 4)))
    rows = [(c, f"d{d}.com") for c, ds in sets.items() for d in ds] + [(c, "common.com") for c in sets]
    rows += rng.sample(rows, 100) + [(None, "d1.com"), ("x", None)]
    got = {(r.client_a, r.client_b): (r.shared, r.similarity) for r in similar_clients(spark.createDataFrame(rows, "client string, domain string"), rare_share=0.1).collect()}
    clients = sorted(c for c, ds in sets.items() if len(ds) >= 3)
    want = {}
    for i, a in enumerate(clients):
        for b in clients[i + 1 :]:
            shared, either = len(sets[a] & sets[b]), len(sets[a] | sets[b])
            if shared / either >= 0.5:
                want[a, b] = (shared, pytest.approx(shared / either))
    assert len(want) > 50 and len(got) >= 0.9 * len(want)
    assert all(want[pair] == values for pair, values in got.items())


def test_pairs_of_clients_are_counted_where_they_meet(spark):
    """Only clients are shuffled, once on each side; the pairs, which can be far more, are not."""
    rows = [(f"c{i}", [1, 2, 3, 10 + i % 2], [7, 8]) for i in range(5, 65)] + [("d", [1, 2, 9, 10, 11, 12], [8]), ("e", [1, 2, 3], [9])]
    pairs = alike(spark.createDataFrame(rows, "client string, domains array<long>, bands array<long>"), 0.9)
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(band") == plan.count("Exchange") == 2
    assert pairs.count() == pairs.distinct().count() == 2 * (30 * 29 // 2)
