"""The Merkle tree and the prefix tree against plain versions of themselves."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from dnsstats.llm import merkle, ordering, prefixes


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


# --- Numbering -----------------------------------------------------------------------


def test_numbers_and_running_values_in_groups_of_any_size(spark):
    rows = [("big", i % 700) for i in range(2000)] + [("small", 1), (None, 5), (None, None)]
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame(rows, "g string, v long").repartition(7)
    got = ordering.numbered(table, "g", ["v"], {"mix": F.coalesce("v", F.lit(0)) * 8 + F.col("place") % 8}).collect()
    for group in ("big", "small", None):
        values = sorted((v for g, v in rows if g == group), key=lambda v: (v is not None, v))
        found = sorted((r for r in got if r.g == group), key=lambda r: r.place)
        assert [(r.v, r.place, r.group_size) for r in found] == [(v, i, len(values)) for i, v in enumerate(values)]
        mix = 0
        for i, row in enumerate(found):
            mix ^= (row.v or 0) * 8 + i % 8
            assert row.mix == mix


# --- Merkle tree -----------------------------------------------------------------------


def plain_versions(rows, fan):
    """Per key: subroot, root, shared nodes, root of the version."""
    def build(nodes):
        levels = [nodes]
        while len(levels[-1]) > 1:
            levels.append([digest(*levels[-1][i : i + fan]) for i in range(0, len(levels[-1]), fan)])
        return levels

    def steps(levels, at):
        for nodes in levels[:-1]:
            first = at // fan * fan
            yield "".join(nodes[first:at]), "".join(nodes[at + 1 : first + fan])
            at //= fan

    sources = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        sources.setdefault(row[1], []).append(row)
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = [build([r[2] for r in sources[s]]) for s in names]
    upper, found = build([t[-1][0] for t in trees]), {}
    for i, (name, tree) in enumerate(zip(names, trees)):
        for j, (key, _, _, node) in enumerate(sources[name]):
            way = [*steps(tree, j), *steps(upper, i)]
            for before, after in way:
                node = digest(before, node, after)
            found[key] = (tree[-1][0], upper[-1][0], way, node)
    return found


@pytest.mark.parametrize("fan, levels", [(16, 3), (2, 2), (3, 1)])
def test_versions_of_changed_leaves(spark, monkeypatch, fan, levels):
    monkeypatch.setattr(merkle, "FAN", fan)
    monkeypatch.setattr(merkle, "LEVELS", levels)
    monkeypatch.setattr(merkle, "BLOCK", fan**levels)
    sizes = {"hot": 150, "": 1, None: 17, "é": 2, "z": 16, "=": 5}
    rows = [(source, size) for source, size in sizes.items() for _ in range(size)]
    rows = [(i * 3 if i else None, s, digest(str(i)), digest(str(i if i % 4 else -i))) for i, (s, _) in enumerate(rows)]
    table = spark.createDataFrame(rows, "doc_id long, source string, leaf string, presented string").repartition(5)
    got = {r.doc_id: r for r in merkle.versions(table).collect()}
    want = plain_versions(rows, fan)
    assert set(got) == set(want)
    for key, (subroot, root, way, folded) in want.items():
        row = got[key]
        assert (row.subroot, row.root, [tuple(s) for s in row.steps], row.copied[-1]) == (subroot, root, way, folded)
        assert len(row.copied) == len(way) + 1 and (row.copied[-1] == root) == (row.leaf == row.presented)


def test_manifest_of_odd_rows(spark):
    schema = "doc_id long, text string, lang string, source string, n_chars long, leaf string"
    rows = [(1, "Ab", None, "s", 2, "x"), (2, None, "de", None, None, "x"), (3, "", "", "s", 0, "x"), (4, "é" * 300_000, "fr", "s", 1, "x")]
    docs = spark.createDataFrame(rows, schema)
    got = {r.doc_id: r for r in merkle.tamper_report(docs, F.lower("text")).collect()}
    assert got[1].leaf == digest("1:1", "1:s", "-", "1:2", "2:Ab")
    assert got[2].leaf == digest("1:2", "-", "2:de", "-", "-") == got[2].subroot
    assert [got[i].verified for i in (1, 2, 3, 4)] == [False, True, True, True]
    one = merkle.tamper_report(docs.where("doc_id = 2"), F.col("text")).first()
    assert one.root == one.leaf == one.folded_root and one.proof_sha256 == digest("")
    assert merkle.tamper_report(docs.limit(0), F.col("text")).collect() == []


# --- Prefix tree -----------------------------------------------------------------------


def plain_prefix_tree(conversations):
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    children, leaves, saved = ({node: 0 for node in members} for _ in range(3))
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, convs in members.items():
        own = (len(convs) - 1) * len(node[-1][1].encode()) if node else 0
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += children[node] == 0
            saved[node[:depth]] += own
    rows = []
    for node, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        rows.append((min(convs), len(node), parent, len(convs), children[node], leaves[node], saved[node], digest(ends)))
    return rows


@pytest.mark.parametrize("band, piece", [(16, 4096), (2, 3)])
def test_prefix_tree(spark, monkeypatch, band, piece):
    """Made-up conversations: common beginnings, repeats, one of 80 turns, one without any."""
    monkeypatch.setattr(prefixes, "BAND", band)
    monkeypatch.setattr(prefixes, "PIECE", piece)
    rng, sides = random.Random(3), ["user", "assistant"]
    conversations = {i: [(sides[d % 2], rng.choice(["yes", "nö", ""])) for d in range(rng.randint(1, 9))] for i in range(60)}
    conversations |= {100 + i: [("user", "hello"), ("assistant", "hi")] for i in range(25)}
    conversations |= {200: [("user", str(d)) for d in range(80)], 201: [("user", str(d)) for d in range(50)], 202: []}
    rows = [(c, d * 2, role, text or rng.choice([None, ""]), "x") for c, turns in conversations.items() for d, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, node string").repartition(4)
    every = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = [tuple(r) for r in prefixes.prefix_tree(turns, every).collect()]

    def in_order(rows):
        return sorted(rows, key=lambda r: [x if x is not None else -1 for x in r])

    assert in_order(got) == in_order(plain_prefix_tree(conversations))


def test_prefix_tree_without_turns(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    every = spark.createDataFrame([(4,), (3,)], "conv_id long")
    assert [tuple(r) for r in prefixes.prefix_tree(turns, every).collect()] == [(3, 0, None, 2, 0, 1, 0, digest("3,4"))]
    assert prefixes.prefix_tree(turns, every.limit(0)).collect() == []
