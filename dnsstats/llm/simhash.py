"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint sums up all word shingles of a text in 64 bits; texts that
share most shingles differ in few bits.  Fingerprints within a few bits of
each other are found without comparing all pairs: each 32-bit half is
entered under every value in the small Hamming ball around it, and
fingerprints that meet under a value are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dnsstats.llm.components import connected
from dnsstats.llm.tables import by_sorting, matched, saved

FURTHEST = 5  # bits apart at which two fingerprints must still meet: 2 in one half or 2 in the other


def fingerprint(text: bytes | None, shingle: int = 4) -> int:
    """The SimHash of a UTF-8 text: bit i is set if over half of the shingles' hashes have it set.

    Words are runs without ASCII white space, A-Z lower-cased; a text of fewer words than
    a shingle is one shingle, and one without words has fingerprint 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = min(shingle, len(words)) - 1
    spans = zip(starts[: len(words) - last].tolist(), ends[last:].tolist(), strict=True)
    n = len(words) - last
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[i:j], 42) for i, j in spans), np.uint64, n)
    counts = np.zeros(64, np.int64)
    for block in range(0, n, 65_280):  # 256 x 255 rows: sums of up to 255 bits fit a byte
        bits = np.unpackbits(hashes[block : block + 65_280].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        whole = len(bits) // 255 * 255
        counts += bits[:whole].reshape(-1, 255, 64).sum(axis=1, dtype=np.uint8).sum(axis=0, dtype=np.int64)
        counts += bits[whole:].sum(axis=0, dtype=np.uint8)
    return int(np.packbits(counts * 2 > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """``doc_id`` and the ``fingerprint`` (as a signed long) of each row's whole text."""

    def batches(source: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            found = np.array([fingerprint(x.as_py(), shingle) for x in batch["text"]], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found)], ["doc_id", "fingerprint"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(batches, "doc_id long, fingerprint long")


def close_in_group(prints: np.ndarray, nodes: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Edges that connect all fingerprints of a group that are linked within it.

    Each fingerprint is compared once with those not reached yet, so a dense
    group costs few comparisons and gives one edge per member.
    """
    left = np.arange(len(prints))
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            near = np.bitwise_count(prints[left] ^ prints[at]) <= distance
            found = left[near]
            if len(found):
                yield np.full(len(found), nodes[at]), nodes[found]
                reached.extend(found.tolist())
                left = left[~near]


def linked(units: DataFrame, distance: int) -> DataFrame:
    """Edges (``a``, ``b``) that connect the ``node`` numbers of all fingerprints within ``distance`` bits."""
    if distance > FURTHEST:
        raise ValueError(f"at most {FURTHEST} bits apart")
    halves = F.array(F.col("fingerprint").bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned("fingerprint", 32))
    flips = F.array(F.lit(0).cast("long"), *[F.lit(1 << i).cast("long") for i in range(32)])
    entries = units.select(
        "fingerprint", "node", F.posexplode(halves).alias("half", "value")
    ).select("fingerprint", "node", "half", "value", F.explode(flips).alias("flip"))
    key = F.col("value").bitwiseXOR(F.col("flip")) * 2 + F.col("half")

    def edges(source: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(source, ENTRY)
        keys = table["key"].to_numpy()
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        prints, nodes = table["fingerprint"].to_numpy()[order].view(np.uint64), table["node"].to_numpy()[order]
        bounds = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1], [True]))) if len(keys) else np.zeros(1, int)
        sizes, found = np.diff(bounds), []
        pairs = bounds[:-1][sizes == 2]
        pairs = pairs[np.bitwise_count(prints[pairs] ^ prints[pairs + 1]) <= distance]
        found.append((nodes[pairs], nodes[pairs + 1]))
        for i in np.flatnonzero(sizes > 2):
            at = slice(bounds[i], bounds[i + 1])
            found.extend(close_in_group(prints[at], nodes[at], distance))
        both = np.unique(np.stack([np.concatenate(x) for x in zip(*found, strict=True)]), axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(both[0]), pa.array(both[1])], ["a", "b"])

    dealt = entries.select(key.alias("key"), "fingerprint", "node").repartition("key")
    return dealt.mapInArrow(edges, "a long, b long").distinct()


ENTRY = pa.schema([("key", pa.int64()), ("fingerprint", pa.int64()), ("node", pa.int64())])


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of each row.

    The component is the smallest ``doc_id`` reachable over links between
    fingerprints at most ``distance`` bits apart, the row's own included.
    Equal fingerprints (empty and null texts share 0) are one node of the
    graph, so copies make no links of their own.  A row without ``doc_id``
    links nothing and has no component.
    """
    prints = saved(fingerprints(docs, shingle), "fingerprints")
    known = prints.where("doc_id is not null")
    units = saved(known.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "fingerprint-classes")
    groups = connected(linked(units, distance))
    classes = units.join(groups, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    table = matched(prints, saved(classes, "components"), ["fingerprint"])
    return table.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"),
    )


def keep_one_of_each(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """``docs`` without the near copies: of each component the smallest ``doc_id`` stays.

    Rows that share a ``doc_id`` are one document and stay together; rows without one stay.
    """
    found = near_duplicates(docs, shingle, distance)
    copies = saved(found.where("doc_id <> component_id").select("doc_id").distinct(), "near-copies")
    return docs.join(by_sorting(copies), "doc_id", "left_anti").select(docs.columns)
