"""Removing word passages that occur earlier, found by fixed-block anchors.

Every document is cut into blocks of half a window's words.  Any window that two places
share covers a whole block of either document, so a place can belong to a
repeat only near a rolling window that equals a block elsewhere.  All rolling
windows are looked up among the blocks; around the hits, and only there, whole
windows are compared to find the maximal repeats and their first occurrence.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dnsstats.llm.places import (
    PLACES,
    as_bytes,
    bucket_numbers,
    buckets,
    covered,
    dealt,
    gathered,
    least_of,
    neighbours_joined,
    sent_home,
    with_runs,
)

FACTOR = np.uint64(0x9E3779B97F4A7C15)
WORDS_PER_TABLE = 1_000_000  # words whose entries a task packs together


class WordHashes(dict):
    """64-bit hashes of words; holds a bounded number of them."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 200_000:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, text: bytes | None) -> np.ndarray:
        words = (text or b"").split()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def rolling(values: np.ndarray, width: int) -> np.ndarray:
    """A hash of each ``width`` neighbouring values."""
    n = max(0, len(values) - width + 1)
    total = np.zeros(n, np.uint64)
    for j in range(width):
        total = total * FACTOR + values[j : j + n]
    total ^= total >> np.uint64(32)
    return total * FACTOR


def block_hits(docs: DataFrame, window: int) -> DataFrame:
    """Places whose next half window equals a block at another place."""
    block, n_buckets = window // 2, buckets(docs)

    def enter(source: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, ids, found, held = WordHashes(), [], [], 0
        for batch in source:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                values = rolling(hashes.of(text.as_py()), block)
                ids.append(doc_id)
                found.append(values)
                held += len(values)
                if held >= WORDS_PER_TABLE:
                    yield table(ids, found)
                    ids, found, held = [], [], 0
        if held:
            yield table(ids, found)

    def table(ids: list[int], found: list[np.ndarray]) -> pa.RecordBatch:
        sizes, values = [len(x) for x in found], np.concatenate(found)
        place = np.concatenate([np.arange(n, dtype=np.int32) for n in sizes])
        bucket = bucket_numbers(values >> np.uint64(32), n_buckets)
        return dealt(bucket, np.repeat(np.array(ids, np.int64), sizes), place, values.astype(np.uint32))

    def match(source: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc, place, value in gathered(source, np.uint32):
            anchor = place % block == 0
            blocks, times = np.unique(value[anchor], return_counts=True)
            order = np.argsort(value)  # in order, the lookups below stay in the cache
            at = np.minimum(np.searchsorted(blocks, value[order]), len(blocks) - 1)
            hit = np.zeros(len(value), bool)
            if len(blocks):
                hit[order] = (blocks[at] == value[order]) & (times[at] > anchor[order])
            yield sent_home(*neighbours_joined(doc[hit], place[hit]), n_buckets)

    entries = docs.mapInArrow(enter, PLACES)
    return entries.repartitionById(n_buckets, F.col("bucket")).mapInArrow(match, PLACES)


def later_windows(docs: DataFrame, hits: DataFrame, window: int) -> DataFrame:
    """Places where a window of words starts that also starts earlier.

    Equal windows meet in the bucket of the least block hash they cover, which
    neighbouring windows mostly share.  Each task sends the first of its equal
    windows; the others are later ones whatever the other tasks hold.
    """
    block, n_buckets = window // 2, buckets(docs)

    def enter(source: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, held, n = WordHashes(), [], 0
        for batch in source:
            for doc_id, text, starts, ends in zip(
                batch["doc_id"].to_pylist(), batch["text"], batch["starts"].to_pylist(), batch["ends"].to_pylist(), strict=True
            ):
                values = hashes.of(text.as_py())
                if len(values) < window:
                    continue
                # A window is a candidate if a hit lies wholly inside.
                early = [max(0, i - window + block) for i in starts]
                place = np.flatnonzero(covered(len(values) - window + 1, early, ends, 1))
                if len(place):
                    meet = bucket_numbers(least_of(rolling(values, block), window - block + 1)[place], n_buckets)
                    held.append((meet, np.full(len(place), doc_id, np.int64), place, rolling(values, window)[place]))
                    n += len(place)
                if n >= WORDS_PER_TABLE:
                    yield from first_of_each(held)
                    held, n = [], 0
        if held:
            yield from first_of_each(held)

    def first_of_each(held: list[tuple]) -> Iterator[pa.RecordBatch]:
        bucket, doc, place, value = (np.concatenate(column) for column in zip(*held, strict=True))
        later = repeated(doc, place, value)
        order = np.lexsort((place, doc))
        first = order[~later[order]]
        yield dealt(bucket[first], doc[first], place[first], value[first])
        # Later windows go along with value 0, in any bucket: that of their document.
        order = order[later[order]]
        own = bucket_numbers(doc[order].view(np.uint64), n_buckets)
        yield dealt(own, doc[order], place[order], np.zeros(len(order), np.uint64))

    def compare(source: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc, place, value in gathered(source, np.uint64):
            later = repeated(doc, place, value) | (value == 0)
            yield sent_home(*neighbours_joined(doc[later], place[later]), n_buckets)

    entries = with_runs(docs, hits, "inner").mapInArrow(enter, PLACES)
    return entries.repartitionById(n_buckets, F.col("bucket")).mapInArrow(compare, PLACES)


def repeated(doc: np.ndarray, place: np.ndarray, value: np.ndarray) -> np.ndarray:
    """Which entries have an equal one at an earlier place."""
    order = np.lexsort((place, doc, value))
    later = np.zeros(len(value), bool)
    same = value[order[1:]] == value[order[:-1]]
    later[order[1:]] = same
    return later


def without_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``) its words without repeated passages.

    A word goes if a window of ``window`` words covers it that also starts earlier: in a document of
    smaller id, or earlier in the same one.  Returns ``doc_id``, ``n_words``,
    ``n_removed`` and ``kept``, the remaining words joined by spaces.  Windows
    are equal if their 64-bit hashes are.  Null texts have no words.  A row
    without ``doc_id`` keeps all its words and repeats nothing; rows that share an id
    count as one document.
    """
    rows = as_bytes(docs)
    known = rows.where("doc_id is not null")
    later = later_windows(known, block_hits(known, window), window)

    def cut(source: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            out: dict[str, list] = {"n_words": [], "n_removed": [], "kept": []}
            for text, starts, ends in zip(batch["text"], batch["starts"].to_pylist(), batch["ends"].to_pylist(), strict=True):
                words, gone = (text.as_py() or b"").split(), 0
                out["n_words"].append(len(words))
                if starts:
                    keep = ~covered(len(words), starts, ends, window)
                    gone = len(words) - int(keep.sum())
                    words = [words[i] for i in np.flatnonzero(keep).tolist()]
                out["n_removed"].append(gone)
                out["kept"].append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array(v, t) for v, t in zip(out.values(), (pa.int64(), pa.int64(), pa.binary()), strict=True))],
                ["doc_id", *out],
            )

    nothing = F.lit(None).cast("array<int>")
    others = rows.where("doc_id is null").withColumns({"starts": nothing, "ends": nothing})
    table = with_runs(known, later, "left").unionByName(others)
    kept = table.mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept binary")
    return kept.withColumn("kept", F.col("kept").cast("string"))


def repeated_passage_digests(docs: DataFrame) -> DataFrame:
    """``without_repeated_passages`` with a SHA-256 of the kept words instead of the words."""
    kept = without_repeated_passages(docs)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
