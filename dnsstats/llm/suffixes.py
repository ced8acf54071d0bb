"""Removing text that occurs earlier, byte for byte, with a family of suffix arrays.

Suffixes are compared over a fixed number of bytes.  Each task keeps the
suffixes of its share of the texts in sorted arrays whose sizes double from
level to level: a new batch is sorted, scanned against every level for
suffixes that are there already, and merged with the levels of its size.

A repeat that long also repeats its anchors, positions chosen by the
text around them alone.  Anchors whose text occurs once rule out everything near
them, so only stretches around repeated anchors are sent to the task that
keeps all suffixes with the same least anchor.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dnsstats.llm.places import (
    PLACES,
    ROW,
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
INVERSE = np.uint64(pow(int(FACTOR), -1, 2**64))
BLOCK = 1 << 20  # bytes hashed at a time
POWERS = np.cumprod(np.full(BLOCK, FACTOR)) * INVERSE
INVERSE_POWERS = np.cumprod(np.full(BLOCK, INVERSE)) * FACTOR
HIGHEST = np.uint64(2**64 - 1)
BATCH, PART = 1 << 17, 1 << 13  # suffixes entered at a time; suffixes of a level compared at a time
BYTES_PER_TABLE = 2_000_000  # bytes of text whose entries a task packs together
STRETCHES = PLACES + ", text binary"
STRETCH_ROW = ROW.append(pa.field("text", pa.binary()))


def prefix_hashes(text: np.ndarray, width: int) -> np.ndarray:
    """A hash of the ``width`` bytes from each position on that has so many."""
    parts = []
    for at in range(0, max(0, len(text) - width + 1), BLOCK - width):
        sums = np.zeros(min(BLOCK, len(text) - at) + 1, np.uint64)
        block = text[at : at + BLOCK]
        np.cumsum((block.astype(np.uint64) + np.uint64(1)) * POWERS[: len(block)], out=sums[1:])
        values = (sums[width:] - sums[:-width]) * INVERSE_POWERS[: len(sums) - width]
        values ^= values >> np.uint64(32)
        parts.append((values * FACTOR)[: BLOCK - width])
    return np.concatenate(parts) if parts else np.zeros(0, np.uint64)


def anchor_width(length: int) -> int:
    return length * 2 // 5


def anchors(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash at each anchor position, and the least hash within each ``length`` bytes.

    The least of all short hashes within any ``length`` bytes is an anchor, so
    equal stretches have equal anchors.
    """
    values = prefix_hashes(text, anchor_width(length))
    width = length - anchor_width(length) + 1
    return values, least_of(values, width)


def repeated_anchors(docs: DataFrame, length: int) -> DataFrame:
    """Places of the anchors whose text occurs more than once."""
    n_buckets, width = buckets(docs), length - anchor_width(length) + 1

    def enter(source: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in source:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                data = np.frombuffer(text.as_py() or b"", np.uint8)
                if len(data) < length:
                    continue
                values, least = anchors(data, length)
                around = np.concatenate((np.full(width - 1, HIGHEST), HIGHEST - least, np.full(width - 1, HIGHEST)))
                place = np.flatnonzero(HIGHEST - least_of(around, width) == values)
                held.append((np.full(len(place), doc_id, np.int64), place, values[place]))
                n += len(data)
                if n >= BYTES_PER_TABLE:
                    yield table(held)
                    held, n = [], 0
        if held:
            yield table(held)

    def table(held: list[tuple]) -> pa.RecordBatch:
        doc, place, value = (np.concatenate(column) for column in zip(*held, strict=True))
        return dealt(bucket_numbers(value >> np.uint64(32), n_buckets), doc, place, value.astype(np.uint32))

    def match(source: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc, place, value in gathered(source, np.uint32):
            order = np.argsort(value)
            same = value[order[1:]] == value[order[:-1]]
            hit = order[np.concatenate(([False], same)) | np.concatenate((same, [False]))] if len(order) else order
            hit = hit[np.lexsort((place[hit], doc[hit]))]
            yield sent_home(doc[hit], place[hit], place[hit] + 1, n_buckets)

    entries = docs.mapInArrow(enter, PLACES)
    return entries.repartitionById(n_buckets, F.col("bucket")).mapInArrow(match, PLACES)


class SuffixArrays:
    """Suffix arrays over one ``text``, in levels whose sizes double.

    Suffixes are in the order of their first ``length`` bytes, and of those that agree in all of them only
    the first is kept.  Levels are read in parts, since a part's compared bytes take far more room than its places.
    """

    def __init__(self, text: np.ndarray, length: int) -> None:
        self.beginnings = np.lib.stride_tricks.sliding_window_view(text, length)
        self.levels: list[np.ndarray] = []

    def keys(self, places: np.ndarray) -> np.ndarray:
        """The compared bytes of the suffixes at ``places``."""
        return self.beginnings[places].view(f"S{self.beginnings.shape[1]}").ravel()

    def add(self, places: np.ndarray) -> np.ndarray:
        """Enter a batch in reading order; returns which of it occur earlier, in a level or the batch."""
        keys = self.keys(places)
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        later = np.concatenate(([False], keys[1:] == keys[:-1]))[: len(keys)]
        for level in self.levels:
            later |= self.scan(level, places[order])[1]
        new = places[order[~later]]
        while self.levels and len(self.levels[-1]) < 2 * len(new):
            level = self.levels.pop()
            new = np.insert(level, self.scan(level, new)[0], new)
        if len(new):
            self.levels.append(new)
        found = np.empty(len(places), bool)
        found[order] = later
        return found

    def scan(self, level: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each of the sorted ``places`` belongs in ``level``, and whether an equal suffix is there."""
        at, found, begin = np.full(len(places), len(level)), np.zeros(len(places), bool), 0
        for i in range(0, len(level), PART):
            part = self.keys(level[i : i + PART])
            last = self.beginnings[level[i : i + PART][-1]].tobytes()
            end = bisect_right(places, last, begin, key=lambda place: self.beginnings[place].tobytes())
            for j in range(begin, end, PART):
                own = slice(j, min(j + PART, end))
                keys = self.keys(places[own])
                near = np.searchsorted(part, keys)
                at[own], found[own] = i + near, part[near] == keys
            begin = end
        return at, found


def later_stretches(docs: DataFrame, hits: DataFrame, length: int) -> DataFrame:
    """Places where ``length`` bytes start that also start earlier."""
    n_buckets, width = buckets(docs), length - anchor_width(length) + 1

    def enter(source: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in source:
            for doc_id, text, starts in zip(batch["doc_id"].to_pylist(), batch["text"], batch["starts"], strict=True):
                data = np.frombuffer(text.as_py(), np.uint8)
                values, least = anchors(data, length)
                repeated = np.full(len(values), HIGHEST)
                at = starts.values.to_numpy()
                repeated[at] = values[at]
                inside = least_of(repeated, width) == least
                change = np.concatenate(([True], (least[1:] != least[:-1]) | (inside[1:] != inside[:-1])))
                first = np.flatnonzero(change)
                size = np.diff(first, append=len(least))
                first, size = first[inside[first]], size[inside[first]]
                if len(first):
                    held.append((bucket_numbers(least[first], n_buckets), np.full(len(first), doc_id, np.int64), first, size, data))
                    n += int(size.sum()) + length * len(size)
                if n >= BYTES_PER_TABLE:
                    yield from packed(held)
                    held, n = [], 0
        if held:
            yield from packed(held)

    def packed(held: list[tuple]) -> Iterator[pa.RecordBatch]:
        offsets = np.cumsum([0, *(len(h[4]) for h in held[:-1])])
        text = np.concatenate([h[4] for h in held])
        bucket, doc, first, size = (np.concatenate([h[i] for h in held]) for i in range(4))
        start = first + np.repeat(offsets, [len(h[2]) for h in held])
        later = later_copies(doc, first, size, spans(text, start, size + length - 1), length)
        # A stretch that this task has seen before is a repeat in any case: it goes without its text.
        order = np.lexsort((first, doc))
        bucket, doc, first, size, start, later = (x[order] for x in (bucket, doc, first, size, start, later))
        rows = dealt(bucket, doc, first, (size * 2 + later).astype(np.uint32))
        order = np.argsort(bucket, kind="stable")
        order = order[~later[order]]
        texts = [
            spans(text, start[own], size[own] + length - 1).tobytes()
            for own in (order[bucket[order] == b] for b in rows["bucket"].to_numpy())
        ]
        yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(texts, pa.binary())], schema=STRETCH_ROW)

    def compare(source: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(source)
        texts = [np.frombuffer(x.as_py(), np.uint8) for batch in batches for x in batch["text"]]
        for (doc, first, entry), text in stretches(batches, texts):
            size, known = entry >> 1, (entry & 1).astype(bool)
            start = np.zeros(len(doc), np.int64)
            start[~known] = np.cumsum(size[~known] + length - 1) - (size[~known] + length - 1)
            found = [(doc[known], first[known], first[known] + size[known])]
            own = np.flatnonzero(~known)
            copies = later_copies(doc[own], first[own], size[own], text, length)
            again = own[copies]
            found.append((doc[again], first[again], first[again] + size[again]))
            own = own[~copies]
            own = own[np.lexsort((first[own], doc[own]))]
            if len(own):
                family, ends = SuffixArrays(text, length), np.cumsum(size[own])
                for at in range(0, int(ends[-1]), BATCH):
                    number = np.arange(at, min(at + BATCH, int(ends[-1])))
                    stretch = np.searchsorted(ends, number, "right")
                    offset, stretch = number - (ends[stretch] - size[own[stretch]]), own[stretch]
                    later = family.add(start[stretch] + offset)
                    found.append(neighbours_joined(doc[stretch[later]], (first[stretch] + offset)[later]))
            doc, first, end = (np.concatenate(column).astype(np.int64) for column in zip(*found, strict=True))
            order = np.lexsort((first, doc))
            yield sent_home(doc[order], first[order], end[order], n_buckets)

    entries = with_runs(docs, hits, "inner").mapInArrow(enter, STRETCHES)
    return entries.repartitionById(n_buckets, F.col("bucket")).mapInArrow(compare, PLACES)


def stretches(batches: list[pa.RecordBatch], texts: list[np.ndarray]) -> Iterator[tuple[tuple, np.ndarray]]:
    """Each bucket's stretches (document, start, entry) with their texts one after another."""
    numbers = np.concatenate([b["bucket"].to_numpy() for b in batches]) if batches else np.zeros(0, np.int32)
    table = pa.Table.from_batches(batches, STRETCH_ROW).drop_columns("text")
    for bucket in np.unique(numbers):
        rows = np.flatnonzero(numbers == bucket)
        (found,) = gathered(table.take(pa.array(rows)).to_batches(), np.uint32)
        doc, first, entry = found
        yield (doc, first.astype(np.int64), entry.astype(np.int64)), np.concatenate([texts[i] for i in rows])


def spans_index(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of each span, one span after another."""
    before = np.cumsum(size) - size
    return np.arange(int(size.sum())) + np.repeat(start - before, size)


def spans(text: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    return text[spans_index(start, size)]


def later_copies(doc: np.ndarray, first: np.ndarray, size: np.ndarray, text: np.ndarray, length: int) -> np.ndarray:
    """Which stretches equal an earlier one as a whole; ``text`` holds them one after another."""
    later = np.zeros(len(doc), bool)
    if not len(doc):
        return later
    sizes = size + length - 1
    ends, parts = np.cumsum(sizes), []
    # Hashed in parts: the numbers take many times the room of the text.
    for own in np.split(np.arange(len(doc)), np.searchsorted(ends, np.arange(BLOCK, ends[-1], BLOCK))):
        if len(own):
            begin = ends[own] - sizes[own] - (ends[own[0]] - sizes[own[0]])
            places = spans_index(np.zeros(len(own), np.int64), sizes[own])
            weights = POWERS[places % BLOCK] + places.astype(np.uint64) // np.uint64(BLOCK)
            data = text[ends[own[0]] - sizes[own[0]] : ends[own[-1]]]
            parts.append(np.add.reduceat((data.astype(np.uint64) + np.uint64(1)) * weights, begin))
    value = np.concatenate(parts) + sizes.astype(np.uint64)
    order = np.lexsort((first, doc, value))
    begin = ends - sizes
    same = np.flatnonzero((value[order[1:]] == value[order[:-1]]) & (sizes[order[1:]] == sizes[order[:-1]]))
    # Equal hashes only propose a copy; the bytes decide.
    for own in np.split(same, np.searchsorted(np.cumsum(sizes[order[same]]), np.arange(BLOCK, sizes[order[same]].sum(), BLOCK))):
        if len(own):
            copy, source = order[own + 1], order[own]
            equal = spans(text, begin[copy], sizes[copy]) == spans(text, begin[source], sizes[source])
            later[copy] = np.logical_and.reduceat(equal, np.cumsum(sizes[copy]) - sizes[copy])
    return later


def without_repeated_text(docs: DataFrame, length: int = 100) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``) its bytes without repeated text.

    A byte goes if ``length`` bytes cover it that also start earlier: in a
    document of smaller id, or earlier in the same one.  Returns ``doc_id``,
    ``n_bytes``, ``n_removed``, ``n_spans`` (gaps) and ``kept``, the remaining bytes, which need
    not be valid UTF-8.  Hashes only select what is compared; equality is that of the bytes.  A
    null text is empty.  A row without ``doc_id`` stays whole and repeats
    nothing; rows that share an id count as one document.
    """
    rows = as_bytes(docs)
    known = rows.where("doc_id is not null")
    later = later_stretches(known, repeated_anchors(known, length), length)

    def cut(source: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            out: dict[str, list] = {"n_bytes": [], "n_removed": [], "n_spans": [], "kept": []}
            for text, starts, ends in zip(batch["text"], batch["starts"], batch["ends"], strict=True):
                text = text.as_py() or b""
                removed = gaps = 0
                out["n_bytes"].append(len(text))
                if starts.is_valid:
                    gone = covered(len(text), starts.values.to_numpy(), ends.values.to_numpy(), length)
                    removed = int(gone.sum())
                    gaps = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                    text = np.frombuffer(text, np.uint8)[~gone].tobytes()
                out["n_removed"].append(removed)
                out["n_spans"].append(gaps)
                out["kept"].append(text)
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            columns = [pa.array(values, kind) for values, kind in zip(out.values(), kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], ["doc_id", *out])

    nothing = F.lit(None).cast("array<int>")
    others = rows.where("doc_id is null").withColumns({"starts": nothing, "ends": nothing})
    table = with_runs(known, later, "left").unionByName(others)
    return table.mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeated_text_digests(docs: DataFrame) -> DataFrame:
    """``without_repeated_text`` with a SHA-256 of the kept bytes instead of the bytes."""
    kept = without_repeated_text(docs)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
