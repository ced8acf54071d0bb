"""Compact tables of places in documents, dealt to tasks by content.

Finding repeats means sending an entry for every place of every text to the
task that sees all places of equal content.  An entry per table row would
take many times the size of the texts, so a row holds all entries of one
task's documents for one bucket: document ids with their number of entries,
the entries' positions as differences, and their values, each byte by byte so
that shuffle compression finds the zeros.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PLACES = "bucket int, docs binary, counts binary, places binary, entries binary"
ROW = pa.schema(
    [("bucket", pa.int32()), *((name, pa.binary()) for name in ("docs", "counts", "places", "entries"))]
)
RUNS = "doc_id long, starts array<int>, ends array<int>"


def buckets(docs: DataFrame) -> int:
    """Buckets for one exchange: the session's number of shuffle partitions."""
    return int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def as_bytes(docs: DataFrame) -> DataFrame:
    """``doc_id`` (long) and ``text`` (UTF-8 bytes).

    An id that is long already is passed on as it is: a cast, even one without effect, would keep
    Spark from shuffling the texts once for all steps that need them.
    """
    doc_id = "doc_id" if dict(docs.dtypes)["doc_id"] == "bigint" else F.col("doc_id").cast("long").alias("doc_id")
    return docs.select(doc_id, F.col("text").cast("binary").alias("text"))


def by_byte(values: np.ndarray) -> bytes:
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T).tobytes()


def from_bytes(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()


def dealt(bucket: np.ndarray, doc: np.ndarray, place: np.ndarray, entry: np.ndarray) -> pa.RecordBatch:
    """One row per bucket for entries that are in order of document and place."""
    order = np.argsort(bucket, kind="stable")
    bucket, doc, place, entry = bucket[order], doc[order], place[order], entry[order]
    bounds = np.flatnonzero(np.concatenate(([True], bucket[1:] != bucket[:-1], [True]))) if len(bucket) else [0]
    rows: list[list] = [[], [], [], [], []]
    for i, j in zip(bounds[:-1], bounds[1:], strict=True):
        own = doc[i:j]
        starts = np.flatnonzero(np.concatenate(([True], own[1:] != own[:-1])))
        rows[0].append(int(bucket[i]))
        rows[1].append(by_byte(np.diff(own[starts], prepend=0)))
        rows[2].append(by_byte(np.diff(starts, append=j - i).astype(np.uint32)))
        rows[3].append(by_byte(np.diff(place[i:j].astype(np.int32), prepend=np.int32(0))))
        rows[4].append(by_byte(entry[i:j]))
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(rows, ROW, strict=True)], schema=ROW)


def gathered(source: Iterable[pa.RecordBatch], kind: type) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The documents, places and entries of each bucket among a task's rows."""
    held: dict[int, list] = {}
    for batch in source:
        for bucket, docs, counts, places, entries in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            doc = np.repeat(np.cumsum(from_bytes(docs, np.int64)), from_bytes(counts, np.uint32))
            place = np.cumsum(from_bytes(places, np.int32), dtype=np.int32)
            held.setdefault(bucket, []).append((doc, place, from_bytes(entries, kind)))
    while held:
        _, parts = held.popitem()
        yield tuple(np.concatenate(column) for column in zip(*parts, strict=True))


def neighbours_joined(doc: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The runs [start, end) of neighbouring places, as documents, starts and ends."""
    order = np.lexsort((place, doc))
    doc, place = doc[order], place[order]
    first = np.concatenate(([True], (doc[1:] != doc[:-1]) | (place[1:] != place[:-1] + 1)))[: len(doc)]
    last = np.concatenate((first[1:], [True]))[: len(doc)]
    return doc[first], place[first], place[last] + 1


def sent_home(doc: np.ndarray, start: np.ndarray, end: np.ndarray, n_buckets: int) -> pa.RecordBatch:
    """Runs, in order of document and start, dealt to their documents' buckets."""
    return dealt(bucket_numbers(doc.view(np.uint64), n_buckets), doc, start, (end - start).astype(np.uint32))


def bucket_numbers(values: np.ndarray, n_buckets: int) -> np.ndarray:
    """The bucket of each value, in the smallest type, which sorts fastest."""
    return (values % np.uint64(n_buckets)).astype(np.uint16 if n_buckets < 2**16 else np.uint32)


def with_runs(docs: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) with the ``starts`` and ``ends`` of each document's runs.

    ``found`` holds the runs that tasks have sent home.
    """

    def collect(source: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc, start, size in gathered(source, np.uint32):
            order = np.lexsort((start, doc))
            doc, start, size = doc[order], start[order], size[order]
            first = np.flatnonzero(np.concatenate(([True], doc[1:] != doc[:-1])))[: len(doc)]
            offsets = pa.array(np.append(first, len(doc)), pa.int32())
            lists = [pa.ListArray.from_arrays(offsets, pa.array(x.astype(np.int32))) for x in (start, start + size)]
            yield pa.RecordBatch.from_arrays([pa.array(doc[first], pa.int64()), *lists], ["doc_id", "starts", "ends"])

    home = found.repartitionById(buckets(docs), F.col("bucket")).mapInArrow(collect, RUNS)
    return docs.join(home, "doc_id", how)


def covered(n: int, starts: list[int], ends: list[int], width: int) -> np.ndarray:
    """Which of ``n`` units are covered by windows of ``width`` that start in the runs."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, np.minimum(starts, n), 1)
    np.add.at(change, np.minimum(np.asarray(ends) + width - 1, n), -1)
    return np.cumsum(change[:-1]) > 0


def least_of(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values
