"""Scoring texts with a log-bilinear neural language model.

The model weighs vectors of the tokens before a token into one vector, which
decides at each fork of a binary tree of all words which way the next word
lies.  Frequent words have short paths (a Huffman tree), so a token costs
some ten forks, however many words there are.  Every word that occurs often
enough to learn from has a vector and a leaf of its own; rarer words share
those of words that end alike.  Parts of the training documents are learned
from side by side, and the results are averaged.  Token counts are exact and
cover all training documents.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dnsstats.llm.tables import saved

END = b"\n"  # the token after the last word; no word holds a line break
LEAST_SEEN = 20  # a word needs so many training tokens for a vector of its own
CLASSES = 128  # classes of rarer words that end alike
CONTEXT, SIZE = 4, 16  # tokens looked back; numbers in a vector
KNOWN_WORDS = 2**19  # at most so many frequent words, which every task holds; others are looked up by a join
UNSEEN = 0.1  # added to every count
BATCH = 2048  # tokens handled at once
CROWN = 64  # forks computed for all tokens at once; results do not depend on it


def tokens(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text (runs without ASCII white space), A-Z lower-cased, and the end."""
    return [*(text or b"").lower().split(), END]


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a tenth of all, by checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 10 == 0, F.lit(False))


def as_bytes(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))


def count_tokens(docs: DataFrame) -> DataFrame:
    """``word`` and ``n`` for every token of the documents."""

    def batches(source: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in source:
            for text in batch["text"]:
                counts.update(tokens(text.as_py()))
                if len(counts) > 300_000:
                    yield counted(counts)
                    counts = Counter()
        yield counted(counts)

    def counted(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["word", "n"]
        )

    return docs.select("text").mapInArrow(batches, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def least_frequent(counts: DataFrame, most: int) -> int:
    """A count that at most ``most`` words reach.

    It comes from a histogram of fixed size, so no task has to rank the words.
    """
    step = F.floor(F.log2("n") * 16)  # each step's counts are up to 4.4% apart
    steps = counts.groupBy(step.alias("step")).agg(F.count("*").alias("words"), F.min("n").alias("least"))
    least, held = 2**63 - 1, 0
    for row in steps.orderBy(F.desc("step")).collect():
        held += row["words"]
        if held > most:
            break
        least = row["least"]
    return least


class Places(dict):
    """The place of each known word; other words get -1 less the class of their ending."""

    def __missing__(self, word: bytes) -> int:
        return -1 - zlib.crc32(word[-2:]) % CLASSES


def tree(shares: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The Huffman tree of leaves with these shares.

    Leaves have the numbers 0 to n - 1, forks n + 1 to 2n - 1, the most
    frequent last.  Returns the fork above each (2n above the last), the side
    it lies on (1 or -1), and each fork's log-odds of side 1.
    """
    n = len(shares)
    order = np.argsort(shares, kind="stable")
    weights = [*shares[order].tolist(), 0.0]
    names = [*order.tolist(), n]
    above, side, odds = np.full(2 * n, 2 * n), np.ones(2 * n, np.float32), np.zeros(2 * n, np.float32)
    leaf, fork = 0, n + 1  # the lightest leaf and fork without a fork above
    for new in range(n + 1, 2 * n):
        pair = []
        for _ in range(2):
            if leaf < n and (fork >= new or weights[leaf] <= weights[fork]):
                pair.append(leaf)
                leaf += 1
            else:
                pair.append(fork)
                fork += 1
        a, b = pair
        weights.append(weights[a] + weights[b])
        names.append(new)
        above[names[a]] = above[names[b]] = new
        side[names[a]] = -1
        odds[new] = np.log(weights[b] / weights[a])
    return above, side, odds


def crown(above: np.ndarray, side: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``CROWN`` most frequent forks, which nearly every path ends in.

    Returns the number of forks between each leaf and the crown, the branch by
    which it reaches the crown, and for each branch its side at every fork of
    the crown (0 where it does not pass).
    """
    n = len(above) // 2
    low = 2 * n - min(CROWN, n - 1)
    at, depth = np.arange(n), np.zeros(n, np.int16)
    while (below := above[at] < low).any():
        at = np.where(below, above[at], at)
        depth += below
    at, branch = np.unique(at, return_inverse=True)
    sides = np.zeros((len(at), 2 * n - low), np.float32)
    rows = np.arange(len(at))
    while len(rows := rows[above[at] < 2 * n]):
        at = at[above[at] < 2 * n]
        sides[rows, above[at] - low] = side[at]
        at = above[at]
    return depth, branch, sides


@dataclass
class Model:
    """The tree of words and one row of ``numbers`` for each leaf, the start of a text, each fork and each place looked back.

    A leaf's row is its word's vector among the tokens before another; the
    last number of a fork's row is its own tendency.  Forks of the crown are
    computed for all tokens at once, as products of matrices.
    """

    above: np.ndarray
    side: np.ndarray
    depth: np.ndarray
    branch: np.ndarray
    sides: np.ndarray
    numbers: np.ndarray

    @classmethod
    def unpack(cls, parts: tuple[np.ndarray, ...]) -> Model:
        *fixed, numbers = parts
        return cls(*fixed, numbers.copy())

    @property
    def crown(self) -> np.ndarray:
        end = len(self.above)
        return self.numbers[end - self.sides.shape[1] : end]

    def by_depth(self, ids: np.ndarray) -> np.ndarray:
        return np.argsort(-self.depth[ids], kind="stable")

    def forks(self, ids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The forks from leaves up to the crown, with the leaf's side; ``ids`` come deepest first, and the last end first."""
        deeper = len(ids) - np.cumsum(np.bincount(self.depth[ids]))
        at = ids
        for n in deeper.tolist():
            if not n:
                return
            at = at[:n]
            side, at = self.side.take(at), self.above.take(at)
            yield at, side

    def inputs(self, line: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The vectors of a line of tokens, and for each but the first ``CONTEXT`` the weighted sum of those before it.

        A 1 follows each sum, for the fork's own tendency.
        """
        vectors = self.numbers.take(line, axis=0)
        total = sum(v * w for v, w in zip(looked_back(vectors), self.numbers[-CONTEXT:], strict=True))
        total[:, SIZE] = 1
        return vectors, total

    def log_probabilities(self, ids: np.ndarray, begins: np.ndarray | None = None) -> np.ndarray:
        """The natural log-probability of each token's leaf; those of all leaves add up to one."""
        found = np.zeros(len(ids), np.float32)
        passed = np.argsort(self.sides == 0, axis=1, kind="stable")[:, : np.count_nonzero(self.sides, axis=1).max()]
        sides = np.take_along_axis(self.sides, passed, axis=1)
        for at, line, places in lines(ids, np.zeros(1, int) if begins is None else begins, len(self.depth)):
            own = ids[at : at + len(places)]
            order = self.by_depth(own)
            vectors = self.inputs(line)[1].take(places[order], axis=0)
            branch = self.branch.take(own[order])
            side = sides.take(branch, axis=0)
            score = side * np.take_along_axis(vectors @ self.crown.T, passed.take(branch, axis=0), axis=1)
            total = -np.einsum("nd,nd->n", np.log1p(np.exp(-np.maximum(score, -80))), np.abs(side))
            for forks, side in self.forks(own[order]):
                n = len(forks)
                score = side * np.einsum("nd,nd->n", vectors[:n], self.numbers.take(forks, axis=0))
                total[:n] -= np.log1p(np.exp(-np.maximum(score, -80)))
            found[at + order] = total
        return found


def looked_back(rows: np.ndarray) -> list[np.ndarray]:
    """For all rows but the first ``CONTEXT``, the rows one before, two before and so on."""
    return [rows[CONTEXT - j : len(rows) - j] for j in range(1, CONTEXT + 1)]


def lines(ids: np.ndarray, begins: np.ndarray, start: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The tokens of texts, ``BATCH`` at a time, as lines in which ``CONTEXT`` times ``start`` stands before each text.

    Yields the number of the first token, the line from ``CONTEXT`` places
    before it, and where each token stands, counted from the first.
    """
    sizes = np.diff(begins, append=len(ids))
    places = np.arange(len(ids)) + np.repeat(CONTEXT * np.arange(1, len(begins) + 1), sizes)
    line = np.full(len(ids) + CONTEXT * len(begins), start, ids.dtype)
    line[places] = ids
    for at in range(0, len(ids), BATCH):
        own = places[at : at + BATCH]
        yield at, line[own[0] - CONTEXT : own[-1] + 1], own - own[0]


def start_model(shares: np.ndarray) -> tuple[np.ndarray, ...]:
    """A model that predicts each leaf by its share of all tokens."""
    above, side, odds = tree(shares)
    n = len(shares)
    numbers = np.zeros((2 * n + CONTEXT, SIZE + 1), np.float32)
    numbers[: n + 1, :SIZE] = np.random.default_rng(7).normal(0, 0.1, (n + 1, SIZE))
    numbers[n + 1 : 2 * n, SIZE] = odds[n + 1 :]
    numbers[2 * n :] = 1 / CONTEXT
    return above, side, *crown(above, side), numbers


def wrong(scores: np.ndarray, sides: np.ndarray) -> np.ndarray:
    """The chances that forks with these log-odds of side 1 give the other side, with the sign of the true one; 0 for side 0."""
    scores *= 0.5
    np.tanh(scores, out=scores)
    scores *= sides
    np.subtract(1, scores, out=scores)
    scores *= sides
    scores *= 0.5
    return scores


class Trainer:
    """Gradient steps with per-parameter step sizes (AdaGrad)."""

    def __init__(self, parts: tuple[np.ndarray, ...], rate: float = 0.1):
        self.model, self.rate = Model.unpack(parts), rate
        rows = len(self.model.numbers)
        self.squares = np.full(self.model.numbers.shape, 1e-3, np.float32)
        self.uses = np.zeros(rows)  # tokens that each row learned from
        self.place = np.zeros(rows, np.int64)

    def learn(self, ids: np.ndarray, line: np.ndarray, places: np.ndarray) -> None:
        """One step towards the sides on which the true next words lie; ``line`` and ``places`` are as from ``lines``."""
        m = self.model
        order = m.by_depth(ids)
        ids, places = ids[order], places[order]
        vectors, sums = m.inputs(line)
        total = sums.take(places, axis=0)
        sides = m.sides.take(m.branch.take(ids), axis=0)
        miss = wrong(total @ m.crown.T, sides)
        up, crown_steps = miss @ m.crown, miss.T @ total
        rows, tokens, misses = [line], [order[:0]], [total[:0, 0]]
        for forks, side in m.forks(ids):
            n = len(forks)
            there = m.numbers.take(forks, axis=0)
            miss = wrong(np.einsum("nd,nd->n", total[:n], there), side)
            there *= miss[:, None]
            up[:n] += there
            rows.append(forks)
            tokens.append(np.arange(n))
            misses.append(miss)
        up[:, SIZE] = 0
        ups, back = np.zeros_like(sums), np.zeros_like(vectors)
        ups[places] = up
        uses, real = np.zeros(len(line)), np.zeros(len(sums))
        real[places] = 1
        for rows_back, uses_back, weights in zip(looked_back(back), looked_back(uses), m.numbers[-CONTEXT:], strict=True):
            rows_back += ups * weights
            uses_back += real
        weight_steps = np.stack([np.einsum("nd,nd->d", v, ups) for v in looked_back(vectors)]) / len(ids)
        token, miss = np.concatenate(tokens), np.concatenate(misses, dtype=float)
        columns = zip(back.T, total.astype(float).T.copy(), strict=True)
        steps = (np.concatenate((b, t.take(token) * miss)) for b, t in columns)
        self.add_up(np.concatenate(rows), steps, uses)
        end = len(m.above)
        self.move(np.arange(end - len(crown_steps), end), crown_steps, np.abs(sides).sum(axis=0))
        self.move(np.arange(end, end + CONTEXT), weight_steps, 1)

    def add_up(self, rows: np.ndarray, steps: Iterable[np.ndarray], uses: np.ndarray) -> None:
        """Moves each row by the sum of its steps, given by column; steps beyond those in ``uses`` come from one token each."""
        numbers = np.arange(len(rows))
        self.place[rows] = numbers
        hit = rows[self.place.take(rows) == numbers]  # each row once
        self.place[hit] = numbers[: len(hit)]
        places = self.place.take(rows)
        step = np.empty((len(hit), SIZE + 1), np.float32)
        for i, column in enumerate(steps):
            step[:, i] = np.bincount(places, column, len(hit))
        counts = np.ones(len(rows))
        counts[: len(uses)] = uses
        self.move(hit, step, np.bincount(places, counts, len(hit)))

    def move(self, rows: np.ndarray, step: np.ndarray, uses: np.ndarray | int) -> None:
        """Moves different rows by one step each."""
        self.uses[rows] += uses
        squares = self.squares.take(rows, axis=0)
        squares += step * step
        self.squares[rows] = squares
        step *= self.rate
        step /= np.sqrt(squares, out=squares)
        step += self.model.numbers.take(rows, axis=0)
        self.model.numbers[rows] = step


def pieces(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The leaves of whole texts, some at a time: the tokens, and where each text begins."""
    texts, size = [], 0
    for i, text in enumerate(batch["leaves"]):
        texts.append(np.frombuffer(text.as_buffer(), np.int32))
        size += len(texts[-1])
        if size >= 16 * BATCH or i == batch.num_rows - 1:
            sizes = np.array([len(text) for text in texts])
            yield np.concatenate(texts), np.cumsum(sizes) - sizes
            texts, size = [], 0


def train(coded: DataFrame, parts: tuple[np.ndarray, ...]) -> tuple[np.ndarray, ...]:
    """The model after one pass over all documents.

    Each task starts from the same numbers and learns from its own documents;
    Spark averages each row over the tasks, weighted by the tokens it learned
    from.  There are about as many tasks as run at once, since more would only
    learn less each.
    """
    context = coded.sparkSession.sparkContext
    start = context.broadcast(parts)
    names = [f"x{i}" for i in range(SIZE + 1)]

    def batches(source: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer = Trainer(start.value)
        for batch in source:
            for ids, begins in pieces(batch):
                for at, line, places in lines(ids, begins, len(trainer.model.depth)):
                    trainer.learn(ids[at : at + BATCH], line, places)
        moved = np.flatnonzero(trainer.uses)
        for at in range(0, len(moved), 10_000):
            rows = moved[at : at + 10_000]
            columns = [rows, trainer.uses[rows], *trainer.model.numbers[rows].T]
            yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(x)) for x in columns], ["row", "uses", *names])

    tasks = coded.select("leaves").coalesce(2 * context.defaultParallelism)
    trained = tasks.mapInArrow(batches, "row long, uses double, " + ", ".join(f"{x} float" for x in names))
    means = [(F.sum(F.col(x) * F.col("uses")) / F.sum("uses")).cast("float").alias(x) for x in names]
    found = trained.groupBy("row").agg(*means).toArrow()
    *fixed, numbers = parts
    numbers = numbers.copy()
    numbers[found["row"].to_numpy()] = np.stack([found[x].to_numpy() for x in names], axis=1)
    return *fixed, numbers


def scored(docs: DataFrame) -> DataFrame:
    """Unigram and model log10-probabilities of each row's whole text.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (each token by its own share
    of the training tokens) and ``score`` (the model).  Documents with
    ``held_out`` take no part in training.  Null and empty texts are the end token alone; a null id trains.
    """
    rows = as_bytes(docs)
    counts = saved(count_tokens(rows.where(~held_out(F.col("doc_id")))), "token-counts")
    total, different = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    least = least_frequent(counts, KNOWN_WORDS)
    ending = (F.crc32(F.substring("word", -2, 2)) % CLASSES).cast("int").alias("ending")
    table = counts.where(F.col("n") >= least).select("word", "n", ending).toArrow().sort_by([("n", "descending"), ("word", "ascending")])
    known, seen = Places(zip(table["word"].to_pylist(), range(len(table)), strict=True)), table["n"].to_numpy()
    own = int((seen >= LEAST_SEEN).sum())
    leaves = np.concatenate((np.arange(own), own + table["ending"].to_numpy()[own:])).astype(np.int32)
    sizes = np.zeros((2, CLASSES))
    for row in counts.where(F.col("n") < max(least, LEAST_SEEN)).groupBy(ending).agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect():
        sizes[:, row["ending"]] = row["n"], row["v"]
    # log10 of what a class's words share: count plus UNSEEN each, and one place for unseen words.
    within = np.log10(sizes[0] + UNSEEN * (sizes[1] + 1))
    base = float(np.log10(total + UNSEEN * (different + 1)))
    words = docs.sparkSession.sparkContext.broadcast((known, seen, leaves, within))

    def code(source: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, seen, leaves, within = words.value
        own = int((seen >= LEAST_SEEN).sum())
        # One place more, so that there is one to read when no word is known.
        logs, leaves = np.append(np.log10(seen + UNSEEN), 0), np.append(leaves, np.int32(0))
        for batch in (whole.slice(at, 256) for whole in source for at in range(0, whole.num_rows, 256)):
            texts, rare = [], []
            for text in batch["text"]:
                found = tokens(text.as_py())
                texts.append(np.fromiter(map(known.__getitem__, found), np.int32, len(found)))
                rare.append([xxhash.xxh3_64_intdigest(found[i]) - 2**63 for i in np.flatnonzero(texts[-1] < 0).tolist()])
            sizes = np.array([len(text) for text in texts])
            ends = np.cumsum(sizes)
            begins = ends - sizes
            places = np.concatenate(texts)
            there = places >= 0
            ids = np.where(there, leaves.take(places, mode="clip"), own - 1 - places)
            log = np.where(there, logs.take(places, mode="clip"), 0)
            inside = np.where(ids >= own, log - within.take(ids - own, mode="clip"), 0)
            columns = {
                "doc_id": batch["doc_id"],
                "n_tokens": sizes,
                "n_known": np.add.reduceat(there, begins, dtype=np.int64),
                "base_score": np.add.reduceat(log, begins) - base * sizes,
                "inside": np.add.reduceat(inside, begins),
                "rare": rare,
                "leaves": [ids[i:j].tobytes() for i, j in zip(begins.tolist(), ends.tolist(), strict=True)],
            }
            yield pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) for f in CODED], schema=CODED)

    coded = rows.mapInArrow(
        code, "doc_id long, n_tokens long, n_known long, base_score double, inside double, rare array<long>, leaves binary"
    )
    coded = saved(coded.withColumn("row", F.monotonically_increasing_id()), "coded-texts")
    shares = np.concatenate((seen[:own], sizes[0])) + 1
    trained = train(coded.where(~held_out(F.col("doc_id"))), start_model(shares / shares.sum()))
    model = docs.sparkSession.sparkContext.broadcast(trained)

    def score(source: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Model.unpack(model.value)
        for batch in source:
            found = [
                np.add.reduceat(own.log_probabilities(ids, begins), begins, dtype=np.float64) / np.log(10)
                for ids, begins in pieces(batch)
            ]
            if found:
                scores = pa.array(np.concatenate(found) + batch["inside"].to_numpy())
                kept = ["row", "doc_id", "n_tokens", "n_known", "base_score"]
                yield pa.RecordBatch.from_arrays([*(batch[name] for name in kept), scores], [*kept, "score"])

    parts = coded.drop("rare").mapInArrow(
        score, "row long, doc_id long, n_tokens long, n_known long, base_score double, score double"
    )
    others = coded.select("row", F.explode("rare").alias("word"))
    if different > len(seen):
        others = others.join(saved(hashed_counts(counts.where(F.col("n") < least)), "rare-word-counts"), "word", "left")
    else:
        others = others.withColumn("n", F.lit(None).cast("long"))
    others = others.groupBy("row").agg(
        F.count("n").alias("also_known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + UNSEEN)).alias("added")
    )
    added_score = F.coalesce("added", F.lit(0.0))
    return parts.join(others, "row", "left").select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "n_tokens",
        (F.col("n_known") + F.coalesce("also_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base_score") + added_score).alias("base_score"),
        (F.col("score") + added_score).alias("score"),
    )


CODED = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("n_tokens", pa.int64()),
        ("n_known", pa.int64()),
        ("base_score", pa.float64()),
        ("inside", pa.float64()),
        ("rare", pa.list_(pa.int64())),
        ("leaves", pa.binary()),
    ]
)


def hashed_counts(counts: DataFrame) -> DataFrame:
    """``counts`` with each word as the 64-bit number that rare words are looked up by."""

    def batches(source: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            words = pa.array([xxhash.xxh3_64_intdigest(x.as_py()) - 2**63 for x in batch["word"]], pa.int64())
            yield pa.RecordBatch.from_arrays([words, batch["n"]], ["word", "n"])

    return counts.mapInArrow(batches, "word long, n long")
