"""A text quality classifier that can be read as tables.

The model is a generalised additive one with pairwise interactions: each text
statistic, and each of a few pairs of statistics, is cut into bins, and a table
gives what a bin adds to the log-odds.  Shallow trees learn the tables,
boosted in turn so that no statistic takes what another explains as well; the
pairs then learn what the single tables leave over.  A score is a sum of table
entries.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dnsstats.llm.tables import saved
from dnsstats.sources._shipping import ship_library

STATISTICS = [
    "words", "word_length", "capitals", "shouted_words", "marks", "exclamations", "bare_marks", "marked_ends", "digits",
    "repeated_words", "variety", "repeated_lines", "line_length",
]
TRAIN_ROWS = 20_000  # labelled rows that the model learns from, at most (give or take chance)
BINS, PAIR_BINS = 32, 8
ROUNDS, RATE, SMOOTHING = 150, 0.1, 5.0
PAIRS, PAIR_ROUNDS = 6, 60
LIKELY = 0.3  # from this score on a text counts as good

ORDINARY_MARKS = ".,;:'\"()?-"


def statistics(text: str) -> tuple:
    """The numbers in ``STATISTICS`` for one text; those of an empty text are zero."""
    words = text.split()
    if not words:
        return (0.0,) * len(STATISTICS)
    n, letters = len(words), sum(map(str.isalpha, text))
    solid = "".join(words)
    marks = len(solid) - sum(map(str.isalnum, solid)) - sum(map(solid.count, ORDINARY_MARKS))
    ends = Counter(w[-1] for w in words)
    lines = [line for line in text.split("\n") if line.strip()]
    return (
        math.log(n),
        len(solid) / n,
        sum(map(str.isupper, text)) / max(letters, 1),
        sum(map(str.isupper, words)) / n,
        marks / len(solid),
        text.count("!") / n,
        sum(not any(map(str.isalnum, w)) for w in words) / n,
        sum(c for mark, c in ends.items() if not mark.isalnum() and mark not in ORDINARY_MARKS) / n,
        sum(map(str.isdigit, solid)) / len(solid),
        sum(a == b for a, b in zip(words, words[1:])) / n,
        math.log(len(set(words))) / math.log(n) if n > 1 else 1.0,
        1 - len(set(lines)) / len(lines),
        math.log(len(text) / len(lines)),
    )


# --- The model ---------------------------------------------------------------------


@dataclass
class AdditiveModel:
    """``edges`` of the bins per statistic, and what each bin, or pair of coarser bins, adds to the log-odds."""

    start: float
    edges: list[np.ndarray]
    coarse: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.start)
        for j, table in enumerate(self.tables):
            total += table[np.searchsorted(self.edges[j], x[:, j], "right")]
        for (i, j), table in self.pairs.items():
            total += table[tuple(np.searchsorted(self.coarse[k], x[:, k], "right") for k in (i, j))]
        return total

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.log_odds(x)))


def _edges(values: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(values, np.arange(1, bins) / bins))


def _gain(g, h):
    return g * g / (h + SMOOTHING)


def _best_split(g: np.ndarray, h: np.ndarray) -> tuple[float, int]:
    """Where to cut a row of bins in two, and what that gains."""
    if len(g) < 2:
        return 0.0, 0
    left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
    gains = _gain(left_g, left_h) + _gain(g.sum() - left_g, h.sum() - left_h) - _gain(g.sum(), h.sum())
    return float(gains.max()), int(gains.argmax()) + 1


def _tree(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    """A tree of at most three leaves over a row of bins, as the step for each bin."""
    _, first = _best_split(g, h)
    parts = [(0, first), (first, len(g))]
    gains = [_best_split(g[a:b], h[a:b]) for a, b in parts]
    widest = int(gains[1][0] > gains[0][0])
    cuts = sorted({0, first, parts[widest][0] + gains[widest][1], len(g)})
    step = np.zeros(len(g))
    for a, b in zip(cuts, cuts[1:]):
        step[a:b] = RATE * g[a:b].sum() / (h[a:b].sum() + SMOOTHING)
    return step


def _pair_tree(g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
    """One cut along the first statistic and one along the second on either side, with the gain."""
    best = (-1.0, np.zeros_like(g))
    for cut in range(1, g.shape[0]):
        gain, step = 0.0, np.zeros_like(g)
        for rows in (slice(0, cut), slice(cut, None)):
            gs, hs = g[rows].sum(0), h[rows].sum(0)
            more, at = _best_split(gs, hs)
            gain += more + _gain(gs.sum(), hs.sum())
            for columns in (slice(0, at), slice(at, None)):
                step[rows, columns] = RATE * gs[columns].sum() / (hs[columns].sum() + SMOOTHING)
        best = max(best, (gain, step), key=lambda b: b[0])
    return best


def fit(x: np.ndarray, y: np.ndarray) -> AdditiveModel:
    """Learn from statistics ``x`` and labels ``y`` of 0 and 1; without rows every score is one half."""
    edges, coarse = ([_edges(x[:, j], n) if len(x) else np.zeros(0) for j in range(x.shape[1])] for n in (BINS, PAIR_BINS))
    start = math.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5))
    model = AdditiveModel(start, edges, coarse, [np.zeros(len(e) + 1) for e in edges])
    if not len(x):
        return model
    total = np.full(len(x), start)
    bins = [np.searchsorted(e, x[:, j], "right") for j, e in enumerate(edges)]

    def sums(where: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return np.bincount(where, y - p, size), np.bincount(where, p * (1 - p), size)

    for _ in range(ROUNDS):
        for table, where in zip(model.tables, bins):
            step = _tree(*sums(where, len(table)))
            table += step
            total += step[where]

    shapes = {(i, j): (len(coarse[i]) + 1, len(coarse[j]) + 1) for i, j in combinations(range(x.shape[1]), 2)}
    rough = [np.searchsorted(e, x[:, j], "right") for j, e in enumerate(coarse)]
    cells = {pair: np.ravel_multi_index((rough[pair[0]], rough[pair[1]]), shape) for pair, shape in shapes.items()}

    def pair_tree(pair):
        return _pair_tree(*[s.reshape(shapes[pair]) for s in sums(cells[pair], math.prod(shapes[pair]))])

    strongest = sorted(shapes, key=lambda pair: -pair_tree(pair)[0])[:PAIRS]
    model.pairs = {pair: np.zeros(shapes[pair]) for pair in strongest}
    for _ in range(PAIR_ROUNDS):
        for pair, table in model.pairs.items():
            _, step = pair_tree(pair)
            table += step
            total += step.ravel()[cells[pair]]
    return model


# --- On tables of documents ------------------------------------------------------------


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the ``statistics`` of each whole text; a null text counts as empty."""
    ship_library()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [statistics(text.as_py() or "") for text in batch.column("text")]
            rows = pa.array(found, pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), rows], names=["doc_id", "statistics"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, statistics array<double>")


def train(found: DataFrame, labels: DataFrame, label: str = "quality", rows: int = TRAIN_ROWS) -> AdditiveModel:
    """The model of ``label`` (0 or 1) over the ``statistics`` of the labelled rows, or of ``rows`` of them drawn by a hash."""
    known = found.join(labels.where(F.col(label).isNotNull()).select("doc_id", label), "doc_id")
    share = rows / max(known.count(), 1)
    drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(min(share, 1) * (1 << 30)))
    sample = drawn.select("doc_id", "statistics", label).toPandas().sort_values("doc_id")
    x = np.array(sample["statistics"].tolist(), float).reshape(len(sample), len(STATISTICS))
    return fit(x, sample[label].to_numpy(float))


def quality_scores(docs: DataFrame, labels: DataFrame, held_out: Column) -> DataFrame:
    """How likely each document is of good quality, learned from the labels of those not ``held_out``.

    Returns ``doc_id, held_out, score, predicted``.  Only the text is judged.
    Texts that are null, empty or white space score alike; a label that is
    null, or belongs to no document, teaches nothing.
    """
    found = saved(text_statistics(docs), "statistics").withColumn("held_out", held_out)
    model = train(found.where(~F.col("held_out")), labels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column("statistics").flatten().to_numpy().reshape(-1, len(STATISTICS))
            score = model.score(x)
            columns = [batch.column("doc_id"), batch.column("held_out"), pa.array(score), pa.array((score >= LIKELY).astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "held_out", "score", "predicted"])

    return found.mapInArrow(run, "doc_id long, held_out boolean, score double, predicted int")
