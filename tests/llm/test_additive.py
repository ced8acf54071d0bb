"""The additive quality classifier: held-out accuracy, sums of tables, odd rows."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from dnsstats.llm import additive


def test_interactions_are_learned_and_scores_are_sums_of_table_entries():
    rng = np.random.default_rng(4)
    x = rng.random((6000, 4))
    y = ((x[:, 0] > 0.5) != (x[:, 1] > 0.5)).astype(float)  # neither statistic tells anything alone
    model = additive.fit(x[:4000], y[:4000])
    score = model.score(x[4000:])
    assert (0, 1) in model.pairs and np.mean((score > 0.5) == y[4000:]) > 0.95
    for row, s in zip(x[4000:4050], score):
        total = model.start + sum(t[np.sum(e <= v)] for t, e, v in zip(model.tables, model.edges, row))
        total += sum(t[np.sum(model.coarse[i] <= row[i]), np.sum(model.coarse[j] <= row[j])] for (i, j), t in model.pairs.items())
        assert s == pytest.approx(1 / (1 + np.exp(-total)))


def test_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    scores = additive.quality_scores(docs, labels, held_out)
    judged = scores.where("held_out").join(labels, "doc_id").select("quality", "predicted").toPandas()
    assert scores.count() == docs.count()
    good = judged.quality == 1
    assert (judged.predicted[good] == 1).mean() > 0.97 and (judged.predicted[~good] == 0).mean() > 0.9


def test_odd_rows(spark):
    texts = [None, "", " \n", "!", "word", "Ω " * 200_000, "fine words in a row.\nAnd more of them."]
    rows = [(i, t, "x", "y") for i, t in enumerate(texts)] + [(9, "word", "x", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, statistics string, quality string")
    labels = spark.createDataFrame([(4, 1, 0), (5, None, 0), (6, 0, 1), (77, 1, 1)], "doc_id long, quality int, toxic int")
    got = {r.doc_id: r for r in additive.quality_scores(docs, labels, F.lit(False)).collect()}
    assert set(got) == {*range(7), 9} and all(0 <= r.score <= 1 for r in got.values())
    assert got[0].score == got[1].score == got[2].score and got[4].score == got[9].score
    untaught = additive.quality_scores(docs, labels.limit(0), F.lit(False)).collect()
    assert {r.score for r in untaught} == {0.5}
    assert additive.quality_scores(docs.limit(0), labels, F.lit(True)).collect() == []
