"""The quality network: held-out accuracy, chunking against a plain sliding filter, odd rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from jobsift.llm import quality as Q
from tests.conftest import data_dir

# Invented lines: one style of prose and two styles of noise.
PROSE = ["The river rose slowly over the old meadow.", "Nobody knew which road led home again.",
         "A small boat waited near the wooden pier."]
NOISE = ["BUY!! NOW!! CHEAP!! DEALS!!", "a | b | c | d | e | f | g | h"]


@pytest.fixture(scope="module")
def network():
    rng = np.random.default_rng(1)
    rows = [(" ".join(rng.choice(PROSE, 4)), 1) for _ in range(120)] + [
        (" ".join(rng.choice(NOISE, 4)), 0) for _ in range(120)]
    return Q.train(pa.array([t for t, _ in rows]), np.array([g > 0 for _, g in rows]))


def plain_score(w, text):
    """The same network with a loop over every place of every chunk."""
    data = (text or "").encode() + bytes(Q.WIDTH)
    odds, at, last = [], 0, len(data) - Q.WIDTH + 1
    while True:
        best = np.max([sum(w.answers[k][data[p + k]] for k in range(Q.WIDTH))
                       for p in range(at, min(at + Q.CHUNK, last))], axis=0)
        odds.append(w.dense(best[None])[0])
        if at + Q.CHUNK >= last:
            return 1 / (1 + np.exp(-np.mean(odds)))
        at += Q.STEP


def test_scores_cover_whole_texts(network):
    texts = [None, "", "x", "é" * 700, PROSE[0] * 200 + NOISE[0] * 100, "a" * (Q.CHUNK + 1), NOISE[1]]
    got = network.score(pa.array(texts, pa.string()))
    np.testing.assert_allclose(got, [plain_score(network, t) for t in texts], atol=1e-5)
    assert (network.score(pa.array(PROSE)) > 0.5).all() and (network.score(pa.array(NOISE)) < 0.5).all()


def test_reject_poor_keeps_columns_and_handles_empty_tables(network, documents):
    docs = documents([(1, PROSE[1]), (1, PROSE[1]), (2, NOISE[0]), (None, PROSE[2]), (3, None)]).withColumn(
        "row", F.lit("clash"))
    left = Q.reject_poor(docs, network)
    assert left.columns == docs.columns
    assert [r.doc_id for r in left.collect()][:3] == [1, 1, None]
    assert Q.reject_poor(docs.limit(0), network).collect() == []


def test_fit_without_labels_still_scores(spark, documents):
    labels = spark.createDataFrame([(None, 1), (5, None)], "doc_id long, quality int")
    network = Q.fit_quality(documents([(1, "a")]), labels)
    assert 0 <= network.score(pa.array(["a"]))[0] <= 1


def test_held_out_accuracy(spark):
    root = data_dir("sf0.1")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    got = Q.document_quality(spark, root)
    assert got.columns == ["doc_id", "held_out", "score", "predicted"]
    tested = got.where("held_out").join(labels, "doc_id").toPandas()
    good, poor = tested[tested.quality == 1], tested[tested.quality == 0]
    assert (good.predicted == 1).mean() > 0.97 and (poor.predicted == 0).mean() > 0.85
