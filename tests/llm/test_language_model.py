"""Language-model scores: smoothed counts against a plain count, and a model that is a distribution and learns."""

from __future__ import annotations

import random
from collections import Counter
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from jobsift.llm import language_model as L
from tests.conftest import data_dir


def held_out():
    return F.coalesce(F.col("doc_id"), F.lit(0)) % 5 == 0


def plain_scores(rows):
    """Base score, tokens and known tokens of every row, counted in one dictionary."""
    tokens = [(i, (t or "").encode().lower().split() + [None]) for i, t in rows]
    counts = Counter(w for i, own in tokens if (i or 0) % 5 for w in own)
    size = sum(counts.values()) + len(counts) + 1
    return sorted((i or 0, len(own), sum(counts[w] > 0 for w in own), sum(counts.values()),
                   round(sum(log10((counts[w] + 1) / size) for w in own), 6)) for i, own in tokens)


def plain_columns(rows):
    return sorted((r.doc_id or 0, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in rows)


@pytest.mark.parametrize("most", [2, L.COMMON])
def test_base_scores_match_a_plain_count(documents, most, monkeypatch):
    rng = random.Random(4)
    words = [f"Wort{int(rng.paretovariate(0.5)) % 900}é" for _ in range(3000)]
    rows = [(i, " ".join(rng.choices(words, k=rng.randint(0, 80)))) for i in range(1, 60)]
    rows += [(61, None), (62, " \n"), (63, "É é \x0b A a"), (63, "É é \x0b A a"), (None, "new words only"), (65, "x" * 9000)]
    monkeypatch.setattr(L.common_words, "__defaults__", (most,))  # with 2, nearly all counts are joined
    got = L.score_language(documents(rows), held_out()).collect()
    assert plain_columns(got) == plain_scores(rows)
    assert all(r.score < 0 for r in got)


def test_nothing_to_learn_from(documents):
    rows = [(5, "a b"), (10, None)]
    got = L.score_language(documents(rows), held_out()).collect()
    assert plain_columns(got) == plain_scores(rows)
    assert L.score_language(documents([]), held_out()).collect() == []


def test_model_is_normalised_and_learns_neighbours():
    counts = np.zeros((L.CLASSES, L.CLASSES))
    for a in range(50):
        counts[a, (a + 1) % 50] = 900
        counts[a, :50] += 2
    after = np.exp(L.train(counts))
    np.testing.assert_allclose(after.sum(1), 1, rtol=1e-4)
    assert all(after[a, (a + 1) % 50] > 0.5 for a in range(50))


def test_model_beats_counts_on_held_out_documents(spark):
    rows = L.document_language_scores(spark, data_dir("sf0.01")).where("held_out").collect()
    assert rows and sum(r.score for r in rows) > sum(r.base_score for r in rows)
