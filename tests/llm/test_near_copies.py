"""Near copies against a comparison of all pairs, and connected components of awkward graphs."""

from __future__ import annotations

import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from jobsift.llm import near_copies as C
from jobsift.operators.components import connected_components
from jobsift.scratch import Scratch
from tests.conftest import data_dir

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingle_set(text, size):
    words = [w for w in (text or "").translate(LOWER).translate(str.maketrans("\t\n\v\f\r", "     ")).split(" ") if w]
    return {tuple(words[i: i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def plain_groups(rows, like):
    """(doc_id, set size, smallest id reachable) of every row, from all pairs."""
    sets = [shingle_set(t, like.words) for _, t in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            a, b = sets[i], sets[j]
            if a and b and group[i] != group[j] and (
                    Fraction(len(a & b), len(a | b)) >= Fraction(like.percent, 100)):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min(rows[i][0] for i in range(len(rows)) if group[i] == g) for g in set(group)}
    return sorted((r[0], len(s), least[g]) for r, s, g in zip(rows, sets, group))


@pytest.fixture(scope="module")
def rows():
    """Families of texts under repeated edits, copies, short and odd texts."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    texts = ["", None, " \n ", "One", "one", "One two", "one TWO", "é É", "é é"]
    for family, length in enumerate([12, 30, 60, 60, 150, 400]):
        base = rng.choices(words, k=length)
        for _ in range(45 if family == 3 else 14):
            own = list(base)
            for _ in range(rng.randint(0, 1 + length // 40)):
                own[rng.randrange(length)] = rng.choice(words)
            if rng.random() < 0.2:
                base = own
            texts.append(" ".join(own + rng.choices(words, k=rng.choice([0, 0, 0, 2]))))
    return [(1000 - 7 * i, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize(("like", "pairs"), [(C.Similarity(3, 90), 10 ** 9), (C.Similarity(1, 50), 0)])
def test_groups_match_all_pairs(documents, rows, like, pairs, monkeypatch):
    monkeypatch.setattr(C, "PAIRS_PER_GRAM", pairs)  # 0: pivots as long as pairs are left
    monkeypatch.setattr(C, "PIVOT_ROUNDS", 2)
    got = C.near_copy_groups(documents(rows), like).collect()
    assert sorted(map(tuple, got)) == plain_groups(rows, like)


def test_sets_with_much_of_their_own_are_not_compared(documents, monkeypatch):
    compared, verify = [], C.verify

    def counted(pairs, *rest):
        compared.append(pairs.count())
        return verify(pairs, *rest)

    monkeypatch.setattr(C, "verify", counted)
    # In a large corpus many n-grams share a counter, so that all look equally frequent.
    monkeypatch.setattr(C, "count_ngrams", lambda *_: np.ones(C.COUNTERS, np.uint64))
    base = [f"w{i}" for i in range(300)]
    # Six words of each text are its own: with 18 of 298 shingles changed, the similarity to the first is 0.886.
    texts = [base] + [[f"own{k}-{i}" if i % 50 == k else w for i, w in enumerate(base)] for k in range(5, 45)]
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    like = C.Similarity(3, 90)
    assert sorted(map(tuple, C.near_copy_groups(documents(rows), like).collect())) == plain_groups(rows, like)
    assert sum(compared) == 0


def test_drop_near_copies_keeps_one_row_of_each_group(documents):
    long = " ".join(f"word{i}" for i in range(100))
    docs = documents([(5, long), (3, long + " more"), (9, "other"), (9, "other"), (None, "x y"), (None, None), (4, None)])
    docs = docs.withColumn("component_id", F.lit("mine"))
    left = C.drop_near_copies(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id or -1 for r in left.collect()) == [-1, -1, 3, 4, 9, 9]
    assert C.drop_near_copies(docs.limit(0)).collect() == []


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(200)] + [(1000, 1001 + i) for i in range(300)] + [(7000, 7000), (8001, 8000)]
    with Scratch(spark) as scratch:
        got = connected_components(spark.createDataFrame(links, "a long, b long"), scratch).collect()
    groups = {}
    for r in got:
        groups.setdefault(r.component, set()).add(r.node)
    assert sorted(map(len, groups.values())) == [2, 201, 301]
    assert set(range(201)) in groups.values()


def test_documents_table(spark):
    root = data_dir("sf0.001")
    rows = [tuple(r) for r in spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect()]
    assert sorted(map(tuple, C.document_groups(spark, root).collect())) == plain_groups(rows, C.Similarity(3, 90))
