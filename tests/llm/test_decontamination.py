"""Benchmark items in documents, against a comparison of all pairs of shingle sets."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from jobsift.llm import decontamination as D
from tests.conftest import data_dir

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingle_set(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    return {tuple(words[i: i + 5]) for i in range(len(words) - 4)}


def plain_pairs(docs, items):
    out = set()
    for doc_id, text in docs:
        own = shingle_set(text)
        for item_id, item in items:
            wanted = shingle_set(item)
            if wanted and len(own & wanted) >= 0.8 * len(wanted):
                out.add((doc_id, item_id, len(own & wanted), len(wanted)))
    return out


def found_pairs(docs, benchmark):
    found = docs.select("doc_id", F.explode(D.contained_items(F.col("text"), D.blocks_of_items(benchmark))).alias("f"))
    return {(r.doc_id, r.f.item_id, r.f.n_shared, r.f.n_item) for r in found.collect()}


@pytest.fixture(scope="module")
def tables():
    """Items of 5 to 60 words; documents that hold them whole, edited, split, or only in part."""
    rng = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    items = [(i, " ".join(rng.choices(words, k=rng.choice([3, 5, 6, 20, 60])))) for i in range(30)]
    docs = []
    for i in range(200):
        own = rng.choice(items)[1].split()
        for _ in range(rng.randint(0, 3)):
            own[rng.randrange(len(own))] = "edit"
        own = own[: rng.randint(len(own) // 2, len(own))] if i % 4 == 0 else own
        docs.append((i, " ".join(rng.choices(words, k=rng.choice([0, 50, 4000])) + own).upper() + "!"))
    return docs + [(900, None), (901, ""), (902, "w1"), (None, items[4][1])], items + [(77, None), (78, ""), (None, "a b c d e f")]


def test_all_contained_items_are_found(spark, documents, tables, monkeypatch):
    docs, items = tables
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    want = plain_pairs(docs, items)
    assert len(want) > 50
    assert found_pairs(documents(docs), benchmark) == want
    assert len(D.blocks_of_items(benchmark, 500)) > 3
    monkeypatch.setattr(D.blocks_of_items, "__defaults__", (500,))
    assert found_pairs(documents(docs), benchmark) == want


def test_drop_contaminated(spark, documents):
    benchmark = spark.createDataFrame([(1, "one two three four five six")], "item_id long, text string")
    docs = documents([(1, "so One, two three four five six."), (2, "clean"), (2, "clean"), (None, None)])
    docs = docs.withColumn("found", F.lit(1))
    left = D.drop_contaminated(docs, benchmark)
    assert left.columns == docs.columns and [r.doc_id for r in left.collect()] == [2, 2, None]
    assert D.drop_contaminated(docs, benchmark.limit(0)).count() == 4
    assert D.drop_contaminated(docs.limit(0), benchmark).collect() == []


def test_documents_table(spark):
    root = data_dir("sf0.01")
    rows = {t: [tuple(r) for r in spark.read.parquet(f"{root}/{t}.parquet").select(i, "text").collect()]
            for t, i in (("documents", "doc_id"), ("benchmark", "item_id"))}
    got = {tuple(r)[:4] for r in D.contaminated_documents(spark, root).collect()}
    assert got and got == plain_pairs(rows["documents"], rows["benchmark"])
