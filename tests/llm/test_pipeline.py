"""The corpus pipeline: what each stage drops, and the columns that it hands on."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from jobsift.runtime import fresh_path


@pytest.fixture(scope="module")
def folder(spark):
    """Tables with a known fate for every document."""
    rng = random.Random(2)
    words = ["river", "meadow", "lantern", "harbour", "winter", "letter", "garden", "window", "silver", "morning"]
    prose = lambda n: " ".join(rng.choices(words, k=n)).capitalize() + "."
    item = "Which harbour lies nearest to the silver meadow in winter, seen from the garden window?"
    base = prose(200)
    texts = {i: prose(rng.randint(30, 90)) for i in range(100, 220)}
    texts |= {i: "BUY!! NOW!! CHEAP!! DEALS!! " * rng.randint(4, 20) for i in range(300, 360)}
    texts |= {1: base, 2: base.upper().lower().capitalize(), 3: base + " Yes.", 4: f"{prose(40)} {item} {prose(40)}"}
    path = fresh_path(spark, "pipeline-test")
    rows = [(i, t, "en", "s", len(t)) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(i < 300), 0) for i in texts if i % 3], "doc_id long, quality int, toxic int"
                          ).write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(7, item)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_stages_drop_what_they_should(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, dropped = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, folder)
        assert left.columns == columns
        left = spark.createDataFrame(left.collect(), docs.schema)
        dropped.append({r.doc_id for r in docs.collect()} - {r.doc_id for r in left.collect()})
        docs = left
    assert dropped == [set(range(300, 360)), {2}, {3}, {4}]
    pieces = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in pieces.collect()} == {1, *range(100, 220)}


def test_stages_take_empty_tables(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).collect() == []
