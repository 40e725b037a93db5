"""Licence notices: phrases against a word-by-word count, notices under random edits, odd rows."""

from __future__ import annotations

import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from jobsift.llm import notices as N
from tests.conftest import data_dir

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_count(text):
    """Phrases found by comparing word lists at every place."""
    words = WORD.findall((text or "").translate(LOWER))
    hits = [(i, label) for phrase, label in N.PHRASES.items() for i in range(len(words))
            if words[i: i + len(phrase.split())] == phrase.split()]
    return (len(words), len(hits), min(hits)[0] if hits else None, max(hits)[0] if hits else None,
            ",".join(sorted({label for _, label in hits})))


def test_phrases_match_a_word_by_word_count():
    texts = [None, "", "cc by CC-BY cc\nby", "ccby xcc by cc byé", "All rights\n\nreserved; all rights reserved",
             "É Gnu General, Public -- License", "cc", "by", "x " * 5000 + "CC BY"]
    got = N.scan_texts(pa.array(texts, pa.string())).to_pylist()
    assert [(r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["base_labels"]) for r in got] == [
        plain_count(t) for t in texts]


@pytest.mark.parametrize("notice", list(N.NOTICES))
def test_every_notice_is_found_within_its_edits_and_located(notice):
    rng = random.Random(notice)
    for _ in range(30):
        letters = list(notice)
        for _ in range(rng.randint(0, len(notice) // N.CHARACTERS_PER_EDIT)):
            letters[rng.randrange(1, len(letters) - 1)] = rng.choice("qxz")
        edited = "".join(letters)
        text = f"Ünrelated words. {edited}! More of them."
        result, = N.scan_texts(pa.array([text])).to_pylist()
        spans = [s for s in result["spans"] if s["label"] == N.NOTICES[notice]]
        assert spans and N.NOTICES[notice] in result["labels"].split(",")
        assert any(s["start"] <= 20 and s["end"] >= 14 + len(notice) for s in spans)
        assert 0 < result["score"] <= 1


@pytest.mark.parametrize("text, labels", [
    ("Released under the GPL license.", ""), ("Released under the BSD license.", ""),
    ("Released under the ISC license.", ""), ("Licensed under CC BY SA", "cc-by"), ("Licensed under CC BY-ND 4.0", "cc-by"),
    ("Licensed under the Apache License, Version 1.1", ""), ("Licensed under the Apache License, Version 1.0", ""),
    ("Licensed under the GNU Affero General Public License", "gpl"),
    ("Subject to the terms of the Nokia Public License", ""),
    ("Released under teh MIT licence", "mit"), ("Licenced under CC BY-NC 4.0", "cc-by,cc-by-nc"),
    ("Licensed under the Apache Licence, Version 2", "apache-2.0"),
    ("Licensed under the Apache License, Version 2.0", "apache-2.0"),
])
def test_neighbouring_licences_are_told_apart(text, labels):
    result, = N.scan_texts(pa.array([text])).to_pylist()
    assert result["labels"] == labels


def test_notices_do_not_run_over_the_end_of_a_text():
    got = N.scan_texts(pa.array(["released under the", "mit license", "all rights", "reserved"])).to_pylist()
    assert [r["labels"] for r in got] == [""] * 4


def test_scan_of_a_table(spark, documents):
    docs = documents([(1, "Released under the MIT Licence."), (None, None), (1, "Released under the MIT Licence.")])
    rows = docs.select(N.licence_scan(F.col("text")).alias("found")).select("found.*").collect()
    assert [r.labels for r in rows] == ["mit", "", "mit"]
    assert docs.limit(0).select(N.licence_scan(F.col("text"))).collect() == []
    root = data_dir("odd")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    for r in N.document_licences(spark, root).collect():
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == plain_count(texts[r.doc_id])
