"""Phrases against a count of all n-grams in plain Python. All texts are made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from jobsift.llm import collocations as C
from tests.conftest import data_dir


UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
UPPER_TO_LOWER = str.maketrans(UPPER, UPPER.lower())


def plain_collocations(rows, least, top):
    """The definition, word by word, for (lang, text) rows."""
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for run in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(UPPER_TO_LOWER)):
            words = re.findall(r"[^\x20\x09]+", run)
            total[lang] += len(words)
            for size in range(1, 6):
                for i in range(len(words) - size + 1):
                    counts[lang][tuple(words[i: i + size])] += 1
    out = []
    for lang, n in counts.items():
        found = {p: a for p, a in n.items() if len(p) > 1 and a >= least}
        inside = {p[i:j] for p, a in found.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if p[i:j] != p and a >= found[p[i:j]]}
        ranked = []
        for p, a in found.items():
            if p not in inside:
                score, k = min((1000 * a * total[lang] // (n[p[:k]] * n[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), n[p[:k]], n[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, total[lang], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(out, key=str)


def found(docs, mining):
    return sorted((tuple(r) for r in C.find_collocations(docs, mining).collect()), key=str)


@pytest.mark.parametrize("seed", [1, 2])
def test_phrases_match_a_plain_count(spark, seed):
    draw = random.Random(seed)
    vocabulary = ["New", "york", "é", "the", "of", "a", "ß", "DATA", "x-1", "İ"]
    rows = [(draw.choice(["en", "fr", None, ""]),
             "".join(draw.choice(vocabulary) + draw.choice([" ", " ", "  ", "\t", ", ", "\n", " . "])
                     for _ in range(draw.randrange(60)))) for _ in range(80)]
    rows += [("en", None), ("en", ""), (None, None), ("en", " ,. "), *[("en", "la la la la la la la")] * 5]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, n long, phrase string")
    for mining in (C.Mining(least=4, top=30), C.Mining(least=12, top=5)):
        assert found(docs, mining) == plain_collocations(rows, mining.least, mining.top)


def test_empty_table_and_texts_without_phrases(spark):
    assert found(spark.createDataFrame([], "lang string, text string"), C.Mining()) == []
    assert found(spark.createDataFrame([("en", "a b"), ("en", None)], "lang string, text string"), C.Mining()) == []


def test_whole_documents(spark):
    root = data_dir("odd")
    rows = [tuple(r) for r in spark.read.parquet(f"{root}/documents.parquet").select("lang", "text").collect()]
    got = sorted((tuple(r) for r in C.document_collocations(spark, root).collect()), key=str)
    assert got == plain_collocations(rows, 100, 2000)


def test_only_phrases_of_frequent_words_are_counted(spark):
    rows = [("en", "new york city hall")] * 3 + [("en", f"new york rare{i} city hall") for i in range(40)]
    docs = spark.createDataFrame(rows, "lang string, text string").coalesce(1)
    words = C.count_words(docs)
    common = words.where("n >= 3").select("id").toArrow()["id"].to_numpy()

    def arcs(frequent):
        return np.sum([r.sizes for r in C.build_shards(docs, common, frequent, 4).collect()], axis=0).tolist()

    # Pairs, triples, and phrases of four and five words.
    assert arcs(C.first_bits(words.where("n >= 3"))) == [3, 2, 1, 0]
    assert arcs(np.ones(1 << C.ID_BITS, bool)) == [83, 122, 81, 40]
    assert found(docs, C.Mining(least=3)) == plain_collocations(rows, 3, 2000)


def test_slices_of_several_shards_unite_to_the_counts_of_one():
    draw = np.random.default_rng(3)
    ids, runs = draw.integers(0, 6, 5000), np.sort(draw.integers(0, 200, 5000))
    cut = int(np.searchsorted(runs, runs[2500]))
    common = np.array([4, 99, 1])

    def counts(parts):
        rows = [r for i, n in parts for r in C.slices(*C.shard_levels(i, n), common, 7)]
        out = {}
        for r in range(7):
            own = [x for x in rows if x["range"] == r]
            if own:
                table = pa.table({"words": pa.array([x["words"] for x in own], pa.list_(pa.int64())),
                                  "sizes": pa.array([x["sizes"] for x in own], pa.list_(pa.int32())),
                                  "arcs": pa.array([x["arcs"] for x in own], pa.list_(pa.binary()))})
                for row in C.unite_slices(table, common, 3).to_pylist():
                    assert tuple(row["ids"]) not in out
                    out[tuple(row["ids"])] = row["n"]
        return out

    plain = Counter(tuple(ids[i: i + k].tolist()) for k in range(2, 6) for i in range(len(ids) - k + 1)
                    if runs[i] == runs[i + k - 1])
    want = {p: n for p, n in plain.items() if n >= 3}
    assert counts([(ids, runs)]) == counts([(ids[:cut], runs[:cut]), (ids[cut:], runs[cut:])]) == want
