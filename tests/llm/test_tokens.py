"""Token ids against the tokenizer itself, packing as an exact round trip, section counts against token offsets."""

from __future__ import annotations

import itertools
from pathlib import Path
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from jobsift.llm import attribution, packing, tokens
from jobsift.llm.tokens import default_tokenizer, encoder
from tests.conftest import data_dir

ODD = [None, "", " ", "a", "a  b", "a \nb\n", "\n\n", "<|endoftext|> x <|endoftext|>y", "naïve façade 北京 😀 it's\tok",
       "word " * 3000, "x" * 5000, "One. Two! Three?\nFour " * 90]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(default_tokenizer())


def whole(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(alphabet="ab 1.'s\n\tÉ北<|>", max_size=40), max_size=5))
def test_ids_are_those_of_the_tokenizer(texts):
    own = encoder(Path(default_tokenizer()).read_text())
    ids, offsets = own.encode(texts)
    for text, a, b in zip(texts, offsets[:-1], offsets[1:]):
        assert ids[a:b].tolist() == whole(own.tokenizer, text)


def test_memory_of_texts_with_double_spaces_is_bounded(monkeypatch):
    monkeypatch.setattr(tokens, "MOST_CHARACTERS", 2000)
    own = tokens.Encoder(Path(default_tokenizer()).read_text())
    for n in range(50):
        text = f"row  {n}  " * 20
        assert own.encode([text])[0].tolist() == whole(own.tokenizer, text)
        assert sum(map(len, own._pieces)) <= 2000 + len(text)


@settings(max_examples=100, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 7), st.sampled_from([0, 4])), min_size=1, max_size=9))
def test_cuts_cost_as_little_as_any_choice(steps):
    places = np.cumsum([0] + [s for s, _ in steps])
    costs = np.array([0] + [c for _, c in steps])

    def cost(cuts):
        windows = [places[b] - places[a] for a, b in zip(cuts, cuts[1:])]
        if max(windows) > 8:
            return None
        return sum(packing.padding(int(w), 8) + packing.WINDOW_COST for w in windows) + costs[list(cuts)].sum()

    last = len(places) - 1
    choices = [(0, *c, last) for n in range(last) for c in itertools.combinations(range(1, last), n)]
    assert cost(packing.best_cuts(places, costs, 8)) == min(c for c in map(cost, choices) if c is not None)


def check_pieces(rows, texts, tokenizer, length=1024):
    """Every id lies in exactly one piece, and sequences have no gaps."""
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
    assert set(by_doc) == set(texts)
    for doc_id, own in by_doc.items():
        ids, at = np.array([*whole(tokenizer, texts[doc_id]), 0], "<u4"), 0
        for r in sorted(own, key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids)) and r.length > 0
            assert r.ids_crc32 == crc32(ids[at: at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    for own in by_sequence.values():
        at = 0
        for r in sorted(own, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= length


def test_packing_is_an_exact_round_trip(spark, documents, tokenizer, monkeypatch):
    docs = documents(list(enumerate(ODD)))
    check_pieces(packing.pack_documents(docs).collect(), dict(enumerate(ODD)), tokenizer)
    check_pieces(packing.pack_documents(docs, length=16).collect(), dict(enumerate(ODD)), tokenizer, 16)
    assert packing.pack_documents(docs.limit(0)).collect() == []
    root = data_dir("sf0.01")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    rows = packing.packed_documents(spark, root).collect()
    check_pieces(rows, texts, tokenizer)
    wasted = sum({r.sequence_id: r.padding for r in rows}.values())
    assert wasted < 0.03 * sum(r.length for r in rows)


def test_parts_are_packed_without_losing_documents(tokenizer, monkeypatch):
    monkeypatch.setattr(packing, "PART", 3000)
    packer = packing.Packer(Path(default_tokenizer()).read_text(), 0)
    texts = {i: t for i, t in enumerate(ODD * 12)}
    batches = [b for i in range(0, len(texts), 5) for b in packer.add(
        list(texts)[i: i + 5], list(texts.values())[i: i + 5])] + [packer.pack(last=True)]
    check_pieces([r for b in batches for r in b.to_pandas().itertuples()], texts, tokenizer)


@pytest.mark.parametrize("rule", attribution.RULES)
def test_section_counts_match_token_offsets(documents, tokenizer, rule):
    rows = attribution.count_section_tokens(documents(list(enumerate(ODD))), rule=rule).collect()
    for i, text in enumerate(ODD):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.section)
        assert sum(r.n_tokens for r in own) == own[0].doc_tokens == len(whole(tokenizer, text))
        assert "".join((text or "")[r.start: r.end] for r in own) == (text or "")
        assert [r.section for r in own] == list(range(len((text or "x").splitlines())))
        if text and text.isascii() and "<|" not in text:
            spans = tokenizer.encode(text, add_special_tokens=False).offsets
            for r in own:
                inside = [(a, b) for a, b in spans if r.start <= a and b <= r.end]
                assert r.n_tokens - r.n_crossing == len(inside)
                if rule == "first":
                    assert r.n_tokens == sum(r.start <= a < r.end for a, _ in spans)
    with pytest.raises(ValueError):
        attribution.count_section_tokens(documents([]), rule="none")
