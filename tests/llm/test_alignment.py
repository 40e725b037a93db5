"""Token alignment against both tokenizers run on whole texts, compared byte by byte."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from jobsift.llm import alignment as A
from jobsift.llm.tokens import default_tokenizer, spelled_bytes
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def plain():
    """The definition, text by text: (n_a, n_b, n_groups, n_links, n_best, count_sum, groups) of each text."""
    first = Tokenizer.from_file(default_tokenizer())
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=A.default_pieces())
    spelled = spelled_bytes()

    def piece(i):
        name = second.id_to_piece(i)
        return bytes([int(name[3:5], 16)]) if second.is_byte(i) else name.replace("▁", " ").encode()

    def align(texts):
        found = []
        for text in texts:
            whole = b" " + (text or "").encode()
            a = first.encode(" " + text, add_special_tokens=False).ids if text else []
            b = second.encode(text) if text else []
            a_bytes = [bytes(spelled[c] for c in first.id_to_token(i)) for i in a]
            b_bytes = [piece(i) for i in b]
            if not text or b"".join(a_bytes) != whole or b"".join(b_bytes) != whole:
                a = b = a_bytes = b_bytes = []
            ends_a = {e: i for i, e in enumerate(np.cumsum([len(x) for x in a_bytes]).tolist())}
            ends_b = {e: i for i, e in enumerate(np.cumsum([len(x) for x in b_bytes]).tolist())}
            common = sorted(ends_a.keys() & ends_b.keys())
            i = j = 0
            groups = []
            for end in common:
                groups.append((a[i: ends_a[end] + 1], b[j: ends_b[end] + 1]))
                i, j = ends_a[end] + 1, ends_b[end] + 1
            found.append((len(a), len(b), groups))
        counts = Counter((g[0][-1], g[1][-1]) for f in found for g in f[2])
        best = Counter()
        for (_, b), n in counts.items():
            best[b] = max(best[b], n)
        return [(n_a, n_b, len(groups), len(groups),
                 sum(counts[a[-1], b[-1]] == best[b[-1]] for a, b in groups),
                 sum(counts[a[-1], b[-1]] for a, b in groups),
                 ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups))
                for n_a, n_b, groups in found]

    return align


ODD = [None, "", " ", "a", "  two  spaces ", "tab\there\nand\r\nlines \n", "<|endoftext|> and <s> </s> <unk>",
       "ﬁ ½ naïve 日本語 🙂🙂 ▁ in text", "emoji 🙂 family 👩‍👩‍👧", "nul \x00 byte \x1c x   y", "a" * 3000,
       "x = 1;\n    return  x\n", "token token token", "token token token", "ends with space "]


def test_alignment_matches_whole_texts(documents, plain):
    docs = documents(list(enumerate(ODD)))
    rows = sorted(A.align_tokens(docs.withColumnRenamed("source", "groups")).collect())
    assert [tuple(r[1:]) for r in rows] == plain(ODD)


def test_documents_of_any_kind(spark, plain):
    root = data_dir("odd")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    rows = A.document_alignment(spark, root).collect()
    want = dict(zip(texts, plain(texts.values())))
    assert len(rows) == len(texts)
    for r in rows:
        *numbers, groups = want[r.doc_id]
        assert tuple(r[1:7]) == tuple(numbers)
        assert r.groups_sha256 == (hashlib.sha256(groups.encode()).hexdigest() if groups else "")


def test_empty_table(documents):
    assert A.align_tokens(documents([])).collect() == []
    assert [tuple(r) for r in A.align_tokens(documents([(1, None)])).collect()] == [(1, 0, 0, 0, 0, 0, 0, "")]


@settings(max_examples=200, deadline=None)
@given(st.sets(st.integers(0, 60)), st.sets(st.integers(0, 60)), st.integers(1, 9))
def test_pieces_of_the_merge_have_equal_work_and_lose_nothing(a, b, size):
    a, b = (np.array(sorted(x), np.int64) for x in (a, b))
    cut_a, cut_b = A.merge_cuts(a, b, size)
    work = np.diff(cut_a) + np.diff(cut_b)
    assert (work >= 0).all() and (work <= size + 1).all()
    in_a, in_b = A.common_ends(a, b, size)
    assert a[in_a].tolist() == b[in_b].tolist() == sorted(set(a.tolist()) & set(b.tolist()))
