"""Secrets: fixed kinds against plain regular expressions, random strings against ordinary ones.

All passwords, keys and tokens here are made up for the test.
"""

from __future__ import annotations

import hashlib
import random
import re
import string

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

import pyarrow as pa

from jobsift.llm import secret_strings as S
from jobsift.llm.tokens import default_tokenizer, ranked_encoding
from jobsift.llm.words import pieces
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def encoding():
    with open(default_tokenizer(), encoding="utf-8") as file:
        return ranked_encoding(file.read())


def plain_spans(text):
    """The three fixed kinds by their defining expressions, with re alone."""
    text = text or ""
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                        re.IGNORECASE | re.ASCII)
    found = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return ",".join(f"{S.KINDS[kind]}:{a}:{b}" for a, kind, b in sorted(found))


def fixed(secrets):
    return ",".join(f"{s['kind']}:{s['start']}:{s['end']}" for s in secrets if s["kind"] != "random")


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(st.sampled_from(
    ["password", "TOKEN", "Api_Key", "secret", "=", ":", " ", '"', "'", "é", "ſ", "K", "AKIA", "AB12CD34EF56GH78",
     "0123456789ab", "ffff", ".", "hunter", "\n"]), max_size=12).map("".join), max_size=3))
def test_fixed_kinds_match_plain_expressions(encoding, texts):
    for _, data, offsets in pieces(pa.array(texts, pa.string())):
        for text, a, b in zip(texts, offsets, offsets[1:]):
            spans = S.text_spans(data[a:b], offsets[:2] * 0 + [0, b - a], encoding, S.Randomness())
            place = lambda p: len(data[a: a + p].tobytes().decode())
            assert ",".join(f"{S.KINDS[k]}:{place(p)}:{place(q)}" for p, k, q in spans if k < 3) == plain_spans(text)


def test_random_strings_are_found_and_ordinary_ones_are_not(encoding):
    draw = random.Random(5)
    letters = string.ascii_letters + string.digits
    made = ["".join(draw.choices(letters, k=draw.randrange(20, 60))) for _ in range(400)]
    assert sum(S.is_random(v, encoding, S.Randomness()) for v in made) >= 390
    ordinary = [
        "getUserAccountBalanceById2", "org/apache/spark/sql/catalyst/Optimizer2", "TestCase_ParseJson_v2_EmptyInput",
        "how-to-bake-bread-in-2019-without-yeast", "Donaudampfschifffahrtsgesellschaft", "4012888888881881401288888888",
        "ththerinationedblesthe", "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaa", "=" * 40, "MAX_RETRY_COUNT_PER_REQUEST_V2",
        "550e8400-e29b-41d4-a716-446655440000", hashlib.sha1(b"x").hexdigest(), hashlib.sha256(b"x").hexdigest().upper(),
        "sha256-47DEQpj8HBSa+/TImW+5JCeuQeRkm5NMpJWZG3hSuFU="]
    assert [v for v in ordinary if S.is_random(v, encoding, S.Randomness())] == []


def test_spans_of_whole_rows(documents):
    key = "q7Rz2LmX9vTb4KpW8sYd1N"
    rows = documents([
        (1, f"é deploy key {key} here"), (2, f'TOKEN = "{key}"'), (3, None), (4, ""), (2, f'TOKEN = "{key}"'),
        (5, f"src=data:image/png;base64,{key}{key}"), (6, "AKIA" + "Z2" * 8), (7, (key + "x") * 5000)])
    got = sorted((r.doc_id, [tuple(s) for s in r.secrets]) for r in S.find_secrets(rows).collect())
    assigned = [("assign", 0, 31, f'TOKEN = "{key}')]
    assert got == [
        (1, [("random", 13, 35, key)]), (2, assigned), (2, assigned), (3, []), (4, []), (5, []),
        (6, [("access", 0, 20, "AKIA" + "Z2" * 8)]), (7, [("random", 0, 115000, (key + "x") * 5000)])]
    assert S.find_secrets(documents([])).collect() == []


def test_whole_documents(spark):
    root = data_dir("sf0.01")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    rows = S.document_secrets(spark, root).collect()
    assert len(rows) == len(texts)
    for r in rows:
        base = plain_spans(texts[r.doc_id])
        assert r.base_sha256 == hashlib.sha256(base.encode()).hexdigest()
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(base.count(f"{k}:") for k in S.KINDS[:3])
        assert r.spans == base  # prose and numbers are left alone
