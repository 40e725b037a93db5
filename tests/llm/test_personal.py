"""Personal data: fixed kinds against plain regular expressions, learned cues, odd rows.

All addresses, numbers and keys here are made up for the test.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from jobsift.llm import personal as P
from tests.conftest import data_dir


def plain_spans(text):
    """The four kinds by their defining expressions, with re alone."""
    text = text or ""
    found = [("email", m) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", m) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
              if all(int(p) <= 255 for p in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(c) for c in m[0] if c.isdigit()][::-1]
        total = sum(d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for i, d in enumerate(digits))
        if 16 <= len(digits) <= 19 and total % 10 == 0:
            found.append(("card", m))
    found += [("phone", m) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
              if 8 <= sum(c.isdigit() for c in m[0]) <= 15]
    return ",".join(f"{kind}:{m.start()}:{m.end()}" for kind, m in found)


def scanned(texts):
    return [r["base"] for r in P.scan_texts(pa.array(texts, pa.string())).to_pylist()]


def test_fixed_kinds_match_plain_expressions():
    texts = [None, "", "é mail a.b@x.org, c@d, @e.fr a@b.c_d@x.y.", "1.2.3.4.5.6.7.8 256.1.1.1 001.2.3.4",
             "4111 1111 1111 1111 and 4111-1111-1111-1112", "+1 (499) 555-6503, +44 20. ++49-30-1234567 +1234",
             "a" * 3000 + "@example.com", "9" * 5000, "x@y.z" * 50]
    assert scanned(texts) == [plain_spans(t) for t in texts]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(alphabet="a1.2@+- ()é\n49", max_size=60), max_size=4))
def test_fixed_kinds_match_on_random_texts(texts):
    assert scanned(texts) == [plain_spans(t) for t in texts]


def test_cues_learned_from_keys_find_other_identifiers(documents):
    key = lambda i: hashlib.sha256(str(i).encode()).hexdigest()[:40]
    docs = documents(
        [(i, f'We set token = "{key(i)}" here.') for i in range(6)]
        + [(10 + i, f"login with password={key(50 + i)[:17]}f1 now") for i in range(6)]
        + [(20, "password=Sommerregen! is what é wrote"), (21, "subject: gardening, colour: turquoise"), (22, None),
           (20, "password=Sommerregen! is what é wrote")]
        + [(30 + i, f"colour: {c}") for i, c in enumerate(["turquoise", "crimson", "magenta", "vermilion"])])
    rows = P.find_personal_data(docs).collect()
    got = {r.doc_id: r.more for r in rows}
    assert len(rows) == docs.count()
    assert got[0] == "keyed:16:56" and got[10] == "keyed:20:39"
    assert [r.more for r in rows if r.doc_id == 20] == ["keyed:9:21"] * 2
    assert {got[i] for i in (21, 22, 30, 31, 32, 33)} == {""}


def test_long_values_are_taken_to_their_end():
    for value in ("eyJhbGciOi." * 90 + "xYz", "0123456789abcdef" * 20):
        found = P.scan_texts(pa.array([f"token={value} and more"])).to_pylist()[0]["cues"]
        assert [(c["start"], c["end"]) for c in found] == [(6, 6 + len(value))]


def test_placeholders_behind_a_good_cue_leave_plain_words_and_links_alone(documents):
    key = lambda i: hashlib.sha256(str(i).encode()).hexdigest()[:40]
    words = ["gardening", "turquoise", "weather", "holidays", "kitchen", "railway", "harbour", "mountain"]
    docs = documents(
        [(i, f'token = "{key(i)}"') for i in range(30)]
        + [(40, 'token = "changeme"'), (41, 'token = "//your.token/here"')]
        + [(50 + i, f"subject: {w} and note: {w}s, see https://{w}.example/{w}") for i, w in enumerate(words)])
    got = {r.doc_id: r.more for r in P.find_personal_data(docs).collect()}
    assert got[0] == "keyed:9:49" and got[40] == "keyed:9:17"
    assert {got[50 + i] for i in range(len(words))} == {""}


def test_empty_table_and_whole_documents(spark, documents):
    assert P.find_personal_data(documents([])).collect() == []
    root = data_dir("odd")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    for r in P.document_personal_data(spark, root).collect():
        base = plain_spans(texts[r.doc_id])
        assert r.base_sha256 == hashlib.sha256(base.encode()).hexdigest() and r.spans.startswith(base)
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(base.count(f"{k}:") for k in P.KINDS)
