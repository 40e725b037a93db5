"""Skill matching against a plain-Python version over every description of the small and odd tables."""

from __future__ import annotations

import ast
import re

import pandas as pd
import pytest

from jobsift.plans import rows
from tests.conftest import data_dir


def _occurs(text, term):
    return re.search(rf"(?<![^\W_]){re.escape(term)}(?![^\W_])", text) is not None


def _lexicon(folder):
    lex = pd.read_parquet(f"{folder}/skill_lexicon.parquet").sort_values("priority")
    return list(lex.itertuples(index=False))


def _description_skills(desc, lex):
    if desc is None:
        return []
    t = desc.lower()
    out = set()
    for s in lex:
        if not any(_occurs(t, a) for a in s.aliases):
            continue
        if len(s.strong_terms) and not any(_occurs(t, x) for x in s.strong_terms):
            continue
        if any(_occurs(t, x) for x in s.exclude_terms):
            continue
        out.add(s.canonical_skill)
    return sorted(out)


def _field_tokens(text):
    s = text.strip()
    items = None
    if (s.startswith("[") and s.endswith("]")) or (s.startswith("{") and s.endswith("}")):
        try:
            v = ast.literal_eval(s)
            items = [str(x) for x in (v.keys() if isinstance(v, dict) else v)]
        except (ValueError, SyntaxError):
            items = None
    if items is None:
        items = re.split(r"[|,/;\n]", s)
    toks = [t.strip().lower().replace("'", "").replace('"', "").strip() for t in items]
    return [t for t in toks if t]


def _field_skills(text, lex):
    if text is None:
        return [], []
    skills, unmatched = [], []
    for tok in _field_tokens(text):
        hit = next((s.canonical_skill for s in lex if tok in list(s.aliases)), None)
        if hit is None:
            hit = next((s.canonical_skill for s in lex if any(_occurs(tok, x) for x in s.strong_terms)), None)
        if hit is None:
            if tok not in unmatched:
                unmatched.append(tok)
        elif hit not in skills:
            skills.append(hit)
    return skills, unmatched


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return data_dir(request.param)


def test_extract_skills_matches_python(spark, folder):
    lex = _lexicon(folder)
    raw = pd.read_parquet(f"{folder}/postings_raw.parquet")
    want = sorted((r.job_ref, str(r.scraped_at), tuple(_description_skills(r.job_description, lex)))
                  for r in raw.itertuples())
    got = sorted((r.job_ref, str(pd.Timestamp(r.scraped_at)), tuple(r.skills))
                 for r in rows.extract_skills(spark, folder).collect())
    assert got == want


def test_canonicalize_skill_field_matches_python(spark, folder):
    lex = _lexicon(folder)
    raw = pd.read_parquet(f"{folder}/postings_raw.parquet")
    want = sorted((r.job_ref, str(r.scraped_at), *map(tuple, _field_skills(r.skills, lex)))
                  for r in raw.itertuples())
    got = sorted((r.job_ref, str(pd.Timestamp(r.scraped_at)), tuple(r.skills), tuple(r.unmatched))
                 for r in rows.canonicalize_skill_field(spark, folder).collect())
    bad = [(g, w) for g, w in zip(got, want) if g != w]
    assert not bad, bad[:5]


def test_skill_field_examples():
    lex = [type("S", (), {"canonical_skill": n, "aliases": a, "strong_terms": s, "priority": p})
           for n, a, s, p in [("SQL", ["sql"], [], 1), ("R", ["r"], [], 2), ("Spark", ["spark"], ["pyspark"], 3)]]
    assert _field_skills("sql, r, pyspark, unify", lex) == (["SQL", "R", "Spark"], ["unify"])
