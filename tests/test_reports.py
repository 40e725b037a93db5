"""Reports built from the row-level jobs, checked against the same composition in pandas."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import pandas as pd
import pytest

from jobsift.plans.context import Context
from jobsift.plans import reports
from tests.conftest import data_dir
from tests.test_skills import _description_skills, _field_skills, _lexicon


def _deduped(raw):
    def part(s):
        return s.fillna("").str.strip().str.lower()
    key = raw.url.where(raw.url.notna(), "\x00" + part(raw.title) + "\x01" + part(raw.company_name)
                        + "\x01" + part(raw.location))
    order = raw.assign(__k=key).sort_values(["scraped_at", "job_ref"])
    return order.drop_duplicates("__k", keep="first")


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_top_skills_matches_pandas(spark, name):
    folder = data_dir(name)
    lex = _lexicon(folder)
    base = _deduped(pd.read_parquet(f"{folder}/postings_raw.parquet"))
    counts: dict[str, int] = {}
    for r in base.itertuples():
        skills = set(_description_skills(r.job_description, lex)) | set(_field_skills(r.skills, lex)[0])
        for s in skills:
            counts[s] = counts.get(s, 0) + 1
    top = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    total_top = sum(c for _, c in top)
    want = [(i + 1, s, c, c / total_top, c / len(base)) for i, (s, c) in enumerate(top)]
    got = [(r["rank"], r.skill, r["count"], r.share_top, r.share_all)
           for r in reports.top_skills(spark, folder).orderBy("rank").collect()]
    assert [g[:3] for g in got] == [w[:3] for w in want]
    assert all(g[3] == pytest.approx(w[3]) and g[4] == pytest.approx(w[4]) for g, w in zip(got, want))


def test_skill_pairs_and_work_mode_shares(spark, small):
    root = small
    ctx = Context(spark, root)
    rows = ctx.base(["posted_on", "work_mode"], country=True, skills=True).collect()
    pairs = Counter((r.country_code, a, b) for r in rows for a, b in combinations(sorted(set(r.skill_list)), 2))
    got = reports.skill_pair_counts(spark, root).collect()
    assert pairs and {tuple(r)[:3]: r.postings for r in got} == pairs and len(got) == len(pairs)
    modes = Counter((r.posted_on.year, r.country_code, r.work_mode) for r in rows if r.posted_on and r.work_mode)
    groups = Counter()
    for (year, country, _), n in modes.items():
        groups[year, country] += n
    got = reports.remote_share_trend(spark, root).collect()
    assert {tuple(r)[:3]: (r.postings, r.share) for r in got} == {
        k: (n, n / groups[k[:2]]) for k, n in modes.items()}
