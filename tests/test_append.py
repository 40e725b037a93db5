"""Adding batches to a stored star: hand-worked ids, rejected rows, empty batches, and a plain model in Python."""

from __future__ import annotations

from datetime import datetime

import pytest

from jobsift.operators.append import append_star, load_batch
from jobsift.plans.model import append_star_batch

SCHEMAS = {
    "companies": "company_id long, company_name string",
    "locations": "location_id long, city string, country string, iso_code string",
    "skills": "skill_id long, skill_name string",
    "role_names": "role_id long, role_name string",
    "job_postings": "job_id long, title string, company_id long, location_id long",
    "job_skills": "job_id long, skill_id long",
    "job_roles": "job_id long, role_id long",
    "job_levels": "job_id long, level_name string",
}


@pytest.fixture()
def star(spark):
    def make(**rows):
        return {name: spark.createDataFrame(rows.get(name, []), schema) for name, schema in SCHEMAS.items()}
    return make


def rows(table):
    return sorted((tuple(r) for r in table.collect()), key=str)


def stored_rows():
    return dict(companies=[(1, "Acme"), (2, "Bolt")], locations=[(1, "Oslo", None, "no"), (2, None, "Chad", None)],
                skills=[(1, "sql"), (2, "r")], role_names=[(1, "analyst")],
                job_postings=[(1, "a", 1, 1), (2, "b", 2, None)], job_skills=[(1, 1)], job_roles=[(1, 1)],
                job_levels=[(2, "Mid")])


def batch_rows():
    return dict(
        companies=[(1, "Cube"), (2, "Bolt"), (3, "Apex"), (4, "Cube"), (None, "Lost")],
        locations=[(1, None, "Chad", None), (2, "Oslo", "Norway", "no")],
        skills=[(1, "r"), (2, "go")], role_names=[(1, "engineer"), (2, "analyst")],
        job_postings=[(1, "c", 4, 1), (2, "d", 2, 2), (3, "e", 9, 1), (4, "f", None, None), (None, "g", 1, 1)],
        job_skills=[(1, 1), (1, 2), (3, 1), (2, None), (2, 7), (8, 1)], job_roles=[(1, 2), (2, 1)],
        job_levels=[(1, "Lead"), (1, None)])


def test_batch_ids_are_remapped_in_every_table(star):
    found = append_star(star(**stored_rows()), star(**batch_rows()))
    added = {name: rows(t) for name, t in found.added.items()}
    assert added == {
        "companies": [(3, "Cube"), (4, "Apex")], "locations": [(3, "Oslo", "Norway", "no")], "skills": [(3, "go")],
        "role_names": [(2, "engineer")],
        "job_postings": [(3, "c", 3, 2), (4, "d", 2, 3), (6, "f", None, None)],
        "job_skills": [(3, 2), (3, 3)], "job_roles": [(3, 1), (4, 2)], "job_levels": [(3, "Lead")]}
    rejected = {name: rows(t) for name, t in found.rejected.items() if rows(t)}
    assert rejected == {
        "companies": [(None, "Lost")], "job_postings": [(5, "e", 9, 2), (None, "g", 3, 2)],
        "job_skills": [(10, 2), (4, 7), (4, None), (5, 2)], "job_levels": [(3, None)]}


def test_loading_twice_and_an_empty_batch(spark, star, scratch):
    load_batch(spark, scratch, star(**stored_rows()), first=True)
    report = {r.table_name: (r.inserted, r.skipped) for r in load_batch(spark, scratch, star(**batch_rows())).collect()}
    assert report["job_postings"] == (3, 2) and report["job_skills"] == (2, 4) and report["companies"] == (2, 1)
    before = {name: rows(spark.read.parquet(f"{scratch}/{name}")) for name in SCHEMAS}
    assert [tuple(r)[1:] for r in load_batch(spark, scratch, star()).collect()] == [(0, 0)] * len(SCHEMAS)
    assert {name: rows(spark.read.parquet(f"{scratch}/{name}")) for name in SCHEMAS} == before
    assert [i for i, _, _, _ in before["job_postings"]] == [1, 2, 3, 4, 6]


def test_postings_before_and_after_the_start_of_the_batch(spark, odd):
    landed = spark.read.parquet(f"{odd}/postings_raw.parquet").select("job_ref", "scraped_at", "company_name").collect()
    want, ids = [], {}
    for late in (False, True):
        part = sorted((r.scraped_at, r.job_ref, " ".join(r.company_name.split())) for r in landed
                      if (r.scraped_at >= datetime(2024, 1, 1)) == late
                      and (r.company_name or "").strip() not in ("", "NA", "nan", "NaN", "_NA_"))
        for at, ref, name in part:
            want.append((len(want) + 1, ref, at, name, ids.setdefault(name, len(ids) + 1)))
    assert want and [tuple(r) for r in append_star_batch(spark, odd).orderBy("job_id").collect()] == want
