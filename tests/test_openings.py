"""Job openings: chained links on hand-made records, a plain union-find over landed postings, merged records."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from jobsift.operators.openings import link_openings
from jobsift.plans import openings, rows
from tests.conftest import data_dir

RECORD = "job_ref string, url string, title_key string, company_key string, city_key string, date date"


def test_links_chain_over_urls_and_neighbouring_dates(spark):
    day = lambda n: date.fromordinal(date(2024, 1, 1).toordinal() + n)
    like = ("analyst", "ACME", "no|Oslo")
    records = [
        ("a", "u1", *like, day(0)), ("b", None, *like, day(30)), ("c", "", *like, day(60)),  # 60 days apart in a chain
        ("d", None, *like, day(91)), ("e", "u2", *like, day(95)),                             # after a longer gap
        ("f", "u2", "other", None, None, day(500)), ("g", "", "analyst", "ACME", None, day(0)),
        ("h", None, "analyst", "", "no|Oslo", day(0)), ("i", None, "analyst", "", "no|Oslo", day(0)),
        ("z", "u9", "x", "X", "y", day(0)), ("a", "u9", "x", "Z", "y", day(900)), ("a", "u1", *like, day(0)),
        (None, "u1", *like, day(0))]
    got = {r.job_ref: r.opening_id for r in link_openings(spark.createDataFrame(records, RECORD)).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "z": "a", "d": "d", "e": "d", "f": "d", "g": "g", "h": "h", "i": "i"}
    assert link_openings(spark.createDataFrame([], RECORD)).collect() == []


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_openings_of_landed_postings_match_a_plain_union_find(spark, folder):
    root_dir = data_dir(folder)
    landed = {(r.job_ref, r.scraped_at): r for r in spark.read.parquet(f"{root_dir}/postings_raw.parquet").select(
        "job_ref", "scraped_at", "url", "title", "company_name", "source_name").collect()}
    posted = {(r.job_ref, r.scraped_at): r.posted_on for r in rows.normalize_posted_date(spark, root_dir).collect()}
    place = {(r.job_ref, r.scraped_at): (r.city_resolved, r.country_code)
             for r in rows.resolve_city(spark, root_dir).collect()}
    above = {r: r for r, _ in landed}

    def root(ref):
        while above[ref] != ref:
            ref = above[ref]
        return ref

    urls, like, dates = {}, {}, {}
    for key, r in landed.items():
        dates[key] = posted[key] or key[1].date()
        if r.url:
            urls.setdefault(r.url, []).append(key[0])
        title, company = " ".join(r.title.split()).lower(), " ".join((r.company_name or "").split()).upper()
        if title and company and place[key][0]:
            like.setdefault((title, company, place[key]), []).append((dates[key], key[0]))
    pairs = [(refs[0], x) for refs in urls.values() for x in refs]
    for found in like.values():
        found.sort()
        pairs += [(a[1], b[1]) for a, b in zip(found, found[1:]) if (b[0] - a[0]).days <= 30]
    for a, b in pairs:
        a, b = sorted((root(a), root(b)))
        above[b] = a
    want = {}
    for key, r in landed.items():
        own = want.setdefault(root(key[0]), [0, set(), dates[key], dates[key]])
        own[0] += 1
        own[1].add(r.source_name)
        own[2:] = min(own[2], dates[key]), max(own[3], dates[key])
    got = {r.opening_id: tuple(r)[1:] for r in openings.link_openings(spark, root_dir).collect()}
    assert got == {k: (n, len(s), a, b) for k, (n, s, a, b) in want.items()}
    assert max(v[0] for v in got.values()) >= 2
    merged = {r.opening_id: r.records for r in openings.merge_openings(spark, root_dir).collect()}
    assert merged == {k: v[0] for k, v in got.items()}


def test_fields_come_from_the_newest_record_that_knows_them(spark):
    at = lambda d: datetime(2024, 1, d)
    records = spark.createDataFrame(
        [("o", "b", at(3), "New", None, None, None), ("o", "c", at(2), "Old", "u", 10.001, 20.0),
         ("o", "a", at(2), "old", "v", 10.004, 20.0), ("o", "d", at(1), "New", "v", 5.0, None),
         ("p", "e", at(1), None, None, None, None)],
        "o string, job_ref string, scraped_at timestamp, title string, url string, low double, high double")
    cents = F.struct(F.round(F.col("low") * 100).alias("low"))
    fields = {"title": ["title"], "url": ["url"], "pay": ["low", "high"]}
    got = openings.merge_records(records, "o", fields, {"pay": cents})
    assert sorted(tuple(r) for r in got.collect()) == [
        ("o", "New", "v", 10.004, 20.0, 4, 3), ("p", None, None, None, None, 1, 0)]
