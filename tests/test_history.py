"""Offer history and other corrected tables: any order of arrival, replays and many batches give the same result."""

from __future__ import annotations

import random
from datetime import datetime

import pytest

from jobsift.plans import rows, streams
from jobsift.streaming.history import OFFER, history_table, landed_periods, read_history
from jobsift.streaming.versioned import PARTS_PER_LEVEL
from jobsift.tables import LOOKUPS, read_table

RECORD = ("job_ref string, scraped_at timestamp, title string, company_name string, location string, "
          "min_salary double, max_salary double, currency string")


def record(ref, day, title, low=None):
    return ref, datetime(2024, 1, day), title, "Acme", None, low, None, None


def periods(table):
    return sorted((tuple(r) for r in table.collect()), key=str)


def plain_history(records):
    """Periods of each posting, walked record by record."""
    out = []
    for ref in {r[0] for r in records}:
        own = []
        for r in sorted({r for r in records if r[0] == ref}, key=lambda r: r[1]):
            if not own or own[-1][2] != r[2:]:
                own.append([r[1], None, r[2:]])
                if len(own) > 1:
                    own[-2][1] = r[1]
        out += [(ref, a, b, *offer) for a, b, offer in own]
    return sorted(out, key=str)


def test_late_records_extend_split_and_precede_periods(spark, scratch):
    table = history_table(scratch)(spark)
    steps = [
        ([record("a", 5, "x"), record("a", 9, "x")], [(5, None, "x")]),
        ([record("a", 7, "y")], [(5, 7, "x"), (7, 9, "y"), (9, None, "x")]),
        ([record("a", 2, "x"), record("a", 12, "x", 1.0)], [(2, 7, "x"), (7, 9, "y"), (9, 12, "x"), (12, None, "x")]),
        ([record("a", 7, "y"), record("a", 9, "x")], [(2, 7, "x"), (7, 9, "y"), (9, 12, "x"), (12, None, "x")])]
    for number, (landed, want) in enumerate(steps):
        for _ in range(2):  # the second call is a replay after a crash
            table.add(landed_periods(spark.createDataFrame(landed, RECORD)), "s", number)
        got = [(r.valid_from.day, r.valid_to and r.valid_to.day, r.title)
               for r in read_history(spark, scratch).orderBy("valid_from").collect()]
        assert got == want


def test_any_order_and_many_batches_give_the_same_periods(spark, scratch):
    draw = random.Random(4)
    records = [record(draw.choice("abc"), d, draw.choice("xy")) for d in range(1, 29) for _ in range(2)]
    records = list({r[:2]: r for r in records}.values())
    draw.shuffle(records)
    table = history_table(scratch)(spark)
    for number in range(PARTS_PER_LEVEL + 2):
        table.add(landed_periods(spark.createDataFrame(records[number::PARTS_PER_LEVEL + 2], RECORD)), "s", number)
    assert len(table._manifest()["parts"]) == 3  # eight parts were merged into one
    assert periods(read_history(spark, scratch)) == plain_history(records)


def test_an_empty_stream_has_no_history(spark, scratch):
    assert read_history(spark, scratch).collect() == []


@pytest.fixture()
def landing(spark, odd, scratch):
    """Postings that land in two waves; calls a job after each."""
    raw = read_table(spark, odd, "postings_raw")

    def run(job):
        late, early = raw.where("day(scraped_at) < 15"), raw.where("day(scraped_at) >= 15")
        for wave in (early, late, late.limit(20)):
            wave.repartition(2).write.mode("append").parquet(f"{scratch}/landing/postings_raw.parquet")
            for name in LOOKUPS:
                read_table(spark, odd, name).write.mode("ignore").parquet(f"{scratch}/landing/{name}.parquet")
            out = job(spark, f"{scratch}/landing", state=f"{scratch}/state", max_files=1)
        return raw, out
    return run


def test_history_of_landed_postings(landing):
    raw, out = landing(streams.track_offer_changes)
    assert periods(out) == plain_history([tuple(r) for r in raw.select("job_ref", "scraped_at", *OFFER).collect()])


def test_board_counts_each_posting_by_its_newest_record(spark, odd, landing):
    _, out = landing(streams.live_market_board)
    key = lambda r: (r.job_ref, r.scraped_at)
    place = {key(r): r.country_code for r in rows.resolve_city(spark, odd).collect()}
    month = {key(r): r.posted_on and r.posted_on.replace(day=1) for r in rows.normalize_posted_date(spark, odd).collect()}
    pay = {key(r): None if r.min_usd is None else (r.min_usd + r.max_usd) / 2
           for r in rows.annualize_salary(spark, odd).collect()}
    want = {}
    for latest in {k[0]: k for k in sorted(place)}.values():
        want.setdefault((place[latest], month[latest]), []).append(pay[latest])
    got = {(r.country_code, r.month): (r.postings, r.salaried, r.mean_usd) for r in out.collect()}
    assert got.keys() == want.keys()
    for group, pays in want.items():
        known = [p for p in pays if p is not None]
        assert got[group][:2] == (len(pays), len(known))
        assert got[group][2] == (pytest.approx(sum(known) / len(known)) if known else None)
