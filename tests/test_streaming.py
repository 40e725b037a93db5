"""Streaming jobs: input landing in two waves with a restart between them equals the batch result."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

from pyspark.sql import functions as F

from jobsift.plans import streams
from jobsift.streaming import incremental as INC
from jobsift.tables import read_table


def _land(raw, folder, part, parts=4):
    """Write one slice of the landed rows as new files under ``folder/postings_raw.parquet``."""
    piece = raw.where(F.pmod(F.xxhash64("job_ref", "scraped_at"), F.lit(parts)) == part)
    piece.coalesce(1).write.mode("append").parquet(f"{folder}/postings_raw.parquet")


def _two_waves(spark, odd, scratch, job):
    raw = read_table(spark, odd, "postings_raw")
    landing, state = f"{scratch}/landing", f"{scratch}/state"
    _land(raw, landing, 0)
    _land(raw, landing, 1)
    job(spark, landing, state=state, max_files=1)
    _land(raw, landing, 2)
    _land(raw, landing, 3)
    job(spark, landing, state=state, max_files=1)
    # a third run with nothing new changes nothing
    return raw, job(spark, landing, state=state)


def _rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def test_ingest_once_across_restarts(spark, odd, scratch):
    raw, out = _two_waves(spark, odd, scratch, streams.ingest_new_postings)
    assert out.count() == raw.count()
    assert _rows(out) == _rows(INC.clean_landed(raw))


def test_ingest_cleans_names(spark):
    # made-up landed rows for the test
    df = spark.createDataFrame(
        [("a-1", " web ", "  Senior   Data\tEngineer ", "  ", None),
         ("a-2", "web", "Analyst", " Acme   Corp ", None)],
        "job_ref string, source_name string, title string, company_name string, scraped_at timestamp")
    got = {r.job_ref: r for r in INC.clean_landed(df).collect()}
    assert got["a-1"].title == "Senior Data Engineer"
    assert got["a-1"].company_name is None and got["a-1"].source_name == "web"
    assert got["a-2"].company_name == "Acme Corp"


def test_dedupe_stream_emits_each_id_once(spark, odd, scratch):
    raw, out = _two_waves(spark, odd, scratch, streams.dedupe_posting_stream)
    assert out.count() == raw.select("job_ref").distinct().count()
    assert out.select("job_ref").distinct().count() == out.count()
    # every emitted row is one of the landed rows, unchanged
    landed = raw.select(*out.columns)
    assert out.exceptAll(landed).count() == 0


def test_upsert_keeps_latest_and_counts_versions(spark, odd, scratch):
    raw, out = _two_waves(spark, odd, scratch, streams.upsert_latest_postings)
    want = raw.groupBy("job_ref").agg(F.max("scraped_at").alias("latest"),
                                      F.countDistinct("scraped_at").alias("versions"))
    got = out.select("job_ref", F.col("scraped_at").alias("latest"), "versions")
    assert out.count() == raw.select("job_ref").distinct().count()
    assert _rows(got) == _rows(want)


def test_reprocess_source_leaves_other_sources(spark, small, scratch):
    target = f"{scratch}/cleaned"
    first = streams.reprocess_source(spark, small, target=None)
    assert first.count() == read_table(spark, small, "postings_raw").count()
    raw = read_table(spark, small, "postings_raw")
    sources = sorted(r[0] for r in raw.select("source_name").distinct().collect())
    # seed a target, then reprocess one source into it
    from jobsift.operators.cleaning import clean
    from jobsift.plans.context import Context
    ctx = Context(spark, small)
    INC.replace_partitions(clean(ctx.raw(), ctx), target, "source_name")
    before = spark.read.parquet(target).where(F.col("source_name") != sources[-1])
    before_rows = _rows(before.select("job_ref", "scraped_at", "source_name"))
    out = streams.reprocess_source(spark, small, source=sources[-1], target=target)
    after = out.where(F.col("source_name") != sources[-1])
    assert _rows(after.select("job_ref", "scraped_at", "source_name")) == before_rows
    assert out.count() == raw.count()


def test_upsert_replays_change_nothing_and_parts_never_touch_each_other(spark, scratch):
    # made-up landed rows for the test
    columns = ("job_ref string, source_name string, title string, company_name string, min_salary double, "
               "max_salary double, url string, scraped_at timestamp")
    def landed(*rows):
        return spark.createDataFrame([(i, "web", t, None, None, None, None, datetime(2024, 1, d)) for i, t, d in rows],
                                     columns)
    target = f"{scratch}/current"
    add = INC.upsert_batch(target)
    add(landed(("a-1", "old", 1), ("a-2", "only", 1)), 0)
    before = {str(p): p.stat().st_mtime_ns for p in Path(target).rglob("*.parquet")}
    for _ in range(2):  # the second call is a replay after a crash
        add(landed(("a-1", "new", 3), ("a-1", "late", 2)), 1)
    assert {p: t for p, t in ((str(p), p.stat().st_mtime_ns) for p in Path(target).rglob("*.parquet"))
            if p in before} == before
    got = {r.job_ref: (r.title, r.versions) for r in INC.read_current(spark, target).collect()}
    assert got == {"a-1": ("new", 3), "a-2": ("only", 1)}


def test_a_source_without_rows_left_is_cleared(spark, scratch):
    rows = spark.createDataFrame([(1, "a: b/c"), (2, "web")], "n int, source_name string")
    INC.replace_partitions(rows, f"{scratch}/t", "source_name")
    INC.replace_partition(rows.limit(0), f"{scratch}/t", "source_name", "a: b/c")
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/t").collect()] == [(2, "web")]
