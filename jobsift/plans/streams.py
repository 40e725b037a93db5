"""Incremental posting jobs: ingest once, emit ids once, keep the latest record, reprocess a source.

Each job takes a data folder, reads ``postings_raw`` as a file stream and
keeps its memory (checkpoint, state, target table) in folders it is given or,
by default, in fresh folders below the session's shared work dir.  Calling a
job again with the same folders continues where the last run stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.operators.cleaning import clean
from jobsift.plans.context import Context
from jobsift.runtime import fresh_path
from jobsift.streaming import incremental as INC
from jobsift.streaming.history import OFFER, history_table, landed_periods, read_history
from jobsift.streaming.versioned import VersionedTable, adding
from jobsift.tables import POSTINGS_RAW, table_path

STREAM_COLUMNS = ["job_ref", "source_name", "title", "company_name", "posted_date",
                  "min_salary", "max_salary", "url", "scraped_at"]


def _folders(spark: SparkSession, name: str, state: str | None) -> tuple[str, str]:
    base = state or fresh_path(spark, name)
    return f"{base}/checkpoint", f"{base}/table"


def ingest_new_postings(spark: SparkSession, root: str, state: str | None = None,
                        max_files: int | None = None) -> DataFrame:
    """Clean each landed record once and append it to the cleaned table.

    The file sink commits each batch's files in its own log together with
    the source offsets, so a restart neither loses nor repeats a record.
    """
    checkpoint, target = _folders(spark, "ingest", state)
    stream = INC.read_stream(spark, table_path(root, "postings_raw"), POSTINGS_RAW, max_files)
    INC.run_available(INC.clean_landed(stream), checkpoint, sink=target)
    return spark.read.parquet(target)


def dedupe_posting_stream(spark: SparkSession, root: str, state: str | None = None,
                          max_files: int | None = None) -> DataFrame:
    """Emit each job_ref once across all runs; later records of an emitted id are dropped."""
    checkpoint, target = _folders(spark, "dedupe-stream", state)
    stream = INC.read_stream(spark, table_path(root, "postings_raw"), POSTINGS_RAW, max_files)
    INC.run_available(INC.dedupe_stream(stream.select(*STREAM_COLUMNS), "job_ref"),
                      checkpoint, sink=target)
    return spark.read.parquet(target)


def upsert_latest_postings(spark: SparkSession, root: str, state: str | None = None,
                           max_files: int | None = None) -> DataFrame:
    """Current state per job_ref: the latest record and the number of distinct re-crawls."""
    checkpoint, target = _folders(spark, "upsert", state)
    stream = INC.read_stream(spark, table_path(root, "postings_raw"), POSTINGS_RAW, max_files)
    INC.run_available(stream, checkpoint, batch_fn=INC.upsert_batch(target))
    return INC.read_current(spark, target)


def track_offer_changes(spark: SparkSession, root: str, state: str | None = None,
                        max_files: int | None = None) -> DataFrame:
    """Full history of each posting: every offer with the time it was first seen and the time the next one was."""
    checkpoint, target = _folders(spark, "offer-history", state)
    stream = INC.read_stream(spark, table_path(root, "postings_raw"), POSTINGS_RAW, max_files)
    INC.run_available(stream.select("job_ref", "scraped_at", *OFFER), checkpoint,
                      batch_fn=adding(history_table(target), landed_periods))
    return read_history(spark, target)


BOARD = "job_ref string, scraped_at timestamp, city string, month date, mid_usd double"


def live_market_board(spark: SparkSession, root: str, state: str | None = None,
                      max_files: int | None = None) -> DataFrame:
    """Postings and mean pay per country and month, each posting counted once by its newest record.

    The newest record of every posting is what is stored, so one that moves to another country or month leaves its old
    group with the same batch.
    """
    ctx = Context(spark, root)
    checkpoint, target = _folders(spark, "market-board", state)

    def latest(rows: DataFrame) -> DataFrame:
        newest = F.max(F.struct("scraped_at", "city", "month", "mid_usd")).alias("r")
        return rows.groupBy("job_ref").agg(newest).select("job_ref", "r.*")

    stream = INC.read_stream(spark, table_path(root, "postings_raw"), POSTINGS_RAW, max_files)
    records = ctx.normalized(stream).select(
        "job_ref", "scraped_at", "city", F.trunc("posted_on", "month").alias("month"), "mid_usd")
    table = lambda session: VersionedTable(session, target, BOARD, latest)
    INC.run_available(records, checkpoint, batch_fn=adding(table))
    return ctx.with_country(table(spark).read()).groupBy("country_code", "month").agg(
        F.count("*").alias("postings"), F.count("mid_usd").alias("salaried"), F.avg("mid_usd").alias("mean_usd"))


def reprocess_source(spark: SparkSession, root: str, source: str | None = None,
                     target: str | None = None) -> DataFrame:
    """Recompute one source's cleaned rows and replace only that source's partition.

    Without a ``target`` the job first builds the cleaned table for all
    sources (partitioned by source), then reprocesses ``source`` (by default
    the first source name) as a later run would.  The filter on the source
    reaches the Parquet scan, so only that source's landed rows are read.
    """
    ctx = Context(spark, root)
    if target is None:
        target = fresh_path(spark, "cleaned-by-source")
        INC.replace_partitions(clean(ctx.raw(), ctx), target, "source_name")
    if source is None:
        source = ctx.raw().agg(F.min("source_name")).first()[0]
    one = ctx.raw().where(F.col("source_name") == source)
    INC.replace_partition(clean(one, ctx), target, "source_name", source)
    return spark.read.parquet(target)
