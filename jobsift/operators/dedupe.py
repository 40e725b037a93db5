"""Deduplication and set operations on posting tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift.functions.text import strip


def posting_key(df: DataFrame):
    """Duplicate key: the URL, or without one the trimmed lower-case
    (title, company, location) triple with NULL parts as empty text."""
    def part(c):
        return F.coalesce(F.lower(strip(F.col(c))), F.lit(""))
    return F.when(F.col("url").isNotNull(), F.struct(F.col("url").alias("u"), F.lit(None).cast("string").alias("t"),
                                                     F.lit(None).cast("string").alias("c"), F.lit(None).cast("string").alias("l"))) \
        .otherwise(F.struct(F.lit(None).cast("string").alias("u"), part("title").alias("t"),
                            part("company_name").alias("c"), part("location").alias("l")))


def dedupe_postings(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per duplicate key: the first landed (smallest scraped_at, then job_ref).

    Written as a hash aggregate (``min_by`` the landing order) rather than a
    sorted window, so the map side already keeps one row per key and a hot
    key never has to be sorted in one task.  ``keep`` names the columns to
    carry through; the scan then reads only those and the key columns,
    instead of every column (long descriptions included).
    """
    cols = keep or raw.columns
    payload = F.struct(*[F.col(c).alias(c) for c in cols])
    order = F.struct(F.col("scraped_at"), F.col("job_ref"))
    best = (raw.withColumn("__key", posting_key(raw))
            .groupBy("__key").agg(F.min_by(payload, order).alias("__row")))
    return best.select(*[F.col("__row")[c].alias(c) for c in cols])


def new_records(batch: DataFrame, stored_ids: DataFrame, key: str) -> DataFrame:
    """Batch rows with a present key that is not stored and occurs once in the batch."""
    present = batch.where(F.col(key).isNotNull())
    once = present.groupBy(key).count().where(F.col("count") == 1).select(key)
    stored = stored_ids.select(F.col(stored_ids.columns[0]).alias(key)).where(F.col(key).isNotNull())
    return (present.join(once, key, "left_semi")
            .join(stored, key, "left_anti"))


def append_distinct(existing: DataFrame, new: DataFrame) -> DataFrame:
    """Add rows to a report and keep each distinct row once."""
    return existing.unionByName(new).distinct()
