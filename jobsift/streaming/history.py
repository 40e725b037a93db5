"""What each posting offered, from when until when, kept right while crawls land in any order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobsift.streaming.versioned import VersionedTable

#: What makes up an offer; two records with the same values belong to one period.
OFFER = ["title", "company_name", "location", "min_salary", "max_salary", "currency"]
PERIODS = ("job_ref string, title string, company_name string, location string, min_salary double, "
           "max_salary double, currency string, seen array<timestamp>")


def landed_periods(records: DataFrame) -> DataFrame:
    """Each record as a period of its own."""
    return records.select("job_ref", *OFFER, F.array("scraped_at").alias("seen"))


def merge_periods(periods: DataFrame) -> DataFrame:
    """Join neighbouring periods of a posting with the same offer, and split those that a record falls into.

    ``seen`` holds the times of all records of a period: only they tell where a
    late record with another offer ends.  Records with the same posting and
    time are copies; should they differ, the greatest offer counts.
    """
    records = (periods.select("job_ref", F.explode("seen").alias("at"), F.struct(*OFFER).alias("offer"))
               .groupBy("job_ref", "at").agg(F.max("offer").alias("offer")))
    in_order = Window.partitionBy("job_ref").orderBy("at")
    before = F.lag("offer").over(in_order)
    begins = F.when((F.row_number().over(in_order) > 1) & F.col("offer").eqNullSafe(before), 0).otherwise(1)
    return (records.withColumn("begins", begins).withColumn("period", F.sum("begins").over(in_order))
            .groupBy("job_ref", "period").agg(F.first("offer").alias("offer"),
                                              F.array_sort(F.collect_list("at")).alias("seen"))
            .select("job_ref", "offer.*", "seen"))


def history_table(path: str):
    """The history below ``path``, for a given session."""
    return lambda spark: VersionedTable(spark, path, PERIODS, merge_periods)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """One row per period: what was offered, ``valid_from`` and ``valid_to`` (NULL for what holds now)."""
    start = F.col("seen")[0]
    return history_table(path)(spark).read().select(
        "job_ref", start.alias("valid_from"),
        F.lead(start).over(Window.partitionBy("job_ref").orderBy(start)).alias("valid_to"), *OFFER)
