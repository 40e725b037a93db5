"""Which posting records belong to the same job opening.

A link between two records is never spelled out.  What records can share (a
URL, or a title, company and city within a stretch of time) is a place where
they meet, and each of them is linked to one member of it.  So an opening with
thousands of records, or a company with millions, costs no more than its rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobsift.operators.components import connected_components
from jobsift.scratch import Scratch

#: Records of the same title, company and city belong together up to this many days apart.
DAYS_APART = 30


def meeting_points(records: DataFrame, days: int = DAYS_APART) -> DataFrame:
    """(job_ref, point) for every URL and every stretch of like postings that a record takes part in.

    Links chain, so like postings belong together as long as no gap between
    neighbouring dates is longer than ``days``.  Each date of a key counts once,
    which bounds what is sorted by the number of days, not of records.
    """
    by_url = records.where(F.col("url") != "").select("job_ref", F.concat(F.lit("url "), "url").alias("point"))
    key = ["title_key", "company_key", "city_key"]
    like = records.where(reduce(lambda a, b: a & b, [F.coalesce(F.col(c) != "", F.lit(False)) for c in key]))
    in_order = Window.partitionBy(*key).orderBy("date")
    gap = F.datediff("date", F.lag("date").over(in_order))
    starts = (like.select(*key, "date").distinct()
              .withColumn("begins", F.when(F.coalesce(gap > days, F.lit(True)), F.col("date")))
              .withColumn("begins", F.max("begins").over(in_order)))
    # A digest keeps the names of meeting points short.
    by_likeness = (like.select("job_ref", *key, "date").distinct().join(starts, [*key, "date"])
                   .select("job_ref", F.sha2(F.to_json(F.struct(*key, "begins")), 256).alias("point")))
    return by_url.union(by_likeness).distinct()


def link_openings(records: DataFrame, days: int = DAYS_APART) -> DataFrame:
    """Every job_ref with its ``opening_id``, the smallest job_ref that it reaches over shared records.

    ``records`` has job_ref, url, title_key, company_key, city_key and date; keys
    are compared as they are, and a NULL or empty one links nothing.  Records
    without job_ref are left out.  Repeated rows change nothing.
    """
    with Scratch(records.sparkSession) as scratch:
        records = scratch.store(records.where(F.col("job_ref").isNotNull()))
        points = scratch.store(meeting_points(records, days))
        shared = (points.groupBy("point").agg(F.min("job_ref").alias("b"), F.max("job_ref").alias("last"))
                  .where("b != last").drop("last"))
        links = points.join(shared, "point").select(F.col("job_ref").alias("a"), "b")
        found = connected_components(links, scratch)
        names = found.groupBy("component").agg(F.min("node").alias("opening_id"))
        linked = found.join(names, "component").select(F.col("node").alias("job_ref"), "opening_id")
        return scratch.result(records.select("job_ref").distinct().join(linked, "job_ref", "left")
                              .select("job_ref", F.coalesce("opening_id", "job_ref").alias("opening_id")))
