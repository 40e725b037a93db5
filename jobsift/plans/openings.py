"""Job openings: crawled records that describe the same job, counted once."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.functions.normalize import null_text
from jobsift.functions.text import collapse
from jobsift.operators.openings import link_openings as link
from jobsift.plans.context import Context
from jobsift.plans.reports import company_key
from jobsift.runtime import materialize


KEYS = ["job_ref", "url", "title_key", "company_key", "city_key", "date"]


def opening_records(ctx: Context, *more: str) -> DataFrame:
    """Distinct crawled records with what identifies their opening, and ``more`` landed or normalized columns.

    The date is that of posting, else of crawling.
    """
    raw = ctx.normalized(ctx.raw()).select(
        "job_ref", "scraped_at", "url", "city", *more,
        F.lower(collapse("title")).alias("title_key"), company_key("company_name").alias("company_key"),
        F.coalesce("posted_on", F.to_date("scraped_at")).alias("date"))
    placed = ctx.with_country(raw.dropDuplicates(["job_ref", "scraped_at"]))
    return placed.withColumn("city_key", F.when(F.col("matched"), F.concat("country_code", F.lit("|"), "city_resolved")))


def link_openings(spark: SparkSession, root: str) -> DataFrame:
    """One row per job opening: how many records and sources tell of it, and when it was first and last posted."""
    records = materialize(opening_records(Context(spark, root), "source_name").select(*KEYS, "source_name"))
    return (records.join(link(records), "job_ref").groupBy("opening_id").agg(
        F.count("*").alias("records"), F.size(F.collect_set("source_name")).alias("sources"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date")))


def merge_records(records: DataFrame, by: str, fields: dict[str, list[str]], compared: dict[str, Column]) -> DataFrame:
    """One row per ``by``, each field from the newest record that knows it.

    ``fields`` names the columns of each field, which are taken from one record together; a field is known where its
    first column is. ``conflicts`` counts fields with different values among the records, ``records`` the records. Of
    equally new records (scraped_at) the one with the smallest job_ref counts. ``compared`` says what is compared of a
    field instead of its columns.
    """
    newest = F.struct(-F.unix_micros("scraped_at"), "job_ref")
    taken, differ = [], []
    for name, columns in fields.items():
        known = F.col(columns[0]).isNotNull()
        taken.append(F.min_by(F.struct(*columns), F.when(known, newest)).alias(name))
        value = F.when(known, compared.get(name, F.struct(*columns)))
        differ.append(F.coalesce((F.min(value) != F.max(value)).cast("int"), F.lit(0)))
    merged = records.groupBy(by).agg(*taken, F.count("*").alias("records"),
                                     reduce(Column.__add__, differ).alias("conflicts"))
    return merged.select(by, *(F.col(f"{name}.{c}").alias(c) for name, cs in fields.items() for c in cs),
                         "records", "conflicts")


def merge_openings(spark: SparkSession, root: str) -> DataFrame:
    """One best record per job opening: what the newest record leaves open is taken from older ones."""
    text = ["title", "company_name", "url"]
    single = ["posted_on", "work_mode", "employment_norm"]
    records = materialize(opening_records(
        Context(spark, root), "title", "company_name", *single, "min_usd", "max_usd").drop("city", "matched"))
    fields = {c: [c] for c in text} | {"place": ["city_resolved", "country_code"]} | {c: [c] for c in single} | {
        "pay": ["min_usd", "max_usd"]}
    cents = F.struct(*(F.round(F.col(c) * 100).alias(c) for c in fields["pay"]))
    named = records.join(link(records.select(*KEYS)), "job_ref").withColumns({c: null_text(F.col(c)) for c in text})
    return merge_records(named, "opening_id", fields, {"pay": cents})
