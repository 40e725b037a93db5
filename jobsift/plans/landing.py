"""Landing jobs: flatten nested feeds into flat tables and conform them to postings.

Tables are read with their declared schemas; each landing job writes its
flat table into the shared work folder and returns it read back, so later
jobs start from stored data instead of re-running the flattening.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from jobsift.functions.text import contains_any
from jobsift.operators.geo import locate
from jobsift.operators.mapping import Mapping, mapping_report, numbered
from jobsift.plans.context import Context
from jobsift.runtime import fresh_path
from jobsift.scratch import Scratch


def write_flat(df: DataFrame, path: str) -> DataFrame:
    """Write a flat table and return it read back from storage."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def flatten_search_results(results: DataFrame) -> DataFrame:
    """One flat row per distinct result id (repeats are exact copies)."""
    area = F.col("location.area")
    n = F.size(area)
    flat = results.select(
        "result_id", "title", "description", F.col("created").cast("string").alias("created"),
        "redirect_url", "contract_type", "contract_time", "salary_is_predicted",
        "salary_min", "salary_max", "latitude", "longitude",
        F.col("company.display_name").alias("company"),
        F.col("category.label").alias("category"), F.col("category.tag").alias("category_tag"),
        F.col("location.display_name").alias("location_name"),
        F.when(n >= 1, F.get(area, 0)).alias("country"),
        F.when(n >= 2, F.get(area, 1)).alias("region"),
        F.when(n >= 3, F.element_at(area, -1)).alias("city"),
        "country_source")
    return flat.dropDuplicates(["result_id"])


def land_search_results(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Flatten landed search-API results and write the flat table."""
    flat = flatten_search_results(Context(spark, root).t.search_results)
    return write_flat(flat, out_path or fresh_path(spark, "search_results_flat"))


# Substrings that mark a remote-feed posting as data work.
DATA_JOB_TERMS = ("data", "analyst", "analytics", "machine learning", "scientist", "sql",
                  "python", "ai", "ml", "bi")


def flatten_remote_feed(feed: DataFrame, first_year: int = 2018, last_year: int = 2025,
                        terms=DATA_JOB_TERMS) -> DataFrame:
    """Drop the leading notice element, derive the year, keep the year window and data jobs."""
    year_from_date = F.substring("date", 1, 4)
    year = F.when(F.col("epoch").isNotNull(), F.year(F.date_from_unix_date(F.floor(F.col("epoch") / 86_400).cast("int")))) \
        .when(year_from_date.rlike("^[0-9]{4}$"), year_from_date.cast("int")).otherwise(F.lit(0))
    text = F.lower(F.concat_ws(" ", F.col("position"), F.col("description"),
                               F.array_join(F.coalesce("tags", F.array().cast("array<string>")), " ")))
    rows = feed.where(F.col("id").isNotNull()).withColumn("year", year.cast("int"))
    rows = rows.where(F.col("year").between(first_year, last_year) & contains_any(text, list(terms)))
    tags = F.when(F.col("tags").isNotNull(), F.array_join("tags", ", "))
    return rows.select("id", "year", "company", "position", tags.alias("tags_text"), "location", "url", "salary")


def land_remote_feed(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Flatten the remote-job feed (2018-2025 data jobs) and write the flat table."""
    flat = flatten_remote_feed(Context(spark, root).t.remote_feed)
    return write_flat(flat, out_path or fresh_path(spark, "remote_feed_flat"))


def conform_search(flat: DataFrame) -> DataFrame:
    """Map flat search results onto the canonical posting columns with lineage."""
    has_salary = F.col("salary_min").isNotNull() | F.col("salary_max").isNotNull()
    emp = (F.when(F.col("contract_time") == "full_time", "Full-time")
           .when(F.col("contract_time") == "part_time", "Part-time")
           .when(F.col("contract_type") == "contract", "Temporary"))
    return flat.select(
        F.col("result_id").alias("__source_id"), F.lit("search_api").alias("__source_name"),
        F.col("title").alias("role_name"), F.col("company").alias("company_name"),
        "city", "country", F.col("created").alias("posted_date"),
        F.col("salary_min").alias("min_salary"), F.col("salary_max").alias("max_salary"),
        F.when(has_salary, F.lit("USD")).alias("currency"), emp.alias("employment_type"),
        F.col("description").alias("job_description"))


def conform_search_results(spark: SparkSession, root: str) -> DataFrame:
    """Flattened search results in the canonical posting columns."""
    return conform_search(flatten_search_results(Context(spark, root).t.search_results))


def conform_feeds(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """All feeds in the 25-column posting schema, by their headers alone; repeated rows are kept.

    Written by feed below ``postings``; ``report`` beside it lists dropped headers and wholly empty columns per feed.
    """
    t = Context(spark, root).t
    feeds = {"postings_raw": t.postings_raw, "search_results": flatten_search_results(t.search_results),
             "remote_feed": t.remote_feed.where(F.col("id").isNotNull()),
             "salary_history": numbered(t.salary_history, "record_id")}
    path, mapping = out_path or fresh_path(spark, "conformed_feeds"), Mapping()
    filled = {name: Observation() for name in feeds}
    with Scratch(spark) as scratch:
        for name, feed in feeds.items():
            rows = locate(mapping.apply(feed, name), t.cities_ref, t.countries_ref, store=scratch.store)
            gaps = {"city": F.coalesce("city", "place_city"), "country": F.coalesce("country", "place_country")}
            rows = rows.withColumns(gaps).select(*mapping.columns)
            # The report's counts are taken as the rows are written, so it doesn't read them again.
            rows.observe(filled[name], *mapping.counts()).write.parquet(f"{path}/postings/feed={name}")
    counts = {name: seen.get for name, seen in filled.items()}
    mapping_report(spark, feeds, counts, mapping).write.parquet(f"{path}/report")
    return spark.read.parquet(f"{path}/postings").select(*mapping.columns)


def union_sources(spark: SparkSession, root: str) -> DataFrame:
    """Landed postings, conformed search results and remote-feed rows unioned by column name."""
    t = Context(spark, root).t
    postings = t.postings_raw.select(F.col("job_ref").alias("source_id"), "source_name", "title", "company_name")
    search = conform_search(flatten_search_results(t.search_results)).select(
        F.col("__source_id").alias("source_id"), F.col("__source_name").alias("source_name"),
        F.col("role_name").alias("title"), "company_name")
    remote = flatten_remote_feed(t.remote_feed).select(
        F.col("id").alias("source_id"), F.lit("remote_board").alias("source_name"),
        F.col("position").alias("title"), F.col("company").alias("company_name"))
    return postings.unionByName(search, allowMissingColumns=True).unionByName(remote, allowMissingColumns=True)


# Reference SQL for land_remote_feed (remote_feed as a view, session time zone UTC).
LAND_REMOTE_FEED_SQL = """
SELECT id, year, company, position, tags_text, location, url, salary FROM (
  SELECT *,
         CAST(CASE WHEN epoch IS NOT NULL THEN year(to_timestamp(epoch))
                   WHEN regexp_full_match(substr(date, 1, 4), '[0-9]{4}') THEN CAST(substr(date, 1, 4) AS INTEGER)
                   ELSE 0 END AS INTEGER) AS year,
         array_to_string(tags, ', ') AS tags_text,
         lower(concat_ws(' ', position, description, array_to_string(tags, ' '))) AS t
  FROM remote_feed WHERE id IS NOT NULL) f
WHERE year BETWEEN 2018 AND 2025
  AND (t LIKE '%data%' OR t LIKE '%analyst%' OR t LIKE '%analytics%' OR t LIKE '%machine learning%'
       OR t LIKE '%scientist%' OR t LIKE '%sql%' OR t LIKE '%python%' OR t LIKE '%ai%' OR t LIKE '%ml%'
       OR t LIKE '%bi%')
"""

# Reference SQL for land_search_results (search_results as a view).
LAND_SEARCH_RESULTS_SQL = """
SELECT DISTINCT result_id, title, description, CAST(created AS VARCHAR) AS created, redirect_url,
       contract_type, contract_time, salary_is_predicted, salary_min, salary_max, latitude, longitude,
       struct_extract(company, 'display_name') AS company,
       struct_extract(category, 'label') AS category,
       struct_extract(category, 'tag') AS category_tag,
       struct_extract(location, 'display_name') AS location_name,
       CASE WHEN len(a) >= 1 THEN a[1] END AS country,
       CASE WHEN len(a) >= 2 THEN a[2] END AS region,
       CASE WHEN len(a) >= 3 THEN a[len(a)] END AS city,
       country_source
FROM (SELECT *, struct_extract(location, 'area') AS a FROM search_results) s
"""
