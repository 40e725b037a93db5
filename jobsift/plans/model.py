"""Star-model jobs: cleaning, splitting, loading, exporting and the analysis set."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.functions.normalize import null_text
from jobsift.functions.text import collapse, is_missing_text
from jobsift.operators import geo
from jobsift.operators import star as ST
from jobsift.operators.append import load_batch
from jobsift.operators.cleaning import clean
from jobsift.operators.constraints import (
    COMPANY_SIZES, EDUCATION_LEVELS, EMPLOYMENT_TYPES, INDUSTRIES, WORK_MODES, check_tables)
from jobsift.operators.ranking import ordered_row_number, sample_exact
from jobsift.operators.skills import raw_skill_tokens
from jobsift.plans.context import Context
from jobsift.runtime import fresh_path, materialize


def clean_postings(spark: SparkSession, root: str) -> DataFrame:
    """Landed postings to one canonical, validated, enriched posting table."""
    ctx = Context(spark, root)
    return clean(ctx.raw(), ctx)


def _star(ctx: Context, path: str | None = None) -> dict:
    """Clean once, store the cleaned rows next to the star, then split them.

    Six star tables derive from the cleaned postings; reading them from
    storage keeps the text extraction from running once per table, and a
    lost executor re-reads stored rows instead of re-cleaning.
    """
    path = path or fresh_path(ctx.spark, "star")
    clean(ctx.raw(), ctx).select(*ST.JOB_COLUMNS).write.mode("overwrite").parquet(f"{path}/_cleaned")
    cleaned = ctx.spark.read.parquet(f"{path}/_cleaned")
    star = ST.build_star(cleaned, ctx.lex.skills, ctx.lex.roles)
    return ST.save_star(star, path)


def build_star(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Split cleaned postings into the eight star tables and write them.

    Reports per table its rows, how often they break a rule, and which rules those are.
    """
    star = _star(Context(spark, root), out_path)
    broken = F.concat_ws(" ", "rule", "column_name")
    quality = check_tables(star).groupBy("table_name").agg(
        F.sum("violations").alias("violations"),
        F.array_sort(F.collect_list(F.when(F.col("violations") > 0, broken))).alias("broken_rules"))
    return ST.star_summary(star).join(quality, "table_name")


def check_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Star-model rule violations: NOT NULL, keys, foreign keys, CHECK domains, lengths."""
    return check_tables(_star(Context(spark, root)))


def aggregate_lists(spark: SparkSession, root: str) -> DataFrame:
    """Per job: sorted distinct roles, levels, skills, categories and ids."""
    return ST.aggregate_lists(_star(Context(spark, root)))


def denormalize_wide(spark: SparkSession, root: str) -> DataFrame:
    """One row per job with company, location and list attributes."""
    return ST.denormalize_wide(_star(Context(spark, root)))


def denormalize_long(spark: SparkSession, root: str) -> DataFrame:
    """One row per job, level, role and skill combination."""
    return ST.denormalize_long(_star(Context(spark, root)))


SAMPLE_SIZE = 50_000
SAMPLE_SEED = 42


def _sample_ids(fact: DataFrame, n: int = SAMPLE_SIZE, seed: int = SAMPLE_SEED) -> DataFrame:
    return sample_exact(fact.select("job_id"), ["job_id"], n, seed)


def subset_star(spark: SparkSession, root: str) -> DataFrame:
    """Star model restricted to a repeatable sample of jobs; reports rows per table."""
    star = _star(Context(spark, root))
    return ST.star_summary(ST.subset_star(star, _sample_ids(star["job_postings"])))


def load_star_tables(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Load the star into new target tables, parents first, setting rows that break keys aside.

    Ids are assigned anew by the target; rows with a missing key or a reference to nothing go to a rejects folder
    per table. The report gives inserted and skipped rows per table.
    """
    return load_batch(spark, target or fresh_path(spark, "star_target"), _star(Context(spark, root)), first=True)


BATCH_START = "2024-01-01"


def model_companies(postings: DataFrame) -> dict[str, DataFrame]:
    """Postings with a company and their companies, as a star of two tables with ids of its own.

    Postings are numbered by landing time, companies by their first posting. White space in names doesn't matter.
    """
    usable = postings.where(~is_missing_text("company_name")).select(
        "job_ref", "scraped_at", collapse("company_name").alias("company_name"))
    jobs = ordered_row_number(usable, [], [F.asc("scraped_at"), F.asc("job_ref")], name="job_id")
    names = jobs.groupBy("company_name").agg(F.min("job_id").alias("__first"))
    companies = ordered_row_number(names, [], ["__first"], name="company_id").select("company_id", "company_name")
    fact = jobs.join(companies, "company_name").select("job_id", "job_ref", "scraped_at", "company_id")
    return {"companies": companies, "job_postings": fact}


def append_star_batch(spark: SparkSession, root: str, since: str = BATCH_START) -> DataFrame:
    """Postings landed from ``since`` on, added to a model of all earlier ones; ids given before stay as they are."""
    postings = Context(spark, root).raw().select("job_ref", "scraped_at", "company_name")
    start = F.to_timestamp(F.lit(since))
    target = fresh_path(spark, "star_history")
    load_batch(spark, target, model_companies(postings.where(F.col("scraped_at") < start)), first=True)
    load_batch(spark, target, model_companies(postings.where(F.col("scraped_at") >= start)))
    jobs, companies = (spark.read.parquet(f"{target}/{name}") for name in ("job_postings", "companies"))
    return jobs.join(companies, "company_id").select("job_id", "job_ref", "scraped_at", "company_name", "company_id")


def export_insert_script(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Write the star as INSERT statements, parents first, inside one transaction."""
    star = _star(Context(spark, root))
    path = out_path or fresh_path(spark, "insert_script")
    spark.createDataFrame([("BEGIN;",)], "value string").write.mode("overwrite").text(f"{path}/00_begin")
    rows = []
    for i, name in enumerate(ST.TABLE_ORDER, start=1):
        stmts = ST.insert_statements(star[name], name)
        stmts.write.mode("overwrite").text(f"{path}/{i:02d}_{name}")
        rows.append((i, name, f"{path}/{i:02d}_{name}"))
    spark.createDataFrame([("COMMIT;",)], "value string").write.mode("overwrite").text(f"{path}/99_commit")
    parts = [spark.read.text(p).agg(F.count(F.lit(1)).alias("statements"))
             .select(F.lit(i).alias("step"), F.lit(n).alias("table_name"), "statements", F.lit(p).alias("path"))
             for i, n, p in rows]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


YEAR_CAP = 250_000


def rank_in_year(wide: DataFrame) -> DataFrame:
    """Complete jobs with ``has_salary`` and their place among those of their year: salaried first, then newest."""
    needed = ["job_id", "posted_on", "employment_type", "country", "work_mode"]
    complete = wide.dropna(subset=needed).withColumn("has_salary", F.col("mid_usd").isNotNull())
    return ordered_row_number(complete, ["year"], [F.desc("has_salary"), F.desc("posted_on"), F.asc("job_id")],
                              name="rank_in_year")


#: Views for SQL users, over the tables of one version of the star.
VIEWS = {
    "wide_jobs": "SELECT * FROM {wide}",
    "balanced_jobs": "SELECT w.*, r.has_salary, r.rank_in_year FROM {wide} w JOIN {ranks} r USING (job_id) "
                     "WHERE r.rank_in_year <= {cap}",
    "merged_jobs": "SELECT * FROM {job_postings} LEFT JOIN {companies} USING (company_id) "
                   "LEFT JOIN {locations} USING (location_id) LEFT JOIN {job_levels} USING (job_id) "
                   "LEFT JOIN {job_roles} USING (job_id) LEFT JOIN {role_names} USING (role_id) "
                   "LEFT JOIN {job_skills} USING (job_id) LEFT JOIN {skills} USING (skill_id)",
    "countries": "SELECT country, iso_code, lower(iso_code) AS iso_lower, count(*) AS places FROM {locations} "
                 "WHERE iso_code IS NOT NULL GROUP BY country, iso_code",
}


def publish_views(spark: SparkSession, root: str, database: str = "jobs", cap: int = YEAR_CAP) -> DataFrame:
    """Publish the star as four named views in the catalog; lists them with their rows.

    Each run brings tables of its own, and the views switch to them once all are written, so a reader never sees half
    a version. Sessions that share the catalog find the views by name.
    """
    path = fresh_path(spark, "published")
    star = _star(Context(spark, root), path)
    wide = ST.denormalize_wide(star)
    wide.write.parquet(f"{path}/wide")
    ranks = rank_in_year(spark.read.parquet(f"{path}/wide").select(
        "job_id", "year", "posted_on", "employment_type", "country", "work_mode", "mid_usd"))
    ranks.select("job_id", "has_salary", "rank_in_year").write.parquet(f"{path}/ranks")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    names = {}
    for table in (*ST.TABLE_ORDER, "wide", "ranks"):
        names[table] = f"{database}.{table}_{path.rsplit('-', 1)[-1]}"
        spark.catalog.createTable(names[table], path=f"{path}/{table}", source="parquet")
    for view, query in VIEWS.items():
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{view} AS {query.format(cap=cap, **names)}")
    return reduce(DataFrame.union, (spark.table(f"{database}.{view}").agg(F.count("*").alias("rows")).select(
        F.lit(f"{database}.{view}").alias("view_name"), "rows") for view in VIEWS))


def analysis_dataset(spark: SparkSession, root: str, cap: int = YEAR_CAP, n: int = SAMPLE_SIZE,
                     seed: int = SAMPLE_SEED, out_path: str | None = None) -> DataFrame:
    """Complete postings capped per year (salaried first, newest), with lists, in USD, plus a sample flag."""
    ranked = rank_in_year(ST.denormalize_wide(_star(Context(spark, root))))
    capped = ranked.where(F.col("rank_in_year") <= cap)
    sample = _sample_ids(capped, n, seed).withColumn("in_sample", F.lit(True))
    out = capped.join(sample, "job_id", "left").withColumn("in_sample", F.coalesce("in_sample", F.lit(False)))
    path = out_path or fresh_path(spark, "analysis_dataset")
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# Landed column -> cleaned column compared by the change audit, and what the cleaned one may hold.
AUDITED = {"company_name": "company_name", "city": "city", "country": "country",
           "employment_type": "employment_type", "remote_option": "work_mode",
           "company_size": "company_size", "education_level": "education_level",
           "industry": "industry", "currency": "source_currency", "skills": "skills"}
ALLOWED = {"employment_type": EMPLOYMENT_TYPES, "remote_option": WORK_MODES, "company_size": COMPANY_SIZES,
           "education_level": EDUCATION_LEVELS, "industry": INDUSTRIES}
OUTCOMES = ("right", "empty", "wrong", "filled", "changed", "unmatched")


def audit_changes(pairs: DataFrame, columns: list[str], allowed: dict[str, tuple[str, ...]]) -> DataFrame:
    """What cleaning did to each column, in one pass: column_name and a count per outcome.

    ``pairs`` has the struct columns ``before`` and ``after``; a list counts as missing when it is empty. Each row has
    one outcome per column: ``empty`` (missing before and after), ``filled`` (only before), ``unmatched`` (only after),
    ``wrong`` (present, but not among the allowed values), ``right`` (as it was) or ``changed``.
    """
    kinds = {side: dict(pairs.select(f"{side}.*").dtypes) for side in ("before", "after")}

    def value(side: str, name: str) -> Column:
        cell = F.col(side)[name]
        if kinds[side][name].startswith("array"):
            return F.when(F.size(cell) > 0, F.array_join(F.array_sort(cell), ", "))
        return null_text(cell, keep_na=(name == "country"))

    def outcome(name: str) -> Column:
        before, after = value("before", name), value("after", name)
        valid = after.isin(*allowed[name]) if name in allowed else F.lit(True)
        return (F.when(before.isNull() & after.isNull(), "empty").when(after.isNull(), "unmatched")
                .when(~valid, "wrong").when(before.isNull(), "filled").when(before == after, "right")
                .otherwise("changed"))

    found = pairs.select(*(outcome(c).alias(c) for c in columns))
    counts = found.agg(*(F.count_if(F.col(c) == o).alias(f"{c} {o}") for c in columns for o in OUTCOMES))
    return counts.select(F.inline(F.array(*(
        F.struct(F.lit(c).alias("column_name"), *(F.col(f"{c} {o}").alias(o) for o in OUTCOMES)) for c in columns))))


def change_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per column: values that cleaning left right, empty or wrong, and those it filled, changed or could not match."""
    ctx = Context(spark, root)
    raw, key = ctx.raw(), ["job_ref", "scraped_at"]
    # Landed copies share their key; each key counts once.
    listed = {c: raw_skill_tokens(F.col(c)) if c == "skills" else F.col(c) for c in AUDITED}
    before = raw.select(*key, F.struct(*(v.alias(c) for c, v in listed.items())).alias("before"))
    after = clean(raw, ctx).select(*key, F.struct(*(F.col(v).alias(c) for c, v in AUDITED.items())).alias("after"))
    return audit_changes(before.dropDuplicates(key).join(after.dropDuplicates(key), key), list(AUDITED), ALLOWED)


def enrich_geography(spark: SparkSession, root: str) -> DataFrame:
    """City to country to ISO code to country attributes, each hit overwriting earlier values."""
    ctx = Context(spark, root)
    t = ctx.t
    df = ctx.raw().select("job_ref", "scraped_at", "city", "country")
    out = geo.enrich_geography(df, t.cities_ref, t.city_alt_names, t.countries_ref)
    return out.select("job_ref", "scraped_at", "city", "country", "city_resolved",
                      F.col("country_resolved").alias("country_name"), "iso_code", "country_latitude",
                      "country_longitude", "population", "matched", "country_matched")


REGRESSORS = ("linear", "random_forest", "gbt")


def salary_regressor(spark: SparkSession, root: str, model: str = "gbt", holdout: float = 0.2,
                     seed: int = 42) -> DataFrame:
    """Fit a named regressor of yearly USD salary on posting features; predict held-out postings."""
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
    from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor

    if model not in REGRESSORS:
        raise ValueError(f"model must be one of {REGRESSORS}")
    ctx = Context(spark, root)
    base = ctx.base(["job_ref", "scraped_at", "mid_usd", "exp_years", "posted_on", "work_mode", "employment_norm"], country=True, skills=True).where(F.col("mid_usd").isNotNull()).select(
        "job_ref", "scraped_at", "mid_usd",
        F.coalesce(F.col("exp_years"), F.lit(-1)).cast("double").alias("exp"),
        F.coalesce(F.size("skill_list"), F.lit(0)).cast("double").alias("n_skills"),
        F.coalesce(F.year("posted_on"), F.lit(0)).cast("double").alias("year"),
        F.coalesce("work_mode", F.lit("unknown")).alias("mode"),
        F.coalesce("employment_norm", F.lit("unknown")).alias("emp"),
        F.coalesce("country_code", F.lit("unknown")).alias("cc"))
    # deterministic hold-out by hashing the posting key
    u = (F.abs(F.xxhash64(F.lit(seed), "job_ref", "scraped_at")) % 1000) / 1000.0
    # Stored, since every fitting step reads the features again.
    base = materialize(base.withColumn("__test", u < holdout))
    cats = ["mode", "emp", "cc"]
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_i", handleInvalid="keep") for c in cats]
    enc = OneHotEncoder(inputCols=[f"{c}_i" for c in cats], outputCols=[f"{c}_v" for c in cats],
                        handleInvalid="keep")
    vec = VectorAssembler(inputCols=["exp", "n_skills", "year"] + [f"{c}_v" for c in cats],
                          outputCol="features")
    reg = {"linear": LinearRegression(labelCol="mid_usd"),
           "random_forest": RandomForestRegressor(labelCol="mid_usd", numTrees=100, seed=seed),
           "gbt": GBTRegressor(labelCol="mid_usd", maxIter=200, maxDepth=4, stepSize=0.05, seed=seed)}[model]
    fitted = Pipeline(stages=idx + [enc, vec, reg]).fit(base.where(~F.col("__test")))
    pred = fitted.transform(base.where(F.col("__test")))
    return pred.select("job_ref", "scraped_at", F.col("mid_usd").alias("actual"),
                       F.col("prediction").alias("predicted"), F.lit(model).alias("model"))
