"""What roles and skills pay, by exact quartiles and medians."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.functions import extract as X
from jobsift.operators.dedupe import dedupe_postings
from jobsift.operators.ranking import exact_quantiles
from jobsift.operators.roles import standardize_title
from jobsift.plans.context import Context
from jobsift.runtime import materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def quantile_table(rows: DataFrame, value: str, names: dict[str, float], by: list[str]) -> DataFrame:
    """One row per group with its named quantiles and the number of values, ``postings``."""
    found = exact_quantiles(rows, value, list(names.values()), by)
    return found.groupBy(*by).agg(F.max("n").alias("postings"), *(
        F.max(F.when(F.col("p") == p, F.col("q"))).alias(name) for name, p in names.items()))


def role_salary_bands(spark: SparkSession, root: str) -> DataFrame:
    """Quartiles of yearly USD salary per canonical role and job level; postings without a level are a group."""
    ctx = Context(spark, root)
    rows = ctx.normalized(ctx.raw()).withColumns({
        "roles": standardize_title(F.col("title"), ctx.lex.roles)["roles"],
        "job_level": X.job_level(F.col("title"), F.col("job_description"), ctx.lex)})
    # Only short columns take part in the deduplicating shuffle. No level is spelled as empty text among the groups.
    paid = materialize(dedupe_postings(rows, ["roles", "job_level", "mid_usd"]).where("mid_usd IS NOT NULL").select(
        F.explode("roles").alias("role"), F.coalesce("job_level", F.lit("")).alias("job_level"), "mid_usd"))
    bands = quantile_table(paid, "mid_usd", QUARTILES, ["role", "job_level"])
    return bands.withColumn("job_level", F.nullif("job_level", F.lit("")))


def skill_pay_premium(spark: SparkSession, root: str) -> DataFrame:
    """Per skill, the median pay of postings that ask for it, and how far that is above the median of their country."""
    base = materialize(Context(spark, root).base(["mid_usd"], country=True, skills=True)
                       .where("mid_usd IS NOT NULL AND country_code IS NOT NULL")
                       .select("country_code", "mid_usd", "skill_list"))
    usual = quantile_table(base, "mid_usd", {"usual": 0.5}, ["country_code"]).drop("postings")
    asked = materialize(base.join(usual, "country_code").select(
        F.explode(F.array_distinct("skill_list")).alias("skill"), "mid_usd",
        (F.col("mid_usd") / F.col("usual")).alias("relative")))
    pay = quantile_table(asked, "mid_usd", {"median_usd": 0.5}, ["skill"])
    relative = quantile_table(asked, "relative", {"relative": 0.5}, ["skill"]).drop("postings")
    return pay.join(relative, "skill").select(
        "skill", "postings", "median_usd", (F.col("relative") - 1).alias("premium"))
