"""The cleaning job: landed postings to one canonical, validated posting table.

Order matters: description extraction fills gaps first, then fields are
normalized, geography resolved (city before country), skills canonicalized
before their categories and levels, role names last, and salaries
validated and converted to yearly USD.  Everything is one lazy plan of
narrow projections plus the gazetteer join; rows that few tasks would read
are dealt to all first, since searching descriptions takes most of the time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift.functions import extract as X
from jobsift.functions import normalize as N
from jobsift.functions.lexicon import first_match
from jobsift.functions.text import Prose, collapse, strip
from jobsift.operators import geo, salary
from jobsift.operators import skills as SK
from jobsift.operators.backfill import LOW, backfill
from jobsift.operators.levels import skill_levels
from jobsift.operators.roles import standardize_title
from jobsift.runtime import spread

CLEAN_COLUMNS = [
    "job_ref", "source_name", "scraped_at", "title", "role_names", "role_status", "company_name",
    "industry", "company_size", "size_status", "city", "city_status", "country", "iso_code",
    "latitude", "longitude", "population", "location_remote", "posted_on", "min_usd", "max_usd",
    "mid_usd", "currency", "source_currency", "salary_period", "fx_assumed", "employment_type",
    "employment_status", "work_mode", "work_mode_status", "exp_years", "education_level",
    "job_level", "skills", "skill_levels", "skill_categories", "unmatched_skills", "filled",
    "job_description", "url",
]


def clean(raw: DataFrame, ctx) -> DataFrame:
    """Canonical cleaned postings, one row per landed row."""
    lex = ctx.lex
    t = ctx.t
    df = backfill(spread(raw), ctx, keep_skills=True)
    mode, mode_status = N.work_mode("remote_option")
    emp, emp_status = N.employment("employment_type", lex.kind("employment_type"))
    size, size_status = N.company_size("company_size")
    loc = geo.split_location(F.col("location"), t.cities_ref, t.countries_ref)
    industries = {x.value for x in lex.kind("industry")}
    df = df.withColumns({
        "posted_on": N.posted_on("posted_date"),
        "work_mode": mode, "work_mode_status": mode_status,
        "employment_norm": emp, "employment_status": emp_status,
        "size_bucket": size, "size_status": size_status,
        "currency_code": N.currency("currency", lex.kind("currency")),
        "exp_years": N.exp_years("required_exp"),
        "education_norm": first_match(F.lower(N.null_text(F.col("education_level"))),
                                      lex.kind("education"), whole_words=False),
        "industry_norm": F.when(strip(F.col("industry")).isin(*industries), strip(F.col("industry")))
        .otherwise(first_match(F.lower(N.null_text(F.col("industry"))), lex.kind("industry"), whole_words=False)),
        "loc_city": loc["city"], "loc_country": loc["country"], "location_remote": loc["is_remote"],
        "title_clean": collapse(F.col("title")),
        "company_clean": F.when(collapse(F.col("company_name")) != "", collapse(F.col("company_name"))),
    })
    # geography: the city column first, the location text as fallback
    df = df.withColumn("city", F.coalesce(N.null_text(F.col("city")), F.col("loc_city"))) \
        .withColumn("country", F.coalesce(N.null_text(F.col("country"), keep_na=True), F.col("loc_country")))
    df = geo.enrich_geography(df, t.cities_ref, t.city_alt_names, t.countries_ref)
    df = salary.annualize(df, "currency_code", ctx.rates)
    field = SK.canonical_skill_field(F.col("skills"), lex.skills)
    df = df.withColumns({
        "__field": field,
        "__desc_skills": F.col("desc_skills"),
    })
    df = df.withColumn("skill_list", F.array_distinct(F.concat(F.col("__field.skills"), F.col("__desc_skills"))))
    roles = standardize_title(F.col("title"), lex.roles)
    df = df.withColumns({
        "skill_levels": skill_levels(F.col("title"), Prose(F.col("job_description"), F.col(LOW)), F.col("skill_list"),
                                     lex.kind("skill_level")),
        "skill_categories": SK.skill_categories(F.col("skill_list"), lex.skills),
        "role_names": roles["roles"], "role_status": roles["status"],
    })
    has_salary = F.col("min_usd").isNotNull()
    return df.select(
        "job_ref", "source_name", "scraped_at", F.col("title_clean").alias("title"), "role_names",
        "role_status", F.col("company_clean").alias("company_name"), F.col("industry_norm").alias("industry"),
        F.col("size_bucket").alias("company_size"), "size_status",
        F.col("city_resolved").alias("city"),
        F.when(F.col("city").isNull(), "missing").when(F.col("matched"), "ok").otherwise("unmatched").alias("city_status"),
        F.col("country_resolved").alias("country"), "iso_code",
        F.col("country_latitude").alias("latitude"), F.col("country_longitude").alias("longitude"),
        "population", "location_remote", "posted_on", "min_usd", "max_usd",
        ((F.col("min_usd") + F.col("max_usd")) / 2).alias("mid_usd"),
        F.when(has_salary, F.lit("USD")).alias("currency"), F.col("currency_code").alias("source_currency"),
        F.col("period").alias("salary_period"), "fx_assumed",
        F.col("employment_norm").alias("employment_type"), "employment_status", "work_mode",
        "work_mode_status", "exp_years", F.col("education_norm").alias("education_level"), "job_level",
        F.col("skill_list").alias("skills"), "skill_levels", "skill_categories",
        F.col("__field.unmatched").alias("unmatched_skills"), "filled", "job_description", "url")
