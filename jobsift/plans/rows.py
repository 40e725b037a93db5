"""Row-level cleaning jobs: one output row per landed posting.

Each job keeps ``job_ref`` and ``scraped_at`` as lineage and adds the
normalized or extracted field with its status.  All are narrow projections
that fuse into the scan's stage; none shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.functions import extract as X
from jobsift.functions import normalize as N
from jobsift.functions.text import strip
from jobsift.operators import geo, salary
from jobsift.operators import skills as SK
from jobsift.plans.context import Context

KEY = ["job_ref", "scraped_at"]


def null_sentinels(spark: SparkSession, root: str) -> DataFrame:
    """Trim every text column and turn sentinel text into NULL (country keeps ``NA``)."""
    raw = Context(spark, root).raw()
    cols = []
    for name, dtype in raw.dtypes:
        if dtype == "string":
            cols.append(N.null_text(F.col(name), keep_na=(name == "country")).alias(name))
        else:
            cols.append(F.col(name))
    out = raw.select(*cols)
    return out.select("job_ref", "title", "company_name", "country", "city", "currency",
                      "employment_type", "remote_option", "required_exp", "min_salary", "scraped_at")


def normalize_posted_date(spark: SparkSession, root: str) -> DataFrame:
    """Mixed posting-date text to a date through an ordered format list."""
    raw = Context(spark, root).raw()
    return raw.select(*KEY, "posted_date", N.posted_on("posted_date").alias("posted_on"))


def normalize_work_mode(spark: SparkSession, root: str) -> DataFrame:
    """Remote-option labels, percentages and booleans to Onsite/Hybrid/Remote."""
    raw = Context(spark, root).raw()
    mode, status = N.work_mode("remote_option")
    return raw.select(*KEY, "remote_option", mode.alias("work_mode"), status.alias("status"))


def normalize_currency(spark: SparkSession, root: str) -> DataFrame:
    """Raw currency text to a known code; unknown becomes NULL."""
    ctx = Context(spark, root)
    return ctx.raw().select(*KEY, F.col("currency").alias("currency_raw"),
                            N.currency("currency", ctx.lex.kind("currency")).alias("currency"))


def normalize_employment_type(spark: SparkSession, root: str) -> DataFrame:
    """Employment-type text to Full-time, Part-time, Internship or Temporary."""
    ctx = Context(spark, root)
    norm, status = N.employment("employment_type", ctx.lex.kind("employment_type"))
    return ctx.raw().select(*KEY, "employment_type", norm.alias("employment_norm"),
                            status.alias("status"))


def normalize_company_size(spark: SparkSession, root: str) -> DataFrame:
    """Company-size text to a bucket from its largest head-count number."""
    raw = Context(spark, root).raw()
    bucket, status = N.company_size("company_size")
    return raw.select(*KEY, "company_size", bucket.alias("size_bucket"), status.alias("status"))


def normalize_experience(spark: SparkSession, root: str) -> DataFrame:
    """Experience-level codes to years; numbers pass through."""
    raw = Context(spark, root).raw()
    return raw.select(*KEY, "required_exp", N.exp_years("required_exp").alias("exp_years"))


def parse_salary_range(spark: SparkSession, root: str) -> DataFrame:
    """Free salary text to (min, max), scaling K and M suffixes."""
    raw = Context(spark, root).raw().where(F.col("salary_text").isNotNull())
    lo, hi = N.salary_range(F.col("salary_text"))
    return raw.select(*KEY, "salary_text", lo.alias("min_salary"), hi.alias("max_salary"))


def parse_local_salary(spark: SparkSession, root: str) -> DataFrame:
    """Local-board pay text with the million unit word to (min, max, currency)."""
    raw = Context(spark, root).raw().where(F.col("salary_text").isNotNull())
    lo, hi, cur = N.local_salary(F.col("salary_text"))
    return raw.select(*KEY, lo.alias("min_salary"), hi.alias("max_salary"), cur.alias("currency"))


def annualize_salary(spark: SparkSession, root: str) -> DataFrame:
    """Validate bounds, infer the pay period and convert to yearly USD."""
    ctx = Context(spark, root)
    cur = N.currency("currency", ctx.lex.kind("currency"))
    df = ctx.raw().withColumn("__cur", cur)
    return salary.annualize(df, "__cur", ctx.rates).select(
        *KEY, "period", "min_usd", "max_usd", "fx_assumed")


def resolve_city(spark: SparkSession, root: str) -> DataFrame:
    """Raw city to the gazetteer's official spelling in two hops through aliases."""
    ctx = Context(spark, root)
    out = geo.resolve_city(ctx.raw().select(*KEY, "city"), ctx.t.cities_ref, ctx.t.city_alt_names)
    return out.select(*KEY, "city", "city_resolved",
                      F.col("city_country_code").alias("country_code"), "matched")


def split_location(spark: SparkSession, root: str) -> DataFrame:
    """Free location text to city, country and a remote flag."""
    ctx = Context(spark, root)
    found = geo.locate(ctx.raw().select(*KEY, "location"), ctx.t.cities_ref, ctx.t.countries_ref)
    return found.select(*KEY, F.col("place_city").alias("city"), F.col("place_country").alias("country"), "is_remote")


def tag_places(spark: SparkSession, root: str) -> DataFrame:
    """First country named in the description as whole words, in name order."""
    ctx = Context(spark, root)
    names = geo.country_names(ctx.t.countries_ref)
    return ctx.raw().select(*KEY, geo.tag_places(F.col("job_description"), names).alias("country"))


def extract_skills(spark: SparkSession, root: str) -> DataFrame:
    """Canonical skills mentioned in each description."""
    ctx = Context(spark, root)
    return ctx.raw().select(*KEY, SK.description_skills(F.col("job_description"), ctx.lex.skills).alias("skills"))


def canonicalize_skill_field(spark: SparkSession, root: str) -> DataFrame:
    """Raw skills field to canonical skills plus unmatched tokens."""
    ctx = Context(spark, root)
    f = SK.canonical_skill_field(F.col("skills"), ctx.lex.skills)
    return ctx.raw().select(*KEY, f["skills"].alias("skills"), f["unmatched"].alias("unmatched"))


def count_list_items(spark: SparkSession, root: str) -> DataFrame:
    """Number of skills (matched or not) in the raw skills field."""
    ctx = Context(spark, root)
    f = SK.canonical_skill_field(F.col("skills"), ctx.lex.skills)
    n = F.size(f["skills"]) + F.size(f["unmatched"])
    return ctx.raw().select(*KEY, n.cast("int").alias("skill_count"))


def derive_skill_categories(spark: SparkSession, root: str) -> DataFrame:
    """Sorted distinct categories of each posting's canonical skills."""
    ctx = Context(spark, root)
    f = SK.canonical_skill_field(F.col("skills"), ctx.lex.skills)
    return ctx.raw().select(*KEY, SK.skill_categories(f["skills"], ctx.lex.skills).alias("categories"))


def extract_education(spark: SparkSession, root: str) -> DataFrame:
    """First education level, in lexicon order, named in the description."""
    ctx = Context(spark, root)
    return ctx.raw().select(*KEY, X.education(F.col("job_description"), ctx.lex).alias("education_level"))


def extract_industry(spark: SparkSession, root: str) -> DataFrame:
    """First industry, in lexicon order, named in the description."""
    ctx = Context(spark, root)
    return ctx.raw().select(*KEY, X.industry(F.col("job_description"), ctx.lex).alias("industry"))


def extract_employment_type(spark: SparkSession, root: str) -> DataFrame:
    """Employment type from title and description keywords (default Full-time)."""
    ctx = Context(spark, root)
    return ctx.raw().select(*KEY, X.employment_type(F.col("title"), F.col("job_description"),
                                                    ctx.lex).alias("employment_type"))


def extract_job_level(spark: SparkSession, root: str) -> DataFrame:
    """Job level from the title, else the description."""
    ctx = Context(spark, root)
    return ctx.raw().select(*KEY, X.job_level(F.col("title"), F.col("job_description"),
                                              ctx.lex).alias("job_level"))


def extract_remote(spark: SparkSession, root: str) -> DataFrame:
    """Remote when the description uses a remote phrase; otherwise unknown."""
    ctx = Context(spark, root)
    return ctx.raw().select(*KEY, X.remote(F.col("job_description"), ctx.lex).alias("remote_option"))


def extract_salary_text(spark: SparkSession, root: str) -> DataFrame:
    """Salary range and currency from description prose near currency tokens."""
    ctx = Context(spark, root)
    s = X.salary_from_text(F.col("job_description"), ctx.lex)
    return ctx.raw().select(*KEY, s["min_salary"].alias("min_salary"), s["max_salary"].alias("max_salary"),
                            s["currency"].alias("currency"))


def extract_experience(spark: SparkSession, root: str) -> DataFrame:
    """Minimum years of experience from description prose."""
    ctx = Context(spark, root)
    return ctx.raw().select(*KEY, X.experience_years(F.col("job_description")).alias("exp_years"))


def extract_company_size(spark: SparkSession, root: str) -> DataFrame:
    """Company size from head-count phrases, else size keywords."""
    ctx = Context(spark, root)
    return ctx.raw().select(*KEY, X.company_size(F.col("job_description"), ctx.lex).alias("size_bucket"))


def filter_data_jobs(spark: SparkSession, root: str) -> DataFrame:
    """Postings whose title or description mentions a data-job keyword."""
    ctx = Context(spark, root)
    terms = {"data"}
    for r in ctx.lex.roles:
        terms.update(k.lower() for k in r.keywords)
        terms.update(a.lower() for a in r.aliases)
    text = F.lower(F.concat_ws(" ", F.coalesce("title", F.lit("")),
                               F.coalesce("job_description", F.lit(""))))
    from jobsift.functions.text import contains_any
    return (ctx.raw().where(contains_any(text, sorted(terms)))
            .select("job_ref", "title", "job_description", "scraped_at"))


def standardize_roles(spark: SparkSession, root: str) -> DataFrame:
    """Free job titles to one or more of the canonical roles."""
    ctx = Context(spark, root)
    from jobsift.operators.roles import standardize_title
    r = standardize_title(F.col("title"), ctx.lex.roles)
    return ctx.raw().select(*KEY, "title", r["roles"].alias("roles"), r["tier"].alias("tier"),
                            r["status"].alias("status"))


def infer_skill_levels(spark: SparkSession, root: str) -> DataFrame:
    """Required level (Basic to Expert) for each of a posting's skills."""
    ctx = Context(spark, root)
    from jobsift.operators.levels import skill_levels
    with_sk = ctx.with_skills(ctx.raw())
    lv = skill_levels(F.col("title"), F.col("job_description"), F.col("skill_list"),
                      ctx.lex.kind("skill_level"))
    return with_sk.select(*KEY, lv.alias("skill_levels"))


def backfill_from_description(spark: SparkSession, root: str) -> DataFrame:
    """Fill only missing posting fields from description extractions."""
    from jobsift.operators.backfill import backfill
    ctx = Context(spark, root)
    return backfill(ctx.raw(), ctx)




# Reference SQL for normalize_work_mode (postings_raw as a view); tests compare the job with it.
NORMALIZE_WORK_MODE_SQL = """
SELECT job_ref, scraped_at, remote_option, work_mode,
       CASE WHEN work_mode IS NOT NULL THEN 'ok'
            WHEN k IS NULL OR k IN ('', 'na', 'nan', '_na_') THEN 'missing'
            ELSE 'invalid' END AS status
FROM (
  SELECT job_ref, scraped_at, remote_option, k,
         CASE WHEN k IN ('onsite', 'on-site', '0', 'false') THEN 'Onsite'
              WHEN k IN ('hybrid', '50') THEN 'Hybrid'
              WHEN k IN ('remote', '100', 'true') THEN 'Remote' END AS work_mode
  FROM (SELECT *, lower(trim(remote_option)) AS k FROM postings_raw) p
) q
"""

# Reference SQL for normalize_experience (postings_raw as a view).
NORMALIZE_EXPERIENCE_SQL = """
SELECT job_ref, scraped_at, required_exp,
       CASE upper(trim(required_exp)) WHEN 'EN' THEN 0 WHEN 'MI' THEN 2 WHEN 'SE' THEN 5 WHEN 'EX' THEN 8
            ELSE CAST(nullif(regexp_extract(required_exp, '[0-9]+'), '') AS INTEGER) END AS exp_years
FROM postings_raw
"""

# Reference SQL for annualize_salary (postings_raw, term_lexicon and fx_rates as views).
# Plausible ranges per pay period, in USD, and the factor to a year:
# year 20,000-500,000 x1; month 1,500-40,000 x12; week 400-8,000 x52; hour 15-250 x2,080.
ANNUALIZE_SALARY_SQL = """
WITH codes AS (SELECT DISTINCT value FROM term_lexicon WHERE kind = 'currency'),
words AS (SELECT keyword, arg_min(value, priority) AS value FROM (
            SELECT value, priority, unnest(keywords) AS keyword FROM term_lexicon WHERE kind = 'currency') k
          GROUP BY keyword),
p AS (SELECT job_ref, scraped_at, min_salary, max_salary,
             regexp_replace(currency, '^\\s+|\\s+$', '', 'g') AS t FROM postings_raw),
c AS (SELECT p.*,
             CASE WHEN t IS NULL OR t IN ('', 'NA', 'nan', 'NaN', '_NA_') THEN NULL
                  WHEN upper(t) IN (SELECT value FROM codes) THEN upper(t)
                  ELSE (SELECT w.value FROM words w WHERE w.keyword = lower(p.t)) END AS cur
      FROM p),
r AS (SELECT c.*, f.rate_to_usd AS rate FROM c LEFT JOIN fx_rates f ON f.currency = c.cur),
b AS (SELECT job_ref, scraped_at, (cur IS NULL OR rate IS NULL) AS fx_assumed,
             coalesce(min_salary, max_salary) * coalesce(rate, 1.0) AS lo,
             coalesce(max_salary, min_salary) * coalesce(rate, 1.0) AS hi
      FROM r),
q AS (SELECT *, CASE WHEN lo IS NULL OR lo <= 0 OR hi <= 0 THEN NULL
                     WHEN lo BETWEEN 20000 AND 500000 AND hi BETWEEN 20000 AND 500000 THEN 'year'
                     WHEN lo BETWEEN 1500 AND 40000 AND hi BETWEEN 1500 AND 40000 THEN 'month'
                     WHEN lo BETWEEN 400 AND 8000 AND hi BETWEEN 400 AND 8000 THEN 'week'
                     WHEN lo BETWEEN 15 AND 250 AND hi BETWEEN 15 AND 250 THEN 'hour' END AS period
      FROM b)
SELECT job_ref, scraped_at, period,
       lo * CASE period WHEN 'year' THEN 1 WHEN 'month' THEN 12 WHEN 'week' THEN 52 WHEN 'hour' THEN 2080 END AS min_usd,
       hi * CASE period WHEN 'year' THEN 1 WHEN 'month' THEN 12 WHEN 'week' THEN 52 WHEN 'hour' THEN 2080 END AS max_usd,
       fx_assumed
FROM q
"""

# Reference SQL for normalize_company_size (postings_raw as a view).
NORMALIZE_COMPANY_SIZE_SQL = """
WITH p AS (SELECT job_ref, scraped_at, company_size,
                  regexp_replace(company_size, '^\\s+|\\s+$', '', 'g') AS t FROM postings_raw),
n AS (SELECT *, list_max(list_transform(regexp_extract_all(replace(t, ',', ''), '[0-9]+[kK]?'),
                  lambda x: CASE WHEN lower(right(x, 1)) = 'k' THEN CAST(left(x, length(x) - 1) AS DOUBLE) * 1000
                            ELSE CAST(x AS DOUBLE) END)) AS size
      FROM p),
b AS (SELECT *, CASE WHEN lower(t) IN ('startup', 'small', 'medium', 'large', 'enterprise')
                     THEN upper(left(t, 1)) || lower(substr(t, 2))
                     WHEN size < 10 THEN 'Startup' WHEN size < 50 THEN 'Small' WHEN size < 250 THEN 'Medium'
                     WHEN size < 1000 THEN 'Large' WHEN size >= 1000 THEN 'Enterprise' END AS bucket
      FROM n)
SELECT job_ref, scraped_at, company_size, bucket AS size_bucket,
       CASE WHEN t IS NULL OR t IN ('', 'NA', 'nan', 'NaN', '_NA_') THEN 'missing'
            WHEN bucket IS NULL THEN 'invalid' ELSE 'ok' END AS status
FROM b
"""

# Reference SQL for normalize_currency (postings_raw and term_lexicon as views).
NORMALIZE_CURRENCY_SQL = """
WITH codes AS (SELECT DISTINCT value FROM term_lexicon WHERE kind = 'currency'),
words AS (SELECT keyword, arg_min(value, priority) AS value FROM (
            SELECT value, priority, unnest(keywords) AS keyword FROM term_lexicon WHERE kind = 'currency') k
          GROUP BY keyword),
p AS (SELECT job_ref, scraped_at, currency, regexp_replace(currency, '^\\s+|\\s+$', '', 'g') AS t
      FROM postings_raw)
SELECT job_ref, scraped_at, currency AS currency_raw,
       CASE WHEN t IS NULL OR t IN ('', 'NA', 'nan', 'NaN', '_NA_') THEN NULL
            WHEN upper(t) IN (SELECT value FROM codes) THEN upper(t)
            ELSE (SELECT w.value FROM words w WHERE w.keyword = lower(p.t)) END AS currency
FROM p
"""

# Reference SQL for normalize_employment_type (postings_raw and term_lexicon as views).
NORMALIZE_EMPLOYMENT_TYPE_SQL = """
WITH vals AS (SELECT DISTINCT value FROM term_lexicon WHERE kind = 'employment_type'),
words AS (SELECT keyword, arg_min(value, priority) AS value FROM (
            SELECT value, priority,
                   trim(regexp_replace(regexp_replace(lower(unnest(keywords)), '[-_]', ' ', 'g'), '\\s+', ' ', 'g'))
                     AS keyword
            FROM term_lexicon WHERE kind = 'employment_type') k
          GROUP BY keyword),
p AS (SELECT job_ref, scraped_at, employment_type,
             regexp_replace(employment_type, '^\\s+|\\s+$', '', 'g') AS t FROM postings_raw),
m AS (SELECT p.*,
             CASE WHEN t IS NULL OR t IN ('', 'NA', 'nan', 'NaN', '_NA_') THEN NULL
                  WHEN t IN (SELECT value FROM vals) THEN t
                  ELSE (SELECT w.value FROM words w
                        WHERE w.keyword = trim(regexp_replace(regexp_replace(lower(p.t), '[-_]', ' ', 'g'),
                                                              '\\s+', ' ', 'g'))) END AS norm
      FROM p)
SELECT job_ref, scraped_at, employment_type, norm AS employment_norm,
       CASE WHEN t IS NULL OR t IN ('', 'NA', 'nan', 'NaN', '_NA_') THEN 'missing'
            WHEN norm IS NULL THEN 'invalid' ELSE 'ok' END AS status
FROM m
"""

# Reference SQL for parse_salary_range (postings_raw as a view).
PARSE_SALARY_RANGE_SQL = """
WITH n AS (
  SELECT job_ref, scraped_at, salary_text,
         list_transform(regexp_extract_all(replace(salary_text, ',', ''), '[0-9]+(?:\\.[0-9]+)?[kKmM]?'),
           lambda x: CAST(trunc(CASE WHEN lower(right(x, 1)) = 'k' THEN CAST(left(x, length(x) - 1) AS DOUBLE) * 1000
                                     WHEN lower(right(x, 1)) = 'm' THEN CAST(left(x, length(x) - 1) AS DOUBLE) * 1000000
                                     ELSE CAST(x AS DOUBLE) END) AS BIGINT)) AS nums
  FROM postings_raw WHERE salary_text IS NOT NULL)
SELECT job_ref, scraped_at, salary_text,
       CASE WHEN len(nums) >= 1 THEN nums[1] END AS min_salary,
       CASE WHEN len(nums) >= 2 THEN nums[2] WHEN len(nums) = 1 THEN nums[1] END AS max_salary
FROM n
"""

# Reference SQL for null_sentinels (postings_raw as a view): trimmed text, NULL for empty text and
# the sentinels NA, nan, NaN, _NA_, NULL and None; country keeps NA, a real country code.
NULL_SENTINELS_SQL = """
WITH t AS (
  SELECT min_salary, scraped_at,
         regexp_replace(job_ref, '^\\s+|\\s+$', '', 'g') AS job_ref,
         regexp_replace(title, '^\\s+|\\s+$', '', 'g') AS title,
         regexp_replace(company_name, '^\\s+|\\s+$', '', 'g') AS company_name,
         regexp_replace(country, '^\\s+|\\s+$', '', 'g') AS country,
         regexp_replace(city, '^\\s+|\\s+$', '', 'g') AS city,
         regexp_replace(currency, '^\\s+|\\s+$', '', 'g') AS currency,
         regexp_replace(employment_type, '^\\s+|\\s+$', '', 'g') AS employment_type,
         regexp_replace(remote_option, '^\\s+|\\s+$', '', 'g') AS remote_option,
         regexp_replace(required_exp, '^\\s+|\\s+$', '', 'g') AS required_exp
  FROM postings_raw)
SELECT CASE WHEN job_ref NOT IN ('', 'NA', 'nan', 'NaN', '_NA_', 'NULL', 'None') THEN job_ref END AS job_ref,
       CASE WHEN title NOT IN ('', 'NA', 'nan', 'NaN', '_NA_', 'NULL', 'None') THEN title END AS title,
       CASE WHEN company_name NOT IN ('', 'NA', 'nan', 'NaN', '_NA_', 'NULL', 'None') THEN company_name END
         AS company_name,
       CASE WHEN country NOT IN ('', 'nan', 'NaN', '_NA_', 'NULL', 'None') THEN country END AS country,
       CASE WHEN city NOT IN ('', 'NA', 'nan', 'NaN', '_NA_', 'NULL', 'None') THEN city END AS city,
       CASE WHEN currency NOT IN ('', 'NA', 'nan', 'NaN', '_NA_', 'NULL', 'None') THEN currency END AS currency,
       CASE WHEN employment_type NOT IN ('', 'NA', 'nan', 'NaN', '_NA_', 'NULL', 'None') THEN employment_type END
         AS employment_type,
       CASE WHEN remote_option NOT IN ('', 'NA', 'nan', 'NaN', '_NA_', 'NULL', 'None') THEN remote_option END
         AS remote_option,
       CASE WHEN required_exp NOT IN ('', 'NA', 'nan', 'NaN', '_NA_', 'NULL', 'None') THEN required_exp END
         AS required_exp,
       min_salary, scraped_at
FROM t
"""

# Reference SQL for normalize_posted_date (postings_raw as a view): formats tried in order.
NORMALIZE_POSTED_DATE_SQL = """
SELECT job_ref, scraped_at, posted_date,
  CASE WHEN regexp_full_match(t, '[0-9]{5}') THEN CAST(DATE '1899-12-30' + CAST(t AS INTEGER) AS DATE)
       WHEN regexp_full_match(t, '[0-9]{4}') THEN try_cast(t || '-01-01' AS DATE)
       ELSE coalesce(
         CAST(try_strptime(t, '%Y-%m-%d') AS DATE),
         CAST(try_strptime(t, '%m/%d/%Y %H:%M') AS DATE),
         CAST(try_strptime(t, '%m/%d/%Y') AS DATE),
         CAST(try_strptime(t, '%Y-%m-%dT%H:%M:%SZ') AS DATE),
         CAST(try_strptime(t, '%Y-%m-%d %H:%M:%S') AS DATE),
         CAST(try_strptime(lower(t), '%d %b %Y') AS DATE)) END AS posted_on
FROM (SELECT *, regexp_replace(posted_date, '^\\s+|\\s+$', '', 'g') AS t FROM postings_raw) p
"""
