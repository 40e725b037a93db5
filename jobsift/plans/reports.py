"""Descriptive reports over deduplicated postings.

Every report reads the landed tables, deduplicates, normalizes and then
aggregates.  Aggregations are hash aggregates with map-side combining;
groups that need order statistics use the bucketed ranking in
``jobsift.operators.ranking`` so no group is sorted in a single task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobsift.functions import normalize as N
from jobsift.functions.text import collapse, strip
from jobsift.operators import ranking
from jobsift.plans.context import Context
from jobsift.plans.rows import (ANNUALIZE_SALARY_SQL, NORMALIZE_CURRENCY_SQL, NORMALIZE_POSTED_DATE_SQL,
                                 NORMALIZE_WORK_MODE_SQL)
from jobsift.runtime import materialize


def _one(df: DataFrame) -> DataFrame:
    """Tag a one-row aggregate with a constant key for a broadcast equi-join."""
    return F.broadcast(df.withColumn("__one", F.lit(1)))


def _attach(df: DataFrame, one_row: DataFrame) -> DataFrame:
    return df.withColumn("__one", F.lit(1)).join(_one(one_row), "__one").drop("__one")


def dedupe_postings(spark: SparkSession, root: str) -> DataFrame:
    """Remove duplicate postings (same URL, or same title/company/location), keeping the first landed."""
    cols = ["job_ref", "source_name", "title", "company_name", "location", "url",
            "min_salary", "max_salary", "scraped_at"]
    return Context(spark, root).deduped(cols).select(*cols)


def yearly_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per posting year: postings, postings with a known work mode, postings with both salary bounds."""
    base = Context(spark, root).base(["posted_on", "work_mode", "min_salary", "max_salary"])
    both = (F.col("min_salary").isNotNull() & F.col("max_salary").isNotNull()
            & (F.col("min_salary") > 0) & (F.col("max_salary") > 0))
    return (base.groupBy(F.year("posted_on").alias("year")).agg(
        F.count(F.lit(1)).alias("jobs"),
        F.count_if(F.col("work_mode").isNotNull()).alias("with_remote"),
        F.count_if(both).alias("with_both_salary")))


def value_shares(spark: SparkSession, root: str) -> DataFrame:
    """Count and percentage of postings per currency (NULL counted) and per work mode (NULL left out)."""
    base = Context(spark, root).base(["currency_code", "work_mode"])
    longf = base.select(F.explode(F.array(
        F.struct(F.lit("currency").alias("attribute"), F.col("currency_code").alias("value"),
                 F.lit(True).alias("counted")),
        F.struct(F.lit("work_mode").alias("attribute"), F.col("work_mode").alias("value"),
                 F.col("work_mode").isNotNull().alias("counted")))).alias("a")).select("a.*")
    counts = longf.where("counted").groupBy("attribute", "value").agg(F.count(F.lit(1)).alias("count"))
    total = F.sum("count").over(Window.partitionBy("attribute"))
    return counts.select("attribute", "value", "count", (F.col("count") * 100.0 / total).alias("pct"))


def salary_by_country_currency(spark: SparkSession, root: str) -> DataFrame:
    """Job count and mean yearly USD salary per country and source currency."""
    base = Context(spark, root).base(["currency_code", "mid_usd"], country=True)
    return (base.groupBy("country_code", F.col("currency_code").alias("currency")).agg(
        F.count(F.lit(1)).alias("jobs"),
        F.count("mid_usd").alias("salaried"),
        F.avg("mid_usd").alias("mean_salary")))


def describe_salary(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max of yearly USD salary."""
    base = Context(spark, root).base(["min_usd", "max_usd", "mid_usd"])
    longf = base.select(F.explode(F.array(
        *[F.struct(F.lit(m).alias("measure"), F.col(m).alias("v")) for m in ("min_usd", "max_usd", "mid_usd")]
    )).alias("m")).select("m.*").where(F.col("v").isNotNull())
    # The quartiles take several passes; they read this stored two-column
    # table instead of re-running deduplication and normalization each time.
    longf = materialize(longf)
    stats = longf.groupBy("measure").agg(
        F.count(F.lit(1)).alias("count"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"), F.max("v").alias("max"))
    qs = ranking.quantile_columns(longf, "v", {"q1": 0.25, "median": 0.5, "q3": 0.75}, by=["measure"])
    return stats.join(qs, "measure", "left").select(
        "measure", "count", "mean", "std", "min", "q1", "median", "q3", "max")


def describe_categorical(spark: SparkSession, root: str) -> DataFrame:
    """Non-null count, distinct count, most frequent value and its frequency per attribute."""
    base = Context(spark, root).base(["source_name", "company_name", "work_mode", "employment_norm", "size_bucket", "currency_code"])
    attrs = {
        "source_name": F.col("source_name"),
        "company_name": strip(F.col("company_name")),
        "work_mode": F.col("work_mode"),
        "employment_norm": F.col("employment_norm"),
        "size_bucket": F.col("size_bucket"),
        "currency": F.col("currency_code"),
    }
    longf = base.select(F.explode(F.array(*[
        F.struct(F.lit(k).alias("attribute"), v.alias("value")) for k, v in attrs.items()])).alias("a")) \
        .select("a.*").where(F.col("value").isNotNull())
    counts = longf.groupBy("attribute", "value").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("attribute").agg(
        F.sum("n").alias("count"),
        F.count(F.lit(1)).alias("distinct"),
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("value").alias("value"))).alias("top")) \
        .select("attribute", "count", "distinct", F.col("top.value").alias("top"),
                (-F.col("top.neg")).alias("freq"))


def _top_groups(df: DataFrame, key: str, k: int) -> DataFrame:
    """The k largest groups of ``key`` (ties: smaller key), as a small table."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("__n")) \
        .orderBy(F.desc("__n"), F.asc(key)).limit(k).select(key)


def salary_box_stats(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Box-plot numbers of yearly USD salary for the countries with most salaried postings."""
    base = Context(spark, root).base(["mid_usd"], country=True) \
        .where(F.col("country_code").isNotNull() & F.col("mid_usd").isNotNull()) \
        .select("country_code", "mid_usd")
    # Stored once: the top-group pick, the quantile passes and the fences all read it.
    base = materialize(base)
    top = F.broadcast(_top_groups(base, "country_code", k))
    rows = base.join(top, "country_code", "left_semi")
    qs = ranking.quantile_columns(rows, "mid_usd", {"q1": 0.25, "median": 0.5, "q3": 0.75}, by=["country_code"])
    iqr = F.col("q3") - F.col("q1")
    fences = qs.withColumn("__lo", F.col("q1") - 1.5 * iqr).withColumn("__hi", F.col("q3") + 1.5 * iqr)
    v = F.col("mid_usd")
    agg = rows.join(F.broadcast(fences), "country_code").groupBy("country_code", "q1", "median", "q3").agg(
        F.count(F.lit(1)).alias("n"), F.avg(v).alias("mean"),
        F.min(F.when(v >= F.col("__lo"), v)).alias("lower"),
        F.max(F.when(v <= F.col("__hi"), v)).alias("upper"),
        F.count_if((v < F.col("__lo")) | (v > F.col("__hi"))).alias("outliers"))
    return agg.select("country_code", "n", "q1", "median", "q3", "mean", "lower", "upper", "outliers")


def salary_histogram(spark: SparkSession, root: str, bins: int = 20) -> DataFrame:
    """Equal-width histogram of yearly USD salary midpoints from minimum to maximum."""
    base = Context(spark, root).base(["mid_usd"]).where(F.col("mid_usd").isNotNull()).select("mid_usd")
    lo, hi = base.agg(F.min("mid_usd"), F.max("mid_usd")).first()
    edges = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    if lo is None:
        return edges.select("bin", F.lit(None).cast("double").alias("lo"),
                            F.lit(None).cast("double").alias("hi"), F.lit(0).cast("bigint").alias("count"))
    w = (hi - lo) / bins
    idx = F.lit(0) if w == 0 else F.least(F.floor((F.col("mid_usd") - F.lit(lo)) / F.lit(w)).cast("int"),
                                          F.lit(bins - 1))
    counts = base.groupBy(idx.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    return (edges.join(F.broadcast(counts), "bin", "left")
            .select("bin", (F.lit(lo) + F.col("bin") * F.lit(w)).alias("lo"),
                    (F.lit(lo) + (F.col("bin") + 1) * F.lit(w)).alias("hi"),
                    F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))


def period_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per year and per month: all postings, salaried postings and their mean USD salary."""
    base = Context(spark, root).base(["posted_on", "mid_usd"]).where(F.col("posted_on").isNotNull())
    grains = F.explode(F.array(
        F.struct(F.lit("year").alias("grain"), F.trunc("posted_on", "year").alias("period")),
        F.struct(F.lit("month").alias("grain"), F.trunc("posted_on", "month").alias("period"))))
    longf = base.select(grains.alias("g"), "mid_usd").select("g.*", "mid_usd")
    return longf.groupBy("grain", "period").agg(
        F.count(F.lit(1)).alias("jobs"), F.count("mid_usd").alias("salaried"),
        F.avg("mid_usd").alias("mean_salary"))


def top_skills(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Most demanded skills with their share of the top-k total and of all postings."""
    base = Context(spark, root).base(["job_ref"], skills=True)
    total = base.agg(F.count(F.lit(1)).alias("__all"))
    counts = base.select(F.explode("skill_list").alias("skill")).groupBy("skill") \
        .agg(F.count(F.lit(1)).alias("count"))
    top = counts.orderBy(F.desc("count"), F.asc("skill")).limit(k)
    w = Window.orderBy(F.desc("count"), F.asc("skill"))
    out = _attach(top, total).select(
        F.row_number().over(w).alias("rank"), "skill", "count",
        (F.col("count") / F.sum("count").over(Window.partitionBy())).alias("share_top"),
        (F.col("count") / F.col("__all")).alias("share_all"))
    return out.select(F.col("rank").cast("int"), "skill", "count", "share_top", "share_all")


def company_key(c) -> "F.Column":
    """Company match key: trimmed, inner spaces collapsed, upper case; empty is NULL."""
    k = F.upper(collapse(F.col(c)))
    return F.when(k != "", k)


def top_companies(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Most frequent hiring companies with their share of all postings."""
    base = Context(spark, root).deduped(["company_name"]).select(
        company_key("company_name").alias("company_key"))
    total = base.agg(F.count(F.lit(1)).alias("__all"))
    counts = base.where(F.col("company_key").isNotNull()).groupBy("company_key") \
        .agg(F.count(F.lit(1)).alias("count"))
    top = counts.orderBy(F.desc("count"), F.asc("company_key")).limit(k)
    w = Window.orderBy(F.desc("count"), F.asc("company_key"))
    return _attach(top, total).select(
        F.row_number().over(w).cast("int").alias("rank"), "company_key", "count",
        (F.col("count") / F.col("__all")).alias("share"))


# Register width of the distinct-count sketch: 2^16 registers give a
# relative standard error near 0.4%; small counts stay exact (list mode).
HLL_LG_K = 16


def distinct_companies_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct hiring companies per country and landing year (mergeable sketches)."""
    ctx = Context(spark, root)
    rows = ctx.with_country(ctx.raw().select("city", "company_name", "scraped_at"))
    return rows.groupBy("country_code", F.year("scraped_at").alias("year")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(company_key("company_name"), HLL_LG_K)).alias("companies"),
        F.count(F.lit(1)).alias("rows"))


# Rank error of approximate percentiles is about 1 / accuracy of n.
QUANTILE_ACCURACY = 10_000


def salary_quantiles_approx(spark: SparkSession, root: str,
                            probs=(0.1, 0.25, 0.5, 0.75, 0.9)) -> DataFrame:
    """Approximate salary percentiles per country from mergeable quantile summaries."""
    base = Context(spark, root).base(["mid_usd"], country=True).where(
        F.col("country_code").isNotNull() & F.col("mid_usd").isNotNull())
    ps = [float(p) for p in probs]
    agg = base.groupBy("country_code").agg(
        F.percentile_approx("mid_usd", ps, QUANTILE_ACCURACY).alias("qs"),
        F.count(F.lit(1)).alias("n"))
    return agg.select("country_code", F.posexplode("qs").alias("i", "value"), "n") \
        .select("country_code", F.element_at(F.array(*[F.lit(p) for p in ps]), F.col("i") + 1).alias("p"),
                "value", "n")


def salary_density(spark: SparkSession, root: str, points: int = 100,
                   lo: float = 0.0, hi: float = 500_000.0) -> DataFrame:
    """Gaussian kernel density of yearly USD salary per work mode on a fixed grid (Scott bandwidth)."""
    base = Context(spark, root).base(["work_mode", "mid_usd"]).where(
        F.col("work_mode").isNotNull() & F.col("mid_usd").isNotNull()).select("work_mode", "mid_usd")
    stats = base.groupBy("work_mode").agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("mid_usd").alias("sd")) \
        .where((F.col("n") >= 2) & (F.col("sd") > 0)) \
        .withColumn("h", F.col("sd") * F.pow(F.col("n"), -0.2))
    step = (hi - lo) / (points - 1)
    grid = F.transform(F.sequence(F.lit(0), F.lit(points - 1)), lambda i: F.lit(lo) + i * F.lit(step))
    z = (F.col("x") - F.col("mid_usd")) / F.col("h")
    rows = base.join(F.broadcast(stats), "work_mode").select(
        "work_mode", "n", "h", "mid_usd", F.explode(grid).alias("x"))
    return rows.groupBy("work_mode", "x", "n", "h").agg(F.sum(F.exp(-0.5 * z * z)).alias("s")) \
        .select("work_mode", "x", (F.col("s") / (F.col("n") * F.col("h") * math.sqrt(2 * math.pi))).alias("density"))


def cap_per_year(spark: SparkSession, root: str, n: int = 250_000) -> DataFrame:
    """At most n postings per year: salaried first, then newest, then by id."""
    base = Context(spark, root).base(["job_ref", "scraped_at", "posted_on", "mid_usd"]).where(F.col("posted_on").isNotNull()) \
        .select("job_ref", "scraped_at", F.year("posted_on").alias("year"), "posted_on",
                F.col("mid_usd").isNotNull().alias("has_salary"))
    ranked = ranking.ordered_row_number(
        base, ["year"], [F.desc("has_salary"), F.desc("posted_on"), F.asc("job_ref"), F.asc("scraped_at")],
        name="rank_in_year")
    return ranked.where(F.col("rank_in_year") <= n).select(
        "job_ref", "scraped_at", "year", "posted_on", "has_salary", F.col("rank_in_year").cast("int"))


def sample_postings(spark: SparkSession, root: str, n: int = 50_000, seed: int = 42) -> DataFrame:
    """Repeatable sample of exactly n postings without replacement."""
    base = Context(spark, root).deduped(["job_ref", "scraped_at", "title", "company_name"])
    return ranking.sample_exact(base, ["job_ref", "scraped_at"], n, seed)


def latest_postings(spark: SparkSession, root: str, limit: int = 100) -> DataFrame:
    """Newest postings first by leniently parsed posting date, NULLs last, for previews."""
    base = Context(spark, root).deduped(
        ["job_ref", "title", "company_name", "posted_date", "scraped_at"]).select(
        "job_ref", "title", "company_name", N.posted_on("posted_date").alias("posted_on"), "scraped_at")
    order = [F.desc_nulls_last("posted_on"), F.desc("scraped_at"), F.asc("job_ref")]
    top = base.orderBy(*order).limit(limit)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "job_ref", "title", "company_name", "posted_on", "scraped_at")


def salary_by_source_period(spark: SparkSession, root: str) -> DataFrame:
    """Pay-period mix per source after annualizing: postings per period, and their share of the source.

    ``period`` is year, month, week or hour as inferred from the bounds, or
    NULL where no bounds were given or none fits a plausible range.  A source
    whose postings are mostly hourly or unparseable shows up at once.
    """
    base = Context(spark, root).base(["source_name", "period", "mid_usd"])
    counts = base.groupBy("source_name", "period").agg(
        F.count(F.lit(1)).alias("postings"), F.avg("mid_usd").alias("mean_salary"))
    total = F.sum("postings").over(Window.partitionBy("source_name"))
    return counts.select("source_name", "period", "postings",
                         (F.col("postings") / total).alias("share"), "mean_salary")


# Reference SQL (DuckDB over the tables as views) for two reports; tests compare the jobs with them.
# Duplicate key: the URL, or the trimmed lower-case title, company and location.
DEDUPE_POSTINGS_SQL = """
SELECT job_ref, source_name, title, company_name, location, url, min_salary, max_salary, scraped_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY dkey ORDER BY scraped_at, job_ref) AS rn
  FROM (
    SELECT *, CASE WHEN url IS NOT NULL THEN 'u' || url
                   ELSE 't' || coalesce(lower(regexp_replace(title, '^\\s+|\\s+$', '', 'g')), '') || chr(1)
                        || coalesce(lower(regexp_replace(company_name, '^\\s+|\\s+$', '', 'g')), '') || chr(1)
                        || coalesce(lower(regexp_replace(location, '^\\s+|\\s+$', '', 'g')), '') END AS dkey
    FROM postings_raw) k) r
WHERE rn = 1
"""

TOP_COMPANIES_SQL = """
WITH base AS (""" + DEDUPE_POSTINGS_SQL + """),
keys AS (
  SELECT upper(regexp_replace(regexp_replace(company_name, '\\s+', ' ', 'g'), '^ | $', '', 'g')) AS company_key
  FROM base),
counts AS (SELECT company_key, count(*) AS cnt FROM keys
           WHERE company_key IS NOT NULL AND company_key <> '' GROUP BY company_key)
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, company_key) AS INTEGER) AS rank, company_key,
       cnt AS count, cnt / (SELECT count(*) FROM base) AS share
FROM counts
ORDER BY rank
LIMIT 10
"""

# Reference SQL for describe_salary: deduplicated postings joined to their annualized bounds,
# then per measure count, mean, sample deviation, min, interpolated quartiles and max.
DESCRIBE_SALARY_SQL = """
WITH base AS (""" + DEDUPE_POSTINGS_SQL + """),
usd AS (SELECT DISTINCT job_ref, scraped_at, min_usd, max_usd FROM (""" + ANNUALIZE_SALARY_SQL + """) a),
v AS (SELECT u.min_usd, u.max_usd, (u.min_usd + u.max_usd) / 2 AS mid_usd
      FROM base b JOIN usd u ON u.job_ref = b.job_ref AND u.scraped_at = b.scraped_at),
l AS (SELECT 'min_usd' AS measure, min_usd AS x FROM v UNION ALL
      SELECT 'max_usd', max_usd FROM v UNION ALL
      SELECT 'mid_usd', mid_usd FROM v)
SELECT measure, count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS max
FROM l WHERE x IS NOT NULL
GROUP BY measure
"""

# Reference SQL for value_shares: currency (NULL counted) and work mode (NULL left out) shares.
VALUE_SHARES_SQL = """
WITH base AS (""" + DEDUPE_POSTINGS_SQL + """),
cur AS (SELECT DISTINCT job_ref, scraped_at, currency FROM (""" + NORMALIZE_CURRENCY_SQL + """) c),
mode AS (SELECT DISTINCT job_ref, scraped_at, work_mode FROM (""" + NORMALIZE_WORK_MODE_SQL + """) m),
l AS (SELECT 'currency' AS attribute, c.currency AS value
      FROM base b JOIN cur c ON c.job_ref = b.job_ref AND c.scraped_at = b.scraped_at
      UNION ALL
      SELECT 'work_mode', m.work_mode
      FROM base b JOIN mode m ON m.job_ref = b.job_ref AND m.scraped_at = b.scraped_at
      WHERE m.work_mode IS NOT NULL),
n AS (SELECT attribute, value, count(*) AS count FROM l GROUP BY attribute, value)
SELECT attribute, value, count, 100.0 * count / sum(count) OVER (PARTITION BY attribute) AS pct
FROM n
"""

# Reference SQL for salary_histogram: 20 equal-width bins of mid_usd, empty bins included.
SALARY_HISTOGRAM_SQL = """
WITH base AS (""" + DEDUPE_POSTINGS_SQL + """),
usd AS (SELECT DISTINCT job_ref, scraped_at, min_usd, max_usd FROM (""" + ANNUALIZE_SALARY_SQL + """) a),
v AS (SELECT (u.min_usd + u.max_usd) / 2 AS x
      FROM base b JOIN usd u ON u.job_ref = b.job_ref AND u.scraped_at = b.scraped_at
      WHERE u.min_usd IS NOT NULL),
r AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 20 AS w FROM v),
bins AS (SELECT CAST(i AS INTEGER) AS bin, r.lo + i * r.w AS lo, r.lo + (i + 1) * r.w AS hi
         FROM range(20) t(i), r),
c AS (SELECT CAST(CASE WHEN r.w = 0 THEN 0 ELSE least(floor((x - r.lo) / r.w), 19) END AS INTEGER) AS bin,
             count(*) AS n
      FROM v, r GROUP BY 1)
SELECT bins.bin, bins.lo, bins.hi, coalesce(c.n, 0) AS count
FROM bins LEFT JOIN c ON c.bin = bins.bin
"""

# Deduplicated postings with posting date, work mode and yearly USD midpoint, for the SQL below.
_BASE_WITH_FIELDS_SQL = """
WITH base AS (""" + DEDUPE_POSTINGS_SQL + """),
d AS (SELECT DISTINCT job_ref, scraped_at, posted_on FROM (""" + NORMALIZE_POSTED_DATE_SQL + """) x),
m AS (SELECT DISTINCT job_ref, scraped_at, work_mode FROM (""" + NORMALIZE_WORK_MODE_SQL + """) y),
u AS (SELECT DISTINCT job_ref, scraped_at, (min_usd + max_usd) / 2 AS mid_usd
      FROM (""" + ANNUALIZE_SALARY_SQL + """) z)
SELECT b.*, d.posted_on, m.work_mode, u.mid_usd
FROM base b
JOIN d ON d.job_ref = b.job_ref AND d.scraped_at = b.scraped_at
JOIN m ON m.job_ref = b.job_ref AND m.scraped_at = b.scraped_at
JOIN u ON u.job_ref = b.job_ref AND u.scraped_at = b.scraped_at
"""

YEARLY_COVERAGE_SQL = """
SELECT CAST(year(posted_on) AS INTEGER) AS year, count(*) AS jobs, count(work_mode) AS with_remote,
       count(*) FILTER (WHERE min_salary > 0 AND max_salary > 0) AS with_both_salary
FROM (""" + _BASE_WITH_FIELDS_SQL + """) f
GROUP BY 1
"""

PERIOD_TREND_SQL = """
SELECT grain, period, count(*) AS jobs, count(mid_usd) AS salaried, avg(mid_usd) AS mean_salary FROM (
  SELECT 'year' AS grain, CAST(date_trunc('year', posted_on) AS DATE) AS period, mid_usd
  FROM (""" + _BASE_WITH_FIELDS_SQL + """) f WHERE posted_on IS NOT NULL
  UNION ALL
  SELECT 'month', CAST(date_trunc('month', posted_on) AS DATE), mid_usd
  FROM (""" + _BASE_WITH_FIELDS_SQL + """) g WHERE posted_on IS NOT NULL) p
GROUP BY grain, period
"""

CAP_PER_YEAR_SQL = """
SELECT job_ref, scraped_at, year, posted_on, has_salary, rank_in_year FROM (
  SELECT job_ref, scraped_at, CAST(year(posted_on) AS INTEGER) AS year, posted_on,
         mid_usd IS NOT NULL AS has_salary,
         CAST(row_number() OVER (PARTITION BY year(posted_on)
                                 ORDER BY (mid_usd IS NOT NULL) DESC, posted_on DESC, job_ref, scraped_at)
              AS INTEGER) AS rank_in_year
  FROM (""" + _BASE_WITH_FIELDS_SQL + """) f WHERE posted_on IS NOT NULL) r
WHERE rank_in_year <= 250000
"""


def remote_share_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per posting year and country, how many postings offer each work mode, and their share."""
    base = Context(spark, root).base(["posted_on", "work_mode"], country=True).where(
        F.col("posted_on").isNotNull() & F.col("work_mode").isNotNull())
    counts = base.groupBy(F.year("posted_on").alias("year"), "country_code", "work_mode").agg(
        F.count(F.lit(1)).alias("postings"))
    total = F.sum("postings").over(Window.partitionBy("year", "country_code"))
    return counts.withColumn("share", F.col("postings") / total)


def skill_pair_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per country, how many postings ask for two skills together; each pair once, in code-point order.

    Pairs are made inside each posting from its own short skill list, and counted map-side before the shuffle.
    """
    base = Context(spark, root).base(["job_ref"], country=True, skills=True)
    sets = base.select("country_code", F.array_sort(F.array_distinct("skill_list")).alias("s"))
    pairs = F.flatten(F.transform("s", lambda a, i: F.transform(
        F.slice("s", i + 2, F.size("s")), lambda b: F.struct(a.alias("skill_a"), b.alias("skill_b")))))
    return (sets.select("country_code", F.explode(pairs).alias("p")).groupBy("country_code", "p.skill_a", "p.skill_b")
            .agg(F.count(F.lit(1)).alias("postings")))
