"""Salary forecasting per country: diagnostics, upsampling, damped-trend smoothing, anchoring.

Survey rows and postings are reduced by one shuffle to (country, year) or
(country, month) aggregates.  Each country's series is bounded by the time
span (years x 12 months), not by the data volume, so the recursive
smoothing runs as an ``aggregate`` over that short sorted list, in parallel
across countries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobsift.operators.salary import fx_map
from jobsift.plans.context import Context

# Damped-trend smoothing parameters: level, trend and damping.
ALPHA, BETA, PHI = 0.3, 0.1, 0.8
HORIZON = 12


# -- inputs -------------------------------------------------------------------

def salary_points(ctx: Context) -> DataFrame:
    """Outside survey salaries as (record_id, year, country_code, salary) in USD."""
    sh = ctx.t.salary_history
    rate = F.coalesce(F.element_at(fx_map(ctx.t.fx_rates), F.col("salary_currency")), F.lit(1.0))
    salary = F.coalesce(F.col("salary_in_usd"), F.col("salary") * rate)
    out = sh.select("record_id", F.col("work_year").alias("year"),
                    F.col("employee_residence").alias("country_code"), salary.alias("salary"))
    return out.where(F.col("salary").isNotNull() & (F.col("salary") > 0))


def land_salary_history(spark: SparkSession, root: str) -> DataFrame:
    """Outside salary surveys brought to (year, salary in USD), preferring the survey's USD column."""
    return salary_points(Context(spark, root))


def yearly_means(points: DataFrame) -> DataFrame:
    return points.groupBy("country_code", "year").agg(
        F.avg("salary").alias("mean"), F.count(F.lit(1)).alias("n"))


def variability_check(spark: SparkSession, root: str, threshold: float = 0.2) -> DataFrame:
    """Mean, sample deviation and their ratio per country; a ratio above 0.2 is enough variation."""
    pts = salary_points(Context(spark, root))
    agg = pts.groupBy("country_code").agg(F.count(F.lit(1)).alias("n"), F.avg("salary").alias("mean"),
                                          F.stddev_samp("salary").alias("std"))
    cv = F.try_divide(F.col("std"), F.col("mean"))
    return agg.select("country_code", "n", "mean", "std", cv.alias("cv"),
                      F.coalesce(cv > threshold, F.lit(False)).alias("enough"))


def _trend(means: DataFrame) -> DataFrame:
    """Least-squares line of yearly means on year position, per country."""
    w = Window.partitionBy("country_code").orderBy("year")
    pos = means.withColumn("pos", (F.row_number().over(w) - 1).cast("double"))
    fit = pos.groupBy("country_code").agg(
        F.count(F.lit(1)).alias("years"), F.regr_slope("mean", "pos").alias("slope"),
        F.regr_intercept("mean", "pos").alias("intercept"), F.var_pop("mean").alias("var_y"),
        F.max("n").alias("__top"), F.sum("n").alias("__total"))
    res = pos.join(fit, "country_code").withColumn(
        "__res", F.col("mean") - (F.col("intercept") + F.col("slope") * F.col("pos")))
    return res.groupBy("country_code", "years", "slope", "var_y", "__top", "__total").agg(
        F.var_pop("__res").alias("var_res"),
        F.var_pop(F.col("intercept") + F.col("slope") * F.col("pos")).alias("var_fit"))


def trend_suitability(spark: SparkSession, root: str) -> DataFrame:
    """Grade each country's yearly salary trend PASS, WEAK or FAIL by trend-to-noise and concentration."""
    t = _trend(yearly_means(salary_points(Context(spark, root))))
    # a residual spread this small relative to the spread of the means is no noise at all
    no_noise = F.col("var_res") <= F.lit(1e-12) * F.greatest(F.col("var_y"), F.lit(1.0))
    flat = F.col("var_y") <= F.lit(1e-12) * F.greatest(F.col("var_y"), F.lit(1.0))
    tnr = F.when(~no_noise, F.col("var_fit") / F.col("var_res"))
    top_share = F.col("__top") / F.col("__total")
    out = t.select("country_code", F.col("years").cast("int").alias("years"), "slope",
                   tnr.alias("tnr"), top_share.alias("top_share"), no_noise.alias("__nn"), flat.alias("__flat"))
    fail = ((F.col("years") < 3) | (F.col("top_share") > 0.8)
            | F.coalesce(F.col("tnr") < 0.3, F.lit(False)) | (F.col("__nn") & F.col("__flat")))
    weak = (F.col("top_share") > 0.6) | F.coalesce(F.col("tnr") < 0.6, F.lit(False))
    status = F.when(fail, "FAIL").when(weak, "WEAK").otherwise("PASS")
    return out.select("country_code", "years", "slope", "tnr", "top_share", status.alias("status"))


def monthly_series(means: DataFrame) -> DataFrame:
    """Each yearly mean on 1 June, months in between filled linearly by month count."""
    w = Window.partitionBy("country_code").orderBy("year")
    anchors = means.select("country_code", "year", "mean") \
        .withColumn("anchor", F.make_date(F.col("year"), F.lit(6), F.lit(1))) \
        .withColumn("next_anchor", F.lead("anchor").over(w)) \
        .withColumn("next_mean", F.lead("mean").over(w))
    gap = F.coalesce(F.months_between("next_anchor", "anchor").cast("int"), F.lit(1))
    steps = anchors.select("country_code", "anchor", "mean", "next_mean", gap.alias("gap"),
                           F.explode(F.sequence(F.lit(0), gap - 1)).alias("i"))
    salary = F.when(F.col("next_mean").isNull(), F.col("mean")).otherwise(
        F.col("mean") + (F.col("next_mean") - F.col("mean")) * F.col("i") / F.col("gap"))
    return steps.select("country_code", F.add_months("anchor", F.col("i")).alias("month"),
                        salary.alias("salary"), (F.col("i") == 0).alias("observed"))


def interpolate_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Yearly survey means on 1 June with the months in between filled linearly."""
    return monthly_series(yearly_means(salary_points(Context(spark, root))))


def _damped_sum(h: Column) -> Column:
    """phi + phi^2 + ... + phi^h."""
    return F.lit(PHI) * (F.lit(1.0) - F.pow(F.lit(PHI), h)) / F.lit(1.0 - PHI)


def holt_state(series: DataFrame) -> DataFrame:
    """Final (level, trend, last month) of damped-trend smoothing per country.

    Level starts at the first value and trend at the second minus the first;
    every later value updates both.  Countries with fewer than two months
    have no state.
    """
    s = series.groupBy("country_code").agg(
        F.array_sort(F.collect_list(F.struct("month", "salary"))).alias("pts"))
    s = s.where(F.size("pts") >= 2)
    ys = F.transform("pts", lambda p: p["salary"])
    init = F.struct(F.get(ys, 0).alias("l"), (F.get(ys, 1) - F.get(ys, 0)).alias("b"))

    def step(st, y):
        level = F.lit(ALPHA) * y + F.lit(1 - ALPHA) * (st["l"] + F.lit(PHI) * st["b"])
        trend = F.lit(BETA) * (level - st["l"]) + F.lit(1 - BETA) * F.lit(PHI) * st["b"]
        return F.struct(level.alias("l"), trend.alias("b"))

    final = F.aggregate(F.slice(ys, 2, F.size(ys) - 1), init, step)
    return s.select("country_code", final["l"].alias("level"), final["b"].alias("trend"),
                    F.element_at("pts", -1)["month"].alias("last_month"))


def forecast_from_state(state: DataFrame, horizon: int = HORIZON) -> DataFrame:
    rows = state.select("country_code", "level", "trend", "last_month",
                        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
    return rows.select("country_code", F.col("h").cast("int").alias("h"),
                       F.add_months("last_month", F.col("h")).alias("month"),
                       (F.col("level") + _damped_sum(F.col("h")) * F.col("trend")).alias("forecast"))


def holt_forecast(spark: SparkSession, root: str, horizon: int = HORIZON) -> DataFrame:
    """Twelve-month damped-trend forecast of monthly survey salary per country."""
    series = monthly_series(yearly_means(salary_points(Context(spark, root))))
    return forecast_from_state(holt_state(series), horizon)


def backtest_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Fit on all but the last survey year per country and score the forecast for its June."""
    means = yearly_means(salary_points(Context(spark, root)))
    last = means.groupBy("country_code").agg(F.max("year").alias("holdout_year"))
    m = means.join(last, "country_code")
    train = m.where(F.col("year") < F.col("holdout_year")).select("country_code", "year", "mean", "n")
    enough = train.groupBy("country_code").agg(F.count(F.lit(1)).alias("__y")).where(F.col("__y") >= 2)
    state = holt_state(monthly_series(train.join(enough, "country_code", "left_semi")))
    actual = m.where(F.col("year") == F.col("holdout_year")).select(
        "country_code", "holdout_year", F.col("mean").alias("actual"))
    j = state.join(actual, "country_code")
    h = F.months_between(F.make_date(F.col("holdout_year"), F.lit(6), F.lit(1)), F.col("last_month")).cast("int")
    fc = F.col("level") + _damped_sum(h) * F.col("trend")
    out = j.select("country_code", F.col("holdout_year").cast("int"), fc.alias("forecast_june"), "actual")
    err = F.abs(F.col("forecast_june") - F.col("actual"))
    return out.select("country_code", "holdout_year", "forecast_june", "actual", err.alias("abs_error"),
                      (err / F.col("actual")).alias("pct_error"))


def summarize_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Monthly forecast resampled to quarters and years: months, mean, min, max."""
    fc = holt_forecast(spark, root)
    g = F.explode(F.array(
        F.struct(F.lit("quarter").alias("grain"), F.trunc("month", "quarter").alias("period")),
        F.struct(F.lit("year").alias("grain"), F.trunc("month", "year").alias("period"))))
    longf = fc.select("country_code", "forecast", g.alias("g")).select("country_code", "g.*", "forecast")
    return longf.groupBy("country_code", "grain", "period").agg(
        F.count(F.lit(1)).cast("int").alias("months"), F.avg("forecast").alias("mean"),
        F.min("forecast").alias("min"), F.max("forecast").alias("max"))


def internal_level(ctx: Context) -> DataFrame:
    """Per country: mean of monthly mean posting salaries in its latest salaried year."""
    rows = ctx.base(["posted_on", "mid_usd"], country=True).where(
        F.col("country_code").isNotNull() & F.col("mid_usd").isNotNull() & F.col("posted_on").isNotNull()) \
        .select("country_code", "posted_on", "mid_usd")
    monthly = rows.groupBy("country_code", F.trunc("posted_on", "month").alias("m")).agg(
        F.avg("mid_usd").alias("mm"))
    latest = monthly.groupBy("country_code").agg(F.max(F.year("m")).alias("__ly"))
    return (monthly.join(latest, "country_code").where(F.year("m") == F.col("__ly"))
            .groupBy("country_code").agg(F.avg("mm").alias("internal")))


def external_level(points: DataFrame) -> DataFrame:
    """Per country: mean survey salary of its last year with data."""
    means = yearly_means(points)
    last = means.groupBy("country_code").agg(F.max("year").alias("year"))
    return means.join(last, ["country_code", "year"]).select("country_code", F.col("mean").alias("external"))


def _anchored(ctx: Context) -> DataFrame:
    points = salary_points(ctx)
    fc = forecast_from_state(holt_state(monthly_series(yearly_means(points))))
    levels = internal_level(ctx).join(external_level(points), "country_code")
    factor = F.col("internal") / F.col("external")
    return fc.join(levels, "country_code").select(
        "country_code", "h", "month", "forecast", factor.alias("factor"),
        (F.col("forecast") * factor).alias("final_salary"))


def anchor_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Survey forecast scaled to the internal posting salary level per country."""
    return _anchored(Context(spark, root))


def _feasibility(ctx: Context) -> DataFrame:
    rows = ctx.base(["mid_usd"], country=True).where(F.col("country_code").isNotNull())
    agg = rows.groupBy("country_code").agg(
        F.count(F.lit(1)).alias("rows"), F.count("mid_usd").alias("valid"),
        F.var_samp("mid_usd").alias("variance"))
    cov = F.col("valid") / F.col("rows")
    variance = F.when(F.col("valid") >= 2, F.col("variance"))
    status = (F.when((F.col("valid") < 24) | variance.isNull() | (variance == 0), "FAIL")
              .when(cov < 0.05, "WARN").otherwise("OK"))
    return agg.select("country_code", "rows", "valid", cov.alias("coverage"), variance.alias("variance"),
                      status.alias("status"))


def target_feasibility(spark: SparkSession, root: str) -> DataFrame:
    """Per country: whether posting salaries support forecasting (count, variance, coverage)."""
    return _feasibility(Context(spark, root))


def salary_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Whole forecast job per country: diagnose, grade, backtest, forecast and anchor."""
    ctx = Context(spark, root)
    feas = _feasibility(ctx).select("country_code", F.col("status").alias("feasibility"))
    trend = trend_suitability(spark, root).select("country_code", F.col("status").alias("trend"))
    bt = backtest_forecast(spark, root).select("country_code", F.col("pct_error").alias("backtest_pct_error"))
    fc = _anchored(ctx)
    return (fc.join(trend, "country_code", "left").join(feas, "country_code", "left")
            .join(bt, "country_code", "left"))


def regression_metrics(spark: SparkSession, root: str) -> DataFrame:
    """MAE and RMSE of a previous-year mean baseline against survey salaries, overall and per country."""
    sh = Context(spark, root).t.salary_history
    y = sh.select("employee_residence", "work_year", F.col("salary_in_usd").alias("y")) \
        .where(F.col("y").isNotNull())
    prev = y.groupBy("employee_residence", "work_year").agg(F.avg("y").alias("pred")) \
        .withColumn("work_year", F.col("work_year") + 1)
    j = y.join(prev, ["employee_residence", "work_year"])
    longf = j.select(F.explode(F.array(F.lit("ALL"), F.col("employee_residence"))).alias("group_key"),
                     (F.col("y") - F.col("pred")).alias("e")).where(F.col("group_key").isNotNull())
    return longf.groupBy("group_key").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs("e")).alias("mae"), F.sqrt(F.avg(F.col("e") * F.col("e"))).alias("rmse"))


# Reference SQL for land_salary_history (tables as views); tests compare the job with it.
LAND_SALARY_HISTORY_SQL = """
SELECT record_id, year, country_code, salary FROM (
  SELECT h.record_id, h.work_year AS year, h.employee_residence AS country_code,
         coalesce(h.salary_in_usd, h.salary * coalesce(f.rate_to_usd, 1.0)) AS salary
  FROM salary_history h LEFT JOIN fx_rates f ON f.currency = h.salary_currency
) s
WHERE salary > 0
"""

# Reference SQL for variability_check (tables as views).
VARIABILITY_CHECK_SQL = """
SELECT country_code, n, mean, std, cv, coalesce(cv > 0.2, false) AS enough FROM (
  SELECT country_code, n, mean, std, std / mean AS cv FROM (
    SELECT country_code, count(*) AS n, avg(salary) AS mean,
           CASE WHEN count(*) >= 2 THEN stddev_samp(salary) END AS std
    FROM (""" + LAND_SALARY_HISTORY_SQL + """) v
    GROUP BY country_code) a) b
"""
