"""Salary validation and conversion to yearly USD."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsift.runtime import collect_lookup

# Plausible pay ranges per period (inclusive, in USD) and the factor that
# turns one period's pay into a year's, tried in this order.
PAY_PERIODS = (
    ("year", 20_000.0, 500_000.0, 1),
    ("month", 1_500.0, 40_000.0, 12),
    ("week", 400.0, 8_000.0, 52),
    ("hour", 15.0, 250.0, 2_080),
)


def fx_map(fx: DataFrame) -> Column:
    """Map literal currency -> USD rate from the (small) rate table."""
    rows = collect_lookup(fx.select("currency", "rate_to_usd")
                          .where(F.col("currency").isNotNull()))
    pairs = sorted((r.currency, float(r.rate_to_usd)) for r in rows
                   if r.rate_to_usd is not None)
    if not pairs:
        return F.create_map().cast("map<string,double>")
    return F.map_from_arrays(F.array(*[F.lit(k) for k, _ in pairs]),
                             F.array(*[F.lit(v) for _, v in pairs]))


def annualize(df: DataFrame, currency_col: str, rates: Column,
              min_col: str = "min_salary", max_col: str = "max_salary") -> DataFrame:
    """Add period, min_usd, max_usd and fx_assumed for raw bounds in a currency.

    A lone bound is copied to the other; both are converted with the rate (1
    when the currency is unknown, flagged ``fx_assumed``).  The first period
    whose range holds both converted bounds scales them to a year.  Reversed
    bounds are kept as they are; no bounds, a bound <= 0 or no fitting
    period give NULL.  Built in stages so each expression refers to the
    converted bounds by column instead of repeating them.
    """
    rate = F.element_at(rates, F.col(currency_col))
    lo_raw = F.coalesce(F.col(min_col), F.col(max_col))
    hi_raw = F.coalesce(F.col(max_col), F.col(min_col))
    out = df.withColumns({
        "fx_assumed": rate.isNull(),
        "__ok": lo_raw.isNotNull() & (lo_raw > 0) & (hi_raw > 0),
        "__lo": lo_raw * F.coalesce(rate, F.lit(1.0)),
        "__hi": hi_raw * F.coalesce(rate, F.lit(1.0)),
    })
    period = None
    factor = None
    for name, a, b, mult in PAY_PERIODS:
        fits = F.col("__ok") & F.col("__lo").between(a, b) & F.col("__hi").between(a, b)
        period = F.when(fits, name) if period is None else period.when(fits, name)
        factor = F.when(fits, mult) if factor is None else factor.when(fits, mult)
    out = out.withColumns({"period": period, "__factor": factor})
    out = out.withColumns({"min_usd": F.col("__lo") * F.col("__factor"),
                           "max_usd": F.col("__hi") * F.col("__factor")})
    return out.drop("__ok", "__lo", "__hi", "__factor")


def midpoint(lo: Column, hi: Column) -> Column:
    """Mean of the non-NULL bounds."""
    return F.coalesce((lo + hi) / 2, lo, hi)

