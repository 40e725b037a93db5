"""Column normalizers on small hand-built rows, including odd values (sentinels, case, junk)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from jobsift.functions import normalize as N
from jobsift.functions.lexicon import load_terms
from jobsift.operators import salary
from jobsift.tables import read_table


@pytest.fixture(scope="module")
def terms(spark, small):
    return load_terms(read_table(spark, small, "term_lexicon"))


def _kind(terms, kind):
    return [t for t in terms if t.kind == kind]


def one_col(spark, values, expr_fn, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    out = df.select("i", *[e.alias(f"o{j}") for j, e in enumerate(expr_fn(F.col("v")))])
    rows = sorted(out.collect(), key=lambda r: r.i)
    return [tuple(r)[1:] for r in rows]


def test_work_mode(spark):
    vals = [" Onsite ", "on-site", "0", "FALSE", "Hybrid", "50", "remote", "100", "True",
            None, "nan", "_NA_", "", "75"]
    got = one_col(spark, vals, lambda c: N.work_mode(c))
    want = [("Onsite", "ok")] * 4 + [("Hybrid", "ok")] * 2 + [("Remote", "ok")] * 3 + \
        [(None, "missing")] * 4 + [(None, "invalid")]
    assert got == want


def test_company_size(spark):
    vals = ["51 to 200 employees", "10k+", "M", "medium", "1,001-5,000", "5", None, "NA", "250"]
    got = one_col(spark, vals, lambda c: N.company_size(c))
    assert got == [("Medium", "ok"), ("Enterprise", "ok"), (None, "invalid"), ("Medium", "ok"),
                   ("Enterprise", "ok"), ("Startup", "ok"), (None, "missing"), (None, "missing"),
                   ("Large", "ok")]


def test_exp_years(spark):
    vals = ["EN", " se ", "MI", "EX", "5+ years", "2-4", "none", None, "nan"]
    got = [r[0] for r in one_col(spark, vals, lambda c: [N.exp_years(c)])]
    assert got == [0, 5, 2, 8, 5, 2, None, None, None]


def test_salary_range(spark):
    vals = ["$95K-$130K (est.)", "72,500", "Competitive", "1.5M", "40k to 60k"]
    got = one_col(spark, vals, lambda c: list(N.salary_range(c)))
    assert got == [(95000, 130000), (72500, 72500), (None, None), (1500000, 1500000),
                   (40000, 60000)]


def test_local_salary(spark):
    vals = ["15-25 triệu", "20 Triệu", "$1,000 - $2,000", "3.000.000 đ", "no pay"]
    got = one_col(spark, vals, lambda c: list(N.local_salary(c)))
    assert got == [(15000000, 25000000, "VND"), (20000000, 20000000, "VND"),
                   (1000, 2000, "USD"), (3000000, 3000000, "VND"), (None, None, None)]


def test_posted_on(spark):
    vals = ["2023-05-17", "5/17/2023 14:05", "45063", "2023-05-17T10:00:00Z", "17 may 2023",
            "2021", "2023-05-17 08:00:00", "soon", "N/A", "2023-02-30", None]
    got = [r[0] for r in one_col(spark, vals, lambda c: [N.posted_on(c)])]
    d = dt.date(2023, 5, 17)
    assert got == [d, d, d, d, d, dt.date(2021, 1, 1), d, None, None, None, None]


def test_currency(spark, terms):
    vals = ["usd", " EUR ", "$", "NA", None, "XYZ", ""]
    got = [r[0] for r in one_col(spark, vals, lambda c: [N.currency(c, _kind(terms, "currency"))])]
    assert got[:2] == ["USD", "EUR"]
    assert got[2] == "USD"
    assert got[3:] == [None, None, None, None]


def test_employment(spark, terms):
    vals = ["Full-time", "FT", "Contractor", "Volunteer", None, "nan"]
    got = one_col(spark, vals, lambda c: N.employment(c, _kind(terms, "employment_type")))
    assert got == [("Full-time", "ok"), ("Full-time", "ok"), ("Temporary", "ok"),
                   (None, "invalid"), (None, "missing"), (None, "missing")]


def test_null_text_keeps_country_code(spark):
    vals = ["  NA ", "nan", " Data  Engineer ", "None", ""]
    keep = [r[0] for r in one_col(spark, vals, lambda c: [N.null_text(c, keep_na=True)])]
    drop = [r[0] for r in one_col(spark, vals, lambda c: [N.null_text(c)])]
    assert keep == ["NA", None, "Data  Engineer", None, None]
    assert drop == [None, None, "Data  Engineer", None, None]


def test_annualize_periods(spark):
    rates = F.create_map(F.lit("EUR"), F.lit(1.1))
    rows = [(1, 50.0, 60.0, "USD"), (2, 5000.0, 6000.0, "USD"), (3, 100000.0, None, "EUR"),
            (4, 0.0, 10.0, "USD"), (5, None, None, "USD"), (6, 3.0, 4.0, None),
            (7, 130000.0, 95000.0, "USD")]
    df = spark.createDataFrame(rows, "i int, min_salary double, max_salary double, cur string")
    out = {r.i: r for r in salary.annualize(df, "cur", rates).collect()}
    assert (out[1].period, out[1].min_usd, out[1].max_usd) == ("hour", 104000.0, 124800.0)
    assert out[2].period == "month" and out[2].min_usd == 60000.0
    assert out[3].period == "year" and out[3].min_usd == pytest.approx(110000.0)
    assert out[3].max_usd == pytest.approx(110000.0)
    assert out[4].period is None and out[4].min_usd is None
    assert out[5].period is None
    assert out[6].period is None and out[6].fx_assumed is True
    # reversed bounds stay reversed
    assert (out[7].min_usd, out[7].max_usd) == (130000.0, 95000.0)
