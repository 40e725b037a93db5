"""Pay, experience and skill levels read from prose, and what backfill may fill. All texts are made up."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from jobsift.functions import extract as X
from jobsift.functions.lexicon import Lexicons
from jobsift.functions.normalize import size_from_headcount
from jobsift.operators.backfill import backfill
from jobsift.operators.cleaning import clean
from jobsift.operators.levels import skill_levels
from jobsift.plans.context import Context
from jobsift.tables import POSTINGS_RAW


@pytest.fixture(scope="module")
def ctx(spark, small):
    return Context(spark, small)


def test_salary_with_the_currency_on_either_side(spark, ctx):
    want = {
        "We pay 95,000 USD to 120,000 USD per year": (95_000, 120_000, "USD"),
        "USD 95,000 - 120,000 per year": (95_000, 120_000, "USD"),
        "Salary $95k - $120k plus bonus": (95_000, 120_000, "USD"),
        "Pay of 70.000 EUR a year": (70_000, 70_000, "EUR"),
        "Salary: a $5,000 signing bonus": (None, None, None),
        "We raised $5,000,000 in funding": (None, None, None),
        "Revenue of $3,000,000 a year. Salary: $90,000": (90_000, 90_000, "USD"),
        "No numbers here": (None, None, None),
    }
    found = X.salary_from_text(F.col("t"), ctx.lex)
    rows = spark.createDataFrame([(t,) for t in want], "t string").select("t", found.alias("s")).select("t", "s.*")
    assert {r.t: (r.min_salary, r.max_salary, r.currency) for r in rows.collect()} == want


def test_experience_is_not_the_age_of_the_company(spark):
    want = {
        "The company is 12 years in business. Experience welcome": None,
        "3-5 yrs experience; founded 20 years ago": 3,
        "5+ years of experience": 5,
        "Experience: 30 years": None,
        "Experience of 105 years": None,
        "2 years": None,
        "Experience level: SE. The team has 3 years of experience": 5,
        "We look for MI level people": 2,
        "Seniority (EX)": 8,
        "Two years of experience en France": None,
        "Experience with SE-Linux": None,
    }
    rows = spark.createDataFrame([(t,) for t in want], "t string").select("t", X.experience_years(F.col("t")).alias("n"))
    assert {r.t: r.n for r in rows.collect()} == want


def test_company_size_counts_staff_only(spark, ctx):
    want = {
        "We are 120 employees": "120", "A team of 30 in Oslo": "30", "Over 5,000 people work here": "5000",
        "With 51-200 staff": "200", "A 12-person company": "12", "Our headcount is 900": "900",
        "We serve 500 people. We are 12 colleagues": "12", "We help over 9,000 people": None, "Nothing to see": None}
    size = lambda c: size_from_headcount(F.col(c).cast("double"))
    rows = spark.createDataFrame(list(want.items()), "t string, n string").select(
        "t", X.company_size(F.col("t"), Lexicons(terms=[], skills=[], roles=[])).alias("got"), size("n").alias("want"))
    assert [r for r in rows.collect() if r.got != r.want] == []


def test_levels_belong_to_whole_skill_names(spark, ctx):
    text = ("Our dear driver works here and there on more than one thing. Expert in R. This line keeps both skills "
            "well apart, as it should. A basic idea of Data Modeling, and nothing of the other.")
    df = spark.createDataFrame([("Analyst", text, ["R", "Data Modeling", "C++"])], "a string, b string, c array<string>")
    row = df.select(skill_levels(F.col("a"), F.col("b"), F.col("c"), ctx.lex.kind("skill_level")).alias("l")).first()
    assert {s.skill: s.level for s in row.l} == {"R": "Expert", "Data Modeling": "Basic", "C++": None}


def test_level_keyword_with_a_sign_between_its_words(spark, ctx):
    text = "Working - knowledge of SQL. Some Python."
    df = spark.createDataFrame([("Analyst", text, ["SQL"]), ("Analyst", "We use SQL.", ["SQL"])],
                               "a string, b string, c array<string>")
    found = df.select(skill_levels(F.col("a"), F.col("b"), F.col("c"), ctx.lex.kind("skill_level")).alias("l")).collect()
    assert [[tuple(x) for x in row.l] for row in found] == [[("SQL", "Intermediate")], [("SQL", None)]]


def test_backfill_needs_evidence(spark, ctx):
    empty = dict.fromkeys(POSTINGS_RAW.names)
    rows = [{**empty, "job_ref": "a-1", "title": "Analyst", "job_description": "We value curiosity."},
            {**empty, "job_ref": "a-2", "title": "Analyst", "job_description": "This is an internship."}]
    got = {r.job_ref: r for r in backfill(spark.createDataFrame(rows, POSTINGS_RAW), ctx).collect()}
    assert got["a-1"].employment_type is None and "employment_type" not in got["a-1"].filled
    assert got["a-2"].employment_type == "Internship"


def test_backfill_searches_a_description_once_for_each_field(spark, ctx):
    spark.conf.set("spark.sql.debug.maxToStringFields", "1000")
    try:
        searched = backfill(ctx.raw(), ctx)._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.debug.maxToStringFields")
    assert searched.count(X.NOT_STAFF) == 1


def test_cleaning_lowers_a_description_once(spark, ctx):
    spark.conf.set("spark.sql.debug.maxToStringFields", "1000")
    try:
        plan = clean(ctx.raw(), ctx)._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.debug.maxToStringFields")
    assert len(re.findall(r"lower\(job_description#", plan)) == 1


def test_cleaning_spreads_the_rows_of_one_file(spark, ctx):
    task = F.spark_partition_id().alias("task")
    assert ctx.raw().select(task).distinct().count() == 1
    assert clean(ctx.raw(), ctx).select("job_level", task).select("task").distinct().count() > 1
