"""Role rules on hand-worked titles; pay by role and skill against medians taken in Python."""

from __future__ import annotations

from statistics import median

import pytest
from pyspark.sql import functions as F

from jobsift.functions.lexicon import Role
from jobsift.operators.roles import standardize_title
from jobsift.plans import pay, rows
from jobsift.plans.context import Context

ROLES = [Role("Data Analyst", "Analytics", ("data analyst",), (), ("analyst",), ("data entry",), 1),
         Role("Data Engineer", "Engineering", ("data engineer",), ("etl developer",), (), ("sales engineer",), 2),
         Role("Data Manager", "Leadership", ("data manager",), (), (), ("office manager",), 3),
         Role("Data Lead", "Leadership", (), (), (), (), 4)]

TITLES = {
    "Senior Data-Analyst (m/f)": (["Data Analyst"], 1),
    "Dàta Enginéer / ETL developer, analyst": (["Data Analyst", "Data Engineer"], 1),
    "Data entry analyst": ([], None),
    "data lead": (["Data Lead"], 1),                       # a role's own name counts
    "Analytics Architect": (["Data Architect"], 2),
    "Data Steward and Modeller": (["Data Manager"], 2),    # the first core word decides
    "Warehouse modeler": (["Data Architect"], 2),
    "Landscape architect": ([], None),
    "Directeur Data": (["Data Manager"], 3),
    "Responsable data & IA": (["Data Lead"], 3),
    "Chief Data Officer": (["Data Manager"], 3),
    "Head of data center security": ([], None),
    "Metadata director": ([], None),
    "": ([], None), None: ([], None)}


def test_titles_by_tier(spark):
    df = spark.createDataFrame([(t,) for t in TITLES], "title string")
    found = standardize_title(F.col("title"), ROLES)
    found = df.select("title", found["roles"].alias("roles"), found["tier"].alias("tier")).collect()
    assert {r.title: (r.roles, r.tier) for r in found} == TITLES


def quantile(values, p):
    values, at = sorted(values), p * (len(values) - 1)
    low = values[int(at)]
    return low + (values[min(int(at) + 1, len(values) - 1)] - low) * (at - int(at))


@pytest.fixture(scope="module")
def paid(spark, small):
    """Rows of the jobs' common base, collected: pay, country and skills of every deduplicated posting."""
    base = Context(spark, small).base(["job_ref", "scraped_at", "mid_usd"], country=True, skills=True)
    return small, [r for r in base.collect() if r.mid_usd is not None]


def test_bands_by_role_and_level(spark, paid):
    root, base = paid
    role = {(r.job_ref, r.scraped_at): r.roles for r in rows.standardize_roles(spark, root).collect()}
    level = {(r.job_ref, r.scraped_at): r.job_level for r in rows.extract_job_level(spark, root).collect()}
    groups = {}
    for r in base:
        for name in role[r.job_ref, r.scraped_at]:
            groups.setdefault((name, level[r.job_ref, r.scraped_at]), []).append(r.mid_usd)
    got = {(r.role, r.job_level): (r.postings, r.q1, r.median, r.q3)
           for r in pay.role_salary_bands(spark, root).collect()}
    assert groups and got == {k: pytest.approx((len(v), *(quantile(v, p) for p in (0.25, 0.5, 0.75))))
                              for k, v in groups.items()}


def test_premium_of_skills(spark, paid):
    root, base = paid
    base = [r for r in base if r.country_code]
    usual = {c: median(r.mid_usd for r in base if r.country_code == c) for c in {r.country_code for r in base}}
    skills = {s for r in base for s in r.skill_list or []}
    want = {}
    for s in skills:
        own = [r for r in base if s in (r.skill_list or [])]
        want[s] = pytest.approx((len(own), median(r.mid_usd for r in own),
                                 median(r.mid_usd / usual[r.country_code] for r in own) - 1))
    assert want and {r.skill: tuple(r)[1:] for r in pay.skill_pay_premium(spark, root).collect()} == want
