"""The star model: rules on a broken star with known defects, published views, tables that hold together."""

from __future__ import annotations

from jobsift.operators.constraints import STAR_RULES, check_tables
from jobsift.plans import model


def broken_star(spark):
    """A made-up star with known defects."""
    make = spark.createDataFrame
    return {
        "companies": make([(1, "Acme", "Tiny", "Retail"), (1, "Acme", "Small", None), (None, None, None, "Mining")],
                          "company_id long, company_name string, company_size string, industry string"),
        "locations": make([(1, "Oslo", "Norway", "NOR", 59.9, 10.7), (2, "Oslo", "Norway", "NOR", 100.0, 1000.0),
                           (3, None, "Chad", None, None, None), (4, None, "Chad", None, None, None)],
                          "location_id long, city string, country string, iso_code string, latitude double, "
                          "longitude double"),
        "skills": make([(1, "s" * 101, "Cloud")], "skill_id long, skill_name string, skill_category string"),
        "role_names": make([(1, "Data Analyst"), (2, "Astronaut")], "role_id long, role_name string"),
        "job_postings": make([(1, 1, 1, "Bachelor", "Full-time", "Onsite", "USD", 1.0, 2e8),
                              (2, 9, None, "Diploma", None, "Moon", "USD", None, None)],
                             "job_id long, company_id long, location_id long, education_level string, "
                             "employment_type string, work_mode string, currency string, min_usd double, max_usd double"),
        "job_skills": make([(1, 1, "Basic"), (1, 1, "Guru"), (3, None, None)],
                           "job_id long, skill_id long, skill_level string"),
        "job_roles": make([], "job_id long, role_id long"),
        "job_levels": make([(1, "Lead"), (None, "Boss")], "job_id long, level_name string"),
    }


def test_a_broken_star_gives_known_counts(spark):
    rows = check_tables(broken_star(spark)).collect()
    assert len(rows) == len({tuple(r)[:3] for r in rows}) and {r.table_name for r in rows} == STAR_RULES.keys()
    assert {" ".join(r[:3]): r.violations for r in rows if r.violations} == {
        "companies not_null company_id": 1, "companies not_null company_name": 1, "companies check company_size": 1,
        "companies check industry": 1, "companies primary_key company_id": 1, "companies unique company_name": 1,
        "locations length iso_code": 2, "locations digits latitude": 1, "locations digits longitude": 1,
        "locations unique city,country,iso_code": 1, "skills length skill_name": 1, "role_names check role_name": 1,
        "job_postings not_null location_id": 1, "job_postings check education_level": 1,
        "job_postings check work_mode": 1, "job_postings digits max_usd": 1, "job_postings foreign_key company_id": 1,
        "job_skills not_null skill_id": 1, "job_skills check skill_level": 1, "job_skills primary_key job_id,skill_id": 1,
        "job_skills foreign_key job_id": 1, "job_levels not_null job_id": 1, "job_levels check level_name": 1}


def test_views_are_found_by_other_sessions_and_replaced(spark, small):
    listed = {r.view_name: r.rows for r in model.publish_views(spark, small, database="jobs_test", cap=3).collect()}
    other = spark.newSession()
    assert {f"jobs_test.{t.name}" for t in other.catalog.listTables("jobs_test") if t.tableType == "VIEW"} == listed.keys()
    postings = spark.read.parquet(f"{small}/postings_raw.parquet").count()
    assert listed["jobs_test.wide_jobs"] == postings <= listed["jobs_test.merged_jobs"]
    per_year = other.sql("SELECT year, count(*) n, min(rank_in_year) a FROM jobs_test.balanced_jobs GROUP BY year").collect()
    assert per_year and all(r.n <= 3 and r.a == 1 for r in per_year)
    keys = other.sql("SELECT count(*) FROM jobs_test.wide_jobs w LEFT ANTI JOIN jobs_test.merged_jobs m USING (job_id)")
    assert keys.first()[0] == 0
