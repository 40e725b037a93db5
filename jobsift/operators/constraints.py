"""Rules that the tables of a star model must keep, held as data and checked in one pass per table."""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SKILL_CATEGORIES = ("Programming", "Data Engineering", "Machine Learning", "Cloud", "Visualization", "Database",
                    "DevOps", "Analytics")
COMPANY_SIZES = ("Startup", "Small", "Medium", "Large", "Enterprise")
INDUSTRIES = ("Technology", "Finance", "Banking", "Insurance", "Healthcare", "Education", "E-commerce",
              "Manufacturing", "Consulting", "Government", "Telecommunications", "Energy", "Retail", "Logistics",
              "Real Estate")
ROLES = ("Data Analyst", "Business Intelligence Analyst", "BI Developer", "Analytics Engineer", "Data Engineer",
         "Data Scientist", "Machine Learning Engineer", "AI Engineer", "AI Researcher", "Applied Scientist",
         "Research Engineer", "Data Architect", "Data Manager", "Data Lead")
EDUCATION_LEVELS = ("High School", "Bachelor", "Master", "PhD")
EMPLOYMENT_TYPES = ("Full-time", "Part-time", "Internship", "Temporary")
WORK_MODES = ("Onsite", "Hybrid", "Remote")
SKILL_LEVELS = ("Basic", "Intermediate", "Advanced", "Expert")
JOB_LEVELS = ("Intern", "Junior", "Mid", "Senior", "Lead")


@dataclass(frozen=True)
class Rules:
    """What holds for one table.

    ``key`` is never NULL and never repeats.  ``unique`` columns don't repeat
    where none of them is NULL.  ``values`` lists what a column may hold besides
    NULL, ``length`` how many characters, ``digits`` how many before the decimal
    point.  ``refers`` names the table whose (single) key a column points to.
    """

    key: tuple[str, ...]
    required: tuple[str, ...] = ()
    unique: tuple[tuple[str, ...], ...] = ()
    values: dict[str, tuple[str, ...]] = field(default_factory=dict)
    length: dict[str, int] = field(default_factory=dict)
    digits: dict[str, int] = field(default_factory=dict)
    refers: dict[str, str] = field(default_factory=dict)


STAR_RULES = {
    "companies": Rules(("company_id",), ("company_name",), (("company_name",),),
                       {"company_size": COMPANY_SIZES, "industry": INDUSTRIES},
                       {"company_size": 50, "industry": 100}),
    "locations": Rules(("location_id",), unique=(("city", "country", "iso_code"),),
                       length={"city": 100, "country": 100, "iso_code": 2}, digits={"latitude": 2, "longitude": 3}),
    "skills": Rules(("skill_id",), ("skill_name", "skill_category"), (("skill_name",),),
                    {"skill_category": SKILL_CATEGORIES}, {"skill_name": 100, "skill_category": 100}),
    "role_names": Rules(("role_id",), ("role_name",), (("role_name",),), {"role_name": ROLES}, {"role_name": 255}),
    "job_postings": Rules(("job_id",), ("company_id", "location_id"),
                          values={"education_level": EDUCATION_LEVELS, "employment_type": EMPLOYMENT_TYPES,
                                  "work_mode": WORK_MODES},
                          length={"currency": 10, "education_level": 50, "employment_type": 20, "work_mode": 20},
                          digits={"min_usd": 8, "max_usd": 8},
                          refers={"company_id": "companies", "location_id": "locations"}),
    "job_skills": Rules(("job_id", "skill_id"), values={"skill_level": SKILL_LEVELS}, length={"skill_level": 20},
                        refers={"job_id": "job_postings", "skill_id": "skills"}),
    "job_roles": Rules(("job_id", "role_id"), refers={"job_id": "job_postings", "role_id": "role_names"}),
    "job_levels": Rules(("job_id", "level_name"), values={"level_name": JOB_LEVELS}, length={"level_name": 20},
                        refers={"job_id": "job_postings"}),
}


def cell_rules(rules: Rules) -> list[tuple[str, str, Column]]:
    """(rule, column, broken) of everything that a row shows by itself."""
    return ([("not_null", c, F.col(c).isNull()) for c in dict.fromkeys((*rules.key, *rules.required))]
            + [("check", c, ~F.col(c).isin(*allowed)) for c, allowed in rules.values.items()]
            + [("length", c, F.char_length(c) > most) for c, most in rules.length.items()]
            + [("digits", c, F.abs(c) >= 10 ** most) for c, most in rules.digits.items()])


def _row(table: str, rule: str, column: str, count: Column) -> Column:
    return F.struct(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), F.lit(column).alias("column_name"),
                    F.coalesce(count, F.lit(0)).cast("bigint").alias("violations"))


def check_tables(tables: dict[str, DataFrame], rules: dict[str, Rules] = STAR_RULES) -> DataFrame:
    """How often each rule is broken: table_name, rule, column_name, violations; rules that hold are listed with 0."""
    reports = []
    for name, own in rules.items():
        table, cells = tables[name], cell_rules(own)
        counts = table.agg(*(F.count_if(broken).alias(f"n{i}") for i, (_, _, broken) in enumerate(cells)))
        reports.append(counts.select(F.inline(F.array(
            *(_row(name, rule, column, F.col(f"n{i}")) for i, (rule, column, _) in enumerate(cells))))))
        for rule, columns in (("primary_key", own.key), *(("unique", u) for u in own.unique)):
            given = reduce(Column.__and__, [F.col(c).isNotNull() for c in columns])
            repeats = table.where(given).groupBy(*columns).agg((F.count("*") - 1).alias("n")).agg(F.sum("n").alias("n"))
            reports.append(repeats.select(F.inline(F.array(_row(name, rule, ",".join(columns), F.col("n"))))))
        for column, parent in own.refers.items():
            known = tables[parent].select(F.col(rules[parent].key[0]).alias(column))
            orphans = table.where(F.col(column).isNotNull()).join(known, column, "left_anti").agg(F.count("*").alias("n"))
            reports.append(orphans.select(F.inline(F.array(_row(name, "foreign_key", column, F.col("n"))))))
    return reduce(DataFrame.union, reports)
