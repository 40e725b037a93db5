"""Backfill: fill only missing posting fields from description extractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift.functions import extract as X
from jobsift.functions.lexicon import term_words
from jobsift.functions.text import Prose, is_missing_text, known_words
from jobsift.operators import geo
from jobsift.operators import skills as SK

# Text fields that a description can fill, in the order in which ``filled`` lists them.
FILLED = ("required_exp", "skills", "education_level", "industry", "employment_type", "company_size", "remote_option",
          "country")


#: The description in lower case; it stays on with ``desc_skills``, as later steps search it too.
LOW = "desc_low"


def backfill(df: DataFrame, ctx, keep_skills: bool = False) -> DataFrame:
    """Fill missing cells of landed postings from their description.

    Salary bounds are filled only when both are missing (and the currency
    only with them); a present value is never changed.  Rows without a
    description are left as they are.  ``filled`` lists the filled fields.
    With ``keep_skills`` the description's skills stay on as the array
    column ``desc_skills``, so a later step need not match them again.
    """
    lex = ctx.lex
    names = geo.country_names(ctx.t.countries_ref)
    vocabulary = [*SK.skill_words(lex.skills), *term_words(lex.kind("employment_type")),
                  *term_words(lex.kind("job_level")), *(n.lower() for n in names)]
    df = df.withColumn(LOW, F.lower("job_description")).withColumn("__words", known_words(F.col(LOW), vocabulary))
    has_desc = F.length("job_description") > 0
    desc = Prose(F.col("job_description"), F.col(LOW), F.col("__words"))
    sal = X.salary_from_text(desc, lex)
    # Matched for every posting if a later step wants them, else only where the field is missing.
    missing = {name: is_missing_text(F.col(name)) & has_desc for name in FILLED}
    desc_skills = SK.description_skills(desc, lex.skills)
    df = df.withColumn("__skill_array", desc_skills if keep_skills else F.when(missing["skills"], desc_skills))
    extracted = {
        "required_exp": X.experience_years(desc).cast("string"),
        "skills": F.array_join("__skill_array", ", "),
        "education_level": X.education(desc, lex),
        "industry": X.industry(desc, lex),
        "employment_type": X.employment_type(F.col("title"), desc, lex, default=None),
        "company_size": X.company_size(desc, lex),
        "remote_option": X.remote(desc, lex),
        "country": geo.tag_places(desc, names),
    }
    # Each extraction is a column of its own, so it runs once, and only on rows that miss the field.
    no_salary = F.col("min_salary").isNull() & F.col("max_salary").isNull() & has_desc
    out = df.withColumns({f"__{name}": F.when(missing[name], extracted[name]) for name in FILLED}
                         | {"__salary": F.when(no_salary, sal)})
    filled = []
    fills = {}
    for name in FILLED:
        value = F.col(f"__{name}")
        found = value.isNotNull() & (value != "")
        fills[name] = F.when(found, value).otherwise(F.col(name))
        filled.append(F.when(found, F.lit(name)))
    paid = F.col("__salary.min_salary").isNotNull()
    for name in ("min_salary", "max_salary", "currency"):
        fills[name] = F.when(paid, F.col("__salary")[name]).otherwise(F.col(name))
    filled.append(F.when(paid, F.lit("salary")))
    fills["filled"] = F.array_compact(F.array(*filled))
    out = out.withColumns(fills).withColumn("job_level", X.job_level(F.col("title"), desc, lex))
    if keep_skills:
        out = out.withColumn("desc_skills", F.col("__skill_array"))
    else:
        out = out.drop(LOW)
    return out.drop("__skill_array", "__words", "__salary", *(f"__{name}" for name in FILLED))
