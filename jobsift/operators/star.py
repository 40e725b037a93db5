"""Star model: dimensions, fact and bridges with surrogate ids, plus its checks and exports.

Ids are gap-free numbers in first-seen order, assigned with the
range-partitioned row numbering in ``ranking`` (no single-partition
window).  Dimension attributes come from each key's first landed row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift.operators.constraints import JOB_LEVELS
from jobsift.operators.ranking import ordered_row_number

# What the star needs of cleaned postings; numbering them moves only this, never descriptions.
JOB_COLUMNS = ["job_ref", "source_name", "scraped_at", "title", "company_name", "industry", "company_size", "city",
               "country", "iso_code", "latitude", "longitude", "population", "posted_on", "min_usd", "max_usd",
               "currency", "source_currency", "employment_type", "work_mode", "exp_years", "education_level",
               "job_level", "role_names", "skills", "skill_levels"]

# Tables in dependency order: parents before children.
TABLE_ORDER = ("companies", "locations", "skills", "role_names", "job_postings",
               "job_skills", "job_roles", "job_levels")


def build_star(clean: DataFrame, skills_lex: list, roles_lex: list) -> dict:
    """Split cleaned postings into eight tables (duplicate postings are kept)."""
    spark = clean.sparkSession
    order = [F.asc("scraped_at"), F.asc("job_ref"), F.asc("source_name")]
    jobs = ordered_row_number(clean.select(*JOB_COLUMNS), [], order, name="job_id")
    first = F.struct("scraped_at", "job_ref")

    comp = (jobs.where(F.col("company_name").isNotNull())
            .groupBy("company_name").agg(F.min_by(F.struct("industry", "company_size"), first).alias("a"),
                                         F.min(first).alias("__first")))
    companies = ordered_row_number(comp, [], [F.asc("__first"), F.asc("company_name")], name="company_id") \
        .select("company_id", "company_name", "a.industry", "a.company_size")

    loc_keys = ["city", "country", "iso_code"]
    loc = (jobs.where(F.col("city").isNotNull() | F.col("country").isNotNull() | F.col("iso_code").isNotNull())
           .groupBy(*loc_keys).agg(F.min_by(F.struct("latitude", "longitude", "population"), first).alias("a"),
                                   F.min(first).alias("__first")))
    locations = ordered_row_number(loc, [], [F.asc("__first"), F.asc_nulls_first("city"),
                                             F.asc_nulls_first("country"), F.asc_nulls_first("iso_code")],
                                   name="location_id") \
        .select("location_id", *loc_keys, "a.latitude", "a.longitude", "a.population")

    first_cat = {}
    for s in skills_lex:
        first_cat.setdefault(s.name, s.category)
    skills = spark.createDataFrame([(i + 1, n, c) for i, (n, c) in enumerate(sorted(first_cat.items()))],
                                   "skill_id bigint, skill_name string, skill_category string")
    roles = spark.createDataFrame([(i + 1, r.name, r.family) for i, r in enumerate(roles_lex)],
                                  "role_id bigint, role_name string, role_family string")

    fact = (jobs.join(companies.select("company_id", "company_name"), "company_name", "left")
            .join(locations.select("location_id", *loc_keys),
                  [jobs[k].eqNullSafe(locations[k]) for k in loc_keys], "left")
            .select("job_id", jobs["job_ref"], "source_name", "title", "company_id", "location_id",
                    "posted_on", "min_usd", "max_usd", "currency", "source_currency", "employment_type",
                    "work_mode", "exp_years", "education_level", "scraped_at"))

    levels = F.map_from_entries(F.coalesce("skill_levels", F.array().cast("array<struct<skill:string,level:string>>")))
    job_skills = (jobs.select("job_id", F.explode("skills").alias("skill_name"), levels.alias("__lv"))
                  .join(F.broadcast(skills.select("skill_id", "skill_name")), "skill_name")
                  .select("job_id", "skill_id", F.element_at("__lv", F.col("skill_name")).alias("skill_level"))
                  .dropDuplicates(["job_id", "skill_id"]))
    job_roles = (jobs.select("job_id", F.explode("role_names").alias("role_name"))
                 .join(F.broadcast(roles.select("role_id", "role_name")), "role_name")
                 .select("job_id", "role_id").distinct())
    job_levels = (jobs.where(F.col("job_level").isin(*JOB_LEVELS))
                  .select("job_id", F.col("job_level").alias("level_name")).distinct())
    return {"companies": companies, "locations": locations, "skills": skills, "role_names": roles,
            "job_postings": fact, "job_skills": job_skills, "job_roles": job_roles, "job_levels": job_levels}


def save_star(star: dict, path: str) -> dict:
    """Write every table (parents first) and return them read back from storage."""
    out = {}
    for name in TABLE_ORDER:
        star[name].write.mode("overwrite").parquet(f"{path}/{name}")
        out[name] = star[name].sparkSession.read.parquet(f"{path}/{name}")
    return out


def star_summary(star: dict) -> DataFrame:
    """(table_name, rows) for each table, in dependency order."""
    parts = [star[n].agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table_name"), "rows")
             for n in TABLE_ORDER]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def aggregate_lists(star: dict) -> DataFrame:
    """Per job: sorted distinct roles, levels, skills, categories and ids from the bridges.

    Each list is bounded by the lexicon size, so per-job sets stay small.
    """
    js = star["job_skills"].join(F.broadcast(star["skills"]), "skill_id")
    skills = js.groupBy("job_id").agg(
        F.array_sort(F.collect_set("skill_name")).alias("skills"),
        F.array_sort(F.collect_set("skill_category")).alias("skill_categories"),
        F.array_sort(F.collect_set(F.col("skill_id").cast("string"))).alias("skill_ids"))
    jr = star["job_roles"].join(F.broadcast(star["role_names"]), "role_id")
    roles = jr.groupBy("job_id").agg(F.array_sort(F.collect_set("role_name")).alias("roles"),
                                     F.array_sort(F.collect_set(F.col("role_id").cast("string"))).alias("role_ids"))
    levels = star["job_levels"].groupBy("job_id").agg(F.array_sort(F.collect_set("level_name")).alias("levels"))
    jobs = star["job_postings"].select("job_id")
    return (jobs.join(roles, "job_id", "left").join(levels, "job_id", "left").join(skills, "job_id", "left")
            .select("job_id", "roles", "levels", "skills", "skill_categories", "skill_ids", "role_ids"))


def denormalize_wide(star: dict) -> DataFrame:
    """One row per job with company, location and list attributes (27 columns)."""
    lists = aggregate_lists(star)
    f = star["job_postings"]
    return (f.join(star["companies"], "company_id", "left").join(star["locations"], "location_id", "left")
            .join(lists, "job_id", "left")
            .select("job_id", "job_ref", "title", "company_name", "industry", "company_size", "city",
                    "country", "iso_code", "latitude", "longitude", "population", "posted_on",
                    F.year("posted_on").alias("year"), "min_usd", "max_usd",
                    ((F.col("min_usd") + F.col("max_usd")) / 2).alias("mid_usd"), "currency",
                    "employment_type", "work_mode", "exp_years", "education_level", "roles", "levels",
                    "skills", "skill_categories", "skill_ids"))


def denormalize_long(star: dict) -> DataFrame:
    """One row per job x level x role x skill with company and location columns."""
    f = star["job_postings"]
    return (f.join(star["job_levels"], "job_id", "left")
            .join(star["job_roles"], "job_id", "left").join(F.broadcast(star["role_names"]), "role_id", "left")
            .join(star["job_skills"], "job_id", "left").join(F.broadcast(star["skills"]), "skill_id", "left")
            .join(star["companies"], "company_id", "left").join(star["locations"], "location_id", "left")
            .select("job_id", "job_ref", "title", "posted_on", "min_usd", "max_usd", "employment_type",
                    "work_mode", "level_name", "role_name", "role_family", "skill_name", "skill_category",
                    "skill_level", "company_name", "industry", "city", "country"))


def subset_star(star: dict, job_ids: DataFrame) -> dict:
    """Restrict the fact, bridges and dimensions to the given job ids."""
    ids = job_ids.select("job_id").distinct()
    fact = star["job_postings"].join(ids, "job_id", "left_semi")
    out = {"job_postings": fact}
    for b in ("job_skills", "job_roles", "job_levels"):
        out[b] = star[b].join(ids, "job_id", "left_semi")
    out["companies"] = star["companies"].join(fact.select("company_id"), "company_id", "left_semi")
    out["locations"] = star["locations"].join(fact.select("location_id"), "location_id", "left_semi")
    out["skills"] = star["skills"].join(out["job_skills"].select("skill_id"), "skill_id", "left_semi")
    out["role_names"] = star["role_names"].join(out["job_roles"].select("role_id"), "role_id", "left_semi")
    return out


def insert_statements(df: DataFrame, table: str) -> DataFrame:
    """One ``INSERT`` statement per row as a ``value`` text column.

    Text is quoted with inner quotes doubled; NULL, TRUE and FALSE are SQL
    literals and numbers are written bare.
    """
    parts = []
    for name, dtype in df.dtypes:
        col = F.col(name)
        if dtype == "boolean":
            lit = F.when(col, "TRUE").when(~col, "FALSE")
        elif dtype in ("int", "bigint", "double", "float", "smallint") or dtype.startswith("decimal"):
            lit = col.cast("string")
        elif dtype.startswith("array") or dtype.startswith("struct") or dtype.startswith("map"):
            lit = F.concat(F.lit("'"), F.replace(F.to_json(col), F.lit("'"), F.lit("''")), F.lit("'"))
        else:
            lit = F.concat(F.lit("'"), F.replace(col.cast("string"), F.lit("'"), F.lit("''")), F.lit("'"))
        parts.append(F.coalesce(lit, F.lit("NULL")))
    cols = ", ".join(df.columns)
    return df.select(F.concat(F.lit(f"INSERT INTO {table} ({cols}) VALUES ("),
                              F.concat_ws(", ", *parts), F.lit(");")).alias("value"))
