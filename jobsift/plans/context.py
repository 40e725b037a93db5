"""Shared inputs of the end-to-end jobs: tables, lexicons, standard derived columns."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.functions import normalize as N
from jobsift.functions.lexicon import Lexicons, load_roles, load_skills, load_terms
from jobsift.operators import geo, salary, skills as SK
from jobsift.operators.dedupe import dedupe_postings
from jobsift.tables import Tables


class Context:
    """Tables of one data folder plus the lexicons compiled from them."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.t = Tables(spark, root)

    @cached_property
    def lex(self) -> Lexicons:
        return Lexicons(terms=load_terms(self.t.term_lexicon),
                        skills=load_skills(self.t.skill_lexicon),
                        roles=load_roles(self.t.role_lexicon))

    @cached_property
    def rates(self):
        return salary.fx_map(self.t.fx_rates)

    def raw(self) -> DataFrame:
        return self.t.postings_raw

    def deduped(self, keep: list[str] | None = None) -> DataFrame:
        """Deduplicated landed postings, carrying only ``keep`` columns when given."""
        return dedupe_postings(self.t.postings_raw, keep)

    # -- standard derived columns -------------------------------------
    def normalized(self, df: DataFrame) -> DataFrame:
        """Add the normalized fields every report uses (all narrow, no shuffle)."""
        lex = self.lex
        mode, mode_status = N.work_mode("remote_option")
        emp, emp_status = N.employment("employment_type", lex.kind("employment_type"))
        size, size_status = N.company_size("company_size")
        cur = N.currency("currency", lex.kind("currency"))
        out = df.withColumns({
            "posted_on": N.posted_on("posted_date"),
            "work_mode": mode, "work_mode_status": mode_status,
            "employment_norm": emp, "employment_status": emp_status,
            "size_bucket": size, "size_status": size_status,
            "currency_code": cur,
            "exp_years": N.exp_years("required_exp"),
        })
        out = salary.annualize(out, "currency_code", self.rates)
        # annualize gives both bounds or neither, so the midpoint is their mean
        return out.withColumn("mid_usd", (F.col("min_usd") + F.col("max_usd")) / 2)

    def with_country(self, df: DataFrame) -> DataFrame:
        """Add city_resolved, country_code (from the resolved city) and matched."""
        out = geo.resolve_city(df, self.t.cities_ref, self.t.city_alt_names, "city")
        return out.withColumnRenamed("city_country_code", "country_code")

    def with_skills(self, df: DataFrame) -> DataFrame:
        """Add skill_list: description skills united with the raw field's skills."""
        field = SK.canonical_skill_field(F.col("skills"), self.lex.skills)["skills"]
        desc = SK.description_skills(F.col("job_description"), self.lex.skills)
        return df.withColumn("skill_list", F.array_distinct(F.concat(desc, field)))

    def base(self, columns: list[str], country: bool = False, skills: bool = False) -> DataFrame:
        """Deduplicated postings with the named columns (landed or normalized) and optional enrichments.

        Only these columns go through the deduplicating shuffle.  Skills are matched before it, so a short array
        travels instead of the description; the scan reads a description only for that.
        """
        df = self.normalized(self.raw())
        keep = list(columns)
        if skills:
            df = self.with_skills(df)
            keep.append("skill_list")
        if country:
            keep.append("city")
        df = dedupe_postings(df, list(dict.fromkeys(keep)))
        return self.with_country(df) if country else df
