"""Names and declared schemas of the landed tables and lookups.

Growing tables are read with their declared schema, so a feed that drifts
fails at the scan instead of deep inside a job.  Lookups are small and are
read as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, D, L, I, TS = (T.StringType(), T.DoubleType(), T.LongType(),
                  T.IntegerType(), T.TimestampType())


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


POSTINGS_RAW = _schema(
    ("job_ref", S), ("source_name", S), ("title", S), ("company_name", S),
    ("industry", S), ("company_size", S), ("location", S), ("city", S),
    ("country", S), ("posted_date", S), ("salary_text", S),
    ("min_salary", D), ("max_salary", D), ("currency", S),
    ("employment_type", S), ("remote_option", S), ("required_exp", S),
    ("education_level", S), ("skills", S), ("job_description", S),
    ("url", S), ("scraped_at", TS))

SEARCH_RESULTS = _schema(
    ("result_id", S), ("country_source", S), ("title", S), ("description", S),
    ("created", S), ("redirect_url", S), ("contract_type", S),
    ("contract_time", S), ("salary_is_predicted", S), ("salary_min", D),
    ("salary_max", D), ("latitude", D), ("longitude", D),
    ("company", _schema(("display_name", S))),
    ("category", _schema(("label", S), ("tag", S))),
    ("location", _schema(("display_name", S), ("area", T.ArrayType(S)))),
    ("fetched_at", TS))

REMOTE_FEED = _schema(
    ("id", S), ("epoch", L), ("date", S), ("company", S), ("position", S),
    ("tags", T.ArrayType(S)), ("location", S), ("description", S),
    ("url", S), ("salary", S))

SALARY_HISTORY = _schema(
    ("record_id", L), ("dataset", S), ("work_year", I), ("job_title", S),
    ("experience_level", S), ("employee_residence", S), ("salary", D),
    ("salary_currency", S), ("salary_in_usd", D), ("remote_ratio", I))

DECLARED = {
    "postings_raw": POSTINGS_RAW,
    "search_results": SEARCH_RESULTS,
    "remote_feed": REMOTE_FEED,
    "salary_history": SALARY_HISTORY,
}

LOOKUPS = ("countries_ref", "cities_ref", "city_alt_names", "skill_lexicon",
           "role_lexicon", "term_lexicon", "fx_rates")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table from a folder of ``<name>.parquet`` files."""
    reader = spark.read
    if name in DECLARED:
        reader = reader.schema(DECLARED[name])
    return reader.parquet(table_path(root, name))


class Tables:
    """Lazy access to the tables of one data folder: ``Tables(spark, root).postings_raw``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]
