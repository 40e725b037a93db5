"""Bringing feeds to one schema by a mapping that is data, not code.

A mapping lists, for each canonical column, the headers that fill it.  It is
compiled for a feed by looking at the feed's headers alone, so a new feed needs
new aliases at most.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.functions import normalize as N
from jobsift.functions.text import strip
from jobsift.operators.ranking import ordered_row_number

ID, SOURCE = "__source_id", "__source_name"

#: The canonical posting schema.
POSTING = {
    ID: "string", SOURCE: "string", "skill_name": "string", "skill_category": "string", "company_name": "string",
    "company_size": "string", "industry": "string", "city": "string", "country": "string", "country_iso": "string",
    "latitude": "double", "longitude": "double", "population": "bigint", "role_name": "string", "job_level": "string",
    "employment_type": "string", "skill_level_required": "string", "posted_date": "string", "min_salary": "double",
    "max_salary": "double", "currency": "string", "required_exp_years": "string", "education_level": "string",
    "job_description": "string", "remote_option": "string"}

#: Headers that fill a column besides its own name.
ALIASES = {
    ID: ["id", "job_ref", "result_id"], SOURCE: ["source_name"], "role_name": ["title", "position", "job_title"],
    "company_name": ["company"], "posted_date": ["date", "created", "work_year"],
    "employment_type": ["contract_type", "contract_time"], "skill_name": ["skills"], "country_iso": ["country_source"],
    "min_salary": ["salary_min"], "max_salary": ["salary_max"], "currency": ["salary_currency"],
    "required_exp_years": ["required_exp", "experience_level"], "job_description": ["description"],
    "remote_option": ["remote_ratio"]}


def fold_header(name: str) -> str:
    """Headers are the same whatever their case and whether words are joined by spaces, _, - or capitals."""
    return re.sub(r"[\s_-]", "", name).lower()


def work_mode_of_share(share: Column) -> Column:
    """Share of remote work in percent as a work mode."""
    return F.when(share == 0, "Onsite").when(share == 100, "Remote").when(share.between(0, 100), "Hybrid")


@dataclass(frozen=True)
class Mapping:
    """Canonical columns with their types, the headers that fill them, and headers whose values need reading first."""

    columns: dict[str, str] = field(default_factory=lambda: dict(POSTING))
    aliases: dict[str, list[str]] = field(default_factory=lambda: dict(ALIASES))
    #: By folded header: how its values become those of the column.
    readers: dict[str, object] = field(default_factory=lambda: {"remoteratio": work_mode_of_share})

    def headers(self, feed: DataFrame) -> dict[str, list[str]]:
        """For each canonical column the headers of a feed that fill it, in the order of the feed."""
        wanted = {fold_header(alias): column for column in self.columns
                  for alias in (column, *self.aliases.get(column, []))}
        found: dict[str, list[str]] = {column: [] for column in self.columns}
        for name in feed.columns:
            column = wanted.get(fold_header(name))
            if column:
                found[column].append(name)
        return found

    def dropped(self, feed: DataFrame) -> list[str]:
        """Headers that fill no column (``salary`` and ``location`` fill gaps of others)."""
        used = {name for names in self.headers(feed).values() for name in names}
        return [name for name in feed.columns
                if name not in used and fold_header(name) not in ("salary", "location")]

    def counts(self) -> list[Column]:
        """How many ``rows`` a conformed feed has, and how many of them have a value in each canonical column."""
        return [F.count("*").alias("rows"), *(F.count(column).alias(column) for column in self.columns)]

    def apply(self, feed: DataFrame, name: str) -> DataFrame:
        """The feed in the canonical columns, plus its ``location`` text if it has one.

        Text is trimmed and empty text becomes NULL.  Where several headers fill
        one column, their values are joined by `` | ``.  A header ``salary`` fills
        both bounds where no header of their own does: a number cut to whole
        units, or text with a range.  Rows without a source name get ``name``.
        """
        types = dict(feed.dtypes)

        def value(header: str) -> Column:
            # A header may hold dots or backticks.
            column = F.col("`" + header.replace("`", "``") + "`")
            reader = self.readers.get(fold_header(header))
            return reader(column) if reader else column

        def text(header: str) -> Column:
            return F.nullif(strip(value(header).cast("string")), F.lit(""))

        out = {}
        for column, headers in self.headers(feed).items():
            kind = self.columns[column]
            if not headers:
                out[column] = F.lit(None).cast(kind)
            elif kind == "string":
                out[column] = (text(headers[0]) if len(headers) == 1
                               else F.nullif(F.concat_ws(" | ", *map(text, headers)), F.lit("")))
            else:
                out[column] = F.coalesce(*(text(h).try_cast(kind) if types[h] == "string" else value(h).cast(kind)
                                           for h in headers))
        special = {fold_header(h): h for h in feed.columns}
        if "salary" in special:
            header = special["salary"]
            low, high = (N.salary_range(value(header)) if types[header] == "string"
                         else (value(header).cast("bigint"),) * 2)
            for column, bound in (("min_salary", low), ("max_salary", high)):
                if column in out:
                    out[column] = F.coalesce(out[column], bound.cast("double"))
        if SOURCE in out:
            out[SOURCE] = F.coalesce(out[SOURCE], F.lit(name))
        place = text(special["location"]) if "location" in special else F.lit(None).cast("string")
        return feed.select(*(c.alias(n) for n, c in out.items()), place.alias("location"))


def numbered(feed: DataFrame, order: str, name: str = "id") -> DataFrame:
    """Give a feed without ids of its own the ids 001, 002, ... in the order of one of its columns."""
    rows = ordered_row_number(feed, [], [order], name=name)
    return rows.withColumn(name, F.format_string("%03d", name))


def mapping_report(spark: SparkSession, feeds: dict[str, DataFrame], filled: dict[str, dict[str, int]],
                   mapping: Mapping) -> DataFrame:
    """Per feed: its headers that were ``dropped`` and the canonical columns that stayed ``empty`` in all its rows.

    ``filled`` holds the :meth:`Mapping.counts` of each feed in the canonical schema.
    """
    def empty(counts: dict[str, int]) -> list[str]:
        return [column for column in mapping.columns if counts["rows"] and not counts[column]]

    return spark.createDataFrame(
        [(name, filled[name]["rows"], mapping.dropped(feed), empty(filled[name])) for name, feed in feeds.items()],
        "feed string, rows long, dropped array<string>, empty array<string>")
