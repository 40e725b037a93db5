"""Adding a batch to a star model that already holds data.

A batch is modelled by itself, so its ids start at 1 again.  What the stored
tables know keeps its id; everything else continues above the highest stored
id, in the order of the batch.  Only rows to be added are computed, so a batch
costs its own size plus one lookup of its names among the stored ones.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.operators.ranking import ordered_row_number
from jobsift.runtime import materialize

FACT, JOB = "job_postings", "job_id"
#: Dimensions: the id column, and the columns that make two rows the same thing.
DIMENSIONS = {
    "companies": ("company_id", ("company_name",)),
    "locations": ("location_id", ("city", "country", "iso_code")),
    "skills": ("skill_id", ("skill_name",)),
    "role_names": ("role_id", ("role_name",)),
}
#: Bridges, and what they need besides the job.
BRIDGES = {"job_skills": "skill_id", "job_roles": "role_id", "job_levels": "level_name"}


@dataclass(frozen=True)
class Addition:
    """Rows to add to each table, and those set aside because one of their keys leads nowhere."""

    added: dict[str, DataFrame]
    rejected: dict[str, DataFrame]


def _same(names: tuple[str, ...], prefix: str) -> Column:
    return reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(prefix + c)) for c in names])


def highest(table: DataFrame, key: str) -> int:
    """The highest id in use, 0 for an empty table."""
    return table.agg(F.max(key)).first()[0] or 0


def remap_dimension(stored: DataFrame, batch: DataFrame, key: str,
                    names: tuple[str, ...]) -> tuple[DataFrame, DataFrame]:
    """New rows of a dimension, and the final id (``__new``) of every batch id (``__old``).

    Batch rows that mean the same thing share one id; the first of them is
    stored.  Rows without an id are left out.
    """
    batch = batch.where(F.col(key).isNotNull())
    things = batch.groupBy(*names).agg(F.min_by(F.struct(*batch.columns), key).alias("__row"))
    known = stored.groupBy(*names).agg(F.min(key).alias("__known")).withColumnsRenamed({c: f"__s_{c}" for c in names})
    things = things.join(known, _same(names, "__s_"), "left").select("__row", "__known")
    fresh = things.where(F.col("__known").isNull()).select("__row.*")
    fresh = ordered_row_number(fresh, [], [key], name="__n").withColumn("__new", F.col("__n") + highest(stored, key))
    added = fresh.select(*[F.col("__new").alias(c) if c == key else c for c in stored.columns])
    ids = (things.where(F.col("__known").isNotNull()).select("__row.*", F.col("__known").alias("__new"))
           .unionByName(fresh.drop("__n")).select(*[F.col(c).alias(f"__s_{c}") for c in names], "__new"))
    mapping = batch.join(ids, _same(names, "__s_")).select(F.col(key).alias("__old"), "__new")
    return added, mapping


def _remapped(rows: DataFrame, key: str, mapping: DataFrame) -> DataFrame:
    """Replace a column's batch ids; ``__ok`` turns false where an id is given but unknown."""
    joined = rows.join(mapping, F.col(key) == F.col("__old"), "left")
    ok = F.col("__ok") & (F.col(key).isNull() | F.col("__new").isNotNull())
    # A rejected row keeps the id that led nowhere, so that it can be looked into.
    return joined.withColumn("__ok", ok).withColumn(key, F.coalesce("__new", key)).drop("__old", "__new")


def append_star(stored: dict[str, DataFrame], batch: dict[str, DataFrame]) -> Addition:
    """What a batch adds to a stored star model, with its ids remapped in all tables.

    Stars may lack tables; what both have is merged.  Repeated postings are
    kept, as each has an id of its own.  Set aside are postings without an id
    or with an unknown company or place, and bridge rows without a key, with an
    unknown one, or of a posting that isn't added; their job ids are the final
    ones.  An empty batch adds nothing.
    """
    added, mappings, rejected = {}, {}, {}
    for table, (key, names) in DIMENSIONS.items():
        if table in batch:
            added[table], mappings[key] = remap_dimension(stored[table], batch[table], key, names)
            rejected[table] = batch[table].where(F.col(key).isNull())

    def split(table: str, rows: DataFrame) -> None:
        columns = stored[table].columns
        added[table] = rows.where("__ok").select(*columns)
        rejected[table] = rows.where("NOT __ok").select(*columns)

    offset = highest(stored[FACT], JOB)
    jobs = batch[FACT].withColumn("__ok", F.col(JOB).isNotNull())
    for key in mappings:
        if key in jobs.columns:
            jobs = _remapped(jobs, key, mappings[key])
    split(FACT, jobs.withColumn(JOB, F.col(JOB) + offset))
    accepted = added[FACT].select(F.col(JOB).alias("__job")).distinct()
    for table, key in BRIDGES.items():
        if table in batch:
            rows = batch[table].withColumn("__ok", F.col(key).isNotNull()).withColumn(JOB, F.col(JOB) + offset)
            if key in mappings:
                rows = _remapped(rows, key, mappings[key])
            rows = rows.join(accepted, F.col(JOB) == F.col("__job"), "left")
            split(table, rows.withColumn("__ok", F.col("__ok") & F.col("__job").isNotNull()))
    return Addition(added, rejected)


def load_batch(spark: SparkSession, target: str, batch: dict[str, DataFrame], first: bool = False) -> DataFrame:
    """Add a batch to the star tables below ``target``: dimensions, then postings, then bridges.

    With ``first`` the tables are created.  Rows that break a key go to
    ``rejects/<table>``.  Reports ``inserted`` and ``skipped`` rows per table.
    """
    stored = {name: table.limit(0) if first else spark.read.parquet(f"{target}/{name}")
              for name, table in batch.items()}
    addition = append_star(stored, batch)
    report = []
    for name in (*DIMENSIONS, FACT, *BRIDGES):
        if name in batch:
            counts = []
            for rows, path in ((addition.added[name], f"{target}/{name}"),
                               (addition.rejected[name], f"{target}/rejects/{name}")):
                rows = materialize(rows)
                counts.append(rows.count())
                rows.write.mode("append").parquet(path)
            report.append((name, *counts))
    return spark.createDataFrame(report, "table_name string, inserted bigint, skipped bigint")
