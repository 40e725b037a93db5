"""Incremental and stateful posting jobs on Structured Streaming.

Landed postings arrive as files.  Each job reads them with the file stream
source, so Spark's checkpoint (offset log plus commit log) decides which files
are new: a file is processed once, across runs and restarts, and a run that
stops half way resumes from the last committed batch.  All jobs run with
``trigger(availableNow=True)``: a run processes what has landed and stops,
which is how a scheduled ingest uses them.

The checkpoint folder must be on shared storage (see ``runtime.work_dir``);
it is the job's memory, so callers keep passing the same one.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobsift.functions.text import collapse, strip
from jobsift.streaming.versioned import VersionedTable, adding


def stream_path(path: str) -> str:
    """Path for the file stream source that also accepts a single file.

    The stream source needs a folder or a glob; wrapping the last character
    in a class turns ``x.parquet`` into a glob that matches the file or the
    folder of that name.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def read_stream(spark: SparkSession, path: str, schema: T.StructType,
                max_files: int | None = None) -> DataFrame:
    """Parquet files under ``path`` as a stream, optionally a few files per batch."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(stream_path(path))


def run_available(df: DataFrame, checkpoint: str, sink: str | None = None,
                  batch_fn: Callable[[DataFrame, int], None] | None = None,
                  mode: str = "append") -> None:
    """Process everything that has landed, then stop.

    With ``sink`` the rows go to the exactly-once Parquet file sink; with
    ``batch_fn`` each micro-batch is handed to it (it must be idempotent for
    a replayed batch id).
    """
    w = df.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if batch_fn is not None:
        q = w.foreachBatch(batch_fn).outputMode(mode).start()
    else:
        q = w.format("parquet").outputMode(mode).start(sink)
    q.awaitTermination()


# -- emit each posting id once -------------------------------------------
def dedupe_stream(stream: DataFrame, key: str = "job_ref") -> DataFrame:
    """Rows whose ``key`` was never emitted before, in this run or any earlier one.

    The set of emitted keys lives in the streaming state store and is kept in
    the checkpoint, so a restart remembers it.  The reference behaviour never
    forgets an id; on large clusters set the RocksDB state store provider so
    the key set lives on local disk rather than on the executor heap.
    """
    return stream.dropDuplicates([key])


# -- light cleaning of landed rows ----------------------------------------
def clean_landed(df: DataFrame) -> DataFrame:
    """Per-row cleaning used on ingest: trimmed names, white space collapsed.

    Narrow and stateless, so it runs on a stream and on a batch alike.
    """
    company = collapse(F.col("company_name"))
    return df.select(
        "job_ref",
        strip(F.col("source_name")).alias("source_name"),
        collapse(F.col("title")).alias("title"),
        F.when(company != "", company).alias("company_name"),
        "scraped_at",
    )


# -- current state keyed by posting id -------------------------------------
UPSERT_COLUMNS = ["job_ref", "source_name", "title", "company_name", "min_salary",
                  "max_salary", "url", "scraped_at"]


def merge_latest(rows: DataFrame, key: str = "job_ref") -> DataFrame:
    """Collapse rows (landed or stored) to one per key: the latest record and the versions seen.

    ``seen`` holds the distinct ``scraped_at`` values of the key, so merging
    the same rows twice changes nothing (idempotent on replay) and
    ``versions`` counts distinct re-crawls, not landings.  Keys are spread
    over the shuffle, and a key has only as many rows as it has landings.
    """
    cols = [c for c in UPSERT_COLUMNS if c != key]
    seen = rows.select(key, F.explode("seen").alias("ts"))
    latest = (rows.groupBy(key)
              .agg(F.max_by(F.struct(*cols), F.col("scraped_at")).alias("r")))
    versions = (seen.groupBy(key)
                .agg(F.array_sort(F.collect_set("ts")).alias("seen")))
    return (latest.join(versions, key)
            .select(key, *[F.col(f"r.{c}").alias(c) for c in cols], "seen",
                    F.size("seen").cast("long").alias("versions")))


CURRENT = ("job_ref string, source_name string, title string, company_name string, min_salary double, "
           "max_salary double, url string, scraped_at timestamp, seen array<timestamp>")


def current_table(target: str, key: str = "job_ref") -> Callable[[SparkSession], VersionedTable]:
    """The table of latest records below ``target``, for a given session."""
    return lambda spark: VersionedTable(spark, target, CURRENT, lambda rows: merge_latest(rows, key).drop("versions"))


def upsert_batch(target: str, key: str = "job_ref") -> Callable[[DataFrame, int], None]:
    """foreachBatch function that adds a batch's latest records to the table at ``target``."""
    return adding(current_table(target, key), lambda batch: batch.select(*UPSERT_COLUMNS).withColumn(
        "seen", F.array("scraped_at")))


def read_current(spark: SparkSession, target: str, key: str = "job_ref") -> DataFrame:
    """The latest record of every key and the number of its distinct landings."""
    return current_table(target, key)(spark).read().select(
        *UPSERT_COLUMNS, F.size("seen").cast("long").alias("versions"))


# -- replace one source's rows -----------------------------------------------
def replace_partitions(df: DataFrame, target: str, by: str) -> None:
    """Write ``df`` partitioned by ``by``, replacing only the partitions it holds."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(by).parquet(target))


# Characters that partition folders spell as % and two hexadecimal digits.
ESCAPED = re.compile(r"""[\x00-\x1f"#%'*/:=?\\\x7f{\[\]^]""")


def replace_partition(df: DataFrame, target: str, by: str, value: str) -> None:
    """Write the rows of one value of ``by`` in place of those stored for it; without rows none are left."""
    folder = ESCAPED.sub(lambda m: f"%{ord(m[0]):02X}", value)
    df.drop(by).write.mode("overwrite").parquet(f"{target}/{by}={folder}")
