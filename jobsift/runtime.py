"""Session-level helpers: durable scratch space and bounded lookups."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Lexicons compiled into literal expressions must stay below this size.
MAX_LITERAL_ROWS = 20_000


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    Uses ``spark.checkpoint.dir`` (or the context's checkpoint dir) when the
    cluster names one.  Only a local session without one gets a fresh folder
    of its own, so cluster jobs never write to a machine-local path.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if not conf:
        conf = spark.sparkContext.getCheckpointDir()
    if conf:
        return conf.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder on a cluster")
    path = tempfile.mkdtemp(prefix="jobsift-")
    spark.sparkContext.setCheckpointDir(path)
    return spark.sparkContext.getCheckpointDir() or path


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the work dir for one run of a job."""
    base = work_dir(spark)
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"


def spread(df: DataFrame) -> DataFrame:
    """The same rows, dealt evenly over the shuffle partitions if fewer than two tasks per core read them.

    For long work on each row: a file is read by as many tasks as it has row groups, which may be one, while other
    cores idle.  Counting the tasks that have rows reads no columns.
    """
    session = df.sparkSession
    tasks = df.select(F.spark_partition_id().alias("task")).distinct().count()
    if tasks >= 2 * session.sparkContext.defaultParallelism:
        return df
    return df.repartition(int(session.conf.get("spark.sql.shuffle.partitions")))


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint a small derived table into the shared work dir.

    Used before iterative model fitting so each iteration reads the stored
    table instead of recomputing the postings pipeline, and so a lost
    executor does not force that recomputation either.
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def collect_lookup(df: DataFrame, max_rows: int = MAX_LITERAL_ROWS) -> list:
    """Collect a fixed-size lookup table to compile it into expressions.

    Only lexicons and reference lists go through here, never growing tables;
    the bound is enforced so a misuse fails loudly instead of swamping the
    driver.
    """
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(
            f"lookup has more than {max_rows} rows; join it instead of "
            "compiling it into an expression")
    return rows


def local_session(app: str = "jobsift", cores: int | str = "*",
                  shuffle_partitions: int = 8) -> SparkSession:
    """Session for local runs and tests (UTC, adaptive execution, no UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", os.environ.get("JOBSIFT_DRIVER_MEMORY", "8g"))
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
