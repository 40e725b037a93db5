"""Intermediate tables of jobs with many steps."""

from __future__ import annotations

from types import TracebackType

from pyspark.sql import DataFrame, SparkSession

from jobsift.runtime import fresh_path, materialize


class Scratch:
    """Tables written below the shared work folder for the time of one job, and deleted behind it.

    Each table is read back with its true size. A checkpoint would keep the planner's estimate, which multiplies with
    every join; in a loop it soon has so many digits that planning takes longer than the work.
    """

    def __init__(self, spark: SparkSession):
        self.spark, self.path, self.count = spark, fresh_path(spark, "scratch"), 0

    def store(self, table: DataFrame) -> DataFrame:
        """Write a table and return it as read from there."""
        self.count += 1
        path = f"{self.path}/{self.count}"
        table.write.parquet(path)
        return self.spark.read.schema(table.schema).parquet(path)

    def result(self, table: DataFrame) -> DataFrame:
        """Keep a table beyond the end of the job."""
        return materialize(table)

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, kind: type | None, error: BaseException | None, trace: TracebackType | None) -> None:
        jvm = self.spark._jvm
        folder = jvm.org.apache.hadoop.fs.Path(self.path)
        folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)
