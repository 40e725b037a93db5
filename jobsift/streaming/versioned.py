"""Tables that a stream keeps correcting while others read them.

Every batch is written as a part of its own, and a small manifest then names
the parts that make up the table.  Until the manifest is in place readers see
the version before, so a crash never leaves half a batch.  The manifest also
holds the last batch of each stream, so a replayed batch changes nothing.

Parts are merged in levels: eight parts of one level become one of the next.
A read meets a few parts however many batches there were, and each row is
rewritten only as often as there are levels.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

#: Parts of one level that are merged into one of the next.
PARTS_PER_LEVEL = 8


class VersionedTable:
    """The table below ``path``; ``merge`` turns the rows of several parts into those of one.

    ``merge`` must give the same result whichever parts it sees first, and
    accept its own output.  One stream at a time may write; any number may read.
    Parts that no manifest names any more are left for whoever still reads them.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, merge: Callable[[DataFrame], DataFrame]):
        self.spark, self.path, self.schema, self.merge = spark, path, schema, merge
        jvm = spark._jvm
        self._file = jvm.org.apache.hadoop.fs.Path
        self._files = self._file(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def _versions(self) -> list[str]:
        folder = self._file(f"{self.path}/_versions")
        found = self._files.listStatus(folder) if self._files.exists(folder) else []
        return sorted(name for name in (f.getPath().getName() for f in found) if name.endswith(".json"))

    def _manifest(self) -> dict:
        versions = self._versions()
        if not versions:
            return {"version": 0, "parts": [], "batches": {}}
        # Names that start with an underscore are hidden from folder scans, not from a reader that asks for them.
        stream = self._files.open(self._file(f"{self.path}/_versions/{versions[-1]}"))
        try:
            return json.loads(bytes(stream.readAllBytes()).decode())
        finally:
            stream.close()

    def _commit(self, manifest: dict) -> None:
        manifest["version"] += 1
        path = f"{self.path}/_versions/{manifest['version']:012d}.json"
        stream = self._files.create(self._file(path + ".new"), True)
        stream.write(bytearray(json.dumps(manifest).encode()))
        stream.close()
        if not self._files.rename(self._file(path + ".new"), self._file(path)):
            raise RuntimeError(f"another writer has already committed {path}")

    def _write(self, rows: DataFrame) -> str:
        name = f"part-{uuid4().hex}"
        rows.write.parquet(f"{self.path}/{name}")
        return name

    def _rows(self, parts: list[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*(f"{self.path}/{name}" for name in parts))

    def add(self, rows: DataFrame, stream: str, batch: int) -> None:
        """Add one batch; nothing happens if the stream has already added it."""
        manifest = self._manifest()
        if manifest["batches"].get(stream, -1) >= batch:
            return
        parts = manifest["parts"] + [[0, self._write(self.merge(rows))]]
        level = 0
        while len(own := [name for at, name in parts if at == level]) >= PARTS_PER_LEVEL:
            parts = [p for p in parts if p[0] != level] + [[level + 1, self._write(self.merge(self._rows(own)))]]
            level += 1
        self._commit(manifest | {"parts": parts, "batches": manifest["batches"] | {stream: batch}})

    def read(self) -> DataFrame:
        """The table as of the last finished batch."""
        parts = [name for _, name in self._manifest()["parts"]]
        return self.merge(self._rows(parts)) if parts else self.spark.createDataFrame([], self.schema)


def adding(table: Callable[[SparkSession], VersionedTable],
           *steps: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    """foreachBatch function that takes each batch through ``steps`` and adds it to a table."""
    def add(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        stream = spark.sparkContext.getLocalProperty("sql.streaming.queryId") or ""
        table(spark).add(reduce(lambda rows, step: step(rows), steps, batch), stream, batch_id)

    return add
