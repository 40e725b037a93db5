"""Readers for landed export files: headed CSV, JSON arrays, lenient JSON lines, ragged TSV.

Each reader takes a list of paths (files, folders or globs) and returns a
DataFrame with every field as text plus ``source_file``; typing is left to
the cleaning jobs, which already handle sentinels and mixed formats.  Files
that can be split (CSV without quoted newlines, JSON lines, TSV) are read as
many tasks; a JSON array or a multi-line CSV is read one task per file,
which is the most parallelism its format allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt_record"
BOM = "\ufeff"


def _clean_header(name: str) -> str:
    return name.replace(BOM, "").strip()


def _files_by_header(spark: SparkSession, paths: list[str]) -> dict[str, list[str]]:
    """Files grouped by their header line; the driver sees file names and headers only."""
    lines = spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("line"),
        F.col("_metadata.file_block_start").alias("block"), "value")
    heads = lines.where("block = 0").groupBy("file").agg(F.min_by("value", "line").alias("header"))
    found: dict[str, list[str]] = {}
    for row in heads.orderBy("file").collect():
        found.setdefault(row.header, []).append(row.file)
    return found


def scan_csv(spark: SparkSession, paths: list[str]) -> tuple[DataFrame, DataFrame]:
    """Headed CSV files to (rows, rejects).

    Header names are trimmed (and a byte-order mark removed); quoted fields
    may hold newlines and doubled quotes.  A line whose field count does
    not match its file's header is set aside in ``rejects`` with the file
    name instead of failing the read.  Columns are matched by name, so files
    may order them differently; a column that a file lacks is missing there.
    """
    groups = [_scan_csv_group(spark, files) for files in _files_by_header(spark, paths).values()]
    rows, rejects = groups[0]
    for more, bad in groups[1:]:
        rows = rows.unionByName(more, allowMissingColumns=True)
        rejects = rejects.unionByName(bad)
    return rows.select(*[c for c in rows.columns if c != "source_file"], "source_file"), rejects


def _scan_csv_group(spark: SparkSession, paths: list[str]) -> tuple[DataFrame, DataFrame]:
    header = (spark.read.option("header", "true").option("multiLine", "true")
              .option("escape", '"').csv(paths).columns)
    names = [_clean_header(c) for c in header]
    schema = T.StructType([T.StructField(n, T.StringType()) for n in names]
                          + [T.StructField(CORRUPT, T.StringType())])
    df = (spark.read.schema(schema)
          .option("header", "true").option("multiLine", "true").option("escape", '"')
          .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT)
          .option("encoding", "UTF-8")
          .csv(paths)
          .withColumn("source_file", F.col("_metadata.file_name")))
    # The CSV reader refuses a scan of the corrupt-record column alone (as a
    # bare count would need), so the test also reads the first data column.
    keep = F.coalesce(F.length(F.col(names[0])), F.lit(0)) >= 0
    rows = df.where(F.col(CORRUPT).isNull() & keep).drop(CORRUPT)
    rejects = (df.where(F.col(CORRUPT).isNotNull() & keep)
               .select("source_file", F.col(CORRUPT).alias("line")))
    return rows, rejects


def _records_to_columns(records: DataFrame, keep: list[str]) -> DataFrame:
    """Maps of top-level fields (values as JSON text) to one column per field name.

    The field names are gathered with a distinct aggregate, so the driver
    only sees the set of names, never the records.
    """
    keys = sorted(r[0] for r in records.select(F.explode(F.map_keys("record"))).distinct().collect())
    return records.select(*keep, *[F.col("record")[k].alias(k) for k in keys])


# Between the end of one array and the start of the next one on a later line.
ARRAY_BREAK = r"(?<=\])[ \t]*[\r\n]\s*(?=\[)"


def scan_json_records(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Files of top-level JSON arrays of records, one row per object.

    A file may hold several arrays, each starting on a line of its own (a line feed can't stand inside a JSON text,
    and between two elements there would be a comma, so the cut never hits an array's inside).
    Array elements that are not objects (numbers, strings, lists, null) are
    skipped.  Nested values are kept as JSON text, so records of differing
    shapes land in one table without a schema fight.
    """
    files = (spark.read.text(paths, wholetext=True)
             .select(F.col("_metadata.file_name").alias("source_file"), "value"))
    arrays = files.select("source_file", F.explode(F.split("value", ARRAY_BREAK)).alias("array"))
    elems = arrays.select("source_file", F.explode(F.from_json("array", "array<string>")).alias("elem"))
    objs = elems.where(F.ltrim("elem").startswith("{"))
    records = objs.select("source_file", F.from_json("elem", "map<string,string>").alias("record"))
    return _records_to_columns(records.where(F.col("record").isNotNull()), ["source_file"])


# Object-id wrapper of database shell dumps: ObjectId("abc") becomes "abc".
OBJECT_ID = r'ObjectId\("([^"]+)"\)'


def scan_json_lines_lenient(spark: SparkSession, paths: list[str]) -> DataFrame:
    """JSON-lines dumps, one row per object line, tolerating shell-dump syntax.

    Object-id wrappers are unwrapped to plain strings; blank lines, lines
    that do not parse and lines that are not objects are dropped.  Lines are
    read as text, so big dumps split into many tasks.
    """
    lines = (spark.read.text(paths)
             .select(F.col("_metadata.file_name").alias("source_file"),
                     F.trim(F.regexp_replace("value", OBJECT_ID, '"$1"')).alias("line")))
    objs = lines.where(F.col("line").startswith("{"))
    records = objs.select("source_file", F.from_json("line", "map<string,string>").alias("record"))
    return _records_to_columns(records.where(F.col("record").isNotNull()), ["source_file"])


def scan_ragged_tsv(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Headerless tab-separated files of varying width to ``col_1 .. col_n``.

    ``n`` is the widest line's field count (one small aggregate); shorter
    lines are padded with missing values and empty fields are missing too.
    """
    parts = (spark.read.text(paths)
             .where(F.length(F.trim("value")) > 0)
             .select(F.col("_metadata.file_name").alias("source_file"),
                     F.split("value", "\t", -1).alias("f")))
    width = parts.agg(F.max(F.size("f"))).first()[0] or 0
    cols = [F.nullif(F.get("f", i), F.lit("")).alias(f"col_{i + 1}") for i in range(width)]
    return parts.select("source_file", *cols)
