"""Exact deduplication by content sort, with built-in functions only.

Texts are compared after lower-casing A-Z (a missing text counts as empty). A range partitioning with sampled
splitters sends equal texts to the same sorted run; the window over that run compares each text in full with its
neighbour, so copies form one group however long they are.

A text whose copies outweigh a fair partition would make one task carry its whole group. Such texts are found by
a map-side combined count (there can be no more of them than partitions) and their copies are dealt over several
runs; what the group has in total comes from that count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobsift.tables import read_table

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Rows are ordered by this many characters first, then by a digest, then by the whole text. Splitters stay small
# that way, and texts that begin alike still spread over tasks.
HEAD = 32
# What a row weighs besides its text when work is dealt out, in bytes.
ROW_BYTES = 64


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and nothing else; null becomes the empty text."""
    text = F.coalesce(text, F.lit(""))
    # lower() is right, and much faster, where every character is one byte.
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, UPPER.lower()))


def mark_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                keep: str = "smallest") -> DataFrame:
    """Tell for every row whether it stays when of equal texts only one row does.

    Returns ``row`` (the source row as a struct, so that no column name can clash), ``keep_id``, ``group_size``,
    ``kept`` and ``text_sha256``. Of equal texts the row with the smallest (or largest) id stays; a row without id
    stays only where no copy has one. Of rows equal in text and id exactly one stays. An empty table gives an
    empty result.
    """
    spark = docs.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.struct("*").alias("row"))
    text, own_id = ascii_lower(F.col("row")[text_column]), F.col("row")[id_column]
    weight = F.octet_length(F.coalesce(F.col("row")[text_column], F.lit(""))) + F.lit(ROW_BYTES)
    best = {"smallest": F.min, "largest": F.max}[keep]

    share = (rows.agg(F.sum(weight)).first()[0] or 0) / tasks
    heavy = (rows.groupBy(F.sha2(text, 256).alias("heavy_sha"))
             .agg(F.sum(weight).alias("load"), best(own_id).alias("heavy_keep"), F.count("*").alias("heavy_size"))
             .where(F.col("load") > share)  # at most one text for each task
             .withColumn("runs", F.ceil(F.col("load") / F.lit(max(share, 1.0))) + 1).drop("load"))

    dealt = (rows.join(F.broadcast(heavy), F.sha2(text, 256) == F.col("heavy_sha"), "left")
             .withColumn("run", F.coalesce(F.pmod(F.xxhash64(own_id), F.col("runs")), F.lit(0)))
             .repartitionByRange(tasks, F.left(text, F.lit(HEAD)), F.xxhash64(text), "run")
             .withColumns({"key": text, "head": F.left(text, F.lit(HEAD)), "digest": F.xxhash64(text)}))
    group = Window.partitionBy("head", "digest", "run", "key")
    order = own_id.asc_nulls_last() if keep == "smallest" else own_id.desc_nulls_last()
    sorted_group = group.orderBy(order)
    marked = dealt.select(
        "row", "heavy_sha", "heavy_keep", "heavy_size", F.sha2("key", 256).alias("text_sha256"),
        F.row_number().over(sorted_group).alias("place"),
        F.first(own_id).over(sorted_group).alias("first_id"),
        F.count("*").over(group).alias("size"))
    is_heavy = F.col("heavy_sha").isNotNull()
    keep_id = F.when(is_heavy, F.col("heavy_keep")).otherwise(F.col("first_id"))
    return marked.select(
        "row", keep_id.alias("keep_id"),
        F.when(is_heavy, F.col("heavy_size")).otherwise(F.col("size")).alias("group_size"),
        ((F.col("place") == 1) & own_id.eqNullSafe(keep_id)).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """The rows of ``docs`` that stay when of equal texts only one row does, with all their columns."""
    return mark_copies(docs, keep=keep).where("kept").select("row.*")


def document_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the id of the row that stays for its text: the largest id among the copies."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return mark_copies(docs, keep="largest").select(
        F.col("row.doc_id").alias("doc_id"), "keep_id", "group_size", "kept", "text_sha256")


#: The same result stated as one query over the table ``documents``.
DOCUMENT_COPIES_SQL = """
WITH d AS (SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                    'abcdefghijklmnopqrstuvwxyz') AS t FROM documents)
SELECT doc_id, max(doc_id) OVER w AS keep_id, count(*) OVER w AS group_size,
       doc_id = max(doc_id) OVER w AS kept, sha256(t) AS text_sha256
FROM d WINDOW w AS (PARTITION BY t)
"""
