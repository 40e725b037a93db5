"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that its predecessor kept and is written before the next one reads it, so a run can be
taken up again at any stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobsift.llm.decontamination import drop_contaminated
from jobsift.llm.exact import drop_copies
from jobsift.llm.near_copies import drop_near_copies
from jobsift.llm.packing import pack_documents
from jobsift.llm.quality import fit_quality, reject_poor
from jobsift.runtime import fresh_path
from jobsift.tables import read_table


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality network rejects; it learns from all labelled documents."""
    return reject_poor(docs, fit_quality(docs, read_table(spark, sf_dir, "labels")))


def keep_one_of_equal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep of equal texts the document with the smallest id."""
    return drop_copies(docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep of each group of near copies (5-word shingles, similarity 0.8) the document with the smallest id."""
    return drop_near_copies(docs)


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality", keep_good_text),
    ("exact copies", keep_one_of_equal),
    ("near copies", keep_one_of_similar),
    ("benchmark items", drop_benchmark_items),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; returns the pieces of the packed sequences."""
    docs = read_table(spark, sf_dir, "documents")
    folder = fresh_path(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
