"""Exact deduplication against a plain grouping of hand-made rows and against SQL."""

from __future__ import annotations

import hashlib

import duckdb
import pytest
from pyspark.sql import functions as F

from jobsift.llm import exact
from tests.conftest import data_dir


def marks(df):
    return sorted((r.row.doc_id if r.row.doc_id is not None else -1, r.keep_id, r.group_size, r.kept)
                  for r in df.collect())


def test_case_null_and_repeated_rows(documents):
    docs = documents([(1, "Abc É"), (2, "aBC É"), (3, "abc é"), (4, None), (5, ""), (6, "x"), (6, "x"), (None, "X")])
    assert marks(exact.mark_copies(docs)) == [
        (-1, 6, 3, False), (1, 1, 2, True), (2, 1, 2, False), (3, 3, 1, True), (4, 4, 2, True), (5, 4, 2, False),
        (6, 6, 3, False), (6, 6, 3, True)]
    assert {r[1] for r in marks(exact.mark_copies(docs, keep="largest"))} == {2, 3, 5, 6}


def test_a_dominant_text_is_dealt_over_runs_and_stays_one_group(documents):
    docs = documents([(i, "SAME text " * 50) for i in range(400)] + [(1000 + i, f"other {i}") for i in range(50)])
    got = exact.mark_copies(docs).select("row.doc_id", "keep_id", "group_size", "kept", "text_sha256").collect()
    copies = [r for r in got if r.doc_id < 400]
    assert {(r.keep_id, r.group_size) for r in copies} == {(0, 400)}
    assert [r.doc_id for r in copies if r.kept] == [0]
    assert {r.text_sha256 for r in copies} == {hashlib.sha256(b"same text " * 50).hexdigest()}
    assert all(r.kept and r.group_size == 1 for r in got if r.doc_id >= 400)


def test_empty_table_and_clashing_columns(documents):
    docs = documents([(1, "a"), (2, "A"), (3, "b")]).withColumns({"kept": F.lit("mine"), "row": F.lit(0)})
    left = exact.drop_copies(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == [1, 3]
    assert exact.drop_copies(docs.limit(0)).collect() == []


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_document_copies_match_sql(spark, folder):
    root = data_dir(folder)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{root}/documents.parquet'")
    want = con.execute(exact.DOCUMENT_COPIES_SQL).fetchall()
    got = [tuple(r) for r in exact.document_copies(spark, root).collect()]
    assert sorted(got) == sorted(want)
