"""Typed postings on hand-made rows, rows set aside in the same pass, exact samples."""

from __future__ import annotations

from datetime import date

import pytest

from jobsift.operators.ranking import sample_exact
from jobsift.plans import model
from jobsift.tables import read_table


@pytest.mark.parametrize("n", [0, 1, 999, 5000, 9000])
def test_samples_have_exactly_n_rows(spark, n):
    rows = spark.range(5000).selectExpr("id", "id % 7 AS other")
    first = {r.id for r in sample_exact(rows, ["id"], n, seed=1).collect()}
    assert len(first) == min(n, 5000)
    assert first == {r.id for r in sample_exact(rows.repartition(7), ["id"], n, seed=1).collect()}
    if n == 999:
        assert first != {r.id for r in sample_exact(rows, ["id"], n, seed=2).collect()}


def test_the_audit_gives_each_value_one_outcome(spark):
    rows = [(("a", ["x"]), ("a", ["x"])), ((" a ", ["y", "x"]), ("a", ["x", "y"])), (("b", ["x"]), ("a", ["z"])),
            ((None, []), ("a", ["x"])), (("NA", None), (None, [])), (("q", ["x"]), (None, None)), (("a", []), ("z", []))]
    pairs = spark.createDataFrame(rows, "before struct<mode:string,tags:array<string>>, "
                                        "after struct<mode:string,tags:array<string>>")
    found = model.audit_changes(pairs, ["mode", "tags"], {"mode": ("a", "b")})
    got = {r.column_name: tuple(r)[1:] for r in found.collect()}
    assert model.OUTCOMES == ("right", "empty", "wrong", "filled", "changed", "unmatched")
    assert got == {"mode": (2, 1, 1, 1, 1, 1), "tags": (2, 2, 0, 1, 1, 1)}


def test_the_audit_of_landed_postings_counts_every_record_once(spark, small):
    keys = read_table(spark, small, "postings_raw").select("job_ref", "scraped_at").distinct().count()
    rows = model.change_audit(spark, small).collect()
    assert {r.column_name for r in rows} == model.AUDITED.keys()
    assert all(sum(tuple(r)[1:]) == keys for r in rows)
