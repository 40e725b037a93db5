"""File readers and flatteners on small hand-made files with the defects landed files carry."""

from __future__ import annotations

import json
import os
from jobsift.sources import files


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_scan_csv_bom_quoted_newline_and_bad_line(spark, scratch):
    # made-up export rows for the test
    _write(f"{scratch}/csv/a.csv",
           '﻿ job_id , title ,company\n1,"Data\nEngineer","Acme, Inc"\n2,Analyst,Beta\n')
    _write(f"{scratch}/csv/b.csv", ' job_id , title ,company\n3,Scientist,Gamma,extra,fields\n4,BI,Delta\n')
    rows, rejects = files.scan_csv(spark, [f"{scratch}/csv"])
    assert rows.columns == ["job_id", "title", "company", "source_file"]
    got = {r.job_id: r for r in rows.collect()}
    assert sorted(got) == ["1", "2", "4"]
    assert got["1"].title == "Data\nEngineer" and got["1"].company == "Acme, Inc"
    assert got["4"].source_file == "b.csv"
    bad = rejects.collect()
    assert len(bad) == 1 and bad[0].source_file == "b.csv" and "Scientist" in bad[0].line


def test_scan_json_records_skips_non_objects(spark, scratch):
    recs = [{"id": "a", "pay": {"min": 1, "max": 2}, "tags": ["x", "y"]}, 7, "text", None,
            [1, 2], {"id": "b", "extra": True}]
    _write(f"{scratch}/json/p1.json", json.dumps(recs, indent=2))
    _write(f"{scratch}/json/p2.json", json.dumps([{"id": "c"}]))
    df = files.scan_json_records(spark, [f"{scratch}/json"])
    got = {r.id: r for r in df.collect()}
    assert sorted(got) == ["a", "b", "c"]
    assert json.loads(got["a"].pay) == {"min": 1, "max": 2}
    assert json.loads(got["a"].tags) == ["x", "y"]
    assert got["b"].extra == "true" and got["c"].pay is None


def test_scan_json_lines_unwraps_ids_and_drops_bad_lines(spark, scratch):
    lines = ['{"_id": ObjectId("64ab"), "title": "Data Analyst"}', "", "   ",
             '{"title": "broken', "[1,2]", "42", '{"_id": ObjectId("64ac"), "n": 3}']
    _write(f"{scratch}/jl/dump.jsonl", "\n".join(lines) + "\n")
    df = files.scan_json_lines_lenient(spark, [f"{scratch}/jl"])
    got = sorted((r._id, r.title, r.n) for r in df.collect())
    assert got == [("64ab", "Data Analyst", None), ("64ac", None, "3")]


def test_scan_ragged_tsv(spark, scratch):
    _write(f"{scratch}/tsv/g.txt", "1\tHanoi\tVN\t\t8000000\n2\tHue\n\n3\t\tVN\n")
    df = files.scan_ragged_tsv(spark, [f"{scratch}/tsv"])
    assert df.columns == ["source_file", "col_1", "col_2", "col_3", "col_4", "col_5"]
    got = sorted(tuple(r)[1:] for r in df.collect())
    assert got == [("1", "Hanoi", "VN", None, "8000000"), ("2", "Hue", None, None, None),
                   ("3", None, "VN", None, None)]


def test_csv_columns_are_matched_by_name(spark, scratch):
    # made-up exports whose columns stand in another order
    _write(f"{scratch}/csv/a.csv", "id,title\n1,Analyst\n")
    _write(f"{scratch}/csv/b.csv", "title,pay,id\nEngineer,90,2\n")
    rows, rejects = files.scan_csv(spark, [f"{scratch}/csv"])
    assert sorted((r.id, r.title, r.pay) for r in rows.collect()) == [("1", "Analyst", None), ("2", "Engineer", "90")]
    assert rejects.count() == 0


def test_json_file_with_several_arrays(spark, scratch):
    _write(f"{scratch}/json/a.json", '[{"id": 1, "t": "a] [b"}, 7]\n[{"id": 2, "n": [[1], [2]]}]\r\n\n  [{"id": 3}]\n')
    _write(f"{scratch}/json/b.json", '[\n {"id": 4,\n  "n": [\n [1],\n [2]\n ]}\n]')
    rows = files.scan_json_records(spark, [f"{scratch}/json"]).collect()
    assert sorted(r.id for r in rows) == ["1", "2", "3", "4"]
    assert {r.id: r.t for r in rows}["1"] == "a] [b"
