"""Schema mapping: a feed nobody wrote code for, merged columns, gaps filled from place and pay text, the report."""

from __future__ import annotations

from pyspark.sql import Observation

from jobsift.operators import geo
from jobsift.operators.mapping import POSTING, Mapping, mapping_report
from jobsift.plans import landing
from jobsift.scratch import Scratch
from jobsift.tables import read_table


def test_a_new_feed_is_mapped_by_its_headers(spark):
    # Made-up feed with headers in several styles.
    feed = spark.createDataFrame(
        [("7", " Analyst ", "contract", "", "$95K-$130K", 50, "Oslo", "12.5", "x"),
         ("8", "", "contract", "full_time", "open", 0, None, "north", "y"),
         (None, None, None, None, None, None, "", None, None)],
        "`Job Ref` string, jobTitle string, `contract-type` string, CONTRACT_TIME string, Salary string, "
        "remoteRatio int, Location string, latitude string, `un.known` string")
    mapping = Mapping()
    rows = mapping.apply(feed, "new").collect()
    assert rows[0].asDict().keys() == {*POSTING, "location"}
    got = [(r["__source_id"], r["__source_name"], r.role_name, r.employment_type, r.min_salary, r.max_salary,
            r.remote_option, r.latitude, r.location) for r in rows]
    assert got == [("7", "new", "Analyst", "contract", 95000.0, 130000.0, "Hybrid", 12.5, "Oslo"),
                   ("8", "new", None, "contract | full_time", None, None, "Onsite", None, None),
                   (None, "new", None, None, None, None, None, None, None)]
    assert mapping.dropped(feed) == ["un.known"]


def test_each_text_is_trimmed_once(spark):
    feed = spark.createDataFrame([(" a ", "b", "\u00a0"), ("", None, " c"), (None, "", None)],
                                 "description string, contract_type string, contract_time string")
    rows = Mapping().apply(feed, "new").select("job_description", "employment_type")
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("regexp_replace") == 3
    assert sorted(map(tuple, rows.collect()), key=str) == [("a", "b"), (None, "c"), (None, None)]


def test_four_feeds_in_one_table(spark, odd, scratch):
    out = landing.conform_feeds(spark, odd, out_path=scratch)
    assert [tuple(c) for c in out.dtypes] == list(POSTING.items())
    counts = {r.feed: r for r in spark.read.parquet(f"{scratch}/report").collect()}
    history, remote = read_table(spark, odd, "salary_history"), read_table(spark, odd, "remote_feed")
    assert counts["postings_raw"].rows == read_table(spark, odd, "postings_raw").count()
    assert counts["remote_feed"].rows == remote.where("id IS NOT NULL").count()
    assert "salary_text" in counts["postings_raw"].dropped and "population" in counts["postings_raw"].empty
    assert "epoch" in counts["remote_feed"].dropped and "record_id" in counts["salary_history"].dropped
    own = sorted((r for r in out.where("__source_name = 'salary_history'").collect()), key=lambda r: int(r["__source_id"]))
    for n, (got, r) in enumerate(zip(own, history.orderBy("record_id").collect(), strict=True), 1):
        pay = None if r.salary is None else float(int(r.salary))
        assert (got["__source_id"], got.min_salary, got.max_salary) == (f"{n:03d}", pay, pay)
        assert (got.posted_date, got.role_name, got.currency) == (str(r.work_year), r.job_title.strip(), r.salary_currency)
        assert got.remote_option == {0: "Onsite", 50: "Hybrid", 100: "Remote"}[r.remote_ratio]


def test_places_come_from_a_gazetteer_of_any_size(spark):
    cities = spark.range(200_000).selectExpr("id AS geonameid", "concat('Town ', id) AS city_name", "'no' AS country_code")
    countries = spark.createDataFrame([("NO", "Norway"), ("NA", "Namibia"), ("-99", "Nowhere")],
                                      "country_code string, country_name string")
    texts = ["town 199999, Norway", "Remote | no | TOWN 5 - Town 6", "Nowhere, -99", "na", None, "", "Town 7"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "n int, location string")
    got = {r.n: (r.place_city, r.place_country, r.is_remote) for r in geo.locate(df, cities, countries).collect()}
    assert got == {0: ("Town 199999", "Norway", False), 1: ("Town 5", "Norway", True), 2: (None, None, False),
                   3: (None, "Namibia", False), 4: (None, None, None), 5: (None, None, False), 6: ("Town 7", None, False)}


def test_rows_stay_where_they_are_when_few_places_are_named(spark):
    cities = spark.createDataFrame([(1, "Oslo", "no")], "geonameid int, city_name string, country_code string")
    countries = spark.createDataFrame([("NO", "Norway")], "country_code string, country_name string")
    df = spark.createDataFrame([(1, "Oslo"), (2, "Oslo"), (3, None), (4, ""), (5, "Atlantis")], "n int, location string")
    with Scratch(spark) as scratch:
        rows = geo.locate(df, cities, countries, store=scratch.store)
        plan = rows._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
        assert sorted((r.n, r.place_city) for r in rows.collect()) == [(1, "Oslo"), (2, "Oslo"), (3, None), (4, None), (5, None)]


def test_counts_taken_while_writing_make_the_report(spark, scratch):
    mapping = Mapping()
    feeds = {"some": spark.createDataFrame([("1", None), ("2", "  ")], "id string, title string"),
             "none": spark.createDataFrame([], "id string, colour string")}
    counts = {}
    for name, feed in feeds.items():
        seen = Observation()
        mapping.apply(feed, name).observe(seen, *mapping.counts()).write.parquet(f"{scratch}/{name}")
        counts[name] = seen.get
    got = {r.feed: r for r in mapping_report(spark, feeds, counts, mapping).collect()}
    assert (got["some"].rows, got["some"].dropped) == (2, [])
    assert set(POSTING) - set(got["some"].empty) == {"__source_id", "__source_name"}
    assert (got["none"].rows, got["none"].dropped, got["none"].empty) == (0, ["colour"], [])


def test_joined_places_equal_compiled_ones(spark, odd):
    t = {n: read_table(spark, odd, n) for n in ("postings_raw", "cities_ref", "countries_ref")}
    df = t["postings_raw"].select("job_ref", "scraped_at", "location")
    parts = geo.split_location(df["location"], t["cities_ref"], t["countries_ref"])
    want = df.select("job_ref", "scraped_at", parts["city"], parts["country"], parts["is_remote"])
    got = geo.locate(df, t["cities_ref"], t["countries_ref"]).select(
        "job_ref", "scraped_at", "place_city", "place_country", "is_remote")
    assert want.exceptAll(got).isEmpty() and got.exceptAll(want).isEmpty()
