"""Gazetteer jobs: city aliases, city resolution, location parsing, enrichment."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsift.functions.lexicon import literal_map
from jobsift.functions.text import Prose, WordIndex, fold_key, prose, strip
from jobsift.runtime import collect_lookup

DISPUTED_CODE = "-99"


def build_geo_reference(cities: DataFrame, countries: DataFrame) -> DataFrame:
    """Gazetteer cities with their country name; disputed countries dropped."""
    names = (countries.where(F.col("country_code") != DISPUTED_CODE)
             .groupBy("country_code").agg(F.max("country_name").alias("country_name")))
    return (cities.where(F.col("country_code") != DISPUTED_CODE)
            .join(names, "country_code", "left")
            .select("geonameid", "city_name", "country_code", "latitude",
                    "longitude", "population", "country_name"))


def build_city_aliases(cities: DataFrame, alt_names: DataFrame) -> DataFrame:
    """Distinct folded (canonical_city, alias) pairs.

    Each city is an alias of itself; alternate names join on ``geonameid``
    (names pointing at an unknown city are dropped).
    """
    canon = cities.select("geonameid", fold_key(F.col("city_name")).alias("canonical_city"))
    own = canon.select("canonical_city", F.col("canonical_city").alias("alias"))
    alts = (alt_names.select("geonameid", fold_key(F.col("alternate_name")).alias("alias"))
            .join(canon, "geonameid", "inner")
            .select("canonical_city", "alias"))
    return (own.unionByName(alts)
            .where((F.col("canonical_city") != "") & (F.col("alias") != ""))
            .distinct())


def city_lookup(cities: DataFrame, alt_names: DataFrame) -> DataFrame:
    """alias -> (city_resolved, country_code) in two hops.

    Hop 1 takes the smallest canonical key of an alias; hop 2 takes the
    official spelling (smallest geonameid among cities with that fold).
    """
    aliases = (build_city_aliases(cities, alt_names)
               .groupBy("alias").agg(F.min("canonical_city").alias("canonical_city")))
    official = (cities.select(fold_key(F.col("city_name")).alias("canonical_city"),
                              F.struct("geonameid", "city_name", "country_code").alias("c"))
                .groupBy("canonical_city").agg(F.min("c").alias("c")))
    return (aliases.join(official, "canonical_city", "inner")
            .select("alias", F.col("c.city_name").alias("city_resolved"),
                    F.col("c.country_code").alias("country_code")))


def resolve_city(df: DataFrame, cities: DataFrame, alt_names: DataFrame,
                 city_col: str = "city") -> DataFrame:
    """Add city_resolved, country_code (of the city) and matched."""
    look = city_lookup(cities, alt_names).withColumnRenamed("country_code", "__cc")
    out = (df.withColumn("__alias", fold_key(F.col(city_col)))
           .join(look, F.col("__alias") == F.col("alias"), "left")
           .drop("alias", "__alias"))
    return (out.withColumnRenamed("__cc", "city_country_code")
            .withColumn("matched", F.col("city_resolved").isNotNull()))


def split_location(location: Column, cities: DataFrame, countries: DataFrame) -> dict:
    """city, country and is_remote from free location text.

    Parts come from splitting on comma, hyphen or pipe.  The first part that
    names a gazetteer city and the first that names a country (or its code)
    win.  The gazetteer is a fixed-size lookup compiled into map literals.
    """
    city_rows = collect_lookup(cities.select(
        F.lower("city_name").alias("k"), "city_name", "geonameid"))
    city_pairs = [(r.k, r.city_name) for r in sorted(city_rows, key=lambda r: (r.k, r.geonameid))]
    ctry_rows = collect_lookup(countries.where(F.col("country_code") != DISPUTED_CODE)
                               .select("country_code", "country_name"))
    by_name = sorted({(r.country_name.lower(), r.country_name) for r in ctry_rows if r.country_name})
    by_code = {}
    for r in sorted(ctry_rows, key=lambda r: (r.country_code, r.country_name or "")):
        if r.country_code:
            by_code[r.country_code] = max(by_code.get(r.country_code, ""), r.country_name or "")
    cmap = literal_map(city_pairs)
    name_map = literal_map(by_name)
    code_map = literal_map(by_code.items())
    parts = F.filter(F.transform(F.split(location, r"[,\-|]"), lambda p: strip(p)),
                     lambda p: p != "")
    city_hits = F.filter(F.transform(parts, lambda p: F.element_at(cmap, F.lower(p))),
                         lambda x: x.isNotNull())
    ctry_hits = F.filter(F.transform(parts, lambda p: F.coalesce(
        F.element_at(name_map, F.lower(p)), F.element_at(code_map, F.upper(p)))),
        lambda x: x.isNotNull())
    return {
        "city": F.get(city_hits, 0),
        "country": F.get(ctry_hits, 0),
        "is_remote": F.when(location.isNotNull(), F.contains(F.lower(location), F.lit("remote"))),
    }


def locate(df: DataFrame, cities: DataFrame, countries: DataFrame, column: str = "location",
           store: Callable[[DataFrame], DataFrame] = lambda places: places) -> DataFrame:
    """Add place_city, place_country and is_remote from free location text, whatever the size of the gazetteer.

    The same reading as :func:`split_location`, but joined: each distinct text
    is split once and its parts meet the gazetteer's names in a join.  Texts
    without a place keep NULL.

    ``store`` may write the places of the distinct texts and read them back.
    The planner then knows their size, and shuffles ``df`` only if they are many.
    """
    part = F.filter(F.transform(F.split("__text", r"[,\-|]"), lambda p: strip(p)), lambda p: p != "")
    texts = df.select(F.col(column).alias("__text")).where("__text IS NOT NULL").distinct()
    # Unlike posexplode, explode is dropped with all lookups behind it when a table has no location text.
    parts = texts.select("__text", F.explode(F.transform(part, lambda p, at: F.struct(at.alias("at"), p.alias("part"))))
                         .alias("found")).select("__text", "found.*")
    by_city = cities.groupBy(F.lower("city_name").alias("city_key")).agg(
        F.min_by("city_name", "geonameid").alias("place_city"))
    known = countries.where((F.col("country_code") != DISPUTED_CODE) & F.col("country_name").isNotNull())
    by_name = known.groupBy(F.lower("country_name").alias("name_key")).agg(F.min("country_name").alias("by_name"))
    by_code = known.groupBy("country_code").agg(F.max("country_name").alias("by_code"))
    found = (parts.join(by_city, F.lower("part") == F.col("city_key"), "left")
             .join(by_name, F.lower("part") == F.col("name_key"), "left")
             .join(by_code, F.upper("part") == F.col("country_code"), "left")
             .withColumn("place_country", F.coalesce("by_name", "by_code"))
             .groupBy("__text").agg(*(F.min_by(c, F.when(F.col(c).isNotNull(), F.col("at"))).alias(c)
                                      for c in ("place_city", "place_country")))
             .where("place_city IS NOT NULL OR place_country IS NOT NULL"))
    return (df.join(store(found), F.col(column) == F.col("__text"), "left").drop("__text")
            .withColumn("is_remote", F.contains(F.lower(column), F.lit("remote"))))


def country_names(countries: DataFrame) -> list:
    rows = collect_lookup(countries.select("country_name").where(F.col("country_name").isNotNull()).distinct())
    return sorted({r.country_name for r in rows})


def tag_places(text: Column | Prose, names: list) -> Column:
    """First country name (in list order) found in the text as whole words."""
    if not names:
        return F.lit(None).cast("string")
    low = prose(text).low
    index = WordIndex(low, [n.lower() for n in names], prose(text).words)

    def chain(present):
        expr = None
        for n in names:
            hit = index.has(present, [n.lower()])
            expr = F.when(hit, F.lit(n)) if expr is None else expr.when(hit, F.lit(n))
        return expr

    return F.when(low.isNotNull(), index.bind(chain))


def country_attributes(countries: DataFrame) -> DataFrame:
    """One row per country code: name, latitude, longitude, population.

    Repeated codes keep the greatest name and population, and latitude and longitude of one row in which both are in
    range.
    """
    valid = countries.where(F.col("country_code") != DISPUTED_CODE)
    return valid.groupBy("country_code").agg(
        F.max("country_name").alias("country_name"),
        F.max("population").alias("population"),
        F.min(F.when(F.col("country_latitude").between(-90, 90) & F.col("country_longitude").between(-180, 180),
                     F.struct("country_latitude", "country_longitude"))).alias("__place"),
    ).select("country_code", "country_name", "population", "__place.*")


def enrich_geography(df: DataFrame, cities: DataFrame, alt_names: DataFrame,
                     countries: DataFrame, overwrite: bool = True) -> DataFrame:
    """Cascade city -> country -> ISO code -> country attributes.

    Each hit overwrites what earlier steps found (``overwrite=False`` keeps
    a present value).  The input needs ``city`` and ``country`` columns.
    """
    attrs = country_attributes(countries)
    by_name = attrs.select(F.lower("country_name").alias("__name_key"),
                           F.col("country_code").alias("__code_by_name")) \
        .groupBy("__name_key").agg(F.min("__code_by_name").alias("__code_by_name"))
    resolved = resolve_city(df, cities, alt_names, "city")
    raw_country = strip(F.col("country"))
    with_code = (resolved
                 .withColumn("__name_key", F.lower(raw_country))
                 .join(by_name, "__name_key", "left")
                 .withColumn("__code_raw", F.when(raw_country.rlike("^[A-Za-z]{2}$"), F.upper(raw_country))))
    from_city = F.col("city_country_code")
    from_text = F.coalesce(F.col("__code_by_name"), F.col("__code_raw"))
    iso = F.coalesce(from_city, from_text) if overwrite else F.coalesce(from_text, from_city)
    out = (with_code.withColumn("iso_code", iso)
           .drop("__name_key", "__code_by_name", "__code_raw")
           .join(attrs.withColumnsRenamed({"country_code": "iso_code", "country_name": "country_resolved"}),
                 "iso_code", "left"))
    return out.withColumn("country_matched", F.col("country_resolved").isNotNull())
