"""Skill jobs: description matching, raw skill-field canonicalization, categories."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsift.functions.lexicon import literal_map
from jobsift.functions.text import Prose, WordIndex, has_word, prose, strip


def skill_words(skills: list) -> list[str]:
    """All terms that decide about skills in a text."""
    return [t for s in skills for t in (*s.aliases, *s.strong, *s.exclude)]


def description_skills(text: Column | Prose, skills: list) -> Column:
    """Sorted distinct canonical skills mentioned in a description.

    A lexicon row matches when one alias occurs as whole words, one of its
    strong terms occurs too (if it has any) and none of its exclude terms.
    """
    text = prose(text)
    index = WordIndex(F.coalesce(text.low, F.lit("")), skill_words(skills), text.words)

    def match(present):
        hits = []
        for s in skills:
            cond = index.has(present, s.aliases)
            if s.strong:
                cond = cond & index.has(present, s.strong)
            if s.exclude:
                cond = cond & ~index.has(present, s.exclude)
            hits.append(F.when(cond, F.lit(s.name)))
        return F.array_compact(F.array(*hits))

    if not skills:
        return F.array().cast("array<string>")
    return F.array_sort(F.array_distinct(index.bind(match)))


def raw_skill_tokens(c: Column) -> Column:
    """Raw tokens of a skills field (quotes removed, trimmed, not lower-cased).

    A Python-list literal gives its items, a dict literal its keys, other
    text is split on pipe, comma, slash, semicolon or newline.
    """
    t = strip(c)
    is_list = t.startswith("[") & t.endswith("]")
    is_dict = t.startswith("{") & t.endswith("}")
    items = F.regexp_extract_all(t, F.lit(r"'[^']*'|\"[^\"]*\""), 0)
    keys = F.regexp_extract_all(t, F.lit(r"('[^']*'|\"[^\"]*\")\s*:"), 1)
    parts = F.split(t, r"[|,/;\n]")
    pieces = F.when(is_list, items).when(is_dict, keys).otherwise(parts)
    cleaned = F.transform(pieces, lambda p: strip(F.regexp_replace(p, "['\"]", "")))
    return F.coalesce(F.filter(cleaned, lambda p: p != ""), F.array().cast("array<string>"))


def token_resolver(skills: list):
    """Function token -> canonical skill (exact alias, else strong term as words)."""
    pairs = []
    for s in skills:
        pairs.extend((a, s.name) for a in s.aliases)
    alias_map = literal_map(pairs)

    def resolve(tok: Column) -> Column:
        strong = None
        for s in skills:
            if not s.strong:
                continue
            hit = has_word(tok, s.strong)
            strong = F.when(hit, F.lit(s.name)) if strong is None else strong.when(hit, F.lit(s.name))
        exact = F.element_at(alias_map, tok)
        return exact if strong is None else F.coalesce(exact, strong)
    return resolve


def canonical_skill_field(c: Column, skills: list) -> Column:
    """Struct(skills, unmatched, pairs) for a raw skills field.

    ``pairs`` keeps (token, raw spelling, skill) per token in field order for
    the unmatched-term report.
    """
    resolve = token_resolver(skills)
    raw = raw_skill_tokens(c)
    pairs = F.transform(raw, lambda r: F.struct(
        F.lower(r).alias("token"), r.alias("spelling"), resolve(F.lower(r)).alias("skill")))

    def split(pairs: Column) -> Column:
        mapped = F.array_distinct(F.filter(F.transform(pairs, lambda p: p["skill"]), lambda x: x.isNotNull()))
        unmatched = F.array_distinct(F.transform(F.filter(pairs, lambda p: p["skill"].isNull()),
                                                 lambda p: p["token"]))
        return F.struct(mapped.alias("skills"), unmatched.alias("unmatched"), pairs.alias("pairs"))

    # Bound to one array element, the tokens are resolved once for all three.
    return F.get(F.transform(F.array(pairs), split), 0)


def category_map(skills: list) -> Column:
    """Map skill -> array of all its categories."""
    cats: dict[str, set] = {}
    for s in skills:
        cats.setdefault(s.name, set()).add(s.category)
    if not cats:
        return F.create_map().cast("map<string,array<string>>")
    return F.map_from_arrays(
        F.array(*[F.lit(k) for k in sorted(cats)]),
        F.array(*[F.array(*[F.lit(v) for v in sorted(cats[k])]) for k in sorted(cats)]))


def skill_categories(skill_list: Column, skills: list) -> Column:
    """Sorted distinct categories of a list of canonical skills."""
    cmap = category_map(skills)
    cats = F.flatten(F.transform(skill_list, lambda s: F.coalesce(
        F.element_at(cmap, s), F.array().cast("array<string>"))))
    return F.array_sort(F.array_distinct(cats))


def unmatched_terms(rows: DataFrame, skills: list) -> DataFrame:
    """Unresolved skill tokens with their first raw spelling and row count.

    ``rows`` needs job_ref, scraped_at and skills.  Each row contributes its
    first occurrence of a token, so one hash aggregate per token (combined
    on the map side) gives both the count and the earliest spelling.
    """
    pairs = canonical_skill_field(F.col("skills"), skills)["pairs"]
    parsed = rows.select("job_ref", "scraped_at", pairs.alias("pairs"))
    exploded = parsed.select(
        "job_ref", "scraped_at",
        F.transform("pairs", lambda p: p["token"]).alias("tokens"),
        F.posexplode("pairs").alias("pos", "p"))
    first = exploded.where(
        F.col("p.skill").isNull()
        & (F.array_position("tokens", F.col("p.token")) == F.col("pos") + 1))
    return (first.groupBy(F.col("p.token").alias("token")).agg(
        F.count(F.lit(1)).alias("count"),
        F.min(F.struct("scraped_at", "job_ref", "pos",
                       F.col("p.spelling").alias("spelling")))["spelling"].alias("first_spelling"))
        .select("token", "first_spelling", "count"))
