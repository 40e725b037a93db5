"""Lexicons: small, ordered rule tables compiled into column expressions.

Row order is priority (lower first).  Lexicons are lookups of fixed size, so
they are collected once (with a size check) and turned into literal maps and
regex branches that run inside whole-stage code generation, with no join or
shuffle against the postings.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsift.functions.text import WordIndex, contains_any, once
from jobsift.runtime import collect_lookup


@dataclass(frozen=True)
class Term:
    kind: str
    value: str
    keywords: tuple
    negative: tuple
    priority: int


@dataclass(frozen=True)
class Skill:
    name: str
    category: str
    aliases: tuple
    strong: tuple
    exclude: tuple
    priority: int


@dataclass(frozen=True)
class Role:
    name: str
    family: str
    keywords: tuple
    aliases: tuple
    strong: tuple
    exclude: tuple
    priority: int


@dataclass
class Lexicons:
    terms: list = field(default_factory=list)
    skills: list = field(default_factory=list)
    roles: list = field(default_factory=list)

    def kind(self, kind: str) -> list:
        """Terms of one kind in priority order."""
        return sorted((t for t in self.terms if t.kind == kind),
                      key=lambda t: (t.priority, t.value))


def _arr(x):
    return tuple(v for v in (x or []) if v is not None)


def load_terms(df: DataFrame) -> list:
    rows = collect_lookup(df.select("kind", "value", "keywords",
                                    "negative_keywords", "priority").distinct())
    return [Term(r.kind, r.value, _arr(r.keywords), _arr(r.negative_keywords),
                 r.priority) for r in rows]


def load_skills(df: DataFrame) -> list:
    rows = collect_lookup(df.select("canonical_skill", "skill_category", "aliases",
                                    "strong_terms", "exclude_terms", "priority").distinct())
    out = [Skill(r.canonical_skill, r.skill_category, _arr(r.aliases),
                 _arr(r.strong_terms), _arr(r.exclude_terms), r.priority) for r in rows]
    return sorted(out, key=lambda s: (s.priority, s.name))


def load_roles(df: DataFrame) -> list:
    rows = collect_lookup(df.select("canonical_role", "role_family", "keywords", "aliases",
                                    "strong_terms", "exclude_terms", "priority").distinct())
    out = [Role(r.canonical_role, r.role_family, _arr(r.keywords), _arr(r.aliases),
                _arr(r.strong_terms), _arr(r.exclude_terms), r.priority) for r in rows]
    return sorted(out, key=lambda s: (s.priority, s.name))


def term_words(terms: list) -> list[str]:
    """All keywords of some terms, negative ones included."""
    return [k for t in terms for k in (*t.keywords, *t.negative)]


def first_match(text: Column, terms: list, whole_words: bool,
                default=None, words: Column | None = None) -> Column:
    """Value of the first term (in priority order) with a keyword in ``text``, whose ``words`` may be known already."""
    if not terms:
        return F.lit(default).cast("string")

    def chain(test):
        expr = None
        for t in terms:
            hit = test(t.keywords)
            if t.negative:
                hit = hit & ~test(t.negative)
            expr = F.when(hit, F.lit(t.value)) if expr is None else expr.when(hit, F.lit(t.value))
        return expr.otherwise(F.lit(default).cast("string")) if default is not None else expr

    if not whole_words:
        return once(text, lambda t: chain(lambda kws: contains_any(t, kws)))
    index = WordIndex(text, term_words(terms), words)
    return index.bind(lambda present: chain(lambda kws: index.has(present, kws)))


def literal_map(pairs) -> Column:
    """Map literal from (key, value) pairs; the first pair for a key wins."""
    seen = {}
    for k, v in pairs:
        if k is not None and k not in seen:
            seen[k] = v
    if not seen:
        return F.create_map().cast("map<string,string>")
    keys = F.array(*[F.lit(k) for k in seen])
    vals = F.array(*[F.lit(v) for v in seen.values()])
    return F.map_from_arrays(keys, vals)
