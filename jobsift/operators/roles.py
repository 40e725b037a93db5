"""Role standardization: free job titles to canonical roles in three tiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobsift.functions.text import fold_key_py, strip, strip_accents

# Second tier: words that put a title in data work, and what a core word then stands for (the first one counts).
DATA_CONTEXT = ("data", "analytics", "analysis", "machine", "learning", "ai", "platform", "warehouse", "modeling",
                "modelling")
CORE_WORDS = {"architect": "Data Architect", "steward": "Data Manager", "modeler": "Data Architect",
              "modeller": "Data Architect"}
# Third tier: leadership words in English and French, and words of jobs that only handle data or buildings.
LEADERSHIP = ("officer", "director", "directeur", "responsable", "chief", "head", "lead")
NOT_LEADERSHIP = ("technician", "center", "centre", "facilities", "entry", "clerk", "assistant", "collector", "survey",
                  "security", "shift", "hvac", "electrical")
AI_WORDS = ("ai", "ia")


def fold_title(c: Column) -> Column:
    """Lower case without accents; all but letters become spaces; collapsed and padded by one space."""
    words = strip(F.regexp_replace(F.lower(strip_accents(c)), r"[^\p{L}]+", " "))
    return F.concat(F.lit(" "), words, F.lit(" "))


def _fold_term(term: str) -> str:
    letters = "".join(ch if ch.isalpha() else " " for ch in term)
    return fold_key_py(letters).lower()


def _says(title: Column, terms) -> Column:
    """Whether a folded title holds one of the terms as whole words."""
    found = F.lit(False)
    for term in sorted({_fold_term(t) for t in terms} - {""}):
        found = found | F.contains(title, F.lit(f" {term} "))
    return found


def standardize_title(title: Column, roles: list) -> dict:
    """roles (sorted array), tier (1, 2, 3 or NULL) and status for a title.

    Tier 1: every role whose name, keyword, alias or strong term is in the title, unless one of its exclude terms is.
    Tier 2: a core word such as "steward" in a title about data. Tier 3: "data" with a leadership word gives Data
    Manager, or Data Lead when the title also says AI.
    """
    none = F.array().cast("array<string>")

    def rules(t: Column) -> Column:
        named = [F.when(_says(t, [r.name, *r.keywords, *r.aliases, *r.strong]) & ~_says(t, r.exclude), F.lit(r.name))
                 for r in roles]
        first = F.array_sort(F.array_distinct(F.array_compact(F.array(*named)))) if named else none
        in_context = _says(t, DATA_CONTEXT)
        second = F.coalesce(*(F.when(in_context & _says(t, [word]), F.lit(role)) for word, role in CORE_WORDS.items()))
        leads = _says(t, ["data"]) & _says(t, LEADERSHIP) & ~_says(t, NOT_LEADERSHIP)
        third = F.when(leads, F.when(_says(t, AI_WORDS), "Data Lead").otherwise("Data Manager"))
        return F.struct(first.alias("first"), second.alias("second"), third.alias("third"))

    # Bound to one array element, the title is folded once however many terms are looked for.
    found = F.get(F.transform(F.array(fold_title(title)), rules), 0)
    tier = F.when(F.size(found["first"]) > 0, 1).when(found["second"].isNotNull(), 2).when(found["third"].isNotNull(), 3)
    names = F.when(tier == 1, found["first"]).when(
        tier.isNotNull(), F.array(F.coalesce(found["second"], found["third"]))).otherwise(none)
    return {"roles": names, "tier": tier,
            "status": F.when(title.isNull(), "missing").when(tier.isNull(), "unmatched").otherwise("ok")}
