"""Skill levels: the required level of each posting skill from nearby words."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobsift.functions.text import Prose, contains_any, longest_word, once, prose

# Tokens on each side of a skill's first mention that are searched for a level.
CONTEXT_TOKENS = 6


def _matching_levels(text: Column, levels: list) -> Column:
    """Array of levels whose keyword occurs and none of whose negatives do."""
    hits = []
    for lv in levels:
        hit = contains_any(text, lv.keywords)
        if lv.negative:
            hit = hit & ~contains_any(text, lv.negative)
        hits.append(F.when(hit, F.lit(lv.value)))
    return F.array_compact(F.array(*hits)) if hits else F.array().cast("array<string>")


def skill_levels(title: Column, text: Column | Prose, skills: Column, levels: list) -> Column:
    """Array of (skill, level) for a posting's skills.

    If exactly one level matches the title, every skill gets it; else the
    same test on the description; else each skill takes the first level
    matching within six tokens of its first mention.
    """
    low_title = F.lower(F.coalesce(title, F.lit("")))
    low_text = F.coalesce(prose(text).low, F.lit(""))
    in_title = _matching_levels(low_title, levels)
    own = F.coalesce(skills, F.array().cast("array<string>"))

    def of_all(text: Column) -> Column:
        """The level that holds for all skills, if there is one."""
        only = lambda found: F.when(F.size(found) == 1, F.get(found, 0))
        return F.coalesce(once(in_title, only), once(_matching_levels(text, levels), only))

    def spaced(text: Column) -> Column:
        """Words one space apart; signs count only in names like C++, C# and Node.js."""
        words = F.regexp_replace(F.regexp_replace(text, r"[^a-z\p{L}0-9+#.]+", " "), r"\.+(?= |$)", "")
        return F.concat(F.lit(" "), words, F.lit(" "))

    def near(s: Column, text: Column) -> Column:
        name = F.concat(F.lit(" "), F.lower(s), F.lit(" "))

        def around(at: Column) -> Column:
            before = F.substring_index(F.left(text, at - 1), " ", -CONTEXT_TOKENS)
            after = F.substring_index(F.substr(text, at + F.length(name)), " ", CONTEXT_TOKENS)
            nearby = once(F.concat_ws(" ", before, after), lambda words: _matching_levels(words, levels))
            return F.when(at > 0, F.get(nearby, 0))

        return once(F.position(name, text), around)

    # Text and common level are single elements of arrays, so that they are prepared once and not for every skill;
    # a text is only read for postings with skills, and cut into words only without a common level and with a word
    # of a level keyword, as no skill has a level near it otherwise.
    hints = {longest_word(k) for lv in levels for k in lv.keywords if k}
    hinted = lambda text: F.lit(True) if "" in hints else contains_any(text, sorted(hints))
    texts = F.transform(F.filter(F.array(low_text), lambda _: F.size(own) > 0),
                        lambda text: F.struct(text.alias("text"), of_all(text).alias("whole")))
    ready = F.transform(texts, lambda t: F.struct(
        t["whole"].alias("whole"), F.when(t["whole"].isNull() & hinted(t["text"]), spaced(t["text"])).alias("text")))
    return F.flatten(F.transform(ready, lambda t: F.transform(own, lambda s: F.struct(
        s.alias("skill"), F.coalesce(t["whole"], near(s, t["text"])).alias("level")))))
