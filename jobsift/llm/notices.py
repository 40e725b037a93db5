"""Licence notices in whole texts, found even where they were edited a little.

A short notice with at most k edits, cut into k + 1 parts, still contains one of the parts unchanged. So the parts
(seeds) of all notices are looked up at once, and only around their hits does a bounded-error match verify the
notice and count its edits. The words that name the licence have a small budget of their own, so that a neighbouring
licence is not taken for a misspelt one. Apart from that, three fixed phrases are counted word by word.
"""

from __future__ import annotations

import re
from collections import defaultdict
from functools import cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.llm.words import ALPHANUMERIC, LOWER, characters_before, padded, pieces, word_spans
from jobsift.tables import read_table

#: Phrases that are counted wherever their words stand side by side, and their labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

#: Short notices in lower-case words, and their labels.
NOTICES = {
    "licensed under the apache license version 2 0": "apache-2.0",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "licensed under the gnu general public license": "gpl",
    "licensed under the gnu lesser general public license": "lgpl",
    "subject to the terms of the mozilla public license": "mpl",
    "licensed under cc by nc": "cc-by-nc",
    "licensed under a creative commons attribution": "cc-by",
    "dedicated to the public domain": "public-domain",
    "all rights reserved": "reserved",
}
# One edit is allowed for this many characters of a notice.
CHARACTERS_PER_EDIT = 9

#: Words of the notices that tell one licence from another. One edit is allowed for three characters of a name.
NAMES = ("apache", "2 0", "mit", "general", "lesser", "mozilla", "nc", "attribution")
CHARACTERS_PER_NAME_EDIT = 3
#: Names of other licences that lie within the edits of a name.
OTHER_NAMES = {"nd"}

RESULT = ("n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
          "score double, spans array<struct<label string, start long, end long, edits int>>")


@cache
def search_tools() -> tuple[re.Pattern, ahocorasick.Automaton, dict[str, regex.Pattern]]:
    """The phrase pattern, the automaton of all seeds and a bounded-error pattern for each notice."""
    edge = r"(?<![^ \n]){}(?![^ \n])"
    phrases = re.compile(edge.format("(" + "|".join(PHRASES) + ")"))
    seeds, patterns = defaultdict(list), {}
    for notice in NOTICES:
        edits = len(notice) // CHARACTERS_PER_EDIT
        marked = re.sub(rf"\b(?:{'|'.join(NAMES)})\b", r"(\g<0>)", notice)
        patterns[notice] = regex.compile("(?b)" + edge.format(f"(?:{marked}){{e<={edits}}}"))
        cuts = [len(notice) * k // (edits + 1) for k in range(edits + 2)]
        for a, b in zip(cuts, cuts[1:]):
            seeds[notice[a:b]].append((notice, a, edits))
    automaton = ahocorasick.Automaton()
    for seed, places in seeds.items():
        automaton.add_word(seed, (len(seed), places))
    automaton.make_automaton()
    return phrases, automaton, patterns


def is_name(words: str, name: str) -> bool:
    """True if ``words`` are the name, perhaps misspelt, and not the name or version of another licence."""
    if name[0].isdigit():
        digits = set(re.findall("[0-9]", words))
        return bool(digits) and digits <= set(name)
    edits = max(1, len(name) // CHARACTERS_PER_NAME_EDIT)
    return words not in OTHER_NAMES and regex.fullmatch(f"(?:{name}){{e<={edits}}}", words) is not None


def names_licence(hit: regex.Match, notice: str) -> bool:
    """True if every name in the notice stands in the match too."""
    names = re.findall(rf"\b(?:{'|'.join(NAMES)})\b", notice)
    for group, name in enumerate(names, 1):
        if f" {name} " in f" {hit[0]} ":
            continue
        # Whole words are compared, because edits may move the borders of the name into a word.
        start, end = (place - hit.start() for place in hit.span(group))
        start = hit[0].rfind(" ", 0, start + (hit[0][start: start + 1] == " ")) + 1
        end = hit[0].find(" ", max(start, end - (hit[0][end - 1: end] == " ")))
        words = hit[0][start: end if end >= 0 else None]
        # A name that has grown together with the word beside it is only seen at its own place.
        joined = not name[0].isdigit() and words not in OTHER_NAMES and is_name(hit[group], name)
        if not joined and not is_name(words, name):
            return False
    return True


def notice_matches(plain: str) -> list[tuple[str, int, int, int]]:
    """(notice, start, end, edits) of every notice in lower-case text whose words are one space apart.

    Texts in ``plain`` are kept apart by line feeds. Matches of one notice do not overlap.
    """
    _, automaton, patterns = search_tools()
    found, done = [], defaultdict(int)
    for last, (length, places) in automaton.iter(plain):
        for notice, offset, edits in places:
            begin = last + 1 - length - offset
            low = max(begin - edits, done[notice])
            if begin + len(notice) <= done[notice]:
                continue
            # One more character on either side lets the pattern see that words begin and end there.
            hit = patterns[notice].search(plain, max(0, low), begin + len(notice) + edits + 1)
            if hit and "\n" not in hit[0].strip("\n ") and names_licence(hit, notice):
                found.append((notice, hit.start(), hit.end(), sum(hit.fuzzy_counts)))
                done[notice] = hit.end()
    return found


def scan_texts(texts: pa.Array) -> pa.Array:
    """One RESULT struct for each text; null counts as empty."""
    phrases, _, _ = search_tools()
    n_words = np.zeros(len(texts), np.int64)
    based, spans = defaultdict(list), defaultdict(list)
    for first, data, offsets in pieces(texts):
        data, offsets = padded(data, offsets, 1, 10)
        lower = LOWER[data]
        starts, _, at = word_spans(lower, offsets, ALPHANUMERIC)
        n_words[first: first + len(at) - 1] = np.diff(at)
        # White space and signs between two words become one space; ``kept`` leads back to the bytes.
        word = ALPHANUMERIC[lower]
        lower[~word] = 32
        lower[offsets[1:] - 1] = 10
        keep = word.copy()
        keep[1:] |= word[:-1]
        keep[offsets[1:] - 1] = True
        kept = np.flatnonzero(keep)
        plain = lower[kept].tobytes().decode("latin-1")
        for hit in phrases.finditer(plain):
            place = kept[hit.start()]
            text = int(np.searchsorted(offsets, place, "right")) - 1
            based[first + text].append((int(np.searchsorted(starts, place) - at[text]), PHRASES[hit[1]]))
        for notice, begin, end, edits in notice_matches(plain):
            text = int(np.searchsorted(offsets, kept[begin], "right")) - 1
            own = data[offsets[text]: offsets[text + 1] - 1]
            a, b = characters_before(own, [int(kept[begin] - offsets[text]),
                                           int(kept[end - 1] + 1 - offsets[text])])
            spans[first + text].append((NOTICES[notice], a, b, edits, 1 - edits / len(notice)))
    rows = []
    for i, n in enumerate(n_words.tolist()):
        if i not in based and i not in spans:
            rows.append((n, 0, None, None, "", "", 0.0, []))
            continue
        places, notices = based.get(i, []), sorted(spans.get(i, []))
        base = {label for _, label in places}
        rows.append((n, len(places), min(places)[0] if places else None, max(places)[0] if places else None,
                     ",".join(sorted(base)), ",".join(sorted(base | {s[0] for s in notices})),
                     1.0 if places else max(s[4] for s in notices),
                     [dict(label=s[0], start=s[1], end=s[2], edits=s[3]) for s in notices]))
    columns = list(zip(*rows)) or [[]] * 8
    span = pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("edits", pa.int32())])
    kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64(), pa.list_(span)]
    names = [part.split()[0] for part in RESULT.split(", ", 7)]
    return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def licence_scan(text: Column) -> Column:
    """Scan a text column; see RESULT for the fields."""
    @F.arrow_udf(RESULT)
    def scan(texts: pa.Array) -> pa.Array:
        return scan_texts(texts)

    return scan(text)


def document_licences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence phrases and notices of every document, with the spans of the notices."""
    docs = read_table(spark, sf_dir, "documents")
    return docs.select("doc_id", licence_scan(F.col("text")).alias("found")).select("doc_id", "found.*")
