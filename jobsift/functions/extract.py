"""Signals extracted from free posting text with built-in string and regex functions."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobsift.functions.text import Prose, contains_any, known_words, once, prose, try_cast

from jobsift.functions.lexicon import Lexicons, first_match, literal_map, term_words
from jobsift.functions.normalize import EXPERIENCE_CODES, size_from_headcount


def education(text: Column | Prose, lex: Lexicons) -> Column:
    """First education level in priority order with a keyword substring."""
    return first_match(prose(text).low, lex.kind("education"), whole_words=False)


def industry(text: Column | Prose, lex: Lexicons) -> Column:
    """First industry in priority order with a keyword substring."""
    return first_match(prose(text).low, lex.kind("industry"), whole_words=False)


def employment_type(title: Column, text: Column | Prose, lex: Lexicons, default: str | None = "Full-time") -> Column:
    """Employment type from title and description as whole words, else ``default``."""
    terms, text = lex.kind("employment_type"), prose(text)
    low_title = F.lower(F.coalesce(title, F.lit("")))
    joined = F.concat_ws(" ", low_title, F.coalesce(text.low, F.lit("")))
    words = None
    if text.words is not None:
        words = F.concat(known_words(low_title, term_words(terms)), F.coalesce(text.words, F.array()))
    return first_match(joined, terms, whole_words=True, default=default, words=words)


def job_level(title: Column, text: Column | Prose, lex: Lexicons) -> Column:
    """Job level from the title, else the description (whole words)."""
    terms, text = lex.kind("job_level"), prose(text)
    return F.coalesce(first_match(F.lower(title), terms, whole_words=True),
                      first_match(text.low, terms, whole_words=True, words=text.words))


def remote(text: Column | Prose, lex: Lexicons) -> Column:
    """'Remote' when a remote phrase occurs in the description, else NULL."""
    phrases = [k for t in lex.kind("remote") if t.value == "Remote" for k in t.keywords]
    return F.when(contains_any(prose(text).low, phrases), F.lit("Remote"))


# Words that make an amount near a currency token read as pay, and words
# that mark it as funding, revenue or a benefit instead.
PAY_WORDS = ("salary", "pay", "compensation", "per year", "per annum", "annual", "annually",
             "a year", "/yr", "per month", "monthly", "per hour", "hourly", "base", "range",
             "wage", "ctc", "earn", "package", "lpa")
NOT_PAY_WORDS = ("raised", "funding", "series", "valuation", "revenue", "investment",
                 "invested", "budget", "benefit", "bonus", "stipend", "allowance",
                 "reimburse", "grant", "fund", "sales of", "turnover")


# Characters on either side of a hit that are searched for words about it.
CONTEXT_CHARS = 40
# What an amount is when it is followed by such a word at once, as in "$5,000 signing bonus".
NOT_PAY_AFTER = r"^\s*(?:(?!plus|and|with)[\p{L}-]+\s+)?(?:bonus|benefit|stipend|allowance|budget|funding|investment|revenue|grant)"


def _hits_in_context(low: Column, pattern: str, sign: str) -> Column:
    """All matches with the text ``before`` and ``after`` each, as an array of structs.

    Piece i of the split text ends where match i begins, and piece i + 1 begins where it ends, so neighbouring
    matches never count as context of each other.  ``sign`` matches in every text that ``pattern`` matches in.  It
    begins with a digit, so it passes over prose quickly, and only texts with the sign are searched for matches.
    """
    texts = F.filter(F.array(low), lambda t: t.rlike(sign))
    found = F.transform(texts, lambda t: F.struct(t.alias("text"), F.regexp_extract_all(t, F.lit(pattern), 0).alias("m")))
    searched = F.transform(F.filter(found, lambda s: F.size(s["m"]) > 0),
                           lambda s: F.struct(F.split(s["text"], pattern).alias("p"), s["m"].alias("m")))
    return F.flatten(F.transform(searched, lambda s: F.transform(s["m"], lambda m, i: F.struct(
        m.alias("match"), F.right(F.get(s["p"], i), F.lit(CONTEXT_CHARS)).alias("before"),
        F.left(F.get(s["p"], i + 1), F.lit(CONTEXT_CHARS)).alias("after")))))


def _amount(x: Column) -> Column:
    digits = F.regexp_replace(x, r"[,.\s]", "")
    scale = F.when(F.lower(x).rlike(r"k\s*$"), 1000).otherwise(1)
    return F.try_multiply(try_cast(F.regexp_replace(digits, "[kK]$", ""), "double"), scale)


def salary_from_text(text: Column | Prose, lex: Lexicons) -> Column:
    """Struct of min_salary, max_salary and currency from prose near currency tokens.

    A hit is an amount or a range with a currency token before or behind it.  It counts when a pay word stands
    within 40 characters on either side, no funding or benefit word before it and none right behind it.  Amounts are
    read with ``,`` and ``.`` as thousands marks and ``k`` as thousands; amounts under 100 are ignored.  The first
    accepted hit gives the bounds; its token gives the currency.
    """
    pairs = []
    for t in lex.kind("currency"):
        pairs.append((t.value.lower(), t.value))
        pairs.extend((k.lower(), t.value) for k in t.keywords)
    tokens = sorted({k for k, _ in pairs}, key=lambda s: (-len(s), s))
    tok = "|".join(re.escape(t) for t in tokens)
    amount = r"[0-9][0-9,.]*(?:\s?[kK](?![\p{L}]))?"
    to = r"\s*(?:-|–|to)\s*"
    pat = (rf"(?<![\p{{L}}])({tok})\s?({amount})(?:{to}(?:{tok})?\s?({amount}))?"
           rf"|(?<![0-9,.])({amount})\s?(?:(?:{tok})?{to}({amount})\s?)?({tok})(?![\p{{L}}])")
    sign = rf"[0-9](?:(?<=(?:{tok})\s?[0-9])|[0-9,.]*(?:\s?k)?\s?(?:{tok}))"
    part = lambda h, i, j: F.concat(*[F.regexp_extract(h["match"], pat, k) for k in (i, j)])
    hits = F.transform(_hits_in_context(prose(text).low, pat, sign), lambda h: F.struct(
        h["before"].alias("before"), h["after"].alias("after"),
        part(h, 1, 6).alias("t"), part(h, 2, 4).alias("a"), part(h, 3, 5).alias("b")))
    pay_re = "|".join(re.escape(w) for w in PAY_WORDS)
    not_re = "|".join(re.escape(w) for w in NOT_PAY_WORDS)
    good = F.filter(hits, lambda h: (h["before"].rlike(pay_re) | h["after"].rlike(pay_re))
                    & ~h["before"].rlike(not_re) & ~h["after"].rlike(NOT_PAY_AFTER) & (_amount(h["a"]) >= 100))
    currencies = literal_map(pairs)

    def bounds(h: Column) -> Column:
        a = _amount(h["a"])
        b = F.coalesce(F.when(h["b"] != "", _amount(h["b"])), a)
        return F.struct(F.least(a, b).alias("min_salary"), F.greatest(a, b).alias("max_salary"),
                        F.element_at(currencies, h["t"]).alias("currency"))

    return F.get(F.transform(F.slice(good, 1, 1), bounds), 0)


# Phrases that talk about the company's age rather than the candidate.
COMPANY_AGE_WORDS = ("founded", "established", "in business", "company has", "we have been",
                     "for over", "history", "since", "anniversary", "old company")
MAX_EXPERIENCE_YEARS = 20
# A level code in capitals beside the word that it belongs to: "experience level: SE", "MI seniority".
LEVEL_CODE = (r"(?i:\b(?:experience|seniority|level))[^\p{L}\p{N}]{1,3}(?:(?i:level|code|is)[^\p{L}\p{N}]{1,3})?"
              r"(EN|MI|SE|EX)(?![\p{L}\p{N}-])"
              r"|(?<![\p{L}\p{N}-])(EN|MI|SE|EX)[^\p{L}\p{N}]{1,2}(?i:(?:level|seniority|experience)\b)")
# Such a code standing alone, whatever is beside it.
CODE_ALONE = r"[EMS][NIEX](?<![\p{L}\p{N}]..)(?![\p{L}\p{N}])"


def experience_years(text: Column | Prose) -> Column:
    """Years of a level code, else the smallest 'N years' figure in experience talk, skipping company-age phrases.

    Without a code the text must mention experience.  Figures above 20 are dropped.
    """
    text, low = prose(text).text, prose(text).low
    code = F.concat(F.regexp_extract(text, LEVEL_CODE, 1), F.regexp_extract(text, LEVEL_CODE, 2))
    by_code = F.when(text.rlike(CODE_ALONE), F.element_at(literal_map(EXPERIENCE_CODES.items()), code))
    # It begins with a digit and looks behind from there, since looking behind at every character takes far longer.
    pat = (r"([0-9](?<![0-9][0-9])[0-9]?)\s*\+?\s*(?:(?:-|–|to)\s*[0-9]{1,2}\s*\+?\s*)?"
           r"(?:years?|yrs?)(?![\p{L}])")
    hits = _hits_in_context(low, pat, r"[0-9]\s*\+?\s*y(?:ea)?r")
    age_re = "|".join(re.escape(w) for w in COMPANY_AGE_WORDS)
    age_after = r"^\s*(?:in business|of history|in the market|old\b|ago\b|anniversary)"
    vals = F.transform(F.filter(hits, lambda h: ~h["before"].rlike(age_re) & ~h["after"].rlike(age_after)),
                       lambda h: try_cast(F.regexp_extract(h["match"], pat, 1), "int"))
    has_word = low.rlike(r"exp(?:erience|\b|érience|eriencia)|kinh nghiệm")
    best = once(F.array_min(vals), lambda years: F.when((years <= MAX_EXPERIENCE_YEARS) & has_word, years))
    return F.coalesce(by_code, best).cast("int")


# Verbs whose people are not on the payroll: "we serve over 500 people".
NOT_STAFF = (r"(?:serv|help|reach|support|train|teach|connect|insur|feed)\w*\s+(?:to\s+)?"
             r"(?:over|more than|about|around|some|nearly|up to)?\s*$")


def company_size(text: Column | Prose, lex: Lexicons) -> Column:
    """Company-size bucket from a head-count phrase, else size keywords."""
    low = prose(text).low
    people = r"(?:employees|staff|people|persons?|team members|colleagues|headcount)"
    pat = (r"(?:headcount|workforce|team|company|staff) (?:of|is) (?:over |about |more than )?[0-9][0-9,]*"
           r"|(?<![0-9,.])[0-9][0-9,]*\s*(?:\+|(?:-|–|to)\s*[0-9][0-9,]*)?[\s-]*" + people)
    sign = r"[0-9](?:(?<=(?:of|is|over|about|than) [0-9])|[0-9,]*\s*\+?[\s-]*" + people + ")"
    hits = F.filter(_hits_in_context(low, pat, sign), lambda h: ~h["before"].rlike(NOT_STAFF))
    nums = F.transform(F.regexp_extract_all(F.get(hits, 0)["match"], F.lit(r"[0-9][0-9,]*"), 0),
                       lambda x: try_cast(F.regexp_replace(x, ",", ""), "double"))
    return F.coalesce(once(F.array_max(nums), size_from_headcount),
                      first_match(low, lex.kind("company_size"), whole_words=False))
