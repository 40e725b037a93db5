"""Column normalizers for raw posting fields.

Each returns plain Column expressions; ANSI mode is on, so every parse goes
through a ``try_`` function and dirty input becomes NULL instead of an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobsift.functions.lexicon import literal_map
from jobsift.functions.text import try_cast, SENTINELS, col, collapse, null_if_sentinel, strip

# Ordered date formats tried after the spreadsheet-serial and bare-year rules;
# month-first where the day/month order is ambiguous.
DATE_FORMATS = (
    "yyyy-MM-dd",
    "M/d/yyyy H:mm",
    "M/d/yyyy",
    "yyyy-MM-dd'T'HH:mm:ss'Z'",
    "yyyy-MM-dd HH:mm:ss",
    "d MMM yyyy",
)


def posted_on(c) -> Column:
    """Parse mixed posting-date text to a date (NULL when nothing fits)."""
    t = strip(col(c))
    serial = F.date_add(F.lit("1899-12-30").cast("date"), try_cast(t, "int"))
    year = F.try_to_date(F.concat(t, F.lit("-01-01")), "yyyy-MM-dd")
    parsed = [F.to_date(F.try_to_timestamp(t, F.lit(fmt))) for fmt in DATE_FORMATS]
    return (F.when(t.rlike(r"^[0-9]{5}$"), serial)
            .when(t.rlike(r"^[0-9]{4}$"), year)
            .otherwise(F.coalesce(*parsed)))


# Raw remote-option labels and their work mode.
WORK_MODES = {
    "onsite": "Onsite", "on-site": "Onsite", "0": "Onsite", "false": "Onsite",
    "hybrid": "Hybrid", "50": "Hybrid",
    "remote": "Remote", "100": "Remote", "true": "Remote",
}
_LOWER_SENTINELS = ("na", "nan", "_na_", "")


def work_mode(c) -> tuple[Column, Column]:
    """(work_mode, status) from a raw remote-option label."""
    t = F.lower(strip(col(c)))
    mapped = F.element_at(literal_map(WORK_MODES.items()), t)
    missing = t.isNull() | t.isin(*_LOWER_SENTINELS)
    mode = F.when(~missing, mapped)
    status = (F.when(missing, "missing").when(mapped.isNull(), "invalid")
              .otherwise("ok"))
    return mode, status


def currency(c, currency_terms: list) -> Column:
    """Known currency code from raw text (code, symbol or word); else NULL."""
    codes = sorted({t.value for t in currency_terms})
    by_keyword = []
    for t in sorted(currency_terms, key=lambda t: (t.priority, t.value)):
        by_keyword.extend((k, t.value) for k in t.keywords)
    t = strip(col(c))
    valid = F.when((t != "") & ~t.isin(*SENTINELS), t)
    up = F.upper(valid)
    return (F.when(up.isin(*codes), up)
            .otherwise(F.element_at(literal_map(by_keyword), F.lower(valid))))


def _employment_fold(c) -> Column:
    return collapse(F.regexp_replace(F.lower(col(c)), r"[-_]", " "))


def employment(c, employment_terms: list) -> tuple[Column, Column]:
    """(employment_norm, status): canonical value, folded keyword, or invalid."""
    values = sorted({t.value for t in employment_terms})
    pairs = []
    for t in sorted(employment_terms, key=lambda t: (t.priority, t.value)):
        for k in t.keywords:
            folded = " ".join(k.lower().replace("-", " ").replace("_", " ").split())
            pairs.append((folded, t.value))
    t = strip(col(c))
    missing = t.isNull() | (t == "") | t.isin(*SENTINELS)
    norm = F.when(t.isin(*values), t).otherwise(
        F.element_at(literal_map(pairs), _employment_fold(t)))
    norm = F.when(~missing, norm)
    status = F.when(missing, "missing").when(norm.isNull(), "invalid").otherwise("ok")
    return norm, status


SIZE_BUCKETS = ("Startup", "Small", "Medium", "Large", "Enterprise")


def size_from_headcount(n: Column) -> Column:
    """Company-size bucket of a head count."""
    return (F.when(n < 10, "Startup").when(n < 50, "Small").when(n < 250, "Medium")
            .when(n < 1000, "Large").when(n.isNotNull(), "Enterprise"))


def company_size(c) -> tuple[Column, Column]:
    """(size_bucket, status) from raw company-size text."""
    t = strip(col(c))
    missing = t.isNull() | (t == "") | t.isin(*SENTINELS)
    lower_map = literal_map((b.lower(), b) for b in SIZE_BUCKETS)
    named = F.element_at(lower_map, F.lower(t))
    nums = F.regexp_extract_all(F.regexp_replace(t, ",", ""), F.lit(r"([0-9]+(?:\.[0-9]+)?)([kK]?)"), 0)
    values = F.transform(nums, lambda x: F.when(
        F.lower(x).endswith("k"),
        try_cast(F.regexp_replace(x, "[kK]$", ""), "double") * 1000)
        .otherwise(try_cast(x, "double")))
    biggest = F.array_max(values)
    bucket = F.when(~missing, F.coalesce(named, size_from_headcount(biggest)))
    status = F.when(missing, "missing").when(bucket.isNull(), "invalid").otherwise("ok")
    return bucket, status


# Experience-level codes and the years they stand for.
EXPERIENCE_CODES = {"EN": 0, "MI": 2, "SE": 5, "EX": 8}


def exp_years(c) -> Column:
    """Years of experience from a level code or the first run of digits."""
    t = F.upper(strip(col(c)))
    code = F.element_at(F.create_map(*[x for k, v in EXPERIENCE_CODES.items()
                                       for x in (F.lit(k), F.lit(v))]), t)
    digits = F.regexp_extract(t, r"([0-9]+)", 1)
    num = try_cast(F.when(digits != "", digits), "int")
    valid = (t != "") & ~t.isin(*[s.upper() for s in SENTINELS])
    return F.when(valid, F.coalesce(code, num)).cast("int")


def salary_range(c) -> tuple[Column, Column]:
    """(min, max) amounts from free salary text, scaling K and M suffixes."""
    t = F.regexp_replace(col(c), ",", "")
    nums = F.regexp_extract_all(t, F.lit(r"[0-9]+(?:\.[0-9]+)?[kKmM]?"), 0)
    values = F.transform(nums, lambda x: try_cast(
        try_cast(F.regexp_replace(x, "[kKmM]$", ""), "double")
        * F.when(F.lower(x).endswith("k"), 1000).when(F.lower(x).endswith("m"), 1000000)
        .otherwise(1), "bigint"))
    first = F.get(values, 0)
    second = F.coalesce(F.get(values, 1), first)
    return first, second


def local_salary(c) -> tuple[Column, Column, Column]:
    """(min, max, currency) from local-board pay text using the million unit word."""
    raw = col(c)
    t = F.regexp_replace(raw, r"(?<=[0-9])[.,](?=[0-9])", "")
    low = F.lower(t)
    has_unit = F.contains(low, F.lit("triệu"))
    rng = F.regexp_extract(t, r"([0-9]+)\s*[-–]\s*([0-9]+)", 0)
    a = try_cast(F.regexp_extract(t, r"([0-9]+)\s*[-–]\s*([0-9]+)", 1), "bigint")
    b = try_cast(F.regexp_extract(t, r"([0-9]+)\s*[-–]\s*([0-9]+)", 2), "bigint")
    nums = F.transform(F.regexp_extract_all(t, F.lit(r"[0-9]+"), 0),
                       lambda x: try_cast(x, "bigint"))
    n1 = F.get(nums, 0)
    n2 = F.coalesce(F.get(nums, 1), n1)
    million = F.lit(1000000)
    is_range = (rng != "") & has_unit
    one_unit = has_unit & (F.size(nums) == 1)
    lo = (F.when(is_range, F.try_multiply(a, million))
          .when(one_unit, F.try_multiply(n1, million)).otherwise(n1))
    hi = (F.when(is_range, F.try_multiply(b, million))
          .when(one_unit, F.try_multiply(n1, million)).otherwise(n2))
    cur = (F.when(is_range | one_unit, "VND")
           .when(F.contains(low, F.lit("$")) | F.contains(low, F.lit("usd")), "USD")
           .when(F.contains(low, F.lit("vnd")) | F.contains(low, F.lit("đ")), "VND"))
    return lo, hi, cur


def null_text(c, keep_na: bool = False) -> Column:
    """Trimmed text, NULL when empty or a null word (``NA`` kept on request)."""
    from jobsift.functions.text import NULL_WORDS
    words = tuple(w for w in NULL_WORDS if not (keep_na and w == "NA"))
    return null_if_sentinel(c, words)
