"""Personal data in whole texts: fixed kinds by pattern, further identifiers by the cues that announce them.

E-mail addresses, IP addresses, payment cards and phone numbers have forms of their own, and so have long keys.
Other identifiers are known by what stands before them (``password=``, ``token: "``). Such cues are learned from the
corpus itself. Long keys are the seeds; a cue gains confidence from the share of its values that are trusted, and a
form of values (the kinds of characters they mix) gains trust from the share of its values that stand behind such cues.
Spark adds up the graph of cues and forms, and the trust at which both agree is solved for. What stands behind a
confident cue is then marked too, whatever its form.
"""

from __future__ import annotations

import re
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.llm.words import characters_before, padded, pieces
from jobsift.runtime import materialize
from jobsift.tables import read_table

KINDS = ("email", "ip", "card", "phone")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A number is tried from its first digit only: a start inside it would end, or fail, at the same place.
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: A sign that ties a value to the word before it; the value runs to the next space or quote.
TIE = re.compile(r"""[:=][ ]?["']?([^\s"']{6,}+)""")
CUE_WORD = re.compile(r"[A-Za-z_][A-Za-z0-9_]+$")
#: Values that are identifiers by their form alone: long hexadecimal keys and cloud access keys.
SEED = re.compile(r"(?<![0-9A-Za-z])(?:[0-9a-f]{32,}|AKIA[0-9A-Z]{16})(?![0-9A-Za-z])")
#: Kinds of characters that make up the form of a value.
MIXES = {"x": re.compile("[a-f]"), "z": re.compile("[g-z]"), "A": re.compile("[A-Z]"), "9": re.compile("[0-9]"),
         "-": re.compile("[^0-9A-Za-z]")}

CUES = pa.list_(pa.struct([("cue", pa.string()), ("form", pa.string()), ("value", pa.int64()),
                           ("start", pa.int64()), ("end", pa.int64()), ("seed", pa.bool_())]))
RESULT = ("n_email long, n_ip long, n_card long, n_phone long, base string, "
          "cues array<struct<cue string, form string, value long, start long, end long, seed boolean>>")

# What is left of trust each time it passes from cues to a form. It decides how small a share of a form's values may
# stand behind seeded cues for the others to be believed: about a quarter.
PASSED_ON = 0.85
# A cue is believed when this share of its values is trusted and so many different values speak for it.
CONFIDENT, SUPPORT = 0.6, 3


def passes_luhn(digits: str) -> bool:
    """Check digit of payment card numbers."""
    double = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (double + sum(map(int, digits[-1::-2]))) % 10 == 0


def emails(text: str) -> list[tuple[int, int]]:
    """Spans of e-mail addresses, leftmost first, in time linear in the text."""
    found, done, at = [], 0, text.find("@")
    while at >= 0:
        reach = 64
        while True:
            before = text[max(done, at - reach): at]
            local = len(before) - len(before.rstrip(LOCAL))
            if local < len(before) or at - reach <= done:
                break
            reach *= 4
        domain = DOMAIN.match(text, at) if local else None
        if domain:
            done = domain.end()
            found.append((at - local, done))
        at = text.find("@", max(done, at + 1))
    return found


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind number, start, end) of all personal data with a form of its own."""
    spans = [(0, a, b) for a, b in emails(text)]
    spans += [(1, *m.span()) for m in IP.finditer(text)
              if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 16:
            digits = m[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and passes_luhn(digits):
                spans.append((2, *m.span()))
    spans += [(3, *m.span()) for m in PHONE.finditer(text) if 8 <= sum(map(str.isdigit, m[0])) <= 15]
    return spans


def keyed_values(text: str) -> list[tuple[int, int, int, str]]:
    """(kind number, start, end, cue) of every value tied to a word, and of every seed without one (empty cue)."""
    found = {}
    for m in TIE.finditer(text):
        cue = CUE_WORD.search(text[max(0, m.start() - 32): m.start()].rstrip(" "))
        value = m[1].rstrip(".,;)")
        if cue and len(value) >= 6:
            found[m.start(1)] = (len(KINDS), m.start(1), m.start(1) + len(value), cue[0].lower() + m[0][0])
    for m in SEED.finditer(text):
        if m.start() not in found or found[m.start()][2] < m.end():
            found[m.start()] = (len(KINDS), *m.span(), "")
    return list(found.values())


def scan_texts(texts: pa.Array) -> pa.Array:
    """One RESULT struct for each text: counts, spans as kind:start:end, and all keyed values."""
    n = len(texts)
    counts, base, cues = np.zeros((len(KINDS), n), np.int64), [""] * n, [[]] * n
    for first, data, offsets in pieces(texts):
        data, offsets = padded(data, offsets, 1, 10)
        text = data.tobytes().decode("latin-1")  # one character for each byte; all patterns are ASCII
        hits: dict[int, list] = {}
        for span in [*base_spans(text), *keyed_values(text)]:
            hits.setdefault(int(np.searchsorted(offsets, span[1], "right")) - 1, []).append(span)
        for i, own in hits.items():
            own.sort()
            places = sorted({p for s in own for p in s[1:3]})
            there = dict(zip(places, characters_before(data[offsets[i]:], [p - int(offsets[i]) for p in places])))
            fixed = [s for s in own if s[0] < len(KINDS)]
            for s in fixed:
                counts[s[0], first + i] += 1
            base[first + i] = ",".join(f"{KINDS[s[0]]}:{there[s[1]]}:{there[s[2]]}" for s in fixed)
            cues[first + i] = [
                {"cue": s[3], "form": "".join(k for k, mix in MIXES.items() if mix.search(text, s[1], s[2])),
                 "value": zlib.crc32(text[s[1]: s[2]].encode("latin-1")), "start": there[s[1]], "end": there[s[2]],
                 "seed": SEED.fullmatch(text, s[1], s[2]) is not None}
                for s in own[len(fixed):] if not any(t[1] < s[2] and s[1] < t[2] for t in fixed)]
    return pa.StructArray.from_arrays(
        [*map(pa.array, counts), pa.array(base, pa.string()), pa.array(cues, CUES)],
        ["n_email", "n_ip", "n_card", "n_phone", "base", "cues"])


def form_trust(edges: DataFrame) -> list[tuple[str, float]]:
    """Trust in each form: the mean score of the cues before its values, less what is lost in passing it on.

    ``edges`` has columns cue, form, n (distinct values) and seeds. Scores depend on the trust in forms in turn. There
    are few forms, so Spark adds up how much of each form's trust comes from each other form, and the equations are
    solved exactly. A few odd values behind a good cue thus weigh as little as their share of the form.
    """
    cues = edges.groupBy("cue").agg(
        F.sum("n").alias("values"), F.sum("seeds").alias("sure"),
        F.collect_list(F.struct("form", "n", (F.col("n") - F.col("seeds")).alias("open"))).alias("own"))
    # What is certain stands beside the forms as a source of its own, without a name.
    certain = F.struct(F.lit(None).cast("string").alias("form"), F.lit(0).cast("long").alias("n"),
                       F.col("sure").alias("open"))
    rows = (cues.select("values", F.explode("own").alias("e"), F.concat("own", F.array(certain)).alias("sources"))
            .select("values", "e.form", "e.n", F.explode("sources").alias("s"))
            .groupBy("form", F.col("s.form").alias("source"))
            .agg(F.sum(F.col("n") * F.col("s.open") / F.col("values")).alias("w")).collect())
    forms = sorted({r.form for r in rows})
    place = {form: i for i, form in enumerate([*forms, None])}
    weights = np.zeros((len(forms), len(forms) + 1))
    for r in rows:
        weights[place[r.form], place[r.source]] = r.w
    weights *= PASSED_ON / weights.sum(axis=1, keepdims=True)
    trust = np.linalg.solve(np.eye(len(forms)) - weights[:, :-1], weights[:, -1])
    return list(zip(forms, trust.tolist()))


def confident_cues(found: DataFrame) -> DataFrame:
    """Cues (column ``cue``) that announce identifiers, scored on the graph of cues and the forms of their values.

    ``found`` has columns cue, form, value and seed, one row for each place; how often a value repeats does not
    matter. A cue's score is the mean trust of its values: a seed is trusted fully, any other value as its form is.
    """
    edges = materialize(
        found.where("cue != ''").groupBy("cue", "form", "value").agg(F.max(F.col("seed").cast("int")).alias("s"))
        .groupBy("cue", "form").agg(F.count("*").alias("n"), F.sum("s").alias("seeds")))
    trust = found.sparkSession.createDataFrame(form_trust(edges), "form string, trust double")
    return (edges.join(F.broadcast(trust), "form").groupBy("cue").agg(
        (F.sum(F.col("seeds") + (F.col("n") - F.col("seeds")) * F.col("trust")) / F.sum("n")).alias("score"),
        F.sum("n").alias("values"))
        .where((F.col("score") >= CONFIDENT) & (F.col("values") >= SUPPORT)).select("cue"))


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Personal data of every row: id, counts by kind, ``base`` and ``more``, both lists of kind:start:end.

    ``base`` holds the four fixed kinds, ``more`` (kind ``keyed``) seeds and what confident cues announce.
    Places are code points, the end exclusive. Null and empty texts hold nothing; repeated rows are kept apart.
    """
    @F.arrow_udf(RESULT)
    def scan(texts: pa.Array) -> pa.Array:
        return scan_texts(texts)

    # Written once: the graph and the final result both read it, and the texts are scanned a single time.
    found = materialize(docs.select(F.col(id_column).alias("id"), scan(F.col(text_column)).alias("found"))
                        .select("id", "found.*", F.monotonically_increasing_id().alias("row")))
    places = found.select("row", F.explode("cues").alias("c")).select("row", "c.*")
    believed = confident_cues(places).withColumn("believed", F.lit(True))
    more = (places.join(believed, "cue", "left").where("believed OR seed").groupBy("row").agg(F.array_join(F.transform(
        F.array_sort(F.collect_set(F.struct("start", "end"))),
        lambda s: F.concat_ws(":", F.lit("keyed"), s["start"], s["end"])), ",").alias("more")))
    return found.join(more, "row", "left").select(
        F.col("id").alias(id_column), *(f"n_{k}" for k in KINDS), "base", F.coalesce("more", F.lit("")).alias("more"))


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data of every document, with a digest of the spans whose form is fixed."""
    found = find_personal_data(read_table(spark, sf_dir, "documents"))
    filled: list[Column] = [F.when(F.col(c) != "", F.col(c)) for c in ("base", "more")]
    return found.select("doc_id", *(f"n_{k}" for k in KINDS), F.sha2("base", 256).alias("base_sha256"),
                        F.concat_ws(",", *filled).alias("spans"))
