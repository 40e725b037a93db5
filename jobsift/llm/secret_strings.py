"""Secrets in whole texts: passwords, keys and tokens by their form, other random strings by how badly they compress.

The vocabulary of a tokenizer holds what people write often. Words and names therefore take few tokens, while a random
string takes about one for every two characters. A long string that mixes kinds of characters and has few characters
for each token is taken for a secret, unless its form says that it is a digest, a UUID or embedded data.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.llm.tokens import default_tokenizer, ranked_encoding
from jobsift.llm.words import LOWER, characters_before, padded, pieces, word_spans
from jobsift.tables import read_table

#: Kinds with a form of their own, then random strings.
KINDS = ("assign", "access", "hex", "random")
#: A value given to a telling name; texts are lower-cased for it.
ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
SHORTEST = {"assign": 6, "access": 20, "hex": 24}


def byte_set(pattern: str) -> np.ndarray:
    """Which bytes match a class of ASCII characters."""
    return np.array([b < 128 and re.fullmatch(pattern, chr(b)) is not None for b in range(256)])


HEX, STRING = byte_set("[0-9a-f]"), byte_set("[A-Za-z0-9+/_=-]")

#: Digests and identifiers that are public by nature: hexadecimal digests of the usual lengths, UUIDs.
KNOWN = re.compile(r"(?:[0-9A-Fa-f]{32}|[0-9A-Fa-f]{40}|[0-9A-Fa-f]{56}|[0-9A-Fa-f]{64}|[0-9A-Fa-f]{96}"
                   r"|[0-9A-Fa-f]{128}|[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12})")
#: Integrity digests in base64, which name their algorithm, and what stands before embedded data.
LABELLED = re.compile(r"(?:sha|SHA|md|MD)[0-9]{1,3}[-=]")
EMBEDDED = "base64,"
#: Places where letters, capitals and digits follow each other.
CHANGE = re.compile(r"(?<=[a-z])(?=[A-Z0-9])|(?<=[A-Z])(?=[a-z0-9])|(?<=[0-9])(?=[A-Za-z])")
# Characters encoded at a time; the cost of a very long string stays in proportion to its length.
BLOCK = 64


@dataclass(frozen=True)
class Randomness:
    """A string of ``length`` characters or more is random when it changes between small letters, capitals and digits
    at least every ``run`` characters on average and has at most ``ratio`` characters for each token."""

    length: int = 20
    run: float = 5.0
    ratio: float = 2.2


@lru_cache(maxsize=2)
def known_encoding(definition: str) -> tiktoken.Encoding:
    """The tokenizer of a JSON definition, made once in each process."""
    found = ranked_encoding(definition)
    if found is None:
        raise ValueError("the tokenizer must be a byte-level BPE whose ids follow its merges")
    return found


def is_random(value: str, encoding: tiktoken.Encoding, bounds: Randomness) -> bool:
    """Whether a string has the token count of random characters and no known form."""
    if len(value) < bounds.length or KNOWN.fullmatch(value) or LABELLED.match(value):
        return False
    if sum(1 for _ in CHANGE.finditer(value)) * bounds.run < len(value):
        return False
    tokens = sum(len(encoding.encode_ordinary(value[k: k + BLOCK])) for k in range(0, len(value), BLOCK))
    return len(value) <= bounds.ratio * tokens


def text_spans(data: np.ndarray, offsets: np.ndarray, encoding: tiktoken.Encoding,
               bounds: Randomness) -> list[tuple[int, int, int]]:
    """(start, kind number, end) in bytes of all secrets in texts that follow each other, in order."""
    text, small = data.tobytes().decode("latin-1"), LOWER[data].tobytes().decode("latin-1")
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(small) if m.end() - m.start(1) >= SHORTEST["assign"]]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= SHORTEST["access"]]
    starts, ends, _ = word_spans(data, offsets, HEX)
    long = ends - starts >= SHORTEST["hex"]
    found += [(a, 2, b) for a, b in zip(starts[long].tolist(), ends[long].tolist())]
    found.sort()
    starts, ends, _ = word_spans(data, offsets, STRING)
    long = ends - starts >= bounds.length
    reach = np.maximum.accumulate([0, *(s[2] for s in found)])
    # What already lies in a secret with a form of its own isn't marked twice.
    before = np.searchsorted([s[0] for s in found], ends[long])
    more = [(a, 3, b) for a, b, last in zip(starts[long].tolist(), ends[long].tolist(), reach[before].tolist())
            if last <= a and text[max(0, a - len(EMBEDDED)): a] != EMBEDDED
            and is_random(text[a:b], encoding, bounds)]
    return sorted(found + more)


def find_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 tokenizer: str | None = None, bounds: Randomness = Randomness()) -> DataFrame:
    """Secrets of every row: id and ``secrets``, an array of (kind, start, end, value) in the order of the text.

    Places are code points, the end exclusive. Spans of one kind don't overlap; an ``assign`` span starts at the telling
    name and may hold a span of kind ``access`` or ``hex``. ``tokenizer`` is the path of a byte-level BPE definition.
    Null and empty texts hold nothing; repeated rows are kept apart; an empty table gives an empty result.
    """
    with open(tokenizer or default_tokenizer(), encoding="utf-8") as file:
        definition = file.read()

    @F.arrow_udf("array<struct<kind string, start long, end long, value string>>")
    def scan(texts: pa.Array) -> pa.Array:
        encoding = known_encoding(definition)
        out: list[list[dict]] = [[] for _ in range(len(texts))]
        for first, data, offsets in pieces(texts):
            data, offsets = padded(data, offsets, 1, 10)
            by_text: dict[int, list[tuple[int, int, int]]] = {}
            for span in text_spans(data, offsets, encoding, bounds):
                by_text.setdefault(int(np.searchsorted(offsets, span[0], "right")) - 1, []).append(span)
            for i, own in by_text.items():
                begin = int(offsets[i])
                places = sorted({p for s in own for p in (s[0], s[2])})
                there = dict(zip(places, characters_before(data[begin:], [p - begin for p in places])))
                out[first + i] = [{"kind": KINDS[kind], "start": there[a], "end": there[b],
                                   "value": data[a:b].tobytes().decode()} for a, kind, b in own]
        return pa.array(out, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                                                 ("value", pa.string())])))

    return docs.select(F.col(id_column), scan(F.col(text_column)).alias("secrets"))


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, a digest of the spans whose form is fixed, and all spans."""
    found = find_secrets(read_table(spark, sf_dir, "documents"))
    spelled = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    fixed = F.filter("secrets", lambda s: s["kind"] != "random")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, KINDS[:3]),
        F.sha2(spelled(fixed), 256).alias("base_sha256"), spelled(F.col("secrets")).alias("spans"))
