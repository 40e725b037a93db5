"""How the tokens of two tokenizers match: which tokens of one cover the same text as which tokens of the other.

Both token sequences of a text are seen as sorted lists of byte offsets where tokens end. Merging the two lists shows
where they agree; between two such places lies a group of tokens that can't be told apart any further. The merge is
partitioned along its path: binary searches on diagonals cut it into pieces of equal work that don't depend on each
other, and groups that run over a cut are put together again.

Neither tokenizer joins a word with a single space behind it, so texts are cut there, and every distinct word is
encoded and aligned once in each process. What two tokens that end together can look like is limited by the two
vocabularies: the shorter one is the end of the longer one. The table of such pairs therefore stays small, however large
the corpus is, and is sent to all tasks.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass, fields
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.llm.tokens import IRREGULAR, default_tokenizer, ranked_encoding
from jobsift.tables import read_table

#: A single space between two words: both tokenizers start a new token there.
BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")
# Characters of words remembered at most; beyond that, the memory starts anew.
MOST_CHARACTERS = 1 << 22
# Token ends merged in one piece, words encoded in one call, and characters of texts that are worked on at a time.
PIECE, RUN, RUN_CHARACTERS = 1 << 14, 1 << 12, 1 << 21

RESULT = ("n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string")


def default_pieces() -> str:
    """The sentencepiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def merge_cuts(a: np.ndarray, b: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Cut the merge of two ascending lists into pieces of ``size`` elements: places in ``a`` and in ``b``.

    Each cut is found by itself, by a binary search on its diagonal. Equal elements stay in one piece.
    """
    steps = np.arange(size, len(a) + len(b), size)
    low, high = np.maximum(0, steps - len(b)), np.minimum(steps, len(a))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        ahead = open_ & (a[np.minimum(middle, len(a) - 1)] <= b[np.clip(steps - middle - 1, 0, len(b) - 1)])
        low, high = np.where(ahead, middle + 1, low), np.where(open_ & ~ahead, middle, high)
    other = steps - low
    split = (low > 0) & (other < len(b))
    split[split] = a[low[split] - 1] == b[other[split]]
    return np.r_[0, low, len(a)], np.r_[0, other + split, len(b)]


def common_ends(a: np.ndarray, b: np.ndarray, size: int = PIECE) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``a`` and ``b`` (strictly ascending offsets) of all offsets that both have."""
    in_a, in_b = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    cut_a, cut_b = merge_cuts(a, b, size)
    for a0, a1, b0, b1 in zip(cut_a, cut_a[1:], cut_b, cut_b[1:]):
        _, own_a, own_b = np.intersect1d(a[a0:a1], b[b0:b1], assume_unique=True, return_indices=True)
        in_a.append(own_a + a0), in_b.append(own_b + b0)
    return np.concatenate(in_a), np.concatenate(in_b)


def sums(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Sum of the values between each two neighbours in ``at``."""
    return np.diff(np.r_[0, np.cumsum(values)][at])


@dataclass(frozen=True)
class Words:
    """Words with their alignment: sizes, pairs of ids that end together, and groups as ``a1,a2|b1;a3|b2,b3;``."""

    n_a: np.ndarray
    n_b: np.ndarray
    equal: np.ndarray
    n_links: np.ndarray
    links: np.ndarray
    n_spelled: np.ndarray
    spelled: np.ndarray

    def joined(self, more: Words) -> Words:
        return Words(*(np.concatenate([getattr(self, f.name), getattr(more, f.name)]) for f in fields(Words)))


class _Numbered(dict):
    """Numbers its keys in the order in which they are first asked for, and lists the new ones."""

    def __init__(self) -> None:
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        self.new.append(word)
        return number


class Aligner:
    """Aligns a byte-level BPE tokenizer (A, its JSON definition) with a sentencepiece model (B, its bytes)."""

    def __init__(self, definition: str, model: bytes):
        self.a = ranked_encoding(definition)
        if self.a is None:
            raise ValueError("the first tokenizer must be a byte-level BPE whose ids follow its merges")
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = json.loads(definition)["model"]["vocab"]
        self.size_a = np.zeros(max(names.values()) + 1, np.int64)
        for name, i in names.items():
            self.size_a[i] = len(name)  # the vocabulary spells every byte as one character
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i in range(self.b.get_piece_size()) for p in [self.b.id_to_piece(i)]]
        self.size_b = np.array([len(p) for p in self.bytes_b])
        ids = [str(i) for i in range(max(len(self.size_a), len(self.size_b)))]
        self.width = np.array([len(i) for i in ids])
        self.digits = np.frombuffer("".join(i.ljust(8) for i in ids).encode(), np.uint8).reshape(-1, 8)
        self._forget()

    def _forget(self) -> None:
        self.number, self.characters = _Numbered(), 0
        self.words = self._align([])

    def _encode(self, words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, bool]]:
        """Ids of words that follow each other, each behind a space, and how many tokens each word has.

        If the tokenizers don't give back the text, its words are tried one by one; a wrong one has no tokens.
        """
        text = " ".join(words)
        whole = b" " + text.encode()
        b = self.b.encode(text)
        if b"".join(map(self.bytes_b.__getitem__, b)) == whole:
            ends = np.cumsum([len(w.encode()) + 1 for w in words])
            for_both = []
            for ids, size in ((np.array(self.a.encode_ordinary(" " + text)), self.size_a), (np.array(b), self.size_b)):
                for_both += [ids, np.diff(np.searchsorted(np.cumsum(size[ids]), ends, "right"), prepend=0)]
            yield (*for_both, True)
        elif len(words) > 1:
            for word in words:
                yield from self._encode([word])
        else:
            none = np.zeros(0, np.int64)
            yield none, np.zeros(1, np.int64), none, np.zeros(1, np.int64), False

    def _align(self, words: list[str]) -> Words:
        """Encode and align words, each behind a space."""
        runs: list[list[str]] = [[]]
        for word in words:
            # Space at either end of a word would join with the one beside it.
            if not word or word[0].isspace() or word[-1].isspace():
                runs += [[word], []]
            else:
                runs[-1].append(word)
                if len(runs[-1]) == RUN:
                    runs.append([])
        found = [f for run in runs if run for f in self._encode(run)]
        a, n_a, b, n_b = (np.concatenate([np.empty(0, np.int64), *(f[k] for f in found)]) for k in range(4))
        equal = np.repeat(np.array([f[4] for f in found], bool), [len(f[1]) for f in found])
        last_a, last_b = common_ends(np.cumsum(self.size_a[a]), np.cumsum(self.size_b[b]))
        n_links = np.diff(np.searchsorted(last_a, np.r_[0, np.cumsum(n_a)]))
        spelled, sizes = self._spell(a, b, last_a, last_b)
        return Words(n_a, n_b, equal, n_links, a[last_a] << 32 | b[last_b],
                     sums(sizes, np.r_[0, np.cumsum(n_links)]), spelled)

    def _spell(self, a: np.ndarray, b: np.ndarray, last_a: np.ndarray,
               last_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All groups as bytes, and how many bytes each group takes."""
        sizes_a, sizes_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
        at_a = np.arange(len(a)) + np.repeat(np.cumsum(sizes_b) - sizes_b, sizes_a)
        at_b = np.arange(len(b)) + np.repeat(np.cumsum(sizes_a), sizes_b)
        ids, marks = np.empty(len(a) + len(b), np.int64), np.full(len(a) + len(b), ord(","), np.uint8)
        ids[at_a], ids[at_b] = a, b
        marks[at_a[last_a]], marks[at_b[last_b]] = ord("|"), ord(";")
        width = self.width[ids]
        ends = np.cumsum(width + 1)
        out = np.empty(int(ends[-1]) if len(ends) else 0, np.uint8)
        for k in range(int(width.max(initial=0))):
            own = width > k
            out[(ends - width - 1 + k)[own]] = self.digits[ids[own], k]
        out[ends - 1] = marks
        return out, np.diff(ends[at_b[last_b]], prepend=0)

    def read(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the words of all texts, and where each text's words begin among them; learns new words."""
        if self.characters > MOST_CHARACTERS:
            self._forget()
        numbers: list[int] = []
        at = [0]
        for text in texts:
            if text:
                numbers.extend(map(self.number.__getitem__, BETWEEN_WORDS.split(text) if (
                    text[0].isspace() or text[-1].isspace() or IRREGULAR.search(text)) else text.split(" ")))
            at.append(len(numbers))
        if self.number.new:
            self.words = self.words.joined(self._align(self.number.new))
            self.characters += sum(map(len, self.number.new))
            self.number.new = []
        return np.array(numbers, np.int64), np.array(at)

    def readable(self, numbers: np.ndarray, at: np.ndarray) -> np.ndarray:
        """For each text whether both tokenizers give back its bytes; an empty text has none."""
        return (sums(~self.words.equal[numbers], at) == 0) & (np.diff(at) > 0)


def runs_of(texts: pa.Array) -> Iterator[list[str | None]]:
    """Texts in runs of about RUN_CHARACTERS; a longer text is still taken whole."""
    held, size = [], 0
    for text in texts:
        held.append(text.as_py())
        size += len(held[-1] or "")
        if size > RUN_CHARACTERS:
            yield held
            held, size = [], 0
    yield held


@lru_cache(maxsize=1)
def aligner(definition: str, model: bytes) -> Aligner:
    """One aligner for each process; what it has learned serves all tasks there."""
    return Aligner(definition, model)


def count_links(docs: DataFrame, definition: str, model: bytes) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of tokens that end together somewhere in the column ``text``, ascending, and how often they do."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = aligner(definition, model)
        links, total = np.empty(0, np.int64), np.empty(0, np.int64)
        memory, words = own.number, own.words
        used = np.zeros(len(words.equal), np.int64)

        def add_up() -> None:
            """Count the links of the words used so far."""
            nonlocal links, total
            links, place = np.unique(np.concatenate([links, words.links]), return_inverse=True)
            total = np.bincount(place, np.concatenate([total, np.repeat(used, words.n_links)]),
                                len(links)).astype(np.int64)
            links, total = links[total > 0], total[total > 0]

        for batch in batches:
            for texts in runs_of(batch.column(0)):
                numbers, at = own.read(texts)
                if own.number is not memory:  # it started anew
                    add_up()
                    memory, used = own.number, np.zeros(0, np.int64)
                words = own.words
                new = np.bincount(numbers[np.repeat(own.readable(numbers, at), np.diff(at))],
                                  minlength=len(words.equal))
                new[:len(used)] += used
                used = new
        add_up()
        yield pa.RecordBatch.from_arrays([pa.array(links), pa.array(total)], ["link", "n"])

    found = (docs.select("text").mapInArrow(count, "link long, n long").groupBy("link").agg(F.sum("n").alias("n"))
             .toArrow().sort_by("link"))
    return found["link"].to_numpy(), found["n"].to_numpy()


def aligned(own: Aligner, texts: list[str | None], links: np.ndarray, counts: np.ndarray,
            best: np.ndarray) -> pa.Array:
    """One RESULT struct for each text, given all links, their counts and whether no other one of the B id has more."""
    numbers, at = own.read(texts)
    words, good = own.words, own.readable(numbers, at)
    at_links = np.r_[0, np.cumsum(words.n_links)]
    # A word that stands in unreadable texts only has links that nobody counted; it is not added up below.
    where = np.minimum(np.searchsorted(links, words.links), max(len(links) - 1, 0)) if len(links) else None
    rated = [sums(value[where], at_links) if len(links) else np.zeros(len(words.n_a), np.int64)
             for value in (best, counts)]
    columns = [pa.array(np.where(good, sums(n[numbers], at), 0).astype(np.int64))
               for n in (words.n_a, words.n_b, words.n_links, words.n_links, *rated)]
    numbers = numbers[np.repeat(good, np.diff(at))]
    sizes = words.n_spelled[numbers]
    ends = np.cumsum(np.where(good, np.diff(at), 0))
    starts = (np.cumsum(words.n_spelled) - words.n_spelled)[numbers]
    sizes[ends[good] - 1] -= 1  # nothing follows the last group of a text
    offsets = np.r_[0, np.cumsum(sizes)]
    spelled = words.spelled[np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])]
    groups = pa.LargeStringArray.from_buffers(
        len(good), pa.py_buffer(offsets[np.r_[0, ends]].astype(np.int64)), pa.py_buffer(spelled))
    return pa.StructArray.from_arrays(
        [*columns, groups.cast(pa.string())],
        ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"])


def align_tokens(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 tokenizer: str | None = None, pieces: str | None = None) -> DataFrame:
    """Alignment of two tokenizers on every text: id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups.

    ``tokenizer`` (A) is the path of a byte-level BPE definition and ``pieces`` (B) that of a sentencepiece model; A
    reads each text behind a space, as B does by itself. ``groups`` lists the ids of each group as
    ``a1,a2|b1;a3|b2,b3``. Two tokens are linked where they end together; a link's count is how often its two ids are
    linked in the whole table. ``n_best`` counts links that no other one of the same B id outnumbers, ``count_sum`` adds
    up the counts.

    Strings of special tokens are plain text. A null or empty text, or one that a tokenizer doesn't give back byte by
    byte, has no tokens: all numbers are 0 and ``groups`` is empty. Repeated rows are kept and counted each time.
    """
    with open(tokenizer or default_tokenizer(), encoding="utf-8") as file:
        definition = file.read()
    with open(pieces or default_pieces(), "rb") as file:
        model = file.read()
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    links, counts = count_links(docs, definition, model)
    highest = np.zeros(int((links & 0xFFFFFFFF).max(initial=0)) + 1, np.int64)
    np.maximum.at(highest, links & 0xFFFFFFFF, counts)
    best = counts == highest[links & 0xFFFFFFFF]

    @F.arrow_udf(RESULT)
    def align(texts: pa.Array) -> pa.Array:
        own = aligner(definition, model)
        return pa.concat_arrays([aligned(own, run, links, counts, best) for run in runs_of(texts)])

    return docs.select(F.col("id").alias(id_column), align("text").alias("found")).select(id_column, "found.*")


def document_alignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Alignment of the two default tokenizers on every document, with a digest of the groups."""
    found = align_tokens(read_table(spark, sf_dir, "documents"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return found.withColumn("groups_sha256", digest).drop("groups")
