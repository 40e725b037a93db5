"""Token counts of the parts of a text, from one encoding of the whole.

Tokens of separately encoded parts do not add up to the tokens of the whole. So every document is encoded once, its
tokens are mapped to the bytes they stand for, and these intervals are joined with those of its sections. A token
that crosses a border is counted by an explicit rule.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from jobsift.llm.tokens import default_tokenizer, encoder
from jobsift.llm.words import characters_before, pieces
from jobsift.tables import read_table

SECTIONS = ("doc_id long, section long, start long, end long, n_tokens long, n_crossing long, doc_tokens long")

#: Where a token that crosses a border is counted: with its first byte, its last byte, or most of its bytes (of
#: equal shares the earlier one).
RULES = ("first", "last", "most")


def line_borders(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Byte offsets where sections begin: at each text's start and behind each line feed inside it."""
    behind = np.flatnonzero(data == 10) + 1
    return np.union1d(offsets[:-1][np.diff(offsets) > 0], behind[~np.isin(behind, offsets)])


def count_by_section(token_bytes: np.ndarray, borders: np.ndarray, size: int,
                     rule: str) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of each section, and those of them that reach into another one.

    ``token_bytes`` are the lengths of all tokens, ``borders`` the starts of the sections and ``size`` their end.
    """
    ends = np.cumsum(token_bytes)
    first = np.searchsorted(borders, ends - token_bytes, "right") - 1
    last = np.searchsorted(borders, ends - 1, "right") - 1
    crossing = np.flatnonzero(first != last)
    home = (last if rule == "last" else first).copy()
    if rule == "most":
        limits = np.append(borders, size)
        for t in crossing.tolist():
            own = limits[first[t]: last[t] + 2].clip(ends[t] - token_bytes[t], ends[t])
            home[t] = first[t] + int(np.diff(own).argmax())
    return (np.bincount(home, minlength=len(borders)), np.bincount(home[crossing], minlength=len(borders)))


def count_section_tokens(docs: DataFrame, tokenizer: str | None = None, rule: str = "first") -> DataFrame:
    """Tokens of every line of every text, with its place in code points; the line feed belongs to its line.

    The counts of a document add up to ``doc_tokens``, those of the whole text. An empty or missing text has one
    section without tokens. ``rule`` is one of RULES; ``n_crossing`` tells how many tokens it decided.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    definition = Path(tokenizer or default_tokenizer()).read_text()
    names = [part.split()[0] for part in SECTIONS.split(", ")]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(definition)
        for batch in batches:
            ids = batch.column(0)
            for first, data, offsets in pieces(batch.column(1)):
                number = len(offsets) - 1
                text = data.tobytes()
                tokens, token_at = own.encode([text[a:b].decode() for a, b in zip(offsets[:-1], offsets[1:])])
                borders = line_borders(data, offsets)
                counts, crossing = count_by_section(own.bytes[tokens], borders, len(data), rule)
                # Texts without bytes have no border of their own; they are added as one empty section.
                empty = np.flatnonzero(np.diff(offsets) == 0)
                doc = np.concatenate([np.searchsorted(offsets, borders, "right") - 1, empty])
                places = np.array(characters_before(data, np.append(borders, len(data)).tolist()), np.int64)
                heads = np.searchsorted(borders, offsets[:-1])
                nothing = np.zeros(len(empty), np.int64)
                start = np.concatenate([places[:-1] - places[heads[doc[: len(borders)]]], nothing])
                end = np.concatenate([places[1:] - places[heads[doc[: len(borders)]]], nothing])
                section = np.concatenate([np.arange(len(borders)) - heads[doc[: len(borders)]], nothing])
                columns = [ids.slice(first, number).take(pa.array(doc)), section, start, end,
                           np.concatenate([counts, nothing]), np.concatenate([crossing, nothing]),
                           np.diff(token_at)[doc]]
                yield pa.RecordBatch.from_arrays(
                    [c.cast(pa.int64()) if isinstance(c, pa.Array) else pa.array(c, pa.int64()) for c in columns],
                    names)

    return docs.select("doc_id", "text").mapInArrow(count, SECTIONS)


def document_section_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of every line of every document."""
    return count_section_tokens(read_table(spark, sf_dir, "documents"))
