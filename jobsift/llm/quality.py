"""Document quality from a byte-level convolutional network, written and trained in numpy.

The network reads the UTF-8 bytes of a whole text in overlapping chunks. Learned filters slide over every chunk;
the strongest answer of each filter (max pooling) feeds a small hidden layer, and the mean over all chunks becomes
one probability. Scoring needs no state beyond the weights, so it runs as one pass over any number of rows.
"""

from __future__ import annotations

from dataclasses import dataclass, fields
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.llm.words import padded, pieces
from jobsift.tables import read_table

CHUNK, STEP = 1024, 960
WIDTH, FILTERS, EMBEDDED, HIDDEN = 6, 16, 8, 16
# Positions whose filter answers are held at once; they stay in the processor's cache.
BLOCK = 4096
# The network is fitted on about this many labelled documents, and at most this many chunks of each.
TRAINING_DOCUMENTS = 4000
TRAINING_CHUNKS = 4


@dataclass(frozen=True)
class Network:
    """Weights: byte vectors, filters over WIDTH bytes, and the two dense layers behind the pooling."""

    bytes: np.ndarray
    filters: np.ndarray
    offset: np.ndarray
    hidden: np.ndarray
    hidden_offset: np.ndarray
    out: np.ndarray
    out_offset: np.ndarray

    @cached_property
    def answers(self) -> np.ndarray:
        """What each filter adds for a byte at each of its places, (WIDTH, 256, FILTERS)."""
        return np.einsum("be,kef->kbf", self.bytes, self.filters).astype(np.float32)

    @cached_property
    def pairs(self) -> np.ndarray:
        """The same for two neighbouring bytes at once, (WIDTH / 2, 65536, FILTERS)."""
        one = self.answers
        return (one[0::2, :, None] + one[1::2, None]).reshape(WIDTH // 2, 65536, FILTERS)

    def __getstate__(self):
        return {f.name: getattr(self, f.name) for f in fields(self)}

    def __setstate__(self, state):
        self.__dict__.update(state)

    def pool(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Strongest answer of every filter in each chunk of ``data`` (WIDTH - 1 zero bytes follow each text)."""
        pair = data[:-1].astype(np.int64) * 256 + data[1:]
        best = np.empty((len(starts), FILTERS), np.float32)
        total, part = np.empty((BLOCK, FILTERS), np.float32), np.empty((BLOCK, FILTERS), np.float32)
        for i, (a, b) in enumerate(zip(starts, ends)):
            n = b - a
            np.take(self.pairs[0], pair[a:b], axis=0, out=total[:n], mode="clip")
            for k in range(1, WIDTH // 2):
                np.take(self.pairs[k], pair[a + 2 * k: b + 2 * k], axis=0, out=part[:n], mode="clip")
                total[:n] += part[:n]
            total[:n].max(axis=0, out=best[i])
        return best

    def dense(self, best: np.ndarray) -> np.ndarray:
        """Log-odds of each chunk."""
        seen = np.maximum(best + self.offset, 0)
        return np.maximum(seen @ self.hidden + self.hidden_offset, 0) @ self.out + self.out_offset

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability that each whole text is good; null counts as empty."""
        scores = np.empty(len(texts))
        for first, data, offsets in pieces(texts):
            data, offsets = padded(data, offsets, WIDTH, 0)
            starts, ends, owner = chunks(offsets)
            odds = self.dense(self.pool(data, starts, ends))
            mean = np.bincount(owner, odds) / np.bincount(owner)
            scores[first: first + len(mean)] = 1 / (1 + np.exp(-np.clip(mean, -40, 40)))
        return scores


def chunks(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and text numbers of the overlapping chunks that cover each text.

    WIDTH zero bytes follow each text, so filters can run to its end and an empty text has a chunk too.
    """
    long = np.diff(offsets) - WIDTH + 1  # places where a filter can start, and one for an empty text
    each = 1 + np.maximum(0, -(-(long - CHUNK) // STEP))
    owner = np.repeat(np.arange(len(long)), each)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(each) - each, each)
    starts = offsets[:-1][owner] + nth * STEP
    return starts, np.minimum(starts + CHUNK, offsets[:-1][owner] + long[owner]), owner


def train(texts: pa.Array, good: np.ndarray, epochs: int = 10, batch: int = 64, rate: float = 4e-3,
          seed: int = 7) -> Network:
    """Fit the network by Adam on cross-entropy. With one class only, it learns to answer that class."""
    rng = np.random.default_rng(seed)
    w = Network(rng.normal(0, 0.5, (256, EMBEDDED)), rng.normal(0, 0.25, (WIDTH, EMBEDDED, FILTERS)),
                np.zeros(FILTERS), rng.normal(0, 0.35, (FILTERS, HIDDEN)), np.zeros(HIDDEN),
                rng.normal(0, 0.35, HIDDEN), np.zeros(1))
    if not len(texts):
        return w
    data, starts, ends, owner = [], [], [], []
    size = 0
    for first, own, offsets in pieces(texts):
        own, offsets = padded(own, offsets, WIDTH, 0)
        a, b, o = chunks(offsets)
        data.append(own)
        starts.append(a + size), ends.append(b + size), owner.append(o + first)
        size += len(own)
    data, starts, ends, owner = map(np.concatenate, (data, starts, ends, owner))
    values = {f.name: getattr(w, f.name) for f in fields(w)}
    moments = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in values.items()}
    by_text = np.searchsorted(owner, np.arange(len(texts) + 1))
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(texts))
        for at in range(0, len(order), batch):
            rows = order[at: at + batch]
            own = np.concatenate([by_text[r] + rng.permutation(by_text[r + 1] - by_text[r])[:TRAINING_CHUNKS]
                                  for r in rows])
            target = good[owner[own]].astype(float)
            share = 1 / np.bincount(owner[own], minlength=len(texts))[owner[own]] / len(rows)
            grads = _gradients(Network(**values), data, starts[own], ends[own], target, share)
            step += 1
            for k, g in grads.items():
                m, v = moments[k]
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                values[k] = values[k] - rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return Network(**values)


def _gradients(w: Network, data, starts, ends, target, share) -> dict[str, np.ndarray]:
    """Gradients of the cross-entropy of some chunks; only the place that won the pooling passes any on."""
    one = w.answers
    reach = np.minimum(np.arange(CHUNK), (ends - starts - 1)[:, None]) + starts[:, None]
    total = one[0][data[reach]]
    for k in range(1, WIDTH):
        total += one[k][data[reach + k]]
    won = total.argmax(axis=1)
    best = np.take_along_axis(total, won[:, None], 1)[:, 0]
    seen = np.maximum(best + w.offset, 0)
    inner = np.maximum(seen @ w.hidden + w.hidden_offset, 0)
    error = (1 / (1 + np.exp(-np.clip(inner @ w.out + w.out_offset, -40, 40))) - target) * share
    to_inner = error[:, None] * w.out * (inner > 0)
    to_best = to_inner @ w.hidden.T * (seen > 0)
    place = np.take_along_axis(reach, won, 1)
    by_byte = np.zeros((256, EMBEDDED))
    by_filter = np.empty_like(w.filters)
    for k in range(WIDTH):
        table = np.zeros((256, FILTERS))
        np.add.at(table, (data[place + k], np.arange(FILTERS)), to_best)
        by_byte += table @ w.filters[k].T
        by_filter[k] = w.bytes.T @ table
    return {"bytes": by_byte, "filters": by_filter, "offset": to_best.sum(0), "hidden": seen.T @ to_inner,
            "hidden_offset": to_inner.sum(0), "out": inner.T @ error, "out_offset": error.sum(keepdims=True)}


def fit_quality(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> Network:
    """Train on about ``most`` labelled documents, drawn by a hash of their id.

    ``docs`` has doc_id and text, ``labels`` doc_id and quality (1: good). Rows without id or label teach nothing.
    """
    known = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").select("doc_id", "quality")
    part = min(1.0, most / max(1, known.count()))
    drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(part * 1_000_000))
    sample = (docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
              .select("text", "quality", F.xxhash64("doc_id", "text").alias("place")).toArrow()
              .sort_by("place").combine_chunks())
    text = sample["text"].combine_chunks() if sample.num_rows else pa.array([], pa.string())
    return train(text, sample["quality"].to_numpy() > 0)


def quality_score(network: Network, text: Column) -> Column:
    """Probability that a text is good, from its whole text."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(network.score(texts))

    return score(text)


def in_part(doc_id: Column, parts: int, part: int) -> Column:
    """True for ids whose CRC-32 (as text) falls on ``part`` of ``parts``; a missing id counts as empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % parts == part


def reject_poor(docs: DataFrame, network: Network, least: float = 0.5) -> DataFrame:
    """The rows that score ``least`` or more, with all their columns."""
    row = docs.select(F.struct("*").alias("row"))
    return row.where(quality_score(network, F.col("row.text")) >= least).select("row.*")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document; a third of the ids is kept out of training so that accuracy can be measured on it."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, sf_dir, "labels").select("doc_id", "quality")
    held_out = in_part(F.col("doc_id"), 3, 1)
    network = fit_quality(docs, labels.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), quality_score(network, F.col("text")).alias("score")
                       ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
