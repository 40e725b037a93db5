"""Log-probabilities of whole texts: a smoothed word count and a log-bilinear neural model.

Words are what white space separates, with A-Z in lower case, and every text closes with an end token. All counts
come from all training texts. The neural model predicts the next class from the one before it: frequent words are
classes of their own, all others share a class by their last byte, and within a class a word is as likely as its
smoothed count says. It is trained in numpy by noise-contrastive estimation on the counts of neighbouring classes, a
table of fixed size that Spark adds up over the whole corpus. One matrix product then gives the normalised
log-probabilities of every class after every other.

The counts of common words travel to the tasks as a table of bounded size; rare words are joined with theirs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.llm.quality import in_part
from jobsift.scratch import Scratch
from jobsift.llm.words import hashes_and_endings, pieces
from jobsift.tables import read_table

# Words whose counts are held by every task at most, and frequent words that are classes of their own.
COMMON, FREQUENT = 400_000, 1000
# Class 0 is the end token; behind the frequent words there is one class for each last byte.
CLASSES = FREQUENT + 1 + 256
# Words that a task collects before it adds up equal ones.
GATHERED = 2_000_000

DIMENSIONS, NOISE, STEPS = 32, 8, 120
#: Stands for the end token among the hashes of words.
END = np.uint64(0)

SCORED = ("doc_id long, held_out boolean, n_tokens long, n_known long, counts double, model double, "
          "rare array<long>")


@dataclass(frozen=True)
class CommonWords:
    """Sorted hashes of common words with their counts, the class of each, and what each class of others holds."""

    hashes: np.ndarray
    counts: np.ndarray
    classes: np.ndarray

    def look_up(self, hashes: np.ndarray, endings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of each word in the table (-1: not common) and its class."""
        place = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        common = self.hashes[place] == hashes
        classes = np.where(common, self.classes[place], -1)
        return np.where(common, place, -1), np.where(classes >= 0, classes, FREQUENT + 1 + endings.astype(np.int64))


def count_words(docs: DataFrame) -> DataFrame:
    """word (its hash), ending (its last byte) and n over all texts; the end token is a word too."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, endings, size, texts = [], [], 0, 0

        def summed() -> pa.RecordBatch:
            words, first, n = np.unique(np.concatenate(hashes), return_index=True, return_counts=True)
            return pa.RecordBatch.from_arrays(
                [pa.array(words.view(np.int64)), pa.array(np.concatenate(endings)[first].astype(np.int64)),
                 pa.array(n)], ["word", "ending", "n"])

        for batch in batches:
            texts += batch.num_rows
            for _, data, offsets in pieces(batch.column(0)):
                own, last, _ = hashes_and_endings(data, offsets)
                hashes.append(own), endings.append(last)
                size += len(own)
                if size > GATHERED:
                    yield summed()
                    hashes, endings, size = [], [], 0
        if size:
            yield summed()
        if texts:
            yield pa.RecordBatch.from_arrays([pa.array([int(END)]), pa.array([0]), pa.array([texts])],
                                             ["word", "ending", "n"])

    return (docs.select("text").mapInArrow(count, "word long, ending long, n long")
            .groupBy("word", "ending").agg(F.sum("n").alias("n")))


def common_words(counts: DataFrame, most: int = COMMON) -> CommonWords:
    """The words that occur so often that no more than ``most`` others do; the end token is always among them."""
    level = F.floor(F.log2("n") * 16)
    sizes = sorted(((r.level, r.words) for r in counts.groupBy(level.alias("level")).agg(
        F.count("*").alias("words")).collect()), reverse=True)
    least, total = None, 0
    for at, words in sizes:
        total += words
        if total > most:
            break
        least = at
    chosen = F.lit(False) if least is None else level >= least
    table = counts.where(chosen | (F.col("word") == int(END))).select("word", "n").toArrow()
    hashes, n = table["word"].to_numpy().view(np.uint64), table["n"].to_numpy()
    if not len(hashes):
        hashes, n = np.array([END]), np.zeros(1, np.int64)
    order = np.argsort(hashes)
    hashes, n = hashes[order], n[order]
    classes = np.full(len(hashes), -1)
    top = np.lexsort((hashes, -n, hashes != END))[: FREQUENT + 1]
    classes[top] = np.arange(len(top))
    return CommonWords(hashes, n, classes)


def count_neighbours(docs: DataFrame, common: CommonWords) -> np.ndarray:
    """How often each class follows each other one, over all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES * CLASSES, np.int64)
        for batch in batches:
            for _, data, offsets in pieces(batch.column(0)):
                hashes, endings, at = hashes_and_endings(data, offsets)
                line = np.insert(common.look_up(hashes, endings)[1], at[1:], 0)
                total += np.bincount(np.concatenate([[0], line[:-1]]) * CLASSES + line, minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["pair", "n"])

    found = (docs.select("text").mapInArrow(count, "pair long, n long")
             .groupBy("pair").agg(F.sum("n").alias("n")).toArrow())
    table = np.zeros(CLASSES * CLASSES)
    table[found["pair"].to_numpy()] = found["n"].to_numpy()
    return table.reshape(CLASSES, CLASSES)


def train(neighbours: np.ndarray, steps: int = STEPS, rate: float = 0.03, seed: int = 3) -> np.ndarray:
    """Natural log-probabilities of every class after every other, from a log-bilinear model.

    The score of class w after class c is the product of their vectors plus an offset of w. Training tells counted
    neighbours from noise drawn by overall frequency; the expected loss over all pairs is computed at once.
    """
    rng = np.random.default_rng(seed)
    total = max(1.0, neighbours.sum())
    noise = (neighbours.sum(0) + 0.1) / (total + 0.1 * CLASSES)
    real = (neighbours / total).astype(np.float32)
    fake = (NOISE * real.sum(1, keepdims=True) * noise).astype(np.float32)
    # Rare contexts would hardly learn; their share of the loss is raised to its square root.
    weight = 1 / np.sqrt(np.maximum(real.sum(1, keepdims=True), 1e-7))
    real, fake = real * weight, fake * weight
    values = [rng.normal(0, 0.1, (CLASSES, DIMENSIONS)).astype(np.float32) for _ in range(2)]
    values.append(np.log(noise).astype(np.float32))
    moments = [[np.zeros_like(v), np.zeros_like(v)] for v in values]
    odds_of_noise = np.log(NOISE * noise).astype(np.float32)
    for step in range(1, steps + 1):
        context, word, offset = values
        is_real = 1 / (1 + np.exp(-np.clip(context @ word.T + offset - odds_of_noise, -30, 30)))
        error = (real + fake) * is_real - real
        for i, g in enumerate((error @ word, error.T @ context, error.sum(0))):
            m, v = moments[i]
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            values[i] = values[i] - rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-10)
    context, word, offset = values
    scores = context @ word.T + offset
    scores -= scores.max(1, keepdims=True)
    return scores - np.log(np.exp(scores).sum(1, keepdims=True))


def score_texts(docs: DataFrame, common: CommonWords, after: np.ndarray, inside: np.ndarray) -> DataFrame:
    """What each text's common words add to both scores, and the hashes of its other words (SCORED).

    ``after`` has the log10-probability of each class after each other, ``inside`` what choosing one of its words
    costs: the logarithm of the class's smoothed total, 0 for a class of one word.
    """
    logs = np.log10(common.counts + 1.0)
    known_end = int(common.counts[common.classes == 0][0] > 0)
    end_log = float(logs[common.classes == 0][0])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in pieces(batch.column(2)):
                hashes, endings, at = hashes_and_endings(data, offsets)
                place, classes = common.look_up(hashes, endings)
                number, shared = len(at) - 1, classes > FREQUENT
                text = np.repeat(np.arange(number), np.diff(at))
                own = np.where(place >= 0, logs[place], 0.0)
                line = np.insert(classes, at[1:], 0)
                steps = after[np.concatenate([[0], line[:-1]]), line]
                sums = np.add.reduceat(steps, at[:-1] + np.arange(number), dtype=float)
                rare = place < 0
                columns = [
                    batch.column(0).slice(first, number).cast(pa.int64()), batch.column(1).slice(first, number),
                    np.diff(at) + 1, np.bincount(text, ~rare, number).astype(np.int64) + known_end,
                    np.bincount(text, own, number) + end_log,
                    sums + np.bincount(text, np.where(shared, own - inside[classes], 0.0), number),
                    pa.ListArray.from_arrays(
                        pa.array(np.concatenate([[0], np.cumsum(np.bincount(text[rare], minlength=number))]),
                                 pa.int32()), pa.array(hashes[rare].view(np.int64)))]
                yield pa.RecordBatch.from_arrays(
                    [c if isinstance(c, pa.Array) else pa.array(c) for c in columns],
                    [part.split()[0] for part in SCORED.split(", ")])

    return docs.select("doc_id", "held_out", "text").mapInArrow(score, SCORED)


def score_language(docs: DataFrame, held_out: Column) -> DataFrame:
    """Learn from the rows that are not held out and score all rows of ``docs`` (doc_id, text).

    A null text counts as empty and is one end token. Repeated rows count, and are scored, as often as they occur.
    Without any row to learn from, nothing is known and all words are equally likely.
    """
    docs = docs.select("doc_id", "text", held_out.alias("held_out"))
    learned = docs.where("NOT held_out")
    with Scratch(docs.sparkSession) as scratch:
        counts = scratch.store(count_words(learned))
        total, different = (v or 0 for v in counts.agg(F.sum("n"), F.count("*")).first())
        common = common_words(counts)
        after = (train(count_neighbours(learned, common)) / np.log(10)).astype(np.float32)
        own_class = common.hashes[common.classes >= 0].view(np.int64).tolist()
        inside = np.zeros(CLASSES)
        others = counts.join(
            F.broadcast(docs.sparkSession.createDataFrame([(w,) for w in own_class], "word long")), "word", "left_anti")
        for r in others.groupBy("ending").agg((F.sum("n") + F.count("*") + 1).alias("size")).collect():
            inside[FREQUENT + 1 + r.ending] = np.log10(r["size"])

        scored = scratch.store(score_texts(docs, common, after, inside)
                               .withColumn("row", F.monotonically_increasing_id()))
        rare = scored.select("row", F.explode("rare").alias("word"))
        # A word that occurs in several texts is looked up for each; by definition none is frequent.
        found = (rare.join(counts, "word").groupBy("row")
                 .agg(F.sum(F.log10(F.col("n") + 1)).alias("more"), F.count("*").alias("known")))
        more = F.coalesce("more", F.lit(0.0))
        return scratch.result(scored.join(found, "row", "left").select(
            "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
            F.lit(int(total)).cast("long").alias("train_tokens"),
            (F.col("counts") + more - F.col("n_tokens") * float(np.log10(total + different + 1))).alias("base_score"),
            (F.col("model") + more).alias("score")))


def document_language_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document; a seventh of the ids is held out from learning."""
    docs = read_table(spark, sf_dir, "documents")
    return score_language(docs.select("doc_id", "text"), in_part(F.col("doc_id"), 7, 2))
