"""Phrases whose words stand together more often than chance would have it, found over a whole corpus.

Every shard of the corpus becomes a count transducer: an acyclic automaton whose arcs are words and whose weights tell
how often the phrase up to there occurs. Shards are cut into slices by ranges of phrase prefixes (in the order of their
hashes). For each range the slices of all shards are united level by level, adding up weights, so a phrase that turns
out to be rare takes all its continuations with it. The frequent phrases of a range form a transducer again; composing
it with the parts of longer phrases gives how often each part occurs.

The range of a phrase depends on its first three words. Shards have already added up repeats by then, so neither a
frequent word nor a frequent pair or passage makes one range larger than the others.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobsift.scratch import Scratch
from jobsift.llm.words import LOWER, hashes_and_endings, mix, pieces, word_spans
from jobsift.tables import read_table

#: Longest phrase, in words, and how many first words decide its range.
LONGEST, HEAD = 5, 3
# Words that one shard holds; it bounds the memory of a task, whatever the size of its texts' partition.
SHARD_WORDS = 600_000

#: Bytes that end a run of words which phrases may not cross: . , ; : ! ? and line ends.
STOPS = np.zeros(256, bool)
STOPS[[*map(ord, ".,;:!?"), *range(0x0A, 0x0E)]] = True
WORD = ~STOPS
WORD[[0x20, 0x09]] = False

SLICE = "range int, words array<long>, sizes array<int>, arcs array<binary>"
# The most frequent words have numbers that all shards share, so only rarer ones are spelled out in each slice.
COMMON_WORDS = 1 << 16
# Frequent words are told from rare ones by the first bits of their ids, which take the same room for any vocabulary.
ID_BITS = 22

PHRASE = "ids array<long>, n long"


@dataclass(frozen=True)
class Mining:
    """Phrases that occur ``least`` times or more count; each language lists its ``top`` best."""

    least: int = 100
    top: int = 2000


def word_runs(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Lower-cased bytes, starts, ends, ids and run numbers of all words in a batch of (lang, text).

    Ids of different languages differ; words are in one run when nothing that ends a phrase stands between them.
    """
    names = batch.column(0).dictionary_encode()
    codes, _, _ = hashes_and_endings(*_bytes_of(names.dictionary), np.ones(256, bool))
    own = codes[names.indices.to_numpy(zero_copy_only=False)]
    for first, data, offsets in pieces(batch.column(1)):
        ids, _, at = hashes_and_endings(data, offsets, WORD)
        starts, ends, _ = word_spans(LOWER[data], offsets, WORD)
        if not len(starts):
            continue
        text = np.repeat(np.arange(len(at) - 1), np.diff(at))
        stops = np.concatenate([[0], np.cumsum(STOPS[data])])[starts]
        new = np.ones(len(starts), bool)
        new[1:] = (np.diff(stops) > 0) | (np.diff(text) > 0)
        yield LOWER[data], starts, ends, mix(ids + own[first + text]).view(np.int64), np.cumsum(new)


def _bytes_of(names: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All names in one array of bytes, each behind a letter of its own so that none is empty."""
    spelled = [b"=" + name.encode() for name in names.to_pylist()]
    return (np.frombuffer(b"".join(spelled), np.uint8),
            np.concatenate([[0], np.cumsum([len(s) for s in spelled], dtype=np.int64)]).astype(np.int64))


def count_words(docs: DataFrame) -> DataFrame:
    """How often each word occurs in each language: id, lang, word, n."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        size = 0
        for batch in batches:
            for lang in batch.column(0).unique().to_pylist():
                part = batch.filter(pc.equal(batch.column(0), lang))
                for data, starts, ends, ids, _ in word_runs(part):
                    own, first, n = np.unique(ids, return_index=True, return_counts=True)
                    lengths = (ends - starts)[first]
                    offsets = np.concatenate([[0], np.cumsum(lengths)])
                    spelled = data[np.repeat(starts[first] - offsets[:-1], lengths) + np.arange(offsets[-1])]
                    words = pa.LargeStringArray.from_buffers(
                        len(own), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(spelled.tobytes()))
                    held.append(pa.table({"id": own, "lang": pa.repeat(pa.scalar(lang), len(own)),
                                          "word": words.cast(pa.string()), "n": n}))
                    size += len(own)
                    if size > SHARD_WORDS:
                        held = [_added_up(held)]
                        yield from held.pop().to_batches()
                        size = 0
        if held:
            yield from _added_up(held).to_batches()

    return (docs.mapInArrow(count, "id long, lang string, word string, n long")
            .groupBy("id", "lang").agg(F.first("word").alias("word"), F.sum("n").alias("n")))


def _added_up(tables: list[pa.Table]) -> pa.Table:
    table = pa.concat_tables(tables).combine_chunks()
    _, first, inverse = np.unique(table["id"].to_numpy(), return_index=True, return_inverse=True)
    n = np.bincount(inverse, table["n"].to_numpy()).astype(np.int64)
    return table.take(first).set_column(3, "n", pa.array(n))


def shard_levels(ids: np.ndarray, runs: np.ndarray) -> tuple[np.ndarray, list[tuple[np.ndarray, ...]]]:
    """The transducer of one shard: its sorted words, and (source, label, weight) of the arcs for 2, 3, ... words.

    Arcs are sorted by source and label. The source is an arc of the level before; that of a pair is its first word.
    """
    words, state = np.unique(ids, return_inverse=True)
    label, levels = state, []
    place = np.arange(len(ids))
    for length in range(2, LONGEST + 1):
        fits = place + length <= len(ids)
        fits[fits] = runs[place[fits] + length - 1] == runs[place[fits]]
        place = place[fits]
        arcs, state, weight = np.unique(state[fits] * len(words) + label[place + length - 1],
                                        return_inverse=True, return_counts=True)
        levels.append((arcs // len(words), arcs % len(words), weight))
    return words, levels


def ranges_of(ids: list[np.ndarray], ranges: int) -> np.ndarray:
    """The range of each phrase: where the hash of its first words lies among all hashes."""
    total = np.zeros(len(ids[0]), np.uint64)
    for own in ids[:HEAD]:
        total = mix(total + own.view(np.uint64))
    return ((total >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)


def slices(words: np.ndarray, levels: list[tuple[np.ndarray, ...]], common: np.ndarray,
           ranges: int) -> Iterator[dict]:
    """Cut a shard's transducer by prefix range into rows of SLICE.

    ``arcs`` has, packed, the pairs (first, second, weight), triples (first, second, third, weight) and further arcs
    (source, label, weight) of the range; ``sizes`` tells how many of each kind there are. Labels number the words in
    ``common`` first, then those of the row.
    """
    order = np.argsort(common)
    known = order[np.searchsorted(common[order], words) % len(common)]
    known[common[known] != words] = -1
    (first, second, weight), (source, third, weight3), *further = levels
    pair, triple = [first, second], [first[source], second[source], third]
    kinds = [(ranges_of([words[c] for c in pair], ranges), [*pair, weight])]
    where = ranges_of([words[c] for c in triple], ranges)
    kinds.append((where, [*triple, weight3]))
    for source, label, weight in further:
        order = np.argsort(where, kind="stable")
        starts = np.searchsorted(where[order], np.arange(ranges))
        new = np.empty(len(order), np.int64)
        new[order] = np.arange(len(order)) - starts[where[order]]
        kinds.append((where[source], [new[source], label, weight]))
        where = where[source]
    cuts = []
    for where, fields in kinds:
        order = np.argsort(where, kind="stable")
        cuts.append((np.searchsorted(where[order], np.arange(ranges + 1)), [f[order] for f in fields]))
    for r in range(ranges):
        own = [[f[at[r]: at[r + 1]] for f in fields] for at, fields in cuts]
        if not len(own[0][0]) + len(own[1][0]):
            continue
        labels = [own[0][:2], own[1][:3], *([o[1]] for o in own[2:])]
        label = np.concatenate([c for cs in labels for c in cs])
        rare = known[label] < 0
        used, number = np.unique(label[rare], return_inverse=True)
        label = known[label]
        label[rare] = number + len(common)
        done = 0
        for kind, (o, cs) in enumerate(zip(own, labels)):
            for k in range(len(cs)):
                o[k + (kind > 1)] = label[done: done + len(cs[k])]
                done += len(cs[k])
        yield {"range": r, "words": words[used], "sizes": np.array([len(o[0]) for o in own], np.int32),
               "arcs": [packed(o) for o in own]}


def packed(fields: list[np.ndarray]) -> bytes:
    """Columns of one length as compressed bytes. The first one is sorted, so its steps take less room."""
    table = np.array([np.diff(fields[0], prepend=0), *fields[1:]], np.int32)
    return pa.compress(table.reshape(-1, 1).view(np.uint8).T.tobytes(), "zstd", asbytes=True)


def unpacked(data: bytes, count: int, size: int) -> np.ndarray:
    """The ``count`` columns of length ``size`` that ``packed`` was given."""
    found = np.frombuffer(pa.decompress(data, 4 * count * size, "zstd"), np.uint8)
    table = np.ascontiguousarray(found.reshape(4, -1).T).view(np.int32).reshape(count, size)
    return np.concatenate([np.cumsum(table[:1], axis=1, dtype=np.int32), table[1:]])


def first_bits(words: DataFrame) -> np.ndarray:
    """Which of the possible first bits of an id occur among ``words``."""
    found = np.zeros(1 << ID_BITS, bool)
    found[words.select(F.shiftrightunsigned("id", 64 - ID_BITS).alias("bits")).distinct().toArrow()["bits"].to_numpy()] = True
    return found


def without_rare(ids: np.ndarray, runs: np.ndarray, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words whose first bits are ``frequent``, with run numbers that differ on both sides of a word left out."""
    kept = frequent[ids.view(np.uint64) >> np.uint64(64 - ID_BITS)]
    return ids[kept], (runs + np.cumsum(~kept))[kept]


def build_shards(docs: DataFrame, common: np.ndarray, frequent: np.ndarray, ranges: int) -> DataFrame:
    """Count transducers of all shards, cut by prefix range (SLICE).

    A phrase is at most as frequent as its rarest word, so phrases end at words that are not ``frequent``.
    """
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def shard(held: list) -> Iterator[pa.RecordBatch]:
            runs, last = [], 0
            for _, own in held:
                runs.append(own + last)
                last = runs[-1][-1]
            rows = list(slices(*shard_levels(np.concatenate([i for i, _ in held]), np.concatenate(runs)), common, ranges))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r["range"] for r in rows], pa.int32()),
                     pa.array([r["words"] for r in rows], pa.list_(pa.int64())),
                     pa.array([r["sizes"] for r in rows], pa.list_(pa.int32())),
                     pa.array([r["arcs"] for r in rows], pa.list_(pa.binary()))],
                    ["range", "words", "sizes", "arcs"])

        held: list[tuple[np.ndarray, np.ndarray]] = []
        size = 0
        for batch in batches:
            for _, _, _, ids, runs in word_runs(batch):
                ids, runs = without_rare(ids, runs, frequent)
                if not len(ids):
                    continue
                held.append((ids, runs))
                size += len(ids)
                if size > SHARD_WORDS:
                    yield from shard(held)
                    held, size = [], 0
        if held:
            yield from shard(held)

    return docs.mapInArrow(build, SLICE)


def unite(source: np.ndarray, label: np.ndarray, weight: np.ndarray, labels: int,
          least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Add up arcs with the same source and label, and drop those below ``least``.

    Returns source, label and weight of what is left, and for each given arc its new number (-1 if dropped).
    """
    arcs, inverse = np.unique(source * labels + label, return_inverse=True)
    total = np.bincount(inverse, weight, len(arcs)).astype(np.int64)
    kept = total >= least
    number = np.where(kept, np.cumsum(kept) - 1, -1)
    return arcs[kept] // labels, arcs[kept] % labels, total[kept], number[inverse]


def unite_slices(table: pa.Table, common: np.ndarray, least: int) -> pa.Table:
    """Frequent phrases (PHRASE) of one range, from its slices of all shards, one length after the other."""
    own = table["words"].combine_chunks()
    words, label = np.unique(np.concatenate([common, own.flatten().to_numpy()]), return_inverse=True)
    shared, label = label[:len(common)], label[len(common):]
    first_label = np.concatenate([[0], np.cumsum(own.value_lengths().to_numpy())])
    sizes = np.array(table["sizes"].to_pylist(), np.int64)

    def arcs(kind: int, count: int, sources: int) -> np.ndarray:
        """Arcs of one kind from all slices; the first ``sources`` columns number arcs of the kind before."""
        before = np.concatenate([[0], np.cumsum(sizes[:, kind - 1])])
        columns = np.empty((count, sizes[:, kind].sum()), np.int64)
        at = 0
        for row, (data, size) in enumerate(zip(table["arcs"], sizes[:, kind])):
            part = unpacked(data[kind].as_py(), count, int(size))
            columns[:sources, at: at + size] = part[:sources] + before[row]
            names = np.concatenate([shared, label[first_label[row]: first_label[row + 1]]])
            columns[sources:-1, at: at + size] = names[part[sources:-1]]
            columns[-1, at: at + size] = part[-1]
            at += size
        return columns

    first, second, n, _ = unite(*arcs(0, 3, 0), len(words), least)
    found = [(np.stack([first, second], 1), n)]
    a, b, c, weight = arcs(1, 4, 0)
    first, second, _, number = unite(a, b, weight, len(words), least)
    paths = np.stack([first, second], 1)
    for kind in range(1, LONGEST - 1):
        if kind > 1:
            source, c, weight = arcs(kind, 3, 1)
            number = number[source]
        alive = number >= 0
        state, last, n, kept = unite(number[alive], c[alive], weight[alive], len(words), least)
        paths = np.concatenate([paths[state], last[:, None]], 1)
        found.append((paths, n))
        number[alive] = kept
    return phrase_table([(words[paths], n) for paths, n in found])


def phrase_table(found: list[tuple[np.ndarray, np.ndarray]]) -> pa.Table:
    """PHRASE rows from (ids, counts), one pair of arrays for each length."""
    return pa.concat_tables(
        pa.table({"ids": pa.FixedSizeListArray.from_arrays(pa.array(ids.ravel()), ids.shape[1])
                  .cast(pa.list_(pa.int64())), "n": n}) for ids, n in found)


def compose(counts: pa.Table, parts: pa.Table) -> pa.Table:
    """Give every row of ``parts`` (column ``part``) the count ``m`` of its phrase in ``counts`` (PHRASE).

    Both sides are automata over the same words; the product is walked from the start for all parts at once.
    """
    def paths(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        column = column.combine_chunks()
        return column.flatten().to_numpy(), column.value_lengths().to_numpy().astype(np.int64)

    (known, sizes), (asked, lengths) = paths(counts["ids"]), paths(parts["part"])
    words, label = np.unique(np.concatenate([known, asked]), return_inverse=True)
    size = np.concatenate([sizes, lengths])
    start = np.concatenate([[0], np.cumsum(size)])[:-1]
    state, total = np.zeros(len(size), np.int64), np.zeros(len(size), np.int64)
    for step in range(int(size.max(initial=0))):
        live = np.flatnonzero(size > step)
        _, state[live] = np.unique(state[live] * len(words) + label[start[live] + step], return_inverse=True)
        ends = size[live] == step + 1
        own = live[ends & (live < len(sizes))]
        weight = np.zeros(int(state[live].max()) + 1, np.int64)
        weight[state[own]] = counts["n"].to_numpy()[own]
        total[live[ends]] = weight[state[live[ends]]]
    return parts.append_column("m", pa.array(total[len(sizes):]))


def find_collocations(docs: DataFrame, mining: Mining = Mining(), text_column: str = "text",
                      lang_column: str = "lang") -> DataFrame:
    """The best phrases of each language: lang, rank, phrase, a, l, r, n, score.

    ``n`` counts all words of the language and ``a`` the places of the phrase (2 to 5 words, overlaps included).
    Where a phrase is cut in two, its parts occur ``l`` and ``r`` times, and the cut with the lowest score
    floor(1000 a n / (l r)) stands for the phrase. A phrase that occurs only inside a longer one is left out. Of equal
    scores the more frequent phrase is first, then the one that sorts first.

    A text without language counts as ``und``, a null text as empty. Repeated rows count as often as they occur. An
    empty table has no phrases. Other columns are not looked at.
    """
    spark = docs.sparkSession
    docs = docs.select(F.coalesce(F.col(lang_column), F.lit("und")).alias("lang"), F.col(text_column).alias("text"))
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    with Scratch(spark) as scratch:
        words = scratch.store(count_words(docs))
        totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
        frequent = words.where(F.col("n") >= mining.least)
        common = words.orderBy(F.desc("n"), "id").limit(COMMON_WORDS).select("id").toArrow()["id"].to_numpy()
        if not len(common):
            common = np.zeros(1, np.int64)
        phrases = scratch.store(
            build_shards(docs, common, first_bits(frequent), ranges).groupBy("range")
            .applyInArrow(lambda table: unite_slices(table, common, mining.least), PHRASE))
        looked_up = scratch.store(count_parts(phrases, frequent, ranges))
        # A longer phrase that covers all places of this one does so through a phrase that is one word longer.
        covered = (looked_up.where((F.size("part") == F.size("ids") - 1) & (F.col("m") == F.col("a")))
                   .select(F.col("part").alias("ids")).distinct())
        cuts = (looked_up.groupBy("ids", "a", "cut").agg(
            F.max(F.when(F.col("left"), F.col("m"))).alias("l"), F.max(F.when(~F.col("left"), F.col("m"))).alias("r"))
            .join(covered, "ids", "left_anti").join(frequent.select("id", "lang"), F.col("ids")[0] == F.col("id"))
            .join(F.broadcast(totals), "lang"))
        wide = {c: F.col(c).cast("decimal(19,0)") for c in ("a", "total", "l", "r")}
        top, bottom = 1000 * wide["a"] * wide["total"], wide["l"] * wide["r"]
        scored = cuts.withColumns({"top": top.cast("decimal(38,0)"), "bottom": bottom}).withColumn(
            "score", F.expr("top div bottom"))
        best = (scored.groupBy("lang", "ids", "a", "total")
                .agg(F.min(F.struct("score", "cut", "l", "r")).alias("best")))
        spelled = (best.select("*", F.posexplode("ids").alias("place", "id")).join(frequent.select("id", "word"), "id")
                   .groupBy("lang", "ids", "a", "total", "best")
                   .agg(F.array_sort(F.collect_list(F.struct("place", "word"))).alias("words")))
        order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
        return scratch.result(
            spelled.select("lang", F.array_join("words.word", " ").alias("phrase"), "a", "best.l", "best.r",
                           F.col("total").alias("n"), "best.score")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= mining.top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def count_parts(phrases: DataFrame, words: DataFrame, ranges: int) -> DataFrame:
    """Both parts of every phrase at every cut, with the count ``m`` of the part: ids, a, cut, left, part, m."""
    range_of = lambda c: F.pmod(F.xxhash64(F.slice(c, 1, HEAD)), F.lit(ranges)).alias("range")
    known = phrases.union(words.select(F.array("id"), "n"))
    parts = (phrases.select("ids", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.size("ids") - 1)).alias("cut"))
             .select("*", F.explode(F.array(F.lit(True), F.lit(False))).alias("left"))
             .withColumn("part", F.when(F.col("left"), F.slice("ids", F.lit(1), F.col("cut")))
                         .otherwise(F.slice("ids", F.col("cut") + 1, F.size("ids") - F.col("cut")))))

    def look_up(key: tuple, counts: pa.Table, asked: pa.Table) -> pa.Table:
        return compose(counts, asked).drop_columns(["range"])

    return (known.select(range_of("ids"), "ids", "n").groupBy("range")
            .cogroup(parts.select(range_of("part"), "*").groupBy("range"))
            .applyInArrow(look_up, "ids array<long>, a long, cut int, left boolean, part array<long>, m long"))


def document_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The best phrases of each language over all documents."""
    return find_collocations(read_table(spark, sf_dir, "documents"))
