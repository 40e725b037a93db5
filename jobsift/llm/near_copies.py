"""Near copies by the Jaccard similarity of word n-gram sets, exactly and without comparing all pairs.

Two sets that are similar enough share n-grams among the first of each, in any common order. So a set takes part only
if enough of its first n-grams occur in others; n-grams that look rare come first, so few sets do. Among those that are
left, the true number of sets with an n-gram gives a second order. What a set has for itself comes first in it, and only
sets that meet on one of the next few n-grams are compared, after three filters: on the sizes of the sets, on the place
of the shared n-gram in both, and on how differently the sets spread over the range of hashes. Each remaining pair is
verified once, on the full sets.

Equal sets count as one node. In a large group of near copies most pairs need no comparison, since only membership
is asked for: every prefix n-gram first compares its members with a single pivot, and pairs that are already
connected are left out from then on. All others are compared in the end, so no link between groups is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobsift.operators.components import connected_components
from jobsift.scratch import Scratch
from jobsift.llm.words import pieces, shingle_sets
from jobsift.tables import read_table

# Counters of the table that tells rare n-grams from frequent ones; n-grams share them by hash. Its size is fixed,
# and an n-gram that looks too frequent only costs time, never a pair.
COUNTERS = 1 << 18
# Ranges of hashes whose fill the last filter compares; a byte holds each fill, as far as it goes.
RANGES = 8
# Pivots are used while there are more pairs left than this for each shared n-gram of a prefix and new links are found,
# for so many rounds.
PAIRS_PER_GRAM, PIVOT_ROUNDS = 2, 6

# Ids are sent to every task up to this number; more of them are joined by a shuffle.
BROADCAST_IDS = 1_000_000

NODES = "doc_id long, n_shingles long, node long, hits long, prefix array<long>"
SETS = "node long, spread long, shingles array<long>"


@dataclass(frozen=True)
class Similarity:
    """Sets of ``words``-grams are near copies at a Jaccard similarity of ``percent`` / 100 or more."""

    words: int = 5
    percent: int = 80

    def overlap(self, a, b):
        """Shingles that sets of sizes a and b must share at least (numbers or SQL expressions)."""
        return -(-self.percent * (a + b) // (100 + self.percent))

    def overlap_sql(self, a: str, b: str) -> str:
        return f"(({self.percent} * ({a} + {b}) + {99 + self.percent}) div {100 + self.percent})"

    def common(self, size: int) -> int:
        """N-grams that a set of this size has in common with every similar one, which is also the least size of one."""
        return -(-self.percent * size // 100)

    def hits(self, size: int) -> int:
        """How many n-grams two similar sets of this size share in their prefixes at least."""
        return min((size - self.common(size)) // 2 + 1, self.common(size))

    def prefix(self, size: int) -> int:
        """How many n-grams of a set must be looked at for so many hits."""
        return size - self.common(size) + self.hits(size)


def count_ngrams(docs: DataFrame, like: Similarity) -> np.ndarray:
    """How often n-grams occur over all texts, in a table of fixed size."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for _, data, offsets in pieces(batch.column(0)):
                own = np.concatenate(shingle_sets(data, offsets, like.words))
                total += np.bincount((own >> np.uint64(46)).astype(np.int64), minlength=COUNTERS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["counter", "n"])

    found = (docs.select("text").mapInArrow(count, "counter long, n long")
             .groupBy("counter").agg(F.sum("n").alias("n")).toArrow())
    table = np.zeros(COUNTERS, np.uint64)
    table[found["counter"].to_numpy()] = found["n"].to_numpy()
    return np.minimum(table, np.uint64((1 << 24) - 1))


def prefix_rows(docs: DataFrame, like: Similarity) -> DataFrame:
    """Size, node and rare-first prefix of every text's set (NODES), and how much of it any similar set shares."""
    frequency = count_ngrams(docs, like)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in pieces(batch.column(1)):
                sizes, nodes, hits, prefixes = [], [], [], []
                for own in shingle_sets(data, offsets, like.words):
                    sizes.append(len(own))
                    if not len(own):
                        nodes.append(None), hits.append(None), prefixes.append(None)
                        continue
                    nodes.append(set_id(own))
                    hits.append(like.hits(like.common(len(own))))
                    rank = frequency[(own >> np.uint64(46)).astype(np.int64)] << np.uint64(40) | own >> np.uint64(24)
                    take = like.prefix(len(own))
                    least = np.argpartition(rank, take - 1)[:take]
                    prefixes.append(own[least[np.argsort(rank[least])]].view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(sizes)).cast(pa.int64()), pa.array(sizes, pa.int64()),
                     pa.array(nodes, pa.int64()), pa.array(hits, pa.int64()),
                     pa.array(prefixes, pa.list_(pa.int64()))],
                    ["doc_id", "n_shingles", "node", "hits", "prefix"])

    return docs.select("doc_id", "text").mapInArrow(describe, NODES)


def set_id(own: np.ndarray) -> int:
    """One 64-bit number for a whole set."""
    return int.from_bytes((own * (own >> np.uint64(32) | np.uint64(1))).sum(dtype=np.uint64).tobytes(), "little",
                          signed=True) ^ len(own)


def spread(own: np.ndarray) -> int:
    """How many hashes of a set lie in each range, one byte for each."""
    fill = np.bincount((own >> np.uint64(61)).astype(np.int64), minlength=RANGES)
    return int.from_bytes(np.minimum(fill, 255).astype(np.uint8).tobytes(), "little", signed=True)


def may_be_similar(like: Similarity) -> Column:
    """The three filters on a pair of prefix n-grams: columns n, place and spread of ``x`` and ``y``."""
    need = like.overlap_sql("x.n", "y.n")
    apart = " + ".join(
        f"abs((shiftrightunsigned(x.spread, {k}) & 255) - (shiftrightunsigned(y.spread, {k}) & 255))"
        for k in range(0, 8 * RANGES, 8))
    return F.expr(f"""
        100 * least(x.n, y.n) >= {like.percent} * greatest(x.n, y.n)
        AND least(x.n - x.place, y.n - y.place) >= {need}
        AND {apart} <= x.n + y.n - 2 * {need}""")


def sets_in_touch(nodes: DataFrame, docs: DataFrame, like: Similarity, scratch: Scratch) -> DataFrame:
    """Full sets (SETS) of all nodes that share enough of their prefix with others; only these can have near copies.

    Rows that share an id may bring a set twice, or one that shares nothing; neither changes the links.
    """
    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in pieces(batch.column(0)):
                own = [s for s in shingle_sets(data, offsets, like.words) if len(s)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([set_id(s) for s in own], pa.int64()), pa.array([spread(s) for s in own], pa.int64()),
                     pa.array([s.view(np.int64) for s in own], pa.list_(pa.int64()))],
                    ["node", "spread", "shingles"])

    grams = nodes.select(F.col("first_id").alias("doc_id"), "hits", F.explode("prefix").alias("gram"))
    wanted = scratch.store(grams.withColumn("members", F.count("*").over(Window.partitionBy("gram")))
                           .where("members > 1").groupBy("doc_id", "hits").agg(F.count("*").alias("shared"))
                           .where("shared >= hits").select("doc_id"))
    if wanted.count() <= BROADCAST_IDS:
        wanted = F.broadcast(wanted)
    return scratch.store(docs.select("doc_id", "text").join(wanted, "doc_id", "left_semi").select("text")
                         .mapInArrow(sets_of, SETS))


def shared_prefixes(sets: DataFrame, like: Similarity) -> DataFrame:
    """The n-grams in the prefix of each set that other sets have too: node, gram, place, n (size of the set), spread.

    The order is by the true number of sets that have an n-gram. So what only one set has comes first, and a set with
    too much of its own to be similar to any other has no shared n-gram in its prefix.
    """
    shared = (sets.select("node", F.explode("shingles").alias("gram"))
              .withColumn("members", F.count("*").over(Window.partitionBy("gram"))).where("members > 1"))
    sizes = sets.select("node", F.size("shingles").cast("long").alias("n"), "spread").distinct()
    # Counted from the end of the order, so that n-grams which no other set has need not be there.
    behind = F.dense_rank().over(Window.partitionBy("node").orderBy(F.desc("members"), F.desc("gram")))
    return (shared.join(sizes, "node").withColumn("place", F.col("n") - behind)
            .where(F.col("place") <= F.expr(f"n - ({like.percent} * n + 99) div 100"))
            .select("node", "gram", "place", "n", "spread").distinct())


def verify(pairs: DataFrame, sets: DataFrame, like: Similarity) -> DataFrame:
    """The pairs of nodes (a, b) whose full sets are similar enough."""
    sets = sets.select("node", "shingles")
    return (pairs.join(sets.toDF("a", "left"), "a").join(sets.toDF("b", "right"), "b")
            .select("a", "b", F.size("left").alias("x"), F.size("right").alias("y"),
                    F.size(F.array_intersect("left", "right")).alias("shared"))
            .where(100 * F.col("shared") >= like.percent * (F.col("x") + F.col("y") - F.col("shared")))
            .select("a", "b"))


def link_nodes(nodes: DataFrame, docs: DataFrame, like: Similarity, scratch: Scratch) -> DataFrame:
    """Components (node, component) of the graph of similar sets; nodes without a partner are left out."""
    sets = sets_in_touch(nodes, docs, like, scratch)
    grams = scratch.store(shared_prefixes(sets, like))
    total = grams.count()
    links = components = new = None
    for turn in range(PIVOT_ROUNDS + 1):
        if components is None:
            open_grams = grams.withColumn("component", F.col("node"))
        else:
            open_grams = grams.join(components, "node", "left").withColumn(
                "component", F.coalesce("component", "node"))
        sizes = open_grams.groupBy("gram", "component").agg(F.count("*").cast("double").alias("n"))
        buckets = sizes.groupBy("gram").agg(
            ((F.sum("n") * F.sum("n") - F.sum(F.col("n") * F.col("n"))) / 2).alias("pairs")).where("pairs > 0")
        buckets = scratch.store(buckets)
        left = buckets.agg(F.sum("pairs")).first()[0] or 0
        if not left:
            break
        open_grams = scratch.store(open_grams.join(buckets.select("gram"), "gram"))
        last = left <= PAIRS_PER_GRAM * total or turn == PIVOT_ROUNDS or (new is not None and new.isEmpty())
        if last:
            # The smaller of two similar sets has the shared n-gram near its beginning.
            partners = open_grams.where(F.expr(f"n - place >= {like.overlap_sql('n', 'n')}"))
        else:
            # The member with the fewest rarer n-grams of its own is the most central one.
            order = F.struct("place", F.xxhash64("node", F.lit(turn)))
            partners = open_grams.groupBy("gram").agg(F.min_by(F.struct("*"), order).alias("pivot")).select("pivot.*")
        condition = F.expr("x.gram = y.gram AND x.component != y.component") & may_be_similar(like)
        if last:
            condition = condition & F.expr("x.n < y.n OR x.n = y.n AND x.node < y.node")
        pairs = (partners.alias("x").join(open_grams.alias("y"), condition)
                 .select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct())
        new = scratch.store(verify(scratch.store(pairs), sets, like))
        links = new if links is None else links.union(new)
        components = connected_components(links, scratch)
        if last:
            break
        grams = grams.join(partners.select("gram", "node"), ["gram", "node"], "left_anti")
    return components


def near_copy_groups(docs: DataFrame, like: Similarity = Similarity()) -> DataFrame:
    """doc_id, n_shingles and component_id of every row of ``docs`` (doc_id, text).

    component_id is the smallest doc_id that a row reaches over links between similar sets. A text without words is
    linked with nothing; neither is a row without id, unless a row with an id has the same set. Repeated rows and
    rows that share an id are kept, each with the group of its own text.
    """
    with Scratch(docs.sparkSession) as scratch:
        rows = scratch.store(prefix_rows(docs, like))
        nodes = scratch.store(
            rows.where("node IS NOT NULL AND doc_id IS NOT NULL").groupBy("node")
            .agg(F.min_by(F.struct("doc_id", "hits", "prefix"), "doc_id").alias("first"))
            .select("node", F.col("first.doc_id").alias("first_id"), "first.hits", "first.prefix"))
        own = nodes.select("node", "first_id")
        components = link_nodes(nodes, docs, like, scratch)
        if components is not None:
            named = own.join(components, "node")
            least = named.groupBy("component").agg(F.min("first_id").alias("least"))
            linked = named.join(least, "component").select("node", "least")
            own = own.join(linked, "node", "left").select("node", F.coalesce("least", "first_id").alias("first_id"))
        return scratch.result(rows.join(own, "node", "left").select(
            "doc_id", "n_shingles", F.coalesce("first_id", "doc_id").alias("component_id")))


def drop_near_copies(docs: DataFrame, like: Similarity = Similarity()) -> DataFrame:
    """Keep of each group of near copies the document with the smallest id, with all columns.

    Rows that share an id stay or go together; rows without id or without words stay.
    """
    groups = near_copy_groups(docs.select("doc_id", "text"), like)
    dropped = groups.where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents whose sets of 3-word shingles have a similarity of 0.9 or more."""
    return near_copy_groups(read_table(spark, sf_dir, "documents"), Similarity(words=3, percent=90))
