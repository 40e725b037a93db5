"""Benchmark items inside training documents, by a MinHash containment search and an exact check.

The resemblance of a short item and a long document says nothing, however much of the item the document holds. So
only the item is sketched: by the smallest hashes of its shingles, which are looked up among all shingles of a
document. Items are sketched by size. One of n shingles that is contained by a share t lacks at most (1 - t) n of
them, and its sketch holds one more than that; so no contained item is missed. Where a sketch is hit, the share is
computed exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.llm.words import ALPHANUMERIC, pieces, shingle_sets, shingles
from jobsift.tables import read_table

WORDS = 5
SHARE = 0.8
# Characters of items that one search holds in memory; more items are searched in several blocks.
BLOCK_CHARACTERS = 16_000_000

FOUND = "array<struct<item_id long, n_shared long, n_item long>>"


class Items:
    """Sketches and shingle sets of a block of items."""

    def __init__(self, item_ids: list, texts: pa.Array, share: float = SHARE):
        self.share, self.ids, self.sets = share, [], []
        for first, data, offsets in pieces(texts):
            for i, own in enumerate(shingle_sets(data, offsets, WORDS, ALPHANUMERIC)):
                # An item of fewer words than a shingle could stand anywhere by chance; it is not searched for.
                if len(texts[first + i].as_py() or "") and is_long(data[offsets[i]: offsets[i + 1]]):
                    self.ids.append(item_ids[first + i])
                    self.sets.append(own)
        # Sets are sorted, so their beginning holds the smallest hashes.
        sketches = [own[: len(own) - int(np.ceil(share * len(own) - 1e-9)) + 1] for own in self.sets]
        keys = np.concatenate([np.empty(0, np.uint64), *sketches])
        order = np.argsort(keys, kind="stable")
        self.keys = keys[order]
        self.owner = np.repeat(np.arange(len(sketches)), [len(s) for s in sketches])[order]
        self.seen = np.zeros(1 << 20, bool)
        self.seen[(self.keys >> np.uint64(44)).astype(np.int64)] = True

    def candidates(self, rolled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``rolled`` that hit a sketch, and the items whose sketch it is."""
        places = np.flatnonzero(self.seen[(rolled >> np.uint64(44)).astype(np.int64)])
        low = np.searchsorted(self.keys, rolled[places], "left")
        count = np.searchsorted(self.keys, rolled[places], "right") - low
        nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        return np.repeat(places, count), self.owner[np.repeat(low, count) + nth]

    def search(self, texts: pa.Array) -> list[list[dict]]:
        """Items that each whole text contains, with the number of their shingles found there."""
        found: list[list[dict]] = [[] for _ in range(len(texts))]
        for first, data, offsets in pieces(texts):
            rolled, _, at = shingles(data, offsets, WORDS, ALPHANUMERIC)
            places, items = self.candidates(rolled)
            owners = np.searchsorted(at, places, "right") - 1
            inside = places + WORDS <= at[owners + 1]
            pairs = np.unique(np.stack([owners[inside], items[inside]], 1), axis=0)
            for text in np.unique(pairs[:, 0]).tolist():
                own = np.unique(rolled[at[text]: at[text + 1] - WORDS + 1])
                for item in pairs[pairs[:, 0] == text, 1].tolist():
                    wanted = self.sets[item]
                    shared = len(np.intersect1d(own, wanted, assume_unique=True))
                    if shared >= self.share * len(wanted) - 1e-9:
                        found[first + text].append(
                            {"item_id": self.ids[item], "n_shared": shared, "n_item": len(wanted)})
        return found


def is_long(data: np.ndarray) -> bool:
    """True for a text of at least WORDS words."""
    _, words, _ = shingles(data, np.array([0, len(data)]), WORDS, ALPHANUMERIC)
    return len(words) >= WORDS


def blocks_of_items(benchmark: DataFrame, most: int = BLOCK_CHARACTERS) -> list[Items]:
    """The items in blocks of bounded size; one block unless the benchmark is very large."""
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("text IS NOT NULL")
    size = items.agg(F.sum(F.char_length("text"))).first()[0] or 0
    count = -(-size // most)
    out = []
    for k in range(count):
        block = items.where(F.pmod(F.xxhash64("text"), F.lit(count)) == k).toArrow()
        if block.num_rows:
            block = block.combine_chunks()
            out.append(Items(block["item_id"].to_pylist(), block["text"].combine_chunks()))
    return out


def contained_items(text: Column, blocks: list[Items]) -> Column:
    """Items whose shingles a text holds to a share of SHARE or more; an empty list for null and empty texts."""
    kinds = pa.list_(pa.struct([("item_id", pa.int64()), ("n_shared", pa.int64()), ("n_item", pa.int64())]))

    def searched(block: Items) -> Column:
        @F.arrow_udf(FOUND)
        def search(texts: pa.Array) -> pa.Array:
            return pa.array(block.search(texts), kinds)

        return search(text)

    return F.concat(*map(searched, blocks)) if blocks else F.array().cast(FOUND)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that contain no benchmark item, with all their columns."""
    row = docs.select(F.struct("*").alias("row"))
    return row.where(F.size(contained_items(F.col("row.text"), blocks_of_items(benchmark))) == 0).select("row.*")


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it contains, with the share of the item found there."""
    docs, benchmark = (read_table(spark, sf_dir, t) for t in ("documents", "benchmark"))
    found = docs.select("doc_id", F.explode(contained_items(F.col("text"), blocks_of_items(benchmark))).alias("f"))
    return found.select("doc_id", "f.*", (F.col("f.n_shared") / F.col("f.n_item")).alias("containment"))
