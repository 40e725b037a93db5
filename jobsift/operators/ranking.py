"""Distributed ranking: exact quantiles, tie-aware ranks and gap-free row numbers.

None of these sorts a whole group in one task.  Values are first counted per
distinct value (a map-side combined aggregate, so a value held by a third of
the rows costs one row), then split into buckets by approximate quantiles of
the distinct values.  Only bucket totals (a small table) need a running sum
per group; ranks inside a bucket are computed in parallel across buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobsift.runtime import materialize


BUCKETS = 64
ACCURACY = 10_000


def _keys(by) -> list:
    return list(by) if by else ["__g"]


def rank_ranges(df: DataFrame, value: str, by=(), buckets: int = BUCKETS) -> tuple[DataFrame, DataFrame]:
    """Rank range of every distinct value within its group.

    Returns ``(ranked, offsets)``.  ``ranked`` has the group keys, ``__v``
    (the value), ``__c`` (its count), ``__bucket`` and ``__start`` (0-based
    rank of its first copy in ascending order).  ``offsets`` has one row per
    (group, bucket) with ``__off`` (rows before the bucket) and ``__nb``.
    A missing ``by`` ranks the whole table as one group named by ``__g``.
    """
    keys = _keys(by)
    sel = [F.col(k) for k in by] if by else [F.lit(0).alias("__g")]
    base = df.select(*sel, F.col(value).cast("double").alias("__v")).where(F.col("__v").isNotNull())
    counts = base.groupBy(*keys, "__v").agg(F.count(F.lit(1)).alias("__c"))
    probs = [i / buckets for i in range(1, buckets)]
    # Stored once: approximate bounds can differ between evaluations (they
    # depend on the order rows arrive in), and the bucket of a value must be
    # the same in the offsets and in the ranks.  One row per group.
    bounds = materialize(counts.groupBy(*keys).agg(F.percentile_approx("__v", probs, ACCURACY).alias("__b")))
    # bounds and offsets hold one row per group (and bucket); adaptive
    # execution broadcasts them at run time when they are small and keeps a
    # shuffled join when a grouping has very many groups
    cb = (counts.join(bounds, keys)
          .withColumn("__bucket", F.size(F.filter("__b", lambda x: x < F.col("__v"))))
          .drop("__b"))
    per_bucket = cb.groupBy(*keys, "__bucket").agg(F.sum("__c").alias("__nb"))
    before = Window.partitionBy(*keys).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.withColumn("__off", F.coalesce(F.sum("__nb").over(before), F.lit(0)))
    inside = Window.partitionBy(*keys, "__bucket").orderBy("__v").rowsBetween(Window.unboundedPreceding, -1)
    ranked = (cb.join(offsets.select(*keys, "__bucket", "__off"), keys + ["__bucket"])
              .withColumn("__start", F.col("__off") + F.coalesce(F.sum("__c").over(inside), F.lit(0)))
              .drop("__off"))
    return ranked, offsets


def values_at_ranks(ranked: DataFrame, offsets: DataFrame, targets: DataFrame, keys: list,
                    rank_col: str = "__r") -> DataFrame:
    """Join ``targets`` (keys + rank_col, 0-based) to the value holding that rank."""
    tb = (targets.join(offsets, keys)
          .where((F.col(rank_col) >= F.col("__off")) & (F.col(rank_col) < F.col("__off") + F.col("__nb")))
          .drop("__off", "__nb"))
    return (tb.join(ranked, keys + ["__bucket"])
            .where((F.col(rank_col) >= F.col("__start")) & (F.col(rank_col) < F.col("__start") + F.col("__c")))
            .drop("__bucket", "__start", "__c"))


def exact_quantiles(df: DataFrame, value: str, probs, by=()) -> DataFrame:
    """Exact quantiles with linear interpolation at position p x (n - 1).

    One row per group and probability: keys, ``p``, ``q`` and ``n``.
    """
    keys = _keys(by)
    ranked, offsets = rank_ranges(df, value, by)
    totals = offsets.groupBy(*keys).agg(F.sum("__nb").alias("n"))
    ps = F.array(*[F.lit(float(p)) for p in probs])
    pos = totals.select(*keys, "n", F.explode(ps).alias("p")) \
        .withColumn("__pos", F.col("p") * (F.col("n") - 1))
    lo = pos.withColumn("__r", F.floor("__pos")).withColumn("__side", F.lit("lo"))
    hi = pos.withColumn("__r", F.ceil("__pos")).withColumn("__side", F.lit("hi"))
    got = values_at_ranks(ranked, offsets, lo.unionByName(hi), keys)
    wide = got.groupBy(*keys, "p", "n", "__pos").agg(
        F.max(F.when(F.col("__side") == "lo", F.col("__v"))).alias("__lo"),
        F.max(F.when(F.col("__side") == "hi", F.col("__v"))).alias("__hi"))
    frac = F.col("__pos") - F.floor("__pos")
    q = F.col("__lo") + (F.col("__hi") - F.col("__lo")) * frac
    out = wide.select(*keys, "p", q.alias("q"), "n")
    return out.drop("__g") if not by else out


def quantile_columns(df: DataFrame, value: str, probs: dict, by=()) -> DataFrame:
    """Exact quantiles pivoted to one column per name: ``probs = {"q1": 0.25, ...}``."""
    keys = list(by)
    q = exact_quantiles(df, value, list(probs.values()), by)
    aggs = [F.max(F.when(F.col("p") == float(p), F.col("q"))).alias(name) for name, p in probs.items()]
    if keys:
        return q.groupBy(*keys).agg(*aggs)
    return q.agg(*aggs)


def mean_ranks(df: DataFrame, value: str, by=()) -> DataFrame:
    """Per distinct value: its mean 1-based rank (ties share the mean)."""
    ranked, _ = rank_ranges(df, value, by)
    keys = list(by)
    return ranked.select(*keys, F.col("__v").alias(value),
                         (F.col("__start") + (F.col("__c") + 1) / 2.0).alias(f"{value}_rank"))


def ordered_row_number(df: DataFrame, partition_by: list, order_by: list,
                       name: str = "row_number", num_partitions: int | None = None) -> DataFrame:
    """Gap-free 1-based row numbers within groups, in ``order_by`` order.

    Rows are range-partitioned on (group, order) keys - sampled bounds keep
    tasks even when one group or one value holds most rows - and sorted
    within each partition.  Each partition numbers its rows locally; a small
    table of per-(group, partition) counts turns local numbers into global
    ones.  ``order_by`` should be a total order for repeatable numbers.
    The per-(group, partition) table has at most ``num_partitions`` rows per
    group boundary, so it is bounded by the partition count and broadcast.
    """
    part_cols = [F.col(c) if isinstance(c, str) else c for c in partition_by]
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order_by]
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    gcols = [f"__rn_p{i}" for i in range(len(part_cols))]
    keyed = df.withColumns({g: c for g, c in zip(gcols, part_cols)})
    sort_spec = [F.col(g).asc_nulls_first() for g in gcols] + order_cols
    # Stored once: the range bounds are sampled and the sample depends on the
    # order rows arrive in, so the counts and the numbers must come from one
    # evaluation of the partitioning, not two.
    numbered = materialize(keyed.repartitionByRange(n, *sort_spec)
                           .sortWithinPartitions(*sort_spec)
                           .withColumn("__rn_mid", F.monotonically_increasing_id())
                           .withColumn("__rn_pid", F.shiftright("__rn_mid", 33))
                           .withColumn("__rn_local", F.col("__rn_mid").bitwiseAND(F.lit((1 << 33) - 1))))
    stats = numbered.groupBy(*gcols, "__rn_pid").agg(
        F.count(F.lit(1)).alias("__rn_n"), F.min("__rn_local").alias("__rn_first"))
    w = Window.partitionBy(*gcols).orderBy("__rn_pid").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("__rn_off", F.coalesce(F.sum("__rn_n").over(w), F.lit(0)))
    stats = stats.select(*[F.col(g).alias(f"__rn_s{g}") for g in gcols],
                         F.col("__rn_pid").alias("__rn_spid"), "__rn_first", "__rn_off")
    # null-safe join on the group keys plus the partition id
    cond = [F.col(g).eqNullSafe(F.col(f"__rn_s{g}")) for g in gcols] + [F.col("__rn_pid") == F.col("__rn_spid")]
    joined = numbered.join(F.broadcast(stats), cond, "inner")
    rn = F.col("__rn_off") + (F.col("__rn_local") - F.col("__rn_first")) + 1
    return joined.select(*df.columns, rn.alias(name))


def top_k(df: DataFrame, order_by: list, k: int) -> DataFrame:
    """First k rows in order (each task keeps its own top k before merging)."""
    return df.orderBy(*order_by).limit(k)


# Hash values are counted by their first bits; the counts are what the driver sees of a table, whatever its size.
HASH_BITS = 16


def sample_exact(df: DataFrame, keys: list, n: int, seed: int) -> DataFrame:
    """Exactly ``n`` rows (all, if there are fewer), the same ones for the same rows and seed.

    Rows are taken in the order of a hash of their ``keys``.  Counts by hash
    range tell where the n-th row lies, so only rows of that one range are
    sorted; all others are kept or left where they are.
    """
    rows = materialize(df.withColumn("__hash", F.xxhash64(F.lit(seed), *keys)))
    part = F.shiftrightunsigned("__hash", 64 - HASH_BITS)
    left = n
    for found in sorted(rows.groupBy(part.alias("part")).count().collect()):
        if found["count"] > left:
            border = rows.where(part == found.part).orderBy("__hash", *keys).limit(left)
            return rows.where(part < found.part).union(border).drop("__hash")
        left -= found["count"]
    return rows.drop("__hash")
