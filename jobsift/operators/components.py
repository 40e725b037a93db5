"""Connected components of a graph that is given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift.scratch import Scratch


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """Map every ``node`` of ``links`` (columns a and b, longs) to a ``component`` that its neighbours share.

    Each round lets every node follow its neighbours towards the one with most links (of equals, the first in an
    order drawn anew), then contracts the links accordingly. Stars vanish at once, and of long chains most nodes. The component is named by one of its nodes; without links the result is empty. All tables, the
    result included, live in ``scratch``.
    """
    links = scratch.store(links.where("a != b").select("a", "b").distinct())
    rounds = []
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        degrees = both.groupBy("a").agg(F.count("*").alias("degree"))
        near = both.union(degrees.select("a", "a")).join(degrees.toDF("b", "degree"), "b")
        rank = F.struct(-F.col("degree"), F.xxhash64("b", F.lit(len(rounds))), F.col("b").alias("b"))
        step = scratch.store(near.groupBy("a").agg(F.min(rank)["b"].alias("b")))
        for _ in range(2):  # to the neighbour's neighbour, and twice as far again
            step = step.join(step.toDF("b", "next"), "b").select("a", F.col("next").alias("b"))
        step = scratch.store(step)
        rounds.append(step)
        links = scratch.store(
            links.join(step.toDF("a", "first"), "a").join(step.toDF("b", "second"), "b").where("first != second")
            .select(F.least("first", "second").alias("a"), F.greatest("first", "second").alias("b")).distinct())
    if not rounds:
        return links.toDF("node", "component")
    found = rounds[0].toDF("node", "component")
    for step in rounds[1:]:
        found = (found.join(step.toDF("component", "next"), "component", "left")
                 .select("node", F.coalesce("next", "component").alias("component")))
    return scratch.store(found)
