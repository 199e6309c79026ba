"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.llm.storage import saved


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node in ``links`` (columns ``a`` and ``b``, of one orderable type).

    Returns ``node`` and ``component``, the smallest node reachable. Each round
    first ties the larger neighbours of every node to its smallest one, then the
    node and its smaller neighbours, until only ties to the smallest node are
    left; the number of rounds grows with the logarithm of the component size.
    Every round is saved to the shared checkpoint folder, so a lost executor
    costs one round at most. Loops and repeated links are fine; rows with a null
    end are ignored. An empty table gives an empty result.
    """
    ties = saved(
        links.where("a IS NOT NULL AND b IS NOT NULL")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )
    before = None
    while True:
        both = ties.where("a <> b").union(ties.where("a <> b").select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        large = (
            both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()
        )
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a")
        after = saved(
            small.where("b <> least")
            .select(F.col("b").alias("a"), F.col("least").alias("b"))
            .union(least.select("a", "least"))
            .distinct()
        )
        now = after.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        ties, before = after, now
    tied = after.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = tied.select(F.col("component").alias("node"), "component").distinct()
    return tied.union(roots)
