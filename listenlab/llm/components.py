"""Connected components of a link table, by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from listenlab.llm.common import saved


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component): smallest id reachable, for every id in the links (a, b).

    Each round points every vertex at its lowest known neighbour, first through
    that neighbour's own lowest one, and stops when nothing changes. Rounds grow
    with the logarithm of the longest chain; links stay spread over tasks, also
    those of a vertex that many others link to.
    """
    def lowest(edges: DataFrame) -> DataFrame:
        return edges.groupBy("high").agg(F.min("low").alias("least"))

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())

    edges = saved(links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct())
    before = state(edges)
    while before[0]:
        through = lowest(edges).withColumnsRenamed({"high": "low", "least": "further"})
        large = edges.join(through, "low", "left").select("high", F.coalesce("further", "low").alias("low")).distinct()
        own = large.join(lowest(large), "high")
        small = own.select(F.explode(F.array(F.struct("high", F.col("least").alias("low")),
                                             F.struct(F.col("low").alias("high"), F.col("least").alias("low")))).alias("e"))
        edges = saved(small.select("e.*").where("high <> low").distinct())
        after = state(edges)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("low").alias("id"), F.col("low").alias("component")).distinct()
    return edges.select(F.col("high").alias("id"), F.col("low").alias("component")).union(roots)
