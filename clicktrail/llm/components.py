"""Connected components of a link table, by alternating star contractions.

Each round links every node to the smallest node near it: first for the larger
neighbours of each node, then for the smaller ones (Kiveris et al., "Connected
Components in MapReduce and Beyond").  The links never grow in number, a hub is
reduced by a partial ``min`` rather than gathered, and a handful of rounds is
enough even for long chains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.llm.stored import stored


def _large_star(links: DataFrame) -> DataFrame:
    both = links.select(F.explode(F.array(F.struct(F.col("a").alias("u"), F.col("b").alias("v")),
                                          F.struct(F.col("b").alias("u"), F.col("a").alias("v")))).alias("l")).select("l.*")
    low = both.groupBy("u").agg(F.least(F.first("u"), F.min("v")).alias("m"))
    return both.where("v > u").join(low, "u").select(F.col("v").alias("a"), F.col("m").alias("b")).where("a <> b").distinct()


def _small_star(links: DataFrame) -> DataFrame:
    low = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(low, "a").select(F.explode(F.array(
        F.struct(F.col("b").alias("a"), F.col("m").alias("b")), F.struct("a", F.col("m").alias("b")))).alias("l"))
    return moved.select("l.*").where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node in ``links`` (two columns of longs).

    ``component`` is the smallest node reachable.  Links of a node to itself and
    links with a null end say nothing and are left out; no links give no rows.
    """
    a, b = links.columns[:2]
    now = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(f"`{a}` <> `{b}`").distinct()
    now = stored(now, "components")
    state = None
    while True:
        sums = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if sums == state or not sums[0]:
            break
        state = sums
        now = stored(_small_star(_large_star(now)), "components")
    roots = now.select(F.col("b").alias("node")).distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        roots.select("node", F.col("node").alias("component")))
