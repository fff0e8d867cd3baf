"""Connected components of a large set of links, without bringing links to one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peakwatch.session import cut_lineage


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node``, ``component`` for every node that a link names; the component is its smallest node.

    Alternates two star steps: every node hands its larger neighbours, then
    its smaller ones, to its smallest neighbour.  Links only ever move to
    smaller nodes, so they end as stars around each component's smallest node,
    after a number of steps logarithmic in the longest path.  A node's
    neighbours are never gathered: the minimum is an aggregate that is joined
    back, which Spark can split for a node with very many links.  Links with a
    null end are ignored; an empty table gives an empty result.
    """
    edges = cut_lineage(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct())
    before = None
    while True:
        both = edges.unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = (edges.select(F.col("v").alias("u"), F.col("u").alias("far")).join(lowest, "u")
                 .select(F.col("far").alias("u"), F.col("m").alias("v")).distinct())
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(lowest, "u").select(F.explode(F.array(
            F.struct(F.col("v").alias("u"), F.col("m").alias("v")),
            F.struct("u", F.col("m").alias("v")))).alias("e")).select("e.*").where("u != v").distinct())
        edges = cut_lineage(small)
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionAll(roots)
