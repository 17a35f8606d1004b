"""Connected components of an undirected graph given as an edge list.

Alternating large-star and small-star rounds (Kiveris et al., "Connected Components in MapReduce
and Beyond", SoCC 2014) turn every component into a star around its least node in O(log^2 n)
rounds, however long its chains.  Each round is a few grouped aggregations and joins; the edge
set is checkpointed to the session's checkpoint folder after every round so lineage stays short
and a lost executor only costs the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import checkpoint_root


def _symmetric(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every strictly larger neighbour of u to the least node of u's neighbourhood."""
    sym = _symmetric(edges)
    mins = sym.groupBy("u").agg(F.min("v").alias("_m")).withColumn("_m", F.least("u", "_m"))
    return (
        sym.where(F.col("v") > F.col("u"))
        .join(mins, "u")
        .select(F.col("v").alias("u"), F.col("_m").alias("v"))
        .where(F.col("u") != F.col("v"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect u and every smaller neighbour of u to the least of them."""
    sym = _symmetric(edges)
    smaller = sym.where(F.col("v") < F.col("u"))
    mins = smaller.groupBy("u").agg(F.min("v").alias("_m"))
    spokes = smaller.join(mins, "u").select(F.col("v").alias("u"), F.col("_m").alias("v"))
    centre = mins.select("u", F.col("_m").alias("v"))
    return spokes.unionByName(centre).where(F.col("u") != F.col("v")).distinct()


def connected_components(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Label of every node that has an edge: (node, component) with component = least node.

    ``edges`` has columns ``u`` and ``v`` (bigint).  Raises if the rounds do not converge within
    ``max_rounds`` (they converge in O(log^2 n) rounds).
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    current = edges.select("u", "v").where(F.col("u") != F.col("v")).distinct().checkpoint()
    for _ in range(max_rounds):
        nxt = _small_star(_large_star(current)).checkpoint()
        same = nxt.count() == current.count() and nxt.join(
            current, ["u", "v"], "left_anti"
        ).isEmpty()
        current = nxt
        if same:
            break
    else:
        raise RuntimeError("connected components did not converge")
    # Now every edge points from a node to the least node of its component.
    labels = current.select(F.col("u").alias("node"), F.col("v").alias("component"))
    centres = labels.select(F.col("component").alias("node"), "component").distinct()
    return labels.unionByName(centres).distinct()
