"""Connected components of an edge table, entirely as joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.storage import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node that occurs in ``edges(a long, b long)`` with the smallest node it reaches.

    Alternates the large-star and small-star steps of Kiveris et al. (2014), which rewire each node's
    neighbours to the smallest of them, until every component is a star around its smallest node; the
    rounds grow with the logarithm of the node count. Each step takes a minimum per node (combined
    before the shuffle) and joins it back, so a node with very many links is never gathered: adaptive
    execution splits its rows. Loops and repeated edges are ignored, as are edges with a null end.
    Returns ``node, component`` for nodes that have at least one edge; an empty input gives no rows.
    """
    links = materialize(
        edges.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "components")
    state = _fingerprint(links)
    while state[0]:
        links = materialize(_small_star(_large_star(links)), "components")
        state, before = _fingerprint(links), state
        if state == before:
            break
    stars = links.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return stars.unionByName(links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())


def _fingerprint(links: DataFrame) -> tuple:
    """Row count and an order-free hash; equal before and after a round once nothing moves."""
    return tuple(links.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(u, v))")).first())


def _large_star(links: DataFrame) -> DataFrame:
    """Every larger neighbour of a node is linked to the node's smallest neighbour instead."""
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    smallest = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
    return (both.join(smallest, "u").where(F.col("v") > F.col("u"))
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """A node and its smaller neighbours are linked to the smallest of them."""
    smallest = links.groupBy("u").agg(F.min("v").alias("m"))
    moved = links.join(smallest, "u").where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(smallest.select("u", F.col("m").alias("v"))).distinct()
