"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pantry.operators.numbering import materialize


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Return (node, component) for every node of ``links``; component is its smallest node.

    Each round hangs all neighbours of a node on the smallest one near it, first those above
    the node and then those below it, until every component is a star around its smallest
    node. That takes a number of rounds that grows with the logarithm of the longest chain, and
    a node with very many links is never gathered into one task: its minimum is combined
    before the shuffle and its links are joined back. Null ends and self-links say nothing and
    are skipped, so nodes without a link to another node aren't returned.
    """
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"), F.col(a).alias("_a"), F.col(b).alias("_b"))
    edges = materialize(edges.where("_a <> _b").select("u", "v").distinct())
    seen = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen or state[0] == 0:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(edges.select("v", "v")).distinct()
        seen = state
        edges = materialize(_hang_lower(_hang_upper(edges)))


def _hang_upper(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node among it and its neighbours."""
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _hang_lower(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of these."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least.select("u", F.col("m").alias("v"))).distinct()
