"""Connected components of a link table of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from limnos.session import materialize


def _to_minimum(edges: DataFrame, name: str) -> DataFrame:
    """Link every `b` of a node `a` to the smallest of them; `a` itself counts among its own.

    The minima are written first, so both sides of the join are plain shuffles that
    adaptive execution can split when one node has very many links.
    """
    least = materialize(edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least")), f"{name}-least")
    return edges.join(least, "a")


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node, as (node, component).

    `links` has two long columns, `a` and `b`. Nodes are re-linked in turn to the
    smallest neighbour: first the larger neighbours of each node, then the smaller
    ones and the node itself. The links shrink to stars around each component's
    smallest node in a number of rounds that grows with the logarithm of the size.
    """
    edges = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _to_minimum(both, "larger").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = materialize(larger.distinct(), "larger")
        joined = _to_minimum(larger, "smaller")
        smaller = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).union(joined.select("a", F.col("least").alias("b")))
        edges = materialize(smaller.where("a <> b").distinct(), "links")
        before, state = state, edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
