"""Connected components of a large graph by repeated random contraction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _ranked(node: str, turn: int) -> Column:
    return F.struct(F.xxhash64(F.lit(turn), node).alias("rank"), F.col(node).alias("node"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the undirected ``edges`` (``a``, ``b``).

    ``component`` is some node of the same component, equal for all its nodes. Loops and repeated
    edges are harmless; an empty graph gives an empty result.

    Each round gives every node the neighbour (or itself) that ranks first in an order drawn anew
    for the round, and replaces both ends of every edge by those choices. That shrinks a chain of
    any order by a constant factor, so rounds grow with the logarithm of the longest chain. Choices
    are partial minima and joins, so a node with very many neighbours is never held in one task.
    """
    left = edges.select("a", "b").where("a != b").distinct().checkpoint()
    members = None
    turn = 0
    while not left.isEmpty():
        turn += 1
        ends = left.unionByName(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        choice = (
            ends.groupBy("a")
            .agg(F.min(_ranked("b", turn)).alias("nearest"))
            .select(F.col("a").alias("node"), F.least("nearest", _ranked("a", turn))["node"].alias("next"))
            .checkpoint()
        )
        if members is None:
            members = choice.withColumnRenamed("next", "component")
        else:
            members = (
                members.join(choice.withColumnRenamed("node", "component"), "component", "left")
                .select("node", F.coalesce("next", "component").alias("component"))
                .checkpoint()
            )
        left = (
            left.join(choice.select(F.col("node").alias("a"), F.col("next").alias("to_a")), "a")
            .join(choice.select(F.col("node").alias("b"), F.col("next").alias("to_b")), "b")
            .where("to_a != to_b")
            .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b"))
            .distinct()
            .checkpoint()
        )
    if members is None:
        return left.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members
