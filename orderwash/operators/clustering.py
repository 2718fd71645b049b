"""Greedy leader clustering on a similarity graph, computed in parallel rounds.

Sequentially, names are walked in a fixed order; an unclaimed name becomes a
leader and claims every unclaimed name similar to it.  A name therefore ends
up a member exactly when some earlier neighbour is a leader, and its leader is
the earliest such neighbour: the leaders are the lexicographically first
maximal independent set of the graph (Blelloch, Fineman and Shun, SPAA 2012).
A name without an undecided earlier neighbour is a leader, so its later
neighbours are members; each round finds those and drops every edge that touches
one.  What is left shrinks from round to round, until no edge remains.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderwash.session import cut_lineage


def greedy_leaders(nodes: DataFrame, edges: DataFrame, node: str = "name", order: str = "order") -> DataFrame:
    """``(node, leader)`` for every node.

    ``nodes`` has a unique ``node`` column and a comparable ``order`` column
    (the walk order); ``edges`` has columns ``a``, ``b`` naming similar nodes
    in either direction (self loops are ignored).
    """
    keyed = nodes.select(F.col(node).alias("_n"), F.col(order).alias("_o"))
    e = edges.select(F.col("a").alias("_x"), F.col("b").alias("_y")).filter(F.col("_x") != F.col("_y"))
    both = cut_lineage(e.unionByName(e.select(F.col("_y").alias("_x"), F.col("_x").alias("_y"))).distinct())
    # For each node x, its earlier neighbours y.
    earlier = cut_lineage(
        both.join(keyed.withColumnRenamed("_n", "_x").withColumnRenamed("_o", "_ox"), "_x")
        .join(keyed.withColumnRenamed("_n", "_y").withColumnRenamed("_o", "_oy"), "_y")
        .filter(F.col("_oy") < F.col("_ox"))
        .select("_x", "_y", "_oy")
    )
    claims = claimed(earlier.select(F.col("_x").alias("later"), F.col("_y").alias("earlier"), F.col("_oy").alias("order")))
    return keyed.join(claims.withColumnRenamed("later", "_n"), "_n", "left").select(
        F.col("_n").alias(node), F.coalesce("leader", "_n").alias("leader")
    )


def claimed(edges: DataFrame) -> DataFrame:
    """``(later, leader)`` for every node that a leader claims.

    ``edges`` holds each pair of similar nodes once: later, earlier and order,
    the earlier one's place in the walk.
    """
    live, members = edges.select(F.col("later").alias("_x"), F.col("earlier").alias("_y")), []
    while not live.isEmpty():  # the earliest name with an edge makes a member every round
        waiting = live.select(F.col("_x").alias("_y")).distinct()
        found = cut_lineage(live.join(waiting, "_y", "left_anti").select("_x").distinct())
        members.append(found)
        live = cut_lineage(live.join(found, "_x", "left_anti").join(found.withColumnRenamed("_x", "_y"), "_y", "left_anti"))
    if members:
        edges = edges.join(reduce(DataFrame.union, members).withColumnRenamed("_x", "earlier"), "earlier", "left_anti")
    return edges.groupBy("later").agg(F.min_by("earlier", "order").alias("leader"))
