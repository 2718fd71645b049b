"""Connected components of large link tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderwash.session import cut_lineage


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``links`` (a, b) as (node, label), where label is the smallest node that can be reached.

    Alternates two steps (Kiveris et al., SoCC 2014): every node points its
    larger, then its smaller neighbours to the smallest one, until each
    component is a star.  The table never grows, only minima are gathered per
    node, and each step is written, so a lost executor costs one step.
    """
    links = cut_lineage(links.select("a", "b").where("a != b").distinct())
    state = _state(links)
    while True:
        both = links.union(links.select("b", "a"))
        least = cut_lineage(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least")))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = cut_lineage(large.where("a != b").distinct())
        least = cut_lineage(large.groupBy("a").agg(F.min("b").alias("least")))
        links = large.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = cut_lineage(links.union(least).distinct())
        before, state = state, _state(links)
        if state == before:
            nodes = links.select(F.col("a").alias("node"), F.col("b").alias("label"))
            return nodes.union(links.select("b", "b").distinct())
