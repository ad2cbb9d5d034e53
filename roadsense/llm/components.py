"""Connected components of links that may outgrow any one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadsense.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach.

    links: columns a and b, ids of any order; repeated links, links of an id with itself and nulls
    are allowed. Returns id and component for every id that has a link with another one, except
    the components' smallest ids.

    Each round points all larger neighbours of an id, then all smaller ones, at the smallest of
    them, until only stars remain; that takes few rounds even for long chains. Every step reduces
    per id before it shuffles, and each round is stored in the shared checkpoint folder.
    """
    edges = cut_lineage(
        links.where("a <> b").select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("component")).distinct()
    )
    state = _summary(edges)
    while True:
        both = edges.union(edges.select("component", "id"))
        lowest = both.groupBy("id").agg(F.least("id", F.min("component")).alias("low"))
        larger = both.join(lowest, "id").where("component > id").select(F.col("component").alias("id"), F.col("low").alias("component")).distinct()
        lowest = larger.groupBy("id").agg(F.min("component").alias("low"))
        smaller = larger.join(lowest, "id").where("component > low").select(F.col("component").alias("id"), "low")
        edges = cut_lineage(smaller.union(lowest).distinct().toDF("id", "component"))
        before, state = state, _summary(edges)
        if state == before:
            return edges


def _summary(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("id", "component"))).first())
