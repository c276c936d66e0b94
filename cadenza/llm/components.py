"""Connected components of a link table by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import Scratch


def are_stars(edges: DataFrame) -> bool:
    """Whether every node of ``edges`` (a, b) with a > b has one root: no b is also an a, no a has two b."""
    roots = edges.select(F.explode(F.array(F.struct(F.col("a").alias("node"), "b"),
                                           F.struct(F.col("b").alias("node"), "b"))).alias("e")).select("e.*")
    spread = roots.groupBy("node").agg(F.min("b").alias("low"), F.max("b").alias("high"))
    return spread.agg(F.count_if(F.col("low") < F.col("high"))).first()[0] == 0


def connected_components(links: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """(node, component) for the nodes of ``links`` (a, b): component is the smallest node it reaches.

    That smallest node itself has no row.  Each round moves every neighbour of a node
    to the smallest one and is saved, so lineage stays short; rounds grow with the
    logarithm of the links.
    """
    edges = scratch.save(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                         .where("a > b").distinct(), f"{name}-0")
    turn = 0
    while not are_stars(edges):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low"))
        large = (both.where("b > a").join(lowest, "a")
                 .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct())
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(lowest, "a").select(F.explode(F.array(
            F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
            .select("e.a", "e.b").where("a > b").distinct())
        turn += 1
        edges = scratch.save(small, f"{name}-{turn}")
        scratch.drop(f"{name}-{turn - 1}")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
