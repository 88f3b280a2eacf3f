"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airloom.llm.common import Scratch


def component_roots(edges: DataFrame, scratch: Scratch, name: str = "links") -> DataFrame:
    """``id`` and ``root`` of every id of ``edges`` (a, b: long) that isn't the smallest of its component.

    Alternates two steps until nothing changes: each id hands its larger
    neighbours, then its smaller ones, to the smallest id around it.  A step
    never has more edges than the one before plus one per id, so ids with very
    many neighbours stay harmless, and the number of steps grows with the
    logarithm of the longest chain.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges, state, step = scratch.gather(edges, f"{name}-0"), None, 0
    while True:
        both = edges.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        nearest = larger.groupBy("a").agg(F.min("b").alias("least"))
        # The smallest neighbour gets the id itself, and the id's other neighbours.
        handed = F.when(F.col("b") > F.col("least"), F.col("b")).otherwise(F.col("a"))
        after = larger.join(nearest, "a").select(handed.alias("a"), F.col("least").alias("b")).distinct()
        step += 1
        after = scratch.gather(after, f"{name}-{step}")
        scratch.drop(f"{name}-{step - 1}")
        now = after.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return after.select(F.col("a").alias("id"), F.col("b").alias("root"))
        edges, state = after, now
