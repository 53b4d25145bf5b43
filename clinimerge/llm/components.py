"""Connected components of a link table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinimerge.llm.common import checkpoint


def _stars(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Hang the neighbours of each node onto the smallest of them.

    ``both_ways``: each node hands its larger neighbours over; else its smaller ones and itself.
    """
    if both_ways:
        near = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = near.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
        moved = near.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        near = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        least = near.groupBy("a").agg(F.min("b").alias("least"))
        joined = near.join(least, "a")
        moved = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(least.select("a", F.col("least").alias("b")))
    return moved.where("a != b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``id, component`` of every linked node: component is the smallest id reachable.

    ``edges`` has two id columns ``a`` and ``b``. Stars contract in a number of passes that
    grows with the logarithm of the longest chain; only two sums per pass reach the driver.
    """
    edges, before = checkpoint(edges.select("a", "b").where("a != b").distinct(), "links"), None
    while True:
        mark = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before:
            break
        before = mark
        if mark[0]:
            edges = checkpoint(_stars(_stars(edges, True), False), "links")
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    )
