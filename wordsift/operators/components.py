"""Connected components of a large graph, in rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _state(edges: DataFrame) -> tuple:
    """Number and order-free digest of the edges."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def _star(edges: DataFrame) -> DataFrame:
    """Link the neighbours in ``v`` of each ``u`` to the least of them and ``u``, which the row's ``least`` names."""
    least = edges.groupBy("u").agg(F.min("v").alias("least"))
    return edges.join(least.select("u", F.least("u", "least").alias("least")), "u")


def components(edges: DataFrame) -> DataFrame:
    """Each node of the graph but a component's least, with that least node as ``root``.

    ``edges`` has the columns ``u`` and ``v`` of one type.  Rounds of large and
    small stars (each node's neighbours are linked to their least one) take a
    number of rounds near the logarithm of the longest path.  Each round's edges
    are written to the shared checkpoint folder.
    """
    edges = edges.where("u <> v").distinct().checkpoint()
    before = None
    while (now := _state(edges)) != before:
        before = now
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _star(both).where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v")).where("u <> v").distinct()
        down = large.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        small = _star(down).select(F.explode(F.array("u", "v")).alias("u"), F.col("least").alias("v"))
        edges = small.where("u <> v").distinct().checkpoint()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
