"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sievekit.llm.steps import finish_step


def _to_smallest(near: DataFrame, lowest: DataFrame) -> DataFrame:
    return near.join(lowest, "a")


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: columns ``node`` and ``component``.

    ``links`` has two columns of one orderable type; direction, repeats and
    self-links do not matter, links with a null end are dropped.  Nodes without
    a link to another node are absent from the result.

    Every step hangs the neighbours of a node on its smallest neighbour, first the
    larger ones, then the smaller ones, until only stars are left, which takes
    about as many steps as the logarithm of the longest path.  Minima are
    aggregated before the shuffle, and a node with very many links meets its one
    minimum in a join that Spark can split.  Each step is checkpointed.
    """
    x, y = (F.col(c) for c in links.columns[:2])
    edges = links.where(x != y).select(F.greatest(x, y).alias("a"), F.least(x, y).alias("b")).distinct()
    edges = finish_step(edges)
    digest = _digest(edges)
    while digest[0]:
        both = edges.union(edges.select("b", "a").toDF("a", "b"))
        lowest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = _to_smallest(both.where("b > a"), lowest).select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = _to_smallest(larger, lowest).where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = finish_step(smaller.union(lowest.toDF("a", "b")).distinct())
        before, digest = digest, _digest(edges)
        if digest == before:
            break
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.toDF("node", "component").union(roots)


def _digest(edges: DataFrame) -> tuple[int, int]:
    n, mixed = edges.agg(F.count(F.lit(1)), F.coalesce(F.bit_xor(F.xxhash64("a", "b")), F.lit(0))).first()
    return n, mixed
