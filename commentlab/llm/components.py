"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commentlab.session import ensure_checkpoint_dir


def _signature(edges: DataFrame) -> tuple:
    """Changes whenever the edge set changes."""
    row = edges.agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)")).alias("h")
    ).first()
    return row["n"], row["h"]


def component_roots(links: DataFrame) -> DataFrame:
    """``node, root`` for every linked node but the roots: the smallest node it can reach.

    ``links`` has two long columns, the ends of each link, in any order.
    Alternates two steps until nothing changes: each node hands all its larger
    neighbours to its smallest one, then all its smaller ones.  The number of
    rounds grows with the logarithm of the longest path.  Every round is cut off
    by a checkpoint in the shared folder, and minima are combined before the
    shuffle, so a node with very many links is no burden.
    """
    ensure_checkpoint_dir(links.sparkSession)
    a, b = (F.col(c) for c in links.columns[:2])
    edges = (
        links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
        .filter("node != root")
        .distinct()
        .checkpoint()
    )
    before = None
    while (now := _signature(edges)) != before:
        before = now
        both = edges.union(edges.select("root", "node")).toDF("hub", "end")
        least = both.groupBy("hub").agg(F.least(F.min("end"), F.first("hub")).alias("low"))
        large = (
            both.join(least, "hub")
            .filter("end > hub")
            .select(F.col("end").alias("node"), F.col("low").alias("root"))
            .distinct()
        )
        lowest = large.groupBy("node").agg(F.min("root").alias("low"))
        edges = (
            large.join(lowest, "node")
            .select(F.explode(F.array(F.struct("node", "low"), F.struct(F.col("root").alias("node"), "low"))).alias("e"))
            .select("e.node", F.col("e.low").alias("root"))
            .filter("node != root")
            .distinct()
            .checkpoint()
        )
    return edges
