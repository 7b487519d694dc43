"""Connected components of an undirected graph held as a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from treatlift.llm.shared import scratch_table


def _with_smallest(edges: DataFrame) -> DataFrame:
    """Edges with the smallest of each ``a`` and its neighbours ``b``. The
    minimum is aggregated and joined back, so that the links of one node can
    be dealt to many tasks."""
    lowest = edges.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("at"), "low")
    return edges.join(lowest, F.col("a") == F.col("at")).select("a", "b", F.least("low", "a").alias("low"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (columns ``a``, ``b``
    of one orderable type), where component is the smallest node reachable.

    Alternates two steps until nothing changes: link each node's larger
    neighbours to its smallest one, then each node and its smaller neighbours
    to the smallest of them. Every component ends as a star; the number of
    turns grows with the logarithm of its size. Self-links and repeated links
    do no harm; no edges give no rows."""
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = scratch_table(links, "links")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = _with_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowered = _with_smallest(links)
        turned = (
            lowered.select(F.col("b").alias("a"), F.col("low").alias("b"))
            .unionByName(lowered.select("a", F.col("low").alias("b")))
            .where("a <> b")
            .distinct()
        )
        links = scratch_table(turned, "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before:
            break
        before = now
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
