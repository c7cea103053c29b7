"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbars.llm.tables import written


def _towards_minimum(edges: DataFrame, *, larger: bool) -> DataFrame:
    """Re-hang links on each node's smallest neighbour.

    With ``larger`` a node re-hangs its larger neighbours, otherwise its smaller
    ones and itself. Alternating the two turns every component into a star around
    its smallest node, without ever holding a node's neighbours in one row.
    """
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else edges
    nearest = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
    joined = both.join(nearest, "a")
    if larger:
        moved = joined.filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = joined.filter("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        moved = moved.unionByName(nearest.select("a", F.col("m").alias("b")))
    return moved.filter("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` of every node that has a link in ``links(a, b)``.

    ``component`` is the smallest node reachable. Self-links and links with a null
    end are ignored, repeats and direction do not matter.
    """
    edges = written(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"), F.expr("a + b AS ends"))
        .filter("a != b AND ends IS NOT NULL")
        .select("a", "b")
        .distinct(),
        "component-links",
    )
    state = None
    while True:
        summary = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if summary == state or summary[0] == 0:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        state = summary
        edges = written(_towards_minimum(_towards_minimum(edges, larger=True), larger=False), "component-links")
