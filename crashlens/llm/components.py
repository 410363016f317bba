"""Connected components of a link table, without gathering links or components anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.workspace import written


def _point_at_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Replace each node's links by links to the smallest node it sees.

    ``larger_only`` re-points the node's larger neighbours and looks at all of them; otherwise
    only the smaller neighbours (and the node itself) take part. Alternating the two turns
    every component into a star around its smallest node.
    """
    if larger_only:
        seen = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        seen = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    smallest = seen.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    moved = seen.join(smallest, "a")
    if larger_only:
        moved = moved.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        own = smallest.select("a", F.col("low").alias("b"))
        moved = moved.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(own)
    return moved.where(F.col("a") != F.col("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links``; component is its smallest node.

    ``links`` has two columns of comparable ids; direction, repeats and self-links do not
    matter, and links with a NULL end are ignored. Nodes without links are not returned. Each
    step is a grouped minimum and a join, stored in shared storage; steps stop when the links
    no longer change, after a number of steps that grows with the logarithm of the nodes.
    """
    first, second = links.columns[:2]
    links = written(
        links.select(F.col(first).alias("a"), F.col(second).alias("b")).where(F.col("a") != F.col("b")).distinct(),
        "components",
    )
    state = None
    while True:
        checksum = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if checksum == state or checksum[0] == 0:
            break
        state = checksum
        links = written(_point_at_smallest(_point_at_smallest(links, True), False), "components")
    centres = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(centres)
