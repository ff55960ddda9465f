"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autolot.llm.storage import materialize


def _lowered(links: DataFrame, downward: bool) -> DataFrame:
    """Hang neighbours onto the smallest node near them.

    For each node, its larger neighbours (or, with ``downward``, itself and its
    smaller neighbours) are linked to the smallest of the neighbourhood.
    """
    if downward:
        sides = links
    else:
        sides = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = sides.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    near = sides.join(lowest, "a")
    moved = near.where("b > a" if not downward else "b <> root").select(F.col("b").alias("a"), F.col("root").alias("b"))
    if downward:
        moved = moved.unionByName(lowest.select("a", F.col("root").alias("b")))
    return moved.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node that it can reach.

    ``links`` has columns ``a`` and ``b``; direction and repeats don't matter.
    Returns ``node`` and ``root`` for each node that has a link to another one,
    roots included.  Each round replaces the links by fewer and shorter ones, so
    the number of rounds grows with the logarithm of the longest path.
    """
    links = materialize(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    state = None
    while True:
        links = materialize(_lowered(_lowered(links, downward=False), downward=True), "links")
        found = links.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long")), F.countDistinct("a")).first()
        if found == state:
            break
        state = found
    rooted = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return rooted.unionByName(rooted.select(F.col("root").alias("node"), "root").distinct())
