"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfold.llm.storage import stored


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest node around it.

    The large star does so for neighbours above the node, the small star for
    those below and the node itself.  Both keep what is connected.
    """
    if large:
        near = links.union(links.select("b", "a")).toDF("node", "other")
    else:
        near = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
    lowest = near.groupBy("node").agg(F.min("other").alias("lowest"))
    joined = near.join(lowest, "node")
    if large:
        moved = joined.where("other > node").select("other", F.least("lowest", "node"))
    else:
        moved = joined.select("other", "lowest").union(lowest.select("node", "lowest"))
    return moved.toDF("a", "b").where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """Columns ``node, root`` for every node of ``links`` (columns ``a, b``) that isn't its component's smallest.

    The number of rounds grows with the logarithm of the longest path; every
    round's links are written, so no lineage builds up.
    """
    links = stored(links.select("a", "b").where("a <> b").distinct(), "links")
    before = None
    while True:
        links = stored(_star(_star(links, large=True), large=False), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
