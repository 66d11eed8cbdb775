"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queuelens.session import materialize


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Link neighbours of each node to the smallest one: the larger neighbours, or the node and the smaller ones."""
    if large:
        around = links.union(links.select("b", "a"))
        smallest = around.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        moved = around.join(smallest, "a").filter("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    else:
        down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        smallest = down.groupBy("a").agg(F.min("b").alias("root"))
        moved = down.join(smallest, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).union(smallest)
    return moved.filter("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``id, root`` for every node that has a link, ``root`` being the smallest id of its component.

    ``links`` has the long columns ``a`` and ``b``.  Large and small stars alternate until
    nothing changes (about log n rounds), so hubs shrink to one link per node.
    """
    links = materialize(links.select("a", "b").filter("a != b").distinct(), "links")
    seen = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == seen or not state[0]:
            break
        seen = state
        links = materialize(_star(_star(links, large=True), large=False), "links")
    return links.select(F.col("a").alias("id"), F.col("b").alias("root")).union(links.select("b", "b").distinct())
