"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chanalytics.llm.storage import stored


# A node counts as a hub from so many links on, and if it has at least one in ``HUBS`` of all. As a link has two
# ends, there are at most twice ``HUBS`` hubs, however large the graph is.
HUB_LINKS, HUBS = 1000, 1000


def _towards_smallest(links: DataFrame, smaller_only: bool, n_links: int) -> DataFrame:
    """Link every node's neighbours to the smallest of them, one turn of the star method."""
    if smaller_only:
        sides = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    else:
        sides = links.select(F.col("a").alias("u"), F.col("b").alias("v")).union(links.select("b", "a"))
    smallest = sides.groupBy("u").agg(F.min("v").alias("m"), F.count("*").alias("n")).select(
        "u", F.least("u", "m").alias("m"), "n")
    # The links of a hub stay where they are; only those of other nodes are brought together.
    hubs = smallest.where(F.col("n") >= max(HUB_LINKS, n_links // HUBS)).select("u", F.col("m").alias("hub_m"))
    sides = sides.join(F.broadcast(hubs), "u", "left")
    joined = sides.where("hub_m IS NOT NULL").select("u", "v", F.col("hub_m").alias("m")).union(
        sides.where("hub_m IS NULL").join(smallest, "u").select("u", "v", "m"))
    if smaller_only:
        moved = joined.select(F.col("v").alias("a"), F.col("m").alias("b")).union(
            smallest.select(F.col("u").alias("a"), F.col("m").alias("b")))
    else:
        moved = joined.where("v > u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    return moved.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every linked node; a component is named by its smallest node.

    ``links`` has integer columns ``a`` and ``b``. Neighbours are linked to ever
    smaller nodes until each component is a star, which takes about log(size) turns;
    each turn is stored, so its lineage stays short. No node's links are gathered in
    one place.
    """
    links = stored(links.select("a", "b").where("a <> b").distinct(), "links")
    previous, n_links = None, links.count()
    while True:
        turned = stored(_towards_smallest(links, False, n_links), "links")
        links = stored(_towards_smallest(turned, True, n_links), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == previous:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())
        previous, n_links = state, state[0]
