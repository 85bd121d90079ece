"""Connected components of links between rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_dir


def _to_lowest(links: DataFrame, keep_larger: bool) -> DataFrame:
    """Point each node's larger (or else smaller) neighbours to the lowest node around it."""
    both = links.union(links.select("b", "a"))
    lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    near = both.join(lowest, "a")
    if keep_larger:
        moved = near.filter(F.col("b") > F.col("a")).select("b", "low")
    else:
        moved = near.filter(F.col("b") < F.col("a")).select(F.explode(F.array("a", "b")).alias("b"), "low")
    return moved.toDF("a", "b").filter("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the lowest node it is linked to, over any number of links) from links ``a``, ``b``.

    Two steps alternate until nothing changes: larger neighbours move to the
    lowest node around a node, then smaller ones do.  Only minima are grouped,
    so a node with very many links costs one partial row per task.
    """
    checkpoint_dir(links.sparkSession)
    links = links.toDF("a", "b")
    nodes = links.select("a").union(links.select("b")).distinct()
    links, before = links.filter("a <> b").distinct().checkpoint(), None
    while True:
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
        links = _to_lowest(_to_lowest(links, keep_larger=True), keep_larger=False).checkpoint()
    return nodes.toDF("node").join(links.toDF("node", "component"), "node", "left").select(
        "node", F.coalesce("component", "node").alias("component"))
