"""Connected components of a graph too large for one machine, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesfeed.session import shared_dir


def _toward_least(links: DataFrame) -> DataFrame:
    """Each node's neighbours, tied to the least of them and the node itself."""
    least = links.groupBy("node").agg(F.min("other").alias("least"))
    return links.join(least, "node").select("node", "other", F.least("node", "least").alias("least"))


def connected_components(links: DataFrame) -> DataFrame:
    """`node` and `root`, the least node that it is linked to over any number of `links` (`node`, `other`).

    Only nodes other than their root are returned. Every round ties neighbours to the least one they
    know, first the larger ones, then the smaller ones, until each node is tied to its root alone. The
    links never leave the executors; a node with very many of them is reduced before each shuffle."""
    shared_dir(links.sparkSession)  # a local session without a checkpoint folder gets one
    links = links.where("node <> other").select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")).distinct().checkpoint()
    known = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == known or not state[0]:
            return links.withColumnRenamed("other", "root")
        known = state
        both = links.union(links.select("other", "node"))
        larger = _toward_least(both).where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other"))
        smaller = _toward_least(larger.where("node <> other").distinct())
        tied = smaller.select(F.col("other").alias("node"), F.col("least").alias("other")).union(smaller.select("node", F.col("least").alias("other")))
        links = tied.where("node <> other").distinct().checkpoint()
