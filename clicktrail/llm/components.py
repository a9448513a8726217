"""Connected components of a graph given as links, for groups of similar documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import stored


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node, component`` for every node of ``links``; a component is named by its smallest node.

    Each round a node takes the smallest label among its own and its
    neighbours', passes it to the node that its old label names, and takes
    over the label of that node.  Whole trees of labels so merge at once, and
    long chains settle in few rounds (as in FastSV, arXiv:1910.05971).  Labels
    only fall, so an unchanged sum means that none has changed.

    Links with a missing end are ignored, and so are links of a node to
    itself; an empty table gives an empty result.
    """
    links = links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a != b")
    links = stored(links.union(links.select("b", "a")).distinct())
    labels = stored(links.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("label")))
    total = None
    while True:
        now = labels.agg(F.sum(F.col("label").cast("decimal(38,0)"))).first()[0]
        if now == total:
            return labels.withColumnRenamed("label", "component")
        total = now
        named = labels.select(F.col("node").alias("b"), F.col("label").alias("least"))
        seen = links.join(named, "b").join(labels.withColumnRenamed("node", "a"), "a").select("a", "label", "least")
        beyond = labels.withColumnRenamed("label", "b").join(named, "b").select("node", "least")
        offers = seen.select(F.explode(F.array("a", "label")).alias("node"), "least").union(beyond)
        labels = stored(offers.groupBy("node").agg(F.min("least").alias("label")))
