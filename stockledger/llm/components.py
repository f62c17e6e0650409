"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every linked node.

    ``links`` has columns ``a`` and ``b``; the result has ``node`` and
    ``component``.  Every round takes the smallest label among the neighbours
    and then the label's own label, which shortens long chains by half.  Each
    round is written to the checkpoint folder.
    """
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
    labels = labels.select("node", F.least("node", "least").alias("component")).checkpoint()
    while True:
        near = (
            both.join(labels.select(F.col("node").alias("b"), "component"), "b")
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("component").alias("near"))
        )
        lower = labels.join(near, "node").select("node", F.col("component").alias("old"), F.least("component", "near").alias("mid"))
        onward = lower.select(F.col("node").alias("mid"), F.col("mid").alias("end"))
        following = (
            lower.join(onward, "mid", "left").select("node", "old", F.least("mid", "end").alias("component")).checkpoint()
        )
        labels = following.select("node", "component")
        if following.where("component <> old").isEmpty():
            return labels
