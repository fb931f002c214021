"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestry.session import materialize


def components(edges: DataFrame) -> DataFrame:
    """``node, label``: the smallest node reachable from each node of ``edges`` (``a, b``; long).

    Every round gives a node the smallest label among its neighbours and then that label's own label, so the
    number of rounds grows with the logarithm of a path's length. Labels are written each round, so a lost
    executor repeats one round at most. No edges give no rows.
    """
    both = materialize(edges.select("a", "b").unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).where("a <> b").distinct())
    labels = materialize(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("label")))
    while True:
        offers = both.join(labels.select(F.col("node").alias("b"), "label"), "b").groupBy(F.col("a").alias("node")).agg(F.min("label").alias("offer"))
        lower = labels.join(offers, "node").select("node", F.col("label").alias("old"), F.least("label", "offer").alias("label"))
        jump = labels.select(F.col("node").alias("label"), F.col("label").alias("further"))
        after = materialize(lower.join(jump, "label", "left").select("node", "old", F.least("label", "further").alias("label")))
        if after.where("label < old").isEmpty():
            return after.select("node", "label")
        labels = after.select("node", "label")
