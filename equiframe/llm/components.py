"""Connected components of a link table, by repeated minimum labels in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equiframe.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (columns ``a, b``); the root is the smallest node reachable.

    Each step gives a node the smallest label among its neighbours and then
    follows that label to its own label, so long chains shrink by halves. Labels
    are written after each step. Minima are taken before the shuffle, so a node
    with very many links sends few rows.
    """
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = materialize(both.distinct(), "links")
    labels = materialize(both.groupBy("a").agg(F.min("b").alias("near")).select(F.col("a").alias("node"), F.least("a", "near").alias("root")), "labels")
    while True:
        near = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("root").alias("near"))
        lower = labels.join(near, F.col("node") == F.col("a"), "left").select("node", "root", F.least("root", "near").alias("lower"))
        roots = labels.select(F.col("node").alias("via"), F.col("root").alias("via_root"))
        step = lower.join(roots, F.col("lower") == F.col("via"), "left").select("node", F.least("lower", "via_root").alias("root"), (F.least("lower", "via_root") < F.col("root")).alias("moved"))
        step = materialize(step, "labels")
        labels = step.select("node", "root")
        if step.where("moved").isEmpty():
            return labels
