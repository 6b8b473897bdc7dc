"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.sinks import stage


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``label`` (the smallest node it is connected with) from links ``a``, ``b``.

    Every round a node takes the smallest label among its neighbours, then its label's
    label, so long chains shrink geometrically. A round's labels are written to shared
    storage. Ends when no label changes; no links give no rows.
    """
    both, _ = stage(links.select(F.col("a").alias("node"), F.col("b").alias("next"))
                    .union(links.select("b", "a")), "links")
    labels = both.groupBy("node").agg(F.min("next").alias("next")).select(
        "node", F.least("node", "next").alias("label"))
    while True:
        labels, _ = stage(labels, "labels")
        reached = (both.join(labels.withColumnRenamed("node", "next"), "next")
                   .groupBy("node").agg(F.min("label").alias("reached")))
        nearer = labels.join(reached, "node").select(
            "node", F.col("label").alias("before"), F.least("label", "reached").alias("label"))
        jumps = labels.select(F.col("node").alias("label"), F.col("label").alias("jump"))
        updated, _ = stage(nearer.join(jumps, "label").select(
            "node", "before", F.least("label", "jump").alias("label")), "labels")
        if updated.where(F.col("label") != F.col("before")).isEmpty():
            return labels
        labels = updated.select("node", "label")
