"""Connected components of a link table, by minimum labels with shortcuts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.runtime import pin


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable id of every linked node, as ``(id, component_id)``.

    ``links`` has integer columns ``a`` and ``b``; direction, repeats and loops
    don't matter, links with a null end are ignored. Each round takes the
    smallest label among a node's neighbours and then the label of that label,
    so the rounds grow with the logarithm of the longest path. Every round is
    written to the shared scratch folder; only a count reaches the driver.
    """
    links = links.dropna(subset=["a", "b"])
    both = pin(links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = pin(both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.col("a")).alias("component_id")))
    while True:
        near = both.join(labels, both.b == labels.id).groupBy("a").agg(F.min("component_id").alias("near"))
        lower = labels.join(near, labels.id == near.a, "left").select(
            "id", F.col("component_id").alias("old"), F.least("component_id", "near").alias("new")
        )
        parent = labels.select(F.col("id").alias("new"), F.col("component_id").alias("above"))
        step = pin(lower.join(parent, "new", "left").select("id", "old", F.least("new", "above").alias("component_id")))
        labels = step.select("id", "component_id")
        if step.where(F.col("old") != F.col("component_id")).isEmpty():
            return labels
