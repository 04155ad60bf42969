"""Transitive walks over a parent pointer (``child -> parent``) table.

The walk is a loop of equi-joins, one per level, each pinned with a reliable
checkpoint so lineage stays short; the loop ends when no chain can be
extended. Only a boolean (is the frontier empty) reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.runtime import pin


def ancestor_chains(nodes: DataFrame, node: str, parent: str, max_levels: int | None = None) -> DataFrame:
    """Every (node, ancestor, level) pair: level 1 is the parent, 2 its parent...

    A chain stops at a null parent, at a parent that is not a node, or before
    an id already on the chain (the node itself included), so cycles end.
    Returns ``node, ancestor bigint, level int``.
    """
    edges = nodes.select(F.col(node).alias("_child"), F.col(parent).alias("_parent")).filter(
        F.col("_parent").isNotNull()
    )
    known = nodes.select(F.col(node).alias("_parent")).distinct()
    edges = edges.join(known, "_parent", "left_semi").filter(F.col("_child") != F.col("_parent"))

    frontier = edges.select(
        F.col("_child").alias(node),
        F.col("_parent").alias("ancestor"),
        F.lit(1).alias("level"),
        F.array(F.col("_child"), F.col("_parent")).alias("_path"),
    )
    frontier = pin(frontier)
    found = [frontier]
    level = 1
    while not frontier.isEmpty():
        if max_levels is not None and level >= max_levels:
            break
        level += 1
        step = frontier.join(edges, frontier["ancestor"] == edges["_child"], "inner")
        step = step.filter(~F.array_contains(F.col("_path"), F.col("_parent"))).select(
            F.col(node),
            F.col("_parent").alias("ancestor"),
            F.lit(level).alias("level"),
            F.concat(F.col("_path"), F.array(F.col("_parent"))).alias("_path"),
        )
        frontier = pin(step)
        found.append(frontier)
    out = found[0]
    for part in found[1:]:
        out = out.unionByName(part)
    return out.select(node, "ancestor", F.col("level").cast("int").alias("level"))
