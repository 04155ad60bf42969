"""Pareto analysis: group totals in descending order with running share."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.operators.running import ranked_running_sum


def pareto(
    df: DataFrame,
    group: str,
    value: str,
    topn: int | None = None,
    denominator: str = "top",
) -> DataFrame:
    """Pareto table of ``sum(value)`` per ``group``.

    Rows with a null group are left out. Groups are ordered by value
    descending, ties by group ascending; ``rank`` is the position from 1,
    ``cumulative`` the running sum and ``percent`` = 100 × cumulative / total.
    With ``topn`` only the first ``topn`` groups are kept and the total is
    that of the kept groups (``denominator="top"``) or of all groups
    (``denominator="all"``). Sums are exact when ``value`` is decimal;
    outputs are doubles.

    Returns ``rank int, <group>, value double, cumulative double, percent double``.
    """
    if denominator not in ("top", "all"):
        raise ValueError("denominator must be 'top' or 'all'")
    groups = df.filter(F.col(group).isNotNull()).groupBy(group).agg(F.sum(value).alias("value"))
    order = [F.col("value").desc(), F.col(group).asc()]
    if topn is None:
        ranked = ranked_running_sum(groups, order, "value", total="total")
    else:
        # A top-k report: the kept rows are bounded by topn, so one ordered
        # window over them is cheap.
        kept = groups.orderBy(*order).limit(topn)
        w = Window.orderBy(*order)
        ranked = kept.withColumn("rank", F.row_number().over(w)).withColumn(
            "cumulative", F.sum("value").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        )
        if denominator == "top":
            ranked = ranked.withColumn("total", F.sum("value").over(Window.partitionBy()))
        else:
            everything = groups.agg(F.sum("value").alias("total"))
            ranked = ranked.crossJoin(F.broadcast(everything))
    return ranked.select(
        F.col("rank").cast("int").alias("rank"),
        F.col(group),
        F.col("value").cast("double").alias("value"),
        F.col("cumulative").cast("double").alias("cumulative"),
        (F.lit(100.0) * F.col("cumulative").cast("double") / F.nullif(F.col("total").cast("double"), F.lit(0.0))).alias(
            "percent"
        ),
    )
