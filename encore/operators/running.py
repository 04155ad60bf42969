"""Global running totals and positions, computed without a single-task window.

A window with no partition clause sorts every row in one task. Here the rows
are range-partitioned on the sort order, pinned (so partition ids survive a
lost executor), summed per partition, and the small table of per-partition
totals (one row per partition, a proven bound) is turned into offsets and
broadcast back. Each partition then runs its own window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.runtime import pin


def ranked_running_sum(
    df: DataFrame,
    order: list[Column],
    value: str,
    position: str = "rank",
    cumulative: str = "cumulative",
    total: str | None = "total",
    count: str | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``position`` (1-based row number in ``order``), ``cumulative`` (running
    sum of ``value`` up to and including the row), ``total`` (sum over all rows)
    and optionally ``count`` (number of rows).

    ``order`` must be a total order (end it with a unique key) for the result
    to be deterministic.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).withColumn("_rrs_pid", F.spark_partition_id())
    ranged = pin(ranged)

    within = Window.partitionBy("_rrs_pid").orderBy(*order)
    local = ranged.withColumn("_rrs_pos", F.row_number().over(within)).withColumn(
        "_rrs_run", F.sum(value).over(within.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )

    per_part = ranged.groupBy("_rrs_pid").agg(F.count(F.lit(1)).alias("_rrs_n"), F.sum(value).alias("_rrs_s"))
    before = Window.orderBy("_rrs_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        "_rrs_pid",
        F.coalesce(F.sum("_rrs_n").over(before), F.lit(0)).alias("_rrs_n_off"),
        F.coalesce(F.sum("_rrs_s").over(before), F.lit(0)).alias("_rrs_s_off"),
        F.sum("_rrs_s").over(Window.partitionBy()).alias("_rrs_total"),
        F.sum("_rrs_n").over(Window.partitionBy()).alias("_rrs_count"),
    )
    out = local.join(F.broadcast(offsets), "_rrs_pid", "inner")
    out = out.withColumn(position, (F.col("_rrs_pos") + F.col("_rrs_n_off")).cast("long")).withColumn(
        cumulative, F.col("_rrs_run") + F.col("_rrs_s_off")
    )
    if total:
        out = out.withColumn(total, F.col("_rrs_total"))
    if count:
        out = out.withColumn(count, F.col("_rrs_count"))
    return out.drop("_rrs_pid", "_rrs_pos", "_rrs_run", "_rrs_n_off", "_rrs_s_off", "_rrs_total", "_rrs_count")
