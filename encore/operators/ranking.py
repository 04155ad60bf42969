"""Global competition ranks without a single-task window."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.operators.running import ranked_running_sum


def competition_rank(df: DataFrame, measure: str, key: str, rank: str = "rank") -> DataFrame:
    """Add ``rank`` = 1 + number of rows with a strictly larger ``measure``.

    Positions come from the distributed running count ordered by measure
    descending then ``key``; the rank of a row is the first position of its
    measure value.
    """
    counted = df.withColumn("_one", F.lit(1))
    pos = ranked_running_sum(
        counted, [F.col(measure).desc(), F.col(key).asc()], "_one", position="_pos", cumulative="_c", total=None
    )
    first = pos.groupBy(measure).agg(F.min("_pos").alias(rank))
    return pos.join(first, measure, "inner").drop("_one", "_pos", "_c")
