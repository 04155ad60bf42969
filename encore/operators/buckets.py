"""Equal-size buckets (n-tiles) over a global order, computed distributedly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.operators.running import ranked_running_sum


def ntile(df: DataFrame, order: list[Column], buckets: int, name: str) -> DataFrame:
    """Add ``name`` = bucket 1..``buckets`` of each row in ``order``.

    Same rule as SQL ``NTILE``: sizes differ by at most one, larger buckets
    first. Positions come from the distributed running count, so no task
    sorts all rows.
    """
    counted = df.withColumn("_one", F.lit(1))
    pos = ranked_running_sum(counted, order, "_one", position="_p", cumulative="_c", total=None, count="_n")
    q = F.floor(F.col("_n") / buckets)
    r = F.col("_n") % buckets
    big = r * (q + 1)
    bucket = F.when(F.col("_p") <= big, F.floor((F.col("_p") - 1) / (q + 1)) + 1).otherwise(
        r + F.floor((F.col("_p") - big - 1) / q) + 1
    )
    return pos.withColumn(name, bucket.cast("int")).drop("_one", "_p", "_c", "_n")
