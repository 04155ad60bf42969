"""Exact distinct counts over unions of overlapping groups, with sets kept as bitmaps.

Members are numbered without gaps, the most frequent first, and a set is stored
in words of 64 members: ``group, word, bits``. Where groups are merged into
larger ones, as tracks are into the playlists that hold them, up to 64 members
travel in one row, and words of the same place are merged by OR.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.operators.running import ranked_running_sum


def member_bitmaps(pairs: DataFrame, group: str, member: str) -> DataFrame:
    """``group, word, bits`` from rows ``group, member``; repeated rows count once."""
    often = pairs.where(F.col(member).isNotNull()).groupBy(member).agg(F.count("*").alias("_n"))
    numbered = ranked_running_sum(often, [F.desc("_n"), F.asc(member)], "_n", position="_place", cumulative="_sum", total=None)
    place = numbered.select(member, (F.col("_place") - 1).alias("_place"))
    bit = F.expr("shiftleft(1L, cast(_place % 64 as int))")
    return pairs.join(place, member).groupBy(group, F.floor(F.col("_place") / 64).alias("word")).agg(F.bit_or(bit).alias("bits"))


def union_sizes(bitmaps: DataFrame, group: str, size: str) -> DataFrame:
    """``group`` with the number of distinct members in all its bitmaps together."""
    words = bitmaps.groupBy(group, "word").agg(F.bit_or("bits").alias("bits"))
    return words.groupBy(group).agg(F.sum(F.bit_count("bits")).cast("long").alias(size))
