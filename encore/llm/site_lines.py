"""Removal of lines that a site repeats on many of its pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def repeated_site_lines(docs: DataFrame, site: str, ratio: float, least_pages: int) -> DataFrame:
    """Lines that more than ``ratio`` of a site's pages hold, as 64-bit hashes: ``site``, ``line``, ``n_pages``, ``site_pages``.

    A page counts once for a line that it repeats, and equal texts count as one
    page, so that copies of an article don't make its lines boilerplate.
    """
    pages = docs.select(F.col(site).alias("site"), F.xxhash64("text").alias("page"), "text").where("site is not null and text is not null")
    total = pages.groupBy("site").agg(F.count_distinct("page").alias("site_pages"))
    lines = pages.select("site", "page", F.explode(F.array_distinct(F.transform(F.split("text", "\n"), lambda x: F.xxhash64(F.trim(x))))).alias("line"))
    counts = lines.distinct().groupBy("site", "line").agg(F.count("*").alias("n_pages")).where(F.col("n_pages") >= least_pages)
    return counts.join(total, "site").where((F.col("n_pages") > ratio * F.col("site_pages")) & (F.col("line") != F.xxhash64(F.lit(""))))


#: Share of a site's pages above which a line is boilerplate. Lines that pages merely have in common stay below a twentieth.
BOILERPLATE_SHARE = 0.065
#: Pages that tell a repeated line from a chance one, so that small sites are cleaned too.
LEAST_REPEATS = 3


def drop_repeated_lines(docs: DataFrame, site: str = "source", ratio: float = BOILERPLATE_SHARE, least_pages: int = LEAST_REPEATS) -> DataFrame:
    """``docs`` with its sites' repeated lines cut out of ``text``, and their number in ``n_lines_dropped``.

    A line goes if more than ``ratio`` of its site's different texts hold it, and
    at least ``least_pages`` do. Lines are compared without blanks at their
    ends; empty lines stay. Texts without a site, and null texts, stay as
    they are. All other columns pass through.

    A site has at most (lines of an average page) / ``ratio`` such lines, so its
    list travels with each of its texts and no text is split and gathered again.
    """
    bad = repeated_site_lines(docs, site, ratio, least_pages).groupBy("site").agg(F.collect_set("line").alias("bad"))
    rows = docs.select(F.struct("*").alias("row"))  # so that no column of docs can clash with ours
    text = F.col("row")["text"]
    kept = F.filter(F.split(text, "\n"), lambda x: ~F.array_contains("bad", F.xxhash64(F.trim(x))))
    marked = rows.join(bad, F.col("row")[site] == F.col("site"), "left").withColumn("kept", F.when(F.col("bad").isNotNull(), kept))
    marked = marked.withColumn("n", F.coalesce(F.size(F.split(text, "\n")) - F.size("kept"), F.lit(0)))
    cut = F.when(F.col("n") > 0, F.array_join("kept", "\n")).otherwise(text)
    columns = [cut.alias("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns if c != "n_lines_dropped"]
    return marked.select(*columns, F.col("n").alias("n_lines_dropped"))
