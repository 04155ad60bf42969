"""Revenue concentration (Pareto) reports and distributed running totals.

Each Pareto is defined over the consumption matrix: lines with a header, a
customer on file and a catalogue track. Without a stored matrix the group
totals are computed straight from the lines with only the dimensions they
need; product dimensions are joined after a per-track pre-aggregation, so
the hit track contributes one row instead of a tenth of all lines. With a
stored matrix (the batch run) its exact cents are summed instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.columns import as_money, normalized_country
from encore.operators.pareto import pareto
from encore.operators.running import ranked_running_sum
from encore.plans.matrix import MATRIX_CTE, track_dimension
from encore.plans.sales import SALES_LINES_CTE, sales_lines

TOP_ARTISTS = 50


def _matrix_amount(matrix: DataFrame) -> DataFrame:
    # The stored doubles are exact cent values cast once: rounding back to
    # cents restores them, so the sums below stay exact.
    return matrix.withColumn("amount", F.col("total_spent").cast("decimal(38,2)"))


def _known_lines(store, customers: DataFrame) -> DataFrame:
    lines = sales_lines(store, header_columns=("customer_id",), customers=customers)
    return lines.join(store.tracks.select("track_id"), "track_id", "left_semi")


def _by_track_attribute(store, attribute: str) -> DataFrame:
    ids = store.customers.select("customer_id")
    per_track = (
        sales_lines(store, header_columns=("customer_id",), customers=ids)
        .groupBy("track_id")
        .agg(F.sum("amount").alias("amount"))
    )
    return per_track.join(track_dimension(store).select("track_id", attribute), "track_id", "inner")


def pareto_customer(store, matrix: DataFrame | None = None) -> DataFrame:
    if matrix is not None:
        return pareto(_matrix_amount(matrix), "customer_id", "amount")
    return pareto(_known_lines(store, store.customers.select("customer_id")), "customer_id", "amount")


def pareto_country(store, matrix: DataFrame | None = None) -> DataFrame:
    if matrix is not None:
        return pareto(_matrix_amount(matrix), "country", "amount")
    customers = store.customers.select("customer_id", normalized_country("country").alias("country"))
    return pareto(_known_lines(store, customers), "country", "amount")


def pareto_genre(store, matrix: DataFrame | None = None) -> DataFrame:
    src = _matrix_amount(matrix) if matrix is not None else _by_track_attribute(store, "genre_name")
    return pareto(src, "genre_name", "amount")


def pareto_media_type(store, matrix: DataFrame | None = None) -> DataFrame:
    src = _matrix_amount(matrix) if matrix is not None else _by_track_attribute(store, "media_type")
    return pareto(src, "media_type", "amount")


def pareto_top_artists(store, matrix: DataFrame | None = None, topn: int = TOP_ARTISTS) -> DataFrame:
    """Top artists by name; shares relative to the kept artists."""
    src = _matrix_amount(matrix) if matrix is not None else _by_track_attribute(store, "artist_name")
    return pareto(src, "artist_name", "amount", topn=topn, denominator="top")


def pareto_top_artists_of_all(store, matrix: DataFrame | None = None, topn: int = TOP_ARTISTS) -> DataFrame:
    """Top artists by name; shares relative to all artist revenue."""
    src = _matrix_amount(matrix) if matrix is not None else _by_track_attribute(store, "artist_name")
    return pareto(src, "artist_name", "amount", topn=topn, denominator="all")


PARETO_DIMENSIONS = {
    "customer": (pareto_customer, "customer_id"),
    "country": (pareto_country, "country"),
    "genre": (pareto_genre, "genre_name"),
    "media_type": (pareto_media_type, "media_type"),
    "top_artists": (pareto_top_artists, "artist_name"),
}


def pareto_report(store, matrix: DataFrame | None = None) -> DataFrame:
    """All five Pareto tables in one long table keyed by (dimension, rank)."""
    parts = []
    for dimension, (job, group) in PARETO_DIMENSIONS.items():
        part = job(store, matrix)
        parts.append(
            part.select(
                F.lit(dimension).alias("dimension"),
                "rank",
                F.col(group).cast("string").alias("grp"),
                "value",
                "cumulative",
                "percent",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def cumulative_revenue_by_day(store) -> DataFrame:
    """Daily revenue with exact running total and running share."""
    daily = (
        sales_lines(store, header_columns=("invoice_date",), line_columns=("unit_price", "quantity"))
        .groupBy(F.col("invoice_date").cast("date").alias("sale_date"))
        .agg(F.sum("amount").alias("revenue"))
    )
    ranked = ranked_running_sum(daily, [F.col("sale_date").asc()], "revenue", cumulative="cumulative_revenue")
    return ranked.select(
        "sale_date",
        as_money("revenue").alias("revenue"),
        as_money("cumulative_revenue").alias("cumulative_revenue"),
        (F.lit(100.0) * as_money("cumulative_revenue") / as_money("total")).alias("share"),
    )


def customer_spend_rank(store) -> DataFrame:
    """Every buying customer ranked by lifetime spend, with running share and decile."""
    spend = (
        sales_lines(store, header_columns=("customer_id",), line_columns=("unit_price", "quantity"))
        .groupBy("customer_id")
        .agg(F.sum("amount").alias("spend"))
    )
    ranked = ranked_running_sum(
        spend, [F.col("spend").desc(), F.col("customer_id").asc()], "spend", cumulative="cumulative_spend", count="_n"
    )
    return ranked.select(
        "customer_id",
        as_money("spend").alias("spend"),
        F.col("rank").cast("long").alias("rank"),
        as_money("cumulative_spend").alias("cumulative_spend"),
        (F.lit(100.0) * as_money("cumulative_spend") / as_money("total")).alias("share"),
        F.ceil(F.lit(10) * F.col("rank") / F.col("_n")).cast("int").alias("decile"),
    )


def _pareto_sql(group: str, limit: int | None = None, of_all: bool = False) -> str:
    ordered = f"ORDER BY v DESC, {group} ASC"
    keep = f"WHERE rn <= {limit}" if limit else ""
    total = "(SELECT SUM(v) FROM g)" if of_all else "SUM(v) OVER ()"
    return "WITH " + MATRIX_CTE + f""",
g AS (SELECT {group}, SUM(total_exact) AS v FROM m WHERE {group} IS NOT NULL GROUP BY {group}),
o AS (SELECT {group}, v, ROW_NUMBER() OVER ({ordered}) AS rn FROM g),
k AS (SELECT * FROM o {keep}),
r AS (
  SELECT {group}, v, rn,
         SUM(v) OVER (ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
         {total} AS tot
  FROM k
)
SELECT CAST(rn AS INTEGER) AS rank, {group}, CAST(v AS DOUBLE) AS value, CAST(cum AS DOUBLE) AS cumulative,
       100.0 * CAST(cum AS DOUBLE) / CAST(tot AS DOUBLE) AS percent
FROM r"""


#: Pareto of revenue per customer, country, genre and media type, and over the top artists.
PARETO_CUSTOMER_SQL = _pareto_sql("customer_id")
PARETO_COUNTRY_SQL = _pareto_sql("country")
PARETO_GENRE_SQL = _pareto_sql("genre_name")
PARETO_MEDIA_TYPE_SQL = _pareto_sql("media_type")
PARETO_TOP_ARTISTS_SQL = _pareto_sql("artist_name", limit=TOP_ARTISTS)
PARETO_TOP_ARTISTS_OF_ALL_SQL = _pareto_sql("artist_name", limit=TOP_ARTISTS, of_all=True)

#: Daily revenue with running total and share.
CUMULATIVE_REVENUE_BY_DAY_SQL = "WITH " + SALES_LINES_CTE + """,
d AS (SELECT CAST(invoice_date AS DATE) AS sale_date, SUM(amount) AS rev FROM sl GROUP BY 1),
r AS (SELECT sale_date, rev, SUM(rev) OVER (ORDER BY sale_date) AS cum, SUM(rev) OVER () AS tot FROM d)
SELECT sale_date, CAST(rev AS DOUBLE) AS revenue, CAST(cum AS DOUBLE) AS cumulative_revenue,
       100.0 * CAST(cum AS DOUBLE) / CAST(tot AS DOUBLE) AS share
FROM r"""

#: Customers ranked by lifetime spend with running share and decile.
CUSTOMER_SPEND_RANK_SQL = "WITH " + SALES_LINES_CTE + """,
s AS (SELECT customer_id, SUM(amount) AS spend FROM sl GROUP BY 1),
r AS (
  SELECT customer_id, spend,
         ROW_NUMBER() OVER (ORDER BY spend DESC, customer_id) AS rk,
         SUM(spend) OVER (ORDER BY spend DESC, customer_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
         SUM(spend) OVER () AS tot, COUNT(*) OVER () AS n
  FROM s
)
SELECT customer_id, CAST(spend AS DOUBLE) AS spend, CAST(rk AS BIGINT) AS rank,
       CAST(cum AS DOUBLE) AS cumulative_spend, 100.0 * CAST(cum AS DOUBLE) / CAST(tot AS DOUBLE) AS share,
       CAST(ceil(10.0 * rk / n) AS INTEGER) AS decile
FROM r"""
