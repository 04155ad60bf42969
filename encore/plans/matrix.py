"""The customer media consumption matrix and its coarser yearly variant.

One row per customer, customer attributes, product attributes and sale date,
with units and exact spend. Most analytics start from this table.

Plan: clean sales lines (one shuffle on ``invoice_id``) join a one-row-per-
track product dimension by key, so adaptive execution either broadcasts it
(after measuring it at run time) or splits the hit track with its skew-join
handling. The lines are then dealt by customer, and everything counted per
customer after that, the matrix rows first of all, needs no further shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.columns import as_money, normalized_country
from encore.plans.sales import SALES_LINES_CTE, sales_lines

#: Grain of the matrix, in output order.
MATRIX_GRAIN = [
    "customer_id", "country", "city", "state", "company",
    "media_type", "genre_name", "composer", "album_title", "artist_name",
    "invoice_date",
]
MATRIX_COLUMNS = [*MATRIX_GRAIN, "tracks_purchased", "total_spent"]


def track_dimension(store) -> DataFrame:
    """One row per track with its media type, genre, composer, album and artist.

    A null or unmatched reference gives a null attribute. ``genres`` and
    ``media_types`` are fixed lookups of a few dozen rows and are broadcast.
    """
    tracks = store.tracks.select("track_id", "album_id", "media_type_id", "genre_id", "composer")
    media = F.broadcast(store.media_types.select("media_type_id", F.col("name").alias("media_type")))
    genres = F.broadcast(store.genres.select("genre_id", F.col("name").alias("genre_name")))
    albums = store.albums.select("album_id", F.col("title").alias("album_title"), "artist_id")
    artists = store.artists.select("artist_id", F.col("name").alias("artist_name"))
    album_artist = albums.join(artists, "artist_id", "left").drop("artist_id")
    return (
        tracks.join(media, "media_type_id", "left")
        .join(genres, "genre_id", "left")
        .join(album_artist, "album_id", "left")
        .select("track_id", "media_type", "genre_name", "composer", "album_title", "artist_name")
    )


def customer_dimension(store) -> DataFrame:
    """Customer attributes as the matrix uses them (country normalised, city trimmed)."""
    return store.customers.select(
        "customer_id",
        normalized_country("country").alias("country"),
        F.trim("city").alias("city"),
        "state",
        "company",
    )


def matrix_lines(store) -> DataFrame:
    """Sales lines that have a header, a customer and a track, with all attributes."""
    lines = sales_lines(store).withColumn("invoice_date", F.col("invoice_date").cast("date"))
    sold = lines.join(track_dimension(store), "track_id", "inner")
    return sold.repartition("customer_id").join(customer_dimension(store), "customer_id", "inner")


def customer_media_consumption_exact(store) -> DataFrame:
    """The matrix with spend kept as an exact decimal ``total_spent_exact``, partitioned by ``customer_id``."""
    return matrix_lines(store).groupBy(*MATRIX_GRAIN).agg(
        F.sum("quantity").cast("long").alias("tracks_purchased"),
        F.sum("amount").alias("total_spent_exact"),
    )


def customer_media_consumption(store) -> DataFrame:
    """The consolidated matrix (lazy): one row per distinct grain value."""
    exact = customer_media_consumption_exact(store)
    return exact.select(*MATRIX_GRAIN, "tracks_purchased", as_money("total_spent_exact").alias("total_spent"))


class MatrixCheckFailed(AssertionError):
    """The written matrix does not hold exactly the revenue of the joined lines."""


def write_customer_media_consumption(store, path: str, mode: str = "overwrite", verify: bool = True) -> DataFrame:
    """Build, write and verify the matrix; returns the written table.

    The check compares the matrix's total spend with the revenue of the clean
    lines that have a header, a customer and a track, computed through semi
    joins (which cannot fan out), both as exact decimals. The stored doubles
    are exact decimal values cast once, so rounding them back to cents
    recovers the exact sum.
    """
    spark = store.spark
    customer_media_consumption(store).write.mode(mode).parquet(path)
    written = spark.read.parquet(path)
    if verify:
        matrix_total = written.agg(
            F.sum(F.col("total_spent").cast("decimal(38,2)")).alias("t")
        ).first()["t"]
        lines = sales_lines(store, customers=store.customers.select("customer_id"))
        lines = lines.join(store.tracks.select("track_id"), "track_id", "left_semi")
        line_total = lines.agg(F.sum("amount").alias("t")).first()["t"]
        if (matrix_total or 0) != (line_total or 0):
            raise MatrixCheckFailed(f"matrix revenue {matrix_total} != line revenue {line_total}")
    return written


def customer_matrix_coarse(store) -> DataFrame:
    """Purchases per customer, normalised country, media type and sale year."""
    media = F.broadcast(store.media_types.select("media_type_id", F.col("name").alias("media_type")))
    tracks = store.tracks.select("track_id", "media_type_id").join(media, "media_type_id", "left")
    customers = store.customers.select("customer_id", normalized_country("country").alias("country"))
    lines = sales_lines(store, customers=customers).join(tracks, "track_id", "inner")
    return (
        lines.withColumn("sale_year", F.year("invoice_date").cast("int"))
        .groupBy("customer_id", "country", "media_type", "sale_year")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.countDistinct("invoice_id").alias("invoices"),
            F.sum("quantity").cast("long").alias("tracks_purchased"),
            as_money(F.sum("amount")).alias("total_spent"),
        )
    )


#: SQL of the matrix with exact spend (``total_exact``), as common table
#: expressions ending in ``m``.
MATRIX_CTE = SALES_LINES_CTE + """,
td AS (
  SELECT t.track_id, mt.name AS media_type, g.name AS genre_name, t.composer,
         al.title AS album_title, ar.name AS artist_name
  FROM tracks t
  LEFT JOIN media_types mt ON mt.media_type_id = t.media_type_id
  LEFT JOIN genres g ON g.genre_id = t.genre_id
  LEFT JOIN albums al ON al.album_id = t.album_id
  LEFT JOIN artists ar ON ar.artist_id = al.artist_id
),
cd AS (SELECT customer_id, upper(trim(country)) AS country, trim(city) AS city, state, company FROM customers),
m AS (
  SELECT cd.customer_id, cd.country, cd.city, cd.state, cd.company,
         td.media_type, td.genre_name, td.composer, td.album_title, td.artist_name,
         CAST(sl.invoice_date AS DATE) AS invoice_date,
         CAST(SUM(sl.quantity) AS BIGINT) AS tracks_purchased,
         SUM(sl.amount) AS total_exact
  FROM sl JOIN cd ON cd.customer_id = sl.customer_id JOIN td ON td.track_id = sl.track_id
  GROUP BY ALL
)"""

#: The consumption matrix.
CUSTOMER_MEDIA_CONSUMPTION_SQL = "WITH " + MATRIX_CTE + """
SELECT customer_id, country, city, state, company, media_type, genre_name, composer,
       album_title, artist_name, invoice_date, tracks_purchased, CAST(total_exact AS DOUBLE) AS total_spent
FROM m"""

#: Purchases per customer, country, media type and sale year.
CUSTOMER_MATRIX_COARSE_SQL = "WITH " + SALES_LINES_CTE + """
SELECT sl.customer_id, upper(trim(c.country)) AS country, mt.name AS media_type,
       CAST(year(sl.invoice_date) AS INTEGER) AS sale_year,
       COUNT(*) AS lines, COUNT(DISTINCT sl.invoice_id) AS invoices,
       CAST(SUM(sl.quantity) AS BIGINT) AS tracks_purchased, CAST(SUM(sl.amount) AS DOUBLE) AS total_spent
FROM sl JOIN customers c ON c.customer_id = sl.customer_id
JOIN tracks t ON t.track_id = sl.track_id
LEFT JOIN media_types mt ON mt.media_type_id = t.media_type_id
GROUP BY ALL"""
