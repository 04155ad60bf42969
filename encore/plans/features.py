"""Customer behaviour features, the per-customer summary and profiles.

Per-customer values are computed with ``groupBy`` (partial aggregation,
skew-safe even when one customer holds a large share of rows) and joined
back to matrix rows where a row-level result is needed; no window is
partitioned by customer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.functions.columns import RECENCY_AS_OF, as_money, coerce_numeric, elapsed_days
from encore.operators.modes import group_modes, wide_modes
from encore.plans.matrix import MATRIX_CTE, MATRIX_GRAIN, customer_media_consumption_exact

CATEGORY_COLUMNS = [
    "country", "city", "state", "company", "media_type", "genre",
    "composer", "album_title", "artist_name", "favorite_genre",
]
FEATURE_COLUMNS = [
    "transactions_per_customer", "total_tracks_purchased", "total_spent_per_customer",
    "average_spend", "days_active", "purchase_frequency", "recency",
]
NUMERIC_COLUMNS = ["tracks_purchased", "total_spent", *FEATURE_COLUMNS]
SUMMARY_COLUMNS = ["customer_id", *CATEGORY_COLUMNS, *NUMERIC_COLUMNS]


def _exact_matrix(store, matrix: DataFrame | None) -> DataFrame:
    if matrix is None:
        return customer_media_consumption_exact(store)
    return matrix.withColumn("total_spent_exact", F.col("total_spent").cast("decimal(38,2)"))


def _behaviour_columns(as_of) -> dict[str, Column]:
    """The behaviour features from a customer's matrix rows ``_n``, ``_tracks``, ``_spent`` and ``_first`` and ``_last`` date."""
    days = elapsed_days("_first", "_last")
    return {
        "transactions_per_customer": F.col("_n"),
        "total_tracks_purchased": F.col("_tracks").cast("long"),
        "total_spent_per_customer": as_money("_spent"),
        "average_spend": as_money("_spent") / F.col("_n"),
        "days_active": days,
        "purchase_frequency": F.col("_n") / (days + F.lit(1)),
        "recency": elapsed_days(F.col("_last"), F.lit(as_of)),
    }


def customer_behaviour(matrix_exact: DataFrame, as_of=RECENCY_AS_OF) -> DataFrame:
    """One row per customer: the seven behaviour features plus ``favorite_genre``."""
    per = matrix_exact.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("tracks_purchased").alias("_tracks"),
        F.sum("total_spent_exact").alias("_spent"),
        F.min("invoice_date").alias("_first"),
        F.max("invoice_date").alias("_last"),
    )
    favorite = group_modes(matrix_exact, ["customer_id"], ["genre_name"]).select(
        "customer_id", F.col("mode").alias("favorite_genre")
    )
    features = {c: value.alias(c) for c, value in _behaviour_columns(as_of).items()}
    ordered = [*FEATURE_COLUMNS[:4], "favorite_genre", *FEATURE_COLUMNS[4:]]
    return per.join(favorite, "customer_id", "left").select("customer_id", *[features.get(c, c) for c in ordered])


def customer_features(store, matrix: DataFrame | None = None, as_of=RECENCY_AS_OF) -> DataFrame:
    """Every matrix row with its customer's behaviour features."""
    m = _exact_matrix(store, matrix)
    rows = m.select(
        *[F.col(c).alias("genre") if c == "genre_name" else F.col(c) for c in MATRIX_GRAIN],
        "tracks_purchased",
        as_money("total_spent_exact").alias("total_spent"),
    )
    return rows.join(customer_behaviour(m, as_of), "customer_id", "left")


def favorite_genre(store) -> DataFrame:
    """Favourite genre per buying customer, counted over sales lines."""
    from encore.plans.sales import sales_lines

    genres = F.broadcast(store.genres.select("genre_id", F.col("name").alias("genre")))
    tracks = store.tracks.select("track_id", "genre_id").join(genres, "genre_id", "left")
    lines = sales_lines(store, header_columns=("customer_id",), line_columns=("track_id",)).join(
        tracks, "track_id", "left"
    )
    buyers = lines.select("customer_id").distinct()
    counted = (
        lines.filter(F.col("genre").isNotNull())
        .groupBy("customer_id", "genre")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    best = counted.groupBy("customer_id").agg(F.min(F.struct((-F.col("n")).alias("k"), "genre")).alias("b"))
    return buyers.join(best, "customer_id", "left").select(
        "customer_id",
        F.col("b.genre").alias("favorite_genre"),
        F.coalesce(-F.col("b.k"), F.lit(0)).cast("long").alias("genre_lines"),
    )


def customer_summary(store, matrix: DataFrame | None = None, as_of=RECENCY_AS_OF) -> DataFrame:
    """One row per customer: modal categories, summed purchases, behaviour features.

    Computed from the matrix directly: the genre of most rows is by
    definition the favourite genre, and the features are constant per
    customer, so their mean over the customer's rows is their value.

    The matrix rows are dealt by customer once. Each then counts for its value in
    every category column and, under no column, for the customer's sums.
    """
    m = _exact_matrix(store, matrix).withColumnRenamed("genre_name", "genre")
    if matrix is not None:
        m = m.repartition("customer_id")
    modal = [c for c in CATEGORY_COLUMNS if c != "favorite_genre"]
    cells = [F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in modal]
    whole = F.struct(F.lit("").alias("column"), F.lit(None).cast("string").alias("value"))
    counts = (
        m.select("customer_id", "invoice_date", "tracks_purchased", "total_spent_exact", F.inline(F.array(whole, *cells)))
        .where("column = '' or value is not null")
        .groupBy("customer_id", "column", "value")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("tracks_purchased").alias("tracks"),
            F.sum("total_spent_exact").alias("spent"),
            F.min("invoice_date").alias("first"),
            F.max("invoice_date").alias("last"),
        )
    )
    rank = F.struct((-F.col("n")).alias("k"), "value")
    per = counts.groupBy("customer_id").agg(
        *[F.min(F.when(F.col("column") == c, rank)).alias(c) for c in modal],
        *[F.max(F.when(F.col("column") == "", F.col(c))).alias(f"_{c}") for c in ("n", "tracks", "spent", "first", "last")],
    )
    features = _behaviour_columns(as_of)
    return per.select(
        "customer_id",
        *[F.col(f"{c}.value").alias(c) for c in modal],
        F.col("genre.value").alias("favorite_genre"),
        F.col("_tracks").cast("long").alias("tracks_purchased"),
        as_money("_spent").alias("total_spent"),
        *[features[c].cast("double").alias(c) for c in FEATURE_COLUMNS],
    )


def group_profile(df: DataFrame, group: str, count_name: str = "customers", empty: str = "N/A") -> DataFrame:
    """Per group: member count, mean of the numeric columns, mode of the categories."""
    categories = [c for c in CATEGORY_COLUMNS if c != group]
    means = df.groupBy(group).agg(
        F.count(F.lit(1)).alias(count_name), *[F.avg(coerce_numeric(c)).alias(c) for c in NUMERIC_COLUMNS]
    )
    modal = wide_modes(df, [group], categories)
    out = means.join(modal, group, "left")
    return out.select(
        group, count_name, *NUMERIC_COLUMNS, *[F.coalesce(F.col(c), F.lit(empty)).alias(c) for c in categories]
    )


def customer_profile_by_country(store, summary: DataFrame | None = None) -> DataFrame:
    s = summary if summary is not None else customer_summary(store)
    return group_profile(s, "country")


# -- SQL checks -----------------------------------------------------------------

_BEHAVIOUR_CTE = MATRIX_CTE + """,
gm AS (SELECT customer_id, arg_min(genre_name, (-n, genre_name)) AS favorite_genre
       FROM (SELECT customer_id, genre_name, COUNT(*) AS n FROM m WHERE genre_name IS NOT NULL GROUP BY 1, 2)
       GROUP BY 1),
pc AS (SELECT customer_id, COUNT(*) AS transactions_per_customer,
              CAST(SUM(tracks_purchased) AS BIGINT) AS total_tracks_purchased,
              SUM(total_exact) AS spent, MIN(invoice_date) AS first_d, MAX(invoice_date) AS last_d
       FROM m GROUP BY 1),
beh AS (SELECT pc.customer_id, transactions_per_customer, total_tracks_purchased,
               CAST(spent AS DOUBLE) AS total_spent_per_customer,
               CAST(spent AS DOUBLE) / transactions_per_customer AS average_spend,
               gm.favorite_genre,
               CAST(last_d - first_d AS BIGINT) AS days_active,
               transactions_per_customer / (CAST(last_d - first_d AS BIGINT) + 1.0) AS purchase_frequency,
               CAST(DATE '2026-01-01' - last_d AS BIGINT) AS recency
        FROM pc LEFT JOIN gm USING (customer_id))"""

#: Matrix rows with their customer's behaviour features.
CUSTOMER_FEATURES_SQL = "WITH " + _BEHAVIOUR_CTE + """
SELECT m.customer_id, m.country, m.city, m.state, m.company, m.media_type, m.genre_name AS genre, m.composer,
       m.album_title, m.artist_name, m.invoice_date, m.tracks_purchased, CAST(m.total_exact AS DOUBLE) AS total_spent,
       beh.transactions_per_customer, beh.total_tracks_purchased, beh.total_spent_per_customer, beh.average_spend,
       beh.favorite_genre, beh.days_active, beh.purchase_frequency, beh.recency
FROM m JOIN beh USING (customer_id)"""


def _mode_sql(column: str, source: str = "m", key: str = "customer_id") -> str:
    return (
        f"(SELECT {key}, arg_min({column}, (-n, {column})) AS {column} FROM "
        f"(SELECT {key}, {column}, COUNT(*) AS n FROM {source} WHERE {column} IS NOT NULL GROUP BY 1, 2) GROUP BY 1)"
    )


_SUMMARY_CTE = _BEHAVIOUR_CTE + """,
sm AS (SELECT customer_id, CAST(SUM(tracks_purchased) AS BIGINT) AS tracks_purchased,
              CAST(SUM(total_exact) AS DOUBLE) AS total_spent FROM m GROUP BY 1),
summary AS (
  SELECT sm.customer_id, c1.country, c2.city, c3.state, c4.company, c5.media_type, c6.genre_name AS genre,
         c7.composer, c8.album_title, c9.artist_name, beh.favorite_genre, sm.tracks_purchased, sm.total_spent,
         CAST(beh.transactions_per_customer AS DOUBLE) AS transactions_per_customer,
         CAST(beh.total_tracks_purchased AS DOUBLE) AS total_tracks_purchased,
         beh.total_spent_per_customer, beh.average_spend, CAST(beh.days_active AS DOUBLE) AS days_active,
         beh.purchase_frequency, CAST(beh.recency AS DOUBLE) AS recency
  FROM sm JOIN beh USING (customer_id)
  LEFT JOIN """ + _mode_sql("country") + """ c1 USING (customer_id)
  LEFT JOIN """ + _mode_sql("city") + """ c2 USING (customer_id)
  LEFT JOIN """ + _mode_sql("state") + """ c3 USING (customer_id)
  LEFT JOIN """ + _mode_sql("company") + """ c4 USING (customer_id)
  LEFT JOIN """ + _mode_sql("media_type") + """ c5 USING (customer_id)
  LEFT JOIN """ + _mode_sql("genre_name") + """ c6 USING (customer_id)
  LEFT JOIN """ + _mode_sql("composer") + """ c7 USING (customer_id)
  LEFT JOIN """ + _mode_sql("album_title") + """ c8 USING (customer_id)
  LEFT JOIN """ + _mode_sql("artist_name") + """ c9 USING (customer_id)
)"""

#: One row per customer: modal categories, sums and features.
CUSTOMER_SUMMARY_SQL = "WITH " + _SUMMARY_CTE + "\nSELECT * FROM summary"

#: Favourite genre per customer over sales lines.
FAVORITE_GENRE_SQL = """
WITH il AS (SELECT DISTINCT invoice_line_id, invoice_id, track_id FROM invoice_lines),
inv AS (SELECT DISTINCT invoice_id, customer_id FROM invoices),
sl AS (SELECT inv.customer_id, g.name AS genre FROM il JOIN inv USING (invoice_id)
       LEFT JOIN tracks t ON t.track_id = il.track_id LEFT JOIN genres g ON g.genre_id = t.genre_id),
c AS (SELECT customer_id, genre, COUNT(*) AS n FROM sl WHERE genre IS NOT NULL GROUP BY 1, 2),
b AS (SELECT customer_id, arg_min(genre, (-n, genre)) AS favorite_genre, MAX(n) AS genre_lines FROM c GROUP BY 1)
SELECT k.customer_id, b.favorite_genre, CAST(COALESCE(b.genre_lines, 0) AS BIGINT) AS genre_lines
FROM (SELECT DISTINCT customer_id FROM sl) k LEFT JOIN b USING (customer_id)"""


def _profile_sql(group: str, source: str, count_name: str = "customers") -> str:
    cats = [c for c in CATEGORY_COLUMNS if c != group]
    means = ", ".join(f"AVG(CAST({c} AS DOUBLE)) AS {c}" for c in NUMERIC_COLUMNS)
    joins = "\n".join(f"  LEFT JOIN {_mode_sql(c, source, group)} m_{c} USING ({group})" for c in cats)
    picks = ", ".join(f"COALESCE(m_{c}.{c}, 'N/A') AS {c}" for c in cats)
    return (
        f"g AS (SELECT {group}, COUNT(*) AS {count_name}, {means} FROM {source} GROUP BY 1)\n"
        f"SELECT g.{group}, g.{count_name}, " + ", ".join(f"g.{c}" for c in NUMERIC_COLUMNS) + f", {picks}\n"
        f"FROM g\n{joins}"
    )


#: Country profile over the customer summary.
CUSTOMER_PROFILE_BY_COUNTRY_SQL = "WITH " + _SUMMARY_CTE + ",\n" + _profile_sql("country", "summary")
