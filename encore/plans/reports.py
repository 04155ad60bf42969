"""Sales reports: calendar trends, product and country mixes, invoice checks.

Where a report groups by product attributes, the lines are first reduced per
track (and per other grouping key), then joined to the product dimension:
the hit track becomes one row per group before any join on ``track_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.columns import as_money, line_amount, month_start, normalized_country
from encore.operators.ranking import competition_rank
from encore.operators.topk import top_k_per_group
from encore.plans.sales import SALES_LINES_CTE, clean_invoices, clean_lines, sales_lines


def _country_customers(store) -> DataFrame:
    return store.customers.select("customer_id", normalized_country("country").alias("country"))


def monthly_revenue(store) -> DataFrame:
    lines = sales_lines(store)
    return lines.groupBy(month_start("invoice_date").alias("month")).agg(
        F.countDistinct("invoice_id").alias("invoices"),
        F.countDistinct("customer_id").alias("buyers"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("long").alias("units"),
        as_money(F.sum("amount")).alias("revenue"),
    )


def genre_revenue_by_month(store) -> DataFrame:
    per_track = (
        sales_lines(store, header_columns=("invoice_date",))
        .groupBy(month_start("invoice_date").alias("month"), "track_id")
        .agg(F.sum("quantity").alias("units"), F.sum("amount").alias("revenue"))
    )
    genres = F.broadcast(store.genres.select("genre_id", F.col("name").alias("genre")))
    tracks = store.tracks.select("track_id", "genre_id").join(genres, "genre_id", "left")
    return (
        per_track.join(tracks, "track_id", "inner")
        .groupBy("month", "genre")
        .agg(F.sum("units").cast("long").alias("units"), as_money(F.sum("revenue")).alias("revenue"))
    )


def _country_track_revenue(store) -> DataFrame:
    return (
        sales_lines(store, header_columns=("customer_id",), customers=_country_customers(store))
        .groupBy("country", "track_id")
        .agg(F.sum("amount").alias("revenue"))
    )


def media_type_share_by_country(store) -> DataFrame:
    media = F.broadcast(store.media_types.select("media_type_id", F.col("name").alias("media_type")))
    tracks = store.tracks.select("track_id", "media_type_id").join(media, "media_type_id", "inner")
    mix = (
        _country_track_revenue(store)
        .join(tracks, "track_id", "inner")
        .groupBy("country", "media_type")
        .agg(F.sum("revenue").alias("revenue"))
    )
    country_total = F.sum("revenue").over(Window.partitionBy("country"))
    return mix.select(
        "country",
        "media_type",
        as_money("revenue").alias("revenue"),
        (F.lit(100.0) * as_money("revenue") / as_money(country_total)).alias("share"),
    )


def top_genre_per_country(store) -> DataFrame:
    genres = F.broadcast(store.genres.select("genre_id", F.col("name").alias("genre")))
    tracks = store.tracks.select("track_id", "genre_id").join(genres, "genre_id", "inner")
    mix = (
        _country_track_revenue(store)
        .join(tracks, "track_id", "inner")
        .groupBy("country", "genre")
        .agg(F.sum("revenue").alias("revenue"))
        .withColumn("country_revenue", F.sum("revenue").over(Window.partitionBy("country")))
    )
    best = top_k_per_group(mix, ["country"], [F.col("revenue").desc(), F.col("genre").asc()], 1)
    return best.select(
        "country", "genre", as_money("revenue").alias("revenue"), as_money("country_revenue").alias("country_revenue")
    )


def artist_revenue(store) -> DataFrame:
    albums = store.albums.select("album_id", "artist_id")
    artists = store.artists.select("artist_id", "name")
    tracks = store.tracks.select("track_id", "album_id").join(albums, "album_id", "inner").join(
        artists, "artist_id", "inner"
    )
    per_artist = (
        sales_lines(store)
        .join(tracks, "track_id", "inner")
        .groupBy("artist_id")
        .agg(
            F.sum("quantity").cast("long").alias("units"),
            F.countDistinct("customer_id").alias("buyers"),
            F.sum("amount").alias("revenue"),
        )
        .join(artists, "artist_id", "inner")
    )
    ranked = competition_rank(per_artist, "revenue", "artist_id")
    return ranked.select(
        "artist_id", "name", "units", "buyers", as_money("revenue").alias("revenue"), F.col("rank").cast("long")
    )


def composer_credits(store) -> DataFrame:
    """One row per (track_id, composer) naming each person once per track."""
    people = F.split(F.col("composer"), "[,/]")
    return (
        store.tracks.select("track_id", F.explode(people).alias("composer"))
        .select("track_id", F.trim(F.regexp_replace("composer", r"^\s+|\s+$", "")).alias("composer"))
        .filter(F.col("composer") != "")
        .distinct()
    )


def composer_revenue(store) -> DataFrame:
    per_track = (
        sales_lines(store, header_columns=())
        .groupBy("track_id")
        .agg(F.sum("quantity").alias("units"), F.sum("amount").alias("revenue"))
    )
    return (
        composer_credits(store)
        .join(per_track, "track_id", "inner")
        .groupBy("composer")
        .agg(
            F.countDistinct("track_id").alias("tracks_sold"),
            F.sum("units").cast("long").alias("units"),
            as_money(F.sum("revenue")).alias("revenue"),
        )
    )


def _invoice_amounts(store, customers: DataFrame | None = None) -> DataFrame:
    lines = sales_lines(store, header_columns=("customer_id",), customers=customers)
    keys = ["invoice_id", "customer_id"] + (["country"] if customers is not None and "country" in customers.columns else [])
    return lines.groupBy(*keys).agg(F.count(F.lit(1)).alias("size"), F.sum("amount").alias("amount"))


def country_invoice_stats(store) -> DataFrame:
    inv = _invoice_amounts(store, _country_customers(store))
    return inv.groupBy("country").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.countDistinct("customer_id").alias("customers"),
        as_money(F.sum("amount")).alias("revenue"),
        (as_money(F.sum("amount")) / F.count(F.lit(1))).alias("mean_amount"),
        as_money(F.min("amount")).alias("min_amount"),
        as_money(F.max("amount")).alias("max_amount"),
    )


def invoice_size_distribution(store) -> DataFrame:
    inv = _invoice_amounts(store)
    return inv.groupBy(F.col("size").cast("long").alias("size")).agg(
        F.count(F.lit(1)).alias("invoices"), as_money(F.sum("amount")).alias("revenue")
    )


def invoice_total_check(store) -> DataFrame:
    heads = clean_invoices(store, ["invoice_id", "customer_id", "total"])
    per_invoice = clean_lines(store).groupBy("invoice_id").agg(
        F.sum(line_amount()).alias("line_total"), F.count(F.lit(1)).alias("line_count")
    )
    joined = heads.join(per_invoice, "invoice_id", "left").withColumn(
        "line_total", F.coalesce(F.col("line_total"), F.lit(0).cast("decimal(38,2)"))
    )
    bad = joined.filter(F.col("total").isNull() | (F.col("total") != F.col("line_total")))
    return bad.select(
        "invoice_id",
        "customer_id",
        as_money("total").alias("header_total"),
        as_money("line_total").alias("line_total"),
        as_money(F.col("total") - F.col("line_total")).alias("difference"),
        F.coalesce(F.col("line_count"), F.lit(0)).cast("long").alias("line_count"),
    )


def orphan_invoice_lines(store) -> DataFrame:
    heads = store.invoices.select("invoice_id")
    orphans = store.invoice_lines.join(heads, "invoice_id", "left_anti")
    return (
        orphans.dropDuplicates(["invoice_id", "invoice_line_id"])
        .select("invoice_line_id", "invoice_id", "track_id", as_money("unit_price").alias("unit_price"), "quantity")
    )


def tracks_never_sold(store) -> DataFrame:
    named = store.invoice_lines.select("track_id").distinct()
    return store.tracks.join(named, "track_id", "left_anti").select(
        "track_id", "name", "album_id", "media_type_id", "genre_id"
    )


def customers_without_purchases(store) -> DataFrame:
    heads = clean_invoices(store, ["invoice_id", "customer_id"])
    with_lines = heads.join(store.invoice_lines.select("invoice_id"), "invoice_id", "left_semi")
    buyers = with_lines.select("customer_id").distinct()
    idle = store.customers.join(buyers, "customer_id", "left_anti")
    empty = (
        heads.join(store.invoice_lines.select("invoice_id"), "invoice_id", "left_anti")
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("invoices"))
    )
    return idle.join(empty, "customer_id", "left").select(
        "customer_id",
        normalized_country("country").alias("country"),
        "support_rep_id",
        F.coalesce("invoices", F.lit(0)).cast("long").alias("invoices"),
    )


def duplicate_artist_names(store) -> DataFrame:
    keyed = store.artists.filter(F.col("name").isNotNull()).select(
        "artist_id", F.lower(F.trim("name")).alias("name_key")
    ).distinct()
    return (
        keyed.groupBy("name_key")
        .agg(F.count(F.lit(1)).alias("artists"), F.array_sort(F.collect_list("artist_id")).alias("artist_ids"))
        .filter(F.col("artists") >= 2)
    )


def country_spelling_map(store) -> DataFrame:
    return store.customers.groupBy(F.col("country").alias("raw_country")).agg(
        F.count(F.lit(1)).alias("customers")
    ).select("raw_country", normalized_country("raw_country").alias("country"), "customers")


def repeated_deliveries(store) -> DataFrame:
    def summary(name: str, df: DataFrame, key: list[str]) -> DataFrame:
        per_key = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
        return per_key.agg(
            F.sum("_n").cast("long").alias("rows"),
            F.count(F.lit(1)).alias("distinct_keys"),
            F.sum(F.when(F.col("_n") > 1, 1).otherwise(0)).cast("long").alias("keys_repeated"),
        ).select(
            F.lit(name).alias("table_name"),
            F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
            "distinct_keys",
            (F.coalesce("rows", F.lit(0)) - F.col("distinct_keys")).cast("long").alias("extra_copies"),
            F.coalesce("keys_repeated", F.lit(0)).cast("long").alias("keys_repeated"),
        )

    return (
        summary("invoices", store.invoices, ["invoice_id"])
        .unionByName(summary("invoice_lines", store.invoice_lines, ["invoice_line_id"]))
        .unionByName(summary("playlist_tracks", store.playlist_tracks, ["playlist_id", "track_id"]))
    )


def promo_discount_by_month(store) -> DataFrame:
    lines = sales_lines(store, header_columns=("invoice_date",))
    listed = store.tracks.select("track_id", F.col("unit_price").alias("list_price"))
    priced = lines.join(listed, "track_id", "inner")
    below = F.col("unit_price") < F.col("list_price")
    monthly = priced.groupBy(month_start("invoice_date").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(below, 1)).alias("discounted_lines"),
        F.coalesce(
            F.sum(F.when(below, (F.col("list_price") - F.col("unit_price")) * F.col("quantity"))),
            F.lit(0).cast("decimal(38,2)"),
        ).alias("_discount"),
        F.sum("amount").alias("_revenue"),
    )
    return monthly.select(
        "month",
        "lines",
        "discounted_lines",
        as_money("_discount").alias("discount"),
        (as_money("_discount") / as_money(F.col("_discount") + F.col("_revenue"))).alias("discount_share"),
    )


def month_end_restatement(store) -> DataFrame:
    lines = sales_lines(store, header_columns=("invoice_date", "recorded_at"))
    month = month_start("invoice_date")
    next_month = F.add_months(month, 1).cast("timestamp_ntz")
    on_time = F.col("recorded_at") < next_month
    monthly = lines.groupBy(month.alias("month")).agg(
        F.coalesce(F.sum(F.when(on_time, F.col("amount"))), F.lit(0).cast("decimal(38,2)")).alias("_reported"),
        F.sum("amount").alias("_final"),
        F.countDistinct(F.when(~on_time, F.col("invoice_id"))).alias("late_invoices"),
    )
    return monthly.select(
        "month",
        as_money("_reported").alias("reported"),
        as_money("_final").alias("final"),
        as_money(F.col("_final") - F.col("_reported")).alias("restated"),
        "late_invoices",
    )


# -- SQL checks -----------------------------------------------------------------

#: Monthly invoices, buyers, lines, units and revenue.
MONTHLY_REVENUE_SQL = "WITH " + SALES_LINES_CTE + """
SELECT CAST(date_trunc('month', invoice_date) AS DATE) AS month, COUNT(DISTINCT invoice_id) AS invoices,
       COUNT(DISTINCT customer_id) AS buyers, COUNT(*) AS lines, CAST(SUM(quantity) AS BIGINT) AS units,
       CAST(SUM(amount) AS DOUBLE) AS revenue
FROM sl GROUP BY 1"""

#: Revenue and units per genre and month.
GENRE_REVENUE_BY_MONTH_SQL = "WITH " + SALES_LINES_CTE + """
SELECT CAST(date_trunc('month', sl.invoice_date) AS DATE) AS month, g.name AS genre,
       CAST(SUM(sl.quantity) AS BIGINT) AS units, CAST(SUM(sl.amount) AS DOUBLE) AS revenue
FROM sl JOIN tracks t USING (track_id) LEFT JOIN genres g ON g.genre_id = t.genre_id GROUP BY 1, 2"""

#: Share of each media type in every country's revenue.
MEDIA_TYPE_SHARE_BY_COUNTRY_SQL = "WITH " + SALES_LINES_CTE + """,
x AS (SELECT upper(trim(c.country)) AS country, mt.name AS media_type, SUM(sl.amount) AS rev
      FROM sl JOIN customers c USING (customer_id) JOIN tracks t USING (track_id)
      JOIN media_types mt ON mt.media_type_id = t.media_type_id GROUP BY 1, 2)
SELECT country, media_type, CAST(rev AS DOUBLE) AS revenue,
       100.0 * CAST(rev AS DOUBLE) / CAST(SUM(rev) OVER (PARTITION BY country) AS DOUBLE) AS share
FROM x"""

#: Best-selling genre per country.
TOP_GENRE_PER_COUNTRY_SQL = "WITH " + SALES_LINES_CTE + """,
x AS (SELECT upper(trim(c.country)) AS country, g.name AS genre, SUM(sl.amount) AS rev
      FROM sl JOIN customers c USING (customer_id) JOIN tracks t USING (track_id)
      JOIN genres g ON g.genre_id = t.genre_id GROUP BY 1, 2),
r AS (SELECT *, SUM(rev) OVER (PARTITION BY country) AS crev,
             ROW_NUMBER() OVER (PARTITION BY country ORDER BY rev DESC, genre) AS rn FROM x)
SELECT country, genre, CAST(rev AS DOUBLE) AS revenue, CAST(crev AS DOUBLE) AS country_revenue FROM r WHERE rn = 1"""

#: Revenue, units, buyers and rank per artist.
ARTIST_REVENUE_SQL = "WITH " + SALES_LINES_CTE + """,
x AS (SELECT ar.artist_id, ar.name, CAST(SUM(sl.quantity) AS BIGINT) AS units,
             COUNT(DISTINCT sl.customer_id) AS buyers, SUM(sl.amount) AS rev
      FROM sl JOIN tracks t USING (track_id) JOIN albums al ON al.album_id = t.album_id
      JOIN artists ar ON ar.artist_id = al.artist_id GROUP BY 1, 2)
SELECT artist_id, name, units, buyers, CAST(rev AS DOUBLE) AS revenue,
       CAST(RANK() OVER (ORDER BY rev DESC) AS BIGINT) AS rank FROM x"""

#: Revenue credited to every composer named on sold tracks.
COMPOSER_REVENUE_SQL = "WITH " + SALES_LINES_CTE + """,
cr AS (SELECT DISTINCT track_id, trim(p, ' \t\n\r') AS composer
       FROM (SELECT track_id, unnest(regexp_split_to_array(composer, '[,/]')) AS p FROM tracks WHERE composer IS NOT NULL)
       WHERE trim(p, ' \t\n\r') <> ''),
pt AS (SELECT track_id, SUM(quantity) AS units, SUM(amount) AS rev FROM sl GROUP BY 1)
SELECT cr.composer, COUNT(DISTINCT cr.track_id) AS tracks_sold, CAST(SUM(pt.units) AS BIGINT) AS units,
       CAST(SUM(pt.rev) AS DOUBLE) AS revenue
FROM cr JOIN pt USING (track_id) GROUP BY 1"""

#: Invoice count and spread of amounts per country.
COUNTRY_INVOICE_STATS_SQL = "WITH " + SALES_LINES_CTE + """,
a AS (SELECT invoice_id, customer_id, SUM(amount) AS amt FROM sl GROUP BY 1, 2)
SELECT upper(trim(c.country)) AS country, COUNT(*) AS invoices, COUNT(DISTINCT a.customer_id) AS customers,
       CAST(SUM(amt) AS DOUBLE) AS revenue, CAST(AVG(amt) AS DOUBLE) AS mean_amount,
       CAST(MIN(amt) AS DOUBLE) AS min_amount, CAST(MAX(amt) AS DOUBLE) AS max_amount
FROM a JOIN customers c USING (customer_id) GROUP BY 1"""

#: Invoices per number of distinct lines.
INVOICE_SIZE_DISTRIBUTION_SQL = "WITH " + SALES_LINES_CTE + """,
a AS (SELECT invoice_id, COUNT(*) AS size, SUM(amount) AS amt FROM sl GROUP BY 1)
SELECT CAST(size AS BIGINT) AS size, COUNT(*) AS invoices, CAST(SUM(amt) AS DOUBLE) AS revenue FROM a GROUP BY 1"""

#: Invoices whose header total is missing or differs from their lines.
INVOICE_TOTAL_CHECK_SQL = """
WITH il AS (SELECT DISTINCT invoice_line_id, invoice_id, unit_price, quantity FROM invoice_lines),
inv AS (SELECT DISTINCT invoice_id, customer_id, total FROM invoices),
s AS (SELECT invoice_id, SUM(unit_price * quantity) AS lt, COUNT(*) AS n FROM il GROUP BY 1),
j AS (SELECT inv.invoice_id, inv.customer_id, inv.total, COALESCE(s.lt, 0) AS lt, COALESCE(s.n, 0) AS n
      FROM inv LEFT JOIN s USING (invoice_id))
SELECT invoice_id, customer_id, CAST(total AS DOUBLE) AS header_total, CAST(lt AS DOUBLE) AS line_total,
       CAST(total - lt AS DOUBLE) AS difference, CAST(n AS BIGINT) AS line_count
FROM j WHERE total IS NULL OR total <> lt"""

#: Lines whose invoice header never arrived.
ORPHAN_INVOICE_LINES_SQL = """
SELECT DISTINCT invoice_line_id, invoice_id, track_id, CAST(unit_price AS DOUBLE) AS unit_price, quantity
FROM invoice_lines l WHERE NOT EXISTS (SELECT 1 FROM invoices i WHERE i.invoice_id = l.invoice_id)"""

#: Catalogue tracks never named by a line.
TRACKS_NEVER_SOLD_SQL = """
SELECT track_id, name, album_id, media_type_id, genre_id FROM tracks t
WHERE NOT EXISTS (SELECT 1 FROM invoice_lines l WHERE l.track_id = t.track_id)"""

#: Customers who never bought.
CUSTOMERS_WITHOUT_PURCHASES_SQL = """
WITH inv AS (SELECT DISTINCT invoice_id, customer_id FROM invoices),
wl AS (SELECT * FROM inv WHERE invoice_id IN (SELECT invoice_id FROM invoice_lines)),
nl AS (SELECT customer_id, COUNT(*) AS n FROM inv WHERE invoice_id NOT IN (SELECT invoice_id FROM invoice_lines) GROUP BY 1)
SELECT c.customer_id, upper(trim(c.country)) AS country, c.support_rep_id, CAST(COALESCE(nl.n, 0) AS BIGINT) AS invoices
FROM customers c LEFT JOIN nl USING (customer_id)
WHERE c.customer_id NOT IN (SELECT customer_id FROM wl)"""

#: Artist names shared by several ids.
DUPLICATE_ARTIST_NAMES_SQL = """
WITH k AS (SELECT DISTINCT artist_id, lower(trim(name)) AS name_key FROM artists WHERE name IS NOT NULL)
SELECT name_key, COUNT(*) AS artists, list_sort(list(artist_id)) AS artist_ids FROM k GROUP BY 1 HAVING COUNT(*) >= 2"""

#: Raw country spellings and their normalised country.
COUNTRY_SPELLING_MAP_SQL = """
SELECT country AS raw_country, upper(trim(country)) AS country, COUNT(*) AS customers FROM customers GROUP BY 1"""

#: Redelivered copies per table.
REPEATED_DELIVERIES_SQL = """
WITH a AS (SELECT 'invoices' AS table_name, invoice_id::VARCHAR AS k, COUNT(*) AS n FROM invoices GROUP BY 2
           UNION ALL SELECT 'invoice_lines', invoice_line_id::VARCHAR, COUNT(*) FROM invoice_lines GROUP BY 2
           UNION ALL SELECT 'playlist_tracks', playlist_id::VARCHAR || ':' || track_id::VARCHAR, COUNT(*)
                     FROM playlist_tracks GROUP BY 2)
SELECT table_name, CAST(SUM(n) AS BIGINT) AS rows, COUNT(*) AS distinct_keys,
       CAST(SUM(n) - COUNT(*) AS BIGINT) AS extra_copies, CAST(SUM(CASE WHEN n > 1 THEN 1 ELSE 0 END) AS BIGINT) AS keys_repeated
FROM a GROUP BY 1"""

#: Promotional lines and discount per month.
PROMO_DISCOUNT_BY_MONTH_SQL = "WITH " + SALES_LINES_CTE + """,
x AS (SELECT CAST(date_trunc('month', sl.invoice_date) AS DATE) AS month, COUNT(*) AS lines,
             COUNT(*) FILTER (WHERE sl.unit_price < t.unit_price) AS discounted_lines,
             COALESCE(SUM(CASE WHEN sl.unit_price < t.unit_price THEN (t.unit_price - sl.unit_price) * sl.quantity END), 0) AS d,
             SUM(sl.amount) AS rev
      FROM sl JOIN tracks t USING (track_id) GROUP BY 1)
SELECT month, lines, discounted_lines, CAST(d AS DOUBLE) AS discount,
       CAST(d AS DOUBLE) / CAST(d + rev AS DOUBLE) AS discount_share FROM x"""

#: Revenue restated after month end by late arrivals.
MONTH_END_RESTATEMENT_SQL = "WITH " + SALES_LINES_CTE + """,
x AS (SELECT CAST(date_trunc('month', invoice_date) AS DATE) AS month, * FROM sl)
SELECT month,
       CAST(COALESCE(SUM(amount) FILTER (WHERE recorded_at < CAST(month + INTERVAL 1 MONTH AS TIMESTAMP)), 0) AS DOUBLE) AS reported,
       CAST(SUM(amount) AS DOUBLE) AS final,
       CAST(SUM(amount) - COALESCE(SUM(amount) FILTER (WHERE recorded_at < CAST(month + INTERVAL 1 MONTH AS TIMESTAMP)), 0) AS DOUBLE) AS restated,
       COUNT(DISTINCT invoice_id) FILTER (WHERE recorded_at >= CAST(month + INTERVAL 1 MONTH AS TIMESTAMP)) AS late_invoices
FROM x GROUP BY 1"""
