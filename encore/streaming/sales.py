"""Running sales figures from the invoice and invoice-line feeds.

Redelivered copies are dropped by id. Rows may arrive in any order and months
late, so no watermark purges the ids seen: they stay in the state store, spread
over its partitions, and on disk rather than in memory. Aggregates hold one row
of state per sale date, arrival date or country, and any late row still
updates its group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.columns import as_money, line_amount, normalized_country
from encore.streaming.feeds import run_append, run_complete, table_stream


def distinct_invoices(stream: DataFrame) -> DataFrame:
    """The invoice stream with redelivered copies dropped."""
    return stream.dropDuplicates(["invoice_id"])


def _seconds(col: str):
    return F.unix_micros(F.col(col).cast("timestamp")) / F.lit(1_000_000)


def daily_sales_counts(invoices: DataFrame) -> DataFrame:
    """Per sale date: distinct invoices and their header revenue (exact decimal)."""
    return distinct_invoices(invoices).groupBy(F.to_date("invoice_date").alias("sale_date")).agg(
        F.count(F.lit(1)).alias("invoices"),
        F.sum("total").alias("revenue_exact"),
    )


def daily_buyers(invoices: DataFrame) -> DataFrame:
    """Per sale date: distinct buying customers (state: one row per date and customer)."""
    pairs = invoices.select(F.to_date("invoice_date").alias("sale_date"), "customer_id").dropDuplicates(
        ["sale_date", "customer_id"]
    )
    return pairs.groupBy("sale_date").agg(F.count("customer_id").alias("customers"))


def stream_daily_sales(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """``sale_date, invoices, customers, revenue`` from the invoice feed."""
    invoices = table_stream(spark, root, "invoices")
    counts = run_complete(daily_sales_counts(invoices), "stream_daily_sales_counts",
                          out=out and f"{out}/counts", checkpoint=out and f"{out}/_counts_checkpoint")
    buyers = run_complete(daily_buyers(table_stream(spark, root, "invoices")), "stream_daily_sales_buyers",
                          out=out and f"{out}/buyers", checkpoint=out and f"{out}/_buyers_checkpoint")
    return counts.join(buyers, "sale_date", "full").select(
        "sale_date",
        F.coalesce("invoices", F.lit(0)).cast("long").alias("invoices"),
        F.coalesce("customers", F.lit(0)).cast("long").alias("customers"),
        F.coalesce(as_money("revenue_exact"), F.lit(0.0)).alias("revenue"),
    )


def late_arrivals(invoices: DataFrame) -> DataFrame:
    """Per arrival date: invoices arrived, those over a day late, longest delay in days."""
    delay = _seconds("recorded_at") - _seconds("invoice_date")
    return (
        distinct_invoices(invoices)
        .withColumn("_delay", delay)
        .groupBy(F.to_date("recorded_at").alias("arrival_date"))
        .agg(
            F.count(F.lit(1)).alias("arrived"),
            F.count(F.when(F.col("_delay") > F.lit(86_400), F.lit(1))).alias("late"),
            F.max(F.floor(F.col("_delay") / F.lit(86_400))).cast("long").alias("max_delay_days"),
        )
    )


def stream_late_arrivals(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """``arrival_date, arrived, late, max_delay_days`` from the invoice feed."""
    result = late_arrivals(table_stream(spark, root, "invoices"))
    return run_complete(result, "stream_late_arrivals", out=out and f"{out}/result",
                        checkpoint=out and f"{out}/_checkpoint")


def country_revenue(invoices: DataFrame) -> DataFrame:
    """Per normalised billing country: distinct invoices and exact header revenue."""
    return (
        distinct_invoices(invoices)
        .groupBy(normalized_country("billing_country").alias("billing_country"))
        .agg(F.count(F.lit(1)).alias("invoices"), F.sum("total").alias("revenue_exact"))
    )


def stream_country_revenue(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """``billing_country, invoices, revenue`` from the invoice feed."""
    result = run_complete(country_revenue(table_stream(spark, root, "invoices")), "stream_country_revenue",
                          out=out and f"{out}/result", checkpoint=out and f"{out}/_checkpoint")
    return result.select(
        "billing_country",
        F.col("invoices").cast("long").alias("invoices"),
        F.coalesce(as_money("revenue_exact"), F.lit(0.0)).alias("revenue"),
    )


def with_headers(lines: DataFrame, key: str, invoices: DataFrame, *header: str) -> DataFrame:
    """Lines, once per ``key``, joined with their invoice's ``header`` columns; both are streams.

    Whichever comes first waits in the state store for the other, without a time
    limit, so a line isn't lost if its header comes months or restarts later.
    """
    heads = distinct_invoices(invoices.select("invoice_id", *header)).withColumnRenamed("invoice_id", "_invoice_id")
    return lines.dropDuplicates([key]).join(heads, F.col("invoice_id") == F.col("_invoice_id")).drop("_invoice_id")


def track_sales(matched: DataFrame) -> DataFrame:
    """Per track: lines with a delivered header, units and exact revenue.

    The aggregate is partial per task before its shuffle, so the hit track ships one row per task.
    """
    return matched.groupBy("track_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("long").alias("units"),
        as_money(F.sum(line_amount())).alias("revenue"),
    )


def stream_track_sales(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """``track_id, lines, units, revenue`` from the invoice-line feed."""
    lines, invoices = table_stream(spark, root, "invoice_lines"), table_stream(spark, root, "invoices")
    matched = run_append(with_headers(lines, "invoice_line_id", invoices), "stream_track_sales",
                         out=out and f"{out}/lines", checkpoint=out and f"{out}/_checkpoint")
    return track_sales(matched)


def stream_matched_sales(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every delivery of an invoice line with its customer and sale time, once both line and header are there."""
    lines, invoices = table_stream(spark, root, "line_feed"), table_stream(spark, root, "invoices")
    heads = invoices.withColumnRenamed("recorded_at", "header_recorded_at")
    matched = with_headers(lines, "delivery_id", heads, "customer_id", "invoice_date", "header_recorded_at").select(
        "delivery_id", "invoice_line_id", "invoice_id", "customer_id", "track_id", "invoice_date",
        as_money(line_amount()).alias("amount"), F.greatest("recorded_at", "header_recorded_at").alias("matched_at"))
    return run_append(matched, "stream_matched_sales", out=out and f"{out}/sales", checkpoint=out and f"{out}/_checkpoint")


#: SQL (DuckDB dialect) of the final results over whole tables, used by the
#: tests: copies collapse under DISTINCT because they are equal in every column.
_DISTINCT_INVOICES = "inv AS (SELECT DISTINCT invoice_id, customer_id, invoice_date, billing_country, total, "\
    "recorded_at FROM invoices)"

STREAM_DAILY_SALES_SQL = f"""
WITH {_DISTINCT_INVOICES}
SELECT CAST(invoice_date AS DATE) AS sale_date,
       CAST(COUNT(*) AS BIGINT) AS invoices,
       CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS customers,
       CAST(COALESCE(SUM(total), 0) AS DOUBLE) AS revenue
FROM inv GROUP BY 1
"""

STREAM_LATE_ARRIVALS_SQL = f"""
WITH {_DISTINCT_INVOICES},
d AS (SELECT recorded_at, epoch(recorded_at) - epoch(invoice_date) AS delay FROM inv)
SELECT CAST(recorded_at AS DATE) AS arrival_date,
       CAST(COUNT(*) AS BIGINT) AS arrived,
       CAST(COUNT(*) FILTER (WHERE delay > 86400) AS BIGINT) AS late,
       CAST(MAX(FLOOR(delay / 86400)) AS BIGINT) AS max_delay_days
FROM d GROUP BY 1
"""

STREAM_COUNTRY_REVENUE_SQL = f"""
WITH {_DISTINCT_INVOICES}
SELECT UPPER(TRIM(billing_country)) AS billing_country,
       CAST(COUNT(*) AS BIGINT) AS invoices,
       CAST(COALESCE(SUM(total), 0) AS DOUBLE) AS revenue
FROM inv GROUP BY 1
"""

STREAM_TRACK_SALES_SQL = """
WITH il AS (SELECT DISTINCT invoice_line_id, invoice_id, track_id, unit_price, quantity FROM invoice_lines)
SELECT track_id,
       CAST(COUNT(*) AS BIGINT) AS lines,
       CAST(SUM(quantity) AS BIGINT) AS units,
       CAST(SUM(unit_price * quantity) AS DOUBLE) AS revenue
FROM il WHERE invoice_id IN (SELECT invoice_id FROM invoices)
GROUP BY track_id
"""

STREAM_MATCHED_SALES_SQL = """
WITH d AS (SELECT DISTINCT * FROM line_feed),
inv AS (SELECT DISTINCT invoice_id, customer_id, invoice_date, recorded_at FROM invoices)
SELECT delivery_id, invoice_line_id, d.invoice_id, customer_id, track_id, invoice_date,
       CAST(unit_price * quantity AS DOUBLE) AS amount, GREATEST(d.recorded_at, inv.recorded_at) AS matched_at
FROM d JOIN inv USING (invoice_id)
"""
