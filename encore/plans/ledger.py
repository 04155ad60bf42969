"""Daily sales ledger from separate header and line feeds, with corrections.

Both feeds are loaded in windows of arrival time. A window's deliveries and
headers are written to a partition of their own, and the window is logged with
its numbers of rows once the ledger is up to date. Rows that come later for
a window change its numbers and bring it up again, so nothing depends on the
order of delivery. A run stopped anywhere redoes its windows, whose partitions
replace themselves.

A line counts with its latest delivery. Only the dates that a run touches are
added up anew: those of the headers that came, and those of all invoices that
hold, or once held, a line delivered again. They are appended to the ledger, and
the last entry of a date stands. Lines without a header wait in a table of
their own and are looked at again in each run.
"""

from __future__ import annotations

import os
import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.columns import as_money, line_amount
from encore.plans.incremental import BATCH_DAYS, WindowLog, window_of
from encore.sources.store import read_table

DELIVERY = ["recorded_at", "delivery_id", "invoice_id", "unit_price", "quantity"]
LEDGER = "sale_date date, invoices long, lines long, corrected_lines long, units long, revenue decimal(38,2), entry long"
WAITING = "invoice_line_id long, invoice_id long, unit_price decimal(10,2), quantity int, recorded_at timestamp_ntz, entry long"


def _changed_windows(feed: DataFrame, invoices: DataFrame, log: WindowLog, batch_days: int) -> dict[int, tuple[int, int]]:
    """Windows, in order, that hold other numbers of headers or deliveries than when they were last loaded."""
    both = invoices.select("recorded_at", F.lit(1).alias("header")).union(feed.select("recorded_at", F.lit(0)))
    counts = both.groupBy(window_of("recorded_at", batch_days).alias("batch")).agg(F.sum("header").alias("rows"), F.sum(1 - F.col("header")).alias("lines"))
    known = log.read()
    return {r.batch: (r.rows, r.lines) for r in sorted(counts.collect()) if known.get(r.batch) != (r.rows, r.lines)}


def latest_deliveries(deliveries: DataFrame, *group: str) -> DataFrame:
    """Each line with the values of its latest delivery, and its number of different deliveries (``times``)."""
    last = deliveries.groupBy(*group, "invoice_line_id").agg(F.max(F.struct(*DELIVERY)).alias("last"), F.sum("times").alias("times"))
    return last.select(*group, "invoice_line_id", "last.*", "times")


def _write_windows(rows: DataFrame, path: str) -> None:
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(path)


def _last_entry(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Rows of the last run that wrote to a table; none before the first."""
    try:
        rows = spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)
    return rows.where(F.col("entry") == (rows.agg(F.max("entry")).first()[0] or 0))


def _update(spark: SparkSession, target: str, batches: list[int]) -> None:
    """Add up the dates that the windows touch, and list the lines that wait for a header."""
    lines, headers = (spark.read.parquet(os.path.join(target, name)) for name in ("deliveries", "headers"))
    dates = headers.select("invoice_id", "sale_date").distinct()
    new, entry = F.col("batch").isin(batches), F.lit(time.time_ns()).alias("entry")

    came = lines.where(new).select("invoice_line_id").distinct()
    touched = lines.join(came, "invoice_line_id", "left_semi").select("invoice_id").union(headers.where(new).select("invoice_id")).distinct()
    days = dates.join(touched, "invoice_id", "left_semi").select("sale_date").distinct()
    own = dates.join(F.broadcast(days), "sale_date", "left_semi")  # one row per day of the sales history at most
    held = lines.join(own, "invoice_id", "left_semi").select("invoice_line_id").distinct()
    counted = latest_deliveries(lines.join(held, "invoice_line_id", "left_semi")).join(own, "invoice_id")
    totals = counted.groupBy("sale_date").agg(
        F.count_distinct("invoice_id").alias("invoices"), F.count("*").alias("lines"), F.count_if(F.col("times") > 1).alias("corrected_lines"),
        F.sum("quantity").cast("long").alias("units"), F.sum(line_amount()).cast("decimal(38,2)").alias("revenue"))
    ledger = days.join(totals, "sale_date", "left").na.fill(0, ["invoices", "lines"])  # a day may lose its last line
    ledger.select("*", entry).write.mode("append").parquet(os.path.join(target, "ledger"))

    waiting = _last_entry(spark, os.path.join(target, "waiting"), WAITING).select("invoice_line_id").union(came).distinct()
    without = latest_deliveries(lines.join(waiting, "invoice_line_id", "left_semi")).join(dates, "invoice_id", "left_anti")
    without.select("invoice_line_id", "invoice_id", "unit_price", "quantity", "recorded_at", entry).write.mode("append").parquet(os.path.join(target, "waiting"))


def sales_ledger_refresh(spark: SparkSession, root: str, target: str, batch_days: int = BATCH_DAYS, stop_after: int | None = None) -> DataFrame:
    """Bring the ledger under ``target`` up to date and return it, a row per date of sale.

    ``stop_after`` ends the run after that many windows, as a stop would.
    """
    feed, invoices = read_table(spark, root, "line_feed"), read_table(spark, root, "invoices")
    log = WindowLog(spark, os.path.join(target, "_windows"))
    changed = dict(list(_changed_windows(feed, invoices, log, batch_days).items())[:stop_after])
    if changed:
        batch = window_of("recorded_at", batch_days)
        arrived = feed.withColumn("batch", batch).where(F.col("batch").isin(list(changed)))
        once = arrived.groupBy("batch", "invoice_line_id", *DELIVERY).agg(F.lit(1).alias("times"))  # copies are equal
        _write_windows(latest_deliveries(once, "batch"), os.path.join(target, "deliveries"))
        heads = invoices.select("invoice_id", F.to_date("invoice_date").alias("sale_date"), batch.alias("batch"))
        _write_windows(heads.where(F.col("batch").isin(list(changed))).distinct(), os.path.join(target, "headers"))
        _update(spark, target, list(changed))
        for window, (rows, lines) in changed.items():
            log.append(window, rows, lines)
    return current_ledger(spark, target)


def current_ledger(spark: SparkSession, target: str) -> DataFrame:
    """The last entry of every date that has counted lines."""
    entries = spark.read.schema(LEDGER).parquet(os.path.join(target, "ledger"))
    values = ["invoices", "lines", "corrected_lines", "units", "revenue"]
    last = entries.groupBy("sale_date").agg(F.max_by(F.struct(*values), "entry").alias("last")).where("last.lines > 0")
    return last.select("sale_date", *[as_money("last.revenue").alias(c) if c == "revenue" else F.col(f"last.{c}") for c in values])


def waiting_lines(spark: SparkSession, target: str) -> DataFrame:
    """Lines whose header hasn't come yet, as the last run found them."""
    return _last_entry(spark, os.path.join(target, "waiting"), WAITING).drop("entry")


#: SQL (DuckDB dialect) of the ledger, built from whole feeds.
SALES_LEDGER_SQL = """
WITH d AS (SELECT DISTINCT * FROM line_feed),
l AS (SELECT *, COUNT(*) OVER (PARTITION BY invoice_line_id) AS times,
             ROW_NUMBER() OVER (PARTITION BY invoice_line_id ORDER BY recorded_at DESC, delivery_id DESC) AS r FROM d),
inv AS (SELECT DISTINCT invoice_id, CAST(invoice_date AS DATE) AS sale_date FROM invoices)
SELECT sale_date, COUNT(DISTINCT invoice_id) AS invoices, COUNT(*) AS lines, COUNT(*) FILTER (WHERE times > 1) AS corrected_lines,
       CAST(SUM(quantity) AS BIGINT) AS units, CAST(SUM(unit_price * quantity) AS DOUBLE) AS revenue
FROM l JOIN inv USING (invoice_id) WHERE r = 1 GROUP BY 1
"""
