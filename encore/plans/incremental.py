"""Incremental loads that survive a stop: invoices upserted by id, and the
consumption matrix kept current as invoices arrive.

Invoices are taken in batches of arrival time: batch ``n`` holds the rows whose
``recorded_at`` lies in window ``n`` of a fixed calendar grid. Each batch is
written to its own partition ``batch=<n>`` with dynamic partition overwrite, then
the window and its number of rows are appended to a log. A run takes every
window whose number of rows differs from the log, so rows delivered out of
order, however late, bring their window up again. The matrix logs the number of
invoice lines too, so late lines do the same. A job stopped anywhere redoes
the unfinished window, whose write replaces its own partition: nothing is lost
or doubled.

The target tables are merged on read, the usual log-structured layout:

* invoices: the row that arrived last per ``invoice_id`` (upsert);
* matrix: per-batch sums of the batch's sales, added up by grain. An invoice id
  that another batch holds is left out, so its lines are added once.

Every batch reads the invoices with a filter on ``recorded_at`` that Parquet
row-group statistics prune. The lines are read once in a run, for all its
windows together.
"""

from __future__ import annotations

import datetime as _dt
import os
import time

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.columns import as_money
from encore.plans.matrix import MATRIX_GRAIN, customer_media_consumption_exact
from encore.runtime import scratch_path
from encore.sources.store import FrameStore, load_store

#: Origin of the batch grid; windows are counted from it so that batch
#: boundaries do not move when more data arrives.
GRID_ORIGIN = _dt.datetime(2000, 1, 1)
#: Default batch width in days of arrival time.
BATCH_DAYS = 90

INVOICE_TARGET_COLUMNS = ["invoice_id", "customer_id", "invoice_date", "billing_country", "total", "recorded_at"]


class WindowLog:
    """Append-only log of finished windows: ``batch``, ``rows`` (invoice rows read), ``lines`` (of these invoices, if the load reads them) and ``entry`` (order of writing)."""

    SCHEMA = "batch long, rows long, lines long, entry long"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def read(self) -> dict[int, tuple[int, int | None]]:
        """Rows and lines of each finished window when it was last written."""
        try:
            log = self.spark.read.schema(self.SCHEMA).json(self.path)
        except AnalysisException:
            return {}
        return {r["batch"]: tuple(r["last"]) for r in log.groupBy("batch").agg(F.max_by(F.struct("rows", "lines"), "entry").alias("last")).collect()}

    def append(self, batch: int, rows: int, lines: int | None = None) -> None:
        self.spark.createDataFrame([(batch, rows, lines, time.time_ns())], self.SCHEMA).coalesce(1).write.mode(
            "append").json(self.path)


def window_of(column: str, batch_days: int) -> Column:
    """Grid window of an arrival time."""
    return F.floor(F.datediff(F.col(column), F.lit(GRID_ORIGIN.date())) / batch_days).cast("long")


def invoice_windows(invoices: DataFrame, batch_days: int) -> DataFrame:
    """Each ``invoice_id`` with every window (``batch``) that holds a copy of it."""
    return invoices.select("invoice_id", window_of("recorded_at", batch_days).alias("batch")).distinct()


def changed_windows(invoices: DataFrame, log: WindowLog, batch_days: int, lines: DataFrame | None = None) -> dict[int, tuple[int, int | None]]:
    """Windows, in order, whose numbers of rows and of ``lines`` (if given) aren't the logged ones, with these numbers."""
    counts = invoices.groupBy(window_of("recorded_at", batch_days).alias("batch")).agg(F.count("*").alias("rows"))
    if lines is None:
        counts = counts.withColumn("lines", F.lit(None).cast("long"))
    else:
        of_invoice = lines.groupBy("invoice_id").agg(F.count("*").alias("n"))
        of_window = invoice_windows(invoices, batch_days).join(of_invoice, "invoice_id").groupBy("batch").agg(F.sum("n").alias("lines"))
        counts = counts.join(of_window, "batch", "left").select("batch", "rows", F.coalesce("lines", F.lit(0)).alias("lines"))
    known = log.read()
    return {r["batch"]: (r["rows"], r["lines"]) for r in sorted(counts.collect()) if known.get(r["batch"]) != (r["rows"], r["lines"])}


def window_rows(invoices: DataFrame, batch: int, batch_days: int) -> DataFrame:
    """The invoices that arrived in one window."""
    lo = GRID_ORIGIN + _dt.timedelta(days=batch * batch_days)
    hi = lo + _dt.timedelta(days=batch_days)
    return invoices.where((F.col("recorded_at") >= F.lit(lo)) & (F.col("recorded_at") < F.lit(hi)))


def latest_rows(invoices: DataFrame) -> DataFrame:
    """One row per ``invoice_id``, the one that arrived last."""
    rest = [c for c in invoices.columns if c not in ("invoice_id", "recorded_at")]
    last = invoices.groupBy("invoice_id").agg(F.max(F.struct("recorded_at", *rest)).alias("_r"))
    return last.select(*[F.col(c) if c == "invoice_id" else F.col(f"_r.{c}").alias(c) for c in invoices.columns])


def _write_partition(df: DataFrame, path: str, seq: int) -> None:
    df.withColumn("batch", F.lit(seq)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy("batch").parquet(path)


def incremental_invoice_load(spark: SparkSession, root: str, target: str, batch_days: int = BATCH_DAYS,
                             stop_after: int | None = None) -> DataFrame:
    """Upsert invoices batch by batch into ``target``; returns the merged table."""
    invoices = load_store(spark, root).invoices
    rows_path = os.path.join(target, "rows")
    log = WindowLog(spark, os.path.join(target, "_windows"))
    for batch, (rows, _) in list(changed_windows(invoices, log, batch_days).items())[:stop_after]:
        _write_partition(latest_rows(window_rows(invoices, batch, batch_days)), rows_path, batch)
        log.append(batch, rows)
    return merged_invoices(spark, rows_path)


def merged_invoices(spark: SparkSession, rows_path: str) -> DataFrame:
    """The latest row per ``invoice_id`` over all batches."""
    stored = spark.read.parquet(rows_path)
    cols = [c for c in INVOICE_TARGET_COLUMNS if c != "invoice_id"]
    latest = stored.groupBy("invoice_id").agg(F.max_by(F.struct(*cols), "recorded_at").alias("_r"))
    return latest.select(
        "invoice_id", *[as_money(f"_r.{c}").alias(c) if c == "total" else F.col(f"_r.{c}").alias(c) for c in cols]
    )


def incremental_matrix_refresh(spark: SparkSession, root: str, target: str, batch_days: int = BATCH_DAYS,
                               stop_after: int | None = None) -> DataFrame:
    """Merge each batch's new sales into the matrix under ``target``;
    returns the current matrix."""
    store = load_store(spark, root)
    ids_path = os.path.join(target, "merged_ids")
    deltas_path = os.path.join(target, "deltas")

    log = WindowLog(spark, os.path.join(target, "_windows"))
    changed = dict(list(changed_windows(store.invoices, log, batch_days, store.invoice_lines).items())[:stop_after])
    if not changed:
        return current_matrix(spark, deltas_path)

    windows = invoice_windows(store.invoices, batch_days).where(F.col("batch").isin(list(changed)))
    lines_path = scratch_path(spark, "window-lines")
    store.invoice_lines.join(windows, "invoice_id").write.partitionBy("batch").parquet(lines_path)
    lines = spark.read.schema(f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in store.invoice_lines.schema)}, batch long").parquet(lines_path)

    for batch, (rows, n_lines) in changed.items():
        new = window_rows(store.invoices, batch, batch_days).select("invoice_id").distinct()
        try:
            other = spark.read.parquet(ids_path).where(F.col("batch") != F.lit(batch)).select("invoice_id")
            new = new.join(other, "invoice_id", "left_anti")
        except AnalysisException:
            pass
        _write_partition(new, ids_path, batch)
        ids = spark.read.parquet(ids_path).where(F.col("batch") == F.lit(batch)).select("invoice_id")
        frames = {t: store.table(t) for t in ("customers", "tracks", "albums", "artists", "genres", "media_types")}
        frames["invoices"] = window_rows(store.invoices, batch, batch_days).join(ids, "invoice_id", "left_semi")
        frames["invoice_lines"] = lines.where(F.col("batch") == F.lit(batch)).drop("batch").join(ids, "invoice_id", "left_semi")
        _write_partition(customer_media_consumption_exact(FrameStore(spark, frames)), deltas_path, batch)
        log.append(batch, rows, n_lines)
    return current_matrix(spark, deltas_path)


def current_matrix(spark: SparkSession, deltas_path: str) -> DataFrame:
    """The stored matrix: all batch sums added up by grain."""
    deltas = spark.read.parquet(deltas_path)
    return deltas.groupBy(*MATRIX_GRAIN).agg(
        F.sum("tracks_purchased").cast("long").alias("tracks_purchased"),
        as_money(F.sum("total_spent_exact")).alias("total_spent"),
    )


#: SQL (DuckDB dialect) of the final invoice table, used by the tests.
INCREMENTAL_INVOICE_LOAD_SQL = """
SELECT DISTINCT invoice_id, customer_id, invoice_date, billing_country, CAST(total AS DOUBLE) AS total, recorded_at
FROM invoices
"""
