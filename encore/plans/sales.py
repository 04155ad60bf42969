"""Clean sales lines: the common input of most revenue jobs.

Redelivered copies are collapsed (copies are equal in every column), lines
whose invoice header never arrived are dropped, and each line carries the
header's customer and sale time.

Partitioning: both tables are hash-partitioned on ``invoice_id`` once. The
copy-collapsing aggregates group on ``invoice_id`` (plus the line id for
lines), which that partitioning already satisfies, so the de-duplication and
the header join share a single shuffle of the big line table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.columns import line_amount
from encore.sources.schemas import STORE_TABLES
from encore.sources.store import FrameStore

INVOICE_COLUMNS = ["invoice_id", "customer_id", "invoice_date", "recorded_at", "total"]
LINE_COLUMNS = ["invoice_line_id", "invoice_id", "track_id", "unit_price", "quantity"]


def sales_until(store, day) -> FrameStore:
    """The store as it was before ``day``: only invoices of earlier sales, so that their lines alone count."""
    frames = {name: store.table(name) for name in STORE_TABLES}
    return FrameStore(store.spark, frames | {"invoices": store.invoices.where(F.col("invoice_date") < F.lit(day))})


def clean_invoices(store, columns: list[str] | None = None) -> DataFrame:
    """Invoice headers once per ``invoice_id``, partitioned by it."""
    cols = columns or INVOICE_COLUMNS
    if "invoice_id" not in cols:
        cols = ["invoice_id", *cols]
    inv = store.invoices.select(*cols)
    return inv.repartition("invoice_id").dropDuplicates(["invoice_id"])


def clean_lines(store, columns: list[str] | None = None) -> DataFrame:
    """Invoice lines once per ``invoice_line_id``, partitioned by ``invoice_id``."""
    cols = columns or LINE_COLUMNS
    for k in ("invoice_line_id", "invoice_id"):
        if k not in cols:
            cols = [k, *cols]
    lines = store.invoice_lines.select(*cols)
    # A copy repeats its invoice_id too, so (invoice_id, invoice_line_id)
    # identifies the same copies as invoice_line_id alone.
    return lines.repartition("invoice_id").dropDuplicates(["invoice_id", "invoice_line_id"])


def sales_lines(
    store,
    header_columns: tuple[str, ...] = ("customer_id", "invoice_date"),
    line_columns: tuple[str, ...] = ("track_id", "unit_price", "quantity"),
    customers: DataFrame | None = None,
) -> DataFrame:
    """Sales lines joined to their header; adds exact decimal ``amount``.

    Lines without a delivered header are dropped (inner join). When
    ``customers`` (a frame keyed by ``customer_id``) is given, headers are
    joined to it first, at invoice grain, so lines of invoices whose
    customer is not on file are dropped and the customer's columns ride
    along without joining the much larger line table on ``customer_id``.
    """
    head_cols = list(dict.fromkeys(["invoice_id", *header_columns]))
    if customers is not None and "customer_id" not in head_cols:
        head_cols.append("customer_id")
    heads = clean_invoices(store, head_cols)
    if customers is not None:
        heads = heads.join(customers, "customer_id", "inner")
    lines = clean_lines(store, ["invoice_line_id", "invoice_id", *line_columns])
    out = lines.join(heads, "invoice_id", "inner")
    if "unit_price" in line_columns and "quantity" in line_columns:
        out = out.withColumn("amount", line_amount())
    return out


#: SQL (DuckDB dialect) common table expressions for the clean sales lines,
#: used by the SQL checks of the jobs. Copies are equal in every column, so
#: DISTINCT over the kept columns collapses them.
SALES_LINES_CTE = """
il AS (SELECT DISTINCT invoice_line_id, invoice_id, track_id, unit_price, quantity FROM invoice_lines),
inv AS (SELECT DISTINCT invoice_id, customer_id, invoice_date, recorded_at, total FROM invoices),
sl AS (
  SELECT il.invoice_line_id, il.invoice_id, il.track_id, il.unit_price, il.quantity,
         inv.customer_id, inv.invoice_date, inv.recorded_at,
         il.unit_price * il.quantity AS amount
  FROM il JOIN inv USING (invoice_id)
)"""
