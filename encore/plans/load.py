"""Loading the raw store tables into clean tables.

Every table is read with its declared schema (a missing column or a type
that cannot be read fails the load before any data is read), redelivered
copies are collapsed on the table's copy key, and rows whose references
cannot be resolved are quarantined instead of loaded:

* invoice lines whose ``invoice_id`` is not among the delivered invoices, or
  whose ``track_id`` is not in ``tracks``;
* invoices whose ``customer_id`` is not in ``customers``.

A null reference resolves to nothing and is quarantined too. Nothing else is
quarantined. Clean tables go to ``out/clean/<table>``, quarantined rows to
``out/quarantine/<table>``; the result counts rows per table.

Plan: reference checks are left outer joins against the distinct keys of the
referenced table, so a hot key (the hit track) is split by adaptive skew
handling rather than landing in one task; the flagged rows are written once
to the shared checkpoint folder and both outputs are read from there, so the
big tables are read and shuffled once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.runtime import configure, pin
from encore.sources.schemas import COPY_KEYS, STORE_TABLES
from encore.sources.store import read_table

#: Reference checks: table -> [(column, referenced table, referenced key)].
REFERENCES: dict[str, list[tuple[str, str, str]]] = {
    "invoice_lines": [("invoice_id", "invoices", "invoice_id"), ("track_id", "tracks", "track_id")],
    "invoices": [("customer_id", "customers", "customer_id")],
}

_FLAG = "_unresolved"

#: Keys the copies are collapsed on where they differ from the copy key. A
#: line copy repeats its invoice_id too, so adding it finds the same copies
#: while the collapse is hash-partitioned on invoice_id, the key of the
#: following header check: the big table is shuffled once for both.
COLLAPSE_KEYS = {"invoice_lines": ["invoice_id", "invoice_line_id"]}


def flag_unresolved(table: DataFrame, raw: dict[str, DataFrame], checks: list[tuple[str, str, str]]) -> DataFrame:
    """``table`` plus a boolean column that is true where any reference fails.

    Keys are looked up among the delivered rows of the referenced table
    (copies included, so one distinct pass suffices).
    """
    flags = []
    out = table
    for i, (col, ref_table, ref_key) in enumerate(checks):
        marker = f"_found_{i}"
        keys = raw[ref_table].select(F.col(ref_key).alias(col)).where(F.col(col).isNotNull()).distinct()
        out = out.join(keys.withColumn(marker, F.lit(True)), col, "left")
        flags.append(F.col(marker).isNull())
    unresolved = F.lit(False)
    for f in flags:
        unresolved = unresolved | f
    return out.select(*table.columns, unresolved.alias(_FLAG))


def load_tables(spark: SparkSession, root: str, out: str, tables: list[str] | None = None) -> DataFrame:
    """Read, validate, collapse copies, quarantine and write; returns
    ``table_name, rows_read, rows_written, rows_quarantined``."""
    configure(spark)
    names = tables or STORE_TABLES
    raw = {t: read_table(spark, root, t) for t in STORE_TABLES}
    counts = []
    for name in names:
        rows_read = raw[name].count()
        if name in COLLAPSE_KEYS:
            keys = COLLAPSE_KEYS[name]
            distinct = raw[name].repartition(keys[0]).dropDuplicates(keys)
        else:
            distinct = raw[name].dropDuplicates(COPY_KEYS[name])
        clean_path = os.path.join(out, "clean", name)
        quarantine_path = os.path.join(out, "quarantine", name)
        checks = REFERENCES.get(name)
        if checks:
            flagged = pin(flag_unresolved(distinct, raw, checks))
            flagged.where(~F.col(_FLAG)).drop(_FLAG).write.mode("overwrite").parquet(clean_path)
            flagged.where(F.col(_FLAG)).drop(_FLAG).write.mode("overwrite").parquet(quarantine_path)
            quarantined = spark.read.parquet(quarantine_path).count()
        else:
            distinct.write.mode("overwrite").parquet(clean_path)
            quarantined = 0
        written = spark.read.parquet(clean_path).count()
        counts.append((name, rows_read, written, quarantined))
    return spark.createDataFrame(
        counts, "table_name string, rows_read bigint, rows_written bigint, rows_quarantined bigint"
    )


#: SQL (DuckDB dialect) of the counts, used by the tests.
STORE_LOAD_SQL = """
WITH lines AS (SELECT DISTINCT * FROM invoice_lines),
inv AS (SELECT DISTINCT * FROM invoices),
bad_lines AS (
  SELECT COUNT(*) AS n FROM lines
  WHERE invoice_id IS NULL OR track_id IS NULL
     OR invoice_id NOT IN (SELECT invoice_id FROM invoices WHERE invoice_id IS NOT NULL)
     OR track_id NOT IN (SELECT track_id FROM tracks WHERE track_id IS NOT NULL)),
bad_inv AS (
  SELECT COUNT(*) AS n FROM inv
  WHERE customer_id IS NULL
     OR customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)),
t AS (
  SELECT 'genres' AS table_name, (SELECT COUNT(*) FROM genres) AS rows_read,
         (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM genres)) AS distinct_rows, 0 AS rows_quarantined
  UNION ALL SELECT 'media_types', (SELECT COUNT(*) FROM media_types),
         (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM media_types)), 0
  UNION ALL SELECT 'artists', (SELECT COUNT(*) FROM artists),
         (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM artists)), 0
  UNION ALL SELECT 'albums', (SELECT COUNT(*) FROM albums),
         (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM albums)), 0
  UNION ALL SELECT 'tracks', (SELECT COUNT(*) FROM tracks),
         (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM tracks)), 0
  UNION ALL SELECT 'playlists', (SELECT COUNT(*) FROM playlists),
         (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM playlists)), 0
  UNION ALL SELECT 'playlist_tracks', (SELECT COUNT(*) FROM playlist_tracks),
         (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM playlist_tracks)), 0
  UNION ALL SELECT 'employees', (SELECT COUNT(*) FROM employees),
         (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM employees)), 0
  UNION ALL SELECT 'customers', (SELECT COUNT(*) FROM customers),
         (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM customers)), 0
  UNION ALL SELECT 'invoices', (SELECT COUNT(*) FROM invoices),
         (SELECT COUNT(*) FROM inv), (SELECT n FROM bad_inv)
  UNION ALL SELECT 'invoice_lines', (SELECT COUNT(*) FROM invoice_lines),
         (SELECT COUNT(*) FROM lines), (SELECT n FROM bad_lines)
)
SELECT table_name, CAST(rows_read AS BIGINT) AS rows_read,
       CAST(distinct_rows - rows_quarantined AS BIGINT) AS rows_written,
       CAST(rows_quarantined AS BIGINT) AS rows_quarantined
FROM t
"""
