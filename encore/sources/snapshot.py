"""Copying the store tables out of the store's relational database.

Each table is read over JDBC in parallel: the read is split into ranges of
the table's first id column (bounds from one ``min``/``max`` query), so every
task pulls one slice and no slice passes through the driver. Rows are
written unchanged as Parquet (decimal money, microsecond timestamps, nulls
and repeated rows as they are). A failed connection, a missing table or a
failed read raises; an empty result is never written in place of an error.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from encore.sources.schemas import STORE_SCHEMAS, STORE_TABLES


def _split_column(name: str) -> str:
    return STORE_SCHEMAS[name].fields[0].name


def read_db_table(spark: SparkSession, url: str, table: str, user: str, password: str,
                  partitions: int, driver: str | None = None) -> DataFrame:
    """One database table as a DataFrame read by ``partitions`` parallel tasks."""
    options = {"url": url, "user": user, "password": password}
    if driver:
        options["driver"] = driver
    key = _split_column(table)
    bounds = (
        spark.read.format("jdbc").options(**options)
        .option("query", f"SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}")
        .load().first()
    )
    reader = spark.read.format("jdbc").options(**options).option("dbtable", table)
    if bounds is not None and bounds["lo"] is not None and partitions > 1:
        reader = (
            reader.option("partitionColumn", key)
            .option("lowerBound", str(bounds["lo"]))
            .option("upperBound", str(int(bounds["hi"]) + 1))
            .option("numPartitions", str(partitions))
        )
    return reader.load()


def database_snapshot(spark: SparkSession, url: str, user: str, password: str, out: str,
                      partitions: int = 64, driver: str | None = None,
                      tables: list[str] | None = None) -> DataFrame:
    """Copy every store table to ``out/<table>.parquet``; returns
    ``table_name, rows`` with the rows written per table."""
    counts = []
    for name in tables or STORE_TABLES:
        path = os.path.join(out, f"{name}.parquet")
        read_db_table(spark, url, name, user, password, partitions, driver).write.mode("overwrite").parquet(path)
        counts.append((name.lower(), spark.read.parquet(path).count()))
    return spark.createDataFrame(counts, "table_name string, rows bigint")
