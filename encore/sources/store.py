"""Reading the store's Parquet tables with their declared schemas."""

from __future__ import annotations

import os
from collections.abc import Iterator
from multiprocessing.pool import ThreadPool
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.sources.schemas import FEED_SCHEMAS, STORE_SCHEMAS


#: Part files whose footers one task reads, and files that the driver looks into at the same time.
FOOTERS_PER_TASK, FILES_AT_ONCE = 100, 16


class SchemaMismatch(ValueError):
    """A raw table lacks a declared column or stores it in another type."""


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def declared_schema(name: str) -> T.StructType:
    """Columns and types of a store table or feed."""
    return STORE_SCHEMAS.get(name) or FEED_SCHEMAS[name]


def _compatible(found: T.DataType, wanted: T.DataType) -> bool:
    if found == wanted:
        return True
    # Narrower exact types widen without loss.
    if isinstance(wanted, T.LongType) and isinstance(found, (T.IntegerType, T.ShortType, T.ByteType)):
        return True
    if isinstance(wanted, T.IntegerType) and isinstance(found, (T.ShortType, T.ByteType)):
        return True
    if isinstance(wanted, T.DecimalType) and isinstance(found, T.DecimalType):
        return (found.precision - found.scale) <= (wanted.precision - wanted.scale) and found.scale <= wanted.scale
    return False


def _check_schema(name: str, found: T.StructType) -> None:
    types = {f.name: f.dataType for f in found.fields}
    for field in declared_schema(name).fields:
        if field.name not in types:
            raise SchemaMismatch(f"{name}: column {field.name} is missing")
        if not _compatible(types[field.name], field.dataType):
            raise SchemaMismatch(
                f"{name}.{field.name}: stored as {types[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )


def _footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The columns and types that each file's footer names; the file's own name where Python can't open it."""
    import pyarrow.parquet as pq
    from pyarrow import fs

    def columns(file: str) -> str:
        try:
            system, path = fs.FileSystem.from_uri(file)
            return pq.read_schema(path, filesystem=system).remove_metadata().to_string(truncate_metadata=False)
        except (OSError, ValueError):  # a store that only Spark's readers know
            return file

    for batch in batches:
        yield pa.RecordBatch.from_arrays([batch["file"], pa.array([columns(f) for f in batch["file"].to_pylist()], pa.string())], ["file", "columns"])


def _part_schemas(spark: SparkSession, files: list[str]) -> list[T.StructType]:
    """The different schemas among part files.

    The tasks of one job read the footers and tell which are alike; Spark's
    reader then looks into one file of each kind.
    """
    tasks = len(files) // FOOTERS_PER_TASK + 1
    rows = spark.createDataFrame([(f,) for f in files], "file string").repartition(tasks)
    kinds = rows.mapInArrow(_footers, "file string, columns string").groupBy("columns").agg(F.min("file").alias("file")).collect()
    with ThreadPool(min(FILES_AT_ONCE, len(kinds))) as pool:
        return pool.map(lambda kind: spark.read.parquet(unquote(kind.file)).schema, kinds)


def read_table(spark: SparkSession, root: str, name: str, validate: bool = True) -> DataFrame:
    """Read one store table, checked against and cast to its declared schema.

    The check reads only Parquet footers (no data), but those of all part files,
    in one job: Spark would fill a column that one of them lacks with nulls. A
    missing column or an incompatible type raises :class:`SchemaMismatch`.
    """
    wanted = declared_schema(name)
    raw = spark.read.parquet(table_path(root, name))
    if validate:
        _check_schema(name, raw.schema)
        files = raw.inputFiles()
        for schema in _part_schemas(spark, files) if len(files) > 1 else []:
            _check_schema(name, schema)
    found = {f.name: f.dataType for f in raw.schema.fields}
    return raw.select(
        *[raw[f.name] if found.get(f.name) == f.dataType else raw[f.name].cast(f.dataType).alias(f.name)
          for f in wanted.fields]
    )


class Store:
    """Lazy accessor for the store tables under one folder."""

    def __init__(self, spark: SparkSession, root: str, validate: bool = True):
        self.spark = spark
        self.root = root
        self.validate = validate
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in STORE_SCHEMAS:
            raise AttributeError(name)
        return self.table(name)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name, self.validate)
        return self._cache[name]


def load_store(spark: SparkSession, root: str, validate: bool = True) -> Store:
    return Store(spark, root, validate)


class FrameStore(Store):
    """A store over DataFrames already in hand (tests, streams, clean tables)."""

    def __init__(self, spark: SparkSession, frames: dict[str, DataFrame]):
        super().__init__(spark, root="", validate=False)
        self._cache = dict(frames)

    def table(self, name: str) -> DataFrame:
        return self._cache[name]
