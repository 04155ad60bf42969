"""Reading store tables as streams and running a stream to completion.

A table folder is read with the file stream source and the table's declared
schema; new files dropped into the folder are picked up as they arrive. The
schema is checked against the files once before the stream starts (a footer
read), so a bad delivery fails the job before any state is built.

Results are kept by a ``foreachBatch`` sink that replaces the output table
with each trigger's result. A micro-batch that is retried after a lost
executor or a restart rewrites the same table, so the sink is idempotent;
the streaming checkpoint (offsets and operator state) lives in the shared
checkpoint folder and is what a restarted job resumes from.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from encore.runtime import configure, scratch_path
from encore.sources.store import declared_schema, read_table


#: Keeps the state of streams on local disk, backed up to their checkpoint.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def table_stream(spark: SparkSession, root: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """The store table ``name`` under ``root`` as a stream of its rows.

    ``root/name.parquet`` may be one file or a folder of part files; both
    are matched by one glob. ``files_per_trigger`` bounds each micro-batch.
    """
    configure(spark).conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    read_table(spark, root, name)  # fails on a missing column or wrong type
    reader = spark.readStream.schema(declared_schema(name))
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    return reader.parquet(os.path.join(root, f"{name}.parquet*"))


def run_complete(result: DataFrame, name: str, out: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Run an aggregating stream over everything available now and return the
    table its last trigger wrote.

    ``result`` is evaluated in complete mode: every trigger emits the whole
    aggregate, whose size is bounded by its group count, not by the input.
    """
    spark = result.sparkSession
    out = out or scratch_path(spark, name)
    checkpoint = checkpoint or scratch_path(spark, f"{name}-checkpoint")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    query = (
        result.writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .queryName(name)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(out)


def run_append(result: DataFrame, name: str, out: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Run a stream over everything available now and return all rows that it ever wrote to ``out``.

    The file sink logs the files of each finished trigger, so one that is
    retried after a stop leaves no row twice.
    """
    spark = result.sparkSession
    out = out or scratch_path(spark, name)
    query = (
        result.writeStream.outputMode("append")
        .format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint or scratch_path(spark, f"{name}-checkpoint"))
        .queryName(name)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(result.schema).parquet(out)
