"""Store load: counts against SQL, written outputs, failure on a bad schema."""

from __future__ import annotations

import os

import pytest

from encore.plans.load import STORE_LOAD_SQL, load_tables
from encore.sources.store import SchemaMismatch, read_table
from tests.conftest import STORE_TABLES, assert_frames_match, data_dir, duck


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_counts_match_sql(spark, folder, tmp_path):
    root = data_dir(folder)
    out = str(tmp_path / "load")
    got = load_tables(spark, root, out)
    assert_frames_match(got, duck(root).execute(STORE_LOAD_SQL).df(), ["table_name"])
    lines = spark.read.parquet(os.path.join(out, "clean", "invoice_lines"))
    invoices = spark.read.parquet(os.path.join(root, "invoices.parquet"))
    assert lines.join(invoices, "invoice_id", "left_anti").count() == 0
    assert lines.groupBy("invoice_line_id").count().where("count > 1").count() == 0
    quarantined = spark.read.parquet(os.path.join(out, "quarantine", "invoice_lines"))
    assert quarantined.join(lines, "invoice_line_id", "inner").count() == 0


def test_wrong_type_fails_the_load(spark, tmp_path):
    src = data_dir("sf0.001")
    bad = str(tmp_path / "bad")
    for t in STORE_TABLES:
        df = spark.read.parquet(os.path.join(src, f"{t}.parquet"))
        if t == "customers":
            # Made-up bad delivery: customer ids sent as text.
            df = df.withColumn("customer_id", df["customer_id"].cast("string"))
        df.write.parquet(os.path.join(bad, f"{t}.parquet"))
    with pytest.raises(SchemaMismatch):
        load_tables(spark, bad, str(tmp_path / "out"))


def test_missing_column_fails_the_load(spark, tmp_path):
    src = data_dir("sf0.001")
    bad = str(tmp_path / "bad")
    for t in STORE_TABLES:
        df = spark.read.parquet(os.path.join(src, f"{t}.parquet"))
        if t == "tracks":
            df = df.drop("unit_price")
        df.write.parquet(os.path.join(bad, f"{t}.parquet"))
    with pytest.raises(SchemaMismatch):
        load_tables(spark, bad, str(tmp_path / "out"))


@pytest.mark.parametrize("fault", ["missing", "type"])
def test_every_part_file_is_checked(spark, tmp_path, fault):
    tracks = spark.read.parquet(os.path.join(data_dir("sf0.001"), "tracks.parquet"))
    path = str(tmp_path / "tracks.parquet")
    tracks.coalesce(1).write.parquet(path)
    assert read_table(spark, str(tmp_path), "tracks").count() == tracks.count()
    # Made-up bad delivery: a later part file without composers, or with track ids as text.
    bad = tracks.drop("composer") if fault == "missing" else tracks.withColumn("track_id", tracks["track_id"].cast("string"))
    bad.coalesce(1).write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch):
        read_table(spark, str(tmp_path), "tracks")


def test_many_part_files_take_few_jobs(spark, tmp_path):
    albums = spark.read.parquet(os.path.join(data_dir("sf0.001"), "albums.parquet"))
    albums.repartition(150).write.parquet(str(tmp_path / "albums with spaces" / "albums.parquet"))
    group = "footer check"
    spark.sparkContext.setJobGroup(group, group)
    assert read_table(spark, str(tmp_path / "albums with spaces"), "albums").count() == albums.count()
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup(group)) < 12
