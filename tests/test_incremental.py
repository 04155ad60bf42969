"""Incremental loads: a stop after any batch and a restart give the same
tables as one uninterrupted run, which equal the full rebuild."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from encore.plans import incremental as I
from encore.plans.matrix import CUSTOMER_MEDIA_CONSUMPTION_SQL, MATRIX_GRAIN
from tests.conftest import assert_frames_match, data_dir, duck

#: Wide windows keep the number of batches small on the small tables.
DAYS = 180


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_invoice_load_after_stops_equals_sql(spark, folder, tmp_path):
    root = data_dir(folder)
    target = str(tmp_path / "target")
    I.incremental_invoice_load(spark, root, target, batch_days=DAYS, stop_after=2)
    I.incremental_invoice_load(spark, root, target, batch_days=DAYS, stop_after=3)
    got = I.incremental_invoice_load(spark, root, target, batch_days=DAYS)
    expected = duck(root).execute(I.INCREMENTAL_INVOICE_LOAD_SQL).df()
    assert_frames_match(got, expected, ["invoice_id"])
    # A rerun with nothing new changes nothing.
    again = I.incremental_invoice_load(spark, root, target, batch_days=DAYS)
    assert_frames_match(again, expected, ["invoice_id"])


def test_crash_between_write_and_log_loses_and_doubles_nothing(spark, tmp_path, monkeypatch):
    root = data_dir("odd")
    target = str(tmp_path / "target")
    real_append = I.WindowLog.append
    calls = {"n": 0}

    def crash_on_third(self, batch, rows):
        calls["n"] += 1
        if calls["n"] == 3:
            raise RuntimeError("stopped after the batch was written")
        real_append(self, batch, rows)

    monkeypatch.setattr(I.WindowLog, "append", crash_on_third)
    with pytest.raises(RuntimeError):
        I.incremental_invoice_load(spark, root, target, batch_days=DAYS)
    monkeypatch.setattr(I.WindowLog, "append", real_append)
    got = I.incremental_invoice_load(spark, root, target, batch_days=DAYS)
    assert_frames_match(got, duck(root).execute(I.INCREMENTAL_INVOICE_LOAD_SQL).df(), ["invoice_id"])
    stored = spark.read.parquet(f"{target}/rows")
    assert stored.count() == stored.select("invoice_id").distinct().count()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matrix_refresh_after_stop_equals_full_rebuild(spark, folder, tmp_path):
    root = data_dir(folder)
    target = str(tmp_path / "matrix")
    I.incremental_matrix_refresh(spark, root, target, batch_days=DAYS, stop_after=3)
    got = I.incremental_matrix_refresh(spark, root, target, batch_days=DAYS)
    expected = duck(root).execute(CUSTOMER_MEDIA_CONSUMPTION_SQL).df()
    assert_frames_match(got, expected, MATRIX_GRAIN)
    again = I.incremental_matrix_refresh(spark, root, target, batch_days=DAYS)
    assert_frames_match(again, expected, MATRIX_GRAIN)


def _deliver(spark, root, source, share):
    """Copy the store's tables, with only a share of the invoices: 1 for the later half, 2 for all."""
    import os
    import shutil

    os.makedirs(root, exist_ok=True)
    for name in os.listdir(source):
        if name != "invoices.parquet" and not os.path.exists(f"{root}/{name}"):
            shutil.copy(f"{source}/{name}", f"{root}/{name}")
    rows = spark.read.parquet(f"{source}/invoices.parquet")
    middle = rows.selectExpr("percentile_approx(unix_micros(cast(recorded_at as timestamp)), 0.5) as m").first()["m"]
    later = "unix_micros(cast(recorded_at as timestamp)) > " + str(middle)
    rows.where(later if share == 1 else f"not ({later})").coalesce(1).write.mode("append").parquet(f"{root}/invoices.parquet")


def test_rows_delivered_out_of_order_are_not_lost(spark, tmp_path):
    from encore.streaming import sales

    root, source = str(tmp_path / "store"), data_dir("sf0.001")
    expected = duck(source)
    for share in (1, 2):
        _deliver(spark, root, source, share)
        loaded = I.incremental_invoice_load(spark, root, str(tmp_path / "load"), batch_days=DAYS)
        matrix = I.incremental_matrix_refresh(spark, root, str(tmp_path / "matrix"), batch_days=DAYS)
        countries = sales.stream_country_revenue(spark, root, str(tmp_path / "countries"))
    assert_frames_match(loaded, expected.execute(I.INCREMENTAL_INVOICE_LOAD_SQL).df(), ["invoice_id"])
    assert_frames_match(matrix, expected.execute(CUSTOMER_MEDIA_CONSUMPTION_SQL).df(), MATRIX_GRAIN)
    assert_frames_match(countries, expected.execute(sales.STREAM_COUNTRY_REVENUE_SQL).df(), ["billing_country"])


def test_lines_delivered_after_their_invoices_are_added(spark, tmp_path):
    import os
    import shutil

    root, source = str(tmp_path / "store"), data_dir("sf0.001")
    os.makedirs(root)
    for name in os.listdir(source):
        if name != "invoice_lines.parquet":
            shutil.copy(f"{source}/{name}", f"{root}/{name}")
    lines = spark.read.parquet(os.path.join(source, "invoice_lines.parquet"))
    for late in (False, True):
        part = lines.where((F.col("invoice_id") % 3 == 0) == late)
        part.coalesce(1).write.mode("append").parquet(f"{root}/invoice_lines.parquet")
        matrix = I.incremental_matrix_refresh(spark, root, str(tmp_path / "matrix"), batch_days=1000)
    assert_frames_match(matrix, duck(source).execute(CUSTOMER_MEDIA_CONSUMPTION_SQL).df(), MATRIX_GRAIN)
