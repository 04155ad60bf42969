"""Streaming jobs: final results against SQL, and the same results when the
feed arrives in many small files with copies and late sales across them."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from encore.streaming import sales as S
from tests.conftest import STORE_TABLES, assert_frames_match, data_dir, duck

CASES = [
    ("stream_daily_sales", S.stream_daily_sales, S.STREAM_DAILY_SALES_SQL, ["sale_date"]),
    ("stream_late_arrivals", S.stream_late_arrivals, S.STREAM_LATE_ARRIVALS_SQL, ["arrival_date"]),
    ("stream_country_revenue", S.stream_country_revenue, S.STREAM_COUNTRY_REVENUE_SQL, ["billing_country"]),
    ("stream_track_sales", S.stream_track_sales, S.STREAM_TRACK_SALES_SQL, ["track_id"]),
    ("stream_matched_sales", S.stream_matched_sales, S.STREAM_MATCHED_SALES_SQL, ["delivery_id"]),
]


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stream_matches_sql(spark, name, job, sql, key, folder):
    root = data_dir(folder)
    assert_frames_match(job(spark, root), duck(root).execute(sql).df(), key)


@pytest.fixture(scope="module")
def split_feed(spark, tmp_path_factory):
    """The smallest tables with invoices and lines cut into ten files in
    arrival order, so that copies and late sales span micro-batches."""
    src = data_dir("sf0.001")
    dst = str(tmp_path_factory.mktemp("feed"))
    for t in [*STORE_TABLES, "line_feed"]:
        df = spark.read.parquet(os.path.join(src, f"{t}.parquet"))
        path = os.path.join(dst, f"{t}.parquet")
        if t not in ("invoices", "invoice_lines", "line_feed"):
            df.coalesce(1).write.parquet(path)
            continue
        # The file source takes files in modification order: write the ten
        # chunks one after another, earliest arrivals first.
        order = "invoice_line_id" if t == "invoice_lines" else "recorded_at"
        chunk = F.ntile(10).over(Window.orderBy(order, df.columns[0]))
        numbered = df.withColumn("_chunk", chunk).cache()
        for i in range(1, 11):
            numbered.filter(F.col("_chunk") == i).drop("_chunk").coalesce(1).write.mode("append").parquet(path)
        numbered.unpersist()
    return src, dst


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_stream_gives_same_result_batch_by_batch(spark, split_feed, monkeypatch, name, job, sql, key):
    src, dst = split_feed
    real = S.table_stream
    monkeypatch.setattr(S, "table_stream", lambda sp, root, t: real(sp, root, t, files_per_trigger=1))
    got = job(spark, dst)
    assert_frames_match(got, duck(src).execute(sql).df(), key)


def test_restart_resumes_from_checkpoint(spark, split_feed, tmp_path):
    _, dst = split_feed
    out = str(tmp_path / "country")
    first = S.stream_country_revenue(spark, dst, out=out).orderBy("billing_country").collect()
    again = S.stream_country_revenue(spark, dst, out=out).orderBy("billing_country").collect()
    assert first == again
    assert sum(r["invoices"] for r in first) == spark.read.parquet(
        os.path.join(dst, "invoices.parquet")).select("invoice_id").distinct().count()


@pytest.mark.parametrize("first", ["headers", "lines"])
def test_lines_and_headers_meet_across_a_restart(spark, tmp_path, first):
    source, root, out = data_dir("sf0.001"), str(tmp_path / "store"), str(tmp_path / "out")
    read = {t: spark.read.parquet(os.path.join(source, f"{t}.parquet")) for t in ("invoices", "invoice_lines", "line_feed")}
    late = F.col("invoice_id") % 2 == 0
    for held_back in (True, False):  # half of one side comes only after a stop
        for t, rows in read.items():
            waits = (t == "invoices") == (first == "lines")
            part = rows.where(~late if held_back else late) if waits else rows.where(F.lit(held_back))
            part.coalesce(1).write.mode("append").parquet(os.path.join(root, f"{t}.parquet"))
        sales = S.stream_matched_sales(spark, root, f"{out}/sales")
        tracks = S.stream_track_sales(spark, root, f"{out}/tracks")
    con = duck(source)
    assert_frames_match(sales, con.execute(S.STREAM_MATCHED_SALES_SQL).df(), ["delivery_id"])
    assert_frames_match(tracks, con.execute(S.STREAM_TRACK_SALES_SQL).df(), ["track_id"])
