"""The sales ledger against SQL over whole feeds, however they are delivered."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from encore.plans import ledger as L
from tests.conftest import assert_frames_match, data_dir, duck

WAITING_SQL = """
SELECT COUNT(DISTINCT invoice_line_id) FROM line_feed WHERE invoice_id NOT IN (SELECT invoice_id FROM invoices)
"""


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_ledger_equals_sql_with_stops(spark, tmp_path, folder):
    root, target = data_dir(folder), str(tmp_path / "ledger")
    L.sales_ledger_refresh(spark, root, target, batch_days=400, stop_after=2)
    got = L.sales_ledger_refresh(spark, root, target, batch_days=400)
    con = duck(root)
    assert_frames_match(got, con.execute(L.SALES_LEDGER_SQL).df(), ["sale_date"])
    assert L.waiting_lines(spark, target).count() == con.execute(WAITING_SQL).fetchone()[0]


def test_any_order_of_delivery_gives_the_same_ledger(spark, tmp_path):
    source, root, target = data_dir("sf0.001"), str(tmp_path / "store"), str(tmp_path / "ledger")
    feeds = {t: spark.read.parquet(os.path.join(source, f"{t}.parquet")) for t in ("invoices", "line_feed")}
    for part in (2, 0, 1):
        for t, rows in feeds.items():
            key = F.col("delivery_id") if t == "line_feed" else F.col("invoice_id") + 1
            rows.where(key % 3 == part).coalesce(1).write.mode("append").parquet(os.path.join(root, f"{t}.parquet"))
        got = L.sales_ledger_refresh(spark, root, target, batch_days=700)
    assert_frames_match(got, duck(source).execute(L.SALES_LEDGER_SQL).df(), ["sale_date"])


def test_a_correction_can_move_a_line_to_another_invoice(spark, tmp_path):
    # Made-up deliveries: the only line of the first day's invoice turns out to belong to the second day's.
    root, target = str(tmp_path / "store"), str(tmp_path / "ledger")
    rows = spark.createDataFrame([(1, "2025-01-01 10:00:00"), (2, "2025-01-02 10:00:00")], "id long, at string")
    texts = [f"cast(null as string) as billing_{c}" for c in ("address", "city", "state", "country", "postal_code")]
    rows.selectExpr("id as invoice_id", "5L as customer_id", "cast(at as timestamp_ntz) as invoice_date", *texts,
                    "cast(null as decimal(10,2)) as total", "cast(at as timestamp_ntz) as recorded_at").write.parquet(f"{root}/invoices.parquet")
    for delivery, invoice, day in ((1, 1, "2025-01-03"), (2, 2, "2025-01-04")):
        spark.createDataFrame([(delivery, 7, invoice, 9, 2, day)], "delivery_id long, invoice_line_id long, invoice_id long, track_id long, quantity int, at string").selectExpr(
            "delivery_id", "invoice_line_id", "invoice_id", "track_id", "cast(1.5 as decimal(10,2)) as unit_price", "quantity",
            "cast(at as timestamp_ntz) as recorded_at").write.mode("append").parquet(f"{root}/line_feed.parquet")
        got = [tuple(r)[1:] for r in L.sales_ledger_refresh(spark, root, target, batch_days=1).collect()]
        assert got == [(1, 1, delivery - 1, 2, 3.0)]
    assert str(L.current_ledger(spark, target).first().sale_date) == "2025-01-02"
