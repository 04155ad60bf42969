"""Plans and settings that keep work and memory in proportion to the tables."""

from __future__ import annotations

import re

import pytest

from encore.plans import features
from encore.runtime import configure
from encore.sources.store import load_store

from .conftest import data_dir


@pytest.fixture
def plan(capsys):
    def text(df) -> str:
        df.explain()
        return re.sub(r"#\d+L?", "", capsys.readouterr().out)

    return text


def test_larger_shuffles_get_more_tasks(spark):
    configure(spark)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        few, many = (spark.range(n).repartition("id").rdd.getNumPartitions() for n in (1_000, 16_000_000))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few < 8 < many


def test_summary_deals_rows_by_customer_alone(spark, plan):
    text = plan(features.customer_summary(load_store(spark, data_dir("sf0.001"))))
    dealt = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", text)
    assert [keys for keys in dealt if keys.startswith("customer_id,") and not re.fullmatch(r"customer_id, \d+", keys)] == []
