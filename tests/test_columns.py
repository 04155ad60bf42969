"""Column helpers on small made-up rows, odd values included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import types as T

from encore.functions import columns as C


def test_coerce_numeric_turns_bad_text_into_null(spark):
    df = spark.createDataFrame([("1.5",), ("x",), (None,), (" 2 ",), ("1e3",)], "v string")
    got = [r[0] for r in df.select(C.coerce_numeric("v")).collect()]
    assert got == [1.5, None, None, 2.0, 1000.0]


def test_parse_date_reads_iso_and_fails_on_other_text(spark):
    ok = spark.createDataFrame([("2024-02-29",), (None,)], "d string")
    assert [r[0] for r in ok.select(C.parse_date("d")).collect()] == [dt.date(2024, 2, 29), None]
    bad = spark.createDataFrame([("29/02/2024",)], "d string")
    with pytest.raises(Exception):
        bad.select(C.parse_date("d")).collect()


def test_columns_of_type_keeps_schema_order(spark):
    df = spark.createDataFrame([], "a string, b long, c string, d double")
    assert C.columns_of_type(df, T.StringType) == ["a", "c"]
    assert C.columns_of_type(df, T.LongType, T.DoubleType) == ["b", "d"]


def test_sanitize_name_replaces_brackets_and_less_than(spark):
    assert C.sanitize_name("genre_[Rock<Pop]") == "genre__Rock_Pop_"
    df = spark.createDataFrame([("a[b]<c",)], "n string")
    assert df.select(C.sanitize_feature_name("n")).first()[0] == "a_b__c"
