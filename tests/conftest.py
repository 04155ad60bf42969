"""Shared fixtures: one local Spark session, DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import numpy as np
import pandas as pd
import pytest

STORE_TABLES = [
    "genres", "media_types", "artists", "albums", "tracks", "playlists",
    "playlist_tracks", "employees", "customers", "invoices", "invoice_lines",
]


def data_dir(name: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, name)


@pytest.fixture(scope="session")
def spark():
    from encore.runtime import local_session

    session = local_session("encore-tests", cores=4)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in [*STORE_TABLES, "line_feed"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(x):
    if x is pd.NA or x is pd.NaT:
        return None
    if hasattr(x, "to_pydatetime"):
        x = x.to_pydatetime()
    if isinstance(x, datetime.datetime) and x.tzinfo is not None:
        x = x.replace(tzinfo=None)
    if isinstance(x, datetime.datetime) and x.time() == datetime.time(0):
        return x.date()
    if hasattr(x, "tolist"):
        return x.tolist()
    return x


def _same(a, b, rel: float) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    if b is None or (isinstance(b, float) and math.isnan(b)):
        return False
    if isinstance(a, float) or isinstance(b, float):
        return abs(float(a) - float(b)) <= rel * max(1.0, abs(float(b)))
    if hasattr(a, "tolist"):
        a = a.tolist()
    if hasattr(b, "tolist"):
        b = b.tolist()
    return str(a) == str(b)


def assert_frames_match(spark_df, expected_pdf, key: list[str], rel: float = 1e-9):
    """Order-insensitive comparison of a Spark result with a pandas frame."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected_pdf.columns), (list(got.columns), list(expected_pdf.columns))
    assert len(got) == len(expected_pdf), (len(got), len(expected_pdf))
    if key:
        got = got.sort_values(key, na_position="last").reset_index(drop=True)
        expected_pdf = expected_pdf.sort_values(key, na_position="last").reset_index(drop=True)
    for col in got.columns:
        a_col, b_col = got[col], expected_pdf[col]
        if a_col.dtype.kind == "f" and b_col.dtype.kind in "fiu":
            a_v = a_col.to_numpy(dtype=float)
            b_v = b_col.to_numpy(dtype=float)
            both_nan = np.isnan(a_v) & np.isnan(b_v)
            close = np.abs(a_v - b_v) <= rel * np.maximum(1.0, np.abs(b_v))
            bad = ~(both_nan | close)
            assert not bad.any(), f"{col}: {a_v[bad][:3]} != {b_v[bad][:3]}"
            continue
        for i, (a, b) in enumerate(zip(a_col.tolist(), b_col.tolist())):
            assert _same(a, b, rel), f"{col} row {i}: {a!r} != {b!r}"
