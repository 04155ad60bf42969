"""Approximate jobs against exact answers computed with DuckDB."""

from __future__ import annotations

import pytest

from encore import jobs
from encore.plans.sales import SALES_LINES_CTE
from tests.conftest import data_dir, duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


def _within(est: dict, exact: dict, tight: float = 0.05, loose: float = 0.10, share: float = 0.95):
    assert set(est) == set(exact)
    errors = [abs(est[k] - exact[k]) / max(exact[k], 1) for k in exact]
    assert max(errors) <= loose
    assert sum(e <= tight for e in errors) >= share * len(errors)


def test_buyers_per_artist(spark, folder, con):
    got = {r["artist_id"]: (r["buyers"], r["lines"]) for r in jobs.approx_buyers_per_artist(spark, folder).collect()}
    rows = con.execute("WITH " + SALES_LINES_CTE + """
        SELECT al.artist_id, COUNT(DISTINCT sl.customer_id), COUNT(*) FROM sl
        JOIN tracks t USING (track_id) JOIN albums al ON al.album_id = t.album_id GROUP BY 1""").fetchall()
    assert {k: v[1] for k, v in got.items()} == {a: n for a, _, n in rows}
    _within({k: v[0] for k, v in got.items()}, {a: b for a, b, _ in rows})


def test_playlist_reach(spark, folder, con):
    got = {r["playlist_id"]: (r["tracks"], r["reach"]) for r in jobs.approx_playlist_reach(spark, folder).collect()}
    rows = con.execute("WITH " + SALES_LINES_CTE + """,
        pt AS (SELECT DISTINCT playlist_id, track_id FROM playlist_tracks),
        r AS (SELECT pt.playlist_id, COUNT(DISTINCT sl.customer_id) AS reach FROM pt JOIN sl USING (track_id) GROUP BY 1),
        t AS (SELECT playlist_id, COUNT(*) AS tracks FROM pt GROUP BY 1)
        SELECT p.playlist_id, COALESCE(t.tracks, 0), COALESCE(r.reach, 0)
        FROM playlists p LEFT JOIN t USING (playlist_id) LEFT JOIN r USING (playlist_id)""").fetchall()
    assert {k: v[0] for k, v in got.items()} == {p: t for p, t, _ in rows}
    exact = {p: r for p, _, r in rows}
    assert all((got[p][1] == 0) == (exact[p] == 0) for p in exact)
    _within({k: v[1] for k, v in got.items()}, exact)


def test_monthly_active(spark, folder, con):
    got = {r["month"]: (r["active"], r["invoices"]) for r in jobs.approx_monthly_active_customers(spark, folder).collect()}
    rows = con.execute("WITH " + SALES_LINES_CTE + """
        SELECT CAST(date_trunc('month', invoice_date) AS DATE), COUNT(DISTINCT customer_id), COUNT(DISTINCT invoice_id)
        FROM sl GROUP BY 1""").fetchall()
    assert {k: v[1] for k, v in got.items()} == {m: i for m, _, i in rows}
    _within({k: v[0] for k, v in got.items()}, {m: a for m, a, _ in rows}, share=1.0, loose=0.05)


def _rank_ok(value: float, ordered: list[float], q: float) -> bool:
    n = len(ordered)
    ranks = [i + 1 for i, v in enumerate(ordered) if abs(v - value) < 1e-9]
    if not ranks:
        return False
    best = min(abs(r / n - q) for r in ranks)
    nearest = min(abs((i + 1) / n - q) for i in range(n))
    return best <= 0.01 or best <= nearest + 1e-12


def test_spend_quantiles(spark, folder, con):
    row = jobs.approx_spend_quantiles(spark, folder).collect()[0]
    spends = sorted(float(v) for (v,) in con.execute(
        "WITH " + SALES_LINES_CTE + " SELECT CAST(SUM(amount) AS DOUBLE) FROM sl GROUP BY customer_id").fetchall())
    assert row["customers"] == len(spends)
    for name, q in [("p25", 0.25), ("p50", 0.5), ("p75", 0.75), ("p90", 0.9), ("p99", 0.99)]:
        assert _rank_ok(row[name], spends, q), name


def test_invoice_median_by_country(spark, folder, con):
    got = {r["country"]: (r["invoices"], r["median"])
           for r in jobs.approx_invoice_amount_median_by_country(spark, folder).collect()}
    rows = con.execute("WITH " + SALES_LINES_CTE + """
        SELECT upper(trim(c.country)), CAST(SUM(amount) AS DOUBLE) FROM sl JOIN customers c USING (customer_id)
        GROUP BY sl.invoice_id, 1""").fetchall()
    by_country: dict[str, list[float]] = {}
    for country, amount in rows:
        by_country.setdefault(country, []).append(amount)
    assert set(got) == set(by_country)
    for country, amounts in by_country.items():
        amounts.sort()
        assert got[country][0] == len(amounts)
        assert _rank_ok(got[country][1], amounts, 0.5), country
