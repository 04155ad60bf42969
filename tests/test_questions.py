"""Buyers of playlists that share a hit track."""

from __future__ import annotations

from encore.plans import questions
from encore.sources.store import FrameStore


def test_buyers_of_a_hit_do_not_go_to_every_playlist(spark, monkeypatch):
    """50 playlists hold track 1, which 640 customers bought; the first also holds track 2, bought by two of them and one other."""
    sent, union_sizes = [], questions.union_sizes
    monkeypatch.setattr(questions, "union_sizes", lambda bitmaps, *names: (sent.append(bitmaps.count()), union_sizes(bitmaps, *names))[1])
    monkeypatch.setattr(questions, "HITS", 1, raising=False)
    bought = [(1, c) for c in range(640)] + [(2, 5), (2, 6), (2, 1000)]
    frames = {
        "playlists": spark.range(51).selectExpr("id as playlist_id", "'list' as name"),
        "playlist_tracks": spark.createDataFrame([(p, 1) for p in range(50)] + [(0, 2)], "playlist_id long, track_id long"),
        "invoices": spark.createDataFrame([(i, c) for i, (_, c) in enumerate(bought)], "invoice_id long, customer_id long"),
        "invoice_lines": spark.createDataFrame([(i, i, t) for i, (t, _) in enumerate(bought)], "invoice_line_id long, invoice_id long, track_id long").selectExpr(
            "*", "cast(1 as decimal(10,2)) as unit_price", "1 as quantity"),
    }
    found = {r.playlist_id: r.buyers for r in questions.playlist_revenue(FrameStore(spark, frames)).collect()}
    assert found == {0: 641, **dict.fromkeys(range(1, 50), 640), 50: 0}
    assert sum(sent) < 50
