"""Declared schemas of the eleven raw store tables.

Money is exact ``decimal(10,2)``; sale and arrival times are wall-clock
``timestamp_ntz`` with microseconds; every id is a 64-bit integer.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L, _S, _I = T.LongType(), T.StringType(), T.IntegerType()
_MONEY = T.DecimalType(10, 2)
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


STORE_SCHEMAS: dict[str, T.StructType] = {
    "genres": _schema(("genre_id", _L), ("name", _S)),
    "media_types": _schema(("media_type_id", _L), ("name", _S)),
    "artists": _schema(("artist_id", _L), ("name", _S)),
    "albums": _schema(("album_id", _L), ("title", _S), ("artist_id", _L)),
    "tracks": _schema(
        ("track_id", _L), ("name", _S), ("album_id", _L), ("media_type_id", _L),
        ("genre_id", _L), ("composer", _S), ("milliseconds", _I), ("bytes", _L),
        ("unit_price", _MONEY),
    ),
    "playlists": _schema(("playlist_id", _L), ("name", _S)),
    "playlist_tracks": _schema(("playlist_id", _L), ("track_id", _L)),
    "employees": _schema(
        ("employee_id", _L), ("last_name", _S), ("first_name", _S), ("title", _S),
        ("reports_to", _L), ("birth_date", T.DateType()), ("hire_date", T.DateType()),
        ("city", _S), ("country", _S), ("email", _S),
    ),
    "customers": _schema(
        ("customer_id", _L), ("first_name", _S), ("last_name", _S), ("company", _S),
        ("address", _S), ("city", _S), ("state", _S), ("country", _S),
        ("postal_code", _S), ("phone", _S), ("email", _S), ("support_rep_id", _L),
    ),
    "invoices": _schema(
        ("invoice_id", _L), ("customer_id", _L), ("invoice_date", _TS),
        ("billing_address", _S), ("billing_city", _S), ("billing_state", _S),
        ("billing_country", _S), ("billing_postal_code", _S), ("total", _MONEY),
        ("recorded_at", _TS),
    ),
    "invoice_lines": _schema(
        ("invoice_line_id", _L), ("invoice_id", _L), ("track_id", _L),
        ("unit_price", _MONEY), ("quantity", _I),
    ),
}

#: Feeds that the store's system delivers beside its tables. ``line_feed`` has the
#: invoice lines with their arrival time, and corrections of them.
FEED_SCHEMAS: dict[str, T.StructType] = {
    "line_feed": _schema(
        ("delivery_id", _L), ("invoice_line_id", _L), ("invoice_id", _L), ("track_id", _L),
        ("unit_price", _MONEY), ("quantity", _I), ("recorded_at", _TS),
    ),
}

#: The key whose repeats mark redelivered copies of one row, per table.
#: ``playlist_tracks`` has no key: a copy repeats the whole pair.
COPY_KEYS: dict[str, list[str]] = {
    "genres": ["genre_id"],
    "media_types": ["media_type_id"],
    "artists": ["artist_id"],
    "albums": ["album_id"],
    "tracks": ["track_id"],
    "playlists": ["playlist_id"],
    "playlist_tracks": ["playlist_id", "track_id"],
    "employees": ["employee_id"],
    "customers": ["customer_id"],
    "invoices": ["invoice_id"],
    "invoice_lines": ["invoice_line_id"],
}

STORE_TABLES = list(STORE_SCHEMAS)
