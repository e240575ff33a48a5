"""Cleaning: first snapshot per key, exact-duplicate removal, derived columns.

``first_per_key`` keeps the earliest row of each key with a grouped
``min_by``: every partition reduces its rows to one per key before the
shuffle, so a key holding a large share of the rows costs no more than any
other. ``dropDuplicates(key)`` would keep an arbitrary row instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from listenlab.functions.columns import (bool_to_int, clean_primary_artist, first_list_entry,
                                         release_year, utc_hour, utc_weekday)


def first_per_key(df: DataFrame, key: str, order: str = "fetched_at") -> DataFrame:
    """Keep the row with the smallest ``order`` for every non-null ``key``.

    Rows tied on ``(key, order)`` are assumed identical, so any of them will do,
    unless a column ``record`` gives their place in an export: then the first
    counts. A row without an order comes last, but is kept if the key has no other.
    Columns keep their names and order.
    """
    cols = df.columns
    others = [c for c in cols if c != key]
    picked = (df.where(F.col(key).isNotNull())
              .groupBy(key)
              .agg(F.min_by(F.struct(*others), F.struct(F.col(order).isNull(), order, *({"record"} & set(cols)))).alias("_row")))
    return picked.select(*[F.col(key) if c == key else F.col(f"_row.{c}").alias(c) for c in cols])


def last_per_key(df: DataFrame, key: str, order: str = "fetched_at") -> DataFrame:
    """Keep the row with the largest ``order`` for every non-null ``key``."""
    cols = df.columns
    others = [c for c in cols if c != key]
    picked = (df.where(F.col(key).isNotNull())
              .groupBy(key)
              .agg(F.max_by(F.struct(*others), F.col(order)).alias("_row")))
    return picked.select(*[F.col(key) if c == key else F.col(f"_row.{c}").alias(c) for c in cols])


def dedup_tracks(tracks: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The earliest-fetched snapshot of every track (null IDs dropped).

    With ``columns`` only those (plus the key and ``fetched_at``) are read and
    carried; rows tied on the earliest ``fetched_at`` are identical, so the
    result is the same projection of the full de-duplication.
    """
    if columns is not None:
        keep = ["track_id", *[c for c in columns if c not in ("track_id", "fetched_at")], "fetched_at", *({"record"} & set(tracks.columns))]
        tracks = tracks.select(*keep)
    return first_per_key(tracks, "track_id", "fetched_at")


def dedup_artists(artists: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The earliest-fetched snapshot of every artist (null IDs dropped)."""
    if columns is not None:
        keep = ["artist_id", *[c for c in columns if c not in ("artist_id", "fetched_at")], "fetched_at", *({"record"} & set(artists.columns))]
        artists = artists.select(*keep)
    return first_per_key(artists, "artist_id", "fetched_at")


def dedup_listens(listens: DataFrame) -> DataFrame:
    """Plays identical in every column collapse to one; nulls compare equal."""
    return listens.distinct()


def with_primary_artist(tracks: DataFrame, tolerant: bool = True,
                        name: str = "primary_artist_id") -> DataFrame:
    """Add the primary artist ID: the first entry of ``artist_ids``.

    The tolerant form strips brackets, quotes and spaces and turns an empty
    result into null; the plain form keeps the text up to the first comma.
    """
    expr = clean_primary_artist("artist_ids") if tolerant else first_list_entry("artist_ids")
    return tracks.withColumn(name, expr)


def primary_artist(tracks: DataFrame) -> DataFrame:
    """Per catalogue track: its artist list and tolerant primary artist ID."""
    items = with_primary_artist(dedup_tracks(tracks, ["artist_ids"]), tolerant=True)
    return items.select("track_id", "artist_ids", "primary_artist_id")


def temporal_features(listens: DataFrame) -> DataFrame:
    """Add ``hour`` (0-23) and ``dow`` (Monday 0) of ``played_at`` in UTC."""
    return listens.withColumns({"hour": utc_hour("played_at"), "dow": utc_weekday("played_at")})


def track_features(tracks: DataFrame) -> DataFrame:
    """Model-ready track columns of the catalogue (one row per track)."""
    items = dedup_tracks(tracks, ["duration_ms", "popularity", "explicit", "album_release_date", "artist_ids"])
    return items.select(
        "track_id", "duration_ms", "popularity",
        bool_to_int("explicit").alias("explicit"),
        release_year("album_release_date").alias("release_year"),
        clean_primary_artist("artist_ids").alias("primary_artist_id"))


# Oracle SQL over the raw tables (DuckDB dialect). The fragments are shared
# by the oracle SQL of the other operator modules.

FIRST_TRACKS = """(SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY track_id ORDER BY fetched_at) AS rn
                FROM tracks WHERE track_id IS NOT NULL) WHERE rn = 1)"""
FIRST_ARTISTS = """(SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY fetched_at) AS rn
                FROM artists WHERE artist_id IS NOT NULL) WHERE rn = 1)"""
CLEAN_ARTIST = "nullif(trim(split_part(artist_ids, ',', 1), '[]\"'' '), '')"
RAW_ARTIST = "split_part(artist_ids, ',', 1)"
RELEASE_YEAR = """CASE WHEN regexp_full_match(album_release_date, '[0-9]{4}(-[0-9]{2}(-[0-9]{2})?)?')
      AND year(try_cast(CASE length(album_release_date) WHEN 4 THEN album_release_date || '-01-01'
              WHEN 7 THEN album_release_date || '-01' ELSE album_release_date END AS DATE)) > 0
     THEN CAST(year(try_cast(CASE length(album_release_date) WHEN 4 THEN album_release_date || '-01-01'
              WHEN 7 THEN album_release_date || '-01' ELSE album_release_date END AS DATE)) AS INTEGER) END"""
UTC_HOUR = "CAST(hour(played_at AT TIME ZONE 'UTC') AS INTEGER)"
UTC_DOW = "CAST(isodow(played_at AT TIME ZONE 'UTC') - 1 AS INTEGER)"

DEDUP_TRACKS_SQL = f"SELECT * FROM {FIRST_TRACKS}"

DEDUP_ARTISTS_SQL = f"SELECT * FROM {FIRST_ARTISTS}"

DEDUP_LISTENS_SQL = "SELECT DISTINCT user_id, played_at, track_id, artist_ids, context_type FROM listens"

PRIMARY_ARTIST_SQL = f"SELECT track_id, artist_ids, {CLEAN_ARTIST} AS primary_artist_id FROM {FIRST_TRACKS}"

TEMPORAL_FEATURES_SQL = f"""
SELECT user_id, played_at, track_id, artist_ids, context_type, {UTC_HOUR} AS hour, {UTC_DOW} AS dow
FROM listens
"""

TRACK_FEATURES_SQL = f"""
SELECT track_id, duration_ms, popularity, CAST(explicit AS INTEGER) AS explicit,
       {RELEASE_YEAR} AS release_year, {CLEAN_ARTIST} AS primary_artist_id
FROM {FIRST_TRACKS}
"""
