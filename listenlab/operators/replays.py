"""First plays of tracks, with what was known at that moment, and whether the listener came back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from listenlab.functions.columns import bool_to_int, clean_primary_artist, release_year, utc_hour, utc_weekday
from listenlab.operators.clean import CLEAN_ARTIST, RELEASE_YEAR, UTC_DOW, UTC_HOUR

FEATURES = ["hour", "dow", "duration_ms", "popularity", "explicit", "release_year", "followers", "popularity_artist"]
DAYS = 30


def days_after(time: str, days: int = DAYS) -> Column:
    return F.col(time) + F.make_dt_interval(F.lit(days))


def _known_at(rows: DataFrame, snapshots: DataFrame, key: str, time: str) -> DataFrame:
    """Add the columns of the latest snapshot of ``key`` fetched by ``time``; null if there was none.

    Each snapshot holds until the next is fetched, so a row meets at most one.
    """
    held = snapshots.where(F.col(key).isNotNull()).dropDuplicates([key, "fetched_at"])
    held = held.withColumn("_until", F.lead("fetched_at").over(Window.partitionBy(key).orderBy("fetched_at"))).withColumnRenamed(key, "_key")
    during = (F.col(time) >= F.col("fetched_at")) & (F.col("_until").isNull() | (F.col(time) < F.col("_until")))
    return rows.join(held, (F.col(key) == F.col("_key")) & during, "left").drop("_key", "_until", "fetched_at")


def first_plays(listens: DataFrame, tracks: DataFrame, artists: DataFrame, days: int = DAYS) -> DataFrame:
    """Per listener and track: the first play, ``FEATURES`` as known then, and ``replayed``.

    ``replayed`` is 1 if a later play follows within ``days`` days. Records
    fetched after the first play are left out of its features.
    """
    times = Window.partitionBy("user_id", "track_id").orderBy("played_at")
    plays = listens.where("played_at is not null and track_id is not null").select("user_id", "track_id", "played_at")
    # Only the first two different times matter; the rest go before the shuffle.
    pairs = (plays.withColumn("_rank", F.dense_rank().over(times)).where("_rank <= 2")
             .groupBy("user_id", "track_id").agg(F.min("played_at").alias("first_played_at"), F.max("played_at").alias("_next")))
    again = (F.col("_next") > F.col("first_played_at")) & (F.col("_next") <= days_after("first_played_at", days))
    pairs = pairs.select("user_id", "track_id", "first_played_at", again.cast("int").alias("replayed"))
    records = tracks.select("track_id", "fetched_at", "duration_ms", "popularity", bool_to_int("explicit").alias("explicit"),
                            release_year("album_release_date").alias("release_year"), clean_primary_artist("artist_ids").alias("artist_id"))
    known = _known_at(pairs, records, "track_id", "first_played_at")
    known = _known_at(known, artists.select("artist_id", "fetched_at", "followers", "popularity_artist"), "artist_id", "first_played_at")
    return known.select("user_id", "track_id", "first_played_at", utc_hour("first_played_at").alias("hour"),
                        utc_weekday("first_played_at").alias("dow"), *FEATURES[2:], "replayed")


FIRST_PLAYS_SQL = f"""
WITH p AS (SELECT DISTINCT user_id, track_id, played_at FROM listens WHERE played_at IS NOT NULL AND track_id IS NOT NULL),
f AS (SELECT user_id, track_id, min(played_at) AS first_played_at FROM p GROUP BY ALL),
r AS (SELECT f.*, CAST(EXISTS (FROM p WHERE p.user_id = f.user_id AND p.track_id = f.track_id AND played_at > first_played_at
                               AND played_at <= first_played_at + INTERVAL 30 DAY) AS INTEGER) AS replayed FROM f),
t AS (SELECT r.*, duration_ms, popularity, CAST(explicit AS INTEGER) AS explicit, {RELEASE_YEAR} AS release_year, {CLEAN_ARTIST} AS artist_id
      FROM r ASOF LEFT JOIN tracks k ON r.track_id = k.track_id AND r.first_played_at >= k.fetched_at)
SELECT user_id, t.track_id, first_played_at, {UTC_HOUR.replace("played_at", "first_played_at")} AS hour,
       {UTC_DOW.replace("played_at", "first_played_at")} AS dow,
       duration_ms, t.popularity, explicit, release_year, followers, popularity_artist, replayed
FROM t ASOF LEFT JOIN artists a ON t.artist_id = a.artist_id AND t.first_played_at >= a.fetched_at"""
