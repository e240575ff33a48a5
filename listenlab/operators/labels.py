"""Joins, aggregations and labels: items, play counts, preference, profiles.

Every aggregation here is a grouped aggregate with a map-side partial step,
so a track or user holding a large share of the plays is pre-reduced inside
each input partition before anything is shuffled. Joins of the play-sized
tables to the catalogue are plain equi-joins: adaptive execution broadcasts
the catalogue when its measured size allows and otherwise splits skewed
partitions of the play side.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, functions as F

from listenlab.functions.columns import (bool_to_int, clean_primary_artist, first_list_entry,
                                         release_year, utc_hour, utc_weekday)
from listenlab.operators.clean import (CLEAN_ARTIST, FIRST_ARTISTS, FIRST_TRACKS, RAW_ARTIST, RELEASE_YEAR,
                                       UTC_DOW, UTC_HOUR, dedup_artists, dedup_listens, dedup_tracks,
                                       temporal_features)

ARTIST_COLUMNS = ["artist_id", "artist_name", "genres", "followers", "popularity_artist"]


def build_items(tracks: DataFrame, artists: DataFrame) -> DataFrame:
    """One row per catalogue track carrying its primary artist's attributes.

    Both exports keep their earliest snapshot per ID. The primary artist is
    the text of ``artist_ids`` up to its first comma, unchanged, matched
    exactly; artist columns get the prefix ``artist_`` and are null when no
    artist matches.
    """
    items = dedup_tracks(tracks).drop("fetched_at", "record")
    items = items.withColumn("primary_artist_id", first_list_entry("artist_ids"))
    art = dedup_artists(artists).select(
        *[F.col(c).alias(f"artist_{c}") for c in ARTIST_COLUMNS])
    return items.join(art, items["primary_artist_id"] == art["artist_artist_id"], "left")


def track_playcounts(listens: DataFrame) -> DataFrame:
    """Plays per non-null track over all users (every row counts)."""
    return (listens.where(F.col("track_id").isNotNull())
            .groupBy("track_id").agg(F.count(F.lit(1)).alias("playcount")))


def preference_labels(items: DataFrame, listens: DataFrame, threshold: int = 2) -> DataFrame:
    """Add ``playcount`` (plays of the item, 0 if none) and ``preferred``.

    Counting happens before the join, so the join sees one row per track.
    Plays of tracks that are not items drop out.
    """
    counts = track_playcounts(listens)
    labelled = items.join(counts, "track_id", "left")
    return (labelled
            .withColumn("playcount", F.coalesce(F.col("playcount"), F.lit(0)).cast("long"))
            .withColumn("preferred", (F.col("playcount") >= threshold).cast("int")))


LABEL_COLUMNS = ["track_id", "primary_artist_id", "popularity", "duration_ms", "playcount", "preferred"]


def labelled_items(tracks: DataFrame, artists: DataFrame, listens: DataFrame,
                   threshold: int = 2, dedup_plays: bool = True) -> DataFrame:
    """Items with play counts and the preferred flag.

    The staged route de-duplicates plays first; the one-pass route counts
    every row, exact repeats included.
    """
    plays = dedup_listens(listens) if dedup_plays else listens
    return preference_labels(build_items(tracks, artists), plays, threshold)


def label_states(tracks: DataFrame, listens: DataFrame, cutoffs: list[datetime], threshold: int = 2) -> DataFrame:
    """Items as they were labelled at each of the ordered ``cutoffs``: from tracks fetched and plays made before it.

    ``before`` is the item's label at the cut-off before, null if it was no item yet.
    """
    items = tracks.where("track_id is not null").groupBy("track_id").agg(F.min("fetched_at").alias("fetched"))
    plays = dedup_listens(listens).where("track_id is not null and played_at is not null")
    counts = plays.groupBy("track_id").agg(*(F.count_if(F.col("played_at") < F.lit(c)).alias(f"n{i}") for i, c in enumerate(cutoffs)))
    states, before = [], F.lit(None).cast("int")
    for i, cutoff in enumerate(cutoffs):
        count, known = F.coalesce(f"n{i}", F.lit(0)), F.col("fetched") < F.lit(cutoff)
        preferred = F.when(known, (count >= threshold).cast("int"))
        states.append(F.struct(F.lit(cutoff.date()).alias("version"), count.alias("playcount"), preferred.alias("preferred"), before.alias("before")))
        before = preferred
    return items.join(counts, "track_id", "left").select("track_id", F.inline(F.array(*states))).where("preferred is not null")


def taste_profile(labelled: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Mean popularity and duration of preferred items; no row if none.

    ``by`` optionally groups the profile (for example by user).
    """
    keys = by or []
    preferred = labelled.where(F.col("preferred") == 1)
    prof = preferred.groupBy(*keys).agg(
        F.avg("popularity").cast("double").alias("avg_popularity"),
        F.avg("duration_ms").cast("double").alias("avg_duration_ms"),
        F.count(F.lit(1)).alias("_n"))
    return prof.where(F.col("_n") > 0).drop("_n")


def catalogue_preference(tracks: DataFrame, listens: DataFrame, threshold: int = 2) -> DataFrame:
    """Catalogue tracks labelled by their count of distinct plays."""
    items = dedup_tracks(tracks, ["popularity", "duration_ms", "explicit"]).drop("fetched_at")
    return preference_labels(items, dedup_listens(listens), threshold)


def taste_profile_by_user(tracks: DataFrame, listens: DataFrame, threshold: int = 2) -> DataFrame:
    """Per user: catalogue tracks played at least ``threshold`` times (distinct plays)."""
    per_pair = (dedup_listens(listens).where(F.col("track_id").isNotNull())
                .groupBy("user_id", "track_id").agg(F.count(F.lit(1)).alias("n")))
    liked = per_pair.where(F.col("n") >= threshold)
    items = dedup_tracks(tracks, ["popularity", "duration_ms"]).select("track_id", "popularity", "duration_ms")
    joined = liked.join(items, "track_id", "inner")
    return joined.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_preferred"),
        F.avg("popularity").cast("double").alias("avg_popularity"),
        F.avg("duration_ms").cast("double").alias("avg_duration_ms"))


def user_track_stats(listens: DataFrame) -> DataFrame:
    """Per user and track: plays, mean UTC hour and weekday, repeat flag.

    The means are arithmetic (not circular) over plays with a known time.
    """
    plays = listens.where(F.col("track_id").isNotNull())
    stats = plays.groupBy("user_id", "track_id").agg(
        F.count(F.lit(1)).alias("listen_count"),
        F.avg(utc_hour("played_at")).alias("avg_hour"),
        F.avg(utc_weekday("played_at")).alias("avg_day"))
    return stats.withColumn("preference", (F.col("listen_count") > 1).cast("int"))


TRAINING_FEATURES = ["avg_hour", "avg_day", "duration_ms", "popularity", "explicit",
                     "release_year", "followers", "popularity_artist"]


def training_table(listens: DataFrame, tracks: DataFrame, artists: DataFrame) -> DataFrame:
    """Per user and track: the eight model features and the preference target.

    ``listen_count`` is left out because it defines the target.
    """
    base = user_track_stats(listens).drop("listen_count")
    trk = dedup_tracks(tracks, ["duration_ms", "popularity", "explicit", "album_release_date",
                                "artist_ids"]).select(
        "track_id", "duration_ms", "popularity",
        bool_to_int("explicit").alias("explicit"),
        release_year("album_release_date").alias("release_year"),
        clean_primary_artist("artist_ids").alias("_artist"))
    art = dedup_artists(artists, ["followers", "popularity_artist"]).select(
        F.col("artist_id").alias("_artist"), "followers", "popularity_artist")
    joined = base.join(trk, "track_id", "left").join(art, "_artist", "left")
    return joined.select("user_id", "track_id", *TRAINING_FEATURES, "preference")


def listening_clock(listens: DataFrame) -> DataFrame:
    """Distinct plays and listeners for each of the 168 (weekday, hour) cells."""
    spark = listens.sparkSession
    timed = (dedup_listens(listens).where(F.col("played_at").isNotNull())
             .select("user_id", utc_weekday("played_at").alias("dow"),
                     utc_hour("played_at").alias("hour")))
    cells = timed.groupBy("dow", "hour").agg(
        F.count(F.lit(1)).alias("n_plays"), F.countDistinct("user_id").alias("n_users"))
    grid = spark.range(168).select((F.col("id") / 24).cast("int").alias("dow"),
                                   (F.col("id") % 24).cast("int").alias("hour"))
    full = grid.join(F.broadcast(cells), ["dow", "hour"], "left")
    return full.select("dow", "hour",
                       F.coalesce("n_plays", F.lit(0)).cast("long").alias("n_plays"),
                       F.coalesce("n_users", F.lit(0)).cast("long").alias("n_users"))


def catalog_coverage(listens: DataFrame, tracks: DataFrame, artists: DataFrame,
                     audio_features: DataFrame) -> DataFrame:
    """How well the raw exports cover each other, as one row of counts.

    All counts come from one table keyed by track ID (plays per track, and
    catalogue membership flags), reduced by a single global aggregate.
    """
    plays = track_playcounts(listens).withColumnRenamed("playcount", "plays")
    catalogue = (dedup_tracks(tracks, ["artist_ids"])
                 .select("track_id", first_list_entry("artist_ids").alias("_artist"))
                 .withColumn("in_cat", F.lit(True)))
    artist_ids = artists.where(F.col("artist_id").isNotNull()).select(
        F.col("artist_id").alias("_artist")).distinct().withColumn("has_artist", F.lit(True))
    featured = audio_features.where(F.col("track_id").isNotNull()).select(
        "track_id").distinct().withColumn("has_features", F.lit(True))
    cat = (catalogue.join(artist_ids, "_artist", "left")
           .join(featured, "track_id", "left").drop("_artist"))
    keyed = cat.join(plays, "track_id", "full")
    in_cat = F.coalesce(F.col("in_cat"), F.lit(False))
    return keyed.agg(
        F.coalesce(F.sum("plays"), F.lit(0)).cast("long").alias("n_plays"),
        F.coalesce(F.sum(F.when(in_cat, F.col("plays"))), F.lit(0)).cast("long").alias("n_plays_catalogued"),
        F.count_if(in_cat).alias("n_tracks"),
        F.count_if(in_cat & F.coalesce(F.col("has_artist"), F.lit(False))).alias("n_tracks_with_artist"),
        F.count_if(in_cat & F.coalesce(F.col("has_features"), F.lit(False))).alias("n_tracks_with_features"),
        F.count_if(in_cat & (F.coalesce(F.col("plays"), F.lit(0)) > 0)).alias("n_tracks_played"))


def listens_with_time(listens: DataFrame) -> DataFrame:
    """De-duplicated plays with ``hour`` and ``dow`` (the features stage output)."""
    return temporal_features(dedup_listens(listens))


# Oracle SQL over the raw tables (DuckDB dialect).

TRACK_PLAYCOUNTS_SQL = """
SELECT track_id, count(*) AS playcount FROM listens WHERE track_id IS NOT NULL GROUP BY track_id
"""

_LABELS = """
SELECT i.track_id, {artist} AS primary_artist_id, i.popularity, i.duration_ms,
       CAST(coalesce(c.n, 0) AS BIGINT) AS playcount,
       CAST(coalesce(c.n, 0) >= {threshold} AS INTEGER) AS preferred
FROM {first_tracks} i
LEFT JOIN (SELECT track_id, count(*) AS n FROM {plays} GROUP BY track_id) c USING (track_id)
"""

BUILD_PREFERENCE_FEATURES_SQL = _LABELS.format(
    artist=RAW_ARTIST, threshold=2, first_tracks=FIRST_TRACKS,
    plays="(SELECT DISTINCT * FROM listens)")

LABEL_FROM_RAW_EXPORTS_SQL = _LABELS.format(
    artist=RAW_ARTIST, threshold=2, first_tracks=FIRST_TRACKS, plays="listens")

PREPROCESS_RAW_EXPORTS_SQL = f"""
SELECT t.track_id, t.track_name, t.album_id, t.album_name, t.album_release_date, t.artist_ids,
       t.artist_names, t.duration_ms, t.popularity, t.explicit, {RAW_ARTIST} AS primary_artist_id,
       a.artist_id AS artist_artist_id, a.artist_name AS artist_artist_name, a.genres AS artist_genres,
       a.followers AS artist_followers, a.popularity_artist AS artist_popularity_artist
FROM {FIRST_TRACKS} t LEFT JOIN {FIRST_ARTISTS} a ON a.artist_id = {RAW_ARTIST}
"""

_PREFERRED_ITEMS = f"""
(SELECT i.popularity, i.duration_ms FROM {FIRST_TRACKS} i
 JOIN (SELECT track_id, count(*) AS n FROM (SELECT DISTINCT * FROM listens) GROUP BY track_id) c
 USING (track_id) WHERE c.n >= 2)
"""

TASTE_PROFILE_SQL = f"""
SELECT CAST(avg(popularity) AS DOUBLE) AS avg_popularity, CAST(avg(duration_ms) AS DOUBLE) AS avg_duration_ms
FROM {_PREFERRED_ITEMS} HAVING count(*) > 0
"""

TASTE_PROFILE_LONG_SQL = f"""
SELECT metric, value FROM (
  SELECT 'avg_popularity' AS metric, CAST(avg(popularity) AS DOUBLE) AS value, count(*) AS n FROM {_PREFERRED_ITEMS}
  UNION ALL
  SELECT 'avg_duration_ms', CAST(avg(duration_ms) AS DOUBLE), count(*) FROM {_PREFERRED_ITEMS})
WHERE n > 0
"""

TASTE_PROFILE_BY_USER_SQL = f"""
SELECT p.user_id, count(*) AS n_preferred, CAST(avg(i.popularity) AS DOUBLE) AS avg_popularity,
       CAST(avg(i.duration_ms) AS DOUBLE) AS avg_duration_ms
FROM (SELECT user_id, track_id FROM (SELECT DISTINCT * FROM listens) WHERE track_id IS NOT NULL
      GROUP BY user_id, track_id HAVING count(*) >= 2) p
JOIN {FIRST_TRACKS} i USING (track_id)
GROUP BY p.user_id
"""

USER_TRACK_STATS_SQL = f"""
SELECT user_id, track_id, count(*) AS listen_count, avg({UTC_HOUR}) AS avg_hour, avg({UTC_DOW}) AS avg_day,
       CAST(count(*) > 1 AS INTEGER) AS preference
FROM listens WHERE track_id IS NOT NULL GROUP BY user_id, track_id
"""

TRAINING_TABLE_SQL = f"""
SELECT b.user_id, b.track_id, b.avg_hour, b.avg_day, t.duration_ms, t.popularity,
       CAST(t.explicit AS INTEGER) AS explicit, t.release_year, a.followers, a.popularity_artist, b.preference
FROM ({USER_TRACK_STATS_SQL}) b
LEFT JOIN (SELECT track_id, duration_ms, popularity, explicit, {RELEASE_YEAR} AS release_year,
                  {CLEAN_ARTIST} AS artist FROM {FIRST_TRACKS}) t USING (track_id)
LEFT JOIN {FIRST_ARTISTS} a ON a.artist_id = t.artist
"""

LISTENING_CLOCK_SQL = f"""
WITH cells AS (
  SELECT {UTC_DOW} AS dow, {UTC_HOUR} AS hour, count(*) AS n_plays, count(DISTINCT user_id) AS n_users
  FROM (SELECT DISTINCT * FROM listens) WHERE played_at IS NOT NULL GROUP BY ALL),
grid AS (SELECT CAST(d AS INTEGER) AS dow, CAST(h AS INTEGER) AS hour FROM range(7) r(d), range(24) s(h))
SELECT g.dow, g.hour, CAST(coalesce(c.n_plays, 0) AS BIGINT) AS n_plays, CAST(coalesce(c.n_users, 0) AS BIGINT) AS n_users
FROM grid g LEFT JOIN cells c USING (dow, hour)
"""

CATALOG_COVERAGE_SQL = f"""
WITH cat AS (SELECT track_id, {RAW_ARTIST} AS artist FROM {FIRST_TRACKS})
SELECT
  (SELECT count(*) FROM listens WHERE track_id IS NOT NULL) AS n_plays,
  (SELECT count(*) FROM listens l WHERE l.track_id IN (SELECT track_id FROM cat)) AS n_plays_catalogued,
  (SELECT count(*) FROM cat) AS n_tracks,
  (SELECT count(*) FROM cat WHERE artist IN (SELECT artist_id FROM artists WHERE artist_id IS NOT NULL)) AS n_tracks_with_artist,
  (SELECT count(*) FROM cat WHERE track_id IN (SELECT track_id FROM audio_features)) AS n_tracks_with_features,
  (SELECT count(*) FROM cat WHERE track_id IN (SELECT track_id FROM listens WHERE track_id IS NOT NULL)) AS n_tracks_played
"""


AUDIO_NUMERIC_FEATURES = ["danceability", "energy", "acousticness", "instrumentalness", "liveness",
                          "speechiness", "valence", "tempo", "loudness"]
ITEM_NUMERIC = AUDIO_NUMERIC_FEATURES + ["popularity", "followers", "popularity_artist"]
ITEM_CATEGORICAL = ["mode", "key", "time_signature"]


def absent_features(items: DataFrame) -> list[str]:
    """The item model's features that a table does not have, neither by name nor with the prefix of an artist's columns."""
    return [f for f in [*ITEM_NUMERIC, *ITEM_CATEGORICAL] if not {f, f"artist_{f}"} & set(items.columns)]


def with_item_features(items: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` and the item model's fifteen features, gaps and absent columns filled.

    Numeric features become double with 0 for what is missing; categorical ones
    become the decimal text of the stored integer, or UNK.
    """
    stored = lambda f: F.col(f if f in items.columns else f"artist_{f}")
    absent = absent_features(items)
    value = lambda f, kind, fill: (F.lit(fill) if f in absent else F.coalesce(stored(f).cast(kind), F.lit(fill))).alias(f)
    return items.select(*keep, *(value(f, "double", 0.0) for f in ITEM_NUMERIC), *(value(f, "string", "UNK") for f in ITEM_CATEGORICAL))


def conform_features(tracks: DataFrame, artists: DataFrame, audio_features: DataFrame) -> DataFrame:
    """The item model's features per catalogue track; feature columns that the tables lack are added."""
    items = dedup_tracks(tracks, ["popularity", "artist_ids"]).select(
        "track_id", "popularity", first_list_entry("artist_ids").alias("_artist"))
    known = lambda table, names: [c for c in names if c in table.columns]
    followed = known(artists, ["followers", "popularity_artist"])
    art = dedup_artists(artists, followed).select(F.col("artist_id").alias("_artist"), *followed)
    af = audio_features.select("track_id", *known(audio_features, AUDIO_NUMERIC_FEATURES + ITEM_CATEGORICAL))
    return with_item_features(items.join(art, "_artist", "left").join(af, "track_id", "left"), ["track_id"])


CONFORM_FEATURES_SQL = f"""
SELECT t.track_id,
       {", ".join(f"coalesce(CAST(f.{c} AS DOUBLE), 0.0) AS {c}" for c in AUDIO_NUMERIC_FEATURES)},
       coalesce(CAST(t.popularity AS DOUBLE), 0.0) AS popularity,
       coalesce(CAST(a.followers AS DOUBLE), 0.0) AS followers,
       coalesce(CAST(a.popularity_artist AS DOUBLE), 0.0) AS popularity_artist,
       {", ".join(f"coalesce(CAST(f.{c} AS VARCHAR), 'UNK') AS {c}" for c in ITEM_CATEGORICAL)}
FROM {FIRST_TRACKS} t
LEFT JOIN {FIRST_ARTISTS} a ON a.artist_id = {RAW_ARTIST.replace("artist_ids", "t.artist_ids")}
LEFT JOIN audio_features f ON f.track_id = t.track_id
"""

LABEL_VERSIONS_SQL = """
WITH v AS (SELECT CAST(range AS DATE) AS version FROM range(TIMESTAMP '2026-02-01', TIMESTAMP '2026-07-02', INTERVAL 1 MONTH)),
i AS (SELECT track_id, min(fetched_at) AS fetched FROM tracks WHERE track_id IS NOT NULL GROUP BY track_id),
p AS (SELECT DISTINCT * FROM listens),
s AS (SELECT version, i.track_id, count(played_at) AS playcount, CAST(count(played_at) >= 2 AS INTEGER) AS preferred
      FROM v JOIN i ON i.fetched < version::TIMESTAMP AT TIME ZONE 'UTC'
      LEFT JOIN p ON p.track_id = i.track_id AND played_at < version::TIMESTAMP AT TIME ZONE 'UTC' GROUP BY ALL)
SELECT version, track_id, playcount, preferred FROM s
QUALIFY lag(preferred) OVER (PARTITION BY track_id ORDER BY version) IS DISTINCT FROM preferred"""
