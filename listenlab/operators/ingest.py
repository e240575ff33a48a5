"""Ingest: landed API responses into users, tracks, artists, plays and playlists.

Every function takes the ``api_responses`` table (plus catalogue tables for
lookups). "First" candidates are chosen with grouped ``min_by`` over an
explicit order (landing time, landing sequence, list position), which is
deterministic and pre-aggregates inside each partition before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from listenlab.operators.clean import (FIRST_ARTISTS, FIRST_TRACKS, dedup_artists, dedup_listens,
                                       dedup_tracks)
from listenlab.sources.landed import (ARTIST, NAMED, TRACK, USER, elements, first_landing_per_page, joined_ids, play_rows,
                                      quarantine_reason, usable)

RESPONSE_COLUMNS = ["response_id", "user_id", "endpoint", "time_range", "page_offset",
                    "playlist_id", "fetched_at", "status", "body"]


def quarantine_bad_responses(responses: DataFrame) -> DataFrame:
    """Unusable responses with the first reason that applies."""
    flagged = responses.withColumn("reason", quarantine_reason())
    return flagged.where(F.col("reason").isNotNull()).select(
        "response_id", "user_id", "endpoint", "status", "reason")


def dedup_landed_responses(responses: DataFrame) -> DataFrame:
    """One row per distinct response (same request, status and body text).

    The earliest landing is kept (then the lowest ``response_id``) with the
    number of times the response landed.
    """
    keys = ["user_id", "endpoint", "time_range", "page_offset", "playlist_id", "status", "body"]
    grouped = responses.groupBy(*keys).agg(
        F.min_by(F.struct("response_id", "fetched_at"), F.struct("fetched_at", "response_id")).alias("_r"),
        F.count(F.lit(1)).alias("n_landed"))
    return grouped.select("_r.response_id", "user_id", "endpoint", "time_range", "page_offset",
                          "playlist_id", "_r.fetched_at", "status", "body", "n_landed")


def normalize_users(responses: DataFrame) -> DataFrame:
    """One profile per account ID, from its latest usable ``me`` response."""
    me = usable(responses, "me").withColumn("j", F.from_json("body", USER)).where(F.col("j.id").isNotNull())
    picked = me.groupBy(F.col("j.id").alias("user_id")).agg(
        F.max_by(F.col("j"), F.struct("fetched_at", "response_id")).alias("_j"))
    return picked.select("user_id", F.col("_j.display_name").alias("display_name"),
                         F.col("_j.country").alias("country"), F.col("_j.product").alias("product"))


def _lookup_elements(responses: DataFrame, endpoint: str) -> DataFrame:
    """Elements with an id from lookup responses, with their order."""
    return elements(usable(responses, endpoint), {"tracks": TRACK, "artists": ARTIST}[endpoint], endpoint).where(F.col("e.id").isNotNull())


def _first_by_id(elements: DataFrame) -> DataFrame:
    return elements.groupBy(F.col("e.id").alias("_id")).agg(
        F.min_by(F.col("e"), F.struct("fetched_at", "response_id", "pos")).alias("e"))


def track_record_columns(e: str = "e") -> list:
    """Flattened catalogue columns of a parsed track record."""
    return [
        F.col(f"{e}.id").alias("track_id"), F.col(f"{e}.name").alias("track_name"),
        F.col(f"{e}.album.id").alias("album_id"), F.col(f"{e}.album.name").alias("album_name"),
        F.col(f"{e}.album.release_date").alias("album_release_date"),
        joined_ids(F.col(f"{e}.artists"), "id").alias("artist_ids"),
        joined_ids(F.col(f"{e}.artists"), "name").alias("artist_names"),
        F.col(f"{e}.duration_ms").alias("duration_ms"), F.col(f"{e}.popularity").alias("popularity"),
        F.col(f"{e}.explicit").alias("explicit")]


def normalize_tracks(responses: DataFrame) -> DataFrame:
    """One catalogue row per track ID from usable track lookups (first candidate)."""
    return _first_by_id(_lookup_elements(responses, "tracks")).select(*track_record_columns())


def normalize_artists(responses: DataFrame) -> DataFrame:
    """One row per artist ID from usable artist lookups (first candidate)."""
    first = _first_by_id(_lookup_elements(responses, "artists"))
    return first.select(
        F.col("e.id").alias("artist_id"), F.col("e.name").alias("artist_name"),
        F.coalesce(F.array_join("e.genres", ","), F.lit("")).alias("genres"),
        F.col("e.followers.total").alias("followers"),
        F.col("e.popularity").alias("popularity_artist"))


def collect_plays(responses: DataFrame) -> DataFrame:
    """Raw play table: every element of every usable recently-played body.

    Re-landed responses contribute again (the raw export keeps repeats).
    """
    return play_rows(responses).select("user_id", "played_at", "track_id", "artist_ids", "context_type")


def top_items_slice(responses: DataFrame, time_range: str = "medium_term",
                    offset: int = 100, limit: int = 50) -> DataFrame:
    """Ranks ``offset+1 .. offset+limit`` of each user's top tracks and artists."""
    parts = []
    for endpoint, entity in (("top_tracks", "tracks"), ("top_artists", "artists")):
        pages = usable(responses.where(F.col("time_range") == time_range), endpoint)
        items = elements(first_landing_per_page(pages), NAMED).where(F.col("e").isNotNull())
        rank = (F.col("page_offset") + F.col("pos") + 1).cast("int")
        parts.append(items.select("user_id", F.lit(entity).alias("entity"), rank.alias("rank"),
                                  F.col("e.id").alias("item_id"), F.col("e.name").alias("item_name")))
    out = parts[0].unionByName(parts[1])
    return out.where(F.col("rank").between(offset + 1, offset + limit))


def _top_ids(responses: DataFrame, entity: str) -> DataFrame:
    sliced = top_items_slice(responses).where(
        (F.col("entity") == entity) & F.col("item_id").isNotNull())
    return sliced.select(F.col("item_id").alias("_id")).distinct()


def lookup_top_tracks(responses: DataFrame, tracks: DataFrame) -> DataFrame:
    """Catalogue records of the distinct tracks in any user's top-track slice."""
    ids = _top_ids(responses, "tracks")
    cat = dedup_tracks(tracks, ["track_name", "popularity", "duration_ms"])
    return (cat.join(ids, cat["track_id"] == ids["_id"], "left_semi")
            .select("track_id", "track_name", "popularity", "duration_ms"))


def lookup_top_artists(responses: DataFrame, artists: DataFrame) -> DataFrame:
    """Artist records of the distinct artists in any user's top-artist slice."""
    ids = _top_ids(responses, "artists")
    art = dedup_artists(artists)
    return (art.join(ids, art["artist_id"] == ids["_id"], "left_semi")
            .select("artist_id", "artist_name", "genres", "followers", "popularity_artist"))


def _playlist_pages(responses: DataFrame) -> DataFrame:
    return first_landing_per_page(usable(responses, ["playlists", "playlist_items"]), ("user_id", "endpoint", "playlist_id", "page_offset"))


def _playlists(pages: DataFrame) -> DataFrame:
    """Distinct (user, playlist id) with the name from its first listing."""
    lists = elements(pages.where(F.col("endpoint") == "playlists"), NAMED).where(F.col("e.id").isNotNull())
    return lists.groupBy("user_id", F.col("e.id").alias("playlist_id")).agg(
        F.min_by(F.col("e.name"), F.struct("fetched_at", "response_id", "pos")).alias("playlist_name"))


def _playlist_entries(pages: DataFrame) -> DataFrame:
    items = elements(pages.where(F.col("endpoint") == "playlist_items"), f"struct<track:{TRACK}>")
    return (items.where(F.col("e.track.id").isNotNull())
            .withColumn("position", (F.col("page_offset") + F.col("pos")).cast("int")))


def flatten_playlists(responses: DataFrame) -> DataFrame:
    """One row per playlist entry of usable pages, null tracks dropped, repeats kept."""
    pages = _playlist_pages(responses)
    entries = _playlist_entries(pages)
    out = entries.join(_playlists(pages), ["user_id", "playlist_id"])
    return out.select("user_id", "playlist_id", "playlist_name", "position",
                      F.col("e.track.id").alias("track_id"), F.col("e.track.name").alias("track_name"))


AUDIO_COLUMNS = ["danceability", "energy", "acousticness", "instrumentalness", "liveness",
                 "speechiness", "valence", "tempo", "loudness", "mode", "key", "time_signature"]


def playlist_audio_export(responses: DataFrame, audio_features: DataFrame) -> DataFrame:
    """Playlist entries that carry audio features, joined on the track ID."""
    pages = _playlist_pages(responses)
    entries = _playlist_entries(pages).join(_playlists(pages), ["user_id", "playlist_id"])
    feats = audio_features.select(F.col("track_id").alias("_tid"), *AUDIO_COLUMNS)
    out = entries.join(feats, F.col("e.track.id") == F.col("_tid"))
    first_artist = F.get(F.col("e.track.artists"), 0).getField("name")
    return out.select(F.col("e.track.id").alias("id"), F.col("e.track.name").alias("name"),
                      first_artist.alias("artist"), F.col("playlist_name").alias("playlist"),
                      "playlist_id", F.col("e.track.popularity").alias("popularity"), *AUDIO_COLUMNS)


def recently_played_latest(listens: DataFrame, limit: int = 50) -> DataFrame:
    """Each user's ``limit`` most recent distinct plays with known time.

    The per-user row limit is applied inside each partition before the
    shuffle, so a user with a huge history moves only ``limit`` rows per
    partition.
    """
    plays = dedup_listens(listens).where(F.col("played_at").isNotNull())
    w = Window.partitionBy("user_id").orderBy(
        F.desc("played_at"), F.asc_nulls_first("track_id"), F.asc_nulls_first("context_type"),
        F.asc_nulls_first("artist_ids"))
    ranked = plays.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= limit)
    return ranked.select("user_id", F.col("rank").cast("int").alias("rank"), "played_at", "track_id",
                         "artist_ids", "context_type")


def collect_tables(responses: DataFrame) -> dict[str, DataFrame]:
    """The collect stage's three raw tables from landed responses."""
    return {"listens": collect_plays(responses), "tracks": normalize_tracks(responses),
            "artists": normalize_artists(responses)}



# Oracle SQL over api_responses (DuckDB dialect).

_OK = "status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'"
_T = ('{"id":"VARCHAR","name":"VARCHAR","album":{"id":"VARCHAR","name":"VARCHAR","release_date":"VARCHAR"},'
      '"artists":[{"id":"VARCHAR","name":"VARCHAR"}],"duration_ms":"BIGINT","popularity":"INTEGER","explicit":"BOOLEAN"}')
_A = ('{"id":"VARCHAR","name":"VARCHAR","genres":["VARCHAR"],"followers":{"total":"BIGINT"},"popularity":"INTEGER"}')


def _ids(expr: str, field: str = "id") -> str:
    return (f"coalesce(array_to_string(list_filter(list_transform({expr}, lambda a: a.{field}), "
            f"lambda x: x IS NOT NULL AND x <> ''), ','), '')")


QUARANTINE_BAD_RESPONSES_SQL = """
SELECT response_id, user_id, endpoint, status, reason FROM (
  SELECT *, CASE WHEN status <> 200 THEN 'status' WHEN body IS NULL THEN 'null_body'
                 WHEN NOT json_valid(body) OR json_type(body) <> 'OBJECT' THEN 'not_json'
                 WHEN len(json_keys(body)) = 0 THEN 'empty_body'
                 WHEN list_contains(json_keys(body), 'error') THEN 'error_body' END AS reason
  FROM api_responses) WHERE reason IS NOT NULL"""

DEDUP_LANDED_RESPONSES_SQL = """
SELECT response_id, user_id, endpoint, time_range, page_offset, playlist_id, fetched_at, status, body, n_landed FROM (
  SELECT *, row_number() OVER w AS rn, count(*) OVER (PARTITION BY user_id, endpoint, time_range, page_offset, playlist_id, status, body) AS n_landed
  FROM api_responses
  WINDOW w AS (PARTITION BY user_id, endpoint, time_range, page_offset, playlist_id, status, body ORDER BY fetched_at, response_id))
WHERE rn = 1"""

NORMALIZE_USERS_SQL = f"""
SELECT user_id, display_name, country, product FROM (
  SELECT j.id AS user_id, j.display_name, j.country, j.product,
         row_number() OVER (PARTITION BY j.id ORDER BY fetched_at DESC, response_id DESC) AS rn
  FROM (SELECT *, CASE WHEN {_OK} THEN json_transform(body, '{{"id":"VARCHAR","display_name":"VARCHAR","country":"VARCHAR","product":"VARCHAR"}}') END AS j
        FROM api_responses WHERE endpoint = 'me') WHERE j.id IS NOT NULL)
WHERE rn = 1"""

_LOOKUP = """
(SELECT response_id, fetched_at, e, i FROM (
   SELECT response_id, fetched_at, unnest(j.{field}) AS e, generate_subscripts(j.{field}, 1) AS i
   FROM (SELECT *, CASE WHEN {ok} THEN json_transform(body, '{{"{field}":[{schema}]}}') END AS j
         FROM api_responses WHERE endpoint = '{endpoint}'))
 WHERE e IS NOT NULL AND e.id IS NOT NULL)"""

NORMALIZE_TRACKS_SQL = f"""
SELECT e.id AS track_id, e.name AS track_name, e.album.id AS album_id, e.album.name AS album_name,
       e.album.release_date AS album_release_date, {_ids('e.artists')} AS artist_ids,
       {_ids('e.artists', 'name')} AS artist_names, e.duration_ms, e.popularity, e.explicit
FROM (SELECT *, row_number() OVER (PARTITION BY e.id ORDER BY fetched_at, response_id, i) AS rn
      FROM {_LOOKUP.format(field="tracks", ok=_OK, schema=_T, endpoint="tracks")}) WHERE rn = 1"""

NORMALIZE_ARTISTS_SQL = f"""
SELECT e.id AS artist_id, e.name AS artist_name, coalesce(array_to_string(e.genres, ','), '') AS genres,
       e.followers.total AS followers, e.popularity AS popularity_artist
FROM (SELECT *, row_number() OVER (PARTITION BY e.id ORDER BY fetched_at, response_id, i) AS rn
      FROM {_LOOKUP.format(field="artists", ok=_OK, schema=_A, endpoint="artists")}) WHERE rn = 1"""

COLLECT_LANDED_RESPONSES_SQL = f"""
SELECT user_id, try_cast(e.played_at AS TIMESTAMPTZ) AS played_at, e.track.id AS track_id,
       {_ids('e.track.artists')} AS artist_ids, e.context.type AS context_type
FROM (SELECT user_id, unnest(j.items) AS e
      FROM (SELECT *, CASE WHEN {_OK} THEN json_transform(body, '{{"items":[{{"played_at":"VARCHAR","track":{_T},"context":{{"type":"VARCHAR"}}}}]}}') END AS j
            FROM api_responses WHERE endpoint = 'recently_played'))"""

_TOP = f"""
top AS (
  SELECT user_id, entity, CAST(page_offset + i AS INTEGER) AS rank, e.id AS item_id, e.name AS item_name FROM (
    SELECT user_id, entity, page_offset, unnest(j.items) AS e, generate_subscripts(j.items, 1) AS i FROM (
      SELECT *, CASE WHEN endpoint = 'top_tracks' THEN 'tracks' ELSE 'artists' END AS entity,
             json_transform(body, '{{"items":[{{"id":"VARCHAR","name":"VARCHAR"}}]}}') AS j,
             row_number() OVER (PARTITION BY user_id, endpoint, time_range, page_offset ORDER BY fetched_at, response_id) AS rn
      FROM api_responses WHERE endpoint IN ('top_tracks', 'top_artists') AND time_range = 'medium_term' AND {_OK})
    WHERE rn = 1)
  WHERE e IS NOT NULL)"""

TOP_ITEMS_SLICE_SQL = f"WITH {_TOP} SELECT * FROM top WHERE rank BETWEEN 101 AND 150"

LOOKUP_TOP_TRACKS_SQL = f"""WITH {_TOP}
SELECT track_id, track_name, popularity, duration_ms FROM {FIRST_TRACKS}
WHERE track_id IN (SELECT item_id FROM top WHERE entity = 'tracks' AND rank BETWEEN 101 AND 150)"""

LOOKUP_TOP_ARTISTS_SQL = f"""WITH {_TOP}
SELECT artist_id, artist_name, genres, followers, popularity_artist FROM {FIRST_ARTISTS}
WHERE artist_id IN (SELECT item_id FROM top WHERE entity = 'artists' AND rank BETWEEN 101 AND 150)"""

_PLAYLISTS = f"""
pages AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, endpoint, playlist_id, page_offset ORDER BY fetched_at, response_id) AS rn
  FROM api_responses WHERE endpoint IN ('playlists', 'playlist_items') AND {_OK}) WHERE rn = 1),
lists AS (SELECT user_id, playlist_id, playlist_name FROM (
  SELECT user_id, e.id AS playlist_id, e.name AS playlist_name,
         row_number() OVER (PARTITION BY user_id, e.id ORDER BY fetched_at, response_id, i) AS rn2 FROM (
    SELECT user_id, fetched_at, response_id, unnest(j.items) AS e, generate_subscripts(j.items, 1) AS i FROM (
      SELECT *, json_transform(body, '{{"items":[{{"id":"VARCHAR","name":"VARCHAR"}}]}}') AS j FROM pages WHERE endpoint = 'playlists'))
  WHERE e.id IS NOT NULL) WHERE rn2 = 1),
entries AS (SELECT user_id, playlist_id, CAST(page_offset + i - 1 AS INTEGER) AS position, e.track AS t FROM (
  SELECT user_id, playlist_id, page_offset, unnest(j.items) AS e, generate_subscripts(j.items, 1) AS i FROM (
    SELECT *, json_transform(body, '{{"items":[{{"track":{_T}}}]}}') AS j FROM pages WHERE endpoint = 'playlist_items'))
  WHERE e.track IS NOT NULL AND e.track.id IS NOT NULL)"""

FLATTEN_PLAYLISTS_SQL = f"""WITH {_PLAYLISTS}
SELECT user_id, playlist_id, l.playlist_name, position, t.id AS track_id, t.name AS track_name
FROM entries JOIN lists l USING (user_id, playlist_id)"""

PLAYLIST_AUDIO_EXPORT_SQL = f"""WITH {_PLAYLISTS}
SELECT t.id AS id, t.name AS name, t.artists[1].name AS artist, l.playlist_name AS playlist, playlist_id,
       t.popularity AS popularity, a.danceability, a.energy, a.acousticness, a.instrumentalness, a.liveness,
       a.speechiness, a.valence, a.tempo, a.loudness, a.mode, a.key, a.time_signature
FROM entries JOIN lists l USING (user_id, playlist_id) JOIN audio_features a ON a.track_id = t.id"""

RECENTLY_PLAYED_LATEST_SQL = """
SELECT user_id, CAST(rank AS INTEGER) AS rank, played_at, track_id, artist_ids, context_type FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY played_at DESC, track_id ASC NULLS FIRST,
                                context_type ASC NULLS FIRST, artist_ids ASC NULLS FIRST) AS rank
  FROM (SELECT DISTINCT * FROM listens) WHERE played_at IS NOT NULL)
WHERE rank <= 50"""
