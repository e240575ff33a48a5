"""Artists credited on plays: genres per listener, and records still to be looked up."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from listenlab.functions.columns import ARTIST_ID_STRIP
from listenlab.functions.ranking import rank_in_order
from listenlab.operators.clean import FIRST_ARTISTS, dedup_artists, dedup_listens

# Records that one lookup request can ask for.
LOOKUP_BATCH = 50


def _entries(ids: str | Column, strip: str) -> Column:
    """The different non-blank entries of a comma list, without ``strip`` characters around them."""
    parts = F.split(F.col(ids) if isinstance(ids, str) else ids, ",")
    return F.array_distinct(F.filter(F.transform(parts, lambda p: F.btrim(p, F.lit(strip))), lambda p: p != ""))


def genre_profile(listens: DataFrame, artists: DataFrame) -> DataFrame:
    """Per listener and genre: the plays that have it, and their share of the plays that have any.

    A play has all genres of its artists, each once. They are worked out once
    for each distinct list of artists; plays are counted by list before they
    meet their genres.
    """
    plays = dedup_listens(listens).groupBy("user_id", "artist_ids").agg(F.count(F.lit(1)).alias("n"))
    genres = dedup_artists(artists, ["genres"]).select(
        F.col("artist_id").alias("artist"), F.explode(_entries(F.lower("genres"), " \t\r\n")).alias("genre"))
    credited = plays.select("artist_ids").distinct().select("artist_ids", F.explode(F.array_distinct(F.split("artist_ids", ","))).alias("artist"))
    by_list = credited.join(genres, "artist").groupBy("artist_ids").agg(F.collect_set("genre").alias("found"))
    heard = plays.join(by_list, "artist_ids")
    # The genre of no name counts the plays that have any.
    counts = (heard.select("user_id", F.explode(F.concat(F.array(F.lit("")), "found")).alias("genre"), "n")
              .groupBy("user_id", "genre").agg(F.sum("n").alias("plays")))
    whole = counts.where("genre = ''").select("user_id", F.col("plays").alias("whole"))
    return counts.where("genre <> ''").join(whole, "user_id").select("user_id", "genre", "plays", (F.col("plays") / F.col("whole")).alias("share"))


def missing_lookups(listens: DataFrame, tracks: DataFrame, artists: DataFrame, batch: int = LOOKUP_BATCH) -> DataFrame:
    """Played tracks and credited artists without a record, the most played first, in batches to ask for.

    A play counts once for every ID that it names. Artists that only the track
    export names have no plays and come last.
    """
    plays = dedup_listens(listens).groupBy("track_id", "artist_ids").agg(F.count(F.lit(1)).alias("n"))
    entry = lambda entity, i: F.struct(F.lit(entity).alias("entity"), i.alias("id"))
    credited = F.transform(F.coalesce(_entries(F.col("artist_ids"), ARTIST_ID_STRIP), F.array()), lambda i: entry("artist", i))
    # Tracks and artists in one table, so that the plays are read and compared once.
    named = (plays.select(F.inline(F.concat(F.array(entry("track", F.col("track_id"))), credited)), "n")
             .unionByName(tracks.select("artist_ids").distinct().select(F.inline(credited), F.lit(0).cast("long").alias("n")))
             .where("id <> ''").groupBy("entity", "id").agg(F.sum("n").alias("n_plays")))
    known = lambda table, key, entity: table.select(F.lit(entity).alias("entity"), F.col(key).alias("id")).where("id is not null").distinct()
    missing = named.join(known(tracks, "track_id", "track").unionByName(known(artists, "artist_id", "artist")), ["entity", "id"], "left_anti")
    ranked = rank_in_order(missing.withColumn("_fewer", -F.col("n_plays")), ["entity"], ["_fewer", "id"])
    return ranked.select("entity", "id", "n_plays", F.ceil(F.col("_rank") / batch).alias("batch"))


GENRE_PROFILE_SQL = f"""
WITH g AS (SELECT DISTINCT artist_id, trim(x, ' ' || chr(9) || chr(10) || chr(13)) AS genre
           FROM (SELECT artist_id, unnest(string_split(lower(genres), ',')) AS x FROM {FIRST_ARTISTS}) WHERE genre <> ''),
p AS (SELECT row_number() OVER () AS play, * FROM (SELECT DISTINCT * FROM listens)),
pg AS (SELECT DISTINCT play, user_id, genre FROM (SELECT play, user_id, unnest(string_split(artist_ids, ',')) AS artist_id FROM p) JOIN g USING (artist_id))
SELECT user_id, genre, count(*) AS plays, count(*) / any_value(whole)::DOUBLE AS share
FROM pg JOIN (SELECT user_id, count(DISTINCT play) AS whole FROM pg GROUP BY user_id) USING (user_id) GROUP BY user_id, genre"""

MISSING_LOOKUPS_SQL = """
WITH p AS (SELECT row_number() OVER () AS play, track_id, artist_ids FROM (SELECT DISTINCT * FROM listens)),
named AS (
  SELECT 'track' AS entity, track_id AS id, play FROM p WHERE track_id <> '' AND track_id NOT IN (SELECT track_id FROM tracks WHERE track_id IS NOT NULL)
  UNION ALL
  SELECT 'artist', id, play FROM (
    SELECT play, trim(unnest(string_split(artist_ids, ',')), '[]"'' ') AS id FROM (SELECT play, artist_ids FROM p UNION ALL SELECT NULL, artist_ids FROM tracks))
  WHERE id <> '' AND id NOT IN (SELECT artist_id FROM artists WHERE artist_id IS NOT NULL)),
counted AS (SELECT entity, id, count(DISTINCT play) AS n_plays FROM named GROUP BY ALL)
SELECT entity, id, n_plays, (row_number() OVER (PARTITION BY entity ORDER BY n_plays DESC, id) + 49) // 50 AS batch FROM counted"""
