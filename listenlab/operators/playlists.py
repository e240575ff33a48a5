"""Tracks that listeners put on the same playlists."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from listenlab.session import checkpoint_dir
from listenlab.sources.landed import elements, usable

# Playlists with more tracks are not expanded into pairs of tracks.
LONG = 500


def _best(rows: DataFrame, within: str, order: list, k: int, rank: str = "rank") -> DataFrame:
    return rows.withColumn(rank, F.row_number().over(Window.partitionBy(within).orderBy(*order))).where(F.col(rank) <= k)


def playlist_tracks(responses: DataFrame) -> DataFrame:
    """The different (playlist_id, track_id) of usable playlist pages, whoever landed them."""
    items = elements(usable(responses, "playlist_items").where("playlist_id is not null"), "struct<track:struct<id:string>>")
    return items.select("playlist_id", F.col("e.track.id").alias("track_id")).where("track_id is not null").distinct()


def related_tracks(responses: DataFrame, k: int = 20, long: int = LONG) -> DataFrame:
    """Per track, the ``k`` others that share most playlists with it; rarer tracks win ties, then lower IDs.

    Only playlists of up to ``long`` tracks are expanded into pairs. Tracks on
    the same set of longer ones share as many of those with any other track, so
    these are compared by set, and each set only offers its ``k`` + 1 best
    tracks: whatever it leaves out is beaten by ``k`` others. Results are exact.
    The work on long playlists grows with the pairs of different sets of them.
    """
    checkpoint_dir(responses.sparkSession)
    held = playlist_tracks(responses).checkpoint()
    sizes = held.groupBy("playlist_id").agg(F.count(F.lit(1)).alias("size"))
    totals = held.groupBy("track_id").agg(F.count(F.lit(1)).alias("n_playlists"))
    sized = held.join(sizes, "playlist_id")

    lists = sized.where(F.col("size") > long).select("playlist_id", "track_id")
    members = (lists.groupBy("track_id").agg(F.md5(F.to_json(F.sort_array(F.collect_list("playlist_id")))).alias("set"))
               .join(totals, "track_id").checkpoint())
    sets = lists.join(members, "track_id").select("set", "playlist_id").distinct()
    shared = (sets.withColumnRenamed("set", "x").join(sets.withColumnRenamed("set", "y"), "playlist_id")
              .groupBy("x", "y").agg(F.count(F.lit(1)).alias("n_long")).checkpoint())
    offers = _best(members, "set", ["n_playlists", "track_id"], k + 1).select(F.col("set").alias("y"), F.col("track_id").alias("b"), "n_playlists")
    offers = _best(shared.join(offers, "y"), "x", [F.desc("n_long"), "n_playlists", "b"], k + 1)
    offered = (members.select(F.col("track_id").alias("a"), F.col("set").alias("x")).join(offers, "x").where("a <> b")
               .select("a", "b", F.col("n_long").alias("n"), "n_playlists"))

    # Tracks bring their totals and sets along, so that the many pairs need not look them up.
    known = totals.join(members.select("track_id", "set"), "track_id", "left")
    short = sized.where(F.col("size") <= long).select("playlist_id", "track_id").join(known, "track_id")
    side = lambda track, total, group: short.select("playlist_id", F.col("track_id").alias(track), F.col("n_playlists").alias(total), F.col("set").alias(group))
    pairs = (side("a", "n_a", "x").join(side("b", "n_b", "y"), "playlist_id").where("a < b")
             .groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"), *(F.first(c).alias(c) for c in ("n_a", "n_b", "x", "y"))))
    apart = F.col("x").isNull() | F.col("y").isNull()
    whole = pairs.where(apart).select("a", "b", "n", "n_a", "n_b").unionByName(
        pairs.where(~apart).join(shared, ["x", "y"], "left").select("a", "b", (F.col("n") + F.coalesce("n_long", F.lit(0))).alias("n"), "n_a", "n_b"))
    both = F.array(F.struct("a", "b", "n", F.col("n_b").alias("n_playlists")),
                   F.struct(F.col("b").alias("a"), F.col("a").alias("b"), "n", F.col("n_a").alias("n_playlists")))
    order = [F.desc("n"), "n_playlists", "b"]
    # A pair found both ways has its full count from the short playlists' side, which is the higher.
    found = (_best(whole.select(F.inline(both)), "a", order, k).drop("rank").unionByName(offered)
             .groupBy("a", "b").agg(F.max("n").alias("n"), F.first("n_playlists").alias("n_playlists")))
    return _best(found, "a", order, k).select(
        F.col("a").alias("track_id"), "rank", F.col("b").alias("related_track_id"), F.col("n").alias("n_shared"), "n_playlists")


RELATED_TRACKS_SQL = """
WITH e AS (SELECT playlist_id, unnest(from_json(json_extract(body, '$.items'), '["JSON"]')) AS e FROM api_responses
           WHERE endpoint = 'playlist_items' AND status = 200 AND playlist_id IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'),
h AS (SELECT DISTINCT playlist_id, e->>'$.track.id' AS track_id FROM e WHERE e->>'$.track.id' IS NOT NULL),
s AS (SELECT track_id, count(*) AS n_playlists FROM h GROUP BY ALL),
p AS (SELECT a.track_id, b.track_id AS related_track_id, count(*) AS n_shared
      FROM h a JOIN h b ON a.playlist_id = b.playlist_id AND a.track_id <> b.track_id GROUP BY ALL),
r AS (SELECT p.*, n_playlists, row_number() OVER (PARTITION BY p.track_id ORDER BY n_shared DESC, n_playlists, related_track_id) AS rank
      FROM p JOIN s ON s.track_id = related_track_id)
SELECT track_id, CAST(rank AS INTEGER) AS rank, related_track_id, n_shared, n_playlists FROM r WHERE rank <= 20"""
