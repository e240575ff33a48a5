"""Tracks related by playlists, and first plays with what was known at the time."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest

from listenlab.operators import playlists, replays
from listenlab.plans import models
from tests.oracle import assert_same

DAY = dt.timedelta(days=1)


def test_long_playlists_give_the_same_result(spark, odd, sf0001):
    for base in (odd, sf0001):
        responses = spark.read.parquet(f"{base}/api_responses.parquet")
        for long in (0, 50):
            assert_same(playlists.related_tracks(responses, long=long), playlists.RELATED_TRACKS_SQL, base)


@pytest.mark.parametrize("long", [0, 8, 500])
def test_related_tracks_against_counting(spark, long):
    """Made-up playlists that overlap a lot, one of them with every track."""
    pick = random.Random(3)
    lists = {f"p{i}": pick.sample(range(40), pick.choice([3, 8, 15])) for i in range(12)} | {"all": list(range(40))}
    pages = [(i, "u", "playlist_items", p, 200, json.dumps({"items": [{"track": {"id": f"t{t:02d}"}} for t in ts] + ["odd", {"track": None}]}))
             for i, (p, ts) in enumerate(lists.items())]
    responses = spark.createDataFrame(pages, "response_id long, user_id string, endpoint string, playlist_id string, status int, body string")
    got = {(r["track_id"], r["rank"]): (r["related_track_id"], r["n_shared"], r["n_playlists"]) for r in playlists.related_tracks(responses, 5, long).collect()}
    on = {t: {p for p, ts in lists.items() if t in ts} for t in range(40)}
    want = {}
    for t in on:
        best = sorted((-len(on[t] & on[o]), len(on[o]), o) for o in on if o != t)[:5]
        want |= {(f"t{t:02d}", i + 1): (f"t{o:02d}", -n, total) for i, (n, total, o) in enumerate(best)}
    assert got == want
    assert playlists.related_tracks(responses.limit(0), 5, long).count() == 0


def test_first_plays_match_sql(spark, odd, sf0001):
    for base in (odd, sf0001):
        tables = (spark.read.parquet(f"{base}/{n}.parquet") for n in ("listens", "tracks", "artists"))
        assert_same(replays.first_plays(*tables), replays.FIRST_PLAYS_SQL, base)


def test_replays_are_predicted_from_earlier_first_plays(spark, tmp_path):
    """Made-up plays: listeners come back to popular tracks only. Popularity changes after the first play."""
    start = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)
    popular = lambda t: t % 2 == 0
    fetched = lambda t, at, popularity: (f"t{t}", "2020", "a", 1000, popularity, False, at)
    tracks = [r for t in range(20) for r in (fetched(t, start - DAY, 90 if popular(t) else 10), fetched(t, start + 140 * DAY, 50))]
    first = {(u, t): start + (100 if u % 2 else 0) * DAY + dt.timedelta(hours=t) for u in range(10) for t in range(20)}
    listens = [(f"u{u}", at + n * DAY, f"t{t}", "a", None) for (u, t), at in first.items() for n in range(2 if popular(t) else 1)]
    listens += [("u1", first[1, 1] + 31 * DAY, "t1", "a", None), ("u1", start + 145 * DAY, None, "a", None)]
    spark.createDataFrame(tracks, "track_id string, album_release_date string, artist_ids string, duration_ms long, popularity int, "
                                  "explicit boolean, fetched_at timestamp").write.parquet(f"{tmp_path}/tracks.parquet")
    spark.createDataFrame(listens, "user_id string, played_at timestamp, track_id string, artist_ids string, context_type string").write.parquet(f"{tmp_path}/listens.parquet")
    spark.createDataFrame([], "artist_id string, followers long, popularity_artist int, fetched_at timestamp").write.parquet(f"{tmp_path}/artists.parquet")
    rows = models.predict_replays(spark, str(tmp_path)).collect()
    # The latest play of a known track is 31 days after u1's first play of t1.
    assert {(r["user_id"], r["track_id"]) for r in rows} == {(f"u{u}", f"t{t}") for u, t in first if u % 2 and first[u, t] <= first[1, 1] + DAY}
    assert all(r["popularity"] in (10, 90) and r["followers"] is None and r["release_year"] == 2020 for r in rows)
    assert all((r["probability"] > 0.5) == bool(r["replayed"]) == popular(int(r["track_id"][1:])) for r in rows)
    none = models.predict_replays(spark, str(tmp_path), cutoff=start).collect()
    assert len(none) == len(first) and all(r["probability"] is None for r in none)
