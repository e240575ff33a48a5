"""Jobs that use the plays twice still read and move them once."""

from __future__ import annotations

from datetime import datetime

import pytest

from listenlab.operators import activity, artists
from listenlab.plans import stages


def counted(df):
    """``df`` and a counter of the rows that were read from it."""
    read = df.sparkSession.sparkContext.accumulator(0)

    def run(frames):
        for frame in frames:
            read.add(len(frame))
            yield frame

    return df.mapInPandas(run, df.schema), read


@pytest.mark.parametrize("job", ["sessions", "lookups"])
def test_plays_are_read_once(spark, job):
    plays = spark.sql("SELECT concat('u', id % 3) AS user_id, timestamp_seconds(id * 1000) AS played_at, concat('t', id % 7) AS track_id, 'a,b' AS artist_ids FROM range(200)")
    listens, read = counted(plays)
    if job == "sessions":
        found = activity.listening_sessions(listens).collect()
        assert sum(r["n_plays"] for r in found) == 200
    else:
        known = spark.createDataFrame([("t1", "c")], "track_id string, artist_ids string")
        found = artists.missing_lookups(listens, known, spark.createDataFrame([("a",)], "artist_id string")).collect()
        assert {(r["entity"], r["id"]): r["n_plays"] for r in found} == {
            ("artist", "b"): 200, ("artist", "c"): 0} | {("track", f"t{i}"): len(range(i, 200, 7)) for i in (0, 2, 3, 4, 5, 6)}
    assert read.value == 200


def test_preference_features_read_plays_once(spark, monkeypatch):
    plays = spark.createDataFrame([("u", datetime(2026, 1, 1, i), f"t{i % 2}") for i in range(12)], "user_id string, played_at timestamp, track_id string")
    listens, read = counted(plays)
    tracks = spark.sql("""SELECT concat('t', id) AS track_id, 'Song' AS track_name, 'al' AS album_id, 'Album' AS album_name, '2020' AS album_release_date, 'a' AS artist_ids,
        'Band' AS artist_names, 200000L AS duration_ms, 50 AS popularity, false AS explicit, timestamp_seconds(0) AS fetched_at FROM range(3)""")
    artists_table = spark.sql("SELECT 'a' AS artist_id, 'Band' AS artist_name, 'rock' AS genres, 10L AS followers, 40 AS popularity_artist, timestamp_seconds(0) AS fetched_at")
    tables = {"tracks": tracks, "artists": artists_table, "listens": listens}
    monkeypatch.setattr(stages, "_t", lambda spark, base_dir, *names: [tables[n] for n in names])
    assert {r["track_id"]: r["playcount"] for r in stages.build_preference_features(spark, "").collect()} == {"t0": 6, "t1": 6, "t2": 0}
    assert read.value == 12
