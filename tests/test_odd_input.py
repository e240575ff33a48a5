"""Input that the test tables do not hold: invented odd responses, exports and times."""

from __future__ import annotations

from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from listenlab.functions.columns import parse_instant
from listenlab.operators import clean, ingest
from listenlab.sources.tables import load_raw
from listenlab.streaming.plays import _utc_date

RESPONSE = ("response_id long, user_id string, endpoint string, time_range string, page_offset int, "
            "playlist_id string, fetched_at timestamp, status int, body string")


def responses(spark, *bodies, endpoint="tracks", time_range=None, page_offset=None, playlist_id=None):
    landed = datetime(2026, 3, 1, tzinfo=timezone.utc)
    return spark.createDataFrame([(i, "u", endpoint, time_range, page_offset, playlist_id, landed, 200, b) for i, b in enumerate(bodies)], RESPONSE)


def test_text_after_the_body_is_quarantined(spark):
    rows = responses(spark, '{"tracks": [{"id": "a"}]} <html>', '{"tracks": [{"id": "b"}]}', '{"tracks": []}, {}', '{"tracks":[{"id":"a"}]}] <html>', '[{"id": 1}]', ' {"tracks": []}\n')
    assert {(r["response_id"], r["reason"]) for r in ingest.quarantine_bad_responses(rows).collect()} == {(i, "not_json") for i in (0, 2, 3, 4)}
    assert [r["track_id"] for r in ingest.normalize_tracks(rows).collect()] == ["b"]


def test_an_odd_element_does_not_cost_its_page(spark):
    rows = responses(spark, '{"tracks": [{"id": "a", "name": "A"}, "oops", null, {}, 7, {"id": "b", "name": "B"}]}')
    assert sorted((r["track_id"], r["track_name"]) for r in ingest.normalize_tracks(rows).collect()) == [("a", "A"), ("b", "B")]


def test_an_odd_element_costs_only_itself_in_every_list(spark):
    top = responses(spark, '{"items": [{"id": "a", "name": "A"}, "oops", {"id": "b", "name": "B"}]}', endpoint="top_tracks", time_range="medium_term", page_offset=100)
    assert sorted((r["rank"], r["item_id"]) for r in ingest.top_items_slice(top).collect()) == [(101, "a"), (103, "b")]
    plays = responses(spark, '{"items": [{"played_at": "2026-03-04T20:33:57+05", "track": {"id": "a"}}, "oops", {"track": "oops"}, {"track": {"id": "b"}}]}', endpoint="recently_played")
    found = ingest.collect_plays(plays).collect()
    assert len(found) == 4 and {r["track_id"] for r in found} == {"a", "b", None} and sum(r["played_at"] is not None for r in found) == 1
    lists = responses(spark, '{"items": [7, {"id": "p", "name": "P"}]}', endpoint="playlists", page_offset=0)
    entries = responses(spark, '{"items": ["oops", {"track": {"id": "a", "name": "A"}}, {"track": null}]}', endpoint="playlist_items", page_offset=0, playlist_id="p")
    assert [(r["playlist_name"], r["position"], r["track_id"]) for r in ingest.flatten_playlists(lists.unionByName(entries)).collect()] == [("P", 1, "a")]


@pytest.mark.parametrize("zone", ["UTC", "Asia/Kolkata"])
def test_instants_and_days_are_utc(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        texts = ["2026-03-04T20:33:57.121Z", "2026-03-04 20:33:57", "2026-03-05T02:03:57+05:30", "2026-03-05T01:33:57+05", "12:30:00", "not-a-time", "", None]
        at = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").withColumn("at", parse_instant("t"))
        found = at.orderBy("i").select(F.unix_seconds("at"), _utc_date("at")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    seconds = int(datetime(2026, 3, 4, 20, 33, 57, tzinfo=timezone.utc).timestamp())
    assert [tuple(r) for r in found] == [(seconds, date(2026, 3, 4))] * 4 + [(None, None)] * 4


def test_csv_exports_keep_their_columns(spark, tmp_path):
    (tmp_path / "tracks.csv").write_text("track_id,track_name,album_id,album_name,album_release_date,artist_ids,artist_names,duration_ms,popularity,explicit\n"
                                         "t1,Song,a,Album,2020,x,X,1000.0,5.0,True\n")
    (tmp_path / "artists.csv").write_text("artist_id,artist_name,genres,followers,popularity_artist\nx,X,pop,10,3\n")
    (tmp_path / "listens.csv").write_text("user_id,played_at,track_id,artist_ids,context_type\nu,2026-01-02T03:04:05Z,t1,x,album\n")
    raw = load_raw(spark, str(tmp_path))
    track = clean.dedup_tracks(raw["tracks"]).first()
    assert (track["track_id"], track["track_name"], track["duration_ms"]) == ("t1", "Song", 1000)
