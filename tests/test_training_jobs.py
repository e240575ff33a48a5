"""Every training job on invented plays in which the outcome follows from what the models see."""

from __future__ import annotations

import datetime as dt

import pytest
from listenlab.plans import models

T0 = dt.datetime(2026, 1, 1, 8, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    """Popular tracks are played again and again, others once."""
    folder = str(tmp_path_factory.mktemp("tables"))
    popular = lambda t: t % 3 == 0
    tracks = [(f"t{t:03d}", "n", "al", "Al", "2020", f"a{t % 7}", "A", 1000 + t, 90 if popular(t) else 10, False, T0) for t in range(120)]
    artists = [(f"a{a}", "A", "pop", 100 * a, 50, T0) for a in range(7)]
    listens = [(f"u{u}", T0 + dt.timedelta(hours=u, minutes=n), f"t{t:03d}", f"a{t % 7}", None)
               for u in range(6) for t in range(u % 2, 120, 2) for n in range(5 if popular(t) else 1)]
    audio = [(f"t{t:03d}", *[0.5] * 7, 100.0, -5.0, 1, t % 3, 4) for t in range(120)]
    schemas = {
        "tracks": (tracks, "track_id string, track_name string, album_id string, album_name string, album_release_date string, artist_ids string, "
                           "artist_names string, duration_ms long, popularity int, explicit boolean, fetched_at timestamp"),
        "artists": (artists, "artist_id string, artist_name string, genres string, followers long, popularity_artist int, fetched_at timestamp"),
        "listens": (listens, "user_id string, played_at timestamp, track_id string, artist_ids string, context_type string"),
        "audio_features": (audio, "track_id string, danceability double, energy double, acousticness double, instrumentalness double, liveness double, "
                                  "speechiness double, valence double, tempo double, loudness double, mode int, key int, time_signature int")}
    for name, (rows, schema) in schemas.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_preference_models_learn_and_report_each_class(spark, base):
    rows = {(r["model_order"], r["row"]): r for r in models.preference_class_reports(spark, base).collect()}
    assert set(rows) == {(m, row) for m in range(3) for row in ("0", "1", "accuracy", "macro avg", "weighted avg")}
    for m in range(3):
        assert rows[m, "accuracy"]["f1"] == pytest.approx(rows[m, "weighted avg"]["recall"])
        assert rows[m, "accuracy"]["f1"] > 0.95
        assert (rows[m, "0"]["support"], rows[m, "1"]["support"], rows[m, "accuracy"]["support"]) == (72, 36, 108)


def test_saved_model_scores_like_the_report(spark, base):
    scored = models.score_with_saved_model(spark, base).collect()
    assert len(scored) == 108 and sum(r["prediction"] == r["preference"] for r in scored) > 100


@pytest.mark.parametrize("job", [models.train_metadata_forest, models.train_without_audio_features])
def test_item_models_report_each_class(spark, base, job):
    rows = {r["row"]: r for r in job(spark, base).collect()}
    assert rows["accuracy"]["support"] == 24 and set(rows) >= {"accuracy", "macro avg", "weighted avg"}
    if job is models.train_without_audio_features:
        # A popular track has 15 plays, so none reaches the threshold: one class, split without regard to it.
        assert rows["0"]["f1"] == 1.0
