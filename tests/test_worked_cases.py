"""Small invented tables with values worked out by hand from the definitions."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from listenlab.operators import  labels, prepare, profile

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)

TRACK_SCHEMA = ("track_id string, track_name string, album_id string, album_name string, "
                "album_release_date string, artist_ids string, artist_names string, duration_ms bigint, "
                "popularity int, explicit boolean, fetched_at timestamp")
LISTEN_SCHEMA = "user_id string, played_at timestamp, track_id string, artist_ids string, context_type string"
REQUEST_SCHEMA = "request_id bigint, user_id string, liked_track_ids string, requested_at timestamp"

# (track, popularity, duration_ms, explicit)
CATALOGUE = [("t1", 80, 200000, True), ("t2", 60, 180000, True), ("t3", 40, 240000, False),
             ("t4", 20, 300000, False), ("t5", 70, 210000, False), ("t6", None, 100000, False)]
# (user, track, number of plays)
PLAYS = [("u1", "t1", 2), ("u2", "t1", 1), ("u1", "t2", 1), ("u3", "t2", 1), ("u2", "t3", 2),
         ("u3", "t3", 1), ("u4", "t4", 1), ("u3", "t5", 1)]


@pytest.fixture(scope="module")
def tracks(spark):
    rows = [(t, f"name {t}", "al", "album", "2020-01-01", "a1", "artist", d, p, e, T0)
            for t, p, d, e in CATALOGUE]
    return spark.createDataFrame(rows, TRACK_SCHEMA)


@pytest.fixture(scope="module")
def listens(spark):
    rows, minute = [], 0
    for u, t, n in PLAYS:
        for _ in range(n):
            minute += 1
            rows.append((u, T0 + dt.timedelta(minutes=minute), t, "a1", "playlist"))
    return spark.createDataFrame(rows, LISTEN_SCHEMA)


def requests(spark, rows):
    return spark.createDataFrame([(i, u, liked, T0) for i, u, liked in rows], REQUEST_SCHEMA)


def scores(df, key="track_id", value="score_cb"):
    return {r[key]: round(r[value], 6) for r in df.collect()}


def test_labels_and_profile(spark, tracks, listens):
    items = tracks.drop("fetched_at").withColumn("primary_artist_id", F.lit("a1"))
    lab = labels.preference_labels(items, listens, threshold=2)
    counts = {r["track_id"]: (r["playcount"], r["preferred"]) for r in lab.collect()}
    assert counts == {"t1": (3, 1), "t2": (2, 1), "t3": (3, 1), "t4": (1, 0), "t5": (1, 0), "t6": (0, 0)}
    prof = labels.taste_profile(lab).first()
    assert prof["avg_popularity"] == pytest.approx(60.0)
    assert prof["avg_duration_ms"] == pytest.approx(206666.666667)
    none = labels.taste_profile(labels.preference_labels(items, listens, threshold=99))
    assert none.count() == 0


def test_describe_histogram_kde_corr(spark, tracks):
    num = profile.describe_numeric(tracks, ["popularity"]).first()
    assert (num["count"], num["mean"]) == (5, 54.0)
    assert num["std"] == pytest.approx(24.083189, abs=1e-6)
    assert (num["p25"], num["p50"], num["p75"]) == (40.0, 60.0, 70.0)
    values = tracks.select(F.lit("popularity").alias("feature"),
                           F.col("popularity").cast("double").alias("value")).where("value is not null")
    hist = {r["bin"]: r["n"] for r in profile.histogram(values).collect()}
    assert {b for b, n in hist.items() if n} == {1, 7, 14, 17, 20} and len(hist) == 20
    kde = {r["point"]: r["y"] for r in profile.kde_curve(values).collect()}
    xs = [80.0, 60.0, 40.0, 20.0, 70.0]
    h = 24.083189 * 5 ** -0.2
    assert h == pytest.approx(17.455006, abs=1e-5)
    for point in (0, 57, 199):
        x = 20 + point * 60 / 199
        want = 3.0 * sum(math.exp(-0.5 * ((x - v) / h) ** 2) / (h * math.sqrt(2 * math.pi)) for v in xs)
        assert kde[point] == pytest.approx(want, rel=1e-6)
    corr = {(r["col_a"], r["col_b"]): r["r"] for r in
            profile.correlation_matrix(tracks, ["popularity", "duration_ms"]).collect()}
    assert corr[("popularity", "duration_ms")] == pytest.approx(-0.871533, abs=1e-6)
    assert corr[("duration_ms", "popularity")] == corr[("popularity", "duration_ms")]
    assert corr[("popularity", "popularity")] == pytest.approx(1.0)


def test_constant_and_empty_columns(spark):
    df = spark.createDataFrame([(1.0, None), (1.0, None), (1.0, None)], "c double, e double")
    num = {r["column"]: r for r in profile.describe_numeric(df, ["c", "e"]).collect()}
    assert num["e"]["count"] == 0 and num["e"]["mean"] is None
    assert num["c"]["std"] == 0.0 and num["c"]["p50"] == 1.0
    corr = {(r["col_a"], r["col_b"]): r["r"] for r in profile.correlation_matrix(df, ["c", "e"]).collect()}
    assert corr[("c", "c")] is None and corr[("c", "e")] is None
    values = df.select(F.lit("c").alias("feature"), F.col("c").alias("value"))
    hist = profile.histogram(values).collect()
    assert sum(r["n"] for r in hist) == 3 and hist[0]["lo"] is not None
    assert profile.kde_curve(values).count() == 0


def _holdout(spark, model, order, matrix):
    rows, i = [], 0
    for label, row in enumerate(matrix):
        for pred, n in enumerate(row):
            for _ in range(n):
                i += 1
                rows.append((model, order, i, label, pred, None))
    return rows


def test_stratified_quotas_and_split(spark):
    assert prepare.stratified_quotas({0: 36, 1: 5}, 0.3) == {0: 11, 1: 2}
    rows = [(f"u{i}", f"t{i}", 1 if i < 5 else 0) for i in range(41)]
    df = spark.createDataFrame(rows, "user_id string, track_id string, preference int")
    split = prepare.stratified_split(df, 0.3, seed=42)
    test = split.where("side = 'test'").groupBy("preference").count().collect()
    assert {r["preference"]: r["count"] for r in test} == {0: 11, 1: 2}
    with pytest.raises(ValueError):
        prepare.stratified_split(df.where("preference = 0"), 0.3)
    with pytest.raises(ValueError):
        prepare.stratified_split(df.where("preference = 0 or track_id = 't0'"), 0.3)


def test_splits_are_exact_and_partition_independent(spark):
    rows = [(f"u{i % 37}", f"t{i}", i % 3 % 2) for i in range(1000)]
    df = spark.createDataFrame(rows, "user_id string, track_id string, preference int")
    a = prepare.random_split(df, 0.2, seed=42)
    b = prepare.random_split(df.repartition(7).orderBy(F.rand(3)), 0.2, seed=42)
    assert a.where("side = 'test'").count() == 200
    assert sorted(a.collect()) == sorted(b.collect())
    s1 = prepare.stratified_split(df, 0.3)
    s2 = prepare.stratified_split(df.repartition(5), 0.3)
    assert sorted(s1.collect()) == sorted(s2.collect())
    assert s1.where("side = 'test'").count() == 300


def test_class_weights_sum_to_rows(spark):
    df = spark.createDataFrame([(0,)] * 30 + [(1,)] * 6, "preference int")
    w = prepare.class_weights(df).collect()
    assert sum(r["weight"] * r["n_class"] for r in w) == pytest.approx(36)
