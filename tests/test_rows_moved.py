"""Rows are moved between tasks as few times as possible. All rows are made up."""

from __future__ import annotations

import json

from listenlab.operators import playlists, prepare


def moved(df) -> int:
    """Rows that all shuffles of ``df`` wrote."""
    df.collect()
    rows, plans = 0, [df._jdf.queryExecution().executedPlan()]
    while plans:
        plan = plans.pop()
        kind = plan.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            plans.append(plan.executedPlan())
        elif kind.endswith("QueryStageExec"):
            plans.append(plan.plan())
        elif kind != "ReusedExchangeExec":
            rows += plan.metrics().apply("shuffleRecordsWritten").value() if kind == "ShuffleExchangeExec" else 0
            plans += [plan.children().apply(i) for i in range(plan.children().size())]
    return rows


def test_pairs_of_tracks_move_once_before_the_ranking(spark):
    """Four playlists of 100 tracks each, without a track in common."""
    pages = [(i, "u", "playlist_items", f"p{i}", 200, json.dumps({"items": [{"track": {"id": f"t{i}_{t}"}} for t in range(100)]})) for i in range(4)]
    responses = spark.createDataFrame(pages, "response_id long, user_id string, endpoint string, playlist_id string, status int, body string")
    pairs = 4 * 100 * 99 // 2
    related = playlists.related_tracks(responses, 5)
    assert related.count() == 4 * 100 * 5
    assert moved(related) < 2 * pairs


def test_splits_move_only_rows_around_the_last_test_row(spark):
    rows = spark.sql("SELECT concat('u', id) AS user_id, concat('t', id % 7) AS track_id, CAST(id % 5 = 0 AS int) AS preference FROM range(20000)").localCheckpoint()
    for split, share in ((prepare.random_split(rows, 0.2), 0.2), (prepare.stratified_split(rows, 0.3), 0.3)):
        counts = {(r["preference"], r["side"]): r["count"] for r in split.groupBy("preference", "side").count().collect()}
        assert counts[0, "test"] + counts[1, "test"] == share * 20000
        assert moved(split) < 200
    assert (counts[0, "test"], counts[1, "test"]) == (4800, 1200)


def test_splits_count_repeated_rows(spark):
    rows = spark.sql("SELECT 'u' AS user_id, 't' AS track_id, CAST(id % 2 AS int) AS preference FROM range(40)")
    assert prepare.random_split(rows, 0.2).where("side = 'test'").count() == 8
    assert {r["preference"]: r["count"] for r in prepare.stratified_split(rows, 0.3).where("side = 'test'").groupBy("preference").count().collect()} == {0: 6, 1: 6}
