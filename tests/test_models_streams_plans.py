"""Model invariants, stream restarts, snapshot merges and plan shape."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F
from listenlab.plans import catalogue, jobs
from listenlab.streaming import plays

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def _write_part(df, folder):
    df.write.mode("append").parquet(folder)


def test_stream_counts_survive_restart_and_new_files(spark, sf0001):
    base = tempfile.mkdtemp(prefix="run-")
    listens = spark.read.parquet(f"{sf0001}/listens.parquet")
    first, second = listens.randomSplit([0.5, 0.5], seed=7)
    _write_part(first, f"{base}/listens.parquet")
    spark.conf.set("listenlab.output.dir", f"{base}/out")
    try:
        plays.stream_user_track_counts(spark, base)
        plays.stream_hourly_track_plays(spark, base)
        _write_part(second, f"{base}/listens.parquet")
        got = plays.stream_user_track_counts(spark, base)
        hourly = plays.stream_hourly_track_plays(spark, base)
        # A rerun with nothing new changes nothing.
        again = plays.stream_user_track_counts(spark, base)
        want = (listens.where("track_id is not null").groupBy("user_id", "track_id")
                .agg(F.count(F.lit(1)).alias("listen_count"), F.max("played_at").alias("last_played_at")))
        assert sorted(got.drop("preference").collect()) == sorted(want.collect())
        assert sorted(again.collect()) == sorted(got.collect())
        want_hourly = (listens.where("track_id is not null and played_at is not null")
                       .dropDuplicates(["user_id", "played_at", "track_id"])
                       .groupBy("track_id", F.date_trunc("hour", "played_at").alias("window_start"))
                       .agg(F.count(F.lit(1)).alias("plays"), F.countDistinct("user_id").alias("listeners")))
        assert sorted(hourly.collect()) == sorted(want_hourly.collect())
    finally:
        spark.conf.unset("listenlab.output.dir")


def test_snapshot_merge_is_order_free_and_idempotent(spark, odd):
    tracks = spark.read.parquet(f"{odd}/tracks.parquet")
    folder = tempfile.mkdtemp(prefix="run-")
    early, late = tracks.where("fetched_at < '2026-03-01'"), tracks.where("fetched_at >= '2026-03-01'")
    catalogue.upsert_snapshots(late, f"{folder}/a")
    catalogue.upsert_snapshots(early, f"{folder}/a")
    catalogue.upsert_snapshots(early, f"{folder}/a")
    catalogue.upsert_snapshots(tracks, f"{folder}/b")
    a = catalogue.current_catalogue(f"{folder}/a").read(spark).select(*tracks.columns)
    b = catalogue.current_catalogue(f"{folder}/b").read(spark).select(*tracks.columns)
    assert sorted(a.collect()) == sorted(b.collect())
    assert a.count() == tracks.where("track_id is not null").select("track_id").distinct().count()


@pytest.mark.parametrize("job", [jobs.recommend_content, jobs.user_similarity, jobs.training_table,
                                 jobs.roc_auc, jobs.describe_numeric, jobs.recently_played_latest])
def test_plans_have_no_python_udf_or_cartesian_product(spark, sf0001, job):
    plan = job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_parquet_scans_prune_columns(spark, sf0001):
    plan = jobs.track_playcounts(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<track_id:string>" in plan
