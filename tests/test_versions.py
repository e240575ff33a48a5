"""Versioned writes, CSV exports in several files, and upserts that fail halfway; all rows are invented."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from listenlab.plans import stages
from listenlab.sources import upsert
from listenlab.sources.tables import load_raw, write_table
from listenlab.sources.versions import versions, write_version

TRACK_HEADER = "track_id,track_name,album_id,album_name,album_release_date,artist_ids,artist_names,duration_ms,popularity,explicit\n"


def failing(spark):
    return spark.range(10, numPartitions=2).select(F.when(F.col("id") > 7, F.raise_error(F.lit("stopped"))).otherwise(F.col("id")).cast("long").alias("id"))


def test_writes_leave_earlier_versions_alone(spark, tmp_path):
    path = f"{tmp_path}/t"
    first = spark.read.parquet(write_table(spark.range(3), path))
    second = spark.read.parquet(write_table(spark.range(5), path))
    with pytest.raises(Exception, match="stopped"):
        write_table(failing(spark), path)
    assert (first.count(), second.count(), len(versions(spark, path))) == (3, 5, 2)
    assert spark.read.parquet(versions(spark, path)[-1]).count() == 5
    assert write_table(spark.range(0), path, skip_if_empty=True) is None
    assert [write_version(spark.range(n), path, name="z") for n in (7, 8)] == [f"{path}/version=z"] * 2
    assert spark.read.parquet(f"{path}/version=z").count() == 7


def test_a_failed_upsert_loses_nothing(spark, tmp_path):
    path, rows = f"{tmp_path}/t", lambda *ids: spark.createDataFrame([(i, i % 2) for i in ids], "id long, part int")
    assert upsert.read_if_exists(spark, path) is None
    upsert.upsert_partitions(rows(1, 2, 3), path, "part", lambda r: r.distinct())
    with pytest.raises(Exception, match="stopped"):
        upsert.upsert_partitions(rows(5), path, "part", lambda r: failing(spark).withColumn("part", F.lit(1)))
    upsert.upsert_partitions(rows(3, 5), path, "part", lambda r: r.distinct())
    assert sorted(r["id"] for r in upsert.read_if_exists(spark, path).collect()) == [1, 2, 3, 5]


def test_first_record_wins_across_files_and_text_stays_exact(spark, tmp_path):
    (tmp_path / "tracks.csv").mkdir()
    (tmp_path / "tracks.csv" / "part-0.csv").write_text(TRACK_HEADER + 't1,"  Say ""hi"",\r\nthen \\ go ",,,2020,"a,b",A,1000,5,True\n' + "t1,later,,,,,,,,\n")
    (tmp_path / "tracks.csv" / "part-1.csv").write_text(TRACK_HEADER + "t1,last,,,,,,,,\n" + "".join(f"x{i},filler,,,,,,,,\n" for i in range(500)))
    (tmp_path / "artists.csv").write_text("artist_id,artist_name,genres,followers,popularity_artist\na,First,pop,10,3\na,Second,pop,10,3\n")
    (tmp_path / "listens.csv").write_text("user_id,played_at,track_id,artist_ids,context_type\nu,2026-01-02T03:04:05Z,t1,a,album\nu,not-a-time,t1,a,\n")
    item = stages.label_csv_exports(spark, str(tmp_path)).where("track_id = 't1'").collect()
    assert [(r["track_name"], r["album_id"], r["artist_artist_name"], r["playcount"], r["preferred"]) for r in item] == [('  Say "hi",\r\nthen \\ go ', None, "First", 2, 1)]
    with pytest.raises(Exception, match="not a time: not-a-time"):
        stages.label_csv_exports(spark, str(tmp_path), strict=True)
    with pytest.raises(AnalysisException):
        load_raw(spark, str(tmp_path / "missing"))
