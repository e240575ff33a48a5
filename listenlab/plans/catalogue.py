"""Catalogue maintenance: keep the latest snapshot of every track.

The current catalogue is a Parquet table bucketed by a hash of track_id. A batch
of snapshots is added as a change; readers keep the row with the latest
``fetched_at`` per track. Applying batches in any order, or twice, gives the same
table.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, functions as F

from listenlab.operators.clean import last_per_key
from listenlab.session import output_dir
from listenlab.sources.changes import ChangeTable
from listenlab.sources.tables import read_table

TRACK_BUCKETS = 32


def _latest(rows: DataFrame) -> DataFrame:
    return last_per_key(rows, "track_id", "fetched_at")


def current_catalogue(path: str) -> ChangeTable:
    return ChangeTable(path, "bucket", _latest)


def upsert_snapshots(snapshots: DataFrame, path: str, buckets: int = TRACK_BUCKETS) -> None:
    """Merge one batch of track snapshots into the catalogue at ``path``; all batches need the same ``buckets``."""
    rows = snapshots.where(F.col("track_id").isNotNull()).withColumn(
        "bucket", F.pmod(F.xxhash64("track_id"), F.lit(buckets)).cast("int"))
    current_catalogue(path).append(_latest(rows))


def merge_track_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all snapshots of the track export to the current catalogue, in one pass."""
    tracks = read_table(spark, base_dir, "tracks")
    tag = hashlib.md5(base_dir.encode()).hexdigest()[:10]
    path = f"{output_dir(spark, 'catalogue')}/{tag}/tracks_current"
    upsert_snapshots(tracks, path)
    current = current_catalogue(path).read(spark)
    return tracks.limit(0) if current is None else current.select(*tracks.columns)  # None: no track has an ID


MERGE_TRACK_SNAPSHOTS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY track_id ORDER BY fetched_at DESC) AS rn
  FROM tracks WHERE track_id IS NOT NULL) WHERE rn = 1"""
