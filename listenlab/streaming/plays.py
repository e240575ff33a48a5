"""Structured Streaming jobs over landed responses and the play table.

Each job reads its source table as a file stream, processes micro-batches
with ``foreachBatch`` and appends its rows to a table that merges changes when
it is read. Progress lives in the query's checkpoint location, so a restarted
job resumes after the last committed batch; a batch that ran but was not
committed is replayed, and merging makes the replay harmless. ``trigger(availableNow=True)`` processes what has landed and stops,
which suits scheduled runs; drop it to run continuously.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, functions as F

from listenlab.functions.columns import MICROS_PER_DAY, utc_hour_start
from listenlab.sources.changes import ChangeTable
from listenlab.sources.landed import play_rows, quarantine_reason
from listenlab.sources.tables import table_path
from listenlab.sources.upsert import read_if_exists, upsert_partitions
from listenlab.session import output_dir

PLAY_COLUMNS = ["user_id", "played_at", "track_id", "artist_ids", "context_type"]
USER_BUCKETS = 64


def stream_table(spark: SparkSession, base_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read table ``name`` of ``base_dir`` as a file stream with its batch schema.

    A table stored as a folder of Parquet files is streamed file by file as
    files land in it; a table stored as one file is streamed from its folder
    with a name filter.
    """
    path = table_path(base_dir, name)
    batch = spark.read.parquet(path)
    single_file = [f.rstrip("/").split("/")[-1] for f in batch.inputFiles()] == [f"{name}.parquet"]
    reader = spark.readStream.schema(batch.schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if single_file:
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir)
    return reader.parquet(path)


def stream_home(spark: SparkSession, job: str, base_dir: str) -> str:
    """Folder of one job over one input folder: checkpoint and tables."""
    tag = hashlib.md5(base_dir.encode()).hexdigest()[:10]
    return output_dir(spark, f"streams/{job}/{tag}")


def _run(stream: DataFrame, home: str, handler) -> None:
    query = (stream.writeStream.foreachBatch(handler)
             .option("checkpointLocation", f"{home}/progress")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def _utc_date(ts: str):
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / MICROS_PER_DAY).cast("int"))


# -- landed recently-played responses into a play table ----------------------

def _first_play(rows: DataFrame) -> DataFrame:
    """One row per (user, played_at, track): lowest response_id, then list position."""
    others = [c for c in rows.columns if c not in ("user_id", "played_at", "track_id")]
    picked = rows.groupBy("user_id", "played_at", "track_id").agg(
        F.min_by(F.struct(*others), F.struct("response_id", "pos")).alias("_r"))
    return picked.select("user_id", "played_at", "track_id", *[F.col(f"_r.{c}").alias(c) for c in others])


def play_table(home: str) -> ChangeTable:
    return ChangeTable(f"{home}/listens", "play_date", _first_play)


def ingest_batch(batch: DataFrame, batch_id: int, home: str) -> None:
    """One micro-batch of landed responses: quarantine, parse, add plays."""
    bad = batch.withColumn("reason", quarantine_reason()).where(F.col("reason").isNotNull())
    (bad.select("response_id", "user_id", "endpoint", "status", "reason")
     .write.mode("overwrite").parquet(f"{home}/quarantine/batch={batch_id}"))
    plays = (play_rows(batch)
             .where(F.col("track_id").isNotNull() & F.col("played_at").isNotNull())
             .withColumn("play_date", _utc_date("played_at")))
    play_table(home).append(_first_play(plays))


def stream_ingest_recent_plays(spark: SparkSession, base_dir: str) -> DataFrame:
    """Continuously turn landed recently-played responses into distinct plays."""
    home = stream_home(spark, "ingest_recent_plays", base_dir)
    _run(stream_table(spark, base_dir, "api_responses"), home,
         lambda df, bid: ingest_batch(df, bid, home))
    table = play_table(home).read(spark)
    if table is None:
        return spark.createDataFrame([], "user_id string, played_at timestamp, track_id string, "
                                         "artist_ids string, context_type string")
    return table.select(*PLAY_COLUMNS)


# -- hourly plays per track -------------------------------------------------

def _distinct_plays(rows: DataFrame) -> DataFrame:
    return rows.dropDuplicates(["user_id", "played_at", "track_id"])


def hourly_batch(batch: DataFrame, batch_id: int, home: str) -> None:
    """Add the batch's new plays and recount the hours of the days they touch."""
    table = ChangeTable(f"{home}/plays", "play_date", _distinct_plays)
    plays = (batch.where(F.col("track_id").isNotNull() & F.col("played_at").isNotNull())
             .select("user_id", "played_at", "track_id")
             .withColumn("play_date", _utc_date("played_at")))
    written = table.append(_distinct_plays(plays))
    if written is None:
        return
    dates = [r[0] for r in written.select("play_date").distinct().collect()]
    stored = table.read(batch.sparkSession, F.col("play_date").isin(dates))
    counts = (stored.withColumn("window_start", utc_hour_start("played_at"))
              .groupBy("play_date", "track_id", "window_start")
              .agg(F.count(F.lit(1)).alias("plays"), F.countDistinct("user_id").alias("listeners")))
    # Fresh counts replace the stored counts of those days.
    upsert_partitions(counts, f"{home}/hourly", "play_date")


def stream_hourly_track_plays(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly distinct plays and listeners per track, late plays included."""
    home = stream_home(spark, "hourly_track_plays", base_dir)
    _run(stream_table(spark, base_dir, "listens"), home, lambda df, bid: hourly_batch(df, bid, home))
    table = read_if_exists(spark, f"{home}/hourly")
    if table is None:
        return spark.createDataFrame([], "track_id string, window_start timestamp, plays bigint, listeners bigint")
    return table.select("track_id", "window_start", "plays", "listeners")


# -- per user and track counts ----------------------------------------------

def user_track_counts(stream: DataFrame) -> DataFrame:
    """Streaming aggregate: plays and last play time per (user, track)."""
    return (stream.where(F.col("track_id").isNotNull())
            .groupBy("user_id", "track_id")
            .agg(F.count(F.lit(1)).alias("listen_count"), F.max("played_at").alias("last_played_at")))


def _latest_counts(rows: DataFrame) -> DataFrame:
    """The latest state of every (user, track); none of its values ever falls."""
    return rows.groupBy("user_id", "track_id", "bucket").agg(*(F.max(c).alias(c) for c in ("listen_count", "last_played_at", "preference")))


def count_table(home: str) -> ChangeTable:
    return ChangeTable(f"{home}/user_track_counts", "bucket", _latest_counts)


def counts_batch(batch: DataFrame, batch_id: int, home: str) -> None:
    """Add the updated (user, track) aggregates."""
    count_table(home).append(batch.withColumn("preference", (F.col("listen_count") > 1).cast("int"))
                             .withColumn("bucket", F.pmod(F.xxhash64("user_id"), F.lit(USER_BUCKETS)).cast("int")))


def stream_user_track_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-listener track counts and repeat flag, kept current as plays arrive."""
    home = stream_home(spark, "user_track_counts", base_dir)
    agg = user_track_counts(stream_table(spark, base_dir, "listens"))
    query = (agg.writeStream.outputMode("update")
             .foreachBatch(lambda df, bid: counts_batch(df, bid, home))
             .option("checkpointLocation", f"{home}/progress")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    table = count_table(home).read(spark)
    if table is None:
        return spark.createDataFrame([], "user_id string, track_id string, listen_count bigint, "
                                         "last_played_at timestamp, preference int")
    return table.select("user_id", "track_id", "listen_count", "last_played_at", "preference")


# Oracle SQL (DuckDB dialect): the final tables the streams converge to.

STREAM_USER_TRACK_COUNTS_SQL = """
SELECT user_id, track_id, count(*) AS listen_count, max(played_at) AS last_played_at,
       CAST(count(*) > 1 AS INTEGER) AS preference
FROM listens WHERE track_id IS NOT NULL GROUP BY user_id, track_id"""

STREAM_HOURLY_TRACK_PLAYS_SQL = """
SELECT track_id, time_bucket(INTERVAL 1 HOUR, played_at) AS window_start, count(*) AS plays,
       count(DISTINCT user_id) AS listeners
FROM (SELECT DISTINCT user_id, played_at, track_id FROM listens
      WHERE track_id IS NOT NULL AND played_at IS NOT NULL)
GROUP BY track_id, window_start"""

_T = ('{"id":"VARCHAR","name":"VARCHAR","album":{"id":"VARCHAR","name":"VARCHAR","release_date":"VARCHAR"},'
      '"artists":[{"id":"VARCHAR","name":"VARCHAR"}],"duration_ms":"BIGINT","popularity":"INTEGER","explicit":"BOOLEAN"}')

STREAM_INGEST_RECENT_PLAYS_SQL = f"""
WITH e AS (
  SELECT response_id, user_id, unnest(j.items) AS e, generate_subscripts(j.items, 1) AS i FROM (
    SELECT *, json_transform(body, '{{"items":[{{"played_at":"VARCHAR","track":{_T},"context":{{"type":"VARCHAR"}}}}]}}') AS j
    FROM api_responses WHERE endpoint = 'recently_played' AND status = 200 AND json_valid(body)
      AND json_type(body) = 'OBJECT')),
p AS (SELECT response_id, i, user_id, try_cast(e.played_at AS TIMESTAMPTZ) AS played_at, e.track.id AS track_id,
             coalesce(array_to_string(list_filter(list_transform(e.track.artists, lambda a: a.id),
                      lambda x: x IS NOT NULL AND x <> ''), ','), '') AS artist_ids, e.context.type AS context_type
      FROM e WHERE e.track IS NOT NULL AND e.track.id IS NOT NULL)
SELECT user_id, played_at, track_id, artist_ids, context_type FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, played_at, track_id ORDER BY response_id, i) AS rn
  FROM p WHERE played_at IS NOT NULL) WHERE rn = 1"""
