"""What listeners do over time: listening sessions and weekly charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from listenlab.functions.columns import EPOCH_WEEKDAY, MICROS_PER_DAY
from listenlab.operators.clean import dedup_listens


def listening_sessions(listens: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """One row per session: plays of a listener that follow each other within ``gap_minutes``.

    A listener's plays are cut into days, so that an account with much of all
    plays does not end up in one task. What a day must know of earlier ones, the
    last play and the start of its session, comes from a table of days.
    """
    gap = F.expr(f"INTERVAL {gap_minutes} MINUTES")
    # Equal plays are of one day, so plays are moved once for both: to find those that repeat, and to be put in order.
    day = F.floor(F.unix_micros("played_at") / MICROS_PER_DAY)
    plays = (dedup_listens(listens.withColumn("day", day).where("user_id is not null and day is not null").repartition("user_id", "day"))
             .select("user_id", "track_id", "played_at", "day"))
    in_day, by_day = Window.partitionBy("user_id", "day").orderBy("played_at"), Window.partitionBy("user_id").orderBy("day")
    plays = plays.withColumn("before", F.lag("played_at").over(in_day))
    days = plays.groupBy("user_id", "day").agg(
        F.min("played_at").alias("first"), F.max("played_at").alias("last"),
        F.max(F.when(F.col("played_at") > F.col("before") + gap, F.col("played_at"))).alias("start"))
    days = days.withColumn("earlier", F.lag("last").over(by_day))
    opens = F.col("earlier").isNull() | (F.col("first") > F.col("earlier") + gap)
    # The start of the session that is open when the day ends.
    start = F.coalesce("start", F.when(opens, F.col("first")))
    days = days.select("user_id", "day", F.when(opens, F.col("first")).alias("opened"),
                       F.last(start, ignorenulls=True).over(by_day.rowsBetween(Window.unboundedPreceding, -1)).alias("carried"))
    begun = F.max(F.when(F.col("played_at") > F.col("before") + gap, F.col("played_at"))).over(in_day)
    placed = plays.withColumn("begun", begun).join(days, ["user_id", "day"]).withColumn("session", F.coalesce("begun", "opened", "carried"))
    return placed.groupBy("user_id", F.col("session").alias("started_at")).agg(
        F.max("played_at").alias("ended_at"), F.count(F.lit(1)).alias("n_plays"), F.countDistinct("track_id").alias("n_tracks"))


def weekly_chart(listens: DataFrame, size: int = 100) -> DataFrame:
    """The ``size`` most played tracks of every week from Monday (UTC), with their past on the chart."""
    day = F.floor(F.unix_micros("played_at") / MICROS_PER_DAY).cast("int")
    monday = F.date_from_unix_date(day - F.pmod(day + EPOCH_WEEKDAY, F.lit(7)))
    plays = (dedup_listens(listens).where("played_at is not null and track_id is not null")
             .groupBy(monday.alias("week_start"), "track_id").agg(F.count(F.lit(1)).alias("plays")))
    order = Window.partitionBy("week_start").orderBy(F.desc("plays"), "track_id")
    chart = plays.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)
    past = Window.partitionBy("track_id").orderBy("week_start")
    last_week = F.lag("week_start").over(past) == F.date_sub("week_start", 7)
    return chart.select(
        "week_start", "rank", "track_id", "plays", F.when(last_week, F.lag("rank").over(past)).alias("previous_rank"),
        F.min("rank").over(past).alias("peak_rank"), F.row_number().over(past).cast("long").alias("weeks_on_chart"))


LISTENING_SESSIONS_SQL = """
WITH p AS (SELECT user_id, track_id, played_at FROM (SELECT DISTINCT * FROM listens) WHERE played_at IS NOT NULL),
f AS (SELECT *, coalesce(played_at > lag(played_at) OVER w + INTERVAL 30 MINUTE, true) AS opens FROM p WINDOW w AS (PARTITION BY user_id ORDER BY played_at)),
s AS (SELECT *, sum(opens::INT) OVER (PARTITION BY user_id ORDER BY played_at ROWS UNBOUNDED PRECEDING) AS n FROM f)
SELECT user_id, min(played_at) AS started_at, max(played_at) AS ended_at, count(*) AS n_plays, count(DISTINCT track_id) AS n_tracks
FROM s GROUP BY user_id, n"""

WEEKLY_CHART_SQL = """
WITH p AS (SELECT CAST(date_trunc('week', played_at AT TIME ZONE 'UTC') AS DATE) AS week_start, track_id
           FROM (SELECT DISTINCT * FROM listens) WHERE played_at IS NOT NULL AND track_id IS NOT NULL),
c AS (SELECT week_start, CAST(row_number() OVER (PARTITION BY week_start ORDER BY count(*) DESC, track_id) AS INTEGER) AS rank, track_id, count(*) AS plays
      FROM p GROUP BY week_start, track_id QUALIFY rank <= 100)
SELECT c.week_start, c.rank, c.track_id, c.plays, any_value(b.rank) AS previous_rank, min(e.rank) AS peak_rank, count(DISTINCT e.week_start) AS weeks_on_chart
FROM c JOIN c e ON e.track_id = c.track_id AND e.week_start <= c.week_start
LEFT JOIN c b ON b.track_id = c.track_id AND b.week_start = c.week_start - 7 GROUP BY ALL"""
