"""Profiling: column info, summary statistics, distributions, correlations.

Every statistic is a grouped or global aggregate with fixed-size partial
buffers, or a count per distinct value, so no column's values are ever
gathered into one task. Exact quartiles come from the chunked running count
of ``functions.ranking`` over distinct values.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import BooleanType, NumericType, StringType

from listenlab.functions.partitioning import spread
from listenlab.functions.ranking import rank_in_order
from listenlab.operators.clean import FIRST_TRACKS, dedup_tracks

AUDIO_NUMERIC = ["danceability", "energy", "acousticness", "instrumentalness", "liveness",
                 "speechiness", "valence", "tempo", "loudness", "mode", "key", "time_signature"]
# Features whose distributions are drawn: popularity plus eight audio features.
DISTRIBUTION_AUDIO = ["danceability", "energy", "valence", "acousticness", "instrumentalness",
                      "liveness", "speechiness", "tempo"]
BINS = 20
KDE_POINTS = 200
# Points of a density curve that one row sums up; with many more, the generated method is too long to be compiled.
KDE_SUMS = 10


def long_values(df: DataFrame, columns: list[str], name: str = "column",
                value_type: str = "double") -> DataFrame:
    """Stack columns into (name, value) rows, dropping nulls."""
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias(name), F.col(c).cast(value_type).alias("value")) for c in columns])).alias("s"))
    return stacked.select(f"s.{name}", "s.value").where(F.col("value").isNotNull())


def _column_table(df: DataFrame, columns: list[str], name: str = "column") -> DataFrame:
    rows = [(c, i) for i, c in enumerate(columns)]
    return df.sparkSession.createDataFrame(rows, f"{name} string, _pos int")


def table_info(df: DataFrame) -> DataFrame:
    """Per column: position, Spark SQL type, non-null count and row count."""
    cols = df.columns
    counts = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(c)).alias(f"_nn{i}")
                                                          for i, c in enumerate(cols)])
    long = counts.select("_rows", F.explode(F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column"),
                 F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
                 F.col(f"_nn{i}").alias("non_null")) for i, c in enumerate(cols)])).alias("s"))
    return long.select(F.col("s.position").cast("int").alias("position"), "s.column", "s.data_type",
                       F.col("s.non_null").cast("long").alias("non_null"),
                       F.col("_rows").cast("long").alias("n_rows"))


def exact_quantiles(values: DataFrame, key: str, probs: list[float]) -> DataFrame:
    """Linear-interpolation quantiles per ``key`` of a (key, value) table.

    Position ``q (n - 1)`` from 0 is interpolated between the order
    statistics around it. Distinct values are counted first, ranked with a
    running count, and only the rows holding the needed order statistics
    are kept.
    """
    counts = values.groupBy(key, "value").agg(F.count(F.lit(1)).alias("_c"))
    ranked = rank_in_order(counts, [key], ["value"], weight_col="_c")
    totals = counts.groupBy(key).agg(F.sum("_c").alias("_n"))
    want = totals.select(key, "_n", F.explode(F.array(*[F.lit(float(q)) for q in probs])).alias("q"))
    pos = F.col("q") * (F.col("_n") - 1)
    want = want.select(key, "q", pos.alias("_p"), F.floor(pos).alias("_lo"), F.ceil(pos).alias("_hi"))
    want = want.select(key, "q", "_p", F.explode(F.array(
        F.struct(F.lit("lo").alias("side"), F.col("_lo").alias("at")),
        F.struct(F.lit("hi").alias("side"), F.col("_hi").alias("at")))).alias("s")).select(
        key, "q", "_p", "s.side", "s.at")
    # Order statistic "at" (0-based) is the value whose rows cover it.
    hit = want.join(ranked, (want[key] == ranked[key]) & (want["at"] >= ranked["_cum_before"])
                    & (want["at"] < ranked["_cum"])).select(want[key], "q", "_p", "side", "value")
    pivot = hit.groupBy(key, "q", "_p").agg(
        F.max(F.when(F.col("side") == "lo", F.col("value"))).alias("_vlo"),
        F.max(F.when(F.col("side") == "hi", F.col("value"))).alias("_vhi"))
    frac = F.col("_p") - F.floor(F.col("_p"))
    return pivot.select(key, "q", (F.col("_vlo") + (F.col("_vhi") - F.col("_vlo")) * frac).alias("v"))


def describe_numeric(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """count, mean, sample deviation, min, interpolated quartiles, max per column."""
    cols = columns or [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]
    vals = long_values(df, cols)
    moments = vals.groupBy("column").agg(
        F.count(F.lit(1)).alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"), F.max("value").alias("max"))
    q = exact_quantiles(vals, "column", [0.25, 0.5, 0.75])
    qs = q.groupBy("column").agg(*[F.max(F.when(F.col("q") == p, F.col("v"))).alias(n)
                                   for p, n in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"))])
    out = _column_table(df, cols).join(moments, "column", "left").join(qs, "column", "left")
    return out.select("column", F.coalesce("count", F.lit(0)).cast("long").alias("count"),
                      *[F.col(c).cast("double").alias(c) for c in ("mean", "std", "min", "p25", "p50", "p75", "max")])


def approx_quartiles(df: DataFrame, columns: list[str], accuracy: int = 10000) -> DataFrame:
    """Exact count and approximate quartiles per column (rank error ~ 1/accuracy).

    ``percentile_approx`` keeps a bounded sketch per column, so it suits
    tables too large to sort; each returned value is one of the column's values.
    """
    vals = long_values(df, columns)
    agg = vals.groupBy("column").agg(
        F.count(F.lit(1)).alias("count"),
        F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("qs"))
    out = _column_table(df, columns).join(agg, "column", "left")
    return out.select("column", F.coalesce("count", F.lit(0)).cast("long").alias("count"),
                      *[F.col("qs").getItem(i).cast("double").alias(n) for i, n in enumerate(("q25", "q50", "q75"))])


def describe_categorical(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per text or boolean column: count, distinct count, top value and its frequency.

    Ties for the top value go to the smallest value in byte order.
    """
    cols = columns or [f.name for f in df.schema.fields
                       if isinstance(f.dataType, (StringType, BooleanType))]
    vals = long_values(df, cols, value_type="string")
    per_value = vals.groupBy("column", "value").agg(F.count(F.lit(1)).alias("_c"))
    agg = per_value.groupBy("column").agg(
        F.sum("_c").alias("count"), F.count(F.lit(1)).alias("n_distinct"),
        F.min_by("value", F.struct(-F.col("_c"), F.col("value"))).alias("top"),
        F.max("_c").alias("freq"))
    out = _column_table(df, cols).join(agg, "column", "left")
    return out.select("column", F.coalesce("count", F.lit(0)).cast("long").alias("count"),
                      F.coalesce("n_distinct", F.lit(0)).cast("long").alias("n_distinct"),
                      "top", F.col("freq").cast("long").alias("freq"))


def distribution_values(tracks: DataFrame, audio_features: DataFrame) -> DataFrame:
    """(feature, value) rows: catalogue popularity and eight audio features."""
    pop = dedup_tracks(tracks, ["popularity"]).select(F.lit("popularity").alias("feature"),
                                      F.col("popularity").cast("double").alias("value"))
    audio = long_values(audio_features, DISTRIBUTION_AUDIO, name="feature")
    return pop.where(F.col("value").isNotNull()).unionByName(audio)


def _ranges(values: DataFrame) -> DataFrame:
    r = values.groupBy("feature").agg(F.min("value").alias("_min"), F.max("value").alias("_max"),
                                      F.count(F.lit(1)).alias("_n"), F.stddev_samp("value").alias("_s"))
    same = F.col("_min") == F.col("_max")
    return r.withColumns({"_lo": F.when(same, F.col("_min") - 0.5).otherwise(F.col("_min")),
                          "_hi": F.when(same, F.col("_max") + 0.5).otherwise(F.col("_max"))})


def histogram(values: DataFrame, bins: int = BINS) -> DataFrame:
    """Equal-width bins from min to max per feature, last bin closed; empty bins 0."""
    ranges = _ranges(values)
    width = (F.col("_hi") - F.col("_lo")) / bins
    # One row per feature: bounded by the number of features.
    binned = values.join(F.broadcast(ranges.select("feature", "_lo", "_hi")), "feature")
    idx = F.least(F.floor((F.col("value") - F.col("_lo")) / width) + 1, F.lit(bins)).cast("int")
    counts = binned.groupBy("feature", idx.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    grid = ranges.select("feature", "_lo", "_hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    out = grid.join(counts, ["feature", "bin"], "left")
    w = (F.col("_hi") - F.col("_lo")) / bins
    return out.select("feature", F.col("bin").cast("int").alias("bin"),
                      (F.col("_lo") + (F.col("bin") - 1) * w).alias("lo"),
                      (F.col("_lo") + F.col("bin") * w).alias("hi"),
                      F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def kde_curve(values: DataFrame, points: int = KDE_POINTS, bins: int = BINS) -> DataFrame:
    """Gaussian density on ``points`` evenly spaced x, scaled to histogram counts.

    Bandwidth ``s * n^(-1/5)`` (Scott's rule). Each distinct value adds to every
    point. The points are sums of one aggregate, ``KDE_SUMS`` to a row, so a
    value becomes a few rows and a partition ships a few rows per feature.
    """
    ranges = _ranges(values).where((F.col("_n") >= 2) & (F.col("_s") > 0))
    ranges = ranges.select("feature", "_min", ((F.col("_max") - F.col("_min")) / (points - 1)).alias("_step"),
                           ((F.col("_max") - F.col("_min")) / bins).alias("_bw"),
                           (F.col("_s") * F.pow(F.col("_n").cast("double"), -0.2)).alias("_h"))
    counts = values.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("_c"))
    # One row per feature: bounded by the number of features.
    joined = spread(counts).join(F.broadcast(ranges), "feature")
    start = F.explode(F.sequence(F.lit(0), F.lit(points - 1), F.lit(KDE_SUMS))).alias("_start")
    # Distance from the first point of the row, and between points, in bandwidths.
    scaled = (joined.select("feature", "_c", "_min", "_step", "_h", "value", start)
              .select("feature", "_start", "_c", (F.col("_step") / F.col("_h")).alias("_dz"),
                      ((F.col("_min") + F.col("_start") * F.col("_step") - F.col("value")) / F.col("_h")).alias("_z")))
    density = lambda i: F.sum(F.col("_c") * F.exp(-0.5 * (F.col("_z") + i * F.col("_dz")) * (F.col("_z") + i * F.col("_dz"))))
    summed = scaled.groupBy("feature", "_start").agg(*(density(i).alias(f"_{i}") for i in range(KDE_SUMS)))
    each = summed.select("feature", "_start", F.posexplode(F.array(*(f"_{i}" for i in range(KDE_SUMS)))).alias("_i", "_d"))
    point = F.col("_start") + F.col("_i")
    return each.join(F.broadcast(ranges), "feature").where(point < points).select(
        "feature", point.cast("int").alias("point"), (F.col("_min") + point * F.col("_step")).alias("x"),
        (F.col("_d") * F.col("_bw") / (F.col("_h") * math.sqrt(2 * math.pi))).alias("y"))


def correlation_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson r for every ordered pair of columns, as ``correlations`` without the row counts."""
    return correlations(df, columns).drop("n")


def correlations(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson r and the number of rows for every ordered pair (self included) on pairwise-complete rows.

    Booleans count as 1 and 0; columns that ``df`` lacks are left out. Null with fewer than two complete rows or zero variance. Each row is
    expanded into its column pairs inside the scan stage and the moments
    are aggregated per pair with fixed-size partial buffers, so only one row
    per pair and partition is shuffled.
    """
    columns = [c for c in columns if c in df.columns]
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i:]]
    expanded = df.select(F.explode(F.array(*[
        F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                 F.col(a).cast("double").alias("x"), F.col(b).cast("double").alias("y"))
        for a, b in pairs])).alias("p")).select("p.*")
    complete = expanded.where(F.col("x").isNotNull() & F.col("y").isNotNull())
    r = F.try_divide(F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y"))
    stats = complete.groupBy("col_a", "col_b").agg(
        F.count(F.lit(1)).alias("n"), F.when(r.isNotNull(), F.greatest(F.least(r, F.lit(1.0)), F.lit(-1.0))).alias("r"))
    names = df.sparkSession.createDataFrame(pairs, "col_a string, col_b string")
    half = names.join(stats, ["col_a", "col_b"], "left")
    mirrored = half.where(F.col("col_a") != F.col("col_b")).select(
        F.col("col_b").alias("col_a"), F.col("col_a").alias("col_b"), "n", "r")
    return half.unionByName(mirrored).select("col_a", "col_b", F.coalesce("n", F.lit(0)).alias("n"), F.col("r").cast("double").alias("r"))


def approx_distinct_listeners(listens: DataFrame, rsd: float = 0.01, exact_plays: int = 10_000, exact_below: int = 150) -> DataFrame:
    """Distinct listeners per track, approximate only where many listeners made many plays.

    Tracks with more than ``exact_plays`` plays, which are few, carry a
    HyperLogLog++ sketch of relative error ``rsd``. The others, and those that
    it puts below ``exact_below``, are counted exactly. ``plays`` counts every row.
    """
    heard = listens.where(F.col("track_id").isNotNull()).select("track_id", "user_id")
    plays = heard.groupBy("track_id").agg(F.count(F.lit(1)).alias("plays"))
    often = plays.where(F.col("plays") > exact_plays).select("track_id")
    sketched = (heard.join(often, "track_id", "left_semi").groupBy("track_id")
                .agg(F.approx_count_distinct("user_id", rsd).alias("listeners_est")).where(F.col("listeners_est") >= exact_below))
    exact = (heard.join(sketched.select("track_id"), "track_id", "left_anti").distinct()
             .groupBy("track_id").agg(F.count("user_id").alias("listeners_est")))
    return exact.unionByName(sketched).join(plays, "track_id").select("track_id", "listeners_est", "plays")


# Oracle SQL (DuckDB dialect).

_TRACK_COLUMNS = [("track_id", "string"), ("track_name", "string"), ("album_id", "string"),
                  ("album_name", "string"), ("album_release_date", "string"), ("artist_ids", "string"),
                  ("artist_names", "string"), ("duration_ms", "bigint"), ("popularity", "int"),
                  ("explicit", "boolean"), ("fetched_at", "timestamp")]

TABLE_INFO_SQL = " UNION ALL ".join(
    f"SELECT CAST({i + 1} AS INTEGER) AS position, '{c}' AS \"column\", '{t}' AS data_type, "
    f"count({c}) AS non_null, count(*) AS n_rows FROM tracks" for i, (c, t) in enumerate(_TRACK_COLUMNS))


def _unpivot(table: str, columns: list[str], cast: str, name: str = "column") -> str:
    casts = ", ".join(f"CAST({c} AS {cast}) AS {c}" for c in columns)
    return f'(UNPIVOT (SELECT {casts} FROM {table}) ON {", ".join(columns)} INTO NAME "{name}" VALUE value)'


def _names(columns: list[str], name: str = "column") -> str:
    return "(SELECT * FROM (VALUES " + ", ".join(f"('{c}')" for c in columns) + f') t("{name}"))'


DESCRIBE_NUMERIC_SQL = f"""
SELECT c."column", count(v.value) AS count, avg(v.value) AS mean, stddev_samp(v.value) AS std,
       min(v.value) AS min, quantile_cont(v.value, 0.25) AS p25, quantile_cont(v.value, 0.5) AS p50,
       quantile_cont(v.value, 0.75) AS p75, max(v.value) AS max
FROM {_names(AUDIO_NUMERIC)} c LEFT JOIN {_unpivot("audio_features", AUDIO_NUMERIC, "DOUBLE")} v USING ("column")
GROUP BY c."column"
"""

_TEXT_COLUMNS = ["track_id", "track_name", "album_id", "album_name", "album_release_date", "artist_ids",
                 "artist_names", "explicit"]

DESCRIBE_CATEGORICAL_SQL = f"""
WITH per AS (SELECT "column", value, count(*) AS c FROM {_unpivot("tracks", _TEXT_COLUMNS, "VARCHAR")} GROUP BY ALL),
agg AS (SELECT "column", sum(c) AS count, count(*) AS n_distinct, arg_min(value, (-c, value)) AS top, max(c) AS freq
        FROM per GROUP BY "column")
SELECT n."column", CAST(coalesce(a.count, 0) AS BIGINT) AS count, CAST(coalesce(a.n_distinct, 0) AS BIGINT) AS n_distinct,
       a.top, CAST(a.freq AS BIGINT) AS freq
FROM {_names(_TEXT_COLUMNS)} n LEFT JOIN agg a USING ("column")
"""

_DIST_VALUES = f"""
vals AS (SELECT 'popularity' AS feature, CAST(popularity AS DOUBLE) AS value FROM {FIRST_TRACKS} WHERE popularity IS NOT NULL
         UNION ALL SELECT feature, value FROM {_unpivot("audio_features", DISTRIBUTION_AUDIO, "DOUBLE", "feature")}),
rng AS (SELECT feature, min(value) AS mn, max(value) AS mx, count(*) AS n, stddev_samp(value) AS s,
               CASE WHEN min(value) = max(value) THEN min(value) - 0.5 ELSE min(value) END AS lo,
               CASE WHEN min(value) = max(value) THEN max(value) + 0.5 ELSE max(value) END AS hi
        FROM vals GROUP BY feature)"""

HISTOGRAM_SQL = f"""WITH {_DIST_VALUES},
cnt AS (SELECT v.feature, CAST(least(floor((v.value - r.lo) / ((r.hi - r.lo) / 20)) + 1, 20) AS INTEGER) AS bin, count(*) AS n
        FROM vals v JOIN rng r USING (feature) GROUP BY ALL)
SELECT r.feature, CAST(b.bin AS INTEGER) AS bin, r.lo + (b.bin - 1) * ((r.hi - r.lo) / 20) AS lo,
       r.lo + b.bin * ((r.hi - r.lo) / 20) AS hi, CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM rng r, range(1, 21) b(bin) LEFT JOIN cnt c ON c.feature = r.feature AND c.bin = b.bin
"""

KDE_CURVE_SQL = f"""WITH {_DIST_VALUES},
ok AS (SELECT *, s * pow(CAST(n AS DOUBLE), -0.2) AS h FROM rng WHERE n >= 2 AND s > 0),
grid AS (SELECT feature, p AS point, mn + p * (mx - mn) / 199 AS x, (mx - mn) / 20 AS bw, h FROM ok, range(0, 200) g(p))
SELECT g.feature, CAST(g.point AS INTEGER) AS point, g.x,
       g.bw * sum(exp(-0.5 * ((g.x - v.value) / g.h) * ((g.x - v.value) / g.h)) / (g.h * sqrt(2 * pi()))) AS y
FROM grid g JOIN vals v USING (feature) GROUP BY g.feature, g.point, g.x, g.bw
"""


def _corr_sql(columns: list[str]) -> str:
    parts = []
    for a in columns:
        for b in columns:
            x = f"CASE WHEN {a} IS NOT NULL AND {b} IS NOT NULL THEN CAST({a} AS DOUBLE) END"
            y = f"CASE WHEN {a} IS NOT NULL AND {b} IS NOT NULL THEN CAST({b} AS DOUBLE) END"
            parts.append(f"SELECT '{a}' AS col_a, '{b}' AS col_b, covar_pop({x}, {y}) / "
                         f"nullif(stddev_pop({x}) * stddev_pop({y}), 0) AS r FROM audio_features")
    return " UNION ALL ".join(parts)


CORRELATION_MATRIX_SQL = _corr_sql(AUDIO_NUMERIC)

TRACK_TABLE_NUMERIC = ["duration_ms", "popularity", "explicit", *AUDIO_NUMERIC]
_TRACK_TABLE = f"(SELECT {', '.join(f'CAST({c} AS DOUBLE) AS {c}' for c in TRACK_TABLE_NUMERIC)} FROM {FIRST_TRACKS} LEFT JOIN audio_features USING (track_id))"
CORRELATE_TRACK_TABLE_SQL = " UNION ALL ".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, count(*) AS n, CASE WHEN count(DISTINCT {a}) > 1 AND count(DISTINCT {b}) > 1 THEN corr({a}, {b}) END AS r "
    f"FROM {_TRACK_TABLE} WHERE {a} IS NOT NULL AND {b} IS NOT NULL" for a in TRACK_TABLE_NUMERIC for b in TRACK_TABLE_NUMERIC)
