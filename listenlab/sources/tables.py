"""Reading and writing the project's tables.

Tables are Parquet by default (one folder or file per table under a base
directory). CSV is supported for exports that arrive as text: with declared
schemas for the raw exports and with inference for ad hoc profiling.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from listenlab.functions.columns import parse_instant
from listenlab.sources.versions import write_version

# Declared schemas of the raw CSV exports. Integer columns that a writer may
# have widened to floats because of missing values (``123.0``) are read as
# double and cast back in ``load_raw``.
RAW_CSV_SCHEMAS = {
    "tracks": (
        "track_id string, track_name string, album_id string, album_name string, "
        "album_release_date string, artist_ids string, artist_names string, "
        "duration_ms double, popularity double, explicit boolean, fetched_at timestamp"
    ),
    "artists": (
        "artist_id string, artist_name string, genres string, followers double, "
        "popularity_artist double, fetched_at timestamp"
    ),
    "listens": (
        "user_id string, played_at string, track_id string, artist_ids string, context_type string"
    ),
}

_INTEGER_COLUMNS = {
    "tracks": {"duration_ms": "bigint", "popularity": "int"},
    "artists": {"followers": "bigint", "popularity_artist": "int"},
}


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir`` (``name.parquet``)."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one Parquet table; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(base_dir, name))


def load_raw(spark: SparkSession, raw_dir: str, fmt: str = "csv", strict: bool = False) -> dict[str, DataFrame]:
    """Read the raw tracks, artists and listens exports.

    CSV exports are a file or a folder of files. They carry a header, double
    their quotes and may hold line breaks inside quoted fields. An empty field is
    null; other text stays as it is. Tracks and artists get a column ``record``,
    their place in the export, which tells the first of several records. A
    ``played_at`` that is no timestamp becomes null and the row stays, or fails
    the query if ``strict``. A missing export is an error.
    """
    out = {}
    for name, schema in RAW_CSV_SCHEMAS.items():
        if fmt == "parquet":
            out[name] = read_table(spark, raw_dir, name)
            continue
        df = (spark.read.schema(schema)
              .option("header", True).option("escape", '"').option("multiLine", True).option("lineSep", "\n")
              .option("mode", "PERMISSIVE")
              .csv(os.path.join(raw_dir, f"{name}.csv")))
        # Files with line breaks in fields are read whole, so rows are numbered in the order of their file.
        record = F.struct(F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("at"))
        df = df.select(*(F.nullif(c, F.lit("")).alias(c) if kind == "string" else F.col(c) for c, kind in df.dtypes),
                       *([] if name == "listens" else [record.alias("record")]))
        for column, kind in _INTEGER_COLUMNS.get(name, {}).items():
            df = df.withColumn(column, F.col(column).cast(kind))
        if name == "listens":
            df = df.withColumn("played_at", parse_instant("played_at", strict))
        out[name] = df
    return out


def load_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read any headered CSV with inferred column types (for profiling)."""
    return (spark.read.option("header", True).option("escape", '"')
            .option("multiLine", True).option("inferSchema", True).csv(path))


def write_table(df: DataFrame, path: str, fmt: str = "parquet", skip_if_empty: bool = False) -> str | None:
    """Write ``df`` as the new version of the table at ``path``; returns the version's folder.

    ``skip_if_empty`` leaves an empty result unwritten (the collect stage does
    not land an empty play table).
    """
    if skip_if_empty and df.isEmpty():
        return None
    return write_version(df, path, fmt)


def profile_long(profile: DataFrame) -> DataFrame:
    """One-row profile (one column per metric) as ``(metric, value)`` rows."""
    cols = profile.columns
    return profile.select(*[F.col(c).cast("double").alias(c) for c in cols]).unpivot(
        [], cols, "metric", "value")
