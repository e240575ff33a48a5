"""Idempotent upserts into partitioned Parquet tables.

A batch of rows is merged into the partitions of a table that it touches: the
existing rows of those partitions and the batch are combined by a caller-given
reduction (for example "latest row per key") and written as a new version that
holds just those partitions. A partition's rows are those of the latest version
that has it, so a crash halfway loses nothing, and re-applying the same batch
gives the same table: a restarted stream can replay its last micro-batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from listenlab.sources.versions import folders, versions, write_version


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The current rows of an upserted table, or None if nothing was ever written."""
    latest = {part: f"{version}/{part}" for version in versions(spark, path) for part in folders(spark, version) if "=" in part}
    return spark.read.option("basePath", path).parquet(*latest.values()).drop("version") if latest else None


def upsert_partitions(batch: DataFrame, path: str, partition_col: str,
                      combine: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Merge ``batch`` into the table at ``path`` partition by partition.

    ``batch`` must carry ``partition_col``; ``combine`` receives existing and
    new rows of the touched partitions together and returns the rows to keep
    (with the same columns). Without ``combine`` the batch replaces the
    touched partitions.
    """
    spark = batch.sparkSession
    batch = batch.persist()  # read for its partitions and again for its rows
    try:
        touched = [r[0] for r in batch.select(partition_col).distinct().collect()]  # partition values only
        if not touched:
            return
        existing = read_if_exists(spark, path) if combine is not None else None
        rows = batch
        if existing is not None:
            rows = existing.where(F.col(partition_col).isin(touched)).select(*batch.columns).unionByName(batch)
        merged = (combine(rows) if combine is not None else rows).select(*batch.columns)
        write_version(merged, path, partition_by=partition_col)
    finally:
        batch.unpersist()
