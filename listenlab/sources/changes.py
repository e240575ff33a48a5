"""Tables that grow by changes, so that a small batch never rewrites what it touches.

A batch is written as it is, as one more version under ``changes``. Readers merge
the changes with the compacted rows. The merge keeps, for example, the latest row
of each key: its result depends neither on the order of rows nor on rows that
come twice, so a restarted stream can write its last batch again.

Compaction writes the merged rows of those partitions that changed. The new
version is named after the last change in it, and from then on readers leave out
changes up to that name. If it fails halfway, they go on as before. One writer at
a time appends and compacts; readers need not wait for it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from listenlab.sources.upsert import read_if_exists
from listenlab.sources.versions import PREFIX, folders, versions, write_version


def _name(folder: str) -> str:
    return folder.rsplit(PREFIX, 1)[1]


@dataclass(frozen=True)
class ChangeTable:
    """``merge`` reduces rows to those to keep; rows that it compares must share a value of ``partition_by``, never null."""

    path: str
    partition_by: str
    merge: Callable[[DataFrame], DataFrame]
    max_changes: int = 16

    def append(self, batch: DataFrame) -> DataFrame | None:
        """Add a batch and return its rows as written, or None if it has none.

        Compacts once ``max_changes`` have come together, so readers never merge more than that.
        """
        spark = batch.sparkSession
        written = self._changes(spark, [write_version(batch, f"{self.path}/changes", partition_by=self.partition_by)])
        if len(self._pending(spark)) >= self.max_changes:
            self.compact(spark)
        return written

    def read(self, spark: SparkSession, where: Column | None = None) -> DataFrame | None:
        """The merged rows, or None if nothing was ever written. ``where`` may only test the partition column."""
        # Changes first: if a compaction ends in between, they are merged twice rather than missed.
        changes = self._changes(spark, self._pending(spark))
        compacted = read_if_exists(spark, f"{self.path}/compacted")
        parts = [rows if where is None else rows.where(where) for rows in (compacted, changes) if rows is not None]
        if not parts:
            return None
        return parts[0] if changes is None else self.merge(reduce(DataFrame.unionByName, parts))

    def compact(self, spark: SparkSession) -> None:
        """Merge all changes into the partitions they touch, in files of even size."""
        pending = self._pending(spark)
        changes = self._changes(spark, pending)
        if changes is not None:
            touched = [r[0] for r in changes.select(self.partition_by).distinct().collect()]  # partition values only
            rows = self.read(spark, F.col(self.partition_by).isin(touched)).hint("rebalance", self.partition_by)
            write_version(rows, f"{self.path}/compacted", partition_by=self.partition_by, name=_name(pending[-1]))

    def replaced(self, spark: SparkSession) -> list[str]:
        """Folders that no new reader opens. They can be deleted once all readers that started earlier are done."""
        compacted = versions(spark, f"{self.path}/compacted")
        latest = {part: version for version in compacted for part in folders(spark, version) if "=" in part}
        pending = self._pending(spark)
        return ([c for c in versions(spark, f"{self.path}/changes") if c not in pending]
                + [version for version in compacted[:-1] if version not in latest.values()])

    def _pending(self, spark: SparkSession) -> list[str]:
        done = [_name(version) for version in versions(spark, f"{self.path}/compacted")]
        return [c for c in versions(spark, f"{self.path}/changes") if not done or _name(c) > done[-1]]

    def _changes(self, spark: SparkSession, changes: list[str]) -> DataFrame | None:
        filled = [c for c in changes if any("=" in part for part in folders(spark, c))]
        return spark.read.option("basePath", f"{self.path}/changes").parquet(*filled).drop("version") if filled else None
