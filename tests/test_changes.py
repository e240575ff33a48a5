"""Tables that grow by changes: merging, replays, compaction and its failures; all rows are invented."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from listenlab.sources.changes import ChangeTable
from listenlab.sources.versions import versions


def highest(rows):
    return rows.groupBy("id", "part").agg(F.max("n").alias("n"))


def batch(spark, *rows):
    return spark.createDataFrame([(i, i % 3, n) for i, n in rows], "id long, part int, n int")


def content(table, spark, where=None):
    return sorted((r["id"], r["n"]) for r in table.read(spark, where).collect())


def test_changes_merge_and_compact_on_their_own(spark, tmp_path):
    table = ChangeTable(f"{tmp_path}/t", "part", highest, max_changes=3)
    assert table.read(spark) is None and table.append(batch(spark)) is None and table.read(spark) is None
    assert table.append(batch(spark, (1, 5), (2, 1))).count() == 2
    assert versions(spark, f"{table.path}/compacted") == []
    before = table.read(spark)
    table.append(batch(spark, (1, 4), (4, 2)))
    assert len(versions(spark, f"{table.path}/compacted")) == 1
    assert content(table, spark) == [(1, 5), (2, 1), (4, 2)] and before.count() == 2
    assert len(table.replaced(spark)) == 3

    for _ in range(2):  # a batch written twice counts once
        table.append(batch(spark, (2, 7), (3, 1)))
    assert content(table, spark) == [(1, 5), (2, 7), (3, 1), (4, 2)]
    assert content(table, spark, F.col("part") == 1) == [(1, 5), (4, 2)]
    table.compact(spark)
    table.compact(spark)
    assert len(versions(spark, f"{table.path}/compacted")) == 2
    assert content(table, spark) == [(1, 5), (2, 7), (3, 1), (4, 2)]
    # The first compacted version still holds the partition that has not changed since.
    assert len(table.replaced(spark)) == 5 and not any("compacted" in folder for folder in table.replaced(spark))
    table.append(batch(spark, (1, 9)))
    table.compact(spark)
    assert sum("compacted" in folder for folder in table.replaced(spark)) == 1


def test_a_failed_compaction_changes_nothing(spark, tmp_path):
    def failing(rows):
        return highest(rows).withColumn("n", F.when(F.col("id") == 2, F.raise_error(F.lit("stopped"))).otherwise(F.col("n")).cast("int"))

    table, broken = (ChangeTable(f"{tmp_path}/t", "part", merge) for merge in (highest, failing))
    table.append(batch(spark, (1, 5), (2, 1), (2, 3)))
    with pytest.raises(Exception, match="stopped"):
        broken.compact(spark)
    assert content(table, spark) == [(1, 5), (2, 3)]
    table.compact(spark)
    assert content(table, spark) == [(1, 5), (2, 3)] and len(versions(spark, f"{table.path}/compacted")) == 1
