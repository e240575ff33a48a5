"""Exact ordered ranks and running sums without a single-partition window.

A window ordered over a whole table (or over one of a few groups, such as a
class label or a model) runs in one task. Instead the rows are cut into
ordered *chunks*; each chunk is ranked by its own window, and the small table
of chunk totals gives every chunk its offset. Two ways to make chunks:

* ``hash_chunk`` -- when the order key is itself a uniform hash, its leading
  bits are a deterministic, balanced, order-preserving chunk number.
* range partitioning -- for any other order (scores), rows are range
  partitioned and the partition number is the chunk. The partitioned rows are
  checkpointed so that both uses of the chunk number see the same rows even
  if a stage is recomputed after an executor loss.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from listenlab.session import checkpoint_dir

CHUNK = "_chunk"


def seeded_hash(seed: int, *keys: str) -> Column:
    """Hex MD5 of ``seed:key1:key2...``; null keys hash as empty text."""
    parts = [F.lit(str(seed))] + [F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys]
    return F.md5(F.concat_ws(":", *parts))


def hash_chunk(hex_hash: Column, bits: int = 16) -> Column:
    """Leading ``bits`` (a multiple of 4) of a hex hash as an integer chunk."""
    digits = bits // 4
    return F.conv(F.substring(hex_hash, 1, digits), 16, 10).cast("long")


def rank_in_order(df: DataFrame, group_cols: list[str], order_cols: list[str],
                  weight_col: str | None = None, chunk: Column | None = None,
                  num_chunks: int | None = None) -> DataFrame:
    """Add exact 1-based ``_rank`` and running weight sums within each group.

    ``_cum_before`` is the sum of ``weight_col`` over the rows strictly before
    a row in the order (row counts when no weight is given) and ``_cum`` the
    same including the row. The order must be total within a group.
    """
    spark = df.sparkSession
    weight = F.col(weight_col) if weight_col else F.lit(1)
    if chunk is not None:
        chunked = df.withColumn(CHUNK, chunk)
    else:
        parts = num_chunks or int(spark.conf.get("spark.sql.shuffle.partitions"))
        chunked = (df.repartitionByRange(parts, *group_cols, *order_cols)
                   .withColumn(CHUNK, F.spark_partition_id().cast("long")))
        checkpoint_dir(spark)
        chunked = chunked.checkpoint(eager=True)
    chunked = chunked.withColumn("_w", weight.cast("long") if weight_col is None else weight)

    local = Window.partitionBy(*group_cols, CHUNK).orderBy(*order_cols)
    running = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (chunked
              .withColumn("_local_rank", F.row_number().over(local))
              .withColumn("_local_cum", F.sum("_w").over(running)))

    totals = chunked.groupBy(*group_cols, CHUNK).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("_w").alias("_s"))
    before = (Window.partitionBy(*group_cols).orderBy(CHUNK)
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(
        *group_cols, CHUNK,
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_n_off"),
        F.coalesce(F.sum("_s").over(before), F.lit(0)).alias("_s_off"))

    out = ranked.join(offsets, [*group_cols, CHUNK], "inner")
    return (out
            .withColumn("_rank", (F.col("_local_rank") + F.col("_n_off")).cast("long"))
            .withColumn("_cum", F.col("_local_cum") + F.col("_s_off"))
            .withColumn("_cum_before", F.col("_cum") - F.col("_w"))
            .drop("_local_rank", "_local_cum", "_n_off", "_s_off", "_w", CHUNK))
