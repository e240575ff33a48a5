"""Mixing sources to target weights by fitting subset sums.

Sizes are words. Each source gets a share of all words by its weight, at most
``MOST_COPIES`` times its own size; what is above goes to the others by weight.
A source takes all its documents as often as its target allows. What remains is
filled from the counts of documents by exact length: every length gives its
share, and bounded-knapsack dynamic programming spends the rest. Which
documents of a length are taken follows from a seeded hash of their ids, so
reruns agree.

A null source is a source of its own. Null and empty texts have size 0 and are
never taken. Of repeated rows any may be taken, each counts for itself.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from listenlab.functions.ranking import hash_chunk, rank_in_order, seeded_hash
from listenlab.llm.common import WORD, saved

MOST_COPIES = 3
# Words left to the dynamic program, at least; the lengths' shares fill the rest.
KNAPSACK_WORDS = 20_000


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[float]) -> DataFrame:
    """Add ``target`` to one row per source with ``source_key`` and ``source_size``.

    Weights repeat over the sources by key. With a common level L the target is
    the smaller of weight * L and the cap; sources reach their cap in the order
    of cap over weight, which gives L without iterating.
    """
    cap = MOST_COPIES * F.col("source_size")
    every = Window.partitionBy(F.lit(0))
    by_key, by_cap = every.orderBy("source_key"), every.orderBy("reach", "source_key")
    weighted = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(by_key) - 1) % len(weights) + 1).cast("int")))
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    levels = (weighted.withColumn("reach", cap / F.col("weight"))
              .withColumn("open_words", F.sum("source_size").over(every) - F.coalesce(F.sum(cap).over(before), F.lit(0)))
              .withColumn("open_weight", F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
              .withColumn("level", F.col("open_words") / F.col("open_weight")))
    # The level is that of the first source whose cap is above it.
    level = F.min(F.when(F.col("level") <= F.col("reach"), F.struct("reach", "level"))).over(every)["level"]
    return levels.withColumn("target", F.least(cap.cast("double"), F.col("weight") * level)).select(*sizes.columns, "target")


def fit_counts(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their words come nearest to ``budget`` from below."""
    total = int((lengths * counts).sum())
    taken = np.zeros(len(lengths), np.int64)
    if budget <= 0 or not total:
        return taken
    spread = max(0, budget - KNAPSACK_WORDS) / total
    taken = np.floor(counts * spread).astype(np.int64)
    left = budget - int((lengths * taken).sum())
    order = np.argsort(-lengths, kind="stable")
    for i in order:
        more = min(int(counts[i] - taken[i]), max(0, left - KNAPSACK_WORDS) // int(lengths[i]))
        taken[i] += more
        left -= more * int(lengths[i])
    # Bits of ``sums`` are the word totals that the steps so far can reach.
    sums, steps = 1, []
    for i in order:
        spare, group = int(counts[i] - taken[i]), 1
        while spare and lengths[i] <= left and not sums >> left & 1:
            group = min(group, spare)
            steps.append((i, group, sums))
            sums |= sums << int(lengths[i]) * group & (1 << left + 1) - 1
            spare, group = spare - group, group * 2
    best = sums.bit_length() - 1
    for i, group, earlier in reversed(steps):
        if not earlier >> best & 1:
            taken[i] += group
            best -= int(lengths[i]) * group
    return taken


def _fit_source(histogram: pd.DataFrame) -> pd.DataFrame:
    """Copies of all documents and extra documents by length for one source."""
    whole, target = int(histogram["source_size"].iloc[0]), float(histogram["target"].iloc[0])
    copies = min(MOST_COPIES, int(target // whole)) if whole else 0
    budget = 0 if copies == MOST_COPIES else round(target - copies * whole)
    extra = fit_counts(histogram["size"].to_numpy(), histogram["docs"].to_numpy(), budget)
    return histogram[["source_key", "size"]].assign(copies=copies, extra=extra)


def mix(docs: DataFrame, weights: list[float], key: str = "doc_id", source: str = "source", text: str = "text", seed: int = 7,
        also: Sequence[str] = ()) -> DataFrame:
    """Return ``key``, size, source_size, target, ``copies``, how often the mix holds the document, and the columns ``also``."""
    source_key = F.when(F.col(source).isNull(), "1").otherwise(F.concat(F.lit("0"), F.col(source).cast("string")))
    sized = saved(docs.select(F.col(key).alias("key"), source_key.alias("source_key"), word_count(text).alias("size"), *also))
    histogram = saved(sized.groupBy("source_key", "size").agg(F.count(F.lit(1)).alias("docs")))
    sources = histogram.groupBy("source_key").agg(F.sum(F.col("size") * F.col("docs")).alias("source_size"))
    targets = saved(source_targets(sources, weights))
    plan = (histogram.where("size > 0").join(targets, "source_key").groupBy("source_key")
            .applyInPandas(_fit_source, "source_key string, size long, copies long, extra long"))
    order = seeded_hash(seed, "key")
    ranked = rank_in_order(sized.withColumn("order", order), ["source_key", "size"], ["order"], chunk=hash_chunk(F.col("order"), 8))
    copies = F.coalesce(F.col("copies") + (F.col("_rank") <= F.col("extra")).cast("long"), F.lit(0))
    return (ranked.join(targets, "source_key").join(saved(plan), ["source_key", "size"], "left")
            .select(F.col("key").alias(key), "size", "source_size", "target", copies.alias("copies"), *also))
