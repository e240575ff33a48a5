"""How filters of a corpus interact: what each one removes in every order of applying them.

A row fails some of the filters; the set of them is its mask. For every mask a
long integer is made whose 64-bit fields say what happens to such a row at each
step of each order. Multiplied by the number of rows and summed, the fields
become counts: one sum for each part of the corpus gives every order at once.
Fields cannot overflow into their neighbours below 2**64 rows.

Rows are counted by part and mask first, so the long integers are only made for
those few groups.
"""

from __future__ import annotations

from functools import cache
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from listenlab.llm.common import WORD, saved

# What can happen to a row at one step.
OUTCOMES = ["kept", "removed", "redundant", "unique_fails"]
FIELD = 8  # bytes

TEXT_FILTERS = "ABCD"
COPY_FILTER = "E"


def text_failures(text: str | Column = "text") -> list[Column]:
    """Failures of a text by itself: few words, few distinct words, many capitals, signs of markup or code."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    words = F.regexp_extract_all(text, F.lit(f"({WORD})"), F.lit(1))
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    return [F.size(words) < 200, 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
            100 * capitals > 2 * F.length(text), text.rlike("[#$%&*|]")]


@cache
def packed_steps(filters: str) -> tuple[list[str], list[int]]:
    """All orders of the filters, and for each mask the packed outcomes of all their steps."""
    orders = ["".join(order) for order in permutations(filters)]
    packed = []
    for mask in range(1 << len(filters)):
        fields = np.zeros((len(orders), len(filters), len(OUTCOMES)), "<u8")
        for steps, order in zip(fields, orders):
            present = True
            for step, letter in zip(steps, order):
                own = 1 << filters.index(letter)
                fails = bool(mask & own)
                step[:] = present and not fails, present and fails, not present and fails, mask == own
                present = present and not fails
        packed.append(int.from_bytes(fields.tobytes(), "little"))
    return orders, packed


def interactions(counts: DataFrame, filters: str) -> DataFrame:
    """Outcomes of every step of every order, for each part.

    ``counts`` has ``part``, ``mask`` (bit i: fails the i-th filter), ``good``,
    ``toxic`` and ``n``, the number of such rows.
    """
    def run(group: pd.DataFrame) -> pd.DataFrame:
        orders, packed = packed_steps(filters)
        shape = (len(orders), len(filters), len(OUTCOMES))

        def total(rows: pd.DataFrame) -> np.ndarray:
            whole = sum(int(n) * packed[mask] for mask, n in zip(rows["mask"], rows["n"]))
            return np.frombuffer(whole.to_bytes(FIELD * int(np.prod(shape)), "little"), "<u8").reshape(shape).astype(np.int64)

        every, removed = total(group), OUTCOMES.index("removed")
        out = pd.DataFrame(every.reshape(-1, len(OUTCOMES)), columns=OUTCOMES)
        out.insert(0, "part", group["part"].iloc[0])
        out.insert(1, "filter_order", np.repeat(orders, len(filters)))
        out.insert(2, "step", np.tile(np.arange(1, len(filters) + 1, dtype=np.int32), len(orders)))
        out["good_lost"] = total(group[group["good"]])[:, :, removed].ravel()
        out["toxic_lost"] = total(group[group["toxic"]])[:, :, removed].ravel()
        letter = np.array([list(order) for order in orders]).ravel()
        out["shapley"] = out["removed"].groupby(letter).transform("sum")
        return out

    columns = ", ".join(f"{name} long" for name in [*OUTCOMES, "good_lost", "toxic_lost", "shapley"])
    return counts.groupBy("part").applyInPandas(run, f"part string, filter_order string, step int, {columns}")


def count_failures(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", part: str = "source") -> DataFrame:
    """Number of documents by part, mask of failed filters, and whether they are labelled good or toxic.

    Beside the text's own failures, a document fails as a copy when one of a
    lower key has the same text. Of rows that share the lowest key, one is the
    original. Null keys come last; null texts and parts count as empty. A key
    with several labels counts as good or toxic if one of them says so. An empty
    table gives no rows.
    """
    mask = sum((F.when(failure, 1 << i).otherwise(0) for i, failure in enumerate(text_failures(text))), F.lit(0))
    rows = docs.select(F.col(key).alias("key"), F.coalesce(part, F.lit("")).alias("part"), mask.alias("mask"),
                       F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256)).alias("digest"))
    marks = labels.groupBy(F.col(key).alias("key")).agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    facts = ["part", "mask", *(F.coalesce(name, F.lit(False)).alias(name) for name in ("good", "toxic"))]
    rows = saved(rows.join(marks, "key", "left").select("key", "digest", *facts))

    # Count every document as a copy, then move the original of each text back. No text's copies ever meet in one place.
    facts = ["part", "mask", "good", "toxic"]
    copy = F.col("mask").bitwiseOR(1 << len(TEXT_FILTERS)).alias("mask")
    originals = (rows.groupBy("digest").agg(F.min_by(F.struct(*facts), F.struct(F.col("key").isNull(), "key")).alias("first"))
                 .groupBy("first").count().select("first.*", "count"))
    moved = originals.select("part", F.explode(F.array(F.struct("mask", F.col("count").alias("n")), F.struct(copy, (-F.col("count")).alias("n")))).alias("m"), "good", "toxic")
    every = rows.groupBy(*facts).count().select("part", copy, "good", "toxic", F.col("count").alias("n"))
    return (every.unionByName(moved.select("part", "m.*", "good", "toxic"))
            .groupBy(*facts).agg(F.sum("n").alias("n")).where("n > 0"))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Outcomes of all orders of the text filters and the copy filter for each source; cases as in ``count_failures``."""
    return interactions(count_failures(docs, labels), TEXT_FILTERS + COPY_FILTER)
