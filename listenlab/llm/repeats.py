"""Removal of long passages that occur more than once in a corpus.

Every byte covered by a ``LENGTH``-byte string that also starts anywhere else is
removed. Each such string holds an anchor, its 32-byte piece of lowest hash,
which depends on the string alone. Strings with one anchor are neighbours and
form a run, so equal strings lie in runs with equal anchors, at equal places:

1. runs are counted by anchor and content, so copies cost one row each;
2. a run whose whole content occurs again is repeated as it is;
3. other runs whose anchor occurs again, at the ends of shared passages, are cut
   into groups of neighbouring strings. A group whose bytes all occur again is
   repeated as it is; one that shares only the bytes common to its strings is
   compared string by string.

All steps are counts and joins by hash, spread over tasks. Texts are UTF-8
bytes; a null or short text has no run. Ids must be unique; a row without one
keeps its text, and counts as an occurrence only of runs that it shares whole.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from listenlab.llm.common import map_batches, saved

LENGTH = 200
ANCHOR = 32
# Strings of a run hold their anchor at most REACH bytes after their start.
REACH = LENGTH - ANCHOR
# Neighbouring strings that are compared together.
GROUP = 13
SLICE = 1 << 22
PLACE = np.uint64((1 << 23) - 1)
BASE = 0x9E3779B97F4A7C15
VALUES = np.random.default_rng(11).integers(1, 1 << 63, 256, np.uint64)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


@lru_cache(maxsize=8)
def _powers(base: int, bits: int) -> np.ndarray:
    """The first 2 ** ``bits`` powers; texts of similar length share them."""
    factors = np.full(1 << bits, base % 2**64, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


class Hashes:
    """Hash of any part of a byte string, from sums over its beginning."""

    def __init__(self, raw: np.ndarray):
        bits = max(16, len(raw).bit_length())
        self.back = _powers(pow(BASE, -1, 2**64), bits)
        self.sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum(VALUES[raw] * _powers(BASE, bits)[:len(raw)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mix((self.sums[end] - self.sums[start]) * self.back[start])


def find_runs(raw: np.ndarray) -> dict[str, np.ndarray]:
    """Anchor hash, first start, number of starts and content hash of each run."""
    found, offset, last = [], 0, len(raw) - LENGTH
    while offset <= last:
        part = raw[offset:offset + SLICE + LENGTH - 1]
        hashes, places = Hashes(part), np.arange(len(part) - ANCHOR + 1)
        pieces = hashes.of(places, places + ANCHOR)
        lowest, width = pieces & ~PLACE | places.astype(np.uint64), 1
        while 2 * width <= LENGTH - ANCHOR + 1:
            lowest, width = np.minimum(lowest[:-width], lowest[width:]), 2 * width
        rest = LENGTH - ANCHOR + 1 - width
        lowest = np.minimum(lowest[:len(lowest) - rest], lowest[rest:])
        place = (lowest & PLACE).astype(np.int64)
        start = np.flatnonzero(np.diff(place, prepend=-1))
        count = np.diff(start, append=len(place))
        following = offset + len(place)
        if following <= last:  # The next slice may continue the last run, so it starts there.
            following, start, count = offset + start[-1], start[:-1], count[:-1]
        content = hashes.of(start, start + count + LENGTH - 1) ^ _mix((place[start] - start).astype(np.uint64))
        found.append((pieces[place[start]], place[start] + offset, start + offset, count, content))
        offset = following
    anchor, place, start, count, content = map(np.concatenate, zip(*found)) if found else [np.zeros(0, np.int64)] * 5
    return {"anchor": anchor.view(np.int64), "place": place, "start": start, "count": count, "content": content.view(np.int64)}


def _raw(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode(), np.uint8)


def _runs(docs: DataFrame, kind: str) -> DataFrame:
    def run(batch: pa.RecordBatch):
        for key, text in zip(batch.column("key"), batch.column("text")):
            found = find_runs(_raw(text.as_py()))
            if len(found["start"]):
                yield {"key": pa.array([key.as_py()] * len(found["start"]), key.type), **found}

    return map_batches(docs, run, f"key {kind}, anchor long, place long, start long, count long, content long")


def _surroundings(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The bytes around the anchor of each wanted run, ``before`` of them ahead of it.

    ``wanted`` has key, place, start, count and alone. The strings of a run start
    ``nearest`` to ``farthest`` bytes before the anchor.
    """
    kind = docs.schema["key"].dataType.simpleString()
    runs = wanted.groupBy("key").agg(F.collect_list(F.struct("place", "start", "count", "alone")).alias("runs"))

    def run(batch: pa.RecordBatch):
        for key, text, runs in zip(batch.column("key"), batch.column("text"), batch.column("runs").to_pylist()):
            raw = (text.as_py() or "").encode()
            place, start, count, alone = (np.array([r[name] for r in runs]) for name in ("place", "start", "count", "alone"))
            yield {"key": pa.array([key.as_py()] * len(runs), key.type), "place": place, "alone": alone,
                   "nearest": place - start - count + 1, "farthest": place - start, "before": np.minimum(place, REACH),
                   "bytes": pa.array([raw[max(0, p - REACH):p + LENGTH] for p in place.tolist()], pa.binary())}

    columns = "place long, alone boolean, nearest long, farthest long, before long, bytes binary"
    return map_batches(docs.join(runs, "key"), run, f"key {kind}, {columns}")


def _part(distance: Column, length: int) -> Column:
    """Hash of the ``length`` bytes that start ``distance`` before the anchor."""
    start = (F.col("before") - distance + 1).cast("int")
    return F.xxhash64(F.substring("bytes", start, F.lit(length)), distance)


def _ends(around: DataFrame) -> DataFrame:
    """(key, start, count) of the repeated strings in runs that are not repeated as a whole."""
    first, last = F.col("group") * GROUP, F.col("group") * GROUP + GROUP - 1
    inside = (F.col("before") >= last) & (F.length("bytes") >= F.col("before") - first + LENGTH)
    groups = around.withColumn("group", F.explode(F.sequence(F.floor(F.col("nearest") / GROUP), F.floor(F.col("farthest") / GROUP)))).select(
        "key", "place", "group", "alone", _part(first, LENGTH - GROUP + 1).alias("common"),
        F.when(inside, _part(last, LENGTH + GROUP - 1)).otherwise(F.xxhash64("key", "place", "group")).alias("all"))
    kinds = saved(groups.groupBy("common", "all").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("key", "place", "group", "alone")).alias("first")))
    whole = groups.where("alone").join(kinds.where("copies > 1").select("common", "all"), ["common", "all"])

    mixed = kinds.groupBy("common").agg(F.min("copies").alias("fewest"), F.count(F.lit(1)).alias("kinds")).where("fewest = 1 and kinds > 1")
    chosen = kinds.join(mixed.select("common"), "common").select(
        "first.key", "first.place", "first.group", (F.col("first.alone") & (F.col("copies") == 1)).alias("alone"))
    distance = F.explode(F.sequence(F.greatest("nearest", first), F.least("farthest", last)))
    strings = saved(around.drop("alone").join(chosen, ["key", "place"]).withColumn("distance", distance).select(
        "key", (F.col("place") - F.col("distance")).alias("start"), "alone", _part(F.col("distance"), LENGTH).alias("part")))
    again = strings.groupBy("part").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("part")
    single = strings.where("alone").join(again, "part")
    return (whole.select("key", (F.col("place") - last).alias("start"), F.lit(GROUP).cast("long").alias("count"))
            .unionByName(single.select("key", "start", F.lit(1).cast("long").alias("count"))))


def find_repeats(docs: DataFrame) -> DataFrame:
    """(key, start, count): starts of repeated strings, as intervals, for docs (key, text)."""
    kind = docs.schema["key"].dataType.simpleString()
    runs = saved(_runs(docs, kind))
    same = ["anchor", "content", "count"]
    # The greatest, as a copy without an id could not be compared further.
    contents = saved(runs.groupBy(*same).agg(F.count(F.lit(1)).alias("copies"), F.max(F.struct("key", "start", "place")).alias("first")))
    whole = runs.join(contents.where("copies > 1").select(*same), same).select("key", "start", "count")

    mixed = contents.groupBy("anchor").agg(F.min("copies").alias("fewest"), F.count(F.lit(1)).alias("kinds")).where("fewest = 1 and kinds > 1")
    wanted = contents.join(mixed.select("anchor"), "anchor").select("first.*", "count", (F.col("copies") == 1).alias("alone"))
    return whole.unionByName(_ends(saved(_surroundings(docs, wanted))))


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Return ``key``, ``n_bytes``, ``removed`` (start and end of each removed part) and ``kept``, the other bytes."""
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = docs.schema["key"].dataType.simpleString()
    repeats = find_repeats(docs).groupBy("key").agg(F.collect_list(F.struct("start", "count")).alias("repeats"))

    def run(batch: pa.RecordBatch):
        sizes, removed, kept = [], [], []
        for value, repeated in zip(batch.column("text"), batch.column("repeats").to_pylist()):
            raw = _raw(value.as_py())
            change = np.zeros(len(raw) + 1, np.int64)
            if repeated:
                start = np.array([r["start"] for r in repeated])
                np.add.at(change, start, 1)
                np.add.at(change, start + [r["count"] + LENGTH - 1 for r in repeated], -1)
            covered = np.cumsum(change) > 0
            edges = np.flatnonzero(np.diff(covered, prepend=False)).reshape(-1, 2)
            sizes.append(len(raw))
            removed.append([{"start": a, "end": b} for a, b in edges.tolist()])
            kept.append(raw[~covered[:-1]].tobytes())
        parts = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        yield {"key": batch.column("key"), "n_bytes": pa.array(sizes, pa.int64()), "removed": pa.array(removed, parts), "kept": pa.array(kept, pa.binary())}

    out = f"key {kind}, n_bytes long, removed array<struct<start:bigint,end:bigint>>, kept binary"
    return map_batches(docs.join(repeats, "key", "left"), run, out).withColumnRenamed("key", key)
