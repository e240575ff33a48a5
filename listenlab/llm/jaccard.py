"""Similarity join of documents by the Jaccard similarity of their word shingles.

Equal shingle sets are joined first, so copies cost one row each. The rest is a
rare-first prefix join: shingles are ordered by how often all documents hold
them, and two sets can only be similar enough if the rarest fifth of one shares
a shingle with that of the other. Length and position of a shared shingle rule
out most candidates, short sketches of the sets nearly all others. Only the texts
of the remaining pairs are moved, and each pair is verified once.

Only the groups matter, so no group is expanded into all its pairs. First every
document is compared with the lowest id that shares a prefix shingle. Shingles
whose holders are then all in one group are done. Others are joined pairwise if
few documents hold them. Where many do, those outside the largest group are
compared with all of similar size in blocks, by their whole sets.

A text with fewer words than a shingle has its whole word sequence as one
shingle. Texts without words link with nothing, nor do rows without an id.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from listenlab.llm.common import map_batches, saved
from listenlab.llm.components import connected_components

WORDS = 5
PERCENT = 80
SLOTS = 1 << 20
# Shingles repeated less often count as equally rare.
RARE = 8
# A prefix shingle held by more documents is handled in blocks of this many.
FEW = 24
# Shingles repeated more often than this are split over SALTS + 1 tasks while they are counted.
FREQUENT, SALTS = 1000, 64
BLOCK = 512
# Texts whose prefixes a task holds at once.
TEXTS = 1000
# Sets of these blocks are told apart by size in steps of this ratio, a little over the highest one of two similar sets.
SIZE_STEP = 101 / PERCENT

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: str | None, words: int = WORDS) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's word shingles, A-Z in lower case."""
    raw = np.frombuffer((text or "").encode().lower(), np.uint8)
    space = SPACE[raw]
    starts = np.flatnonzero(~space & np.concatenate([[True], space[:-1]])) if len(raw) else raw
    if not len(starts):
        return np.zeros(0, np.uint64)
    within = np.arange(len(raw)) - np.repeat(starts, np.diff([*starts, len(raw)])) if starts[0] == 0 else None
    if within is None:
        raw, space, starts = raw[starts[0]:], space[starts[0]:], starts - starts[0]
        within = np.arange(len(raw)) - np.repeat(starts, np.diff([*starts, len(raw)]))
    powers = np.cumprod(np.full(within.max() + 1, 0x100000001B3, np.uint64))
    values = np.where(space, np.uint64(0), (raw.astype(np.uint64) + np.uint64(1)) * powers[within])
    word = _mix(np.add.reduceat(values, starts))
    size = min(words, len(word))
    hashes = np.full(len(word) - size + 1, size, np.uint64)
    for i in range(size):
        hashes = _mix(hashes * np.uint64(0x9E3779B97F4A7C15) + word[i:len(word) - size + 1 + i])
    return np.unique(hashes)


def _summaries(docs: DataFrame) -> DataFrame:
    """(key, n_shingles, digest, sketch, repeated): each set's size, digest and sketch.

    The first row of a batch also lists the shingles that its documents repeat,
    with their counts. A shingle that many documents hold repeats within
    batches at any corpus size.
    """
    def run(batch: pa.RecordBatch):
        sets = [shingle_set(t.as_py()) for t in batch.column("text")]
        tokens, counts = repeated_tokens(sets)
        slots = (tokens % np.uint64(SLOTS)).tolist()
        repeated = [[{"slot": t, "n": n} for t, n in zip(slots, counts.tolist())], *[None] * (len(sets) - 1)]
        yield {"key": batch.column("key"), "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
               "digest": pa.array([_digest(s) for s in sets], pa.binary()),
               "sketch": pa.array([_sketch(s) for s in sets], pa.binary()),
               "repeated": pa.array(repeated, pa.list_(pa.struct([("slot", pa.int32()), ("n", pa.int32())])))}

    kind = docs.schema["key"].dataType.simpleString()
    return map_batches(docs, run, f"key {kind}, n_shingles long, digest binary, sketch binary, repeated array<struct<slot:int,n:int>>")


def repeated_tokens(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The shingles that several of the sets hold, and how many do.

    Only repeats are copied and counted, as most shingles occur once.
    """
    tokens = np.concatenate(sets)
    tokens.sort()
    again, counts = np.unique(tokens[1:][tokens[1:] == tokens[:-1]], return_counts=True)
    return again, counts + 1


def _digest(own: np.ndarray) -> bytes:
    return hashlib.blake2b(own.tobytes(), digest_size=16).digest()


def _sketch(own: np.ndarray) -> bytes:
    """A bit for each hash slot: whether the set has an odd number of shingles there. Slots are a power of two, and as many as shingles."""
    slots = 1 << max(6, (len(own) - 1).bit_length())
    return np.packbits(np.bincount((own % np.uint64(slots)).astype(np.int64), minlength=slots) & 1).tobytes()


def least_apart(a: bytes, b: bytes) -> int:
    """A lower bound for the shingles that only one of two sets has: the bits in which their sketches differ.

    The longer sketch is folded to the slots of the shorter one.
    """
    slots = min(len(a), len(b))
    parts = np.frombuffer(a + b, np.uint8).reshape(-1, slots)
    return int(np.bitwise_count(np.bitwise_xor.reduce(parts, axis=0)).sum())


def _set_id(digest: bytes) -> int:
    """The first half of a digest; two sets that share it are both looked at."""
    return int.from_bytes(digest[:8], "big", signed=True)


def _frequencies(summaries: DataFrame) -> np.ndarray:
    """How often shingles occur by hash slot, over all documents, in ``SLOTS`` entries whatever the input.

    Only the join's order and the salting of frequent shingles depend on it.
    """
    found = (summaries.select(F.explode("repeated").alias("r")).groupBy("r.slot").agg(F.least(F.sum("r.n"), F.lit(2**31 - 1)).alias("n"))
             .where(F.col("n") >= RARE).toPandas())
    table = np.zeros(SLOTS, np.int32)
    table[found["slot"].to_numpy(np.int64)] = found["n"].to_numpy(np.int32)
    return table


def _prefixes(docs: DataFrame, frequencies: np.ndarray) -> DataFrame:
    """(token, salt, set_id, n, at): the rare-first prefix of each distinct set, with the shingle's position.

    ``salt`` splits the rows of frequent shingles; others have 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(frequencies)

    def run(batch: pa.RecordBatch):
        for at in range(0, batch.num_rows, TEXTS):
            yield from part(batch.column("text").slice(at, TEXTS))

    def part(texts: pa.Array):
        parts = {}
        for text in texts:
            own = shingle_set(text.as_py())
            set_id = _set_id(_digest(own))
            if len(own) and set_id not in parts:
                counts = shared.value[(own % np.uint64(SLOTS)).astype(np.int64)]
                order = np.lexsort((own, counts))[:len(own) + (-len(own) * PERCENT // 100) + 1]
                salt = np.where(counts[order] > FREQUENT, set_id % SALTS + 1, 0)
                parts[set_id] = own[order].view(np.int64), salt.astype(np.int32), len(own)
        if parts:
            size = [len(tokens) for tokens, _, _ in parts.values()]
            yield {"token": np.concatenate([p[0] for p in parts.values()]), "salt": np.concatenate([p[1] for p in parts.values()]),
                   "set_id": np.repeat(np.array(list(parts), np.int64), size),
                   "n": np.repeat(np.array([p[2] for p in parts.values()], np.int32), size),
                   "at": np.concatenate([np.arange(n, dtype=np.int32) for n in size])}

    return map_batches(docs.select("text"), run, "token long, salt int, set_id long, n int, at int")


def _shared_prefixes(docs: DataFrame, summaries: DataFrame, copies: DataFrame) -> DataFrame:
    """(token, key, n, at, leader, holders) for prefix shingles that several distinct sets share."""
    every = Window.partitionBy("token", "salt")
    rows = (_prefixes(docs, _frequencies(summaries))
            .withColumn("several", (F.min("set_id").over(every) != F.max("set_id").over(every)) | (F.col("salt") > 0)).where("several"))
    sets = copies.select(F.conv(F.substring(F.hex("digest"), 1, 16), 16, -10).cast("long").alias("set_id"), F.col("first").alias("key"))
    rows = saved(saved(rows.select("token", "set_id", "n", "at").distinct()).join(sets, "set_id").drop("set_id"))
    held = rows.groupBy("token").agg(F.min(F.struct("key", "n", "at")).alias("leader"), F.count(F.lit(1)).alias("holders"))
    return saved(rows.join(saved(held.where("holders > 1")), "token"))


def _possible(n: Column, at: Column, other_n: Column, other_at: Column) -> Column:
    """Length and position filter: can the sets still overlap enough, given one shared shingle?"""
    overlap = F.least(at, other_at) + F.least(n - at, other_n - other_at)
    return (F.least(n, other_n) * 100 >= F.greatest(n, other_n) * PERCENT) & (overlap * (100 + PERCENT) >= (n + other_n) * PERCENT)


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sorted sets reach the similarity; the suffix filter looks at their halves first."""
    need = -(-(len(a) + len(b)) * PERCENT // (100 + PERCENT))
    if min(len(a), len(b)) < need:
        return False
    middle = len(a) // 2
    cut = int(np.searchsorted(b, a[middle]))
    if min(middle, cut) + min(len(a) - middle, len(b) - cut) < need:
        return False
    return len(np.intersect1d(a, b, assume_unique=True)) >= need


def _close(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sketches allow them to be similar; no similar pair is dropped."""
    side = lambda name: sketches.select(F.col("key").alias(name), F.col("n").alias(f"{name}_n"), F.col("sketch").alias(f"{name}_sketch"))

    def run(batch: pa.RecordBatch):
        rows = zip(*(batch.column(name).to_pylist() for name in ("a_n", "b_n", "a_sketch", "b_sketch")))
        found = pa.array([least_apart(a, b) * (100 + PERCENT) <= (n + m) * (100 - PERCENT) for n, m, a, b in rows], pa.bool_())
        yield {name: batch.column(name).filter(found) for name in "ab"}

    kind = sketches.schema["key"].dataType.simpleString()
    return map_batches(pairs.join(side("a"), "a").join(side("b"), "b"), run, f"a {kind}, b {kind}")


def _texts(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """One text for each of the keys."""
    return saved(docs.join(saved(keys.distinct()), "key", "left_semi").dropDuplicates(["key"]))


def _verify(docs: DataFrame, sketches: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs (a, b) that are similar, each compared once."""
    pairs = saved(_close(saved(pairs.distinct()), sketches).distinct())
    texts = _texts(docs, pairs.select(F.explode(F.array("a", "b")).alias("key")))
    side = lambda name: texts.select(F.col("key").alias(name), F.col("text").alias(f"{name}_text"))

    def run(batch: pa.RecordBatch):
        of = lambda name: (shingle_set(t.as_py()) for t in batch.column(name))
        found = pa.array([similar(a, b) for a, b in zip(of("a_text"), of("b_text"))], pa.bool_())
        yield {name: batch.column(name).filter(found) for name in ("a", "b")}

    kind = texts.schema["key"].dataType.simpleString()
    return saved(map_batches(pairs.join(side("a"), "a").join(side("b"), "b"), run, f"a {kind}, b {kind}"))


def _compare_blocks(rows: pd.DataFrame) -> pd.DataFrame:
    """Links between the outsiders and the other documents of one pair of blocks, one per outsider and group."""
    inner = rows[~rows["outside"]].reset_index(drop=True)
    sets = [shingle_set(t) for t in inner["text"]]
    links = []
    if sets:
        tokens, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        order = np.argsort(tokens, kind="stable")
        tokens, owner, sizes = tokens[order], owner[order], np.array([len(s) for s in sets])
        for key, group, text in rows.loc[rows["outside"], ["key", "component", "text"]].itertuples(index=False):
            own = shingle_set(text)
            low, high = np.searchsorted(tokens, own, "left"), np.searchsorted(tokens, own, "right")
            ends = np.cumsum(high - low)
            hits = owner[np.arange(ends[-1]) + np.repeat(high - ends, high - low)]
            shared = np.bincount(hits, minlength=len(sets))
            found = inner[(shared * (100 + PERCENT) >= (sizes + len(own)) * PERCENT) & (inner["component"] != group).to_numpy()]
            links += [(key, other) for other in found.drop_duplicates("component")["key"]]
    return pd.DataFrame(links, columns=["a", "b"])


def _block_links(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """Links across groups among documents that share frequent prefix shingles.

    ``rows`` has token, key, leader, n and component. Documents connected by such
    shingles form a region, and those of a region are split by the size of their
    sets. Documents outside a region's largest group meet the others of their own
    and the neighbouring sizes, in blocks; sets further apart can't be similar.
    """
    kind = docs.schema["key"].dataType.simpleString()
    regions = connected_components(rows.select(F.col("key").alias("a"), F.col("leader").alias("b")))
    size = F.floor(F.log(F.col("n")) / F.log(F.lit(SIZE_STEP))).cast("int").alias("size")
    members = saved(rows.select("key", "component", size).distinct().join(regions.select(F.col("id").alias("key"), F.col("component").alias("region")), "key"))
    largest = (members.groupBy("region", "component").count()
               .groupBy("region").agg(F.max(F.struct("count", "component"))["component"].alias("largest")))
    members = saved(members.join(largest, "region").withColumn("outside", F.col("component") != F.col("largest")).drop("largest"))
    blocks = members.groupBy("region", "size").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("all"),
                                                   F.ceil(F.count_if("outside") / BLOCK).cast("int").alias("outsiders"))
    near = blocks.select("region", F.col("size").alias("other"), *(F.col(c).alias(f"other_{c}") for c in ("all", "outsiders")),
                         F.explode(F.array(*(F.col("size") + step for step in (-1, 0, 1)))).alias("size"))
    texts = _texts(docs, members.select("key"))
    meeting = members.join(blocks, ["region", "size"]).join(near, ["region", "size"]).join(texts, "key")

    own = lambda count: F.pmod(F.xxhash64("key"), F.col(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    columns = ["region", "key", "component", "text"]
    outside = meeting.where("outside").select(
        *columns, F.col("size").alias("x"), own("outsiders").alias("i"), F.col("other").alias("y"), every("other_all").alias("j"), "outside")
    inside = meeting.where("other_outsiders > 0").select(
        *columns, F.col("other").alias("x"), every("other_outsiders").alias("i"), F.col("size").alias("y"), own("all").alias("j"), F.lit(False).alias("outside"))
    return outside.unionByName(inside).groupBy("region", "x", "i", "y", "j").applyInPandas(_compare_blocks, f"a {kind}, b {kind}")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Return ``key``, ``n_shingles`` and ``component_id``, the lowest id reachable by links."""
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    digests = saved(_summaries(docs))
    copies = saved(digests.where("n_shingles > 0 and key is not null").groupBy("digest").agg(
        F.min("key").alias("first"), F.first("n_shingles").alias("n"), F.first("sketch").alias("sketch")))
    sketches = copies.select(F.col("first").alias("key"), "n", "sketch")
    rows = _shared_prefixes(docs, digests, copies)

    led = rows.where(F.col("key") != F.col("leader.key")).where(_possible(F.col("n"), F.col("at"), F.col("leader.n"), F.col("leader.at")))
    links = _verify(docs, sketches, led.select(F.col("leader.key").alias("a"), F.col("key").alias("b")))
    groups = saved(connected_components(links))

    rows = rows.join(groups.withColumnRenamed("id", "key"), "key", "left").withColumn("component", F.coalesce("component", "key"))
    split = rows.groupBy("token").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x <> y").select("token")
    rows = saved(rows.join(split, "token"))
    few, many = rows.where(F.col("holders") <= FEW), rows.where(F.col("holders") > FEW)
    a, b = few.alias("a"), few.alias("b")
    pairs = a.join(b, (F.col("a.token") == F.col("b.token")) & (F.col("a.key") < F.col("b.key")) & (F.col("a.component") != F.col("b.component"))
                   & _possible(*(F.col(c) for c in ("a.n", "a.at", "b.n", "b.at"))))
    links = (links.union(_verify(docs, sketches, pairs.select(F.col("a.key").alias("a"), F.col("b.key").alias("b"))))
             .union(_block_links(docs, many.select("token", "key", F.col("leader.key").alias("leader"), "n", "component"))))
    groups = saved(connected_components(links)).withColumnRenamed("id", "first")
    return (digests.join(copies.select("digest", "first"), "digest", "left").join(groups, "first", "left")
            .select(F.col("key").alias(key), "n_shingles", F.coalesce("component", "first", "key").alias("component_id")))
