"""Near-duplicate vectors by cross-polytope hashing.

Vectors are turned by pseudo-random rotations, each of three sign flips and
fast Hadamard transforms. A vector's hash is the axis, with its sign, to which
it lies closest; a few rotations make one bucket, the more the more vectors
there are, so that buckets do not fill up as the table grows. Each table also
puts a vector into the buckets of its second-closest axes (multiprobe). Pairs
that share a bucket are verified by their exact cosine, so no wrong link
remains; ``TABLES`` sets how many true ones are found.

Equal vectors with one label are hashed once. Vectors with a null label, null,
empty, zero or non-finite ones link with nothing.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from listenlab.llm.common import map_batches, saved
from listenlab.llm.components import connected_components

# Tables by number of rotations. Each finds at least 99.9% of pairs at cosine 0.93 in 64 dimensions.
TABLES = {2: 6, 3: 8, 4: 12, 5: 20}


def rotate(x: np.ndarray, seed: int) -> np.ndarray:
    """Rotate the rows of ``x``, whose width is a power of two."""
    signs = np.random.default_rng(seed).choice([-1.0, 1.0], size=(3, x.shape[1]))
    for flip in signs:
        x = x * flip
        step = 1
        while step < x.shape[1]:
            halves = x.reshape(len(x), -1, 2, step)
            x = np.stack([halves[:, :, 0] + halves[:, :, 1], halves[:, :, 0] - halves[:, :, 1]], axis=2).reshape(len(x), -1)
            step *= 2
    return x


def buckets(x: np.ndarray, table: int, rotations: int) -> np.ndarray:
    """Buckets of each row: the two closest axes of every rotation, in all combinations."""
    width = 1 << max(1, (x.shape[1] - 1).bit_length())
    x = np.pad(x, ((0, 0), (0, width - x.shape[1])))
    found = np.zeros((len(x), 1), np.int64)
    for part in range(rotations):
        turned = rotate(x, rotations * table + part)
        axes = np.argsort(-np.abs(turned), axis=1, kind="stable")[:, :2]
        closest = 2 * axes + (np.take_along_axis(turned, axes, axis=1) < 0)
        found = (found[:, :, None] * 2 * width + closest[:, None, :]).reshape(len(x), -1)
    return found


def _bucket_rows(vectors: DataFrame, rotations: int) -> DataFrame:
    tables = TABLES[rotations]

    def run(batch: pa.RecordBatch):
        rows = batch.column("vector").to_pylist()
        for size in sorted({len(r) for r in rows}):
            which = np.array([i for i, r in enumerate(rows) if len(r) == size])
            x = np.array([rows[i] for i in which], float)
            x /= np.abs(x).max(axis=1, keepdims=True)
            for table in range(tables):
                found = buckets(x, table, rotations)
                at = pa.array(np.repeat(which, found.shape[1]))
                yield {"label": batch.column("label").take(at), "bucket": pa.array((found * tables + table).ravel()), "key": batch.column("key").take(at)}

    kinds = {f.name: f.dataType.simpleString() for f in vectors.schema}
    return map_batches(vectors, run, f"label {kinds['label']}, bucket long, key {kinds['key']}")


def _verify(pairs: DataFrame, vectors: DataFrame, least: float) -> DataFrame:
    def run(batch: pa.RecordBatch):
        lengths = [pc.list_value_length(batch.column(name)).to_numpy(zero_copy_only=False) for name in ("a_vector", "b_vector")]
        for length in np.unique(lengths[0]):
            same = batch.filter(pa.array((lengths[0] == length) & (lengths[1] == length)))
            a, b = (same.column(name).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, length) for name in ("a_vector", "b_vector"))
            dot = lambda x, y: np.einsum("ij,ij->i", x, y)
            linked = pa.array(dot(a, b) / np.sqrt(dot(a, a)) / np.sqrt(dot(b, b)) >= least)
            yield {name: same.column(name).filter(linked) for name in ("a", "b")}

    side = lambda name: vectors.select(F.col("key").alias(name), F.col("vector").alias(f"{name}_vector"))
    kind = vectors.schema["key"].dataType.simpleString()
    return saved(map_batches(pairs.join(side("a"), "a").join(side("b"), "b"), run, f"a {kind}, b {kind}"))


def near_duplicates(table: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label", least: float = 0.93) -> DataFrame:
    """Return ``key``, ``n_links``, ``component_id`` and ``kept`` (whether it is the lowest id of its group)."""
    every = table.select(F.col(key).alias("key"), F.col(vector).alias("vector"), F.col(label).alias("label"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = every.where(F.col("key").isNotNull() & F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    usable = usable.withColumn("digest", F.xxhash64("vector"))
    firsts = saved(usable.groupBy("label", "vector", "digest").agg(F.min("key").alias("key"), F.count(F.lit(1)).alias("copies")))
    # Enough rotations for about as many buckets as vectors.
    rotations = min(max(TABLES), max(2, math.ceil(math.log(max(firsts.count(), 1), 128))))
    rows = saved(_bucket_rows(firsts.select("key", "vector", "label"), rotations))
    a, b = rows.alias("a"), rows.alias("b")
    pairs = (a.join(b, (F.col("a.label") == F.col("b.label")) & (F.col("a.bucket") == F.col("b.bucket")) & (F.col("a.key") < F.col("b.key")))
             .select(F.col("a.key").alias("a"), F.col("b.key").alias("b")).distinct())
    links = _verify(pairs, firsts, least)
    groups = saved(connected_components(links)).withColumnRenamed("id", "first")
    partners = links.select("a", "b").union(links.select("b", "a")).join(firsts.select(F.col("key").alias("b"), "copies"), "b")
    counts = partners.groupBy(F.col("a").alias("first")).agg(F.sum("copies").alias("others"))
    member = usable.join(firsts.withColumnRenamed("key", "first"), ["label", "digest", "vector"]).select("key", "first", "copies")
    found = (every.select("key").join(member, "key", "left").join(counts, "first", "left").join(groups, "first", "left")
             .withColumn("component_id", F.coalesce("component", "first", "key")))
    links_of = F.coalesce(F.col("copies") - 1 + F.coalesce("others", F.lit(0)), F.lit(0)).cast("long")
    return found.select(F.col("key").alias(key), links_of.alias("n_links"), "component_id", (F.col("key") == F.col("component_id")).alias("kept"))
