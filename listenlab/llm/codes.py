"""Short codes for vectors, by codebooks over parts of their components.

Components become integers and a vector is cut into equal parts. Every part
position has a codebook; a vector's code names the nearest entry for each of
its parts. Fitting alternates between assigning parts and moving each entry to
the mean of its parts. All of it is integer arithmetic, so results are exact
and do not depend on how rows are spread.

The parts of a chunk of rows are sorted along a Hilbert curve and cut into
blocks of neighbours, stored once with their bounding box and sum. In each
round the distances from an entry to a box tell which entries can be nearest to
anything in it. Often few remain; where one does, the whole block is its own.

Vectors that are null, empty or hold null or non-finite components are left
out, as are those whose length differs from that of the lowest key or is no
multiple of the number of parts. Null keys come last. Repeated rows each get
their code. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from listenlab.llm.common import saved

# Components in one chunk of rows, and rows in one block.
CHUNK_VALUES = 2_000_000
BLOCK = 64
# Components of the temporary tables that one step of the distance kernel makes.
KERNEL_VALUES = 4_000_000
# Where the rows of a chunk went, the sorted parts, and each block's box and sum.
BLOCK_COLUMNS = ["places", "points", "low", "high", "sums"]


def hilbert_order(points: np.ndarray) -> np.ndarray:
    """Order of the rows along a Hilbert curve through their bounding box."""
    low, high = points.min(axis=0), points.max(axis=0)
    dims = min(points.shape[1], 62)
    bits = min(10, 62 // dims)
    axes = ((points - low)[:, :dims] * ((1 << bits) - 1) // np.maximum(high - low, 1)[:dims]).T.copy()
    # Skilling's transform: undo the turns of each level, then take the Gray code.
    for level in (1 << b for b in range(bits - 1, 0, -1)):
        for axis in axes:
            set_here = (axis & level) > 0
            swap = np.where(set_here, 0, (axes[0] ^ axis) & (level - 1))
            axes[0] ^= np.where(set_here, level - 1, swap)
            axis ^= swap
    axes = np.bitwise_xor.accumulate(axes, axis=0)
    turns = np.zeros_like(axes[-1])
    for level in (1 << b for b in range(bits - 1, 0, -1)):
        turns ^= np.where(axes[-1] & level, level - 1, 0)
    axes ^= turns
    place = np.zeros(len(points), np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            place = place << 1 | axis >> bit & 1
    return np.argsort(place, kind="stable")


def nearest(points: np.ndarray, low: np.ndarray, high: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest ``book`` entry for each point, the lowest of equals.

    ``points`` holds whole blocks; ``low`` and ``high`` are the blocks' boxes.
    Also tells which blocks have one possible entry only.
    """
    closest = (np.maximum(np.maximum(low[:, None] - book, book - high[:, None]), 0) ** 2).sum(axis=2)
    farthest = (np.maximum(np.abs(low[:, None] - book), np.abs(high[:, None] - book)) ** 2).sum(axis=2)
    possible = closest <= farthest.min(axis=1, keepdims=True)
    counts = possible.sum(axis=1)
    # Possible entries first, in order. Others may fill up a list, as they are farther than one of it.
    lists = np.argsort(~possible, axis=1, kind="stable")
    found = np.repeat(lists[:, :1], BLOCK, axis=1)
    blocks = points.reshape(-1, BLOCK, points.shape[1])
    squares = (book ** 2).sum(axis=1)
    size = 1
    while size < len(book):
        which = np.flatnonzero((counts > size) & (counts <= 2 * size))
        size *= 2
        step = max(1, KERNEL_VALUES // (BLOCK * size))
        for at in (which[i:i + step] for i in range(0, len(which), step)):
            short = lists[at, :size]
            # The point's own square is the same for all entries, so it is left out.
            apart = squares[short][:, None] - 2 * np.matmul(blocks[at], book[short].transpose(0, 2, 1))
            found[at] = np.take_along_axis(short, apart.argmin(axis=2), axis=1)
    return found.ravel(), counts == 1


def _counted(points: np.ndarray) -> np.ndarray:
    """The points with a further column of ones, whose sum is their number."""
    return np.pad(points, ((0, 0), (0, 1)), constant_values=1)


def _chunks(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.Table]:
    held, rows = [], 0
    for batch in batches:
        for start in range(0, batch.num_rows, max(1, CHUNK_VALUES // length)):
            part = batch.slice(start, max(1, CHUNK_VALUES // length))
            if rows and (rows + part.num_rows) * length > CHUNK_VALUES:
                yield pa.Table.from_batches(held)
                held, rows = [], 0
            held.append(part)
            rows += part.num_rows
    if rows:
        yield pa.Table.from_batches(held)


def _blocks(rows: DataFrame, parts: int, length: int, scale: int) -> DataFrame:
    """One row for each chunk: its keys and labels, and for every part position the sorted blocks."""
    most = int((2 ** 62 // length) ** 0.5) // 2

    def run(batches):
        for chunk in _chunks(batches, length):
            chunk = chunk.combine_chunks()
            flat = chunk["vector"].chunk(0).flatten().to_numpy(zero_copy_only=False).astype(float)
            scaled = np.floor(flat * scale)
            if np.abs(scaled).max() > most:
                raise ValueError(f"components beyond {most // scale} have distances too large for 64 bits")
            points = scaled.astype(np.int64).reshape(chunk.num_rows, parts, -1)
            fill = -chunk.num_rows % BLOCK
            out = {name: [] for name in BLOCK_COLUMNS}
            for part in points.transpose(1, 0, 2):
                order = hilbert_order(part)
                # The last block is filled up with its last row.
                part = part[np.append(order, np.repeat(order[-1:], fill))]
                blocks = part.reshape(-1, BLOCK, part.shape[1])
                sums = np.add.reduceat(_counted(part[:len(order)]), np.arange(0, len(order), BLOCK))
                for name, value in zip(BLOCK_COLUMNS, (order, part, blocks.min(axis=1), blocks.max(axis=1), sums)):
                    out[name].append(value.ravel())
            columns = [pa.ListArray.from_arrays([0, chunk.num_rows], chunk[name].chunk(0)) for name in ("key", "label")]
            columns += [pa.array([np.concatenate(v)], pa.list_(pa.int64())) for v in out.values()]
            yield pa.RecordBatch.from_arrays(columns, ["keys", "labels", *out])

    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}
    wide = ", ".join(f"{name} array<long>" for name in BLOCK_COLUMNS)
    return rows.mapInArrow(run, f"keys array<{kinds['key']}>, labels array<{kinds['label']}>, {wide}")


@dataclass
class Assigned:
    """One part position of one chunk, in sorted order, with the entry of each point."""

    row: int
    part: int
    places: np.ndarray
    points: np.ndarray
    entries: np.ndarray
    sums: np.ndarray
    alone: np.ndarray


def _assign(batch: pa.RecordBatch, books: np.ndarray) -> Iterator[Assigned]:
    parts, _, width = books.shape
    for row in range(batch.num_rows):
        places, points, low, high, sums = (batch.column(n)[row].values.to_numpy().reshape(parts, -1) for n in BLOCK_COLUMNS)
        count = places.shape[1]
        for part, book in enumerate(books):
            own = points[part].reshape(-1, width)
            entries, alone = nearest(own, low[part].reshape(-1, width), high[part].reshape(-1, width), book)
            yield Assigned(row, part, places[part], own[:count], entries[:count], sums[part].reshape(-1, width + 1), alone)


def _moved(blocks: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks with each entry moved to the mean of its parts, rounded down; unused ones stay."""
    parts, entries, width = books.shape

    def run(batches):
        # The last column counts the parts.
        sums = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            for a in _assign(batch, books):
                np.add.at(sums[a.part], a.entries[::BLOCK][a.alone], a.sums[a.alone])
                shared = np.repeat(~a.alone, BLOCK)[:len(a.entries)]
                np.add.at(sums[a.part], a.entries[shared], _counted(a.points[shared]))
        used = np.flatnonzero(sums)
        yield pa.RecordBatch.from_pydict({"cell": pa.array(used), "total": pa.array(sums.ravel()[used])})

    sums = np.zeros((parts, entries, width + 1), object)
    for cell, total in blocks.mapInArrow(run, "cell long, total long").groupBy("cell").agg(F.sum(F.col("total").cast("decimal(38,0)"))).collect():
        sums.flat[cell] = int(total)
    counts = sums[:, :, -1:]
    return np.where(counts > 0, sums[:, :, :-1] // np.maximum(counts, 1), books).astype(np.int64)


def encode(table: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label", parts: int = 16,
           entries: int = 64, rounds: int = 2, scale: int = 256) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks as an array (part, entry, component).

    The table has ``key``, ``label``, ``code`` (two hex digits for each part)
    and ``error`` (squared distances to the entries, summed). ``entries`` is 256
    at most. The vectors of the lowest keys are the first codebooks.
    """
    rows = table.select(F.col(key).alias("key"), F.col(vector).alias("vector"), F.col(label).alias("label"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where((F.size("vector") > 0) & (F.size("vector") % parts == 0) & finite)
    lowest = lambda rows, n: [r["vector"] for r in rows.orderBy(F.asc_nulls_last("key"), "vector").limit(n).collect()]
    length = next((len(v) for v in lowest(rows, 1)), parts)
    rows = rows.where(F.size("vector") == length)
    first = np.floor(np.array(lowest(rows, entries), float).reshape(-1, parts, length // parts) * scale)
    books = first.astype(np.int64).transpose(1, 0, 2)

    blocks = saved(_blocks(rows, parts, length, scale))
    for _ in range(rounds if books.size else 0):
        books = _moved(blocks, books)

    def run(batches):
        for batch in batches:
            codes = [np.zeros((len(keys), parts), np.uint8) for keys in batch.column("keys")]
            errors = [np.zeros(len(c), np.int64) for c in codes]
            for a in _assign(batch, books):
                codes[a.row][a.places, a.part] = a.entries
                errors[a.row][a.places] += ((a.points - books[a.part][a.entries]) ** 2).sum(axis=1)
            for row, code in enumerate(codes):
                text = code.tobytes().hex()
                yield pa.RecordBatch.from_arrays(
                    [batch.column("keys")[row].values, batch.column("labels")[row].values,
                     pa.array([text[i:i + 2 * parts] for i in range(0, len(text), 2 * parts)], pa.string()), pa.array(errors[row])],
                    ["key", "label", "code", "error"])

    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}
    coded = blocks.mapInArrow(run, f"key {kinds['key']}, label {kinds['label']}, code string, error long")
    return coded.withColumnsRenamed({"key": key, "label": label}), books
