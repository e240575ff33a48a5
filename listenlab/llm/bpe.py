"""Byte-level BPE encoding and decoding by the ranks of a ``.tiktoken`` file.

A text is cut by the split pattern and every distinct piece is encoded once.
Pieces of similar length share one padded matrix of token ids, one row per
piece. In each round every row merges its leftmost pair of lowest rank; pairs
are looked up in a hash table, rows without a pair left leave the matrix.
Pieces longer than ``LONG`` bytes use a heap of pairs instead, since the matrix
needs a round for every merge.

A null text is encoded as the empty text, which has no ids.
"""

from __future__ import annotations

import base64
import heapq
import re
from itertools import repeat

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from listenlab.llm.common import map_batches, text_groups

# The split pattern published with the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG = 128
# Pieces that a task remembers, and ids in one matrix: these bound its memory.
CACHED_PIECES = 100_000
MATRIX_IDS = 500_000
# The same pattern for Python's faster ``re``, whose letters, digits and white
# space differ only on the characters in ``ODD``; texts with those use PATTERN.
PLAIN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+"""
ODD = r"""[^\p{L}\p{Nd}\p{P}\p{S}\p{Z}\t\n\r]"""
NONE = np.int64(1) << 40


class Tokenizer:
    """Encoder and decoder built from the text of a rank file."""

    def __init__(self, rank_file: bytes):
        self.ranks = {base64.b64decode(t): int(n) for t, n in map(bytes.split, rank_file.splitlines())}
        self.tokens = {n: t for t, n in self.ranks.items()}
        self.split_any, self.split_plain = regex.compile(PATTERN).findall, re.compile(PLAIN).findall
        self.odd = regex.compile(ODD).search
        self.first = np.array([self.ranks[bytes([b])] for b in range(256)], np.int64)
        self.pairs = {}
        for token, rank in self.ranks.items():
            for cut in range(1, len(token)):
                left, right = self.ranks.get(token[:cut]), self.ranks.get(token[cut:])
                if left is not None and right is not None:
                    self.pairs[left << 20 | right] = rank
        self._build_table()
        self._forget()

    def _forget(self) -> None:
        """Drop the encoded pieces: index by piece, and their ids in one array."""
        self.index: dict[str, int] = {}
        self.start, self.length, self.flat = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32)

    def _build_table(self) -> None:
        """Open-addressing table of pairs: a slot is tried, then the ones after it."""
        self.mask = np.int64((1 << (len(self.pairs) * 8).bit_length()) - 1)
        keys, values = np.fromiter(self.pairs, np.int64), np.fromiter(self.pairs.values(), np.int64)
        self.keys, self.values = np.full(self.mask + 1, -1), np.full(self.mask + 1, NONE)
        slot = self._slot(keys)
        while len(keys):
            slots, first = np.unique(slot, return_index=True)
            first = first[self.keys[slots] < 0]
            self.keys[slot[first]], self.values[slot[first]] = keys[first], values[first]
            rest = np.ones(len(keys), bool)
            rest[first] = False
            keys, values, slot = keys[rest], values[rest], (slot[rest] + 1) & self.mask

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.int64(0x9E3779B97F4A7C1)) >> 20) & self.mask

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the merged token for each pair, ``NONE`` where it is no token."""
        keys = np.where((left >= 0) & (right >= 0), left << 20 | right, -2)
        slot = self._slot(keys)
        at = self.keys[slot]
        found = np.where(at == keys, self.values[slot], NONE)
        open_ = np.flatnonzero((at != keys) & (at >= 0) & (keys >= 0))
        while len(open_):
            slot[open_] = (slot[open_] + 1) & self.mask
            at = self.keys[slot[open_]]
            hit = at == keys[open_]
            found[open_[hit]] = self.values[slot[open_[hit]]]
            open_ = open_[~hit & (at >= 0)]
        return found

    def _merge_rows(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode pieces of similar length; return the ids with each piece's start and length.

        Every row ends in a column of -1.
        """
        width = max(map(len, pieces)) + 1
        raw = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(-1, width)
        size = np.fromiter(map(len, pieces), np.int64, len(pieces))
        ids = np.where(np.arange(width) < size[:, None], self.first[raw], -1)
        ranks = np.full(ids.shape, NONE)
        ranks[:, :-1] = self._pair_ranks(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(len(ids), -1)
        rows, length, order, flat = np.arange(len(pieces)), np.zeros(len(pieces), np.int64), [], []
        while len(rows):
            at = ranks.argmin(axis=1)
            lowest = ranks[np.arange(len(rows)), at]
            live = lowest != NONE
            if not live.all():
                ended = ids[~live]
                flat.append(ended[ended >= 0])
                order.append(rows[~live])
                length[rows[~live]] = (ended >= 0).sum(axis=1)
                rows, ids, ranks, at, lowest = rows[live], ids[live], ranks[live], at[live], lowest[live]
            if len(rows):
                every = np.arange(len(rows))
                ids[every, at] = lowest
                keep = np.ones(ids.shape, bool)
                keep[every, at + 1] = False
                ids, ranks = ids[keep].reshape(len(rows), -1), ranks[keep].reshape(len(rows), -1)
                after = np.minimum(at + 1, ids.shape[1] - 1)
                ranks[every, at] = self._pair_ranks(lowest, np.where(after > at, ids[every, after], -1))
                before = np.flatnonzero(at > 0)
                ranks[before, at[before] - 1] = self._pair_ranks(ids[before, at[before] - 1], lowest[before])
        order, start = np.concatenate(order), np.zeros(len(pieces), np.int64)
        start[order] = np.cumsum(length[order]) - length[order]
        return np.concatenate(flat), start, length

    def _merge_long(self, piece: bytes) -> list[int]:
        """The same merges for one long piece, with a heap of (rank, position)."""
        ids = self.first[np.frombuffer(piece, np.uint8)].tolist()
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        rank = lambda i: self.pairs.get(ids[i] << 20 | ids[after[i]]) if ids[i] >= 0 and after[i] < len(ids) else None
        heap = [(r, i) for i in range(len(ids)) if (r := rank(i)) is not None]
        heapq.heapify(heap)
        while heap:
            r, i = heapq.heappop(heap)
            if rank(i) != r:
                continue
            gone = after[i]
            ids[i], ids[gone], after[i] = r, -1, after[gone]
            if after[i] < len(ids):
                before[after[i]] = i
            for j in (before[i], i):
                if j >= 0 and (r := rank(j)) is not None:
                    heapq.heappush(heap, (r, j))
        return [i for i in ids if i >= 0]

    def _learn(self, pieces: list[str]) -> None:
        """Encode new pieces and keep their ids."""
        start, length = np.zeros(len(pieces), np.int64), np.ones(len(pieces), np.int64)
        parts, used, by_width = [], len(self.flat), {}

        def put(ids, which, at, size):
            nonlocal used
            start[which], length[which] = at + used, size
            parts.append(np.asarray(ids, np.int32))
            used += len(ids)

        raw = [piece.encode() for piece in pieces]
        whole = np.fromiter((self.ranks.get(r, -1) for r in raw), np.int64, len(raw))
        known = np.flatnonzero(whole >= 0)
        put(whole[known], known, np.arange(len(known)), 1)
        for i in np.flatnonzero(whole < 0).tolist():
            if len(raw[i]) > LONG:
                ids = self._merge_long(raw[i])
                put(ids, i, 0, len(ids))
            else:
                by_width.setdefault((len(raw[i]) + 3) // 4, []).append(i)
        for width, found in by_width.items():
            rows = MATRIX_IDS // (4 * width + 1)
            for at in range(0, len(found), rows):
                part = found[at:at + rows]
                ids, first, size = self._merge_rows([raw[i] for i in part])
                put(ids, part, first, size)
        self.index.update(zip(pieces, range(len(self.start), len(self.start) + len(pieces))))
        self.flat = np.concatenate([self.flat, *parts])
        self.start, self.length = np.concatenate([self.start, start]), np.concatenate([self.length, length])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and the offsets at which each text begins and ends."""
        if len(self.index) > CACHED_PIECES:
            self._forget()
        which, new = [], []
        for text in texts:
            pieces = (self.split_any if self.odd(text) else self.split_plain)(text)
            found = np.fromiter(map(self.index.get, pieces, repeat(-1)), np.int64, len(pieces))
            new.extend(map(pieces.__getitem__, np.flatnonzero(found < 0).tolist()))
            which.append(found)
        counts = np.fromiter(map(len, which), np.int64, len(which))
        which = np.concatenate(which)
        self._learn(list(dict.fromkeys(new)))
        which[which < 0] = np.fromiter(map(self.index.__getitem__, new), np.int64, len(new))
        length = self.length[which]
        ends = np.concatenate([[0], np.cumsum(length)])
        ids = self.flat[np.arange(ends[-1]) + np.repeat(self.start[which] - ends[:-1], length)]
        return ids, ends[np.concatenate([[0], np.cumsum(counts)])]

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


_built: dict[int, Tokenizer] = {}


def _tokenizer(shared) -> Tokenizer:
    """One tokenizer for each Python worker and broadcast rank file."""
    if shared.id not in _built:
        _built.clear()
        _built[shared.id] = Tokenizer(shared.value)
    return _built[shared.id]


class _Ranks:
    """A broadcast rank file and the id by which workers keep its tokenizer."""

    def __init__(self, spark, path: str):
        with open(path, "rb") as file:
            content = file.read()
        self.broadcast, self.id = spark.sparkContext.broadcast(content), hash(content)

    @property
    def value(self) -> bytes:
        return self.broadcast.value


def encode(docs: DataFrame, rank_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Return ``key`` and ``ids``, the token ids of the whole text."""
    ranks = _Ranks(docs.sparkSession, rank_path)

    def run(batch: pa.RecordBatch):
        tokenizer, texts, keys = _tokenizer(ranks), batch.column("text"), batch.column("key")
        texts = [t or "" for t in texts.to_pylist()]
        for start, end in text_groups(texts):
            ids, offsets = tokenizer.encode(texts[start:end])
            yield {"key": keys.slice(start, end - start),
                   "ids": pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids))}

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return map_batches(rows, run, f"key {kind}, ids array<int>").withColumnRenamed("key", key)


def decode(encoded: DataFrame, rank_path: str, ids: str = "ids") -> DataFrame:
    """Add ``decoded``, the bytes that the token ids stand for (null ids: no bytes)."""
    ranks = _Ranks(encoded.sparkSession, rank_path)

    def run(batches):
        for batch in batches:
            tokenizer = _tokenizer(ranks)
            raw = pa.array([tokenizer.decode(x.as_py() or ()) for x in batch.column(ids)], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, raw], [*batch.schema.names, "decoded"])

    rows = encoded.drop("decoded")
    return rows.mapInArrow(run, StructType([*rows.schema, StructField("decoded", BinaryType())]))
