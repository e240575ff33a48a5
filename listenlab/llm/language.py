"""Language identification: multinomial naive Bayes over hashed character n-grams.

Two- and three-character n-grams of the lower-cased text are hashed into
``BUCKETS`` features. Training sums feature counts per language in Spark; the
model is one languages x buckets matrix of log-probabilities (a fixed size),
which is broadcast. A batch is scored as a sparse product: every n-gram picks
one row of the matrix and the rows are summed per text.

Texts that are null or hold no letter get ``und`` and score 0. Repeated rows
and extra columns do not matter; an empty table gives an empty result, and an
empty training set makes every prediction ``und``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from listenlab.llm.common import GROUP_CHARS, map_batches, text_groups

BUCKETS = 1 << 16
UNKNOWN = "und"


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # (BUCKETS, languages), log-probabilities
    prior: np.ndarray


def _features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket of the 2- and 3-gram that start at each character, and the texts' bounds.

    Two separators follow each text, so no n-gram mixes neighbours.
    """
    joined = "".join(f"{t}\n\n" for t in texts) + "\n"
    codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    two = codes[:-2] * np.uint32(65_599) + codes[1:-1]
    three = two * np.uint32(65_599) + codes[2:]
    mixed = [(x * np.uint32(2_654_435_761)) >> np.uint32(16) for x in (two, three)]
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    ends = np.cumsum(lengths + 2) - 2
    return mixed[0], mixed[1], np.stack([ends - lengths, ends], axis=1)


def _slices(texts: list[str | None]) -> tuple[list[int], list[str]]:
    """Lower-cased parts of at most GROUP_CHARS characters with the index of their text."""
    owner, parts = [], []
    for i, text in enumerate(texts):
        text = (text or "").lower()
        for at in range(0, len(text), GROUP_CHARS):
            owner.append(i)
            parts.append(text[at:at + GROUP_CHARS])
    return owner, parts


def train(labelled: DataFrame, text: str = "text", lang: str = "lang", max_rows: int = 20_000) -> LanguageModel:
    """Fit on the labelled rows, or on a hash sample of about ``max_rows`` of them."""
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    total = rows.count()
    if total > max_rows:
        rows = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(1_000_000 * max_rows / total))

    def count(batch: pa.RecordBatch):
        texts, langs = batch.column("text").to_pylist(), batch.column("lang").to_pylist()
        sums: dict[str, np.ndarray] = {}
        owner, parts = _slices(texts)
        for i, part in zip(owner, parts):
            two, three, _ = _features([part])
            into = sums.setdefault(langs[i], np.zeros(BUCKETS, np.int64))
            into += np.bincount(two, minlength=BUCKETS) + np.bincount(three, minlength=BUCKETS)
        for name, counts in sums.items():
            seen = np.flatnonzero(counts)
            yield {"lang": pa.array([name] * len(seen)), "feature": pa.array(seen), "n": pa.array(counts[seen])}

    counted = (map_batches(rows, count, "lang string, feature long, n long")
               .groupBy("lang", "feature").agg(F.sum("n").alias("n")).toPandas())
    docs = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(docs)
    table = np.ones((BUCKETS, len(languages)))
    column = counted["lang"].map({name: i for i, name in enumerate(languages)})
    table[counted["feature"].to_numpy(np.int64), column.to_numpy(np.int64)] += counted["n"].to_numpy(np.int64)
    prior = np.array([docs[name] for name in languages], float)
    return LanguageModel(languages, np.log(table / table.sum(axis=0)).astype(np.float32), np.log(prior / prior.sum()) if languages else prior)


def predict(docs: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Return ``key``, ``lang_pred`` and ``score``, the posterior probability of the prediction."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batch: pa.RecordBatch):
        own, texts = shared.value, batch.column("text").to_pylist()
        total = np.tile(own.prior, (len(texts), 1))
        owner, parts = _slices(texts)
        for start, end in text_groups(parts):
            two, three, bounds = _features(parts[start:end])
            both = own.weights[two] + own.weights[three]
            np.add.at(total, owner[start:end], np.add.reduceat(both, bounds.ravel(), axis=0)[::2])
        known = np.array([bool(own.languages) and any(map(str.isalpha, t or "")) for t in texts], bool)
        if own.languages:
            best = total.argmax(axis=1)
            top = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
        else:
            best, top = np.zeros(len(texts), int), np.zeros(len(texts))
        yield {"key": batch.column("key"),
               "lang_pred": pa.array([own.languages[b] if k else UNKNOWN for b, k in zip(best, known)], pa.string()),
               "score": pa.array(np.where(known, top, 0.0))}

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return map_batches(rows, score, f"key {kind}, lang_pred string, score double").withColumnRenamed("key", key)
