"""Toxicity scores from a weighted lexicon.

Texts are folded first: lower case, look-alike Cyrillic, Greek and full-width
letters to Latin ones, digits and signs that stand for letters to those letters. An
Aho-Corasick automaton then finds lexicon stems at word starts. Their weights
are summed, without matches inside exception phrases, and divided by the
logarithm of the text's length; the score compares that density with the
threshold fitted on labelled texts.

``train`` learns stems, weights, exception phrases and the threshold. Null and
empty texts score 0; without toxic training rows every text scores 0.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from listenlab.llm.common import map_batches, saved

# Look-alikes and the Latin letters that they imitate.
HOMOGLYPHS = dict(zip("аеорсухіјѕԁһαορνιτκ", "aeopcyxijsdhaopvitk"))
# Digits and signs used for letters.
SUBSTITUTES = dict(zip("013457@$", "oieastas"))
FULL_WIDTH = {chr(c): unicodedata.normalize("NFKC", chr(c)) for c in range(0xFF21, 0xFF5B)}
FOLD = str.maketrans(HOMOGLYPHS | SUBSTITUTES | {k.lower(): v.lower() for k, v in FULL_WIDTH.items()})
WORDS = re.compile(r"[^\W_]+")
STEM_LENGTHS = range(4, 17)


def fold(text: str | None) -> str:
    return (text or "").lower().translate(FOLD)


@dataclass
class ToxicityModel:
    """Stem weights, phrases in which a stem is harmless, and the density scored 0.5."""

    weights: dict[str, float]
    exceptions: set[str] = field(default_factory=set)
    threshold: float = 1.0

    def __post_init__(self):
        self._automaton = None

    def __getstate__(self):
        return self.__dict__ | {"_automaton": None}

    def matches(self, folded: str) -> list[tuple[str, str]]:
        """Stems found at word starts, each with its phrase: the word before and the word itself."""
        if not self.weights:
            return []
        if self._automaton is None:
            self._automaton = ahocorasick.Automaton()
            for stem in self.weights:
                self._automaton.add_word(stem, stem)
            self._automaton.make_automaton()
        found = []
        for last, stem in self._automaton.iter(folded):
            start = last - len(stem) + 1
            if start == 0 or not folded[start - 1].isalnum():
                word = WORDS.match(folded, start)
                before = WORDS.findall(folded, max(0, start - 40), start)
                found.append((stem, " ".join([*before[-1:], word[0] if word else stem])))
        return found

    def density(self, text: str | None) -> float:
        folded = fold(text)
        total = sum(self.weights[stem] for stem, phrase in self.matches(folded) if phrase not in self.exceptions)
        return total / math.log2(2 + folded.count(" ")) if total else 0.0

    def score(self, text: str | None) -> float:
        density = self.density(text)
        return density / (density + self.threshold)


def _count(rows: DataFrame, terms_of: Callable[[str], Iterable[str]]) -> DataFrame:
    """Number of toxic and of other texts for each term that ``terms_of(text)`` gives."""
    def run(batch: pa.RecordBatch):
        toxic, clean = Counter(), Counter()
        for text, label in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
            (toxic if label else clean).update(terms_of(fold(text)))
        terms = list(toxic | clean)
        yield {"term": pa.array(terms, pa.string()), "toxic": pa.array([toxic[t] for t in terms], pa.int64()),
               "clean": pa.array([clean[t] for t in terms], pa.int64())}

    return (map_batches(rows, run, "term string, toxic long, clean long")
            .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))


def _stems(folded: str) -> set[str]:
    words = set(WORDS.findall(folded))
    return {w[:n] for w in words for n in STEM_LENGTHS if n <= len(w)}


def labelled_texts(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
                   max_rows: int = 20_000) -> DataFrame:
    """Texts with their labels, for training: all of them, or a hash sample of the keys.

    The sample has about ``max_rows`` labels, so it can go to the texts: those are
    read once and never shuffled. Rows without a key, text or label are left
    out; a key with several labels counts as toxic if one says so.
    """
    marks = labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("toxic")).dropna()
    marks = marks.groupBy("key").agg(F.max("toxic").alias("toxic"))
    total = marks.count()
    if total > max_rows:
        marks = marks.where(F.pmod(F.xxhash64("key"), F.lit(2 ** 40)) < 2 ** 40 * max_rows // total)
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).where("text is not null")
    return saved(texts.join(F.broadcast(marks), "key").select("text", "toxic"))


def train(labelled: DataFrame, text: str = "text", label: str = "toxic", min_share: float = 0.02, min_weight: float = 3.0) -> ToxicityModel:
    """Fit on the labelled rows, which are read several times: ``labelled_texts`` prepares them.

    A stem needs ``min_share`` of the toxic texts, which bounds the lexicon, and
    log-odds of at least ``min_weight``.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(label).cast("int").alias("toxic")).dropna()
    sizes = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    bad, good = sizes.get(1, 0), sizes.get(0, 0)
    if not bad:
        return ToxicityModel({})

    least = max(3, math.ceil(min_share * bad))
    common = {r["term"]: r["toxic"] for r in
              _count(rows.where("toxic = 1"), _stems).where(F.col("toxic") >= least).collect()}
    # A stem that nearly always continues the same way is only part of a longer one.
    longest = Counter()
    for stem, n in common.items():
        longest[stem[:-1]] = max(longest[stem[:-1]], n)
    candidates = ToxicityModel({s: 1.0 for s, n in common.items() if longest[s] < 0.9 * n})
    counts = {r["term"]: (r["toxic"], r["clean"]) for r in
              _count(rows, lambda t: {stem for stem, _ in candidates.matches(t)}).collect()}
    weights: dict[str, float] = {}
    for stem in sorted(counts, key=len):
        toxic, clean = counts[stem]
        odds = math.log((toxic + 0.5) / (bad + 1)) - math.log((clean + 0.5) / (good + 1))
        if odds >= min_weight and not any(stem.startswith(s) for s in weights):
            weights[stem] = odds
    model = ToxicityModel(weights)
    harmless = (_count(rows, lambda t: {phrase for _, phrase in model.matches(t)})
                .where("clean >= 3 and clean * 2 > toxic").collect())
    model.exceptions = {r["term"] for r in harmless}
    model.threshold = _threshold(rows, model)
    return model


def _threshold(rows: DataFrame, model: ToxicityModel) -> float:
    """Density that separates the labels best by F1, in steps of 1/8 of a power of two."""
    steps = _count(rows, lambda t: [str(round(8 * math.log2(d)))] if (d := model.density(t)) else []).collect()
    steps = sorted((int(r["term"]), r["toxic"], r["clean"]) for r in steps)
    found, wrong, best = 0, 0, (0.0, 0)
    missed = sum(toxic for _, toxic, _ in steps)
    for step, toxic, clean in reversed(steps):
        found, wrong = found + toxic, wrong + clean
        best = max(best, (2 * found / (found + wrong + missed), -step))
    # A step holds the densities that round to it, so it begins half a step below.
    return 2 ** ((-best[1] - 0.5) / 8)


def score(docs: DataFrame, model: ToxicityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Return ``key`` and ``score``, 0 to 1; 0.5 and more means toxic."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batch: pa.RecordBatch):
        own = shared.value
        yield {"key": batch.column("key"), "score": pa.array([own.score(t) for t in batch.column("text").to_pylist()], pa.float64())}

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return map_batches(rows, run, f"key {kind}, score double").withColumnRenamed("key", key)


def drop_toxic(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``docs`` without the rows whose text scores 0.5 or more."""
    shared, at = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index(text)

    def run(batches):
        for batch in batches:
            yield batch.filter(pa.array([shared.value.score(t) < 0.5 for t in batch.column(at).to_pylist()], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
