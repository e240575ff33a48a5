"""Document fingerprints by I-Match with randomised lexicons, in Spark expressions only.

The lexicon keeps the terms within a band of document frequency, that is of
inverse document frequency: words that nearly every text has and words that
hardly any other has say less about likeness. Copies of a text count once.
``DRAWS`` random draws each order all terms into nested subsets, every one half
as large as the one before; terms outside the lexicon leave them one subset
earlier. A text is hashed on its sorted distinct terms in the smallest subset
that still holds any, and its fingerprint is the list of those hashes.

Two fingerprints are as alike as the share of draws whose hashes agree, which
estimates the overlap of the texts' terms at any length. Equal texts have equal
fingerprints. Terms are picked by the same rule whether or not a text has any
in the band, so a text of common words and its edited copy stay alike. Null and
empty texts share the fingerprint of no terms.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

from listenlab.functions.ranking import rank_in_order
from listenlab.llm.common import saved

DRAWS = 16
DIGITS = 8


def _terms(text: Column) -> Column:
    return F.array_distinct(F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), ""))


def build_lexicon(docs: DataFrame, text: str = "text", min_share: float = 0.0005, max_share: float = 0.1) -> DataFrame:
    """Terms held by ``min_share`` to ``max_share`` of the distinct texts, over all documents.

    ``min_share`` bounds the lexicon: at most the mean number of distinct terms
    of a text divided by it, however many texts there are.
    """
    total = docs.select(F.xxhash64(text)).distinct().count()
    return (docs.select(text).distinct().select(F.explode(_terms(F.col(text))).alias("term")).groupBy("term").count()
            .where(F.col("count").between(min_share * total, max(max_share * total, 2))).select("term"))


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also where a lambda in ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def _digest(band: Column, rest: Column, draw: Column) -> Column:
    """Hash of the terms in the smallest subset of this draw that holds one of them."""
    places = lambda hashes, shift: F.transform(hashes, lambda h: F.shiftrightunsigned(F.xxhash64(h, draw), shift))
    # A subset holds the places below a power of two, so one more bit keeps a term for one more subset.
    mixed = F.concat(places(band, 3), places(rest, 2))
    size = lambda m: F.call_function("shiftleft", F.lit(1).cast("long"), F.length(F.bin(F.array_min(m))))
    kept = _let(mixed, lambda m: _let(size(m), lambda n: F.array_sort(F.filter(m, lambda x: x < n))))
    return F.substring(F.lpad(F.hex(F.xxhash64(kept)), 16, "0"), 1, DIGITS)


def fingerprint(docs: DataFrame, lexicon: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """Return ``keys``, which name a text, and its ``fingerprint``."""
    named = docs.select(*keys, _terms(F.coalesce(text, F.lit(""))).alias("terms"))
    # The lexicon's bound makes it fit for broadcast, so the terms of a text stay where the text is.
    known = F.broadcast(lexicon.select(F.xxhash64("term").alias("id"), F.lit(True).alias("known")))
    rows = named.select(*keys, F.explode_outer(F.transform("terms", lambda t: F.xxhash64(t))).alias("id")).join(known, "id", "left")
    term = F.col("id")
    picked = rows.groupBy(*keys).agg(F.collect_list(F.when(F.col("known"), term)).alias("band"),
                                     F.collect_list(F.when(F.col("known").isNull(), term)).alias("rest"))
    draws = F.sequence(F.lit(1), F.lit(DRAWS))
    digests = F.transform(draws, lambda d: F.coalesce(_digest(F.col("band"), F.col("rest"), d), F.lit("0" * DIGITS)))
    return picked.select(*keys, F.array_join(digests, "").alias("fingerprint"))


def likeness(a: Column, b: Column) -> Column:
    """Share of draws in which two fingerprints agree, 0 to 1."""
    same = [(F.substring(a, d * DIGITS + 1, DIGITS) == F.substring(b, d * DIGITS + 1, DIGITS)).cast("int") for d in range(DRAWS)]
    return sum(same[1:], same[0]) / F.lit(float(DRAWS))


def neighbours(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """(key, next_id): the next document by descending id; the last is followed by the first."""
    ranked = saved(rank_in_order(docs.select(key), [], [key]).select(key, "_rank"))
    after = ranked.select(F.col(key).alias("next_id"), (F.col("_rank") % F.lit(max(1, ranked.count())) + 1).alias("_rank"))
    return ranked.join(after, "_rank").select(key, "next_id")
