"""Training preparation: class balance, seeded splits, imputation, encodings.

Splits are exact and reproducible: every row gets the MD5 of
``seed:user_id:track_id``; within a class, the rows with the smallest hashes
form the test side. Rows are counted by their hash's leading bits. These decide
the side of all rows but those around the last test row, and only they are
moved and ranked. The result does not depend on partitioning or input order.
``randomSplit`` and ``sampleBy`` give neither exact sizes nor that
independence.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window, functions as F

from listenlab.functions.ranking import hash_chunk, seeded_hash
from listenlab.operators.labels import TRAINING_FEATURES
from listenlab.operators.profile import exact_quantiles, long_values


def pair_rows(listens: DataFrame) -> DataFrame:
    """One row per (user, non-null track) with preference = more than one play."""
    pairs = listens.where(F.col("track_id").isNotNull()).groupBy("user_id", "track_id").agg(
        F.count(F.lit(1)).alias("_n"))
    return pairs.select("user_id", "track_id", (F.col("_n") > 1).cast("int").alias("preference"))


def class_counts(rows: DataFrame, label: str = "preference") -> DataFrame:
    return rows.groupBy(label).agg(F.count(F.lit(1)).alias("n"))


def class_balance(rows: DataFrame, label: str = "preference") -> DataFrame:
    """Rows per class and whether the table is trainable and stratifiable."""
    counts = class_counts(rows, label)
    everything = Window.partitionBy()  # one row per class: a handful of rows
    k = F.count(F.lit(1)).over(everything)
    smallest = F.min("n").over(everything)
    return counts.select(F.col(label).cast("int").alias(label), F.col("n").cast("long").alias("n"),
                         (k >= 2).alias("trainable"), ((k >= 2) & (smallest >= 2)).alias("stratifiable"))


def class_weights(rows: DataFrame, label: str = "preference") -> DataFrame:
    """Balanced weights n / (classes * n_class) per class."""
    counts = class_counts(rows, label)
    everything = Window.partitionBy()  # one row per class
    n = F.sum("n").over(everything)
    k = F.count(F.lit(1)).over(everything)
    return counts.select(F.col(label).cast("int").alias(label), F.col("n").cast("long").alias("n_class"),
                         (n / (k * F.col("n"))).cast("double").alias("weight"))


CHUNK_BITS = 12


def _hashed(rows: DataFrame, seed: int, keys: tuple[str, ...]) -> DataFrame:
    hashed = rows.withColumn("_h", seeded_hash(seed, *keys))
    return hashed.withColumn("_chunk", hash_chunk(F.col("_h"), CHUNK_BITS))


def _chunk_counts(hashed: DataFrame, label) -> dict:
    """Rows per class and chunk of the hash: 4,096 numbers per class at most."""
    counts: dict = {}
    for r in hashed.groupBy(label.alias("label"), "_chunk").agg(F.count(F.lit(1)).alias("n")).collect():
        counts.setdefault(r["label"], {})[r["_chunk"]] = r["n"]
    return counts


def _with_side(hashed: DataFrame, label, counts: dict, quotas: dict, keys: tuple[str, ...]) -> DataFrame:
    """Replace the hash by ``side``: ``test`` for the first ``quotas`` rows of each class, in hash order."""
    last, left = {}, {}  # the chunk in which a class's quota ends, and what is left of it there
    for c, chunks in counts.items():
        last[c], left[c] = 1 << CHUNK_BITS, quotas[c]
        for chunk in sorted(chunks):
            if chunks[chunk] > left[c]:
                last[c] = chunk
                break
            left[c] -= chunks[chunk]
    columns = [c for c in hashed.columns if c not in ("_h", "_chunk")]
    if not counts:
        return hashed.select(*columns, F.lit("train").alias("side"))
    of = lambda values: F.create_map(*(F.lit(x) for pair in values.items() for x in pair))[label]
    side = lambda test: F.when(test, "test").otherwise("train").alias("side")
    rank = F.row_number().over(Window.partitionBy("_chunk", label).orderBy("_h", *keys))
    close = hashed.where(F.col("_chunk") == of(last)).withColumn("_rank", rank)
    around = {(r["label"], r["_rank"] - left[r["label"]]): r["_h"]  # the last test row of each class and the next row
              for r in close.where(F.col("_rank").between(of(left), of(left) + 1)).select(label.alias("label"), "_rank", "_h").collect()}
    if all(left[c] == 0 or around[c, 0] != around[c, 1] for c in counts):
        end = {c: around[c, 0] if left[c] else "g" if last[c] == 1 << CHUNK_BITS else f"{last[c]:03x}" for c in counts}
        return hashed.select(*columns, side(F.col("_h") <= of(end)))
    # Rows with the same keys are on both sides.
    clear = hashed.where(F.col("_chunk") != of(last)).select(*columns, side(F.col("_chunk") < of(last)))
    return clear.unionByName(close.select(*columns, side(F.col("_rank") <= of(left))))


def random_split(rows: DataFrame, test_fraction: float = 0.2, seed: int = 42,
                 keys: tuple[str, ...] = ("user_id", "track_id")) -> DataFrame:
    """Add ``side``: exactly ``ceil(test_fraction * n)`` rows are ``test``."""
    hashed, everything = _hashed(rows, seed, keys), F.lit(0)
    counts = _chunk_counts(hashed, everything)
    n = sum(sum(chunks.values()) for chunks in counts.values())
    return _with_side(hashed, everything, counts, {0: math.ceil(test_fraction * n)}, keys)


def stratified_quotas(counts: dict[int, int], test_fraction: float) -> dict[int, int]:
    """Test rows per class: floor shares, then largest remainders (ties to lower label)."""
    n = sum(counts.values())
    t = math.ceil(test_fraction * n)
    base = {c: (t * m) // n for c, m in counts.items()}
    rema = {c: t * m - base[c] * n for c, m in counts.items()}
    missing = t - sum(base.values())
    for c in sorted(counts, key=lambda c: (-rema[c], c))[:missing]:
        base[c] += 1
    return base


def stratified_split(rows: DataFrame, test_fraction: float = 0.3, seed: int = 42,
                     label: str = "preference", keys: tuple[str, ...] = ("user_id", "track_id")) -> DataFrame:
    """Add ``side`` keeping class shares; fails for one class or a class under two rows."""
    hashed = _hashed(rows, seed, keys)
    chunks = _chunk_counts(hashed, F.col(label))
    counts = {c: sum(n.values()) for c, n in chunks.items()}
    if len(counts) < 2:
        raise ValueError("stratified split needs at least two classes")
    if min(counts.values()) < 2:
        raise ValueError("stratified split needs at least two rows in every class")
    return _with_side(hashed, F.col(label), chunks, stratified_quotas(counts, test_fraction), keys)


def fit_medians(rows: DataFrame, features: list[str]) -> dict[str, float | None]:
    """Exact median per feature over non-null values (mean of the middle two)."""
    vals = long_values(rows, features)
    meds = exact_quantiles(vals, "column", [0.5]).collect()  # one row per feature
    out = {f: None for f in features}
    out.update({r["column"]: r["v"] for r in meds})
    return out


def median_impute(rows: DataFrame, features: list[str], fit_rows: DataFrame | None = None) -> DataFrame:
    """Replace nulls by the median fitted on ``fit_rows`` (default: all rows).

    Features become double; a feature null everywhere in the fitting rows
    stays null.
    """
    medians = fit_medians(fit_rows if fit_rows is not None else rows, features)
    return rows.withColumns({
        f: F.coalesce(F.col(f).cast("double"), F.lit(medians[f]).cast("double")) for f in features})


CATEGORICAL = ["mode", "key", "time_signature"]


def category_text(c: str):
    return F.coalesce(F.col(c).cast("string"), F.lit("UNK"))


def one_hot_slots(df: DataFrame, features: list[str] = CATEGORICAL, key: str = "track_id",
                  fitted: DataFrame | None = None) -> DataFrame:
    """Per row and categorical feature: category text, its slot and the slot count.

    Categories are fitted on ``fitted`` (default: the same rows): the
    distinct texts of each feature sorted ascending. A category unseen at
    fitting time gets a null slot (an all-zero indicator).
    """
    long = df.select(key, F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), category_text(f).alias("category")) for f in features])).alias("s")
    ).select(key, "s.feature", "s.category")
    src = fitted if fitted is not None else df
    cats = src.select(F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), category_text(f).alias("category")) for f in features])).alias("s")
    ).select("s.feature", "s.category").distinct()
    w = Window.partitionBy("feature").orderBy("category")
    slots = cats.select("feature", "category", (F.row_number().over(w) - 1).cast("int").alias("slot"),
                        F.count(F.lit(1)).over(Window.partitionBy("feature")).cast("int").alias("n_slots"))
    n_slots = slots.select("feature", "n_slots").distinct()
    out = long.join(slots.drop("n_slots"), ["feature", "category"], "left").join(n_slots, "feature", "left")
    return out.select(key, "feature", "category", "slot", "n_slots")


# Oracle SQL (DuckDB dialect).

_PAIRS = """(SELECT user_id, track_id, CAST(count(*) > 1 AS INTEGER) AS preference
  FROM listens WHERE track_id IS NOT NULL GROUP BY user_id, track_id)"""

CLASS_BALANCE_SQL = f"""
WITH c AS (SELECT preference, count(*) AS n FROM {_PAIRS} GROUP BY preference)
SELECT preference, n, (SELECT count(*) FROM c) >= 2 AS trainable,
       (SELECT count(*) FROM c) >= 2 AND (SELECT min(n) FROM c) >= 2 AS stratifiable FROM c"""

CLASS_WEIGHTS_SQL = f"""
WITH c AS (SELECT preference, count(*) AS n FROM {_PAIRS} GROUP BY preference)
SELECT preference, n AS n_class, CAST((SELECT sum(n) FROM c) AS DOUBLE) / ((SELECT count(*) FROM c) * n) AS weight FROM c"""

RANDOM_SPLIT_SQL = f"""
SELECT user_id, track_id, preference,
       CASE WHEN row_number() OVER (ORDER BY md5(concat_ws(':', '42', user_id, track_id)), user_id, track_id)
                 <= ceil(0.2 * count(*) OVER ()) THEN 'test' ELSE 'train' END AS side
FROM {_PAIRS}"""

STRATIFIED_SPLIT_SQL = f"""
WITH p AS {_PAIRS},
c AS (SELECT preference, count(*) AS n FROM p GROUP BY preference),
t AS (SELECT CAST(ceil(0.3 * sum(n)) AS BIGINT) AS t, sum(n) AS n FROM c),
b AS (SELECT c.preference, (t.t * c.n) // t.n AS base, t.t * c.n - ((t.t * c.n) // t.n) * t.n AS rem, t.t FROM c, t),
q AS (SELECT preference, base + CASE WHEN row_number() OVER (ORDER BY rem DESC, preference)
                                      <= t - (SELECT sum(base) FROM b) THEN 1 ELSE 0 END AS quota FROM b)
SELECT user_id, track_id, preference,
       CASE WHEN row_number() OVER (PARTITION BY preference ORDER BY md5(concat_ws(':', '42', user_id, track_id)), user_id, track_id)
                 <= (SELECT quota FROM q WHERE q.preference = p.preference) THEN 'test' ELSE 'train' END AS side
FROM p"""

ONE_HOT_AUDIO_CATEGORIES_SQL = """
WITH l AS (SELECT track_id, f AS feature, coalesce(CAST(v AS VARCHAR), 'UNK') AS category FROM audio_features,
           (VALUES ('mode'), ('key'), ('time_signature')) t(f),
           LATERAL (SELECT CASE f WHEN 'mode' THEN mode WHEN 'key' THEN key ELSE time_signature END AS v)),
s AS (SELECT feature, category, CAST(row_number() OVER (PARTITION BY feature ORDER BY category) - 1 AS INTEGER) AS slot,
             CAST(count(*) OVER (PARTITION BY feature) AS INTEGER) AS n_slots
      FROM (SELECT DISTINCT feature, category FROM l))
SELECT l.track_id, l.feature, l.category, s.slot, s.n_slots FROM l JOIN s USING (feature, category)"""


def _median_impute_sql() -> str:
    from listenlab.operators.labels import TRAINING_TABLE_SQL
    cols = ", ".join(f"coalesce(CAST({f} AS DOUBLE), (SELECT median(CAST({f} AS DOUBLE)) FROM tt)) AS {f}"
                     for f in TRAINING_FEATURES)
    return f"WITH tt AS ({TRAINING_TABLE_SQL}) SELECT user_id, track_id, {cols} FROM tt"


MEDIAN_IMPUTE_SQL = _median_impute_sql()
