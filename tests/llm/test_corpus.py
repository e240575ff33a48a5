"""Operators that compare texts or vectors with each other, against brute force on small invented rows."""

from __future__ import annotations

import random
import tracemalloc
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from listenlab.llm import fingerprints, jaccard, mixing, queries, repeats, vectors
from listenlab.llm.components import connected_components


def groups_of(ids, links):
    group = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return group


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, key string, n long")


def near_copies(seed, bases=4, copies=40, words=40):
    pick = random.Random(seed)
    made = []
    for _ in range(bases):
        base = [f"w{pick.randrange(5000)}" for _ in range(words)]
        for _ in range(copies):
            text = list(base)
            for _ in range(pick.choice([0, 0, 1, 1, 2])):
                text[pick.randrange(words)] = f"e{pick.randrange(5000)}"
            made.append(pick.choice([" ", "\n"]).join(text))
    return made


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, 100 + i) for i in range(30)] + [(7, 7)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r["id"]: r["component"] for r in found} == groups_of({x for p in links for x in p}, links)


def test_similarity_join_equals_all_pairs(spark, monkeypatch):
    texts = [None, "", " \n", "One two", "one  TWO", "one two three", *near_copies(1)]
    sets = {}
    for i, text in enumerate(texts):
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    want = groups_of(sets, links)
    for few in (jaccard.FEW, 2, 1000):
        monkeypatch.setattr(jaccard, "FEW", few)
        rows = jaccard.near_duplicates(documents(spark, texts)).collect()
        assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == {i: (len(s), want[i]) for i, s in sets.items()}
    assert jaccard.near_duplicates(documents(spark, texts).limit(0)).count() == 0


def test_near_duplicates_of_stock_sentences_in_blocks(spark, monkeypatch):
    """Made-up texts of 1 to 40 stock sentences, so that most share frequent shingles but few are similar."""
    pick = random.Random(8)
    stock = [" ".join(f"s{i}w{w}" for w in range(9)) for i in range(12)]
    texts = [" ".join(pick.choice(stock) for _ in range(pick.choice([1, 2, 3, 5, 8, 20, 40]))) for _ in range(260)]
    texts = [t + pick.choice(["", "", f" end{n}"]) for n, t in enumerate(texts)]
    sets = {i: {tuple(w[p:p + 5]) for p in range(len(w) - 4)} for i, w in enumerate(t.split() for t in texts)}
    want = groups_of(sets, [(a, b) for a, b in combinations(sets, 2) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])])
    monkeypatch.setattr(jaccard, "FEW", 2)
    for block in (16, 512):
        monkeypatch.setattr(jaccard, "BLOCK", block)
        assert {r["doc_id"]: r["component_id"] for r in jaccard.near_duplicates(documents(spark, texts)).collect()} == want


def test_sketches_rule_out_unrelated_texts_and_no_similar_ones():
    rng = random.Random(5)
    for size in (3, 64, 65, 900, 5000):
        words = [str(rng.random()) for _ in range(size * 2)]
        own = jaccard.shingle_set(" ".join(words[:size]))
        for start, end in ((0, size), (0, size * 6 // 5), (size // 10, size), (size, 2 * size)):
            other = jaccard.shingle_set(" ".join(words[start:end]))
            apart = jaccard.least_apart(jaccard._sketch(own), jaccard._sketch(other))
            assert apart <= len(np.setxor1d(own, other))
            if start == size >= 64:
                assert apart * 180 > (len(own) + len(other)) * 20


def test_only_candidates_with_close_sketches_are_compared(spark):
    texts = [" ".join(f"w{i if n > 4 else 0}-{n}" for n in range(100)) for i in range(3)]
    sets = [jaccard.shingle_set(t) for t in texts]
    sketches = spark.createDataFrame([(i, len(s), bytearray(jaccard._sketch(s))) for i, s in enumerate(sets)] + [
        (3, len(sets[0]), bytearray(jaccard._sketch(sets[0])))], "key long, n int, sketch binary")
    pairs = spark.createDataFrame([(0, 1), (0, 2), (1, 2), (0, 3)], "a long, b long")
    assert [tuple(r) for r in jaccard._close(pairs, sketches).collect()] == [(0, 3)]


def test_similar_vectors_against_all_pairs(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(60, 24))
    x = np.concatenate([base, base[:40] + rng.normal(size=(40, 24)) * 0.15, base[:5]])
    rows = [(i, v.tolist(), i % 60 % 2) for i, v in enumerate(x)] + [(500, None, 1), (501, [0.0] * 24, 1), (502, [float("nan")] * 24, 1), (503, base[0].tolist(), None)]
    found = {r["vec_id"]: r for r in vectors.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = [(a, b) for a, b in combinations(range(len(x)), 2) if rows[a][2] == rows[b][2] and unit[a] @ unit[b] >= 0.93]
    count = Counter(i for p in links for i in p)
    assert len(found) == len(rows)
    assert all(found[i]["n_links"] <= count[i] for i in range(len(x)))
    assert sum(r["n_links"] for r in found.values()) >= 0.9 * 2 * len(links) > 0
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i in (500, 501, 502, 503))


@pytest.mark.parametrize("rotations", vectors.TABLES)
def test_buckets_find_pairs_near_the_least_cosine(rotations):
    rng = np.random.default_rng(rotations)
    a, b = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in rng.normal(size=(2, 400, 64)))
    b -= (a * b).sum(axis=1, keepdims=True) * a
    near = 0.931 * a + (1 - 0.931 ** 2) ** 0.5 * b / np.linalg.norm(b, axis=1, keepdims=True)
    found = np.zeros(len(a), bool)
    for table in range(vectors.TABLES[rotations]):
        own, other = (vectors.buckets(x, table, rotations) for x in (a, near))
        found |= (own[:, :, None] == other[:, None, :]).any(axis=(1, 2))
    assert found.mean() >= 0.99


def test_repeated_passages_equal_brute_force(spark):
    pick = random.Random(6)
    prose = lambda n: "".join(pick.choices("abcdefgh é", k=n))
    passage, other = prose(300), prose(215)
    texts = [None, "", "short", prose(150) + passage + prose(90), passage + prose(20), prose(400), "ab" * 300, prose(10) + other + prose(300) + other, passage[:199], passage[40:260]]
    raw = [(t or "").encode() for t in texts]
    counts = Counter(b[i:i + 200] for b in raw for i in range(len(b) - 199))
    for row in repeats.remove_repeats(documents(spark, texts)).collect():
        own, covered = raw[row["doc_id"]], set()
        for i in range(len(own) - 199):
            if counts[own[i:i + 200]] > 1:
                covered.update(range(i, i + 200))
        assert row["kept"] == bytes(b for i, b in enumerate(own) if i not in covered)
        assert sum(r["end"] - r["start"] for r in row["removed"]) == len(covered)


def test_slices_of_a_long_text_find_the_same_runs(monkeypatch):
    raw = np.random.default_rng(3).integers(97, 101, 5000).astype(np.uint8)
    whole = repeats.find_runs(raw)
    monkeypatch.setattr(repeats, "SLICE", 700)
    sliced = repeats.find_runs(raw)
    assert len(whole["start"]) > 20 and whole["count"].sum() == 4801
    assert all((whole[name] == sliced[name]).all() for name in whole)


def test_fingerprints_follow_likeness(spark):
    pick = random.Random(8)
    texts = [" ".join(f"w{pick.randrange(400)}" for _ in range(60)) for _ in range(40)]
    edited = [" ".join(t.split()[:50] + u.split()[:10]) for t, u in zip(texts, texts[1:] + texts[:1])]
    docs = documents(spark, [None, "", *texts, *texts[:3], *edited])
    prints = fingerprints.fingerprint(docs, fingerprints.build_lexicon(docs), ["doc_id"])
    found = {r["doc_id"]: r["fingerprint"] for r in prints.collect()}
    assert found[0] == found[1] and [found[i] for i in (2, 3, 4)] == [found[i] for i in (42, 43, 44)]
    pairs = spark.createDataFrame([(found[2 + i], found[45 + i], found[2 + (i + 7) % 40]) for i in range(40)], "a string, near string, far string")
    means = pairs.select(F.avg(fingerprints.likeness(F.col("a"), F.col("near"))), F.avg(fingerprints.likeness(F.col("a"), F.col("far")))).first()
    assert means[0] > 0.5 > 0.25 > means[1]


def test_near_copies_in_a_third_of_the_rows_stay_alike(spark):
    pick = random.Random(9)
    words = lambda n: [f"w{pick.randrange(400)}" for _ in range(n)]
    base = [f"b{i}" for i in range(60)]
    copies = [" ".join(base)] + [" ".join(base[:k] + words(2) + base[k + 2:]) for k in range(0, 58, 2)]
    docs = documents(spark, [*copies, *(" ".join(words(60)) for _ in range(60))])
    prints = fingerprints.fingerprint(docs, fingerprints.build_lexicon(docs), ["doc_id"])
    found = {r["doc_id"]: r["fingerprint"] for r in prints.collect()}
    pairs = spark.createDataFrame([(found[0], found[i], found[i + 30]) for i in range(1, 30)], "a string, near string, far string")
    means = pairs.select(F.avg(fingerprints.likeness(F.col("a"), F.col("near"))), F.avg(fingerprints.likeness(F.col("a"), F.col("far")))).first()
    assert means[0] > 0.7 and means[1] < 0.1


def test_lexicon_counts_copies_once(spark):
    pick = random.Random(10)
    docs = documents(spark, ["one text in many rows"] * 30 + [" ".join(f"w{pick.randrange(400)}" for _ in range(60)) for _ in range(60)])
    terms = {r["term"] for r in fingerprints.build_lexicon(docs).collect()}
    assert {"one", "text", "in", "many", "rows"} <= terms


def test_neighbours_wrap_around(spark):
    pairs = fingerprints.neighbours(spark.createDataFrame([(3,), (10,), (7,)], "doc_id long")).collect()
    assert {tuple(r) for r in pairs} == {(10, 7), (7, 3), (3, 10)}


def test_documents_without_an_id_get_fingerprints(spark, tmp_path):
    rows = [(None, "first of no id"), (None, "second of no id"), (4, "four words are here"), (4, "four again"), (9, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.fingerprint_documents(spark, str(tmp_path)).collect()
    assert Counter((r["doc_id"], r["n_chars"]) for r in found) == Counter((i, len(t or "")) for i, t in rows)


def test_mix_reaches_its_targets_and_repeats(spark):
    pick = random.Random(1)
    rows = [(i, "w " * pick.randint(0, 30), pick.choice(["a", "a", "a", "b", "c", None])) for i in range(400)] + [(900, None, "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix(docs, [5.0, 2.0, 1.0]).toPandas()
    assert len(mixed) == len(rows) and mixed["copies"].between(0, 3).all()
    taken = mixed.assign(taken=mixed["size"] * mixed["copies"]).groupby(["target", "source_size"], as_index=False)["taken"].sum()
    assert (abs(taken["taken"] - taken["target"]) <= 1).all() and (taken["target"] <= 3 * taken["source_size"]).all()
    assert abs(taken["target"].sum() - mixed["size"].sum()) < 1e-6
    again = mixing.mix(docs.repartition(3), [5.0, 2.0, 1.0]).toPandas()
    assert dict(zip(mixed["doc_id"], mixed["copies"])) == dict(zip(again["doc_id"], again["copies"]))


def test_fit_counts_finds_an_exact_sum():
    taken = mixing.fit_counts(np.array([6, 10, 15]), np.array([2, 3, 1]), 31)
    assert (np.array([6, 10, 15]) * taken).sum() == 31


def test_counting_repeated_shingles_takes_little_memory_beside_them():
    """Made-up sets of which neighbours share a few shingles."""
    sets = [np.arange(n * 990, n * 990 + 1000, dtype=np.uint64) for n in range(1000)]
    tracemalloc.start()
    tokens, counts = jaccard.repeated_tokens(sets)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(tokens) == 9990 and set(counts.tolist()) == {2}
    assert peak < 1.5 * sum(s.nbytes for s in sets)
    assert jaccard.repeated_tokens([np.zeros(0, np.uint64)] * 2)[0].size == 0
