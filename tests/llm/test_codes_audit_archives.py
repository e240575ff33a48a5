"""Vector codes, the filter audit and archive conversion against plain versions, on small invented rows."""

from __future__ import annotations

import gzip
import hashlib
import random
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from listenlab.llm import audit, codes, queries, warc

VECTORS = "vec_id long, embedding array<double>, label int, code string"


def plain_codes(x, parts, entries, rounds):
    x = np.floor(np.array(x) * 256).astype(np.int64).reshape(len(x), parts, -1)
    books = x[:entries].transpose(1, 0, 2).copy()
    nearest = lambda: np.array([[((books[p] - row[p]) ** 2).sum(axis=1).argmin() for p in range(parts)] for row in x])
    for _ in range(rounds):
        found = nearest()
        for p in range(parts):
            for e in range(books.shape[1]):
                if (found[:, p] == e).any():
                    books[p, e] = x[found[:, p] == e, p].sum(axis=0) // (found[:, p] == e).sum()
    found = nearest()
    return found, sum(((x[:, p] - books[p][found[:, p]]) ** 2).sum(axis=1) for p in range(parts)), books


@pytest.mark.parametrize("width,count", [(1, 300), (4, 300), (20, 130), (4, 5)])
def test_codes_equal_a_plain_version(spark, monkeypatch, width, count):
    rng = np.random.default_rng(width)
    x = np.concatenate([rng.normal(size=(count, 3 * width)) * 0.2, np.zeros((3, 3 * width))])
    monkeypatch.setattr(codes, "CHUNK_VALUES", 100 * 3 * width)
    odd = [(None, 9), ([], 9), ([float("nan")] * 3 * width, 9), ([None] * 3 * width, 9), ([0.5] * 6 * width, 9)]
    rows = [(i, v.tolist(), i % 2 or None, "own") for i, v in enumerate(x)] + [(1000 + i, v, label, "own") for i, (v, label) in enumerate(odd)]
    found, books = codes.encode(spark.createDataFrame(rows, VECTORS).repartition(3), parts=3, entries=16)
    want, errors, want_books = plain_codes(x, 3, 16, 2)
    assert (books == want_books).all()
    assert {r["vec_id"]: (r["label"], r["code"], r["error"]) for r in found.collect()} == {
        i: (i % 2 or None, bytes(want[i].astype(np.uint8)).hex(), errors[i]) for i in range(len(x))}


def test_neighbours_on_the_curve_are_neighbours_in_space():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    assert (np.abs(np.diff(grid[codes.hilbert_order(grid)], axis=0)).sum(axis=1) == 1).all()


def test_embedding_report(spark, tmp_path):
    x = np.random.default_rng(1).normal(size=(200, 32))
    rows = [(i, v.tolist(), i % 3 or None, "") for i, v in enumerate(x)]
    spark.createDataFrame(rows, VECTORS).write.parquet(f"{tmp_path}/embeddings.parquet")
    want, errors, books = plain_codes(x, 16, 64, 2)
    totals = Counter()
    for row, error in zip(rows, errors):
        totals[row[2]] += error
    digest = hashlib.sha256(",".join(str(v) for v in books.ravel()).encode()).hexdigest()
    found = {tuple(r) for r in queries.compress_vectors(spark, str(tmp_path)).collect()}
    assert found == {(i, bytes(want[i].astype(np.uint8)).hex(), errors[i], totals[rows[i][2]], digest) for i in range(200)}


def test_empty_tables(spark):
    coded, books = codes.encode(spark.createDataFrame([], VECTORS))
    assert coded.count() == 0 and books.size == 0
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert audit.audit_filters(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0


def test_audit_equals_applying_the_filters(spark):
    pick = random.Random(3)
    words = lambda n, of: " ".join(pick.choice("abcdefghij") * pick.randrange(1, of) for _ in range(n))
    texts = [None, "", "one $", "CAPITALS ONLY", words(230, 5), *[words(230, 40) + pick.choice(["", " #", " SHOUTING AT THE END"]) for _ in range(12)]]
    docs = [(i, text, pick.choice([None, "", "a", "b"]), i) for i, text in enumerate(texts + texts[2:9] + texts[4:6])]
    marks = [(i, pick.randrange(2), pick.randrange(2)) for i in range(0, len(docs), 2)] + [(0, None, 1)]
    good, toxic = {i for i, q, _ in marks if q == 1}, {i for i, _, t in marks if t == 1}

    failed = {}
    for i, text, _, _ in docs:
        text = text or ""
        of = text.split()
        conditions = [len(of) < 200, 100 * len(set(of)) < 50 * len(of), 100 * sum("A" <= c <= "Z" for c in text) > 2 * len(text),
                      any(c in "#$%&*|" for c in text), any((t or "") == text for _, t, _, _ in docs[:i])]
        failed[i] = {letter for letter, fails in zip("ABCDE", conditions) if fails}
    want, shapley = {}, defaultdict(int)
    for part in {p or "" for _, _, p, _ in docs}:
        for order in map("".join, permutations("ABCDE")):
            left = {i for i, _, p, _ in docs if (p or "") == part}
            gone = set()
            for step, letter in enumerate(order, 1):
                out = {i for i in left if letter in failed[i]}
                redundant = sum(letter in failed[i] for i in gone)
                left, gone = left - out, gone | out
                unique = sum(failed[i] == {letter} for i in left | gone)
                want[part, order, step] = (len(left), len(out), redundant, unique, len(out & good), len(out & toxic))
                shapley[part, letter] += len(out)
    rows = audit.audit_filters(spark.createDataFrame(docs, "doc_id long, text string, source string, mask long"),
                               spark.createDataFrame(marks, "doc_id long, quality int, toxic int")).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in rows} == {k: v + (shapley[k[0], k[1][k[2] - 1]],) for k, v in want.items()}
    assert len(rows) == len(want)


def test_counters_do_not_overflow(spark):
    many = 2 ** 61
    counts = spark.createDataFrame([("p", 0, True, False, many), ("p", 1, True, True, many)], "part string, mask int, good boolean, toxic boolean, n long")
    rows = {(r["filter_order"], r["step"]): r for r in audit.interactions(counts, "AB").collect()}
    assert rows["AB", 1]["kept"] == rows["AB", 1]["removed"] == rows["BA", 2]["toxic_lost"] == many
    assert rows["BA", 1]["kept"] == 2 * many and rows["AB", 1]["shapley"] == 2 * many


# Invented captures: a record of version 1 and one of version 2 with a space in its address, other content, bad bytes.
HTTP = b"HTTP/1.0 200 OK\r\nServer: test\r\n\r\n"
BODY = b"<p>\xff\xfe same \r\n\r\n WARC/1.1 text " + b"x" * 100


def arc(version, records, tail=b""):
    about = {1: b"1 0 test\nURL IP-address Archive-date Content-type Archive-length\n", 2: b"2 0 test\nmore\n"}[version]
    out = b"filedesc://a.arc 0.0.0.0 20010203040506 text/plain %d\n%s\n" % (len(about), about)
    for url, date, content in records:
        further = b" 200 - - 0 a.arc" if version == 2 else b""
        out += b"%s 192.0.2.1 %s text/html%s %d\n%s\n" % (url, date, further, len(content), content)
    return out + tail


def test_archives_convert_and_read_back(spark, tmp_path):
    old, new = tmp_path / "arc", tmp_path / "warc"
    old.mkdir()
    (old / "one.arc").write_bytes(arc(1, [(b"http://a/", b"19990101", HTTP + BODY), (b"dns:a", b"20010203040506", b"a. 1 IN A")], b"no header\nlost"))
    (old / "two.arc.gz").write_bytes(gzip.compress(arc(2, [(b"http://b/x y", b"20010203040506", HTTP + BODY), (b"http://c/", b"20010203040506", HTTP)])
                                                   + b"http://cut/ 192.0.2.1 20010203040506 text/html 200 - - 0 a.arc 900\nshort"))
    records = warc.read_arc(spark, str(old))
    assert sorted((r["problem"], r["archive"]) for r in records.where("problem is not null").collect()) == [("header", "one.arc"), ("truncated", "two.arc.gz")]
    keyed = records.withColumn("size", F.when(F.length("http_header") > 0, F.concat("archive", "url")))
    warc.write_warc(warc.to_warc(keyed, "size"), str(new))
    found = {r["headers"].get("warc-target-uri", r["headers"].get("warc-filename")): r for r in warc.read_warc(spark, str(new)).collect()}
    kinds = {name: r["headers"]["warc-type"] for name, r in found.items()}
    assert kinds == {"one.arc": "warcinfo", "two.arc.gz": "warcinfo", "http://a/": "response", "dns:a": "resource", "http://b/x y": "revisit", "http://c/": "response"}
    first, again = found["http://a/"], found["http://b/x y"]
    assert (first["http_header"], first["payload"], again["http_header"], again["payload"]) == (HTTP, BODY, HTTP, b"")
    assert first["headers"]["warc-date"] == "1999-01-01T00:00:00Z"
    assert again["headers"]["warc-refers-to"] == first["headers"]["warc-record-id"]
    assert again["headers"]["warc-payload-digest"] == first["headers"]["warc-payload-digest"] == "sha256:" + hashlib.sha256(BODY).hexdigest()
    assert found["dns:a"]["payload"] == b"a. 1 IN A"


def test_no_archives_convert_to_none(spark, tmp_path):
    records = warc.read_arc(spark, str(tmp_path)).withColumn("key", F.lit(1))
    warc.write_warc(warc.to_warc(records), str(tmp_path / "new"))
    assert warc.read_warc(spark, str(tmp_path / "new")).count() == 0
