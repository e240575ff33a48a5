"""Operators that look at one text at a time, against plain versions of the same rules.

All names, numbers, credentials and insults here are made up for the tests.
"""

from __future__ import annotations

import base64
import os
import random
import re

import pytest
import tiktoken

from listenlab.llm import bpe, language, pii, secrets, toxicity

SCHEMA = "doc_id long, text string, size string, score string"


def table(spark, texts):
    """Documents with two extra columns whose names operators use themselves."""
    return spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def rank_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_bpe_equals_tiktoken_and_decodes(spark, rank_path):
    with open(rank_path, "rb") as file:
        ranks = {base64.b64decode(t): int(n) for t, n in map(bytes.split, file)}
    own = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    pick = random.Random(3)
    texts = [None, "", "a" * 3000, " " * 500, "!?" * 400, "it's <|endoftext|>"]
    texts += ["".join(pick.choices("aäbcé ß日\n\t\x1c\x85 '_sdle01½²Ⅷ.,-😀", k=n)) for n in [1, 3, 9, 50, 300] * 12]
    decoded = bpe.decode(bpe.encode(table(spark, texts), rank_path), rank_path).collect()
    assert len(decoded) == len(texts)
    for row in decoded:
        text = texts[row["doc_id"]] or ""
        assert row["ids"] == own.encode_ordinary(text)
        assert row["decoded"] == text.encode()


def test_languages_of_held_out_texts(spark):
    pick = random.Random(5)
    words = {"en": "the of and with that there these house".split(), "de": "der die und nicht schön ist größer haus".split()}
    rows = [(i, " ".join(pick.choices(words[lang], k=12)), lang) for i, lang in enumerate(["en", "de"] * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(docs.where("doc_id < 80"))
    odd = spark.createDataFrame([(900, None, None), (901, "", None), (902, "12 — 34", None), (903, "und die " * 300_000, None)], docs.schema)
    found = {r["doc_id"]: r for r in language.predict(docs.where("doc_id >= 80").union(odd), model).collect()}
    assert all(found[i]["lang_pred"] == lang for i, _, lang in rows[80:])
    assert [found[i]["lang_pred"] for i in (900, 901, 902, 903)] == ["und", "und", "und", "de"]
    assert language.predict(docs.limit(0), model).count() == 0
    assert language.predict(docs, language.train(docs.limit(0))).where("lang_pred <> 'und'").count() == 0


EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def plain_personal_data(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    found = [("email", m) for m in EMAIL.finditer(text)]
    found += [("ip", m) for m in ADDRESS.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
    found += [("card", m) for m in CARD.finditer(text) if 16 <= len(digits(m)) <= 19 and pii.luhn(digits(m))]
    found += [("phone", m) for m in PHONE.finditer(text) if 8 <= len(digits(m)) <= 15]
    return sorted((kind, *m.span()) for kind, m in found)


def test_personal_data_equals_the_patterns():
    pick = random.Random(7)
    parts = ["a@b.co", "@", "x.y", "1.2.3.4", "256.1.1.1", "4111 1111-1111 1111", "+1 (555) 123-4567", ".", " ", "-", "+", "é", "7", "00", "(", "a@b@c.de", "1.2.3.4.5.6.7.8"]
    for _ in range(4000):
        text = "".join(pick.choices(parts, k=pick.randint(0, 9)))
        base = sorted(s for s in pii.find_spans(text) if s[0] in ("email", "ip", "card", "phone"))
        assert base == plain_personal_data(text), text


def test_redaction_keeps_the_rest(spark):
    # The user information and the address that it seems to form overlap, so they are replaced as one.
    docs = table(spark, ["mail a@b.co or https://me:pw@host.org/x now", None, "", "IBAN GB82 WEST 1234 5698 7654 32."])
    assert [r["text"] for r in pii.redact(docs).orderBy("doc_id").collect()] == [
        "mail [email] or https://[login]/x now", None, "", "IBAN [account]."]


ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


def test_secrets_equal_the_patterns(spark):
    pick = random.Random(9)
    parts = ["password=", "Token: ", "apikey", "API_KEY", '" = "', "abc123", "AKIA", "ABCDEFGH12345678", "0123456789abcdef", "é😀", " ", "tok", "secret"]
    texts = [None, "", *("".join(pick.choices(parts, k=pick.randint(1, 10))) for _ in range(300))]

    def plain(text):
        found = [(m.start(), 0, m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
        found += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        return sorted(found + [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24])

    for row in secrets.scan(table(spark, texts)).collect():
        assert [tuple(s) for s in row["spans"]] == plain(texts[row["doc_id"]] or ""), texts[row["doc_id"]]


def test_trigram_queries():
    assert secrets.trigram_query("AKIA[A-Z0-9]+") == [[{"aki", "kia"}]]
    assert secrets.trigram_query("(abcd|xyz)[0-9]") != []
    assert secrets.trigram_query("[0-9a-f]{24,}") == []


def test_toxicity_learns_stems_and_sees_through_disguise(spark):
    pick = random.Random(2)
    words = "river table green walk under seven music paper".split()
    text = lambda bad: " ".join(pick.choices(words, k=20) + (["grumblo" + pick.choice(["", "ing", "est"])] if bad else []))
    rows = [(text(i % 4 == 0), int(i % 4 == 0)) for i in range(200)]
    model = toxicity.train(spark.createDataFrame(rows, "text string, toxic int"))
    assert list(model.weights) == ["grumblo"]
    docs = table(spark, ["you Grumbl0 of a walk", "green grumblо", "river music", "", None])
    scores = {r["doc_id"]: r["score"] for r in toxicity.score(docs, model).collect()}
    assert scores[0] >= 0.5 and scores[1] >= 0.5 and scores[2] == scores[3] == scores[4] == 0
    assert toxicity.drop_toxic(docs, model).count() == 3
    assert toxicity.score(docs, toxicity.train(spark.createDataFrame([], "text string, toxic int"))).where("score > 0").count() == 0


def test_labels_meet_their_texts(spark):
    docs = spark.createDataFrame([(1, "a", 7), (2, None, 7), (3, "c", 7), (None, "d", 7), (5, "e", 7)], "doc_id long, text string, toxic int")
    labels = spark.createDataFrame([(1, 0), (1, 1), (2, 1), (3, None), (None, 1), (5, 0)], "doc_id long, toxic int")
    assert sorted(map(tuple, toxicity.labelled_texts(docs, labels).collect())) == [("a", 1), ("e", 0)]
    many = spark.range(4000).selectExpr("id doc_id", "'t' text", "1 toxic")
    assert 300 < toxicity.labelled_texts(many, many, max_rows=400).count() < 500


def test_numbers_of_any_length_are_no_address(spark):
    long = "0" * 5000
    assert ("ip", 0, 5006) in pii.find_spans(f"{long}.1.1.1")
    assert not [s for s in pii.find_spans(f"{'9' * 5000}.1.1.1") if s[0] == "ip"]
    assert pii.redact_text(f"{long}.1.1.1", pii.find_spans(f"{long}.1.1.1")) == "[ip]"
