"""Personal data in texts, by anchor expansion.

One Aho-Corasick pass finds the anchors: at-signs, digits, plus signs, URL
schemes and account cues. A small deterministic parser expands each anchor to
its boundaries and validates it, so cost follows the number of anchors.

Kinds, in their order: ``email``, ``ip``, ``card`` (16 to 19 digits, Luhn),
``phone`` (8 to 15 digits after a plus sign), ``login`` (user information in a
URL) and ``account`` (an IBAN after its cue, with a right checksum). Matches of
a kind do not overlap; of overlapping candidates the leftmost counts, and one
that fails its validation is not tried again from a later character.

A null or empty text has no spans. Positions are code points, end exclusive.
"""

from __future__ import annotations

import re
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from listenlab.llm.common import map_batches

KINDS = ["email", "ip", "card", "phone", "login", "account"]
SPAN = "array<struct<kind:string,start:int,end:int>>"

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
NUMBER = re.compile(r"[0-9]+")
ADDRESS_TAIL = re.compile(r"\.([0-9]+)\.([0-9]+)\.([0-9]+)")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
LOGIN = re.compile(r"[^\s/@:]+(?::[^\s/@]*)?(?=@)")
ACCOUNT = re.compile(r"[\s:]*([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{2,4}){3,8})\b")


def luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def iban(text: str) -> bool:
    code = text.replace(" ", "")
    return 15 <= len(code) <= 34 and int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


@cache
def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for cue, kind in [("@", "at"), ("+", "plus"), ("://", "scheme"), ("IBAN", "account"), *((d, "digit") for d in "0123456789")]:
        found.add_word(cue, kind)
    found.make_automaton()
    return found


def find_spans(text: str) -> list[tuple[str, int, int]]:
    """All spans of a text, by start and then kind."""
    spans, free = [], dict.fromkeys(KINDS, 0)

    def keep(kind: str, start: int, end: int, valid: bool) -> None:
        free[kind] = end
        if valid:
            spans.append((kind, start, end))

    for last, anchor in _anchors().iter(text):
        if anchor == "digit":
            if last >= free["ip"]:
                first = NUMBER.match(text, last)
                rest = ADDRESS_TAIL.match(text, first.end())
                parts = (first[0], *rest.groups()) if rest else ()
                keep("ip", last, (rest or first).end(), bool(rest) and all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in parts))
            if last >= free["card"] and (m := CARD.match(text, last)):
                digits = m[0].replace(" ", "").replace("-", "")
                keep("card", last, m.end(), 16 <= len(digits) <= 19 and luhn(digits))
        elif anchor == "at":
            start = last
            while start > free["email"] and text[start - 1] in LOCAL:
                start -= 1
            if start < last and (m := DOMAIN.match(text, last + 1)):
                keep("email", start, m.end(), True)
        elif anchor == "plus":
            if last >= free["phone"] and (m := PHONE.match(text, last)):
                keep("phone", last, m.end(), 8 <= sum(map(str.isdigit, m[0])) <= 15)
        elif anchor == "scheme":
            if last >= free["login"] and (m := LOGIN.match(text, last + 1)):
                keep("login", m.start(), m.end(), True)
        elif last >= free["account"] and (m := ACCOUNT.match(text, last + 1)):
            keep("account", m.start(1), m.end(1), iban(m[1]))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def redact_text(text: str, spans: list[tuple[str, int, int]]) -> str:
    """Replace every span by its kind in brackets; overlapping spans become one."""
    out, at = [], 0
    for kind, start, end in spans:
        if start >= at:
            out += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join(out) + text[at:]


def detect(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Return ``key`` and ``spans``, an array of (kind, start, end)."""
    def run(batch: pa.RecordBatch):
        names = ("kind", "start", "end")
        found = [[dict(zip(names, s)) for s in find_spans(t or "")] for t in batch.column("text").to_pylist()]
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        yield {"key": batch.column("key"), "spans": pa.array(found, kind)}

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return map_batches(rows, run, f"key {kind}, spans {SPAN}").withColumnRenamed("key", key)


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by ``[kind]``; null texts stay null."""
    at = docs.columns.index(text)

    def run(batches):
        for batch in batches:
            clean = [t and redact_text(t, find_spans(t)) for t in batch.column(at).to_pylist()]
            yield batch.set_column(at, batch.schema.field(at), pa.array(clean, batch.schema.types[at]))

    return docs.mapInArrow(run, docs.schema)


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined in their order."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
