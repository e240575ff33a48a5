"""Secret scan with a trigram index, in Spark expressions only.

Each rule's regular expression gives a Boolean trigram query: literal runs that
every match must contain. The index holds a posting (trigram, document) for
every trigram that some rule asks for. Grouping the postings by document
intersects them, so a common trigram never gathers in one task; rules are then
run on their candidates alone. A rule without a mandatory trigram, like a run
of hex digits, scans every text.

A null or empty text has no secrets. Rows with a null id cannot be looked up,
so every rule scans them. Positions are code points, end exclusive.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import product
from re import _constants as op, _parser

from pyspark.sql import Column, DataFrame, functions as F

from listenlab.llm.common import saved


@dataclass(frozen=True)
class Rule:
    """``pattern`` finds matches; those whose ``group`` is shorter than ``least`` are dropped."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


RULES = [
    Rule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]+", 0, 40),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
]
MOST_ALTERNATIVES = 64


def _strings(item: tuple) -> list[str] | None:
    """All texts that one parsed element can match, or None if they are many."""
    code, value = item
    if code is op.LITERAL:
        return [chr(value)]
    if code is op.IN and len(value) <= 8 and all(c is op.LITERAL for c, _ in value):
        return [chr(v) for _, v in value]
    if code is op.SUBPATTERN:
        return _all_strings(value[-1])
    if code is op.BRANCH:
        parts = [_all_strings(branch) for branch in value[1]]
        return None if None in parts else sum(parts, [])
    if code is op.MAX_REPEAT and value[:2] == (0, 1):
        inner = _all_strings(value[2])
        return inner and ["", *inner]
    return None


def _all_strings(parsed) -> list[str] | None:
    parts = [_strings(item) for item in parsed]
    if None in parts or reduce(lambda n, p: n * len(p), parts, 1) > MOST_ALTERNATIVES:
        return None
    return ["".join(p) for p in product(*parts)]


def trigram_query(pattern: str) -> list[list[set[str]]]:
    """Lower-case trigrams that a match needs: all clauses, in each one alternative, of it every trigram."""
    clauses, run = [], [""]
    for item in [*_parser.parse(pattern), (None, None)]:
        found = _strings(item)
        if found is None or len(run) * len(found) > MOST_ALTERNATIVES:
            if min(map(len, run)) >= 3:
                clauses.append([{s[i:i + 3].lower() for i in range(len(s) - 2)} for s in run])
            run = found or [""]
        else:
            run = [a + b for a in run for b in found]
    return clauses


def build_index(docs: DataFrame, trigrams: list[str], key: str = "doc_id", text: str = "text") -> DataFrame:
    """Postings (trigram, key) of the given lower-case trigrams."""
    lowered = docs.select(F.col(key), F.lower(text).alias("lowered"))
    held = F.array_compact(F.array(*(F.when(F.contains("lowered", F.lit(t)), F.lit(t)) for t in trigrams)))
    return lowered.select(F.explode(held).alias("trigram"), key)


def find_candidates(index: DataFrame, rules: list[Rule], key: str = "doc_id") -> DataFrame:
    """(key, kinds): the rules whose trigram query a document satisfies."""
    both, either = lambda a, b: a & b, lambda a, b: a | b
    has = lambda trigram: F.array_contains("held", trigram)

    def satisfied(rule: Rule) -> Column:
        return reduce(both, (reduce(either, (reduce(both, map(has, sorted(t))) for t in clause))
                             for clause in trigram_query(rule.pattern)))

    held = index.groupBy(key).agg(F.collect_set("trigram").alias("held"))
    kinds = F.array_compact(F.array(*(F.when(satisfied(r), F.lit(r.kind)) for r in rules)))
    return held.select(key, kinds.alias("kinds")).where(F.size("kinds") > 0)


def _spans(text: Column, rule: Rule, order: int) -> Column:
    """Spans of a rule: the matches lie between the pieces that splitting by it leaves."""
    pattern = F.lit(rule.pattern)
    found = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("hit"),
                         F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>").alias("spans"))

    def step(acc: Column, x: Column) -> Column:
        at = acc["at"] + F.length(x["gap"])
        end = at + F.coalesce(F.length(x["hit"]), F.lit(0))
        span = F.array(F.struct(at.alias("start"), F.lit(order).alias("order"), end.alias("end"), F.lit(rule.kind).alias("kind")))
        return F.struct(end.alias("at"), F.when(F.length(x["value"]) >= rule.least, F.concat(acc["spans"], span))
                        .otherwise(acc["spans"]).alias("spans"))

    return F.aggregate(found, start, step, lambda acc: acc["spans"])


def scan(docs: DataFrame, rules: list[Rule] | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Return ``key`` and ``spans``, structs (start, order, end, kind) by start and then rule."""
    rules = rules or RULES
    docs = docs.select(key, F.coalesce(text, F.lit("")).alias("text"))
    indexed = [r for r in rules if trigram_query(r.pattern)]
    trigrams = sorted({t for r in indexed for clause in trigram_query(r.pattern) for s in clause for t in s})
    # Written, so that the join below knows how few candidates there are.
    candidates = saved(find_candidates(build_index(docs, trigrams, key, "text"), indexed, key))
    none = F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>")
    spans = []
    for i, rule in enumerate(rules):
        wanted = F.array_contains("kinds", rule.kind) | F.col(key).isNull() if rule in indexed else F.col("text").rlike(rule.pattern)
        spans.append(F.when(wanted, _spans(F.col("text"), rule, i)).otherwise(none))
    return docs.join(candidates, key, "left").select(key, F.array_sort(F.concat(*spans)).alias("spans"))
