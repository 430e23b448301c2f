"""Secrets in texts, found through a trigram index and verified by regular expressions.

Each rule's pattern is turned into a Boolean query over the three-letter strings that any match must
contain. The index lists the texts that hold each of these trigrams; intersecting its postings leaves
the candidates, and only they are matched. A rule without a mandatory trigram reads every text. All
of it is built-in Spark functions.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_, or_
from re import _parser as regex_parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketvault.llm.common import id_key, small_side, stored, text_hash


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose ``group`` has at least ``least`` characters are secrets."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


#: A named value, a cloud access key, a long hexadecimal string; runs of the latter two are matched
#: whole, so their least length can stand in the pattern.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=12,
    ),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
)

Clause = frozenset[frozenset[str]]  # one of these sets of trigrams must be there


def trigram_query(pattern: str) -> list[Clause]:
    """What any match holds, in lower case: for every clause, all trigrams of one of its sets.

    Literal stretches are spelt out with their alternatives and optional parts; everything else
    ends a stretch. Stretches that may be shorter than three letters ask for nothing.
    """
    clauses: list[Clause] = []

    def close(stretch: set[str]) -> None:
        if min(map(len, stretch)) >= 3:
            clauses.append(frozenset(frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in stretch))

    stretch = {""}
    for item in regex_parser.parse(pattern):
        spelt = _spelt([item])
        if spelt is None:
            close(stretch)
            stretch = {""}
        else:
            stretch = {a + b for a in stretch for b in spelt}
    close(stretch)
    return clauses


def _spelt(items: list) -> set[str] | None:
    """All strings that the parsed items match, in lower case, if these are literals."""
    strings = {""}
    for kind, value in items:
        kind = str(kind)
        if kind == "LITERAL":
            more = {chr(value).lower()}
        elif kind == "SUBPATTERN":
            more = _spelt(value[-1])
        elif kind == "BRANCH":
            branches = [_spelt(branch) for branch in value[1]]
            more = None if None in branches else set().union(*branches)
        elif kind == "MAX_REPEAT" and value[:2] == (0, 1):
            more = _spelt(value[2])
            more = more and more | {""}
        else:
            more = None
        if more is None:
            return None
        strings = {a + b for a in strings for b in more}
    return strings


def telling(choice: frozenset[str], most: int = 2) -> frozenset[str]:
    """The trigrams of ``choice`` worth looking up: those with the fewest of the commonest letters. Any part of what a
    match must hold still finds every match."""
    return frozenset(sorted(choice, key=lambda t: (sum(letter in "etaoinsrhl" for letter in t), t))[:most])


def candidates(documents: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """row_id, row_hash and ``wanted``, the numbers of the rules that the text may match.

    Rules without a query aren't looked up, and texts that match no query have no row.
    """
    queries = {i: [frozenset(map(telling, clause)) for clause in trigram_query(rule.pattern)] for i, rule in enumerate(rules)}
    trigrams = sorted({t for query in queries.values() for clause in query for choice in clause for t in choice})
    number = {t: i for i, t in enumerate(trigrams)}
    text = F.lower("text")
    held = F.array_compact(F.array(*(F.when(F.contains(text, F.lit(t)), F.lit(number[t])) for t in trigrams)))
    postings = documents.select(id_key().alias("row_id"), text_hash().alias("row_hash"), F.explode(held).alias("trigram"))
    found = postings.groupBy("row_id", "row_hash").agg(F.collect_set("trigram").alias("held"))

    def holds(choice: frozenset[str]) -> Column:
        return reduce(and_, (F.array_contains("held", number[t]) for t in sorted(choice)))

    matched = [
        F.when(reduce(and_, (reduce(or_, map(holds, clause)) for clause in query)), F.lit(i))
        for i, query in queries.items()
        if query
    ]
    wanted = F.array_compact(F.array(*matched)).alias("wanted")
    return found.select("row_id", "row_hash", wanted).where(F.size("wanted") > 0)


def _matches(rule: Rule, order: int) -> Column:
    """Spans of a rule's matches: what lies between them gives their positions in characters."""
    pattern = F.lit(rule.pattern)
    whole = F.regexp_extract_all("text", pattern, F.lit(0))
    parts = F.arrays_zip(
        F.split("text", rule.pattern, -1).alias("before"),
        whole.alias("match"),
        F.regexp_extract_all("text", pattern, F.lit(rule.group)).alias("value"),
    )
    nothing = F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>")

    def add(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["before"])
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.struct(
            start.alias("start"), F.lit(order).alias("order"), end.alias("end"), F.lit(rule.kind).alias("kind")
        )
        found = F.when(F.length(part["value"]) >= rule.least, F.array(span)).otherwise(nothing)
        return F.struct(end.alias("at"), F.concat(done["spans"], found).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), nothing.alias("spans"))
    return F.when(F.rlike("text", pattern), F.aggregate(parts, start, add, lambda done: done["spans"])).otherwise(nothing)


def find(documents: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES) -> DataFrame:
    """Every row of ``documents`` as doc_id and its secrets in ``spans``.

    A span has start and end (characters, end exclusive), kind and the rule's order, and spans are
    sorted by start, then order. Matches are leftmost and don't overlap within a rule; null counts
    as an empty text, and repeated rows all get their spans. The candidates' keys are broadcast only
    if they are counted to be few; otherwise texts are joined by key.
    """
    indexed = [i for i, rule in enumerate(rules) if trigram_query(rule.pattern)]
    keys = [F.col("doc_id"), id_key().alias("row_id"), text_hash().alias("row_hash")]
    texts = documents.select(*keys, F.coalesce("text", F.lit("")).alias("text"))
    if indexed:
        texts = texts.join(small_side(stored(candidates(documents, rules)), 1_000_000), ["row_id", "row_hash"], "left")
    spans = [
        F.when(F.array_contains("wanted", i), _matches(rule, i)).otherwise(F.array())
        if i in indexed
        else _matches(rule, i)
        for i, rule in enumerate(rules)
    ]
    return texts.select("doc_id", F.array_sort(F.concat(*spans)).alias("spans"))


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
