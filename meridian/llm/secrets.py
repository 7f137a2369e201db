"""Secrets in texts, found through a trigram index.

Every text that a rule's pattern matches must hold certain trigrams: those of
the literal parts of one of the pattern's alternatives.  The index lists the
documents of each trigram; a rule's candidates are the documents that stand in
all lists of some alternative, and only they are matched against the pattern.
A rule without such trigrams is matched against every text.

The index and the matching are DataFrame expressions.  Patterns use the syntax
that Python and Java share.
"""

from __future__ import annotations

import re
from re import _parser as parser
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meridian.llm.common import broadcast_if_small, once, stored


class Rule(NamedTuple):
    """A kind of secret: its pattern, and the least length of one group (0: the whole match)."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


RULES = (
    Rule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=1,
        least=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("pem", r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
)
_ANY = "\0"  # stands for text that a pattern leaves open
_INDEXED = re.compile(r"[a-z0-9_]{3}")
_UNINDEXED = re.compile(r"[^a-z0-9_]+")
MAX_ALTERNATIVES = 64
CHUNK = 256


def _literals(tree) -> set[str]:
    """What a parsed pattern may match, case-folded; open parts and characters that no trigram has are one _ANY."""
    found = {""}
    for kind, what in tree:
        if kind is parser.LITERAL:
            part = {chr(what).lower()}
        elif kind is parser.IN and all(k is parser.LITERAL for k, _ in what):
            part = {chr(c).lower() for _, c in what}
        elif kind is parser.SUBPATTERN:
            part = _literals(what[3])
        elif kind is parser.BRANCH:
            part = set().union(*map(_literals, what[1]))
        elif kind is parser.MAX_REPEAT and what[1] == 1:
            part = {"", *_literals(what[2])}
        elif kind is parser.MAX_REPEAT and what[0] >= 1:
            part = {p + _ANY for p in _literals(what[2])}
        else:
            part = {_ANY}
        found = {_UNINDEXED.sub(_ANY, a + b) for a in found for b in part}
        if len(found) > MAX_ALTERNATIVES:
            return {_ANY}
    return found


def trigram_query(pattern: str) -> list[list[str]]:
    """Alternatives of trigrams: a matching text holds all trigrams of at least one.  Empty: any text may match."""
    query = set()
    for text in _literals(parser.parse(pattern)):
        grams = {text[i : i + 3] for i in range(len(text) - 2)}
        query.add(frozenset(filter(_INDEXED.fullmatch, grams)))
    if frozenset() in query:
        return []
    return sorted(sorted(q) for q in query if not any(other < q for other in query))


def build_index(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Stored postings (gram, doc) of the different trigrams of a-z (either case), 0-9 and _ in every text.

    Each input partition writes its own segment, sorted by trigram, so
    nothing is shuffled.  Trigrams are 64-bit hashes.
    """
    grams = F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit("(?=([a-z0-9_]{3}))"), F.lit(1)))
    postings = docs.select(_key(doc_id, text).alias("doc"), F.explode(grams).alias("gram"))
    return stored(postings.select(F.xxhash64("gram").alias("gram"), "doc").sortWithinPartitions("gram"), "trigrams")


def _key(doc_id: str, text: str) -> Column:
    return F.xxhash64(F.col(doc_id), F.col(text))


def candidates(index: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """(doc, kinds): the kinds whose trigram query a document answers; rules that need a full scan are not listed."""
    queries = {r.kind: trigram_query(r.pattern) for r in rules}
    wanted = sorted({g for query in queries.values() for grams in query for g in grams})
    if not wanted:
        return index.select("doc", F.array(F.lit("")).alias("kinds")).limit(0)
    hashed = {g: F.xxhash64(F.lit(g)) for g in wanted}
    lists = index.where(F.col("gram").isin(*hashed.values())).groupBy("doc").agg(F.collect_set("gram").alias("grams"))

    def answered(query: list[list[str]]) -> Column:
        any_of = F.lit(False)
        for grams in query:
            all_of = F.lit(True)
            for g in grams:
                all_of = all_of & F.array_contains("grams", hashed[g])
            any_of = any_of | all_of
        return any_of

    kinds = F.array_compact(F.array(*[F.when(answered(q), F.lit(kind)) for kind, q in queries.items() if q]))
    return lists.select("doc", kinds.alias("kinds")).where(F.size("kinds") > 0)


def _no_spans() -> Column:
    return F.array().cast("array<struct<start:int,order:int,kind:string,end:int>>")


def _matches(rule: Rule, order: int, text: Column) -> Column:
    """(start, order, kind, end) of a rule's leftmost matches that don't overlap, in characters."""
    pattern = F.lit(rule.pattern)
    whole = F.regexp_extract_all(text, pattern, F.lit(0))
    value = F.regexp_extract_all(text, pattern, F.lit(rule.group))
    # The text between matches gives their places.
    parts = F.arrays_zip(F.split(text, rule.pattern, -1).alias("before"), whole.alias("match"), value.alias("value"))
    add = lambda seen, x: F.struct(
        (seen["at"] + F.length(x["before"]) + F.coalesce(F.length(x["match"]), F.lit(0))).alias("at"),
        F.when(
            F.length(x["value"]) >= rule.least,
            F.array_append(
                seen["spans"],
                F.struct(
                    (seen["at"] + F.length(x["before"])).alias("start"),
                    F.lit(order).alias("order"),
                    F.lit(rule.kind).alias("kind"),
                    (seen["at"] + F.length(x["before"]) + F.length(x["match"])).alias("end"),
                ),
            ),
        )
        .otherwise(seen["spans"])
        .alias("spans"),
    )
    start = F.struct(F.lit(0).alias("at"), _no_spans().alias("spans"))

    def chunk(of: Column, i: Column) -> Column:
        return F.aggregate(F.slice(of, i * CHUNK + 1, CHUNK), start, add)

    def moved(chunks: Column, one: Column, i: Column) -> Column:
        offset = F.aggregate(F.slice(chunks, 1, i), F.lit(0), lambda n, c: n + c["at"])
        shift = lambda by: F.transform(
            one["spans"], lambda s: s.withField("start", s["start"] + by).withField("end", s["end"] + by)
        )
        return once(offset, shift)

    # Appending copies what is there already, so a fold covers a limited number of matches.
    numbers = F.sequence(F.lit(0), F.floor((F.size(whole)) / CHUNK).cast("int"))
    chunks = once(parts, lambda of: F.transform(numbers, lambda i: chunk(of, i)))
    spans = once(chunks, lambda all_: F.flatten(F.transform(all_, lambda one, i: moved(all_, one, i))))
    return F.when(F.size(whole) > 0, spans).otherwise(_no_spans())


def find_secrets(
    docs: DataFrame, rules: tuple[Rule, ...] = RULES, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """(id, ``secrets``) per row: an array of (start, order, kind, end), sorted.

    Places count characters from 0 and ``end`` is exclusive; ``order`` is the
    rule's place in ``rules``.  NULL texts count as empty.  Within one kind,
    matches are taken from the left and don't overlap.
    """
    found = stored(candidates(build_index(docs, doc_id, text), rules), "secret-candidates")
    rows = docs.select(F.col(doc_id).alias("_id"), F.coalesce(text, F.lit("")).alias("_text"), _key(doc_id, text).alias("doc"))
    joined = rows.join(broadcast_if_small(found), "doc", "left")
    spans = []
    for order, rule in enumerate(rules):
        match = _matches(rule, order, F.col("_text"))
        if trigram_query(rule.pattern):
            match = F.when(F.array_contains("kinds", rule.kind), match)
        spans.append(F.coalesce(match, _no_spans()))
    return joined.select(F.col("_id").alias(doc_id), F.array_sort(F.concat(*spans)).alias("secrets"))
