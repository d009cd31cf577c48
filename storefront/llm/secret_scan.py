"""Secret scans over a trigram inverted index.

From each rule's regular expression a Boolean query over trigrams is derived: any match
must hold all trigrams of one of the query's clauses, in either case.  The index lists, for
every trigram that some query asks for, the documents holding it.  Intersecting those
postings gives the candidates of each rule, and only candidates are searched with the
expression itself.  A rule without mandatory trigrams, such as a long hexadecimal string,
is searched in every document.

All steps are built-in DataFrame functions.  A null text counts as empty.  Rows with equal
ids share their candidates and are verified one by one, so repeated rows, and rows whose id
is null, get right results of their own.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from re import _constants as ops, _parser as parser

MASK = "[SECRET]"


@dataclass(frozen=True)
class Rule:
    """A kind of secret.  ``least`` is the fewest characters of capture ``group`` that count."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


# The general kinds first, then formats that well-known services publish for their keys.
RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         group=2, least=6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("github", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)

# Alternatives of a stretch of literal text that are told apart before the stretch is ended.
MOST_ALTERNATIVES = 64

# Elements that are combined one by one, and the length of the parts that a text is cut into.
BLOCK = 256
PART = 1024


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Clauses of trigrams in lower case; a match holds all trigrams of one of them.  An
    empty list means that nothing is mandatory."""
    clauses = {frozenset()}
    for stretch in _stretches(parser.parse(pattern)):
        found = {frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in stretch}
        clauses = {a | b for a, b in product(clauses, found)}
    # A clause that asks for less than another covers it.
    least = [c for c in clauses if not any(other < c for other in clauses)]
    return [] if frozenset() in least else sorted(least, key=sorted)


def _stretches(tree: parser.SubPattern) -> list[set[str]]:
    """Stretches of literal text, one after the other, each as the set of its alternatives."""
    done, now = [], {""}
    for op, value in tree:
        texts = _texts(op, value)
        if texts and len(now) * len(texts) <= MOST_ALTERNATIVES:
            now = {a + b for a, b in product(now, texts)}
            continue
        done.append(now)
        now = {""}
        if op is ops.SUBPATTERN:
            done += _stretches(value[-1])
        elif op is ops.MAX_REPEAT and value[0]:
            done += _stretches(value[2])
    return [*done, now]


def _texts(op: int, value: object) -> set[str] | None:
    """All texts that a part of an expression matches, or None where they are many."""
    if op is ops.LITERAL:
        return {chr(value).lower()}
    if op is ops.IN and all(kind is ops.LITERAL for kind, _ in value):
        return {chr(code).lower() for _, code in value}
    if op is ops.SUBPATTERN:
        return _whole(value[-1])
    if op is ops.BRANCH:
        parts = [_whole(branch) for branch in value[1]]
        return set().union(*parts) if None not in parts else None
    if op is ops.MAX_REPEAT and value[1] == 1:
        once = _whole(value[2])
        return once and once | ({""} if value[0] == 0 else set())
    return None


def _whole(tree: parser.SubPattern) -> set[str] | None:
    found = {""}
    for op, value in tree:
        texts = _texts(op, value)
        if not texts or len(found) * len(texts) > MOST_ALTERNATIVES:
            return None
        found = {a + b for a, b in product(found, texts)}
    return found


def candidates(documents: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """``id`` and ``rules``, the kinds whose trigram query the document satisfies, for the
    documents (id, text) that satisfy any."""
    clauses = [(rule.kind, number, trigram, len(clause)) for rule in rules
               for number, clause in enumerate(trigram_query(rule.pattern)) for trigram in clause]
    asked = sorted({trigram for _, _, trigram, _ in clauses})
    if not asked:
        return documents.select("id", F.array(F.lit("")).alias("rules")).where("false")
    postings = (documents.select("id", F.lower("text").alias("text"))
                .select("id", F.explode(F.array_compact(F.array(
                    *(F.when(F.contains("text", F.lit(t)), F.lit(t)) for t in asked)))).alias("trigram"))
                .distinct())
    wanted = F.broadcast(documents.sparkSession.createDataFrame(
        clauses, "rule string, clause int, trigram string, size int"))
    return (postings.join(wanted, "trigram").groupBy("id", "rule", "clause", "size").count()
            .where("count = size").groupBy("id").agg(F.collect_set("rule").alias("rules")))


def _bound(value: Column, function: Callable[[Column], Column]) -> Column:
    """``function`` of a value that is computed once, however often the function uses it."""
    return F.transform(F.array(value), function)[0]


def _running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """All elements before each element, combined (0 before the first).  Goes by blocks, and so
    stays fast on long arrays; the array must not be empty."""
    count = F.ceil(F.size(values) / BLOCK).cast("int")
    zero = F.lit(0).cast("long")

    def block(number: Column) -> Column:
        return F.slice(values, (number - 1) * BLOCK + 1, BLOCK)

    def within(number: Column, before: Column) -> Column:
        return F.aggregate(
            block(number), F.struct(before.alias("at"), F.array().cast("array<bigint>").alias("all")),
            lambda a, x: F.struct(combine(a["at"], x).alias("at"), F.array_append(a["all"], a["at"]).alias("all")),
            lambda a: a["all"])

    blocks = F.transform(F.sequence(F.lit(1), count), lambda b: F.aggregate(block(b), zero, combine))
    return _bound(blocks, lambda whole: F.flatten(F.transform(
        F.sequence(F.lit(1), count), lambda b: within(b, F.aggregate(F.slice(whole, F.lit(1), b - 1), zero, combine)))))


def _spans(text: Column, rule: Rule, order: int) -> Column:
    """(start, order, end, kind) of each match of one rule, leftmost and not overlapping.

    Splitting a text at the matches gives what lies between them, and so their places.
    """
    found = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    measured = (F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group))
                if rule.group else found)

    def lengths(texts: Column) -> Column:
        return F.transform(texts, lambda t: F.length(t).cast("long"))

    def placed(m: Column) -> Column:
        steps = F.zip_with(m["gap"], m["match"], lambda a, b: a + b)
        spans = F.transform(
            F.arrays_zip(_bound(steps, lambda s: _running(s, lambda a, x: a + x)).alias("at"), m["gap"].alias("gap"),
                         m["match"].alias("match"), m["part"].alias("part")),
            lambda x: F.struct((x["at"] + x["gap"]).alias("start"), F.lit(order).alias("order"),
                               (x["at"] + x["gap"] + x["match"]).alias("end"),
                               F.lit(rule.kind).alias("kind"), x["part"].alias("size")))
        kept = F.transform(F.filter(spans, lambda x: x["size"] >= rule.least), lambda x: x.dropFields("size"))
        return F.when(F.size(m["match"]) > 0, kept).otherwise(F.array().cast(SPANS))

    # What follows the last match is cut off by its number.
    between = lengths(F.split(text, rule.pattern, -1))
    return _bound(F.struct(lengths(found).alias("match"), lengths(measured).alias("part"), between.alias("between")),
                  lambda m: _bound(m.withField("gap", F.slice(m["between"], F.lit(1), F.size(m["match"]))), placed))


SPANS = "array<struct<start:bigint,order:int,end:bigint,kind:string>>"


def _scanned(df: DataFrame, key: str, text: str, rules: tuple[Rule, ...]) -> DataFrame:
    """``row``, a struct, so that no column of ``df`` clashes with those made here, and ``spans``."""
    whole = F.coalesce(F.col("row")[text], F.lit(""))
    rows = df.select(F.struct("*").alias("row"))
    chosen = candidates(rows.select(F.col("row")[key].alias("id"), whole.alias("text")), rules)
    joined = rows.join(chosen, F.col("row")[key].eqNullSafe(F.col("id")), "left")
    found = []
    for order, rule in enumerate(rules):
        wanted = (F.array_contains("rules", rule.kind) if trigram_query(rule.pattern)
                  else whole.rlike(rule.pattern))
        found.append(F.when(wanted, _spans(whole, rule, order)).otherwise(F.array().cast(SPANS)))
    return joined.select("row", F.array_sort(F.concat(*found)).alias("spans"))


def find_secrets(df: DataFrame, key: str = "doc_id", text: str = "text",
                 rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add ``secrets`` to the columns of ``df``: spans (start, order, end, kind), with the
    rule's place in ``rules`` as ``order``, sorted by start and order.  Starts and ends count
    code points."""
    kept = [F.col("row")[c].alias(c) for c in df.columns if c != "secrets"]
    return _scanned(df, key, text, rules).select(*kept, F.col("spans").alias("secrets"))


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(
        spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def mask_secrets(df: DataFrame, key: str = "doc_id", text: str = "text",
                 rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Put ``MASK`` in the place of every secret, overlapping ones together; a text without
    any, or null, stays as it is."""
    whole = F.col("row")[text]
    most = F.lit(2**31 - 1)

    def between(parts: Column, start: Column, end: Column) -> Column:
        """The text from ``start`` to before ``end``, out of parts of equal length."""
        first, last = ((x / PART).cast("int") for x in (start, end))
        head, tail = ((x % PART).cast("int") for x in (start, end))

        def part(number: Column) -> Column:
            # A text that ends with a whole part has none after it.
            return F.coalesce(F.get(parts, number), F.lit(""))

        return F.when(first == last, F.substring(part(first), head + 1, tail - head)).otherwise(F.concat(
            F.substring(part(first), head + 1, most), F.array_join(F.slice(parts, first + 2, last - first - 1), ""),
            F.substring(part(last), F.lit(1), tail)))

    def masked_parts(parts: Column) -> Column:
        # How far the spans before each one reach; a span that begins within them joins them.
        ends = F.concat(F.transform("spans", lambda s: s["end"]), F.array(F.lit(0).cast("long")))
        starts = F.concat(F.transform("spans", lambda s: s["start"]), F.array(F.length(whole).cast("long")))
        reached = _bound(ends, lambda e: _running(e, lambda a, x: F.greatest(a, x)))
        return F.array_join(F.transform(F.filter(F.arrays_zip(reached.alias("end"), starts.alias("start")),
                                                 lambda x: x["start"] >= x["end"]),
                                        lambda x: between(parts, x["end"], x["start"])), MASK)

    masked = _bound(F.regexp_extract_all(whole, F.lit(f"(?s).{{1,{PART}}}"), F.lit(0)), masked_parts)
    return _scanned(df, key, text, rules).select(*(
        F.when(F.size("spans") > 0, masked).otherwise(whole).alias(c) if c == text else F.col("row")[c].alias(c)
        for c in df.columns))
