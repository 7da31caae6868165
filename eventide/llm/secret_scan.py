"""Find secrets in texts through a trigram inverted index.

Each rule is a regular expression.  The literal text that any match must
contain gives a Boolean trigram query: alternatives, each a set of trigrams that
must all occur.  The index holds, for every trigram some rule asks for, the
documents that contain it.  Intersecting those postings leaves the candidates,
and only candidates are searched with the expression.  A rule without
mandatory trigrams is searched in every text.
"""

from __future__ import annotations

import itertools
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide import session
from eventide.operators.joins import broadcast_if_bounded

# More literal variants of one expression than this are not worth separate queries.
MAX_VARIANTS = 64


@dataclass(frozen=True)
class Rule:
    """A kind of secret: a match counts if its ``group`` has ``min_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


ASSIGNED = Rule(
    "assign",
    r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    group=2,
    min_length=12,
)
ACCESS_KEY = Rule("access", r"AKIA[A-Z0-9]+", min_length=18)
# A whole run of hex digits; shorter runs never match, so they need no test afterwards.
HEX_STRING = Rule("hex", r"[0-9a-f]{16,}")
BASE_RULES = (ASSIGNED, ACCESS_KEY, HEX_STRING)

# Public formats of private keys, code-hosting tokens, chat tokens and signed web tokens.
FORMAT_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_token", r"gh[oprsu]_[A-Za-z0-9]+", min_length=40),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]+", min_length=15),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
)


def literal_runs(pattern: str) -> list[set[str]]:
    """Lower-cased texts of which every match contains one, for each literal run.

    Only what is certain counts: literals, small character classes, alternatives
    and optional parts are spelled out, anything else ends the run.
    """
    from re import _constants as ops
    from re import _parser

    def spell(items) -> set[str] | None:
        """All texts that ``items`` can match, or None if they are too many to list."""
        found = {""}
        for op, value in items:
            if op is ops.LITERAL:
                part = {chr(value).lower()}
            elif op is ops.IN and all(x[0] is ops.LITERAL for x in value):
                part = {chr(x[1]).lower() for x in value}
            elif op is ops.SUBPATTERN:
                part = spell(value[3])
            elif op is ops.BRANCH:
                branches = [spell(x) for x in value[1]]
                part = None if None in branches else set().union(*branches)
            elif op is ops.MAX_REPEAT and value[1] == 1:
                part = spell(value[2])
                part = None if part is None else part | ({""} if value[0] == 0 else set())
            else:
                part = None
            if part is None or len(found) * len(part) > MAX_VARIANTS:
                return None
            found = {a + b for a, b in itertools.product(found, part)}
        return found

    runs, current = [], {""}
    for item in _parser.parse(pattern):
        part = spell([item])
        if part is None or len(current) * len(part) > MAX_VARIANTS:
            runs.append(current)
            current = part or {""}
        else:
            current = {a + b for a, b in itertools.product(current, part)}
    return [*runs, current]


def trigram_query(pattern: str) -> list[set[str]]:
    """Alternatives of trigrams that must all occur; empty if no trigram is mandatory."""
    def trigrams(text: str) -> set[str]:
        return {text[i : i + 3] for i in range(len(text) - 2)}

    usable = [run for run in literal_runs(pattern) if min(map(len, run)) >= 3]
    if not usable:
        return []
    best = max(usable, key=lambda run: min(map(len, run)))
    queries = {frozenset(trigrams(text)) for text in best}
    return [set(q) for q in sorted(queries, key=sorted) if not any(other < q for other in queries)]


def trigram_postings(documents: DataFrame, trigrams: list[str]) -> DataFrame:
    """The inverted index: (trigram, doc_id) for the given lower-case trigrams."""
    text = F.lower("text")
    present = F.array_compact(F.array(*[F.when(F.contains("folded", F.lit(t)), F.lit(t)) for t in trigrams]))
    return documents.select("doc_id", text.alias("folded")).select("doc_id", F.explode(present).alias("trigram"))


def candidates(documents: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Documents whose postings satisfy a rule's trigram query: doc_id and the rules' kinds."""
    wanted = [
        (rule.kind, number, trigram, len(alternative))
        for rule in rules
        for number, alternative in enumerate(trigram_query(rule.pattern))
        for trigram in sorted(alternative)
    ]
    spark = documents.sparkSession
    query = spark.createDataFrame(wanted, "kind string, alternative int, trigram string, needed int")
    postings = trigram_postings(documents, sorted({row[2] for row in wanted}))
    return (
        postings.join(F.broadcast(query), "trigram")
        .groupBy("doc_id", "kind", "alternative", "needed")
        .agg(F.collect_set("trigram").alias("found"))
        .where(F.size("found") == F.col("needed"))
        .groupBy("doc_id")
        .agg(F.collect_set("kind").alias("kinds"))
    )


def matches(text: Column, rule: Rule) -> Column:
    """Spans of the rule's matches as an array of (start, end, kind), in code points.

    Splitting at the expression gives the text between matches, so the running
    length of gaps and matches gives every match its place.  Spans are gathered in
    stretches of about the square root of their number, as each addition copies its array.
    """
    pattern = F.lit(rule.pattern)
    pieces = F.arrays_zip(
        F.transform(F.split(text, rule.pattern, -1), F.char_length).alias("gap"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.char_length).alias("length"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.char_length).alias("tested"),
    )
    empty = F.lit([]).cast("array<struct<start:int,end:int,kind:string>>")

    def state(at: Column, spans: Column) -> Column:
        return F.struct(at.alias("at"), spans.alias("spans"))

    def add(seen: Column, piece: Column) -> Column:
        start = seen["at"] + piece["gap"]
        end = start + F.coalesce(piece["length"], F.lit(0))
        span = F.struct(start.alias("start"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        counts = piece["tested"] >= rule.min_length
        return state(end, F.when(counts, F.concat(seen["spans"], F.array(span))).otherwise(seen["spans"]))

    def add_stretch(seen: Column, stretch: Column) -> Column:
        return F.aggregate(
            stretch,
            state(seen["at"], empty),
            add,
            lambda found: state(found["at"], F.concat(seen["spans"], found["spans"])),
        )

    def spans(pieces: Column) -> Column:
        length = F.ceil(F.sqrt(F.size(pieces))).cast("int")
        stretches = F.transform(F.sequence(F.lit(1), F.size(pieces), length), lambda i: F.slice(pieces, i, length))
        return F.aggregate(stretches, state(F.lit(0), empty), add_stretch, lambda seen: seen["spans"])

    # Inside a lambda the pieces are a value, not an expression to repeat.
    return F.transform(F.array(pieces), spans)[0]


def find_secrets(documents: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + FORMAT_RULES) -> DataFrame:
    """Every document's secrets: doc_id and one array of spans per rule kind.

    Null texts count as empty and have no spans.  Rows repeated under one doc_id
    are each searched in their own text.
    """
    session.checkpoint_dir(documents.sparkSession)
    indexed = tuple(rule for rule in rules if trigram_query(rule.pattern))
    found = candidates(documents, indexed).checkpoint()
    found = found.select(F.col("doc_id").alias("candidate_id"), "kinds")
    text = F.coalesce("text", F.lit(""))
    none = F.lit([]).cast("array<struct<start:int,end:int,kind:string>>")
    rows = documents.select("doc_id", text.alias("text")).join(
        broadcast_if_bounded(found, found.count()), F.col("doc_id").eqNullSafe(F.col("candidate_id")), "left"
    )
    return rows.select(
        "doc_id",
        *[
            (
                F.when(F.array_contains("kinds", rule.kind), matches(F.col("text"), rule)).otherwise(none)
                if rule in indexed
                else matches(F.col("text"), rule)
            ).alias(rule.kind)
            for rule in rules
        ],
    )


def spans_text(rules: tuple[Rule, ...]) -> Column:
    """All spans of the rules as kind:start:end, by start, then in the order of the rules."""
    order = {rule.kind: i for i, rule in enumerate(rules)}
    keyed = F.concat(
        *[
            F.transform(
                F.col(kind),
                lambda s, i=i: F.struct(s["start"].alias("start"), F.lit(i).alias("place"), s["end"].alias("end"), s["kind"].alias("kind")),
            )
            for kind, i in order.items()
        ]
    )
    return F.array_join(
        F.transform(F.array_sort(keyed), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )
