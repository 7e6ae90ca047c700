"""Secrets in texts, found through an index of three-letter pieces, in SQL functions only.

A text can match a rule's pattern only if it holds certain trigrams: a pattern
that starts with ``AKIA`` needs ``aki`` and ``kia``.  These trigrams are derived
from the patterns.  The index lists the documents of each trigram; a rule's
lists are intersected, and its pattern is tried only on what is left.  Patterns
without a fixed piece of three letters are tried on every text.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nimbus.llm.mixing import landed

# Patterns that stand for more strings than this are not spelled out.
MOST_STRINGS = 64
# Matches whose places are summed up at a time.
MATCHES_AT_ONCE = 256


@dataclass(frozen=True)
class Rule:
    """A ``pattern`` whose matches count if ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", r"[0-9a-f]{32,}"),
    # Published formats of keys that services issue.
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"),
    Rule("github", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abps]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("stripe", r"[rs]k_live_[A-Za-z0-9]{24,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
)


def fixed_strings(parts: Iterable[tuple]) -> tuple[list[set[str]], bool]:
    """Sets of strings of which a match holds at least one each, in lower case.

    ``parts`` is a parsed pattern.  The second value tells whether the only set
    lists everything that the pattern can match.
    """
    found, now, whole = [], {""}, True

    def cut() -> None:
        nonlocal now, whole
        found.append(now)
        now, whole = {""}, False

    for name, value in parts:
        known: set[str] | None = None
        if str(name) == "LITERAL":
            known = {chr(value).lower()}
        elif str(name) == "IN" and all(str(kind) == "LITERAL" for kind, _ in value):
            known = {chr(char).lower() for _, char in value}
        elif str(name) in ("SUBPATTERN", "MAX_REPEAT"):
            low, high, inner = value if str(name) == "MAX_REPEAT" else (1, 1, value[-1])
            sets, complete = fixed_strings(inner)
            if complete and high <= 2:
                known = {"".join(s) for n in range(low, high + 1) for s in product(sets[0], repeat=n)}
            elif low:
                cut()
                found += sets
        elif str(name) == "BRANCH":
            branches = [fixed_strings(branch) for branch in value[1]]
            if all(complete for _, complete in branches):
                known = set().union(*(sets[0] for sets, _ in branches))
            else:
                cut()
                found.append(set().union(*(max(sets, key=shortest) for sets, _ in branches)))
        if known is None or len(now) * len(known) > MOST_STRINGS:
            cut()
        else:
            now = {a + b for a in now for b in known}
    return [*found, now], whole


def shortest(strings: set[str]) -> int:
    return min(map(len, strings), default=0)


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Sets of trigrams; a text that matches holds all of at least one set.

    The trigrams of a set cover a string from end to end.  Empty if a match needs
    no trigram.
    """
    strings = max(fixed_strings(re._parser.parse(pattern))[0], key=shortest)
    if shortest(strings) < 3:
        return []
    sets = {frozenset(s[min(i, len(s) - 3):][:3] for i in range(0, len(s), 3)) for s in strings}
    return sorted((s for s in sets if not any(other < s for other in sets)), key=sorted)


def postings(docs: DataFrame, trigrams: Sequence[str]) -> DataFrame:
    """The index: ``trigram, doc_id`` for each of ``trigrams`` that a text holds in any case."""
    held = F.array_compact(F.array(*(F.when(F.contains("text", F.lit(t)), F.lit(t)) for t in trigrams)))
    return docs.select("doc_id", F.lower("text").alias("text")).select(F.explode(held).alias("trigram"), "doc_id")


def candidates(docs: DataFrame, queries: dict[int, list[frozenset[str]]]) -> DataFrame:
    """``doc_id, rule`` where a document is in the lists of all trigrams of one of the rule's sets."""
    uses: dict[str, list[Column]] = {}
    for rule, sets in queries.items():
        for part, trigrams in enumerate(sets):
            for trigram in sorted(trigrams):
                uses.setdefault(trigram, []).append(F.struct(
                    F.lit(rule).alias("rule"), F.lit(part).alias("part"), F.lit(len(trigrams)).alias("size")))
    table = F.create_map(*(c for trigram, users in uses.items() for c in (F.lit(trigram), F.array(*users))))
    return (postings(docs, list(uses)).select("doc_id", F.inline(F.element_at(table, F.col("trigram"))))
            .groupBy("doc_id", "rule", "part", "size").count().where("count >= size")
            .select("doc_id", "rule").distinct())


def matches(texts: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """``doc_id, kind, start, end`` of each match; ``texts`` has ``doc_id, text, rule``.

    The text between the matches and the matches themselves give their places.
    """
    table = F.array(*(F.struct(F.lit(r.kind).alias("kind"), F.lit(r.pattern).alias("pattern"), F.lit(r.group).alias("group"),
                               F.lit(r.least).alias("least")) for r in rules))
    rule = F.col("rule")
    steps = F.zip_with(
        F.split("text", rule["pattern"], -1), F.regexp_extract_all("text", rule["pattern"], F.lit(0)),
        lambda gap, match: F.struct(
            F.char_length(gap).cast("long").alias("gap"), F.char_length(match).cast("long").alias("length"),
            match.alias("match")))
    first = F.sequence(F.lit(1), F.greatest(F.size("steps"), F.lit(1)), F.lit(MATCHES_AT_ONCE))
    # The piece after the last match has no match of its own.
    found = (texts.select("doc_id", "text", F.get(table, F.col("rule")).alias("rule"))
             .where(F.rlike("text", rule["pattern"]))
             .select("doc_id", "rule", F.filter(steps, lambda s: s["match"].isNotNull()).alias("steps"))
             .select("doc_id", "rule", F.transform(first, lambda i: F.slice("steps", i, F.lit(MATCHES_AT_ONCE))).alias("blocks")))
    total = lambda values: F.aggregate(values, F.lit(0).cast("long"), lambda a, b: a + b)
    sums = F.transform("blocks", lambda block: total(F.transform(block, lambda s: s["gap"] + s["length"])))

    def placed(block: Column, number: Column) -> Column:
        before = total(F.slice("sums", F.lit(1), number))
        return F.aggregate(
            block, F.struct(before.alias("at"), F.array().cast("array<struct<start:bigint,end:bigint,match:string>>").alias("spans")),
            lambda done, s: F.struct(
                (done["at"] + s["gap"] + s["length"]).alias("at"),
                F.concat(done["spans"], F.array(F.struct(
                    (done["at"] + s["gap"]).alias("start"), (done["at"] + s["gap"] + s["length"]).alias("end"),
                    s["match"].alias("match")))).alias("spans")),
            lambda done: done["spans"])

    value = F.call_function("regexp_extract", F.col("match"), rule["pattern"], rule["group"])
    return (found.withColumn("sums", sums)
            .select("doc_id", "rule", F.inline(F.flatten(F.transform("blocks", placed))))
            .where(F.char_length(value) >= rule["least"])
            .select("doc_id", F.col("rule.kind").alias("kind"), "start", "end"))


def secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Where the texts of ``docs`` hold a secret: ``doc_id, kind, start, end``.

    ``docs`` needs ``doc_id`` and ``text``.  Places count characters from 0, the
    end is exclusive.  The matches of one rule never overlap, those of different
    rules may.  Null and empty texts hold none.  Rows that repeat an id are
    searched each on its own; rows without an id are left out.
    """
    texts = docs.where("doc_id IS NOT NULL AND text <> ''").select("doc_id", "text")
    queries = {number: trigram_query(rule.pattern) for number, rule in enumerate(rules)}
    indexed = {number: sets for number, sets in queries.items() if sets}
    everywhere = [F.lit(number) for number, sets in queries.items() if not sets]
    parts = []
    if indexed:
        # Written first, so that the planner knows whether the list is small enough to send to the texts.
        parts.append(texts.join(landed(candidates(texts, indexed)), "doc_id"))
    if everywhere:
        parts.append(texts.withColumn("rule", F.explode(F.array(*everywhere))))
    if not parts:
        raise ValueError("there are no rules")
    found = [matches(part.select("doc_id", "text", "rule"), rules) for part in parts]
    return found[0].unionAll(found[1]) if len(found) > 1 else found[0]
