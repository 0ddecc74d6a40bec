"""Secret scan with a trigram index in front of the regular expressions.

From each rule's regular expression a Boolean query over trigrams is derived:
the trigrams that every match must contain. An inverted index of the corpus
(trigram to documents, for the trigrams the rules use) answers the queries, and
only documents that pass are searched with the expression. A rule without
mandatory trigrams, such as a run of hexadecimal digits, searches every text.

NULL texts count as empty and hold no secrets. Documents that share a key, or
have none, share index entries, which can only add candidates. Repeated rows
each get their own result.
"""

from __future__ import annotations

import re
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import read_table, run_folder, write_table


class Rule(NamedTuple):
    """A kind of secret: its expression, and the least length of one group."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


# Spans are listed in this order where they start together.
RULES = (
    Rule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}", 0, 24),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
)
BASE = ("assign", "access", "hex")

# An OR of ANDs of trigrams; a rule's query is an AND of such clauses.
Clause = frozenset[frozenset[str]]
MOST_STRINGS = 16


def trigram_query(pattern: str) -> list[Clause]:
    """The trigrams, in lower case, that any match of ``pattern`` must contain.

    The parsed expression is read from left to right with the set of strings
    that the current stretch can spell. Where it can no longer be listed (a wide
    class, an open repeat), the strings so far become one clause.
    """
    clauses: list[Clause] = []
    strings = {""}

    def close() -> None:
        nonlocal strings
        clause = frozenset(frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in strings)
        if frozenset() not in clause:
            clauses.append(clause)
        strings = {""}

    def spell(options: set[str]) -> None:
        nonlocal strings
        if len(strings) * len(options) > MOST_STRINGS:
            close()
        strings = {a + b for a, b in product(strings, options)}

    def listed(items) -> set[str] | None:
        """All strings that ``items`` can spell, if they are few."""
        found = {""}
        for op, arg in items:
            name = str(op)
            if name == "LITERAL":
                step = {chr(arg).lower()}
            elif name == "IN" and all(str(o) == "LITERAL" for o, _ in arg):
                step = {chr(c).lower() for _, c in arg}
            elif name == "SUBPATTERN":
                step = listed(arg[-1])
            elif name == "BRANCH":
                parts = [listed(x) for x in arg[1]]
                step = None if None in parts else set().union(*parts)
            elif name == "MAX_REPEAT" and arg[1] == 1:
                step = listed(arg[2])
                step = step and (step | {""} if arg[0] == 0 else step)
            else:
                step = None
            if step is None or len(found) * len(step) > MOST_STRINGS:
                return None
            found = {a + b for a, b in product(found, step)}
        return found

    for item in re._parser.parse(pattern):
        options = listed([item])
        if options is None:
            close()
        else:
            spell(options)
    close()
    return clauses


def build_index(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Postings (trigram, doc_id) of the trigrams that the rules' queries use."""
    trigrams = sorted({t for r in rules for clause in trigram_query(r.pattern) for all_of in clause for t in all_of})
    lower = F.lower(F.coalesce(docs["text"], F.lit("")))
    present = F.array_compact(F.array(*[F.when(F.contains(F.col("lower"), F.lit(t)), F.lit(t)) for t in trigrams]))
    return docs.select(docs["doc_id"], lower.alias("lower")).select("doc_id", F.explode(present).alias("trigram"))


def candidates(postings: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Per document key, the kinds whose trigram query its postings satisfy."""
    found = F.col("trigrams")

    def passes(query: list[Clause]) -> Column:
        out = F.lit(True)
        for clause in query:
            one = F.lit(False)
            for all_of in sorted(clause, key=sorted):
                one = one | (F.size(F.array_intersect(found, F.array(*[F.lit(t) for t in sorted(all_of)]))) == len(all_of))
            out = out & one
        return out

    queries = {r.kind: trigram_query(r.pattern) for r in rules}
    kinds = F.array_compact(F.array(*[F.when(passes(q), F.lit(k)) for k, q in queries.items() if q]))
    return (
        postings.groupBy(F.col("doc_id").alias("key"))
        .agg(F.collect_set("trigram").alias("trigrams"))
        .select("key", kinds.alias("kinds"))
        .where(F.size("kinds") > 0)
    )


def spans(text: Column, rule: Rule, order: int) -> Column:
    """Start, kind order and end (code points) of the rule's matches in ``text``.

    The pieces between the matches and the matches themselves add up to the
    text, which gives each match its position.
    """
    whole = F.regexp_extract_all(text, F.lit(f"({rule.pattern})"), F.lit(1))
    value = F.regexp_extract_all(text, F.lit(f"({rule.pattern})"), F.lit(1 + rule.group))
    parts = F.arrays_zip(
        F.split(text, rule.pattern, -1).alias("gap"), whole.alias("whole"), value.alias("value")
    )
    nothing = F.array().cast("array<struct<start:int,kind:int,end:int>>")
    state = F.struct(F.lit(0).alias("at"), nothing.alias("found"))

    def step(a: Column, p: Column) -> Column:
        start = a["at"] + F.length(p["gap"])
        end = start + F.coalesce(F.length(p["whole"]), F.lit(0))
        span = F.array(F.struct(start.alias("start"), F.lit(order).alias("kind"), end.alias("end")))
        keep = F.coalesce(F.length(p["value"]) >= rule.least, F.lit(False))
        return F.struct(end.alias("at"), F.when(keep, F.concat(a["found"], span)).otherwise(a["found"]).alias("found"))

    return F.when(F.regexp_like(text, F.lit(rule.pattern)), F.aggregate(parts, state, step, lambda a: a["found"])).otherwise(nothing)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id`` and ``spans`` (start, kind order, end; sorted) of every document."""
    postings = write_table(build_index(docs, rules), run_folder(docs.sparkSession, "trigram-postings"))
    may = candidates(postings, rules)
    indexed = {r.kind for r in rules if trigram_query(r.pattern)}
    texts = docs.select(docs["doc_id"], F.coalesce(docs["text"], F.lit("")).alias("text"))
    joined = texts.join(may, texts["doc_id"].eqNullSafe(may["key"]), "left")
    none = F.array().cast("array<struct<start:int,kind:int,end:int>>")
    found = [
        F.when(F.array_contains("kinds", r.kind), spans(F.col("text"), r, i)).otherwise(none)
        if r.kind in indexed
        else spans(F.col("text"), r, i)
        for i, r in enumerate(rules)
    ]
    return joined.select("doc_id", F.sort_array(F.concat(*found)).alias("spans"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: counts of the base kinds, their digest, and all spans as text."""
    found = find_secrets(read_table(spark, folder, "documents"))
    names = F.array(*[F.lit(r.kind) for r in RULES])
    base = [i for i, r in enumerate(RULES) if r.kind in BASE]

    def listed(s: Column) -> Column:
        return F.array_join(F.transform(s, lambda x: F.concat_ws(":", F.get(names, x["kind"]), x["start"], x["end"])), ",")

    def count(kind: int) -> Column:
        # A second parameter of the lambda, even one with a default, would be the position in the array.
        return F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long")

    return found.select(
        "doc_id",
        *[count(i).alias(f"n_{RULES[i].kind}") for i in base],
        F.sha2(listed(F.filter("spans", lambda x: x["kind"].isin(base))), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
