"""Rule-based quality filter: a table of thresholds compiled into a projection.

``measures`` turns a text into counts (words, symbols, repeated lines and
passages, stop words). ``RULES`` bounds ratios of those counts. Both are plain
column expressions, so filtering a corpus is one scan without a shuffle.

NULL and empty texts have no words and fail. Repeated rows are judged alike.
Other columns of the input are left as they are; the measures live in one
struct column, so they cannot clash with them.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.text import NOT_SPACE, let, words
from tidewater.session import read_table

SYMBOLS = "[#*$%&|<>]"
WINDOW = 8

# Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "is", "that", "for", "it", "with", "as", "was", "on", "be", "are", "by", "this",
    "le", "la", "les", "des", "et", "un", "une", "du", "que", "est", "pour", "dans", "qui", "pas", "sur", "au",
    "der", "die", "das", "und", "den", "von", "zu", "mit", "ist", "im", "ein", "eine", "nicht", "auf", "für", "dem",
    "el", "los", "las", "de", "en", "y", "por", "con", "para", "del", "se", "una", "no", "su", "al", "es", "lo",
)


class Rule(NamedTuple):
    """``numerator / denominator`` must lie in ``[least, most]``."""

    numerator: str
    denominator: str | None
    least: float | None
    most: float | None


RULES = {
    "length": Rule("n_words", None, 20, None),
    "word_length": Rule("word_chars", "n_words", 2, 15),
    "symbols": Rule("n_symbols", "n_words", None, 0.3),
    "stop_words": Rule("n_stop_words", "n_words", 0.02, None),
    "repeated_lines": Rule("n_dup_lines", "n_lines", None, 0.5),
    "repeated_words": Rule("n_repeat_words", "n_words", None, 0.3),
}


def repeated_words(tokens: Column, window: int = WINDOW) -> Column:
    """Words inside runs of ``window`` words that occur twice or more.

    Runs are compared by 64-bit hashes. Sorting them with their positions
    brings equal runs together; the covered words are then added up in text
    order, so overlapping runs count each word once.
    """

    def covered(runs: Column) -> Column:
        repeated = F.filter(
            runs,
            lambda r, i: F.coalesce(F.get(runs, i - 1)["h"] == r["h"], F.lit(False))
            | F.coalesce(F.get(runs, i + 1)["h"] == r["h"], F.lit(False)),
        )
        places = F.sort_array(F.transform(repeated, lambda r: r["i"]))
        start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
        return F.aggregate(
            places,
            start,
            lambda a, p: F.struct(
                (a["n"] + F.least(F.lit(window), p + window - a["end"])).alias("n"), (p + window).alias("end")
            ),
            lambda a: a["n"],
        )

    def from_hashes(hashes: Column) -> Column:
        runs = F.transform(
            F.sequence(F.lit(0), F.size(hashes) - window), lambda i: F.xxhash64(F.slice(hashes, i + 1, window))
        )
        return F.when(F.size(hashes) < window, 0).otherwise(
            let(
                runs,
                lambda r: F.when(F.size(F.array_distinct(r)) == F.size(r), 0).otherwise(
                    let(F.sort_array(F.transform(r, lambda h, i: F.struct(h.alias("h"), i.alias("i")))), covered)
                ),
            )
        )

    return let(F.transform(tokens, lambda w: F.xxhash64(w)), from_hashes)


def measures(text: Column) -> Column:
    """The counts the rules use, as a struct of longs."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(NOT_SPACE))

    def counts(tokens: Column, kept_lines: Column) -> Column:
        return F.struct(
            F.size(tokens).cast("long").alias("n_words"),
            F.length(F.array_join(tokens, "")).cast("long").alias("word_chars"),
            (F.size(F.split(text, SYMBOLS, -1)) - 1).cast("long").alias("n_symbols"),
            F.size(kept_lines).cast("long").alias("n_lines"),
            (F.size(kept_lines) - F.size(F.array_distinct(kept_lines))).cast("long").alias("n_dup_lines"),
            repeated_words(tokens).cast("long").alias("n_repeat_words"),
            F.size(F.filter(tokens, lambda w: F.lower(w).isin(*STOP_WORDS))).cast("long").alias("n_stop_words"),
        )

    return let(words(text), lambda tokens: let(lines, lambda kept_lines: counts(tokens, kept_lines)))


def failed_rules(m: Column, rules: dict[str, Rule] = RULES) -> Column:
    """Names of the rules that the measures ``m`` break."""
    broken = []
    for name, rule in rules.items():
        below = m[rule.denominator] if rule.denominator else F.lit(1)
        ok = F.lit(True)
        if rule.least is not None:
            ok = ok & (m[rule.numerator] >= below * F.lit(rule.least))
        if rule.most is not None:
            ok = ok & (m[rule.numerator] <= below * F.lit(rule.most))
        broken.append(F.when(~ok, F.lit(name)))
    return F.array_compact(F.array(*broken))


def keep_good(docs: DataFrame, rules: dict[str, Rule] = RULES) -> DataFrame:
    """The documents that break no rule, with their columns unchanged."""
    return docs.where(let(measures(docs["text"]), lambda m: F.size(failed_rules(m, rules)) == 0))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its counts, whether it fails outright, and the verdict.

    A document fails outright with fewer than 20 words, or with over 30% of
    its words in repeated passages; ``failed`` names every broken rule.
    """
    docs = read_table(spark, folder, "documents")
    m = F.col("m")
    base_failed = (m["n_words"] < 20) | (100 * m["n_repeat_words"] > 30 * m["n_words"])
    return (
        docs.select("doc_id", measures(F.col("text")).alias("m"))
        .select(
            "doc_id",
            *[m[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
            base_failed.alias("base_failed"),
            (~base_failed & (F.size(failed_rules(m)) == 0)).alias("kept"),
            failed_rules(m).alias("failed"),
        )
    )
