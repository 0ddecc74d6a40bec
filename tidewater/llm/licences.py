"""Licence scan: which licence names and notices a document holds, and where.

A first pass counts in how many documents each word of the notices occurs. Only a
notice's rarest words enter the index, with their positions in it. A document's own
words are then looked up there: each hit says where the notice would start, and hits
that agree on the start make a candidate, whose key phrases must stand there word for
word. Common words are never looked up, so a document costs one pass over its words.

Words are runs of digits, letters and non-ASCII characters, in lower case (A-Z only).

Odd input: a missing or empty text has no words and no labels. Repeated ids keep their
rows, further columns are ignored, and texts are scanned whole. An empty table gives no rows.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.licence_notices import NAMES, NOTICES, Notice
from tidewater.session import read_table

# Rarest words of a notice that are looked up.
RARE_WORDS = 8
# Share of them that must agree on where the notice starts, give or take some words.
LEAST_SHARE = 0.6
DRIFT = 12

# Bytes of words in lower case; all others are blanks. In UTF-8 only characters outside ASCII have bytes from 0x80.
_WORD_BYTES = bytes(c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else c + 32 if 65 <= c <= 90 else 32 for c in range(256))

SCHEMA = (
    "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, "
    "places array<struct<label:string,first_word:long,score:double>>"
)


def split_words(text: str | None) -> list[bytes]:
    """The words of a text in order, in lower case."""
    return (text or "").encode().translate(_WORD_BYTES).split()


def document_frequencies(docs: DataFrame, vocabulary: Iterable[bytes]) -> tuple[int, dict[bytes, int]]:
    """Number of documents, and of those that hold each word of ``vocabulary``."""
    wanted = frozenset(vocabulary)

    def count(batches):
        n, found = 0, Counter()
        for batch in batches:
            n += len(batch)
            for text in batch.text:
                found.update(wanted.intersection(split_words(text)))
        yield pd.DataFrame({"word": [None, *(w.decode() for w in found)], "n": [n, *found.values()]})

    # One row for each word of the notices, whatever the number of documents.
    rows = docs.select("text").mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    counts = {r.word: r.n for r in rows}
    return counts.pop(None, 0), {w.encode(): n for w, n in counts.items()}


class Template(NamedTuple):
    """A notice as words, with the rare words that find it and their weights."""

    label: str
    words: tuple[bytes, ...]
    key_phrases: tuple[tuple[bytes, ...], ...]
    weights: dict[int, float]
    exact: bool


class NoticeIndex:
    """Postings of the notices' rarest words: notice and position in it."""

    def __init__(self, notices: Sequence[Notice], n_docs: int, frequencies: dict[bytes, int]):
        rarity = lambda w: math.log((n_docs + 1) / (frequencies.get(w, 0) + 1)) + 1
        self.templates: list[Template] = []
        self.postings: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        for number, notice in enumerate(notices):
            words = split_words(notice.wording)
            phrases = [tuple(split_words(p)) for p in notice.key_phrases] or [tuple(words)]
            exact = phrases == [tuple(words)]
            by_rarity = sorted(range(len(words)), key=lambda i: (-rarity(words[i]), words[i], i))
            # One word finds a name, as all its words are compared then.
            chosen = by_rarity[: 1 if exact else RARE_WORDS]
            self.templates.append(Template(notice.label, tuple(words), tuple(phrases), {i: rarity(words[i]) for i in chosen}, exact))
            for position in chosen:
                self.postings[words[position]].append((number, position))

    def find(self, words: list[bytes]) -> list[tuple[int, int, float]]:
        """Notice number, first word and score of each place where a notice stands."""
        starts: dict[int, list[tuple[int, int]]] = defaultdict(list)
        postings = self.postings
        for i, word in enumerate(words):
            if word in postings:
                for number, position in postings[word]:
                    starts[number].append((i - position, position))
        found = []
        for number, hits in starts.items():
            template = self.templates[number]
            if template.exact:
                size = len(template.words)
                found += [(number, at, 1.0) for at, _ in hits if at >= 0 and tuple(words[at : at + size]) == template.words]
            else:
                found += [(number, at, score) for at, score in _agreeing(template, sorted(hits)) if _has_phrases(template, words, at)]
        return found


def _agreeing(template: Template, hits: list[tuple[int, int]]) -> Iterable[tuple[int, float]]:
    """Starts on which enough of the rare words agree, with the share that does."""
    total, begin, after = sum(template.weights.values()), 0, None
    held: Counter[int] = Counter()
    for end, (start, position) in enumerate(hits):
        held[position] += 1
        while hits[begin][0] < start - DRIFT:
            held[hits[begin][1]] -= 1
            begin += 1
        share = sum(w for p, w in template.weights.items() if held[p]) / total
        last = end + 1 == len(hits) or hits[end + 1][0] > hits[begin][0] + DRIFT
        if last and share >= LEAST_SHARE and (after is None or hits[begin][0] > after):
            after = start
            agreed = Counter(at for at, _ in hits[begin : end + 1]).most_common(1)[0][0]
            yield max(agreed, 0), share


def _has_phrases(template: Template, words: list[bytes], at: int) -> bool:
    region = words[max(at - DRIFT, 0) : at + len(template.words) + 2 * DRIFT]
    text = b" " + b" ".join(region) + b" "
    return all(b" " + b" ".join(p) + b" " in text for p in template.key_phrases)


def _joined(labels: Iterable[str]) -> str:
    return ",".join(sorted(set(labels)))


def scan_licences(docs: DataFrame, key: str = "doc_id", names: Sequence[Notice] = NAMES, notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """Licence names and notices of every document.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` count the places of
    ``names`` alone; ``labels``, ``places`` and ``score`` (the best place's, 0 without
    any) take in ``notices`` too.
    """
    everything = [*names, *notices]
    vocabulary = {w for notice in everything for w in split_words(notice.wording)}
    index = NoticeIndex(everything, *document_frequencies(docs, vocabulary))
    n_names = len(names)

    def scan(batches):
        for batch in batches:
            rows = []
            for text in batch.text:
                words = split_words(text)
                found = index.find(words)
                named = [(number, at) for number, at, _ in found if number < n_names]
                at = [start for _, start in named]
                label = lambda number: index.templates[number].label
                rows.append(
                    (
                        len(words),
                        len(named),
                        min(at, default=None),
                        max(at, default=None),
                        _joined(label(n) for n, _ in named),
                        _joined(label(n) for n, _, _ in found),
                        max((score for _, _, score in found), default=0.0),
                        [{"label": label(n), "first_word": start, "score": score} for n, start, score in sorted(found, key=lambda f: f[1])],
                    )
                )
            out = pd.DataFrame(rows, columns=[c.strip().split()[0] for c in SCHEMA.split(", ")], dtype=object)
            out.insert(0, key, batch[key].array)
            yield out

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, "text").mapInPandas(scan, f"{key} {kind}, {SCHEMA}")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence names and notices of all documents."""
    return scan_licences(read_table(spark, folder, "documents"))
