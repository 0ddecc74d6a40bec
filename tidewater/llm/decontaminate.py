"""Benchmark decontamination: documents that hold a test item, with a few edits.

A test item may differ from a document's passage by a number of edits in
proportion to its length. Cut into one piece more than that, at least one piece
must appear unchanged. One automaton finds all pieces in a document; each place
where a piece lies right is then verified with Myers' bit-parallel edit distance.

Texts are compared in lower case with runs of other characters than letters and
digits as one space, so layout and punctuation cost no edits. Items shorter than
``LEAST_CHARS`` after that identify nothing and are left out, as are NULL
items. NULL and empty documents match nothing. Repeated documents are each
reported, repeated items under each of their ids.

The benchmark is passed over the documents in slices of bounded size, so it may
outgrow a task's memory.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import read_table, run_folder, write_table

# One edit is allowed for so many characters of the item.
CHARS_PER_EDIT = 15
LEAST_CHARS = 30
# Characters of test items searched for in one pass over the documents.
SLICE_CHARS = 16_000_000

OTHER = re.compile(r"[\W_]+")


def plain(text: str | None) -> str:
    """Letters and digits in lower case, single spaces between runs of them."""
    return OTHER.sub(" ", (text or "").lower()).strip()


def pieces(item: str, chars_per_edit: int = CHARS_PER_EDIT) -> list[tuple[int, str]]:
    """``item`` cut into (allowed edits + 1) pieces of near equal length, with their offsets."""
    n = len(item) // chars_per_edit + 1
    cuts = [len(item) * i // n for i in range(n + 1)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:])]


def char_masks(item: str) -> dict[str, int]:
    """Per character, the bits of its positions in ``item``."""
    masks: dict[str, int] = {}
    for i, c in enumerate(item):
        masks[c] = masks.get(c, 0) | 1 << i
    return masks


def best_match(masks: dict[str, int], length: int, text: str) -> tuple[int, int]:
    """Least edits between the item and any part of ``text``, and where that part ends.

    One column of the edit matrix is held as two bit vectors of the vertical
    steps, and moves on by one character of the text in a few operations.
    """
    full = (1 << length) - 1
    last = 1 << (length - 1)
    up, down, edits = full, 0, length
    best = (edits, 0)
    for at, c in enumerate(text, 1):
        same = masks.get(c, 0)
        diagonal = (((same & up) + up) ^ up) | same | down
        right_up = down | ~(diagonal | up) & full
        right_down = up & diagonal
        if right_up & last:
            edits += 1
        elif right_down & last:
            edits -= 1
            if edits < best[0]:
                best = (edits, at)
        right_up = right_up << 1 & full
        right_down = right_down << 1 & full
        up = right_down | ~(diagonal | right_up) & full
        down = right_up & diagonal
    return best


class Matcher:
    """Finds given test items in texts."""

    def __init__(self, items: list[tuple[int, str]], chars_per_edit: int = CHARS_PER_EDIT):
        self.items = [(key, text, len(text) // chars_per_edit, char_masks(text)) for key, text in items]
        places: dict[str, list[tuple[int, int]]] = {}
        for i, (_, text, _, _) in enumerate(self.items):
            for offset, piece in pieces(text, chars_per_edit):
                places.setdefault(piece, []).append((i, offset))
        self.automaton = ahocorasick.Automaton()
        for piece, where in places.items():
            self.automaton.add_word(piece, (len(piece), where))
        if places:
            self.automaton.make_automaton()

    def find(self, text: str) -> Iterator[tuple[int, int, int]]:
        """(item key, edits, end in the plain text) of the best match of each item found."""
        if not self.items or not text:
            return
        starts: dict[int, set[int]] = {}
        for end, (length, where) in self.automaton.iter(text):
            for i, offset in where:
                starts.setdefault(i, set()).add(end + 1 - length - offset)
        for i, at in starts.items():
            key, item, most, masks = self.items[i]
            best = (most + 1, 0)
            reach = -1
            # Starts within reach of each other share one window, read once.
            windows: list[list[int]] = []
            for s in sorted(at):
                a, b = max(0, s - most), s + len(item) + most
                if windows and a <= reach:
                    windows[-1][1] = b
                else:
                    windows.append([a, b])
                reach = b - len(item)
            for a, b in windows:
                edits, end = best_match(masks, len(item), text[a:b])
                best = min(best, (edits, a + end))
            if best[0] <= most:
                yield key, *best


def find_items(docs: DataFrame, items: DataFrame, chars_per_edit: int = CHARS_PER_EDIT) -> DataFrame:
    """``doc_id``, ``item_id``, ``edits`` and ``end`` of every test item in every document."""
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    slices = chars // SLICE_CHARS + 1
    found = []
    for k in range(slices):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(slices)) == k).select("item_id", "text").collect()
        wanted = [(r[0], plain(r[1])) for r in part if len(plain(r[1])) >= LEAST_CHARS]

        def run(batches: Iterator[pd.DataFrame], wanted=wanted) -> Iterator[pd.DataFrame]:
            matcher = Matcher(wanted, chars_per_edit)
            for batch in batches:
                rows = [
                    (None if pd.isna(doc) else int(doc), *hit)
                    for doc, text in zip(batch["doc_id"], batch["text"])
                    for hit in matcher.find(plain(text))
                ]
                yield pd.DataFrame(rows, columns=["doc_id", "item_id", "edits", "end"]).astype({"doc_id": "Int64", "item_id": "Int64"})

        found.append(docs.select(docs["doc_id"], docs["text"]).mapInPandas(run, "doc_id long, item_id long, edits int, end int"))
    out = found[0]
    for more in found[1:]:
        out = out.unionAll(more)
    return out


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no test item. Rows with a NULL key are judged by their text."""
    key = F.struct(docs["doc_id"], F.xxhash64(docs["text"]))
    keyed = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), F.xxhash64(key).alias("doc_id"), docs["text"].alias("text"))
    hits = write_table(find_items(keyed, items), run_folder(docs.sparkSession, "benchmark-hits"))
    return keyed.join(hits.select("doc_id").distinct(), "doc_id", "left_anti").select("row.*")


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the edits between them."""
    return find_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
