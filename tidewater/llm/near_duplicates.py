"""Near duplicates by Order MinHash and banded alignment.

Texts are compared as sequences of words. Two texts are linked when their edit
similarity (1 - word edits / words of the longer one) is 0.8 or more, which holds for
all that have 0.8 of their five-word shingles in common and in the same order. Classes
are the connected components of such links.

- Copies with the same words count as one text from the start.
- A sketch samples the ``PER_SKETCH`` smallest of a text's five-word shingles,
  each labelled with its number of occurrence, and keeps them in text order. Texts
  with equal sketches are candidates. ``SKETCHES`` sketches with other hash
  functions make it all but certain that near duplicates share some.
- Candidates are verified by an alignment limited to the band that the
  allowed edits can reach.
- Texts built from very common passages share their sketches with many others.
  In such crowds only texts that also share one of their rarest words are compared.
  All similar texts do, so none is missed.

NULL and empty texts have no words and form one class of copies. Texts under
five words have copies only. Keys may repeat or be NULL: rows are classed by text,
and a class is named after its smallest ``doc_id``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.components import connected_components
from tidewater.session import read_table, run_folder, write_table

SIMILARITY = 0.8
SHINGLE = 5
PER_SKETCH = 2
SKETCHES = 32
# Buckets of more words than this are crowds; short texts count as ``LEAST_WORDS``.
PIECE_WORDS = 40_000
LEAST_WORDS = 400
WORD_BINS = 256
# Words of crowds are counted in a table of 2 ** ``SLOT_BITS`` slots, to tell rare ones from common ones.
SLOT_BITS = 20
# Words whose hashes a worker remembers; hashing one anew costs little more than looking it up.
MOST_REMEMBERED = 100_000

_SPREAD = np.uint64(0x9E3779B97F4A7C15)


class _WordHashes(dict):
    """64-bit hashes of words, remembered as they come up."""

    def __missing__(self, word: str) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


_words = _WordHashes()


def word_hashes(text: str | None) -> np.ndarray:
    """One hash per word of ``text``."""
    if len(_words) > MOST_REMEMBERED:
        _words.clear()
    found = (text or "").split()
    return np.fromiter(map(_words.__getitem__, found), np.uint64, len(found))


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def word_shingles(words: np.ndarray) -> np.ndarray:
    """Hashes of the five-word shingles in text order."""
    n = max(0, len(words) - SHINGLE + 1)
    out = np.zeros(n, np.uint64)
    for i in range(SHINGLE):
        out = (out * _SPREAD) + words[i : i + n]
    return _mix(out)


def labelled(shingles: np.ndarray) -> np.ndarray:
    """``shingles`` with repeated ones told apart by their number of occurrence."""
    out, n = shingles, len(shingles)
    order = np.argsort(out, kind="stable")
    again = np.concatenate([[False], out[order][1:] == out[order][:-1]])
    if again.any():
        at = np.arange(n)
        first = np.maximum.accumulate(np.where(again, 0, at))
        number = np.empty(n, np.uint64)
        number[order] = at - first
        out = out + number * np.uint64(0xD1342543DE82EF95)
    return _mix(out)


_FACTORS = np.random.default_rng(5).integers(0, 1 << 63, SKETCHES, np.uint64) * np.uint64(2) + np.uint64(1)


def order_sketches(shingles: np.ndarray) -> np.ndarray:
    """``SKETCHES`` hashes, each of the smallest shingles under one hash function in text order."""
    n = len(shingles)
    if n == 0:
        return np.zeros(0, np.int64)
    out = np.zeros(SKETCHES, np.uint64)
    step = max(1, 2_000_000 // n)
    for a in range(0, SKETCHES, step):
        ranks = shingles[None, :] * _FACTORS[a : a + step, None]
        rows = np.arange(len(ranks))
        chosen = []
        for _ in range(min(PER_SKETCH, n)):
            at = ranks.argmin(axis=1)
            ranks[rows, at] = np.iinfo(np.uint64).max
            chosen.append(at)
        for at in np.sort(np.stack(chosen), axis=0):
            out[a : a + step] = _mix(out[a : a + step] * _SPREAD + shingles[at])
    return out.view(np.int64)


def banded_distance(a: list[int], b: list[int], most: int) -> int:
    """Word edits between ``a`` and ``b``, or ``most + 1`` when there are more.

    Only cells within ``most`` of the diagonal matter. One column of that band is
    held in two bit vectors of vertical steps, which slide down by a row for each
    word of ``b``.
    """
    if len(a) < len(b):
        a, b = b, a
    if len(a) - len(b) > most:
        return most + 1
    if len(b) <= most:  # the band covers every cell; widen the shorter text's side only
        most = max(most, 1)
    rows, columns = len(b), len(a)
    reach = min(most, rows)
    # Rows are the shorter text, so a column's band spans ``most`` rows each way.
    full = (1 << (2 * most + 1)) - 1
    places: dict[int, int] = {}
    for i, word in enumerate(b):
        places[word] = places.get(word, 0) | 1 << i
    up = full & ~((1 << most) - 1)
    down = 0
    edits = reach
    for j in range(1, columns + 1):
        shift = j - most - 1
        found = places.get(a[j - 1], 0)
        same = (found >> shift if shift >= 0 else found << -shift) & full
        diagonal = (((same & up) + up) ^ up | same | down) & full
        right_up = down | full & ~(diagonal | up)
        right_down = diagonal & up
        if j + most <= rows:  # along the lower edge of the band
            edits += not diagonal >> 2 * most & 1
        else:  # along the last row
            at = rows - j + most
            if at < 0:
                break
            edits += (right_up >> at & 1) - (right_down >> at & 1)
        if edits > 2 * most + columns - rows:
            return most + 1
        diagonal >>= 1
        up = right_down | full & ~(diagonal | right_up)
        down = diagonal & right_up
    return min(edits, most + 1)


def similar(a: np.ndarray, b: np.ndarray, similarity: float = SIMILARITY) -> bool:
    """Whether the edit similarity of two sequences reaches ``similarity``."""
    if len(a) < len(b):
        a, b = b, a
    most = int(len(a) * (1 - similarity) + 1e-9)
    # Every item of the longer sequence that the other lacks costs an edit.
    if len(a) - len(b) > most or len(a) - np.isin(a, b).sum() > most:
        return False
    return banded_distance(a.tolist(), b.tolist(), most) <= most


def sketch_documents(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, ``node`` (hash of its words), sketches and word hashes."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words = [word_hashes(t) for t in batch["text"]]
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"],
                    "node": np.array([xxhash.xxh3_64_intdigest(w.tobytes()) for w in words], np.uint64).view(np.int64),
                    "sketches": [order_sketches(labelled(word_shingles(w))) for w in words],
                    "words": [w.astype("<u4").tobytes() for w in words],
                }
            )

    return docs.select(docs["doc_id"], docs["text"]).mapInPandas(run, "doc_id long, node long, sketches array<long>, words binary")


def _verified(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The ``pairs`` (a, b) of nodes whose texts are similar."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ok = [similar(np.frombuffer(x, "<u4"), np.frombuffer(y, "<u4"), similarity) for x, y in zip(batch["wa"], batch["wb"])]
            yield batch.loc[ok, ["a", "b"]]

    first = texts.select(F.col("node").alias("a"), F.col("words").alias("wa"))
    second = texts.select(F.col("node").alias("b"), F.col("words").alias("wb"))
    both = pairs.join(first, "a").join(second, "b").select("a", "b", "wa", "wb")
    return both.mapInPandas(run, "a long, b long")


def links_within(group: pd.DataFrame, similarity: float) -> pd.DataFrame:
    """Links that join all classes with similar texts in a bucket.

    Each two texts are compared unless a class holds both by then, or they also share
    a bucket with a smaller number and are compared there.
    """
    nodes, bucket = group["node"].to_numpy(), group["bucket"].iloc[0]
    texts = [np.frombuffer(w, "<u4") for w in group["words"]]
    buckets = [set(b.tolist()) for b in group["buckets"]]
    _, classes = np.unique(group["root"], return_inverse=True)
    lengths = np.array([len(t) for t in texts])
    bins = np.stack([np.bincount(t % WORD_BINS, minlength=WORD_BINS) for t in texts]).astype(np.int32)
    links = []
    for i in range(len(texts) - 1):
        others = np.flatnonzero(classes[i + 1 :] != classes[i]) + i + 1
        # An edit changes at most two counts by one, or one count and the length.
        least = (np.abs(bins[others] - bins[i]).sum(axis=1) + np.abs(lengths[others] - lengths[i])) // 2
        for j in others[least <= np.maximum(lengths[others], lengths[i]) * (1 - similarity) + 1e-9]:
            if classes[i] != classes[j] and min(buckets[i] & buckets[j]) == bucket and similar(texts[i], texts[j], similarity):
                links.append((nodes[i], nodes[j]))
                classes[classes == classes[j]] = classes[i]
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def _compared(members: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) between the classes of each bucket of ``members`` (bucket, node, root), with all its texts compared."""
    shared = members.groupBy(F.col("node").alias("of")).agg(F.collect_list("bucket").alias("buckets"))
    shared = shared.join(texts.select("node", "words"), F.col("node") == F.col("of")).select("of", "buckets", "words")
    held = members.select("bucket", "node", "root").join(shared, F.col("node") == F.col("of")).drop("of")
    return held.groupBy("bucket").applyInPandas(lambda group: links_within(group, similarity), "a long, b long")


def _labelled_words(words: bytes) -> np.ndarray:
    return labelled(np.frombuffer(words, "<u4").astype(np.uint64))


def _word_counts(texts: DataFrame) -> np.ndarray:
    """How often the words of each slot occur in ``texts``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(1 << SLOT_BITS, np.int64)
        for batch in batches:
            slots = np.concatenate([_labelled_words(w) for w in batch["words"]]) >> np.uint64(64 - SLOT_BITS)
            total += np.bincount(slots.astype(np.int64), minlength=len(total))
        some = np.flatnonzero(total)
        yield pd.DataFrame({"slot": some, "n": total[some]})

    out = np.zeros(1 << SLOT_BITS, np.int64)
    found = texts.select("words").mapInPandas(run, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    out[found["slot"]] = found["n"]
    return out


def rarest_words(words: bytes, counts: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """The rarest words of a text, of which it shares one with every similar text, and a bitmap of all its words.

    Two similar texts differ in at most ``1 - similarity`` of the longer one's words.
    With all words in one order, one more than that from its start must hold a common
    one. Words that no other text has are left out.
    """
    found = _labelled_words(words)
    n = counts[found >> np.uint64(64 - SLOT_BITS)]
    first = np.lexsort((found, n))[: int(len(found) * (1 - similarity) + 1e-9) + 1]
    bits = np.zeros(WORD_BINS, bool)
    bits[found % np.uint64(WORD_BINS)] = True
    return found[first[n[first] > 1]].view(np.int64), np.packbits(bits).view(np.int64)


def _sharing_rare_words(texts: DataFrame, similarity: float) -> DataFrame:
    """Pairs (a, b) of ``texts`` (node, root, words) that hold all similar ones of different classes."""
    spark = texts.sparkSession
    counts = spark.sparkContext.broadcast(_word_counts(texts))  # a table of fixed size
    bitmap = [f"bits{i}" for i in range(WORD_BINS // 64)]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rare, bits = zip(*[rarest_words(w, counts.value, similarity) for w in batch["words"]])
            each = pd.DataFrame(np.stack(bits), columns=bitmap)
            each.insert(0, "node", batch["node"].to_numpy())
            each.insert(1, "root", batch["root"].to_numpy())
            each.insert(2, "size", batch["words"].map(len).to_numpy() // 4)
            out = each.loc[np.repeat(np.arange(len(each)), [len(r) for r in rare])]
            out.insert(0, "word", np.concatenate(rare))
            yield out

    schema = "word long, node long, root long, size int, " + ", ".join(f"{b} long" for b in bitmap)
    places = write_table(texts.select("node", "root", "words").mapInPandas(run, schema), run_folder(spark, "near-rare"))
    # Texts of a word's largest class are compared with the others only.
    roots = places.groupBy(F.col("word").alias("of"), "root").count().groupBy("of")
    roots = roots.agg(F.max(F.struct("count", "root")).alias("most"), F.count("*").alias("roots")).where("roots > 1")
    places = places.join(roots.select("of", F.col("most.root").alias("main")), F.col("word") == F.col("of")).drop("of")
    places = write_table(places, run_folder(spark, "near-rare"))
    a, b = places.where("root <> main").alias("a"), places.alias("b")
    # An edit changes at most two words, or one word and the length.
    differing = " + ".join(f"bit_count(a.{c} ^ b.{c})" for c in bitmap)
    near = F.expr(f"({differing} + abs(a.size - b.size)) div 2 <= greatest(a.size, b.size) * {1 - similarity} + 1e-9")
    once = F.expr("a.root <> b.root and (b.root = b.main or a.node < b.node)")
    pairs = a.join(b, (F.col("a.word") == F.col("b.word")) & once & near)
    return pairs.select(F.least("a.node", "b.node").alias("a"), F.greatest("a.node", "b.node").alias("b")).distinct()


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``class_id`` (smallest doc_id of its class) and ``class_key``.

    In each bucket of equal sketches every text is compared with one leader, which
    joins most near duplicates. Where a bucket still holds several classes, texts of
    different classes are compared with each other: all in small buckets, and those
    that share a rare word in crowds. So every two similar candidates end in one class.
    """
    spark = docs.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        return write_table(df, run_folder(spark, f"near-{name}"))

    sketched = stored(sketch_documents(docs), "sketches")
    entries = (
        sketched.select("node", "sketches")
        .dropDuplicates(["node"])
        .select("node", F.posexplode("sketches").alias("band", "sketch"))
        .select("node", F.xxhash64("band", "sketch").alias("bucket"))
    )
    leaders = entries.groupBy(F.col("bucket").alias("of")).agg(F.min("node").alias("leader"), F.max("node").alias("last"))
    leaders = stored(leaders.where("leader < last").select("of", "leader"), "leaders")
    members = stored(entries.join(leaders, F.col("bucket") == F.col("of")).select("bucket", "node", "leader"), "members")
    involved = members.select(F.col("node").alias("of")).distinct()
    texts = sketched.join(involved, F.col("node") == F.col("of"), "left_semi").select("node", "words").dropDuplicates(["node"])
    texts = stored(texts.withColumn("size", F.greatest(F.length("words") / 4, F.lit(LEAST_WORDS)).cast("long")), "texts")
    pairs = members.where("node <> leader").select(F.col("node").alias("a"), F.col("leader").alias("b")).distinct()
    links = stored(_verified(pairs, texts, similarity), "links")
    classes = stored(connected_components(links), "classes")

    placed = members.select("bucket", "node").join(classes.withColumnRenamed("node", "of"), F.col("node") == F.col("of"), "left")
    placed = placed.select("bucket", "node", F.coalesce("root", "node").alias("root"))
    placed = stored(placed.join(texts.select(F.col("node").alias("of"), "size"), F.col("node") == F.col("of")).drop("of"), "placed")
    mixed = placed.groupBy(F.col("bucket").alias("of")).agg(F.min("root").alias("first"), F.max("root").alias("last"), F.sum("size").alias("words"))
    mixed = stored(mixed.where("first < last").select("of", (F.col("words") > PIECE_WORDS).alias("crowded")), "mixed")
    members = placed.join(mixed, F.col("bucket") == F.col("of")).drop("of")
    crowd = members.where("crowded").select(F.col("node").alias("of"), "root").distinct()
    crowd = stored(crowd.join(texts, F.col("node") == F.col("of")).select("node", "root", "words"), "crowd")
    links = links.unionAll(stored(_compared(members.where("not crowded"), texts, similarity), "links"))
    links = links.unionAll(stored(_verified(_sharing_rare_words(crowd, similarity), crowd, similarity), "links"))
    classes = stored(connected_components(links), "classes")

    rooted = sketched.select("doc_id", "node").join(classes.withColumnRenamed("node", "of"), F.col("node") == F.col("of"), "left")
    rooted = rooted.select("doc_id", F.coalesce("root", "node").alias("class_key"))
    names = stored(rooted.groupBy(F.col("class_key").alias("of")).agg(F.min("doc_id").alias("class_id")), "names")
    return rooted.join(names, F.col("class_key") == F.col("of")).select("doc_id", "class_id", "class_key")


def drop_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One document of each class, with all its columns.

    Rows are told apart by key and text together, so missing or repeated keys do
    no harm, and identical rows are reduced to one.
    """
    row_key = F.xxhash64(docs["doc_id"], docs["text"]).alias("doc_id")
    keyed = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), row_key, docs["text"].alias("text"))
    classes = near_duplicate_classes(keyed, similarity)
    kept = write_table(classes.select(F.col("class_id").alias("kept_id")).distinct(), run_folder(docs.sparkSession, "near-kept"))
    return keyed.join(kept, F.col("doc_id") == F.col("kept_id"), "left_semi").dropDuplicates(["doc_id"]).select("row.*")


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(read_table(spark, folder, "documents"))
