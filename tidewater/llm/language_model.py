"""Class-based n-gram scores of documents (Brown classes by exchange clustering).

Every word belongs to one class. A text's probability is the product of class
transitions and of word emissions within the class:

    P(word | previous) = P(class | previous class) * P(word | class)

Classes come from exchange clustering: a word moves to the class that most raises
the likelihood of the class bigrams. A word unknown in training shares the room that
its class leaves for such words, by its spelling: the product of its bytes' transitions
in training words. So each unknown word is less likely than all of them together. The ``SEEDS`` most frequent words are
clustered first, one exchange at a time; then all words of the corpus are exchanged
in parallel rounds from counts of their neighbours' classes.

How it runs: texts are packed once into blocks of word numbers with a vocabulary
of their own. Only vocabularies, counts and classes travel between the blocks,
never the texts, and what travels grows with the corpus. The class tables that the
driver and all tasks hold have a fixed size.

A word is a run of characters other than ASCII white space, A-Z in lower case;
each document closes with an end token. Words are told apart by a 64-bit hash. NULL
and empty texts consist of the end token. Repeated rows count each. A NULL key
counts as an empty one for the split into training and held-out documents.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.token_files import pack, unpack
from tidewater.session import read_table, run_folder, write_table

CLASSES = 16
SEEDS = 500
ROUNDS = 2
DISCOUNT = 0.75
FOLDS, HELD_OUT = 7, 2
BLOCK_CHARS = 10_000_000
# The end token has class 0 to itself; words unknown in training have no class.
END_CLASS, NO_CLASS = 0, -1

BLOCKS = "block long, doc_ids array<long>, held_out array<boolean>, lengths array<long>, keys array<long>, counts array<long>, tokens array<binary>, letters array<binary>, new_at array<int>, new_words binary"
# What only the letter model and the scores need.
SPELLING = ["letters", "new_at", "new_words"]


def is_held_out(doc_id: int | None) -> bool:
    name = "" if doc_id is None else str(doc_id)
    return zlib.crc32(name.encode()) % FOLDS == HELD_OUT


def byte_pairs(words: list[bytes]) -> np.ndarray:
    """Pairs of neighbouring bytes of ``words``, as first * 256 + second; a space stands before and after each word."""
    text = np.frombuffer(b" ".join([b"", *words, b""]), np.uint8).astype(np.int64)
    return text[:-1] * 256 + text[1:]


def spelled(words: list[bytes], letters: np.ndarray) -> np.ndarray:
    """log10 probability of each word's bytes, given the ``letters`` table of log10 P(byte | byte before)."""
    pairs = byte_pairs(words)
    return np.add.reduceat(letters.reshape(-1)[pairs], np.flatnonzero(pairs >> 8 == ord(" "))) if words else np.zeros(0)


def numbered_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All words of ``texts`` as numbers, the number of words in each text, and the distinct words.

    Each text closes with the end token, an empty word with number 0.
    """
    # An empty text in front gives the end token its number.
    texts = pc.ascii_trim_whitespace(pc.ascii_lower(pa.array(["", *texts], pa.large_string())))
    nothing, space = (pa.scalar(x, pa.large_string()) for x in ("", " "))
    # Splitting leaves an empty word after the last space, and in an empty text.
    texts = pc.if_else(pc.equal(texts, nothing), texts, pc.binary_join_element_wise(texts, nothing, space))
    texts = pc.ascii_split_whitespace(texts)
    words, lengths = texts.flatten().dictionary_encode(), np.diff(texts.offsets.to_numpy())
    names = np.array(words.dictionary.cast(pa.large_binary()).to_pylist(), object)
    tokens = words.indices.to_numpy()[1:].astype(np.uint32)
    del texts, words
    pa.default_memory_pool().release_unused()  # the worker stays for later tasks
    return tokens, lengths[1:], names


def pack_texts(docs: DataFrame) -> DataFrame:
    """Blocks of whole documents as numbers into the block's own vocabulary; number 0 is the end."""

    def packed(block: int, ids: list[int | None], texts: list[str]) -> pd.DataFrame:
        tokens, lengths, names = numbered_words(texts)
        held = [is_held_out(i) for i in ids]
        learned = np.repeat(~np.array(held), lengths)
        counts = np.bincount(tokens[learned], minlength=len(names))
        keys = np.fromiter(map(xxhash.xxh3_64_intdigest, names), np.uint64, len(names)).view(np.int64)
        letters = np.bincount(byte_pairs(names[1:][counts[1:] > 0].tolist()), minlength=1 << 16)
        new = np.flatnonzero(counts[1:] == 0) + 1
        row = (block, ids, held, lengths, keys, counts, pack(tokens), pack(letters), new, b" ".join(names[new]))
        return pd.DataFrame([row], columns=[c.split()[0] for c in BLOCKS.split(", ")])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block = TaskContext.get().partitionId() << 32
        ids, texts, size = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids.append(None if pd.isna(doc_id) else int(doc_id))
                texts.append(text or "")
                size += len(texts[-1])
                if size >= BLOCK_CHARS:
                    yield packed(block, ids, texts)
                    block, ids, texts, size = block + 1, [], [], 0
        if texts:
            yield packed(block, ids, texts)

    return docs.select(docs["doc_id"], docs["text"]).mapInPandas(run, BLOCKS)


def _gain(counts: np.ndarray, added: np.ndarray) -> np.ndarray:
    """Growth of x * log(x) from ``counts`` to ``counts + added``."""
    after = counts + added
    return after * np.log(np.maximum(after, 1)) - counts * np.log(np.maximum(counts, 1))


def best_classes(following: np.ndarray, preceding: np.ndarray, now: np.ndarray, bigrams: np.ndarray) -> np.ndarray:
    """The class that each word fits best.

    ``following`` and ``preceding`` count the neighbours' classes of each word,
    ``bigrams`` all pairs of classes. A word is taken out of its class ``now``
    before it is tried in every class.
    """
    rows = np.repeat(bigrams[None].astype(float), len(now), axis=0)
    columns = np.repeat(bigrams.T[None].astype(float), len(now), axis=0)
    inside = np.flatnonzero(now != NO_CLASS)
    rows[inside, now[inside]] -= following[inside]
    columns[inside, now[inside]] -= preceding[inside]
    np.maximum(rows, 0, out=rows)
    np.maximum(columns, 0, out=columns)
    gain = _gain(rows, following[:, None, :]).sum(axis=2) + _gain(columns, preceding[:, None, :]).sum(axis=2)
    gain -= _gain(rows.sum(axis=2), following.sum(axis=1)[:, None]) + _gain(columns.sum(axis=2), preceding.sum(axis=1)[:, None])
    gain[:, END_CLASS] = -np.inf
    return gain.argmax(axis=1)


def best_classes_of_rows(rows: np.ndarray, bigrams: np.ndarray) -> np.ndarray:
    """The class that fits each row best: its class now, then how often each class precedes and follows it.

    Most words are rare, and many have the same class and neighbours. Equal rows are tried once.
    """
    codes = np.fromiter(map(xxhash.xxh3_64_intdigest, np.ascontiguousarray(rows)), np.uint64, len(rows))
    _, first, same = np.unique(codes, return_index=True, return_inverse=True)
    found = []
    for at in range(0, len(first), 2048):
        part = rows[first[at : at + 2048]]
        counts = part[:, 1:].astype(float)
        found.append(best_classes(counts[:, CLASSES:], counts[:, :CLASSES], part[:, 0], bigrams))
    return np.concatenate(found)[same] if found else np.zeros(0, np.int64)


def cluster_seeds(pairs: np.ndarray, sweeps: int = 8) -> np.ndarray:
    """Classes of the seed words by sequential exchange; seed 0 is the end token."""
    n = len(pairs)
    classes = np.arange(n) % (CLASSES - 1) + 1
    classes[0] = END_CLASS
    for _ in range(sweeps):
        moved = 0
        member = np.eye(CLASSES)[classes]
        following, preceding = pairs @ member, pairs.T @ member
        bigrams = member.T @ following
        for w in range(1, n):
            new = best_classes(following[w : w + 1], preceding[w : w + 1], classes[w : w + 1], bigrams)[0]
            old = classes[w]
            if new == old:
                continue
            moved += 1
            bigrams[old] -= following[w]
            bigrams[new] += following[w]
            bigrams[:, old] -= preceding[w]
            bigrams[:, new] += preceding[w]
            # The word's pairs with itself sit in both its row and its column.
            bigrams[old, old] += pairs[w, w]
            bigrams[new, new] += pairs[w, w]
            bigrams[old, new] -= pairs[w, w]
            bigrams[new, old] -= pairs[w, w]
            for counts, column in ((following, pairs[:, w]), (preceding, pairs[w])):
                counts[:, old] -= column
                counts[:, new] += column
            classes[w] = new
        if not moved:
            break
    return classes


def _previous(tokens: np.ndarray) -> np.ndarray:
    """Each token's predecessor; a document starts after an end token (0)."""
    return np.concatenate([np.zeros(1, tokens.dtype), tokens[:-1]])


def _seed_pairs(blocks: DataFrame, seeds: np.ndarray) -> np.ndarray:
    """How often each seed word follows each other one in training texts."""
    order = np.argsort(seeds)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for b in batch.itertuples(index=False):
                number = _look_up(b.keys, seeds[order], order, len(seeds))
                tokens = number[unpack(list(b.tokens))]
                pair = (_previous_number(tokens, number[0]) * (len(seeds) + 1) + tokens)[np.repeat(~b.held_out.astype(bool), b.lengths)]
                code, n = np.unique(pair, return_counts=True)
                yield pd.DataFrame({"pair": code, "n": n})

    found = blocks.select("keys", "held_out", "lengths", "tokens").mapInPandas(run, "pair long, n long")
    size = len(seeds) + 1
    counts = np.zeros(size * size)
    for pair, n in found.groupBy("pair").agg(F.sum("n")).collect():  # at most (SEEDS + 1) ** 2 rows
        counts[pair] = n
    return counts.reshape(size, size)[:-1, :-1]


def _previous_number(tokens: np.ndarray, end: int) -> np.ndarray:
    return np.concatenate([[end], tokens[:-1]])


def _look_up(keys: np.ndarray, known: np.ndarray, values: np.ndarray, other: int) -> np.ndarray:
    """``values`` of ``keys`` among the sorted ``known`` ones, else ``other``."""
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return np.where(known[at] == keys, values[at], other)


def _neighbours(blocks: DataFrame, classes_of) -> DataFrame:
    """Per word key, how often each class precedes (p) and follows (f) it in training texts.

    ``classes_of(block)`` gives the classes of the block's vocabulary.
    """
    names = [f"{side}{c}" for side in "pf" for c in range(CLASSES)]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for b in batch.itertuples(index=False):
                classes = classes_of(b)
                tokens = unpack(list(b.tokens)).astype(np.int64)
                learned = np.repeat(~b.held_out.astype(bool), b.lengths)
                before = _previous(tokens)
                size = len(b.keys)
                counts = []
                for word, other in ((tokens, before), (before, tokens)):
                    c = classes[other]
                    use = learned & (c != NO_CLASS)
                    counts.append(np.bincount(word[use] * CLASSES + c[use], minlength=size * CLASSES).reshape(size, CLASSES))
                table = np.concatenate(counts, axis=1).astype(np.int32)
                some = table.any(axis=1)
                out = pd.DataFrame(table[some], columns=names)
                out.insert(0, "key", b.keys[some])
                yield out

    schema = "key long, " + ", ".join(f"{n} int" for n in names)
    return blocks.mapInPandas(run, schema).groupBy("key").agg(*[F.sum(n).alias(n) for n in names])


def _exchange(words: DataFrame, neighbours: DataFrame, bigrams: np.ndarray, end_key: int) -> DataFrame:
    """``words`` (key, n, class) with every word in the class it fits best."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            new = best_classes_of_rows(batch.iloc[:, 2:].to_numpy(np.int64), bigrams)
            new[batch["key"].to_numpy() == end_key] = END_CLASS
            yield pd.DataFrame({"key": batch["key"], "n": batch["n"], "class": new})

    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in neighbours.columns if c != "key"]
    joined = words.join(neighbours.withColumnRenamed("key", "of"), F.col("key") == F.col("of"), "left")
    return joined.select("key", "n", "class", *counts).mapInPandas(run, "key long, n long, class int")


def _summed_bigrams(words: DataFrame, neighbours: DataFrame) -> np.ndarray:
    """Counts of class pairs from the classes that follow each word; reads no texts."""
    joined = words.join(neighbours.withColumnRenamed("key", "of"), F.col("key") == F.col("of"))
    out = np.zeros((CLASSES, CLASSES))
    for c, *following in joined.groupBy("class").agg(*[F.sum(f"f{c}") for c in range(CLASSES)]).collect():
        out[c] = following
    return out


def _with_words(blocks: DataFrame, words: DataFrame) -> DataFrame:
    """``blocks`` with the count and class of every word of their vocabulary, as ``known``."""
    places = blocks.select("block", F.posexplode("keys").alias("at", "of"))
    known = (
        places.join(words, F.col("of") == F.col("key"))
        .groupBy(F.col("block").alias("in"))
        .agg(F.collect_list("at").alias("at"), F.collect_list("n").alias("n"), F.collect_list("class").alias("class"))
    )
    stored = write_table(known, run_folder(blocks.sparkSession, "lm-known"))
    # Passes that need no keys then don't shuffle them.
    return blocks.withColumn("n_keys", F.size("keys")).join(stored, F.col("block") == F.col("in"), "left").drop("in", "counts", "letters")


def _known(b) -> tuple[np.ndarray, np.ndarray]:
    """Counts and classes of the vocabulary of a block from :func:`_with_words`."""
    counts, classes = np.zeros(b.n_keys, np.int64), np.full(b.n_keys, NO_CLASS)
    if b.at is not None:
        counts[b.at], classes[b.at] = b.n, getattr(b, "class_")
    return counts, classes


class Model(NamedTuple):
    """The fitted tables of fixed size."""

    tokens: int
    types: int
    transitions: np.ndarray  # log10 P(class | previous class)
    sizes: np.ndarray  # training tokens per class
    unseen: np.ndarray  # log10 P(any word unknown in training | class)
    unseen_class: np.ndarray  # the likeliest class of an unknown word after each class
    letters: np.ndarray  # log10 P(byte | byte before) in words, with a space around each word


def fit_tables(bigrams: np.ndarray, sizes: np.ndarray, types: np.ndarray, letters: np.ndarray) -> Model:
    """Smoothed tables from class bigrams, tokens and distinct words per class, and pairs of bytes in words."""
    transitions = np.log10((bigrams + 1) / (bigrams.sum(axis=1, keepdims=True) + CLASSES))
    mass = np.where(sizes > 0, DISCOUNT * types / np.maximum(sizes, 1), 1.0)
    mass[END_CLASS] = 0
    with np.errstate(divide="ignore"):
        unseen = np.log10(mass)
    letters = np.log10((letters + 1) / (letters.sum(axis=1, keepdims=True) + 256))
    return Model(int(sizes.sum()), int(types.sum()), transitions, sizes, unseen, (transitions + unseen).argmax(axis=1), letters)


def score_tokens(
    model: Model, tokens: np.ndarray, counts: np.ndarray, classes: np.ndarray, spelling: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """log10 probability of every token by single words and by the class model.

    ``spelling`` is that of the spelling of each word unknown in training.
    """
    n, c = counts[tokens], classes[tokens]
    single = np.log10((n + 1) / (model.tokens + model.types + 1))
    # An unknown word is taken to be of the likeliest class after the last known one.
    seen = np.maximum.accumulate(np.where(c != NO_CLASS, np.arange(len(c)), -1))
    last = np.where(seen >= 0, c[seen], END_CLASS)
    c = np.where(c != NO_CLASS, c, model.unseen_class[last])
    before = np.concatenate([[END_CLASS], c[:-1]])
    discount = np.where(c == END_CLASS, 0, DISCOUNT)
    emission = np.where(n > 0, np.log10(np.maximum(n - discount, 1e-9) / np.maximum(model.sizes[c], 1)), model.unseen[c] + spelling[tokens])
    return single, model.transitions[before, c] + emission


def _class_bigrams(blocks: DataFrame) -> np.ndarray:
    """Counts of class pairs over all training texts."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for b in batch.rename(columns={"class": "class_"}).itertuples(index=False):
                c = _known(b)[1][unpack(list(b.tokens))]
                pair = _previous_number(c, END_CLASS) * CLASSES + c
                n = np.bincount(pair[np.repeat(~b.held_out.astype(bool), b.lengths)], minlength=CLASSES**2)
                yield pd.DataFrame({"pair": np.arange(CLASSES**2), "n": n})

    out = np.zeros(CLASSES**2)
    blocks = blocks.select("held_out", "lengths", "tokens", "n_keys", "at", "n", "class")
    for pair, n in blocks.mapInPandas(run, "pair int, n long").groupBy("pair").agg(F.sum("n")).collect():
        out[pair] = n
    return out.reshape(CLASSES, CLASSES)


def _letter_pairs(blocks: DataFrame) -> np.ndarray:
    """How often each byte follows each other one in the training words of the blocks' vocabularies."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(1 << 16, np.int64)
        for batch in batches:
            for planes in batch["letters"]:
                total += unpack(list(planes))
        some = np.flatnonzero(total)
        yield pd.DataFrame({"pair": some, "n": total[some]})

    out = np.zeros(1 << 16)
    for pair, n in blocks.select("letters").mapInPandas(run, "pair int, n long").groupBy("pair").agg(F.sum("n")).collect():  # at most 65,536 rows
        out[pair] = n
    return out.reshape(256, 256)


def _scores(blocks: DataFrame, model: Model) -> DataFrame:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for b in batch.rename(columns={"class": "class_"}).itertuples(index=False):
                counts, classes = _known(b)
                tokens = unpack(list(b.tokens))
                spelling = np.zeros(b.n_keys)
                spelling[b.new_at] = spelled(b.new_words.split(b" ") if len(b.new_at) else [], model.letters)
                single, scored = score_tokens(model, tokens, counts, classes, spelling)
                starts = np.cumsum(b.lengths) - b.lengths
                yield pd.DataFrame(
                    {
                        "doc_id": pd.array([None if pd.isna(x) else int(x) for x in b.doc_ids], "Int64"),
                        "held_out": b.held_out,
                        "n_tokens": b.lengths,
                        "n_known": np.add.reduceat((counts[tokens] > 0).astype(np.int64), starts),
                        "train_tokens": model.tokens,
                        "base_score": np.add.reduceat(single, starts),
                        "score": np.add.reduceat(scored, starts),
                    }
                )

    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return blocks.drop("block", "keys").mapInPandas(run, schema)


def score_documents(docs: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Train on the documents that aren't held out, and score all of them.

    ``score`` is the class model's log10 probability of the text, ``base_score``
    that of single words with one added to every count.
    """
    spark = docs.sparkSession
    blocks = write_table(pack_texts(docs), run_folder(spark, "lm-blocks"))
    counted = blocks.select(F.explode(F.arrays_zip("keys", "counts")).alias("w")).where("w.counts > 0")
    counted = counted.groupBy(F.col("w.keys").alias("key")).agg(F.sum("w.counts").alias("n"))
    end_key = np.array([xxhash.xxh3_64_intdigest(b"")], np.uint64).view(np.int64)[0].item()
    words = write_table(counted.withColumn("class", F.lit(NO_CLASS)), run_folder(spark, "lm-words"))

    top = [r.key for r in words.where(F.col("key") != end_key).orderBy(F.desc("n"), "key").limit(SEEDS).collect()]
    seeds = np.array([end_key, *top], np.int64)
    pairs = _seed_pairs(blocks, seeds)
    classes = cluster_seeds(pairs)
    member = np.eye(CLASSES)[classes]
    bigrams = member.T @ pairs @ member
    order = np.argsort(seeds)
    known, values = seeds[order], classes[order]

    seeded = spark.createDataFrame(pd.DataFrame({"of": seeds, "seed": classes}))
    words = words.join(F.broadcast(seeded), F.col("key") == F.col("of"), "left").select("key", "n", F.coalesce("seed", "class").cast("int").alias("class"))
    neighbours = _neighbours(blocks.drop(*SPELLING), partial(_seed_classes, known=known, values=values))
    for turn in range(rounds):
        words = write_table(_exchange(words, neighbours, bigrams, end_key), run_folder(spark, "lm-words"))
        placed = _with_words(blocks, words)
        if turn + 1 < rounds:
            neighbours = _neighbours(placed.drop(*SPELLING).withColumnRenamed("class", "class_"), _block_classes)
            neighbours = write_table(neighbours, run_folder(spark, "lm-neighbours"))
            bigrams = _summed_bigrams(words, neighbours)
    bigrams = _class_bigrams(placed)

    sizes, types = np.zeros(CLASSES), np.zeros(CLASSES)
    for c, n, v in words.groupBy("class").agg(F.sum("n"), F.count("*")).collect():  # one row per class
        sizes[c], types[c] = n, v
    return _scores(placed, fit_tables(bigrams, sizes, types, _letter_pairs(blocks)))


def _seed_classes(b, known: np.ndarray, values: np.ndarray) -> np.ndarray:
    return _look_up(b.keys, known, values, NO_CLASS)


def _block_classes(b) -> np.ndarray:
    return _known(b)[1]


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of every document."""
    return score_documents(read_table(spark, folder, "documents"))
