"""Removal of passages repeated across documents, with suffix arrays.

Every byte covered by a string of ``LENGTH`` bytes that also starts in a document
with a smaller ``doc_id`` is removed. Strings are judged on the input, and lie
within one document.

A suffix array of a whole corpus fits no machine, so strings that can be equal
are brought together first:

1. Each string of ``LENGTH`` bytes is keyed by the smallest hash of its shorter
   substrings. Equal strings have equal keys, and neighbours mostly share one, so
   a document falls into *stretches* of some 14 strings.
2. Stretches meet by key. Whole copies of a stretch are reduced to the one in the
   smallest document; only stretches whose key occurs in other surroundings
   too go on, with their text. A key found in very many surroundings, such as that of
   a common line's end, is split: its strings go on one by one, each once per block,
   and meet by a hash of their own.
3. Each group of them is sorted by a two-stage suffix array: suffixes smaller
   than their successor are sorted directly, the others are placed by scanning the
   buckets of first bytes. Adjacent common prefixes of ``LENGTH`` bytes show the
   equal strings, and the smallest document among them keeps its own.

Texts are packed into compressed blocks once; decisions return to them as small
bit masks. NULL and empty texts have no bytes. A NULL ``doc_id`` counts as greater
than all others. Rows with the same ``doc_id`` leave each other alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import read_table, run_folder, write_table

LENGTH = 50
PART = 24  # bytes of the substrings that are hashed
BLOCK_BYTES = 4_000_000
GROUP_BYTES = 8_000_000
# Stretches with one key, copies apart, above which their strings meet one by one.
MOST_SURROUNDINGS = 2000
SLICE_BYTES = 100_000
LAST = np.iinfo(np.int64).max

_A, _B, _C, _STEP = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93))


def squeeze(data: np.ndarray | bytes) -> bytes:
    return zstandard.ZstdCompressor(level=1).compress(data if isinstance(data, bytes) else data.tobytes())


def expand(data: bytes) -> bytes:
    return zstandard.ZstdDecompressor().decompress(data)


def eight_bytes(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one big-endian number; zeros after the end."""
    x = np.concatenate([text, np.zeros(8, np.uint8)]).astype(np.uint64)
    for width in (1, 2, 4):
        x = x[:-width] << np.uint64(8 * width) | x[width:]
    return x[: len(text)]


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _STEP
    return x ^ (x >> np.uint64(29))


class Stretches(NamedTuple):
    """Runs of strings with one key: first and last start, key, hash of the text covered, document."""

    first: np.ndarray
    last: np.ndarray
    key: np.ndarray
    content: np.ndarray
    doc: np.ndarray


def find_stretches(text: np.ndarray, lengths: np.ndarray, hashed: bool = True) -> Stretches:
    """The stretches of documents that lie one after another in ``text``.

    Works through a few documents at a time, so that arrays stay in the processor's
    cache. Without ``hashed`` the hashes of the text covered are left at zero.
    """
    ends = np.concatenate([[0], np.cumsum(lengths)])
    found, a = [], 0
    while a < len(lengths):
        b = max(a + 1, int(np.searchsorted(ends, ends[a] + SLICE_BYTES)) - 1)
        part = _stretches(text[ends[a] : ends[b]], lengths[a:b], hashed)
        found.append(part._replace(first=part.first + ends[a], last=part.last + ends[a], doc=part.doc + a))
        a = b
    return Stretches(*map(np.concatenate, zip(*found))) if found else _stretches(text, lengths, hashed)


def _stretches(text: np.ndarray, lengths: np.ndarray, hashed: bool) -> Stretches:
    ends = np.cumsum(lengths)
    n = len(text) - LENGTH + 1
    if n < 1:
        none = np.zeros(0, np.int64)
        return Stretches(none, none, none.view(np.uint64), none.view(np.uint64), none)
    mixed = _mixed(eight_bytes(text) + _A)
    least = _mixed(mixed[: len(text) - PART + 1] * _A + mixed[8 : len(text) - PART + 9] * _B + mixed[16 : len(text) - PART + 17] * _C)
    window = LENGTH - PART + 1
    width = 1
    while width * 2 <= window:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < window:
        least = np.minimum(least[: width - window], least[window - width :])
    # Starts from which a string still lies within its document.
    starts = np.zeros(len(text) + 1, np.int8)
    long = lengths >= LENGTH
    np.add.at(starts, (ends - lengths)[long], 1)
    np.add.at(starts, (ends - LENGTH + 1)[long], -1)
    valid = np.cumsum(starts[:n], dtype=np.int8) > 0
    change = np.ones(n, bool)
    change[1:] = (least[1:] != least[:-1]) | ~valid[:-1]
    change[(ends - lengths)[long]] = True
    first = np.flatnonzero(change & valid)
    stop = np.flatnonzero(np.concatenate([(change[1:] | ~valid[1:]), [True]]) & valid)
    doc = np.searchsorted(ends, first, side="right")
    if not hashed:
        return Stretches(first, stop, least[first], np.zeros(len(first), np.uint64), doc)
    # A polynomial over the mixed eight-byte groups stands for the text covered.
    power = np.full(len(text) + 1, _B)
    power[0] = 1
    power = np.multiply.accumulate(power)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed * power[:-1])])
    covered = (total[stop + LENGTH - 7] - total[first]) * power[len(text) - first]
    # All are brought to one power; the text's length differs between blocks, so it is taken out again.
    content = _mixed(covered * np.uint64(pow(int(_B), -len(text), 1 << 64)) + (stop - first).astype(np.uint64))
    return Stretches(first, stop, least[first], content, doc)


def suffix_order(text: np.ndarray, ahead: np.ndarray) -> np.ndarray:
    """Positions of ``text`` sorted by at least ``LENGTH`` bytes of their suffixes, in two stages.

    ``ahead`` is :func:`eight_bytes` of the text.
    """
    n = len(text)
    if n == 0:
        return np.zeros(0, np.int64)
    # A suffix is smaller than its successor if the next differing byte is greater.
    step = np.diff(text.astype(np.int16), append=-1)
    at = np.where(step != 0, np.arange(n), n - 1)
    smaller = step[np.minimum.accumulate(at[::-1])[::-1]] > 0

    # Stage 1: sort those directly, eight bytes at a time while they tie.
    direct = np.flatnonzero(smaller)
    direct = direct[np.argsort(ahead[direct], kind="stable")]
    group = np.cumsum(np.concatenate([[0], ahead[direct][1:] != ahead[direct][:-1]])) if len(direct) else direct
    padded = np.concatenate([ahead, np.zeros(LENGTH + 8, np.uint64)])
    for depth in range(8, LENGTH, 8):
        tied = np.zeros(len(direct), bool)
        same = group[1:] == group[:-1]
        tied[1:] |= same
        tied[:-1] |= same
        where = np.flatnonzero(tied)
        if not len(where):
            break
        part = direct[where]
        value = padded[part + depth]
        order = np.lexsort((value, group[where]))
        direct[where] = part[order]
        value, of = value[order], group[where]
        new = np.zeros(len(direct), np.int64)
        new[where[1:]] = (value[1:] != value[:-1]) & (of[1:] == of[:-1])
        group = group + np.cumsum(new)

    # Stage 2: scan the buckets of first bytes in order; each suffix places the one before it.
    heads = text[direct]
    bounds = np.searchsorted(heads, np.arange(257))
    placed: list[list[np.ndarray]] = [[] for _ in range(256)]
    placed[text[-1]].append(np.array([n - 1]))
    out = []
    for byte in range(256):
        larger = front = np.concatenate(placed[byte]) if placed[byte] else np.zeros(0, np.int64)
        runs = [larger]
        while len(front):  # runs of one byte place each other within the bucket
            front = front[front > 0] - 1
            front = front[text[front] == byte]
            runs.append(front)
        bucket = np.concatenate([*runs, direct[bounds[byte] : bounds[byte + 1]]])
        out.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[text[before] > byte]
        before = before[np.argsort(text[before], kind="stable")]
        cuts = np.searchsorted(text[before], np.arange(byte + 1, 257))
        for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
            if a < b:
                placed[byte + 1 + i].append(before[a:b])
    return np.concatenate(out)


def common_prefixes(order: np.ndarray, ahead: np.ndarray) -> np.ndarray:
    """Common prefix of each suffix with the one before it in ``order``, up to ``LENGTH`` bytes."""
    padded = np.concatenate([ahead, np.zeros(LENGTH + 8, np.uint64)])
    out = np.zeros(len(order), np.int64)
    going = np.arange(1, len(order))
    for depth in range(0, LENGTH, 8):
        differ = padded[order[going] + depth] ^ padded[order[going - 1] + depth]
        ends = differ != 0
        differ = differ[ends]
        out[going] += 8
        for i in range(8):
            out[going[ends]] -= differ >> np.uint64(8 * i) != 0
        going = going[~ends]
    return np.minimum(out, LENGTH)


def repeated_starts(text: np.ndarray, lengths: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """For every string start of the given pieces: whether a smaller document holds the string.

    ``docs`` names the document of each piece.
    """
    ahead = eight_bytes(text)
    piece = np.repeat(np.arange(len(lengths)), lengths)
    whole = np.arange(len(text)) + LENGTH <= np.cumsum(lengths)[piece]
    order = suffix_order(text, ahead)
    order = order[whole[order]]
    fresh = common_prefixes(order, ahead) < LENGTH
    smallest = np.minimum.reduceat(docs[piece[order]], np.flatnonzero(fresh)) if len(order) else order
    out = np.zeros(len(text), bool)
    out[order] = smallest[np.cumsum(fresh) - 1] < docs[piece[order]]
    return out[whole]


BLOCKS = "block long, doc_ids array<long>, lengths array<long>, text binary"


def pack_documents(docs: DataFrame) -> DataFrame:
    """Blocks of whole documents: their ids, byte lengths and compressed text."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, made = TaskContext.get().partitionId(), 0
        ids, texts, size = [], [], 0

        def close() -> pd.DataFrame:
            row = (part << 32 | made, list(ids), [len(t) for t in texts], squeeze(b"".join(texts)))
            return pd.DataFrame([row], columns=[c.split()[0] for c in BLOCKS.split(", ")])

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids.append(None if pd.isna(doc_id) else int(doc_id))
                texts.append((text or "").encode())
                size += len(texts[-1])
                if size >= BLOCK_BYTES:
                    yield close()
                    made, size = made + 1, 0
                    ids.clear()
                    texts.clear()
        if texts:
            yield close()

    return docs.select(docs["doc_id"], docs["text"]).mapInPandas(run, BLOCKS)


class _Block:
    """A block's text and stretches, the latter in the order in which they are sent to groups."""

    def __init__(self, row, groups: int, hashed: bool = False):
        self.text = np.frombuffer(expand(row.text), np.uint8)
        self.lengths = np.array(row.lengths, np.int64)
        self.docs = np.array([LAST if pd.isna(d) else int(d) for d in row.doc_ids], np.int64)
        found = find_stretches(self.text, self.lengths, hashed)
        group = (found.key % np.uint64(groups)).astype(np.int64)
        order = np.argsort(group, kind="stable")
        self.stretches = Stretches(*[x[order] for x in found])
        self.group = group[order]

    def gather(self, masks) -> np.ndarray:
        """The answers of all groups in the order of the stretches."""
        parts = [np.frombuffer(expand(m["mask"]), np.uint8) for m in sorted(masks if masks is not None else [], key=lambda m: m["group"])]
        return np.concatenate(parts) if parts else np.zeros(0, np.uint8)


def _parts(group: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Each group that occurs in the sorted ``group``, with its place."""
    cuts = np.flatnonzero(np.diff(group, prepend=-1))
    for a, b in zip(cuts, [*cuts[1:], len(group)]):
        yield int(group[a]), slice(a, b)


def _each_start(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """All string starts of runs from ``first`` to ``last``, one run after the other."""
    counts = last - first + 1
    return np.repeat(first - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())


UNIQUE, COMPARE, COPY, SPLIT = 0, 1, 2, 3


class _Asked:
    """The runs of strings that a block sends to groups, in the order in which it sends them.

    A run is a whole stretch, or a single string of a split one: of equal strings only
    that of the smallest document is sent, as the others repeat it anyway.
    """

    def __init__(self, block: _Block, judged: np.ndarray, groups: int):
        s = block.stretches
        whole, split = judged == COMPARE, judged == SPLIT
        self.starts = _each_start(s.first[split], s.last[split])
        docs = np.repeat(block.docs[s.doc[split]], s.last[split] - s.first[split] + 1)
        padded = np.zeros((len(self.starts), -(-LENGTH // 8) * 8), np.uint8)
        for i in range(LENGTH):
            padded[:, i] = block.text[self.starts + i]
        _, at, self.number = np.unique(padded.view(f"V{padded.shape[1]}").ravel(), return_index=True, return_inverse=True)
        least = np.full(len(at), LAST)
        np.minimum.at(least, self.number, docs)
        self.later = docs > least[self.number]
        own = np.zeros(len(at), np.uint64)
        for part in padded[at].view("<u8").T:
            own = _mixed(own * _B + part + _C)
        group = (np.concatenate([s.key[whole], own]) % np.uint64(groups)).astype(np.int64)
        order = np.argsort(group, kind="stable")
        self.group = group[order]
        self.first = np.concatenate([s.first[whole], self.starts[at]])[order]
        self.last = np.concatenate([s.last[whole], self.starts[at]])[order]
        self.doc = np.concatenate([block.docs[s.doc[whole]], least])[order]
        self.string = np.concatenate([np.full(whole.sum(), -1), np.arange(len(at))])[order]

    def repeated(self, answers: np.ndarray) -> np.ndarray:
        """Starts of the strings that a smaller document holds, from the groups' answers."""
        answers = answers.astype(bool)
        string = np.repeat(self.string, self.last - self.first + 1)
        single = string >= 0
        found = np.zeros(single.sum(), bool)
        found[string[single]] = answers[single]
        return np.concatenate([_each_start(self.first, self.last)[answers & ~single], self.starts[self.later | found[self.number]]])


def judge_stretches(key: np.ndarray, content: np.ndarray, doc: np.ndarray, most: int) -> np.ndarray:
    """Per stretch: alone with its key, to be compared (whole or split), or a copy of one in a smaller document.

    Stretches are split if more than ``most`` with the same key are left without the copies.
    """
    order = np.lexsort((doc, content, key))
    k, c, d = key[order], content[order], doc[order]
    new_key = np.concatenate([[True], k[1:] != k[:-1]])
    new_content = new_key | np.concatenate([[True], c[1:] != c[:-1]])
    first = d[np.flatnonzero(new_content)][np.cumsum(new_content) - 1]
    starts = np.flatnonzero(new_key)
    of = np.cumsum(new_key) - 1
    # First documents of the key's different contents: if they differ, strings may be shared.
    low, high = np.minimum.reduceat(first, starts)[of], np.maximum.reduceat(first, starts)[of]
    crowded = np.add.reduceat(first >= d, starts, dtype=np.int64)[of] > most
    out = np.empty(len(key), np.uint8)
    out[order] = np.where(first < d, COPY, np.where(low == high, UNIQUE, np.where(crowded, SPLIT, COMPARE)))
    return out


def _answers(table: DataFrame, name: str) -> DataFrame:
    """One row per block with the masks of all groups."""
    return table.groupBy(F.col("block").alias(f"{name}_block")).agg(F.collect_list(F.struct("group", "mask")).alias(name))


def find_repeats(blocks: DataFrame) -> tuple[DataFrame, int]:
    """``blocks`` with the answers of both comparisons, as ``judged`` and ``compared``, and the number of groups."""
    spark = blocks.sparkSession
    size = blocks.agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x))).first()[0] or 0
    groups = size // GROUP_BYTES + 1

    def send_keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                block = _Block(row, groups, hashed=True)
                s = block.stretches
                # The group already tells part of the key; 32 more bits only decide who is compared.
                columns = (s.key >> np.uint64(32)).astype("<u4"), s.content.astype("<u4"), (s.content >> np.uint64(32)).astype("<u2")
                rows = [
                    (g, row.block, b"".join(c[p].tobytes() for c in columns), squeeze(np.diff(block.docs[s.doc[p]], prepend=0)))
                    for g, p in _parts(block.group)
                ]
                yield pd.DataFrame(rows, columns=["group", "block", "keys", "docs"])

    def judge(rows: pd.DataFrame) -> pd.DataFrame:
        docs = [np.cumsum(np.frombuffer(expand(d), np.int64)) for d in rows["docs"]]
        sizes = [len(d) for d in docs]
        key = np.concatenate([np.frombuffer(k, "<u4", n) for k, n in zip(rows["keys"], sizes)])
        low = np.concatenate([np.frombuffer(k, "<u4", n, 4 * n) for k, n in zip(rows["keys"], sizes)])
        high = np.concatenate([np.frombuffer(k, "<u2", n, 8 * n) for k, n in zip(rows["keys"], sizes)])
        found = judge_stretches(key, low | high.astype(np.uint64) << np.uint64(32), np.concatenate(docs), MOST_SURROUNDINGS)
        masks = [squeeze(m) for m in np.split(found, np.cumsum(sizes)[:-1])]
        return pd.DataFrame({"block": rows["block"], "group": rows["group"], "mask": masks})

    def send_texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                block = _Block(row, groups)
                asked, rows = _Asked(block, block.gather(row.judged), groups), []
                for g, p in _parts(asked.group):
                    sizes = asked.last[p] + LENGTH - asked.first[p]
                    text = block.text[_each_start(asked.first[p], asked.last[p] + LENGTH - 1)]
                    rows.append((g, row.block, squeeze(text), squeeze(sizes.astype("<u4")), squeeze(asked.doc[p])))
                yield pd.DataFrame(rows, columns=["group", "block", "text", "sizes", "docs"])

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        texts = [np.frombuffer(expand(t), np.uint8) for t in rows["text"]]
        sizes = [np.frombuffer(expand(s), "<u4").astype(np.int64) for s in rows["sizes"]]
        docs = np.concatenate([np.frombuffer(expand(d), np.int64) for d in rows["docs"]])
        found = repeated_starts(np.concatenate(texts), np.concatenate(sizes), docs).astype(np.uint8)
        counts = [int((s - LENGTH + 1).sum()) for s in sizes]
        masks = [squeeze(m) for m in np.split(found, np.cumsum(counts)[:-1])]
        return pd.DataFrame({"block": rows["block"], "group": rows["group"], "mask": masks})

    masks = "block long, group long, mask binary"
    keys = blocks.mapInPandas(send_keys, "group long, block long, keys binary, docs binary")
    judged = write_table(_answers(keys.groupBy("group").applyInPandas(judge, masks), "judged"), run_folder(spark, "repeats-judged"))
    asked = blocks.join(judged, F.col("block") == F.col("judged_block"), "left")
    texts = asked.mapInPandas(send_texts, "group long, block long, text binary, sizes binary, docs binary")
    compared = write_table(_answers(texts.groupBy("group").applyInPandas(compare, masks), "compared"), run_folder(spark, "repeats-compared"))
    return asked.join(compared, F.col("block") == F.col("compared_block"), "left"), groups


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, ``n_bytes``, the removed ``spans`` (start, end) and the bytes ``kept``."""
    blocks = write_table(pack_documents(docs), run_folder(docs.sparkSession, "repeats-blocks"))
    answered, groups = find_repeats(blocks)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                block = _Block(row, groups)
                s, judged = block.stretches, block.gather(row.judged)
                change = np.zeros(len(block.text) + 1, np.int32)
                copies = judged == COPY
                np.add.at(change, s.first[copies], 1)
                np.add.at(change, s.last[copies] + LENGTH, -1)
                starts = _Asked(block, judged, groups).repeated(block.gather(row.compared))
                np.add.at(change, starts, 1)
                np.add.at(change, starts + LENGTH, -1)
                removed = np.cumsum(change[:-1]) > 0
                at, out = 0, []
                for doc_id, n in zip(row.doc_ids, block.lengths):
                    gone = removed[at : at + n]
                    edges = np.flatnonzero(np.diff(gone.astype(np.int8), prepend=0, append=0)).reshape(-1, 2)
                    spans = [{"start": int(a), "end": int(b)} for a, b in edges]
                    out.append((None if pd.isna(doc_id) else int(doc_id), n, spans, block.text[at : at + n][~gone].tobytes()))
                    at += n
                yield pd.DataFrame(out, columns=["doc_id", "n_bytes", "spans", "kept"]).astype({"doc_id": "Int64"})

    return answered.mapInPandas(run, "doc_id long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how much of it repeats smaller documents, and a digest of the rest."""
    return remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
