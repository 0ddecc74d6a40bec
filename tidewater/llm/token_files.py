"""Token ids in binary planes: compact files for training, with a chunk index.

Documents are encoded in ascending order of their id and written as chunks of
whole documents. A chunk's ids are cut into blocks of fixed size; each block is
transposed into byte planes (all lowest bytes, then all second bytes, ...), and
every plane is compressed with Zstandard on its own. The high planes are almost
all zeros and take next to no room.

A token folder has two Parquet tables, so that any file system and Spark's own
commit protocol serve: ``chunks`` with the planes, and ``index`` with the place
of each chunk in the whole sequence of ids.

NULL texts are encoded as empty and still get the end id. NULL ids come first,
ties are ordered by their text's hash. Repeated rows are written each.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.session import read_table, run_folder

BLOCK_IDS = 1 << 16
CHUNK_IDS = 1 << 20
END_ID = 1
# A letter and the stop after it, at the end of a piece.
STOP = r"\pL[.,]$"
# Distinct pieces a worker remembers before it starts anew.
MOST_REMEMBERED = 1_500_000
# Characters that are split into pieces at a time, and new pieces encoded as one text.
SLICE_CHARS = 4_000_000
JOINED_PIECES = 5000

CHUNKS = "shard int, chunk int, start_in_shard long, n_ids long, doc_ids array<long>, lengths array<long>, planes array<binary>"


def pack(ids: np.ndarray) -> list[bytes]:
    """Compressed byte planes of ``ids``, four for each block of ``BLOCK_IDS``."""
    squeeze = zstandard.ZstdCompressor(level=3).compress
    planes = []
    for at in range(0, len(ids), BLOCK_IDS):
        rows = ids[at : at + BLOCK_IDS].astype("<u4").view(np.uint8).reshape(-1, 4)
        planes += [squeeze(rows[:, i].tobytes()) for i in range(4)]
    return planes


def unpack(planes: list[bytes]) -> np.ndarray:
    """The ids that :func:`pack` stored."""
    expand = zstandard.ZstdDecompressor().decompress
    blocks = []
    for at in range(0, len(planes), 4):
        columns = [np.frombuffer(expand(p), np.uint8) for p in planes[at : at + 4]]
        blocks.append(np.stack(columns, axis=1).reshape(-1).view("<u4"))
    return np.concatenate(blocks) if blocks else np.zeros(0, "<u4")


def _slices(texts: list[str]) -> Iterator[list[str]]:
    """Runs of neighbouring texts of about ``SLICE_CHARS`` characters, or one longer text."""
    part, size = [], 0
    for text in texts:
        if part and size + len(text) > SLICE_CHARS:
            yield part
            part, size = [], 0
        part.append(text)
        size += len(text)
    if part:
        yield part


def _gathered(ids: np.ndarray, starts: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs of ``ids`` with these ``numbers`` one after the other, and their lengths; run i begins at ``starts[i]``."""
    first, count = starts[numbers], starts[numbers + 1] - starts[numbers]
    return ids[np.repeat(first - (np.cumsum(count) - count), count) + np.arange(count.sum())], count


class PieceEncoder:
    """Encodes texts by their space-separated pieces, each distinct piece once.

    For tokenizers that drop white space and never join letters with other
    characters, this gives the same ids as encoding the whole text, many times
    faster. A comma or full stop after a letter has one id, apart from the word. Where
    the tokenizer ignores case, words of ASCII letters are known in lower case.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        # Which ids end a word, in vocabularies that mark this.
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        upper, lower = (self.tokenizer.encode(f"{x} {' '.join(x)}").ids for x in (ascii_uppercase, ascii_lowercase))
        self.ignores_case = upper == lower
        self.stops = np.array([self.tokenizer.encode(x, add_special_tokens=False).ids for x in ".,"], np.uint32)[:, 0]
        self.forget()

    def forget(self) -> None:
        self.known = pa.array([], pa.large_string())
        self.ids = np.zeros(0, np.uint32)
        self.starts = np.zeros(1, np.int64)

    def _encoded(self, pieces: list[str], letters: bool) -> tuple[np.ndarray, np.ndarray]:
        """Ids of ``pieces`` one after the other, and how many each has."""
        # Words of letters end with an id that says so, and one text of many words takes
        # half the time of many texts.
        if letters:
            ids = np.array(self.tokenizer.encode_batch_fast([" ".join(pieces)], add_special_tokens=False)[0].ids, np.uint32)
            ends = np.flatnonzero(self.ends_word[ids])
            if len(ends) == len(pieces) and ends[-1] == len(ids) - 1:
                return ids, np.diff(ends, prepend=-1)
        each = [e.ids for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        return np.array([x for ids in each for x in ids], np.uint32), np.array([len(ids) for ids in each], np.int64)

    def _learn(self, new: pa.Array) -> pa.Array:
        """Remember the distinct pieces ``new``; returns them in the order of their numbers."""
        of_letters = pc.utf8_is_alpha(new)
        parts = [(new.filter(of_letters), True), (new.filter(pc.invert(of_letters)), False)]
        found = [
            self._encoded(part.slice(i, JOINED_PIECES).to_pylist(), letters)
            for part, letters in parts
            for i in range(0, len(part), JOINED_PIECES)
        ]
        self.ids = np.concatenate([self.ids, *[ids for ids, _ in found]])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(np.concatenate([n for _, n in found]))])
        new = pa.concat_arrays([part for part, _ in parts])
        self.known = pa.concat_arrays([self.known, new])
        return new

    def _numbers(self, pieces: pa.Array) -> np.ndarray:
        """The places of ``pieces`` among the known ones, which they join if they are new."""
        before = len(self.known)
        found = pc.index_in(pieces, self.known)
        numbers = found.fill_null(0).to_numpy().astype(np.int64)
        if found.null_count:
            new = pieces.filter(found.is_null())
            missing = found.is_null().to_numpy(zero_copy_only=False)
            numbers[missing] = pc.index_in(new, self._learn(new.unique())).to_numpy() + before
        return numbers

    def _distinct_ids(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of ``pieces`` one after the other, and how many each has."""
        stopped = pc.match_substring_regex(pieces, STOP)
        pieces, last = pc.if_else(stopped, pc.utf8_slice_codeunits(pieces, 0, -1), pieces), pieces.filter(stopped)
        if self.ignores_case:
            pieces = pc.if_else(pc.ascii_is_alpha(pieces), pc.ascii_lower(pieces), pieces)
        numbers = self._numbers(pieces)
        ids, count = _gathered(self.ids, self.starts, numbers)
        if len(last) == 0:
            return ids, count
        comma = pc.ends_with(last, ",").to_numpy(zero_copy_only=False)
        stopped = stopped.to_numpy(zero_copy_only=False)
        return np.insert(ids, np.cumsum(count)[stopped], self.stops[comma.astype(int)]), count + stopped

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        for part in _slices(texts):
            if len(self.known) > MOST_REMEMBERED:
                self.forget()
            # Arrow finds the distinct pieces; Python sees only those that are new.
            split = pc.split_pattern(pc.replace_substring(pa.array(part, pa.large_string()), "\n", " "), " ")
            pieces = split.flatten().dictionary_encode()
            ids, count = self._distinct_ids(pieces.dictionary)
            ids, count = _gathered(ids, np.concatenate([[0], np.cumsum(count)]), pieces.indices.to_numpy())
            ends = np.concatenate([[0], np.cumsum(count)])[split.offsets.to_numpy()]
            for start, end in zip(ends[:-1], ends[1:]):
                yield ids[start:end]


_encoders: dict[int, PieceEncoder] = {}


def piece_encoder(tokenizer_json: str) -> PieceEncoder:
    """The worker's encoder, kept between tasks with the pieces it has learned."""
    key = hash(tokenizer_json)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = PieceEncoder(tokenizer_json)
    return _encoders[key]


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = END_ID) -> None:
    """Write the ids of ``docs`` (doc_id, text) to the new token folder ``path``.

    The text is shuffled once, into ranges of ``doc_id``; a range is a shard.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = f.read()
    shared = spark.sparkContext.broadcast(tokenizer_json)  # a vocabulary file of a few MB

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = piece_encoder(shared.value)
        shard, chunk, before = TaskContext.get().partitionId(), 0, 0
        keys: list[int | None] = []
        parts: list[np.ndarray] = []
        size = 0

        def flush() -> pd.DataFrame:
            nonlocal chunk, before, size
            ids = np.concatenate(parts)
            row = (shard, chunk, before, size, list(keys), [len(p) for p in parts], pack(ids))
            chunk, before, size = chunk + 1, before + size, 0
            keys.clear()
            parts.clear()
            return pd.DataFrame([row], columns=[c.split()[0] for c in CHUNKS.split(", ")])

        for batch in batches:
            texts = batch["text"].tolist()
            for key, ids in zip(batch["doc_id"], encoder.encode(texts)):
                keys.append(None if pd.isna(key) else int(key))
                parts.append(np.append(ids, np.uint32(end_id)))
                size += len(parts[-1])
                if size >= CHUNK_IDS:
                    yield flush()
        if parts:
            yield flush()

    rows = docs.select(docs["doc_id"], F.coalesce(docs["text"], F.lit("")).alias("text"), F.xxhash64(docs["text"]).alias("tie"))
    ordered = rows.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").select("doc_id", "text")
    ordered.mapInPandas(run, CHUNKS).write.parquet(f"{path}/chunks")
    chunks = spark.read.parquet(f"{path}/chunks")
    # One row per shard is put in order; within a shard the writer has counted.
    shards = chunks.groupBy(F.col("shard").alias("of_shard")).agg(F.sum("n_ids").alias("ids"))
    before = F.sum("ids").over(Window.orderBy("of_shard")) - F.col("ids")
    starts = shards.select("of_shard", before.alias("shard_start"))
    chunks.join(starts, F.col("shard") == F.col("of_shard")).select(
        "shard",
        "chunk",
        (F.col("shard_start") + F.col("start_in_shard")).alias("start"),
        "n_ids",
        F.element_at("doc_ids", 1).alias("first_doc"),
        F.element_at("doc_ids", -1).alias("last_doc"),
    ).write.parquet(f"{path}/index")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document: doc_id, start in the whole sequence, n_tokens and ``ids`` (little-endian 32-bit)."""
    index = spark.read.parquet(f"{path}/index").select(F.col("shard").alias("s"), F.col("chunk").alias("c"), "start")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard, chunk, keys, lengths, planes in batch.itertuples(index=False, name=None):
                ends = np.cumsum(lengths)
                ids = unpack(list(planes))
                yield pd.DataFrame(
                    {
                        "shard": shard,
                        "chunk": chunk,
                        "doc_id": pd.array([None if pd.isna(k) else int(k) for k in keys], "Int64"),
                        "offset": ends - lengths,
                        "n_tokens": lengths,
                        "ids": [ids[b - n : b].tobytes() for b, n in zip(ends, lengths)],
                    }
                )

    rows = (
        spark.read.parquet(f"{path}/chunks")
        .select("shard", "chunk", "doc_ids", "lengths", "planes")
        .mapInPandas(run, "shard int, chunk int, doc_id long, offset long, n_tokens long, ids binary")
    )
    return rows.join(index, (F.col("shard") == F.col("s")) & (F.col("chunk") == F.col("c"))).select(
        "doc_id", (F.col("start") + F.col("offset")).alias("start"), "n_tokens", "ids"
    )


def encode_documents(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Write ``docs`` as token files and return what the files hold, by document."""
    if tokenizer_file is None:
        tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = run_folder(docs.sparkSession, "token-files")
    write_token_files(docs, path, tokenizer_file)
    return read_token_files(docs.sparkSession, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: where its ids start, how many they are, and their checksum."""
    return encode_documents(read_table(spark, folder, "documents"))
