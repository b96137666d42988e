"""Token files: documents as token ids, each compressed on its own with one
shared zstandard dictionary.

A token folder holds two Parquet tables. ``dictionary`` has one row: the
dictionary's bytes and hash, and how ids are stored. ``blocks`` has the
documents in order, several to a block: the block's
compressed documents end to end, and an index of their ids, token counts
and end offsets. So one short document is read by skipping to its block and
decompressing its own bytes alone.
"""

from __future__ import annotations

import functools
import hashlib
import os
import unicodedata
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareflow.llm.common import id_and_text

END_ID = 2
BLOCK_BYTES = 1 << 20
# The dictionary is trained on this many documents at most, and on this many
# characters of each; it affects the size of the files only.
SAMPLE_DOCUMENTS = 1000
SAMPLE_CHARS = 20_000
DICTIONARY_BYTES = 64 << 10
CACHED_WORDS = 1_000_000
BLOCK_FIELDS = ("part int, block int, first_id long, last_id long, doc_ids array<long>, n_tokens array<long>, "
                "ends array<long>, tokens long, dictionary string, payload binary")


class _WordIds(dict):
    """Ids of words, as little-endian 32-bit numbers, encoded at first use."""

    def __init__(self, tokenizer):
        super().__init__()
        self.tokenizer = tokenizer

    def __missing__(self, word: str) -> bytes:
        # One sign after a letter or digit is a token of its own.
        if len(word) > 1 and word[-1] in ".,;:!?" and word[-2].isalnum():
            return self[word[:-1]] + self[word[-1]]
        ids = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        self[word] = ids
        return ids


class Encoder:
    """Token ids of texts, for a tokenizer that lower-cases its input and
    never joins text across white space: each word is encoded once."""

    def __init__(self, tokenizer_file: str, end_id: int = END_ID):
        from tokenizers import Tokenizer

        self.words = _WordIds(Tokenizer.from_file(tokenizer_file))
        self.end = np.array([end_id], "<u4").tobytes()

    def __call__(self, text: str) -> bytes:
        if len(self.words) > CACHED_WORDS:
            self.words.clear()
        # Special tokens are known as they are written. Lower-casing the two
        # letters depends on their surroundings.
        if "<|" in text or "Σ" in text or "İ" in text or not unicodedata.is_normalized("NFC", text):
            ids = self.words.tokenizer.encode(text, add_special_tokens=False).ids
            return np.array(ids, "<u4").tobytes() + self.end
        words = text.lower().replace("\n", " ").split(" ")
        return b"".join(map(self.words.__getitem__, words)) + self.end


@functools.lru_cache(maxsize=1)
def _encoder(tokenizer_file: str, end_id: int) -> Encoder:
    return Encoder(tokenizer_file, end_id)


def train_dictionary(docs: DataFrame, tokenizer_file: str, end_id: int = END_ID) -> bytes:
    """A zstandard dictionary for id arrays, from a bounded sample of ``docs``."""
    few = docs.count()
    sample = docs.sample(min(1.0, 2 * SAMPLE_DOCUMENTS / max(few, 1)), seed=5).limit(SAMPLE_DOCUMENTS)
    encode = Encoder(tokenizer_file, end_id)
    texts = [r[0] for r in sample.select(F.substring("text", 1, SAMPLE_CHARS)).collect()]
    arrays = [_stored(encode(t)) for t in texts]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, arrays).as_bytes()
    except (zstandard.ZstdError, ValueError):  # too little text to train on
        return (b"".join(arrays) or bytes(8))[:DICTIONARY_BYTES].ljust(8, b"\0")


def _stored(ids: bytes) -> bytes:
    """Ids with all low halves first, then all high halves: the high halves
    of a small vocabulary are zeros, which compress to nothing."""
    return np.frombuffer(ids, "<u2").reshape(-1, 2).T.tobytes()


def _restored(stored: bytes) -> bytes:
    return np.frombuffer(stored, "<u2").reshape(2, -1).T.tobytes()


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = END_ID,
                      order: tuple[Column, ...] = ()) -> None:
    """Write ``docs`` as a new token folder at ``path``, in ascending
    ``doc_id`` order or sorted by the columns of ``order``.

    A null text is stored as the empty text, which has the end id alone.
    Rows that share a ``doc_id`` follow each other.
    """
    spark, rows = docs.sparkSession, id_and_text(docs)
    placed = id_and_text(docs, **{f"_order{i}": c for i, c in enumerate(order)})
    dictionary = train_dictionary(rows, tokenizer_file, end_id)
    name = hashlib.sha256(dictionary).hexdigest()
    about = [(name, bytearray(dictionary), os.path.basename(tokenizer_file), end_id)]
    spark.createDataFrame(about, "dictionary string, content binary, tokenizer string, end_id int").coalesce(
        1).write.parquet(f"{path}/dictionary")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(tokenizer_file, end_id)
        squeeze = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary)).compress
        part, block = TaskContext.get().partitionId(), 0
        ids, counts, frames, size = [], [], [], 0

        def closed() -> pa.RecordBatch:
            ends = np.cumsum([len(f) for f in frames]).tolist()
            row = {"part": part, "block": block, "first_id": min(ids), "last_id": max(ids), "doc_ids": ids, "n_tokens": counts,
                   "ends": ends, "tokens": sum(counts), "dictionary": name, "payload": b"".join(frames)}
            return pa.RecordBatch.from_pylist([row], BLOCK_SCHEMA)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                tokens = encode(text.as_py())
                ids.append(doc_id)
                counts.append(len(tokens) // 4)
                frames.append(squeeze(_stored(tokens)))
                size += len(frames[-1])
                if size >= BLOCK_BYTES:
                    yield closed()
                    block, size = block + 1, 0
                    ids, counts, frames = [], [], []
        if ids:
            yield closed()

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [*placed.columns[2:], "doc_id"]
    ordered = placed.repartitionByRange(parts, *keys).sortWithinPartitions(*keys).select("doc_id", "text")
    ordered.mapInArrow(scan, BLOCK_FIELDS).write.option("compression", "none").parquet(f"{path}/blocks")


BLOCK_SCHEMA = pa.schema([
    ("part", pa.int32()), ("block", pa.int32()), ("first_id", pa.int64()), ("last_id", pa.int64()),
    ("doc_ids", pa.list_(pa.int64())), ("n_tokens", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())),
    ("tokens", pa.int64()), ("dictionary", pa.string()), ("payload", pa.binary()),
])


def _dictionary(spark: SparkSession, path: str) -> tuple[str, bytes]:
    row = spark.read.parquet(f"{path}/dictionary").first()
    content = bytes(row["content"])
    if hashlib.sha256(content).hexdigest() != row["dictionary"]:
        raise ValueError(f"the dictionary of {path} does not match its hash")
    return row["dictionary"], content


def read_document(spark: SparkSession, path: str, doc_id: int) -> list[int] | None:
    """The token ids of one document, from its own bytes alone; None if absent."""
    _, content = _dictionary(spark, path)
    at = F.array_position("doc_ids", F.lit(doc_id)).cast("int")
    begin = F.when(at > 1, F.element_at("ends", F.greatest(at - 1, F.lit(1)))).otherwise(0)
    row = (
        spark.read.schema(BLOCK_FIELDS).parquet(f"{path}/blocks")
        .where((F.col("first_id") <= doc_id) & (F.col("last_id") >= doc_id) & (at > 0))
        .select(F.substring("payload", begin.cast("int") + 1, (F.element_at("ends", at) - begin).cast("int")).alias("frame"))
        .first()
    )
    if row is None:
        return None
    unpack = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content)).decompress
    return np.frombuffer(_restored(unpack(bytes(row["frame"]))), "<u4").tolist()


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of every stored document, from
    its decompressed ids: ``start`` counts the ids of all documents before
    it, ``ids_crc32`` is the checksum of its ids as little-endian 32-bit
    numbers."""
    name, content = _dictionary(spark, path)
    blocks = spark.read.schema(BLOCK_FIELDS).parquet(f"{path}/blocks")
    # One row per written part, so these windows stay small; the running
    # total inside a part is over its few blocks.
    parts = blocks.groupBy("part").agg(F.sum("tokens").alias("in_part"))
    before = parts.select(F.col("part").alias("of"), (
        F.sum("in_part").over(Window.orderBy("part")) - F.col("in_part")).alias("before_part"))
    within = blocks.select(F.col("part").alias("_part"), F.col("block").alias("_block"), (
        F.sum("tokens").over(Window.partitionBy("part").orderBy("block")) - F.col("tokens")).alias("before_block"))
    starts = within.join(before, within["_part"] == before["of"]).select(
        "_part", "_block", (F.col("before_part") + F.col("before_block")).alias("start"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content)).decompress
        for batch in batches:
            for row in batch.to_pylist():
                if row["dictionary"] != name:
                    raise ValueError("a block was written with another dictionary")
                counts, sums = np.array(row["n_tokens"], np.int64), []
                for begin, end, n in zip([0, *row["ends"]], row["ends"], row["n_tokens"]):
                    ids = _restored(unpack(row["payload"][begin:end]))
                    if len(ids) != 4 * n:
                        raise ValueError("a stored document does not have its indexed length")
                    sums.append(zlib.crc32(ids))
                start = np.cumsum(counts) - counts
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["part"]] * len(counts), pa.int32()), pa.array([row["block"]] * len(counts), pa.int32()),
                     pa.array(row["doc_ids"], pa.int64()), pa.array(start), pa.array(counts), pa.array(sums, pa.int64())],
                    ["part", "block", "doc_id", "in_block", "n_tokens", "ids_crc32"])

    found = blocks.select("part", "block", "dictionary", "doc_ids", "n_tokens", "ends", "payload").mapInArrow(
        scan, "part int, block int, doc_id long, in_block long, n_tokens long, ids_crc32 long")
    same = (found["part"] == starts["_part"]) & (found["block"] == starts["_block"])
    return found.join(starts, same).select("doc_id", (F.col("start") + F.col("in_block")).alias("start"), "n_tokens", "ids_crc32")
