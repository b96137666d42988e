"""Pieces that the text operators share: reading documents, staging tables
in the shared folder, words of many texts at once, and vectorised hashes.

Every operator selects the columns it needs into a new frame first, so
extra columns of the input do not clash with its own. Rows without a
``doc_id`` cannot be named in a result and are left out; a null text
counts as the empty text; repeated rows are treated as rows of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.session import scratch_dir
from fareflow.sources.tables import table_path

# Bytes of text that one vectorised step works on; a longer text is a step
# of its own.
STEP_BYTES = 1 << 20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table of a data folder."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def id_and_text(docs: DataFrame, **more: Column) -> DataFrame:
    """``(doc_id long, text string)`` of the rows that have an id, and the
    columns of ``more`` by name."""
    return docs.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
        *[c.alias(name) for name, c in more.items()],
    )


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as Parquet in the session's shared scratch
    folder and read back: later jobs reuse it, whatever executors are lost."""
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def steps(sizes: list[int], most: int = STEP_BYTES) -> Iterator[slice]:
    """Slices of consecutive items of at most ``most`` bytes together, or one item."""
    at, total = 0, 0
    for i, n in enumerate(sizes):
        if i > at and total + n > most:
            yield slice(at, i)
            at, total = i, 0
        total += n
    if at < len(sizes):
        yield slice(at, len(sizes))


class Words:
    """The words of several texts, as byte positions in one buffer.

    A word is a run of bytes other than ASCII white space. ``starts`` and
    ``ends`` bound each word in ``data``, where the words of a text are
    joined by one space; ``first[i]`` to ``first[i + 1]`` are text i's words.
    """

    def __init__(self, texts: list[bytes]):
        joined = [b" ".join(t.split()) for t in texts]
        self.data = b"\n".join(t for t in joined if t) + b"\n"
        raw = np.frombuffer(self.data, np.uint8)
        counts = [t.count(b" ") + 1 if t else 0 for t in joined]
        self.first = np.concatenate(([0], np.cumsum(counts))).astype(np.int64)
        self.ends = np.flatnonzero((raw == 32) | (raw == 10))[: self.first[-1]]
        self.starts = np.concatenate(([0], self.ends[:-1] + 1))[: self.first[-1]]

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Index of the first word of every run of ``length`` words that
        lies in one text, and how many runs each text has."""
        counts = np.maximum(np.diff(self.first) - length + 1, 0)
        return spread(self.first[:-1], counts), counts


def spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``starts[i], starts[i] + 1, ...``, ``counts[i]`` numbers for each i."""
    before = np.cumsum(counts) - counts
    return np.repeat(starts - before, counts) + np.arange(counts.sum())


_P1, _P2, _P3, _P4, _P5 = (np.uint64(x) for x in (  # the primes of XXH64
    0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))


def _rotated(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))


def xxh64(data: bytes, starts: np.ndarray, ends: np.ndarray, seed: int = 42) -> np.ndarray:
    """XXH64 of each ``data[starts[i]:ends[i]]``, as unsigned 64-bit numbers.

    Inputs under 32 bytes are hashed together, column by column; the rest
    one by one.
    """
    size = (ends - starts).astype(np.int64)
    padded = data + bytes(8)
    words8 = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    words4 = np.ndarray(len(data) + 1, "<u4", padded, strides=(1,))
    raw = np.frombuffer(padded, np.uint8)
    h = np.uint64(seed) + _P5 + size.astype(np.uint64)
    at = starts.astype(np.int64).copy()
    for i in range(1, 4):
        on = np.flatnonzero((size >= 8 * i) & (size < 32))
        lane = _rotated(words8[at[on]] * _P2, 31) * _P1
        h[on] = _rotated(h[on] ^ lane, 27) * _P1 + _P4
        at[on] += 8
    on = np.flatnonzero((size & 7 >= 4) & (size < 32))
    h[on] = _rotated(h[on] ^ (words4[at[on]].astype(np.uint64) * _P1), 23) * _P2 + _P3
    at[on] += 4
    for i in range(1, 4):
        on = np.flatnonzero((size & 3 >= i) & (size < 32))
        h[on] = _rotated(h[on] ^ (raw[at[on]].astype(np.uint64) * _P5), 11) * _P1
        at[on] += 1
    h = (h ^ (h >> np.uint64(33))) * _P2
    h = (h ^ (h >> np.uint64(29))) * _P3
    h ^= h >> np.uint64(32)
    long = np.flatnonzero(size >= 32)
    if len(long):
        pieces = map(data.__getitem__, map(slice, starts[long].tolist(), ends[long].tolist()))
        h[long] = np.fromiter(map(xxhash.xxh64_intdigest, pieces, repeat(seed)), np.uint64, len(long))
    return h


class Substrings:
    """Hashes of any substrings of a buffer in constant time each.

    A polynomial in an odd base modulo 2^64 over random byte values, then a
    mixing step; equal substrings have equal hashes wherever they lie.
    """

    BASE = 0x9E3779B97F4A7C15
    _values = np.random.default_rng(7).integers(1, 2**63, 256, np.uint64)
    _powers = np.ones(1, np.uint64)
    _inverse = np.ones(1, np.uint64)

    def __init__(self, data: bytes):
        n = len(data)
        if len(Substrings._powers) <= n:
            size = max(n + 1, STEP_BYTES * 2)
            for name, base in (("_powers", self.BASE), ("_inverse", pow(self.BASE, -1, 2**64))):
                powers = np.full(size, base, np.uint64)
                powers[0] = 1
                setattr(Substrings, name, np.multiply.accumulate(powers))
        terms = self._values[np.frombuffer(data, np.uint8)] * self._powers[:n]
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.add.accumulate(terms)))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Unsigned 64-bit hash of each ``data[starts[i]:ends[i]]``."""
        h = (self.sums[ends] - self.sums[starts]) * self._inverse[starts]
        h = (h ^ (h >> np.uint64(32))) * _P2
        return h ^ (h >> np.uint64(29))
