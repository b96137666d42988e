"""Short codes for vectors: each of eight parts of a vector is replaced by
the number of the nearest entry in that part's codebook.

Codebooks are learned by k-means on integers, so every partitioning of the
data gives the same result. The exact nearest entries are found the way of
Ball k-means. An entry and its farthest member make a ball, and only entries
less than two radii away can take a member over: they are its neighbours.
Members nearer to their entry than half the way to the first neighbour form
its stable core and stay without a comparison. For the others, half the way
to each next neighbour marks off a ring, and a member is compared only with
the neighbours whose ring it lies in or beyond.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.llm.common import staged

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096
# With larger components, squared distances would not fit 64 bits.
LARGEST = 16384.0


class Codebooks(NamedTuple):
    """``entries`` is ``(parts, entries, width)``, whole numbers; ``length`` is that of the vectors."""

    entries: np.ndarray
    length: int

    def digest(self) -> str:
        """SHA-256 of all components in order, comma-separated."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def usable(vectors: DataFrame, vector: str = "embedding") -> DataFrame:
    """``(vec_id, label, vector)`` of the rows with an id whose vector has only
    finite components, none beyond 16,384 either way."""
    fits = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) <= LARGEST))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label", F.col(vector).cast("array<double>").alias("vector"))
    return rows.where(F.col("vec_id").isNotNull() & (F.size("vector") > 0) & fits)


def nearest(points: np.ndarray, codes: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry to each point and its squared distance; of equally
    near ones the first. ``codes`` are the entries the points belonged to.

    All comparisons are of whole numbers, so they are exact: an entry more than
    twice as far from the point's own entry as the point is cannot be nearer,
    nor as near.
    """
    own = _squares(points - entries[codes])
    between = _squares(entries[:, None] - entries[None])
    np.fill_diagonal(between, -1)
    order = np.argsort(between, axis=1, kind="stable")[:, 1:]
    # The square of half the distance, rounded up.
    halfway = (np.take_along_axis(between, order, axis=1) + 3) // 4
    radius = np.zeros(len(entries), np.int64)
    np.maximum.at(radius, codes, own)
    neighbours = (halfway <= radius[:, None]).sum(axis=1)
    best, found = own.copy(), codes.copy()
    outside = np.flatnonzero(neighbours[codes] > 0)
    for ring in range(neighbours.max(initial=0)):
        outside = outside[halfway[codes[outside], ring] <= own[outside]]
        other = order[codes[outside], ring]
        distance = _squares(points[outside] - entries[other])
        nearer = (distance < best[outside]) | ((distance == best[outside]) & (other < found[outside]))
        best[outside[nearer]], found[outside[nearer]] = distance[nearer], other[nearer]
    return found, best


def _squares(differences: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", differences, differences)


def _whole_numbers(column: pa.Array, width: int, scale: int) -> np.ndarray:
    """Vectors as integers, ``(rows, parts, width)``; zeros fill a last part that is short."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    whole = np.zeros((len(flat), width * PARTS), np.int64)
    whole[:, :flat.shape[1]] = np.floor(flat * scale)
    return whole.reshape(len(flat), PARTS, width)


def _assigned(codebooks: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Assign blocks of vectors to ``codebooks``: a block keeps its vectors and
    gets their new codes, and the sums and counts of the members of each entry."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, entries, width = codebooks.shape
        for batch in batches:
            for block, codes in zip(*(column.to_pylist() for column in batch.columns)):
                points = np.frombuffer(block, np.int32).reshape(-1, parts, width)
                codes = np.frombuffer(codes, np.uint8).reshape(-1, parts).astype(np.int64)
                new, sums = np.empty_like(codes), np.empty((parts, entries, width + 1), np.int64)
                for p in range(parts):
                    part = points[:, p].astype(np.int64)
                    new[:, p], _ = nearest(part, codes[:, p], codebooks[p])
                    # Sums of a block stay below 2^53, where floating point is exact.
                    members = (new[:, p] == np.arange(entries)[:, None]).astype(np.float64)
                    sums[p, :, :width], sums[p, :, width] = members @ part, members.sum(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block], pa.binary()), pa.array([new.astype(np.uint8).tobytes()], pa.binary()), pa.array([sums.ravel()])],
                    ["block", "codes", "sums"])

    return run


def learn_codebooks(vectors: DataFrame, vector: str = "embedding", entries: int = ENTRIES, rounds: int = ROUNDS,
                    scale: int = SCALE) -> Codebooks:
    """Codebooks from all usable vectors; each component counts as ``floor(scale * x)``.

    They start as the parts of the vectors with the smallest ids. In each
    round an entry becomes the mean of its members, rounded down; one without
    members stays. With fewer vectors than ``entries``, there is an entry for
    each; without vectors, there is none. Vectors must be as long as the one
    with the smallest id; others are left out.

    Blocks of vectors and their present codes are cached from round to round.
    What a lost executor held is worked out again from the table without a
    shuffle. Only sums, a fixed number for all data, reach the driver.
    """
    rows = usable(vectors, vector)
    first = [r["vector"] for r in rows.orderBy("vec_id", "vector").limit(entries).collect()]
    if not first:
        return Codebooks(np.zeros((PARTS, 0, 0), np.int64), 0)
    size = len(first[0])
    width = -(-size // PARTS)
    start = pa.array([v for v in first if len(v) == size])
    codebooks = _whole_numbers(start, width, scale).transpose(1, 0, 2).copy()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = _whole_numbers(batch.column(0), width, scale)
            yield pa.RecordBatch.from_arrays(
                [pa.array([whole.astype(np.int32).tobytes()], pa.binary()), pa.array([bytes(len(whole) * PARTS)], pa.binary())],
                ["block", "codes"])

    state = rows.where(F.size("vector") == size).select("vector").mapInArrow(blocks, "block binary, codes binary")
    held = None
    for _ in range(rounds):
        state = state.select("block", "codes").mapInArrow(_assigned(codebooks), "block binary, codes binary, sums array<long>").persist()
        totals = state.select(F.posexplode("sums").alias("at", "sum")).groupBy("at").agg(F.sum("sum").alias("sum")).collect()
        if held is not None:
            held.unpersist()
        held = state
        sums = np.zeros(codebooks.shape[0] * codebooks.shape[1] * (width + 1), np.int64)
        for r in totals:
            sums[r["at"]] = r["sum"]
        sums = sums.reshape(*codebooks.shape[:2], width + 1)
        used = sums[..., width] > 0
        codebooks[used] = sums[used][:, :width] // sums[used][:, width:]
    if held is not None:
        held.unpersist()
    return Codebooks(codebooks, size)


def encode(vectors: DataFrame, codebooks: Codebooks, vector: str = "embedding", scale: int = SCALE) -> DataFrame:
    """``(vec_id, label, code, error)`` of the usable vectors: the entry numbers
    as two hex digits each, and the squared distance to the entries. Repeated
    rows are rows of their own."""
    parts, _, width = codebooks.entries.shape
    rows = usable(vectors, vector).where(F.size("vector") == codebooks.length)
    label = rows.schema["label"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = _whole_numbers(batch.column(2), width, scale)
            codes, error = np.zeros((len(whole), parts), np.uint8), np.zeros(len(whole), np.int64)
            for p in range(parts):
                codes[:, p], distance = nearest(whole[:, p], np.zeros(len(whole), np.int64), codebooks.entries[p])
                error += distance
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([row.tobytes().hex() for row in codes]), pa.array(error)],
                ["vec_id", "label", "code", "error"])

    return rows.mapInArrow(run, f"vec_id long, label {label}, code string, error long")


def compress(vectors: DataFrame, vector: str = "embedding") -> DataFrame:
    """``(vec_id, code, error, label_error, codebooks_sha256)``: codes of all
    usable vectors, with codebooks learned from them. ``label_error`` is the
    error of all vectors with the same label, those without one together."""
    codebooks = learn_codebooks(vectors, vector)
    coded = staged(encode(vectors, codebooks, vector), "vector-codes")
    by_label = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(codebooks.digest()).alias("codebooks_sha256"))
