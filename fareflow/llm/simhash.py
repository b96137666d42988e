"""Near duplicates by SimHash: documents whose fingerprints differ in few bits.

A fingerprint has a bit set where more than half of the document's shingle
hashes have it. Equal fingerprints are collapsed first, so a group of
copies of any size is one fingerprint from then on. Two fingerprints at
most two bits apart agree on at least six of their eight bytes; each
fingerprint is therefore filed under its 28 choices of six bytes. A file
holds at most 2^16 fingerprints, as they can only differ in 16 bits. Within
a file, a pivot table (the Hamming distances to many reference
fingerprints) discards every pair that differs by more than the limit in
some coordinate, which the triangle inequality allows, and the survivors
are verified bit by bit. Only one link per fingerprint leaves a file, never
all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.llm.common import Words, id_and_text, staged, steps, xxh64
from fareflow.operators.graph import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 2
PIVOTS = np.random.default_rng(11).integers(0, 2**64 - 1, 32, np.uint64)
_LOW_BITS = np.uint64(0x0101010101010101)


def fingerprints(texts: list[bytes], shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """SimHash of each text: ASCII letters in lower case, shingles of
    ``shingle_words`` words, repeats counted. A shorter text is one shingle;
    a text without words has fingerprint zero."""
    words = Words([t.lower() for t in texts])
    counts = np.diff(words.first)
    shingles = np.where(counts > 0, np.maximum(counts - shingle_words + 1, 1), 0)
    out = np.zeros(len(texts), np.uint64)
    full = np.flatnonzero(shingles)
    if not len(full):
        return out
    before = np.cumsum(shingles) - shingles
    begin = np.repeat(words.first[:-1] - before, shingles) + np.arange(shingles.sum())
    last = np.minimum(begin + shingle_words, np.repeat(words.first[1:], shingles)) - 1
    h = xxh64(words.data, words.starts[begin], words.ends[last])
    # Eight one-byte counters are added at a time, over at most 255 hashes.
    blocks = (shingles[full] + 254) // 255
    owner = np.repeat(np.arange(len(full)), blocks)
    first_block = np.cumsum(blocks) - blocks
    cuts = before[full][owner] + 255 * (np.arange(blocks.sum()) - first_block[owner])
    ones = np.empty((len(full), 8, 8), np.int64)
    for bit in range(8):
        sums = np.add.reduceat((h >> np.uint64(bit)) & _LOW_BITS, cuts)
        ones[:, :, bit] = np.add.reduceat(sums.view(np.uint8).reshape(-1, 8).astype(np.int64), first_block, axis=0)
    majority = (2 * ones > shingles[full][:, None, None]).reshape(len(full), 64)
    out[full] = np.packbits(majority, axis=1, bitorder="little").view("<u8").ravel()
    return out


def with_fingerprint(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, simhash)``: the fingerprint as a signed 64-bit number."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.encode() for t in batch.column(1).to_pylist()]
            found = [fingerprints(texts[s], shingle_words) for s in steps([len(t) for t in texts])]
            bits = np.concatenate(found or [np.zeros(0, np.uint64)]).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits)], ["doc_id", "simhash"])

    return id_and_text(docs).mapInArrow(scan, "doc_id long, simhash long")


def linked_groups(prints: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """For each fingerprint, the index of one member of its group: the
    fingerprints reachable over steps of at most ``max_bits`` bits."""
    table = np.bitwise_count(prints[:, None] ^ PIVOTS).astype(np.int8)
    group = np.full(len(prints), -1)
    rest = np.arange(len(prints))
    while len(rest):
        seed, rest = rest[0], rest[1:]
        group[seed], frontier = seed, [seed]
        while frontier and len(rest):
            x = frontier.pop()
            near = np.flatnonzero(np.abs(table[rest, 0] - table[x, 0]) <= max_bits)
            near = near[(np.abs(table[rest[near]] - table[x]) <= max_bits).all(axis=1)]
            near = near[np.bitwise_count(prints[rest[near]] ^ prints[x]) <= max_bits]
            group[rest[near]] = seed
            frontier.extend(rest[near])
            rest = np.delete(rest, near)
    return group


def links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``(src, dst)`` between the ``node`` values of rows ``(simhash, node)``
    with distinct fingerprints: enough links to join every group."""
    if not 0 <= max_bits <= 2:
        raise ValueError("max_bits must be 0, 1 or 2")
    masks = [~sum(0xFF << 8 * b for b in pair) & (2**64 - 1) for pair in combinations(range(8), 2)]
    signed = [m - 2**64 if m >= 2**63 else m for m in masks]
    files = F.explode(F.array(*[
        F.struct(F.lit(i).alias("choice"), F.col("simhash").bitwiseAND(F.lit(m).cast("long")).alias("kept"))
        for i, m in enumerate(signed)
    ])).alias("file")

    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            src, dst = [], []
            for members in frame["members"]:
                bits = np.array([m["simhash"] for m in members], np.int64).view(np.uint64)
                nodes = np.array([m["node"] for m in members], np.int64)
                group = linked_groups(bits, max_bits)
                moved = group != np.arange(len(group))
                src.append(nodes[moved])
                dst.append(nodes[group[moved]])
            yield pd.DataFrame({"src": np.concatenate(src or [[]]), "dst": np.concatenate(dst or [[]])}, dtype="int64")

    # Few bytes make few tasks, but each fingerprint becomes 28 rows.
    parts = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        prints.repartition(parts).select("simhash", "node", files)
        .groupBy("file").agg(F.collect_list(F.struct("simhash", "node")).alias("members"))
        .where(F.size("members") > 1).select("members")
        .mapInPandas(scan, "src long, dst long").distinct()
    )


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every document.

    ``component_id`` is the smallest ``doc_id`` reachable over links of at
    most ``max_bits`` differing bits; a document without links is its own.
    An empty table gives an empty result.
    """
    prints = staged(with_fingerprint(docs, shingle_words), "simhash")
    nodes = staged(prints.groupBy("simhash").agg(F.min("doc_id").alias("node")), "simhash-distinct")
    groups = connected_components(staged(links(nodes, max_bits), "simhash-links"))
    named = nodes.join(groups, nodes.node == groups.id, "left").select(
        F.col("simhash").alias("of"), F.coalesce("component", "node").alias("component_id")
    )
    return prints.join(named, prints.simhash == named.of).select(
        "doc_id", F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"), "component_id"
    )


def keep_one_of_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is the smallest of its group of
    near duplicates, with all their columns."""
    first = near_duplicates(docs, shingle_words, max_bits).where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi")
