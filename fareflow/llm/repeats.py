"""Where texts repeat: the part that byte-wise and word-wise removal share.

A window is a fixed number of consecutive units (bytes or words) of one
text. To find windows that occur more than once without moving every
window, each window is known by its anchor: of the shorter grams inside it,
the one with the smallest hash. Equal windows have equal anchors, and
neighbouring windows mostly share theirs, so few anchors stand for all
windows. Only windows whose anchor occurs again anywhere are looked at
closer; nothing is sampled or missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareflow.llm.common import Substrings, Words, steps


class Bytes:
    """The bytes of several texts, with the interface of :class:`Words`."""

    def __init__(self, texts: list[bytes]):
        self.data = b"".join(texts)
        self.first = np.concatenate(([0], np.cumsum([len(t) for t in texts]))).astype(np.int64)
        self.starts = np.arange(len(self.data))
        self.ends = self.starts + 1

    runs = Words.runs


def slide(best: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``best`` (minimum or maximum) of every ``width`` consecutive values."""
    span = 1
    while 2 * span <= width:
        values = best(values[:-span], values[span:])
        span *= 2
    return best(values[: len(values) - width + span], values[width - span:]) if span < width else values


class Anchors:
    """Anchors of all windows of some texts.

    ``windows`` has the first unit of each window, text by text (``counts``
    for each); ``of_window`` has the hash of its anchor.
    """

    def __init__(self, units: Words | Bytes, window: int, gram: int):
        self.units, self.hashes = units, Substrings(units.data)
        self.windows, self.counts = units.runs(window)
        self.width = window - gram + 1
        n = len(units.starts) - gram + 1
        if not len(self.windows):
            self.grams = self.of_window = np.zeros(0, np.uint64)
            return
        self.grams = self.hashes.hashes(units.starts[:n], units.ends[gram - 1:])
        self.of_window = slide(np.minimum, self.grams, self.width)[self.windows]

    def places(self) -> np.ndarray:
        """First unit of every gram that is the anchor of some window."""
        if not len(self.windows):
            return self.windows
        reach = np.zeros(len(self.grams) + self.width - 1, np.uint64)
        reach[self.windows + self.width - 1] = self.of_window
        return np.flatnonzero(slide(np.maximum, reach, self.width) == self.grams)


def scan_texts(scan: Callable[[list[int], list[bytes], list], Iterator[pa.RecordBatch]], columns: int = 2):
    """A function for ``mapInArrow`` over rows that begin with ``doc_id`` and
    ``text``: calls ``scan`` with ids, texts and the other columns' values,
    a bounded number of bytes at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.encode() for t in batch.column(1).to_pylist()]
            for s in steps([len(t) for t in texts]):
                part = batch.slice(s.start, s.stop - s.start)
                yield from scan(part.column(0).to_pylist(), texts[s], [part.column(i) for i in range(2, columns)])

    return run


def frequent(rows: DataFrame, *keys: str, **more: Column) -> DataFrame:
    """The rows whose ``keys`` (numbers) occur more than once, with the number
    of their ``places`` and the aggregates of ``more``.

    Counts are formed before the shuffle. They are then dealt out anew, under
    a name of their own: a join of two plain shuffles is one whose partitions
    Spark can split, so a key that holds a large part of all rows is spread.
    """
    counts = rows.groupBy(*keys).agg(F.count("*").alias("places"), *[c.alias(n) for n, c in more.items()]).where("places > 1")
    dealt = counts.select(*[F.col(k).bitwiseXOR(F.lit(0)).alias(f"_{k}") for k in keys], "places", *more)
    same = [rows[k] == dealt[f"_{k}"] for k in keys]
    return rows.join(dealt, same).drop(*[f"_{k}" for k in keys])


def with_copies(rows: DataFrame) -> DataFrame:
    """``rows`` with two flags: ``copied`` if another row has the same text,
    ``searched`` for one document of each text. All windows of a copied text
    repeat, so only one of the copies has to be searched for the others' sake."""
    keys = rows.select("doc_id", F.xxhash64("text").alias("key"), F.xxhash64(F.lit(1), "text").alias("other_key"))
    copies = frequent(keys, "key", "other_key", first=F.min("doc_id")).groupBy(F.col("doc_id").alias("copy_id")).agg(
        F.bool_or(F.col("doc_id") == F.col("first")).alias("is_first"))
    return rows.join(copies, rows["doc_id"] == copies["copy_id"], "left").select(
        "doc_id", "text", F.col("copy_id").isNotNull().alias("copied"), F.coalesce("is_first", F.lit(True)).alias("searched"))


def repeated_anchors(rows: DataFrame, kind: type, window: int, gram: int, hot: int) -> DataFrame:
    """``(of_id, anchors, hot_anchors)``: for each document the anchors that
    occur again anywhere; ``hot_anchors`` those with over ``hot`` places."""

    def scan(ids, texts, _):
        anchors = Anchors(kind(texts), window, gram)
        places = anchors.places()
        owner = np.searchsorted(anchors.units.first, places, side="right") - 1
        yield pa.RecordBatch.from_arrays(
            [pa.array(anchors.grams[places].view(np.int64)), pa.array(np.array(ids, np.int64)[owner])], ["anchor", "of_id"])

    # Scanned twice, for the counts and for the join: cheaper than to store it.
    found = rows.mapInArrow(scan_texts(scan), "anchor long, of_id long")
    return frequent(found, "anchor").groupBy("of_id").agg(
        F.collect_set(F.when(F.col("places") <= hot, F.col("anchor"))).alias("anchors"),
        F.collect_set(F.when(F.col("places") > hot, F.col("anchor"))).alias("hot_anchors"),
    )


def with_anchor_in(anchors: Anchors, wanted: pa.ListArray) -> np.ndarray:
    """Which windows have an anchor in the lists of ``wanted``. An anchor that
    occurs again does so for every text, so the lists need no telling apart."""
    return np.isin(anchors.of_window, wanted.flatten().to_numpy(zero_copy_only=False).view(np.uint64))


def window_rows(found: DataFrame, kind: type, window: int, gram: int) -> DataFrame:
    """``(window, of_id, at)``: hash, document and first unit of the windows
    with an anchor in the list, for rows ``(doc_id, text, anchors)``."""

    def scan(ids, texts, more):
        anchors = Anchors(kind(texts), window, gram)
        units, chosen = anchors.units, np.flatnonzero(with_anchor_in(anchors, more[0]))
        first = anchors.windows[chosen]
        owner = np.searchsorted(units.first, first, side="right") - 1
        h = anchors.hashes.hashes(units.starts[first], units.ends[first + window - 1]) if len(first) else np.zeros(0, np.uint64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(h.view(np.int64)), pa.array(np.array(ids, np.int64)[owner]), pa.array((first - units.first[owner]).astype(np.int32))],
            ["window", "of_id", "at"])

    return found.mapInArrow(scan_texts(scan, 3), "window long, of_id long, at int")


def covered(n: int, copied: bool, firsts: list[int] | None, lasts: list[int] | None, window: int) -> np.ndarray:
    """Which of ``n`` units lie in a window that starts from ``firsts[i]`` to
    ``lasts[i]``; in any window at all, if the text is ``copied``."""
    if copied:
        return np.full(n, n >= window)
    firsts, lasts = np.array(firsts or [], np.int64), np.array(lasts or [], np.int64)
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, np.minimum(firsts, n), 1)
    np.add.at(change, np.minimum(lasts + window, n), -1)
    return np.cumsum(change[:n]) > 0
