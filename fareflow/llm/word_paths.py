"""Removal of long word sequences that repeat, over a De Bruijn graph.

The graph's edges are the windows of consecutive words; two edges meet in a
node when one window is the other moved on by a word. Only repeated edges
are kept. They are compacted into paths: neighbouring edges of a document
that occur equally often belong to one path, as any branch in or out of a
path changes how often its next edge occurs. So a passage shared by many
documents is a few paths, each with the documents and word positions it
comes from, and these positions say which words to remove.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareflow.llm.common import Words, id_and_text
from fareflow.llm.repeats import covered, frequent, repeated_anchors, window_rows, with_copies

WINDOW_WORDS = 35
GRAM_WORDS = 8


def repeated_paths(rows: DataFrame, window: int = WINDOW_WORDS, gram: int | None = None) -> DataFrame:
    """``(of_id, first, last, path, places)``: every occurrence of every
    repeated path in rows ``(doc_id, text)``: its document, first and last
    edge by word position, the hash of its first edge, and how often it occurs."""
    gram = gram or max(1, min(GRAM_WORDS, window // 2))
    listed = repeated_anchors(rows, Words, window, gram, hot=2**62)
    found = rows.join(listed, rows["doc_id"] == listed["of_id"]).select("doc_id", "text", "anchors")
    edges = frequent(window_rows(found, Words, window, gram), "window")
    # Positions that rise by one with equal counts keep the same difference to their rank.
    rank = F.row_number().over(Window.partitionBy("of_id", "places").orderBy("at"))
    return edges.withColumn("run", F.col("at") - rank).groupBy("of_id", "places", "run").agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.min_by("window", "at").alias("path"),
    ).select("of_id", "first", "last", "path", "places")


def remove_repeated_words(docs: DataFrame, window: int = WINDOW_WORDS, gram: int | None = None) -> DataFrame:
    """``(doc_id, kept, n_words, n_removed)``: every document's words, joined
    by one space, without those in a sequence of ``window`` words that also
    starts anywhere else, in this or another document.

    Words are runs of characters other than ASCII white space, compared as
    they are; sequences are judged on the input. A null text has no words;
    texts under ``window`` words stay whole. Rows are expected to differ in
    ``doc_id``; those that share one lose what repeats in either.
    """
    rows = with_copies(id_and_text(docs))
    spans = repeated_paths(rows.where("searched").select("doc_id", "text"), window, gram).groupBy("of_id").agg(
        F.collect_list(F.col("first").cast("long")).alias("firsts"), F.collect_list(F.col("last").cast("long")).alias("lasts"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc_id, text, copied, firsts, lasts in zip(*batch.columns):
                words = text.as_py().encode().split()
                gone = covered(len(words), copied.as_py(), firsts.as_py(), lasts.as_py(), window)
                kept = [words[i] for i in np.flatnonzero(~gone)] if gone.any() else words
                out.append((doc_id.as_py(), b" ".join(kept).decode(), len(words), len(words) - len(kept)))
            columns = list(zip(*out)) or [[]] * 4
            types = [pa.int64(), pa.string(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             ["doc_id", "kept", "n_words", "n_removed"])

    return rows.join(spans, rows["doc_id"] == spans["of_id"], "left").select(
        "doc_id", "text", "copied", "firsts", "lasts").mapInArrow(
        cut, "doc_id long, kept string, n_words long, n_removed long")
