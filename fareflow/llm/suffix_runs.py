"""Removal of long byte strings that repeat, by merging sorted suffixes.

Suffixes are sorted where they matter: at the anchors that occur again (see
:mod:`fareflow.llm.repeats`). Each task sorts its suffixes into runs, one
for each receiving partition, and sends them front-coded: of each suffix
only what differs from the one before. The receiver merges its runs with a
loser tree that remembers how long a prefix each suffix shares with the
last winner; shared prefixes are never compared again. Suffixes that share
an anchor come out next to each other, and their windows are compared.

An anchor with a very large number of places would make one receiver's
group grow without limit. Windows of such anchors are counted one by one
instead, spread over all tasks.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.llm.common import id_and_text
from fareflow.llm.repeats import (Anchors, Bytes, covered, frequent, repeated_anchors, scan_texts, window_rows,
                                  with_anchor_in, with_copies)

WINDOW_BYTES = 200
GRAM_BYTES = 40
HOT_PLACES = 20_000
GROUP_BYTES = 1 << 22


def common_prefix(a: bytes, b: bytes, at: int) -> int:
    """Length of the common prefix, known to be ``at`` or more."""
    end = min(len(a), len(b))
    if a[at:end] == b[at:end]:
        return end
    while end - at > 1:
        middle = (at + end) // 2
        if a[at:middle] == b[at:middle]:
            at = middle
        else:
            end = middle
    return at


def front_coded(suffixes: list[bytes]) -> tuple[list[int], list[bytes]]:
    """Shared prefix with the suffix before, and the rest, of sorted suffixes."""
    shared, rest, last = [], [], b""
    for s in suffixes:
        n = common_prefix(last, s, 0)
        shared.append(n)
        rest.append(s[n:])
        last = s
    return shared, rest


def merge_runs(runs: list[tuple[list[int], list[bytes]]]) -> Iterator[tuple[int, bytes, int, int]]:
    """All suffixes of front-coded runs in order: ``(prefix shared with the
    suffix before, suffix, run, place in the run)``."""
    n = len(runs)
    text: list[bytes | None] = [rest[0] if rest else None for _, rest in runs]
    shared, place = [0] * n, [0] * n

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser; ``shared`` of the loser becomes relative to the winner."""
        if text[a] is None or text[b] is None:
            return (b, a) if text[a] is None else (a, b)
        if shared[a] != shared[b]:  # the longer prefix with the last winner comes first
            return (a, b) if shared[a] > shared[b] else (b, a)
        common = common_prefix(text[a], text[b], shared[a])
        if text[b][common:] < text[a][common:]:
            a, b = b, a
        shared[b] = common
        return a, b

    losers, winners = [0] * n, [0] * n + list(range(n))
    for node in range(n - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    winner = winners[1] if n > 1 else 0
    while n and text[winner] is not None:
        yield shared[winner], text[winner], winner, place[winner]
        place[winner] += 1
        prefixes, rest = runs[winner]
        if place[winner] < len(rest):
            shared[winner] = prefixes[place[winner]]
            text[winner] = text[winner][: shared[winner]] + rest[place[winner]]
        else:
            text[winner] = None
        node = (winner + n) // 2
        while node:
            winner, losers[node] = play(winner, losers[node])
            node //= 2


def segments(anchors: Anchors, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stretches of neighbouring ``chosen`` windows with the same anchor:
    first and last window, and a place of the anchor."""
    start, hashes = anchors.windows[chosen], anchors.of_window[chosen]
    if not len(start):
        return start, start, start
    new = np.concatenate(([True], (np.diff(start) != 1) | (hashes[1:] != hashes[:-1])))
    owner = np.searchsorted(anchors.units.first, start, side="right")
    new[1:] |= owner[1:] != owner[:-1]
    begin = np.flatnonzero(new)
    inside = np.arange(len(start)) - begin[np.cumsum(new) - 1]
    begin = np.flatnonzero(inside % anchors.width == 0)  # in a periodic text a stretch can be long
    last = start[np.concatenate((begin[1:], [len(start)])) - 1]
    places = anchors.places()
    at = np.searchsorted(places, start[begin])
    while len(wrong := np.flatnonzero(anchors.grams[places[at]] != hashes[begin])):
        at[wrong] += 1
    return start[begin], last, places[at]


def _repeats_within(texts: list[bytes], window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows that occur more than once among ``texts``: text, first, last."""
    anchors = Anchors(Bytes(texts), window, window)
    _, which, counts = np.unique(anchors.of_window, return_inverse=True, return_counts=True)
    again = anchors.windows[counts[which] > 1]
    owner = np.searchsorted(anchors.units.first, again, side="right") - 1
    new = np.concatenate(([True], (np.diff(again) != 1) | (np.diff(owner) != 0)))[: len(again)]
    begin = np.flatnonzero(new)
    last = again[np.concatenate((begin[1:], [len(again)])).astype(np.int64) - 1] if len(again) else again
    base = anchors.units.first[owner[begin]]
    return owner[begin], again[begin] - base, last - base


def _merged_repeats(found: DataFrame, window: int, gram: int) -> DataFrame:
    """``(of_id, first, last)``: stretches of repeated windows, by the merge."""
    parts = 2 * int(found.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def send(ids, texts, more):
        anchors = Anchors(Bytes(texts), window, gram)
        data, first = anchors.units.data, anchors.units.first
        begin, last, at = segments(anchors, np.flatnonzero(with_anchor_in(anchors, more[0])))
        owner = np.searchsorted(first, begin, side="right") - 1
        to = (anchors.grams[at] % np.uint64(parts)).astype(np.int64)
        runs = defaultdict(list)
        for b, e, a, o, p in zip(*(x.tolist() for x in (begin, last + window, at, owner, to))):
            runs[p].append((data[a:e], data[b:a], ids[o], b - int(first[o])))
        rows = []
        for part, run in sorted(runs.items()):
            run.sort()
            shared, rest = front_coded([r[0] for r in run])
            rows.append({"part": part, "shared": shared, "rest": rest, "left": [r[1] for r in run],
                         "ids": [r[2] for r in run], "at": [r[3] for r in run]})
        yield pa.RecordBatch.from_pylist(rows, RUN_SCHEMA)

    def receive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = [[], [], [], [], []]
        for batch in batches:
            for kept, column in zip(columns, batch.columns[1:]):
                kept.extend(column.to_pylist())
        prefixes, rests, lefts, ids, ats = columns
        group, sources, size = [], [], 0

        def compared() -> pa.RecordBatch:
            which, first, last = _repeats_within(group, window)
            of, base = (np.array(x, np.int64)[which] for x in zip(*sources)) if sources else (first, first)
            return pa.RecordBatch.from_arrays([pa.array(of), pa.array(base + first), pa.array(base + last)], ["of_id", "first", "last"])

        for shared, suffix, run, place in merge_runs(list(zip(prefixes, rests))):
            if shared < gram and size >= GROUP_BYTES:
                yield compared()
                group, sources, size = [], [], 0
            group.append(lefts[run][place] + suffix)
            sources.append((ids[run][place], ats[run][place]))
            size += len(group[-1])
        if group:
            yield compared()

    runs = found.mapInArrow(scan_texts(send, 3), RUN_FIELDS).repartitionById(parts, F.col("part"))
    return runs.mapInArrow(receive, "of_id long, first long, last long")


RUN_FIELDS = "part int, shared array<int>, rest array<binary>, left array<binary>, ids array<long>, at array<long>"
RUN_SCHEMA = pa.schema([
    ("part", pa.int32()), ("shared", pa.list_(pa.int32())), ("rest", pa.list_(pa.binary())),
    ("left", pa.list_(pa.binary())), ("ids", pa.list_(pa.int64())), ("at", pa.list_(pa.int64())),
])


def remove_repeated_bytes(docs: DataFrame, window: int = WINDOW_BYTES, gram: int | None = None,
                          hot: int = HOT_PLACES) -> DataFrame:
    """``(doc_id, kept, n_bytes, n_removed, n_spans)``: every document's
    UTF-8 bytes without those in a string of ``window`` bytes that also
    starts anywhere else, in this or another document.

    Strings are judged on the input, and overlaps count. ``kept`` is binary,
    as a cut may fall inside a character. A null text counts as empty; texts
    under ``window`` bytes stay whole. Rows are expected to differ in
    ``doc_id``; those that share one lose what repeats in either.
    """
    gram = gram or max(1, min(GRAM_BYTES, window // 2))
    rows = with_copies(id_and_text(docs))
    searched = rows.where("searched").select("doc_id", "text")
    listed = repeated_anchors(searched, Bytes, window, gram, hot)
    found = searched.join(listed, searched["doc_id"] == listed["of_id"])
    merged = _merged_repeats(found.where(F.size("anchors") > 0).select("doc_id", "text", "anchors"), window, gram)
    single = frequent(window_rows(found.where(F.size("hot_anchors") > 0).select("doc_id", "text", "hot_anchors"), Bytes, window, gram), "window")
    at = F.col("at").cast("long")
    spans = merged.union(single.select("of_id", at, at)).groupBy("of_id").agg(
        F.collect_list("first").alias("firsts"), F.collect_list("last").alias("lasts"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc_id, text, copied, firsts, lasts in zip(*batch.columns):
                data = text.as_py().encode()
                gone = covered(len(data), copied.as_py(), firsts.as_py(), lasts.as_py(), window)
                kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
                runs = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                out.append((doc_id.as_py(), kept, len(data), len(data) - len(kept), runs))
            columns = list(zip(*out)) or [[]] * 5
            types = [pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    return rows.join(spans, rows["doc_id"] == spans["of_id"], "left").select(
        "doc_id", "text", "copied", "firsts", "lasts").mapInArrow(
        cut, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")
