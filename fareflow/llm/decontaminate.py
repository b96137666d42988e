"""Training documents that contain benchmark items.

The items form a BM25 inverted index over pairs of neighbouring words, with
items in blocks and the largest score that a term can give in each block.
Every passage of every document queries it, and block-max WAND retrieves all
items whose score reaches a share of the score that the item gives itself.

A retrieved item is then looked for in stretches of twice its own length,
each overlapping the next by half, so that one of them holds a copy whole. It
counts as leaked if the score is reached within a stretch and if both its
question (up to the first sentence end) and its answer (the rest) are found
again there. Passages of the search hold every such stretch whole, so what is
found does not depend on the other items.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.llm.common import Substrings, Words, id_and_text, steps

MIN_SCORE = 0.5
MIN_OVERLAP = 0.6
K1, B = 1.2, 0.75
BLOCK_ITEMS = 16
# Items in one index; a larger benchmark is searched as several indexes with
# the statistics of the whole, which finds the same.
INDEX_ITEMS = 50_000
# ASCII other than letters and digits separates words.
_PLAIN = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
# Thai, Lao, Burmese, Khmer, Japanese and Chinese, which are written without
# spaces: each character is a word.
_UNSPACED = re.compile("([\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff])")
_SENTENCE_END = re.compile("[.?!]\\s|[。？！]")


def _plain(text: str) -> bytes:
    """Words in lower case, apart from each other by spaces."""
    text = text.lower()
    return (text if text.isascii() else _UNSPACED.sub(r" \1 ", text)).encode().translate(_PLAIN)


def _pairs(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the word pairs of each text, and where each text's begin. The
    only term of a text of one word is the word."""
    words = Words(texts)
    counts = np.diff(words.first)
    first = np.repeat(counts == 1, counts) | (np.arange(len(words.starts)) < np.repeat(words.first[1:] - 1, counts))
    begin = np.flatnonzero(first)
    last = np.minimum(begin + 1, np.repeat(words.first[1:], counts)[begin] - 1)
    h = Substrings(words.data).hashes(words.starts[begin], words.ends[last])
    return h, np.concatenate(([0], np.cumsum(np.where(counts == 1, 1, np.maximum(counts - 1, 0)))))


class ItemIndex:
    """BM25 postings of benchmark items; scores are shares of the score an
    item gives itself. Items without words are not indexed.

    ``spread`` is the number of items that hold each term, ``total`` the number
    of items and ``mean`` their mean length in terms, all over the whole
    benchmark; without them, ``items`` are the whole.
    """

    def __init__(self, items: list[tuple[int, str]], spread: dict[int, int] | None = None, total: int = 0, mean: float = 0.0):
        kept = [(i, plain, t) for i, t in items if (plain := _plain(t)).split()]
        self.ids = [i for i, _, _ in kept]
        h, at = _pairs([plain for _, plain, _ in kept])
        terms = [h[a:b] for a, b in zip(at, at[1:])]
        self.sizes = [len(t) for t in terms]
        self.longest = max(self.sizes, default=1)
        self.halves = [self._halves(text, t) for (_, _, text), t in zip(kept, terms)]
        if spread is None:
            spread, total, mean = Counter(x for t in terms for x in set(t.tolist())), len(terms), sum(self.sizes) / max(len(terms), 1)
        self.postings: dict[int, list[tuple[int, float]]] = defaultdict(list)
        self.shares = []
        for item, own in enumerate(terms):
            score = {x: math.log(1 + (total - spread[x] + 0.5) / (spread[x] + 0.5)) * n * (K1 + 1)
                     / (n + K1 * (1 - B + B * len(own) / mean)) for x, n in Counter(own.tolist()).items()}
            whole = sum(score.values())
            self.shares.append({x: s / whole for x, s in score.items()})
            for x, s in self.shares[-1].items():
                self.postings[x].append((item, s))
        self.block_max = {}
        for x, found in self.postings.items():
            best = self.block_max[x] = {}
            for item, s in found:
                best[item // BLOCK_ITEMS] = max(best.get(item // BLOCK_ITEMS, 0.0), s)
        self.terms = np.sort(np.fromiter(self.postings, np.uint64, len(self.postings)))
        self.most = np.array([max(self.block_max[int(x)].values()) for x in self.terms])

    @staticmethod
    def _halves(text: str, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        end = _SENTENCE_END.search(text)
        cut = len(_plain(text[: end.end()]).split()) if end else 0
        if cut < 2 or len(terms) - cut < 1:
            return terms, terms
        return terms[: cut - 1], terms[cut:]

    def search(self, query: list[int], least: float) -> dict[int, float]:
        """All items that score ``least`` or more for the distinct terms."""
        lists = [[self.postings[x], 0, float(max(self.block_max[x].values())), self.block_max[x]] for x in query]
        found = {}
        while True:
            lists = sorted((p for p in lists if p[1] < len(p[0])), key=lambda p: p[0][p[1]][0])
            reach, pivot = 0.0, None
            for p in lists:
                reach += p[2]
                if reach >= least:
                    pivot = p[0][p[1]][0]
                    break
            if pivot is None:
                return found
            block = pivot // BLOCK_ITEMS
            ahead = [p for p in lists if p[0][p[1]][0] <= pivot]
            if sum(p[3].get(block, 0.0) for p in ahead) < least:
                # No item from the pivot to the block's end, or to the next list's item, can reach it.
                rest = [p[0][p[1]][0] for p in lists[len(ahead):]]
                target = min([(block + 1) * BLOCK_ITEMS, *rest])
            else:
                score = 0.0
                for p in ahead:
                    while p[1] < len(p[0]) and p[0][p[1]][0] < pivot:
                        p[1] += 1
                    if p[1] < len(p[0]) and p[0][p[1]][0] == pivot:
                        score += p[0][p[1]][1]
                if score >= least:
                    found[pivot] = score
                target = pivot + 1
            for p in ahead:
                while p[1] < len(p[0]) and p[0][p[1]][0] < target:
                    p[1] += 1

    def _closest(self, item: int, at: np.ndarray, terms: np.ndarray, least: float, overlap: float) -> tuple | None:
        """Score and overlaps of an item in the best stretch of a text, given
        the places of terms in it; None if no stretch has enough of all."""
        shares, size = self.shares[item], self.sizes[item]
        own = [i for i, x in enumerate(terms.tolist()) if x in shares]
        at, terms = at[own], terms[own]
        best = None
        # A place lies in the stretches that begin up to two sizes before it.
        for begin in np.unique(np.concatenate((at // size, np.maximum(at // size - 1, 0)))) * size:
            inside = set(terms[np.searchsorted(at, begin):np.searchsorted(at, begin + 2 * size)].tolist())
            score = sum(shares[x] for x in inside)
            asked, answered = (float(np.mean([x in inside for x in half.tolist()])) for half in self.halves[item])
            if score >= least - 1e-9 and min(asked, answered) >= overlap:
                best = max(best or (0.0,), (score, asked, answered))
        return best

    def leaks(self, texts: list[bytes], least: float = MIN_SCORE, overlap: float = MIN_OVERLAP) -> list[tuple]:
        """``(text, item id, score, question overlap, answer overlap)`` of
        each item leaked into each text, from its best stretch."""
        h, at = _pairs(texts)
        if not len(self.terms) or not len(h):
            return []
        place = np.minimum(np.searchsorted(self.terms, h), len(self.terms) - 1)
        hit = np.flatnonzero(self.terms[place] == h)
        owner = np.searchsorted(at, hit, side="right") - 1
        best: dict[tuple[int, int], tuple] = {}
        for text in np.unique(owner):
            mine = hit[owner == text]
            reach = np.concatenate(([0.0], np.cumsum(self.most[place[mine]])))
            # Passages begin at every ``longest`` terms and are three times as
            # long, so any stretch of an item lies in one.
            starts = at[text] + np.arange(0, at[text + 1] - at[text], self.longest)
            low, high = np.searchsorted(mine, starts), np.searchsorted(mine, starts + 3 * self.longest)
            for a, b in zip(low, high):
                if reach[b] - reach[a] < least - 1e-9:
                    continue
                terms = h[mine[a:b]]
                for item in self.search(sorted(set(terms.tolist())), least - 1e-9):
                    row = self._closest(item, mine[a:b] - at[text], terms, least, overlap)
                    if row:
                        best[text, item] = max(best.get((text, item), row), row)
        return [(int(t), self.ids[i], *row) for (t, i), row in sorted(best.items())]


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(item_id, size, terms)`` of each item: its length and its distinct terms."""
    for batch in batches:
        h, at = _pairs([_plain(t) for t in batch.column(1).to_pylist()])
        terms = [np.unique(h[a:b]).view(np.int64) for a, b in zip(at, at[1:])]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(np.diff(at)), pa.array(terms, pa.list_(pa.int64()))], ["item_id", "size", "terms"])


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, least: float = MIN_SCORE, overlap: float = MIN_OVERLAP,
                    index_items: int = INDEX_ITEMS) -> DataFrame:
    """``(doc_id, item_id, score, question_overlap, answer_overlap)`` for each
    benchmark item found in each document; null texts hold and match nothing,
    and an item of one word matches only a document of that word.

    The index travels to the tasks, ``index_items`` items at a time; what is
    found does not depend on that number.
    """
    spark, rows = docs.sparkSession, id_and_text(docs)
    items = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("long").alias("item_id"), "text")
    fields = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"
    measured = items.mapInArrow(_item_terms, "item_id long, size long, terms array<long>").where("size > 0")
    total, mean = measured.agg(F.count("*"), F.avg("size")).first()
    shards = -(-total // index_items)
    part = F.pmod(F.xxhash64("item_id"), F.lit(shards))
    spread = measured.select(F.explode("terms").alias("term"), part.alias("part")).groupBy("term").agg(
        F.count("*").alias("items"), F.collect_set("part").alias("parts"))
    result = spark.createDataFrame([], fields)
    for shard in range(shards):
        known = spread.where(F.array_contains("parts", F.lit(shard).cast("long"))).select("term", "items").toArrow()
        counts = dict(zip(known["term"].to_numpy().view(np.uint64).tolist(), known["items"].to_pylist()))
        own = [tuple(r) for r in items.where(part == shard).collect()]
        index = spark.sparkContext.broadcast(ItemIndex(own, counts, total, mean))

        def scan(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids, texts = batch.column(0).to_pylist(), [_plain(t) for t in batch.column(1).to_pylist()]
                found = []
                for s in steps([len(t) for t in texts]):
                    found += [(ids[s.start + i], *row) for i, *row in index.value.leaks(texts[s], least, overlap)]
                columns = list(zip(*found)) or [[]] * 5
                types = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, types)],
                    ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])

        result = result.union(rows.mapInArrow(scan, fields))
    return result


def without_leaks(docs: DataFrame, benchmark: DataFrame, **limits) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with all their columns."""
    return docs.join(benchmark_leaks(docs, benchmark, **limits).select("doc_id").distinct(), "doc_id", "left_anti")
