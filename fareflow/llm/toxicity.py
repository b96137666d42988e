"""Toxicity scores from a factorization machine over hashed terms.

A text's terms are its words and their beginnings, hashed into buckets and
counted once per text. Besides a weight for each term, the machine learns a
short vector for each, and the products of the vectors are weights for
pairs: an insult beside the mention of a group can score higher than both
apart. All terms in at least ``LEAST_TEXTS`` texts of the sample take part, also those
that tell the classes apart only beside another one.

It is fitted on a bounded sample of the labelled texts, ``SAMPLE_TEXTS`` of
each class on average; only the bucket numbers of that sample reach the
driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.llm.common import Substrings, Words, id_and_text, steps

BUCKETS = 1 << 20
# Terms in fewer texts of the sample tell nothing.
LEAST_TEXTS = 3
FACTORS = 4
# A term is as loud as can be from this many standard deviations between the classes.
LOUD = 10
SOFTEST = 0.1
BATCH_TEXTS = 256
RATE, DECAY = 0.2, 1e-4
SAMPLE_TEXTS = 4000
BEGINNINGS = (5, 6, 7)
THRESHOLD = 0.3
_PLAIN = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def text_terms(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Text number and bucket of every term, each pair once."""
    words = Words([t.lower().encode().translate(_PLAIN) for t in texts])
    owner = np.repeat(np.arange(len(texts)), np.diff(words.first))
    hashes, size = Substrings(words.data), words.ends - words.starts
    found = [owner * BUCKETS + (hashes.hashes(words.starts, words.ends) % np.uint64(BUCKETS)).astype(np.int64)]
    for n in BEGINNINGS:
        on = size > n
        h = hashes.hashes(words.starts[on], words.starts[on] + n) + np.uint64(n)
        found.append(owner[on] * BUCKETS + (h % np.uint64(BUCKETS)).astype(np.int64))
    pairs = np.unique(np.concatenate(found))
    return pairs // BUCKETS, pairs % BUCKETS


class Batch:
    """The terms of some texts, ready to add up by text and by term."""

    def __init__(self, terms: list[np.ndarray]):
        text, self.term = np.repeat(np.arange(len(terms)), [len(t) for t in terms]), np.concatenate(terms)
        self.texts, self.text_starts = np.unique(text, return_index=True)
        order = np.argsort(self.term, kind="stable")
        self.text_by_term = text[order]
        self.terms, self.term_starts = np.unique(self.term[order], return_index=True)


@dataclass
class ToxicityModel:
    """``place`` maps a bucket to its row of weights, or to -1."""

    place: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(cls, texts: list[np.ndarray], toxic: np.ndarray, importance: np.ndarray, epochs: int = 40) -> ToxicityModel:
        """Learn from each text's buckets, its label and how many texts it stands for.

        A term that differs between the classes speaks with full voice. The
        many others speak softly, which is enough to be heard in pairs and
        keeps chance from adding up over rare terms.
        """
        place = np.full(BUCKETS, -1, np.int32)
        if not toxic.any() or toxic.all():
            return cls(place, 6.0 if len(toxic) and toxic.all() else -6.0, np.zeros(0), np.zeros((0, FACTORS)))
        buckets = np.concatenate(texts)
        seen = np.bincount(buckets, minlength=BUCKETS)
        inside = np.bincount(np.concatenate([t for t, bad in zip(texts, toxic) if bad]), minlength=BUCKETS)
        chosen = np.flatnonzero(seen >= LEAST_TEXTS)
        place[chosen] = np.arange(len(chosen))
        n, bad = len(texts), int(toxic.sum())
        share = (seen[chosen] + 1) / (n + 2)
        apart = np.abs((inside[chosen] + 0.5) / (bad + 1) - ((seen - inside)[chosen] + 0.5) / (n - bad + 1))
        deviations = apart / np.sqrt(share * (1 - share) * (1 / bad + 1 / (n - bad)))
        voice = np.clip((deviations / LOUD) ** 2, SOFTEST, 1).astype(np.float32)[:, None]

        pick = np.random.default_rng(2)
        values = pick.normal(0, 0.05, (len(chosen), 1 + FACTORS)).astype(np.float32)  # own weight, then factors
        values[:, 0] = 0
        moved, bias, bias_moved = np.full_like(values, 1e-6), 0.0, 1e-6
        order = pick.permutation(n)
        rows = [order[i:i + BATCH_TEXTS] for i in range(0, n, BATCH_TEXTS)]
        batches = [Batch([place[texts[i]][place[texts[i]] >= 0] for i in ids]) for ids in rows]
        weight = importance / importance.mean()
        for _ in range(epochs):
            for ids, batch in zip(rows, batches):
                sums, squares = np.zeros((len(ids), 1 + FACTORS), np.float32), np.zeros(len(ids), np.float32)
                if len(batch.term):
                    heard = (values * voice)[batch.term]
                    sums[batch.texts] = np.add.reduceat(heard, batch.text_starts)
                    squares[batch.texts] = np.add.reduceat((heard[:, 1:] ** 2).sum(axis=1), batch.text_starts)
                score = bias + sums[:, 0] + 0.5 * ((sums[:, 1:] ** 2).sum(axis=1) - squares)
                error = (weight[ids] * (_probability(score) - toxic[ids]) / len(ids)).astype(np.float32)
                bias_moved += error.sum() ** 2
                bias -= RATE * error.sum() / np.sqrt(bias_moved)
                if len(batch.term):
                    by_text = error[:, None] * np.hstack((np.ones((len(ids), 1), np.float32), sums[:, 1:]))
                    slope, on = np.add.reduceat(by_text[batch.text_by_term], batch.term_starts), batch.terms
                    slope[:, 1:] -= (values * voice)[on, 1:] * slope[:, :1]
                    slope = slope * voice[on] + DECAY * values[on]
                    moved[on] += slope**2  # steps shrink with what a value has moved before
                    values[on] -= RATE * slope / np.sqrt(moved[on])
        heard = (values * voice).astype(float)
        return cls(place, float(bias), heard[:, 0], heard[:, 1:])

    def scores(self, texts: list[str]) -> np.ndarray:
        """Probability of being toxic, for each text."""
        owner, buckets = text_terms(texts)
        on = self.place[buckets] >= 0
        owner, term = owner[on], self.place[buckets[on]]

        def summed(values: np.ndarray) -> np.ndarray:
            return np.bincount(owner, values, len(texts))

        score = self.bias + summed(self.weights[term])
        for f in self.factors.T:
            score += 0.5 * (summed(f[term]) ** 2 - summed(f[term] ** 2))
        return _probability(score)


def _probability(score: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


def train(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_TEXTS) -> ToxicityModel:
    """Learn from the texts of ``docs`` that rows ``(doc_id, toxic)`` label;
    rows that lack a value are left out.

    The labels are sampled first. The sample is small whatever the size of
    the tables, so it is sent to the texts and no text is shuffled.
    """
    rows = labels.where("doc_id is not null and toxic in (0, 1)").select(F.col("doc_id").alias("of_id"), "toxic")
    counts = {int(r[0]): r[1] for r in rows.groupBy("toxic").count().collect()}
    share = {k: min(1.0, per_class / n) for k, n in counts.items()}
    part = F.when(F.col("toxic") == 1, share.get(1, 0.0)).otherwise(share.get(0, 0.0))
    sample = rows.where(F.pmod(F.xxhash64(F.lit(23), "of_id"), F.lit(1_000_000)) < part * 1_000_000).limit(4 * per_class)
    texts = docs.where("text is not null").select("doc_id", F.col("text").cast("string").alias("text"))
    sample = texts.join(F.broadcast(sample), F.col("doc_id") == F.col("of_id"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text_terms([t])[1].astype(np.int32).tobytes() for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], ["toxic", "terms"])

    got = sample.select(F.col("toxic").cast("int"), "text").mapInArrow(scan, "toxic int, terms binary").toArrow()
    toxic = np.array(got.column("toxic").to_pylist(), np.int64)
    texts = [np.frombuffer(t, np.int32) for t in got.column("terms").to_pylist()]
    return ToxicityModel.fit(texts, toxic == 1, np.array([1 / share[t] for t in toxic.tolist()]))


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``(doc_id, score, predicted)`` of every document from its text alone;
    null and empty texts get the score of a text without terms."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            found = [shared.value.scores(texts[s]) for s in steps([len(t) for t in texts])]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(found or [np.zeros(0)]))], ["doc_id", "score"])

    return id_and_text(docs).mapInArrow(scan, "doc_id long, score double").withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int"))
