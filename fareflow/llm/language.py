"""Language identification in two steps: the language family first, then the
language within it.

A text's features are its letter trigrams, hashed into a fixed number of
counters over the whole text. Linear support vector machines decide: one
for each family against the rest, then, inside the chosen family, one for
each pair of languages, which vote. So each pair of close relatives has a
boundary of its own, undisturbed by the distant languages.

The machines are fitted on at most ``SAMPLE_PER_LANGUAGE`` labelled texts
of each language on average; the features of that sample are all that
reaches the driver.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.llm.common import id_and_text

UNKNOWN = "und"
FEATURES = 4096
SAMPLE_PER_LANGUAGE = 800
# Families of common languages; any other language is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "uralic": ("et", "fi", "hu"),
    "indic": ("bn", "hi", "mr", "ne", "ur"),
}
_MAYBE_LETTER = re.compile(r"[^\W\d_]")  # also number signs such as a half
_LETTERS_ONLY = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))


def trigrams(text: str) -> np.ndarray | None:
    """Unit vector of the hashed letter trigrams; None without any letter."""
    if not any(found.group().isalpha() for found in _MAYBE_LETTER.finditer(text)):
        return None
    raw = np.frombuffer(b"  " + text.lower().encode().translate(_LETTERS_ONLY) + b" ", np.uint8).astype(np.uint32)
    codes = ((raw[:-2] << 16 | raw[1:-1] << 8 | raw[2:]) * np.uint32(2654435761)) >> np.uint32(20)
    counts = np.sqrt(np.bincount(codes, minlength=FEATURES)).astype(np.float32)
    return counts / np.linalg.norm(counts)


def fit_svm(x: np.ndarray, positive: np.ndarray, cost: float = 10.0, rounds: int = 20) -> np.ndarray:
    """Weights (the last is the bias) of a linear support vector machine
    with squared hinge loss, by dual coordinate descent."""
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    y, alpha, w = np.where(positive, 1.0, -1.0), np.zeros(len(x)), np.zeros(x.shape[1], np.float32)
    slack = 1 / (2 * cost)
    square = (x * x).sum(axis=1) + slack
    order = np.random.default_rng(1)
    for _ in range(rounds):
        for i in order.permutation(len(x)):
            new = max(alpha[i] - (y[i] * (x[i] @ w) - 1 + slack * alpha[i]) / square[i], 0.0)
            if new != alpha[i]:
                w += np.float32((new - alpha[i]) * y[i]) * x[i]
                alpha[i] = new
    return w


@dataclass
class LanguageModel:
    """Family machines, and the pair machines of each family's languages."""

    families: dict[str, list[str]]
    family_weights: np.ndarray
    pair_weights: dict[str, np.ndarray]

    @classmethod
    def fit(cls, x: np.ndarray, langs: np.ndarray) -> LanguageModel:
        family_of = {lang: name for name, members in FAMILIES.items() for lang in members}
        families: dict[str, list[str]] = {}
        for lang in sorted(set(langs)):
            families.setdefault(family_of.get(lang, lang), []).append(lang)
        member = {name: np.isin(langs, members) for name, members in families.items()}
        weights = [fit_svm(x, own) if not own.all() else np.zeros(x.shape[1] + 1, np.float32) for own in member.values()]
        pairs = {}
        for name, members in families.items():
            fitted = [fit_svm(x[(langs == a) | (langs == b)], langs[(langs == a) | (langs == b)] == a)
                      for a, b in combinations(members, 2)]
            pairs[name] = np.array(fitted, np.float32).reshape(len(fitted), x.shape[1] + 1)
        return cls(families, np.array(weights, np.float32).reshape(len(weights), x.shape[1] + 1), pairs)

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and a score from 0 to 1: how clear the closest decision was."""
        x = trigrams(text) if text else None
        if x is None or not self.families:
            return UNKNOWN, 0.0
        margins = self.family_weights[:, :-1] @ x + self.family_weights[:, -1]
        name = list(self.families)[int(margins.argmax())]
        members, closest = self.families[name], [float(margins.max())] if len(margins) > 1 else []
        winner = members[0]
        if len(members) > 1:
            duels = self.pair_weights[name][:, :-1] @ x + self.pair_weights[name][:, -1]
            votes, sums = Counter(), Counter()
            for (a, b), d in zip(combinations(members, 2), duels.tolist()):
                votes[a if d > 0 else b] += 1
                sums[a] += d
                sums[b] -= d
            winner = max(members, key=lambda m: (votes[m], sums[m]))
            closest += [d if a == winner else -d for (a, b), d in zip(combinations(members, 2), duels.tolist()) if winner in (a, b)]
        return winner, float(1 / (1 + np.exp(-3 * min(closest, default=1.0))))


def train(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn from the ``text`` and ``lang`` of the rows that have both."""
    rows = labelled.where("lang is not null and text is not null")
    counts = {r[0]: r[1] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel.fit(np.zeros((0, FEATURES), np.float32), np.array([], str))
    share = F.create_map(*[F.lit(v) for lang, n in counts.items() for v in (lang, min(1.0, per_language / n))])
    sample = rows.where(F.pmod(F.xxhash64(F.lit(17), "doc_id"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(lang, x.astype(np.float16).tobytes()) for lang, text in zip(*(c.to_pylist() for c in batch.columns))
                     if (x := trigrams(text)) is not None]
            yield pa.RecordBatch.from_arrays(
                [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.binary())], ["lang", "x"])

    got = sample.select(F.col("lang").cast("string"), F.col("text").cast("string")).mapInArrow(scan, "lang string, x binary").toArrow()
    x = np.frombuffer(b"".join(got.column("x").to_pylist()), np.float16).reshape(-1, FEATURES).astype(np.float32)
    return LanguageModel.fit(x, np.array(got.column("lang").to_pylist(), str))


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``(doc_id, lang_pred, score)`` of every document, from its text alone.
    Texts that are null or hold no letter are ``und`` with score 0."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.predict(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                ["doc_id", "lang_pred", "score"])

    return id_and_text(docs).mapInArrow(scan, "doc_id long, lang_pred string, score double")


def in_known_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of ``docs`` whose text is in a language, with ``lang`` set to
    the predicted one; rows in none (``und``) are rejected."""
    found = predict(docs, model).where(F.col("lang_pred") != UNKNOWN).select(F.col("doc_id").alias("_of"), "lang_pred").dropDuplicates(["_of"])
    kept = docs.join(found, docs["doc_id"] == found["_of"])
    return kept.select(*[found["lang_pred"].alias("lang") if c == "lang" else docs[c] for c in docs.columns])
