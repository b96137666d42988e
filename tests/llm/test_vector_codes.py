"""Vector codes against k-means that compares every part with every entry."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
from pyspark.sql import functions as F

from fareflow.llm import vector_codes
from fareflow.llm.vector_codes import nearest

FIELDS = "vec_id long, embedding array<float>, label int, code string"


def plain_codes(vectors: dict[int, list[float]]) -> tuple[dict[int, tuple[str, int]], str]:
    whole = {i: [math.floor(4096 * x) for x in v] for i, v in sorted(vectors.items())}
    width = len(next(iter(whole.values()))) // 8
    parts = [{i: v[p * width:(p + 1) * width] for i, v in whole.items()} for p in range(8)]
    codes, errors, components = {i: "" for i in whole}, dict.fromkeys(whole, 0), []
    for part in parts:
        entries = [part[i] for i in list(whole)[:16]]
        for step in range(7):
            found = {i: min((sum((a - b) ** 2 for a, b in zip(v, e)), n) for n, e in enumerate(entries)) for i, v in part.items()}
            for n in range(len(entries) if step < 6 else 0):
                members = [part[i] for i in part if found[i][1] == n]
                if members:
                    entries[n] = [sum(column) // len(members) for column in zip(*members)]
        for i, (error, n) in found.items():
            codes[i] += f"{n:02x}"
            errors[i] += error
        components += [x for e in entries for x in e]
    return {i: (codes[i], errors[i]) for i in codes}, hashlib.sha256(",".join(map(str, components)).encode()).hexdigest()


def test_codes_equal_plain_k_means(spark):
    pick = random.Random(3)
    centres = [[pick.gauss(0, 1) for _ in range(32)] for _ in range(5)]
    vectors = {i * 7 % 1000: [float(np.float32(x + pick.gauss(0, 0.3))) for x in centres[i % 5]] for i in range(300)}
    vectors |= {1000 + i: vectors[0] for i in range(40)} | {2000 + i: [0.25 * (i % 3)] * 32 for i in range(30)}
    rows = [(i, v, None if i % 4 == 0 else i % 3, "x") for i, v in vectors.items()]
    unusable = [(-1, None, 1, "x"), (-2, [None] * 32, 1, "x"), (-3, [1.0] * 31 + [float("nan")], 1, "x"), (-4, [float("inf")] * 32, None, "x"),
                (-5, [], 1, "x"), (None, [1.0] * 32, 1, "x")]
    found = vector_codes.compress(spark.createDataFrame(rows + unusable, FIELDS).repartition(5)).collect()
    codes, digest = plain_codes(vectors)
    assert {r["vec_id"]: (r["code"], r["error"]) for r in found} == codes and len(found) == len(codes)
    assert {r["codebooks_sha256"] for r in found} == {digest}
    label = {i: lab for i, _, lab, _ in rows}
    for r in found:
        assert r["label_error"] == sum(e for i, (_, e) in codes.items() if label[i] == label[r["vec_id"]])


def test_few_vectors_and_none(spark):
    few = spark.createDataFrame([(5, [0.5] * 8, 1, "x"), (6, [0.1] * 8, 1, "x"), (7, [0.1] * 16, 1, "x")], FIELDS)
    assert sorted((r["vec_id"], r["code"], r["error"]) for r in vector_codes.compress(few).collect()) == [(5, "00" * 8, 0), (6, "01" * 8, 0)]
    assert vector_codes.compress(few.where(F.lit(False))).count() == 0


def test_nearest_is_exact_whatever_the_codes_before():
    pick = np.random.default_rng(5)
    for spread in (3, 1000):  # a small spread gives many ties and equal entries
        points, entries = pick.integers(-spread, spread, (500, 4)), pick.integers(-spread, spread, (16, 4))
        distances = ((points[:, None] - entries[None]) ** 2).sum(axis=2)
        codes, best = nearest(points, pick.integers(0, 16, 500), entries)
        assert codes.tolist() == distances.argmin(axis=1).tolist() and best.tolist() == distances.min(axis=1).tolist()
