"""Fill-in-the-middle examples against a plain version that cuts character by character."""

from __future__ import annotations

import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from fareflow.llm import infilling
from fareflow.llm.infilling import CodePoints

FIELDS = "doc_id long, text string, form string, one long"
TEXTS = [None, "", "a", "é", "日本語のテキスト", "a\x00b", "😀😀 mixed é text\n" * 40, "holds <P> itself", "<S", "P><M", "plain ascii text",
         "x" * 300_000 + "ü", *("".join(random.Random(i).choices("aé日😀 <>PSM", k=i)) for i in range(60))]


def plain_example(doc_id: int, text: str) -> tuple:
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    n = len(text)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return n, "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_examples_equal_the_plain_version_and_restore_the_text(spark):
    # Extra columns carry names of the result's own; one row is repeated, one has no id.
    rows = [(i, t, "x", 1) for i, t in enumerate(TEXTS)] + [(4, TEXTS[4], "x", 1), (None, "no id", "x", 1)]
    made = infilling.fill_in_middle(spark.createDataFrame(rows, FIELDS).repartition(3))
    got = sorted(map(tuple, made.withColumn("text", infilling.restored()).collect()))
    assert got == sorted((i, *plain_example(i, t or ""), t or "") for i, t, _, _ in rows if i is not None)
    assert {"plain", "psm", "spm"} == {g[2] for g in got}
    assert infilling.fill_in_middle(spark.createDataFrame([], FIELDS)).count() == 0


def test_shares_of_forms_are_parameters(spark):
    docs = spark.range(2000).select(F.col("id").alias("doc_id"), F.lit("some text").alias("text"))
    forms = {r["form"]: r["count"] for r in infilling.fill_in_middle(docs, 7, 50, 100).groupBy("form").count().collect()}
    assert set(forms) == {"plain", "spm"} and 850 < forms["plain"] < 1150


def test_every_code_point_is_found():
    text = "aé日😀" * 9 + "z"
    data = text.encode()
    points = CodePoints(data)
    ends = [len(text[:i].encode()) for i in range(len(text) + 1)]
    assert points.end_of(np.arange(len(text) + 1)).tolist() == ends
    assert points.complete_at(np.array(ends)).tolist() == list(range(len(text) + 1))
