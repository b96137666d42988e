"""Mixing sources to target weights, in an order that any prefix keeps to.

Each source's documents are numbered in random order and form blocks of
equal size. The blocks are scheduled the way a proportionate-fair scheduler
shares a processor: block j of a source with weight w may not start before
slot ``floor(j / w)`` and must be placed by slot ``ceil((j + 1) / w)``, and
of the blocks that may start, the one with the earliest deadline goes next.
At every slot each source is then less than one block away from its target
share, however long the mix is: weights are exact fractions, never rounded.

No document is dropped or repeated. A source that is smaller than its
weight asks for ends early and leaves its slots empty; ``on_target`` marks
the documents before the first block that a source cannot fill.
"""

from __future__ import annotations

import heapq
import math
from array import array
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_DOCUMENTS = 64
# Target shares are the sources' own shares raised to this power: under 1,
# small sources come earlier than their size alone would bring them.
EXPONENT = 0.7


def schedule(weights: dict, blocks: dict) -> dict:
    """The slots of each key's blocks, earliest deadline first among the
    blocks whose release time has come."""
    keys = sorted(weights, key=lambda k: (k is None, str(k)))
    exact = [Fraction(weights[k]) for k in keys]
    unit = math.lcm(*(w.denominator for w in exact))
    share = [int(w * unit) for w in exact]
    total = sum(share)
    waiting = [(0, i, 0) for i, k in enumerate(keys) if blocks[k]]
    ready, placed, now = [], {k: array("q") for k in keys}, 0
    while waiting or ready:
        if not ready:
            now = max(now, waiting[0][0])
        while waiting and waiting[0][0] <= now:
            _, i, j = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(j + 1) * total // share[i]), i, j))
        _, i, j = heapq.heappop(ready)
        placed[keys[i]].append(now)
        now += 1
        if j + 1 < blocks[keys[i]]:
            heapq.heappush(waiting, ((j + 1) * total // share[i], i, j + 1))
    return placed


def _placed(docs: DataFrame, weights: dict | None = None, exponent: float = EXPONENT,
            block_documents: int = BLOCK_DOCUMENTS) -> DataFrame:
    """``(row, doc_id, mix_slot, mix_place, on_target)``: the rows of ``docs``,
    each in one column whatever its own columns are called, with their places."""
    spark = docs.sparkSession
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), F.col("doc_id"), F.col("source").cast("string").alias("source"))
    sizes = {r[0]: r[1] for r in rows.groupBy("source").count().collect()}
    total = sum(sizes.values())
    targets = {s: float((weights or {}).get(s, (n / total) ** exponent)) for s, n in sizes.items()}
    if any(not w > 0 for w in targets.values()):
        raise ValueError("weights must be positive")
    # The last block of each source is the one it cannot fill; it may be empty.
    placed = schedule(targets, {s: n // block_documents + 1 for s, n in sizes.items()})
    end = min((at[-1] for at in placed.values()), default=0)

    runs = spark.createDataFrame([(s, n // (math.isqrt(total) + 1) + 1) for s, n in sizes.items()], "run_source string, runs long")
    dealt = rows.join(F.broadcast(runs), F.col("source").eqNullSafe(F.col("run_source"))).withColumn(
        "mix_place", F.xxhash64(F.lit(3), "doc_id")).withColumn("run", F.pmod("mix_place", "runs"))
    plan, before = [], dict.fromkeys(sizes, 0)
    for source, run, n in dealt.groupBy("source", "run").count().collect():
        first = before[source]
        before[source] += n
        block = first // block_documents
        plan.append((source, run, first - block * block_documents, placed[source][block:before[source] // block_documents + 1].tolist()))
    slots = spark.createDataFrame(plan, "of_source string, of_run long, first long, slots array<long>")
    in_run = F.row_number().over(Window.partitionBy("source", "run").orderBy("mix_place", "doc_id")) - 1
    mixed = dealt.withColumn("number", in_run).join(
        F.broadcast(slots), F.col("source").eqNullSafe(F.col("of_source")) & (F.col("run") == F.col("of_run")))
    slot = F.get("slots", F.floor((F.col("first") + F.col("number")) / block_documents).cast("int"))
    return mixed.select("row", "doc_id", slot.alias("mix_slot"), "mix_place").withColumn("on_target", F.col("mix_slot") < end)


PLACE = ("mix_slot", "mix_place", "on_target")


def mix_sources(docs: DataFrame, weights: dict | None = None, **options) -> DataFrame:
    """All rows of ``docs`` with the place each has in the mix: ``mix_slot``
    (its block's slot), ``mix_place`` (order within the block) and
    ``on_target``. Columns of ``docs`` with these names are replaced.

    ``weights`` names a target share for each source; sources that it does
    not name, and all sources if it is not given, get their own share of the
    documents raised to ``exponent``. A null source is a source of its own.
    A block has ``block_documents`` documents.

    To number a source's documents, they are dealt by hash into runs, which
    are counted and then sorted each by itself. A run holds about the square
    root of all documents, so neither a run nor the list of runs gets long.
    The driver holds that list and one slot per block; for billions of
    documents, choose larger blocks.
    """
    return _placed(docs, weights, **options).select(*[F.col("row")[c].alias(c) for c in docs.columns if c not in PLACE], *PLACE)


def in_mixed_order(docs: DataFrame, **options) -> DataFrame:
    """The rows and columns of ``docs``, sorted by their place in the mix:
    written files hold the sources in the target proportions."""
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["mix_slot", "mix_place", "doc_id"]
    return _placed(docs, **options).repartitionByRange(parts, *order).sortWithinPartitions(*order).select("row.*")
