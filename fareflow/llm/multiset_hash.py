"""Document fingerprints that can be added and subtracted.

A document is the multiset of its paragraphs (lines that are not empty).
Each paragraph hashes to a wide vector of numbers, and the fingerprint is
the sum of the vectors, each number modulo a power of two. So the order of
paragraphs does not matter, and paragraphs can be inserted or deleted
without reading the rest: see :func:`plus` and :func:`minus`.

The vector has two parts. Four 62-bit numbers hashed from the whole
paragraph tell multisets apart. The other lanes are small: each counts the
paragraph's word pairs that have a certain hash bit set. A pair is a word
and the next one in the paragraph, or none for the last; in scripts without
spaces each character is a word. For two documents, the lanes' differences
are sums of random signs over the pairs that only one of them has, and their
squares estimate how many those are: see :func:`with_likeness`.

Everything is a SQL expression over columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareflow.llm.common import id_and_text, staged

EQUALITY_LANES = 4
# Three counters to a number, 19 bits each with a spare bit above, so that a
# carry or borrow never reaches the next counter.
LANES_PER_NUMBER, LANE_BITS = 3, 20
ONES = sum(1 << LANE_BITS * i for i in range(LANES_PER_NUMBER))
LANES = ONES * ((1 << (LANE_BITS - 1)) - 1)
WIDE = (1 << 62) - 1
_HASHES = 2
_PACKED = _HASHES * LANE_BITS
_MASKS = [WIDE] * (EQUALITY_LANES + 1) + [LANES] * _PACKED
_SPARE = [WIDE + 1] * (EQUALITY_LANES + 1) + [ONES << (LANE_BITS - 1)] * _PACKED

# Hash bits are first added up for 15 pairs at a time, in fields of 4 bits.
_FIELD, _GROUP = 4, 15
_FIELDS = sum(1 << _FIELD * i for i in range(LANES_PER_NUMBER * LANE_BITS // _FIELD))
# Thai, Lao, Burmese, Khmer, Chinese and Japanese characters.
_UNSPACED = (r"[\\x{E00}-\\x{EFF}\\x{1000}-\\x{109F}\\x{1780}-\\x{17FF}\\x{2E80}-\\x{A4CF}"
             r"\\x{F900}-\\x{FAFF}\\x{20000}-\\x{3FFFF}]")


def _longs(values: list[int]) -> str:
    return "array(" + ", ".join(f"{v}L" for v in values) + ")"


def _bound(value: str, name: str, body: str) -> str:
    """``body`` with ``value`` computed once under a name, as the only element of an array."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _bit_counts(hashes: str) -> str:
    """For each of the bits that lanes use, how many of the hashes have it set."""
    lanes = ", ".join(f"aggregate(fs, 0L, (sum, x) -> (sum + (shiftright(x, {shift}) & {ONES * _GROUP}L)) & {LANES}L)"
                      for shift in range(0, LANE_BITS, _FIELD))
    sums = ", ".join(_bound(f"transform(groups, g -> aggregate(g, 0L, (sum, h) -> sum + (shiftright(h, {shift}) & {_FIELDS}L)))",
                            "fs", f"array({lanes})") for shift in range(_FIELD))
    groups = f"transform(sequence(0, size({hashes}) div {_GROUP}), i -> slice({hashes}, i * {_GROUP} + 1, {_GROUP}))"
    return _bound(groups, "groups", f"concat({sums})")


def vector(text: str) -> Column:
    """The fingerprint vector (``array<long>``) of the text column named ``text``.

    A null or empty text has no paragraphs: all numbers are zero.
    """
    paragraphs = rf"filter(split(coalesce({text}, ''), '\n'), p -> p != '')"
    equality = ", ".join(f"aggregate(ps, 0L, (sum, p) -> (sum + (xxhash64({i}, p) & {WIDE}L)) & {WIDE}L)" for i in range(EQUALITY_LANES))
    spaced = rf"split(regexp_replace(coalesce({text}, ''), '{_UNSPACED}', ' $0 '), '\n')"
    pairs = _bound(r"array_remove(split(p, '\\s+'), '')", "ws", "zip_with(ws, slice(ws, 2, size(ws)), (a, b) -> xxhash64(100, a, b))")
    counts = _bound("transform(h0, h -> xxhash64(101, h))", "h1", f"concat(array(cast(size(h0) as bigint)), {_bit_counts('h0')}, {_bit_counts('h1')})")
    return F.expr(f"concat({_bound(paragraphs, 'ps', f'array({equality})')}, "
                  f"{_bound(f'flatten(transform({spaced}, p -> {pairs}))', 'h0', counts)})")


def plus(a: str, b: str) -> Column:
    """Vector of the paragraphs of both: inserts the paragraphs of ``b`` into ``a``."""
    return F.expr(f"transform({a}, (x, i) -> (x + {b}[i]) & {_longs(_MASKS)}[i])")


def minus(a: str, b: str) -> Column:
    """Vector of the paragraphs of ``a`` without those of ``b``, which it must contain."""
    return F.expr(f"transform({a}, (x, i) -> ((x | {_longs(_SPARE)}[i]) - {b}[i]) & {_longs(_MASKS)}[i])")


def as_text(v: str) -> Column:
    """A vector as hexadecimal digits."""
    return F.expr(f"lower(array_join(transform({v}, x -> lpad(hex(x), 16, '0')), ''))")


def _square(v: str) -> str:
    """Estimated sum of squared multiplicities of a vector's word pairs."""
    n, counts = f"{v}[{EQUALITY_LANES}]", f"slice({v}, {EQUALITY_LANES + 2}, {_PACKED})"
    span = 1 << LANE_BITS
    lanes = [f"(pmod(2 * (shiftright(x, {LANE_BITS * i}) & {span // 2 - 1}) - {n} + {span // 2}, {span}) - {span // 2})"
             for i in range(LANES_PER_NUMBER)]
    squares = " + ".join(f"{lane} * {lane}" for lane in lanes)
    return f"(aggregate({counts}, 0L, (sum, x) -> sum + {squares}) / {float(_PACKED * LANES_PER_NUMBER)}D)"


def with_likeness(df: DataFrame, name: str, a: str, b: str) -> DataFrame:
    """``df`` with a column ``name``: the estimated share of word pairs that
    the vectors ``a`` and ``b`` have in common, 0 to 1; 1 for equal vectors."""
    df = df.withColumn("_apart", minus(a, b))
    apart = _square("_apart")
    total = f"({_square(a)} + {_square(b)})"
    value = f"case when {a} = {b} then 1D when {total} = 0 then 0D else greatest(0D, least(1D, 1D - {apart} / {total})) end"
    return df.withColumn(name, F.expr(value)).drop("_apart")


def following_ids(ids: DataFrame) -> DataFrame:
    """``(doc_id, next_id, ...)``: the next larger ``doc_id`` for each row of
    ``ids``, and the smallest for the largest. Ids are sorted in ranges; only
    the first id of each range is looked at across ranges."""
    parts = int(ids.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = staged(ids.repartitionByRange(parts, "doc_id").withColumn("_range", F.spark_partition_id()), "ranges")
    firsts = ranged.groupBy("_range").agg(F.min("doc_id").alias("_first"))
    whole = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    after = firsts.select(F.col("_range").alias("_of"), F.coalesce(
        F.lead("_first").over(Window.orderBy("_range")), F.first("_first").over(whole)).alias("_after"))
    within = F.lead("doc_id").over(Window.partitionBy("_range").orderBy("doc_id"))
    return ranged.withColumn("_next", within).join(after, F.col("_range") == F.col("_of")).select(
        *ids.columns, F.coalesce("_next", "_after").alias("next_id"))


def edit_sensitivity(docs: DataFrame) -> DataFrame:
    """Fingerprints before and after an edit, for every document.

    The edit replaces the last half of a text (rounded down) by as many
    characters, or all there are, from the start of the next document.
    Returns ``(doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited, near_next)``, where the last two are
    the likeness to the edited text and to the next document. A null text
    counts as empty. Rows that share a ``doc_id`` are each paired with each row
    of the next id.
    """
    rows = id_and_text(docs)
    order = following_ids(rows.groupBy("doc_id").agg(F.floor(F.max(F.char_length("text")) / 2).cast("int").alias("half")))
    order = order.withColumnRenamed("doc_id", "for_id")
    pieces = rows.join(order, rows["doc_id"] == order["next_id"]).select(
        "for_id", F.expr("substring(text, 1, half)").alias("piece"), vector("text").alias("next_vector"))
    edited = rows.join(pieces, rows["doc_id"] == pieces["for_id"]).select(
        "doc_id", F.char_length("text").cast("long").alias("n_chars"), "next_vector", vector("text").alias("own_vector"),
        F.expr("concat(substring(text, 1, char_length(text) - char_length(text) div 2), "
               "substring(piece, 1, char_length(text) div 2))").alias("edited"))
    found = edited.withColumn("edited_vector", vector("edited")).withColumn("edited_sha256", F.sha2("edited", 256)).drop("edited")
    found = with_likeness(found, "near_edited", "own_vector", "edited_vector")
    found = with_likeness(found, "near_next", "own_vector", "next_vector")
    return found.select("doc_id", "n_chars", "edited_sha256", as_text("own_vector").alias("fingerprint"),
                        as_text("edited_vector").alias("edited_fingerprint"), "near_edited", "near_next")
