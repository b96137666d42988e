"""Training examples in which a model fills in the middle of a text.

Each text is cut at two places into prefix, middle and suffix, which are
stored in another order with a marker before each. Cuts fall between code
points. To find them, the UTF-8 bytes of many texts are read as 64-bit
words: a little arithmetic marks the bytes that end a code point, eight at
a time, and the counts of marks lead to the word and then the byte at which
a given number of code points is complete.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareflow.llm.common import id_and_text, steps

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

_LOW = np.uint64(0x0101010101010101)  # the lowest bit of each byte
_HIGH = np.uint64(0x8080808080808080)  # the highest bit of each byte


class CodePoints:
    """Where the code points of a UTF-8 buffer end, in 64-bit words."""

    def __init__(self, data: bytes):
        # At least one zero byte follows the text: it ends the last code point.
        words = np.frombuffer(data + bytes(16 - len(data) % 8), "<u8")
        continued = (words >> np.uint64(7)) & ~(words >> np.uint64(6)) & _LOW
        begins = continued ^ _LOW
        # A byte ends a code point if the next byte begins one.
        self.marks = (begins[:-1] >> np.uint64(8)) | (begins[1:] << np.uint64(56))
        self.before = np.concatenate(([0], np.cumsum(np.bitwise_count(self.marks), dtype=np.int64)))

    def complete_at(self, at: np.ndarray) -> np.ndarray:
        """How many code points end before each byte position."""
        word, inside = at >> 3, (at & 7).astype(np.uint64)
        below = (np.uint64(1) << (np.uint64(8) * inside)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.marks[word] & below)

    def end_of(self, count: np.ndarray) -> np.ndarray:
        """The byte position at which ``count`` code points are complete."""
        word = np.maximum(np.searchsorted(self.before, count) - 1, 0)
        left = (count - self.before[word]).astype(np.uint64)
        # Byte j of the product counts the marks in bytes 0 to j. The first
        # byte with enough of them follows all that have too few.
        so_far = self.marks[word] * _LOW
        enough = ((so_far | _HIGH) - left * _LOW) & _HIGH
        return np.where(count > 0, 8 * word + 9 - np.bitwise_count(enough), 0)


def _draw(seed: int, number: int) -> Column:
    """A number below 2^32 that a document's id decides."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")).cast("binary"), 256)
    return F.conv(F.substring(digest, 8 * number + 1, 8), 16, 10).cast("long")


def fill_in_middle(docs: DataFrame, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """``(doc_id, n, form, prefix_chars, middle_chars, output)``: every text as
    a training example; ``n`` is its length in code points.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix,
    middle; ``suffix_first_percent`` of those cut) or ``plain``: the text as
    it is, without lengths of parts. ``plain_percent`` of the documents stay
    plain, and all that are empty, null or hold a marker themselves. Cuts and
    form depend on ``seed`` and the id only, so a repeated run, or a copy
    under the same id, gives the same example. Rows without an id are left out.
    """
    text = F.col("text")
    marked = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    rows = id_and_text(docs).select(
        "doc_id", "text", _draw(seed, 0).alias("one"), _draw(seed, 1).alias("other"),
        F.when((text == "") | marked | (_draw(seed, 2) % 100 >= 100 - plain_percent), "plain")
        .when(_draw(seed, 3) % 100 < suffix_first_percent, "spm").otherwise("psm").alias("form"))
    cut = rows.mapInArrow(_cut, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output binary")
    return cut.withColumn("output", F.col("output").cast("string"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    p, s, m = PREFIX.encode(), SUFFIX.encode(), MIDDLE.encode()
    for whole in batches:
        every = whole.column(1).cast(pa.binary()).to_pylist()
        for part in steps([len(t) for t in every]):
            batch, texts = whole.slice(part.start, part.stop - part.start), every[part]
            data = b"".join(texts)
            points = CodePoints(data)
            edges = np.concatenate(([0], np.cumsum([len(t) for t in texts]))).astype(np.int64)
            ranks = points.complete_at(edges)
            n = np.diff(ranks)
            draws = np.stack([batch.column(i).to_numpy() for i in (2, 3)]) % (n + 1)
            first, second = draws.min(axis=0), draws.max(axis=0)
            cuts = zip(edges[:-1].tolist(), points.end_of(ranks[:-1] + first).tolist(),
                       points.end_of(ranks[:-1] + second).tolist(), edges[1:].tolist())
            forms = batch.column(4).to_pylist()
            output = []
            for text, form, (start, a, b, end) in zip(texts, forms, cuts):
                if form == "plain":
                    output.append(text)
                elif form == "psm":
                    output.append(b"".join((p, data[start:a], s, data[b:end], m, data[a:b])))
                else:
                    output.append(b"".join((s, data[b:end], p, data[start:a], m, data[a:b])))
            plain = np.array(forms) == "plain"
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n), batch.column(4), pa.array(first, mask=plain), pa.array(second - first, mask=plain),
                 pa.array(output, pa.binary())],
                ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])


def restored(output: str | Column = "output", form: str | Column = "form") -> Column:
    """The text that an example was made from.

    Exact, as no part holds a marker, and none can arise where a part meets
    one: a marker has its only ``<`` at its start.
    """
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return (
        F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output)
    )
