"""Personal data in texts: addresses and numbers that patterns find, and the
terms that give away whom they belong to.

An e-mail address, IP address, card number or phone number is an entity to
protect. A term that stands close to an entity again and again, and seldom
elsewhere, reveals the entity even where the entity itself is left out. How
much it reveals is measured over all documents: ``log(N n(t,e) / (n(t) n(e)))``
is what seeing the term ``t`` tells of the entity ``e``, for ``N`` documents,
``n(e)`` and ``n(t)`` of which hold each and ``n(t,e)`` the one close to the
other. Divided by ``log(N / n(e))``, all there is to know of the entity, this
gives 1 for a term that is never seen without it and 0 for an unrelated one.

Terms above a first threshold are replaced by a more general one, and those
above a second one are removed.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.llm.common import id_and_text, staged, steps, xxh64

KINDS = ("email", "ip", "card", "phone", "term")
GENERALISE = 0.8
REMOVE = 0.95
# A term counts only if no one passage makes up more than a third of the places
# where it stands by the entity: else copies of one text would prove a link.
PASSAGES = 3
# Words on either side of an entity that are close to it.
CLOSE = 10
# Terms of interest are marked in a table of 2^25 bits, 4 MB however many there are.
MARK_BITS = 25

# Sorting spans puts them in order of their start and then their kind.
SPANS = "array<struct<start:long,kind:int,end:long,put:string>>"
_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64()), ("put", pa.string())]))
_HITS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("term", pa.string())]))

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++)+")
_DIGITS = re.compile(r"[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")
_DOUBLED = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)  # digit sums of twice each digit

# Terms are runs of ASCII letters and digits and of anything beyond ASCII but signs.
_TERM = re.compile(r"[0-9a-z\x80-\U0010ffff]+")
_SIGN = re.compile(r"[^\w\x00-\x7f]")
_IN_TERM = np.array([chr(b).isalnum() or b >= 128 for b in range(256)])


def _emails(text: str) -> Iterator[tuple[int, int]]:
    # Found from the @: trying each start of a long word would take quadratic time.
    done, at = 0, text.find("@")
    while at >= 0:
        start = done + len(text[done:at].rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        done = domain.end() if domain else at + 1
        at = text.find("@", done)


def _ips(text: str) -> Iterator[tuple[int, int]]:
    for dotted in _DOTTED.finditer(text):
        parts = list(_DIGITS.finditer(text, *dotted.span()))
        for i in range(0, len(parts) - 3, 4):
            values = [p.group().lstrip("0") for p in parts[i:i + 4]]
            if all(len(v) <= 3 and int(v or 0) <= 255 for v in values):
                yield parts[i].start(), parts[i + 3].end()


def _cards(text: str) -> Iterator[tuple[int, int]]:
    for found in _CARD.finditer(text):
        digits = [int(d) for d in _NOT_DIGIT.sub("", found.group())] if found.end() - found.start() < 38 else []
        if 12 <= len(digits) <= 19 and (sum(digits[-1::-2]) + sum(_DOUBLED[d] for d in digits[-2::-2])) % 10 == 0:
            yield found.span()


def _phones(text: str) -> Iterator[tuple[int, int]]:
    for found in _PHONE.finditer(text):
        if 9 <= len(_NOT_DIGIT.sub("", found.group())) <= 15:
            yield found.span()


def entities(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of all entities of a text by start, as code
    points. Kinds are numbered as in :data:`KINDS`; entities of two kinds may overlap."""
    finders = (_emails, _ips, _cards, _phones)
    return sorted((start, kind, end) for kind, find in enumerate(finders) for start, end in find(text))


def _comparable(text: str) -> str:
    """The text as terms are taken from it: lower case, spaces for signs
    beyond ASCII, every character in its place."""
    lower = text.lower()
    if len(lower) != len(text):  # a few letters become two
        lower = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
    return lower if lower.isascii() else _SIGN.sub(" ", lower)


def _name(text: str, start: int, kind: int, end: int) -> str:
    found = text[start:end]
    return f"{KINDS[kind]}:{found.lower() if kind < 2 else _NOT_DIGIT.sub('', found)}"


def _close_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(entity, term, passage)``, once for each document, entity and term
    close to it; a row without a term counts the entity.

    ``passage`` is the smallest hash of two neighbouring words around, the term
    itself aside. Edited copies of a passage mostly have it in common.
    """
    for batch in batches:
        rows = {}
        for i, text in enumerate(batch.column(1).to_pylist()):
            spans = entities(text)
            if not spans:
                continue
            words = list(_TERM.finditer(_comparable(text)))
            starts, ends = [w.start() for w in words], [w.end() for w in words]
            inside = {w for start, _, end in spans for w in range(bisect_left(ends, start + 1), bisect_left(starts, end))}
            for start, kind, end in spans:
                name = _name(text, start, kind, end)
                first, last = bisect_left(ends, start + 1), bisect_left(starts, end)
                near = [words[w].group() for w in range(max(first - CLOSE, 0), min(last + CLOSE, len(words))) if w not in inside]
                pairs = sorted((xxhash.xxh64_intdigest(f"{a} {b}") >> 1, a, b) for a, b in zip(near, near[1:]))
                rows.setdefault((i, name, None), 0)
                for term in near:
                    rows.setdefault((i, name, term), next((h for h, a, b in pairs if term not in (a, b)), 0))
        yield pa.RecordBatch.from_arrays(
            [pa.array([k[1] for k in rows], pa.string()), pa.array([k[2] for k in rows], pa.string()), pa.array(rows.values(), pa.int64())],
            ["entity", "term", "passage"])


def _marks(terms: DataFrame) -> np.ndarray:
    """A table of bits with one set for each term, so that most other words
    can be told apart without looking them up."""
    slot = F.shiftrightunsigned(F.xxhash64("term"), 64 - MARK_BITS)
    words = terms.select(slot.alias("slot")).groupBy(F.shiftright("slot", 6).alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, cast(slot % 64 as int)))").alias("bits")).toArrow()
    table = np.zeros(1 << (MARK_BITS - 6), np.uint64)
    table[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return table


def _marked_terms(texts: list[str], marks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[str]]:
    """Text number, first and last code point, and wording of each word that
    ``marks`` may hold."""
    lower = [_comparable(t).encode() for t in texts]
    data = b"\n".join(lower) + b"\n"
    raw = np.frombuffer(data, np.uint8)
    edges = np.flatnonzero(np.diff(_IN_TERM[raw], prepend=False))
    starts, ends = edges[::2], edges[1::2]
    slot = xxh64(data, starts, ends) >> np.uint64(64 - MARK_BITS)
    hit = np.flatnonzero(marks[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1))
    starts, ends = starts[hit], ends[hit]
    first = np.cumsum([0] + [len(t) + 1 for t in lower])
    owner = np.searchsorted(first, starts, side="right") - 1
    points = np.concatenate(([0], np.cumsum((raw & 0xC0) != 0x80)))
    origin = points[first[owner]]
    return owner, points[starts] - origin, points[ends] - origin, [data[a:b].decode() for a, b in zip(starts.tolist(), ends.tolist())]


def revealing_terms(docs: DataFrame, generalise: float = GENERALISE, passages: int = PASSAGES) -> DataFrame:
    """``(term, reveals)``: the terms that reveal an entity by at least
    ``generalise``, and how much the entity they reveal most.

    All documents count. Only terms that stand by an entity in enough
    different passages are counted in the rest of the texts; counts are formed
    before they are shuffled, and no group of rows is gathered in one place.
    """
    rows = id_and_text(docs)
    close = rows.mapInArrow(_close_terms, "entity string, term string, passage long")
    pairs = staged(
        close.groupBy("entity", "term", "passage").agg(F.count("*").alias("docs"))
        .groupBy("entity", "term").agg(F.sum("docs").alias("together"), F.max("docs").alias("in_one")), "entity-terms")
    chosen = pairs.where(F.col("term").isNotNull() & (F.col("together") >= passages * F.col("in_one")))
    marks = _marks(chosen)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches if marks.any() else ():
            texts = batch.column(0).to_pylist()
            for part in steps([len(t) for t in texts]):
                owner, _, _, terms = _marked_terms(texts[part], marks)
                found = Counter(term for _, term in set(zip(owner.tolist(), terms)))
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array(found.values(), pa.int64())], ["term", "docs"])

    everywhere = rows.select("text").mapInArrow(count, "term string, docs long").groupBy("term").agg(F.sum("docs").alias("with_term"))
    holding = pairs.where(F.col("term").isNull()).select("entity", F.col("together").alias("with_entity"))
    n = rows.count()
    known = chosen.join(holding, "entity").join(everywhere, "term").where(F.col("with_entity") < n)
    reveals = F.log(n * F.col("together") / F.col("with_term") / F.col("with_entity")) / F.log(n / F.col("with_entity"))
    return known.groupBy("term").agg(F.max(reveals).alias("reveals")).where(F.col("reveals") >= generalise)


def personal_data(docs: DataFrame, generalise: float = GENERALISE, remove: float = REMOVE, passages: int = PASSAGES) -> DataFrame:
    """``(doc_id, text_key, spans)``: where every text holds entities and terms
    that reveal one, by start and then by kind.

    A span has ``start`` and ``end`` (code points, end exclusive), its ``kind``
    as a number of :data:`KINDS`, and what to ``put`` in its place. Terms
    inside an entity are no spans of their own. Null and empty texts have no
    spans; rows without an id are left out; repeated rows each have a row.
    ``text_key`` tells texts under the same id apart.
    """
    terms = staged(revealing_terms(docs, generalise, passages), "revealing-terms")
    marks = _marks(terms)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            every = batch.column(1).to_pylist()
            for part in steps([len(t) for t in every]):
                texts, rows = every[part], batch.slice(part.start, part.stop - part.start)
                base = [entities(t) for t in texts]
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), rows.column(2),
                     pa.array([[(start, kind, end, f"<{KINDS[kind]}>") for start, kind, end in spans] for spans in base], _SPANS),
                     pa.array(_terms_outside(texts, base, marks), _HITS)],
                    ["doc_id", "text_key", "base", "hits"])

    found = staged(
        id_and_text(docs, text_key=F.xxhash64("text")).mapInArrow(
            find, f"doc_id long, text_key long, base {SPANS}, hits array<struct<start:long,end:long,term:string>>"),
        "entities")
    general = F.when(F.col("term").rlike("^[0-9]+$"), "<number>").otherwise("<word>")
    span = F.struct(F.col("hit.start"), F.lit(KINDS.index("term")).alias("kind"), F.col("hit.end"),
                    F.when(F.col("reveals") >= remove, "").otherwise(general).alias("put"))
    added = (
        found.select(F.col("doc_id").alias("of_id"), F.col("text_key").alias("of_key"), F.explode("hits").alias("hit"))
        .join(terms, F.col("hit.term") == F.col("term"))
        .groupBy("of_id", "of_key").agg(F.collect_set(span).alias("added")))
    spans = F.array_sort(F.concat("base", F.coalesce("added", F.array().cast(SPANS))))
    same = (F.col("doc_id") == F.col("of_id")) & (F.col("text_key") == F.col("of_key"))
    return found.join(added, same, "left").select("doc_id", "text_key", spans.alias("spans"))


def _terms_outside(texts: list[str], base: list[list[tuple[int, int, int]]], marks: np.ndarray) -> list[list[tuple[int, int, str]]]:
    """The marked terms of each text that do not lie in an entity."""
    hits = [[] for _ in texts]
    if not marks.any():
        return hits
    starts = [[start for start, _, _ in spans] for spans in base]
    reach = [list(accumulate((end for _, _, end in spans), max, initial=0)) for spans in base]
    for i, start, end, term in zip(*_marked_terms(texts, marks)):
        if reach[i][bisect_left(starts[i], end)] <= start:
            hits[i].append((int(start), int(end), term))
    return hits


def sanitised(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``(doc_id, text)``: the texts with every span of :func:`personal_data`
    replaced by what to put there; of spans that overlap, by the first."""

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                done, pieces = 0, []
                for span in spans:
                    if span["start"] >= done:
                        pieces += text[done:span["start"]], span["put"]
                    done = max(done, span["end"])
                texts.append("".join(pieces) + text[done:])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["doc_id", "text"])

    spans = found.dropDuplicates(["doc_id", "text_key"])
    keyed = id_and_text(docs, text_key=F.xxhash64("text"))
    return keyed.join(spans, ["doc_id", "text_key"]).select("doc_id", "text", "spans").mapInArrow(replace, "doc_id long, text string")
