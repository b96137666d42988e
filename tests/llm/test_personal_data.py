"""Personal data in made-up texts; all names, addresses and numbers are invented."""

from __future__ import annotations

import random
import re

from fareflow.llm import personal_data
from fareflow.llm.personal_data import KINDS, entities

FIELDS = "doc_id long, text string, spans string, term string"
PATTERNS = (
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]")


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def plain_entities(text: str) -> list[tuple[int, int, int]]:
    found = []
    for kind, pattern in enumerate(PATTERNS):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m.group())
            if (kind == 0 or kind == 1 and all(int(p) <= 255 for p in m.group().split("."))
                    or kind == 2 and 12 <= len(digits) <= 19 and passes_luhn(digits) or kind == 3 and 9 <= len(digits) <= 15):
                found.append((m.start(), kind, m.end()))
    return sorted(found)


def test_entities_equal_the_patterns():
    pick = random.Random(8)
    pieces = ["a.b", "@", "x-1.example", ".com", " ", "+", "49 ", "(30)", "192.168.0.1", ".", "256", "0001", "4111 1111 1111 1111", "-", "é", "7", "%",
              "1.2.3.4.5.6.7.8"]
    for _ in range(4000):
        text = "".join(pick.choices(pieces, k=pick.randrange(12)))
        assert entities(text) == plain_entities(text), text


def test_long_runs_take_linear_time():
    for run in ("a" * 2_000_000, "1" * 2_000_000, "+1" * 500_000, "1." * 700_000, "a@" * 700_000, "1 " * 700_000):
        entities(run)


def made_up_documents() -> list[tuple]:
    pick = random.Random(2)
    words = [f"word{i}" for i in range(200)]

    def prose(n: int) -> str:
        return " ".join(pick.choices(words, k=n))

    texts = [prose(60) for _ in range(300)]
    texts += [f"{prose(12)} Qorvath wrote from qv@mail.example.com, {prose(12)}" for _ in range(8)]
    texts += [f"{prose(30)} QORVATH was seen again. {prose(5)}", f"„Qorvath“ 😀 {prose(3)}", None, "", "+49 (30) 1234567", texts[300]]
    # A passage that is copied often is one passage only, however rare its words.
    texts += [f"{prose(20)} zebrine umbrel zz@mail.example.com ostiole fennet"] * 30
    # So is one whose copies were edited.
    words = f"{prose(9)} brindle {prose(3)} caffle ed@mail.example.com {prose(4)} dottrel {prose(9)}".split()
    for _ in range(40):
        edited = list(words)
        edited[pick.choice([i for i in range(len(words)) if words[i].startswith("word")])] = prose(1)
        texts.append(" ".join(edited))
    return [(i, t, "x", "x") for i, t in enumerate(texts)]


def test_terms_that_reveal_an_entity_are_found_where_it_is_absent(spark):
    rows = made_up_documents() + [made_up_documents()[303], (None, "a@b.example", "x", "x")]
    docs = spark.createDataFrame(rows, FIELDS).repartition(4)
    found = personal_data.personal_data(docs)
    spans = {r["doc_id"]: r["spans"] for r in found.collect()}
    assert found.count() == len(rows) - 1 and set(spans) == {i for i, *_ in rows if i is not None}
    for i, text, *_ in rows[:-1]:
        text = text or ""
        assert [(s["start"], s["kind"], s["end"]) for s in spans[i] if KINDS[s["kind"]] != "term"] == plain_entities(text)
        terms = [text[s["start"]:s["end"]].lower() for s in spans[i] if KINDS[s["kind"]] == "term"]
        assert [t for t in terms if t == "qorvath"] == re.findall("qorvath", text.lower())
        assert not {"zebrine", "umbrel", "ostiole", "fennet", "brindle", "caffle", "dottrel"} & set(terms)
        if i < 300:
            assert not terms
    clean = {r["doc_id"]: r["text"] for r in personal_data.sanitised(docs, found).collect()}
    assert "orvath" not in clean[309] and "<email>" in clean[301] and clean[0] == rows[0][1] and clean[310] == "" and clean[312] == "<phone>"


def test_empty_table_and_no_entities(spark):
    empty = spark.createDataFrame([], FIELDS)
    assert personal_data.personal_data(empty).count() == 0
    plain = spark.createDataFrame([(1, "no personal data", "x", "x")], FIELDS)
    assert [r["spans"] for r in personal_data.personal_data(plain).collect()] == [[]]
