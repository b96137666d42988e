"""The text operators against brute force, on small made-up documents."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from fareflow.llm import (decontaminate, html_wrappers, language, mixing, multiset_hash, simhash, suffix_runs, token_files,
                          toxicity, word_paths)
from fareflow.llm.common import xxh64

FIELDS = "doc_id long, text string, lang string, source string, n_chars long, file string"


def made_up_texts() -> list[str | None]:
    """Null, empty, blank and odd texts, copies, edited copies and shared passages."""
    pick = random.Random(4)
    words = ["tree", "Ünder", "a", "river,", "run", "stone", "the", "lamp", "of", "gate."] + [f"w{i}" for i in range(60)]
    texts = [" ".join(pick.choice(words) for _ in range(n)) for n in (1, 2, 3, 40, 90, 120, 300, 700)]
    passage = texts[5]
    edited = texts[7].split(" ")
    edited[350] = "changed"
    return [None, "", " \n\t ", "x" * 30, *texts, texts[6], texts[6], " ".join(edited), f"{texts[4]}\n{passage}", "ab" * 80,
            "same words again " * 30, "ΣΑΣ İ é <tag>"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(3 * i, t, None, None if i % 5 == 0 else f"s{i % 3}", None, "x") for i, t in enumerate(made_up_texts())]
    # An extra column that has a name Spark also uses for its own.
    return spark.createDataFrame(rows, FIELDS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], FIELDS)


def texts_of(docs) -> dict[int, str]:
    return {r["doc_id"]: r["text"] or "" for r in docs.collect()}


def test_vectorised_xxh64_equals_the_library():
    data = bytes(random.Random(1).randrange(256) for _ in range(300))
    spans = [(a, a + n) for n in range(80) for a in (0, 3, 100)]
    starts, ends = np.array(spans).T
    assert xxh64(data, starts, ends).tolist() == [xxhash.xxh64_intdigest(data[a:b], 42) for a, b in spans]


def simple_simhash(text: str) -> int:
    words = text.encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [b" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_pairwise_comparison(docs, empty):
    prints = {i: simple_simhash(t) for i, t in texts_of(docs).items()}
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            group[a] = min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 2)
    got = simhash.near_duplicates(docs).collect()
    assert {r["doc_id"]: (int(r["fingerprint"], 16), r["component_id"]) for r in got} == {i: (prints[i], group[i]) for i in prints}
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == set(group.values())
    assert simhash.near_duplicates(empty).count() == 0


def test_groups_reach_over_chains_of_fingerprints():
    chain = [0]
    for step in range(9):
        chain.append(chain[-1] | 3 << 2 * step)
    far = [2**63 + 2**40 + 2**20 + 2**50]
    group = simhash.linked_groups(np.array(chain + far, np.uint64))
    assert len(set(group[:-1])) == 1 and group[-1] not in group[:-1]


def removed(units, window: int, counts: Counter) -> list[bool]:
    gone = [False] * len(units)
    for i in range(len(units) - window + 1):
        if counts[units[i:i + window]] > 1:
            gone[i:i + window] = [True] * window
    return gone


@pytest.mark.parametrize("hot", [2, 20_000])
def test_repeated_bytes_equal_brute_force(docs, empty, hot):
    texts, window = {i: t.encode() for i, t in texts_of(docs).items()}, 50
    counts = Counter(t[i:i + window] for t in texts.values() for i in range(len(t) - window + 1))
    for r in suffix_runs.remove_repeated_bytes(docs, window, hot=hot).collect():
        gone = removed(texts[r["doc_id"]], window, counts)
        assert r["kept"] == bytes(b for b, g in zip(texts[r["doc_id"]], gone) if not g)
        assert (r["n_bytes"], r["n_removed"]) == (len(gone), sum(gone))
        assert r["n_spans"] == sum(g and not before for g, before in zip(gone, [False, *gone]))
    assert suffix_runs.remove_repeated_bytes(empty, window).count() == 0


def test_merge_of_front_coded_runs_is_sorted():
    pick = random.Random(2)
    runs = [sorted(bytes(pick.choices(b"ab", k=pick.randrange(9))) for _ in range(n)) for n in (0, 1, 7, 30, 12)]
    merged = list(suffix_runs.merge_runs([suffix_runs.front_coded(r) for r in runs]))
    assert [m[1] for m in merged] == sorted(s for r in runs for s in r)
    assert all(runs[run][place] == text for _, text, run, place in merged)
    assert list(suffix_runs.merge_runs([])) == []


def test_repeated_words_equal_brute_force(docs, empty):
    texts, window = {i: tuple(t.encode().split()) for i, t in texts_of(docs).items()}, 12
    counts = Counter(t[i:i + window] for t in texts.values() for i in range(len(t) - window + 1))
    for r in word_paths.remove_repeated_words(docs, window).collect():
        gone = removed(texts[r["doc_id"]], window, counts)
        assert r["kept"].encode() == b" ".join(w for w, g in zip(texts[r["doc_id"]], gone) if not g)
        assert (r["n_words"], r["n_removed"]) == (len(gone), sum(gone))
    assert word_paths.remove_repeated_words(empty, window).count() == 0


def test_fingerprints_before_and_after_an_edit(docs, empty):
    texts = sorted(texts_of(docs).items())
    got = {r["doc_id"]: r for r in multiset_hash.edit_sensitivity(docs).collect()}
    for (i, own), (j, following) in zip(texts, texts[1:] + texts[:1]):
        half = len(own) // 2
        edited = own[:len(own) - half] + following[:half]
        assert (got[i]["n_chars"], got[i]["edited_sha256"]) == (len(own), hashlib.sha256(edited.encode()).hexdigest())
        assert (got[i]["fingerprint"] == got[i]["edited_fingerprint"]) == (sorted(filter(None, own.split("\n"))) == sorted(filter(None, edited.split("\n"))))
        assert 0 <= got[i]["near_edited"] <= 1 and (got[i]["near_next"] == 1) == (got[i]["fingerprint"] == got[j]["fingerprint"])
    assert multiset_hash.edit_sensitivity(empty).count() == 0


def test_rows_that_share_an_id_are_edited_each_by_its_own_half(spark):
    rows = spark.createDataFrame([(1, "abcdef"), (1, "xy"), (2, "0123456789")], "doc_id long, text string")
    edited = {hashlib.sha256(t.encode()).hexdigest() for t in ("abc012", "x0", "01234abcde", "01234xy", "01234abcdef")}
    assert {r["edited_sha256"] for r in multiset_hash.edit_sensitivity(rows).collect()} <= edited


def test_likeness_sees_the_unchanged_half_of_texts_without_sentences(spark):
    # Made-up texts: spaced words, and Chinese characters in a row, both without any sentence or line end.
    pick = random.Random(5)
    spaced = [" ".join(f"w{pick.randrange(5000)}" for _ in range(400)) for _ in range(2)]
    unspaced = ["".join(chr(0x4E00 + pick.randrange(5000)) for _ in range(n)) for n in (400, 40_000)]
    table = spark.createDataFrame(list(enumerate(spaced + unspaced)), "doc_id long, text string")
    got = {r["doc_id"]: r for r in multiset_hash.edit_sensitivity(table).collect()}
    assert all(0.3 < got[i]["near_edited"] < 0.7 and got[i]["near_next"] < 0.3 for i in (0, 2))


def test_vectors_add_and_subtract(spark):
    lines = [f"Line {i}. It says {i * i}!" for i in range(3000)]
    row = [("\n".join(lines), "\n".join(reversed(lines[:1000])), "\n".join(lines[1000:]))]
    v = spark.createDataFrame(row, "whole string, a string, b string").select(
        *[multiset_hash.vector(c).alias(c) for c in ("whole", "a", "b")])
    assert v.where((multiset_hash.plus("a", "b") == F.col("whole")) & (multiset_hash.minus("whole", "a") == F.col("b"))).count() == 1
    near = multiset_hash.with_likeness(v, "near", "whole", "a").first()["near"]
    assert 0.3 < near < 0.7  # half of what both have together


def test_token_files_round_trip(spark, docs, empty, workdir):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, start = Tokenizer.from_file(file), 0
    token_files.write_token_files(docs, f"{workdir}/t", file)
    got = {r["doc_id"]: r for r in token_files.read_token_index(spark, f"{workdir}/t").collect()}
    for i, text in sorted(texts_of(docs).items()):
        ids = tokenizer.encode(text, add_special_tokens=False).ids + [2]
        assert tuple(got[i]) == (i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert token_files.read_document(spark, f"{workdir}/t", i) == ids
    assert token_files.read_document(spark, f"{workdir}/t", 1) is None
    token_files.write_token_files(empty, f"{workdir}/none", file)
    assert token_files.read_token_index(spark, f"{workdir}/none").count() == 0


def test_special_tokens_are_encoded_as_written():
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encode = token_files.Encoder(file)
    for text in ("an <|endoftext|> token", "<|ENDOFTEXT|> is text", "a <|startoftext|>b <| c"):
        assert np.frombuffer(encode(text), "<u4").tolist() == encode.words.tokenizer.encode(text, add_special_tokens=False).ids + [2]


def test_schedule_keeps_within_a_block_of_the_targets():
    weights, n = {"a": 50_000, "b": 30_000, None: 19_990, "None": 7, "tiny": 3}, 200_000
    total = sum(weights.values())
    placed = mixing.schedule(weights, {k: w * n // total + 2 for k, w in weights.items()})
    assert sorted(s for at in placed.values() for s in at if s < n) == list(range(n))
    for key, at in placed.items():
        done = np.searchsorted(at, np.arange(n + 1))
        assert np.abs(done * total - np.arange(n + 1) * weights[key]).max() < total


def test_every_prefix_of_the_mix_is_within_a_block_of_the_targets(spark):
    weights = {"hot": 61_803, "b": 20_000, "c": 18_117, "rare": 80}
    source = F.expr("case when id % 500 = 0 then 'rare' when id % 5 = 1 then 'b' when id % 5 = 2 then 'c' else 'hot' end")
    docs = spark.range(60_000).select(F.col("id").alias("doc_id"), source.alias("source"))
    mixed = mixing.mix_sources(docs, weights, block_documents=8).orderBy("mix_slot", "mix_place").toPandas()
    assert mixed["doc_id"].nunique() == len(mixed) == 60_000
    kept, total = mixed[mixed["on_target"]], sum(weights.values())
    assert len(kept) > 40_000 and set(kept.groupby("mix_slot").size()) == {8}
    for name, weight in weights.items():
        done = (kept["source"] == name).cumsum().to_numpy()
        assert np.abs(done * total - np.arange(1, len(kept) + 1) * weight).max() < 8 * total


def test_mix_keeps_every_document(docs, empty):
    mixed = mixing.mix_sources(docs, block_documents=2)
    assert sorted(r["doc_id"] for r in mixed.collect()) == sorted(texts_of(docs))
    assert mixing.in_mixed_order(docs).columns == docs.columns
    assert mixing.mix_sources(empty).count() == 0


def test_benchmark_items_are_found_whole_only(spark, empty):
    pick = random.Random(6)

    def prose(n):
        return " ".join(f"word{pick.randrange(400)}" for _ in range(n))
    items = [f"{prose(12)}. {prose(15)}." for _ in range(40)]
    texts = [f"{prose(200)} {items[3].upper()} {prose(80)}", items[17], prose(500), items[5].split(". ")[0], None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    table = spark.createDataFrame([*enumerate(items), (98, None), (99, "")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontaminate.benchmark_leaks(docs, table).collect()}
    assert found == {(0, 3), (1, 17)}
    assert {r["doc_id"] for r in decontaminate.without_leaks(docs, table).collect()} == {2, 3, 4, 5}
    assert decontaminate.benchmark_leaks(docs, table.limit(0)).count() == decontaminate.benchmark_leaks(empty, table).count() == 0


def test_leaks_in_any_script_and_case_and_however_the_benchmark_is_split(spark):
    # Items and texts made up for the test.
    items = ["Какой город стоит на двух реках? Старый город Ольмень.", "哪座山最高？是北方的白云山。", "Which lamp burns at noon? The green lamp of Tarn.", "ostrich",
             " ".join(f"long{i}" for i in range(2000))]
    apart = " ".join(f"filler{i}" for i in range(1500))
    texts = ["Вот: КАКОЙ ГОРОД СТОИТ НА ДВУХ РЕКАХ? СТАРЫЙ ГОРОД ОЛЬМЕНЬ. И всё.", "他问：哪座山最高？是北方的白云山。谢谢。",
             f"Which lamp burns at noon? {apart} The green lamp of Tarn.", "which LAMP burns at noon? the green lamp of tarn", "an ostrich ran", "Ostrich!",
             "哪座城最老？是南方的城。"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = [sorted((*r[:2], *(round(x, 9) for x in r[2:])) for r in decontaminate.benchmark_leaks(docs, table, index_items=n).collect())
             for n in (50_000, 2, 1)]
    assert [(d, i) for d, i, *_ in found[0]] == [(0, 0), (1, 1), (3, 2), (5, 3)]
    assert found[0] == found[1] == found[2]
    assert decontaminate.benchmark_leaks(docs, table.where("item_id < 4")).count() == 4


def test_block_max_search_finds_all_that_score_enough():
    pick = random.Random(8)
    index = decontaminate.ItemIndex([(i, " ".join(f"t{pick.randrange(12)}" for _ in range(9))) for i in range(60)])
    for _ in range(50):
        query = pick.sample(list(index.postings), 12)
        scores = Counter()
        for term in query:
            for item, s in index.postings[term]:
                scores[item] += s
        found = index.search(query, 0.3)
        assert set(found) == {i for i, s in scores.items() if s >= 0.3} and all(abs(found[i] - scores[i]) < 1e-9 for i in found)


def test_number_signs_are_no_letters():
    assert language.trigrams("½ ² 7") is None and language.trigrams("½ ² é") is not None


def test_language_accuracy_on_texts_held_out(spark, sf001, docs, empty):
    rows = spark.read.parquet(f"{sf001}/documents.parquet")
    part = F.pmod(F.xxhash64("doc_id"), F.lit(4))
    model = language.train(rows.where(part != 0))
    held = rows.where(part == 0).select("doc_id", "lang").join(language.predict(rows, model), "doc_id")
    assert held.where("lang = lang_pred").count() >= 0.98 * held.count() > 0
    odd = {r["doc_id"]: r["lang_pred"] for r in language.predict(docs, model).collect()}
    assert [odd[i] for i in (0, 3, 6)] == ["und"] * 3
    assert language.predict(docs, language.train(empty)).where("lang_pred != 'und'").count() == 0
    assert {r["doc_id"] for r in language.in_known_language(docs, model).collect()} == {i for i, lang in odd.items() if lang != "und"}
    clashing = docs.withColumns({"lang_pred": F.lit(1), "_of": F.lit(2), "score": F.lit(3)})
    assert language.in_known_language(clashing, model).columns == clashing.columns


def test_toxicity_of_words_and_pairs(spark, docs, empty):
    # Made-up labels: "gruff" is toxic, and so are "red" and "fox" together, but neither alone.
    pick, rows = random.Random(3), []
    for i in range(2400):
        words = pick.choices([f"plain{k}" for k in range(50)], k=20)
        extra = [[], ["gruff"], ["red"], ["fox"], ["red", "fox"]][i % 5]
        rows.append((i, " ".join(words + extra), int(i % 5 in (1, 4))))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(table, table.where("doc_id < 1600"))
    found = toxicity.score(table.where("doc_id >= 1600"), model).join(table.select("doc_id", "toxic"), "doc_id")
    assert found.where("predicted = toxic").count() >= 0.97 * found.count()
    assert toxicity.score(docs, model).where("score between 0 and 1").count() == docs.count()
    assert toxicity.score(docs, toxicity.train(empty, empty.withColumn("toxic", F.lit(1)))).where("predicted = 1").count() == 0


def test_toxicity_of_words_that_matter_only_together(spark):
    # Made-up labels: toxic are texts with both words or neither, so that neither word tells anything by itself.
    pick, rows = random.Random(5), []
    for i in range(2400):
        words = pick.choices([f"plain{k}" for k in range(50)], k=20) + pick.choices([f"rare{k}" for k in range(5000)], k=10)
        one, other = pick.random() < 0.5, pick.random() < 0.5
        rows.append((i, " ".join(words + ["crimson"] * one + ["foxglove"] * other), int(one == other)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    found = toxicity.score(table.where("doc_id >= 1600"), toxicity.train(table, table.where("doc_id < 1600"))).join(table, "doc_id")
    assert found.where("predicted = toxic").count() >= 0.97 * found.count()


PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var a = "</p>";</script></head><body><nav><a href=x>Menu</a></nav>
<div class="post"><h2>On {0}</h2><p>First   of <b>two</b> &amp; {0}<p>Second.<div class="ad-box">Buy</div>{1}</div>
<div id="comments"><p>I disagree</p></div><form>Name</form><footer>End</footer>"""


def test_main_text_of_pages(spark):
    pages = [PAGE.format(i, "<ul><li>a<li>b</ul>" if i % 2 else "") for i in range(6)]
    rows = [*((i, "http://made-up.example/x", p) for i, p in enumerate(pages)), (7, None, None), (8, "http://b.example", ""),
            (9, "//c.example", "<main><p>x</main>tail")]
    got = {r["page_id"]: r["text"] for r in html_wrappers.extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    for i in range(6):
        assert got[i] == f"On {i}\nFirst of two & {i}\nSecond." + "\na\nb" * (i % 2)
    assert [got[i] for i in (7, 8, 9)] == ["", "", "x"]


ARTICLE = """<body><nav>Menu</nav>{open}<h1>On {0}</h1><p class="lead">About number {0}, which has a longer text than the line below.<section id="social-history"><p>Old {0} days</section>
<div class="share-prices" data-id="nav" title="hidden gems"><p>{0} cents</div><p>Read our terms before you cite.<div class="share-buttons">Post it</div>
<article class="comment"><p>First! {0}</article>{close}<article class="comment"><p>Second {0}</article><div hidden>x</div></body>"""


@pytest.mark.parametrize("open, close", [("<article class='post promo'>", "</article>"), ("<div class='story'>", "</div>")])
def test_main_text_keeps_sections_and_leaves_out_comments_and_template_lines(spark, open, close):
    # Made-up pages: one host of several pages with a common line, one of a single page, and one of versions of one article.
    rows = [(i, "http://many.example/a", ARTICLE.format(i, open=open, close=close)) for i in range(12)]
    rows.append((12, "http://one.example/a", ARTICLE.format(12, open=open, close=close)))
    body = "".join(f"<p>Paragraph {k} of the only article" for k in range(9))
    rows += [(13 + i, "http://versions.example/a", f"{open}{body}<p>Version {i}{close}") for i in range(12)]
    got = {r["page_id"]: r["text"] for r in html_wrappers.extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    for i in range(13):
        common = ["Read our terms before you cite."] * (i == 12)
        about = f"About number {i}, which has a longer text than the line below."
        assert got[i].split("\n") == [f"On {i}", about, f"Old {i} days", f"{i} cents", *common]
    assert all(len(got[i].split("\n")) == 10 for i in range(13, 25))


def test_wrapper_marks_optional_and_repeated_groups():
    a, b = (html_wrappers.skeleton(html_wrappers.read_page(p)) for p in ("<div><p>x<p>y</div><hr><aside>z</aside>", "<div><p>x</div>"))
    assert html_wrappers.aligned(a, b).pattern() == "(<page>(<div>(<p>#text</p>)+</div>)(<aside>#text</aside>)?</page>)"
