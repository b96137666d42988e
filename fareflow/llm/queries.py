"""The text operators applied to the tables of a data folder, with the
parameters that production runs use."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.llm import (decontaminate, html_wrappers, infilling, language, mixing, multiset_hash, personal_data, simhash,
                          suffix_runs, token_files, toxicity, vector_codes, word_paths)
from fareflow.llm.common import read_documents
from fareflow.session import scratch_dir
from fareflow.sources.tables import table_path

TOKENIZER = "word_bpe_49k.json"


def tokenizer_file() -> str:
    """The tokenizer used for training data, in the folder ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def fold(parts: int) -> Column:
    """A fixed part number of each document, from its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_documents(spark, data_dir))


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files; position, length and checksum of each as read back."""
    path = scratch_dir(spark, "tokens")
    token_files.write_token_files(read_documents(spark, data_dir), path, tokenizer_file())
    return token_files.read_token_index(spark, path)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a fifth is never learned from."""
    docs = read_documents(spark, data_dir)
    found = language.predict(docs, language.train(docs.where(fold(5) != 0)))
    return found.select("doc_id", (fold(5) == 0).alias("held_out"), "lang_pred", "score")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in the mix of sources."""
    return mixing.mix_sources(read_documents(spark, data_dir).select("doc_id", "source"))


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents."""
    return decontaminate.benchmark_leaks(read_documents(spark, data_dir), spark.read.parquet(table_path(data_dir, "benchmark")))


def fingerprint_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents before and after an edit."""
    return multiset_hash.edit_sensitivity(read_documents(spark, data_dir))


def without_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once repeated 200-byte strings are removed, as lengths and a digest."""
    found = suffix_runs.remove_repeated_bytes(read_documents(spark, data_dir))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    found = html_wrappers.extract_main_text(spark.read.parquet(table_path(data_dir, "pages")))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; a quarter of the labels is never learned from."""
    docs = read_documents(spark, data_dir)
    labels = spark.read.parquet(table_path(data_dir, "labels")).select("doc_id", "toxic")
    found = toxicity.score(docs, toxicity.train(docs, labels.where(fold(4) != 2)))
    return found.select("doc_id", (fold(4) == 2).alias("held_out"), "score", "predicted")


def without_repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once repeated sequences of 35 words are removed, as lengths and a digest."""
    found = word_paths.remove_repeated_words(read_documents(spark, data_dir))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: how many of each kind, and where."""
    found = personal_data.personal_data(read_documents(spark, data_dir))
    kinds = F.array(*[F.lit(kind) for kind in personal_data.KINDS])
    base = F.filter("spans", lambda s: s["kind"] < personal_data.KINDS.index("term"))

    def places(spans: Column) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", kinds[s["kind"]], s["start"], s["end"])))

    def number(kind: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id", *[number(i).alias(f"n_{kind}") for i, kind in enumerate(personal_data.KINDS)],
        F.sha2(places(base).cast("binary"), 256).alias("base_sha256"), places(F.col("spans")).alias("spans"))


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Short code of every embedding, and how far it is from the original."""
    return vector_codes.compress(spark.read.parquet(table_path(data_dir, "embeddings")))


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as an example for filling in the middle: its parts, and digests of the example and of the text restored from it."""
    made = infilling.fill_in_middle(read_documents(spark, data_dir))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
        F.sha2(infilling.restored().cast("binary"), 256).alias("restored_sha256"))
