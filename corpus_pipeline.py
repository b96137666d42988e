"""From raw documents to training tokens: keep documents in a known language,
one of each group of near duplicates and none that holds a benchmark item,
mix the sources, and write token files.

Each stage takes ``(spark, docs, data_dir)``, where ``docs`` is what the
stage before it kept, and returns a DataFrame; all but the last return the
columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.llm import decontaminate, language, mixing, simhash, token_files
from fareflow.llm.common import read_documents, staged
from fareflow.llm.queries import fold, tokenizer_file
from fareflow.session import scratch_dir
from fareflow.sources.tables import table_path


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Reject documents that are in no language; set ``lang`` to the predicted one."""
    return language.in_known_language(docs, language.train(docs.where(fold(5) != 0)))


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the smallest id of each group of near duplicates."""
    return simhash.keep_one_of_each(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark table."""
    return decontaminate.without_leaks(docs, spark.read.parquet(table_path(data_dir, "benchmark")))


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put the documents in the order that mixes their sources."""
    return mixing.in_mixed_order(docs)


def tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write token files in the order of the stored mix; the index of the documents in them."""
    path = scratch_dir(spark, "corpus-tokens")
    part = F.regexp_extract(F.col("_metadata.file_name"), r"part-(\d+)", 1).cast("long")
    token_files.write_token_files(docs, path, tokenizer_file(), order=(part, F.col("_metadata.row_index")))
    return token_files.read_token_index(spark, path)


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_near_duplicates),
    ("decontamination", without_benchmark),
    ("mixing", mixed_sources),
    ("tokens", tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder, each from the
    stored result of the one before."""
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, data_dir), f"corpus-{name}")
    return STAGES[-1][1](spark, docs, data_dir)
