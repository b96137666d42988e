"""The corpus pipeline stage by stage, on a table with nulls and repeated rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fareflow.llm.common import read_documents, staged


@pytest.fixture(scope="module")
def odd_documents(spark, odd_dir):
    """The odd documents once more with columns that stages also use names of."""
    docs = read_documents(spark, odd_dir)
    return docs.withColumns({"lang_pred": F.lit("x"), "mix_place": F.lit(1), "component_id": F.lit(None).cast("long"), "item_id": F.lit("y")})


def test_each_stage_keeps_the_columns_and_adds_no_rows(spark, odd_dir, odd_documents):
    docs = staged(odd_documents, "test-documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = staged(stage(spark, docs, odd_dir), f"test-{name}")
        assert kept.columns == docs.columns, name
        lost = docs.count() - kept.count()
        assert lost >= 0 and kept.select("doc_id").exceptAll(docs.select("doc_id")).isEmpty(), name
        assert (lost == 0) == (name == "mixing"), name
        docs = kept

    # The token files hold the documents in the order in which the mix was stored.
    place = F.struct(F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).cast("int"), "_metadata.row_index")
    stored = [r[0] for r in docs.select("doc_id", place.alias("place")).orderBy("place").collect()]
    name, stage = corpus_pipeline.STAGES[-1]
    index = stage(spark, docs, odd_dir).orderBy("start").collect()
    assert [r["doc_id"] for r in index] == stored
    assert index[0]["start"] == 0 and all(a["start"] + a["n_tokens"] == b["start"] for a, b in zip(index, index[1:]))


def test_every_stage_takes_an_empty_table(spark, odd_dir, odd_documents):
    none = odd_documents.where(F.lit(False))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, none, odd_dir).count() == 0, name
    assert corpus_pipeline.STAGES[-1][1](spark, staged(none, "test-none"), odd_dir).count() == 0
