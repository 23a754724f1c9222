"""The corpus pipeline over a small stored sample and a copy with nulls and repeated rows."""

import pytest

import corpus_pipeline
from conftest import data_folder


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_stages_keep_the_documents_columns(spark, name):
    folder = data_folder(name)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = docs.columns
    for title, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.stored(stage(spark, docs, folder), "test_stage")
        assert kept.columns == columns, title
        assert 0 < kept.count() <= 1.2 * docs.count(), title
        docs = kept
    packed = corpus_pipeline.packed(spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
