"""The stages one after the other."""

import os

import corpus_pipeline


def test_every_stage_passes_documents_on(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.stored(stage(spark, docs, sf001), name)
        assert kept.columns == columns and 0 < kept.count() <= docs.count(), name
        docs = kept
    weights = corpus_pipeline.STAGES[-1][1](spark, docs, sf001)
    assert weights.count() == docs.count()


def test_odd_documents_pass_every_stage(spark, sf001):
    """Null and empty texts, repeated rows, and columns with names that the stages use themselves."""
    text = "this is a document of some words " * 20
    rows = [(1, text, "en", 5, "a", 0.5), (1, text, "en", 5, "a", 0.5), (2, None, None, None, None, None), (3, "", "de", 0, "b", 1.0)]
    rows += [(4, text + "more", None, 6, "c", 2.0)]
    schema = "doc_id bigint, text string, lang string, removed_lines int, `group` string, posteriors double"
    for docs in (spark.createDataFrame(rows, schema), spark.createDataFrame([], schema)):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            kept = corpus_pipeline.stored(stage(spark, docs, sf001), name)
            assert kept.columns == docs.columns, name
            docs = kept
        assert corpus_pipeline.STAGES[-1][1](spark, docs, sf001).count() == docs.count()
