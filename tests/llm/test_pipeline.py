"""The pipeline's stages one after the other, over odd rows."""

from __future__ import annotations

import pytest

import corpus_pipeline


def test_stages(spark, odd_dir, scratch):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    columns, rows = docs.columns, [docs.count()]
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        found = stage(spark, docs, odd_dir)
        found.write.parquet(f"{scratch}/{number}")
        docs = spark.read.parquet(f"{scratch}/{number}")
        rows.append(docs.count())
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == columns, name
    assert rows[0] > rows[1] > rows[2] >= rows[3]
    assert rows[4] == rows[5]
    assert docs.where("octet_length(ids) = 0").count() == 0


def test_run(spark, sf0001):
    assert corpus_pipeline.run(spark, sf0001).columns == ["doc_id", "ids", "decoded"]


def test_documents_without_labels_are_an_error(spark):
    docs = spark.createDataFrame([(1, "some text", None, "a", 9)], "doc_id bigint, text string, lang string, source string, n_chars int")
    with pytest.raises(ValueError, match="no language"):
        corpus_pipeline.identify_language(spark, docs, "")
