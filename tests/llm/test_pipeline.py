"""The pipeline from documents to packed sequences, on whole small tables."""

import pytest

import corpus_pipeline


@pytest.mark.parametrize("folder", ["sf0_001", "odd"])
def test_stages_keep_the_columns_and_shrink_the_documents(spark, request, folder):
    folder = request.getfixturevalue(folder)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:3]:
        left = corpus_pipeline.saved(stage(spark, docs, folder), "test")
        assert left.columns == columns, name
        assert 0.6 * docs.count() < left.count() <= docs.count(), name
        docs = left
    assert corpus_pipeline.run(spark, folder).groupBy("sequence_id").sum("length").agg({"sum(length)": "max"}).first()[0] <= 1024
