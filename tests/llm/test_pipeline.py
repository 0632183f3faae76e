"""The five stages on the smallest sample tables."""

import os

import corpus_pipeline
from vitalframe.llm.queries import table


def test_stages_keep_the_columns_and_take_effect(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = table(spark, folder, "documents")
    left = corpus_pipeline.run(spark, folder)
    assert left.columns == [*docs.columns, "token_ids"]
    assert 0 < left.count() < docs.count()
    assert left.where("size(token_ids) = 0 or n_chars != length(text)").count() == 0
