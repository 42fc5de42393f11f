"""The stages one after the other, on small odd rows and on none."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.rows import SCHEMA, documents
from tidemark.llm.workspace import stored


def test_stages(spark):
    docs, left = spark.createDataFrame(documents(), SCHEMA), []
    for name, stage in corpus_pipeline.STAGES:
        columns, docs = docs.columns, stored(stage(spark, docs, ""), "stage")
        if name != "packing":
            assert docs.columns == columns
            left.append(sorted(r.doc_id for r in docs.select("doc_id").collect()))
    assert not {40, 41, 42, 43} & {*left[0]}
    assert left[1] == [10, 11, 20, 30, 50, 51, 52, 53, 54, 60]
    assert left[2] == [10, 20, 30, 50, 51, 52, 53, 54, 60]
    assert docs.count() > 0


def test_no_rows(spark):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, ""), "stage")
        assert docs.count() == 0
