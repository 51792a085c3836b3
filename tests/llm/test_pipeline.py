"""The stages in a row on the small tables and on odd rows."""

import os
from collections import Counter

import pytest

import corpus_pipeline


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_stages(spark, data_root, scratch, scale):
    folder = os.path.join(data_root, scale)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before = docs.count()
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES):
        out = stage(spark, docs, folder)
        if i < len(corpus_pipeline.STAGES) - 1:
            assert out.columns == docs.columns, name
            assert [f.dataType for f in out.schema] == [f.dataType for f in docs.schema]
        out.write.parquet(f"{scratch}/{i}")
        docs = spark.read.parquet(f"{scratch}/{i}")
        assert before * 0.5 < docs.count() <= (3 if name == "mixing" else 1) * before, name
    assert max(Counter(r[0] for r in docs.select("doc_id").collect()).values()) <= 3


def test_no_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    none = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, folder).count() == 0
