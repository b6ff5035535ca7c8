import pytest


def test_stages_run_in_turn_and_keep_the_columns(spark, data):
    pipeline = pytest.importorskip("corpus_pipeline")
    docs = before = pipeline.read(spark, data, "documents")
    for name, stage in pipeline.STAGES:
        docs = pipeline.written(stage(spark, docs, data))
        assert docs.count() > 0, name
        assert name == "packing" or docs.schema == before.schema
    assert pipeline.run(spark, data).count() == docs.count()
