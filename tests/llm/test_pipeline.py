"""The stages in a row, on real and on odd documents."""

import pytest

import corpus_pipeline


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_stages_keep_columns_and_narrow_down(spark, data_root, size):
    folder = f"{data_root}/{size}"
    docs = before = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.store(stage(spark, docs, folder), "stage")
        assert docs.dtypes == before.dtypes, name
        assert 0 < docs.count() <= before.count() * 3
    pieces = corpus_pipeline.best_fit_packing(spark, docs, folder)
    assert pieces.where("piece = 0").count() == docs.count()


def test_run_packs_everything(spark, data_root):
    packed = corpus_pipeline.run(spark, f"{data_root}/sf0.001")
    assert packed.where("offset = 0").count() == packed.select("sequence_id").distinct().count() > 0
