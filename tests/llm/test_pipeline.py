import pytest

import corpus_pipeline
from skein.llm import packing


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stages_take_odd_rows_and_return_documents(spark, documents, name, stage):
    """Nulls in every column, repeats and clashing names neither stop a stage nor change the rows it keeps."""
    kept = stage(spark, documents, "")
    assert kept.columns == documents.columns
    assert {repr(r) for r in kept.collect()} <= {repr(r) for r in documents.collect()}
    assert stage(spark, documents.limit(0), "").count() == 0


def test_the_whole_pipeline_packs_what_the_stages_kept(spark, sf0001):
    packed = corpus_pipeline.run(spark, sf0001)
    known = spark.read.parquet(f"{sf0001}/documents.parquet")
    assert packed.count() > 0 and packed.join(known, "doc_id", "left_anti").count() == 0
    assert all(len(row["ids"]) <= 2048 for row in packing.sequences(packed).collect())
