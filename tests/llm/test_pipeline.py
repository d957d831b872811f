"""The whole way from documents to training sequences."""

import corpus_pipeline


def test_stages_keep_the_columns_and_what_the_last_one_kept(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = corpus_pipeline.stored(stage(spark, kept, small_dir), "stage")
        assert left.schema == docs.schema, name
        assert 0 < left.count() < kept.count()
        assert left.join(kept, "doc_id", "left_anti").isEmpty()
        kept = left
    packed = corpus_pipeline.STAGES[-1][1](spark, kept, small_dir)
    assert packed.select("doc_id").distinct().count() == kept.count()
    assert corpus_pipeline.run(spark, small_dir).count() == packed.count()
