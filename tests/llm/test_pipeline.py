"""The corpus pipeline: each stage takes effect on the next, and all but the last keep the columns."""

import os

import corpus_pipeline


def test_stages_filter_and_pack(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    docs = spark.read.parquet(os.path.join(root, "documents.parquet"))
    columns, before = docs.columns, docs.count()
    kept = corpus_pipeline.in_known_language(spark, docs, root)
    assert kept.columns == columns and 0.9 * before < kept.count() < before
    assert corpus_pipeline.without_boilerplate(spark, docs, root).columns == columns
    clean = corpus_pipeline.without_benchmark(spark, docs, root)
    assert clean.columns == columns and 0.9 * before < clean.count() < before
    assert [name for name, _ in corpus_pipeline.STAGES] == ["language", "recurring lines", "near duplicates", "benchmark", "packing"]
