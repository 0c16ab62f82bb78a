"""The corpus pipeline, stage by stage, on the smallest tables."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_the_columns_of_documents(spark, sf001, tmp_path):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    columns, counts = docs.dtypes, [docs.count()]
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, sf001).write.parquet(path := str(tmp_path / str(number)))
        docs = spark.read.parquet(path)
        assert docs.dtypes == columns
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] > 0.5 * counts[0]
    assert corpus_pipeline.mix_to_weights(spark, docs, sf001).count() > 0
