"""The corpus pipeline on small stored tables: every stage keeps the documents' columns."""

from __future__ import annotations

import corpus_pipeline


def test_run(spark, odd_dir):
    packed = corpus_pipeline.run(spark, odd_dir)
    documents = spark.read.parquet(f"{odd_dir}/documents.parquet").count()
    assert 0.5 * documents < packed.select("doc_id").distinct().count() < documents
    assert packed.where("size(ids) != length OR length != power(2, bucket)").count() == 0
    assert all("/bucket=" in f for f in packed.inputFiles())
