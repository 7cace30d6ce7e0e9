"""The corpus pipeline on a small extract, stage by stage."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_columns_and_take_effect(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    docs = spark.read.parquet(folder + "/documents.parquet")
    ids = {r[0] for r in docs.select("doc_id").collect()}
    counts = [len(ids)]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder).checkpoint()
        assert kept.schema.names == docs.schema.names, name
        assert {r[0] for r in kept.select("doc_id").collect()} <= ids
        counts.append(kept.count())
        docs = kept
    assert counts[0] > counts[1] > counts[2] == counts[3]
    rows = corpus_pipeline.STAGES[-1][1](spark, docs, folder).collect()
    assert len(rows) == counts[-1]


def test_run_stores_the_result(spark, data_dir):
    assert corpus_pipeline.run(spark, str(data_dir / "sf0.001")).count() > 0
