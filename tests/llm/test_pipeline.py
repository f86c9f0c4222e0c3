"""The corpus pipeline: each stage keeps the columns and drops only what it should."""

from __future__ import annotations

import os

import corpus_pipeline
from invoflow.llm.texts import stored


def test_stages_filter_and_pack_everything_left(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{base}/documents.parquet")
    labels = spark.read.parquet(f"{base}/labels.parquet").toPandas().set_index("doc_id")
    kept = [docs.toPandas()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, base))
        kept.append(docs.toPandas())
        assert list(kept[-1].columns) == list(kept[0].columns)
        assert 0.5 * len(kept[-2]) < len(kept[-1]) < len(kept[-2]), name
    good = labels[(labels["quality"] == 1) & (labels["toxic"] == 0)]
    assert good.index.isin(kept[2]["doc_id"]).mean() > 0.95
    poor = labels[labels["quality"] == 0]
    assert poor.index.isin(kept[2]["doc_id"]).mean() < 0.05
    places = corpus_pipeline.STAGES[-1][1](spark, docs, base).toPandas()
    assert set(places["doc_id"]) == set(kept[-1]["doc_id"])


def test_run_on_odd_tables(spark):
    places = corpus_pipeline.run(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"))
    assert places.groupBy("sequence_id").sum("length").toPandas()["sum(length)"].max() <= 4096
