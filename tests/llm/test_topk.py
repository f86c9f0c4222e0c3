"""Exact search equals scoring every pair."""

from __future__ import annotations

import os

import numpy as np
import pytest

from invoflow.llm import topk


def brute_force(rows, queries, k):
    out = []
    for query_id, query in queries:
        scores = [(-sum(a * b for a, b in zip(query, v)), i) for i, v in rows if i != query_id and len(v) == len(query)]
        out += [(query_id, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("scale", [3, 500, 10**8])
def test_search_equals_scoring_every_pair(spark, monkeypatch, scale):
    monkeypatch.setattr(topk, "QUERY_BLOCK", 7)
    monkeypatch.setattr(topk, "FIRST_SHARD", 16)
    monkeypatch.setattr(topk, "SHARD", 50)
    rng = np.random.default_rng(scale)
    rows = [(i, (rng.normal(size=20) * scale).astype(int).tolist()) for i in range(400)]
    rows += [(i, rows[0][1]) for i in range(400, 430)] + [(500, [1, 2]), (501, [0, 3]), (502, [])]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>").repartition(3)
    asked = [r for r in rows if r[0] % 25 == 0 or r[0] == 501]
    got = topk.top_k(vectors, vectors.where("vec_id % 25 = 0 OR vec_id = 501"), 5)
    assert sorted(map(tuple, got.collect())) == brute_force(rows, asked, 5)


def test_embeddings_with_odd_rows(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    rows = {r[0]: r[1] for r in spark.read.parquet(f"{base}/embeddings.parquet").collect()}
    whole = [(i, np.floor(np.array(v, dtype=np.float64) * 1024).astype(int).tolist()) for i, v in rows.items()]
    want = brute_force(whole, [r for r in whole if r[0] % 100 == 0], 10)
    assert sorted(map(tuple, topk.nearest_vectors_job(spark, base).collect())) == want
    assert topk.nearest_vectors_job(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd")).count() > 0


def test_no_vectors(spark):
    none = spark.createDataFrame([], "vec_id long, vector array<long>")
    assert topk.top_k(none, none).count() == 0
