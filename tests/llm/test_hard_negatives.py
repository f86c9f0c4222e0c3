"""Mined negatives equal those found by scoring every pair."""

from __future__ import annotations

import os

import numpy as np
import pytest

from invoflow.llm import hard_negatives as mining


def every_pair(rows, anchors, positives, negatives, lowest, highest):
    out = []
    for a, label, vector in anchors:
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, l) for i, l, v in rows if len(v) == len(vector))
        for s, p, _ in [r for r in scored if r[2] == label and r[1] != a][:positives]:
            fitting = [r for r in scored if r[2] != label and lowest * -s <= -100 * r[0] <= highest * -s][:negatives]
            out += [(a, p, rank, n, -s, -t) for rank, (t, n, _) in enumerate(fitting, 1)]
    return sorted(out)


@pytest.mark.parametrize("scale", [2, 300, 10**7])
def test_mining_equals_scoring_every_pair(spark, monkeypatch, scale):
    monkeypatch.setattr(mining, "ANCHOR_BLOCK", 11)
    rng = np.random.default_rng(scale)
    rows = [(i, int(rng.integers(3)), (rng.normal(size=13) * scale).astype(int).tolist()) for i in range(300)]
    rows += [(i, 1, rows[0][2]) for i in range(300, 320)] + [(400, 1, [3, 4]), (401, 1, [3, 4]), (402, 2, [2, 2]), (403, 1, [])]
    extra = [(404, None, [1, 2]), (None, 1, [1, 2]), (405, 1, None)]
    df = spark.createDataFrame(rows + extra, "vec_id long, label int, vector array<long>").selectExpr("*", "1 AS slot").repartition(3)
    got = mining.hard_negatives(df, df.where("vec_id % 20 = 0"), 4, 2, 30, 90)
    assert sorted(map(tuple, got.collect())) == every_pair(rows, [r for r in rows if r[0] % 20 == 0 and r[2]], 4, 2, 30, 90)


def test_tables_and_planes_give_exact_products():
    rng = np.random.default_rng(1)
    for most in (1, 100, 2**20, 2**28):
        a, b = rng.integers(-most, most + 1, (7, 21)), rng.integers(-most, most + 1, (50, 21))
        assert (mining.scores(mining.subset_sums(a), mining.bit_planes(b)) == b @ a.T).all()


def test_odd_embeddings_and_no_rows(spark):
    rows = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "odd", "embeddings.parquet"))
    rows = rows.select("vec_id", "label", mining.in_steps("embedding", 256).alias("vector"))
    assert mining.hard_negatives(rows, rows.where("vec_id % 50 = 0")).count() > 0
    assert mining.hard_negatives(rows.where("false"), rows.where("false")).count() == 0
    assert mining.hard_negatives(rows.where("false"), rows.where("vec_id % 50 = 0")).count() == 0
