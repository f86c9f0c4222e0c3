"""Fingerprints estimate the similarity of word shingles; the next document is found across ranges."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
from pyspark.sql import functions as F

from invoflow.llm import fingerprints
from invoflow.llm.fingerprints import edited_fingerprints, likeness, packed_minima


def shingles(text):
    words = text.split() or [""]
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}


def test_likeness_estimates_jaccard_similarity(spark):
    rng = random.Random(4)
    pairs = []
    for n in (3, 6, 12, 40, 400, 3000):
        for changed in (0, 1, n // 10, n // 3, n):
            a = [str(rng.randrange(10**6)) for _ in range(n)]
            b = [str(rng.randrange(10**6)) if i < changed else w for i, w in enumerate(a)]
            pairs.append((" ".join(a), " ".join(b)))
    rows = spark.createDataFrame(pairs, "a string, b string")
    rows = rows.select("a", "b", packed_minima(F.col("a")).alias("x"), packed_minima(F.col("b")).alias("y"))
    errors = []
    for r in rows.select("a", "b", likeness(F.col("x"), F.col("y")).alias("near")).collect():
        a, b = shingles(r["a"]), shingles(r["b"])
        errors.append(r["near"] - len(a & b) / len(a | b))
        assert r["a"] != r["b"] or r["near"] == 1
    # Short texts fill few bins, so their estimates vary more.
    assert sum(map(abs, errors)) / len(errors) < 0.05 and max(map(abs, errors)) < 0.35


@pytest.mark.parametrize("documents", [1, 3, 4000])
def test_edited_text_takes_the_next_documents_start(spark, monkeypatch, documents):
    monkeypatch.setattr(fingerprints, "RANGE_DOCUMENTS", documents)
    texts = {i * 7 - 20: f"{'ä🎉b c'[i % 4 :]} {i} " * (i % 9) for i in range(250)} | {5000: None, 5001: "é" * 11}
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, packed string")
    got = {r["doc_id"]: r for r in edited_fingerprints(docs.repartition(4)).collect()}
    order = sorted(texts)
    for doc_id, following in zip(order, order[1:] + order[:1]):
        text, other = texts[doc_id] or "", texts[following] or ""
        cut = len(text) // 4
        edited = text[: len(text) - cut] + other[:cut]
        assert got[doc_id]["n_chars"] == len(text)
        assert got[doc_id]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= got[doc_id]["near_next"] <= 1 and 0 <= got[doc_id]["near_edited"] <= 1
    assert len(got) == len(texts)


def test_repeated_and_null_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "b"), (1, None)], "doc_id long, text string")
    assert edited_fingerprints(docs).count() == 4
    assert edited_fingerprints(docs.limit(0)).count() == 0
    base = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    rows = fingerprints.document_fingerprints_job(spark, base)
    assert rows.count() == spark.read.parquet(f"{base}/documents.parquet").count()


def test_runs_without_python_functions(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    plan = fingerprints.document_fingerprints_job(spark, base)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
