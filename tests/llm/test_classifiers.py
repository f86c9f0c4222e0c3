"""Toxicity and quality: held-out accuracy on small invented corpora, and odd rows."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from invoflow.llm import language, quality, toxicity
from invoflow.llm.learning import Words, hashed_ngrams, labelled_texts, sampled_by_class

SYLLABLES = ["ba", "ko", "ri", "tel", "mun", "sa", "do", "ver", "lin", "pa"]


def prose(rng, n):
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n))


def insulted(text, words, rng):
    """Made-up insults put into made-up prose for the test."""
    parts = text.split()
    for word in words:
        parts.insert(rng.randrange(len(parts) + 1), word)
    return " ".join(parts)


def test_unseen_spellings_in_long_texts_are_found():
    rng = random.Random(1)
    texts, labels = [], []
    for i in range(300):
        text, toxic = prose(rng, rng.randint(5, 300)), i % 3 == 0
        texts.append(insulted(text, rng.choices(["zwurgful", "quoxhead"], k=2), rng) if toxic else text)
        labels.append(int(toxic))
    model = toxicity.train(texts, np.array(labels))
    clean = [prose(rng, n) for n in (3, 40, 2000)]
    toxic = [insulted(t, [w], rng) for t in clean for w in ("zwurgfull", "Quoxheads,")]
    assert (model.score(pa.array(toxic)) >= 0.5).all()
    assert (model.score(pa.array([*clean, "", None])) < 0.5).all()


def test_memory_of_training_is_given_back(spark, monkeypatch):
    steps = []
    train = toxicity.train
    monkeypatch.setattr(toxicity, "train", lambda *a: steps.append("train") or train(*a))
    monkeypatch.setattr(toxicity, "give_back_memory", lambda: steps.append("give back"), raising=False)
    docs = spark.createDataFrame([(1, "a fine day"), (2, "zwurgful quoxhead")], "doc_id long, text string")
    toxicity.fit_toxicity(docs, spark.createDataFrame([(1, 0), (2, 1)], "doc_id long, toxic int"))
    assert steps == ["train", "give back"]


def test_passages_match_a_plain_search():
    rng = np.random.default_rng(3)
    sizes = [0, 1, 2, 3, 4, 50, 0]
    values, starts = rng.normal(size=sum(sizes)), np.concatenate([[0], np.cumsum(sizes)])
    best, where = toxicity.best_passages(values, starts)
    for i, (a, b) in enumerate(zip(starts[:-1], starts[1:])):
        options = [values[j : min(b, j + toxicity.PASSAGE)].sum() for j in range(a, max(a + 1, b - toxicity.PASSAGE + 1))]
        assert best[i] == pytest.approx(max(options) if b > a else 0)
        assert where[i] == a + int(np.argmax(options))


def test_passages_of_a_block_are_those_of_each_document(monkeypatch):
    monkeypatch.setattr(toxicity, "DOCUMENT_BLOCK", 2)
    words = Words(pa.array(["a b c d e a b", "", "e d", "c", "b a c a d e b a"]))
    per_word = np.random.default_rng(4).normal(size=len(words.distinct))
    _, want = toxicity.best_passages(per_word[words.codes], words.starts)
    assert toxicity.toxic_passages(per_word, words).tolist() == want.tolist()


def test_ngrams_depend_only_on_the_word():
    grams, starts = hashed_ngrams(["ab", "", "héllo", "ab"], 3, 6, 1 << 18)
    runs = [grams[a:b].tolist() for a, b in zip(starts[:-1], starts[1:])]
    assert runs[0] == runs[3] == hashed_ngrams(["ab"], 3, 6, 1 << 18)[0].tolist()
    assert [len(r) for r in runs] == [3, 0, 5 + 4 + 3 + 2, 3]


def test_ranking_separates_prose_from_junk():
    rng = random.Random(2)
    good = [prose(rng, rng.randint(20, 200)).capitalize() + "." for _ in range(200)]
    junk = [" | ".join(prose(rng, 60).split()) if i % 2 else (prose(rng, 1) + " ") * 50 for i in range(60)]
    labels = np.array([1] * 150 + [0] * 40)
    model = quality.train(good[:150] + junk[:40], labels, 0.8)
    assert (model.score(pa.array(good[150:])) >= quality.GOOD).all()
    assert (model.score(pa.array(junk[40:])) < quality.GOOD).all()


def test_quality_is_learned_from_every_labelled_document(spark):
    texts = ["Plain words here. " * (i % 7 + 1) if i % 5 else f"{i}|" * (i % 11 + 1) for i in range(9000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = quality.fit_quality(docs, docs.selectExpr("doc_id", "cast(doc_id % 5 > 0 AS int) AS quality"))
    np.testing.assert_allclose(model.mean, np.mean([quality.text_statistics(t) for t in texts], axis=0), rtol=1e-9)
    assert ((model.score(pa.array(texts)) >= quality.GOOD) == (np.arange(9000) % 5 > 0)).all()


def test_weights_move_as_all_pairs_ask():
    rng = np.random.default_rng(5)
    rows, good = rng.normal(size=(60, 3)), np.arange(60) % 3 // 2
    model = quality.QualityModel(np.zeros(3), np.ones(3), np.array([0.5, -1.0, 0.2]))
    differences = (rows[good == 1][:, None] - rows[good == 0]).reshape(-1, 3)
    want = (1 / (1 + np.exp(differences @ model.weights))) @ differences / len(differences) - quality.DECAY * model.weights
    groups, sums = quality.by_score(model, quality.LEARNING_PARTS)(rows, good)
    np.testing.assert_allclose(quality.uphill(model.weights, groups, sums), want, atol=0.01)


def test_samples_are_bounded_and_one_row_per_document(spark):
    labels = spark.range(4000).selectExpr("id AS doc_id", "cast(id % 10 = 0 AS int) AS toxic")
    sizes = {r[0]: r[1] for r in sampled_by_class(labels, "toxic", 400).groupBy("toxic").count().collect()}
    assert sizes[1] == 400 and 300 < sizes[0] < 500
    docs = spark.createDataFrame([(1, "a"), (1, "b"), (2, None), (None, "c"), (3, "d")], "doc_id long, text string")
    marks = spark.createDataFrame([(1, 0), (1, 1), (2, 0), (None, 1), (3, None)], "doc_id long, toxic int")
    assert sorted(map(tuple, labelled_texts(docs, marks, "toxic", 9).collect())) == [(1, "b", 1), (2, "", 0)]


def held_out(doc_id, parts, part):
    return zlib.crc32(str(doc_id).encode()) % parts == part


@pytest.mark.parametrize("job,parts,part,table,label,other", [
    (toxicity.toxicity_scores_job, 5, 0, "labels", "toxic", "1 - toxic"),
    (quality.quality_scores_job, 5, 0, "labels", "quality", "1 - quality"),
    (language.document_languages_job, 4, 2, "documents", "lang", "'made up'"),
])
def test_labels_of_held_out_documents_are_not_learned(spark, scratch, job, parts, part, table, label, other):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    for name in ("documents", "labels"):
        rows = spark.read.parquet(f"{base}/{name}.parquet")
        if name == table:
            rows = rows.selectExpr("*", f"if(crc32(string(doc_id)) % {parts} = {part}, {other}, {label}) AS _new").drop(label)
            rows = rows.withColumnRenamed("_new", label)
        rows.coalesce(1).write.parquet(f"{scratch}/{name}.parquet")
    before, after = ({r["doc_id"]: r.asDict() for r in job(spark, folder).collect()} for folder in (base, scratch))
    assert before == after
    assert all(r["held_out"] == held_out(doc_id, parts, part) for doc_id, r in before.items())
    assert len({r["held_out"] for r in before.values()}) == 2


@pytest.mark.parametrize("job", [toxicity.toxicity_scores_job, quality.quality_scores_job])
@pytest.mark.parametrize("tables", ["odd", "sf0.001"])
def test_every_document_is_scored(spark, job, tables):
    base = os.path.join(os.environ["TEST_DATA_DIR"], tables)
    rows = job(spark, base).toPandas()
    assert len(rows) == spark.read.parquet(f"{base}/documents.parquet").count()
    assert rows["score"].between(0, 1).all()
    assert set(rows["predicted"]) <= {0, 1}


def test_without_documents_or_labels(spark):
    docs = spark.createDataFrame([(1, None, 3.0)], "doc_id long, text string, score double")
    none = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    for fit in (toxicity.fit_toxicity, quality.fit_quality):
        assert 0 <= fit(docs, none).score(pa.array([None, "x"], pa.string()))[0] <= 1
        fit(docs.limit(0), none)
