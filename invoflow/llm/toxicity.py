"""Toxicity by subword-bag embeddings averaged into a linear softmax.

A word is the average of the vectors of its character n-grams, so an unseen spelling shares most of
its vector with the known one. A passage is the average of its words and goes through a linear
softmax; a document is as toxic as its most toxic passage, so a few words are found in a text of any
length. Vectors and softmax are trained jointly: after some epochs over whole documents, each epoch
learns from the passage that scores highest in each document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from invoflow.llm.learning import Words, all_hashed_ngrams, averages, labelled_texts, remainder, scored
from invoflow.llm.texts import give_back_memory, read_corpus_table, starts_of, take_runs

# Documents of each label that training takes at most.
TRAINING_DOCUMENTS = 2000
# Words in a passage.
PASSAGE = 3
# Weight of all toxic documents together; clean ones are the rule, so mistakes on them weigh more.
TOXIC_SHARE = 0.3
BUCKETS = 1 << 18
DIMENSIONS = 8
SHORTEST, LONGEST = 3, 6


class ToxicityModel:
    """``weights`` is each n-gram's share of the toxic logit: its vector times the softmax weights."""

    def __init__(self, weights: np.ndarray, bias: float):
        self.weights = weights.astype(np.float32)
        self.bias = bias

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability from 0 to 1 that each text is toxic; that of an empty passage for empty texts."""
        words = Words(texts)
        per_word = averages(self.weights, *all_hashed_ngrams(words.distinct or [""], SHORTEST, LONGEST, BUCKETS))
        best, _ = best_passages(per_word[words.codes], words.starts)
        return 1 / (1 + np.exp(-np.clip(best / PASSAGE + self.bias, -30, 30)))


def best_passages(values: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Largest sum of PASSAGE neighbouring values in each run, and where that passage starts.

    Shorter runs count as one passage, an empty run as a passage without words.
    """
    total = np.concatenate([np.zeros(1), np.cumsum(values)])
    run = np.repeat(np.arange(len(starts) - 1), starts[1:] - starts[:-1])
    end = np.minimum(np.arange(len(values)) + PASSAGE, starts[1:][run])
    sums = total[end] - total[:-1]
    # Only full passages compete, or the first one of a short run.
    full = (end - np.arange(len(values)) == PASSAGE) | (np.arange(len(values)) == starts[:-1][run])
    sums[~full] = -np.inf
    best, where = np.zeros(len(starts) - 1), starts[:-1].copy()
    filled = np.flatnonzero(starts[1:] > starts[:-1])
    if len(filled):
        best[filled] = np.maximum.reduceat(sums, starts[:-1][filled])
        hit = np.flatnonzero(sums == best[run])
        where[run[hit][::-1]] = hit[::-1]
    return best, where


# Documents whose passages are compared at once in training: what bounds the arrays in between.
DOCUMENT_BLOCK = 128


def toxic_passages(per_word: np.ndarray, words: Words) -> np.ndarray:
    """Where the passage with the largest sum of ``per_word`` values starts in each document."""
    found = []
    for at in range(0, len(words.starts) - 1, DOCUMENT_BLOCK):
        bounds = words.starts[at : at + DOCUMENT_BLOCK + 1]
        _, starts = best_passages(per_word[words.codes[bounds[0] : bounds[-1]]], bounds - bounds[0])
        found.append(starts + bounds[0])
    return np.concatenate(found)


def whole_document(codes: np.ndarray, grams: np.ndarray, gram_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """N-grams of a document given by its word codes, each once, with their shares of the document's average.

    Long documents repeat their n-grams, so this is far smaller than the n-grams in a row.
    """
    distinct, times = np.unique(codes, return_counts=True)
    sizes = gram_starts[distinct + 1] - gram_starts[distinct]
    at = np.repeat(gram_starts[distinct] - starts_of(sizes)[:-1], sizes) + np.arange(sizes.sum())
    used, slot = np.unique(grams[at], return_inverse=True)
    share = np.repeat(times / np.maximum(1, sizes * len(codes)), sizes)
    return used, np.bincount(slot, share, len(used)).astype(np.float32)


def train(texts: list[str], labels: np.ndarray, epochs: int = 20, whole_epochs: int = 3, seed: int = 1) -> ToxicityModel:
    """Train vectors and softmax jointly by AdaGrad on the cross-entropy."""
    rng = np.random.default_rng(seed)
    words = Words(pa.array(texts, pa.large_string()))
    grams, gram_starts = all_hashed_ngrams(words.distinct or [""], SHORTEST, LONGEST, BUCKETS)
    gram_counts = gram_starts[1:] - gram_starts[:-1]
    vectors = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    softmax, bias = rng.normal(0, 0.1, (DIMENSIONS, 2)).astype(np.float32), np.zeros(2, dtype=np.float32)
    squares, softmax_squares = np.full(BUCKETS, 1e-6, dtype=np.float32), np.full((DIMENSIONS, 2), 1e-6)
    target = np.eye(2)[labels]
    weight = (np.array([1 - TOXIC_SHARE, TOXIC_SHARE]) / np.maximum(1, np.bincount(labels, minlength=2)))[labels]
    for epoch in range(epochs):
        if epoch >= whole_epochs:
            per_word = averages(vectors @ (softmax[:, 1] - softmax[:, 0]), grams, gram_starts)
            starts = toxic_passages(per_word, words)
            size = np.minimum(PASSAGE, words.starts[1:] - starts)
        for part in np.array_split(rng.permutation(len(labels)), max(1, len(labels) // 64)):
            if epoch < whole_epochs:
                whole = [whole_document(words.codes[words.starts[d] : words.starts[d + 1]], grams, gram_starts) for d in part]
                gram, share = (np.concatenate(x) for x in zip(*whole))
                owner = np.repeat(np.arange(len(part)), [len(used) for used, _ in whole])
            else:
                passage = np.repeat(np.arange(len(part)), size[part])
                at = np.repeat(starts[part] - starts_of(size[part])[:-1], size[part]) + np.arange(len(passage))
                code = words.codes[at]
                gram = take_runs(grams, gram_starts, code)
                owner = np.repeat(passage, gram_counts[code])
                share = np.repeat(1 / np.maximum(1, gram_counts[code] * PASSAGE), gram_counts[code])
            bag = np.stack([np.bincount(owner, share * vectors[gram, d], len(part)) for d in range(DIMENSIONS)], 1)
            logits = bag @ softmax + bias
            odds = np.exp(logits - logits.max(axis=1, keepdims=True))
            error = (odds / odds.sum(axis=1, keepdims=True) - target[part]) * (weight[part] * len(labels))[:, None] / len(part)
            toward = error @ softmax.T
            used, slot = np.unique(gram, return_inverse=True)
            step = np.stack([np.bincount(slot, share * toward[owner, d], len(used)) for d in range(DIMENSIONS)], 1)
            squares[used] += (step**2).mean(axis=1)
            vectors[used] -= (0.1 * step / np.sqrt(squares[used])[:, None]).astype(np.float32)
            slope = bag.T @ error
            softmax_squares += slope**2
            softmax -= (0.1 * slope / np.sqrt(softmax_squares)).astype(np.float32)
            bias -= (0.1 * error.sum(axis=0)).astype(np.float32)
    return ToxicityModel(vectors @ (softmax[:, 1] - softmax[:, 0]), float(bias[1] - bias[0]))


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train on the texts of ``docs`` that ``labels`` (doc_id, toxic) covers, at most about
    TRAINING_DOCUMENTS of each label. Without labels every text scores 0.5."""
    rows = labelled_texts(docs, labels, "toxic", TRAINING_DOCUMENTS).orderBy("doc_id").toPandas()
    if not len(rows):
        return ToxicityModel(np.zeros(BUCKETS), 0.0)
    labels = rows["label"].to_numpy().clip(0, 1)
    model = train(rows.pop("text").tolist(), labels)
    # Training leaves far more memory behind than the model takes; later steps need it.
    del rows
    give_back_memory()
    return model


def toxicity_scores_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document: doc_id, held_out (its label was not learned), score and predicted.

    Null and empty texts are scored as a passage without words.
    """
    docs = read_corpus_table(spark, base_dir, "documents")
    labels = read_corpus_table(spark, base_dir, "labels").where(remainder("doc_id", 5) != 0)
    model = fit_toxicity(docs, labels)
    return docs.select(
        "doc_id", (remainder("doc_id", 5) == 0).alias("held_out"), scored(model.score).alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
