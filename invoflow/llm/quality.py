"""Text quality by Bradley-Terry ranking.

A document's score is linear in plain statistics of its text. The weights make good documents win
against poor ones: they lower the logistic loss on the difference of their statistics, over all pairs of
a good and a poor labelled document. A quantile of the scores then separates the two kinds.

No pair is formed. How far a document moves the weights depends on the other kind only through how many
of its documents have which score, so each step sums the statistics of all documents by score.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from invoflow.llm.learning import remainder, scored
from invoflow.llm.texts import read_corpus_table, stored, text_slices

# Scores from this probability on count as good.
GOOD = 0.3
# Steps of learning; each reads the statistics of all labelled documents once.
STEPS = 16
# Weight of the squared weights in the loss.
DECAY = 1e-3
# Scores are told apart to these parts of a unit while learning, and for the threshold.
LEARNING_PARTS, THRESHOLD_PARTS = 16, 1000

CHARACTERS = [*string.punctuation, string.digits, string.ascii_uppercase, string.ascii_lowercase, "\n"]
CHARACTER_KIND = np.full(256, len(CHARACTERS))
for kind, characters in enumerate(CHARACTERS):
    CHARACTER_KIND[list(characters.encode())] = kind


def text_statistics(text: str) -> np.ndarray:
    """Logarithms of the shares of character kinds, repeats and word forms in a whole text.

    They are whole thousandths, so sums over documents are exact and don't depend on their order.
    """
    raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8)
    kinds = np.bincount(CHARACTER_KIND, np.bincount(raw, minlength=256), len(CHARACTERS) + 1)
    words, lines = text.split(), text.split("\n")
    n = max(1, len(words))
    shares = [
        *kinds / max(1, len(raw)),
        sum(map(eq, words, words[1:])) / n,
        len(set(words)) / n,
        1 - len(set(lines)) / len(lines),
        n / max(1, len(raw)),
        sum(map(str.isupper, words)) / n,
        sum(map(str.isalpha, words)) / n,
        len(lines) / n,
        1 / n,
    ]
    return np.rint(1000 * np.log(np.array(shares) + 1e-3))


class QualityModel:
    """``weights`` rank the standardised statistics; ``threshold`` is the score that counts as GOOD."""

    def __init__(self, mean: np.ndarray, spread: np.ndarray, weights: np.ndarray, threshold: float = 0.0):
        self.mean, self.spread, self.weights, self.threshold = mean, spread, weights, threshold

    def standardised(self, rows: np.ndarray) -> np.ndarray:
        return np.clip((rows - self.mean) / self.spread, -6, 6)

    def rank(self, texts: list[str | None]) -> np.ndarray:
        rows = np.array([text_statistics(t or "") for t in texts]).reshape(-1, len(self.mean))
        return self.standardised(rows) @ self.weights

    def score(self, texts: pa.Array) -> np.ndarray:
        """Score from 0 to 1, at GOOD for a text exactly at the threshold."""
        above = self.rank(texts.to_pylist()) - self.threshold + np.log(GOOD / (1 - GOOD))
        return 1 / (1 + np.exp(-np.clip(above, -30, 30)))


# Sums over documents, given their statistics and which are good: numbers of groups, and a row of sums for each.
Sums = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def with_ones(rows: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(rows)), rows])


def moments(rows: np.ndarray, good: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of documents and sums of their statistics (group 0) and of the squares (group 1)."""
    return np.arange(2), np.stack([with_ones(rows).sum(axis=0), with_ones(rows**2).sum(axis=0)])


def products(model: QualityModel) -> Sums:
    """Sums of the products of any two standardised statistics, first for poor documents, then for good ones."""

    def sums(rows: np.ndarray, good: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        known = with_ones(np.rint(1000 * model.standardised(rows)))
        found = [known[good == kind].T @ known[good == kind] for kind in (0, 1)]
        return np.arange(2 * known.shape[1]), np.concatenate(found)

    return sums


def by_score(model: QualityModel, parts: int) -> Sums:
    """Number of documents and sums of their standardised statistics, by kind and score.

    The group is twice the score in ``parts`` of a unit, plus one for good documents.
    """

    def sums(rows: np.ndarray, good: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        known = model.standardised(rows)
        group = 2 * np.rint(parts * np.clip(known @ model.weights, -30, 30)).astype(np.int64) + good
        order = np.argsort(group, kind="stable")
        groups, first = np.unique(group[order], return_index=True)
        return groups, np.add.reduceat(with_ones(np.rint(1000 * known))[order], first)

    return sums


def uphill(weights: np.ndarray, groups: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Direction in which the average loss over all pairs falls, from the sums ``by_score``."""
    is_good, score = groups % 2 == 1, groups // 2 / LEARNING_PARTS
    good, poor = sums[is_good], sums[~is_good]
    doubt = 1 / (1 + np.exp(score[is_good][:, None] - score[~is_good]))
    pull = (doubt @ poor[:, 0]) @ good[:, 1:] - (good[:, 0] @ doubt) @ poor[:, 1:]
    return pull / 1000 / good[:, 0].sum() / poor[:, 0].sum() - DECAY * weights


def learn(total: Callable[[Sums], tuple[np.ndarray, np.ndarray]], good_share: float | None = None) -> QualityModel:
    """Learn the ranking and its threshold from ``total``, which adds up sums over all labelled documents.

    The threshold errs least on documents of which ``good_share`` are good, by default as many as
    among the labelled ones.
    """
    _, sums = total(moments)
    count = sums[0, 0]
    mean, squares = sums[:, 1:] / count
    size = len(mean)
    model = QualityModel(mean, np.sqrt(np.maximum(0, squares - mean**2)) + 1e-6, np.zeros(size))
    kinds = total(products(model))[1].reshape(2, size + 1, size + 1)
    if not kinds[:, 0, 0].all():
        model.threshold = -30.0 if kinds[1, 0, 0] else 30.0
        return model
    poor, good = (kind / kind[0, 0] for kind in kinds)
    across = np.outer(good[0, 1:], poor[0, 1:])
    # The loss curves at most this much, so steps of this length never overshoot.
    curve = (good[1:, 1:] + poor[1:, 1:] - across - across.T) / 4e6 + DECAY * np.eye(size)
    weights = before = model.weights
    for step in range(STEPS):
        model.weights = weights + step / (step + 3) * (weights - before)
        before = weights
        weights = model.weights + np.linalg.solve(curve, uphill(model.weights, *total(by_score(model, LEARNING_PARTS))))
    model.weights = weights
    groups, sums = total(by_score(model, THRESHOLD_PARTS))
    share = kinds[1, 0, 0] / count if good_share is None else good_share
    is_good = groups % 2 == 1
    weight = sums[:, 0] * np.where(is_good, share / kinds[1, 0, 0], (1 - share) / kinds[0, 0, 0])
    scores, at = np.unique(groups // 2, return_inverse=True)
    lost_good = np.concatenate([[0], np.cumsum(np.bincount(at, weight * is_good))])
    kept_poor = (1 - share) - np.concatenate([[0], np.cumsum(np.bincount(at, weight * ~is_good))])
    cut = int(np.argmin(lost_good + kept_poor))
    model.threshold = float(scores[max(0, cut - 1) : cut + 1].mean() / THRESHOLD_PARTS)
    return model


def train(texts: list[str], good: np.ndarray, good_share: float) -> QualityModel:
    """Learn from texts in memory, for documents of which ``good_share`` are good."""
    rows = np.array([text_statistics(t) for t in texts])
    return learn(lambda sums: sums(rows, good), good_share)


def labelled_statistics(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics of every document with a label, and whether it is good (1) or poor (0).

    Where a document has several labels the largest counts. The join moves statistics instead of texts.
    """

    @F.arrow_udf("array<smallint>")
    def statistics(texts: pa.Array) -> pa.Array:
        slices = text_slices([pa.record_batch({"text": texts})])
        rows = [text_statistics(t).astype(np.int16) for part in slices for t in part.column(0).to_pylist()]
        return pa.array(rows, pa.list_(pa.int16()))

    marks = labels.where("quality IS NOT NULL").groupBy("doc_id").agg((F.max("quality") > 0).cast("int").alias("good"))
    return docs.select("doc_id", statistics("text").alias("statistics")).join(marks, "doc_id").select("good", "statistics")


def added_up(rows: DataFrame, sums: Sums) -> tuple[np.ndarray, np.ndarray]:
    """``sums`` over all rows of ``labelled_statistics``, computed where the rows are and added up by group."""
    columns = [f"sum_{i}" for i in range(len(text_statistics("")) + 1)]

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                values = batch.column("statistics").flatten().to_numpy().reshape(batch.num_rows, -1).astype(np.float64)
                groups, found = sums(values, batch.column("good").to_numpy())
                yield pa.record_batch([pa.array(groups, pa.int64()), *map(pa.array, found.T.copy())], names=["part", *columns])

    parts = rows.mapInArrow(of_batches, "part long, " + ", ".join(f"{c} double" for c in columns))
    found = parts.groupBy("part").agg(*[F.sum(c).alias(c) for c in columns]).toPandas().sort_values("part")
    return found["part"].to_numpy(), found[columns].to_numpy()


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn from all texts of ``docs`` that ``labels`` (doc_id, quality) covers. With labels of one kind
    only, every text counts as that kind; without labels every text scores GOOD."""
    rows = stored(labelled_statistics(docs, labels))
    if rows.isEmpty():
        size = len(text_statistics(""))
        return QualityModel(np.zeros(size), np.ones(size), np.zeros(size))
    return learn(lambda sums: added_up(rows, sums))


def quality_scores_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document: doc_id, held_out (its label was not learned), score and predicted.

    Null texts are scored as empty ones.
    """
    docs = read_corpus_table(spark, base_dir, "documents")
    labels = read_corpus_table(spark, base_dir, "labels").where(remainder("doc_id", 5) != 0)
    model = fit_quality(docs, labels)
    return docs.select(
        "doc_id", (remainder("doc_id", 5) == 0).alias("held_out"), scored(model.score).alias("score")
    ).withColumn("predicted", (F.col("score") >= GOOD).cast("int"))
