"""Language identification by the nearest of several centroids per language.

A text is the normalised TF-IDF vector of its character n-grams (one to three letters, hashed). Each
language has a few centroids, found by clustering its texts, so different kinds of text in one
language need not share a centre. A text farther from every centroid than the training texts were is
marked as rejected.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from invoflow.llm.learning import remainder, sampled_by_class
from invoflow.llm.texts import read_corpus_table, text_slices

FEATURES = 2048
CENTROIDS = 4
# Texts of each language that training takes at most.
TRAINING_TEXTS = 500
UNDETERMINED = "und"


@cache
def letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), dtype=bool, count=0x110000)


def profile(text: str) -> np.ndarray | None:
    """Damped counts of the hashed letter n-grams of a whole text; None if it has no letters."""
    chars = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), dtype="<u4")
    chars = np.where(letters()[chars], chars, np.uint32(32))
    chars = chars[np.r_[True, (chars[1:] != 32) | (chars[:-1] != 32)]]
    if len(chars) < 2:
        return None
    counts = np.zeros(FEATURES)
    key = np.zeros(len(chars), dtype=np.uint32)
    for n in (1, 2, 3):
        key = key[: max(0, len(chars) - n + 1)] * np.uint32(1_000_003) + chars[n - 1 :]
        mixed = (key ^ key >> np.uint32(15)) * np.uint32(0x9E3779B1)
        counts += np.bincount((mixed >> np.uint32(12)) % np.uint32(FEATURES), minlength=FEATURES)
    return np.log1p(counts)


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(1e-12, np.linalg.norm(rows, axis=-1, keepdims=True))


class LanguageModel:
    """``centroids`` are unit vectors, ``owners`` their languages, ``reach`` the least cosine accepted."""

    def __init__(self, idf: np.ndarray, languages: list[str], centroids: np.ndarray, owners: np.ndarray, reach: np.ndarray):
        self.idf, self.languages, self.centroids, self.owners, self.reach = idf, languages, centroids, owners, reach

    def nearest(self, texts: pa.Array) -> pa.StructArray:
        """Language, cosine to its nearest centroid, and whether that is closer than the reach."""
        names, scores, accepted = [], [], []
        for text in texts.to_pylist():
            counts = profile(text or "")
            if counts is None or not len(self.owners):
                names.append(UNDETERMINED), scores.append(0.0), accepted.append(False)
                continue
            cosines = self.centroids @ unit(counts * self.idf)
            best = int(np.argmax(cosines))
            names.append(self.languages[self.owners[best]])
            scores.append(float(np.clip(cosines[best], 0, 1)))
            accepted.append(bool(cosines[best] >= self.reach[best]))
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(accepted, pa.bool_())],
            names=["lang", "score", "accepted"],
        )

    def identify(self, text: str | Column = "text") -> Column:
        """Column of (lang, score, accepted) for every whole text; ``und`` for null or no letters."""

        @F.arrow_udf("lang string, score double, accepted boolean")
        def of_texts(texts: pa.Array) -> pa.Array:
            parts = [self.nearest(b.column(0)) for b in text_slices([pa.record_batch({"text": texts})])]
            return pa.concat_arrays(parts) if parts else self.nearest(texts)

        return of_texts(text)


def cluster(rows: np.ndarray, count: int, rng: np.random.Generator) -> np.ndarray:
    """Spherical k-means: at most ``count`` unit centroids of unit ``rows``."""
    centres = rows[rng.choice(len(rows), min(count, len(rows)), replace=False)]
    for _ in range(12):
        nearest = np.argmax(rows @ centres.T, axis=1)
        centres = unit(np.array([rows[nearest == c].sum(axis=0) for c in np.unique(nearest)]))
    return centres


def train(texts: list[str], langs: list[str], seed: int = 1) -> LanguageModel:
    """Learn term weights and centroids; texts without letters are left out."""
    known = [(profile(t), lang) for t, lang in zip(texts, langs)]
    known = [(p, lang) for p, lang in known if p is not None]
    rows = np.array([p for p, _ in known]).reshape(-1, FEATURES)
    languages = sorted({lang for _, lang in known})
    lang = np.array([languages.index(name) for _, name in known], dtype=np.int64)
    idf = np.log((1 + len(rows)) / (1 + (rows > 0).sum(axis=0))) + 1
    rows = unit(rows * idf)
    rng = np.random.default_rng(seed)
    centroids, owners, reach = [np.zeros((0, FEATURES))], [], []
    for i in range(len(languages)):
        centres = cluster(rows[lang == i], CENTROIDS, rng)
        cosines = rows[lang == i] @ centres.T
        nearest = np.argmax(cosines, axis=1)
        centroids.append(centres)
        owners += [i] * len(centres)
        reach += [0.8 * cosines[nearest == c, c].min(initial=1.0) for c in range(len(centres))]
    return LanguageModel(idf, languages, np.concatenate(centroids), np.array(owners, dtype=np.int64), np.array(reach))


def fit_languages(docs: DataFrame) -> LanguageModel:
    """Train on about TRAINING_TEXTS random texts of each non-null ``lang`` in ``docs``."""
    rows = docs.select(F.coalesce(F.col("text"), F.lit("")).alias("text"), "lang")
    sample = sampled_by_class(rows, "lang", TRAINING_TEXTS).toPandas()
    return train(sample["text"].tolist(), sample["lang"].tolist())


def document_languages_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document: doc_id, held_out (not learned from), lang_pred, score, accepted."""
    docs = read_corpus_table(spark, base_dir, "documents")
    model = fit_languages(docs.where(remainder("doc_id", 4) != 2))
    found = docs.select("doc_id", (remainder("doc_id", 4) == 2).alias("held_out"), model.identify().alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.accepted")
