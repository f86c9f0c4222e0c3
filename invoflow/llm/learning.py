"""Choosing bounded training samples and scoring whole texts slice by slice."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from invoflow.llm.texts import run_sums, starts_of, text_slices


def remainder(column: str, divisor: int) -> Column:
    """crc32 of a column's text modulo ``divisor``; null for null."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % divisor


def sampled_by_class(rows: DataFrame, label: str, per_class: int) -> DataFrame:
    """About ``per_class`` random rows of each value of ``label`` (all, if there are fewer).

    ``label`` must have few distinct values; null labels are left out.
    """
    rows = rows.where(F.col(label).isNotNull())
    sizes = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    share = F.lit(0.0)
    for value, n in sizes.items():
        share = F.when(F.col(label) == value, F.lit(min(1.0, per_class / n))).otherwise(share)
    return rows.where(F.rand(7) < share)


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """Texts with the labels of a bounded sample: about ``per_class`` documents of each value.

    One text per ``doc_id``; where a document has several labels the largest counts. The labels'
    sample is bounded by the parameter, so it is broadcast and the texts are not shuffled.
    """
    sample = sampled_by_class(labels.select("doc_id", label), label, per_class)
    sample = sample.groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return texts.join(F.broadcast(sample), "doc_id").groupBy("doc_id").agg(F.max("text").alias("text"), F.max("label").alias("label"))


class Words:
    """The lower-cased words of several texts, with each distinct word listed once."""

    def __init__(self, texts: pa.Array):
        split = pc.utf8_split_whitespace(pc.utf8_lower(pc.fill_null(texts, "")))
        words = split.flatten().dictionary_encode()
        self.distinct: list[str] = words.dictionary.to_pylist()
        self.codes = words.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        self.starts = split.offsets.to_numpy().astype(np.int64) - split.offsets[0].as_py()


# Words whose n-grams are worked on at once: what bounds the arrays in between.
WORD_BLOCK = 20_000


def all_hashed_ngrams(words: list[str], shortest: int, longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """``hashed_ngrams`` of many words, block by block."""
    parts = [hashed_ngrams(words[at : at + WORD_BLOCK], shortest, longest, buckets) for at in range(0, len(words), WORD_BLOCK)]
    return np.concatenate([g for g, _ in parts]), starts_of(np.concatenate([s[1:] - s[:-1] for _, s in parts]))


def averages(values: np.ndarray, grams: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Average of the ``values`` of each word's n-grams, block by block; 0 for a word without any."""
    out = np.zeros(len(starts) - 1)
    for at in range(0, len(out), WORD_BLOCK):
        bounds = starts[at : at + WORD_BLOCK + 1]
        sums = run_sums(values[grams[bounds[0] : bounds[-1]]].astype(np.float64), bounds - bounds[0])
        out[at : at + WORD_BLOCK] = sums / np.maximum(1, bounds[1:] - bounds[:-1])
    return out


def hashed_ngrams(words: list[str], shortest: int, longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every character n-gram of ``<word>`` for all words, and the start of each word's."""
    joined = "".join(f"<{w}>" for w in words)
    chars = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype="<u4")
    sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 2
    first = starts_of(sizes)
    starts = starts_of(sum(np.maximum(0, sizes - n + 1) for n in range(shortest, longest + 1)))
    left = np.repeat(first[1:], sizes) - np.arange(len(chars))
    # Place of the next n-gram that begins at each character: one size after another within a word.
    place = np.repeat(starts[:-1] - first[:-1], sizes) + np.arange(len(chars))
    width = np.repeat(sizes, sizes)
    grams = np.zeros(starts[-1], dtype=np.int32)
    key = np.zeros(len(chars), dtype=np.uint32)
    for n in range(1, longest + 1):
        key = key[: max(0, len(chars) - n + 1)] * np.uint32(1_000_003) + chars[n - 1 :]
        if n >= shortest:
            whole = np.flatnonzero(left[: len(key)] >= n)
            mixed = (key[whole] ^ key[whole] >> np.uint32(15)) * np.uint32(0x9E3779B1)
            grams[place[whole]] = (mixed >> np.uint32(8)) % np.uint32(buckets)
            place += np.maximum(0, width - n + 1)
    return grams, starts


def scored(score: Callable[[pa.Array], np.ndarray], text: str | Column = "text") -> Column:
    """Column with ``score`` of every whole text, computed on slices of bounded size."""

    @F.arrow_udf("double")
    def of_texts(texts: pa.Array) -> pa.Array:
        parts = [score(b.column(0)) for b in text_slices([pa.record_batch({"text": texts})])]
        return pa.array(np.concatenate([np.zeros(0), *parts]))

    return of_texts(text)
