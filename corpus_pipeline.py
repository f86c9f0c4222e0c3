"""From raw documents to packed training sequences, in stages that each write what they keep.

Toxic documents go, then poor ones, then all but one of each group of near duplicates; the rest is
packed into sequences. The classifiers learn from the labelled documents among their input, except the
fifth that is held out to judge them by.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from invoflow.llm.learning import remainder, scored
from invoflow.llm.near_duplicates import without_near_duplicates
from invoflow.llm.packing import pack_documents
from invoflow.llm.quality import GOOD, fit_quality
from invoflow.llm.texts import read_corpus_table, stored, tokenizer_file
from invoflow.llm.toxicity import fit_toxicity


def learnable_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_corpus_table(spark, base_dir, "labels").where(remainder("doc_id", 5) != 0)


def without_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents whose toxicity stays below one half; null and empty texts stay."""
    model = fit_toxicity(docs, learnable_labels(spark, base_dir))
    return docs.where(scored(model.score) < 0.5)


def without_poor(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents whose quality score counts as good; null texts are judged as empty ones."""
    model = fit_quality(docs, learnable_labels(spark, base_dir))
    return docs.where(scored(model.score) >= GOOD)


def without_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each class of near duplicates, the one with the smallest ``doc_id``."""
    return without_near_duplicates(docs)


def packed(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Places of all documents in sequences of at most 4096 tokens."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"), 1)


STAGES = [
    ("toxicity", without_toxic),
    ("quality", without_poor),
    ("near_duplicates", without_copies),
    ("packing", packed),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``base_dir`` and return the packed places."""
    docs = read_corpus_table(spark, base_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir))
    return docs
