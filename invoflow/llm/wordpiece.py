"""Token counts by greedy longest match over a vocabulary, in time linear in the text.

The vocabulary is a trie. When no vocabulary entry continues with the next letter, the node's failure
link leads to the node for what is left after the longest matches so far, and a stored count says how
many pieces were matched on the way. No piece is ever built, and no letter is read twice.
"""

from __future__ import annotations

import json
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from invoflow.llm.spelling import END, WordSplitter, each_distinct
from invoflow.llm.texts import read_corpus_table, run_sums, text_slices, tokenizer_file
from invoflow.llm.token_ids import load_tokenizer

# Stands for the end of a word, which some vocabulary entries include.
STOP = "\n"
NONE = -1


class LongestMatchCounter:
    """Counts the pieces of greedy longest-match segmentation of a word over ``vocabulary``."""

    def __init__(self, vocabulary: Iterable[str]):
        self.next: list[dict[str, int]] = [{}]
        entry = [False]
        for word in vocabulary:
            node = 0
            for letter in word:
                if letter not in self.next[node]:
                    self.next[node][letter] = len(self.next)
                    self.next.append({})
                    entry.append(False)
                node = self.next[node][letter]
            entry[node] = True
        self.link, self.popped = [NONE] * len(entry), [0] * len(entry)
        level = [0]
        while level:
            deeper = []
            for parent in level:
                for letter, node in self.next[parent].items():
                    deeper.append(node)
                    if entry[node]:
                        self.link[node], self.popped[node] = 0, 1
                        continue
                    at, popped = self.link[parent], self.popped[parent]
                    while at != NONE and letter not in self.next[at]:
                        popped += self.popped[at]
                        at = self.link[at]
                    if at != NONE:
                        self.link[node], self.popped[node] = self.next[at][letter], popped
            level = deeper

    def count(self, word: str) -> int:
        """Pieces of ``word``; 1 (the unknown token) if greedy matching gets stuck, 0 if it is empty."""
        node = total = 0
        for letter in word:
            while (child := self.next[node].get(letter)) is None:
                total += self.popped[node]
                node = self.link[node]
                if node == NONE:
                    return 1
            node = child
        while node:
            total += self.popped[node]
            node = self.link[node]
            if node == NONE:
                return 1
        return total


class PieceCounter:
    """Longest-match piece counts of whole texts over the vocabulary of a word-level tokenizer file."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        self.splitter = WordSplitter(config)
        self.counter = LongestMatchCounter(w.replace(END, STOP) for w in config["model"]["vocab"])
        self.known: dict[str, tuple[int, int]] = {}

    def of_piece(self, piece: str) -> tuple[int, int]:
        words = self.splitter.words(piece)
        return sum(self.counter.count(w + STOP) for w in words), len(words)

    def of_texts(self, texts: pa.Array) -> np.ndarray:
        """Pieces and words of every text."""
        values, codes, bounds = each_distinct(texts, self.of_piece, self.known, 500_000)
        counts = np.array(values, dtype=np.int64).reshape(-1, 2)
        return np.stack([run_sums(counts[codes, i], bounds) for i in (0, 1)], axis=1)


def piece_counts(tokenizer_path: str, text: str | Column = "text") -> Column:
    """Column of (n_pieces, n_words) for every whole text; zeros for null and empty texts.

    Strings of special tokens count as ordinary text.
    """
    tokenizer = load_tokenizer(tokenizer_path)
    ready: list[PieceCounter] = []

    @F.arrow_udf("n_pieces long, n_words long")
    def count(texts: pa.Array) -> pa.Array:
        if not ready:
            ready.append(PieceCounter(tokenizer))
        parts = [ready[0].of_texts(b.column(0)) for b in text_slices([pa.record_batch({"text": texts})])]
        rows = np.concatenate([np.zeros((0, 2), dtype=np.int64), *parts])
        return pa.StructArray.from_arrays([pa.array(rows[:, 0]), pa.array(rows[:, 1])], names=["n_pieces", "n_words"])

    return count(text)


def document_piece_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Longest-match token count of every document: doc_id, n_pieces and n_words."""
    docs = read_corpus_table(spark, base_dir, "documents")
    counted = docs.select("doc_id", piece_counts(tokenizer_file("word_bpe_49k.json")).alias("counts"))
    return counted.select("doc_id", "counts.n_pieces", "counts.n_words")
