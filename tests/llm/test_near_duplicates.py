"""Near duplicates: unbiased signatures, and classes equal to comparing every pair."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa

from invoflow.llm import texts as slices
from invoflow.llm.near_duplicates import (
    COMPONENTS, bag_signatures, classified, connected, near_duplicate_classes_job, shingle_counts, without_near_duplicates,
)


def bag(text):
    words = (text or "").split()
    return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def similarity(a, b):
    a, b = bag(a), bag(b)
    return 1.0 if not a and not b else (a & b).total() / (a | b).total()


def edited(words, changes, rng):
    words = list(words)
    for _ in range(changes):
        words[rng.randrange(len(words))] = str(rng.random())
    return " ".join(words)


def test_shared_components_estimate_weighted_similarity():
    rng = np.random.default_rng(1)
    shingles = rng.integers(0, 1 << 48, 30).astype(np.uint64)
    a, b = rng.integers(0, 40, 30), rng.integers(0, 9, 30)
    hits = trials = 0
    for i in range(300):
        moved = (shingles * np.uint64(2 * i + 1) + np.uint64(i)) & np.uint64((1 << 48) - 1)
        at = np.r_[np.flatnonzero(a), np.flatnonzero(b)]
        text = np.repeat([0, 1], [np.count_nonzero(a), np.count_nonzero(b)])
        signature = bag_signatures(text, moved[at], np.r_[a[a > 0], b[b > 0]], 2)
        hits += (signature[0] == signature[1]).sum()
        trials += COMPONENTS
    want = np.minimum(a, b).sum() / np.maximum(a, b).sum()
    assert abs(hits / trials - want) < 4 * (want * (1 - want) / trials) ** 0.5 + 0.003


def test_shingles_are_counted_per_text():
    texts = ["a b c d e f", "", " a  b ", "x " * 9, "a b c d e"]
    text, shingle, count = shingle_counts(pa.array(texts))
    assert np.bincount(text, count, 5).tolist() == [2, 0, 1, 5, 1]
    assert len(text) == 5 and shingle[text == 4][0] in shingle[text == 0]


def test_classes_equal_comparing_every_pair(spark):
    rng = random.Random(3)
    texts = []
    for size in (1, 2, 5, 40):
        words = [str(rng.randrange(10**6)) for _ in range(120)]
        texts += [edited(words, rng.choice([0, 1, 2]), rng) for _ in range(size)]
    texts += [edited(words, 30, rng), "short text", "short text", "short", None, "", " \n", "go " * 50, "go " * 52, "go " * 90]
    rows = [(i, t, i) for i, t in enumerate(texts)] + [(3, texts[3], 0), (None, texts[5], 0), (3, "another text with this id", 1)]
    parent = list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, (_, a, _) in enumerate(rows):
        for j, (_, b, _) in enumerate(rows[:i]):
            if similarity(a, b) >= 0.8:
                parent[root(i)] = root(j)
    want = {}
    for i, (doc_id, text, _) in enumerate(rows):
        want.setdefault(root(i), []).append(str(doc_id))
    docs = spark.createDataFrame(rows, "doc_id long, text string, class int").repartition(4)
    got = {}
    for r in classified(docs).collect():
        got.setdefault(bytes(r["class"]), []).append(str(r["doc_id"]))
    assert sorted(map(sorted, got.values())) == sorted(map(sorted, want.values()))
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(want)


def test_links_inside_large_templated_groups(spark):
    """Letters from one template: each has one partner just above the limit, most others lie just below it."""
    rng = random.Random(5)
    template = [str(rng.randrange(10**6)) for _ in range(150)]
    texts = []
    for _ in range(200):
        letter = edited(template, 2, rng)
        texts += [letter, edited(letter.split(), 3, rng)]
    bags, parent = [bag(t) for t in texts], list(range(len(texts)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(bags):
        for j, b in enumerate(bags[:i]):
            common = (a & b).total()
            if common >= 0.8 * (a.total() + b.total() - common):
                parent[root(i)] = root(j)
    want, got = {}, {}
    for i in range(len(texts)):
        want.setdefault(root(i), []).append(i)
    for r in classified(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect():
        got.setdefault(bytes(r["class"]), []).append(r["doc_id"])
    assert sorted(map(sorted, got.values())) == sorted(want.values())


def test_classes_of_long_chains(spark):
    links = [(bytes([i]), bytes([i + 1])) for i in range(1, 40)] + [(b"\x60", b"\x61"), (b"\x61", b"\x61")]
    got = connected(spark.createDataFrame(links, "a binary, b binary")).collect()
    assert {bytes(r["key"]): bytes(r["class"]) for r in got} == {bytes([i]): b"\x01" for i in range(1, 41)} | {b"\x60": b"\x60", b"\x61": b"\x60"}


def test_odd_tables_and_no_rows(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(f"{base}/documents.parquet")
    assert near_duplicate_classes_job(spark, base).count() == docs.count()
    assert without_near_duplicates(docs.limit(0)).count() == 0


def test_columns_may_have_any_names(spark):
    docs = spark.createDataFrame([(1, "a b", 7, 8), (2, "a b", 9, 9)], "doc_id long, text string, row int, _row int")
    kept = without_near_duplicates(docs)
    assert kept.schema == docs.schema and [tuple(r) for r in kept.collect()] == [(1, "a b", 7, 8)]


def test_texts_of_one_slice_can_be_numbered(monkeypatch):
    batch = pa.record_batch({"text": pa.array([str(n) for n in range(70_000)])})
    parts = list(slices.text_slices([batch]))
    assert [t for b in parts for t in b["text"].to_pylist()] == batch["text"].to_pylist()
    assert [len(set(shingle_counts(b["text"])[0])) for b in parts] == [1 << 16, 70_000 - (1 << 16)]
    # A text larger than a slice stays whole, between its neighbours.
    monkeypatch.setattr(slices, "SLICE_BYTES", 10)
    texts = ["abc", None, "x " * 30, "d", "e"]
    parts = [b["text"].to_pylist() for b in slices.text_slices([pa.record_batch({"text": pa.array(texts)})])]
    assert parts == [["abc", ""], ["x " * 30], ["d", "e"]]
