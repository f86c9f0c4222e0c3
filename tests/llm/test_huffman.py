"""Token files: optimal code lengths, exact round trips and document order."""

from __future__ import annotations

import heapq
import os

import numpy as np
import pytest

from invoflow.llm.huffman import CanonicalCode, code_lengths, read_token_files, write_token_files
from invoflow.llm.texts import shared_folder, starts_of

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def unlimited_cost(counts):
    heap = [int(c) for c in counts if c]
    heapq.heapify(heap)
    cost = 0
    while len(heap) > 1:
        pair = heapq.heappop(heap) + heapq.heappop(heap)
        cost += pair
        heapq.heappush(heap, pair)
    return cost


def test_lengths_are_optimal_and_respect_the_limit():
    rng = np.random.default_rng(1)
    for n in (2, 3, 17, 300):
        counts = rng.zipf(1.3, n).clip(max=10**9)
        counts[n // 2] = 0 if n > 3 else counts[n // 2]
        free = code_lengths(counts, 40)
        assert (free * counts).sum() == unlimited_cost(counts)
        tight = code_lengths(counts, 9)
        assert tight.max() <= 9
        assert (2.0 ** -tight[counts > 0]).sum() == 1
        assert (tight[counts == 0] == 0).all()
    assert code_lengths(np.array([0, 5])).tolist() == [0, 1]
    with pytest.raises(ValueError):
        code_lengths(np.ones(9), 3)


def test_limited_lengths_match_an_exhaustive_search():
    counts = np.array([1, 1, 2, 5, 30])
    best = min(
        sum(c * l for c, l in zip(counts, lengths))
        for lengths in np.ndindex(4, 4, 4, 4, 4)
        if min(lengths) > 0 and sum(2.0**-l for l in lengths) <= 1
    )
    assert (code_lengths(counts, 3) * counts).sum() == best


def test_runs_decode_from_any_checkpoint():
    rng = np.random.default_rng(2)
    ids = rng.zipf(1.2, 5000).clip(max=999)
    code = CanonicalCode(code_lengths(np.bincount(ids), 12))
    starts = starts_of(np.array([0, 1, 3000, 0, 1999]))
    bits, first_byte, within = code.encode(ids, starts)
    assert (code.decode(bits, 8 * first_byte[:-1], starts[1:] - starts[:-1]) == ids).all()
    assert code.decode(bits, np.array([8 * first_byte[2] + within[901]]), np.array([50])).tolist() == ids[901:951].tolist()


def test_files_give_back_every_document_in_order(spark):
    from tokenizers import Tokenizer

    texts = {7: "The quick brown fox", 3: None, 12: "", 5: "a  b\n\n c", -4: "é 漢字 " * 700, 8: "The quick brown fox"}
    rows = [(i, t, "x") for i, t in texts.items()] + [(7, "again", "y"), (None, "no id", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)
    folder = shared_folder(spark)
    write_token_files(docs, TOKENIZER, 2, folder)
    got = sorted(read_token_files(spark, folder).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in got] == [None, -4, 3, 5, 7, 7, 8, 12]
    encode = Tokenizer.from_file(TOKENIZER).encode
    want = sorted((i is not None, i or 0, [*encode(t or "", add_special_tokens=False).ids, 2]) for i, t, _ in rows)
    ids = [np.frombuffer(r["ids"], dtype="<u4").tolist() for r in got]
    assert sorted(map(str, ids)) == sorted(str(w[2]) for w in want)
    assert [r["start"] for r in got] == starts_of(np.array([len(i) for i in ids]))[:-1].tolist()
    assert [r["n_tokens"] for r in got] == [len(i) for i in ids]


def test_no_documents(spark):
    folder = shared_folder(spark)
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), TOKENIZER, 2, folder)
    assert read_token_files(spark, folder).count() == 0
