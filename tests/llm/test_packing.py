"""Packing: every piece once, no sequence too long, and close to the fewest sequences possible."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest

from invoflow.llm.packing import GROUPINGS, Plan, best_plan, pack_documents

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def check_plan(plan, counts, capacity):
    length = np.repeat(np.arange(capacity + 1), counts)
    number = np.concatenate([np.arange(n) for n in counts])
    sequence, offset = plan.place(length, number)
    order = np.lexsort((offset, sequence))
    sequence, offset, length = sequence[order], offset[order], length[order]
    new = np.r_[True, sequence[1:] != sequence[:-1]]
    assert (offset[new] == 0).all()
    assert (offset[~new] == (offset + length)[:-1][~new[1:]]).all()
    assert (offset + length <= capacity).all()
    return len(np.unique(sequence)), -(-int((length).sum()) // capacity)


@pytest.mark.parametrize("seed", range(6))
def test_plan_fills_sequences(seed):
    rng = np.random.default_rng(seed)
    lengths = np.minimum(rng.lognormal(5.5 + seed / 3, 1.0, 20_000).astype(int) + 1, 4096)
    counts = np.bincount(lengths, minlength=4097)
    for grouping in GROUPINGS:
        check_plan(Plan(counts, 4096, *grouping), counts, 4096)
    used, least = check_plan(best_plan(counts), counts, 4096)
    assert used <= least + 2


def test_plan_of_few_pieces_matches_the_best_packing():
    for lengths, best in [([6, 4, 5, 5, 10], 3), ([7, 7, 3, 3], 2), ([10], 1), ([1] * 25, 3), ([6, 6, 6], 3)]:
        counts = np.bincount(lengths, minlength=11)
        assert check_plan(best_plan(counts, 10), counts, 10)[0] == best


def test_documents_are_cut_only_when_too_long(spark):
    from tokenizers import Tokenizer

    texts = [(1, "one two three"), (2, None), (3, ""), (4, "word " * 100), (1, "one two three"), (None, "seven")]
    docs = spark.createDataFrame([(i, t, 9) for i, t in texts], "doc_id long, text string, length int").repartition(3)
    rows = pack_documents(docs, TOKENIZER, 1, capacity=16).collect()
    encode = Tokenizer.from_file(TOKENIZER).encode
    want = []
    for doc_id, text in texts:
        ids = np.array([*encode(text or "", add_special_tokens=False).ids, 1], dtype="<u4")
        want += [(doc_id, i // 16, i, len(ids[i : i + 16]), zlib.crc32(ids[i : i + 16].tobytes())) for i in range(0, len(ids), 16)]
    assert sorted(map(str, (tuple(r)[:5] for r in rows))) == sorted(map(str, want))
    filled = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == filled.get(r["sequence_id"], 0)
        filled[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(filled.values()) <= 16
    assert len(filled) == 8


def test_no_documents(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), TOKENIZER, 1).count() == 0
