"""Longest-match counts, streaming byte-pair encoding, decoding, and languages."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from invoflow.llm import language, transducer
from invoflow.llm.token_ids import TextEncoder, load_tokenizer
from invoflow.llm.transducer import StreamingDecoder, TextTransducer, Transducer, encoded_digests, sufficient_lookahead
from invoflow.llm.wordpiece import LongestMatchCounter, document_piece_counts_job, piece_counts

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD_TEXTS = [
    "", " ", "  a", " a", "a ", "a  b", "a   b", "a \n b", "\n\n a", "x<|endoftext|>y  z", "  <|endoftext|> ",
    "don't 's", "a b", "a 　b", "é ́", "\x1c a \x1cb!\x1c!", "I'm  ", "Σας ΣΑΣ", "İstanbul",
    "漢字かな🎉🎉 ́x", "a" * 1500, "Å Ω ½ ²", "<|startoftext|", "\x00\x85x", "ſ'S don'T", "ǅ", "ab,. cd%%% e|",
]


def greedy(word, vocabulary):
    pieces = at = 0
    while at < len(word):
        size = max((n for n in range(1, len(word) - at + 1) if word[at : at + n] in vocabulary), default=0)
        if not size:
            return 1
        at += size
        pieces += 1
    return pieces


def test_counts_match_greedy_matching():
    rng = random.Random(5)
    for _ in range(60):
        vocabulary = {"".join(rng.choices("abc", k=rng.randint(1, 5))) for _ in range(rng.randint(1, 12))}
        counter = LongestMatchCounter(vocabulary)
        for _ in range(60):
            word = "".join(rng.choices("abc", k=rng.randint(0, 14)))
            assert counter.count(word) == greedy(word, vocabulary), (vocabulary, word)


def test_piece_counts_of_odd_rows(spark):
    docs = spark.createDataFrame([(None,), ("",), ("hello hello",), ("Hello,",)], "text string")
    rows = docs.select(piece_counts(WORDS).alias("c")).select("c.*").collect()
    assert [tuple(r) for r in rows] == [(0, 0), (0, 0), (2, 2), (2, 2)]
    base = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert document_piece_counts_job(spark, base).count() == spark.read.parquet(f"{base}/documents.parquet").count()


def test_encoders_equal_the_library():
    for path, encoder in [(WORDS, TextEncoder), (BYTES, TextEncoder), (WORDS, TextTransducer)]:
        library = Tokenizer.from_file(path)
        decoder = StreamingDecoder(load_tokenizer(path))
        ids, starts = encoder(load_tokenizer(path)).encode(pa.array(ODD_TEXTS))
        for text, a, b in zip(ODD_TEXTS, starts[:-1], starts[1:]):
            want = library.encode(text, add_special_tokens=False).ids
            assert ids[a:b].tolist() == want, (path, text)
            halves = decoder.feed(want[: len(want) // 2]) + decoder.feed(want[len(want) // 2 :]) + decoder.finish()
            assert halves == library.decode(want, skip_special_tokens=False)


def test_streaming_never_revises_a_token(monkeypatch):
    monkeypatch.setattr(transducer, "STEP", 1)
    rng = random.Random(9)
    for _ in range(150):
        vocabulary = ["a", "b", "c", "a</w>", "b</w>", "c</w>"]
        merges = []
        for _ in range(rng.randint(1, 10)):
            left = rng.choice([v for v in vocabulary if not v.endswith("</w>")])
            pair = (left, rng.choice(vocabulary))
            if len("".join(pair)) < 12 and "".join(pair) not in vocabulary:
                merges.append(pair)
                vocabulary.append("".join(pair))
        coder = Transducer({v: i for i, v in enumerate(vocabulary)}, merges)
        for _ in range(20):
            word = "".join(rng.choices("abc", weights=[5, 3, 1], k=rng.randint(1, 60)))
            whole = coder.join([coder.ids[c] for c in word[:-1]] + [coder.ids[word[-1] + "</w>"]])
            assert [*coder.encode(word)] == whole, (merges, word)


def test_lookahead_follows_chains_of_merges():
    assert sufficient_lookahead([]) == 1
    assert sufficient_lookahead([("a", "b")]) == 1
    # "a" joins "b" unless "b" joins "c", which it does unless "c" joins "d".
    assert sufficient_lookahead([("c", "d"), ("b", "c"), ("a", "b")]) == 3


def test_digests_of_odd_rows(spark):
    rows = [(i, t) for i, t in enumerate(ODD_TEXTS)] + [(None, None), (0, "")]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, n_tokens int")
    library = Tokenizer.from_file(WORDS)
    want = []
    for doc_id, text in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        raw = np.array(ids, dtype="<u4").tobytes()
        want.append((doc_id, len(ids), hashlib.sha256(raw).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest()))
    assert sorted(map(str, map(tuple, encoded_digests(docs, WORDS).collect()))) == sorted(map(str, want))
    assert encoded_digests(docs.limit(0), WORDS).count() == 0


def test_languages_of_held_out_documents(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    found = language.document_languages_job(spark, base).join(spark.read.parquet(f"{base}/documents.parquet"), "doc_id")
    rows = found.where("held_out").toPandas()
    assert (rows["lang_pred"] == rows["lang"]).mean() > 0.97
    assert rows["score"].between(0, 1).all()


@pytest.mark.parametrize("texts", [[None, "", "12 %%", "Καλημέρα"]])
def test_texts_without_letters_stay_undetermined(spark, texts):
    docs = spark.createDataFrame([("the cat sat", "en"), ("le chat dort", "fr"), (None, "en"), ("x", None)], "text string, lang string")
    model = language.fit_languages(docs)
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select(model.identify().alias("m")).select("m.*").collect()
    assert [r["lang"] for r in rows[:3]] == ["und"] * 3
    assert rows[3]["lang"] in ("en", "fr") and not rows[3]["accepted"]
    assert language.fit_languages(docs.limit(0)).nearest(pa.array(["x"]))[0].as_py()["lang"] == "und"
