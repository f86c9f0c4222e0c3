"""Encoding by distinct pieces gives the ids of whole texts, whatever their letters and marks."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from invoflow.llm.token_ids import TextEncoder, load_tokenizer

# Made-up texts from characters that tokenizers join or part: letters that become a letter and a mark,
# single marks, punctuation, digits, several kinds of white space and a special token.
PARTS = ["İ", "i", "̇", "é", "é", "क़", "יִ", "ß", "ǅ", ",", ".", "!?", "%", "'s", "-", "7", "１", " ", " ", " ", "  ",
         "\n", "\t", " ", "word", "Straße", "ÀB", "日本", "🙂", "<|endoftext|>", ""]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_those_of_whole_texts(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    rng = random.Random(8)
    texts = ["".join(rng.choices(PARTS, k=rng.randint(0, 12))) for _ in range(20_000)] + [" İ,", "İ, x", "a" * 200 + ","]
    library = Tokenizer.from_file(path)
    library.no_truncation()
    library.no_padding()
    encoder = TextEncoder(load_tokenizer(path), remembered=3000)
    for start in range(0, len(texts), 3000):
        part = texts[start : start + 3000]
        ids, starts = encoder.encode(pa.array(part))
        for text, a, b, whole in zip(part, starts, starts[1:], library.encode_batch(part, add_special_tokens=False)):
            assert ids[a:b].tolist() == whole.ids, repr(text)
