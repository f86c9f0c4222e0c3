"""Encoding many texts with a tokenizer file at the cost of their distinct words.

A corpus repeats most of its words, so texts are cut where the tokenizer cuts them anyway, each
distinct piece is encoded once by the ``tokenizers`` library, and the ids are put together per text.
"""

from __future__ import annotations

import functools
import itertools
import json
import os
import re
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from invoflow.llm.texts import starts_of

# White space behind a single blank: there the ids depend on the whole run of white space.
UNEVEN_BLANKS = r" [\s\x0b\x1c-\x1f\x{85}\pZ]"

MARKS = ".,;:!?|%&*$#"
# Words of these letters alone need none of the tokenizer's normalising beyond lower case.
PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")


class SpelledLetters(dict):
    """Letter to the string that the tokenizer's vocabulary spells it with."""

    def __init__(self, tokenizer):
        super().__init__()
        self.tokenizer = tokenizer

    def __missing__(self, code: int) -> str:
        letter = self.tokenizer.normalizer.normalize_str(chr(code)) if self.tokenizer.normalizer else chr(code)
        self[code] = "".join(part for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(letter))
        return self[code]


class LetterEnds(dict):
    """Character to whether it still ends in a letter once the tokenizer has normalised it.

    Some letters become a letter and a mark, which the tokenizer joins to punctuation behind it.
    """

    def __init__(self, tokenizer):
        super().__init__()
        self.tokenizer = tokenizer

    def __missing__(self, char: str) -> bool:
        text = self.tokenizer.normalizer.normalize_str(char) if self.tokenizer.normalizer else char
        self[char] = char.isalpha() and text[-1:].isalpha()
        return self[char]


class TextEncoder:
    """Encodes Arrow text arrays into token ids exactly as ``Tokenizer.encode`` does per text.

    A cut is made only before a blank that stands alone, which both byte-level and white-space
    dropping tokenizers treat as a word boundary. Texts with other runs of white space or with the
    strings of special tokens are encoded whole.
    """

    def __init__(self, tokenizer_json: str, remembered: int = 250_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        special = [t["content"] for t in json.loads(tokenizer_json)["added_tokens"]]
        self.whole = "|".join([UNEVEN_BLANKS, *map(re.escape, special)])
        self.spelled = SpelledLetters(self.tokenizer)
        self.letter_ends = LetterEnds(self.tokenizer)
        # Ids of the pieces met lately, and of those met before them: words in use stay, others go.
        self.remembered = remembered
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row (unsigned 32-bit) and the start of each text's ids."""
        whole = pc.match_substring_regex(texts, self.whole)
        pieces = pc.split_pattern(pc.if_else(whole, "", texts), " ")
        words = pieces.flatten().dictionary_encode()
        codes = words.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        bounds = pieces.offsets.to_numpy().astype(np.int64) - pieces.offsets[0].as_py()
        distinct = words.dictionary.to_pylist()
        # The first piece of a text has no blank before it, which a blank behind it says; other pieces hold
        # none. A text to encode whole is one first piece.
        first = pa.array(pc.if_else(whole, texts, pc.list_element(pieces, 0))).dictionary_encode()
        codes[bounds[:-1]] = len(distinct) + first.indices.to_numpy(zero_copy_only=False)
        distinct += [p + " " for p in first.dictionary.to_pylist()]
        encoded = self._encode_distinct(distinct)
        values = np.frombuffer(b"".join(encoded), dtype="<u4")
        starts = starts_of(np.fromiter(map(len, encoded), dtype=np.int64, count=len(encoded)) // 4)
        lengths = (starts[1:] - starts[:-1])[codes]
        ends = starts_of(lengths)
        ids = values[np.repeat(starts[:-1][codes] - ends[:-1], lengths) + np.arange(ends[-1])]
        return ids, ends[bounds]

    def _encode_distinct(self, keys: list[str]) -> list[bytes]:
        recent, older = self.recent.get, self.older.get
        out = [recent(k) or older(k) for k in keys]
        new = [i for i, ids in enumerate(out) if ids is None]
        for i, ids in zip(new, self._encode_new([keys[i][:-1] if keys[i][-1:] == " " else " " + keys[i] for i in new])):
            out[i] = ids
        self.recent.update(zip(keys, out))
        for i in new:
            if len(keys[i]) > 64:
                self.recent.pop(keys[i], None)
        if len(self.recent) > self.remembered:
            self.recent, self.older = {}, self.recent
        return out

    def _encode_new(self, pieces: list[str]) -> list[bytes]:
        tokenize, spelled, plain, ends = self.tokenizer.model.tokenize, self.spelled, PLAIN_WORD.fullmatch, self.letter_ends
        recent, older = self.recent.get, self.older.get
        others: dict[str, bytes] = {}
        out: list[bytes | tuple[str, ...]] = []
        for piece in pieces:
            # Punctuation behind a letter starts a new word for the tokenizer, so "word," costs no
            # more than "word" and ",".
            stem = piece.rstrip(MARKS)
            if not stem or not ends[stem[-1]]:
                stem = piece
            if plain(stem):
                ids = stem[0] == " " and (recent(stem[1:]) or older(stem[1:]))
                out.append(ids or array("I", [t.id for t in tokenize(stem.translate(spelled))]).tobytes())
            else:
                others[stem] = b""
                out.append((stem,))
            if len(stem) < len(piece):
                tail = piece[len(stem) :]
                others[tail] = b""
                out[-1] = (out[-1], tail) if isinstance(out[-1], bytes) else (stem, tail)
        for texts in itertools.batched(list(others), 4096):
            for text, encoding in zip(texts, self.tokenizer.encode_batch_fast(list(texts), add_special_tokens=False)):
                others[text] = array("I", encoding.ids).tobytes()
        joined = lambda parts: b"".join(p if isinstance(p, bytes) else others[p] for p in parts)
        return [ids if isinstance(ids, bytes) else joined(ids) for ids in out]


@functools.lru_cache(maxsize=1)
def text_encoder(tokenizer_json: str, remembered: int = 250_000) -> TextEncoder:
    """The encoder of a tokenizer file, kept for the later tasks of a Python worker."""
    return TextEncoder(tokenizer_json, remembered)


def load_tokenizer(path: str) -> str:
    """Contents of a tokenizer file, read once where the job is planned and sent to its tasks."""
    with open(path, encoding="utf-8") as f:
        return f.read()
