"""How word-level tokenizer files spell text: lower-cased words in letters that stand for bytes."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

END = "</w>"
MARKS = ".,;:!?|%&*$#"
PLAIN_WORD = regex.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte: printable Latin-1 characters for themselves, the other
    bytes, in order, for the characters from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) if b in printable else chr(256 + others.index(b)) for b in range(256)}


LETTERS = byte_letters()
LATIN = {i: "".join(LETTERS[b] for b in chr(i).lower().encode()) for i in range(256)}


def spelled(word: str) -> str:
    return "".join(LETTERS[b] for b in word.encode())


class WordSplitter:
    """Splits text into spelled words by the normaliser and the pattern of a tokenizer file.

    Covers files that compose characters (NFC), lower-case them one by one, drop white space and
    split by one pattern; others are refused.
    """

    def __init__(self, config: dict):
        steps = [s["type"] for s in config["normalizer"]["normalizers"]]
        split = config["pre_tokenizer"]["pretokenizers"][0]
        if steps != ["NFC", "Replace", "Lowercase"] or split["type"] != "Split" or not split["invert"]:
            raise ValueError("this tokenizer file normalises or splits text in another way")
        space = r"\p{White_Space}"
        self.pattern = regex.compile(split["pattern"]["Regex"].replace(r"^\s", "^" + space).replace(r"\s", space))
        self.special = {t["content"]: t["id"] for t in config["added_tokens"]}
        self.special_pattern = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")

    def words(self, piece: str) -> list[str]:
        """Spelled words of a text without special tokens."""
        stem = piece.rstrip(MARKS)
        if PLAIN_WORD.fullmatch(stem):
            return [stem.translate(LATIN), piece[len(stem) :]] if len(stem) < len(piece) else [stem.translate(LATIN)]
        text = unicodedata.normalize("NFC", piece)
        return [spelled(w) for w in self.pattern.findall("".join(map(str.lower, text)))]


def each_distinct(texts: pa.Array, compute: Callable, known: dict, remembered: int) -> tuple[list, np.ndarray, np.ndarray]:
    """``compute`` every distinct blank-separated piece of ``texts`` once.

    Returns the distinct pieces' values, the number of the value at each place, and the first place
    of each text followed by the end. ``known`` keeps values of short pieces between calls, for up to
    about ``remembered`` pieces.
    """
    pieces = pc.split_pattern(texts, " ")
    encoded = pieces.flatten().dictionary_encode()
    if len(known) > remembered:
        known.clear()
    values = []
    for piece in encoded.dictionary.to_pylist():
        value = known.get(piece)
        if value is None:
            value = compute(piece)
            if len(piece) <= 64:
                known[piece] = value
        values.append(value)
    bounds = pieces.offsets.to_numpy().astype(np.int64) - pieces.offsets[0].as_py()
    return values, encoded.indices.to_numpy(zero_copy_only=False).astype(np.int64), bounds
