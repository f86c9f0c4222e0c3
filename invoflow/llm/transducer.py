"""Byte-pair encoding as a streaming transducer with bounded lookahead, and streaming decoding.

A merge decides about a token only through the text to its right up to a distance that follows from
the merge list. The encoder therefore reads a word in steps, emits every token that ends farther than
this distance from what it has read, and keeps only the rest, however long the word is.
"""

from __future__ import annotations

import hashlib
import json
from array import array
from bisect import bisect_left
from codecs import getincrementaldecoder
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from invoflow.llm.spelling import END, LETTERS, WordSplitter, each_distinct
from invoflow.llm.texts import read_corpus_table, starts_of, text_slices, tokenizer_file
from invoflow.llm.token_ids import load_tokenizer

# Letters that the encoder reads beyond the lookahead before it emits tokens.
STEP = 64
# Short words are remembered with their ids, up to so many.
REMEMBERED_LENGTH, REMEMBERED = 64, 300_000
ID_BITS = 24
ID_MASK = (1 << ID_BITS) - 1
NO_MERGE = 1 << 62


def sufficient_lookahead(merges: list[tuple[str, str]]) -> int:
    """Letters right of a token's end that can still change whether the token ends there.

    The merge of ``left`` and ``right`` can be prevented from the right only by an earlier merge that
    takes ``right``, or a part at the end of it before that part is joined. That merge can itself be
    prevented by a still earlier one farther right. The distance is the longest such chain.
    """
    joined = {}
    for rank, (left, right) in enumerate(merges):
        joined.setdefault(left + right, (rank, right))
    # For each left side: ranks of its merges, and the farthest reach among them so far.
    ranks: dict[str, list[int]] = {}
    reaches: dict[str, list[int]] = {}
    farthest = 1
    for rank, (left, right) in enumerate(merges):
        reach, part, before = 0, right, rank
        while part:
            found = bisect_left(ranks.get(part, []), before)
            if found:
                reach = max(reach, reaches[part][found - 1])
            before, part = joined.get(part, (0, ""))
        reach += len(right)
        ranks.setdefault(left, []).append(rank)
        kept = reaches.setdefault(left, [])
        kept.append(max(reach, kept[-1] if kept else 0))
        farthest = max(farthest, reach)
    return farthest


class Transducer:
    """Encodes spelled words by a merge list in constant memory."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]):
        self.ids = vocabulary
        # Rank and resulting id in one number, so the smallest number is the merge to apply next.
        self.merged = {
            (vocabulary[a], vocabulary[b]): rank << ID_BITS | vocabulary[a + b]
            for rank, (a, b) in reversed([*enumerate(merges)])
        }
        self.lookahead = sufficient_lookahead([(a.replace(END, "\n"), b.replace(END, "\n")) for a, b in merges])
        self.sizes = {i: len(t.removesuffix(END)) for t, i in vocabulary.items()}

    def join(self, tokens: list[int]) -> list[int]:
        """Apply the merges to all letters at once, lowest rank first, leftmost first."""
        rule = self.merged.get
        found = [*map(rule, zip(tokens, tokens[1:]), repeat(NO_MERGE))]
        while found and (best := min(found)) != NO_MERGE:
            at = found.index(best)
            tokens[at : at + 2] = [best & ID_MASK]
            del found[at]
            if at:
                found[at - 1] = rule((tokens[at - 1], tokens[at]), NO_MERGE)
            if at < len(found):
                found[at] = rule((tokens[at], tokens[at + 1]), NO_MERGE)
        return tokens

    def encode(self, letters: Iterable[str]) -> Iterator[int]:
        """Token ids of one word, emitted as soon as no later letter can change them."""
        held: list[int] = []
        last = None
        for letter in letters:
            if last is not None:
                held.append(self.ids[last])
            last = letter
            if len(held) >= self.lookahead + STEP:
                stable = len(held) - self.lookahead
                done = 0
                for token in self.join(held.copy()):
                    if done + self.sizes[token] > stable:
                        break
                    yield token
                    done += self.sizes[token]
                held = held[done:]
        if last is not None:
            held.append(self.ids[last + END])
            yield from self.join(held)


class TextTransducer:
    """Token ids of texts, equal to those of the tokenizer file's own library."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        self.splitter = WordSplitter(config)
        self.transducer = Transducer(config["model"]["vocab"], [tuple(m) for m in config["model"]["merges"]])
        self.known: dict[str, bytes] = {}
        self.known_words: dict[str, tuple[int, ...]] = {}

    def of_piece(self, piece: str) -> bytes:
        out, at = array("I"), 0
        for special in self.splitter.special_pattern.finditer(piece) if "<" in piece else ():
            out.extend(self._plain(piece[at : special.start()]))
            out.append(self.splitter.special[special[0]])
            at = special.end()
        out.extend(self._plain(piece[at:]))
        return out.tobytes()

    def _plain(self, text: str) -> Iterator[int]:
        known = self.known_words
        for word in self.splitter.words(text):
            if len(word) > REMEMBERED_LENGTH:
                yield from self.transducer.encode(word)
                continue
            if word not in known:
                if len(known) >= REMEMBERED:
                    known.clear()
                known[word] = tuple(self.transducer.encode(word))
            yield from known[word]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row and the start of each text's ids."""
        values, codes, bounds = each_distinct(texts, self.of_piece, self.known, REMEMBERED)
        ids = np.frombuffer(b"".join([values[c] for c in codes.tolist()]), dtype="<u4")
        sizes = np.fromiter(map(len, values), dtype=np.int64, count=len(values)) // 4
        return ids, starts_of(sizes[codes])[bounds]


class StreamingDecoder:
    """Decodes token ids into text as they arrive, keeping at most an unfinished character.

    Byte-level files give back the bytes that their letters stand for. A file without a decoder gives
    back its tokens as they are spelled, with one blank between two of them.
    """

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        vocabulary = config["model"]["vocab"]
        special = {t["id"]: t["content"].encode() for t in config["added_tokens"]}
        if config["decoder"] is None:
            self.between = b" "
            self.bytes = {i: token.encode() for token, i in vocabulary.items()} | special
        elif config["decoder"]["type"] == "ByteLevel":
            self.between = b""
            byte_of = {letter: byte for byte, letter in LETTERS.items()}
            self.bytes = {i: bytes(map(byte_of.__getitem__, token)) for token, i in vocabulary.items()} | special
        else:
            raise ValueError("this tokenizer file decodes in another way")
        self.restart()

    def restart(self) -> None:
        self.reader, self.started = getincrementaldecoder("utf-8")("replace"), False

    def feed(self, ids: list[int]) -> str:
        """Text that is complete after these further ids."""
        raw = self.between.join(map(self.bytes.__getitem__, ids))
        if self.started and ids:
            raw = self.between + raw
        self.started |= bool(ids)
        return self.reader.decode(raw)

    def finish(self) -> str:
        """What is left of an unfinished character; the decoder is then ready for another text."""
        rest = self.reader.decode(b"", final=True)
        self.restart()
        return rest


def encoded_digests(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode and decode every whole text of ``docs`` (doc_id, text); a null text counts as empty.

    Returns doc_id, n_tokens, and the SHA-256 digests of the ids (little-endian unsigned 32-bit
    integers) and of the decoded text in UTF-8.
    """
    tokenizer = load_tokenizer(tokenizer_path)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, decoder = TextTransducer(tokenizer), StreamingDecoder(tokenizer)
        for batch in text_slices(batches):
            ids, starts = encoder.encode(batch.column(1))
            of_ids, of_texts = [], []
            for a, b in zip(starts[:-1].tolist(), starts[1:].tolist()):
                of_ids.append(hashlib.sha256(ids[a:b]).hexdigest())
                text = hashlib.sha256()
                for at in range(a, b, 4096):
                    text.update(decoder.feed(ids[at : min(b, at + 4096)].tolist()).encode())
                text.update(decoder.finish().encode())
                of_texts.append(text.hexdigest())
            yield pa.record_batch({
                "doc_id": batch.column(0), "n_tokens": pa.array(starts[1:] - starts[:-1]),
                "ids_sha256": pa.array(of_ids, pa.string()), "decoded_sha256": pa.array(of_texts, pa.string()),
            })

    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return source.mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def encoded_documents_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of all documents encoded and decoded with the word-level tokenizer."""
    return encoded_digests(read_corpus_table(spark, base_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
