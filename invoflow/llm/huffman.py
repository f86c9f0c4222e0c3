"""Token ids of a corpus as canonical, length-limited Huffman codes in independently readable blocks.

Format: a folder with two Parquet datasets. ``code`` holds one row per used id: ``id`` and the
``length`` of its code in bits; the codes follow from the lengths (canonical: shorter codes first,
then smaller ids). ``blocks`` holds the documents in ascending ``doc_id`` order, file by file and
row by row. A block is a run of whole documents that can be decoded alone:

* ``part``, ``block``: position of the block; ``start``: ids of the part before it; ``n_tokens``: its ids
* ``doc_ids`` (64-bit, with ``null_ids`` flags) and ``counts`` (64-bit): one entry per document
* ``checkpoints`` (64-bit): bit offset of every 256th id of each document, from its first id on
* ``bits``: the codes, each document starting on a byte
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from invoflow.llm.texts import (
    read_corpus_table, shared_folder, starts_of, stored, text_slices, tokenizer_file,
)
from invoflow.llm.token_ids import load_tokenizer, text_encoder

MAX_LENGTH = 18
STRIDE = 256
BLOCK_TOKENS = 1 << 19
PART_TOKENS = 1 << 24

BLOCK_SCHEMA = (
    "part int, block int, start long, n_tokens long, doc_ids binary, null_ids binary, counts binary, "
    "checkpoints binary, bits binary"
)


def code_lengths(counts: np.ndarray, limit: int = MAX_LENGTH) -> np.ndarray:
    """Code length in bits for each count (0 where the count is 0), none above ``limit``.

    Package-merge: at each of ``limit`` levels the symbols are merged with pairs of the level
    before; a symbol gets one bit for each level at which it is among the cheapest items taken.
    """
    lengths = np.zeros(len(counts), dtype=np.int64)
    order = np.flatnonzero(counts)
    order = order[np.argsort(counts[order], kind="stable")]
    n = len(order)
    if n < 2:
        lengths[order] = 1
        return lengths
    if n > 1 << limit:
        raise ValueError(f"{n} symbols need codes of more than {limit} bits")
    weights = counts[order].astype(np.float64)
    level, symbols_before = weights, [np.arange(n + 1)]
    for _ in range(limit - 1):
        pairs = level[: len(level) // 2 * 2].reshape(-1, 2).sum(axis=1)
        merged = np.concatenate([weights, pairs])
        rank = np.argsort(merged, kind="stable")
        level = merged[rank]
        symbols_before.append(starts_of(rank < n))
    taken = 2 * n - 2
    for before in reversed(symbols_before):
        symbols = before[taken]
        lengths[order[:symbols]] += 1
        taken = 2 * (taken - symbols)
    return lengths


class CanonicalCode:
    """Codes and decoding table that follow from the code lengths."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.uint64)
        self.width = max(1, int(lengths.max(initial=1)))
        used = np.flatnonzero(lengths)
        used = used[np.lexsort((used, lengths[used]))]
        room = np.left_shift(1, self.width - lengths[used])
        first = starts_of(room)[:-1]
        self.codes = np.zeros(len(lengths), dtype=np.uint64)
        self.codes[used] = first >> (self.width - lengths[used])
        # One entry per possible next ``width`` bits: the id and its length.
        self.ids = np.zeros(1 << self.width, dtype=np.uint32)
        self.steps = np.ones(1 << self.width, dtype=np.uint8)
        self.ids[: room.sum()] = np.repeat(used, room)
        self.steps[: room.sum()] = np.repeat(lengths[used], room)

    def encode(self, ids: np.ndarray, starts: np.ndarray) -> tuple[bytes, np.ndarray, np.ndarray]:
        """Bits of all runs of ids bounded by ``starts``, the first byte of each run (and the end),
        and the bit offset of every id in its run."""
        length = self.lengths[ids].astype(np.int64)
        bits = starts_of(length)
        first_byte = starts_of((bits[starts[1:]] - bits[starts[:-1]] + 7) // 8)
        counts = starts[1:] - starts[:-1]
        within = bits[:-1] - np.repeat(bits[starts[:-1]], counts)
        at = within + np.repeat(8 * first_byte[:-1], counts)
        word = at >> 5
        shifted = self.codes[ids] << (64 - length - (at & 31)).astype(np.uint64)
        size = int(first_byte[-1]) // 4 + 2
        # Codes never overlap, so adding their bits joins them; sums below 2**32 are exact.
        words = np.bincount(word, (shifted >> np.uint64(32)).astype(np.float64), size)
        words += np.bincount(word + 1, (shifted & np.uint64(0xFFFFFFFF)).astype(np.float64), size)
        return words.astype(">u4").tobytes()[: first_byte[-1]], first_byte, within

    def decode(self, bits: bytes, at: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Ids of runs that start at bit offsets ``at`` and hold ``counts`` ids, one after another.

        All runs advance together, one id per step, each by one look into the table.
        """
        raw = np.frombuffer(bits + b"\0" * 4, dtype=np.uint8).astype(np.uint32)
        window = raw[:-3] << 24 | raw[1:-2] << 16 | raw[2:-1] << 8 | raw[3:]
        order = np.argsort(-counts, kind="stable")
        at, left = at[order].copy(), counts[order]
        target = starts_of(counts)[:-1][order]
        out = np.zeros(int(counts.sum()), dtype=np.uint32)
        mask = (1 << self.width) - 1
        active = len(order)
        for step in range(int(counts.max(initial=0))):
            active = int(np.searchsorted(-left, -step, side="left"))
            here = at[:active]
            key = (window[here >> 3] >> (32 - self.width - (here & 7)).astype(np.uint32)) & mask
            out[target[:active] + step] = self.ids[key]
            at[:active] += self.steps[key]
        return out


def write_token_files(docs: DataFrame, tokenizer_path: str, end_id: int, folder: str) -> None:
    """Encode ``docs`` (doc_id, text) and write their ids to ``folder`` in the format above.

    Every document ends with ``end_id``; a null text counts as empty; documents with equal or null
    ``doc_id`` are all kept, nulls first, equal ids in the order of their ids' bytes. An empty
    table gives an empty folder of blocks.
    """
    spark = docs.sparkSession
    tokenizer = load_tokenizer(tokenizer_path)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        total = np.zeros(1, dtype=np.int64)
        for batch in text_slices(batches):
            ids, starts = encoder.encode(batch.column(1))
            kind = "<u2" if ids.max(initial=end_id) < 1 << 16 else "<u4"
            ids = np.insert(ids.astype(kind), starts[1:], end_id)
            found = np.bincount(ids, minlength=len(total))
            found[: len(total)] += total
            total = found
            raw, starts = ids.tobytes(), (starts + np.arange(len(starts))) * ids.itemsize
            yield pa.record_batch({
                "doc_id": batch.column(0),
                "width": pa.array(np.full(len(batch), ids.itemsize, dtype=np.int32)),
                "ids": pa.array([raw[a:b] for a, b in zip(starts[:-1], starts[1:])], pa.binary()),
                "counts": pa.nulls(len(batch), pa.list_(pa.int64())),
            })
        # The last row of a task says how often it met each id.
        yield pa.record_batch({
            "doc_id": pa.nulls(1, pa.int64()), "width": pa.nulls(1, pa.int32()), "ids": pa.nulls(1, pa.binary()),
            "counts": pa.array([total.tolist()], pa.list_(pa.int64())),
        })

    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    written = stored(source.mapInArrow(tokenize, "doc_id long, width int, ids binary, counts array<long>"))
    tokens = written.where("width IS NOT NULL").select("doc_id", "width", "ids")

    # One row per used id: bounded by the vocabulary, whatever the size of the corpus.
    counted = (
        written.select(F.posexplode("counts").alias("id", "n")).where("n > 0")
        .groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    )
    counts = np.zeros(int(counted["id"].max()) + 1 if len(counted) else 1, dtype=np.int64)
    counts[counted["id"]] = counted["n"]
    lengths = code_lengths(counts)
    rows = [(int(i), int(lengths[i])) for i in np.flatnonzero(lengths)]
    spark.createDataFrame(rows, "id long, length int").coalesce(1).write.parquet(f"{folder}/code")

    parts = max(1, -(-int(counts.sum()) // PART_TOKENS))
    cuts = tokens.agg(F.percentile_approx("doc_id", [i / parts for i in range(1, parts)] or [0.5], 100_000)).first()[0]
    cuts = np.unique(np.array(cuts if parts > 1 and cuts else [], dtype=np.int64))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = CanonicalCode(lengths)
        for batch in batches:
            for start in range(0, len(batch), 512):
                piece = batch.slice(start, 512)
                width = piece.column(1).to_pylist()
                runs = [np.frombuffer(x.as_buffer(), dtype=f"<u{w}") for w, x in zip(width, piece.column(2))]
                count = np.array([len(r) for r in runs], dtype=np.int64)
                starts = starts_of(count)
                bits, first_byte, within = code.encode(np.concatenate(runs).astype(np.int64), starts)
                marks = [within[a:b:STRIDE].astype("<i8").tobytes() for a, b in zip(starts[:-1], starts[1:])]
                doc_id = piece.column(0)
                part = np.searchsorted(cuts, doc_id.fill_null(-(1 << 63)).to_numpy(), side="right")
                yield pa.record_batch({
                    "part": pa.array(part, pa.int32()), "doc_id": doc_id, "n": pa.array(count),
                    "marks": pa.array(marks, pa.binary()),
                    "bits": pa.array([bits[a:b] for a, b in zip(first_byte[:-1], first_byte[1:])], pa.binary()),
                })

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, block, start, size, held = None, 0, 0, 0, []
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if held and (row[0] != part or size >= BLOCK_TOKENS):
                    yield _block(part, block, start, held)
                    block, start, size, held = block + 1, start + size, 0, []
                if row[0] != part:
                    part, block, start = row[0], 0, 0
                held.append(row)
                size += row[2]
        if held:
            yield _block(part, block, start, held)

    (
        tokens.mapInArrow(encode, "part int, doc_id long, n long, marks binary, bits binary")
        .repartitionById(len(cuts) + 1, "part").sortWithinPartitions("part", "doc_id", "n", "bits")
        .mapInArrow(blocks, BLOCK_SCHEMA)
        .write.option("compression", "none").parquet(f"{folder}/blocks")
    )


def _block(part: int, block: int, start: int, rows: list[tuple]) -> pa.RecordBatch:
    doc_ids = np.array([r[1] or 0 for r in rows], dtype="<i8")
    shift = 8 * starts_of(np.array([len(r[4]) for r in rows], dtype=np.int64))
    marks = [np.frombuffer(r[3], dtype="<i8") + s for r, s in zip(rows, shift)]
    values = {
        "part": part, "block": block, "start": start, "n_tokens": sum(r[2] for r in rows), "doc_ids": doc_ids.tobytes(),
        "null_ids": bytes(r[1] is None for r in rows),
        "counts": np.array([r[2] for r in rows], dtype="<i8").tobytes(),
        "checkpoints": np.concatenate(marks).astype("<i8").tobytes(), "bits": b"".join(r[4] for r in rows),
    }
    kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), *[pa.binary()] * 5]
    return pa.record_batch([pa.array([v], k) for v, k in zip(values.values(), kinds)], names=list(values))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Decode a folder written by ``write_token_files``.

    One row per document: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and
    ``ids`` (unsigned 32-bit little-endian integers).
    """
    code_rows = spark.read.schema("id long, length int").parquet(f"{folder}/code").toPandas()
    lengths = np.zeros(int(code_rows["id"].max()) + 1 if len(code_rows) else 1, dtype=np.int64)
    lengths[code_rows["id"]] = code_rows["length"]
    files = spark.read.schema(BLOCK_SCHEMA).parquet(f"{folder}/blocks")
    # One total per part; a part holds millions of ids, so the list stays short.
    totals = files.groupBy("part").agg(F.sum("n_tokens").alias("n")).orderBy("part").toPandas()
    part_start = dict(zip(totals["part"].tolist(), starts_of(totals["n"].to_numpy()).tolist()))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = CanonicalCode(lengths)
        for batch in batches:
            for part, start, doc_ids, nulls, counts, marks, bits in zip(*(c.to_pylist() for c in batch.columns)):
                counts = np.frombuffer(counts, dtype="<i8")
                runs = -(-counts // STRIDE)
                sizes = np.full(int(runs.sum()), STRIDE, dtype=np.int64)
                sizes[np.cumsum(runs) - 1] = counts - (runs - 1) * STRIDE
                raw = code.decode(bits, np.frombuffer(marks, dtype="<i8"), sizes).astype("<u4").tobytes()
                starts = starts_of(counts)
                yield pa.record_batch({
                    "doc_id": pa.array(np.frombuffer(doc_ids, dtype="<i8"), mask=np.frombuffer(nulls, dtype=bool)),
                    "start": pa.array(starts[:-1] + start + part_start[part]),
                    "n_tokens": pa.array(counts),
                    "ids": pa.array([raw[4 * a : 4 * b] for a, b in zip(starts[:-1], starts[1:])], pa.binary()),
                })

    columns = ["part", "start", "doc_ids", "null_ids", "counts", "checkpoints", "bits"]
    return files.select(columns).mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")


def token_file_digests_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the byte-level ids of all documents as token files and digest what is read back.

    Returns doc_id, start, n_tokens and ids_crc32 (of the ids as little-endian 32-bit integers).
    """
    folder = shared_folder(spark)
    write_token_files(read_corpus_table(spark, base_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), 2, folder)
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
