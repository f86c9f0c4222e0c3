"""Packing documents into fixed-length training sequences with few sequences and no truncation.

Linear grouping: the lengths of large documents are rounded up to the largest of their group of
about equal cardinality, sequences are composed of these few sizes, the actual documents take the
places of the rounded ones, and small documents go where they fit best. All of this is worked out on
the histogram of lengths, which is bounded by the sequence length; the documents then find their
places by their number among those of equal length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from invoflow.llm.texts import give_back_memory, read_corpus_table, starts_of, stored, text_slices, tokenizer_file
from invoflow.llm.token_ids import load_tokenizer, text_encoder

CAPACITY = 4096
# Words whose ids a worker keeps at least; more would save time, but takes memory beside the pieces.
REMEMBERED = 150_000
# Pieces above a part of a sequence are large: they are grouped and composed, not just fitted. Which
# part and how many groups serve best depends on the lengths, so the best of these plans is kept.
GROUPINGS = [(1 / 2, 40), (2 / 5, 160), (1 / 3, 160), (1 / 4, 40), (1 / 8, 40)]

PIECE_SCHEMA = "doc_id long, piece int, start long, length int, ids_crc32 long, task int, nth long"


class Plan:
    """Places for all pieces of a histogram: runs of equal pieces put into consecutive sequences.

    Run j takes the pieces of ``length[j]`` from number ``first[j]`` on, ``each[j]`` per sequence,
    beginning at ``sequence[j]`` and, within each sequence, at ``offset[j]``.
    """

    def __init__(self, counts: np.ndarray, capacity: int, large_part: float, groups: int):
        self.capacity = capacity
        self.groups = groups
        self.left = counts.astype(np.int64).copy()
        self.taken = np.zeros(capacity + 1, dtype=np.int64)
        self.runs: list[tuple[int, int, int, int, int]] = []
        self.sequences = 0
        # Sequences with room, as (first, count) by their room, and the sorted rooms in use.
        self.open: dict[int, list[tuple[int, int]]] = {}
        self.rooms: list[int] = []
        self._compose(int(capacity * large_part))
        for length in range(capacity, 0, -1):
            self._fit(length)
        self.runs.sort()
        self.length, self.first, self.each, self.sequence, self.offset = (
            np.array(self.runs, dtype=np.int64).reshape(-1, 5).T
        )

    def place(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the pieces with the given lengths and numbers among equals."""
        span = int(self.taken.max()) + 1
        run = np.searchsorted(self.length * span + self.first, length * span + number, side="right") - 1
        nth = number - self.first[run]
        return self.sequence[run] + nth // self.each[run], self.offset[run] + nth % self.each[run] * length

    def _compose(self, above: int) -> None:
        """Compose sequences of the pieces longer than ``above`` from one rounded size per group."""
        lengths = np.arange(self.capacity, above, -1)
        total = self.left[lengths].sum()
        if not total:
            return
        group = (np.cumsum(self.left[lengths]) - self.left[lengths]) * self.groups // total
        used = self.left[lengths] > 0
        members = [lengths[used & (group == g)] for g in np.unique(group[used])]
        sizes = [int(m[0]) for m in members]
        remaining = [int(self.left[m].sum()) for m in members]
        while any(remaining):
            chosen = self._fullest(sizes, remaining)
            times = min(remaining[g] // n for g, n in chosen.items())
            self._substitute([members[g] for g, n in chosen.items() for _ in range(n)], times)
            for g, n in chosen.items():
                remaining[g] -= n * times

    def _fullest(self, sizes: list[int], remaining: list[int]) -> dict[int, int]:
        """The composition with the largest remaining size that fills a sequence most."""
        must = next(g for g, n in enumerate(remaining) if n)
        room = self.capacity - sizes[must]
        # last[s]: the group added last to reach the sum s (-1: not reached), and how many of it.
        last = np.full(room + 1, -1, dtype=np.int64)
        many = np.zeros(room + 1, dtype=np.int64)
        last[0] = len(sizes)
        for g in range(must, len(sizes)):
            most = min(remaining[g] - (g == must), room // sizes[g])
            before = last >= 0
            for n in range(1, most + 1):
                reached = np.zeros(room + 1, dtype=bool)
                reached[n * sizes[g] :] = before[: room + 1 - n * sizes[g]]
                new = reached & (last < 0)
                last[new], many[new] = g, n
        chosen = {must: 1}
        at = int(np.flatnonzero(last >= 0)[-1])
        while at:
            g, n = int(last[at]), int(many[at])
            chosen[g] = chosen.get(g, 0) + n
            at -= n * sizes[g]
        return chosen

    def _substitute(self, slots: list[np.ndarray], times: int) -> None:
        """Fill ``times`` new sequences with actual pieces, one per slot, from each slot's lengths."""
        rows = [(self.sequences, times, 0)]
        self.sequences += times
        for lengths in slots:
            filled = []
            for first, count, offset in rows:
                while count:
                    length = int(lengths[np.flatnonzero(self.left[lengths])[0]])
                    n = min(count, int(self.left[length]))
                    self._take(length, n, 1, first, offset)
                    filled.append((first, n, offset + length))
                    first, count = first + n, count - n
            rows = filled
        for first, count, offset in rows:
            self._leave_open(self.capacity - offset, first, count)

    def _fit(self, length: int) -> None:
        """Put all remaining pieces of a length where they leave the least room."""
        while left := int(self.left[length]):
            at = bisect_left(self.rooms, length)
            if at == len(self.rooms):
                count = -(-left // (self.capacity // length))
                self._leave_open(self.capacity, self.sequences, count)
                self.sequences += count
                continue
            room = self.rooms[at]
            first, count = self.open[room].pop()
            if not self.open[room]:
                del self.open[room], self.rooms[at]
            each = min(room // length, left)
            full = min(count, left // each)
            self._take(length, each * full, each, first, self.capacity - room)
            self._leave_open(room - each * length, first, full)
            self._leave_open(room, first + full, count - full)

    def _take(self, length: int, n: int, each: int, sequence: int, offset: int) -> None:
        self.runs.append((length, int(self.taken[length]), each, sequence, offset))
        self.taken[length] += n
        self.left[length] -= n

    def _leave_open(self, room: int, first: int, count: int) -> None:
        if room and count:
            if room not in self.open:
                self.open[room] = []
                insort(self.rooms, room)
            self.open[room].append((first, count))


def best_plan(counts: np.ndarray, capacity: int = CAPACITY) -> Plan:
    """The plan with the fewest sequences for ``counts[n]`` pieces of each length n."""
    return min((Plan(counts, capacity, *g) for g in GROUPINGS), key=lambda plan: plan.sequences)


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = CAPACITY) -> DataFrame:
    """Pack the token ids of ``docs`` (doc_id, text) into sequences of at most ``capacity`` ids.

    Each document is its ids and ``end_id``; only documents above ``capacity`` are cut. A null text
    counts as empty; each row is a document of its own, also where ``doc_id`` repeats or is null.
    Returns one row per piece: ``doc_id``, ``piece``, ``start`` (ids of the document before it),
    ``length``, ``ids_crc32``, ``sequence_id`` and ``offset`` within the sequence.
    """
    tokenizer = load_tokenizer(tokenizer_path)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = text_encoder(tokenizer, REMEMBERED), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, dtype=np.int64)
        for batch in text_slices(batches):
            ids, starts = encoder.encode(batch.column(1))
            raw = np.insert(ids, starts[1:], end_id).astype("<u4").tobytes()
            starts = starts + np.arange(len(starts))
            total = starts[1:] - starts[:-1]
            pieces = -(-total // capacity)
            doc = np.repeat(np.arange(len(total)), pieces)
            piece = np.arange(len(doc)) - np.repeat(starts_of(pieces)[:-1], pieces)
            length = np.minimum(capacity, total[doc] - piece * capacity)
            begin = starts[:-1][doc] + piece * capacity
            # Number of each piece among this task's pieces of the same length.
            order = np.argsort(length, kind="stable")
            found = np.bincount(length, minlength=capacity + 1)
            nth = np.empty(len(doc), dtype=np.int64)
            nth[order] = np.arange(len(doc)) - starts_of(found)[:-1][length[order]]
            nth += seen[length]
            seen += found
            yield pa.record_batch({
                "doc_id": batch.column(0).take(pa.array(doc)), "piece": pa.array(piece, pa.int32()),
                "start": pa.array(piece * capacity), "length": pa.array(length, pa.int32()),
                "ids_crc32": pa.array([zlib.crc32(raw[4 * b : 4 * (b + n)]) for b, n in zip(begin, length)], pa.int64()),
                "task": pa.array(np.full(len(doc), task), pa.int32()), "nth": pa.array(nth),
            })
        give_back_memory()

    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    # Stored, because the numbers hold only for the run of the tasks that gave them.
    pieces = stored(source.mapInArrow(cut, PIECE_SCHEMA))
    found = pieces.groupBy("task", "length").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = found.select("task", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    # At most one row per length up to the capacity.
    histogram = found.groupBy("length").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(capacity + 1, dtype=np.int64)
    counts[histogram["length"]] = histogram["n"]
    plan = best_plan(counts, capacity)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number = batch["before"].to_numpy() + batch["nth"].to_numpy()
            sequence, offset = plan.place(batch["length"].to_numpy().astype(np.int64), number)
            kept = [batch[c] for c in ("doc_id", "piece", "start", "length", "ids_crc32")]
            yield pa.record_batch(
                [*kept[:3], kept[3].cast(pa.int64()), kept[4], pa.array(sequence), pa.array(offset)],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"],
            )

    return pieces.join(before, ["task", "length"]).mapInArrow(
        place,
        "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long",
    )


def packed_documents_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pack all documents, encoded with the word-level tokenizer and ended by id 1, into 4096 ids each."""
    return pack_documents(read_corpus_table(spark, base_dir, "documents"), tokenizer_file("word_bpe_49k.json"), 1)
