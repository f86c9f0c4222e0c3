"""Hard negatives for contrastive training: rows of another label that score nearly as high as a positive.

Scores are exact integer inner products by the method of the Four Russians. For every anchor and group of
eight dimensions a table holds the sums of all 256 subsets of its components. A candidate is cut into bit
planes, one byte per group and plane, so a plane's product is one lookup per group, and the planes are put
together by shifting and adding. Anchors go out in blocks of bounded size, each against all rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from invoflow.llm.texts import shared_folder

# Anchors that are sent to the tasks at once: the bound of what the Spark driver holds.
ANCHOR_BLOCK = 10_000
# Candidates and anchors scored at once; the first candidates of a task are fewer and only set the bars.
SHARD, FIRST_SHARD, ANCHORS = 2048, 256, 128
GROUP = 8
LOWEST = -(1 << 62)


def in_steps(column: str, steps: int) -> Column:
    """Components in whole steps of 1/``steps``, rounded down; null for vectors with null or non-finite ones."""
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(column, lambda x: F.floor(x.cast("double") * steps)))


def _whole_groups(vectors: np.ndarray) -> np.ndarray:
    return np.pad(vectors, ((0, 0), (0, -vectors.shape[1] % GROUP)))


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """For each group of eight dimensions and each byte the sum of the chosen components, a column per anchor."""
    parts = _whole_groups(anchors).T.reshape(-1, GROUP, len(anchors))
    # Sums over all groups must fit as well; small whole numbers are added much faster.
    most = int(np.abs(parts).sum(axis=(0, 1)).max(initial=0))
    kind = np.int16 if most < 1 << 15 else np.int32 if most < 1 << 31 else np.int64
    tables = np.zeros((parts.shape[0], 1 << GROUP, len(anchors)), dtype=kind)
    for bit in range(GROUP):
        tables[:, 1 << bit : 2 << bit] = tables[:, : 1 << bit] + parts[:, None, bit].astype(kind)
    return tables


def bit_planes(vectors: np.ndarray) -> np.ndarray:
    """Packed bits of the components in two's complement: (plane, group, vector), the sign's plane first."""
    widest = max(int(vectors.max(initial=0)), -int(vectors.min(initial=0)) - 1)
    planes = widest.bit_length() + 1
    padded = _whole_groups(vectors)
    bits = [np.packbits((padded >> p & 1).astype(np.uint8), axis=1, bitorder="little").T for p in range(planes - 1, -1, -1)]
    return np.stack(bits)


def scores(tables: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Inner products of all candidates (rows) and anchors (columns)."""
    total = np.zeros((planes.shape[2], tables.shape[2]), dtype=np.int64)
    for at, plane in enumerate(planes):
        part = tables[0][plane[0]]
        for group in range(1, len(tables)):
            part += tables[group][plane[group]]
        # The highest plane carries the sign.
        total = -part.astype(np.int64) if at == 0 else (total << 1) + part
    return total


class Best:
    """The first ``k`` (score, id) of every slot, higher scores first and ties by smaller id."""

    def __init__(self, slots: int, k: int):
        self.k, self.bars = k, np.full(slots, LOWEST)
        self.slot, self.score, self.id = (np.zeros(0, dtype=np.int64) for _ in range(3))

    def add(self, slot: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        if not len(slot):
            return
        slot, score, ids = (np.concatenate(x) for x in ((self.slot, slot), (self.score, score), (self.id, ids)))
        order = np.lexsort((ids, -score, slot))
        slot, score, ids = slot[order], score[order], ids[order]
        place = np.arange(len(slot)) - np.searchsorted(slot, slot)
        kept = place < self.k
        self.slot, self.score, self.id = slot[kept], score[kept], ids[kept]
        full = place == self.k - 1
        self.bars[slot[full]] = score[full]


def _shards(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, labels and vectors of the rows with ``width`` components, in pieces of bounded size."""
    size = FIRST_SHARD
    for batch in batches:
        fitting = batch.filter(pa.array(np.diff(batch.column(2).offsets.to_numpy()) == width))
        start = 0
        while start < len(fitting):
            piece = fitting.slice(start, size)
            values = piece.column(2).flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
            yield piece.column(0).to_numpy(), piece.column(1).to_numpy(), values
            start, size = start + size, SHARD


def _scored(
    rows: DataFrame, anchors: np.ndarray, slots: np.ndarray, k: int, fits: Callable[..., np.ndarray]
) -> DataFrame:
    """Each task's ``k`` best rows per slot as (slot, id, score).

    ``slots`` gives the anchor of each slot, in ascending order; ``fits(ids, labels, scores, slots)`` tells
    which rows count for which of them.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(len(slots), k)
        parts = []
        for start in range(0, len(anchors), ANCHORS):
            mine = slice(*np.searchsorted(slots, [start, start + ANCHORS]))
            parts.append((subset_sums(anchors[start : start + ANCHORS]), mine, slots[mine] - start))
        for ids, labels, vectors in _shards(batches, anchors.shape[1]):
            planes = bit_planes(vectors)
            for tables, mine, column in parts:
                found = scores(tables, planes)[:, column]
                row, slot = np.nonzero((found >= best.bars[mine]) & fits(ids[:, None], labels[:, None], found, mine))
                best.add(slot + mine.start, found[row, slot], ids[row])
        yield pa.record_batch({"slot": best.slot, "id": best.id, "score": best.score})

    return rows.mapInArrow(search, "slot long, id long, score long")


def _first(found: DataFrame, k: int) -> DataFrame:
    """The tasks' rows put together: the first ``k`` of each slot with their rank."""
    order = Window.partitionBy("slot").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3, lowest: int = 50, highest: int = 95
) -> DataFrame:
    """For each anchor's best ``positives`` of its own label, the best ``negatives`` of other labels that score
    from ``lowest`` to ``highest`` percent of the positive.

    Both inputs have vec_id, label and vector (array of long without nulls); other columns don't matter. Rows
    with a null in one of the three take no part, and only vectors of the anchor's length are compared.
    Higher scores come first, ties by smaller vec_id; a row with the anchor's vec_id is never its positive.
    Of anchors with one vec_id and length the largest counts. Returns anchor_id, positive_id, rank (from 1),
    negative_id, positive_score and negative_score.
    """
    spark = rows.sparkSession
    complete = "vec_id IS NOT NULL AND label IS NOT NULL AND size(vector) > 0"
    rows = rows.where(complete).select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "vector")
    width = F.size("vector").alias("width")
    asked = anchors.where(complete).groupBy("vec_id", width).agg(F.max(F.struct("label", "vector")).alias("anchor"))
    folder = shared_folder(spark)
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    spark.createDataFrame([], schema).write.parquet(folder)
    for size, count in asked.groupBy("width").count().collect():
        blocks = -(-count // ANCHOR_BLOCK)
        for block in range(blocks):
            mine = asked.where((F.col("width") == size) & (F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block))
            table = mine.select("vec_id", "anchor.label", "anchor.vector").toPandas()
            if len(table):
                _mined(rows, table, positives, negatives, lowest, highest).write.mode("append").parquet(folder)
    return spark.read.schema(schema).parquet(folder)


def _mined(rows: DataFrame, anchors, positives: int, negatives: int, lowest: int, highest: int) -> DataFrame:
    """``hard_negatives`` of one block of anchors (a pandas table)."""
    ids, labels = anchors["vec_id"].to_numpy(np.int64), anchors["label"].to_numpy(np.int64)
    vectors = np.stack(anchors["vector"]).astype(np.int64)

    def alike(row_ids, row_labels, _, mine):
        return (row_labels == labels[mine]) & (row_ids != ids[mine])

    found = _first(_scored(rows, vectors, np.arange(len(ids)), positives, alike), positives)
    # At most ``positives`` rows for each anchor of the block.
    pairs = found.orderBy("slot", "rank").toPandas()
    anchor, bar = pairs["slot"].to_numpy(np.int64), pairs["score"].to_numpy(np.int64)

    def nearly(_, row_labels, found, mine):
        return (row_labels != labels[anchor[mine]]) & (100 * found >= lowest * bar[mine]) & (100 * found <= highest * bar[mine])

    spark = rows.sparkSession
    known = spark.createDataFrame(
        pa.table({"slot": np.arange(len(anchor)), "anchor_id": ids[anchor], "positive_id": pairs["id"].to_numpy(np.int64), "positive_score": bar}))
    chosen = _first(_scored(rows, vectors, anchor, negatives, nearly), negatives)
    return chosen.join(known, "slot").select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
