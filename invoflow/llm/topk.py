"""Exact top-k search by inner product over all vectors, pruned by score bounds (MaxScore).

A dimension is a query term and its column of values a posting list. Vectors are read in shards, and
each query orders its terms by how much they can add to a score there. It first sums the essential
terms for every vector of the shard; the other terms are looked up only for vectors that could still
enter the query's best so far, given what those terms can add at most. The tasks' results are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from invoflow.llm.texts import read_corpus_table, shared_folder

# Vectors per shard; the first shard of a task is smaller and only sets the queries' first bars.
SHARD, FIRST_SHARD = 8192, 512
# Queries that are sent to the tasks at once: the bound of what the Spark driver holds.
QUERY_BLOCK = 20_000
# Share of a query's possible score range that its essential terms cover.
ESSENTIAL = 0.8
# Terms looked up between two prunings.
PROBED = 8
LOWEST = -(1 << 62)


def competitive(query: np.ndarray, shard: np.ndarray, low: np.ndarray, high: np.ndarray, bar: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions and scores of the vectors of a shard that score at least ``bar``.

    ``shard`` has a row per term and a column per vector; ``low`` and ``high`` bound each row.
    """
    most, least = np.maximum(query * low, query * high), np.minimum(query * low, query * high)
    order = np.argsort(least - most, kind="stable")
    reach = np.cumsum((most - least)[order])
    essential = min(len(order), int(np.searchsorted(reach, ESSENTIAL * reach[-1])) + 1)
    # What the terms from each place in the order on can add at most.
    rest = np.append(np.cumsum(most[order][::-1])[::-1], 0)
    scores = query[order[:essential]] @ shard[order[:essential]]
    alive = np.flatnonzero(scores >= bar - rest[essential])
    scores = scores[alive]
    for at in range(essential, len(order), PROBED):
        terms = order[at : at + PROBED]
        scores = scores + query[terms] @ shard[np.ix_(terms, alive)]
        kept = scores >= bar - rest[min(at + PROBED, len(order))]
        alive, scores = alive[kept], scores[kept]
    return alive, scores


def shards(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and values (a row per term) of the vectors with ``width`` terms, shard by shard."""
    ids, rows, size = [], [], FIRST_SHARD
    for batch in batches:
        sizes = np.diff(batch.column(1).offsets.to_numpy())
        fitting = batch.filter(pa.array(sizes == width))
        values = fitting.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
        ids.append(fitting.column(0).to_numpy(zero_copy_only=False))
        rows.append(values)
        while sum(map(len, ids)) >= size:
            all_ids, all_rows = np.concatenate(ids), np.concatenate(rows)
            yield all_ids[:size], all_rows[:size].T
            ids, rows, size = [all_ids[size:]], [all_rows[size:]], SHARD
    if sum(map(len, ids)):
        yield np.concatenate(ids), np.concatenate(rows).T


def search_block(vectors: DataFrame, query_ids: np.ndarray, queries: np.ndarray, k: int) -> DataFrame:
    """Each task's k best vectors (query_id, vec_id, score) for a block of queries of one width."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best_ids = [np.zeros(0, dtype=np.int64)] * len(queries)
        best = [np.zeros(0, dtype=np.int64)] * len(queries)
        for ids, shard in shards(batches, queries.shape[1]):
            low, high = shard.min(axis=1), shard.max(axis=1)
            top = float(np.abs(queries).max()) * float(max(abs(low.min()), abs(high.max()))) * len(shard)
            # Sums below 2**53 are exact in floating point, which is much faster.
            kind = np.float64 if top < 2**53 else np.int64
            shard, low, high = np.ascontiguousarray(shard, dtype=kind), low.astype(kind), high.astype(kind)
            for q, query in enumerate(queries.astype(kind)):
                bar = best[q][-1] if len(best[q]) == k else LOWEST
                at, scores = competitive(query, shard, low, high, bar)
                other = ids[at] != query_ids[q]
                if other.any():
                    scores = np.concatenate([best[q], scores[other].astype(np.int64)])
                    found = np.concatenate([best_ids[q], ids[at][other]])
                    order = np.lexsort((found, -scores))[:k]
                    best[q], best_ids[q] = scores[order], found[order]
        yield pa.record_batch({
            "query_id": pa.array(np.repeat(query_ids, [len(b) for b in best])),
            "vec_id": pa.array(np.concatenate(best_ids)),
            "score": pa.array(np.concatenate(best)),
        })

    return vectors.mapInArrow(search, "query_id long, vec_id long, score long")


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The k rows of ``vectors`` with the highest inner product for each row of ``queries``.

    Both have ``vec_id`` and ``vector`` (array of long without nulls). Vectors with the query's
    ``vec_id`` or another length are no candidates; ties go to the smaller ``vec_id``. Of queries with
    one ``vec_id`` and length the largest vector counts. Returns query_id, rank (from 1), vec_id and
    score.
    """
    spark = vectors.sparkSession
    asked = queries.where("vec_id IS NOT NULL AND size(vector) > 0").groupBy("vec_id").agg(F.max("vector").alias("vector"))
    sizes = asked.groupBy(F.size("vector").alias("width")).count().collect()
    folder = shared_folder(spark)
    spark.createDataFrame([], "query_id long, vec_id long, score long").write.parquet(folder)
    vectors = vectors.where("vec_id IS NOT NULL").select("vec_id", "vector")
    for width, count in sizes:
        blocks = -(-count // QUERY_BLOCK)
        for block in range(blocks):
            mine = asked.where((F.size("vector") == width) & (F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block))
            rows = mine.toPandas()
            if len(rows):
                found = search_block(vectors, rows["vec_id"].to_numpy(), np.stack(rows["vector"]), k)
                found.write.mode("append").parquet(folder)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        spark.read.schema("query_id long, vec_id long, score long").parquet(folder)
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest_vectors_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 10 nearest embeddings of every hundredth one, on components in steps of 1/1024.

    Null embeddings and those with null or non-finite components take no part.
    """
    rows = read_corpus_table(spark, base_dir, "embeddings")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024))
    vectors = rows.where(F.col("embedding").isNotNull() & finite).select("vec_id", steps.alias("vector"))
    return top_k(vectors, vectors.where(F.col("vec_id") % 100 == 0))
