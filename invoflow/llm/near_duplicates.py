"""Near-duplicate documents by BagMinHash signatures of their word shingles.

A document is the multiset of its runs of five words; two documents are near duplicates if the
multisets overlap by at least SIMILARITY (weighted Jaccard). A shingle's weight, its count, is cut
into strips [0, 1), [1, 2), [2, 4), [4, 8) and so on. Each strip is a Poisson process whose points have a
place within the strip and belong to one of the signature's components; points above the weight do not
count. A component's first point is then shared by two documents with the probability of their
similarity. Signatures are cut into bands, and documents that share a band are candidates. They are
first compared with a few central ones; where that leaves several classes, a join on rare shingles finds
every link that remains. Linked documents form classes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from invoflow.llm.texts import give_back_memory, read_corpus_table, starts_of, stored, text_slices

SHINGLE = 5
SIMILARITY = 0.8
# 16 bands of 4 components are shared by 99.98 % of the pairs at the least similarity.
BANDS, ROWS = 16, 4
COMPONENTS = BANDS * ROWS
# Bytes of text worked on at once; every word takes many times its size in between.
SLICE_BYTES = 2 << 20
# Bands that are paired in the second round: each with those so many places on.
BAND_STEPS = (1, 2, 3)


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that each output bit depends on all input bits."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def shingle_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of all texts as (text number, 48-bit hash, count), in the order of the texts.

    A text of fewer than five words is one shingle, a text without words has none.
    """
    split = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(texts))
    words = split.flatten().dictionary_encode()
    known = words.dictionary.to_pylist()
    hashes = pd.util.hash_array(np.array([*known, ""], dtype=object)[: len(known)], categorize=False).astype(np.uint64)
    hashes[[i for i, w in enumerate(known) if not w]] = 0
    word = np.append(hashes[words.indices.to_numpy(zero_copy_only=False)], np.zeros(SHINGLE, dtype=np.uint64))
    starts = split.offsets.to_numpy().astype(np.int64) - split.offsets[0].as_py()
    sizes = starts[1:] - starts[:-1]
    sizes[sizes == 1] -= word[starts[:-1][sizes == 1]] == 0
    shingles = np.where(sizes > 0, np.maximum(1, sizes - SHINGLE + 1), 0)
    text = np.repeat(np.arange(len(sizes)), shingles)
    at = np.repeat(starts[:-1] - starts_of(shingles)[:-1], shingles) + np.arange(len(text))
    key = np.zeros(len(text), dtype=np.uint64)
    for n in range(SHINGLE):
        inside = at + n < starts[1:][text]
        key = mixed(key + np.where(inside, word[at + n], np.uint64(0)) + np.uint64(n + 1))
    both = np.sort(text.astype(np.uint64) << np.uint64(48) | key >> np.uint64(16))
    first = np.flatnonzero(np.r_[True, both[1:] != both[:-1]][: len(both)])
    counts = np.diff(np.append(first, len(both)))
    return (both[first] >> np.uint64(48)).astype(np.int64), both[first] & np.uint64((1 << 48) - 1), counts


def bag_signatures(text: np.ndarray, shingle: np.ndarray, count: np.ndarray, texts: int) -> np.ndarray:
    """Signature of each text: for each component, which point of all its shingles comes first."""
    # One process per strip that a weight reaches: strip s > 0 covers the weights [2**(s-1), 2**s).
    strips = np.ceil(np.log2(count)).astype(np.int64) + 1
    owner = np.repeat(np.arange(len(text)), strips)
    strip = np.arange(len(owner)) - np.repeat(starts_of(strips)[:-1], strips)
    low = np.where(strip > 0, 2.0 ** (strip - 1), 0.0)
    width = np.maximum(low, 1.0)
    covered = np.minimum(1.0, (count[owner] - low) / width)
    state = mixed(shingle[owner] + (strip.astype(np.uint64) << np.uint64(48)) + np.uint64(1))
    slot = text[owner] * COMPONENTS
    time = np.zeros(len(owner))
    first = np.full(texts * COMPONENTS, np.inf)
    while len(slot):
        state = mixed(state + np.uint64(0x9E3779B97F4A7C15))
        time = time - np.log(((state >> np.uint64(11)) + 0.5) * 2.0**-53) / width
        # A process whose next point comes after every component's first is finished.
        last = first.reshape(-1, COMPONENTS).max(axis=1)
        going = time < last[slot // COMPONENTS]
        slot, time, state, width, covered = (a[going] for a in (slot, time, state, width, covered))
        chosen = mixed(state)
        counted = (chosen >> np.uint64(32)) * 2.0**-32 < covered
        component = (chosen & np.uint64(COMPONENTS - 1)).astype(np.int64)
        np.minimum.at(first, (slot + component)[counted], time[counted])
    return first.view(np.uint64).reshape(-1, COMPONENTS)


def text_key(text: str | Column = "text") -> Column:
    return F.unhex(F.md5(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))))


def row_key() -> Column:
    """Key of a document's id and text together."""
    return text_key(F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("-")), F.lit(" "), F.coalesce("text", F.lit(""))))


def signed(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, row, key, size, shingles (one number for each place in the multiset) and bands."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        give_back_memory()
        for batch in text_slices(batches, most=SLICE_BYTES):
            text, shingle, count = shingle_counts(batch["text"])
            signature = bag_signatures(text, shingle, count, len(batch))
            bands = np.zeros((len(batch), BANDS), dtype=np.uint64) + np.arange(1, BANDS + 1, dtype=np.uint64)
            for row in range(ROWS):
                bands = mixed(bands + signature[:, row::ROWS])
            # The n-th copy of a shingle is an element of its own, so sets overlap as the multisets do.
            copy = np.arange(count.sum()) - np.repeat(starts_of(count)[:-1], count)
            element = (mixed(np.repeat(shingle, count) + (copy.astype(np.uint64) << np.uint64(48))) >> np.uint64(32)).astype(np.uint32)
            size = np.bincount(text, count, len(batch)).astype(np.int64)
            offsets = pa.array(starts_of(size), pa.int32())
            filled = size > 0
            band_ends = pa.array(starts_of(filled * BANDS), pa.int32())
            yield pa.record_batch({
                "doc_id": batch["doc_id"], "row": batch["row"], "key": batch["key"], "size": pa.array(size),
                "shingles": pa.ListArray.from_arrays(offsets, pa.array(element.view(np.int32))),
                "bands": pa.ListArray.from_arrays(band_ends, pa.array(bands[filled].reshape(-1).view(np.int64))),
            })
        give_back_memory()

    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
        row_key().alias("row"), text_key().alias("key"),
    )
    return rows.mapInArrow(sign, "doc_id long, row binary, key binary, size long, shingles array<int>, bands array<long>")


def connected(links: DataFrame) -> DataFrame:
    """Classes of linked keys: (key, class) for every key in ``links`` (a, b), class being its smallest key.

    Links are pointed at ever smaller keys, by turns from both ends, until each key has one link and
    leads to a key without any. Each turn takes a minimum per key, so a key with very many links is
    combined before it is shuffled.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while not links.select("a").union(links.select("b").distinct()).groupBy("a").count().where("count > 1").isEmpty():
        both = links.union(links.select("b", "a"))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        smallest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(smallest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = stored(small.union(smallest).distinct())
    return links.select(F.col("a").alias("key"), F.col("b").alias("class")).union(links.select("b", "b").distinct())


def links_to_pivots(members: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Compare the texts of each band with the highest ranked one of another class; returns the links (a, b).

    ``members`` has band, key, size, class and rank, ``sets`` the shingles of each key.
    """
    pivots = members.groupBy("band").agg(F.max_by(F.struct("key", "size", "class"), F.struct("rank", "key")).alias("pivot"))
    pairs = (
        members.join(pivots, "band").where("class <> pivot.class")
        .where(F.least("size", "pivot.size") >= similarity * F.greatest("size", "pivot.size"))
        .select(F.least("key", "pivot.key").alias("a"), F.greatest("key", "pivot.key").alias("b")).distinct()
    )
    return similar(pairs, sets, similarity)


def similar(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Those of the ``pairs`` (a, b) whose shingles overlap by at least ``similarity``."""
    both = (
        pairs.join(sets.select(F.col("key").alias("a"), F.col("shingles").alias("of_a")), "a")
        .join(sets.select(F.col("key").alias("b"), F.col("shingles").alias("of_b")), "b")
    )
    common = F.size(F.array_intersect("of_a", "of_b"))
    compared = both.select("a", "b", common.alias("common"), (F.size("of_a") + F.size("of_b")).alias("total"))
    return stored(compared.where(F.col("common") >= similarity * (F.col("total") - F.col("common"))).select("a", "b"))


def unfinished(banded: DataFrame, classes: DataFrame) -> DataFrame:
    """Texts of the bands that hold several classes: (key, class)."""
    now = banded.select("band", "key").join(classes, "key", "left").withColumn("class", F.coalesce("class", "key"))
    several = now.groupBy("band").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low <> high")
    return now.join(several, "band").select("key", "class").distinct()


def links_across_classes(texts: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Every link (a, b) between ``texts`` (key, class) of different classes.

    The shingles of each text are sorted, the rarest first. The first one that two similar texts share
    has all their common shingles at or after it, in both texts. So it stands near the start of each, and
    only pairs with such a shingle are compared.
    """
    texts = stored(sets.select("key", "size", "shingles").join(texts, "key"))
    shingles = texts.select("key", F.explode("shingles").alias("shingle"))
    counts = shingles.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    # Shingles of a single text come first in the order and link nothing, so they can be left out.
    ordered = shingles.join(counts, "shingle").groupBy("key").agg(F.sort_array(F.collect_list(F.struct("n", "shingle"))).alias("shared"))
    starts = stored(
        ordered.join(texts.select("key", "size", "class"), "key")
        .select("key", "size", "class", F.size("shared").alias("shared"), F.posexplode("shared").alias("place", "at"))
        .select("key", "size", "class", F.col("at.shingle").alias("shingle"), (F.col("shared") - F.col("place")).alias("left"))
        .where(F.col("left") >= similarity * F.col("size"))
    )
    # The largest class of a shingle need not meet itself: the texts of the others meet all.
    largest = (
        starts.groupBy("shingle", "class").agg(F.count("*").alias("n"))
        .groupBy("shingle").agg(F.max_by("class", F.struct("n", "class")).alias("largest"), F.count("*").alias("classes"))
        .where("classes > 1").select("shingle", "largest")
    )
    others = starts.join(largest, "shingle").where("class <> largest")
    common = F.least("x.left", "y.left")
    pairs = (
        others.alias("x").join(starts.alias("y"), (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.class") != F.col("y.class"))
                               & (common >= similarity * (F.col("x.size") + F.col("y.size") - common)))
        .select(F.least("x.key", "y.key").alias("a"), F.greatest("x.key", "y.key").alias("b")).distinct()
    )
    return similar(pairs, texts, similarity)


def text_classes(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Classes of different but similar texts among ``signed`` documents: (key, class).

    First the texts that share a band are compared with the one of them that shares most bands with
    others: the text that edited copies come from is closer to each copy than the copies are to each
    other. Where a band still holds several classes, its texts are dealt anew by pairs of bands, which
    only close texts share, and compared with a random one of each pair. Both steps only save comparisons: the
    texts of bands that hold several classes even then are searched for all links between those classes.
    Texts without a near duplicate are left out.
    """
    texts = documents.groupBy("key").agg(F.first("bands").alias("bands"), F.first("size").alias("size"))
    banded = texts.select("key", "size", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    banded = stored(banded.join(shared, "band"))
    sets = stored(
        documents.select("key", "size", "shingles", "bands").join(banded.select("key").distinct(), "key", "left_semi")
        .groupBy("key").agg(*[F.first(c).alias(c) for c in ("size", "shingles", "bands")])
    )
    rank = banded.groupBy("key").agg(F.sum("n").alias("rank"))
    found = links_to_pivots(banded.join(rank, "key").withColumn("class", F.col("key")), sets, similarity)
    classes = stored(connected(found))

    pairs_of_bands = F.array(*[
        F.xxhash64(F.get("bands", F.lit(i)), F.get("bands", F.lit((i + step) % BANDS))) for step in BAND_STEPS for i in range(BANDS)
    ])
    finer = (
        unfinished(banded, classes).join(sets.select("key", "size", "bands"), "key")
        .select("key", "size", "class", F.explode(pairs_of_bands).alias("band"))
        .withColumn("rank", F.xxhash64("key", "band"))
    )
    found = links_to_pivots(finer, sets, similarity)
    classes = stored(connected(found.union(classes.select("key", "class"))))

    found = links_across_classes(unfinished(banded, classes), sets, similarity)
    return connected(found.union(classes.select("key", "class")))


def classified(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Near-duplicate class of every row of ``docs`` (doc_id, text): doc_id, row, key and class.

    Equal texts share a class, and so do all texts without words (null texts included).
    """
    documents = stored(signed(docs))
    classes = text_classes(documents.where("size > 0"), similarity)
    blank = F.when(F.col("size") == 0, F.lit(b""))
    return documents.select("doc_id", "row", "key", "size").join(classes, "key", "left").select(
        "doc_id", "row", "key", F.coalesce(blank, "class", "key").alias("class")
    )


def without_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Keep one row of each class, the one with the smallest ``doc_id``, with all its columns.

    Of several rows with that ``doc_id`` and the same text, any one stays.
    """
    rows = stored(classified(docs, similarity).select("class", F.struct(F.col("doc_id").isNull(), "doc_id", "row").alias("rank")))
    kept = rows.groupBy("class").agg(F.min("rank").alias("kept"))
    dropped = rows.join(kept, "class").where("rank.row <> kept.row").select(F.col("rank.row").alias("row")).distinct()
    # Packed into one column, the columns of ``docs`` may have any names.
    packed = docs.select(row_key().alias("row"), F.struct("*").alias("doc"))
    return packed.join(dropped, "row", "left_anti").dropDuplicates(["row"]).select("doc.*")


def near_duplicate_classes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate class of every document: doc_id, class_id (the smallest doc_id of its class) and class_size."""
    rows = stored(classified(read_corpus_table(spark, base_dir, "documents")).select("doc_id", "class"))
    sizes = rows.groupBy("class").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("class_size"))
    return rows.join(sizes, "class").select("doc_id", "class_id", "class_size")
