"""Document fingerprints by one-permutation MinHash, in DataFrame functions only.

Each shingle of five words is hashed once. The high bits of the hash choose one of BINS bins, and each
bin keeps its smallest hash. An empty bin borrows from another bin that its own probing order finds,
the same in every document (densification). The fingerprint keeps the lowest BITS bits of each bin,
packed; comparing two fingerprints corrects for bins whose low bits agree by chance.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from invoflow.llm.texts import read_corpus_table

SHINGLE = 5
BIN_BITS = 7
BINS = 1 << BIN_BITS
BITS = 8
# The bits of a hash behind those that choose its bin.
REST = (1 << 64 - BIN_BITS) - 1
# Bins packed into one 64-bit word.
PER_WORD = 64 // BITS
LOWEST_BITS = sum(1 << BITS * i for i in range(PER_WORD))
# Documents in one range of ids; ranges are at most MOST_RANGES.
RANGE_DOCUMENTS, MOST_RANGES = 4000, 10_000

# Bins that an empty bin tries one by one before it looks through all filled ones.
DONORS = 8


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def constants(values: list[int], kind: str) -> Column:
    """Array of constants, which Spark computes once per query and not once per row."""
    return F.expr(f"array({', '.join(map(str, values))})").cast(f"array<{kind}>")


def packed_minima(text: Column) -> Column:
    """Packed fingerprint of a text: an array of 64-bit words.

    A text of fewer than five words is one shingle, an empty or blank one the shingle of an empty word.
    """

    donors = constants(np.random.default_rng(1).integers(0, BINS, BINS * DONORS).tolist(), "int")

    def shingle_hashes(words: Column) -> Column:
        last = F.greatest(F.size(words) - SHINGLE, F.lit(0))
        return F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[F.get(words, i + n) for n in range(SHINGLE)]))

    def bin_of(value: Column) -> Column:
        return F.shiftrightunsigned(value, 64 - BIN_BITS)

    def smallest(ordered: Column) -> Column:
        return F.filter(ordered, lambda x, i: (i == 0) | (bin_of(x) != bin_of(F.get(ordered, i - 1))))

    def is_filled(value: Column) -> Column:
        return value.bitwiseAND(REST) != REST

    def densified(bins: Column) -> Column:
        def borrowed(i: Column, filled: Column) -> Column:
            def donor(attempt: int) -> Column:
                value = F.get(bins, F.get(donors, i * DONORS + attempt))
                return F.when(is_filled(value), value)

            # Where all of these are empty, few bins are filled: take the first in the bin's own order.
            ranked = F.transform(filled, lambda x: F.struct(F.xxhash64(i, bin_of(x)).alias("rank"), x.alias("value")))
            return F.coalesce(*[donor(n) for n in range(DONORS)], F.array_min(ranked)["value"])

        return bound(
            F.filter(bins, is_filled),
            lambda filled: F.transform(bins, lambda x, i: F.when(is_filled(x), x).otherwise(borrowed(i, filled))),
        )

    def packed(bins: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.lit(BINS // PER_WORD - 1)),
            lambda word: F.aggregate(
                F.slice(bins, word * PER_WORD + 1, PER_WORD), F.lit(0).cast("long"),
                lambda total, x: F.shiftleft(total, BITS).bitwiseOR(x.bitwiseAND((1 << BITS) - 1)),
            ),
        )

    plain = F.translate(F.coalesce(text, F.lit("")), "\t\n\r\f\v", "     ")
    words = F.array_remove(F.split(plain, " "), "")
    # The largest possible hash of every bin is added, so each bin has a first value and stands in its
    # place; a bin whose first value is that one is empty.
    ends = constants([(i << 64 - BIN_BITS | REST) - (i >> BIN_BITS - 1 << 64) for i in range(BINS)], "bigint")
    ordered = F.sort_array(F.concat(bound(words, shingle_hashes), ends))
    return bound(bound(bound(ordered, smallest), densified), packed)


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of the shingles behind two packed fingerprints, from 0 to 1."""

    def differing(x: Column, y: Column) -> Column:
        bits = x.bitwiseXOR(y)
        for n in (1, 2, 4):
            bits = bits.bitwiseOR(F.shiftrightunsigned(bits, n))
        return F.bit_count(bits.bitwiseAND(F.lit(LOWEST_BITS)))

    different = F.aggregate(F.zip_with(a, b, differing), F.lit(0), lambda total, n: total + n)
    chance = 2.0**-BITS
    return F.greatest(F.lit(0.0), (1 - different / BINS - chance) / (1 - chance))


def as_text(packed: Column) -> Column:
    return F.array_join(F.transform(packed, lambda word: F.lpad(F.lower(F.hex(word)), 16, "0")), "")


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``next_<column>`` from the following row in ascending ``doc_id`` order to each row.

    The row after the last is the first. Null ids come first; rows of one id are ordered by text. Rows
    are dealt out by ranges of ids, and the first rows of each range are also sent, as marks, to the
    end of the range before it, so no task sees the whole table.
    """
    docs = docs.withColumn("_key", F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))))
    count, first = docs.agg(F.count("*"), F.min("_key")).first()
    ranges = max(1, min(MOST_RANGES, count // RANGE_DOCUMENTS))
    cuts = docs.agg(F.percentile_approx("_key", [i / ranges for i in range(ranges)], 100_000)).first()[0]
    # Each cut is the id of a row, so it is the smallest id of its range.
    cuts = np.unique([first or 0, *(cuts or [])]).tolist()
    groups = [cuts[i : i + 100] for i in range(0, len(cuts), 100)]

    def up_to(values: Column) -> Column:
        return F.size(F.filter(values, lambda cut: cut <= F.col("_key")))

    heads = F.array(*[F.lit(g[0]) for g in groups])
    members = F.array(*[F.array(*[F.lit(v) for v in g]) for g in groups])
    docs = docs.withColumn("_group", up_to(heads) - 1)
    docs = docs.withColumn("_cuts", F.get(members, F.col("_group")))
    docs = docs.withColumn("_range", F.col("_group") * 100 + up_to(F.col("_cuts")) - 1)
    is_first = F.element_at("_cuts", F.col("_range") % 100 + 1) == F.col("_key")
    own = F.struct(F.col("_range").alias("range"), F.lit(False).alias("mark"))
    mark = F.struct(F.pmod(F.col("_range") - 1, F.lit(len(cuts))).alias("range"), F.lit(True).alias("mark"))
    docs = docs.withColumn("_place", F.explode(F.when(is_first, F.array(own, mark)).otherwise(F.array(own))))
    order = Window.partitionBy("_place.range").orderBy("_place.mark", "_key", "text")
    docs = docs.drop("_group", "_cuts", "_range").select(
        "*", *[F.lead(c).over(order).alias(f"next_{c}") for c in columns]
    )
    return docs.where(~F.col("_place.mark")).drop("_key", "_place")


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint every whole text of ``docs`` (doc_id, text) and an edited version of it.

    In the edited text the last quarter of the characters (rounded down) is replaced by as many from
    the start of the next document, or all it has. A null text counts as empty. ``near_edited`` and
    ``near_next`` are the fingerprint's likeness to those of the edited text and the next document.
    """
    docs = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    docs = with_next(docs.withColumn("packed", packed_minima(F.col("text"))), ["text", "packed"])
    length = F.length("text")
    cut = F.floor(length / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), length - cut), F.substring("next_text", F.lit(1), cut))
    docs = docs.select("doc_id", length.cast("long").alias("n_chars"), edited.alias("edited"), "packed", "next_packed")
    docs = docs.withColumn("edited_packed", packed_minima(F.col("edited")))
    return docs.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("packed")).alias("fingerprint"), as_text(F.col("edited_packed")).alias("edited_fingerprint"),
        likeness(F.col("packed"), F.col("edited_packed")).alias("near_edited"),
        likeness(F.col("packed"), F.col("next_packed")).alias("near_next"),
    )


def document_fingerprints_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts."""
    return edited_fingerprints(read_corpus_table(spark, base_dir, "documents"))
