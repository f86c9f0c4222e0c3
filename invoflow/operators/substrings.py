"""Finding many terms in many texts through an index of short character runs.

Testing every term against every text grows with the product of both. Here each text is listed under all
its runs of three characters. A term can only lie in texts listed under each of its own runs, so it looks
through those of its rarest run alone and tests them exactly. Case is ignored throughout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAM = 3


def _grams(text: Column, last_start: Column) -> Column:
    starts = F.sequence(F.lit(1), F.greatest(last_start, F.lit(1)))
    return F.array_distinct(F.transform(starts, lambda start: F.substr(text, start, F.lit(GRAM))))


def gram_index(texts: DataFrame, column: str) -> DataFrame:
    """Every distinct text of ``column`` under each of its runs of three characters: (gram, text).

    The runs that begin at a text's last two characters are shorter. Nulls are left out.
    """
    distinct = texts.select(F.col(column).alias("text")).where("text IS NOT NULL").distinct()
    lower = F.lower("text")
    return distinct.select(F.explode(_grams(lower, F.length(lower))).alias("gram"), "text")


def store_gram_index(index: DataFrame, path: str) -> None:
    """Write an index sorted by gram, so that looking up a few terms reads few row groups."""
    index.repartitionByRange("gram").sortWithinPartitions("gram").write.parquet(path)


def texts_containing(terms: DataFrame, index: DataFrame) -> DataFrame:
    """Each pair (term, text) of a term in ``terms`` (one column) and an indexed text that contains it.

    Signs such as ``%`` and ``_`` are plain characters. Empty and null terms find nothing.
    """
    terms = terms.select(F.lower(terms.columns[0]).alias("term")).where("term <> ''").distinct()
    counts = index.groupBy("gram").agg(F.count(F.lit(1)).alias("texts"))
    size = F.length("term")
    runs = terms.where(size >= GRAM).select("term", F.explode(_grams(F.col("term"), size - (GRAM - 1))).alias("gram"))
    # A run that no text has rules its term out, so it counts as the rarest.
    rarity = F.struct(F.coalesce("texts", F.lit(0)), "gram")
    rarest = runs.join(counts, "gram", "left").groupBy("term").agg(F.min_by("gram", rarity).alias("gram"))
    # A term shorter than a run lies wherever a run begins with it.
    beginnings = F.array_distinct(F.array(*[F.left("gram", F.lit(n)) for n in range(1, GRAM)]))
    begun = counts.select("gram", F.explode(beginnings).alias("term")).join(terms.where(size < GRAM), "term")
    wanted = rarest.select("term", "gram").unionByName(begun.select("term", "gram"))
    found = index.join(wanted, "gram").where(F.lower("text").contains(F.col("term")))
    return found.select("term", "text").distinct()
