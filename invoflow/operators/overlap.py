"""Pairs of similar sets, found without comparing every pair.

Two sets are similar if the elements they share are a large part of all elements in either (Jaccard).
Elements are put in one order, those that would bring few pairs together first. The first element that two
similar sets share has all their shared elements at or after it, so it stands near the start of both, and
only sets that meet in such an element are compared. No set is gathered in one task, however large.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Elements that bring equally many pairs together are told apart by a hash with so many values.
SLOTS = 256


def _likeness(shared: Column, one: Column, other: Column) -> Column:
    return shared / (one + other - shared)


def _early_elements(members: DataFrame, similarity: float) -> DataFrame:
    """Elements that can be the first one shared with a similar set, with ``left``: the set's elements from there on."""
    met = members.groupBy("element").agg(
        F.count_if("on_left").cast("double").alias("_l"), F.count_if("on_right").cast("double").alias("_r"))
    met = met.select("element", (F.col("_l") * F.col("_r")).alias("pairs"), F.pmod(F.hash("element"), F.lit(SLOTS)).alias("slot"))
    placed = members.join(met, "element")
    # Counting per place first keeps the window small for a set of any size.
    places = placed.groupBy("set", "size", "pairs", "slot").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("set").orderBy("pairs", "slot").rowsBetween(Window.unboundedPreceding, -1)
    places = places.withColumn("left", F.col("size") - F.coalesce(F.sum("n").over(before), F.lit(0)))
    places = places.where((F.col("pairs") > 0) & (F.col("left") / F.col("size") >= similarity))
    return placed.join(places.select("set", "pairs", "slot", "left"), ["set", "pairs", "slot"])


def similar_sets(members: DataFrame, similarity: float) -> DataFrame:
    """All pairs of a left and a right set with a Jaccard similarity of at least ``similarity`` (above 0).

    ``members`` has one row per set and element: set, size (of the set), element, and whether the set is
    on_left and on_right (a set on both sides also meets itself). It is read several times, so store it.
    Returns left_set, right_set, shared and similarity.
    """
    early = _early_elements(members, similarity)
    one = early.where("on_left").select("element", F.col("set").alias("left_set"), F.col("size").alias("_ls"), F.col("left").alias("_ll"))
    other = early.where("on_right").select("element", F.col("set").alias("right_set"), F.col("size").alias("_rs"), F.col("left").alias("_rl"))
    most = F.least("_ll", "_rl")
    pairs = one.join(other, "element").where(_likeness(most, F.col("_ls"), F.col("_rs")) >= similarity)
    pairs = pairs.select("left_set", "right_set", "_ls", "_rs").distinct()
    of_left = members.where("on_left").select(F.col("set").alias("left_set"), "element")
    of_right = members.where("on_right").select(F.col("set").alias("right_set"), "element")
    shared = pairs.join(of_left, "left_set").join(of_right, ["right_set", "element"])
    shared = shared.groupBy("left_set", "right_set", "_ls", "_rs").agg(F.count(F.lit(1)).alias("shared"))
    likeness = _likeness(F.col("shared"), F.col("_ls"), F.col("_rs"))
    return shared.select("left_set", "right_set", "shared", likeness.alias("similarity")).where(F.col("similarity") >= similarity)
