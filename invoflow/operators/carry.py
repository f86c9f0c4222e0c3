"""Carrying the last value along an ordered group without sorting the whole group in one task.

``last_value() over (partition by key order by ...)`` reads a group in one task. Here a group is cut into
runs of neighbouring rows (a month of events, some thousand sequence numbers). Only rows of one run are
sorted; what a run leaves behind is passed on to the later runs as one value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_last_before(
    rows: DataFrame, keys: Sequence[str], run: Column, order: Sequence[str], value: Column, name: str, backwards: bool = False
) -> DataFrame:
    """Add ``name``: the last non-null ``value`` before each row of its ``keys`` group, null if none.

    ``order`` must put the rows of a group in a unique order, and ``run`` must never fall along it. Keys
    are not null. With ``backwards`` it is the first value after each row instead.
    """
    rows = rows.withColumns({"_run": run, "_value": value})
    place = F.when(F.col("_value").isNotNull(), F.struct(*order))
    pick = F.min_by if backwards else F.max_by
    runs = rows.groupBy(*keys, "_run").agg(pick("_value", place).alias("_left"))

    def before(partition: Sequence[str], by: Sequence[str]) -> Window:
        columns = [F.col(c).desc() if backwards else F.col(c).asc() for c in by]
        return Window.partitionBy(*partition).orderBy(*columns).rowsBetween(Window.unboundedPreceding, -1)

    carried = F.last("_left", ignorenulls=True).over(before(keys, ["_run"]))
    runs = runs.select(*keys, "_run", carried.alias("_carried")).where("_carried IS NOT NULL")
    near = F.last("_value", ignorenulls=True).over(before([*keys, "_run"], order))
    joined = rows.withColumn("_near", near).join(runs, [*keys, "_run"], "left")
    return joined.withColumn(name, F.coalesce("_near", "_carried")).drop("_run", "_value", "_near", "_carried")
