"""Exact 1-based positions within a group that stay balanced when one group is huge.

``row_number()`` over ``Window.partitionBy(key)`` buffers a whole group in one task. Here the
rows of a group are first cut into buckets of consecutive order values (``order // width``): a
window numbers rows inside each (key, bucket), which holds at most ``width`` rows because order
values are unique; per-bucket row counts, summed over the earlier buckets of the key, give each
bucket's offset. A group spread over many buckets is thus numbered by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_WIDTH = 1 << 20


def ordinal_within(
    df: DataFrame, key: str, order_col: str, name: str, bucket_width: int = DEFAULT_BUCKET_WIDTH
) -> DataFrame:
    """Add column ``name``: position of each row within its ``key`` group by ascending ``order_col``.

    ``order_col`` must be a unique, non-null integer within each group (a line id).
    """
    bucketed = df.withColumn("_bucket", F.floor(F.col(order_col) / F.lit(bucket_width)))
    local = F.row_number().over(Window.partitionBy(key, "_bucket").orderBy(order_col))
    numbered = bucketed.withColumn("_local", local)
    sizes = numbered.groupBy(key, "_bucket").agg(F.count(F.lit(1)).alias("_size"))
    earlier = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_size").over(earlier), F.lit(0))).drop("_size")
    # Most groups lie in one bucket and need no offset, so only the others are joined.
    joined = numbered.join(offsets.where("_offset > 0"), [key, "_bucket"], "left")
    return joined.withColumn(name, (F.coalesce("_offset", F.lit(0)) + F.col("_local")).cast("int")).drop("_bucket", "_local", "_offset")
