"""Unread notification counts kept up to date from a stream of notifications.

Copies of a notification (same id) are dropped with streaming de-duplication, whose state lives
in the checkpoint, so a restart resumes without counting anything twice. The counts per side are
a streaming aggregate written in full to the sink table after every micro-batch.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from invoflow.plans.notifications import AUDIENCES
from invoflow.schemas import NOTIFICATIONS
from invoflow.session import checkpoint_dir
from invoflow.sources.tables import table_stream_path


def start_unread_counts(
    spark: SparkSession,
    notifications_source: str,
    sink_path: str,
    checkpoint_location: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Count distinct unread notifications per side from files arriving under ``notifications_source``."""
    stream = spark.readStream.schema(NOTIFICATIONS).parquet(notifications_source)
    unread = stream.where(F.col("is_read") == F.lit(False)).select("notification_id", "audience")
    counts = unread.dropDuplicates(["notification_id"]).groupBy("audience").agg(F.count(F.lit(1)).alias("unread_count"))

    def write_counts(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(sink_path)

    writer = counts.writeStream.outputMode("complete").foreachBatch(write_counts)
    writer = writer.option("checkpointLocation", checkpoint_location)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_unread_counts(spark: SparkSession, sink_path: str) -> DataFrame:
    """Current counts from the sink, one row per side with absent sides as 0."""
    sink = spark.read.schema("audience string, unread_count bigint").parquet(sink_path)
    totals = sink.agg(*[F.coalesce(F.sum(F.when(F.col("audience") == a, F.col("unread_count"))), F.lit(0)).alias(a)
                        for a in AUDIENCES])
    rows = F.array(*[F.struct(F.lit(a).alias("audience"), F.col(a).cast("bigint").alias("unread_count"))
                     for a in AUDIENCES])
    return totals.select(F.inline(rows))


def unread_counts_stream_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the notification table through the unread counter (sink and checkpoint in a fresh
    folder inside the shared checkpoint folder) and return the final counts."""
    root = f"{checkpoint_dir(spark).rstrip('/')}/invoflow-unread-{uuid.uuid4().hex}"
    query = start_unread_counts(spark, table_stream_path(base_dir, "notifications"), f"{root}/counts", f"{root}/_checkpoint")
    query.awaitTermination()
    return read_unread_counts(spark, f"{root}/counts")
