"""Change requests applied as a stream.

Each micro-batch is only appended to the lake's change log, so it costs what it holds. Reports fold the
log into the tables when they read them, and a compaction publishes tables with the changes applied.
Repeated deliveries, replayed batches and new checkpoints have no effect on the result, because changes
count by their ``change_seq`` (``plans/current.py``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from invoflow.plans.changes import BATCH_TABLES
from invoflow.plans.current import in_one_shape, log_changes, run_change_batch, run_compaction
from invoflow.plans.day_end import new_lake
from invoflow.schemas import INVOICE_CHANGES
from invoflow.sources.lake import PublishedTables, read_published
from invoflow.sources.tables import read_table, table_stream_path


def start_change_stream(
    spark: SparkSession,
    changes_source: str,
    lake_root: str,
    checkpoint_location: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start logging change files that arrive under ``changes_source`` in the lake under ``lake_root``."""
    reader = spark.readStream.schema(INVOICE_CHANGES)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))

    def log_batch(batch: DataFrame, batch_id: int) -> None:
        log_changes(lake_root, batch)

    writer = reader.parquet(changes_source).writeStream.foreachBatch(log_batch)
    writer = writer.option("checkpointLocation", checkpoint_location)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def streamed_lake(spark: SparkSession, base_dir: str) -> str:
    """A new lake in the shared checkpoint folder: the tables under ``base_dir``, registered without
    copying, with the change table streamed in and all tables published with it applied."""
    root = new_lake(spark, base_dir)
    start_change_stream(spark, table_stream_path(base_dir, "invoice_changes"), root, f"{root}/_checkpoint").awaitTermination()
    run_compaction(spark, root, "changes")
    return root


def change_stream_tables_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five tables as the stream of change requests leaves them, in one shape."""
    root = streamed_lake(spark, base_dir)
    return in_one_shape({name: read_published(spark, root, name) for name in BATCH_TABLES})


def change_stream_apply_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the change requests into a lake; returns each table published from it with its row count."""
    root = streamed_lake(spark, base_dir)
    return table_counts({n: read_published(spark, root, n) for n in [*BATCH_TABLES, "notifications", "rejected_changes"]})


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: its name and its number of rows."""
    out = None
    for name, table in tables.items():
        row = table.agg(F.count("*").alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        out = row if out is None else out.unionByName(row)
    return out


def change_batch_apply_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply the change table as one batch in a new lake; returns the five tables as published, in one shape.

    Notifications and rejected changes are published in the same commit.
    """
    paths = run_change_batch(spark, new_lake(spark, base_dir), read_table(spark, base_dir, "invoice_changes"), "batch")
    published = PublishedTables(spark, paths)
    return in_one_shape({name: published.table(name) for name in BATCH_TABLES})
