"""Publishing, reruns after a stop, and the streaming jobs resuming from their checkpoints."""

from __future__ import annotations

import os

from conftest import assert_same_rows, duck, sf_dir, spark_rows
from pyspark.sql import functions as F

from invoflow.plans import changes, current, finance, notifications
from invoflow.sources import cleaning, lake
from invoflow.sources.tables import read_table
from invoflow.streaming import changes as change_stream
from invoflow.streaming import notifications as note_stream


def test_readers_see_the_latest_commit(spark, scratch):
    root = os.path.join(scratch, "lake")
    df = spark.range(5)
    first = lake.publish(spark, root, "run-1", {"t": df})
    assert lake.read_published(spark, root, "t").count() == 5
    # Another run under the same name counts too, and leaves the files of the first alone.
    lake.publish(spark, root, "run-1", {"t": spark.range(100)})
    assert lake.read_published(spark, root, "t").count() == 100
    assert spark.read.parquet(first["t"]).count() == 5
    lake.publish(spark, root, "run-2", {"t": spark.range(7)})
    assert lake.read_published(spark, root, "t").count() == 7


def test_interest_rerun_gives_the_same_tables(spark, scratch):
    root = os.path.join(scratch, "lake")
    lake.publish(spark, root, "snapshot", {n: read_table(spark, sf_dir("sf0.001"), n) for n in ("requester_lines", "funder_lines")})
    first = finance.run_interest_accrual(spark, root, "2025-07-01 00:00:00")
    again = finance.run_interest_accrual(spark, root, "2025-07-01 00:00:00")
    for name in first:
        assert_same_rows(spark_rows(spark.read.parquet(first[name])), spark_rows(spark.read.parquet(again[name])))
    lines = spark.read.parquet(first["requester_lines"])
    assert lines.count() == read_table(spark, sf_dir("sf0.001"), "requester_lines").count()
    open_lines = lines.where(F.col("adv_paid_date").isNotNull() & F.col("closing_date").isNull())
    expected = finance.accrue_interest(open_lines, finance.as_of_literal("2025-07-01 00:00:00"))
    assert sorted(map(tuple, open_lines.collect())) == sorted(map(tuple, expected.collect()))


def test_cleaning_run_reports_counts(spark, scratch):
    counts = cleaning.run_cleaning_loads(spark, sf_dir("sf0.001"), os.path.join(scratch, "lake"), "clean-1")
    assert counts["requester_lines_out"] <= counts["requester_lines_in"]
    assert counts["invoice_changes_out"] + counts["invoice_changes_quarantine_out"] == (
        read_table(spark, sf_dir("sf0.001"), "invoice_changes").select("change_seq").distinct().count()
    )


def _land(spark, df, folder, parts):
    """Write ``df`` as ``parts`` files under ``folder``, one file per arriving batch."""
    for i, part in enumerate(df.randomSplit([1.0] * parts, seed=3)):
        part.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"batch={i}"))


def test_unread_stream_resumes_without_double_counting(spark, scratch):
    notes = read_table(spark, sf_dir(), "notifications")
    source = os.path.join(scratch, "incoming")
    copies = notes.unionByName(notes.limit(50))
    halves = copies.randomSplit([1.0, 1.0], seed=11)
    halves[0].write.parquet(os.path.join(source, "a"))
    sink, checkpoint = os.path.join(scratch, "counts"), os.path.join(scratch, "ckpt")
    glob = os.path.join(source, "*")
    note_stream.start_unread_counts(spark, glob, sink, checkpoint).awaitTermination()
    halves[1].write.parquet(os.path.join(source, "b"))
    note_stream.start_unread_counts(spark, glob, sink, checkpoint).awaitTermination()
    note_stream.start_unread_counts(spark, glob, sink, checkpoint).awaitTermination()
    assert_same_rows(spark_rows(note_stream.read_unread_counts(spark, sink)), duck(sf_dir(), notifications.UNREAD_COUNTS_SQL))


def test_change_stream_equals_one_batch(spark, scratch):
    base = sf_dir("sf0.001")
    root = os.path.join(scratch, "lake")
    _snapshot(spark, root, base)
    all_changes = read_table(spark, base, "invoice_changes")
    source = os.path.join(scratch, "changes")
    # The later changes arrive first, and some arrive again with a new checkpoint.
    all_changes.where(F.col("change_seq") > 40).coalesce(1).write.parquet(os.path.join(source, "1"))
    for checkpoint in ("one", "two"):
        change_stream.start_change_stream(spark, os.path.join(source, "*"), root, os.path.join(scratch, checkpoint)).awaitTermination()
        current.run_compaction(spark, root, f"compact-{checkpoint}")
        all_changes.where(F.col("change_seq") <= 50).coalesce(1).write.mode("overwrite").parquet(os.path.join(source, "2"))
    tables = {n: read_table(spark, base, n) for n in changes.BATCH_TABLES}
    batch = changes.change_batch_apply(tables, all_changes)
    now = current.CurrentLake(spark, root)
    for name in changes.BATCH_TABLES:
        assert_same_rows(spark_rows(now.table(name)), spark_rows(batch[name]))
    log = current.notification_log_job(spark, base)
    assert_same_rows(spark_rows(now.table("notifications").select("notification_id")), spark_rows(log.select("notification_id")))


def _snapshot(spark, root, base):
    names = [*changes.BATCH_TABLES, "notifications", "bank_accounts"]
    lake.publish(spark, root, "snapshot", {n: read_table(spark, base, n) for n in names})


def test_runs_publish_together_and_repeat_cleanly(spark, scratch):
    from invoflow.plans import accounts, reads, rollup

    base = sf_dir("sf0.001")
    root = os.path.join(scratch, "lake")
    _snapshot(spark, root, base)
    ch = read_table(spark, base, "invoice_changes")
    for attempt in ("first", "again"):
        current.run_change_batch(spark, root, ch, attempt)
        finance.run_payment_flow(spark, root, ch, "2025-07-01 00:00:00")
        log = spark_rows(current.notification_log_job(spark, base).select("notification_id", "message"))
        assert_same_rows(spark_rows(lake.read_published(spark, root, "notifications").select("notification_id", "message")), log)
    reads.run_read_marks(spark, root, read_table(spark, base, "read_marks"), "marks-1")
    accounts.run_account_changes(spark, root, read_table(spark, base, "account_changes"), "acc-1")
    remarks = read_table(spark, base, "outlet_remarks")
    accounts.run_append_remarks(spark, root, remarks, "remarks-1")
    accounts.run_append_remarks(spark, root, remarks, "remarks-2")
    assert lake.read_published(spark, root, "remarks").count() == accounts.append_remarks(remarks)[0].count()
    first = rollup.run_ineligible_marking(spark, root, "mark-1")
    second = rollup.run_ineligible_marking(spark, root, "mark-2")
    for name in ("requester_lines", "funder_lines"):
        assert_same_rows(spark_rows(spark.read.parquet(first[name])), spark_rows(spark.read.parquet(second[name])))
    ids = lake.read_published(spark, root, "notifications").select("notification_id")
    assert ids.distinct().count() == ids.count()
