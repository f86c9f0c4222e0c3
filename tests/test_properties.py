"""Properties over whole tables: counts, partitions of change sets, idempotence, runtime join choice."""

from __future__ import annotations

import pytest
from conftest import assert_same_rows, data_root, spark_rows
from pyspark.sql import functions as F

from invoflow.functions.text import trimmed
from invoflow.plans import changes, rollup
from invoflow.sources.tables import read_table

SCALES = ["sf0.001", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_rollup_has_one_row_per_trimmed_invoice(spark, scale):
    lines = read_table(spark, f"{data_root()}/{scale}", "requester_lines")
    assert rollup.invoice_rollup(lines).count() == lines.select(trimmed("invoice_no")).distinct().count()


@pytest.mark.parametrize("scale", SCALES)
def test_accepted_and_rejected_changes_partition_all_changes(spark, scale):
    base = f"{data_root()}/{scale}"
    rl, fl, ch = (read_table(spark, base, n) for n in ("requester_lines", "funder_lines", "invoice_changes"))
    kinds = ch.where(F.col("kind").isin("terms", "status")).select("change_seq").distinct()
    rejected = changes.change_rejections(rl, fl, ch).select("change_seq")
    assert rejected.count() == rejected.distinct().count()
    rkeys = changes.invoice_keys(rl, "invoice_no")
    fkeys = changes.invoice_keys(fl, "requester_invoice_no")
    prepared = changes.prepared_changes(ch, ["terms", "status"])
    terms_ok = prepared.where(F.col("kind") == "terms").join(rkeys, prepared["invoice_no"] == rkeys["key"], "left_semi")
    status = prepared.where(F.col("kind") == "status")
    status_ok = status.join(rkeys, status["invoice_no"] == rkeys["key"], "left_semi").join(
        fkeys, status["invoice_no"] == fkeys["key"], "left_semi")
    accepted = terms_ok.select("change_seq").unionByName(status_ok.select("change_seq"))
    assert accepted.join(rejected, "change_seq").count() == 0
    assert accepted.count() + rejected.count() == kinds.count()


@pytest.mark.parametrize("scale", SCALES)
def test_applying_the_same_changes_twice_equals_once(spark, scale):
    base = f"{data_root()}/{scale}"
    rl, fl, ch = (read_table(spark, base, n) for n in ("requester_lines", "funder_lines", "invoice_changes"))
    once = changes.apply_terms(rl, ch)
    assert_same_rows(spark_rows(changes.apply_terms(once, ch)), spark_rows(once))
    status_once = changes.apply_status_requester(rl, fl, ch)
    assert_same_rows(spark_rows(changes.apply_status_requester(status_once, fl, ch)), spark_rows(status_once))


def test_terms_sending_nothing_only_stamp_the_request_date(spark):
    base = f"{data_root()}/sf0.001"
    rl, ch = read_table(spark, base, "requester_lines"), read_table(spark, base, "invoice_changes")
    terms = ch.where(F.col("kind") == "terms")
    blank = terms.select("change_seq", "received_at", "kind", "invoice_no", *[
        F.lit(None).cast(ch.schema[c].dataType).alias(c) for c in ch.columns
        if c not in ("change_seq", "received_at", "kind", "invoice_no")
    ]).select(*ch.columns)
    before = rl.distinct()
    after = changes.apply_terms(rl, blank)
    other = [c for c in rl.columns if c != "request_date"]
    assert_same_rows(spark_rows(after.select(*other)), spark_rows(before.select(*other)))


def test_small_folded_changes_are_broadcast_at_run_time(spark):
    base = f"{data_root()}/sf0.01"
    df = changes.apply_terms_job(spark, base)
    df.write.format("noop").mode("overwrite").save()
    final = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in final
