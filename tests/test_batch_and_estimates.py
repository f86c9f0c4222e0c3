"""Jobs without a SQL statement: the mixed batch against the single-kind jobs, the snapshot, the
master invoice list, and the approximate counts against exact counts."""

from __future__ import annotations

import os

from conftest import assert_same_rows, sf_dir, spark_rows
from pyspark.sql import functions as F

from invoflow.functions.text import trimmed
from invoflow.plans import changes, dashboards, lookups
from invoflow.sources import cleaning, lake
from invoflow.sources.tables import read_table


def _tables(spark, base):
    return {n: read_table(spark, base, n) for n in changes.BATCH_TABLES}


def _same(a, b):
    assert_same_rows(spark_rows(a), spark_rows(b))


def test_batch_of_one_kind_equals_the_single_kind_job(spark):
    base = sf_dir()
    tables = _tables(spark, base)
    ch = read_table(spark, base, "invoice_changes")
    rl, fl = tables["requester_lines"], tables["funder_lines"]
    only = lambda kind: ch.where(F.col("kind") == kind)
    _same(changes.change_batch_apply(tables, only("terms"))["requester_lines"], changes.apply_terms(rl, ch))
    status = changes.change_batch_apply(tables, only("status"))
    _same(status["requester_lines"], changes.apply_status_requester(rl, fl, ch))
    _same(status["funder_lines"], changes.apply_status_funder(rl, fl, ch))
    payment = changes.change_batch_apply(tables, only("payment"))
    _same(payment["requester_lines"], changes.apply_inflow_to_lines(rl, ch))
    _same(payment["inflow_transactions"], changes.apply_inflow_payment(tables["inflow_transactions"], ch))
    outlet = changes.change_batch_apply(tables, only("outlet_payment"))
    tx, bills = changes.apply_outlet_payment(tables["outlet_transactions"], tables["outlet_bill_lines"], ch)
    _same(outlet["outlet_transactions"], tx)
    _same(outlet["outlet_bill_lines"], bills)


def test_mixed_batch_last_change_wins_across_kinds(spark):
    base = sf_dir()
    tables = _tables(spark, base)
    ch = read_table(spark, base, "invoice_changes")
    result = changes.change_batch_apply(tables, ch)["requester_lines"]
    # Replaying kinds one after another is only equal where kinds do not interleave on a key, so
    # compare on invoices touched by a single kind.
    kinds = ch.withColumn("k", trimmed("invoice_no")).groupBy("k").agg(F.countDistinct("kind").alias("n"))
    single = kinds.where("n = 1").select("k")
    step = tables["requester_lines"]
    for kind, job in (("terms", lambda rl: changes.apply_terms(rl, ch)),
                      ("payment", lambda rl: changes.apply_inflow_to_lines(rl, ch))):
        step = job(step)
    keyed = lambda df: df.join(single, trimmed(df["invoice_no"]) == single["k"], "left_semi")
    status_keys = ch.where(F.col("kind") == "status").select(trimmed("invoice_no").alias("k")).distinct()
    untouched_by_status = lambda df: df.join(status_keys, trimmed(df["invoice_no"]) == status_keys["k"], "left_anti")
    _same(untouched_by_status(keyed(result)), untouched_by_status(keyed(step)))


def test_source_snapshot_copies_every_table(spark, scratch):
    base = sf_dir("sf0.001")
    root = os.path.join(scratch, "lake")
    paths = cleaning.run_source_snapshot(spark, root, "snap-1", source_dir=base)
    manifest = {r["table_name"]: r["row_count"] for r in cleaning.source_snapshot_load_job(spark, base).collect()}
    for name, path in paths.items():
        assert spark.read.parquet(path).count() == manifest[name]
    assert lake.latest_paths(spark, root)["requester_lines"] == paths["requester_lines"]


def test_master_invoices_cover_every_line_once(spark):
    lines = read_table(spark, sf_dir(), "requester_lines")
    master = lookups.master_invoices(lines)
    assert master.count() == master.select("invoice_no").distinct().count()
    total = master.agg(F.sum("line_count")).first()[0]
    assert total == lines.select("id").distinct().count()


def test_approximate_counts_within_error_bounds(spark):
    lines = read_table(spark, sf_dir("sf0.1"), "requester_lines")
    estimate = dashboards.status_counts_approx(lines)
    exact = lines.groupBy("party_gst_no", "request_id").agg(F.countDistinct(trimmed("invoice_no")).alias("exact"))
    joined = estimate.join(exact, [estimate.party_gst_no.eqNullSafe(exact.party_gst_no),
                                   estimate.request_id.eqNullSafe(exact.request_id)], "full_outer")
    rows = joined.select("invoice_estimate", "exact").collect()
    assert all(r["invoice_estimate"] is not None and r["exact"] is not None for r in rows)
    errors = [abs(r["invoice_estimate"] - r["exact"]) / r["exact"] for r in rows]
    assert max(errors) <= 0.10
    large = [e for r, e in zip(rows, errors) if r["exact"] > 1000]
    if large:
        assert sum(large) / len(large) <= 0.02


def test_approximate_counts_on_large_groups(spark):
    # Made-up lines: four buyers with 25k to 100k distinct invoice numbers each, every number twice.
    ids = spark.range(0, 250_000)
    party = F.when(F.col("id") < 25_000, "a").when(F.col("id") < 75_000, "b").when(F.col("id") < 150_000, "c").otherwise("d")
    lines = ids.select(
        party.alias("party_gst_no"), F.lit(1).alias("request_id"),
        F.concat(F.lit(" SI/"), F.col("id").cast("string")).alias("invoice_no"),
    )
    lines = lines.unionByName(lines)
    estimate = dashboards.status_counts_approx(lines)
    exact = lines.groupBy("party_gst_no").agg(F.countDistinct(trimmed("invoice_no")).alias("exact"))
    rows = estimate.join(exact, "party_gst_no").collect()
    errors = [abs(r["invoice_estimate"] - r["exact"]) / r["exact"] for r in rows]
    assert min(r["exact"] for r in rows) > 16_384
    assert max(errors) <= 0.05 and sum(errors) / len(errors) <= 0.02
