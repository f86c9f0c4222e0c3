"""Single-row dashboards (requester KPIs, funder decision counts, credit period statistics) and an
approximate distinct count of invoices per buyer and code for very large line tables.

The dashboards avoid one scan per figure: each reads its lines once, emits the few distinct
(measure, key, value) facts it needs, lets Spark de-duplicate them with a map-side combine, and
finishes with one global aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from invoflow.functions.money import as_total
from invoflow.functions.text import trimmed
from invoflow.operators.latest import one_per_line
from invoflow.schemas import REPORTED_CREDIT_PERIODS
from invoflow.sources.tables import read_table

# Request codes counted on the requester dashboard, with the column names they feed.
KPI_CODE_COLUMNS = {
    0: "request_count", 1: "requested_count", 2: "advance_paid_count", 3: "hold_count",
    4: "rejected_count", 6: "not_eligible_count",
}

# Funder decision codes counted on the funder dashboard, with their column names.
FUNDER_CODE_COLUMNS = {
    0: "zero_make_payment_count", 1: "approve_count", 2: "on_hold_count", 3: "reject_count",
    4: "four_make_payment_count",
}


def requester_kpis(requester_lines: DataFrame) -> DataFrame:
    """One row: invoices per advance state, total advances, net amount and interest."""
    key = trimmed("invoice_no")
    rid = F.col("request_id")
    null_dec = F.lit(None).cast("decimal(38,2)")
    null_dbl = F.lit(None).cast("double")
    null_int = F.lit(None).cast("int")
    null_id = F.lit(None).cast("bigint")

    def fact(tag: str, code=null_int, line=null_id, amount=null_dec, value=null_dbl, when=None):
        item = F.struct(F.lit(tag).alias("tag"), code.alias("code"), line.alias("line"),
                        amount.alias("amount"), value.alias("value"))
        return item if when is None else F.when(when, item)

    interest = F.col("interest_amt")
    facts = F.array(
        fact("invoice"),
        fact("code", code=rid, when=rid.isin(*KPI_CODE_COLUMNS)),
        fact("advance", amount=F.col("advance_amount").cast("decimal(38,2)"),
             when=F.col("adv_paid_date").isNotNull() & F.col("advance_amount").isNotNull()),
        fact("net", line=F.col("id"), amount=(F.col("gross_amount") + F.col("igst_amount")).cast("decimal(38,2)"),
             when=F.col("gross_amount").isNotNull() & F.col("igst_amount").isNotNull()),
        fact("interest", value=interest, when=interest.isNotNull()),
        fact("interest_closed", value=interest, when=interest.isNotNull() & (rid == 9)),
        fact("interest_paid", value=interest, when=interest.isNotNull() & (rid == 2)),
    )
    exploded = requester_lines.select(key.alias("k"), F.explode(facts).alias("f")).where(F.col("f").isNotNull())
    distinct_facts = exploded.select("k", "f.*").distinct()
    tag = F.col("tag")
    counts = [F.count(F.when((tag == "code") & (F.col("code") == c), True)).alias(name)
              for c, name in KPI_CODE_COLUMNS.items()]
    return distinct_facts.agg(
        *counts,
        F.count(F.when(tag == "invoice", True)).alias("total_invoices"),
        as_total(F.sum(F.when(tag == "advance", F.col("amount")))).alias("total_advance_amt"),
        as_total(F.sum(F.when(tag == "net", F.col("amount")))).alias("total_net_amt"),
        F.sum(F.when(tag == "interest", F.col("value"))).alias("total_interest_amt"),
        F.sum(F.when(tag == "interest_closed", F.col("value"))).alias("total_interest_closed"),
        F.sum(F.when(tag == "interest_paid", F.col("value"))).alias("total_interest_paid"),
    )


def funder_counts(funder_lines: DataFrame) -> DataFrame:
    """One row: distinct seller invoices having a funder line in each decision state."""
    fid = F.col("funder_request_id")
    pairs = funder_lines.where(fid.isin(*FUNDER_CODE_COLUMNS)).select(
        trimmed("requester_invoice_no").alias("k"), fid.alias("code")
    ).distinct()
    return pairs.agg(*[F.count(F.when(F.col("code") == c, True)).alias(name) for c, name in FUNDER_CODE_COLUMNS.items()])


def credit_period_stats(requester_lines: DataFrame) -> DataFrame:
    """One row: invoices and net amounts for the 30, 45, 60 and 90 day credit periods.

    Lines are de-duplicated by id, summed per (invoice, period), then counted and summed globally;
    every step combines map-side.
    """
    period = F.col("credit_period")
    lines = one_per_line(requester_lines.where(period.isin(*REPORTED_CREDIT_PERIODS)).select(
        "id", trimmed("invoice_no").alias("k"), "credit_period", (F.col("gross_amount") + F.col("igst_amount")).alias("net")
    ), ["k", "credit_period"], ["net"])
    per_invoice = lines.groupBy("k", "credit_period").agg(F.sum("net").alias("net"))
    counts = [F.count(F.when(period == p, True)).alias(f"count_{p}") for p in REPORTED_CREDIT_PERIODS]
    sums = [as_total(F.coalesce(F.sum(F.when(period == p, F.col("net"))), F.lit(0))).alias(f"total_net_amount_{p}")
            for p in REPORTED_CREDIT_PERIODS]
    return per_invoice.agg(*counts, *sums)


def status_counts_approx(requester_lines: DataFrame, lg_nominal_entries: int = 14) -> DataFrame:
    """Estimated distinct invoices per (buyer GST number, request code), from theta sketches.

    A theta sketch keeps exact 64-bit hashes until it holds ``2**lg_nominal_entries`` of them, so
    groups below that size are counted exactly; above it the relative standard error is about
    ``1 / sqrt(2**lg_nominal_entries)`` (0.8 percent at 14). Sketches merge map-side, so a buyer
    holding a large share of all lines costs one sketch per task, not a shuffle of its lines.
    """
    sketch = F.theta_sketch_agg(trimmed("invoice_no"), lg_nominal_entries)
    grouped = requester_lines.groupBy("party_gst_no", "request_id").agg(sketch.alias("_sketch"))
    return grouped.select(
        "party_gst_no", "request_id", F.theta_sketch_estimate("_sketch").cast("double").alias("invoice_estimate")
    )


def requester_kpis_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return requester_kpis(read_table(spark, base_dir, "requester_lines"))


def funder_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return funder_counts(read_table(spark, base_dir, "funder_lines"))


def credit_period_stats_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return credit_period_stats(read_table(spark, base_dir, "requester_lines"))


def status_counts_approx_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return status_counts_approx(read_table(spark, base_dir, "requester_lines"))


FUNDER_COUNTS_SQL = """
WITH pairs AS (SELECT DISTINCT trim(requester_invoice_no, ' ') AS k, funder_request_id AS c FROM funder_lines)
SELECT count(*) FILTER (WHERE c = 0) AS zero_make_payment_count, count(*) FILTER (WHERE c = 1) AS approve_count,
       count(*) FILTER (WHERE c = 2) AS on_hold_count, count(*) FILTER (WHERE c = 3) AS reject_count,
       count(*) FILTER (WHERE c = 4) AS four_make_payment_count
FROM pairs
"""

CREDIT_PERIOD_STATS_SQL = """
WITH lines AS (SELECT DISTINCT ON (id) *, trim(invoice_no, ' ') AS k FROM requester_lines)
SELECT """ + ",\n       ".join(
    f"count(DISTINCT k) FILTER (WHERE credit_period = {p}) AS count_{p}" for p in REPORTED_CREDIT_PERIODS
) + ",\n       " + ",\n       ".join(
    f"CAST(coalesce(sum(gross_amount + igst_amount) FILTER (WHERE credit_period = {p}), 0) AS DECIMAL(38,2))"
    f" AS total_net_amount_{p}" for p in REPORTED_CREDIT_PERIODS
) + "\nFROM lines\n"
