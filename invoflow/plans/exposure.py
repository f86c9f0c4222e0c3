"""Exposure reports on advances: open ones (paid, not closed) per buyer and aged per branch, and each buyer's history.

All reduce the lines to one row per invoice (its smallest-id paid line carries the
invoice-level advance, dates, buyer, branch and terms), then aggregate. Each step combines
map-side, so a buyer holding a large share of all lines costs one partial row per task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from invoflow.functions.money import as_total
from invoflow.functions.text import trimmed
from invoflow.functions.timing import accrual_days, simple_interest
from invoflow.operators.latest import first_line_values
from invoflow.plans.finance import days_sql, as_of_literal, is_open, latest_change_time
from invoflow.schemas import MONEY
from invoflow.sources.tables import read_table

# Overdue buckets: days past the credit period, as (label, upper bound inclusive).
OVERDUE_BUCKETS = [("within_terms", 0), ("overdue_1_30", 30), ("overdue_31_60", 60)]
OVERDUE_BEYOND = "overdue_over_60"
NO_TERMS = "no_terms"


def open_invoices(requester_lines: DataFrame) -> DataFrame:
    """One row per trimmed invoice number with an open advance, from its smallest-id open line."""
    columns = ["party_gst_no", "branch_name", "credit_period", "advance_amount", "adv_paid_date"]
    lines = requester_lines.where(is_open()).select(trimmed("invoice_no").alias("invoice_no"), "id", *columns)
    first = F.min_by(F.struct(*columns), F.col("id"))
    return lines.groupBy("invoice_no").agg(first.alias("_f")).select(
        "invoice_no", *[F.col(f"_f.{c}").alias(c) for c in columns]
    )


def party_exposure(requester_lines: DataFrame, as_of: Column) -> DataFrame:
    """Per buyer GST number: open invoices, outstanding advance and interest accrued at ``as_of``."""
    invoices = open_invoices(requester_lines)
    days = accrual_days("adv_paid_date", as_of)
    return invoices.groupBy("party_gst_no").agg(
        F.count(F.lit(1)).alias("open_invoices"),
        as_total(F.sum("advance_amount")).alias("outstanding_advance"),
        F.sum(simple_interest("advance_amount", days)).alias("accrued_interest"),
        F.min("adv_paid_date").alias("oldest_paid_date"),
    )


def overdue_bucket(days: Column, credit_period: Column) -> Column:
    """Aging bucket of an open advance from days since payment and the invoice's credit period."""
    over = days - credit_period
    bucket = F.when(credit_period.isNull(), F.lit(NO_TERMS))
    for label, upper in OVERDUE_BUCKETS:
        bucket = bucket.when(over <= upper, F.lit(label))
    return bucket.otherwise(F.lit(OVERDUE_BEYOND))


def advance_aging(requester_lines: DataFrame, as_of: Column) -> DataFrame:
    """Per branch and aging bucket: open invoices, their advances, and the longest days outstanding."""
    invoices = open_invoices(requester_lines)
    days = accrual_days("adv_paid_date", as_of)
    aged = invoices.select("branch_name", "advance_amount", days.alias("days"),
                           overdue_bucket(days, F.col("credit_period")).alias("aging_bucket"))
    return aged.groupBy("branch_name", "aging_bucket").agg(
        F.count(F.lit(1)).alias("open_invoices"),
        as_total(F.sum("advance_amount")).alias("outstanding_advance"),
        F.max("days").alias("max_days_outstanding"),
    )


def exposure_history(requester_lines: DataFrame) -> DataFrame:
    """Per buyer and day with a payment or closing: both amounts, what is outstanding after it, and the peak so far.

    A closing counts on its own day, even if that lies before the payment. Days are summed first, so the
    running totals of a buyer pass over one row a day, however many invoices it has.
    """
    amount = F.coalesce("advance_amount", F.lit(0).cast(MONEY)).alias("advance_amount")
    lines = requester_lines.where("adv_paid_date IS NOT NULL").select(
        trimmed("invoice_no").alias("invoice_no"), "id", "party_gst_no", amount, "adv_paid_date", "closing_date")
    advance = first_line_values(["party_gst_no", "advance_amount", "adv_paid_date", "closing_date"])
    advances = lines.groupBy("invoice_no").agg(advance.alias("a")).select("a.*")
    moves = F.array(*[
        F.struct(F.to_date(date).alias("day"), F.lit(date == "adv_paid_date").alias("paid")) for date in ("adv_paid_date", "closing_date")
    ])
    moved = advances.select("party_gst_no", "advance_amount", F.inline(moves)).where("day IS NOT NULL")

    def total(which: Column) -> Column:
        return as_total(F.sum(F.when(which, F.col("advance_amount")).otherwise(0)))

    days = moved.groupBy("party_gst_no", "day").agg(total(F.col("paid")).alias("paid_amt"), total(~F.col("paid")).alias("closed_amt"))
    so_far = Window.partitionBy("party_gst_no").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    outstanding = as_total(F.sum(F.col("paid_amt") - F.col("closed_amt")).over(so_far))
    return days.withColumn("outstanding_amt", outstanding).withColumn("peak_amt", F.max("outstanding_amt").over(so_far))


def exposure_history_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return exposure_history(read_table(spark, base_dir, "requester_lines"))


def party_exposure_job(spark: SparkSession, base_dir: str, as_of: str | dt.datetime | None = None) -> DataFrame:
    when = as_of if as_of is not None else latest_change_time(spark, base_dir)
    return party_exposure(read_table(spark, base_dir, "requester_lines"), as_of_literal(when))


def advance_aging_job(spark: SparkSession, base_dir: str, as_of: str | dt.datetime | None = None) -> DataFrame:
    when = as_of if as_of is not None else latest_change_time(spark, base_dir)
    return advance_aging(read_table(spark, base_dir, "requester_lines"), as_of_literal(when))


_OPEN_INVOICES_SQL = """
inv AS (
  SELECT trim(invoice_no, ' ') AS invoice_no, party_gst_no, branch_name, credit_period, advance_amount, adv_paid_date
  FROM requester_lines WHERE adv_paid_date IS NOT NULL AND closing_date IS NULL
  QUALIFY row_number() OVER (PARTITION BY trim(invoice_no, ' ') ORDER BY id) = 1
),
t AS (SELECT max(received_at) AS as_of FROM invoice_changes)"""

PARTY_EXPOSURE_SQL = f"""
WITH {_OPEN_INVOICES_SQL}
SELECT party_gst_no, count(*) AS open_invoices, CAST(sum(advance_amount) AS DECIMAL(38,2)) AS outstanding_advance,
       sum(CAST(coalesce(advance_amount, 0) AS DOUBLE) * 24.0 / 36500.0 * {days_sql("adv_paid_date", "t.as_of")})
         AS accrued_interest,
       min(adv_paid_date) AS oldest_paid_date
FROM inv, t GROUP BY party_gst_no
"""

ADVANCE_AGING_SQL = f"""
WITH {_OPEN_INVOICES_SQL},
aged AS (
  SELECT branch_name, advance_amount, {days_sql("adv_paid_date", "t.as_of")} AS days, credit_period FROM inv, t
)
SELECT branch_name,
       CASE WHEN credit_period IS NULL THEN 'no_terms' WHEN days - credit_period <= 0 THEN 'within_terms'
            WHEN days - credit_period <= 30 THEN 'overdue_1_30' WHEN days - credit_period <= 60 THEN 'overdue_31_60'
            ELSE 'overdue_over_60' END AS aging_bucket,
       count(*) AS open_invoices, CAST(sum(advance_amount) AS DECIMAL(38,2)) AS outstanding_advance,
       max(days) AS max_days_outstanding
FROM aged GROUP BY ALL
"""

EXPOSURE_HISTORY_SQL = """
WITH adv AS (
  SELECT party_gst_no, coalesce(advance_amount, 0) AS amt, adv_paid_date, closing_date FROM requester_lines
  WHERE adv_paid_date IS NOT NULL QUALIFY row_number() OVER (PARTITION BY trim(invoice_no, ' ') ORDER BY id) = 1
),
moves AS (
  SELECT party_gst_no, CAST(adv_paid_date AS DATE) AS day, amt AS paid, 0 AS closed FROM adv
  UNION ALL SELECT party_gst_no, CAST(closing_date AS DATE), 0, amt FROM adv WHERE closing_date IS NOT NULL
),
days AS (SELECT party_gst_no, day, sum(paid) AS paid, sum(closed) AS closed FROM moves GROUP BY ALL),
running AS (SELECT *, sum(paid - closed) OVER (PARTITION BY party_gst_no ORDER BY day) AS outstanding FROM days)
SELECT *, max(outstanding) OVER (PARTITION BY party_gst_no ORDER BY day) FROM running
"""
