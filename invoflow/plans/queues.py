"""Work queues of both sides: one row per invoice (its latest group), newest request first.

Each queue is the same plan with a different line filter: filter lines, drop copies, sum each
group, keep the latest group per key, optionally attach the latest line of the other side, sort.
Filters run before the de-duplication so they reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from invoflow.functions.text import trimmed
from invoflow.operators.latest import latest_groups, latest_line
from invoflow.plans.rollup import with_trimmed
from invoflow.schemas import ELIGIBILITY_THRESHOLD, NOT_ELIGIBLE_CODE
from invoflow.sources.tables import read_table

REQUESTER_QUEUE_COLUMNS = [
    "invoice_no", "branch_name", "party_branch_name", "invoice_date", "funder_request_id",
    "funder_request_label", "request_id", "request_label", "is_read", "payment_status_id", "payment_status",
    "adv_paid_date", "request_date", "comment", "interest_amt", "interest_days", "advance_amount",
    "advance_percentage", "closing_date", "credit_period", "balance_amount",
]
REQUEST_STATUS_COLUMNS = ["request_status_id", "request_status"]
FUNDER_TERMS_COLUMNS = ["rerequest_percentage", "rerequest_amount", "funder_status_id", "funder_status"]

FUNDER_QUEUE_COLUMNS = [
    "requester_invoice_no", "funder_invoice_no", "branch_name", "party_branch_name", "invoice_date",
    "request_id", "request_label", "advance_amount", "adv_paid_date", "request_date", "comment",
    "funder_request_id", "funder_request_label", "advance_percentage", "balance_amount", "payment_status_id",
    "is_read", "payment_status", "interest_amt", "interest_days", "credit_period", "closing_date",
]



def _sorted(df: DataFrame, key: str, by: str = "request_date") -> DataFrame:
    return df.orderBy(F.col(by).desc_nulls_last(), F.col(key).asc())


def _requester_queue(
    requester_lines: DataFrame,
    where: Column,
    group_cols: Sequence[str] = REQUESTER_QUEUE_COLUMNS,
) -> DataFrame:
    lines = with_trimmed(requester_lines, "invoice_no")
    return latest_groups(lines, "invoice_no", list(group_cols), where=where)


def _with_computed_code(df: DataFrame) -> DataFrame:
    """computed_request_id: 6 for a net amount up to the threshold, else the stored code."""
    small = F.col("net_amount") <= ELIGIBILITY_THRESHOLD
    return df.withColumn("computed_request_id", F.when(small, F.lit(NOT_ELIGIBLE_CODE)).otherwise(F.col("request_id")))


def latest_funder_terms(funder_lines: DataFrame) -> DataFrame:
    """Per trimmed seller invoice number, re-request terms and funder status of the latest funder line."""
    lines = funder_lines.withColumn("invoice_no", trimmed("requester_invoice_no"))
    return latest_line(lines, "invoice_no", FUNDER_TERMS_COLUMNS)


def latest_request_status(requester_lines: DataFrame) -> DataFrame:
    """Per trimmed invoice number, the request status of the latest requester line."""
    lines = requester_lines.withColumn("requester_invoice_no", trimmed("invoice_no"))
    return latest_line(lines, "requester_invoice_no", REQUEST_STATUS_COLUMNS)


def requester_queue_by_code(requester_lines: DataFrame, code: int) -> DataFrame:
    """Invoices whose lines carry request code ``code`` (codes 3 to 10 have their own queues)."""
    queue = _requester_queue(requester_lines, F.col("request_id") == code)
    return _sorted(queue, "invoice_no")


def requester_queue_matched(requester_lines: DataFrame, funder_lines: DataFrame, code: int) -> DataFrame:
    """Invoices on hold (3) or rejected (4) with the latest funder line's re-request terms."""
    return _requester_queue_with_terms(requester_lines, funder_lines, F.col("request_id") == code)


def requester_queue_funder_paid(requester_lines: DataFrame, funder_lines: DataFrame) -> DataFrame:
    """Invoices the funder has paid (request status 2) with the latest funder line's terms."""
    return _requester_queue_with_terms(requester_lines, funder_lines, F.col("request_status_id") == 2)


def _requester_queue_with_terms(requester_lines: DataFrame, funder_lines: DataFrame, where: Column) -> DataFrame:
    queue = _requester_queue(requester_lines, where, REQUESTER_QUEUE_COLUMNS + REQUEST_STATUS_COLUMNS)
    joined = queue.join(latest_funder_terms(funder_lines), "invoice_no", "inner")
    return _sorted(joined, "invoice_no")


def requester_queue_review(requester_lines: DataFrame) -> DataFrame:
    """Invoices neither requested nor on hold, with a recomputed code for small invoices."""
    queue = _with_computed_code(_requester_queue(requester_lines, ~F.col("request_id").isin(1, 3)))
    return _sorted(queue, "invoice_no")


def requester_queue_ineligible(requester_lines: DataFrame) -> DataFrame:
    """Invoices without an advance amount and not in request state, with a recomputed code."""
    where = (F.col("request_id") != 0) & F.col("advance_amount").isNull()
    queue = _with_computed_code(_requester_queue(requester_lines, where))
    return _sorted(queue, "invoice_no")


def requester_queue_active(requester_lines: DataFrame) -> DataFrame:
    """Invoices that entered the advance process (codes other than 0 and 6)."""
    return _sorted(_requester_queue(requester_lines, ~F.col("request_id").isin(0, 6)), "invoice_no")


def requester_queue_closed(requester_lines: DataFrame) -> DataFrame:
    """Closed advances (code 9)."""
    return _sorted(_requester_queue(requester_lines, F.col("request_id") == 9), "invoice_no")


def requester_queue_closed_interest(requester_lines: DataFrame) -> DataFrame:
    """Closed advances carrying interest of at least 0.1."""
    where = (F.col("request_id") == 9) & (F.col("interest_amt") >= 0.1)
    return _sorted(_requester_queue(requester_lines, where), "invoice_no")


def _funder_queue(
    funder_lines: DataFrame, where: Column, group_cols: Sequence[str] = FUNDER_QUEUE_COLUMNS
) -> DataFrame:
    lines = with_trimmed(funder_lines, "funder_invoice_no", "requester_invoice_no")
    return latest_groups(lines, "funder_invoice_no", list(group_cols), where=where)


def funder_queue_by_code(funder_lines: DataFrame, requester_lines: DataFrame, code: int) -> DataFrame:
    """Funder invoices with decision ``code`` (0, 2 or 3), with the seller's latest request status."""
    queue = _funder_queue(funder_lines, F.col("funder_request_id") == code, FUNDER_QUEUE_COLUMNS + FUNDER_TERMS_COLUMNS)
    joined = queue.join(latest_request_status(requester_lines), "requester_invoice_no", "inner")
    columns = FUNDER_QUEUE_COLUMNS + FUNDER_TERMS_COLUMNS + ["total_amount", "net_amount"] + REQUEST_STATUS_COLUMNS
    return _sorted(joined.select(*columns), "funder_invoice_no")


def funder_queue_paid(funder_lines: DataFrame) -> DataFrame:
    """Funder invoices with an advance paid (request code 2) and an advance amount."""
    where = (F.col("request_id") == 2) & F.col("advance_amount").isNotNull()
    return _sorted(_funder_queue(funder_lines, where), "funder_invoice_no")


def funder_queue_payment_due(funder_lines: DataFrame) -> DataFrame:
    """Funder invoices in decision 4 (make payment)."""
    return _sorted(_funder_queue(funder_lines, F.col("funder_request_id") == 4), "funder_invoice_no")


def funder_queue_open(funder_lines: DataFrame) -> DataFrame:
    """Funder invoices awaiting payment or approved (decisions 0 and 1)."""
    return _sorted(_funder_queue(funder_lines, F.col("funder_request_id").isin(0, 1)), "funder_invoice_no")


def funder_queue_declined(funder_lines: DataFrame) -> DataFrame:
    """Funder invoices on hold, rejected or due for payment (2, 3, 4); closing date not shown."""
    columns = [c for c in FUNDER_QUEUE_COLUMNS if c != "closing_date"]
    return _sorted(_funder_queue(funder_lines, F.col("funder_request_id").isin(2, 3, 4), columns), "funder_invoice_no")


def funder_queue_closed_interest(funder_lines: DataFrame) -> DataFrame:
    """Closed funder advances carrying interest of at least 0.1."""
    where = (F.col("request_id") == 9) & (F.col("interest_amt") >= 0.1)
    return _sorted(_funder_queue(funder_lines, where), "funder_invoice_no")


def funder_queue_closed(funder_lines: DataFrame) -> DataFrame:
    """Closed funder advances, latest closing first."""
    return _sorted(_funder_queue(funder_lines, F.col("request_id") == 9), "funder_invoice_no", by="closing_date")


# Entry points over a folder of input tables. Queues taking a code default to the main one.

def requester_queue_by_code_job(spark: SparkSession, base_dir: str, code: int = 1) -> DataFrame:
    return requester_queue_by_code(read_table(spark, base_dir, "requester_lines"), code)


def requester_queue_matched_job(spark: SparkSession, base_dir: str, code: int = 3) -> DataFrame:
    return requester_queue_matched(
        read_table(spark, base_dir, "requester_lines"), read_table(spark, base_dir, "funder_lines"), code
    )


def requester_queue_funder_paid_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return requester_queue_funder_paid(
        read_table(spark, base_dir, "requester_lines"), read_table(spark, base_dir, "funder_lines")
    )


def requester_queue_review_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return requester_queue_review(read_table(spark, base_dir, "requester_lines"))


def requester_queue_ineligible_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return requester_queue_ineligible(read_table(spark, base_dir, "requester_lines"))


def requester_queue_active_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return requester_queue_active(read_table(spark, base_dir, "requester_lines"))


def requester_queue_closed_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return requester_queue_closed(read_table(spark, base_dir, "requester_lines"))


def requester_queue_closed_interest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return requester_queue_closed_interest(read_table(spark, base_dir, "requester_lines"))


def funder_queue_by_code_job(spark: SparkSession, base_dir: str, code: int = 0) -> DataFrame:
    return funder_queue_by_code(
        read_table(spark, base_dir, "funder_lines"), read_table(spark, base_dir, "requester_lines"), code
    )


def funder_queue_paid_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return funder_queue_paid(read_table(spark, base_dir, "funder_lines"))


def funder_queue_payment_due_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return funder_queue_payment_due(read_table(spark, base_dir, "funder_lines"))


def funder_queue_open_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return funder_queue_open(read_table(spark, base_dir, "funder_lines"))


def funder_queue_declined_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return funder_queue_declined(read_table(spark, base_dir, "funder_lines"))


def funder_queue_closed_interest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return funder_queue_closed_interest(read_table(spark, base_dir, "funder_lines"))


def funder_queue_closed_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return funder_queue_closed(read_table(spark, base_dir, "funder_lines"))


# DuckDB statements of the same queues, used as an independent check.

def latest_group_sql(
    table: str, key: str, trims: Sequence[str], group_cols: Sequence[str], where: str, extra: str = ""
) -> str:
    """SQL: distinct lines -> filter -> group sums -> latest group per key (``extra`` adds select items)."""
    select = ", ".join(f"trim({c}, ' ') AS {c}" if c in trims else c for c in group_cols)
    others = [c for c in group_cols if c not in (key, "invoice_date")]
    order = ", ".join(["invoice_date DESC NULLS LAST"] + [f"{c} ASC NULLS LAST" for c in others])
    return f"""
WITH lines AS (SELECT DISTINCT ON (id) * FROM {table}),
groups AS (
  SELECT {select},
         CAST(sum(gross_amount) AS DECIMAL(38,2)) AS total_amount,
         CAST(sum(gross_amount) + sum(igst_amount) AS DECIMAL(38,2)) AS net_amount
  FROM lines WHERE {where} GROUP BY ALL
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {order}) AS rn FROM groups)
SELECT {", ".join(group_cols)}, total_amount, net_amount{extra} FROM ranked WHERE rn = 1"""


def _requester_sql(where: str, computed: bool = False) -> str:
    extra = ", CASE WHEN net_amount <= 10000 THEN 6 ELSE request_id END AS computed_request_id" if computed else ""
    return latest_group_sql("requester_lines", "invoice_no", ["invoice_no"], REQUESTER_QUEUE_COLUMNS, where, extra)


def _requester_with_terms_sql(where: str) -> str:
    base = latest_group_sql(
        "requester_lines", "invoice_no", ["invoice_no"], REQUESTER_QUEUE_COLUMNS + REQUEST_STATUS_COLUMNS, where
    )
    return f"""
WITH queue AS ({base}),
latest AS (
  SELECT trim(requester_invoice_no, ' ') AS invoice_no, {", ".join(FUNDER_TERMS_COLUMNS)}
  FROM (SELECT DISTINCT ON (id) * FROM funder_lines)
  QUALIFY row_number() OVER (PARTITION BY trim(requester_invoice_no, ' ') ORDER BY invoice_date DESC, id) = 1
)
SELECT queue.*, {", ".join("latest." + c for c in FUNDER_TERMS_COLUMNS)}
FROM queue JOIN latest USING (invoice_no)"""


def _funder_sql(where: str, columns: Sequence[str] = FUNDER_QUEUE_COLUMNS) -> str:
    return latest_group_sql(
        "funder_lines", "funder_invoice_no", ["funder_invoice_no", "requester_invoice_no"], columns, where
    )


def requester_queue_by_code_sql(code: int) -> str:
    """DuckDB statement of ``requester_queue_by_code(code)``."""
    return _requester_sql(f"request_id = {code}")


def requester_queue_matched_sql(code: int) -> str:
    """DuckDB statement of ``requester_queue_matched(code)``."""
    return _requester_with_terms_sql(f"request_id = {code}")


def funder_queue_by_code_sql(code: int) -> str:
    """DuckDB statement of ``funder_queue_by_code(code)``."""
    queue = latest_group_sql("funder_lines", "funder_invoice_no", ["funder_invoice_no", "requester_invoice_no"],
                             FUNDER_QUEUE_COLUMNS + FUNDER_TERMS_COLUMNS, f"funder_request_id = {code}")
    return f"""
WITH queue AS ({queue}),
latest AS (
  SELECT trim(invoice_no, ' ') AS requester_invoice_no, request_status_id, request_status
  FROM (SELECT DISTINCT ON (id) * FROM requester_lines)
  QUALIFY row_number() OVER (PARTITION BY trim(invoice_no, ' ') ORDER BY invoice_date DESC, id) = 1
)
SELECT queue.*, latest.request_status_id, latest.request_status
FROM queue JOIN latest USING (requester_invoice_no)"""


REQUESTER_QUEUE_BY_CODE_SQL = requester_queue_by_code_sql(1)
REQUESTER_QUEUE_MATCHED_SQL = requester_queue_matched_sql(3)
REQUESTER_QUEUE_FUNDER_PAID_SQL = _requester_with_terms_sql("request_status_id = 2")
REQUESTER_QUEUE_REVIEW_SQL = _requester_sql("request_id NOT IN (1, 3)", computed=True)
REQUESTER_QUEUE_INELIGIBLE_SQL = _requester_sql("request_id <> 0 AND advance_amount IS NULL", computed=True)
REQUESTER_QUEUE_ACTIVE_SQL = _requester_sql("request_id NOT IN (0, 6)")
REQUESTER_QUEUE_CLOSED_SQL = _requester_sql("request_id = 9")
REQUESTER_QUEUE_CLOSED_INTEREST_SQL = _requester_sql("request_id = 9 AND interest_amt >= 0.1")

FUNDER_QUEUE_BY_CODE_SQL = funder_queue_by_code_sql(0)
FUNDER_QUEUE_PAID_SQL = _funder_sql("request_id = 2 AND advance_amount IS NOT NULL")
FUNDER_QUEUE_PAYMENT_DUE_SQL = _funder_sql("funder_request_id = 4")
FUNDER_QUEUE_OPEN_SQL = _funder_sql("funder_request_id IN (0, 1)")
FUNDER_QUEUE_DECLINED_SQL = _funder_sql(
    "funder_request_id IN (2, 3, 4)", [c for c in FUNDER_QUEUE_COLUMNS if c != "closing_date"]
)
FUNDER_QUEUE_CLOSED_INTEREST_SQL = _funder_sql("request_id = 9 AND interest_amt >= 0.1")
FUNDER_QUEUE_CLOSED_SQL = _funder_sql("request_id = 9")
