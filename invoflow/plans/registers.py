"""Registers of the funder's outlet documents and a reconciliation of the two books.

Outlet bills and debit notes are listed one row per funder invoice (its latest group) with
totals, newest advance first. The reconciliation lines up both sides per invoice number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from invoflow.functions.money import as_total
from invoflow.functions.text import trimmed
from invoflow.operators.latest import latest_groups, one_per_line
from invoflow.plans.queues import latest_group_sql
from invoflow.plans.rollup import with_trimmed
from invoflow.sources.tables import read_table

OUTLET_BILL_COLUMNS = [
    "requester_invoice_no", "funder_invoice_no", "branch_name", "party_branch_name", "invoice_date",
    "request_id", "request_label", "advance_amount", "adv_paid_date", "request_date", "comment",
    "funder_request_id", "funder_request_label", "advance_percentage", "balance_amount", "payment_status_id",
    "payment_status", "interest_amt", "interest_days", "credit_period",
]
DEBIT_NOTE_COLUMNS = OUTLET_BILL_COLUMNS[:2] + ["debit_no", "debit_date"] + OUTLET_BILL_COLUMNS[2:]

# Payment status listed by the registered outlet bill query: bills still pending.
DEFAULT_PAYMENT_STATUS = 0


def _newest_advance_first(df: DataFrame) -> DataFrame:
    return df.orderBy(F.col("adv_paid_date").desc_nulls_last(), F.col("funder_invoice_no").asc())


def outlet_bills(outlet_bill_lines: DataFrame, payment_status_id: int) -> DataFrame:
    """Outlet bills with one payment status, one row per funder invoice (ids are unique: no de-duplication)."""
    lines = with_trimmed(outlet_bill_lines, "funder_invoice_no", "requester_invoice_no")
    bills = latest_groups(lines, "funder_invoice_no", OUTLET_BILL_COLUMNS,
                          where=F.col("payment_status_id") == payment_status_id, line_key=None)
    return _newest_advance_first(bills)


def debit_note_register(debit_note_lines: DataFrame) -> DataFrame:
    """All debit notes, one row per funder invoice, with invoice totals."""
    lines = with_trimmed(debit_note_lines, "funder_invoice_no", "requester_invoice_no", "debit_no")
    notes = latest_groups(lines, "funder_invoice_no", DEBIT_NOTE_COLUMNS, line_key=None)
    return _newest_advance_first(notes)


def cross_side_reconciliation(requester_lines: DataFrame, funder_lines: DataFrame) -> DataFrame:
    """Per invoice number found on either side: line counts, gross totals, and presence on both."""
    def side(lines: DataFrame, number: str, prefix: str) -> DataFrame:
        distinct = one_per_line(lines.select("id", trimmed(number).alias("invoice_no"), "gross_amount"),
                                ["invoice_no"], ["gross_amount"])
        return distinct.groupBy("invoice_no").agg(
            F.count(F.lit(1)).alias(f"{prefix}_line_count"),
            as_total(F.sum("gross_amount")).alias(f"{prefix}_gross"),
        )

    both = side(requester_lines, "invoice_no", "requester").join(
        side(funder_lines, "requester_invoice_no", "funder"), "invoice_no", "full_outer"
    )
    req = F.coalesce(F.col("requester_line_count"), F.lit(0))
    fun = F.coalesce(F.col("funder_line_count"), F.lit(0))
    return both.select(
        "invoice_no", req.alias("requester_line_count"), fun.alias("funder_line_count"),
        "requester_gross", "funder_gross", ((req > 0) & (fun > 0)).alias("in_both"),
    )


def outlet_bills_job(spark: SparkSession, base_dir: str, payment_status_id: int = DEFAULT_PAYMENT_STATUS) -> DataFrame:
    return outlet_bills(read_table(spark, base_dir, "outlet_bill_lines"), payment_status_id)


def debit_note_register_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return debit_note_register(read_table(spark, base_dir, "debit_note_lines"))


def cross_side_reconciliation_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return cross_side_reconciliation(
        read_table(spark, base_dir, "requester_lines"), read_table(spark, base_dir, "funder_lines")
    )


def outlet_bills_sql(payment_status_id: int) -> str:
    """DuckDB statement of ``outlet_bills(payment_status_id)``."""
    return latest_group_sql(
        "outlet_bill_lines", "funder_invoice_no", ["funder_invoice_no", "requester_invoice_no"], OUTLET_BILL_COLUMNS,
        f"payment_status_id = {payment_status_id}",
    )


OUTLET_BILLS_SQL = outlet_bills_sql(DEFAULT_PAYMENT_STATUS)
DEBIT_NOTE_REGISTER_SQL = latest_group_sql(
    "debit_note_lines", "funder_invoice_no", ["funder_invoice_no", "requester_invoice_no", "debit_no"],
    DEBIT_NOTE_COLUMNS, "TRUE",
)

CROSS_SIDE_RECONCILIATION_SQL = """
WITH r AS (
  SELECT trim(invoice_no, ' ') AS invoice_no, count(*) AS n, CAST(sum(gross_amount) AS DECIMAL(38,2)) AS g
  FROM (SELECT DISTINCT ON (id) * FROM requester_lines) GROUP BY 1
),
f AS (
  SELECT trim(requester_invoice_no, ' ') AS invoice_no, count(*) AS n, CAST(sum(gross_amount) AS DECIMAL(38,2)) AS g
  FROM (SELECT DISTINCT ON (id) * FROM funder_lines) GROUP BY 1
)
SELECT coalesce(r.invoice_no, f.invoice_no) AS invoice_no, coalesce(r.n, 0) AS requester_line_count,
       coalesce(f.n, 0) AS funder_line_count, r.g AS requester_gross, f.g AS funder_gross,
       coalesce(r.n, 0) > 0 AND coalesce(f.n, 0) > 0 AS in_both
FROM r FULL OUTER JOIN f ON r.invoice_no = f.invoice_no
"""
