"""Keyed lookups re-aimed as bulk semi joins, the accounts book, remarks and the master invoices.

A lookup takes a DataFrame of wanted keys rather than one key at a time, so any number of
invoices is served by one join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from invoflow.functions.text import trimmed
from invoflow.operators.latest import distinct_lines
from invoflow.plans.rollup import INVOICE_GROUP_COLUMNS, with_trimmed
from invoflow.schemas import BANK_ACCOUNTS, INFLOW_TRANSACTIONS, OUTLET_TRANSACTIONS
from invoflow.sources.tables import read_table


def _lookup(rows: DataFrame, number: str, keys: DataFrame, key_col: str) -> DataFrame:
    wanted = keys.select(trimmed(key_col).alias(number)).where(F.col(number).isNotNull()).distinct()
    trimmed_rows = with_trimmed(rows, number).distinct()
    return trimmed_rows.join(wanted, number, "left_semi")


def transaction_lookup(inflow_transactions: DataFrame, invoice_keys: DataFrame, key_col: str = "invoice_no") -> DataFrame:
    """Inflow payment records of the listed seller invoices (distinct rows, numbers trimmed)."""
    return _lookup(inflow_transactions, "invoice_no", invoice_keys, key_col).select(*INFLOW_TRANSACTIONS.fieldNames())


def outlet_transaction_lookup(
    outlet_transactions: DataFrame, invoice_keys: DataFrame, key_col: str = "funder_invoice_no"
) -> DataFrame:
    """Outlet payment records of the listed funder invoices (distinct rows, numbers trimmed)."""
    rows = _lookup(outlet_transactions, "funder_invoice_no", invoice_keys, key_col)
    return rows.select(*OUTLET_TRANSACTIONS.fieldNames())


def account_lookup(bank_accounts: DataFrame, owner: str, acc_ids: DataFrame | None = None) -> DataFrame:
    """Bank accounts of one side as stored, optionally only the listed ``acc_id`` values."""
    accounts = bank_accounts.where(F.col("owner") == owner)
    if acc_ids is not None:
        accounts = accounts.join(acc_ids.select("acc_id").distinct(), "acc_id", "left_semi")
    return accounts.select(*BANK_ACCOUNTS.fieldNames())


def master_invoices(requester_lines: DataFrame) -> DataFrame:
    """The master invoice list: one row per invoice number with the invoice-level columns of its
    smallest-id line and its line count. Built from the lines, which are the system of record."""
    columns = [c for c in INVOICE_GROUP_COLUMNS if c != "invoice_no"] + [
        "seller_gst_no", "seller_state", "party_branch_name", "party_gst_no", "party_state",
    ]
    lines = distinct_lines(with_trimmed(requester_lines, "invoice_no").select("invoice_no", "id", *columns))
    first = F.min_by(F.struct(*columns), F.col("id"))
    return lines.groupBy("invoice_no").agg(first.alias("_first"), F.count(F.lit(1)).alias("line_count")).select(
        "invoice_no", *[F.col(f"_first.{c}").alias(c) for c in columns], "line_count"
    )


def transaction_lookup_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payment records of every seller invoice that has an advance paid."""
    lines = read_table(spark, base_dir, "requester_lines").where(F.col("adv_paid_date").isNotNull())
    return transaction_lookup(read_table(spark, base_dir, "inflow_transactions"), lines.select("invoice_no"))


def outlet_transaction_lookup_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outlet payment records of every funder invoice billed to an outlet."""
    bills = read_table(spark, base_dir, "outlet_bill_lines").select("funder_invoice_no")
    return outlet_transaction_lookup(read_table(spark, base_dir, "outlet_transactions"), bills)


def account_lookup_job(spark: SparkSession, base_dir: str, owner: str = "requester") -> DataFrame:
    return account_lookup(read_table(spark, base_dir, "bank_accounts"), owner)


def master_invoice_scan_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return master_invoices(read_table(spark, base_dir, "requester_lines"))


TRANSACTION_LOOKUP_SQL = """
SELECT DISTINCT trim(invoice_no, ' ') AS invoice_no, transaction_id, transaction_date, from_bank_details,
       to_bank_details, transaction_amt, remarks
FROM inflow_transactions
WHERE trim(invoice_no, ' ') IN (SELECT trim(invoice_no, ' ') FROM requester_lines WHERE adv_paid_date IS NOT NULL)
"""

OUTLET_TRANSACTION_LOOKUP_SQL = """
SELECT DISTINCT trim(funder_invoice_no, ' ') AS funder_invoice_no, transaction_id, transaction_date,
       from_bank_details, to_bank_details, transaction_amt, remarks
FROM outlet_transactions
WHERE trim(funder_invoice_no, ' ') IN (SELECT trim(funder_invoice_no, ' ') FROM outlet_bill_lines)
"""

ACCOUNT_LOOKUP_SQL = "SELECT * FROM bank_accounts WHERE owner = 'requester'"
