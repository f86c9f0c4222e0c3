"""Cleaning loads: raw tables read with their declared schemas, keys trimmed, re-delivered copies
dropped, written as whole replacement tables.

Each ``clean_*`` function is the transformation; ``run_*`` functions read, write and publish.
Row-count reports come from Parquet metadata of the input and the written output.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from invoflow.functions.text import trimmed
from invoflow.schemas import DEBIT_NOTE_LINES, INVOICE_CHANGES
from invoflow.session import checkpoint_dir
from invoflow.sources.lake import APPLIED, NOTIFICATION_ID_BASE, publish
from invoflow.sources.tables import read_jdbc_table, read_table

PAYMENT_COLUMNS = ["invoice_no", "transaction_id", "transaction_date", "from_bank_details", "to_bank_details",
                   "transaction_amt", "remarks"]


def _trim_all(df: DataFrame, *columns: str) -> DataFrame:
    return df.withColumns({c: trimmed(c) for c in columns})


def clean_requester_lines(raw: DataFrame) -> DataFrame:
    """One row per line id (copies are identical), invoice number trimmed, everything else as sent."""
    return _trim_all(raw, "invoice_no").distinct()


def clean_funder_lines(raw: DataFrame) -> DataFrame:
    """One row per line id; seller, funder and debit numbers trimmed."""
    return _trim_all(raw, "requester_invoice_no", "funder_invoice_no", "debit_no").distinct()


def clean_outlet_documents(outlet_bill_lines: DataFrame, debit_note_lines: DataFrame) -> DataFrame:
    """Outlet bills and debit notes in one shape, tagged by source; every row kept, numbers trimmed."""
    bills = outlet_bill_lines.select(
        F.lit("outlet_bill").alias("source"), *outlet_bill_lines.columns,
        F.lit(None).cast("string").alias("debit_no"), F.lit(None).cast("timestamp_ntz").alias("debit_date"),
    )
    notes = debit_note_lines.select(F.lit("debit_note").alias("source"), *DEBIT_NOTE_LINES.fieldNames())
    both = bills.unionByName(notes)
    return _trim_all(both, "requester_invoice_no", "funder_invoice_no", "debit_no")


def clean_payment_records(inflow_transactions: DataFrame, outlet_transactions: DataFrame) -> DataFrame:
    """Payment records of both sides in one shape; exact copies (after trimming) dropped per side."""
    inflow = inflow_transactions.select(F.lit("inflow").alias("side"), *PAYMENT_COLUMNS)
    outlet = outlet_transactions.withColumnRenamed("funder_invoice_no", "invoice_no").select(
        F.lit("outlet").alias("side"), *PAYMENT_COLUMNS
    )
    return _trim_all(inflow.unionByName(outlet), "invoice_no").distinct()


def split_invoice_changes(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid changes, quarantine): a change needs its key, the funder invoice for outlet payments
    and the seller invoice otherwise, present and not empty after trimming."""
    changes = _trim_all(raw, "invoice_no", "funder_invoice_no").distinct()
    key = F.when(F.col("kind") == "outlet_payment", F.col("funder_invoice_no")).otherwise(F.col("invoice_no"))
    valid = F.coalesce(key != "", F.lit(False))
    flagged = changes.withColumn("_valid", valid)
    return flagged.where("_valid").drop("_valid"), flagged.where(~F.col("_valid")).drop("_valid")


def clean_notifications(raw: DataFrame) -> DataFrame:
    """One row per notification id (copies are identical), invoice number trimmed."""
    return _trim_all(raw, "invoice_no").distinct()


# Registered views over a folder of raw tables.

def load_requester_lines_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_requester_lines(read_table(spark, base_dir, "requester_lines"))


def load_funder_lines_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_funder_lines(read_table(spark, base_dir, "funder_lines"))


def load_outlet_documents_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_outlet_documents(
        read_table(spark, base_dir, "outlet_bill_lines"), read_table(spark, base_dir, "debit_note_lines")
    )


def load_payment_records_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_payment_records(
        read_table(spark, base_dir, "inflow_transactions"), read_table(spark, base_dir, "outlet_transactions")
    )


def load_invoice_changes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    valid, _ = split_invoice_changes(read_table(spark, base_dir, "invoice_changes"))
    return valid.select(*INVOICE_CHANGES.fieldNames())


def load_notifications_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_notifications(read_table(spark, base_dir, "notifications"))


# Writing runs.

def run_cleaning_loads(spark: SparkSession, raw_dir: str, lake_root: str, run_id: str) -> dict[str, int]:
    """Clean every raw table and publish all clean tables of the run together; returns row counts."""
    valid, quarantine = split_invoice_changes(read_table(spark, raw_dir, "invoice_changes"))
    documents = clean_outlet_documents(
        read_table(spark, raw_dir, "outlet_bill_lines"), read_table(spark, raw_dir, "debit_note_lines")
    )
    payments = clean_payment_records(
        read_table(spark, raw_dir, "inflow_transactions"), read_table(spark, raw_dir, "outlet_transactions")
    )
    outputs = {
        "requester_lines": clean_requester_lines(read_table(spark, raw_dir, "requester_lines")),
        "funder_lines": clean_funder_lines(read_table(spark, raw_dir, "funder_lines")),
        "outlet_bill_lines": documents.where(F.col("source") == "outlet_bill").drop("source", "debit_no", "debit_date"),
        "debit_note_lines": documents.where(F.col("source") == "debit_note").drop("source"),
        "inflow_transactions": payments.where(F.col("side") == "inflow").drop("side"),
        "outlet_transactions": payments.where(F.col("side") == "outlet").drop("side").withColumnRenamed(
            "invoice_no", "funder_invoice_no"
        ),
        "notifications": clean_notifications(read_table(spark, raw_dir, "notifications")),
        "invoice_changes": valid,
        "invoice_changes_quarantine": quarantine,
    }
    counted = list(outputs)
    # Newly loaded tables hold none of the logged changes yet.
    none = spark.createDataFrame([], "file string")
    for name in ("requester_lines", "funder_lines", "outlet_bill_lines", "inflow_transactions", "outlet_transactions", "notifications"):
        outputs[name + APPLIED] = none
    outputs[NOTIFICATION_ID_BASE] = outputs["notifications"].agg(
        F.coalesce(F.max("notification_id"), F.lit(0)).alias("notification_id_base"))
    paths = publish(spark, lake_root, run_id, outputs, parallel_tables=4)
    counts = {f"{name}_in": read_table(spark, raw_dir, name).count() for name in ("requester_lines", "funder_lines")}
    counts.update({f"{name}_out": spark.read.parquet(path).count() for name, path in paths.items() if name in counted})
    return counts


def run_source_snapshot(
    spark: SparkSession,
    lake_root: str,
    run_id: str,
    source_dir: str | None = None,
    jdbc_url: str | None = None,
    jdbc_properties: dict[str, str] | None = None,
    parallel_tables: int = 4,
    slices: int = 32,
) -> dict[str, str]:
    """Copy the operational tables into the lake with declared schemas, several tables at a time and,
    from a database, each table with a numeric key in ``slices`` side by side.

    Reads Parquet exports under ``source_dir`` or, with ``jdbc_url``, the database itself. The
    copies are published together as the input snapshot of all other jobs.
    """
    names = list(SNAPSHOT_TABLES)

    def read(name: str) -> DataFrame:
        if jdbc_url is not None:
            return read_jdbc_table(spark, jdbc_url, name, jdbc_properties or {}, slices)
        return read_table(spark, source_dir, name)

    frames = {name: read(name) for name in names}
    return publish(spark, lake_root, run_id, frames, parallel_tables=parallel_tables)


SNAPSHOT_TABLES = [
    "requester_lines", "funder_lines", "outlet_bill_lines", "debit_note_lines", "inflow_transactions",
    "outlet_transactions", "notifications", "bank_accounts",
]


def source_snapshot_load_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Copy the tables into a new lake in the shared checkpoint folder; returns each copy with its path and row count."""
    root = f"{checkpoint_dir(spark).rstrip('/')}/invoflow-snapshot-{uuid.uuid4().hex}"
    manifest = None
    for name, path in run_source_snapshot(spark, root, "snapshot", source_dir=base_dir).items():
        row = spark.read.parquet(path).agg(F.count("*").alias("row_count"))
        row = row.select(F.lit(name).alias("table_name"), "row_count", F.lit(path).alias("path"))
        manifest = row if manifest is None else manifest.unionByName(row)
    return manifest


LOAD_REQUESTER_LINES_SQL = "SELECT DISTINCT * REPLACE (trim(invoice_no, ' ') AS invoice_no) FROM requester_lines"

LOAD_FUNDER_LINES_SQL = """
SELECT DISTINCT * REPLACE (trim(requester_invoice_no, ' ') AS requester_invoice_no,
                           trim(funder_invoice_no, ' ') AS funder_invoice_no, trim(debit_no, ' ') AS debit_no)
FROM funder_lines
"""

LOAD_OUTLET_DOCUMENTS_SQL = """
SELECT 'outlet_bill' AS source, * REPLACE (trim(requester_invoice_no, ' ') AS requester_invoice_no,
       trim(funder_invoice_no, ' ') AS funder_invoice_no), CAST(NULL AS VARCHAR) AS debit_no,
       CAST(NULL AS TIMESTAMP) AS debit_date
FROM outlet_bill_lines
UNION ALL
SELECT 'debit_note', * REPLACE (trim(requester_invoice_no, ' ') AS requester_invoice_no,
       trim(funder_invoice_no, ' ') AS funder_invoice_no, trim(debit_no, ' ') AS debit_no)
FROM debit_note_lines
"""

LOAD_PAYMENT_RECORDS_SQL = """
SELECT DISTINCT 'inflow' AS side, trim(invoice_no, ' ') AS invoice_no, transaction_id, transaction_date,
       from_bank_details, to_bank_details, transaction_amt, remarks
FROM inflow_transactions
UNION
SELECT DISTINCT 'outlet', trim(funder_invoice_no, ' '), transaction_id, transaction_date, from_bank_details,
       to_bank_details, transaction_amt, remarks
FROM outlet_transactions
"""

LOAD_INVOICE_CHANGES_SQL = """
SELECT * FROM (
  SELECT DISTINCT * REPLACE (trim(invoice_no, ' ') AS invoice_no, trim(funder_invoice_no, ' ') AS funder_invoice_no)
  FROM invoice_changes
)
WHERE CASE WHEN kind = 'outlet_payment' THEN funder_invoice_no ELSE invoice_no END <> ''
"""

LOAD_NOTIFICATIONS_SQL = "SELECT DISTINCT * REPLACE (trim(invoice_no, ' ') AS invoice_no) FROM notifications"
