"""How far the published tables lag behind the change log, to decide when compacting them is worth it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from invoflow.functions.text import trimmed
from invoflow.plans.changes import (
    OUTLET_PAYMENT,
    PAYMENT,
    STATUS,
    TABLE_KEYS,
    TERMS,
    invoice_keys,
    prepared_changes,
    status_gate,
)
from invoflow.plans.current import CurrentLake
from invoflow.sources.tables import read_table

# Kinds of changes that write each table.
KINDS = {
    "requester_lines": [TERMS, STATUS, PAYMENT],
    "funder_lines": [STATUS],
    "inflow_transactions": [PAYMENT],
    "outlet_transactions": [OUTLET_PAYMENT],
    "outlet_bill_lines": [OUTLET_PAYMENT],
}
# A status decision counts only if the other side has the invoice as well.
OTHER_SIDE = {"requester_lines": "funder_lines", "funder_lines": "requester_lines"}


def _table_state(name: str, tables: dict[str, DataFrame], missing: DataFrame) -> DataFrame:
    number, change_key = TABLE_KEYS[name]
    missing = missing.select("change_seq", "received_at", "kind", "invoice_no", "funder_invoice_no")
    missing = prepared_changes(missing, KINDS[name]).where(F.col(change_key) != "")
    if name in OTHER_SIDE:
        other = OTHER_SIDE[name]
        missing = status_gate(missing, invoice_keys(tables[other], TABLE_KEYS[other][0]))
    waiting = missing.groupBy(F.col(change_key).alias("key")).agg(
        F.count(F.lit(1)).alias("changes"), F.min("received_at").alias("oldest"))
    rows = tables[name].select(trimmed(number).alias("key"), *[c for c in tables[name].columns if c == "id"])
    rows = rows.distinct() if "id" in rows.columns else rows
    invoices = rows.groupBy("key").agg(F.count(F.lit(1)).alias("rows")).join(waiting, "key", "left")
    touched = F.when(F.col("changes").isNotNull(), F.col("rows"))
    return invoices.agg(
        F.coalesce(F.sum("changes"), F.lit(0)).alias("pending_changes"), F.count("changes").alias("pending_invoices"),
        F.coalesce(F.sum(touched), F.lit(0)).alias("pending_rows"), F.coalesce(F.sum("rows"), F.lit(0)).alias("table_rows"),
        F.min("oldest").alias("oldest_received_at"),
    ).select(F.lit(name).alias("table_name"), "*")


def change_log_state(tables: dict[str, DataFrame], missing: dict[str, DataFrame]) -> DataFrame:
    """One row per table: changes it doesn't hold yet, their invoices and rows, all rows, and the oldest such change.

    ``missing`` has the logged changes that each table of ``tables`` doesn't hold. Those that are rejected, or
    whose invoice isn't in the table, would change nothing and don't count.
    """
    return reduce(DataFrame.unionByName, [_table_state(name, tables, missing[name]) for name in TABLE_KEYS])


def lake_log_state(lake: CurrentLake) -> DataFrame:
    """``change_log_state`` of a lake's published tables and its change log."""
    return change_log_state({n: lake.published(n) for n in TABLE_KEYS}, {n: lake.pending(n) for n in TABLE_KEYS})


def change_log_state_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The state of tables whose held changes are listed one by one in ``published_changes``."""
    changes, held = (read_table(spark, base_dir, n) for n in ("invoice_changes", "published_changes"))
    missing = {n: changes.join(held.where(F.col("table_name") == n), "change_seq", "left_anti") for n in TABLE_KEYS}
    return change_log_state({n: read_table(spark, base_dir, n) for n in TABLE_KEYS}, missing)


CHANGE_LOG_STATE_SQL = """
WITH ch AS (
  SELECT DISTINCT change_seq, received_at, kind, trim(invoice_no, ' ') AS i, trim(funder_invoice_no, ' ') AS f FROM invoice_changes
),
tab AS (
  SELECT DISTINCT 'requester_lines' AS t, trim(invoice_no, ' ') AS k, id FROM requester_lines
  UNION ALL SELECT DISTINCT 'funder_lines', trim(requester_invoice_no, ' '), id FROM funder_lines
  UNION ALL SELECT DISTINCT 'outlet_bill_lines', trim(funder_invoice_no, ' '), id FROM outlet_bill_lines
  UNION ALL SELECT 'inflow_transactions', trim(invoice_no, ' '), NULL FROM inflow_transactions
  UNION ALL SELECT 'outlet_transactions', trim(funder_invoice_no, ' '), NULL FROM outlet_transactions
),
concerns(kind, t) AS (VALUES
  ('terms', 'requester_lines'), ('status', 'requester_lines'), ('status', 'funder_lines'), ('payment', 'inflow_transactions'),
  ('payment', 'requester_lines'), ('outlet_payment', 'outlet_transactions'), ('outlet_payment', 'outlet_bill_lines')),
pending AS (
  SELECT change_seq, received_at, t, CASE WHEN kind = 'outlet_payment' THEN f ELSE i END AS k
  FROM ch JOIN concerns USING (kind)
  WHERE k <> '' AND (t, k) IN (SELECT (t, k) FROM tab) AND (t, change_seq) NOT IN (SELECT (table_name, change_seq) FROM published_changes)
    AND (kind <> 'status' OR (('requester_lines', i) IN (SELECT (t, k) FROM tab) AND ('funder_lines', i) IN (SELECT (t, k) FROM tab)))
)
SELECT t, (SELECT count(*) FROM pending p WHERE p.t = tab.t), (SELECT count(DISTINCT k) FROM pending p WHERE p.t = tab.t),
       count(*) FILTER (WHERE (t, k) IN (SELECT (t, k) FROM pending)), count(*),
       (SELECT min(received_at) FROM pending p WHERE p.t = tab.t)
FROM tab GROUP BY t
"""
