"""Invoice rollups and the eligibility marking built on them.

``invoice_rollup`` turns requester lines into one row per invoice (the latest invoice group),
with total and net amounts and a freshly computed eligibility code; ``funder_rollup`` does the
same for the funder's copy keyed by the funder invoice number. The marking jobs push the
"not eligible" verdict back onto every line of the invoices concerned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from invoflow.functions.text import trimmed
from invoflow.operators.latest import distinct_lines, latest_groups
from invoflow.schemas import (
    ELIGIBILITY_THRESHOLD,
    NOT_ELIGIBLE_CODE,
    NOT_ELIGIBLE_LABEL,
    REQUEST_CODE,
    REQUEST_LABEL,
)
from invoflow.plans.current import CurrentLake, publish_current
from invoflow.sources.tables import read_table

INVOICE_GROUP_COLUMNS = [
    "invoice_no", "branch_name", "invoice_date", "payment_status_id", "payment_status", "credit_period",
]

FUNDER_GROUP_COLUMNS = [
    "funder_invoice_no", "requester_invoice_no", "branch_name", "party_branch_name", "invoice_date",
    "request_id", "request_label", "advance_amount", "funder_request_id", "funder_request_label",
    "advance_percentage", "balance_amount", "payment_status_id", "payment_status", "credit_period",
]

FUNDER_ROLLUP_COLUMNS = [
    "requester_invoice_no", "funder_invoice_no", "branch_name", "party_branch_name", "invoice_date",
    "advance_amount", "funder_request_id", "funder_request_label", "advance_percentage", "balance_amount",
    "payment_status_id", "payment_status", "credit_period", "total_amount", "net_amount",
    "request_id", "request_label",
]


def eligibility_code(net: Column) -> Column:
    """0 when the net amount reaches the threshold, else 6 (a null net is not eligible)."""
    return F.when(net >= ELIGIBILITY_THRESHOLD, F.lit(REQUEST_CODE)).otherwise(F.lit(NOT_ELIGIBLE_CODE))


def eligibility_label(net: Column) -> Column:
    return F.when(net >= ELIGIBILITY_THRESHOLD, F.lit(REQUEST_LABEL)).otherwise(F.lit(NOT_ELIGIBLE_LABEL))


def with_trimmed(df: DataFrame, *columns: str) -> DataFrame:
    """Replace each named key column by its trimmed value."""
    return df.withColumns({c: trimmed(c) for c in columns})


def invoice_rollup(requester_lines: DataFrame) -> DataFrame:
    """One row per trimmed invoice number: latest group, totals and computed eligibility."""
    lines = with_trimmed(requester_lines, "invoice_no")
    latest = latest_groups(lines, "invoice_no", INVOICE_GROUP_COLUMNS)
    net = F.col("net_amount")
    return latest.select(
        *INVOICE_GROUP_COLUMNS, "total_amount", "net_amount",
        eligibility_code(net).alias("request_id"), eligibility_label(net).alias("request_label"),
    )


def funder_rollup(funder_lines: DataFrame) -> DataFrame:
    """One row per trimmed funder invoice number; stored request codes are replaced by computed ones."""
    lines = with_trimmed(funder_lines, "funder_invoice_no", "requester_invoice_no")
    latest = latest_groups(lines, "funder_invoice_no", FUNDER_GROUP_COLUMNS)
    net = F.col("net_amount")
    latest = latest.withColumns({"request_id": eligibility_code(net), "request_label": eligibility_label(net)})
    return latest.select(*FUNDER_ROLLUP_COLUMNS)


def mark_ineligible(lines: DataFrame, ineligible_keys: DataFrame, key: str) -> DataFrame:
    """Set request code 6 on every line whose trimmed ``key`` is in ``ineligible_keys``.

    Returns all columns of ``lines`` (one row per id); the stored key is kept as it was.
    ``ineligible_keys`` holds one row per key, so the join never multiplies lines; at scale the
    adaptive planner broadcasts it when its measured size is small and sort-merges it otherwise.
    """
    flagged = ineligible_keys.select(F.col(key).alias("_key"), F.lit(True).alias("_ineligible"))
    joined = lines.join(flagged, trimmed(lines[key]) == flagged["_key"], "left")
    hit = F.coalesce(F.col("_ineligible"), F.lit(False))
    updated = joined.withColumns({
        "request_id": F.when(hit, F.lit(NOT_ELIGIBLE_CODE)).otherwise(F.col("request_id")),
        "request_label": F.when(hit, F.lit(NOT_ELIGIBLE_LABEL)).otherwise(F.col("request_label")),
    })
    return updated.select(*lines.columns)


def ineligible_marking(requester_lines: DataFrame, shown: list[str] | None = None) -> DataFrame:
    """Requester lines (one per id, all columns or the ``shown`` ones) with not-eligible invoices
    marked 6 on every line."""
    lines = distinct_lines(requester_lines if shown is None else requester_lines.select(*shown))
    keys = invoice_rollup(requester_lines).where(F.col("request_id") == NOT_ELIGIBLE_CODE).select("invoice_no")
    return mark_ineligible(lines, keys, "invoice_no")


def funder_ineligible_marking(funder_lines: DataFrame, shown: list[str] | None = None) -> DataFrame:
    """Funder lines (one per id, all columns or the ``shown`` ones) with not-eligible funder invoices marked 6."""
    lines = distinct_lines(funder_lines if shown is None else funder_lines.select(*shown))
    keys = funder_rollup(funder_lines).where(F.col("request_id") == NOT_ELIGIBLE_CODE).select("funder_invoice_no")
    return mark_ineligible(lines, keys, "funder_invoice_no")


# Entry points over a folder of input tables.

def invoice_rollup_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return invoice_rollup(read_table(spark, base_dir, "requester_lines"))


def funder_rollup_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return funder_rollup(read_table(spark, base_dir, "funder_lines"))


def ineligible_marking_job(spark: SparkSession, base_dir: str) -> DataFrame:
    shown = ["id", "invoice_no", "request_id", "request_label"]
    return ineligible_marking(read_table(spark, base_dir, "requester_lines"), shown).select(*shown)


def funder_ineligible_marking_job(spark: SparkSession, base_dir: str) -> DataFrame:
    shown = ["id", "funder_invoice_no", "request_id", "request_label"]
    return funder_ineligible_marking(read_table(spark, base_dir, "funder_lines"), shown).select(*shown)


INVOICE_ROLLUP_SQL = """
WITH lines AS (SELECT DISTINCT ON (id) * FROM requester_lines),
groups AS (
  SELECT trim(invoice_no, ' ') AS invoice_no, branch_name, invoice_date, payment_status_id, payment_status,
         credit_period,
         CAST(sum(gross_amount) AS DECIMAL(38,2)) AS total_amount,
         CAST(sum(gross_amount) + sum(igst_amount) AS DECIMAL(38,2)) AS net_amount
  FROM lines
  GROUP BY trim(invoice_no, ' '), branch_name, invoice_date, payment_status_id, payment_status, credit_period
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY invoice_no ORDER BY invoice_date DESC NULLS LAST,
         branch_name ASC NULLS LAST, payment_status_id ASC NULLS LAST, payment_status ASC NULLS LAST,
         credit_period ASC NULLS LAST) AS rn
  FROM groups
)
SELECT invoice_no, branch_name, invoice_date, payment_status_id, payment_status, credit_period,
       total_amount, net_amount,
       CASE WHEN net_amount >= 10000 THEN 0 ELSE 6 END AS request_id,
       CASE WHEN net_amount >= 10000 THEN 'Request' ELSE 'Not Eligible' END AS request_label
FROM ranked WHERE rn = 1
"""

FUNDER_ROLLUP_SQL = """
WITH lines AS (SELECT DISTINCT ON (id) * FROM funder_lines),
groups AS (
  SELECT trim(funder_invoice_no, ' ') AS funder_invoice_no, trim(requester_invoice_no, ' ') AS requester_invoice_no,
         branch_name, party_branch_name, invoice_date, request_id, request_label, advance_amount,
         funder_request_id, funder_request_label, advance_percentage, balance_amount, payment_status_id,
         payment_status, credit_period,
         CAST(sum(gross_amount) AS DECIMAL(38,2)) AS total_amount,
         CAST(sum(gross_amount) + sum(igst_amount) AS DECIMAL(38,2)) AS net_amount
  FROM lines
  GROUP BY ALL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY funder_invoice_no ORDER BY invoice_date DESC NULLS LAST,
         requester_invoice_no NULLS LAST, branch_name NULLS LAST, party_branch_name NULLS LAST,
         request_id NULLS LAST, request_label NULLS LAST, advance_amount NULLS LAST,
         funder_request_id NULLS LAST, funder_request_label NULLS LAST, advance_percentage NULLS LAST,
         balance_amount NULLS LAST, payment_status_id NULLS LAST, payment_status NULLS LAST,
         credit_period NULLS LAST) AS rn
  FROM groups
)
SELECT requester_invoice_no, funder_invoice_no, branch_name, party_branch_name, invoice_date, advance_amount,
       funder_request_id, funder_request_label, advance_percentage, balance_amount, payment_status_id,
       payment_status, credit_period, total_amount, net_amount,
       CASE WHEN net_amount >= 10000 THEN 0 ELSE 6 END AS request_id,
       CASE WHEN net_amount >= 10000 THEN 'Request' ELSE 'Not Eligible' END AS request_label
FROM ranked WHERE rn = 1
"""

INELIGIBLE_MARKING_SQL = """
WITH lines AS (SELECT DISTINCT ON (id) * FROM requester_lines),
rollup AS (""" + INVOICE_ROLLUP_SQL.strip() + """)
SELECT l.id, l.invoice_no,
       CASE WHEN r.invoice_no IS NOT NULL THEN 6 ELSE l.request_id END AS request_id,
       CASE WHEN r.invoice_no IS NOT NULL THEN 'Not Eligible' ELSE l.request_label END AS request_label
FROM lines l LEFT JOIN (SELECT invoice_no FROM rollup WHERE request_id = 6) r
  ON trim(l.invoice_no, ' ') = r.invoice_no
"""

FUNDER_INELIGIBLE_MARKING_SQL = """
WITH lines AS (SELECT DISTINCT ON (id) * FROM funder_lines),
rollup AS (""" + FUNDER_ROLLUP_SQL.strip() + """)
SELECT l.id, l.funder_invoice_no,
       CASE WHEN r.funder_invoice_no IS NOT NULL THEN 6 ELSE l.request_id END AS request_id,
       CASE WHEN r.funder_invoice_no IS NOT NULL THEN 'Not Eligible' ELSE l.request_label END AS request_label
FROM lines l LEFT JOIN (SELECT funder_invoice_no FROM rollup WHERE request_id = 6) r
  ON trim(l.funder_invoice_no, ' ') = r.funder_invoice_no
"""


def run_ineligible_marking(spark: SparkSession, lake_root: str, run_id: str) -> dict[str, str]:
    """Mark not-eligible invoices on both published line tables and publish both (all columns).

    Marking is idempotent: a marked invoice stays not eligible, so a rerun changes nothing. Changes that
    arrive late leave the marks alone; later changes replace them.
    """

    def marked(lake: CurrentLake) -> dict[str, DataFrame]:
        lines = lake.table("requester_lines")
        small = invoice_rollup(lines).where(F.col("request_id") == NOT_ELIGIBLE_CODE).select("invoice_no")
        lake.overwrite("requester_lines", small, ["request_id", "request_label"])
        return {
            "requester_lines": ineligible_marking(lines),
            "funder_lines": funder_ineligible_marking(lake.table("funder_lines")),
        }

    return publish_current(spark, lake_root, run_id, marked)
