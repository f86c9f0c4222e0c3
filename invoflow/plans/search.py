"""Text search over invoices of either side, optionally within a queue code.

A line matches when the term is a case-insensitive literal substring of the (trimmed) invoice
number or of the branch name. Matching lines are grouped like the queues, but every group is
returned and numbered per key, latest invoice date first.

Many partial invoice numbers at once are looked up in a stored index of the numbers instead.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from invoflow.functions.text import contains_term, trimmed
from invoflow.operators.latest import numbered_groups
from invoflow.operators.substrings import gram_index, store_gram_index, texts_containing
from invoflow.plans.rollup import with_trimmed
from invoflow.session import checkpoint_dir
from invoflow.sources.tables import read_table

REQUESTER_SEARCH_COLUMNS = [
    "invoice_no", "branch_name", "party_branch_name", "invoice_date", "request_id", "request_label",
    "funder_request_id", "funder_request_label", "payment_status_id", "payment_status", "interest_amt",
    "interest_days", "advance_amount", "adv_paid_date", "advance_percentage", "credit_period", "balance_amount",
]
FUNDER_SEARCH_COLUMNS = [
    "requester_invoice_no", "funder_invoice_no", "branch_name", "party_branch_name", "invoice_date",
    "request_id", "request_label", "advance_amount", "adv_paid_date", "funder_request_id",
    "funder_request_label", "advance_percentage", "balance_amount", "payment_status_id", "payment_status",
    "interest_amt", "interest_days", "credit_period",
]

# Term used by the registered searches: a branch-name fragment present in the data.
DEFAULT_TERM = "pune"



def requester_code_filter(code: int) -> Column:
    """Queue filter a requester search may be narrowed to."""
    if code == 8:
        return (F.col("request_id") == 9) & (F.col("interest_amt") >= 0.1)
    if code == 7:
        return ~F.col("request_id").isin(0, 6)
    if code == 6:
        return (F.col("request_id") == 6) & F.col("advance_amount").isNull()
    if code == 5:
        return ~F.col("request_id").isin(1, 3)
    if code in (3, 4):
        return (F.col("request_id") == code) & F.col("advance_amount").isNotNull()
    return F.col("request_id") == code


def funder_code_filter(code: int) -> Column:
    """Queue filter a funder search may be narrowed to."""
    if code == 8:
        return (F.col("request_id") == 9) & (F.col("interest_amt") >= 0.1)
    if code == 6:
        return F.col("funder_request_id").isin(2, 3, 4)
    if code == 5:
        return F.col("funder_request_id").isin(0, 1)
    if code == 1:
        return (F.col("request_id") == 2) & F.col("advance_amount").isNotNull()
    if code == 0:
        return (F.col("request_id") == 9) | F.col("advance_amount").isNull()
    return F.col("funder_request_id") == code


def _term_filter(term: str, number_col: str) -> Column:
    if not term.strip():
        return F.lit(False)
    return contains_term(number_col, term) | contains_term("branch_name", term)


def requester_search(requester_lines: DataFrame, term: str, code: int | None = None) -> DataFrame:
    """All invoice groups of matching requester lines, numbered per invoice (no order)."""
    lines = with_trimmed(requester_lines, "invoice_no")
    where = _term_filter(term, "invoice_no")
    if code is not None:
        where = where & requester_code_filter(code)
    return numbered_groups(lines, "invoice_no", REQUESTER_SEARCH_COLUMNS, where=where)


def funder_search(funder_lines: DataFrame, term: str, code: int | None = None) -> DataFrame:
    """All funder invoice groups of matching funder lines, numbered per funder invoice (no order)."""
    lines = with_trimmed(funder_lines, "funder_invoice_no", "requester_invoice_no")
    where = _term_filter(term, "requester_invoice_no")
    if code is not None:
        where = where & funder_code_filter(code)
    return numbered_groups(lines, "funder_invoice_no", FUNDER_SEARCH_COLUMNS, where=where)


# Characters at the end of a number that people quote.
QUOTED = 5


def quoted_endings(invoice_changes: DataFrame) -> DataFrame:
    """Last characters of the invoice numbers in change requests, lower-cased, each once; blank ones are left out."""
    ending = F.lower(F.right(trimmed("invoice_no"), F.lit(QUOTED))).alias("term")
    return invoice_changes.select(ending).where(F.col("term").rlike(r"(?U)\S")).distinct()


def partial_number_search(terms: DataFrame, number_index: DataFrame) -> DataFrame:
    """All invoices that each partial number could mean: (term, invoice_no).

    ``number_index`` is a ``gram_index`` of the trimmed invoice numbers. Terms lie anywhere in a number, in any case.
    """
    return texts_containing(terms, number_index).withColumnRenamed("text", "invoice_no")


def partial_number_search_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store an index of the invoice numbers in the shared checkpoint folder and look up all quoted endings."""
    folder = f"{checkpoint_dir(spark).rstrip('/')}/invoflow-number-index-{uuid.uuid4().hex}"
    numbers = read_table(spark, base_dir, "requester_lines").select(trimmed("invoice_no").alias("invoice_no"))
    store_gram_index(gram_index(numbers, "invoice_no"), folder)
    return partial_number_search(quoted_endings(read_table(spark, base_dir, "invoice_changes")), spark.read.parquet(folder))


def requester_search_job(
    spark: SparkSession, base_dir: str, term: str = DEFAULT_TERM, code: int | None = None
) -> DataFrame:
    return requester_search(read_table(spark, base_dir, "requester_lines"), term, code)


def funder_search_job(
    spark: SparkSession, base_dir: str, term: str = DEFAULT_TERM, code: int | None = None
) -> DataFrame:
    return funder_search(read_table(spark, base_dir, "funder_lines"), term, code)


# DuckDB conditions of the queue codes a search can be narrowed to (any other code: the plain code).
REQUESTER_CODE_SQL = {
    8: "request_id = 9 AND interest_amt >= 0.1",
    7: "request_id NOT IN (0, 6)",
    6: "request_id = 6 AND advance_amount IS NULL",
    5: "request_id NOT IN (1, 3)",
    4: "request_id = 4 AND advance_amount IS NOT NULL",
    3: "request_id = 3 AND advance_amount IS NOT NULL",
}
FUNDER_CODE_SQL = {
    8: "request_id = 9 AND interest_amt >= 0.1",
    6: "funder_request_id IN (2, 3, 4)",
    5: "funder_request_id IN (0, 1)",
    1: "request_id = 2 AND advance_amount IS NOT NULL",
    0: "(request_id = 9 OR advance_amount IS NULL)",
}


def search_sql(
    table: str, key: str, trims: list[str], columns: list[str], number_col: str, term: str, code_sql: str = "TRUE"
) -> str:
    """DuckDB statement of a search, optionally narrowed by a code condition."""
    select = ", ".join(f"trim({c}, ' ') AS {c}" if c in trims else c for c in columns)
    others = [c for c in columns if c not in (key, "invoice_date")]
    order = ", ".join(["invoice_date DESC NULLS LAST"] + [f"{c} ASC NULLS LAST" for c in others])
    literal = term.lower().replace("'", "''")
    return f"""
WITH lines AS (SELECT DISTINCT ON (id) * FROM {table}),
hits AS (
  SELECT * FROM lines
  WHERE (contains(lower(trim({number_col}, ' ')), '{literal}') OR contains(lower(branch_name), '{literal}'))
    AND {code_sql}
),
groups AS (
  SELECT {select},
         CAST(sum(gross_amount) AS DECIMAL(38,2)) AS total_amount,
         CAST(sum(gross_amount) + sum(igst_amount) AS DECIMAL(38,2)) AS net_amount
  FROM hits GROUP BY ALL
)
SELECT *, CAST(row_number() OVER (PARTITION BY {key} ORDER BY {order}) AS INTEGER) AS row_num FROM groups"""


def requester_search_sql(term: str, code: int | None = None) -> str:
    """DuckDB statement of ``requester_search(term, code)``."""
    cond = "TRUE" if code is None else REQUESTER_CODE_SQL.get(code, f"request_id = {code}")
    return search_sql("requester_lines", "invoice_no", ["invoice_no"], REQUESTER_SEARCH_COLUMNS, "invoice_no", term, cond)


def funder_search_sql(term: str, code: int | None = None) -> str:
    """DuckDB statement of ``funder_search(term, code)``."""
    cond = "TRUE" if code is None else FUNDER_CODE_SQL.get(code, f"funder_request_id = {code}")
    return search_sql("funder_lines", "funder_invoice_no", ["funder_invoice_no", "requester_invoice_no"],
                      FUNDER_SEARCH_COLUMNS, "requester_invoice_no", term, cond)


REQUESTER_SEARCH_SQL = search_sql(
    "requester_lines", "invoice_no", ["invoice_no"], REQUESTER_SEARCH_COLUMNS, "invoice_no", DEFAULT_TERM
)
FUNDER_SEARCH_SQL = search_sql(
    "funder_lines", "funder_invoice_no", ["funder_invoice_no", "requester_invoice_no"], FUNDER_SEARCH_COLUMNS,
    "requester_invoice_no", DEFAULT_TERM,
)

PARTIAL_NUMBER_SEARCH_SQL = r"""
WITH terms AS (SELECT DISTINCT lower(right(trim(invoice_no, ' '), 5)) AS term FROM invoice_changes),
numbers AS (SELECT DISTINCT trim(invoice_no, ' ') AS invoice_no FROM requester_lines)
SELECT term, invoice_no FROM terms JOIN numbers ON contains(lower(invoice_no), term) WHERE regexp_matches(term, '\S')
"""
