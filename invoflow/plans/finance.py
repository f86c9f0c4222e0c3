"""Interest accrual on paid advances and debit note figures.

Interest is simple interest at 24 percent a year, recomputed from scratch for every open line
(paid, not closed) as of a given time, so a rerun with the same ``as_of`` gives the same tables.
It is one projection over both line tables, not a per-line update.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from invoflow.functions.money import as_total, sum_nulls_as_zero
from invoflow.functions.text import trimmed
from invoflow.functions.timing import accrual_days, simple_interest
from invoflow.operators.latest import one_per_line
from invoflow.plans.changes import LINE_TABLES, apply_inflow_to_lines, payment_line_writes
from invoflow.plans.current import log_changes, publish_current
from invoflow.schemas import MONEY
from invoflow.sources.tables import read_table

ACCRUAL_COLUMNS = ["id", "advance_amount", "adv_paid_date", "closing_date", "interest_days", "interest_amt"]


def as_of_literal(as_of: str | dt.datetime) -> Column:
    """A valuation time as a timestamp without zone.

    A datetime is passed as text so the wall-clock time is kept whatever the session time zone.
    """
    text = as_of.isoformat(sep=" ") if isinstance(as_of, dt.datetime) else as_of
    return F.lit(text).cast("timestamp_ntz")


def is_open(paid: str = "adv_paid_date", closed: str = "closing_date") -> Column:
    """A line accrues interest while its advance is paid and it is not closed."""
    return F.col(paid).isNotNull() & F.col(closed).isNull()


def accrue_interest(lines: DataFrame, as_of: Column) -> DataFrame:
    """Return ``lines`` with interest_days and interest_amt recomputed on open lines; others frozen."""
    days = accrual_days("adv_paid_date", as_of)
    open_line = is_open()
    return lines.withColumns({
        "interest_days": F.when(open_line, days).otherwise(F.col("interest_days")),
        "interest_amt": F.when(open_line, simple_interest("advance_amount", days)).otherwise(F.col("interest_amt")),
    })


def open_line_interest(lines: DataFrame, as_of: Column, source: str) -> DataFrame:
    """(source, id, interest_days, interest_amt) for every distinct open line."""
    open_lines = one_per_line(lines.where(is_open()), [], [c for c in ACCRUAL_COLUMNS if c != "id"])
    days = accrual_days("adv_paid_date", as_of)
    return open_lines.select(
        F.lit(source).alias("source"), "id", days.alias("interest_days"),
        simple_interest("advance_amount", days).alias("interest_amt"),
    )


def interest_accrual(requester_lines: DataFrame, funder_lines: DataFrame, as_of: Column) -> DataFrame:
    """New interest of every open line of both sides, tagged by side."""
    return open_line_interest(requester_lines, as_of, "requester").unionByName(
        open_line_interest(funder_lines, as_of, "funder")
    )


def paid_advances(requester_lines: DataFrame, funder_lines: DataFrame) -> DataFrame:
    """One row per invoice and side with a paid advance, taken from the paid line with the smallest id.

    The advance is repeated on every line of an invoice, so it counts once.
    """
    sides = []
    for source, lines, number in (
        ("requester", requester_lines, "invoice_no"), ("funder", funder_lines, "requester_invoice_no"),
    ):
        line = F.min_by(F.struct(*[c for c in ACCRUAL_COLUMNS if c != "id"]), "id").alias("line")
        first = lines.where(F.col("adv_paid_date").isNotNull()).groupBy(trimmed(number).alias("invoice_no")).agg(line)
        sides.append(first.select(F.lit(source).alias("source"), "invoice_no", "line.*"))
    return sides[0].unionByName(sides[1])


def invoice_interest(requester_lines: DataFrame, funder_lines: DataFrame, as_of: Column) -> DataFrame:
    """Interest per invoice and side: closed advances keep their stored interest, open ones accrue until ``as_of``."""
    accrued = accrue_interest(paid_advances(requester_lines, funder_lines), as_of)
    return accrued.select(
        "source", "invoice_no", F.coalesce("advance_amount", F.lit(0)).cast(MONEY).alias("advance_amount"),
        F.col("closing_date").isNotNull().alias("closed"), "interest_days", "interest_amt",
    )


def interest_by_month(requester_lines: DataFrame, funder_lines: DataFrame, as_of: Column) -> DataFrame:
    """Interest of every advance split by the calendar months in which it arose.

    An advance bears interest on each day after the day it was paid, up to the day it was closed or
    ``as_of``. The months of an open advance add up to its ``invoice_interest``; stored interest is not used.
    """
    first_day = F.date_add(F.to_date("adv_paid_date"), 1)
    last_day = F.to_date(F.coalesce(F.col("closing_date"), as_of))
    advances = paid_advances(requester_lines, funder_lines).withColumns({"first_day": first_day, "last_day": last_day})
    months = F.sequence(F.trunc("first_day", "month"), F.trunc("last_day", "month"), F.expr("INTERVAL 1 MONTH"))
    split = advances.where("first_day <= last_day").withColumn("month", F.explode(months))
    days = F.datediff(F.least("last_day", F.last_day("month")), F.greatest("first_day", "month")) + 1
    return split.select(
        "source", "invoice_no", "month", days.alias("interest_days"), simple_interest("advance_amount", days).alias("interest_amt")
    )


def interest_by_month_job(spark: SparkSession, base_dir: str, as_of: str | dt.datetime | None = None) -> DataFrame:
    lines = [read_table(spark, base_dir, name) for name in LINE_TABLES]
    return interest_by_month(*lines, as_of_literal(as_of if as_of is not None else latest_change_time(spark, base_dir)))


def invoice_interest_job(spark: SparkSession, base_dir: str, as_of: str | dt.datetime | None = None) -> DataFrame:
    lines = [read_table(spark, base_dir, name) for name in LINE_TABLES]
    return invoice_interest(*lines, as_of_literal(as_of if as_of is not None else latest_change_time(spark, base_dir)))


def debit_notes(funder_lines: DataFrame) -> DataFrame:
    """Debit note figures per funder invoice group: totals with all taxes, advance, interest, net due."""
    keys = ["requester_invoice_no", "invoice_date", "funder_invoice_no", "debit_no", "debit_date",
            "advance_amount", "interest_days", "interest_amt"]
    lines = funder_lines.select(
        "id", trimmed("requester_invoice_no").alias("requester_invoice_no"), "invoice_date",
        trimmed("funder_invoice_no").alias("funder_invoice_no"), trimmed("debit_no").alias("debit_no"),
        "debit_date", "advance_amount", "interest_days", "interest_amt", "sales_quantity", "gross_amount",
        "igst_amount", "cgst_amount", "sgst_amount", "mrp",
    )
    lines = one_per_line(lines, keys, ["sales_quantity", "gross_amount", "igst_amount", "cgst_amount", "sgst_amount", "mrp"])
    with_taxes = sum(F.coalesce(F.col(c), F.lit(0)) for c in ("gross_amount", "igst_amount", "cgst_amount", "sgst_amount"))
    grouped = lines.groupBy(*keys).agg(
        sum_nulls_as_zero("sales_quantity").cast("bigint").alias("total_qty"),
        as_total(F.sum(with_taxes)).alias("total_invoice_amt"),
        as_total(sum_nulls_as_zero("mrp")).alias("total_mrp_amt"),
    )
    advance = F.coalesce(F.col("advance_amount"), F.lit(0)).cast(MONEY)
    days = F.coalesce(F.col("interest_days"), F.lit(0))
    interest = F.coalesce(F.col("interest_amt"), F.lit(0.0))
    return grouped.select(
        "requester_invoice_no", "invoice_date", "funder_invoice_no", "debit_no", "debit_date", "total_qty",
        "total_invoice_amt", advance.alias("advance_amount"), days.alias("interest_total_days"),
        interest.alias("interest_amt"),
        (interest / F.nullif(days, F.lit(0)).cast("double")).alias("interest_per_day_amt"),
        ((F.col("total_invoice_amt") - advance).cast("double") - interest).alias("net_amt"),
        "total_mrp_amt",
    )


def latest_change_time(spark: SparkSession, base_dir: str) -> dt.datetime:
    """Valuation time of a snapshot: the arrival time of its latest change request.

    A single aggregated value; the jobs take it as their ``as_of`` so a rerun on the same
    snapshot reproduces the same interest.
    """
    row = read_table(spark, base_dir, "invoice_changes").agg(F.max("received_at").alias("t")).first()
    return row["t"]


def interest_accrual_job(spark: SparkSession, base_dir: str, as_of: str | dt.datetime | None = None) -> DataFrame:
    when = as_of if as_of is not None else latest_change_time(spark, base_dir)
    return interest_accrual(
        read_table(spark, base_dir, "requester_lines"), read_table(spark, base_dir, "funder_lines"),
        as_of_literal(when),
    )


def debit_notes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return debit_notes(read_table(spark, base_dir, "funder_lines"))


def _accrual_sql(table: str, source: str, as_of: str) -> str:
    d = f"datediff('day', CAST(adv_paid_date AS DATE), CAST({as_of} AS DATE))"
    h = f"(datediff('day', CAST(adv_paid_date AS DATE), CAST({as_of} AS DATE)) * 24 + hour({as_of}) - hour(adv_paid_date))"
    days = f"CAST(floor({d} + ({h} % 24) / 24.0) AS INTEGER)"
    return f"""
SELECT '{source}' AS source, id, {days} AS interest_days,
       CAST(coalesce(advance_amount, 0) AS DOUBLE) * 24.0 / 36500.0 * {days} AS interest_amt
FROM (SELECT DISTINCT ON (id) * FROM {table}) WHERE adv_paid_date IS NOT NULL AND closing_date IS NULL"""


_AS_OF_SQL = "(SELECT max(received_at) FROM invoice_changes)"

INTEREST_ACCRUAL_SQL = (
    _accrual_sql("requester_lines", "requester", _AS_OF_SQL) + "\nUNION ALL"
    + _accrual_sql("funder_lines", "funder", _AS_OF_SQL)
)

DEBIT_NOTES_SQL = """
WITH lines AS (SELECT DISTINCT ON (id) * FROM funder_lines),
g AS (
  SELECT trim(requester_invoice_no, ' ') AS requester_invoice_no, invoice_date,
         trim(funder_invoice_no, ' ') AS funder_invoice_no, trim(debit_no, ' ') AS debit_no, debit_date,
         advance_amount AS adv, interest_days AS days, interest_amt AS intr,
         CAST(sum(coalesce(sales_quantity, 0)) AS BIGINT) AS total_qty,
         CAST(sum(coalesce(gross_amount, 0) + coalesce(igst_amount, 0) + coalesce(cgst_amount, 0)
                  + coalesce(sgst_amount, 0)) AS DECIMAL(38,2)) AS total_invoice_amt,
         CAST(sum(coalesce(mrp, 0)) AS DECIMAL(38,2)) AS total_mrp_amt
  FROM lines GROUP BY ALL
)
SELECT requester_invoice_no, invoice_date, funder_invoice_no, debit_no, debit_date, total_qty, total_invoice_amt,
       CAST(coalesce(adv, 0) AS DECIMAL(18,2)) AS advance_amount, coalesce(days, 0) AS interest_total_days,
       coalesce(intr, 0.0) AS interest_amt,
       coalesce(intr, 0.0) / CAST(nullif(coalesce(days, 0), 0) AS DOUBLE) AS interest_per_day_amt,
       CAST(total_invoice_amt - coalesce(adv, 0) AS DOUBLE) - coalesce(intr, 0.0) AS net_amt,
       total_mrp_amt
FROM g
"""


def inflow_then_interest(requester_lines: DataFrame, invoice_changes: DataFrame, as_of: Column) -> DataFrame:
    """Apply received payments to the requester lines, then recompute interest on the result.

    This is the payment flow: a payment sets the paid date, so interest starts accruing on the
    updated lines; closed and unpaid lines keep their stored interest.
    """
    return accrue_interest(apply_inflow_to_lines(requester_lines, invoice_changes), as_of)


def inflow_then_interest_job(
    spark: SparkSession, base_dir: str, as_of: str | dt.datetime | None = None
) -> DataFrame:
    when = as_of if as_of is not None else latest_change_time(spark, base_dir)
    needed = ["id", "invoice_no", "advance_amount", "interest_days", "interest_amt",
              *dict.fromkeys(w.column for w in payment_line_writes())]
    lines = inflow_then_interest(
        read_table(spark, base_dir, "requester_lines").select(*needed), read_table(spark, base_dir, "invoice_changes"),
        as_of_literal(when),
    )
    return lines.select("id", "adv_paid_date", "closing_date", "interest_days", "interest_amt")


def run_interest_accrual(spark: SparkSession, lake_root: str, as_of: str | dt.datetime) -> dict[str, str]:
    """Recompute interest on both current line tables at ``as_of`` and publish both together.

    Every run computes anew, so payments since an earlier run at the same time are included.
    """
    when = as_of_literal(as_of)
    run_id = "interest-" + str(as_of).replace(" ", "T").replace(":", "")
    return publish_current(
        spark, lake_root, run_id, lambda lake: {name: accrue_interest(lake.table(name), when) for name in LINE_TABLES}
    )


def days_sql(paid: str, as_of: str) -> str:
    d = f"datediff('day', CAST({paid} AS DATE), CAST({as_of} AS DATE))"
    return f"CAST(floor({d} + (({d} * 24 + hour({as_of}) - hour({paid})) % 24) / 24.0) AS INTEGER)"


INFLOW_THEN_INTEREST_SQL = f"""
WITH lines AS (SELECT DISTINCT ON (id) * FROM requester_lines),
ch AS (SELECT *, trim(invoice_no, ' ') AS k FROM (SELECT DISTINCT ON (change_seq) * FROM invoice_changes)
       WHERE kind = 'payment'),
f AS (SELECT k, arg_max_null(transaction_date, change_seq) AS adv_paid_date,
             arg_max(closing_date, change_seq) FILTER (WHERE closing_date IS NOT NULL) AS closing_date
      FROM ch GROUP BY k),
upd AS (
  SELECT l.id, CASE WHEN f.k IS NOT NULL THEN f.adv_paid_date ELSE l.adv_paid_date END AS adv_paid_date,
         coalesce(f.closing_date, l.closing_date) AS closing_date, l.advance_amount, l.interest_days, l.interest_amt
  FROM lines l LEFT JOIN f ON trim(l.invoice_no, ' ') = f.k
),
t AS (SELECT max(received_at) AS as_of FROM invoice_changes)
SELECT id, adv_paid_date, closing_date,
       CASE WHEN adv_paid_date IS NOT NULL AND closing_date IS NULL THEN {days_sql("adv_paid_date", "t.as_of")}
            ELSE interest_days END AS interest_days,
       CASE WHEN adv_paid_date IS NOT NULL AND closing_date IS NULL
            THEN CAST(coalesce(advance_amount, 0) AS DOUBLE) * 24.0 / 36500.0 * {days_sql("adv_paid_date", "t.as_of")}
            ELSE interest_amt END AS interest_amt
FROM upd, t
"""


def run_payment_flow(
    spark: SparkSession, lake_root: str, invoice_changes: DataFrame, as_of: str | dt.datetime
) -> dict[str, str]:
    """Log received payments, then recompute interest on the lines with the payments applied."""
    log_changes(lake_root, invoice_changes.where(F.col("kind") == "payment"))
    return run_interest_accrual(spark, lake_root, as_of)


def _invoice_interest_sql(table: str, source: str, number: str) -> str:
    days = days_sql("adv_paid_date", "t.as_of")
    return f"""
SELECT '{source}' AS source, trim({number}, ' ') AS invoice_no, CAST(coalesce(advance_amount, 0) AS DECIMAL(18,2)) AS advance_amount,
       closing_date IS NOT NULL AS closed, CASE WHEN closing_date IS NULL THEN {days} ELSE interest_days END AS interest_days,
       CASE WHEN closing_date IS NULL THEN CAST(coalesce(advance_amount, 0) AS DOUBLE) * 24.0 / 36500.0 * {days}
            ELSE interest_amt END AS interest_amt
FROM {table}, (SELECT max(received_at) AS as_of FROM invoice_changes) t
WHERE adv_paid_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY trim({number}, ' ') ORDER BY id) = 1"""


INVOICE_INTEREST_SQL = (
    _invoice_interest_sql("requester_lines", "requester", "invoice_no") + "\nUNION ALL"
    + _invoice_interest_sql("funder_lines", "funder", "requester_invoice_no")
)

INTEREST_BY_MONTH_SQL = """
WITH paid AS (
  SELECT 'requester' AS source, trim(invoice_no, ' ') AS invoice_no, id, advance_amount, adv_paid_date, closing_date
  FROM requester_lines WHERE adv_paid_date IS NOT NULL
  UNION ALL
  SELECT 'funder', trim(requester_invoice_no, ' '), id, advance_amount, adv_paid_date, closing_date
  FROM funder_lines WHERE adv_paid_date IS NOT NULL
),
advances AS (
  SELECT *, CAST(coalesce(closing_date, (SELECT max(received_at) FROM invoice_changes)) AS DATE) AS ended
  FROM paid QUALIFY row_number() OVER (PARTITION BY source, invoice_no ORDER BY id) = 1
),
days AS (
  SELECT *, unnest(generate_series(CAST(adv_paid_date AS DATE) + 1, ended, INTERVAL 1 DAY)) AS day FROM advances
)
SELECT source, invoice_no, CAST(date_trunc('month', day) AS DATE) AS month, CAST(count(*) AS INTEGER) AS interest_days,
       CAST(coalesce(any_value(advance_amount), 0) AS DOUBLE) * 24.0 / 36500.0 * count(*) AS interest_amt
FROM days GROUP BY ALL
"""
