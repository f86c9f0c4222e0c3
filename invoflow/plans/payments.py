"""Payment records against the advances booked on requester invoices.

Payments that arrive without an invoice number are assigned by amount and time. Of all pairs that fit, the
closest in time is matched first and uses up its payment and its invoice, then the closest of the rest, and
so on. That order needs no list of pairs: two that are each other's closest partner are matched whatever
happens elsewhere, so each round matches all of these at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from invoflow.functions.money import as_total
from invoflow.functions.text import trimmed
from invoflow.operators.carry import with_last_before
from invoflow.session import checkpoint_dir
from invoflow.sources.lake import PublishedTables, latest_paths, publish, until_published
from invoflow.sources.tables import read_table

UNNUMBERED_COLUMNS = [
    "transaction_id", "transaction_date", "from_bank_details", "to_bank_details", "transaction_amt", "remarks",
]
# A payment fits an advance that was paid at most so many microseconds earlier or later.
REACH = 72 * 3_600_000_000


def _micros(column: str) -> Column:
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col(column))


def _nulls_last(columns: list[str]) -> Column:
    """The columns as one value that sorts like them, ascending with nulls last."""
    return F.struct(*[F.struct(F.col(c).isNull(), F.col(c)).alias(c) for c in columns])


def _closest_partners(payments: DataFrame, invoices: DataFrame) -> DataFrame:
    """Moments (amount, paid, booked) whose payments and invoices are closest to each other.

    ``alone`` says that neither side has another partner at the same distance, so all of its payments and
    invoices can be matched; otherwise only the first of each.
    """
    moments = payments.select("amount", "at", "payment", F.lit(None).cast("string").alias("invoice_no")).unionByName(
        invoices.select("amount", "at", F.lit(None).cast(payments.schema["payment"].dataType).alias("payment"), "invoice_no")
    ).groupBy("amount", "at").agg(F.min("payment").alias("payment"), F.min("invoice_no").alias("invoice_no"))
    run = F.floor(F.col("at") / REACH)
    for partner in ("payment", "invoice_no"):
        found = F.when(F.col(partner).isNotNull(), F.struct("at", F.col(partner).alias("first")))
        for name, backwards in ((f"{partner}_before", False), (f"{partner}_after", True)):
            moments = with_last_before(moments, ["amount"], run, ["at"], found, name, backwards)
        moments = moments.withColumn(f"{partner}_same", found)

    def choices(partner: str) -> Column:
        """Partners within reach as (distance, first of them, moment), closest first."""
        places = [F.col(f"{partner}_{where}") for where in ("same", "before", "after")]
        near = [F.when(F.abs(p["at"] - F.col("at")) <= REACH,
                       F.struct(F.abs(p["at"] - F.col("at")).alias("distance"), p["first"].alias("first"), p["at"].alias("at")))
                for p in places]
        return F.array_sort(F.array_compact(F.array(*near)))

    def chosen(mine: str, other: str, own_time: str, other_time: str, alone: str) -> DataFrame:
        rows = moments.where(F.col(mine).isNotNull()).withColumn("_near", choices(other)).where("size(_near) > 0")
        tie = F.coalesce(F.get("_near", F.lit(1))["distance"] == F.col("_near")[0]["distance"], F.lit(False))
        return rows.select("amount", F.col("at").alias(own_time), F.col("_near")[0]["at"].alias(other_time), (~tie).alias(alone))

    pays = chosen("payment", "invoice_no", "paid", "booked", "_one")
    books = chosen("invoice_no", "payment", "booked", "paid", "_other")
    return pays.join(books, ["amount", "paid", "booked"]).select(
        "amount", "paid", "booked", (F.col("_one") & F.col("_other")).alias("alone"))


def match_unnumbered_payments(payments: DataFrame, requester_lines: DataFrame) -> DataFrame:
    """Every distinct payment with the invoice whose advance it paid, null if none is left.

    An advance is the amount and paid date of the paid line with the smallest id. No invoice is used twice.
    Ties in time go to the smaller invoice number, then to the payment that sorts first.
    """
    checkpoint_dir(payments.sparkSession)
    paid = payments.select(*UNNUMBERED_COLUMNS).distinct()
    first = F.min_by(F.struct("advance_amount", "adv_paid_date"), "id").alias("line")
    advances = requester_lines.where("adv_paid_date IS NOT NULL").groupBy(trimmed("invoice_no").alias("invoice_no")).agg(first)
    invoices = advances.select("invoice_no", F.col("line.advance_amount").alias("amount"), F.col("line.adv_paid_date").alias("_at"))
    invoices = invoices.where("amount IS NOT NULL").select("invoice_no", "amount", _micros("_at").alias("at"))
    open_payments = paid.where("transaction_amt IS NOT NULL AND transaction_date IS NOT NULL").select(
        F.col("transaction_amt").alias("amount"), _micros("transaction_date").alias("at"),
        _nulls_last(UNNUMBERED_COLUMNS).alias("payment"))
    invoices = invoices.join(open_payments.select("amount").distinct(), "amount", "left_semi").checkpoint()
    open_payments = open_payments.join(invoices.select("amount").distinct(), "amount", "left_semi").checkpoint()
    matches = []
    while True:
        partners = _closest_partners(open_payments, invoices)
        place = F.row_number().over(Window.partitionBy("amount", "paid", "booked").orderBy("_item"))

        def taking_part(items: DataFrame, item: str, time: str) -> DataFrame:
            rows = items.select("amount", F.col("at").alias(time), F.col(item).alias("_item")).join(partners, ["amount", time])
            return rows.withColumn("_place", place).where("alone OR _place = 1").withColumnRenamed("_item", item)

        pairs = taking_part(open_payments, "payment", "paid").drop("alone").join(
            taking_part(invoices, "invoice_no", "booked").drop("alone"), ["amount", "paid", "booked", "_place"]
        ).select("payment", "invoice_no").checkpoint()
        if pairs.isEmpty():
            break
        matches.append(pairs)
        open_payments = open_payments.join(pairs, "payment", "left_anti").checkpoint()
        invoices = invoices.join(pairs, "invoice_no", "left_anti").checkpoint()
    paid = paid.withColumn("payment", _nulls_last(UNNUMBERED_COLUMNS))
    if not matches:
        return paid.select(*UNNUMBERED_COLUMNS, F.lit(None).cast("string").alias("invoice_no"))
    matched = matches[0]
    for pairs in matches[1:]:
        matched = matched.unionByName(pairs)
    return paid.join(matched, "payment", "left").select(*UNNUMBERED_COLUMNS, "invoice_no")


def advance_payment_reconciliation(requester_lines: DataFrame, inflow_transactions: DataFrame) -> DataFrame:
    """Advances booked and payments received per invoice, and what is missing (negative) or in excess.

    The different advances on an invoice's paid lines add up; payments equal in every column count once.
    """
    paid_lines = requester_lines.where("adv_paid_date IS NOT NULL").select(trimmed("invoice_no").alias("invoice_no"), "advance_amount")
    advances = paid_lines.distinct().groupBy("invoice_no").agg(as_total(F.sum("advance_amount")).alias("advance_amt"))
    payments = inflow_transactions.withColumn("invoice_no", trimmed("invoice_no")).distinct().groupBy("invoice_no").agg(
        F.count("*").alias("payment_count"), as_total(F.sum("transaction_amt")).alias("paid_amt"))
    zero = F.lit(0).cast("decimal(38,2)")
    both = advances.join(payments, "invoice_no", "full_outer")
    return both.select(
        "invoice_no", "advance_amt", F.coalesce("payment_count", F.lit(0)).cast("bigint").alias("payment_count"), "paid_amt",
        as_total(F.coalesce("paid_amt", zero) - F.coalesce("advance_amt", zero)).alias("difference_amt"),
    )


def match_unnumbered_payments_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return match_unnumbered_payments(
        read_table(spark, base_dir, "inflow_transactions"), read_table(spark, base_dir, "requester_lines"))


def advance_payment_reconciliation_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return advance_payment_reconciliation(
        read_table(spark, base_dir, "requester_lines"), read_table(spark, base_dir, "inflow_transactions"))


def run_payment_matching(spark: SparkSession, lake_root: str, payments: DataFrame, run_id: str) -> dict[str, str]:
    """Append payments without a number to the inflow transactions of the invoices they fit; quarantine the others.

    Invoices that already have a transaction are paid and take no part.
    """

    def run() -> dict[str, str]:
        paths = latest_paths(spark, lake_root)
        tables = PublishedTables(spark, paths)
        known = tables.table("inflow_transactions")
        lines = tables.table("requester_lines")
        unpaid = lines.join(known.select(trimmed("invoice_no").alias("_paid")), trimmed(lines["invoice_no"]) == F.col("_paid"), "left_anti")
        matched = match_unnumbered_payments(payments, unpaid)
        outputs = {
            "matched_payments": matched.where("invoice_no IS NOT NULL").select(*known.columns),
            "quarantined_payments": matched.where("invoice_no IS NULL").select(*UNNUMBERED_COLUMNS),
        }
        started_from = {name: paths[name] for name in ("inflow_transactions", "requester_lines")}
        return publish(spark, lake_root, run_id, outputs, based_on=started_from)

    return until_published(run)


ADVANCE_PAYMENT_RECONCILIATION_SQL = """
WITH a AS (
  SELECT invoice_no, CAST(sum(advance_amount) AS DECIMAL(38,2)) AS advance_amt
  FROM (SELECT DISTINCT trim(invoice_no, ' ') AS invoice_no, advance_amount FROM requester_lines WHERE adv_paid_date IS NOT NULL)
  GROUP BY invoice_no
),
p AS (
  SELECT invoice_no, count(*) AS payment_count, CAST(sum(transaction_amt) AS DECIMAL(38,2)) AS paid_amt
  FROM (SELECT DISTINCT * REPLACE (trim(invoice_no, ' ') AS invoice_no) FROM inflow_transactions) GROUP BY invoice_no
)
SELECT invoice_no, advance_amt, coalesce(payment_count, 0), paid_amt, coalesce(paid_amt, 0) - coalesce(advance_amt, 0)
FROM a FULL JOIN p USING (invoice_no)
"""
