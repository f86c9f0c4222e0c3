"""Change sets: terms, status decisions, payments and outlet payments applied to the line tables.

Every job returns new DataFrames instead of updating in place: the updated table (one row per
line id, all columns), the rejected changes, and the notifications the accepted changes send.
``plans/current.py`` logs changes in a lake and publishes the outputs together.

Acceptance: a terms change needs its invoice among the requester lines; a status change needs it
among both the requester lines and the funder lines (otherwise neither side changes); payments
are always accepted and simply touch nothing when no row matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from invoflow.functions.text import plain_number_text, trimmed
from invoflow.operators.carry import with_last_before
from invoflow.operators.changes import Write, apply_folded, fold_writes, for_kind, patch, replace
from invoflow.operators.latest import distinct_lines
from invoflow.schemas import CLOSED_CODE, FUNDER_DECISION_WORDS
from invoflow.sources.tables import read_table

TERMS, STATUS, PAYMENT, OUTLET_PAYMENT = "terms", "status", "payment", "outlet_payment"


def terms_writes() -> list[Write]:
    """Terms patch the advance request fields and stamp the request date."""
    patched = (
        "request_id", "request_label", "advance_amount", "funder_request_id", "funder_request_label",
        "advance_percentage", "balance_amount", "credit_period",
    )
    return [patch(c) for c in patched] + [replace("request_date", "received_at")]


def _closing_stamp() -> Write:
    """A decision that closes the advance (request code 9) stamps the closing date."""
    return replace("closing_date", "received_at", when=F.col("request_id") == CLOSED_CODE)


def status_requester_writes() -> list[Write]:
    """Status decisions replace the codes (nulls included) and patch payment status and comment."""
    replaced = (
        "request_id", "request_label", "funder_request_id", "funder_request_label", "request_status_id",
        "request_status",
    )
    patched = ("payment_status_id", "payment_status", "comment")
    return [replace(c) for c in replaced] + [patch(c) for c in patched] + [
        replace("request_date", "received_at"), _closing_stamp(),
    ]


def status_funder_writes() -> list[Write]:
    """Status decisions replace the funder status and patch re-request terms (a sent 0 means not sent)."""
    return [
        replace("funder_status_id"),
        replace("funder_status"),
        patch("rerequest_percentage", F.nullif(F.col("rerequest_percentage"), F.lit(0.0))),
        patch("rerequest_amount", F.nullif(F.col("rerequest_amount"), F.lit(0))),
        replace("request_date", "received_at"),
        _closing_stamp(),
    ]


def payment_line_writes() -> list[Write]:
    """Payments replace the codes and the paid date (from the transaction) and patch closing fields."""
    replaced = ("request_id", "request_label", "funder_request_id", "funder_request_label")
    patched = ("payment_status_id", "payment_status", "closing_date", "comment", "closing_amt")
    return [replace(c) for c in replaced] + [replace("adv_paid_date", "transaction_date")] + [
        patch(c) for c in patched
    ]


def transaction_writes() -> list[Write]:
    """Payment details patched onto transaction rows."""
    patched = (
        "transaction_date", "from_bank_details", "to_bank_details", "transaction_amt", "remarks", "transaction_id",
    )
    return [patch(c) for c in patched]


def outlet_bill_writes() -> list[Write]:
    """Outlet payments patch the payment status of the outlet bill lines."""
    return [patch("payment_status_id"), patch("payment_status")]


def _columns(writes: list[Write]) -> list[str]:
    return list(dict.fromkeys(w.column for w in writes))


def prepared_changes(invoice_changes: DataFrame, kinds: list[str]) -> DataFrame:
    """Distinct change requests of the given kinds with trimmed invoice numbers."""
    wanted = invoice_changes.where(F.col("kind").isin(*kinds))
    return wanted.withColumns({
        "invoice_no": trimmed("invoice_no"), "funder_invoice_no": trimmed("funder_invoice_no"),
    }).distinct()


def invoice_keys(lines: DataFrame, number: str) -> DataFrame:
    """Distinct trimmed invoice numbers of a line table, as column ``key``."""
    return lines.select(trimmed(number).alias("key")).distinct()


def _accepted(changes: DataFrame, *key_sets: DataFrame) -> DataFrame:
    for keys in key_sets:
        changes = changes.join(keys, changes["invoice_no"] == keys["key"], "left_semi")
    return changes


def apply_terms(requester_lines: DataFrame, invoice_changes: DataFrame) -> DataFrame:
    """Requester lines (one per id, all columns) with accepted terms patched onto every line of the invoice."""
    terms = prepared_changes(invoice_changes, [TERMS])
    folded = fold_writes(terms, "invoice_no", terms_writes())
    lines = distinct_lines(requester_lines)
    return apply_folded(lines, trimmed(lines["invoice_no"]), folded, "invoice_no", _columns(terms_writes()))


def apply_status_requester(
    requester_lines: DataFrame, funder_lines: DataFrame, invoice_changes: DataFrame
) -> DataFrame:
    """Requester lines with accepted status decisions applied (codes replaced, payment and comment patched)."""
    status = _accepted(prepared_changes(invoice_changes, [STATUS]), invoice_keys(funder_lines, "requester_invoice_no"))
    folded = fold_writes(status, "invoice_no", status_requester_writes())
    lines = distinct_lines(requester_lines)
    return apply_folded(lines, trimmed(lines["invoice_no"]), folded, "invoice_no", _columns(status_requester_writes()))


def apply_status_funder(
    requester_lines: DataFrame, funder_lines: DataFrame, invoice_changes: DataFrame
) -> DataFrame:
    """Funder lines with accepted status decisions applied (funder status replaced, re-request patched)."""
    status = _accepted(prepared_changes(invoice_changes, [STATUS]), invoice_keys(requester_lines, "invoice_no"))
    folded = fold_writes(status, "invoice_no", status_funder_writes())
    lines = distinct_lines(funder_lines)
    key = trimmed(lines["requester_invoice_no"])
    return apply_folded(lines, key, folded, "invoice_no", _columns(status_funder_writes()))


def change_rejections(requester_lines: DataFrame, funder_lines: DataFrame, invoice_changes: DataFrame) -> DataFrame:
    """Terms and status changes whose invoice is missing on a side, with the reason."""
    return rejections_against(
        invoice_changes, invoice_keys(requester_lines, "invoice_no"), invoice_keys(funder_lines, "requester_invoice_no")
    )


def rejections_against(invoice_changes: DataFrame, requester_keys: DataFrame, funder_keys: DataFrame) -> DataFrame:
    """Rejected terms and status changes, given the key sets (column ``key``) of both sides."""
    changes = prepared_changes(invoice_changes, [TERMS, STATUS])
    rkeys = requester_keys.select("key").withColumn("_in_requester", F.lit(True))
    fkeys = funder_keys.select("key").withColumn("_in_funder", F.lit(True))
    joined = (
        changes.join(rkeys, changes["invoice_no"] == rkeys["key"], "left").drop("key")
        .join(fkeys, changes["invoice_no"] == fkeys["key"], "left").drop("key")
    )
    reason = (
        F.when(F.col("_in_requester").isNull(), F.lit("not_in_requester"))
        .when((F.col("kind") == STATUS) & F.col("_in_funder").isNull(), F.lit("not_in_funder"))
    )
    return joined.select("change_seq", "kind", "invoice_no", reason.alias("reason")).where(F.col("reason").isNotNull())


def apply_inflow_payment(inflow_transactions: DataFrame, invoice_changes: DataFrame) -> DataFrame:
    """Inflow transaction rows (repeats kept, numbers trimmed) with payment details patched."""
    payments = prepared_changes(invoice_changes, [PAYMENT])
    folded = fold_writes(payments, "invoice_no", transaction_writes())
    rows = inflow_transactions.withColumn("invoice_no", trimmed("invoice_no"))
    return apply_folded(rows, rows["invoice_no"], folded, "invoice_no", _columns(transaction_writes()))


def apply_inflow_to_lines(requester_lines: DataFrame, invoice_changes: DataFrame) -> DataFrame:
    """Requester lines with received payments applied: codes and paid date replaced, closing patched."""
    payments = prepared_changes(invoice_changes, [PAYMENT])
    folded = fold_writes(payments, "invoice_no", payment_line_writes())
    lines = distinct_lines(requester_lines)
    return apply_folded(lines, trimmed(lines["invoice_no"]), folded, "invoice_no", _columns(payment_line_writes()))


def apply_outlet_payment(
    outlet_transactions: DataFrame, outlet_bill_lines: DataFrame, invoice_changes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """(outlet transactions, outlet bill lines) with outlet payments patched; numbers trimmed."""
    payments = prepared_changes(invoice_changes, [OUTLET_PAYMENT])
    tx_folded = fold_writes(payments, "funder_invoice_no", transaction_writes())
    bill_folded = fold_writes(payments, "funder_invoice_no", outlet_bill_writes())
    tx = outlet_transactions.withColumn("funder_invoice_no", trimmed("funder_invoice_no"))
    bills = outlet_bill_lines.withColumn("funder_invoice_no", trimmed("funder_invoice_no"))
    new_tx = apply_folded(tx, tx["funder_invoice_no"], tx_folded, "funder_invoice_no", _columns(transaction_writes()))
    new_bills = apply_folded(
        bills, bills["funder_invoice_no"], bill_folded, "funder_invoice_no", _columns(outlet_bill_writes())
    )
    return new_tx, new_bills


def requester_invoice_facts(requester_lines: DataFrame) -> DataFrame:
    """Per trimmed invoice number: presence and the advance percentage of its smallest-id line."""
    lines = requester_lines.select(trimmed("invoice_no").alias("key"), "id", "advance_percentage")
    return lines.groupBy("key").agg(F.min_by("advance_percentage", "id").alias("_stored_pct")).withColumn(
        "_in_requester", F.lit(True)
    )


def derive_notifications(requester_lines: DataFrame, funder_lines: DataFrame, invoice_changes: DataFrame) -> DataFrame:
    """Notifications sent by accepted changes: advance requests to the funder, decisions to the requester."""
    return notifications_against(
        invoice_changes, requester_invoice_facts(requester_lines), invoice_keys(funder_lines, "requester_invoice_no")
    )


# Changes of one invoice are looked through in runs of so many sequence numbers.
SEQUENCE_RUN = 4096


def with_percentage_before(changes: DataFrame, accepted_terms: Column) -> DataFrame:
    """Add ``_pct_before``: the percentage that the accepted terms before each change left behind."""
    run = F.floor(F.col("change_seq") / SEQUENCE_RUN)
    sent = F.when(accepted_terms, F.col("advance_percentage"))
    return with_last_before(changes, ["invoice_no"], run, ["change_seq"], sent, "_pct_before")


def notifications_against(invoice_changes: DataFrame, requester_facts: DataFrame, funder_keys: DataFrame) -> DataFrame:
    """Notifications of accepted changes, given per-invoice requester facts and the funder key set."""
    changes = prepared_changes(invoice_changes, [TERMS, STATUS, PAYMENT])
    facts = requester_facts
    fkeys = funder_keys.select("key").withColumn("_in_funder", F.lit(True))
    joined = (
        changes.join(facts, changes["invoice_no"] == facts["key"], "left").drop("key")
        .join(fkeys, changes["invoice_no"] == fkeys["key"], "left").drop("key")
    )
    kind = F.col("kind")
    in_r = F.col("_in_requester").isNotNull()
    in_f = F.col("_in_funder").isNotNull()
    joined = with_percentage_before(joined.where(F.col("invoice_no") != ""), (kind == TERMS) & in_r)
    accepted = (kind == PAYMENT) | ((kind == TERMS) & in_r) | ((kind == STATUS) & in_r & in_f)
    fid = F.col("funder_request_id")
    to_funder = accepted & (kind == TERMS) & (F.col("request_id") == 1)
    to_requester = accepted & kind.isin(STATUS, PAYMENT) & fid.isin(*FUNDER_DECISION_WORDS)

    sent_pct = F.coalesce(plain_number_text("advance_percentage"), F.lit("null"))
    stored_pct = plain_number_text(F.coalesce("_pct_before", "_stored_pct", F.lit(0).cast("decimal(5,2)")))
    word = F.lit(None).cast("string")
    for code, text in FUNDER_DECISION_WORDS.items():
        word = F.when(fid == code, F.lit(text)).otherwise(word)
    key = F.col("invoice_no")
    message = F.when(to_funder, F.concat(sent_pct, F.lit("% Advance requested for invoice "), key)).otherwise(
        F.concat(stored_pct, F.lit("% Advance for this invoice "), key, F.lit(" is "), word)
    )
    return joined.where(to_funder | to_requester).select(
        "change_seq",
        F.when(to_funder, F.lit("funder")).otherwise(F.lit("requester")).alias("audience"),
        "invoice_no",
        F.when(to_funder, F.lit("Advance Request")).otherwise(F.lit("Advance Status Update")).alias("notification_type"),
        F.when(kind == PAYMENT, F.col("transaction_date")).otherwise(F.col("received_at")).alias("notification_date"),
        message.alias("message"),
        F.lit(False).alias("is_read"),
        F.col("received_at").alias("created_at"),
    )


def batch_writes(name: str) -> list[Write]:
    """Writes of a mixed batch to table ``name``, each restricted to its change kind."""
    if name == "requester_lines":
        return (
            for_kind(TERMS, terms_writes()) + for_kind(STATUS, status_requester_writes())
            + for_kind(PAYMENT, payment_line_writes())
        )
    if name == "funder_lines":
        return for_kind(STATUS, status_funder_writes())
    if name == "inflow_transactions":
        return for_kind(PAYMENT, transaction_writes())
    return for_kind(OUTLET_PAYMENT, transaction_writes() if name == "outlet_transactions" else outlet_bill_writes())


def status_gate(changes: DataFrame, other_side_keys: DataFrame) -> DataFrame:
    """Drop status changes whose invoice is missing on the other side; other kinds pass."""
    present = other_side_keys.select("key").withColumn("_present", F.lit(True))
    flagged = changes.join(present, changes["invoice_no"] == present["key"], "left").drop("key")
    keep = (F.col("kind") != STATUS) | F.col("_present").isNotNull()
    return flagged.where(keep).drop("_present")


# Where each table's key lives: (column of the table, key of the folded changes).
TABLE_KEYS = {
    "requester_lines": ("invoice_no", "invoice_no"),
    "funder_lines": ("requester_invoice_no", "invoice_no"),
    "inflow_transactions": ("invoice_no", "invoice_no"),
    "outlet_transactions": ("funder_invoice_no", "funder_invoice_no"),
    "outlet_bill_lines": ("funder_invoice_no", "funder_invoice_no"),
}
LINE_TABLES = ("requester_lines", "funder_lines")
BATCH_TABLES = list(TABLE_KEYS)


def written_columns(name: str) -> list[str]:
    """Columns of table ``name`` that a mixed batch may write."""
    return _columns(batch_writes(name))


def batch_fold(
    name: str, invoice_changes: DataFrame, requester_keys: DataFrame, funder_keys: DataFrame
) -> DataFrame:
    """Fold one batch of mixed changes for table ``name``: one row per key with the last writes.

    Status changes count only for invoices present on both sides, so each side's fold keeps the
    status changes whose key is on the other side (its own side is implied by the join).
    """
    changes = prepared_changes(invoice_changes, [TERMS, STATUS, PAYMENT, OUTLET_PAYMENT])
    if name in LINE_TABLES:
        changes = status_gate(changes, funder_keys if name == "requester_lines" else requester_keys)
    return fold_writes(changes, TABLE_KEYS[name][1], batch_writes(name))


def apply_fold(name: str, table: DataFrame, folded: DataFrame, unique: bool = False) -> DataFrame:
    """Apply folded changes to table ``name``: line tables one row per id, payment tables with trimmed numbers.

    ``unique`` says that the lines hold no copies, which spares the shuffle of the whole table.
    """
    column, fold_key = TABLE_KEYS[name]
    if name in LINE_TABLES:
        prepared = table if unique else distinct_lines(table)
        table_key = trimmed(prepared[column])
    else:
        prepared = table.withColumn(column, trimmed(column))
        table_key = prepared[column]
    return apply_folded(prepared, table_key, folded, fold_key, written_columns(name))


def change_batch_apply(tables: dict[str, DataFrame], invoice_changes: DataFrame) -> dict[str, DataFrame]:
    """Apply one batch of mixed changes to all tables in sequence order.

    Returns the five updated tables plus ``new_notifications`` and ``rejected_changes``.
    Fields written by several kinds (a status after terms, a payment after a status) end with the
    value of the last change in sequence order, exactly as a one-by-one replay would leave them.
    """
    rl, fl = tables["requester_lines"], tables["funder_lines"]
    rkeys, fkeys = invoice_keys(rl, "invoice_no"), invoice_keys(fl, "requester_invoice_no")
    result = {
        name: apply_fold(name, tables[name], batch_fold(name, invoice_changes, rkeys, fkeys)) for name in TABLE_KEYS
    }
    result["new_notifications"] = notifications_against(invoice_changes, requester_invoice_facts(rl), fkeys)
    result["rejected_changes"] = rejections_against(invoice_changes, rkeys, fkeys)
    return result


# Entry points over a folder of input tables, returning the columns each result is reported with.

def _read(spark: SparkSession, base_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, base_dir, n) for n in names]


def _narrow(lines: DataFrame, *columns: str) -> DataFrame:
    """Keep only what a report shows: copies are dropped after this projection, not over all columns."""
    return lines.select(*dict.fromkeys(columns))


def apply_terms_job(spark: SparkSession, base_dir: str) -> DataFrame:
    rl, ch = _read(spark, base_dir, "requester_lines", "invoice_changes")
    columns = ["id", "invoice_no", *_columns(terms_writes())]
    return apply_terms(_narrow(rl, *columns), ch).select(*columns)


def apply_status_requester_job(spark: SparkSession, base_dir: str) -> DataFrame:
    rl, fl, ch = _read(spark, base_dir, "requester_lines", "funder_lines", "invoice_changes")
    columns = ["id", "invoice_no", *_columns(status_requester_writes())]
    return apply_status_requester(_narrow(rl, *columns), fl, ch).select(*columns)


def apply_status_funder_job(spark: SparkSession, base_dir: str) -> DataFrame:
    rl, fl, ch = _read(spark, base_dir, "requester_lines", "funder_lines", "invoice_changes")
    columns = ["id", "requester_invoice_no", *_columns(status_funder_writes())]
    return apply_status_funder(rl, _narrow(fl, *columns), ch).select(*columns)


def change_rejections_job(spark: SparkSession, base_dir: str) -> DataFrame:
    rl, fl, ch = _read(spark, base_dir, "requester_lines", "funder_lines", "invoice_changes")
    return change_rejections(rl, fl, ch)


def apply_inflow_payment_job(spark: SparkSession, base_dir: str) -> DataFrame:
    tx, ch = _read(spark, base_dir, "inflow_transactions", "invoice_changes")
    return apply_inflow_payment(tx, ch)


def apply_inflow_to_lines_job(spark: SparkSession, base_dir: str) -> DataFrame:
    rl, ch = _read(spark, base_dir, "requester_lines", "invoice_changes")
    columns = ["id", "invoice_no", *_columns(payment_line_writes())]
    return apply_inflow_to_lines(_narrow(rl, *columns), ch).select(*columns)


def apply_outlet_payment_job(spark: SparkSession, base_dir: str) -> DataFrame:
    tx, bills, ch = _read(spark, base_dir, "outlet_transactions", "outlet_bill_lines", "invoice_changes")
    _, new_bills = apply_outlet_payment(tx, bills, ch)
    return new_bills.select("id", "funder_invoice_no", "payment_status_id", "payment_status")


def derive_notifications_job(spark: SparkSession, base_dir: str) -> DataFrame:
    rl, fl, ch = _read(spark, base_dir, "requester_lines", "funder_lines", "invoice_changes")
    return derive_notifications(rl, fl, ch)


def with_new_ids(new_notifications: DataFrame, base: int) -> DataFrame:
    """Give derived notifications the ids ``base + change_seq``.

    Each change emits at most one notification, so the ids are unique without numbering rows in one
    place, and a change that is applied again yields the same id.
    """
    return new_notifications.select(
        (F.lit(base) + F.col("change_seq")).alias("notification_id"), "audience", "invoice_no",
        "notification_type", "notification_date", "message", "is_read", "created_at",
        F.lit(None).cast("timestamp_ntz").alias("updated_at"),
    )


# DuckDB statements of the change jobs. "Last non-null sent" is arg_max(...) FILTER (non-null);
# "last sent, nulls included" is arg_max_null over the sequence number.

def _patched(cols: dict[str, str]) -> str:
    return ", ".join(f"arg_max({src}, change_seq) FILTER (WHERE {src} IS NOT NULL) AS {dst}" for dst, src in cols.items())


def _replaced(cols: dict[str, str]) -> str:
    return ", ".join(f"arg_max_null({src}, change_seq) AS {dst}" for dst, src in cols.items())


def _changes_cte(kinds: str) -> str:
    return (f"ch AS (SELECT *, trim(invoice_no, ' ') AS k, trim(funder_invoice_no, ' ') AS fk FROM "
            f"(SELECT DISTINCT ON (change_seq) * FROM invoice_changes) WHERE kind IN ({kinds}))")


_TERMS_PATCHED = ["request_id", "request_label", "advance_amount", "funder_request_id", "funder_request_label",
                  "advance_percentage", "balance_amount", "credit_period"]

APPLY_TERMS_SQL = f"""
WITH lines AS (SELECT DISTINCT ON (id) * FROM requester_lines),
{_changes_cte("'terms'")},
f AS (SELECT k, {_patched({c: c for c in _TERMS_PATCHED})}, arg_max(received_at, change_seq) AS request_date
      FROM ch GROUP BY k)
SELECT l.id, l.invoice_no, {", ".join(f"coalesce(f.{c}, l.{c}) AS {c}" for c in _TERMS_PATCHED)},
       CASE WHEN f.k IS NOT NULL THEN f.request_date ELSE l.request_date END AS request_date
FROM lines l LEFT JOIN f ON trim(l.invoice_no, ' ') = f.k
"""

_STATUS_REPLACED = ["request_id", "request_label", "funder_request_id", "funder_request_label", "request_status_id",
                    "request_status"]
_STATUS_PATCHED = ["payment_status_id", "payment_status", "comment"]

APPLY_STATUS_REQUESTER_SQL = f"""
WITH lines AS (SELECT DISTINCT ON (id) * FROM requester_lines),
{_changes_cte("'status'")},
acc AS (SELECT * FROM ch WHERE k IN (SELECT trim(requester_invoice_no, ' ') FROM funder_lines)),
f AS (SELECT k, {_replaced({c: c for c in _STATUS_REPLACED})}, {_patched({c: c for c in _STATUS_PATCHED})},
             arg_max(received_at, change_seq) AS request_date,
             arg_max(received_at, change_seq) FILTER (WHERE request_id = 9) AS closing_date
      FROM acc GROUP BY k)
SELECT l.id, l.invoice_no,
       {", ".join(f"CASE WHEN f.k IS NOT NULL THEN f.{c} ELSE l.{c} END AS {c}" for c in _STATUS_REPLACED)},
       {", ".join(f"coalesce(f.{c}, l.{c}) AS {c}" for c in _STATUS_PATCHED)},
       CASE WHEN f.k IS NOT NULL THEN f.request_date ELSE l.request_date END AS request_date,
       coalesce(f.closing_date, l.closing_date) AS closing_date
FROM lines l LEFT JOIN f ON trim(l.invoice_no, ' ') = f.k
"""

APPLY_STATUS_FUNDER_SQL = f"""
WITH lines AS (SELECT DISTINCT ON (id) * FROM funder_lines),
{_changes_cte("'status'")},
acc AS (SELECT * FROM ch WHERE k IN (SELECT trim(invoice_no, ' ') FROM requester_lines)),
f AS (SELECT k, {_replaced({"funder_status_id": "funder_status_id", "funder_status": "funder_status"})},
             {_patched({"rerequest_percentage": "nullif(rerequest_percentage, 0)",
                        "rerequest_amount": "nullif(rerequest_amount, 0)"})},
             arg_max(received_at, change_seq) AS request_date,
             arg_max(received_at, change_seq) FILTER (WHERE request_id = 9) AS closing_date
      FROM acc GROUP BY k)
SELECT l.id, l.requester_invoice_no,
       CASE WHEN f.k IS NOT NULL THEN f.funder_status_id ELSE l.funder_status_id END AS funder_status_id,
       CASE WHEN f.k IS NOT NULL THEN f.funder_status ELSE l.funder_status END AS funder_status,
       coalesce(f.rerequest_percentage, l.rerequest_percentage) AS rerequest_percentage,
       coalesce(f.rerequest_amount, l.rerequest_amount) AS rerequest_amount,
       CASE WHEN f.k IS NOT NULL THEN f.request_date ELSE l.request_date END AS request_date,
       coalesce(f.closing_date, l.closing_date) AS closing_date
FROM lines l LEFT JOIN f ON trim(l.requester_invoice_no, ' ') = f.k
"""

CHANGE_REJECTIONS_SQL = f"""
WITH {_changes_cte("'terms', 'status'")}
SELECT change_seq, kind, k AS invoice_no,
       CASE WHEN k IS NULL OR k NOT IN (SELECT trim(invoice_no, ' ') FROM requester_lines) THEN 'not_in_requester'
            ELSE 'not_in_funder' END AS reason
FROM ch
WHERE k IS NULL OR k NOT IN (SELECT trim(invoice_no, ' ') FROM requester_lines)
   OR (kind = 'status' AND k NOT IN (SELECT trim(requester_invoice_no, ' ') FROM funder_lines))
"""

_TX_COLUMNS = ["transaction_date", "from_bank_details", "to_bank_details", "transaction_amt", "remarks",
               "transaction_id"]

APPLY_INFLOW_PAYMENT_SQL = f"""
WITH {_changes_cte("'payment'")},
f AS (SELECT k, {_patched({c: c for c in _TX_COLUMNS})} FROM ch GROUP BY k)
SELECT trim(t.invoice_no, ' ') AS invoice_no, coalesce(f.transaction_id, t.transaction_id) AS transaction_id,
       coalesce(f.transaction_date, t.transaction_date) AS transaction_date,
       coalesce(f.from_bank_details, t.from_bank_details) AS from_bank_details,
       coalesce(f.to_bank_details, t.to_bank_details) AS to_bank_details,
       coalesce(f.transaction_amt, t.transaction_amt) AS transaction_amt,
       coalesce(f.remarks, t.remarks) AS remarks
FROM inflow_transactions t LEFT JOIN f ON trim(t.invoice_no, ' ') = f.k
"""

_PAY_REPLACED = {"request_id": "request_id", "request_label": "request_label", "funder_request_id": "funder_request_id",
                 "funder_request_label": "funder_request_label", "adv_paid_date": "transaction_date"}
_PAY_PATCHED = ["payment_status_id", "payment_status", "closing_date", "comment", "closing_amt"]

APPLY_INFLOW_TO_LINES_SQL = f"""
WITH lines AS (SELECT DISTINCT ON (id) * FROM requester_lines),
{_changes_cte("'payment'")},
f AS (SELECT k, {_replaced(_PAY_REPLACED)}, {_patched({c: c for c in _PAY_PATCHED})} FROM ch GROUP BY k)
SELECT l.id, l.invoice_no,
       {", ".join(f"CASE WHEN f.k IS NOT NULL THEN f.{c} ELSE l.{c} END AS {c}" for c in _PAY_REPLACED)},
       {", ".join(f"coalesce(f.{c}, l.{c}) AS {c}" for c in _PAY_PATCHED)}
FROM lines l LEFT JOIN f ON trim(l.invoice_no, ' ') = f.k
"""

APPLY_OUTLET_PAYMENT_SQL = f"""
WITH {_changes_cte("'outlet_payment'")},
f AS (SELECT fk, {_patched({"payment_status_id": "payment_status_id", "payment_status": "payment_status"})}
      FROM ch GROUP BY fk)
SELECT b.id, trim(b.funder_invoice_no, ' ') AS funder_invoice_no,
       coalesce(f.payment_status_id, b.payment_status_id) AS payment_status_id,
       coalesce(f.payment_status, b.payment_status) AS payment_status
FROM outlet_bill_lines b LEFT JOIN f ON trim(b.funder_invoice_no, ' ') = f.fk
"""


def _pct_text_sql(expr: str) -> str:
    text = f"CAST({expr} AS VARCHAR)"
    return f"rtrim(CASE WHEN contains({text}, '.') THEN rtrim({text}, '0') ELSE {text} END, '.')"


DERIVE_NOTIFICATIONS_SQL = f"""
WITH {_changes_cte("'terms', 'status', 'payment'")},
facts AS (SELECT trim(invoice_no, ' ') AS k, arg_min_null(advance_percentage, id) AS pct
          FROM requester_lines GROUP BY 1),
fkeys AS (SELECT DISTINCT trim(requester_invoice_no, ' ') AS k FROM funder_lines),
acc AS (
  SELECT ch.*, facts.pct, facts.k IS NOT NULL AS in_r, fkeys.k IS NOT NULL AS in_f
  FROM ch LEFT JOIN facts ON ch.k = facts.k LEFT JOIN fkeys ON ch.k = fkeys.k
  WHERE ch.k <> ''
),
seen AS (
  SELECT *, last_value(CASE WHEN kind = 'terms' AND in_r THEN advance_percentage END IGNORE NULLS) OVER (
              PARTITION BY k ORDER BY change_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM acc
)
SELECT change_seq, 'funder' AS audience, k AS invoice_no, 'Advance Request' AS notification_type,
       received_at AS notification_date,
       coalesce({_pct_text_sql("advance_percentage")}, 'null') || '% Advance requested for invoice ' || k AS message,
       false AS is_read, received_at AS created_at
FROM acc WHERE kind = 'terms' AND in_r AND request_id = 1
UNION ALL
SELECT change_seq, 'requester', k, 'Advance Status Update',
       CASE WHEN kind = 'payment' THEN transaction_date ELSE received_at END,
       {_pct_text_sql("coalesce(before, pct, CAST(0 AS DECIMAL(5,2)))")} || '% Advance for this invoice ' || k || ' is '
         || CASE funder_request_id WHEN 1 THEN 'Approved' WHEN 2 THEN 'on Hold' ELSE 'Rejected' END,
       false, received_at
FROM seen
WHERE funder_request_id IN (1, 2, 3) AND (kind = 'payment' OR (kind = 'status' AND in_r AND in_f))
"""
