"""What happened to invoices over time, read from their change requests.

All jobs order the changes of an invoice by carrying values from run to run (``operators/carry.py``), so an
invoice with very many changes is spread over many tasks.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from invoflow.functions.text import trimmed
from invoflow.operators.carry import with_last_before
from invoflow.operators.keys import restrict_to_invoices
from invoflow.plans.changes import (
    PAYMENT,
    SEQUENCE_RUN,
    STATUS,
    TERMS,
    invoice_keys,
    prepared_changes,
    rejections_against,
)
from invoflow.schemas import REQUESTED_CODE
from invoflow.session import checkpoint_dir
from invoflow.sources.tables import read_table

FUNDER_DECISIONS = (1, 2, 3)


def accepted_changes(
    requester_lines: DataFrame, funder_lines: DataFrame, invoice_changes: DataFrame, kinds: list[str]
) -> DataFrame:
    """Changes of some kinds, each once, without those rejected because their invoice is missing on a side."""
    changes = prepared_changes(invoice_changes, kinds).where(F.col("invoice_no") != "")
    named = changes.select("invoice_no")
    rejected = rejections_against(
        changes,
        invoice_keys(restrict_to_invoices(requester_lines, named), "invoice_no"),
        invoice_keys(restrict_to_invoices(funder_lines, named, "requester_invoice_no"), "requester_invoice_no"),
    )
    return changes.join(rejected.select("change_seq"), "change_seq", "left_anti")


def invoice_status_history(requester_lines: DataFrame, funder_lines: DataFrame, invoice_changes: DataFrame) -> DataFrame:
    """One row per change request that moved its invoice to another advance code, null being a code too.

    An invoice starts with the code of its line with the smallest id. Terms move it when they send a code;
    accepted status decisions and payments set whatever they send.
    """
    moving = accepted_changes(requester_lines, funder_lines, invoice_changes, [TERMS, STATUS, PAYMENT])
    moving = moving.where((F.col("kind") != TERMS) | F.col("request_id").isNotNull())
    moving = moving.select("change_seq", "invoice_no", "kind", "request_id", "received_at")
    # A struct is never null itself, so a code that was set to null is carried as well.
    run = F.floor(F.col("change_seq") / SEQUENCE_RUN)
    moving = with_last_before(moving, ["invoice_no"], run, ["change_seq"], F.struct("request_id"), "_before")
    lines = restrict_to_invoices(requester_lines, moving).select(trimmed("invoice_no").alias("invoice_no"), "id", "request_id")
    first = lines.groupBy("invoice_no").agg(F.min_by("request_id", "id").alias("_first"))
    previous = F.when(F.col("_before").isNull(), F.col("_first")).otherwise(F.col("_before.request_id"))
    rows = moving.join(first, "invoice_no").withColumn("previous_request_id", previous)
    return rows.where(~F.col("previous_request_id").eqNullSafe(F.col("request_id"))).select(
        "change_seq", "invoice_no", "kind", "previous_request_id", "request_id", F.col("received_at").alias("changed_at")
    )


def _month(column: str) -> Column:
    return F.year(column) * 12 + F.month(column)


def request_turnaround(requester_lines: DataFrame, funder_lines: DataFrame, invoice_changes: DataFrame) -> DataFrame:
    """Every advance request with the funder's decision that stood when it came, and the next one.

    Changes count in the order of their arrival, not of their delivery.
    """
    changes = accepted_changes(requester_lines, funder_lines, invoice_changes, [TERMS, STATUS])
    request = (F.col("kind") == TERMS) & (F.col("request_id") == REQUESTED_CODE)
    decided = (F.col("kind") == STATUS) & F.col("funder_request_id").isin(*FUNDER_DECISIONS)
    changes = changes.where(request | decided).select(
        "change_seq", "invoice_no", "kind", "advance_percentage", "received_at", "funder_request_id"
    )
    decision = F.when(F.col("kind") == STATUS, F.struct("change_seq", "funder_request_id", "received_at"))
    order = ["received_at", "change_seq"]
    changes = with_last_before(changes, ["invoice_no"], _month("received_at"), order, decision, "_standing")
    changes = with_last_before(changes, ["invoice_no"], _month("received_at"), order, decision, "_next", backwards=True)
    waited = F.timestamp_diff("MICROSECOND", F.col("received_at"), F.col("_next.received_at")) / F.lit(3_600_000_000.0)
    return changes.where(F.col("kind") == TERMS).select(
        "change_seq", "invoice_no", "advance_percentage", F.col("received_at").alias("requested_at"),
        F.col("_standing.funder_request_id").alias("standing_decision"), F.col("_next.change_seq").alias("decision_seq"),
        F.col("_next.funder_request_id").alias("decision"), F.col("_next.received_at").alias("decided_at"),
        waited.alias("wait_hours"),
    )


# Logarithm of the entries a sketch keeps: exact up to 16,384 invoices, about 0.8 percent of error beyond.
SKETCH_SIZE = 14


def daily_moves(history: DataFrame) -> DataFrame:
    """Summaries to store: per day and pair of codes, a sketch of the invoices that made this move."""
    return history.groupBy(F.to_date("changed_at").alias("day"), "previous_request_id", "request_id").agg(
        F.theta_sketch_agg("invoice_no", SKETCH_SIZE).alias("invoices"))


def moves_in_periods(daily: DataFrame) -> DataFrame:
    """Estimated number of invoices per move for every period of whole months, from daily summaries alone.

    Periods begin and end in months with a move of any kind. An invoice that made a move in several months
    of a period counts once.
    """
    move = ["previous_request_id", "request_id"]
    month = F.trunc("day", "month").alias("month")
    monthly = daily.groupBy(month, *move).agg(F.theta_union_agg("invoices", SKETCH_SIZE).alias("invoices"))
    # A few hundred dates at most, however large the tables.
    months = F.array(*[F.lit(r["month"]) for r in daily.select(month).distinct().orderBy("month").collect()])
    months = months.cast("array<date>")
    started = monthly.withColumn("first_month", F.explode(F.filter(months, lambda m: m <= F.col("month"))))
    periods = started.withColumn("last_month", F.explode(F.filter(months, lambda m: m >= F.col("month"))))
    return periods.groupBy("first_month", "last_month", *move).agg(
        F.theta_sketch_estimate(F.theta_union_agg("invoices", SKETCH_SIZE)).cast("double").alias("invoice_estimate"))


def _tables(spark: SparkSession, base_dir: str) -> list[DataFrame]:
    return [read_table(spark, base_dir, n) for n in ("requester_lines", "funder_lines", "invoice_changes")]


def invoice_status_history_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return invoice_status_history(*_tables(spark, base_dir))


def request_turnaround_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return request_turnaround(*_tables(spark, base_dir))


def status_moves_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the daily summaries in the shared checkpoint folder and answer every period from them."""
    folder = f"{checkpoint_dir(spark).rstrip('/')}/invoflow-daily-moves-{uuid.uuid4().hex}"
    daily_moves(invoice_status_history_job(spark, base_dir)).write.parquet(folder)
    return moves_in_periods(spark.read.parquet(folder))


_ACCEPTED_SQL = """
ch AS (
  SELECT DISTINCT ON (change_seq) * REPLACE (trim(invoice_no, ' ') AS invoice_no)
  FROM invoice_changes WHERE kind IN ('terms', 'status', 'payment')
),
acc AS (
  SELECT * FROM ch
  WHERE kind = 'payment' OR (invoice_no IN (SELECT trim(invoice_no, ' ') FROM requester_lines)
    AND (kind = 'terms' OR invoice_no IN (SELECT trim(requester_invoice_no, ' ') FROM funder_lines)))
)"""

INVOICE_STATUS_HISTORY_SQL = f"""
WITH {_ACCEPTED_SQL},
start AS (SELECT trim(invoice_no, ' ') AS invoice_no, arg_min_null(request_id, id) AS code FROM requester_lines GROUP BY 1),
codes AS (
  SELECT acc.change_seq, acc.invoice_no, acc.kind, acc.request_id, acc.received_at, start.code,
         row_number() OVER w AS n, lag(acc.request_id) OVER w AS before
  FROM acc JOIN start USING (invoice_no) WHERE acc.kind <> 'terms' OR acc.request_id IS NOT NULL
  WINDOW w AS (PARTITION BY acc.invoice_no ORDER BY acc.change_seq)
)
SELECT change_seq, invoice_no, kind, CASE WHEN n = 1 THEN code ELSE before END AS previous_request_id, request_id, received_at
FROM codes WHERE CASE WHEN n = 1 THEN code ELSE before END IS DISTINCT FROM request_id
"""

REQUEST_TURNAROUND_SQL = f"""
WITH {_ACCEPTED_SQL},
requests AS (SELECT * FROM acc WHERE kind = 'terms' AND request_id = 1),
decisions AS (SELECT *, (received_at, change_seq) AS place FROM acc WHERE kind = 'status' AND funder_request_id IN (1, 2, 3))
SELECT r.change_seq, any_value(r.invoice_no), any_value(r.advance_percentage), any_value(r.received_at),
       arg_max(d.funder_request_id, d.place) FILTER (WHERE d.place < (r.received_at, r.change_seq)),
       arg_min(d.change_seq, d.place) FILTER (WHERE d.place > (r.received_at, r.change_seq)) AS next_seq,
       arg_min(d.funder_request_id, d.place) FILTER (WHERE d.place > (r.received_at, r.change_seq)),
       min(d.received_at) FILTER (WHERE d.place > (r.received_at, r.change_seq)) AS next_at,
       date_diff('microsecond', any_value(r.received_at), next_at) / 3600000000.0
FROM requests r LEFT JOIN decisions d USING (invoice_no) GROUP BY r.change_seq, r.received_at
"""
