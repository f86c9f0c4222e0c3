"""The day end: one run that applies changes, recomputes interest and publishes everything together.

The requester's work queues list, per advance code, each invoice's latest group. They are read from the
published version of the run, or kept beside the lines and refreshed for the invoices that changes touched.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from invoflow.functions.text import trimmed
from invoflow.operators.keys import restrict_to_invoices
from invoflow.operators.latest import latest_groups, without_copies
from invoflow.plans.changes import (
    BATCH_TABLES,
    LINE_TABLES,
    apply_fold,
    batch_fold,
    invoice_keys,
    written_columns,
)
from invoflow.plans.current import CHANGING, CurrentLake, log_changes, publish_current
from invoflow.plans.finance import accrue_interest, as_of_literal, days_sql, latest_change_time
from invoflow.plans.queues import REQUESTER_QUEUE_COLUMNS
from invoflow.plans.rollup import with_trimmed
from invoflow.session import checkpoint_dir
from invoflow.sources.lake import PublishedTables, register
from invoflow.sources.tables import read_table, table_path

QUEUE_KEY = ["request_id", "invoice_no"]
QUEUE_TABLE, QUEUE_CHANGES = "requester_work_queues", "requester_work_queue_changes"


def requester_work_queues(requester_lines: DataFrame, line_key: str | None = "id") -> DataFrame:
    """All requester queues at once: per advance code and invoice the latest group with its totals.

    ``line_key=None`` says that the lines hold no copies.
    """
    lines = with_trimmed(requester_lines, "invoice_no")
    is_queued = F.col("request_id").isNotNull()
    return latest_groups(lines, QUEUE_KEY, REQUESTER_QUEUE_COLUMNS, where=is_queued, line_key=line_key)


def run_day_end(
    spark: SparkSession, lake_root: str, as_of: str | dt.datetime, run_id: str, invoice_changes: DataFrame | None = None
) -> dict[str, str]:
    """Apply all logged changes, recompute interest at ``as_of`` and publish all tables in one commit.

    ``invoice_changes`` are logged first. The returned paths are those of this run: reports read them
    through ``PublishedTables`` and stay the same when later runs publish.
    """
    if invoice_changes is not None:
        log_changes(lake_root, invoice_changes)
    when = as_of_literal(as_of)

    def closed_books(lake: CurrentLake) -> dict[str, DataFrame]:
        tables = {name: lake.table(name) for name in CHANGING}
        return tables | {name: accrue_interest(tables[name], when) for name in LINE_TABLES}

    return publish_current(spark, lake_root, run_id, closed_books)


def day_end_work_queues(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """The work queues of one day end, by code and newest request first."""
    lines = PublishedTables(spark, paths).table("requester_lines")
    lines = without_copies(lines.select("id", "gross_amount", "igst_amount", *REQUESTER_QUEUE_COLUMNS))
    queues = requester_work_queues(lines, line_key=None)
    return queues.orderBy("request_id", F.col("request_date").desc_nulls_last(), "invoice_no")


def queue_changes(old_lines: DataFrame, new_lines: DataFrame) -> DataFrame:
    """Queue rows that differ between two states of the same invoices' lines, marked added, removed or updated.

    Added and updated rows show the new values, removed rows the old ones.
    """
    old, new = requester_work_queues(old_lines), requester_work_queues(new_lines)
    columns = old.columns
    old = old.select(*QUEUE_KEY, F.struct(*columns).alias("_old"))
    new = new.select(*QUEUE_KEY, F.struct(*columns).alias("_new"))
    both = old.join(new, QUEUE_KEY, "full_outer").where(~F.col("_old").eqNullSafe(F.col("_new")))
    action = F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed").otherwise("updated")
    return both.select(action.alias("action"), F.coalesce("_new", "_old").alias("_row")).select("action", "_row.*")


def with_queue_changes(queues: DataFrame, changes: DataFrame) -> DataFrame:
    """Stored queues with the changed rows taken out or replaced; all other rows pass as they are."""
    kept = queues.join(changes.select(*QUEUE_KEY), QUEUE_KEY, "left_anti").select(*queues.columns)
    return kept.unionByName(changes.where("action <> 'removed'").drop("action"))


def work_queue_changes(requester_lines: DataFrame, funder_lines: DataFrame, invoice_changes: DataFrame) -> DataFrame:
    """How the requester queues change when change requests are applied, reading only the invoices concerned."""
    columns = ["id", "gross_amount", "igst_amount", *REQUESTER_QUEUE_COLUMNS, *written_columns("requester_lines")]
    named = invoice_changes.select(trimmed("invoice_no").alias("invoice_no")).distinct()
    old = restrict_to_invoices(requester_lines.select(*dict.fromkeys(columns)), named)
    funder = restrict_to_invoices(funder_lines, named, "requester_invoice_no")
    keys = invoice_keys(old, "invoice_no"), invoice_keys(funder, "requester_invoice_no")
    return queue_changes(old, apply_fold("requester_lines", old, batch_fold("requester_lines", invoice_changes, *keys)))


def run_queue_refresh(spark: SparkSession, lake_root: str, run_id: str) -> dict[str, str]:
    """Publish the tables with pending changes applied, together with the refreshed work queues and what changed in them.

    Queues stored with the present requester lines are refreshed for the invoices with pending changes only;
    after any other run rewrote the lines, they are formed anew.
    """

    def refreshed(lake: CurrentLake) -> dict[str, DataFrame]:
        tables = {name: lake.table(name) for name in CHANGING}
        named = lake.pending("requester_lines").select("invoice_no")
        changes = queue_changes(
            restrict_to_invoices(lake.published("requester_lines"), named), restrict_to_invoices(tables["requester_lines"], named)
        )
        if lake.published_with("requester_lines", QUEUE_TABLE):
            queues = with_queue_changes(lake.published(QUEUE_TABLE), changes)
        else:
            queues = requester_work_queues(tables["requester_lines"])
        return tables | {QUEUE_TABLE: queues, QUEUE_CHANGES: changes}

    return publish_current(spark, lake_root, run_id, refreshed)


def new_lake(spark: SparkSession, base_dir: str) -> str:
    """A new lake in the shared checkpoint folder with the tables under ``base_dir``, registered without copying."""
    root = f"{checkpoint_dir(spark).rstrip('/')}/invoflow-lake-{uuid.uuid4().hex}"
    register(spark, root, "snapshot", {name: table_path(base_dir, name) for name in [*BATCH_TABLES, "notifications"]})
    return root


def day_end_work_queues_job(spark: SparkSession, base_dir: str, as_of: str | dt.datetime | None = None) -> DataFrame:
    """Run a day end over the tables under ``base_dir`` in a new lake and list its work queues."""
    when = as_of if as_of is not None else latest_change_time(spark, base_dir)
    changes = read_table(spark, base_dir, "invoice_changes")
    return day_end_work_queues(spark, run_day_end(spark, new_lake(spark, base_dir), when, "day-end", changes))


def work_queue_changes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return work_queue_changes(*[read_table(spark, base_dir, n) for n in (*LINE_TABLES, "invoice_changes")])


# Column of the requester lines -> (value that a change writes, when it writes it).
_EFFECTS = {
    **{c: (c, f"kind <> 'terms' OR {c} IS NOT NULL")
       for c in ("request_id", "request_label", "funder_request_id", "funder_request_label")},
    **{c: (c, f"kind = 'terms' AND {c} IS NOT NULL")
       for c in ("advance_amount", "advance_percentage", "balance_amount", "credit_period")},
    **{c: (c, f"kind <> 'terms' AND {c} IS NOT NULL") for c in ("payment_status_id", "payment_status", "comment")},
    "request_date": ("received_at", "kind <> 'payment'"),
    "adv_paid_date": ("transaction_date", "kind = 'payment'"),
    "closing_date": ("CASE kind WHEN 'status' THEN received_at ELSE closing_date END",
                     "(kind = 'status' AND request_id = 9) OR (kind = 'payment' AND closing_date IS NOT NULL)"),
}
_CHANGED_LINES_SQL = f"""
ch AS (
  SELECT DISTINCT ON (change_seq) * REPLACE (trim(invoice_no, ' ') AS invoice_no) FROM invoice_changes
  WHERE kind IN ('terms', 'payment') OR (kind = 'status' AND trim(invoice_no, ' ') IN
    (SELECT trim(requester_invoice_no, ' ') FROM funder_lines))
),
f AS (
  SELECT invoice_no, {", ".join(
      f"arg_max_null({v}, change_seq) FILTER (WHERE {w}) AS {c}, count(*) FILTER (WHERE {w}) AS n_{c}"
      for c, (v, w) in _EFFECTS.items())}
  FROM ch GROUP BY invoice_no
),
old AS (SELECT DISTINCT ON (id) * REPLACE (trim(invoice_no, ' ') AS invoice_no) FROM requester_lines),
new AS (
  SELECT old.* REPLACE ({", ".join(f"CASE WHEN f.n_{c} > 0 THEN f.{c} ELSE old.{c} END AS {c}" for c in _EFFECTS)})
  FROM old LEFT JOIN f USING (invoice_no)
)"""


def _queues_sql(lines: str) -> str:
    others = [c for c in REQUESTER_QUEUE_COLUMNS if c not in (*QUEUE_KEY, "invoice_date")]
    return f"""
  SELECT {", ".join(REQUESTER_QUEUE_COLUMNS)}, CAST(sum(gross_amount) AS DECIMAL(38,2)) AS total_amount,
         CAST(sum(gross_amount) + sum(igst_amount) AS DECIMAL(38,2)) AS net_amount
  FROM {lines} WHERE request_id IS NOT NULL GROUP BY {", ".join(REQUESTER_QUEUE_COLUMNS)}
  QUALIFY row_number() OVER (PARTITION BY request_id, invoice_no
    ORDER BY invoice_date DESC, {", ".join(f"{c} NULLS LAST" for c in others)}) = 1"""


DAY_END_WORK_QUEUES_SQL = f"""
WITH {_CHANGED_LINES_SQL},
t AS (SELECT max(received_at) AS as_of FROM invoice_changes),
accrued AS (
  SELECT new.* REPLACE (
    CASE WHEN adv_paid_date IS NOT NULL AND closing_date IS NULL THEN {days_sql("adv_paid_date", "t.as_of")}
         ELSE interest_days END AS interest_days,
    CASE WHEN adv_paid_date IS NOT NULL AND closing_date IS NULL
         THEN CAST(coalesce(advance_amount, 0) AS DOUBLE) * 24.0 / 36500.0 * {days_sql("adv_paid_date", "t.as_of")}
         ELSE interest_amt END AS interest_amt)
  FROM new, t
)
{_queues_sql("accrued")}
ORDER BY request_id, request_date DESC NULLS LAST, invoice_no
"""

WORK_QUEUE_CHANGES_SQL = f"""
WITH {_CHANGED_LINES_SQL},
before AS ({_queues_sql("old")}), after AS ({_queues_sql("new")}),
gone AS (SELECT * FROM before EXCEPT SELECT * FROM after), come AS (SELECT * FROM after EXCEPT SELECT * FROM before)
SELECT CASE WHEN (request_id, invoice_no) IN (SELECT (request_id, invoice_no) FROM gone) THEN 'updated' ELSE 'added' END, *
FROM come
UNION ALL
SELECT 'removed', * FROM gone WHERE (request_id, invoice_no) NOT IN (SELECT (request_id, invoice_no) FROM come)
"""
