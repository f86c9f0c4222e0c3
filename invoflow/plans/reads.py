"""Read/unread marks applied to notifications and to invoice lines of both sides.

Marks are folded per target (the highest ``mark_seq`` wins, a null flag included) and joined to
the table; marks that match nothing are returned as rejected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from invoflow.functions.text import trimmed
from invoflow.operators.changes import apply_folded, fold_writes, replace
from invoflow.operators.latest import distinct_lines
from invoflow.plans.current import CurrentLake, publish_current
from invoflow.sources.tables import read_table

NOTIFICATION_TARGETS = {"requester_notification": "requester", "funder_notification": "funder"}


def _notification_marks(read_marks: DataFrame) -> DataFrame:
    audience = F.lit(None).cast("string")
    for target, side in NOTIFICATION_TARGETS.items():
        audience = F.when(F.col("target") == target, F.lit(side)).otherwise(audience)
    return read_marks.where(F.col("target").isin(*NOTIFICATION_TARGETS)).withColumn("audience", audience)


def mark_notifications_read(notifications: DataFrame, read_marks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(notifications with marks applied, rejected marks). A mark names a notification id as text."""
    notes = notifications.distinct()
    marks = _notification_marks(read_marks)
    keys = notes.select(F.col("notification_id").cast("string").alias("target_key"), "audience")
    applying = marks.join(keys, ["target_key", "audience"], "left_semi")
    rejected = marks.join(keys, ["target_key", "audience"], "left_anti").drop("audience")
    writes = [replace("is_read"), replace("updated_at", "marked_at")]
    folded = fold_writes(applying, ["target_key", "audience"], writes, seq="mark_seq")
    table_keys = [notes["notification_id"].cast("string"), notes["audience"]]
    updated = apply_folded(notes, table_keys, folded, ["target_key", "audience"], ["is_read", "updated_at"])
    return updated, rejected


def mark_invoices_read(
    requester_lines: DataFrame, funder_lines: DataFrame, read_marks: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(requester lines, funder lines, rejected marks): is_read set on every line of a marked invoice."""
    marks = read_marks.where(F.col("target").isin("requester_invoice", "funder_invoice")).withColumn(
        "target_key", trimmed("target_key")
    )
    writes = [replace("is_read")]
    outputs = []
    rejected = []
    for target, lines, number in (
        ("requester_invoice", requester_lines, "invoice_no"),
        ("funder_invoice", funder_lines, "funder_invoice_no"),
    ):
        side_marks = marks.where(F.col("target") == target)
        keys = lines.select(trimmed(number).alias("target_key")).distinct()
        rejected.append(side_marks.join(keys, "target_key", "left_anti"))
        folded = fold_writes(side_marks, "target_key", writes, seq="mark_seq")
        distinct = distinct_lines(lines)
        outputs.append(apply_folded(distinct, trimmed(distinct[number]), folded, "target_key", ["is_read"]))
    return outputs[0], outputs[1], rejected[0].unionByName(rejected[1])


def mark_notifications_read_job(spark: SparkSession, base_dir: str) -> DataFrame:
    updated, _ = mark_notifications_read(
        read_table(spark, base_dir, "notifications"), read_table(spark, base_dir, "read_marks")
    )
    return updated.select("notification_id", "audience", "is_read", "updated_at")


def mark_invoices_read_job(spark: SparkSession, base_dir: str) -> DataFrame:
    rl, fl, _ = mark_invoices_read(
        read_table(spark, base_dir, "requester_lines").select("id", "invoice_no", "is_read"),
        read_table(spark, base_dir, "funder_lines").select("id", "funder_invoice_no", "is_read"),
        read_table(spark, base_dir, "read_marks"),
    )
    return rl.select(F.lit("requester").alias("side"), "id", "is_read").unionByName(
        fl.select(F.lit("funder").alias("side"), "id", "is_read")
    )


MARK_NOTIFICATIONS_READ_SQL = """
WITH n AS (SELECT DISTINCT ON (notification_id) * FROM notifications),
m AS (
  SELECT *, CASE target WHEN 'requester_notification' THEN 'requester' ELSE 'funder' END AS aud
  FROM read_marks WHERE target IN ('requester_notification', 'funder_notification')
),
last AS (
  SELECT target_key, aud, arg_max_null(is_read, mark_seq) AS is_read, arg_max(marked_at, mark_seq) AS marked_at
  FROM m GROUP BY target_key, aud
)
SELECT n.notification_id, n.audience,
       CASE WHEN last.aud IS NOT NULL THEN last.is_read ELSE n.is_read END AS is_read,
       CASE WHEN last.aud IS NOT NULL THEN last.marked_at ELSE n.updated_at END AS updated_at
FROM n LEFT JOIN last ON CAST(n.notification_id AS VARCHAR) = last.target_key AND n.audience = last.aud
"""

MARK_INVOICES_READ_SQL = """
WITH m AS (SELECT *, trim(target_key, ' ') AS k FROM read_marks),
lr AS (SELECT k, arg_max_null(is_read, mark_seq) AS is_read FROM m WHERE target = 'requester_invoice' GROUP BY k),
lf AS (SELECT k, arg_max_null(is_read, mark_seq) AS is_read FROM m WHERE target = 'funder_invoice' GROUP BY k)
SELECT 'requester' AS side, l.id, CASE WHEN lr.k IS NOT NULL THEN lr.is_read ELSE l.is_read END AS is_read
FROM (SELECT DISTINCT ON (id) * FROM requester_lines) l LEFT JOIN lr ON trim(l.invoice_no, ' ') = lr.k
UNION ALL
SELECT 'funder', l.id, CASE WHEN lf.k IS NOT NULL THEN lf.is_read ELSE l.is_read END
FROM (SELECT DISTINCT ON (id) * FROM funder_lines) l LEFT JOIN lf ON trim(l.funder_invoice_no, ' ') = lf.k
"""


def run_read_marks(spark: SparkSession, lake_root: str, read_marks: DataFrame, run_id: str) -> dict[str, str]:
    """Apply read marks to notifications and to both line tables; publish them with the rejected marks."""

    def marked(lake: CurrentLake) -> dict[str, DataFrame]:
        notes, rejected_notes = mark_notifications_read(lake.table("notifications"), read_marks)
        rl, fl, rejected_lines = mark_invoices_read(
            lake.table("requester_lines"), lake.table("funder_lines"), read_marks
        )
        return {
            "notifications": notes, "requester_lines": rl, "funder_lines": fl,
            "rejected_marks": rejected_notes.unionByName(rejected_lines),
        }

    return publish_current(spark, lake_root, run_id, marked)
