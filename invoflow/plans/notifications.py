"""Notification feeds and unread counts of both sides."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from invoflow.sources.tables import read_table

AUDIENCES = ["requester", "funder"]
FEED_COLUMNS = ["notification_id", "invoice_no", "notification_type", "notification_date", "message", "is_read",
                "created_at"]


def notification_feed(notifications: DataFrame, audience: str) -> DataFrame:
    """Notifications of one side, newest first; re-delivered copies (same id) appear once."""
    rows = notifications.where(F.col("audience") == audience).select(*FEED_COLUMNS).distinct()
    return rows.orderBy(F.col("created_at").desc_nulls_last(), F.col("notification_id").desc())


def unread_counts(notifications: DataFrame) -> DataFrame:
    """One row per side, both always present: distinct notifications with is_read false."""
    unread = notifications.where(F.col("is_read") == F.lit(False)).select("notification_id", "audience").distinct()
    totals = unread.agg(*[F.count(F.when(F.col("audience") == a, True)).alias(a) for a in AUDIENCES])
    rows = F.array(*[F.struct(F.lit(a).alias("audience"), F.col(a).alias("unread_count")) for a in AUDIENCES])
    return totals.select(F.inline(rows))


def notification_feed_job(spark: SparkSession, base_dir: str, audience: str = "requester") -> DataFrame:
    return notification_feed(read_table(spark, base_dir, "notifications"), audience)


def unread_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return unread_counts(read_table(spark, base_dir, "notifications"))


NOTIFICATION_FEED_SQL = """
SELECT DISTINCT ON (notification_id) notification_id, invoice_no, notification_type, notification_date, message,
       is_read, created_at
FROM notifications WHERE audience = 'requester'
"""

UNREAD_COUNTS_SQL = """
WITH n AS (SELECT DISTINCT ON (notification_id) * FROM notifications)
SELECT a.audience, CAST(count(n.notification_id) AS BIGINT) AS unread_count
FROM (VALUES ('requester'), ('funder')) a(audience)
LEFT JOIN n ON n.audience = a.audience AND n.is_read = false
GROUP BY a.audience
"""
