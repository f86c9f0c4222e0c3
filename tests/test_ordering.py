"""Sorted outputs keep their documented order (the DuckDB comparison ignores order)."""

from __future__ import annotations

from conftest import sf_dir
from invoflow.plans import notifications, queues, registers


def _is_sorted_desc_then_key(rows, by, key):
    def sort_key(r):
        value = r[by]
        return (value is None, -(value.timestamp()) if value is not None else 0, r[key])
    return rows == sorted(rows, key=sort_key)


def test_queue_is_newest_request_first(spark):
    rows = queues.requester_queue_active_job(spark, sf_dir()).collect()
    assert len(rows) > 10
    assert _is_sorted_desc_then_key(rows, "request_date", "invoice_no")


def test_closed_funder_queue_is_latest_closing_first(spark):
    rows = queues.funder_queue_closed_job(spark, sf_dir()).collect()
    assert _is_sorted_desc_then_key(rows, "closing_date", "funder_invoice_no")


def test_registers_are_newest_advance_first(spark):
    rows = registers.debit_note_register_job(spark, sf_dir()).collect()
    assert _is_sorted_desc_then_key(rows, "adv_paid_date", "funder_invoice_no")


def test_feed_is_newest_first(spark):
    rows = notifications.notification_feed_job(spark, sf_dir(), "funder").collect()
    keys = [(r["created_at"], r["notification_id"]) for r in rows]
    assert keys == sorted(keys, reverse=True)
