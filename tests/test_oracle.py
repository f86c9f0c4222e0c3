"""Every job with a DuckDB statement of its result, checked at sf0.01 and on the odd tables."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, data_root, duck, spark_rows
from invoflow.plans import (
    accounts, changes, current, dashboards, day_end, documents, exposure, finance, history, links, log_state, lookups,
    notifications, payments, queues, reads, registers, rollup, search,
)
from invoflow.sources import cleaning

CASES = [
    ("invoice_rollup", rollup.invoice_rollup_job, rollup.INVOICE_ROLLUP_SQL),
    ("funder_rollup", rollup.funder_rollup_job, rollup.FUNDER_ROLLUP_SQL),
    ("ineligible_marking", rollup.ineligible_marking_job, rollup.INELIGIBLE_MARKING_SQL),
    ("funder_ineligible_marking", rollup.funder_ineligible_marking_job, rollup.FUNDER_INELIGIBLE_MARKING_SQL),
    ("requester_queue_by_code", queues.requester_queue_by_code_job, queues.REQUESTER_QUEUE_BY_CODE_SQL),
    ("requester_queue_matched", queues.requester_queue_matched_job, queues.REQUESTER_QUEUE_MATCHED_SQL),
    ("requester_queue_funder_paid", queues.requester_queue_funder_paid_job, queues.REQUESTER_QUEUE_FUNDER_PAID_SQL),
    ("requester_queue_review", queues.requester_queue_review_job, queues.REQUESTER_QUEUE_REVIEW_SQL),
    ("requester_queue_ineligible", queues.requester_queue_ineligible_job, queues.REQUESTER_QUEUE_INELIGIBLE_SQL),
    ("requester_queue_active", queues.requester_queue_active_job, queues.REQUESTER_QUEUE_ACTIVE_SQL),
    ("requester_queue_closed", queues.requester_queue_closed_job, queues.REQUESTER_QUEUE_CLOSED_SQL),
    ("requester_queue_closed_interest", queues.requester_queue_closed_interest_job,
     queues.REQUESTER_QUEUE_CLOSED_INTEREST_SQL),
    ("funder_queue_by_code", queues.funder_queue_by_code_job, queues.FUNDER_QUEUE_BY_CODE_SQL),
    ("funder_queue_paid", queues.funder_queue_paid_job, queues.FUNDER_QUEUE_PAID_SQL),
    ("funder_queue_payment_due", queues.funder_queue_payment_due_job, queues.FUNDER_QUEUE_PAYMENT_DUE_SQL),
    ("funder_queue_open", queues.funder_queue_open_job, queues.FUNDER_QUEUE_OPEN_SQL),
    ("funder_queue_declined", queues.funder_queue_declined_job, queues.FUNDER_QUEUE_DECLINED_SQL),
    ("funder_queue_closed_interest", queues.funder_queue_closed_interest_job, queues.FUNDER_QUEUE_CLOSED_INTEREST_SQL),
    ("funder_queue_closed", queues.funder_queue_closed_job, queues.FUNDER_QUEUE_CLOSED_SQL),
    ("requester_search", search.requester_search_job, search.REQUESTER_SEARCH_SQL),
    ("funder_search", search.funder_search_job, search.FUNDER_SEARCH_SQL),
    ("invoice_size_pivot", documents.invoice_size_pivot_job, documents.INVOICE_SIZE_PIVOT_SQL),
    ("invoice_document_header", documents.invoice_document_header_job, documents.INVOICE_DOCUMENT_HEADER_SQL),
    ("invoice_products", documents.invoice_products_job, documents.INVOICE_PRODUCTS_SQL),
    ("hsn_summary", documents.hsn_summary_job, documents.HSN_SUMMARY_SQL),
    ("hsn_totals", documents.hsn_totals_job, documents.HSN_TOTALS_SQL),
    ("printable_lines", documents.printable_lines_job, documents.PRINTABLE_LINES_SQL),
    ("printable_tax_summary", documents.printable_tax_summary_job, documents.PRINTABLE_TAX_SUMMARY_SQL),
    ("printable_totals", documents.printable_totals_job, documents.PRINTABLE_TOTALS_SQL),
    ("interest_accrual", finance.interest_accrual_job, finance.INTEREST_ACCRUAL_SQL),
    ("inflow_then_interest", finance.inflow_then_interest_job, finance.INFLOW_THEN_INTEREST_SQL),
    ("debit_notes", finance.debit_notes_job, finance.DEBIT_NOTES_SQL),
    ("invoice_interest", finance.invoice_interest_job, finance.INVOICE_INTEREST_SQL),
    ("notification_log", current.notification_log_job, current.NOTIFICATION_LOG_SQL),
    ("funder_counts", dashboards.funder_counts_job, dashboards.FUNDER_COUNTS_SQL),
    ("credit_period_stats", dashboards.credit_period_stats_job, dashboards.CREDIT_PERIOD_STATS_SQL),
    ("outlet_bills", registers.outlet_bills_job, registers.OUTLET_BILLS_SQL),
    ("debit_note_register", registers.debit_note_register_job, registers.DEBIT_NOTE_REGISTER_SQL),
    ("cross_side_reconciliation", registers.cross_side_reconciliation_job, registers.CROSS_SIDE_RECONCILIATION_SQL),
    ("notification_feed", notifications.notification_feed_job, notifications.NOTIFICATION_FEED_SQL),
    ("unread_counts", notifications.unread_counts_job, notifications.UNREAD_COUNTS_SQL),
    ("transaction_lookup", lookups.transaction_lookup_job, lookups.TRANSACTION_LOOKUP_SQL),
    ("outlet_transaction_lookup", lookups.outlet_transaction_lookup_job, lookups.OUTLET_TRANSACTION_LOOKUP_SQL),
    ("account_lookup", lookups.account_lookup_job, lookups.ACCOUNT_LOOKUP_SQL),
    ("apply_terms", changes.apply_terms_job, changes.APPLY_TERMS_SQL),
    ("apply_status_requester", changes.apply_status_requester_job, changes.APPLY_STATUS_REQUESTER_SQL),
    ("apply_status_funder", changes.apply_status_funder_job, changes.APPLY_STATUS_FUNDER_SQL),
    ("change_rejections", changes.change_rejections_job, changes.CHANGE_REJECTIONS_SQL),
    ("apply_inflow_payment", changes.apply_inflow_payment_job, changes.APPLY_INFLOW_PAYMENT_SQL),
    ("apply_inflow_to_lines", changes.apply_inflow_to_lines_job, changes.APPLY_INFLOW_TO_LINES_SQL),
    ("apply_outlet_payment", changes.apply_outlet_payment_job, changes.APPLY_OUTLET_PAYMENT_SQL),
    ("derive_notifications", changes.derive_notifications_job, changes.DERIVE_NOTIFICATIONS_SQL),
    ("mark_notifications_read", reads.mark_notifications_read_job, reads.MARK_NOTIFICATIONS_READ_SQL),
    ("mark_invoices_read", reads.mark_invoices_read_job, reads.MARK_INVOICES_READ_SQL),
    ("append_remarks", accounts.append_remarks_job, accounts.APPEND_REMARKS_SQL),
    ("load_requester_lines", cleaning.load_requester_lines_job, cleaning.LOAD_REQUESTER_LINES_SQL),
    ("load_funder_lines", cleaning.load_funder_lines_job, cleaning.LOAD_FUNDER_LINES_SQL),
    ("load_outlet_documents", cleaning.load_outlet_documents_job, cleaning.LOAD_OUTLET_DOCUMENTS_SQL),
    ("load_payment_records", cleaning.load_payment_records_job, cleaning.LOAD_PAYMENT_RECORDS_SQL),
    ("load_invoice_changes", cleaning.load_invoice_changes_job, cleaning.LOAD_INVOICE_CHANGES_SQL),
    ("load_notifications", cleaning.load_notifications_job, cleaning.LOAD_NOTIFICATIONS_SQL),
    ("party_exposure", exposure.party_exposure_job, exposure.PARTY_EXPOSURE_SQL),
    ("advance_aging", exposure.advance_aging_job, exposure.ADVANCE_AGING_SQL),
    ("day_end_work_queues", day_end.day_end_work_queues_job, day_end.DAY_END_WORK_QUEUES_SQL),
    ("work_queue_changes", day_end.work_queue_changes_job, day_end.WORK_QUEUE_CHANGES_SQL),
    ("invoice_status_history", history.invoice_status_history_job, history.INVOICE_STATUS_HISTORY_SQL),
    ("request_turnaround", history.request_turnaround_job, history.REQUEST_TURNAROUND_SQL),
    ("interest_by_month", finance.interest_by_month_job, finance.INTEREST_BY_MONTH_SQL),
    ("advance_payment_reconciliation", payments.advance_payment_reconciliation_job,
     payments.ADVANCE_PAYMENT_RECONCILIATION_SQL),
    ("change_log_state", log_state.change_log_state_job, log_state.CHANGE_LOG_STATE_SQL),
    ("exposure_history", exposure.exposure_history_job, exposure.EXPOSURE_HISTORY_SQL),
    ("orphan_invoice_links", links.orphan_invoice_links_job, links.ORPHAN_INVOICE_LINKS_SQL),
    ("partial_number_search", search.partial_number_search_job, search.PARTIAL_NUMBER_SEARCH_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_duckdb(spark, scale, name, job, sql):
    base = f"{data_root()}/{scale}"
    assert_same_rows(spark_rows(job(spark, base)), duck(base, sql))


def test_dataframe_columns_are_stable(spark):
    base = f"{data_root()}/sf0.001"
    df = rollup.invoice_rollup_job(spark, base)
    assert [f.simpleString() for f in df.schema.fields] == [
        "invoice_no:string", "branch_name:string", "invoice_date:timestamp_ntz", "payment_status_id:int",
        "payment_status:string", "credit_period:int", "total_amount:decimal(38,2)", "net_amount:decimal(38,2)",
        "request_id:int", "request_label:string",
    ]
