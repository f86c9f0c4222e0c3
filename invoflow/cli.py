"""Command line: run a report into Parquet, or run one of the writing jobs against a lake.

    python -m invoflow report invoice_rollup --tables DIR --out PATH
    python -m invoflow report requester_queue_review --lake ROOT --keys INV-1,INV-2 --out PATH
    python -m invoflow load --raw DIR --lake ROOT --run-id ID
    python -m invoflow interest --lake ROOT --as-of "2025-07-01 00:00:00"
    python -m invoflow changes --lake ROOT --changes PATH --run-id ID
    python -m invoflow stream-changes --lake ROOT --source GLOB --checkpoint PATH
    python -m invoflow log-state --lake ROOT
    python -m invoflow compact --lake ROOT --run-id ID
"""

from __future__ import annotations

import argparse
import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from invoflow.plans import (
    accounts, changes, current, dashboards, documents, exposure, finance, links, log_state, lookups, notifications, queues,
    reads, registers, rollup, search,
)
from invoflow.schemas import INVOICE_CHANGES
from invoflow.session import build_session
from invoflow.sources import cleaning
from invoflow.sources.tables import Folder, OnlyInvoices
from invoflow.streaming.changes import start_change_stream

# Reports that read a folder of tables and return a DataFrame.
REPORTS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "invoice_rollup": rollup.invoice_rollup_job,
    "funder_rollup": rollup.funder_rollup_job,
    "requester_queue_by_code": queues.requester_queue_by_code_job,
    "requester_queue_matched": queues.requester_queue_matched_job,
    "requester_queue_funder_paid": queues.requester_queue_funder_paid_job,
    "requester_queue_review": queues.requester_queue_review_job,
    "requester_queue_ineligible": queues.requester_queue_ineligible_job,
    "requester_queue_active": queues.requester_queue_active_job,
    "requester_queue_closed": queues.requester_queue_closed_job,
    "requester_queue_closed_interest": queues.requester_queue_closed_interest_job,
    "funder_queue_by_code": queues.funder_queue_by_code_job,
    "funder_queue_paid": queues.funder_queue_paid_job,
    "funder_queue_payment_due": queues.funder_queue_payment_due_job,
    "funder_queue_open": queues.funder_queue_open_job,
    "funder_queue_declined": queues.funder_queue_declined_job,
    "funder_queue_closed_interest": queues.funder_queue_closed_interest_job,
    "funder_queue_closed": queues.funder_queue_closed_job,
    "requester_search": search.requester_search_job,
    "funder_search": search.funder_search_job,
    "invoice_size_pivot": documents.invoice_size_pivot_job,
    "invoice_document_header": documents.invoice_document_header_job,
    "invoice_products": documents.invoice_products_job,
    "hsn_summary": documents.hsn_summary_job,
    "hsn_totals": documents.hsn_totals_job,
    "printable_lines": documents.printable_lines_job,
    "printable_tax_summary": documents.printable_tax_summary_job,
    "printable_totals": documents.printable_totals_job,
    "interest_accrual": finance.interest_accrual_job,
    "debit_notes": finance.debit_notes_job,
    "invoice_interest": finance.invoice_interest_job,
    "requester_kpis": dashboards.requester_kpis_job,
    "funder_counts": dashboards.funder_counts_job,
    "credit_period_stats": dashboards.credit_period_stats_job,
    "status_counts_approx": dashboards.status_counts_approx_job,
    "outlet_bills": registers.outlet_bills_job,
    "debit_note_register": registers.debit_note_register_job,
    "cross_side_reconciliation": registers.cross_side_reconciliation_job,
    "notification_feed": notifications.notification_feed_job,
    "unread_counts": notifications.unread_counts_job,
    "transaction_lookup": lookups.transaction_lookup_job,
    "outlet_transaction_lookup": lookups.outlet_transaction_lookup_job,
    "account_lookup": lookups.account_lookup_job,
    "master_invoices": lookups.master_invoice_scan_job,
    "change_rejections": changes.change_rejections_job,
    "derive_notifications": changes.derive_notifications_job,
    "party_exposure": exposure.party_exposure_job,
    "advance_aging": exposure.advance_aging_job,
    "exposure_history": exposure.exposure_history_job,
    "orphan_invoice_links": links.orphan_invoice_links_job,
    "partial_number_search": search.partial_number_search_job,
    "account_changes_preview": accounts.apply_account_changes_job,
    "read_marks_preview": reads.mark_notifications_read_job,
}


def _parse_params(items: list[str]) -> dict[str, object]:
    params: dict[str, object] = {}
    for item in items:
        name, _, value = item.partition("=")
        params[name] = int(value) if value.lstrip("-").isdigit() else value
    return params


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="invoflow")
    sub = parser.add_subparsers(dest="command", required=True)
    rep = sub.add_parser("report")
    rep.add_argument("name", choices=sorted(REPORTS))
    source = rep.add_mutually_exclusive_group(required=True)
    source.add_argument("--tables", help="folder of tables")
    source.add_argument("--lake", help="lake whose current tables the report reads, logged changes included")
    rep.add_argument("--keys", help="comma-separated invoice numbers to report on")
    rep.add_argument("--out", required=True)
    rep.add_argument("--param", action="append", default=[], help="name=value passed to the report")
    rep.add_argument("--format", choices=["parquet", "json", "csv"], default="parquet",
                     help="json writes one JSON object per row, as API consumers read them")
    load = sub.add_parser("load")
    load.add_argument("--raw", required=True)
    load.add_argument("--lake", required=True)
    load.add_argument("--run-id", required=True)
    interest = sub.add_parser("interest")
    interest.add_argument("--lake", required=True)
    interest.add_argument("--as-of", required=True)

    batch = sub.add_parser("changes")
    batch.add_argument("--lake", required=True)
    batch.add_argument("--changes", required=True)
    batch.add_argument("--run-id", required=True)
    stream = sub.add_parser("stream-changes")
    stream.add_argument("--lake", required=True)
    stream.add_argument("--source", required=True)
    stream.add_argument("--checkpoint", required=True)
    stream.add_argument("--continuous", action="store_true")
    state = sub.add_parser("log-state", help="print per table how many logged changes it doesn't hold yet")
    state.add_argument("--lake", required=True)
    compact = sub.add_parser("compact")
    compact.add_argument("--lake", required=True)
    compact.add_argument("--run-id", required=True)
    args = parser.parse_args(argv)

    spark = build_session(app_name=f"invoflow-{args.command}")
    if args.command == "report":
        tables = current.CurrentLake(spark, args.lake) if args.lake else Folder(spark, args.tables)
        if args.keys:
            tables = OnlyInvoices(tables, args.keys.split(","))
        df = REPORTS[args.name](spark, tables, **_parse_params(args.param))
        writer = df.write.mode("overwrite")
        if args.format == "csv":
            writer = writer.option("header", "true")
        writer.format(args.format).save(args.out)
    elif args.command == "load":
        print(json.dumps(cleaning.run_cleaning_loads(spark, args.raw, args.lake, args.run_id)))
    elif args.command == "interest":
        print(json.dumps(finance.run_interest_accrual(spark, args.lake, args.as_of)))
    elif args.command == "changes":
        batch_changes = spark.read.schema(INVOICE_CHANGES).parquet(args.changes)
        print(json.dumps(current.run_change_batch(spark, args.lake, batch_changes, args.run_id)))
    elif args.command == "stream-changes":
        query = start_change_stream(spark, args.source, args.lake, args.checkpoint, available_now=not args.continuous)
        query.awaitTermination()
    elif args.command == "log-state":
        for line in log_state.lake_log_state(current.CurrentLake(spark, args.lake)).toJSON().collect():
            print(line)
    elif args.command == "compact":
        print(json.dumps(current.run_compaction(spark, args.lake, args.run_id)))


if __name__ == "__main__":
    main()
