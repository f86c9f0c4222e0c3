"""Reports on a few invented lines, against figures worked out by hand."""

from __future__ import annotations

import pytest
from rows import money, table, ts

from invoflow.plans import dashboards, finance

PAID = ts("2024-01-01 09:00:00")


def test_requester_dashboard(spark):
    lines = [
        # Two lines of one invoice repeat its advance and interest, which count once.
        {"id": 1, "invoice_no": "A", "request_id": 2, "adv_paid_date": PAID, "advance_amount": money("70"), "interest_amt": 1.5,
         "gross_amount": money("100"), "igst_amount": money("5")},
        {"id": 2, "invoice_no": " A ", "request_id": 2, "adv_paid_date": PAID, "advance_amount": money("70"), "interest_amt": 1.5,
         "gross_amount": money("50"), "igst_amount": None},
        # A second advance on the same invoice counts as well, and so does the invoice for another code.
        {"id": 3, "invoice_no": "A", "request_id": 9, "adv_paid_date": PAID, "advance_amount": money("30"), "interest_amt": 2.0,
         "gross_amount": money("10"), "igst_amount": money("1")},
        {"id": 4, "invoice_no": "B", "request_id": 0, "advance_amount": money("999"), "gross_amount": None, "igst_amount": money("1")},
        {"id": 5, "invoice_no": "C", "request_id": 2, "adv_paid_date": PAID, "advance_amount": money("70"), "interest_amt": 1.5},
    ]
    row = dashboards.requester_kpis(table(spark, "requester_lines", [*lines, lines[0]])).first().asDict()
    assert (row["request_count"], row["requested_count"], row["advance_paid_count"]) == (1, 0, 2)
    assert (row["hold_count"], row["rejected_count"], row["not_eligible_count"], row["total_invoices"]) == (0, 0, 0, 3)
    assert (row["total_advance_amt"], row["total_net_amt"]) == (money("170.00"), money("116.00"))
    assert (row["total_interest_amt"], row["total_interest_closed"], row["total_interest_paid"]) == (5.0, 2.0, 3.0)


def test_requester_dashboard_without_lines(spark):
    row = dashboards.requester_kpis(table(spark, "requester_lines", [])).first().asDict()
    assert row["total_invoices"] == 0 and row["total_advance_amt"] is None and row["total_interest_amt"] is None


def test_funder_counts(spark):
    codes = [("A", 1), (" A", 1), ("A", 3), ("B", 0), ("C", 4), ("D", None), ("E", 1)]
    lines = [{"id": i, "requester_invoice_no": n, "funder_request_id": c} for i, (n, c) in enumerate(codes)]
    row = dashboards.funder_counts(table(spark, "funder_lines", lines)).first().asDict()
    assert row == {"zero_make_payment_count": 1, "approve_count": 2, "on_hold_count": 0, "reject_count": 1,
                   "four_make_payment_count": 1}


def test_credit_periods(spark):
    lines = [
        {"id": 1, "invoice_no": "A", "credit_period": 30, "gross_amount": money("100"), "igst_amount": money("5")},
        {"id": 2, "invoice_no": "A ", "credit_period": 30, "gross_amount": money("20"), "igst_amount": money("1")},
        {"id": 3, "invoice_no": "B", "credit_period": 60, "gross_amount": money("7"), "igst_amount": money("0")},
        {"id": 4, "invoice_no": "C", "credit_period": 31, "gross_amount": money("7"), "igst_amount": money("0")},
    ]
    row = dashboards.credit_period_stats(table(spark, "requester_lines", [*lines, lines[1]])).first().asDict()
    assert (row["count_30"], row["count_45"], row["count_60"], row["count_90"]) == (1, 0, 1, 0)
    assert (row["total_net_amount_30"], row["total_net_amount_60"], row["total_net_amount_90"]) == (
        money("126.00"), money("7.00"), money("0.00"))


def test_debit_notes(spark):
    note = {"requester_invoice_no": "A", "funder_invoice_no": "F", "debit_no": " D1", "advance_amount": money("50"),
            "interest_days": 10, "interest_amt": 2.0}
    lines = [
        note | {"id": 1, "sales_quantity": 2, "gross_amount": money("60"), "igst_amount": money("3"), "mrp": money("80")},
        note | {"id": 2, "sales_quantity": None, "gross_amount": money("40"), "cgst_amount": money("1"), "sgst_amount": money("1")},
        {"id": 3, "requester_invoice_no": "B", "gross_amount": money("5")},
    ]
    rows = {r["requester_invoice_no"]: r.asDict() for r in finance.debit_notes(table(spark, "funder_lines", [*lines, lines[0]])).collect()}
    a, b = rows["A"], rows["B"]
    assert (a["debit_no"], a["total_qty"], a["total_invoice_amt"], a["total_mrp_amt"]) == ("D1", 2, money("105.00"), money("80.00"))
    assert (a["interest_per_day_amt"], a["net_amt"]) == (pytest.approx(0.2), pytest.approx(53.0))
    assert (b["advance_amount"], b["interest_total_days"], b["interest_amt"], b["interest_per_day_amt"]) == (money("0.00"), 0, 0.0, None)


def test_interest_counts_each_invoice_once(spark):
    requester = [
        {"id": 2, "invoice_no": "A ", "adv_paid_date": PAID, "advance_amount": money("1000"), "interest_amt": 9.0},
        {"id": 3, "invoice_no": "A", "adv_paid_date": PAID, "advance_amount": money("500")},
        {"id": 1, "invoice_no": "A", "advance_amount": money("1")},
        {"id": 4, "invoice_no": "B"},
    ]
    funder = [{"id": 1, "requester_invoice_no": "A", "adv_paid_date": PAID, "closing_date": PAID, "interest_days": 3}]
    out = finance.invoice_interest(
        table(spark, "requester_lines", [*requester, requester[0]]), table(spark, "funder_lines", funder),
        finance.as_of_literal("2024-01-11 09:00:00"))
    rows = {r["source"]: tuple(r)[1:] for r in out.collect()}
    assert rows["requester"] == ("A", money("1000.00"), False, 10, pytest.approx(1000 * 0.24 / 365 * 10))
    assert rows["funder"] == ("A", money("0.00"), True, 3, None)
