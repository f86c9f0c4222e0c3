"""The mixed change batch against a one-change-at-a-time replay on random small tables."""

from __future__ import annotations

import random
from decimal import Decimal

from rows import table, ts

from invoflow.plans import changes

REQUESTER_FIELDS = [
    "request_id", "request_label", "advance_amount", "funder_request_id", "funder_request_label", "advance_percentage",
    "balance_amount", "credit_period", "request_status_id", "request_status", "payment_status_id", "payment_status",
    "comment", "request_date", "closing_date", "adv_paid_date", "closing_amt",
]
TERMS_PATCH = ["request_id", "request_label", "advance_amount", "funder_request_id", "funder_request_label",
               "advance_percentage", "balance_amount", "credit_period"]
STATUS_REPLACE = ["request_id", "request_label", "funder_request_id", "funder_request_label", "request_status_id",
                  "request_status"]
STATUS_PATCH = ["payment_status_id", "payment_status", "comment"]
PAYMENT_REPLACE = ["request_id", "request_label", "funder_request_id", "funder_request_label"]
PAYMENT_PATCH = ["payment_status_id", "payment_status", "closing_date", "comment", "closing_amt"]


def _replay(lines, funder_keys, change_rows):
    """Apply changes one by one in sequence order to every line of their invoice."""
    state = {row["id"]: dict(row) for row in lines}
    requester_keys = {row["invoice_no"].strip(" ") for row in lines}
    seen = set()
    for c in sorted(change_rows, key=lambda c: c["change_seq"]):
        if c["change_seq"] in seen:
            continue
        seen.add(c["change_seq"])
        key = c["invoice_no"].strip(" ") if c["invoice_no"] is not None else None
        if key is None or key not in requester_keys:
            continue
        if c["kind"] == "status" and key not in funder_keys:
            continue
        for row in state.values():
            if row["invoice_no"].strip(" ") != key:
                continue
            if c["kind"] == "terms":
                for f in TERMS_PATCH:
                    if c.get(f) is not None:
                        row[f] = c[f]
                row["request_date"] = c["received_at"]
            elif c["kind"] == "status":
                for f in STATUS_REPLACE:
                    row[f] = c.get(f)
                for f in STATUS_PATCH:
                    if c.get(f) is not None:
                        row[f] = c[f]
                row["request_date"] = c["received_at"]
                if c.get("request_id") == 9:
                    row["closing_date"] = c["received_at"]
            elif c["kind"] == "payment":
                for f in PAYMENT_REPLACE:
                    row[f] = c.get(f)
                row["adv_paid_date"] = c.get("transaction_date")
                for f in PAYMENT_PATCH:
                    if c.get(f) is not None:
                        row[f] = c[f]
    return state


def test_mixed_batch_equals_sequential_replay(spark):
    rng = random.Random(2024)
    # Made-up invoices and change requests, with padded numbers, null fields and repeated changes.
    numbers = ["A", "B", "C", "D"]
    lines = []
    for i in range(1, 25):
        number = rng.choice(numbers)
        lines.append({
            "id": i, "invoice_no": rng.choice(["", " ", "  "]) + number + rng.choice(["", " "]),
            "invoice_date": ts("2024-01-01 00:00:00"), "request_id": rng.choice([None, 0, 1]),
            "comment": rng.choice([None, "c"]), "advance_percentage": Decimal("10.00"),
        })
    funder_keys = {"A", "B", "C"}
    funder = [{"id": 100 + i, "requester_invoice_no": k + " ", "funder_invoice_no": "F" + k,
               "invoice_date": ts("2024-01-01 00:00:00")} for i, k in enumerate(sorted(funder_keys))]
    change_rows = []
    for seq in range(1, 120):
        kind = rng.choice(["terms", "status", "payment"])
        row = {
            "change_seq": seq, "kind": kind, "received_at": ts(f"2024-0{rng.randint(1, 9)}-1{rng.randint(0, 9)} 00:00:00"),
            "invoice_no": rng.choice([None, "Z", " A", "B ", "C", "D", "A"]),
        }
        for f in ("request_id", "funder_request_id", "request_status_id", "payment_status_id", "credit_period"):
            row[f] = rng.choice([None, 1, 2, 9])
        for f in ("request_label", "funder_request_label", "request_status", "payment_status", "comment"):
            row[f] = rng.choice([None, f"{f}-{seq}"])
        for f in ("advance_amount", "balance_amount", "closing_amt"):
            row[f] = rng.choice([None, Decimal(f"{seq}.50")])
        row["advance_percentage"] = rng.choice([None, Decimal("50.00")])
        row["transaction_date"] = rng.choice([None, ts("2024-03-03 10:00:00")])
        row["closing_date"] = rng.choice([None, ts("2024-04-04 00:00:00")])
        change_rows.append(row)
        if rng.random() < 0.1:
            change_rows.append(dict(row))
    tables = {
        "requester_lines": table(spark, "requester_lines", lines),
        "funder_lines": table(spark, "funder_lines", funder),
        "inflow_transactions": table(spark, "inflow_transactions", []),
        "outlet_transactions": table(spark, "outlet_transactions", []),
        "outlet_bill_lines": table(spark, "outlet_bill_lines", []),
    }
    result = changes.change_batch_apply(tables, table(spark, "invoice_changes", change_rows))["requester_lines"]
    got = {r["id"]: {f: r[f] for f in REQUESTER_FIELDS} for r in result.collect()}
    expected = _replay(lines, funder_keys, change_rows)
    for i, row in expected.items():
        assert got[i] == {f: row.get(f) for f in REQUESTER_FIELDS}, i
