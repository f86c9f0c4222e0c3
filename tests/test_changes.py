"""Change sets on hand-made rows, and the account replay against a sequential brute force."""

from __future__ import annotations

import random
from decimal import Decimal

from rows import money, table, ts
from pyspark.sql import functions as F

from invoflow.plans import accounts, changes, reads
from invoflow.schemas import ACCOUNT_FIELDS


def _lines(spark):
    return table(spark, "requester_lines", [
        {"id": 1, "invoice_no": " A1", "invoice_date": ts("2024-01-01 00:00:00"), "request_id": 0,
         "advance_percentage": money("70.00"), "comment": "old", "payment_status_id": 0},
        {"id": 2, "invoice_no": "A1", "invoice_date": ts("2024-01-01 00:00:00"), "request_id": 0,
         "advance_percentage": money("80.00"), "comment": "old", "payment_status_id": 0},
        {"id": 3, "invoice_no": "B2", "invoice_date": ts("2024-01-01 00:00:00"), "request_id": 0},
    ])


def _funder(spark):
    return table(spark, "funder_lines", [
        {"id": 10, "requester_invoice_no": "A1 ", "funder_invoice_no": "F1", "invoice_date": ts("2024-01-01 00:00:00"),
         "rerequest_percentage": 5.0, "funder_status_id": 1},
    ])


def _change(seq, kind, invoice, received="2024-03-01 00:00:00", **fields):
    return {"change_seq": seq, "kind": kind, "invoice_no": invoice, "received_at": ts(received), **fields}


def test_terms_patch_last_non_null_and_stamp_request_date(spark):
    ch = table(spark, "invoice_changes", [
        _change(1, "terms", "A1", request_id=1, advance_percentage=money("50.00")),
        _change(2, "terms", "A1 ", request_id=None, advance_amount=money("10.00")),
        _change(3, "terms", "A1", received="2024-02-01 00:00:00", advance_percentage=None),
        _change(3, "terms", "A1", received="2024-02-01 00:00:00", advance_percentage=None),
        _change(4, "terms", "ZZ", request_id=1),
    ])
    got = {r["id"]: r for r in changes.apply_terms(_lines(spark), ch).collect()}
    assert (got[1]["request_id"], got[1]["advance_percentage"], got[1]["advance_amount"]) == (1, Decimal("50.00"), Decimal("10.00"))
    assert got[1]["request_date"] == ts("2024-02-01 00:00:00")
    assert got[1]["invoice_no"] == " A1"
    assert (got[3]["request_id"], got[3]["request_date"]) == (0, None)


def test_status_replaces_with_nulls_gates_on_both_sides_and_closes(spark):
    ch = table(spark, "invoice_changes", [
        _change(1, "status", "A1", request_id=9, funder_request_id=1, comment="ok", rerequest_percentage=0.0),
        _change(2, "status", "A1", received="2024-04-01 00:00:00", request_id=None, funder_status_id=None),
        _change(3, "status", "B2", request_id=4),
    ])
    rl = {r["id"]: r for r in changes.apply_status_requester(_lines(spark), _funder(spark), ch).collect()}
    assert rl[1]["request_id"] is None and rl[1]["comment"] == "ok"
    assert rl[1]["closing_date"] == ts("2024-03-01 00:00:00") and rl[1]["request_date"] == ts("2024-04-01 00:00:00")
    assert rl[3]["request_id"] == 0
    (fl,) = changes.apply_status_funder(_lines(spark), _funder(spark), ch).collect()
    assert fl["rerequest_percentage"] == 5.0 and fl["funder_status_id"] is None
    rejected = {r["change_seq"]: r["reason"] for r in changes.change_rejections(_lines(spark), _funder(spark), ch).collect()}
    assert rejected == {3: "not_in_funder"}


def test_notifications_use_the_percentage_of_their_time(spark):
    ch = table(spark, "invoice_changes", [
        _change(0, "status", "A1", funder_request_id=2),
        _change(1, "terms", "A1", request_id=1, advance_percentage=money("62.50")),
        _change(2, "terms", "A1", request_id=1),
        _change(3, "status", "A1", funder_request_id=2),
        _change(4, "payment", "NOPE", funder_request_id=3, transaction_date=ts("2024-05-05 00:00:00")),
        _change(5, "terms", "NOPE", request_id=1),
    ])
    got = {r["change_seq"]: (r["audience"], r["message"], r["notification_date"])
           for r in changes.derive_notifications(_lines(spark), _funder(spark), ch).collect()}
    assert got[1][:2] == ("funder", "62.5% Advance requested for invoice A1")
    assert got[2][1] == "null% Advance requested for invoice A1"
    assert got[0][:2] == ("requester", "70% Advance for this invoice A1 is on Hold")
    assert got[3][:2] == ("requester", "62.5% Advance for this invoice A1 is on Hold")
    assert got[4] == ("requester", "0% Advance for this invoice NOPE is Rejected", ts("2024-05-05 00:00:00"))
    assert 5 not in got


def test_read_marks_need_exact_id_text_and_matching_side(spark):
    # A made-up notification and read marks.
    notes = table(spark, "notifications", [
        {"notification_id": 104, "audience": "requester", "invoice_no": "A1", "is_read": False,
         "created_at": ts("2024-01-01 00:00:00"), "notification_date": ts("2024-01-01 00:00:00"),
         "notification_type": "Advance Status Update"},
    ])
    marks = table(spark, "read_marks", [
        {"mark_seq": 1, "marked_at": ts("2024-02-01 00:00:00"), "target": "requester_notification", "target_key": "104", "is_read": True},
        {"mark_seq": 2, "marked_at": ts("2024-02-02 00:00:00"), "target": "requester_notification", "target_key": " 104", "is_read": False},
        {"mark_seq": 3, "marked_at": ts("2024-02-03 00:00:00"), "target": "funder_notification", "target_key": "104", "is_read": False},
        {"mark_seq": 4, "marked_at": ts("2024-02-04 00:00:00"), "target": "requester_notification", "target_key": None, "is_read": False},
    ])
    updated, rejected = reads.mark_notifications_read(notes, marks)
    (row,) = updated.collect()
    assert (row["is_read"], row["updated_at"]) == (True, ts("2024-02-01 00:00:00"))
    assert sorted(r["mark_seq"] for r in rejected.collect()) == [2, 3, 4]


def test_remarks_validation(spark):
    remarks = table(spark, "outlet_remarks", [
        {"remark_seq": 1, "funder_invoice_no": "F1", "item_code": "I", "comments": "  ", "image": None,
         "submitted_at": ts("2024-01-01 00:00:00")},
        {"remark_seq": 2, "funder_invoice_no": "F1", "item_code": "I", "comments": "", "submitted_at": ts("2024-01-01 00:00:00")},
        {"remark_seq": 3, "funder_invoice_no": None, "item_code": "I", "comments": "x", "submitted_at": ts("2024-01-01 00:00:00")},
    ])
    ok, bad = accounts.append_remarks(remarks)
    assert [(r["remark_seq"], r["image"]) for r in ok.collect()] == [(1, "")]
    assert sorted(r["remark_seq"] for r in bad.collect()) == [2, 3]


def _replay(initial, change_rows):
    state = {a["acc_id"]: (a["owner"], tuple(a[f] for f in ACCOUNT_FIELDS)) for a in initial}
    rejected = []
    for c in sorted(change_rows, key=lambda c: c["change_seq"]):
        cur = state.get(c["acc_id"])
        fields = tuple(c.get(f) for f in ACCOUNT_FIELDS)
        if c["op"] == "add" and cur is None:
            state[c["acc_id"]] = (c["owner"], fields)
        elif c["op"] == "edit" and cur is not None and cur[0] == c["owner"]:
            state[c["acc_id"]] = (c["owner"], fields)
        elif c["op"] == "remove" and cur is not None and cur[0] == c["owner"]:
            del state[c["acc_id"]]
        else:
            rejected.append(c["change_seq"])
    return sorted((k, o) + f for k, (o, f) in state.items()), sorted(rejected)


def test_account_replay_matches_sequential_brute_force(spark):
    rng = random.Random(7)
    owners = ["requester", "funder"]
    # Made-up bank accounts and change requests; holders and numbers are not real.
    initial = [{"acc_id": i, "owner": rng.choice(owners), "acc_holder_name": f"h{i}", "acc_no": str(i),
                "bank_name": "b", "ifsc_code": "c", "branch_name": None, "acc_type": "Savings"} for i in range(6)]
    change_rows = []
    for seq in range(1, 300):
        acc = rng.randrange(10) if seq % 7 else 3
        change_rows.append({
            "change_seq": seq, "received_at": ts("2024-01-01 00:00:00"), "op": rng.choice(["add", "edit", "remove"]),
            "acc_id": acc, "owner": rng.choice(owners), "acc_holder_name": rng.choice([None, f"n{seq}"]),
            "acc_no": f"{seq}", "bank_name": "x", "ifsc_code": "y", "branch_name": None, "acc_type": None,
        })
    got, rejected = accounts.apply_account_changes(
        table(spark, "bank_accounts", initial), table(spark, "account_changes", change_rows)
    )
    expected, expected_rejected = _replay(initial, change_rows)
    assert sorted(map(tuple, got.collect())) == expected
    assert sorted(r["change_seq"] for r in rejected.collect()) == expected_rejected


def test_patch_ignores_unsent_values_even_when_late(spark):
    ch = table(spark, "invoice_changes", [
        _change(5, "payment", "A1", received="2024-01-01 00:00:00", transaction_date=ts("2024-06-01 00:00:00"),
                closing_amt=money("5.00")),
        _change(6, "payment", "A1", received="2023-12-01 00:00:00", transaction_date=None, closing_amt=None),
    ])
    got = {r["id"]: r for r in changes.apply_inflow_to_lines(_lines(spark), ch).where(F.col("id") == 1).collect()}
    assert got[1]["adv_paid_date"] is None and got[1]["closing_amt"] == Decimal("5.00")
