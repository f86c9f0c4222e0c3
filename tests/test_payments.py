"""Payments without a number: the assignment equals going through all pairs in order."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from conftest import assert_same_rows, sf_dir, spark_rows
from rows import money, table, ts

from invoflow.plans import payments
from invoflow.sources import lake
from invoflow.sources.tables import read_table


def one_pair_at_a_time(paid, advances):
    """Every distinct payment with its invoice; ``advances`` maps invoice numbers to (amount, time)."""
    paid = list(dict.fromkeys(paid))
    pairs = []
    for p in paid:
        for number, (amount, time) in advances.items():
            if None not in (p[1], p[4], amount) and p[4] == amount and abs(p[1] - time) <= dt.timedelta(hours=72):
                pairs.append((abs(p[1] - time), number, [(v is None, v) if v is not None else (True,) for v in p], p))
    found, used = {}, set()
    for _, number, _, p in sorted(pairs, key=lambda x: x[:3]):
        if p not in found and number not in used:
            found[p] = number
            used.add(number)
    return [(*p, found.get(p)) for p in paid]


def test_random_payments_equal_going_through_all_pairs(spark):
    rng = random.Random(5)
    start = ts("2024-05-01 00:00:00")
    # Made-up payments and advances: few amounts and whole hours give many ties and long chains.
    moment = lambda: start + dt.timedelta(hours=rng.randint(0, 300))
    advances = {f"N{i:03}": (rng.choice([None, *map(Decimal, ("10.00", "20.00", "20.00", "20.00"))]), moment()) for i in range(70)}
    paid = [(rng.choice([None, "t", "u", "v"]), rng.choice([None] + [moment()] * 9), rng.choice([None, "a"]), None,
             rng.choice([None, *map(Decimal, ("10.00", "20.00", "20.00", "30.00"))]), rng.choice([None, "r"])) for _ in range(90)]
    paid += paid[:10] + [("same", start, None, None, Decimal("20.00"), str(i)) for i in range(5)]
    advances |= {f"S{i}": (Decimal("20.00"), start) for i in range(4)}
    lines = [{"id": i, "invoice_no": f" {n}", "advance_amount": a, "adv_paid_date": t} for i, (n, (a, t)) in enumerate(advances.items())]
    rows = [dict(zip(payments.UNNUMBERED_COLUMNS, p)) for p in paid]
    got = payments.match_unnumbered_payments(table(spark, "inflow_transactions", rows), table(spark, "requester_lines", lines))
    assert_same_rows(spark_rows(got), one_pair_at_a_time(paid, advances))


def test_matching_equals_going_through_all_pairs_of_a_table(spark):
    advances = {}
    for r in read_table(spark, sf_dir("sf0.001"), "requester_lines").where("adv_paid_date IS NOT NULL").orderBy("id").collect():
        advances.setdefault(r["invoice_no"].strip(" "), (r["advance_amount"], r["adv_paid_date"]))
    paid = [tuple(r) for r in read_table(spark, sf_dir("sf0.001"), "inflow_transactions").select(*payments.UNNUMBERED_COLUMNS).collect()]
    got = spark_rows(payments.match_unnumbered_payments_job(spark, sf_dir("sf0.001")))
    assert_same_rows(got, one_pair_at_a_time(paid, advances))
    assert any(r[-1] for r in got)


def test_matched_payments_and_quarantine_are_published(spark, scratch):
    day = ts("2024-05-01 00:00:00")
    lines = [{"id": i, "invoice_no": n, "advance_amount": money("5"), "adv_paid_date": day} for i, n in enumerate("AB")]
    lake.publish(spark, scratch, "load", {
        "requester_lines": table(spark, "requester_lines", lines),
        "inflow_transactions": table(spark, "inflow_transactions", [{"invoice_no": "A ", "transaction_amt": money("5")}]),
    })
    new = [{"transaction_amt": money(a), "transaction_date": day} for a in ("5", "6")]
    payments.run_payment_matching(spark, scratch, table(spark, "inflow_transactions", new), "match")
    assert [r["invoice_no"] for r in lake.read_published(spark, scratch, "matched_payments").collect()] == ["B"]
    assert [r["transaction_amt"] for r in lake.read_published(spark, scratch, "quarantined_payments").collect()] == [money("6")]


def test_missing_partial_and_excess_payments(spark):
    day = ts("2024-05-01 00:00:00")
    lines = [
        {"id": 1, "invoice_no": "MISSING", "advance_amount": money("10"), "adv_paid_date": day},
        {"id": 2, "invoice_no": " PART", "advance_amount": money("10"), "adv_paid_date": day},
        {"id": 3, "invoice_no": "PART", "advance_amount": money("10"), "adv_paid_date": day},
        {"id": 4, "invoice_no": "PART", "advance_amount": money("5"), "adv_paid_date": day},
        {"id": 5, "invoice_no": "OPEN", "advance_amount": money("7")},
    ]
    paid = [{"invoice_no": "PART", "transaction_amt": money("4")}, {"invoice_no": "PART ", "transaction_amt": money("4")},
            {"invoice_no": "PART", "transaction_amt": money("3")}, {"invoice_no": "OTHER", "transaction_amt": None}]
    got = payments.advance_payment_reconciliation(table(spark, "requester_lines", lines), table(spark, "inflow_transactions", paid))
    assert sorted(map(tuple, got.collect())) == [
        ("MISSING", money("10"), 0, None, money("-10")), ("OTHER", None, 1, None, money("0")),
        ("PART", money("15"), 2, money("7"), money("-8")),
    ]
