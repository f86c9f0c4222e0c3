"""Histories of changes against going through them one by one, on invented changes cut into short runs."""

from __future__ import annotations

import random

from conftest import sf_dir
from pyspark.sql import functions as F
from rows import table, ts

from invoflow.operators.carry import with_last_before
from invoflow.plans import history


def test_last_value_before_and_first_after(spark):
    rng = random.Random(3)
    rows = [(rng.choice("ab"), n, rng.choice([None, n])) for n in range(200)]
    df = spark.createDataFrame(rows, "k string, n long, v long").repartition(5)
    df = with_last_before(df, ["k"], F.floor(F.col("n") / 7), ["n"], F.col("v"), "before")
    df = with_last_before(df, ["k"], F.floor(F.col("n") / 7), ["n"], F.col("v"), "after", backwards=True)
    for k, n, _, before, after in df.collect():
        values = [v for key, _, v in rows if key == k and v is not None]
        assert before == max([v for v in values if v < n], default=None)
        assert after == min([v for v in values if v > n], default=None)


def test_status_history_equals_a_replay(spark, monkeypatch):
    monkeypatch.setattr(history, "SEQUENCE_RUN", 6)
    rng = random.Random(11)
    state = {"A": 0, "B": None, "C": 1}
    lines = [{"id": i, "invoice_no": f"{n} ", "request_id": c} for i, (n, c) in enumerate(state.items())]
    lines.append({"id": 9, "invoice_no": "A", "request_id": 4})
    funder = [{"id": i, "requester_invoice_no": n} for i, n in enumerate("AB")]
    rows = [{"change_seq": s, "kind": rng.choice(["terms", "status", "payment", "outlet_payment"]), "received_at": ts("2024-05-01 00:00:00"),
             "invoice_no": rng.choice(["A", " B", "C", "A", "Z", None]), "request_id": rng.choice([None, 1, 2])} for s in range(150)]
    want = []
    for row in rows:
        number = (row["invoice_no"] or "").strip(" ")
        refused = row["kind"] == "outlet_payment" or (row["kind"] == "status" and number == "C")
        if number in state and not refused and not (row["kind"] == "terms" and row["request_id"] is None):
            if state[number] != row["request_id"]:
                want.append((row["change_seq"], number, row["kind"], state[number], row["request_id"]))
            state[number] = row["request_id"]
    got = history.invoice_status_history(
        table(spark, "requester_lines", lines), table(spark, "funder_lines", funder), table(spark, "invoice_changes", rows + rows[:20]))
    assert sorted(tuple(r)[:5] for r in got.collect()) == want


def test_moves_of_a_period_are_close_to_exact_counts(spark):
    moves = history.invoice_status_history_job(spark, sf_dir()).withColumn("month", F.trunc("changed_at", "month")).collect()
    exact = {}
    months = sorted({r["month"] for r in moves})
    for i, first in enumerate(months):
        for last in months[i:]:
            for r in moves:
                if first <= r["month"] <= last:
                    exact.setdefault((first, last, r["previous_request_id"], r["request_id"]), set()).add(r["invoice_no"])
    got = {tuple(r)[:4]: r["invoice_estimate"] for r in history.status_moves_job(spark, sf_dir()).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - len(v)) <= max(1, 0.1 * len(v)) for k, v in exact.items())
