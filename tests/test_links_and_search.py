"""Similar invoices, partial numbers, exposure over time and the state of a lake's log, on small invented rows."""

from __future__ import annotations

import datetime as dt
import itertools
import json
import random

from pyspark.sql import functions as F
from rows import money, table, ts

from invoflow.cli import main
from invoflow.operators import overlap
from invoflow.operators.substrings import gram_index, store_gram_index, texts_containing
from invoflow.plans import exposure, links
from invoflow.plans.current import CurrentLake, log_changes, run_compaction
from invoflow.plans.log_state import lake_log_state
from invoflow.sources.lake import publish


def test_terms_are_found_wherever_they_lie(spark, scratch):
    rng = random.Random(5)
    letters = "aAb%_ é\t😀İ"
    texts = ["".join(rng.choices(letters, k=rng.randint(0, 9))) for _ in range(300)] + [None, "a", "a"]
    terms = ["".join(rng.choices(letters, k=rng.randint(0, 5))) for _ in range(150)] + [None, "zzz", "%"]
    store_gram_index(gram_index(spark.createDataFrame([(t,) for t in texts], "t string"), "t"), f"{scratch}/index")
    terms = spark.createDataFrame([(t,) for t in terms], "t string")
    got = texts_containing(terms, spark.read.parquet(f"{scratch}/index")).collect()
    texts = spark.createDataFrame([(t,) for t in texts], "text string").distinct()
    want = terms.select(F.lower("t").alias("term")).where("term <> ''").distinct().join(texts, F.expr("contains(lower(text), term)"))
    assert len(got) > 100
    assert sorted(map(tuple, got)) == sorted(map(tuple, want.collect()))


def test_similar_invoices_equal_a_comparison_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(overlap, "SLOTS", 3)
    rng = random.Random(8)
    # Sales of one very common item, of copied baskets, and of baskets with an item exchanged or left out.
    baskets = [{(f"I{rng.randint(0, 30)}", rng.randint(1, 3)) for _ in range(rng.randint(1, 12))} for _ in range(25)] + [{("hot", 1)}]
    content = {}
    for n in range(160):
        basket = set(rng.choice(baskets))
        if rng.random() < 0.5 and len(basket) > 1:
            basket.pop()
        if rng.random() < 0.4:
            basket.add((f"I{rng.randint(0, 30)}", 1))
        content[f"{'FR'[n % 2]}{n}"] = basket
    content |= {"Fshared": {("hot", 1)}, "F-empty": set(), "R-empty": set()}

    def lines(side: str, number: str) -> list[dict]:
        rows = [(k, i, money(f"{a}.00")) for k, b in content.items() if k[0] == side for i, a in b]
        rows += [(f"{side}-empty", None, money("1.00")), (f"{side}-empty", "hot", None)]
        rows += [("Fshared", "hot", money("1.00"))] if side == "R" else []
        return [{"id": n, number: f" {k} ", "item_code": i, "taxable_amount": a} for n, (k, i, a) in enumerate(rows + rows[:40])]

    want = {}
    del content["Fshared"]
    for (f, a), (r, b) in itertools.product(content.items(), content.items()):
        if f[0] == "F" and r[0] == "R" and a and b and len(a & b) / len(a | b) >= 0.8:
            want[f, r] = (len(a & b), len(a & b) / len(a | b))
    content["Fshared"] = {("hot", 1)}
    got = links.orphan_invoice_links(
        table(spark, "requester_lines", lines("R", "invoice_no")), table(spark, "funder_lines", lines("F", "requester_invoice_no")))
    rows = got.collect()
    assert len(rows) == len(want) > 50
    assert {tuple(r)[:2]: tuple(r)[2:] for r in rows} == want


def test_exposure_follows_payments_and_closings(spark):
    def line(n: int, number: str, buyer: str | None, amount: str | None, paid: str | None, closed: str | None = None) -> dict:
        return {"id": n, "invoice_no": number, "party_gst_no": buyer, "advance_amount": amount and money(amount),
                "adv_paid_date": paid and ts(paid), "closing_date": closed and ts(closed)}

    lines = [
        line(1, "A", "G", "999.00", None),  # Not paid, so the next line of the invoice counts.
        line(2, " A ", "G", "100.00", "2024-01-01 23:00:00", "2024-01-05 01:00:00"),
        line(3, "A", "G", "500.00", "2024-01-02 00:00:00"),
        line(4, "B", "G", "50.00", "2024-01-05 08:00:00"),
        line(5, "C", "G", "30.00", "2024-01-05 09:00:00", "2024-01-05 10:00:00"),
        line(6, "D", None, None, "2024-01-03 00:00:00"),
        line(4, "B", "G", "50.00", "2024-01-05 08:00:00"),
    ]
    got = {(r[0], r[1]): tuple(map(float, r[2:])) for r in exposure.exposure_history(table(spark, "requester_lines", lines)).collect()}
    assert got == {
        ("G", dt.date(2024, 1, 1)): (100, 0, 100, 100),
        ("G", dt.date(2024, 1, 5)): (80, 130, 50, 100),
        (None, dt.date(2024, 1, 3)): (0, 0, 0, 0),
    }


def test_log_state_of_a_lake_before_and_after_compaction(spark, scratch, capsys):
    tables = {
        "requester_lines": [{"id": 1, "invoice_no": "A"}, {"id": 2, "invoice_no": "A "}, {"id": 2, "invoice_no": "A "}, {"id": 3, "invoice_no": "B"}],
        "funder_lines": [{"id": 1, "requester_invoice_no": "A"}],
        "inflow_transactions": [{"invoice_no": "B"}, {"invoice_no": "B"}],
        "outlet_transactions": [], "outlet_bill_lines": [], "notifications": [],
    }
    publish(spark, scratch, "first", {n: table(spark, n, rows) for n, rows in tables.items()})
    changes = [
        {"change_seq": 1, "kind": "terms", "invoice_no": " A", "request_id": 1, "received_at": ts("2024-01-02 00:00:00")},
        {"change_seq": 2, "kind": "status", "invoice_no": "A", "received_at": ts("2024-01-01 00:00:00")},
        {"change_seq": 3, "kind": "status", "invoice_no": "B", "received_at": ts("2023-01-01 00:00:00")},  # Unknown to the funder.
        {"change_seq": 4, "kind": "payment", "invoice_no": "B", "received_at": ts("2024-01-03 00:00:00")},
        {"change_seq": 5, "kind": "terms", "invoice_no": "Z", "received_at": ts("2023-01-01 00:00:00")},
    ]
    log_changes(scratch, table(spark, "invoice_changes", changes + changes[:2]))
    state = {r[0]: tuple(r)[1:] for r in lake_log_state(CurrentLake(spark, scratch)).collect()}
    assert state == {
        "requester_lines": (3, 2, 3, 3, ts("2024-01-01 00:00:00")), "funder_lines": (1, 1, 1, 1, ts("2024-01-01 00:00:00")),
        "inflow_transactions": (1, 1, 2, 2, ts("2024-01-03 00:00:00")),
        "outlet_transactions": (0, 0, 0, 0, None), "outlet_bill_lines": (0, 0, 0, 0, None),
    }
    run_compaction(spark, scratch, "second")
    main(["log-state", "--lake", scratch])
    printed = [json.loads(line) for line in capsys.readouterr().out.splitlines() if line.startswith("{")]
    assert [r["pending_changes"] for r in printed] == [0] * 5
