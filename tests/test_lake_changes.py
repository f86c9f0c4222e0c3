"""Changes in a lake on a few invented rows: none is lost, repeated, or applied out of order."""

from __future__ import annotations

import os

import pytest
from rows import money, table, ts

from invoflow.cli import main
from invoflow.operators import changes, latest
from invoflow.plans import current, day_end, finance, rollup
from invoflow.plans.current import CurrentLake
from invoflow.sources import cleaning, lake
from invoflow.sources.tables import jdbc_options


def change(seq, kind="status", **fields):
    return {"change_seq": seq, "received_at": ts("2024-05-01 10:00:00"), "kind": kind, "invoice_no": "A", **fields}


@pytest.fixture()
def root(spark, scratch):
    root = os.path.join(scratch, "lake")
    load(spark, root, ["A"])
    return root


def load(spark, root, invoices):
    """Publish invented tables with one line per invoice on each side, as a cleaning load would."""
    lines = [{"id": i, "invoice_no": n, "advance_percentage": money("70"), "advance_amount": money("100"), "request_id": 1}
             for i, n in enumerate(invoices)]
    funder = [{"id": i, "requester_invoice_no": n, "funder_invoice_no": "F" + n} for i, n in enumerate(invoices)]
    empty = ("outlet_bill_lines", "inflow_transactions", "outlet_transactions")
    tables = {"requester_lines": lines, "funder_lines": funder, "notifications": [{"notification_id": 5}]} | {n: [] for n in empty}
    outputs = {name: table(spark, name, rows) for name, rows in tables.items()}
    none = spark.createDataFrame([], "file string")
    base = spark.createDataFrame([(5,)], "notification_id_base bigint")
    lake.publish(spark, root, "load", outputs | {n + lake.APPLIED: none for n in tables} | {lake.NOTIFICATION_ID_BASE: base})


def codes(spark, root):
    return {r["invoice_no"]: r["request_id"] for r in CurrentLake(spark, root).table("requester_lines").collect()}


def test_a_change_logged_while_tables_are_rewritten_stays(spark, root):
    current.log_changes(root, table(spark, "invoice_changes", [change(1, request_id=2)]))
    reading = CurrentLake(spark, root)
    current.log_changes(root, table(spark, "invoice_changes", [change(2, request_id=3)]))
    reading.publish("compact", {"requester_lines": reading.table("requester_lines")})
    assert lake.read_published(spark, root, "requester_lines").first()["request_id"] == 2
    assert codes(spark, root) == {"A": 3}


def test_batches_and_stream_keep_sequence_order(spark, root):
    current.log_changes(root, table(spark, "invoice_changes", [change(1, request_id=1)]))
    current.run_change_batch(spark, root, table(spark, "invoice_changes", [change(5, request_id=2)]), "batch")
    assert codes(spark, root) == {"A": 2}
    # Late and repeated deliveries after the tables were rewritten change nothing.
    current.log_changes(root, table(spark, "invoice_changes", [change(1, request_id=1), change(3, request_id=4)]))
    assert codes(spark, root) == {"A": 2}
    current.run_compaction(spark, root, "compact")
    assert codes(spark, root) == {"A": 2}


@pytest.mark.parametrize("few, join", [(0, "ShuffledHashJoin"), (10, "BroadcastHashJoin")])
def test_lines_are_not_sorted_to_apply_changes(spark, root, monkeypatch, few, join):
    monkeypatch.setattr(changes, "FEW_KEYS", few)
    load(spark, root, ["A", "B"])
    current.log_changes(root, table(spark, "invoice_changes", [change(1, request_id=2), change(2, request_id=3)]))
    automatic = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        lines = CurrentLake(spark, root).table("requester_lines")
        plan = lines._jdf.queryExecution().executedPlan().toString()
        assert join in plan and "SortMergeJoin" not in plan
        assert {r["invoice_no"]: r["request_id"] for r in lines.collect()} == {"A": 3, "B": 1}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", automatic)


def test_invoices_loaded_later_accept_changes(spark, root):
    current.log_changes(root, table(spark, "invoice_changes", [change(1, request_id=3)]))
    load(spark, root, ["A", "B"])
    current.log_changes(root, table(spark, "invoice_changes", [change(2, request_id=4, invoice_no=" B ")]))
    assert codes(spark, root) == {"A": 3, "B": 4}
    assert CurrentLake(spark, root).rejected_changes().count() == 0


def test_interest_includes_payments_since_the_last_run(spark, root):
    as_of = "2024-06-01 00:00:00"
    finance.run_interest_accrual(spark, root, as_of)
    assert lake.read_published(spark, root, "requester_lines").first()["interest_amt"] is None
    paid = table(spark, "invoice_changes", [change(1, "payment", transaction_date=ts("2024-05-02 00:00:00"))])
    current.log_changes(root, paid)
    for _ in range(2):
        finance.run_interest_accrual(spark, root, as_of)
        line = lake.read_published(spark, root, "requester_lines").first()
        assert line["interest_days"] == 30 and line["interest_amt"] == pytest.approx(100 * 0.24 / 365 * 30)


@pytest.mark.parametrize("batches", [[[1, 2, 3]], [[1], [2, 3]], [[1], [2], [3]]])
def test_messages_show_the_percentage_of_the_time(spark, root, batches):
    all_changes = {
        1: change(1, funder_request_id=2),
        2: change(2, "terms", request_id=1, advance_percentage=money("50")),
        3: change(3, funder_request_id=1),
    }
    for i, batch in enumerate(batches):
        rows = table(spark, "invoice_changes", [all_changes[s] for s in batch])
        if i % 2:
            current.log_changes(root, rows)
        else:
            current.run_change_batch(spark, root, rows, f"batch-{i}")
    notes = CurrentLake(spark, root).table("notifications").where("notification_id > 5").orderBy("notification_id")
    assert [(r["notification_id"], r["message"]) for r in notes.collect()] == [
        (6, "70% Advance for this invoice A is on Hold"),
        (7, "50% Advance requested for invoice A"),
        (8, "50% Advance for this invoice A is Approved"),
    ]


def test_changes_without_an_invoice_are_set_aside(spark, root):
    rows = [change(1, "payment", invoice_no=None, funder_request_id=1), change(2, "payment", invoice_no=" ", funder_request_id=1)]
    current.run_change_batch(spark, root, table(spark, "invoice_changes", rows), "batch")
    assert lake.read_published(spark, root, "notifications").count() == 1
    assert spark.read.parquet(f"{root}/change_quarantine").count() == 2


def test_reports_see_logged_changes_and_chosen_invoices(spark, root, scratch):
    load(spark, root, ["A", "B"])
    current.log_changes(root, table(spark, "invoice_changes", [change(1, request_id=3), change(2, request_id=3, invoice_no="B")]))
    out = os.path.join(scratch, "queue")
    main(["report", "requester_queue_by_code", "--lake", root, "--param", "code=3", "--out", out])
    assert {r["invoice_no"] for r in spark.read.parquet(out).collect()} == {"A", "B"}
    main(["report", "requester_queue_by_code", "--lake", root, "--param", "code=3", "--keys", "B", "--out", out])
    assert {r["invoice_no"] for r in spark.read.parquet(out).collect()} == {"B"}


def test_rewriting_unique_tables_shuffles_no_whole_lines(spark, root):
    current.log_changes(root, table(spark, "invoice_changes", [change(1, request_id=3)]))
    plan = CurrentLake(spark, root).table("requester_lines")._jdf.queryExecution().optimizedPlan().toString()
    for line in plan.splitlines():
        assert "Aggregate" not in line or "party_address" not in line


def test_first_rewriting_shuffles_whole_lines_once(spark, root):
    lines = table(spark, "requester_lines", [{"id": i, "invoice_no": "A", "request_id": 1} for i in (1, 2, 2)])
    lake.publish(spark, root, "anew", {"requester_lines": lines})
    current.log_changes(root, table(spark, "invoice_changes", [change(1, request_id=3)]))
    changed = CurrentLake(spark, root).table("requester_lines")
    assert sorted((r["id"], r["request_id"]) for r in changed.collect()) == [(1, 3), (2, 3)]
    plan = changed._jdf.queryExecution().optimizedPlan().toString().split("\n")
    compared = [i for i, line in enumerate(plan) if "Aggregate [" in line and "party_address" in line]
    assert compared and all("Join LeftSemi" in plan[i + 1] for i in compared)


@pytest.mark.parametrize("few", [0, 1_000_000])
def test_copies_go_whatever_their_number(spark, monkeypatch, few):
    monkeypatch.setattr(latest, "FEW_IDS", few)
    rows = [(1, "a"), (1, "a"), (2, "b"), (3, "c"), (3, "c"), (3, "c"), (None, "d"), (None, "d"), (None, "e")]
    lines = spark.createDataFrame(rows, "id long, text string")
    assert sorted(map(str, latest.without_copies(lines).collect())) == sorted(map(str, lines.distinct().collect()))


def test_marks_survive_late_changes_and_yield_to_new_ones(spark, root):
    current.run_change_batch(spark, root, table(spark, "invoice_changes", [change(5, request_id=2)]), "batch")
    rollup.run_ineligible_marking(spark, root, "mark")
    assert codes(spark, root) == {"A": 6}
    current.log_changes(root, table(spark, "invoice_changes", [change(3), change(4, "payment", request_id=9)]))
    assert codes(spark, root) == {"A": 6}
    current.run_compaction(spark, root, "compact")
    assert codes(spark, root) == {"A": 6}
    current.log_changes(root, table(spark, "invoice_changes", [change(7, request_id=1)]))
    assert codes(spark, root) == {"A": 1}


def test_changes_count_after_a_new_snapshot(spark, root, scratch):
    current.run_change_batch(spark, root, table(spark, "invoice_changes", [change(1, request_id=3)]), "batch")
    source = os.path.join(scratch, "source")
    for name in cleaning.SNAPSHOT_TABLES:
        rows = {"requester_lines": [{"id": 0, "invoice_no": "A", "request_id": 1}],
                "funder_lines": [{"id": 0, "requester_invoice_no": "A"}]}.get(name, [])
        table(spark, name, rows).write.parquet(f"{source}/{name}.parquet")
    cleaning.run_source_snapshot(spark, root, "snapshot", source_dir=source)
    assert codes(spark, root) == {"A": 3}
    current.run_compaction(spark, root, "compact")
    assert codes(spark, root) == {"A": 3}


def test_a_run_computes_again_when_another_publishes_first(spark, root):
    paid = [change(1, "payment", transaction_date=ts("2024-05-02 00:00:00"))]
    current.run_change_batch(spark, root, table(spark, "invoice_changes", paid), "batch")
    started = []

    def compute(lake_now):
        lines = lake_now.table("requester_lines")
        if not started:
            started.append(finance.run_interest_accrual(spark, root, "2024-06-01 00:00:00"))
        return {"requester_lines": lines}

    current.publish_current(spark, root, "slow", compute)
    assert lake.read_published(spark, root, "requester_lines").first()["interest_days"] == 30


def test_published_changes_are_not_read_again(spark, root):
    current.run_change_batch(spark, root, table(spark, "invoice_changes", [change(1, request_id=3)]), "batch")
    assert CurrentLake(spark, root).pending("requester_lines").count() == 0
    current.log_changes(root, table(spark, "invoice_changes", [change(2, request_id=4)]))
    assert [r["change_seq"] for r in CurrentLake(spark, root).pending("requester_lines").collect()] == [2]


def test_a_day_end_report_stays_with_its_version(spark, root):
    changes = [change(1, "payment", request_id=2, transaction_date=ts("2024-05-02 00:00:00"))]
    paths = day_end.run_day_end(spark, root, "2024-06-01 00:00:00", "day-1", table(spark, "invoice_changes", changes))
    report = day_end.day_end_work_queues(spark, paths)
    assert [(r["request_id"], r["interest_days"]) for r in report.collect()] == [(2, 30)]
    day_end.run_day_end(spark, root, "2024-06-02 00:00:00", "day-2", table(spark, "invoice_changes", [change(2, request_id=3)]))
    assert [(r["request_id"], r["interest_days"]) for r in report.collect()] == [(2, 30)]
    assert {"requester_lines", "funder_lines", "notifications", "rejected_changes"} <= set(paths)


def test_refreshed_queues_equal_new_ones(spark, root):
    load(spark, root, ["A", "B", "C"])
    for i, rows in enumerate([[change(1, request_id=2)], [change(2, request_id=3), change(3, invoice_no="B")], []]):
        current.log_changes(root, table(spark, "invoice_changes", rows))
        day_end.run_queue_refresh(spark, root, f"refresh-{i}")
        stored = lake.read_published(spark, root, day_end.QUEUE_TABLE)
        anew = day_end.requester_work_queues(lake.read_published(spark, root, "requester_lines"))
        assert sorted(map(str, stored.collect())) == sorted(map(str, anew.collect()))
    changed = lake.read_published(spark, root, day_end.QUEUE_CHANGES)
    assert changed.count() == 0 and stored.count() == 2


def test_database_tables_are_read_in_slices():
    options = jdbc_options("jdbc:x", "requester_lines", {"user": "u"}, (1, 900), 8)
    assert options["partitionColumn"] == "id" and options["numPartitions"] == "8"
    assert (options["lowerBound"], options["upperBound"]) == ("1", "901")
    assert "partitionColumn" not in jdbc_options("jdbc:x", "inflow_transactions", {})
