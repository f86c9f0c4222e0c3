"""Hand-made rows at the edges of each rule: thresholds, blanks around keys, ties, copies, nulls."""

from __future__ import annotations

from decimal import Decimal

from rows import money, table, ts
from pyspark.sql import functions as F

from invoflow.functions.text import plain_number_text
from invoflow.functions.timing import accrual_days
from invoflow.plans import documents, finance, queues, rollup, search
from invoflow.plans.finance import as_of_literal


def _line(i, invoice, gross, igst="0.00", **extra):
    row = {"id": i, "invoice_no": invoice, "invoice_date": ts("2024-05-01 10:00:00"), "branch_name": "Pune Central",
           "gross_amount": None if gross is None else money(gross), "igst_amount": None if igst is None else money(igst),
           "request_id": 1}
    row.update(extra)
    return row


def test_eligibility_threshold_and_null_net(spark):
    lines = table(spark, "requester_lines", [
        _line(1, "A", "9999.99"), _line(2, "B", "10000.00"), _line(3, "C", "10000.01"), _line(4, "D", None),
        _line(5, "E", "20000.00", igst=None),
    ])
    got = {r["invoice_no"]: (r["request_id"], r["request_label"]) for r in rollup.invoice_rollup(lines).collect()}
    assert got == {"A": (6, "Not Eligible"), "B": (0, "Request"), "C": (0, "Request"), "D": (6, "Not Eligible"),
                   "E": (6, "Not Eligible")}


def test_review_queue_uses_at_most_threshold(spark):
    lines = table(spark, "requester_lines", [
        _line(1, "A", "9999.99", request_id=2), _line(2, "B", "10000.00", request_id=2),
        _line(3, "C", "10000.01", request_id=2), _line(4, "D", None, request_id=2),
    ])
    got = {r["invoice_no"]: r["computed_request_id"] for r in queues.requester_queue_review(lines).collect()}
    assert got == {"A": 6, "B": 6, "C": 2, "D": 2}


def test_blanks_merge_tabs_do_not_and_copies_count_once(spark):
    lines = table(spark, "requester_lines", [
        _line(1, " INV1", "100.00"), _line(2, "INV1 ", "200.00"), _line(2, "INV1 ", "200.00"),
        _line(3, "INV1\t", "50.00"),
    ])
    got = {r["invoice_no"]: r["total_amount"] for r in rollup.invoice_rollup(lines).collect()}
    assert got == {"INV1": Decimal("300.00"), "INV1\t": Decimal("50.00")}


def test_latest_group_and_tie_break(spark):
    lines = table(spark, "requester_lines", [
        _line(1, "X", "10.00", invoice_date=ts("2024-01-01 00:00:00")),
        _line(2, "X", "20.00", invoice_date=ts("2024-02-01 00:00:00"), branch_name="Zeta"),
        _line(3, "X", "30.00", invoice_date=ts("2024-02-01 00:00:00"), branch_name="Alpha"),
        _line(4, "X", "40.00", invoice_date=ts("2024-02-01 00:00:00"), branch_name=None),
    ])
    (row,) = rollup.invoice_rollup(lines).collect()
    assert (row["branch_name"], row["total_amount"]) == ("Alpha", Decimal("30.00"))


def test_search_numbers_groups_and_treats_wildcards_literally(spark):
    lines = table(spark, "requester_lines", [
        _line(1, "SI/100%", "10.00"), _line(2, "SI/1000", "10.00"),
        _line(3, "SI/1000", "5.00", invoice_date=ts("2024-06-01 00:00:00")),
    ])
    assert [r["invoice_no"] for r in search.requester_search(lines, "0%").collect()] == ["SI/100%"]
    assert search.requester_search(lines, " \t ").count() == 0
    rows = sorted((r["invoice_no"], r["row_num"], r["total_amount"]) for r in search.requester_search(lines, "si/1000").collect())
    assert rows == [("SI/1000", 1, Decimal("5.00")), ("SI/1000", 2, Decimal("10.00"))]


def test_interest_days_count_midnights_and_hour_marks(spark):
    cases = [
        ("2025-01-01 23:59:00", "2025-01-02 00:01:00", 1),
        ("2025-01-02 10:30:00", "2025-01-02 08:00:00", -1),
        ("2025-01-03 08:10:00", "2025-01-02 08:50:00", -1),
        ("2025-01-03 09:10:00", "2025-01-02 08:50:00", -2),
        ("2024-12-01 08:00:00", "2025-01-02 07:00:00", 32),
    ]
    df = spark.createDataFrame([(ts(p), ts(a)) for p, a, _ in cases], "p timestamp_ntz, a timestamp_ntz")
    got = [r[0] for r in df.select(accrual_days("p", F.col("a"))).collect()]
    assert got == [c[2] for c in cases]


def test_interest_is_recomputed_on_open_lines_only(spark):
    lines = table(spark, "requester_lines", [
        _line(1, "A", "1.00", advance_amount=money("36500.00"), adv_paid_date=ts("2025-01-01 10:00:00"),
              interest_amt=999.0, interest_days=99),
        _line(2, "B", "1.00", advance_amount=None, adv_paid_date=ts("2025-01-01 10:00:00")),
        _line(3, "C", "1.00", advance_amount=money("100.00"), adv_paid_date=ts("2025-01-01 10:00:00"),
              closing_date=ts("2025-01-05 00:00:00"), interest_amt=7.0, interest_days=4),
    ])
    as_of = as_of_literal("2025-01-11 09:00:00")
    accrued = {r["id"]: (r["interest_days"], r["interest_amt"]) for r in finance.accrue_interest(lines, as_of).collect()}
    assert accrued[1][0] == 10 and abs(accrued[1][1] - 240.0) < 1e-9
    assert accrued[2] == (10, 0.0)
    assert accrued[3] == (4, 7.0)
    twice = finance.accrue_interest(finance.accrue_interest(lines, as_of), as_of)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, finance.accrue_interest(lines, as_of).collect()))


def test_rates_round_half_away_from_zero(spark):
    lines = table(spark, "requester_lines", [
        _line(1, "A", "10.25", sales_quantity=2), _line(2, "A", "10.25", sales_quantity=-2),
        _line(3, "A", "10.00", sales_quantity=0), _line(4, "A", None, sales_quantity=3),
    ])
    products = {r["id"]: r["rate"] for r in documents.invoice_products(lines).collect()}
    assert products == {1: Decimal("5.13"), 2: Decimal("-5.13"), 3: Decimal("0.00"), 4: None}
    printed = {r["id"]: (r["serial"], r["per_rate"]) for r in documents.printable_lines(lines).collect()}
    assert printed == {1: (1, Decimal("5.13")), 2: (2, Decimal("0.00")), 3: (3, Decimal("0.00")), 4: (4, Decimal("0.00"))}


def test_size_pivot_exact_sizes_and_last_item_code(spark):
    lines = table(spark, "requester_lines", [
        {**_line(1, "A", "10.00"), "category": "Denim", "item_name": "Slim", "size": "M", "sales_quantity": 2,
         "item_code": "M-1", "mrp": money("5.00")},
        {**_line(5, "A", "10.00"), "category": "Denim", "item_name": "Slim", "size": "M", "sales_quantity": 1,
         "item_code": None},
        {**_line(3, "A", "10.00"), "category": "Denim", "item_name": "Slim", "size": " M", "sales_quantity": 4,
         "item_code": "BLANK-M"},
        {**_line(4, "A", "10.00"), "category": "Denim", "item_name": "Slim", "size": "xl", "sales_quantity": None,
         "item_code": "lower"},
    ])
    (row,) = documents.invoice_size_pivot(lines).collect()
    assert (row["m_qty"], row["m_item_code"], row["xl_qty"], row["xl_item_code"]) == (3, "", 0, "")
    assert (row["total_qty"], row["total_amt"], row["per_amt"]) == (7, Decimal("40.00"), Decimal("5.00"))
    assert (row["fit"], row["color"]) == ("", "")


def test_percentages_print_without_trailing_zeros(spark):
    df = spark.createDataFrame([(Decimal("50.00"),), (Decimal("12.50"),), (Decimal("0.00"),), (Decimal("100.00"),)],
                               "p decimal(5,2)")
    assert [r[0] for r in df.select(plain_number_text("p")).collect()] == ["50", "12.5", "0", "100"]


def test_hsn_net_skips_lines_with_a_null_side(spark):
    lines = table(spark, "requester_lines", [
        {**_line(1, "A", "1.00"), "hsn_code": "6203", "taxable_amount": money("100.00"), "igst_amount": money("5.00")},
        {**_line(2, "A", "1.00"), "hsn_code": "6203", "taxable_amount": money("50.00"), "igst_amount": None},
        {**_line(3, "A", "1.00"), "hsn_code": None, "taxable_amount": None, "igst_amount": None},
    ])
    got = {r["hsn_code"]: (r["tax_amt"], r["igst_amt"], r["net_amt"]) for r in documents.hsn_summary(lines).collect()}
    assert got == {"6203": (Decimal("150.00"), Decimal("5.00"), Decimal("105.00")),
                   "": (Decimal("0.00"), Decimal("0.00"), Decimal("0.00"))}


def test_ordinal_within_matches_row_number_across_buckets(spark):
    from pyspark.sql import Window

    from invoflow.operators.ranking import ordinal_within

    df = spark.range(0, 2000).select(
        (F.col("id") * 37 % 2003).alias("id"), F.when(F.col("id") % 3 == 0, "hot").otherwise(
            (F.col("id") % 17).cast("string")).alias("k"))
    got = ordinal_within(df, "k", "id", "pos", bucket_width=64)
    expected = df.withColumn("pos", F.row_number().over(Window.partitionBy("k").orderBy("id")))
    assert sorted(map(tuple, got.select("k", "id", "pos").collect())) == sorted(
        map(tuple, expected.select("k", "id", "pos").collect()))


def test_documents_can_be_restricted_to_listed_invoices(spark):
    lines = table(spark, "requester_lines", [_line(1, " A", "1.00"), _line(2, "B", "2.00"), _line(3, "C", "3.00")])
    keys = spark.createDataFrame([("A ",), ("C",), ("C",), ("Z",)], "invoice_no string")
    got = documents.only_invoices(documents.printable_totals(lines), keys)
    assert sorted(r["invoice_no"] for r in got.collect()) == ["A", "C"]


def test_restricting_lines_first_equals_filtering_the_result(spark):
    from conftest import assert_same_rows, sf_dir, spark_rows

    from invoflow.operators.keys import restrict_to_invoices
    from invoflow.sources.tables import read_table

    lines = read_table(spark, sf_dir(), "requester_lines")
    keys = lines.select("invoice_no").distinct().orderBy("invoice_no").limit(40)
    restricted = rollup.invoice_rollup(restrict_to_invoices(lines, keys))
    full = documents.only_invoices(rollup.invoice_rollup(lines), keys)
    assert restricted.count() > 0
    assert_same_rows(spark_rows(restricted), spark_rows(full))
