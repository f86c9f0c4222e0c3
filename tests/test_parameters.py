"""Every parameter path of the searches and code-driven queues, against DuckDB statements."""

from __future__ import annotations

import pytest
from conftest import assert_same_rows, duck, sf_dir, spark_rows

from invoflow.plans import queues, registers, search
from invoflow.sources.tables import read_table


@pytest.mark.parametrize("code", [None, 0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10])
def test_requester_search_codes(spark, code):
    lines = read_table(spark, sf_dir(), "requester_lines")
    got = search.requester_search(lines, "si/24", code)
    assert_same_rows(spark_rows(got), duck(sf_dir(), search.requester_search_sql("si/24", code)))


@pytest.mark.parametrize("code", [None, 0, 1, 2, 3, 4, 5, 6, 8, 9])
def test_funder_search_codes(spark, code):
    lines = read_table(spark, sf_dir(), "funder_lines")
    got = search.funder_search(lines, "SI/23", code)
    assert_same_rows(spark_rows(got), duck(sf_dir(), search.funder_search_sql("SI/23", code)))


@pytest.mark.parametrize("code", [0, 2])
def test_requester_queue_other_codes(spark, code):
    got = queues.requester_queue_by_code_job(spark, sf_dir(), code)
    assert_same_rows(spark_rows(got), duck(sf_dir(), queues.requester_queue_by_code_sql(code)))


def test_requester_queue_rejected(spark):
    got = queues.requester_queue_matched_job(spark, sf_dir(), 4)
    assert_same_rows(spark_rows(got), duck(sf_dir(), queues.requester_queue_matched_sql(4)))


@pytest.mark.parametrize("code", [2, 3])
def test_funder_queue_other_codes(spark, code):
    got = queues.funder_queue_by_code_job(spark, sf_dir(), code)
    assert_same_rows(spark_rows(got), duck(sf_dir(), queues.funder_queue_by_code_sql(code)))


@pytest.mark.parametrize("status", [1, 2])
def test_outlet_bills_other_statuses(spark, status):
    got = registers.outlet_bills_job(spark, sf_dir(), status)
    assert_same_rows(spark_rows(got), duck(sf_dir(), registers.outlet_bills_sql(status)))
