"""Plan shape: filters reach the scan, scans read only needed columns, no Python in the hot path,
and the latest-group step runs as a group limit before the shuffle."""

from __future__ import annotations

import pytest

from conftest import sf_dir
from invoflow.plans import changes, dashboards, documents, queues, rollup


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_queue_filter_is_pushed_and_columns_pruned(spark):
    text = _formatted(queues.requester_queue_closed_job(spark, sf_dir()))
    assert "PushedFilters: [IsNotNull(request_id), EqualTo(request_id,9)]" in text
    assert "party_address" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_latest_group_uses_partial_group_limit(spark):
    text = _formatted(rollup.invoice_rollup_job(spark, sf_dir()))
    assert "WindowGroupLimit" in text and "Partial" in text


@pytest.mark.parametrize("job", [
    rollup.invoice_rollup_job, queues.funder_queue_by_code_job, documents.invoice_size_pivot_job,
    dashboards.requester_kpis_job, changes.apply_status_requester_job, changes.derive_notifications_job,
])
def test_no_python_evaluation(spark, job):
    text = _formatted(job(spark, sf_dir()))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in text


def test_kpis_scan_lines_once(spark):
    tree = _formatted(dashboards.requester_kpis_job(spark, sf_dir())).split("\n\n")[0]
    assert tree.count("Scan parquet") == 1
