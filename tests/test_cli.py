"""The command line writes reports in the requested format."""

from __future__ import annotations

import glob
import json
import os

from conftest import sf_dir

from invoflow.cli import main


def test_report_as_json_rows(spark, scratch):
    out = os.path.join(scratch, "kpis")
    main(["report", "requester_kpis", "--tables", sf_dir("sf0.001"), "--out", out, "--format", "json"])
    rows = [json.loads(line) for f in glob.glob(os.path.join(out, "part-*")) for line in open(f)]
    assert len(rows) == 1 and "total_invoices" in rows[0]


def test_report_with_parameters(spark, scratch):
    out = os.path.join(scratch, "queue")
    main(["report", "requester_queue_by_code", "--tables", sf_dir("sf0.001"), "--out", out, "--param", "code=2"])
    codes = {r["request_id"] for r in spark.read.parquet(out).collect()}
    assert codes <= {2}


def test_lake_workflow_from_the_command_line(spark, scratch):
    from pyspark.sql import functions as F

    from invoflow.sources import lake
    from invoflow.sources.tables import read_table
    from invoflow.plans.current import CurrentLake

    base = sf_dir("sf0.001")
    root = os.path.join(scratch, "lake")
    main(["load", "--raw", base, "--lake", root, "--run-id", "load-1"])
    main(["interest", "--lake", root, "--as-of", "2025-07-01 00:00:00"])
    lines = lake.read_published(spark, root, "requester_lines")
    assert lines.count() == read_table(spark, base, "requester_lines").select("id").distinct().count()
    main(["stream-changes", "--lake", root, "--source", os.path.join(base, "invoice_changes.parquet*"),
          "--checkpoint", os.path.join(scratch, "ckpt")])
    streamed = CurrentLake(spark, root).table("requester_lines")
    main(["compact", "--lake", root, "--run-id", "compact-1"])
    compacted = lake.read_published(spark, root, "requester_lines")
    key = F.col("id")
    assert streamed.orderBy(key).collect() == compacted.orderBy(key).collect()
