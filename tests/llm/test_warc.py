"""Archives give back what was written, and unwanted payloads stay packed."""

from __future__ import annotations

import gzip
import hashlib
import os

import pytest
from pyspark.sql import functions as F

from invoflow.llm import warc


def expected(pages):
    stored = {}
    for number, _, html in pages:
        payload = (html or "").encode()
        if len(payload) >= 1000 and number is not None:
            stored[payload] = max(number, stored.get(payload, number))
    out = []
    for number, _, html in pages:
        payload = (html or "").encode()
        first = stored.get(payload, number)
        kind = "response" if first == number else "revisit"
        out.append((number, len(payload), hashlib.sha1(payload).hexdigest(), kind, None if first == number else first))
    return sorted(out, key=str)


def test_pages_come_back_with_repeats_as_revisits(spark, scratch):
    # Made-up pages: repeated, null, empty and very long ones, and addresses with odd characters.
    long, short = "<p>é\r\n\r\nWARC/1.1</p>" * 100, "x" * 999
    pages = [(i, f"http://e.x/{i}", long if i % 3 else short) for i in range(40)]
    pages += [(50, None, None), (51, "a\r\nWARC-Type: b", ""), (52, "http://é", "y" * 3_000_000), (53, "z", "x" * 1000)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("payload", F.lit(1)).repartition(5)
    warc.archive_pages(df, scratch + "/archives")
    got = warc.archived_pages(spark, "file:" + scratch + "/archives")
    assert sorted((tuple(r)[:5] for r in got.collect()), key=str) == expected(pages)
    html = warc.read_warc(spark, scratch + "/archives").where("record_id = 'urn:page:39'").first()
    assert bytes(html["payload"]).decode() == short


def test_test_pages_and_odd_ones(spark):
    for scale in ("sf0.001", "odd"):
        base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
        pages = [tuple(r) for r in spark.read.parquet(f"{base}/pages.parquet").select("page_id", "url", "html").collect()]
        assert sorted((tuple(r)[:5] for r in warc.page_archives_job(spark, base).collect()), key=str) == expected(pages)


def test_no_pages(spark, scratch):
    warc.archive_pages(spark.createDataFrame([], "page_id long, url string, html string"), scratch + "/none")
    assert warc.archived_pages(spark, scratch + "/none").count() == 0


@pytest.fixture()
def foreign(scratch):
    """Made-up archives as other tools write them: plain and packed, without length fields."""
    rows = [b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 3\r\n\r\na:b\r\n\r\n",
            b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Target-URI: <http://a/>\r\nContent-Type: application/http\r\n"
            b"Content-Length: 25\r\n\r\nHTTP/1.1 200\r\nA: b\r\n\r\nhey\r\n\r\n",
            b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Target-URI: http://b/\r\nContent-Length: 200000\r\n\r\n" + b"q" * 200_000 + b"\r\n\r\n"]
    with open(scratch + "/a.warc", "wb") as f:
        f.write(b"".join(rows))
    with open(scratch + "/b.warc.gz", "wb") as f:
        f.write(b"".join(map(gzip.compress, rows)))
    return scratch


def test_archives_of_other_tools(spark, foreign):
    rows = warc.read_warc(spark, foreign, partitionBytes=1)
    assert rows.rdd.getNumPartitions() == 2
    got = sorted((r["record_type"], r["target_uri"], r["payload_length"], len(r["payload"])) for r in rows.where("target_uri > 'a'").collect())
    assert got == [("resource", "http://b/", 200_000, 200_000)] * 2 + [("response", "http://a/", 3, 3)] * 2
    assert rows.where("record_type = 'response' OR payload_length = 3").count() == 4
    assert rows.where("NOT target_uri LIKE 'http://a%'").count() == 2
    assert rows.where("target_uri IS NULL").count() == 2
    # Filters of one query don't stay for the next, with or without pushdown.
    assert rows.count() == 6
    plain = spark.read.format("warc").load(foreign)
    assert [plain.where("record_type = 'response'").count(), plain.count()] == [2, 6]


def test_filters_reach_the_reader_and_skip_payloads(spark, foreign, monkeypatch):
    plan = warc.read_warc(spark, foreign).where("record_type = 'response' AND payload_length > 1")
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "Filter" in text and "record_type" not in text.split("Filter")[1].split("\n")[0]
    taken = []
    monkeypatch.setattr(warc.Unpacked, "take", lambda self, size: taken.append(size) or b"")
    for name in ("a.warc", "b.warc.gz"):
        assert len(list(warc.records(f"{foreign}/{name}", lambda row: row["record_type"] == "response"))) == 1
    assert taken == [3, 3]
