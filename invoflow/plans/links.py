"""Funder invoices whose seller number is unknown, linked to the seller's invoices by what was sold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from invoflow.functions.text import trimmed
from invoflow.operators.overlap import similar_sets
from invoflow.plans.changes import invoice_keys
from invoflow.session import checkpoint_dir
from invoflow.sources.tables import read_table

# Share of all items of two invoices that both must have.
SAME_SALE = 0.8


def _unmatched(lines: DataFrame, number: str, other_keys: DataFrame) -> DataFrame:
    """Distinct items (code and taxable amount) of the invoices that the other side doesn't know."""
    items = lines.select(trimmed(number).alias("key"), "item_code", "taxable_amount").dropna()
    return items.join(other_keys, "key", "left_anti").select("key", F.struct("item_code", "taxable_amount").alias("element")).distinct()


def orphan_invoice_links(requester_lines: DataFrame, funder_lines: DataFrame, similarity: float = SAME_SALE) -> DataFrame:
    """Every likely seller's invoice for each funder invoice with an unknown seller number.

    Only invoices that the funder doesn't have yet come into question. Lines without an item code or amount
    say nothing about what was sold; numbers, dates and parties play no part.
    """
    orphans = _unmatched(funder_lines, "requester_invoice_no", invoice_keys(requester_lines, "invoice_no"))
    free = _unmatched(requester_lines, "invoice_no", invoice_keys(funder_lines, "requester_invoice_no"))
    checkpoint_dir(requester_lines.sparkSession)
    items = orphans.withColumn("orphan", F.lit(True)).unionByName(free.withColumn("orphan", F.lit(False))).checkpoint()
    # Invoices with the same items form one set, so a sale that recurs in very many invoices is compared once.
    fingerprint = F.struct(F.bit_xor(F.xxhash64("element")), F.bit_xor(F.xxhash64("element", F.lit(1))), F.count(F.lit(1)))
    invoices = items.groupBy("orphan", "key").agg(fingerprint.alias("set"), F.count(F.lit(1)).alias("size")).checkpoint()
    sides = invoices.groupBy("set").agg(F.bool_or("orphan").alias("on_left"), F.bool_or(~F.col("orphan")).alias("on_right"))
    members = items.join(invoices, ["orphan", "key"]).select("set", "size", "element").distinct().join(sides, "set").checkpoint()
    links = similar_sets(members, similarity)
    left = invoices.where("orphan").select(F.col("set").alias("left_set"), F.col("key").alias("requester_invoice_no"))
    right = invoices.where("NOT orphan").select(F.col("set").alias("right_set"), F.col("key").alias("invoice_no"))
    return links.join(left, "left_set").join(right, "right_set").select(
        "requester_invoice_no", "invoice_no", F.col("shared").alias("shared_items"), "similarity")


def orphan_invoice_links_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return orphan_invoice_links(read_table(spark, base_dir, "requester_lines"), read_table(spark, base_dir, "funder_lines"))


ORPHAN_INVOICE_LINKS_SQL = """
WITH seller AS (SELECT DISTINCT trim(invoice_no, ' ') AS k, item_code AS i, taxable_amount AS a FROM requester_lines),
funder AS (SELECT DISTINCT trim(requester_invoice_no, ' ') AS k, item_code AS i, taxable_amount AS a FROM funder_lines),
orphans AS (SELECT *, count(*) OVER (PARTITION BY k) AS n FROM funder
            WHERE k NOT IN (SELECT k FROM seller) AND i IS NOT NULL AND a IS NOT NULL),
free AS (SELECT *, count(*) OVER (PARTITION BY k) AS n FROM seller
         WHERE k NOT IN (SELECT k FROM funder) AND i IS NOT NULL AND a IS NOT NULL)
SELECT o.k, f.k, count(*), count(*) / (o.n + f.n - count(*)) AS similarity
FROM orphans o JOIN free f USING (i, a) GROUP BY o.k, f.k, o.n, f.n HAVING similarity >= 0.8
"""
