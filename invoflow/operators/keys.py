"""Restricting any job to a set of invoices.

Every job is a function of line DataFrames, so serving "these invoices only" is a semi join of the
input lines with the wanted numbers before the job runs: the restriction happens before any
aggregation, and adaptive execution broadcasts the key list when its measured size is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from invoflow.functions.text import trimmed


def restrict_to_invoices(lines: DataFrame, invoice_keys: DataFrame, number_col: str = "invoice_no",
                         key_col: str = "invoice_no") -> DataFrame:
    """Lines whose trimmed ``number_col`` is among the trimmed ``key_col`` values of ``invoice_keys``."""
    wanted = invoice_keys.select(trimmed(key_col).alias("_wanted")).where(F.col("_wanted").isNotNull()).distinct()
    return lines.join(wanted, trimmed(lines[number_col]) == wanted["_wanted"], "left_semi")
