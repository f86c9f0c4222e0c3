"""Text expressions: key trimming, literal search and number printing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trimmed(column: str | Column) -> Column:
    """Strip leading and trailing U+0020 blanks only; tabs and case are kept."""
    col = F.col(column) if isinstance(column, str) else column
    return F.trim(col)


def contains_term(column: str | Column, term: str) -> Column:
    """Case-insensitive literal substring test (``%`` and ``_`` are plain characters).

    Both sides are lower-cased by Spark, so the column and the term follow the same case rules.
    """
    col = F.col(column) if isinstance(column, str) else column
    return F.lower(col).contains(F.lower(F.lit(term)))


def plain_number_text(column: str | Column) -> Column:
    """Print a decimal without trailing zeros, the way the messages show percentages (50.00 -> 50)."""
    col = F.col(column) if isinstance(column, str) else column
    text = col.cast("string")
    no_zeros = F.when(F.instr(text, ".") > 0, F.regexp_replace(text, "0+$", "")).otherwise(text)
    return F.regexp_replace(no_zeros, "\\.$", "")


def blank_if_null(column: str | Column) -> Column:
    """Null text shown as empty text."""
    col = F.col(column) if isinstance(column, str) else column
    return F.coalesce(col, F.lit(""))
