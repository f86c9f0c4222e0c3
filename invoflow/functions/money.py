"""Money aggregates. Three null rules are used side by side, so each has its own name.

* ``sum_present``: sum of the non-null values, null when there are none.
* ``sum_where_both``: sum of ``a + b`` over rows where both sides are present.
* ``sum_nulls_as_zero``: every null counts as 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from invoflow.schemas import TOTAL


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sum_present(c: str | Column) -> Column:
    """Sum of the non-null values; null when no value is present."""
    return F.sum(_col(c))


def sum_where_both(a: str | Column, b: str | Column) -> Column:
    """Sum of ``a + b`` over rows where both are non-null; a row with a null side is skipped."""
    return F.sum(_col(a) + _col(b))


def sum_nulls_as_zero(c: str | Column) -> Column:
    """Sum where a null counts as 0."""
    return F.sum(F.coalesce(_col(c), F.lit(0)))


def as_total(c: Column) -> Column:
    """Cast a money sum to the reporting type decimal(38,2)."""
    return c.cast(TOTAL)


def rounded_rate(amount: str | Column, quantity: str | Column, scale: int = 2) -> Column:
    """``amount / quantity`` rounded half away from zero; the caller guards a zero quantity."""
    return F.round(_col(amount) / _col(quantity), scale)
