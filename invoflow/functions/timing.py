"""Day and hour counting by calendar marks crossed, and the simple interest formula."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from invoflow.schemas import ANNUAL_INTEREST_PERCENT, DAYS_PER_YEAR


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def midnights_crossed(start: str | Column, end: str | Column) -> Column:
    """Calendar days from the date of ``start`` to the date of ``end`` (negative when start is later)."""
    return F.datediff(F.to_date(_col(end)), F.to_date(_col(start)))


def hour_marks_crossed(start: str | Column, end: str | Column) -> Column:
    """Hours from ``start`` to ``end`` with both truncated to the hour; no time zone is involved."""
    days = midnights_crossed(start, end)
    return days * 24 + F.hour(_col(end)) - F.hour(_col(start))


def accrual_days(paid_at: str | Column, as_of: Column) -> Column:
    """Interest days: floor(d + (h % 24) / 24), d days and h hour marks from payment to ``as_of``.

    For a payment at or before ``as_of`` this is the number of midnights crossed; for a payment
    after it, one less unless the hour marks crossed are a whole number of days.
    """
    d = midnights_crossed(paid_at, as_of)
    h = hour_marks_crossed(paid_at, as_of)
    return F.floor(d + (h % 24) / F.lit(24.0)).cast("int")


def simple_interest(advance: str | Column, days: Column) -> Column:
    """Interest in double: advance (null as 0) * 24 / 36500 * days, unrounded."""
    principal = F.coalesce(_col(advance), F.lit(0)).cast("double")
    return principal * F.lit(ANNUAL_INTEREST_PERCENT) / F.lit(100 * DAYS_PER_YEAR) * days
