"""Building small DataFrames of a declared table schema from a few hand-written rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from invoflow.schemas import TABLE_SCHEMAS


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """DataFrame of table ``name``; columns a row leaves out are null."""
    schema = TABLE_SCHEMAS[name]
    data = [tuple(row.get(f.name) for f in schema.fields) for row in rows]
    return spark.createDataFrame(data, schema)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def money(text: str) -> Decimal:
    return Decimal(text)
