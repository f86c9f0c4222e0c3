"""Reading the input tables with their declared schemas.

Tables live as Parquet under a base folder, one ``<name>.parquet`` file or folder per table. The
same layout is produced by the cleaning loads, so a cleaned lake can be read back the same way.
"""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from invoflow.functions.text import trimmed
from invoflow.schemas import TABLE_SCHEMAS


class Tables(Protocol):
    """Anything that gives tables by name, such as a lake read at one moment."""

    def table(self, name: str) -> DataFrame: ...


class Folder:
    """Tables under a base folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark, self.base_dir = spark, base_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)


class OnlyInvoices:
    """Tables restricted to rows of some invoices, by the seller's or the funder's number."""

    def __init__(self, tables: Tables, numbers: list[str]):
        self.tables, self.numbers = tables, [n.strip(" ") for n in numbers]

    def table(self, name: str) -> DataFrame:
        rows, wanted = self.tables.table(name), F.lit(False)
        columns = [c for c in ("invoice_no", "requester_invoice_no", "funder_invoice_no") if c in rows.columns]
        for column in columns:
            wanted = wanted | F.coalesce(trimmed(column).isin(self.numbers), F.lit(False))
        return rows.where(wanted) if columns else rows


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def table_stream_path(base_dir: str, name: str) -> str:
    """Glob a file stream can watch for table ``name``: a single Parquet file or a folder of files."""
    return table_path(base_dir, name) + "*"


def read_table(spark: SparkSession, base_dir: str | Tables, name: str) -> DataFrame:
    """Read one table with its declared schema (no inference, no schema merging).

    ``base_dir`` is a folder or an object that gives tables by name.

    Parquet keeps its own column order; selecting the declared names puts the columns in
    schema order and fails loudly when a declared column is missing.
    """
    if not isinstance(base_dir, str):
        return base_dir.table(name)
    schema = TABLE_SCHEMAS[name]
    df = spark.read.schema(schema).parquet(table_path(base_dir, name))
    return df.select(*schema.fieldNames())


def jdbc_custom_schema(name: str) -> str:
    """The declared schema of table ``name`` as the column list the JDBC reader accepts."""
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in TABLE_SCHEMAS[name].fields)


# Numeric keys by which database tables are read in slices; the others are read in one piece.
SLICE_COLUMNS = {
    "requester_lines": "id", "funder_lines": "id", "outlet_bill_lines": "id", "debit_note_lines": "id",
    "notifications": "notification_id", "bank_accounts": "acc_id",
}


def jdbc_options(
    url: str, name: str, properties: dict[str, str], bounds: tuple[int, int] | None = None, slices: int = 1
) -> dict[str, str]:
    """Reader options for one table; with ``bounds`` of its key, Spark runs ``slices`` range queries side by side."""
    options = {"url": url, "dbtable": name, "customSchema": jdbc_custom_schema(name), **properties}
    if bounds is not None and slices > 1:
        options |= {
            "partitionColumn": SLICE_COLUMNS[name], "lowerBound": str(bounds[0]), "upperBound": str(bounds[1] + 1),
            "numPartitions": str(slices),
        }
    return options


def read_jdbc_table(spark: SparkSession, url: str, name: str, properties: dict[str, str], slices: int = 32) -> DataFrame:
    """Read one table from an operational database over JDBC, in ``slices`` ranges of its numeric key.

    ``properties`` carries the driver class and credentials supplied by the caller.
    """
    bounds = None
    if name in SLICE_COLUMNS:
        key = SLICE_COLUMNS[name]
        query = f"SELECT min({key}) AS low, max({key}) AS high FROM {name}"
        found = spark.read.format("jdbc").options(url=url, query=query, **properties).load().first()
        bounds = None if found[0] is None else (int(found[0]), int(found[1]))
    options = jdbc_options(url, name, properties, bounds, slices)
    return spark.read.format("jdbc").options(**options).load().select(*TABLE_SCHEMAS[name].fieldNames())
