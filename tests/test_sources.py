"""Declared schemas: every table reads with them, and the JDBC column list parses back to them."""

from __future__ import annotations

import pytest
from conftest import sf_dir
from pyspark.sql.types import StructType

from invoflow.schemas import TABLE_SCHEMAS
from invoflow.sources.tables import jdbc_custom_schema, read_table


@pytest.mark.parametrize("name", sorted(TABLE_SCHEMAS))
def test_tables_read_with_declared_schema(spark, name):
    df = read_table(spark, sf_dir("sf0.001"), name)
    assert df.schema == TABLE_SCHEMAS[name]
    assert df.count() > 0


@pytest.mark.parametrize("name", sorted(TABLE_SCHEMAS))
def test_jdbc_column_list_parses_to_the_declared_schema(spark, name):
    parsed = StructType.fromDDL(jdbc_custom_schema(name))
    assert [(f.name, f.dataType) for f in parsed.fields] == [(f.name, f.dataType) for f in TABLE_SCHEMAS[name].fields]
