"""Warehouse sinks over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame


def sink_jdbc_overwrite(df: DataFrame, url: str, table: str, properties: dict | None = None,
                        column_types: str | None = None) -> None:
    """Replace a warehouse table with the DataFrame's rows (batched inserts per task)."""
    w = df.write
    if column_types:
        w = w.option("createTableColumnTypes", column_types)
    w.jdbc(url, table, "overwrite", properties or {})


def sink_jdbc_append(df: DataFrame, url: str, table: str, properties: dict | None = None,
                     column_types: str | None = None) -> None:
    """Create the table when absent (with the given column types), then append."""
    w = df.write
    if column_types:
        w = w.option("createTableColumnTypes", column_types)
    w.jdbc(url, table, "append", properties or {})
