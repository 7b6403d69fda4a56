"""Warehouse tables over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def scan_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None,
              partition_column: str | None = None, num_partitions: int = 8,
              lower_bound: int | None = None, upper_bound: int | None = None) -> DataFrame:
    """Read a warehouse table, in parallel when a numeric key is given.

    With ``partition_column`` the table is read by ``num_partitions`` tasks,
    each scanning one key range. Missing bounds are fetched with a one-row
    min/max query that the database answers from its index.
    """
    props = dict(properties or {})
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    if lower_bound is None or upper_bound is None:
        bounds = spark.read.jdbc(
            url, f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi "
                 f"FROM {table}) bounds", properties=props).first()
        if bounds is None or bounds["lo"] is None:
            return spark.read.jdbc(url, table, properties=props)
        lower_bound, upper_bound = int(bounds["lo"]), int(bounds["hi"]) + 1
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                           upperBound=upper_bound, numPartitions=num_partitions,
                           properties=props)


