"""Raw hotel tables stored as Parquet, read with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from posada.schemas import RAW


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one raw table; only the columns a plan uses reach the scan."""
    return spark.read.schema(RAW[name]).parquet(table_path(base_dir, name))
