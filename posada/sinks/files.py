"""File sinks. Paths are Hadoop URIs, so object stores are a matter of
configuration; writer options such as committer settings pass through."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posada.functions.text import NULL_MARKER, guard_null_marker

# CSV options that make a round trip exact: values keep their surrounding
# spaces, and null is written as \N so that it stays distinct from empty text
# (written as ""). Readers of these files pass the same null marker.
EXACT_CSV = {"escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
             "nullValue": NULL_MARKER}


def _writer(df: DataFrame, mode: str, partition_by: list[str] | None, options: dict):
    w = df.write.mode(mode).options(**options)
    if partition_by:
        w = w.partitionBy(*partition_by)
    return w


def sink_csv(df: DataFrame, path: str, header: bool = True, mode: str = "overwrite",
             partition_by: list[str] | None = None, **options) -> None:
    _writer(guard_null_marker(df), mode, partition_by, {**EXACT_CSV, **options}).option("header", header).csv(path)


def sink_json(df: DataFrame, path: str, mode: str = "overwrite",
              partition_by: list[str] | None = None, **options) -> None:
    """JSON lines."""
    _writer(df, mode, partition_by, options).json(path)


def sink_parquet(df: DataFrame, path: str, mode: str = "overwrite",
                 partition_by: list[str] | None = None, **options) -> None:
    _writer(df, mode, partition_by, options).parquet(path)


def sink_text(df: DataFrame, path: str, mode: str = "overwrite", **options) -> None:
    """One line per row of a single string column."""
    _writer(df, mode, None, options).text(path)


def sink_key_value(df: DataFrame, path: str, sep: str = "\t", mode: str = "overwrite") -> None:
    """The first two columns as raw ``key<sep>value`` text lines, tab-separated
    by default (comma for the relation-style output); nulls are written empty."""
    key, value = df.columns[:2]
    line = F.concat(F.coalesce(F.col(key).cast("string"), F.lit("")), F.lit(sep),
                    F.coalesce(F.col(value).cast("string"), F.lit("")))
    _writer(df.select(line.alias("value")), mode, None, {}).text(path)


def sink_format(df: DataFrame, fmt: str, path: str, mode: str = "overwrite", **options) -> None:
    """Any file format by name; CSV gets a header and the exact-round-trip options."""
    if fmt == "csv":
        df, options = guard_null_marker(df), {**EXACT_CSV, "header": "true", **options}
    _writer(df, mode, None, options).format(fmt).save(path)
