"""File and inline sources.

Schemas are declared wherever they are known: inference costs an extra pass
over the data and can change a column's type between loads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from posada.functions.text import NULL_MARKER, unguard_null_marker


def scan_csv(spark: SparkSession, path: str, schema: str | None = None,
             header: bool = True, **options) -> DataFrame:
    """CSV with a header line; quoted commas and doubled quotes are honoured.

    Without a schema every column is text. A byte-order mark needs nothing.
    """
    reader = spark.read.option("header", header).option("escape", '"').options(**options)
    if schema:
        reader = reader.schema(schema)
    return reader.csv(path)


def scan_csv_by_position(spark: SparkSession, path: str, schema: str, **options) -> DataFrame:
    """CSV with a header whose names are ignored: columns are bound by position."""
    raw = scan_csv(spark, path, None, **options)
    names = [f.split()[0] for f in schema.split(", ")]
    types = [f.split(None, 1)[1] for f in schema.split(", ")]
    cols = raw.columns[: len(names)]
    return raw.select(*[raw[c].try_cast(t).alias(n) if t != "string" else raw[c].alias(n)
                        for c, n, t in zip(cols, names, types)])


def scan_csv_inferred(spark: SparkSession, path: str, **options) -> DataFrame:
    """CSV with a header and inferred column types (one extra pass)."""
    return spark.read.options(header=True, inferSchema=True, escape='"', **options).csv(path)


def scan_json_lines(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """One JSON value per line."""
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    return reader.json(path)


def scan_json_multiline(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """A whole-file JSON array, one row per element.

    Each file is read by one task, so large collections should be exported as
    JSON lines instead.
    """
    reader = spark.read.option("multiLine", True)
    if schema:
        reader = reader.schema(schema)
    return reader.json(path)


def scan_text(spark: SparkSession, path: str, line_sep: str | None = None) -> DataFrame:
    """One row per line (or per record cut at ``line_sep``) in column ``value``."""
    reader = spark.read
    if line_sep is not None:
        reader = reader.option("lineSep", line_sep)
    return reader.text(path)


def scan_parquet(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    return reader.parquet(path)


def scan_format(spark: SparkSession, fmt: str, path: str, schema: str | None = None,
                **options) -> DataFrame:
    """Any file format by name. CSV is read as the lake's CSV sink writes it: with a header, the
    null marker and line breaks inside values, so that each file goes to one task."""
    if fmt == "csv":
        options = {"header": "true", "escape": '"', "nullValue": NULL_MARKER, "multiLine": "true", **options}
    reader = spark.read.format(fmt).options(**options)
    if schema:
        reader = reader.schema(schema)
    return unguard_null_marker(reader.load(path)) if fmt == "csv" else reader.load(path)


def inline_table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A small lookup table from literal rows (a catalogue, a code list)."""
    return spark.createDataFrame(rows, schema)
