"""User-supplied Python functions applied to a column.

The function runs on Arrow batches inside the executors (one call per value,
no per-row serialisation through Spark's row format); nulls pass through
without reaching it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def python_column_function(fn: Callable, return_type: T.DataType = T.StringType()):
    """Wrap ``fn`` (value -> value) as a column function on Arrow batches; nulls stay null.

    Values arrive as Python objects of the column's type, so a nullable bigint stays an int.
    """
    return F.udf(lambda v: None if v is None else fn(v), return_type, useArrow=True)


def apply_function(c: Column | str, fn: Callable, return_type: T.DataType = T.StringType()) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return python_column_function(fn, return_type)(col)


def to_upper(value: str) -> str:
    """The example function: full Unicode upper-case mapping."""
    return value.upper()
