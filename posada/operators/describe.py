"""Summary statistics of numeric columns as a typed table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STATISTICS = ("count", "mean", "stddev", "min", "max")


def describe_numeric(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per statistic (count, mean, sample stddev, min, max), one double column per input.

    ``DataFrame.describe`` returns text; here a single aggregation computes all
    statistics and a stack turns them into rows, keeping doubles.
    """
    aggs = []
    for c in columns:
        v = F.col(c).cast("double")
        aggs += [F.count(v).cast("double").alias(f"count_{c}"), F.avg(v).alias(f"mean_{c}"),
                 F.stddev_samp(v).alias(f"stddev_{c}"), F.min(v).alias(f"min_{c}"),
                 F.max(v).alias(f"max_{c}")]
    wide = df.agg(*aggs)
    rows = ", ".join(
        f"'{s}', " + ", ".join(f"`{s}_{c}`" for c in columns) for s in STATISTICS)
    names = ", ".join(f"`{c}`" for c in columns)
    return wide.selectExpr(f"stack({len(STATISTICS)}, {rows}) AS (statistic, {names})")
