"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from posada.session import shared_dir

#: Largest number of bytes that is sent to every executor at once.
BROADCAST_BYTES = 64 << 20


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, also where ``body`` uses it inside a lambda."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def saved(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder: later reads neither recompute it nor depend on an executor."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def small_side(df: DataFrame, row_bytes: int) -> DataFrame:
    """``df``, a saved table, marked for broadcast if its counted rows fit; otherwise a join shuffles it."""
    return F.broadcast(df) if df.count() * row_bytes <= BROADCAST_BYTES else df


def packed_row(df: DataFrame) -> Column:
    """All columns of ``df`` as one struct, so that columns added beside it cannot clash with them."""
    return F.struct(*[df[f"`{name.replace('`', '``')}`"] for name in df.columns])


def slices(batch: pa.RecordBatch, sizes: pa.Array, most: int) -> Iterator[pa.RecordBatch]:
    """``batch`` cut into runs of rows whose ``sizes`` add up to about ``most``; a larger row is not cut."""
    ends = np.cumsum(sizes.fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
    cuts = np.flatnonzero(np.diff(ends // most)) + 1
    for start, stop in zip([0, *cuts], [*cuts, batch.num_rows]):
        if stop > start:
            yield batch.slice(start, stop - start)


def discard(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling operator wrote itself and needs no more."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
