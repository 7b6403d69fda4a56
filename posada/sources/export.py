"""The reservation text export.

The export is one text file (or several) in which each reservation is a block
that starts with ``*** Reserva``. Reading with that marker as the record
separator keeps the file splittable: every task reads whole blocks of its own
byte range, so a large export is parsed in parallel without one task ever
seeing the whole file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

MARKER = "*** Reserva"


def read_reservation_export(spark: SparkSession, path: str) -> DataFrame:
    """Blocks of the export as ``(posicion, value)``.

    ``value`` is the block text as it appears in the file, marker included; the
    first record of each file is its preamble and has no marker (an empty
    preamble is dropped). ``posicion`` orders blocks as the export does: by
    file name, then by position in the file. It is
    ``file_rank * 2^40 + split_start + record_in_split``, which grows with the
    byte offset inside a file (files up to 1 TB, up to 2^23 files).

    Only two small tables are computed besides the scan: one row per file
    (its rank by name) and one row per split (its first record number).
    """
    raw = (spark.read.option("lineSep", MARKER).text(path)
           .select("value",
                   F.col("_metadata.file_path").alias("_file"),
                   F.col("_metadata.file_block_start").alias("_start"),
                   F.monotonically_increasing_id().alias("_seq")))
    splits = raw.groupBy("_file", "_start").agg(F.min("_seq").alias("_first"))
    files = (splits.select("_file").distinct()
             .select("_file", (F.row_number().over(Window.orderBy("_file")) - 1).alias("_rank")))
    located = raw.join(splits, ["_file", "_start"]).join(files, "_file")
    in_split = F.col("_seq") - F.col("_first")
    preamble = (F.col("_start") == 0) & (in_split == 0)
    return (located
            .select((F.shiftleft(F.col("_rank").cast("bigint"), 40) + F.col("_start") + in_split)
                    .alias("posicion"),
                    F.when(preamble, F.col("value"))
                     .otherwise(F.concat(F.lit(MARKER), F.col("value"))).alias("value"))
            .where(F.col("value") != ""))
