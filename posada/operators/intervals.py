"""Night-interval operators: occupancy and overlaps without expanding stays.

A stay occupies the nights ``arrival <= d < departure``. Instead of exploding
every stay into its nights, each stay becomes two change points (+1 on arrival,
-1 on departure). Change points are summed per (key, date) first, which folds
any number of stays on a hot key or date into one row per date, and the
running occupancy is then a window over at most one row per calendar date of
each key. Work and shuffle volume grow with the number of stays, not with
their lengths.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def change_points(stays: DataFrame, keys: list[str], arrival: str = "fecha_llegada",
                  departure: str = "fecha_salida") -> DataFrame:
    """``keys + (fecha, starts, ends)``: stays starting and ending per key and date."""
    valid = stays.where(F.col(arrival).isNotNull() & F.col(departure).isNotNull()
                        & (F.col(departure) > F.col(arrival)))
    pts = valid.select(*keys, F.explode(F.array(
        F.struct(F.col(arrival).alias("fecha"), F.lit(1).alias("s"), F.lit(0).alias("e")),
        F.struct(F.col(departure).alias("fecha"), F.lit(0).alias("s"), F.lit(1).alias("e")),
    )).alias("p"))
    return (pts.groupBy(*keys, F.col("p.fecha").alias("fecha"))
            .agg(F.sum("p.s").cast("bigint").alias("starts"), F.sum("p.e").cast("bigint").alias("ends")))


def occupancy_runs(stays: DataFrame) -> DataFrame:
    """``(desde, hasta, n)``: maximal runs of nights with ``n > 0`` stays; ``hasta`` is exclusive.

    Change points are summed per date, then the running count is a window
    partitioned by year. Each year starts from the sum of all earlier years'
    changes, taken from a table with one row per year, and a year's last run
    lasts until the first change of the next year that has one.
    """
    pts = (change_points(stays, [])
           .select("fecha", (F.col("starts") - F.col("ends")).alias("delta"), F.year("fecha").alias("y")))
    years = pts.groupBy("y").agg(F.sum("delta").alias("year_delta"), F.min("fecha").alias("first"))
    by_year = Window.orderBy("y")
    carry = years.select(
        "y",
        F.coalesce(F.sum("year_delta").over(by_year.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("carry_in"),
        F.lead("first").over(by_year).alias("next_year_first"))
    within = Window.partitionBy("y").orderBy("fecha")
    running = (pts.join(F.broadcast(carry), "y")
               .select("fecha",
                       (F.col("carry_in") + F.sum("delta").over(
                           within.rowsBetween(Window.unboundedPreceding, Window.currentRow))).alias("n"),
                       F.coalesce(F.lead("fecha").over(within), F.col("next_year_first")).alias("siguiente")))
    return (running.where((F.col("n") > 0) & F.col("siguiente").isNotNull())
            .select(F.col("fecha").alias("desde"), F.col("siguiente").alias("hasta"), "n"))


def nightly_counts(stays: DataFrame) -> DataFrame:
    """``(fecha, n)`` for every night occupied by at least one stay.

    Each run of equal occupancy is expanded to its nights, so the output has
    one row per occupied night and the work grows with the number of stays
    and occupied nights, never with stay lengths times stays.
    """
    runs = occupancy_runs(stays)
    return runs.select(F.explode(F.sequence("desde", F.date_sub("hasta", 1))).alias("fecha"), "n")


def overlap_stats(stays: DataFrame, key: str) -> DataFrame:
    """Per key: overlapping stay pairs and the most stays sharing one night.

    On a date with ``s`` arrivals and ``A`` stays already running (started
    earlier, not yet departed), the arrivals overlap each running stay and each
    other: ``s * A + s * (s - 1) / 2`` new pairs, and ``A + s`` stays share that
    night. Summing over dates counts every overlapping pair exactly once.
    """
    pts = change_points(stays, [key])
    w = Window.partitionBy(key).orderBy("fecha").rowsBetween(Window.unboundedPreceding, -1)
    running = pts.select(key, "starts",
                         (F.coalesce(F.sum(F.col("starts") - F.col("ends")).over(w), F.lit(0))
                          - F.col("ends")).alias("activas"))
    return (running.groupBy(key)
            .agg(F.sum(F.expr("starts * activas + (starts * (starts - 1)) div 2")).alias("n_pares"),
                 F.max(F.when(F.col("starts") > 0, F.col("activas") + F.col("starts")))
                 .alias("max_simultaneas"))
            .where(F.col("n_pares") > 0))
