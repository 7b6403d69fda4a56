"""Daily arrival forecast per hotel.

The forecast for a day is the hotel's mean number of arrivals on that weekday, times
how busy that month is in the whole chain. All history counts; a day's weight halves
with every ``half_life_days`` that it lies back. Only grouped sums are needed, so the work
after the first aggregation grows with hotels and dates, not with reservations.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posada.operators.hotels import attach_hotel

#: Days' worth of average business that every month's factor starts from.
MONTH_PRIOR_DAYS = 30


def daily_arrivals(reservas: DataFrame, restaurantes: DataFrame) -> DataFrame:
    """``(id_hotel, fecha, llegadas)`` for days with at least one arrival; unknown hotels form the null group."""
    per_restaurant = (reservas.where(F.col("fecha_llegada").isNotNull())
                      .groupBy("id_restaurante", F.col("fecha_llegada").alias("fecha")).agg(F.count("*").alias("n")))
    return attach_hotel(per_restaurant, restaurantes).groupBy("id_hotel", "fecha").agg(F.sum("n").alias("llegadas"))


def arrival_forecast(reservas: DataFrame, restaurantes: DataFrame, as_of: dt.date | str | None = None,
                     horizon_days: int = 28, half_life_days: int = 365) -> DataFrame:
    """``(id_hotel, fecha, llegadas_previstas)`` for the ``horizon_days`` days after ``as_of``.

    ``as_of`` defaults to the last arrival date in the history; only arrivals on or
    before it are used. Days without arrivals count as zero.
    """
    daily = daily_arrivals(reservas, restaurantes)
    first, last = daily.agg(F.min("fecha"), F.max("fecha")).first()
    if first is None:
        return daily.sparkSession.createDataFrame([], "id_hotel bigint, fecha date, llegadas_previstas double")
    end = F.lit(as_of or last).cast("date")
    weight = F.pow(F.lit(0.5), F.datediff(end, "fecha") / half_life_days)
    past = daily.where(F.col("fecha") <= end)
    calendar = daily.sparkSession.range(1).select(F.explode(F.sequence(F.lit(first), end)).alias("fecha"))

    total = past.groupBy("fecha").agg(F.sum("llegadas").alias("llegadas"))
    by_day = calendar.join(total, "fecha", "left").select("fecha", F.coalesce("llegadas", F.lit(0)).alias("llegadas"), weight.alias("w"))
    mean = by_day.agg((F.sum(F.col("llegadas") * F.col("w")) / F.sum("w")).alias("mean"))
    months = (by_day.groupBy(F.month("fecha").alias("month"))
              .agg(F.sum(F.col("llegadas") * F.col("w")).alias("sum"), F.sum("w").alias("w")).crossJoin(F.broadcast(mean))
              .select("month", ((F.col("sum") / F.col("mean") + MONTH_PRIOR_DAYS) / (F.col("w") + MONTH_PRIOR_DAYS)).alias("factor")))
    # Arrivals are put on an average month's level before weekdays are compared.
    days = by_day.select(F.dayofweek("fecha").alias("dow"), "w").groupBy("dow").agg(F.sum("w").alias("days"))
    weekdays = (past.withColumn("month", F.month("fecha")).join(F.broadcast(months), "month")
                .groupBy("id_hotel", F.dayofweek("fecha").alias("dow"))
                .agg(F.sum(F.col("llegadas") / F.col("factor") * weight).alias("arrivals"))
                .join(F.broadcast(days), "dow").select(F.col("id_hotel").alias("hotel"), F.col("dow").alias("weekday"),
                                                       (F.col("arrivals") / F.col("days")).alias("level")))
    ahead = (daily.select("id_hotel").distinct()
             .select("id_hotel", F.explode(F.sequence(F.date_add(end, 1), F.date_add(end, horizon_days))).alias("fecha")))
    return (ahead.withColumn("month", F.month("fecha")).join(F.broadcast(months), "month", "left")
            .join(weekdays, F.col("id_hotel").eqNullSafe(F.col("hotel")) & (F.dayofweek("fecha") == F.col("weekday")), "left")
            .select("id_hotel", "fecha", (F.coalesce("level", F.lit(0.0)) * F.coalesce("factor", F.lit(1.0))).alias("llegadas_previstas")))
