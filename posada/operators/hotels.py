"""The reservation-to-hotel link.

Reservations name a restaurant, not a hotel; a reservation's hotel is the
``id_hotel`` of its restaurant in the restaurant list. The list is small and
keyed by restaurant, so the join never multiplies reservations. The optimizer
broadcasts it when its measured size is below the broadcast threshold and
shuffles otherwise; skewed restaurants are split by adaptive skew handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_hotel(df: DataFrame, restaurantes: DataFrame | None) -> DataFrame:
    """Add ``id_hotel`` to rows that name a restaurant.

    Three modes: rows that already carry ``id_hotel`` keep it; otherwise the
    restaurant list links each restaurant to its hotel (null for null, unknown
    or hotel-less restaurants); without a list, a restaurant id is taken as
    its hotel's id.
    """
    if "id_hotel" in df.columns:
        return df
    if restaurantes is None:
        return df.withColumn("id_hotel", F.col("id_restaurante"))
    link = restaurantes.select("id_restaurante", "id_hotel")
    return df.join(link, "id_restaurante", "left")


def stay_nights(arrival: str = "fecha_llegada", departure: str = "fecha_salida"):
    """Nights of a stay: departure minus arrival in days, null if either is null."""
    return F.datediff(F.col(departure), F.col(arrival))
