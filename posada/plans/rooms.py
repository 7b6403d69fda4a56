"""Room analyses: occupancy rates, free periods, which of several overlapping stays keeps the room, and room income."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from posada.operators.intervals import change_points
from posada.plans.loaders import with_loaded
from posada.session import run_dir


def room_use(stays: DataFrame) -> DataFrame:
    """Per room and date on which a stay starts or ends: ``n`` stays in the room until ``siguiente``, the next such date."""
    by_room = Window.partitionBy("id_habitacion").orderBy("fecha")
    return (change_points(stays, ["id_habitacion"])
            .select("id_habitacion", "fecha", F.sum(F.col("starts") - F.col("ends")).over(by_room).alias("n"),
                    F.lead("fecha").over(by_room).alias("siguiente")))


def occupancy_rate_by_hotel(reservas: DataFrame, habitaciones_hotel: DataFrame) -> DataFrame:
    """Occupied and available room-nights per hotel and month with at least one occupied night.

    A room-night that several stays share counts once. All rooms of a hotel are
    available every night, booked or not.
    """
    rooms = (habitaciones_hotel.where(F.col("id_hotel").isNotNull())
             .select(F.col("numero_habitacion").alias("id_habitacion"), "id_hotel"))
    occupied = room_use(reservas).where("n > 0").join(rooms, "id_habitacion")
    month = F.explode(F.sequence(F.trunc("fecha", "month"), F.date_sub("siguiente", 1), F.expr("INTERVAL 1 MONTH")))
    nights = F.datediff(F.least("siguiente", F.add_months("mes", 1)), F.greatest("fecha", "mes"))
    by_month = (occupied.select("id_hotel", "fecha", "siguiente", month.alias("mes"))
                .groupBy("id_hotel", "mes").agg(F.sum(nights).cast("bigint").alias("noches_ocupadas")))
    available = F.col("habitaciones") * F.dayofmonth(F.last_day("mes"))
    return (by_month.join(rooms.groupBy("id_hotel").agg(F.count("*").alias("habitaciones")), "id_hotel")
            .select("id_hotel", F.date_format("mes", "yyyy-MM").alias("month_year"), "noches_ocupadas",
                    available.alias("noches_disponibles"), (F.col("noches_ocupadas") / available).alias("tasa")))


def room_free_periods(reservas: DataFrame, habitaciones: DataFrame) -> DataFrame:
    """Each room's longest runs of free nights between the first and the last night occupied in any room.

    ``libre_hasta`` is the day after the last free night. A room without stays is free throughout.
    """
    rooms = habitaciones.select(F.col("numero_habitacion").alias("id_habitacion"))
    use = room_use(reservas.join(rooms, "id_habitacion", "left_semi"))
    opening, closing = use.agg(F.min("fecha")).scalar(), use.agg(F.max("fecha")).scalar()
    first_stay = use.groupBy("id_habitacion").agg(F.min("fecha").alias("primera"))
    before = rooms.join(first_stay, "id_habitacion", "left").select(
        "id_habitacion", opening.alias("libre_desde"), F.coalesce("primera", closing).alias("libre_hasta"))
    after = use.where("n = 0").select(
        "id_habitacion", F.col("fecha").alias("libre_desde"), F.coalesce("siguiente", closing).alias("libre_hasta"))
    return (before.unionByName(after).where("libre_desde < libre_hasta")
            .select(F.col("id_habitacion").alias("numero_habitacion"), "libre_desde", "libre_hasta",
                    F.datediff("libre_hasta", "libre_desde").cast("bigint").alias("noches")))


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decide stays that arrive by room and reservation number.

    Confirmed stays of a room never overlap, so three lists in date order hold them and the
    ones that a new stay meets lie side by side.
    """
    room, arrivals, departures, ids = None, [], [], []
    for batch in batches:
        blockers = []
        for own_room, arrival, departure, reservation in zip(*(batch[c].to_pylist() for c in ("id_habitacion", "desde", "hasta", "primera"))):
            if own_room != room:
                room, arrivals, departures, ids = own_room, [], [], []
            at = end = bisect_right(departures, arrival)
            while end < len(ids) and arrivals[end] < departure:
                end += 1
            blockers.append(min(ids[at:end], default=None))
            if at == end:
                arrivals.insert(at, arrival)
                departures.insert(at, departure)
                ids.insert(at, reservation)
        yield pa.RecordBatch.from_arrays([*(batch[c] for c in batch.schema.names), pa.array(blockers, pa.int64())],
                                         names=[*batch.schema.names, "bloqueo"])


def room_stays(reservas: DataFrame) -> DataFrame:
    """Stays of at least a night in a known room, with their dates as day numbers."""
    return (reservas.where(F.col("id_habitacion").isNotNull() & (F.col("fecha_salida") > F.col("fecha_llegada")))
            .select("id_reserva", "id_habitacion", F.unix_date("fecha_llegada").alias("desde"),
                    F.unix_date("fecha_salida").alias("hasta")))


def decide_stays(stays: DataFrame) -> DataFrame:
    """The first reservation of each room and pair of dates, and the confirmed stay that refuses it (``bloqueo``).

    Of stays with the same room and dates only the first can be confirmed, so the decisions
    are made once per room and pair of dates. Their number depends on the calendar, not on
    how often a room is booked.
    """
    return (stays.groupBy("id_habitacion", "desde", "hasta").agg(F.min("id_reserva").alias("primera"))
            .repartition("id_habitacion").sortWithinPartitions("id_habitacion", "primera")
            .mapInArrow(_settle, "id_habitacion bigint, desde int, hasta int, primera bigint, bloqueo bigint"))


def settle_double_bookings(reservas: DataFrame) -> DataFrame:
    """Whether each stay keeps its room, decided by ascending reservation number, and which stay refused it."""
    stays = room_stays(reservas)
    blocker = F.coalesce("bloqueo", F.when(F.col("id_reserva") != F.col("primera"), F.col("primera")))
    return (stays.join(decide_stays(stays), ["id_habitacion", "desde", "hasta"])
            .select("id_reserva", "id_habitacion", blocker.isNull().alias("confirmada"), blocker.alias("id_bloqueo")))


def _move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find rooms for refused stays; a hotel's rooms of a category come first, then their confirmed stays."""
    group, booked = None, {}
    for batch in batches:
        ids, own, found = [], [], []
        for own_group, kind, number, room, arrival, departure in zip(*(column.to_pylist() for column in batch.columns)):
            if own_group != group:
                group, booked = own_group, {}
            if kind == 0:
                booked[room] = ([], [])
                continue
            if kind == 2:
                ids.append(number)
                own.append(room)
                places = ((r, bisect_right(departures, arrival), arrivals) for r, (arrivals, departures) in booked.items())
                room = next((r for r, at, arrivals in places if at == len(arrivals) or arrivals[at] >= departure), None)
                found.append(room)
            if room is not None:
                arrivals, departures = booked[room]
                at = bisect_right(departures, arrival)
                arrivals.insert(at, arrival)
                departures.insert(at, departure)
        yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in (ids, own, found)],
                                         names=["id_reserva", "id_habitacion", "id_habitacion_nueva"])


def move_refused_stays(reservas: DataFrame, habitaciones: DataFrame, habitaciones_hotel: DataFrame) -> DataFrame:
    """Another room of the same hotel and category for each refused stay, or null; lower reservation numbers choose first.

    Of the stays that ask for the same dates no more can move than there are rooms, so later
    ones are left out before a hotel's stays of a category meet in one task. What is left
    depends on rooms and dates, not on the number of reservations.
    """
    dates = ["desde", "hasta"]
    stays = room_stays(reservas)
    decided = decide_stays(stays)
    kept = decided.where("bloqueo IS NULL")
    # Loading leaves the reservations dealt out by number, so this join moves only the numbers of the confirmed ones.
    refused = stays.join(kept.select(F.col("primera").alias("id_reserva")), "id_reserva", "left_anti")
    # Rooms of the same hotel and category are known by the first of them, which is shorter to move than both.
    alike, path = Window.partitionBy("id_hotel", "categoria"), run_dir(reservas.sparkSession, "rooms")
    (habitaciones_hotel.join(habitaciones, "numero_habitacion").where("id_hotel IS NOT NULL AND categoria IS NOT NULL")
     .select(F.col("numero_habitacion").alias("id_habitacion"), F.min("numero_habitacion").over(alike).alias("first_room"),
             F.count("*").over(alike).alias("n_rooms")).write.parquet(path))
    # Read back, the list has a known size, by which Spark can tell whether stays must be moved to join it.
    rooms = reservas.sparkSession.read.parquet(path)
    row = lambda kind, number: ["first_room", F.lit(kind).alias("kind"), F.col(number).alias("number"), "id_habitacion", *dates]
    same_dates = Window.partitionBy("first_room", *dates).orderBy("id_reserva")
    ranked = (refused.join(rooms, "id_habitacion", "left")
              .withColumn("may_move", F.coalesce(F.row_number().over(same_dates) <= F.col("n_rooms"), F.lit(False))))
    confirmed = kept.join(rooms, "id_habitacion").select(*row(1, "primera"))
    empty = rooms.withColumns({c: F.lit(None).cast("int") for c in dates}).select(*row(0, "id_habitacion"))
    # A fixed number of tasks: merged by their size, which is small, the searches would take few long ones.
    tasks = int(reservas.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = (empty.unionByName(confirmed).unionByName(ranked.where("may_move").select(*row(2, "id_reserva"))).repartition(tasks, "first_room")
              .sortWithinPartitions("first_room", "kind", "number")
              .mapInArrow(_move, "id_reserva bigint, id_habitacion bigint, id_habitacion_nueva bigint"))
    return placed.unionByName(ranked.where(~F.col("may_move")).select(
        "id_reserva", "id_habitacion", F.lit(None).cast("bigint").alias("id_habitacion_nueva")))


def hotel_monthly_accounts(reservas: DataFrame, habitaciones: DataFrame, habitaciones_hotel: DataFrame) -> DataFrame:
    """Nights sold, nights available and income per hotel and month, with totals per hotel, per month and for all.

    Only stays that keep their room count (:func:`settle_double_bookings`). A night belongs to
    the month that holds it and earns the room's rate; rooms without a rate earn nothing. Totals
    have null for what they add up; months in which a hotel sold nothing are left out.
    """
    owned = (habitaciones_hotel.where(F.col("id_hotel").isNotNull())
             .select(F.col("numero_habitacion").alias("id_habitacion"), "id_hotel"))
    rates = habitaciones.select(F.col("numero_habitacion").alias("id_habitacion"), "tarifa_por_noche")
    dates = [F.date_from_unix_date(c).alias(c) for c in ("desde", "hasta")]
    months = F.explode(F.sequence(F.trunc("desde", "month"), F.date_sub("hasta", 1), F.expr("INTERVAL 1 MONTH")))
    nights = F.datediff(F.least("hasta", F.add_months("mes", 1)), F.greatest("desde", "mes"))
    # Summed per room before rates and hotels are looked up.
    sold = (decide_stays(room_stays(reservas)).where("bloqueo IS NULL").select("id_habitacion", *dates)
            .select("id_habitacion", "desde", "hasta", months.alias("mes"))
            .groupBy("id_habitacion", "mes").agg(F.sum(nights).alias("noches")))
    income = F.col("noches") * F.coalesce("tarifa_por_noche", F.lit(0).cast("decimal(12,2)"))
    by_month = (sold.join(owned, "id_habitacion").join(rates, "id_habitacion", "left")
                .groupBy("id_hotel", "mes").agg(F.sum("noches").alias("noches"), F.sum(income).alias("ingresos"))
                .join(owned.groupBy("id_hotel").agg(F.count("*").alias("habitaciones")), "id_hotel")
                .withColumn("noches_disponibles", F.col("habitaciones") * F.dayofmonth(F.last_day("mes"))))
    totals = (by_month.withColumn("month_year", F.date_format("mes", "yyyy-MM")).cube("id_hotel", "month_year")
              .agg(*[F.sum(c).alias(c) for c in ("noches", "noches_disponibles", "ingresos")]))
    ratio = lambda part: F.col("ingresos").cast("double") / F.col(part)
    return totals.select("id_hotel", "month_year", "noches", "noches_disponibles", F.col("ingresos").cast("decimal(38,2)").alias("ingresos"),
                         ratio("noches").alias("tarifa_media"), ratio("noches_disponibles").alias("ingreso_por_disponible"))


# Reference SQL (DuckDB).

_ROOM_NIGHTS_SQL = (
    "SELECT DISTINCT id_habitacion, CAST(unnest(generate_series(fecha_llegada, fecha_salida - 1, INTERVAL 1 DAY)) AS DATE) AS d "
    "FROM reservas WHERE id_habitacion IS NOT NULL AND fecha_salida > fecha_llegada")

OCCUPANCY_RATE_BY_HOTEL_SQL = with_loaded(
    f"SELECT id_hotel, month_year, n AS noches_ocupadas, total AS noches_disponibles, n / total AS tasa FROM ("
    "SELECT h.id_hotel, strftime(d, '%Y-%m') AS month_year, count(*) AS n, "
    "any_value(day(last_day(d))) * (SELECT count(*) FROM habitaciones_hotel x WHERE x.id_hotel = h.id_hotel) AS total "
    f"FROM ({_ROOM_NIGHTS_SQL}) JOIN habitaciones_hotel h ON h.numero_habitacion = id_habitacion "
    "WHERE h.id_hotel IS NOT NULL GROUP BY 1, 2)", "reservas")

# Free nights in a row have the same difference between their date and their rank.
ROOM_FREE_PERIODS_SQL = with_loaded(
    f"SELECT numero_habitacion, min(d) AS libre_desde, max(d) + 1 AS libre_hasta, count(*) AS noches FROM ("
    "SELECT numero_habitacion, d, d - CAST(row_number() OVER (PARTITION BY numero_habitacion ORDER BY d) AS INTEGER) AS run FROM ("
    f"WITH n AS (SELECT * FROM ({_ROOM_NIGHTS_SQL}) WHERE id_habitacion IN (SELECT numero_habitacion FROM habitaciones)) "
    "SELECT numero_habitacion, CAST(d AS DATE) AS d FROM habitaciones, "
    "(SELECT unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS d FROM n) "
    "EXCEPT SELECT id_habitacion, d FROM n)) GROUP BY numero_habitacion, run", "reservas")
