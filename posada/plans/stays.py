"""Stay analyses: nights, occupancy, room use, clients' histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from posada.functions.hashing import key_fraction
from posada.operators.collections import sorted_list
from posada.operators.hotels import attach_hotel, stay_nights
from posada.operators.intervals import nightly_counts, overlap_stats
from posada.plans.loaders import LOADED_RESERVATIONS_SQL, with_loaded


def nights_per_client(reservas: DataFrame) -> DataFrame:
    """Total nights per client (zero and negative stays count); null if none known."""
    return (reservas.groupBy("id_cliente")
            .agg(F.sum(stay_nights()).cast("bigint").alias("noches")))


def stay_stats_by_room_type(reservas: DataFrame) -> DataFrame:
    """Reservations, total nights and mean nights per room type."""
    nights = stay_nights()
    return (reservas.groupBy("tipo_habitacion")
            .agg(F.count("*").alias("n"), F.sum(nights).cast("bigint").alias("total_nights"),
                 F.avg(nights).alias("avg_nights")))


def top_clients_by_nights(reservas: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` clients with most nights, ranked; ties go to the smaller id.

    ``orderBy(...).limit(k)`` is planned as a top-k: every task keeps only its
    own best ``k`` rows, so the final merge sees ``k`` rows per task.
    """
    totals = nights_per_client(reservas).where(F.col("id_cliente").isNotNull()
                                               & F.col("noches").isNotNull())
    top = totals.orderBy(F.desc("noches"), F.asc("id_cliente")).limit(k)
    return top.select(F.row_number().over(Window.orderBy(F.desc("noches"), F.asc("id_cliente")))
                      .cast("bigint").alias("rank"), "id_cliente", "noches")


def stay_length_distribution(reservas: DataFrame) -> DataFrame:
    """Reservations per stay length in nights (both dates present)."""
    return (reservas.where(F.col("fecha_llegada").isNotNull() & F.col("fecha_salida").isNotNull())
            .groupBy(stay_nights().cast("int").alias("noches")).agg(F.count("*").alias("n")))


def guest_visit_frequency(reservas: DataFrame) -> DataFrame:
    """How many clients made exactly ``k`` reservations, for each ``k``."""
    per_client = (reservas.where(F.col("id_cliente").isNotNull())
                  .groupBy("id_cliente").agg(F.count("*").alias("k")))
    return per_client.groupBy("k").agg(F.count("*").alias("n_clientes"))


def nightly_occupancy(reservas: DataFrame) -> DataFrame:
    """Reservations occupying each night (every night of every stay)."""
    return nightly_counts(reservas)


def room_revenue_by_month(reservas: DataFrame, habitaciones: DataFrame) -> DataFrame:
    """Stays, nights and room revenue (nights x nightly rate) per arrival month."""
    stays = (reservas.where(F.col("fecha_llegada").isNotNull() & F.col("fecha_salida").isNotNull())
             .select("id_habitacion", "fecha_llegada", stay_nights().alias("noches"))
             .where(F.col("noches") > 0))
    rates = habitaciones.select(F.col("numero_habitacion").alias("id_habitacion"), "tarifa_por_noche")
    priced = stays.join(rates, "id_habitacion")
    return (priced.groupBy(F.date_format("fecha_llegada", "yyyy-MM").alias("month_year"))
            .agg(F.count("*").alias("n"), F.sum("noches").cast("bigint").alias("noches"),
                 F.sum(F.col("tarifa_por_noche") * F.col("noches")).cast("decimal(38,2)").alias("ingresos")))


def room_double_bookings(reservas: DataFrame) -> DataFrame:
    """Per room with overlapping stays: overlapping pairs and peak simultaneous stays."""
    stays = reservas.where(F.col("id_habitacion").isNotNull())
    return overlap_stats(stays, "id_habitacion").select("id_habitacion", "n_pares", "max_simultaneas")


def stay_length_quantiles(reservas: DataFrame, restaurantes: DataFrame,
                          accuracy: int = 10000) -> DataFrame:
    """Exact count and approximate median and 90th percentile of nights per hotel.

    ``percentile_approx`` keeps a mergeable summary per group whose rank error
    is at most ``n / accuracy``.
    """
    stays = (attach_hotel(reservas.where(F.col("fecha_llegada").isNotNull()
                                         & F.col("fecha_salida").isNotNull()), restaurantes)
             .select("id_hotel", stay_nights().alias("noches")))
    q = F.percentile_approx("noches", [0.5, 0.9], accuracy)
    return (stays.groupBy("id_hotel").agg(F.count("*").alias("n"), q.alias("q"))
            .select("id_hotel", "n", F.col("q")[0].cast("int").alias("p50"),
                    F.col("q")[1].cast("int").alias("p90")))


def approx_distinct_clients_per_restaurant(reservas: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Estimated distinct clients per restaurant.

    Each task builds a DataSketches HLL sketch per restaurant and sketches are
    merged across tasks, so a busy restaurant costs one sketch, not its client
    list. Small groups stay in the sketch's exact list mode; large ones have a
    relative standard error of about ``1.04 / sqrt(2 ** lg_config_k)`` (0.4 %
    at the default), in at most ``2 ** (lg_config_k - 1)`` bytes per group.
    """
    sketch = F.hll_sketch_agg(F.col("id_cliente"), lg_config_k)
    return (reservas.groupBy("id_restaurante")
            .agg(F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("double").alias("n_clientes")))


def client_stay_history(reservas: DataFrame) -> DataFrame:
    """Per client, every reservation as (arrival, id) in order; nulls first."""
    stays = reservas.where(F.col("id_cliente").isNotNull())
    item = F.struct(F.col("fecha_llegada"), F.col("id_reserva"))
    return (stays.groupBy("id_cliente")
            .agg(sorted_list(item).alias("estancias"), F.count("*").alias("n")))


def sample_reservations(reservas: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A repeatable sample: rows whose key hash falls below ``fraction``."""
    return reservas.where(key_fraction(F.col("id_reserva"), seed) < F.lit(fraction))


# Reference SQL (DuckDB).

NIGHTS_PER_CLIENT_SQL = with_loaded(
    "SELECT id_cliente, CAST(sum(fecha_salida - fecha_llegada) AS BIGINT) AS noches "
    "FROM reservas GROUP BY 1", "reservas")

STAY_STATS_BY_ROOM_TYPE_SQL = with_loaded(
    "SELECT tipo_habitacion, count(*) AS n, CAST(sum(fecha_salida - fecha_llegada) AS BIGINT) "
    "AS total_nights, avg(fecha_salida - fecha_llegada) AS avg_nights FROM reservas GROUP BY 1",
    "reservas")

TOP_CLIENTS_BY_NIGHTS_SQL = with_loaded(
    "SELECT row_number() OVER (ORDER BY noches DESC, id_cliente) AS rank, id_cliente, noches FROM ("
    "SELECT id_cliente, CAST(sum(fecha_salida - fecha_llegada) AS BIGINT) AS noches FROM reservas "
    "WHERE id_cliente IS NOT NULL GROUP BY 1) WHERE noches IS NOT NULL "
    "ORDER BY noches DESC, id_cliente LIMIT 100", "reservas")

STAY_LENGTH_DISTRIBUTION_SQL = with_loaded(
    "SELECT CAST(fecha_salida - fecha_llegada AS INTEGER) AS noches, count(*) AS n FROM reservas "
    "WHERE fecha_llegada IS NOT NULL AND fecha_salida IS NOT NULL GROUP BY 1", "reservas")

GUEST_VISIT_FREQUENCY_SQL = with_loaded(
    "SELECT k, count(*) AS n_clientes FROM (SELECT id_cliente, count(*) AS k FROM reservas "
    "WHERE id_cliente IS NOT NULL GROUP BY 1) GROUP BY 1", "reservas")

NIGHTLY_OCCUPANCY_SQL = with_loaded(
    "SELECT CAST(d AS DATE) AS fecha, count(*) AS n FROM ("
    "SELECT unnest(generate_series(fecha_llegada, fecha_salida - 1, INTERVAL 1 DAY)) AS d "
    "FROM reservas WHERE fecha_salida > fecha_llegada) GROUP BY 1", "reservas")

ROOM_REVENUE_BY_MONTH_SQL = with_loaded(
    "SELECT strftime(r.fecha_llegada, '%Y-%m') AS month_year, count(*) AS n, "
    "CAST(sum(r.fecha_salida - r.fecha_llegada) AS BIGINT) AS noches, "
    "CAST(sum(h.tarifa_por_noche * (r.fecha_salida - r.fecha_llegada)) AS DECIMAL(38,2)) AS ingresos "
    "FROM reservas r JOIN habitaciones h ON h.numero_habitacion = r.id_habitacion "
    "WHERE r.fecha_salida > r.fecha_llegada GROUP BY 1", "reservas")

ROOM_DOUBLE_BOOKINGS_SQL = (
    f"WITH reservas AS ({LOADED_RESERVATIONS_SQL}), s AS (SELECT id_reserva, id_habitacion, fecha_llegada, fecha_salida FROM reservas "
    "WHERE id_habitacion IS NOT NULL AND fecha_salida > fecha_llegada), "
    "p AS (SELECT a.id_habitacion, count(*) AS n_pares FROM s a JOIN s b "
    "ON a.id_habitacion = b.id_habitacion AND a.id_reserva < b.id_reserva "
    "AND a.fecha_llegada < b.fecha_salida AND b.fecha_llegada < a.fecha_salida GROUP BY 1), "
    "n AS (SELECT id_habitacion, d, count(*) AS c FROM (SELECT id_habitacion, "
    "unnest(generate_series(fecha_llegada, fecha_salida - 1, INTERVAL 1 DAY)) AS d FROM s) GROUP BY 1, 2) "
    "SELECT p.id_habitacion, p.n_pares, (SELECT max(c) FROM n WHERE n.id_habitacion = p.id_habitacion) "
    "AS max_simultaneas FROM p")

CLIENT_STAY_HISTORY_SQL = with_loaded(
    "SELECT id_cliente, list({'fecha_llegada': fecha_llegada, 'id_reserva': id_reserva} "
    "ORDER BY fecha_llegada NULLS FIRST, id_reserva) AS estancias, count(*) AS n "
    "FROM reservas WHERE id_cliente IS NOT NULL GROUP BY 1", "reservas")

SAMPLE_RESERVATIONS_SQL = with_loaded(
    "SELECT * FROM reservas WHERE CAST(('0x' || substr(md5('42:' || CAST(id_reserva AS VARCHAR)), 1, 8)) "
    "AS UBIGINT) < 0.01 * 4294967296", "reservas")
