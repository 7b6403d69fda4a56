"""Business analyses over the loaded tables.

Every function takes loaded tables and returns a DataFrame; none collects data
to the driver. Where a join would multiply rows (menus per restaurant,
reservations per client), both sides are aggregated to the join key first, so
the join sees one row per key and a hot key (a corporate client, a busy
restaurant) is folded by map-side partial aggregation before any shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posada.functions.text import digit_runs
from posada.operators.hotels import attach_hotel, stay_nights
from posada.plans.loaders import with_loaded


def _count_desc(df: DataFrame, keys: list[str]) -> DataFrame:
    return (df.groupBy(*keys).agg(F.count("*").alias("n"))
            .orderBy(F.desc("n"), *[F.asc_nulls_first(k) for k in keys]))


def dietary_preferences(clientes: DataFrame) -> DataFrame:
    """Clients per dietary preference, most common first (exact text groups)."""
    return _count_desc(clientes, ["preferencias_dieteticas"])


def _mean_price(sum_col, count_col):
    return F.when(count_col > 0, sum_col.cast("double") / count_col)


def avg_menu_price(menus: DataFrame) -> DataFrame:
    """Mean menu price per restaurant, available or not; highest first."""
    return (menus.groupBy("id_restaurante")
            .agg(_mean_price(F.sum("precio"), F.count("precio")).alias("avg_price"))
            .orderBy(F.desc_nulls_last("avg_price"), F.asc_nulls_first("id_restaurante")))


def menu_availability(menus: DataFrame) -> DataFrame:
    """Menus per restaurant and availability flag."""
    return (menus.groupBy("id_restaurante", "disponibilidad").agg(F.count("*").alias("n"))
            .orderBy(F.asc_nulls_first("id_restaurante"), F.asc_nulls_first("disponibilidad")))


def avg_stay_by_hotel(reservas: DataFrame, restaurantes: DataFrame) -> DataFrame:
    """Mean nights per hotel; zero and negative stays count."""
    key = "id_hotel" if "id_hotel" in reservas.columns else "id_restaurante"
    stays = reservas.groupBy(key).agg(F.sum(stay_nights()).alias("nights"), F.count(stay_nights()).alias("stays"))
    return (attach_hotel(stays, restaurantes)
            .groupBy("id_hotel").agg((F.try_divide(F.sum("nights"), F.sum("stays"))).alias("avg_nights"))
            .orderBy(F.asc_nulls_first("id_hotel")))


def peak_arrival_dates(reservas: DataFrame) -> DataFrame:
    """Arrivals per date, busiest first."""
    return _count_desc(reservas, ["fecha_llegada"])


def avg_employees_per_hotel(hoteles: DataFrame) -> DataFrame:
    """One row: mean number of employee ids listed per hotel (null lists left out)."""
    return (hoteles.where(F.col("id_empleados").isNotNull())
            .agg(F.avg(F.size(digit_runs("id_empleados"))).alias("avg_employees")))


def occupancy_by_room_type(reservas: DataFrame, restaurantes: DataFrame) -> DataFrame:
    """Reservations per hotel and room type."""
    booked = reservas.groupBy("id_restaurante", "tipo_habitacion").agg(F.count("*").alias("n"))
    return (attach_hotel(booked, restaurantes)
            .groupBy("id_hotel", "tipo_habitacion").agg(F.sum("n").alias("n"))
            .orderBy(F.asc_nulls_first("id_hotel"), F.asc_nulls_first("tipo_habitacion")))


def menu_value_by_restaurant(menus: DataFrame) -> DataFrame:
    """Sum of non-null menu prices per restaurant."""
    return (menus.where(F.col("precio").isNotNull() & F.col("id_restaurante").isNotNull())
            .groupBy("id_restaurante").agg(F.sum("precio").alias("valor")))


def revenue_by_hotel(reservas: DataFrame, menus: DataFrame, restaurantes: DataFrame) -> DataFrame:
    """Per hotel, the sum over its reservations of every menu price of their restaurant.

    Taken literally this is a many-to-many join of reservations to menus on
    the restaurant. Here each side is reduced to one row per restaurant first
    (reservation count, menu price sum) and the product is taken after the
    join, which gives the same sum without materialising the pairs.
    """
    per_restaurant = reservas.groupBy("id_restaurante").agg(F.count("*").alias("reservas"))
    valued = (attach_hotel(per_restaurant, restaurantes)
              .join(menu_value_by_restaurant(menus), "id_restaurante", "left"))
    return (valued.groupBy("id_hotel")
            .agg(F.sum(F.col("valor") * F.col("reservas")).cast("decimal(38,2)").alias("revenue"))
            .orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_first("id_hotel")))


def dish_popularity(edges: DataFrame, menus: DataFrame, platos: DataFrame) -> DataFrame:
    """Menu appearances per dish name; edges to unknown dishes form a null group."""
    appearances = (edges.join(menus.select("id_menu"), "id_menu", "left_semi")
                   .groupBy("id_plato").agg(F.count("*").alias("n")))
    names = platos.select(F.col("platoID").alias("id_plato"), F.col("nombre").alias("nombre_plato"))
    return (appearances.join(names, "id_plato", "left")
            .groupBy("nombre_plato").agg(F.sum("n").alias("n"))
            .orderBy(F.desc("n"), F.asc_nulls_first("nombre_plato")))


def common_ingredients(platos: DataFrame) -> DataFrame:
    """Dishes per whole ingredient string."""
    return _count_desc(platos, ["ingredientes"])


def _with_preference(reservas: DataFrame, clientes: DataFrame, keys: list[str]) -> DataFrame:
    """Reservation counts per ``keys`` joined to the client's preference.

    Reservations are counted per (client, keys) before the join, so the
    corporate client that holds a large share of reservations arrives at the
    join as a handful of rows.
    """
    counted = reservas.groupBy("id_cliente", *keys).agg(F.count("*").alias("n"))
    prefs = clientes.select("id_cliente", "preferencias_dieteticas")
    return counted.join(prefs, "id_cliente", "left")


def seasonal_preferences(reservas: DataFrame, clientes: DataFrame) -> DataFrame:
    """Reservations per client preference and exact arrival date."""
    keys = ["preferencias_dieteticas", "fecha_llegada"]
    return (_with_preference(reservas, clientes, ["fecha_llegada"])
            .groupBy(*keys).agg(F.sum("n").alias("n"))
            .orderBy(F.desc("n"), *[F.asc_nulls_first(k) for k in keys]))


def preferences_by_restaurant(reservas: DataFrame, clientes: DataFrame) -> DataFrame:
    """Reservations per restaurant and client dietary preference."""
    keys = ["id_restaurante", "preferencias_dieteticas"]
    return (_with_preference(reservas, clientes, ["id_restaurante"])
            .groupBy(*keys).agg(F.sum("n").alias("n"))
            .orderBy(F.desc("n"), *[F.asc_nulls_first(k) for k in keys]))


def availability_vs_reservations(menus: DataFrame, reservas: DataFrame) -> DataFrame:
    """Menu-reservation pairs per restaurant and availability, from per-key counts."""
    menu_counts = menus.groupBy("id_restaurante", "disponibilidad").agg(F.count("*").alias("m"))
    res_counts = (reservas.where(F.col("id_restaurante").isNotNull())
                  .groupBy("id_restaurante").agg(F.count("*").alias("r")))
    return (menu_counts.join(res_counts, "id_restaurante", "left")
            .select("id_restaurante", "disponibilidad",
                    (F.col("m") * F.coalesce(F.col("r"), F.lit(0))).alias("n"))
            .orderBy(F.asc_nulls_first("id_restaurante"), F.asc_nulls_first("disponibilidad")))


def price_comparison(hoteles: DataFrame, restaurantes: DataFrame | None, menus: DataFrame) -> DataFrame:
    """Mean menu price per hotel name; hotels sharing a name merge; null without menus.

    A hotel's menus are those of its restaurants in the restaurant list (or,
    without a list, of the restaurant whose id equals the hotel's).
    """
    per_restaurant = (menus.where(F.col("precio").isNotNull())
                      .groupBy("id_restaurante")
                      .agg(F.sum("precio").alias("s"), F.count("*").alias("c")))
    per_hotel = (attach_hotel(per_restaurant, restaurantes).where(F.col("id_hotel").isNotNull())
                 .groupBy("id_hotel").agg(F.sum("s").alias("s"), F.sum("c").alias("c")))
    return (hoteles.select("id_hotel", F.col("nombre").alias("nombre_hotel"))
            .join(per_hotel, "id_hotel", "left")
            .groupBy("nombre_hotel")
            .agg(_mean_price(F.sum("s"), F.sum("c")).alias("avg_price"))
            .orderBy(F.desc_nulls_last("avg_price"), F.asc_nulls_first("nombre_hotel")))


ARRIVAL_LINE = r"(?dm)^Fecha Llegada: ([0-9]{4}-[0-9]{2}-[0-9]{2})\r?$"


def lenient_date(text):
    """A ``yyyy-MM-dd`` text read the lenient way: day and month overflow roll
    forward (30 February becomes 2 March), as a lenient calendar does."""
    parts = F.split(text, "-")
    year, month, day = (F.get(parts, i).cast("int") for i in range(3))
    first = F.make_date(year, F.lit(1), F.lit(1))
    return F.date_add(F.add_months(first, month - 1), day - 1)


def reservations_per_month(blocks: DataFrame, lenient: bool = False) -> DataFrame:
    """Arrival lines per month, straight from the raw export text.

    Every block counts, repeats and preambles included; a line counts when it
    starts with ``Fecha Llegada: `` and the rest is exactly a real
    ``yyyy-MM-dd`` day. With ``lenient=True`` impossible days roll over into
    the next month instead of being dropped.
    """
    dates = blocks.select(F.explode(F.regexp_extract_all("value", F.lit(ARRIVAL_LINE), 1)).alias("d"))
    parsed = lenient_date(F.col("d")) if lenient else F.col("d").try_cast("date")
    return (dates.select(F.date_format(parsed, "yyyy-MM").alias("month_year"))
            .where(F.col("month_year").isNotNull())
            .groupBy("month_year").agg(F.count("*").alias("n"))
            .orderBy("month_year"))


def reservations_since(reservas: DataFrame, since: dt.date | str = "2025-01-01") -> DataFrame:
    """Reservations arriving on or after ``since``."""
    return reservas.where(F.col("fecha_llegada") >= F.lit(since).cast("date"))


def client_reservations(clientes: DataFrame, reservas: DataFrame) -> DataFrame:
    """Each reservation with its client's fields; unknown clients drop."""
    return (reservas.join(clientes, "id_cliente")
            .select("id_reserva", "id_cliente", "nombre", "direccion", "preferencias_dieteticas",
                    "fecha_llegada", "fecha_salida", "tipo_habitacion", "preferencias_comida",
                    "id_habitacion", "id_restaurante"))


def reservations_by_room_type(reservas: DataFrame) -> DataFrame:
    """Reservations per exact room type text."""
    return _count_desc(reservas, ["tipo_habitacion"])


# Reference SQL (DuckDB), over views named as the raw tables.

DIETARY_PREFERENCES_SQL = with_loaded(
    "SELECT preferencias_dieteticas, count(*) AS n FROM clientes_actuales GROUP BY 1",
    "clientes_actuales")

AVG_MENU_PRICE_SQL = with_loaded(
    "SELECT id_restaurante, CAST(sum(precio) AS DOUBLE) / nullif(count(precio), 0) AS avg_price "
    "FROM menus_cargados GROUP BY 1", "menus_cargados")

MENU_AVAILABILITY_SQL = with_loaded(
    "SELECT id_restaurante, disponibilidad, count(*) AS n FROM menus_cargados GROUP BY 1, 2",
    "menus_cargados")

_HOTEL_OF_RESERVATION = (
    "reservas r LEFT JOIN restaurantes h ON r.id_restaurante = h.id_restaurante")

AVG_STAY_BY_HOTEL_SQL = with_loaded(
    f"SELECT h.id_hotel, avg(r.fecha_salida - r.fecha_llegada) AS avg_nights "
    f"FROM {_HOTEL_OF_RESERVATION} GROUP BY 1", "reservas")

PEAK_ARRIVAL_DATES_SQL = with_loaded(
    "SELECT fecha_llegada, count(*) AS n FROM reservas GROUP BY 1", "reservas")

AVG_EMPLOYEES_PER_HOTEL_SQL = (
    "SELECT avg(len(regexp_extract_all(id_empleados, '[0-9]+'))) AS avg_employees "
    "FROM hoteles WHERE id_empleados IS NOT NULL")

OCCUPANCY_BY_ROOM_TYPE_SQL = with_loaded(
    f"SELECT h.id_hotel, r.tipo_habitacion, count(*) AS n FROM {_HOTEL_OF_RESERVATION} "
    f"GROUP BY 1, 2", "reservas")

REVENUE_BY_HOTEL_SQL = with_loaded(
    f"SELECT h.id_hotel, CAST(sum(m.precio) AS DECIMAL(38,2)) AS revenue "
    f"FROM {_HOTEL_OF_RESERVATION} LEFT JOIN menus_cargados m "
    f"ON m.id_restaurante = r.id_restaurante GROUP BY 1", "reservas", "menus_cargados")

DISH_POPULARITY_SQL = with_loaded(
    "SELECT p.nombre AS nombre_plato, count(*) AS n FROM relaciones e "
    "JOIN menus_cargados m ON m.id_menu = e.id_menu "
    "LEFT JOIN platos p ON p.platoID = e.id_plato GROUP BY 1", "menus_cargados")

COMMON_INGREDIENTS_SQL = (
    "SELECT ingredientes, count(*) AS n FROM platos GROUP BY 1")

SEASONAL_PREFERENCES_SQL = with_loaded(
    "SELECT c.preferencias_dieteticas, r.fecha_llegada, count(*) AS n FROM reservas r "
    "LEFT JOIN clientes_actuales c ON c.id_cliente = r.id_cliente GROUP BY 1, 2",
    "reservas", "clientes_actuales")

PREFERENCES_BY_RESTAURANT_SQL = with_loaded(
    "SELECT r.id_restaurante, c.preferencias_dieteticas, count(*) AS n FROM reservas r "
    "LEFT JOIN clientes_actuales c ON c.id_cliente = r.id_cliente GROUP BY 1, 2",
    "reservas", "clientes_actuales")

AVAILABILITY_VS_RESERVATIONS_SQL = with_loaded(
    "SELECT m.id_restaurante, m.disponibilidad, count(r.id_restaurante) AS n "
    "FROM menus_cargados m LEFT JOIN reservas r ON r.id_restaurante = m.id_restaurante "
    "GROUP BY 1, 2", "menus_cargados", "reservas")

PRICE_COMPARISON_SQL = with_loaded(
    "SELECT h.nombre AS nombre_hotel, CAST(sum(m.precio) AS DOUBLE) / nullif(count(m.precio), 0) "
    "AS avg_price FROM hoteles h LEFT JOIN restaurantes r ON r.id_hotel = h.id_hotel "
    "LEFT JOIN menus_cargados m ON m.id_restaurante = r.id_restaurante GROUP BY 1",
    "menus_cargados")

RESERVATIONS_PER_MONTH_SQL = (
    "SELECT strftime(d, '%Y-%m') AS month_year, count(*) AS n FROM ("
    "SELECT TRY_CAST(substr(l, 16) AS DATE) AS d FROM ("
    "SELECT regexp_replace(unnest(string_split(value, chr(10))), '\\r$', '') AS l "
    "FROM reserva_bloques) WHERE starts_with(l, 'Fecha Llegada: ') "
    "AND regexp_full_match(substr(l, 16), '[0-9]{4}-[0-9]{2}-[0-9]{2}')) "
    "WHERE d IS NOT NULL GROUP BY 1")

RESERVATIONS_SINCE_SQL = with_loaded(
    "SELECT * FROM reservas WHERE fecha_llegada >= DATE '2025-01-01'", "reservas")

CLIENT_RESERVATIONS_SQL = with_loaded(
    "SELECT r.id_reserva, r.id_cliente, c.nombre, c.direccion, c.preferencias_dieteticas, "
    "r.fecha_llegada, r.fecha_salida, r.tipo_habitacion, r.preferencias_comida, "
    "r.id_habitacion, r.id_restaurante FROM reservas r "
    "JOIN clientes_actuales c ON c.id_cliente = r.id_cliente",
    "reservas", "clientes_actuales")

RESERVATIONS_BY_ROOM_TYPE_SQL = with_loaded(
    "SELECT tipo_habitacion, count(*) AS n FROM reservas GROUP BY 1", "reservas")
