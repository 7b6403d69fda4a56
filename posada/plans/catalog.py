"""Catalogue analyses: menu statistics, room types, staff rosters, reconciliation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from posada.functions.text import digit_runs
from posada.operators.describe import describe_numeric
from posada.plans.loaders import with_loaded

# Room categories of the hotel chain, as the room list names them.
ROOM_CATEGORIES = ("Estandar", "Deluxe", "Economica")


def describe_menu_prices(menus: DataFrame) -> DataFrame:
    """Count, mean, sample stddev, min and max of ``precio`` and ``id_restaurante``."""
    return describe_numeric(menus, ["precio", "id_restaurante"])


def menu_totals(menus: DataFrame) -> DataFrame:
    """One row: number of menus and exact sum of their prices."""
    return menus.agg(F.count("*").alias("n_menus"),
                     F.sum("precio").cast("decimal(38,2)").alias("total_precio"))


def unknown_room_types(reservas: DataFrame) -> DataFrame:
    """Reservations per raw room type and the catalogue category it matches, if any.

    The catalogue is a literal three-row table; matching ignores case and
    surrounding white space. It is joined after the counts, so the join sees
    one row per distinct raw value.
    """
    spark = reservas.sparkSession
    catalogue = spark.createDataFrame([(c, c.lower()) for c in ROOM_CATEGORIES],
                                      "canonico string, _match string")
    counts = reservas.groupBy("tipo_habitacion").agg(F.count("*").alias("n"))
    keyed = counts.withColumn("_match", F.lower(F.regexp_replace("tipo_habitacion", r"^\s+|\s+$", "")))
    return (keyed.join(F.broadcast(catalogue), "_match", "left")
            .select("tipo_habitacion", "canonico", "n"))


def hotel_staff_roster(hoteles: DataFrame, empleados: DataFrame) -> DataFrame:
    """One row per entry of each hotel's employee list, with the employee's name and post."""
    entries = hoteles.select("id_hotel", F.posexplode(digit_runs("id_empleados")).alias("pos", "txt"))
    staff = empleados.select("id_empleado", "nombre", "puesto")
    return (entries.select("id_hotel", (F.col("pos") + 1).cast("int").alias("posicion"),
                           F.col("txt").try_cast("bigint").alias("id_empleado"))
            .join(staff, "id_empleado", "left")
            .select("id_hotel", "posicion", "id_empleado", "nombre", "puesto"))


def restaurant_menu_reconciliation(restaurantes: DataFrame, menus: DataFrame) -> DataFrame:
    """Full comparison of the restaurant list with the restaurants menus name."""
    named = (menus.where(F.col("id_restaurante").isNotNull())
             .groupBy("id_restaurante").agg(F.count("*").alias("n_menus")))
    listed = restaurantes.select("id_restaurante", "nombre", F.lit(True).alias("_listed"))
    return (listed.join(named, "id_restaurante", "full")
            .select("id_restaurante", "nombre",
                    F.coalesce("_listed", F.lit(False)).alias("en_catalogo"),
                    F.coalesce("n_menus", F.lit(0)).cast("bigint").alias("n_menus")))


# Reference SQL (DuckDB).

DESCRIBE_MENU_PRICES_SQL = with_loaded(
    "SELECT 'count' AS statistic, CAST(count(precio) AS DOUBLE) AS precio, "
    "CAST(count(id_restaurante) AS DOUBLE) AS id_restaurante FROM menus_cargados "
    "UNION ALL SELECT 'mean', avg(CAST(precio AS DOUBLE)), avg(CAST(id_restaurante AS DOUBLE)) FROM menus_cargados "
    "UNION ALL SELECT 'stddev', stddev_samp(CAST(precio AS DOUBLE)), stddev_samp(CAST(id_restaurante AS DOUBLE)) "
    "FROM menus_cargados "
    "UNION ALL SELECT 'min', min(CAST(precio AS DOUBLE)), min(CAST(id_restaurante AS DOUBLE)) FROM menus_cargados "
    "UNION ALL SELECT 'max', max(CAST(precio AS DOUBLE)), max(CAST(id_restaurante AS DOUBLE)) FROM menus_cargados",
    "menus_cargados")

MENU_TOTALS_SQL = with_loaded(
    "SELECT count(*) AS n_menus, CAST(sum(precio) AS DECIMAL(38,2)) AS total_precio FROM menus_cargados",
    "menus_cargados")

UNKNOWN_ROOM_TYPES_SQL = with_loaded(
    "SELECT tipo_habitacion, CASE lower(regexp_replace(tipo_habitacion, '^\\s+|\\s+$', '', 'g')) "
    "WHEN 'estandar' THEN 'Estandar' WHEN 'deluxe' THEN 'Deluxe' WHEN 'economica' THEN 'Economica' END "
    "AS canonico, count(*) AS n FROM reservas GROUP BY 1", "reservas")

HOTEL_STAFF_ROSTER_SQL = (
    "SELECT h.id_hotel, CAST(x.pos AS INTEGER) AS posicion, x.id AS id_empleado, e.nombre, e.puesto "
    "FROM hoteles h, LATERAL (SELECT generate_subscripts(ids, 1) AS pos, unnest(ids) AS id FROM "
    "(SELECT list_transform(regexp_extract_all(h.id_empleados, '[0-9]+'), lambda t: CAST(t AS BIGINT)) AS ids)) x "
    "LEFT JOIN empleados e ON e.id_empleado = x.id")

RESTAURANT_MENU_RECONCILIATION_SQL = with_loaded(
    "SELECT coalesce(r.id_restaurante, m.id_restaurante) AS id_restaurante, r.nombre, "
    "r.id_restaurante IS NOT NULL AS en_catalogo, coalesce(m.n, 0) AS n_menus FROM restaurantes r "
    "FULL JOIN (SELECT id_restaurante, count(*) AS n FROM menus_cargados WHERE id_restaurante IS NOT NULL "
    "GROUP BY 1) m ON m.id_restaurante = r.id_restaurante", "menus_cargados")


# Menu price bands: lower edges of each band, in order; a price belongs to the
# last band whose edge it reaches. Prices of 1000 and more are implausible.
PRICE_BAND_EDGES = ((0, "<10"), (10, "10-20"), (20, "20-50"), (50, "50-1000"), (1000, ">=1000"))


def price_band(precio: Column) -> Column:
    band = F.lit(None).cast("string")
    for edge, name in PRICE_BAND_EDGES:
        band = F.when(precio >= F.lit(edge), F.lit(name)).otherwise(band)
    return F.when(precio.isNull(), F.lit("sin precio")).otherwise(F.coalesce(band, F.lit("<0")))


def menu_price_bands(menus: DataFrame) -> DataFrame:
    """Menus per restaurant, price band and availability, to spot missing and
    implausible prices."""
    return (menus.groupBy("id_restaurante", price_band(F.col("precio")).alias("banda"), "disponibilidad")
            .agg(F.count("*").alias("n"))
            .orderBy(F.asc_nulls_first("id_restaurante"), "banda", F.asc_nulls_first("disponibilidad")))


def hotel_staff_by_post(hoteles: DataFrame, empleados: DataFrame) -> DataFrame:
    """Entries of each hotel's employee list per post, posts compared without
    case or surrounding white space; unknown employees form a null post."""
    roster = hotel_staff_roster(hoteles, empleados)
    post = F.lower(F.regexp_replace("puesto", r"^\s+|\s+$", ""))
    return (roster.groupBy("id_hotel", post.alias("puesto")).agg(F.count("*").alias("n"))
            .orderBy("id_hotel", F.asc_nulls_first("puesto")))


MENU_PRICE_BANDS_SQL = with_loaded(
    "SELECT id_restaurante, CASE WHEN precio IS NULL THEN 'sin precio' WHEN precio >= 1000 THEN '>=1000' "
    "WHEN precio >= 50 THEN '50-1000' WHEN precio >= 20 THEN '20-50' WHEN precio >= 10 THEN '10-20' "
    "WHEN precio >= 0 THEN '<10' ELSE '<0' END AS banda, disponibilidad, count(*) AS n "
    "FROM menus_cargados GROUP BY 1, 2, 3", "menus_cargados")

HOTEL_STAFF_BY_POST_SQL = (
    "SELECT h.id_hotel, lower(regexp_replace(e.puesto, '^\\s+|\\s+$', '', 'g')) AS puesto, count(*) AS n "
    "FROM hoteles h, LATERAL (SELECT unnest(regexp_extract_all(h.id_empleados, '[0-9]+')) AS id) x "
    "LEFT JOIN empleados e ON e.id_empleado = CAST(x.id AS BIGINT) GROUP BY 1, 2")
