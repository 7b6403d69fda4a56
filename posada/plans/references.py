"""Ids that a table names but that the table they belong to does not hold."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posada.plans.inputs import HotelInputs
from posada.plans.catalog import HOTEL_STAFF_ROSTER_SQL, hotel_staff_roster
from posada.plans.loaders import with_loaded

#: Naming table, its columns with the table each refers to.
REFERENCES = {
    "reservas": {"id_cliente": "clientes", "id_habitacion": "habitaciones", "id_restaurante": "restaurantes"},
    "menus": {"id_restaurante": "restaurantes"},
    "relaciones": {"id_menu": "menus", "id_plato": "platos"},
    "restaurantes": {"id_hotel": "hoteles"},
    "habitaciones_hotel": {"numero_habitacion": "habitaciones", "id_hotel": "hoteles"},
    "hoteles": {"id_empleados": "empleados"},
}
#: The id column of each table that others refer to.
IDS = {"clientes": "id_cliente", "habitaciones": "numero_habitacion", "restaurantes": "id_restaurante", "menus": "id_menu",
       "platos": "platoID", "hoteles": "id_hotel", "empleados": "id_empleado"}


def missing_references(tables: HotelInputs) -> DataFrame:
    """One row per naming column and id without an owner, with the number of rows that name it.

    Reservations and menus are the loaded ones, a hotel's employees the entries of its list;
    an id exists if any raw row of its own table has it. Nulls refer to nothing.
    """
    roster = hotel_staff_roster(tables.raw("hoteles"), tables.raw("empleados"))
    naming = {"reservas": tables.reservations, "menus": tables.menus,
              "hoteles": roster.select(F.col("id_empleado").alias("id_empleados"))}

    def named(table: str) -> DataFrame:
        # All references of a table come from one pass over it.
        entries = F.array(*[F.struct(F.lit(column).alias("columna"), F.lit(owner).alias("owner"),
                                     F.col(column).cast("bigint").alias("clave"))
                            for column, owner in REFERENCES[table].items()])
        rows = naming[table] if table in naming else tables.raw(table)
        return rows.select(F.lit(table).alias("tabla"), F.inline(entries))

    counted = (reduce(DataFrame.unionByName, map(named, REFERENCES)).where(F.col("clave").isNotNull())
               .groupBy("tabla", "columna", "owner", "clave").agg(F.count("*").alias("n")))
    known = reduce(DataFrame.unionByName, [tables.raw(table).select(F.lit(table).alias("owner"), F.col(column).alias("clave"))
                                           for table, column in IDS.items()]).distinct()
    return counted.join(known, ["owner", "clave"], "left_anti").select("tabla", "columna", "clave", "n")


# Reference SQL (DuckDB): one anti-join per reference.

def _missing_references_sql() -> str:
    naming = {"menus": "menus_cargados", "hoteles": f"(SELECT id_empleado AS id_empleados FROM ({HOTEL_STAFF_ROSTER_SQL}))"}
    return with_loaded(" UNION ALL ".join(
        f"SELECT '{table}' AS tabla, '{column}' AS columna, {column} AS clave, count(*) AS n FROM {naming.get(table, table)} "
        f"WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT {IDS[owner]} FROM {owner} WHERE {IDS[owner]} IS NOT NULL) GROUP BY 3"
        for table, columns in REFERENCES.items() for column, owner in columns.items()), "reservas", "menus_cargados")


MISSING_REFERENCES_SQL = _missing_references_sql()
