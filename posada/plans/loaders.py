"""Loaders: raw inputs to typed, validated warehouse tables.

Each loader is a pure function from raw DataFrames to the loaded table (and,
where the input can be refused, a quarantine). Writing is left to
:mod:`posada.plans.warehouse`, so the same plan feeds a file, a table or an
analysis directly.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from posada.functions.labels import block_lines, header_id, label_value_in_lines
from posada.functions.text import parse_flag, strict_bigint, strict_date
from posada.schemas import (DATE_COLUMNS, INTEGER_COLUMNS, RESERVATION_COLUMNS,
                            RESERVATION_LABELS)
from posada.session import shared_dir


class Loaded(NamedTuple):
    table: DataFrame
    quarantine: DataFrame


def reservation_fields(blocks: DataFrame) -> DataFrame:
    """Per block: ``posicion``, the header id text and the seven raw label values.

    Blocks without a valid header have a null ``id_text``. The block is split
    into lines once, in its own projection, and every label reads that array.
    """
    lines = blocks.select("posicion", header_id("value").alias("id_text"),
                          block_lines("value").alias("_lines"))
    return lines.select(
        "posicion", "id_text",
        *[label_value_in_lines(F.col("_lines"), label).alias(col)
          for label, col in RESERVATION_LABELS.items()],
    )


def type_reservation(fields: DataFrame, id_col: str = "id_text") -> DataFrame:
    """Type raw reservation text: integers and dates strictly, empty text as null."""
    def typed(col: str):
        value = F.when(F.col(col) != "", F.col(col))
        if col in INTEGER_COLUMNS:
            return strict_bigint(value)
        if col in DATE_COLUMNS:
            return strict_date(value)
        return value
    return fields.select(
        *[c for c in fields.columns if c not in RESERVATION_LABELS.values() and c != id_col],
        strict_bigint(F.col(id_col)).alias("id_reserva"),
        *[typed(c).alias(c) for c in RESERVATION_LABELS.values()],
    )


def parse_reservation_blocks(blocks: DataFrame) -> Loaded:
    """Typed reservations, one row per ``id_reserva``, and the quarantined blocks.

    Among valid blocks sharing an id, the one with the greatest ``posicion``
    wins. The choice is a first-row-per-id window, which Spark plans as a
    group limit with a map-side partial step (a repeated id is cut to one row
    per task before the shuffle). The window reads only the id and position,
    so a query that uses a few reservation columns never parses the others.
    """
    fields = reservation_fields(blocks)
    valid = type_reservation(fields.where(F.col("id_text").isNotNull()))
    newest_first = Window.partitionBy("id_reserva").orderBy(F.desc("posicion"))
    latest = (valid.withColumn("_rank", F.row_number().over(newest_first))
              .where(F.col("_rank") == 1)
              .select(*RESERVATION_COLUMNS))
    quarantine = blocks.where(header_id("value").isNull())
    return Loaded(latest, quarantine)


def load_reservations(blocks: DataFrame) -> DataFrame:
    return parse_reservation_blocks(blocks).table


def valid_blocks(blocks: DataFrame) -> DataFrame:
    """Blocks whose first line is a valid header, with that header's id."""
    return (blocks.select("posicion", header_id("value").alias("id_text"))
            .where(F.col("id_text").isNotNull())
            .select("posicion", F.col("id_text").cast("bigint").alias("id_reserva")))


def load_clients(docs: DataFrame) -> DataFrame:
    """One current row per client: the document with the greatest ``_id``.

    Fields are copied exactly; the preference field is renamed. The choice is
    a first-row-per-client window (a group limit with a map-side partial step),
    so unused fields are pruned from the scan.
    """
    newest_first = Window.partitionBy("id_cliente").orderBy(F.desc("_id"))
    return (docs.withColumn("_rank", F.row_number().over(newest_first))
            .where(F.col("_rank") == 1)
            .select("id_cliente", "nombre", "direccion",
                    F.col("preferencias_alimenticias").alias("preferencias_dieteticas")))


def parse_menus(menus: DataFrame) -> Loaded:
    """Typed menus and the ids whose rows conflict.

    Rows repeated verbatim count once; an id whose rows differ in any column is
    quarantined. Comparing the smallest and largest row of each id finds
    conflicts in one aggregation with map-side partial results.
    """
    row = F.struct("precio", "disponibilidad", "id_restaurante")
    per_id = menus.groupBy("id_menu").agg(F.min(row).alias("lo"), F.max(row).alias("hi"))
    same = F.col("lo").eqNullSafe(F.col("hi"))
    table = (per_id.where(same)
             .select("id_menu", F.col("lo.precio").alias("precio"),
                     parse_flag(F.col("lo.disponibilidad")).alias("disponibilidad"),
                     F.col("lo.id_restaurante").alias("id_restaurante")))
    quarantine = menus.join(per_id.where(~same).select("id_menu"), "id_menu", "left_semi")
    return Loaded(table, quarantine)


def load_menus(menus: DataFrame) -> DataFrame:
    return parse_menus(menus).table


def load_dishes(platos: DataFrame) -> DataFrame:
    """Dishes with ``platoID`` renamed ``id_plato``; everything else copied."""
    return platos.select(F.col("platoID").alias("id_plato"), "nombre", "ingredientes", "alergenos")


def parse_employees(empleados: DataFrame) -> Loaded:
    """Employees with a typed hire date, and the rows whose non-empty date did not parse."""
    typed = empleados.select("id_empleado", "nombre", "puesto",
                             "fecha_contratacion",
                             strict_date("fecha_contratacion").alias("_fecha"))
    table = typed.select("id_empleado", "nombre", "puesto",
                         F.col("_fecha").alias("fecha_contratacion"))
    bad = (typed.where(F.col("_fecha").isNull() & (F.trim("fecha_contratacion") != ""))
           .select("id_empleado", "nombre", "puesto", "fecha_contratacion"))
    return Loaded(table, bad)


def load_employees(empleados: DataFrame) -> DataFrame:
    return parse_employees(empleados).table


def load_hotels(hoteles: DataFrame) -> DataFrame:
    """Hotels, all four columns copied; the employee list stays text."""
    return hoteles.select("id_hotel", "nombre", "direccion", "id_empleados")


def load_documents(docs: DataFrame) -> DataFrame:
    """One document per distinct ``_id``; verbatim repeats collapse.

    Rows equal in ``_id`` are copies, so any one of them stands for the group.
    """
    one_copy = Window.partitionBy("_id").orderBy("id_cliente")
    return (docs.withColumn("_rank", F.row_number().over(one_copy))
            .where(F.col("_rank") == 1)
            .select("_id", "id_cliente", "nombre", "direccion", "preferencias_alimenticias"))


def assign_serial_keys(blocks: DataFrame, start: int = 0) -> DataFrame:
    """Number valid blocks ``start + 1 ..`` in export order, without gaps.

    A global rank would pull every block through one task. Instead the blocks
    are range-partitioned on ``posicion`` and sorted within each partition;
    a row's rank inside its partition is read from the partition-local row
    number, the (few) partition sizes become offsets, and the offsets are
    broadcast back. Range bounds come from sampling, so the ranged rows are
    checkpointed to the shared folder once: the sizes and the numbering then
    read the very same partitions, also after a lost executor. There is no
    second shuffle of the blocks.
    """
    valid = valid_blocks(blocks).select("posicion")
    spark = blocks.sparkSession
    shared_dir(spark)
    # As many ranges as the scan has splits (at least the shuffle setting), so
    # a range holds about one input split's worth of blocks.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (valid.repartitionByRange(parts, "posicion").sortWithinPartitions("posicion")
              .select("posicion", F.spark_partition_id().alias("_part"),
                      F.monotonically_increasing_id().alias("_row_id"))
              .checkpoint())
    counts = ranged.groupBy("_part").agg(F.count("*").alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    # The row id is the partition id in the upper 31 bits and the row's
    # position within the partition in the lower 33.
    rank_in_part = F.col("_row_id") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    return (ranged.join(F.broadcast(offsets), "_part")
            .select("posicion",
                    (F.lit(start) + F.col("_before") + rank_in_part + 1).cast("bigint").alias("id_serial")))


# Reference SQL (DuckDB) for the loaded tables, over views named as the raw
# tables. Each is a query body; :func:`with_loaded` puts the ones a query needs
# in front of it as named subqueries.

def block_label_sql(label: str) -> str:
    line = f"list_filter(lines, lambda l: starts_with(l, '{label}:'))[-1]"
    return (f"nullif(trim(regexp_replace(substr({line}, {len(label) + 2}), '\\r$', ''), "
            f"' ' || chr(9)), '')")


def int_sql(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[0-9]{{1,18}}') THEN CAST({expr} AS BIGINT) END"


def date_sql(expr: str) -> str:
    return (f"CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN TRY_CAST({expr} AS DATE) END")


def _typed_label_sql(label: str, col: str) -> str:
    raw = block_label_sql(label)
    if col in INTEGER_COLUMNS:
        return int_sql(raw)
    if col in DATE_COLUMNS:
        return date_sql(raw)
    return raw


VALID_BLOCKS_SQL = (
    "SELECT posicion, value, CAST(id_text AS BIGINT) AS id_reserva, lines FROM ("
    "SELECT posicion, value, "
    "regexp_extract(value, '^\\*\\*\\* Reserva ([0-9]{1,18}) \\*\\*\\*\\r?(\\n|$)', 1) AS id_text, "
    "string_split(value, chr(10)) AS lines FROM reserva_bloques) WHERE id_text <> ''"
)

LOADED_RESERVATIONS_SQL = (
    "SELECT id_reserva, "
    + ", ".join(f"{_typed_label_sql(lbl, col)} AS {col}" for lbl, col in RESERVATION_LABELS.items())
    + f" FROM ({VALID_BLOCKS_SQL}) "
    "QUALIFY row_number() OVER (PARTITION BY id_reserva ORDER BY posicion DESC) = 1"
)

CURRENT_CLIENTS_SQL = (
    "SELECT id_cliente, nombre, direccion, preferencias_alimenticias AS preferencias_dieteticas "
    "FROM clientes QUALIFY row_number() OVER (PARTITION BY id_cliente ORDER BY _id DESC) = 1"
)

LOADED_MENUS_SQL = (
    "SELECT id_menu, any_value(precio) AS precio, "
    "CASE lower(regexp_replace(any_value(disponibilidad), '^\\s+|\\s+$', '', 'g')) "
    "WHEN 'true' THEN true WHEN 'false' THEN false END AS disponibilidad, "
    "any_value(id_restaurante) AS id_restaurante "
    "FROM (SELECT DISTINCT id_menu, precio, disponibilidad, id_restaurante FROM menus) "
    "GROUP BY id_menu HAVING count(*) = 1"
)

LOADED_DISHES_SQL = "SELECT platoID AS id_plato, nombre, ingredientes, alergenos FROM platos"

LOADED_EMPLOYEES_SQL = (
    "SELECT id_empleado, nombre, puesto, " + date_sql("fecha_contratacion")
    + " AS fecha_contratacion FROM empleados"
)

LOADED_SQL = {
    "reservas": LOADED_RESERVATIONS_SQL,
    "clientes_actuales": CURRENT_CLIENTS_SQL,
    "menus_cargados": LOADED_MENUS_SQL,
    "platos_cargados": LOADED_DISHES_SQL,
    "empleados_cargados": LOADED_EMPLOYEES_SQL,
}


def with_loaded(body: str, *names: str) -> str:
    """Prefix a query body with the loaded tables it reads."""
    if not names:
        return body
    return "WITH " + ", ".join(f"{n} AS ({LOADED_SQL[n]})" for n in names) + " " + body


LOAD_RESERVATIONS_SQL = with_loaded("SELECT * FROM reservas", "reservas")
LOAD_CLIENTS_SQL = CURRENT_CLIENTS_SQL
LOAD_MENUS_SQL = LOADED_MENUS_SQL
LOAD_DISHES_SQL = LOADED_DISHES_SQL
LOAD_EMPLOYEES_SQL = LOADED_EMPLOYEES_SQL
LOAD_HOTELS_SQL = "SELECT id_hotel, nombre, direccion, id_empleados FROM hoteles"
LOAD_DOCUMENTS_SQL = (
    "SELECT DISTINCT _id, id_cliente, nombre, direccion, preferencias_alimenticias FROM clientes"
)
ASSIGN_SERIAL_KEYS_SQL = (
    f"SELECT posicion, row_number() OVER (ORDER BY posicion) AS id_serial FROM ({VALID_BLOCKS_SQL})"
)
