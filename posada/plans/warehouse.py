"""Warehouse load jobs: raw files in, typed tables and quarantines out.

Each job reads its raw input with a declared schema, applies the matching
loader from :mod:`posada.plans.loaders`, and writes the table (replacing the
previous load) plus, where input can be refused, a quarantine next to it.
Tables are Parquet folders under a warehouse root; a JDBC warehouse is served
by :mod:`posada.sinks.jdbc` with the same DataFrames.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from posada.plans import loaders
from posada.plans.graph import build_menu_graph
from posada.plans.inputs import HotelInputs
from posada.schemas import HOTELES, RAW
from posada.sinks.files import sink_json, sink_key_value, sink_parquet
from posada.sources.export import read_reservation_export
from posada.sources.files import scan_csv, scan_csv_by_position, scan_json_lines, scan_json_multiline


def _table(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def load_reservations_from_export(spark: SparkSession, export_path: str, root: str) -> dict[str, int]:
    """Parse the text export; write ``reservas`` and ``reservas_cuarentena``."""
    loaded = loaders.parse_reservation_blocks(read_reservation_export(spark, export_path))
    sink_parquet(loaded.table, _table(root, "reservas"))
    sink_parquet(loaded.quarantine, _table(root, "reservas_cuarentena"))
    return _counts(spark, root, ["reservas", "reservas_cuarentena"])


def load_clients_from_json(spark: SparkSession, path: str, root: str, multiline: bool = True) -> dict[str, int]:
    """Client documents (a JSON array by default, JSON lines otherwise) to ``clientes``."""
    read = scan_json_multiline if multiline else scan_json_lines
    docs = read(spark, path, RAW["clientes"])
    sink_parquet(loaders.load_clients(docs), _table(root, "clientes"))
    return _counts(spark, root, ["clientes"])


def load_menus_from_csv(spark: SparkSession, path: str, root: str, **csv_options) -> dict[str, int]:
    """Menu CSV (columns by position) to ``menus`` and ``menus_cuarentena``."""
    raw = scan_csv_by_position(spark, path, RAW["menus"], **csv_options)
    loaded = loaders.parse_menus(raw)
    sink_parquet(loaded.table, _table(root, "menus"))
    sink_parquet(loaded.quarantine, _table(root, "menus_cuarentena"))
    return _counts(spark, root, ["menus", "menus_cuarentena"])


def load_dishes_from_csv(spark: SparkSession, path: str, root: str, **csv_options) -> dict[str, int]:
    """Dish CSV with a header (quoted commas, doubled quotes) to ``platos``."""
    raw = scan_csv(spark, path, RAW["platos"], **csv_options)
    sink_parquet(loaders.load_dishes(raw), _table(root, "platos"))
    return _counts(spark, root, ["platos"])


def load_employees_from_csv(spark: SparkSession, path: str, root: str, **csv_options) -> dict[str, int]:
    """Employee CSV (columns by position) to ``empleados``; unparsable hire dates
    are reported in ``empleados_fechas_invalidas``."""
    raw = scan_csv_by_position(spark, path, RAW["empleados"], **csv_options)
    loaded = loaders.parse_employees(raw)
    sink_parquet(loaded.table, _table(root, "empleados"))
    sink_parquet(loaded.quarantine, _table(root, "empleados_fechas_invalidas"))
    return _counts(spark, root, ["empleados", "empleados_fechas_invalidas"])


def load_hotels_from_csv(spark: SparkSession, path: str, root: str, **csv_options) -> dict[str, int]:
    """Hotel CSV (columns by position) to ``hoteles``; the employee list stays text."""
    raw = scan_csv_by_position(spark, path, HOTELES, **csv_options)
    sink_parquet(loaders.load_hotels(raw), _table(root, "hoteles"))
    return _counts(spark, root, ["hoteles"])


def last_serial(spark: SparkSession, path: str, column: str = "id_serial") -> int:
    """The largest serial number in an earlier load's table (0 when there is
    no such table yet); pass it as ``start`` to ``loaders.assign_serial_keys``."""
    try:
        table = spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0
    return table.agg(F.max(column)).first()[0] or 0


def append_serial_keys(spark: SparkSession, blocks: DataFrame, path: str) -> int:
    """Number a new export's valid blocks after the last number in ``path`` and
    append them there; returns the new last number."""
    start = last_serial(spark, path)
    keys = loaders.assign_serial_keys(blocks, start)
    keys.write.mode("append").parquet(path)
    return last_serial(spark, path)


def write_menu_graph(spark: SparkSession, menus_raw: DataFrame, platos: DataFrame, edges: DataFrame,
                     root: str) -> dict[str, int]:
    """Menu vertices, dish vertices and kept edges as three tables."""
    graph = build_menu_graph(loaders.load_menus(menus_raw), menus_raw, platos, edges)
    sink_parquet(graph.menus, _table(root, "grafo_menus"))
    sink_parquet(graph.dishes, _table(root, "grafo_platos"))
    sink_parquet(graph.edges, _table(root, "grafo_incluye"))
    return _counts(spark, root, ["grafo_menus", "grafo_platos", "grafo_incluye"])


def write_documents(documents: DataFrame, path: str) -> None:
    """The client collection as JSON lines, one document per distinct ``_id``."""
    sink_json(loaders.load_documents(documents), path)


def write_month_counts(counts: DataFrame, path: str) -> None:
    """``month_year<TAB>n`` text lines."""
    sink_key_value(counts.select("month_year", F.col("n").cast("string")), path, sep="\t")


def write_word_counts(counts: DataFrame, path: str) -> None:
    """``word<TAB>n`` text lines."""
    sink_key_value(counts.select("word", F.col("n").cast("string")), path, sep="\t")


def write_violations(report: DataFrame, path: str) -> None:
    sink_parquet(report, path)


def build_warehouse(spark: SparkSession, base_dir: str, root: str) -> dict[str, int]:
    """Load every raw table of ``base_dir`` once and write the loaded tables and
    quarantines under ``root`` (see :class:`posada.plans.inputs.WarehouseInputs`)."""
    raw = HotelInputs(spark, base_dir)
    loaded_res = loaders.parse_reservation_blocks(raw.blocks)
    loaded_menus = loaders.parse_menus(raw.raw("menus"))
    loaded_emp = loaders.parse_employees(raw.raw("empleados"))
    tables = {
        "reservas": loaded_res.table, "reservas_cuarentena": loaded_res.quarantine,
        "clientes": raw.clients, "menus": loaded_menus.table, "menus_cuarentena": loaded_menus.quarantine,
        "platos": raw.dishes, "empleados": loaded_emp.table,
        "empleados_fechas_invalidas": loaded_emp.quarantine, "hoteles": raw.hotels,
    }
    for name, df in tables.items():
        sink_parquet(df, _table(root, name))
    return _counts(spark, root, list(tables))


def _counts(spark: SparkSession, root: str, names: list[str]) -> dict[str, int]:
    return {n: spark.read.parquet(_table(root, n)).count() for n in names}
