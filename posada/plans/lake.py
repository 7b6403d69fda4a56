"""Lake jobs: staging, snapshots and raw landing, each verified by reading back.

Verification compares the written data with its source as multisets through
order-independent fingerprints: the row count and the sums of two 64-bit row
hashes, each computed in one aggregation pass with map-side partial sums, so
the check costs a scan of each side and no shuffle. ``exact=True`` compares
the rows themselves (``exceptAll`` both ways) instead.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from posada.sinks.files import sink_format
from posada.sources.files import scan_format
from posada.sources.jdbc import scan_jdbc


class Landing(NamedTuple):
    name: str
    source: DataFrame
    fmt: str
    target: str
    schema: str


def fingerprint(df: DataFrame) -> tuple:
    """``(rows, sum of hash 1, sum of hash 2)`` of a DataFrame, whatever its row order.

    Each column is hashed together with its null flag, so moving a null to
    another column changes the hash; sums are exact decimals.
    """
    parts = []
    for c in df.columns:
        parts += [F.col(f"`{c}`"), F.col(f"`{c}`").isNull()]
    h1 = F.xxhash64(*parts).cast("decimal(38,0)")
    h2 = F.xxhash64(F.lit("posada"), *parts).cast("decimal(38,0)")
    row = df.agg(F.count("*").alias("n"), F.sum(h1).alias("h1"), F.sum(h2).alias("h2")).first()
    return (row["n"], row["h1"] or 0, row["h2"] or 0)


def same_rows(a: DataFrame, b: DataFrame, exact: bool = False) -> bool:
    """True when both DataFrames hold the same rows with the same multiplicities."""
    if exact:
        return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()
    return fingerprint(a) == fingerprint(b.select(*a.columns))


def _summary(spark: SparkSession, label: str, counts: list[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame(counts, f"{label} string, n bigint")


def land(spark: SparkSession, manifest: list[Landing], check: str = "rows",
         label: str = "dataset") -> DataFrame:
    """Write every dataset of the manifest to its target in its format, read it
    back with its declared schema and check it.

    ``check='rows'`` compares every row; ``check='count'`` compares counts only.
    Returns one row per dataset with the number of rows read back.
    """
    counts = []
    for item in manifest:
        source = item.source
        sink_format(source, item.fmt, item.target)
        back = scan_format(spark, item.fmt, item.target, item.schema).select(*source.columns)
        if check == "rows":
            src_print, back_print = fingerprint(source), fingerprint(back)
            if src_print[0] != back_print[0]:
                raise ValueError(f"{item.name}: wrote {src_print[0]} rows, read back {back_print[0]}")
            if src_print != back_print:
                raise ValueError(f"{item.name}: rows read back differ from the source")
            n_back = back_print[0]
        else:
            n_back, n_src = back.count(), source.count()
            if n_back != n_src:
                raise ValueError(f"{item.name}: wrote {n_src} rows, read back {n_back}")
        counts.append((item.name, n_back))
    return _summary(spark, label, counts)


def stage_restaurants_rooms(spark: SparkSession, restaurantes: DataFrame, habitaciones: DataFrame,
                            lake_root: str, rooms_header: bool = True) -> DataFrame:
    """Restaurants as JSON lines and rooms as CSV (with a header unless told
    otherwise), each replacing its location, then read back and compared."""
    root = lake_root.rstrip("/")
    rest_schema = "id_restaurante bigint, nombre string, id_hotel bigint"
    room_schema = "numero_habitacion bigint, categoria string, tarifa_por_noche decimal(12,2)"
    counts = []
    rest_path = f"{root}/restaurantes"
    sink_format(restaurantes, "json", rest_path)
    rest_back = scan_format(spark, "json", rest_path, rest_schema)
    rooms_path = f"{root}/habitaciones"
    sink_format(habitaciones, "csv", rooms_path, header=str(rooms_header).lower())
    rooms_back = scan_format(spark, "csv", rooms_path, room_schema, header=str(rooms_header).lower())
    for name, src, back in (("restaurantes", restaurantes, rest_back),
                            ("habitaciones", habitaciones, rooms_back)):
        src_print, back_print = fingerprint(src), fingerprint(back.select(*src.columns))
        if src_print != back_print:
            raise ValueError(f"{name}: rows read back differ from the source")
        counts.append((name, back_print[0]))
    return _summary(spark, "dataset", counts)


def warehouse_tables_over_jdbc(spark: SparkSession, url: str, properties: dict | None = None,
                               num_partitions: int = 8) -> dict[str, DataFrame]:
    """The employees and hotels tables of a JDBC warehouse, each read by
    ``num_partitions`` tasks over ranges of its numeric key."""
    return {
        "empleados": scan_jdbc(spark, url, "empleados", properties, "id_empleado", num_partitions),
        "hoteles": scan_jdbc(spark, url, "hoteles", properties, "id_hotel", num_partitions),
    }


def export_tables_to_lake(spark: SparkSession, tables: dict[str, DataFrame], lake_root: str) -> DataFrame:
    """Snapshot warehouse tables as Parquet, each replacing its previous snapshot.

    ``tables`` maps a table name to its DataFrame, typically from
    :func:`posada.sources.jdbc.scan_jdbc` with a keyed, parallel scan.
    """
    root = lake_root.rstrip("/")
    manifest = [Landing(name, df, "parquet", f"{root}/{name}",
                        ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields))
                for name, df in tables.items()]
    return land(spark, manifest, label="tabla")


# Reference SQL (DuckDB): rows per copied dataset.

STAGE_RESTAURANTS_ROOMS_SQL = (
    "SELECT 'restaurantes' AS dataset, count(*) AS n FROM restaurantes "
    "UNION ALL SELECT 'habitaciones', count(*) FROM habitaciones")

LAND_RAW_DATASETS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS dataset, count(*) AS n FROM {name}"
    for name in ("clientes", "restaurantes", "habitaciones", "menus", "platos"))

EXPORT_TABLES_TO_LAKE_SQL = (
    "SELECT 'empleados' AS tabla, count(*) AS n FROM empleados "
    "UNION ALL SELECT 'hoteles', count(*) FROM hoteles")
