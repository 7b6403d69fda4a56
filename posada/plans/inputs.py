"""The hotel chain's inputs as one object, loaded once per job.

``HotelInputs`` reads the raw tables from a folder of Parquet files (one file
per table, named as the table) and exposes both the raw and the loaded form of
each. Properties build plans, not data: nothing is read until an action runs,
and only the columns a plan needs reach the scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from posada.plans import loaders
from posada.schemas import CLIENTES, EMPLEADOS, HOTELES, MENUS, PLATOS, RESERVAS
from posada.sources.tables import read_table


class HotelInputs:
    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    @cached_property
    def reservations(self) -> DataFrame:
        return loaders.load_reservations(self.raw("reserva_bloques"))

    @cached_property
    def clients(self) -> DataFrame:
        return loaders.load_clients(self.raw("clientes"))

    @cached_property
    def menus(self) -> DataFrame:
        return loaders.load_menus(self.raw("menus"))

    @cached_property
    def dishes(self) -> DataFrame:
        return loaders.load_dishes(self.raw("platos"))

    @cached_property
    def employees(self) -> DataFrame:
        return loaders.load_employees(self.raw("empleados"))

    @cached_property
    def hotels(self) -> DataFrame:
        return loaders.load_hotels(self.raw("hoteles"))

    @cached_property
    def restaurants(self) -> DataFrame:
        return self.raw("restaurantes")

    @cached_property
    def rooms(self) -> DataFrame:
        return self.raw("habitaciones")

    @cached_property
    def edges(self) -> DataFrame:
        return self.raw("relaciones")

    @cached_property
    def dishes_raw(self) -> DataFrame:
        return self.raw("platos")

    @cached_property
    def messages(self) -> DataFrame:
        return self.raw("reserva_mensajes")

    @cached_property
    def blocks(self) -> DataFrame:
        return self.raw("reserva_bloques")

    @cached_property
    def documents(self) -> DataFrame:
        return self.raw("clientes")


class WarehouseInputs(HotelInputs):
    """Inputs whose loaded tables come from a warehouse folder written by
    :func:`posada.plans.warehouse.build_warehouse`; the other tables (restaurants,
    rooms, edges, messages, raw documents) still come from ``base_dir``.

    Analyses then read a few Parquet columns of the loaded tables instead of
    parsing the reservation text again.
    """

    def __init__(self, spark: SparkSession, base_dir: str, warehouse_root: str):
        super().__init__(spark, base_dir)
        self.root = warehouse_root.rstrip("/")

    def loaded(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.root}/{name}")

    @cached_property
    def reservations(self) -> DataFrame:
        return self.loaded("reservas", RESERVAS)

    @cached_property
    def clients(self) -> DataFrame:
        return self.loaded("clientes", CLIENTES)

    @cached_property
    def menus(self) -> DataFrame:
        return self.loaded("menus", MENUS)

    @cached_property
    def dishes(self) -> DataFrame:
        return self.loaded("platos", PLATOS)

    @cached_property
    def employees(self) -> DataFrame:
        return self.loaded("empleados", EMPLEADOS)

    @cached_property
    def hotels(self) -> DataFrame:
        return self.loaded("hoteles", HOTELES)
