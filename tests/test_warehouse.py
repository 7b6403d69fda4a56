"""Warehouse load jobs from raw files give the same tables as the loaders.

The raw files (text export, JSON array, CSV) are written by the tests from the
Parquet tables, so every value and null is known.
"""

from __future__ import annotations

import json
import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from posada.plans import jobs, warehouse
from posada.sinks.files import sink_csv
from tests.conftest import as_bag


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="warehouse-")


def test_reservations_from_text_export(spark, sf001):
    d = _scratch()
    table = pq.read_table(f"{sf001}/reserva_bloques.parquet").to_pandas().sort_values("posicion")
    export = os.path.join(d, "reservas.txt")
    with open(export, "w", encoding="utf-8", newline="") as f:
        f.write("".join(table.value))
    counts = warehouse.load_reservations_from_export(spark, export, os.path.join(d, "wh"))
    got = spark.read.parquet(os.path.join(d, "wh", "reservas"))
    assert as_bag(got.collect()) == as_bag(jobs.load_reservations(spark, sf001).collect())
    assert counts["reservas"] == got.count()


def test_clients_from_json_array(spark, sf001):
    d = _scratch()
    rows = pq.read_table(f"{sf001}/clientes.parquet").to_pylist()
    path = os.path.join(d, "clientes.json")
    with open(path, "w", encoding="utf-8") as f:
        json.dump(rows, f, ensure_ascii=False, indent=2)
    warehouse.load_clients_from_json(spark, path, os.path.join(d, "wh"))
    got = spark.read.parquet(os.path.join(d, "wh", "clientes"))
    assert as_bag(got.collect()) == as_bag(jobs.load_clients(spark, sf001).collect())


def test_csv_loaders_bind_columns_by_position(spark, sf001):
    d = _scratch()
    wh = os.path.join(d, "wh")
    for name, renamed in (("menus", {"id_menu": "menu", "precio": "price"}),
                          ("empleados", {"id_empleado": "id"}), ("hoteles", {}), ("platos", {})):
        df = spark.read.parquet(f"{sf001}/{name}.parquet")
        for old, new in renamed.items():
            df = df.withColumnRenamed(old, new)   # header names differ; position decides
        sink_csv(df, os.path.join(d, name))
    opts = {"nullValue": "\\N"}
    warehouse.load_menus_from_csv(spark, os.path.join(d, "menus"), wh, **opts)
    warehouse.load_employees_from_csv(spark, os.path.join(d, "empleados"), wh, **opts)
    warehouse.load_hotels_from_csv(spark, os.path.join(d, "hoteles"), wh, **opts)
    warehouse.load_dishes_from_csv(spark, os.path.join(d, "platos"), wh, **opts)
    for name, job in (("menus", jobs.load_menus), ("empleados", jobs.load_employees),
                      ("hoteles", jobs.load_hotels), ("platos", jobs.load_dishes)):
        got = spark.read.parquet(os.path.join(wh, name))
        assert as_bag(got.collect()) == as_bag(job(spark, sf001).collect()), name


def test_text_outputs(spark, sf001):
    d = _scratch()
    months = jobs.reservations_per_month(spark, sf001)
    warehouse.write_month_counts(months, os.path.join(d, "months"))
    lines = spark.read.text(os.path.join(d, "months")).collect()
    assert sorted(r.value for r in lines) == sorted(f"{r.month_year}\t{r.n}" for r in months.collect())
    graph = warehouse.write_menu_graph(spark, spark.read.parquet(f"{sf001}/menus.parquet"),
                                       spark.read.parquet(f"{sf001}/platos.parquet"),
                                       spark.read.parquet(f"{sf001}/relaciones.parquet"), os.path.join(d, "g"))
    assert graph["grafo_incluye"] == jobs.build_menu_graph(spark, sf001).count()
    warehouse.write_documents(spark.read.parquet(f"{sf001}/clientes.parquet"), os.path.join(d, "docs"))
    docs = spark.read.schema("_id string, id_cliente bigint, nombre string, direccion string, "
                             "preferencias_alimenticias string").json(os.path.join(d, "docs"))
    assert as_bag(docs.collect()) == as_bag(jobs.load_documents(spark, sf001).collect())
    assert docs.where(F.col("_id").isNull()).count() == 0


def test_word_counts_violations_and_client_messages(spark, sf001, odd):
    from posada.streaming import jobs as streams
    from posada.sinks.files import sink_text
    d = _scratch()
    words = spark.createDataFrame([("a", 2), ("", 1)], "word string, n bigint")
    warehouse.write_word_counts(words, os.path.join(d, "words"))
    assert sorted(r.value for r in spark.read.text(os.path.join(d, "words")).collect()) == ["\t1", "a\t2"]
    report = jobs.check_constraints(spark, odd)
    warehouse.write_violations(report, os.path.join(d, "violations"))
    assert spark.read.parquet(os.path.join(d, "violations")).count() == report.count()
    sink_text(spark.createDataFrame([("x y",)], "value string"), os.path.join(d, "text"))
    assert spark.read.text(os.path.join(d, "text")).first().value == "x y"
    # Client documents as topic messages, decoded.
    from posada.streaming.publish import client_messages
    messages = client_messages(jobs.load_documents(spark, sf001)).select(
        F.col("value").cast("binary").alias("value"))
    docs = streams.decode_client_messages(messages)
    assert as_bag(docs.collect()) == as_bag(jobs.load_documents(spark, sf001).collect())


def test_analyses_over_the_warehouse_equal_those_over_raw_tables(spark, sf001):
    from posada.plans import analyses
    from posada.plans.inputs import HotelInputs, WarehouseInputs
    root = os.path.join(_scratch(), "wh")
    counts = warehouse.build_warehouse(spark, sf001, root)
    assert counts["reservas"] == jobs.load_reservations(spark, sf001).count()
    raw, wh = HotelInputs(spark, sf001), WarehouseInputs(spark, sf001, root)
    for t in (raw, wh):
        t.result = [
            analyses.revenue_by_hotel(t.reservations, t.menus, t.restaurants).collect(),
            analyses.seasonal_preferences(t.reservations, t.clients).collect(),
            analyses.price_comparison(t.hotels, t.restaurants, t.menus).collect(),
            analyses.common_ingredients(t.dishes).collect(),
        ]
    for got, want in zip(wh.result, raw.result):
        assert as_bag(got) == as_bag(want)


def test_serial_keys_continue_across_loads(spark, sf001):
    blocks = spark.read.parquet(f"{sf001}/reserva_bloques.parquet")
    path = os.path.join(_scratch(), "serials")
    first = warehouse.append_serial_keys(spark, blocks, path)
    second = warehouse.append_serial_keys(spark, blocks, path)
    ids = sorted(r.id_serial for r in spark.read.parquet(path).collect())
    assert ids == list(range(1, second + 1)) and second == 2 * first
