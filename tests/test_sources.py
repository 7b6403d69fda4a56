"""Sources and publishers on small files written by the tests (values are made up)."""

from __future__ import annotations

import json
import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from posada.plans import channels, jobs
from posada.sources.documents import scan_documents
from posada.sources.files import (inline_table, scan_csv, scan_csv_inferred, scan_json_lines,
                                  scan_json_multiline, scan_parquet, scan_text)
from posada.streaming import jobs as streams
from posada.streaming.publish import encode_message_map, send_to_folder
from posada.streaming.sources import stream_files
from tests.conftest import as_bag


def _dir() -> str:
    return tempfile.mkdtemp(prefix="sources-")


def test_documents_accept_plain_and_extended_ids(spark):
    d = _dir()
    path = os.path.join(d, "docs.json")
    docs = [{"_id": {"$oid": "65a1b2c3d4e5f60718293a4b"}, "id_cliente": 1, "nombre": "Ana",
             "direccion": "Calle 1", "preferencias_alimenticias": "Vegana"},
            {"_id": "65a1b2c3d4e5f60718293a4c", "id_cliente": 2, "nombre": None,
             "direccion": "Calle 2", "preferencias_alimenticias": ""}]
    with open(path, "w", encoding="utf-8") as f:
        for doc in docs:
            f.write(json.dumps(doc) + "\n")
    got = {r._id: r for r in scan_documents(spark, path).collect()}
    assert set(got) == {"65a1b2c3d4e5f60718293a4b", "65a1b2c3d4e5f60718293a4c"}
    assert got["65a1b2c3d4e5f60718293a4c"].nombre is None
    assert got["65a1b2c3d4e5f60718293a4c"].preferencias_alimenticias == ""


def test_csv_json_text_and_parquet_sources(spark):
    d = _dir()
    csv_path = os.path.join(d, "rooms.csv")
    with open(csv_path, "w", encoding="utf-8-sig") as f:   # with a byte-order mark
        f.write('numero_habitacion,categoria,tarifa_por_noche\n1,"Deluxe, vista",120.50\n'
                '2,"Estandar ""A""",80.00\n')
    typed = scan_csv(spark, csv_path, "numero_habitacion bigint, categoria string, tarifa_por_noche decimal(12,2)")
    assert [tuple(r) for r in typed.orderBy("numero_habitacion").collect()] == [
        (1, "Deluxe, vista", Decimal("120.50")), (2, 'Estandar "A"', Decimal("80.00"))]
    inferred = scan_csv_inferred(spark, csv_path)
    assert dict(inferred.dtypes)["numero_habitacion"] == "int"
    lines_path = os.path.join(d, "rest.jsonl")
    with open(lines_path, "w") as f:
        f.write('{"id_restaurante": 1, "nombre": "A", "id_hotel": 3}\n{"id_restaurante": 2, "nombre": null}\n')
    arr_path = os.path.join(d, "rest.json")
    with open(arr_path, "w") as f:
        json.dump([{"id_restaurante": 1, "nombre": "A", "id_hotel": 3},
                   {"id_restaurante": 2, "nombre": None}], f, indent=2)
    schema = "id_restaurante bigint, nombre string, id_hotel bigint"
    assert as_bag(scan_json_lines(spark, lines_path, schema).collect()) == as_bag(
        scan_json_multiline(spark, arr_path, schema).collect())
    text_path = os.path.join(d, "t.txt")
    with open(text_path, "w") as f:
        f.write("uno dos\ntres\n")
    assert [r.value for r in scan_text(spark, text_path).collect()] == ["uno dos", "tres"]
    pq_path = os.path.join(d, "p")
    inline_table(spark, [(1, "x")], "a bigint, b string").write.parquet(pq_path)
    assert scan_parquet(spark, pq_path, "a bigint, b string").collect()[0].b == "x"


def test_reservation_messages_survive_the_folder_transport(spark, sf001):
    d = _dir()
    messages = encode_message_map(jobs.publish_reservations(spark, sf001))
    send_to_folder(messages, "value", os.path.join(d, "topic"))
    # Read the topic folder as a stream, as a consumer would, and decode every message.
    stream = stream_files(spark, os.path.join(d, "topic"), "value string", fmt="text")
    decoded = stream.select(F.from_json("value", "map<string,string>").alias("mensaje"))
    q = streams.stream_sink_memory(decoded, "published_reservations", os.path.join(d, "cp"))
    streams.run_to_end(q)
    got = spark.sql("SELECT mensaje FROM published_reservations").collect()
    want = jobs.publish_reservations(spark, sf001).select("mensaje").collect()
    assert as_bag(got) == as_bag(want)


def test_parsed_messages_type_like_blocks(spark):
    # Made-up topic rows: a number id, a padded value, a truncated message and an array.
    rows = [(1, b'{"ID Reserva": "10", "ID Cliente": 7, "Fecha Llegada": " 2024-01-02 ", "Canal": "web"}'),
            (2, b'{"ID Reserva": "11", "Fecha Llegada": "2024-02-30", "Tipo Habitacion": ""}'),
            (3, b'{"ID Reserva": "12", "ID Cliente": "'),
            (4, b'[1, 2]'),
            (5, b'{"ID Cliente": "9"}')]
    df = spark.createDataFrame(rows, "msg_offset bigint, value binary").withColumn(
        "ts_kafka", F.lit("2024-01-01 00:00:00").cast("timestamp"))
    got = {r.msg_offset: r for r in channels.parse_reservation_messages(df).collect()}
    assert sorted(got) == [1, 2]
    assert got[1].id_reserva == 10 and got[1].id_cliente == 7 and str(got[1].fecha_llegada) == "2024-01-02"
    assert got[2].fecha_llegada is None and got[2].tipo_habitacion is None
    reasons = {r.msg_offset: r.motivo for r in streams.bad_messages(df).collect()}
    assert reasons == {3: "malformed", 4: "malformed", 5: "missing_id"}


def test_kafka_rows_take_the_topic_table_names(spark):
    from posada.streaming.sources import topic_columns
    # Made-up rows in the column layout of Spark's Kafka source.
    kafka = spark.createDataFrame(
        [(None, b'{"ID Reserva": "1"}', "reservas_topic", 0, 5, "2024-01-01 10:00:00", 0)],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp string, "
        "timestampType int").withColumn("timestamp", F.col("timestamp").cast("timestamp"))
    rows = topic_columns(kafka)
    assert rows.columns == ["msg_offset", "particion", "topic", "ts_kafka", "key", "value"]
    assert channels.parse_reservation_messages(rows).first().id_reserva == 1
