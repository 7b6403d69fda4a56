"""Streaming jobs: final results equal the batch plans, restarts add nothing."""

from __future__ import annotations

import json
from datetime import timedelta
import os
import shutil
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from posada.plans import channels, jobs, loaders
from posada.schemas import RAW
from posada.streaming import jobs as streams
from posada.streaming.sources import stream_files
from tests.conftest import as_bag


def _folder_with(src_file: str, names: list[str]) -> str:
    """A fresh input folder holding copies of table files (a file source watches folders)."""
    d = tempfile.mkdtemp(prefix="stream-in-")
    for i, n in enumerate(names):
        shutil.copy(src_file, os.path.join(d, n))
    return d


def test_messages_dedup_keeps_smallest_offset_and_survives_restart(spark, sf001):
    src = f"{sf001}/reserva_mensajes.parquet"
    folder = _folder_with(src, ["part-0.parquet"])
    out, cp = tempfile.mkdtemp(prefix="dedup-"), tempfile.mkdtemp(prefix="dedup-cp-")
    msgs = stream_files(spark, folder, RAW["reserva_mensajes"])
    streams.run_to_end(streams.stream_reservation_dedup(msgs, out, cp, available_now=True))
    first = streams.first_copies(spark, out)
    raw = spark.read.parquet(src)
    want = raw.groupBy("value").agg(F.min("msg_offset").alias("msg_offset"))
    assert as_bag(first.select("msg_offset", "value").collect()) == as_bag(want.select("msg_offset", "value").collect())
    # Restart on the same checkpoint with the same input plus a full redelivery of it.
    shutil.copy(src, os.path.join(folder, "part-1.parquet"))
    streams.run_to_end(streams.stream_reservation_dedup(
        stream_files(spark, folder, RAW["reserva_mensajes"]), out, cp, available_now=True))
    assert as_bag(streams.first_copies(spark, out).collect()) == as_bag(
        want.select("msg_offset", "value").collect())
    # The redelivered messages were seen, but not written again.
    assert spark.read.parquet(out).count() == want.count()


def test_arrivals_per_day_equals_batch_count(spark, sf001):
    got = jobs.stream_arrivals_per_day(spark, sf001)
    raw = spark.read.parquet(f"{sf001}/reserva_mensajes.parquet").dropDuplicates(["value"])
    parsed = channels.parse_reservation_messages(raw).where(F.col("fecha_llegada").isNotNull())
    want = parsed.groupBy("fecha_llegada").agg(F.count("*").alias("n"))
    assert as_bag(got.collect()) == as_bag(want.collect())


def test_messages_per_hour_counts_every_message(spark, sf001):
    got = jobs.stream_messages_per_hour(spark, sf001)
    raw = spark.read.parquet(f"{sf001}/reserva_mensajes.parquet")
    want = raw.groupBy(F.date_trunc("hour", "ts_kafka").alias("inicio")).agg(F.count("*").alias("n"))
    assert as_bag(got.collect()) == as_bag(want.collect())


def test_bad_messages_reasons(spark, sf001):
    got = jobs.stream_bad_messages(spark, sf001).collect()
    table = pq.read_table(f"{sf001}/reserva_mensajes.parquet").to_pandas()
    want = {}
    for off, v in zip(table.msg_offset, table.value):
        try:
            obj = json.loads(v.decode("utf-8"))
        except (UnicodeDecodeError, ValueError):
            want[off] = "malformed"
            continue
        if not isinstance(obj, dict):
            want[off] = "malformed"
            continue
        rid = obj.get("ID Reserva")
        text = None if rid is None else str(rid).strip(" \t")
        if text is None or not (text.isascii() and text.isdigit() and 1 <= len(text) <= 18):
            want[off] = "missing_id"
    assert {r.msg_offset: r.motivo for r in got} == want


def test_client_upsert_does_not_depend_on_batch_boundaries(spark, sf001):
    src = f"{sf001}/clientes.parquet"
    table = pq.read_table(src)
    folder = tempfile.mkdtemp(prefix="clients-in-")
    # Documents arrive in two files in reverse order of the table, one file per batch.
    half = table.num_rows // 2
    pq.write_table(table.slice(half), os.path.join(folder, "a.parquet"))
    pq.write_table(table.slice(0, half), os.path.join(folder, "b.parquet"))
    out, cp = tempfile.mkdtemp(prefix="clients-"), tempfile.mkdtemp(prefix="clients-cp-")
    docs = stream_files(spark, folder, RAW["clientes"], max_files_per_trigger=1)
    streams.run_to_end(streams.client_upsert_stream(docs, out, cp, available_now=True))
    got = streams.current_clients(spark, out)
    want = loaders.load_clients(spark.read.parquet(src))
    assert as_bag(got.collect()) == as_bag(want.collect())
    # A restart without new input changes nothing.
    streams.run_to_end(streams.client_upsert_stream(
        stream_files(spark, folder, RAW["clientes"]), out, cp, available_now=True))
    assert as_bag(streams.current_clients(spark, out).collect()) == as_bag(want.collect())


def test_clients_to_lake_keeps_every_row_and_restart_adds_nothing(spark, sf001):
    src = f"{sf001}/clientes.parquet"
    folder = _folder_with(src, ["part-0.parquet"])
    out, cp = tempfile.mkdtemp(prefix="lake-"), tempfile.mkdtemp(prefix="lake-cp-")
    cols = ["_id", "id_cliente", "nombre", "direccion", "preferencias_alimenticias"]
    for _ in range(2):
        streams.run_to_end(streams.stream_clients_to_lake(
            stream_files(spark, folder, RAW["clientes"]).select(*cols), out, cp, available_now=True))
    from posada.sources.files import scan_format
    got = scan_format(spark, "csv", out, streams.CLIENT_ROW, multiLine="true")
    want = spark.read.parquet(src).select(*cols)
    assert as_bag(got.collect()) == as_bag(want.collect())


def test_menu_dish_stream_equals_flat_graph(spark, sf001):
    assert as_bag(jobs.stream_menu_dishes(spark, sf001).collect()) == as_bag(
        jobs.flatten_menu_graph(spark, sf001).collect())


def test_hours_are_written_once_closed(spark, sf001):
    src = f"{sf001}/reserva_mensajes.parquet"
    folder = _folder_with(src, ["part-0.parquet"])
    out, cp = tempfile.mkdtemp(prefix="hours-"), tempfile.mkdtemp(prefix="hours-cp-")
    streams.run_to_end(streams.stream_messages_per_hour(
        stream_files(spark, folder, RAW["reserva_mensajes"]), out, cp, available_now=True))
    closed = spark.read.parquet(out)
    newest = spark.read.parquet(src).agg(F.max("ts_kafka")).first()[0]
    # Only hours ending at least three days before the newest message are closed, each once.
    assert closed.count() == closed.select("inicio").distinct().count() > 0
    assert closed.agg(F.max("inicio")).first()[0] <= newest.replace(tzinfo=None) - timedelta(days=3)
