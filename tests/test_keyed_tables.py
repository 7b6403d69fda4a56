"""Changes to keyed tables that are stopped half-way and run again."""

from __future__ import annotations

import pytest

from posada.plans import channels
from posada.plans.inputs import HotelInputs
from posada.schemas import RAW, RESERVAS
from posada.sinks.keyed import KeyedTable
from posada.streaming import jobs as streams
from posada.streaming.sources import stream_files
from tests.conftest import as_bag

SCHEMA = "id bigint, name string"


def newer(stored, changed):
    return stored.join(changed, "id", "left_anti").unionByName(changed)


def stop(*_):
    raise OSError("stopped")


def test_readers_see_all_of_a_change_or_nothing(spark, tmp_path, monkeypatch):
    table = KeyedTable(spark, str(tmp_path / "t"), SCHEMA, "id", buckets=4)
    assert table.read().collect() == [] and table.version() == -1
    table.replace(spark.createDataFrame([(i, "old") for i in range(20)] + [(None, "none")], SCHEMA))
    changes = spark.createDataFrame([(3, "new"), (100, "added")], SCHEMA)
    before = as_bag(table.read().collect())
    with monkeypatch.context() as patch:
        patch.setattr(KeyedTable, "publish", stop)
        with pytest.raises(OSError):
            table.merge(changes, newer)
    assert as_bag(table.read().collect()) == before
    kept = table.folders(0)
    for _ in range(2):
        table.merge(changes, newer, version=1)
        want = {i: "old" for i in range(20)} | {3: "new", 100: "added", None: "none"}
        assert {r["id"]: r["name"] for r in table.read().collect()} == want and table.read().count() == 22
    assert 0 < sum(table.folders(1)[bucket] == folder for bucket, folder in kept.items()) < 4
    with pytest.raises(RuntimeError):
        table.publish(1, kept)
    table.merge(changes.limit(0), newer)
    assert table.version() == 2 and table.read().count() == 22


def test_reservation_changes_after_a_stop(spark, odd, tmp_path, monkeypatch):
    t = HotelInputs(spark, odd)
    table = KeyedTable(spark, str(tmp_path / "reservas"), RESERVAS, "id_reserva")
    table.replace(t.reservations)
    with monkeypatch.context() as patch:
        patch.setattr(KeyedTable, "publish", stop)
        with pytest.raises(OSError):
            channels.merge_reservations(table, t.messages)
    for _ in range(2):
        channels.merge_reservations(table, t.messages)
        assert as_bag(table.read().collect()) == as_bag(channels.reservation_upsert(t.reservations, t.messages).collect())


def test_client_stream_after_a_stop(spark, odd, tmp_path, monkeypatch):
    table, checkpoint = str(tmp_path / "clients"), str(tmp_path / "checkpoint")

    def run():
        docs = stream_files(spark, f"{odd}/clientes.parquet", RAW["clientes"])
        streams.run_to_end(streams.client_upsert_stream(docs, table, checkpoint, available_now=True))

    publish = KeyedTable.publish

    def publish_and_stop(self, *args):
        publish(self, *args)
        stop()

    for action in (stop, publish_and_stop):
        with monkeypatch.context() as patch:
            patch.setattr(KeyedTable, "publish", action)
            with pytest.raises(Exception, match="stopped"):
                run()
    run()
    assert as_bag(streams.current_clients(spark, table).collect()) == as_bag(HotelInputs(spark, odd).clients.collect())
