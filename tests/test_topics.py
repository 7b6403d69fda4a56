"""Topics over the file transport: confirmed publishing, and consumers that are stopped and restarted."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

import pytest

from posada.functions.codec import decode_json, is_json_object
from posada.plans import channels, jobs
from posada.schemas import RESERVATION_MESSAGE
from posada.session import setting
from posada.sinks.files import sink_format
from posada.sources.files import scan_format
from posada.streaming import topics
from posada.streaming.jobs import run_to_end
from tests.conftest import as_bag

#: Texts that are no JSON object, though a lenient parser may find one in them. Made up for the test.
NO_OBJECTS = ['{"ID Reserva":"1"}]', '{"ID Reserva":"1"}] xyz', '{"a":1},{"a":2}', '{"a":1}],{"_":"1"}', '{"a":1} x', "[1]", "5", "null", "",
              '{"a":1', "{'a':1}", '{"a":NaN}', '{"a":1}],[{"a":1}']
OBJECTS = ['{"ID Reserva":"1"}', ' {"ID Reserva": 5} ', "{}", '{"a":{"b":[1,{"c":null}]},"ID Reserva":"7"}', '{"a":"]},[{"}']


def values(spark, texts: list) -> object:
    rows = [(i, text.encode() if isinstance(text, str) else text) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "msg_offset bigint, value binary")


def test_only_whole_objects_are_messages(spark):
    df = values(spark, [*NO_OBJECTS, *OBJECTS, b'{"a":"\xff"}', None])
    decoded = df.select("msg_offset", "value", decode_json(df["value"], RESERVATION_MESSAGE).alias("m"))
    good = {r[0] for r in decoded.where(is_json_object(decoded["value"], decoded["m"])).select("msg_offset").collect()}
    assert good == set(range(len(NO_OBJECTS), len(NO_OBJECTS) + len(OBJECTS)))


def test_published_topics_hold_every_message(spark, sf0001):
    counts = {r["topic"]: (r["n_enviados"], r["n_leidos"]) for r in jobs.publish_topics(spark, sf0001).collect()}
    due = {"reservas_topic": jobs.publish_reservations, "clientes_stream": jobs.publish_clients, "menus_stream": jobs.publish_menu_dishes}
    assert counts == {name: (job(spark, sf0001).count(),) * 2 for name, job in due.items()}


@dataclass(frozen=True)
class Unreliable(topics.FolderTopic):
    """Changes what it is given on its way."""

    change: Callable | None = None

    def send(self, messages):
        super().send(self.change(messages))


@pytest.mark.parametrize("change", [lambda m: m.limit(2), lambda m: m.union(m.limit(1)),
                                    lambda m: m.limit(2).union(m.limit(1))])
def test_lost_doubled_or_exchanged_messages_fail(spark, tmp_path, change):
    due = values(spark, ['{"a":1}', '{"a":2}', '{"a":3}']).select("value").coalesce(1)
    topic = Unreliable(str(tmp_path / "topic"), change=change)
    with pytest.raises(ValueError, match="clients"):
        topics.publish_topics(spark, {"clients": (due, topic)}, str(tmp_path / "outbox"))


#: Good and bad messages of each topic, made up for the test.
CLIENTS = [{"_id": "a", "id_cliente": 1, "nombre": 'x "y"\r\n\\N', "direccion": "\\N", "preferencias_alimenticias": ""},
           {"_id": "b", "id_cliente": -9223372036854775808, "nombre": None, "more": [1]}, {"_id": "", "id_cliente": 3, "nombre": " \\\\N "}]
BAD_CLIENTS = [{"_id": 5, "id_cliente": 1}, {"_id": "a", "id_cliente": "1"}, {"_id": "a", "id_cliente": 1.5}, {"_id": "a"},
               {"_id": "a", "id_cliente": 9223372036854775808}, {"_id": "a", "id_cliente": 1, "nombre": 5}, {"_id": None, "id_cliente": 1}]
DISHES = ['{"id_menu":1,"precio":12.50,"disponibilidad":true,"id_restaurante":null,"id_plato":7,"nombre":"null","ingredientes":"","alergenos":null}',
          '{"id_menu":"1 ","precio":"12.5","id_plato":"x"}', '{"id_menu":1,"precio":12.50,"id_plato":7}', '{"id_menu":1,"precio":12.50,"id_plato":7}']
DISH_ROWS = [("1", "12.50", "true", None, "7", "null", "", None), ("1 ", "12.5", None, None, "x", None, None, None),
             *[("1", "12.50", None, None, "7", None, None, None)] * 2]
CLIENT_FIELDS = ("_id", "id_cliente", "nombre", "direccion", "preferencias_alimenticias")

CASES = {
    "clients": ([json.dumps(c) for c in CLIENTS], [*map(json.dumps, BAD_CLIENTS), *NO_OBJECTS, b"\xff"],
                [tuple(c.get(name) for name in CLIENT_FIELDS) for c in CLIENTS], topics.client_topic_to_lake, topics.lake_clients),
    "dishes": (DISHES, ['{"id_menu":null,"id_plato":1}', '{"id_menu":1}', *NO_OBJECTS, b"\xff"], DISH_ROWS,
               topics.menu_dish_topic_to_lake, topics.lake_menu_dishes),
}


@pytest.mark.parametrize("case", sorted(CASES))
def test_consumer_stopped_between_its_two_writes(spark, tmp_path, monkeypatch, case):
    good, bad, rows, consume, read = CASES[case]
    topic = topics.FolderTopic(str(tmp_path / "topic"), files_per_batch=1)
    lake, quarantine, checkpoint = (str(tmp_path / name) for name in ("lake", "quarantine", "checkpoint"))
    mixed = [m for pair in zip(good, bad) for m in pair] + bad[len(good):]
    topic.send(values(spark, mixed[:4]).coalesce(1))
    topic.send(values(spark, mixed[4:]).coalesce(1))

    def stop(df, path):
        if path.startswith(quarantine) and path.endswith("=1"):
            raise OSError("stopped")
        topics_sink(df, path)

    topics_sink = topics.sink_parquet
    monkeypatch.setattr(topics, "sink_parquet", stop)
    with pytest.raises(Exception, match="stopped"):
        run_to_end(consume(topic.stream(spark), lake, quarantine, checkpoint, available_now=True))
    monkeypatch.setattr(topics, "sink_parquet", topics_sink)
    for _ in range(2):
        run_to_end(consume(topic.stream(spark), lake, quarantine, checkpoint, available_now=True))
        assert Counter(map(tuple, read(spark, lake).collect())) == Counter(rows)
        kept = Counter(bytes(r[0]) for r in topics.quarantined(spark, quarantine).collect())
        assert kept == Counter(m.encode() if isinstance(m, str) else m for m in bad)


def test_field_profile_equals_a_plain_parser(spark, sf001):
    odd = ['{"a":1,"a":"x"}', '{"A":1.5,"a ":true,"n":null}', '{"o":{"q":1,"q":2},"l":[]}', '{"h":123456789012345678901234567890123456789012}',
           '{"a":1}]', "[]", "{}", b'{"a":"\xff"}', None]
    table = spark.read.parquet(f"{sf001}/reserva_mensajes.parquet").select("msg_offset", "value")
    kinds = {str: "string", bool: "boolean", type(None): "null", dict: "object", list: "array"}
    for df in (values(spark, odd), table):
        want = Counter()
        for row in df.collect():
            try:
                fields = json.loads(bytes(row["value"]).decode()) if row["value"] is not None else None
            except ValueError:
                continue
            if isinstance(fields, dict):
                want.update((name, kinds.get(type(value), "number")) for name, value in fields.items())
        with setting(spark, channels.VARIANT_REPEATS, "true"):
            assert {(r[0], r[1]): r[2] for r in channels.message_field_profile(df).collect()} == want


def test_lake_csv_keeps_every_text(spark, tmp_path):
    texts = ["\\N", "\\\\N", "\\", "", None, "a\nb", "a\r\nb", " x ", '"', 'a,"b"', "N"]
    df = spark.createDataFrame([(i, text) for i, text in enumerate(texts)], "id int, text string")
    sink_format(df, "csv", str(tmp_path / "csv"))
    assert as_bag(scan_format(spark, "csv", str(tmp_path / "csv"), "id int, text string").collect()) == as_bag(df.collect())
