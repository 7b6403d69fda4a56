"""Publishers: one JSON message per record, to a topic or a message folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posada.functions.codec import encode_json
from posada.functions.labels import header_id, label_map
from posada.schemas import RESERVATION_ID_LABEL, RESERVATION_LABELS

CLIENT_FIELDS = ("_id", "id_cliente", "nombre", "direccion", "preferencias_alimenticias")
MENU_DISH_FIELDS = ("id_menu", "precio", "disponibilidad", "id_restaurante",
                    "id_plato", "nombre", "ingredientes", "alergenos")


def reservation_messages(blocks: DataFrame) -> DataFrame:
    """``(posicion, mensaje)`` per valid block: label -> value, plus the reservation id.

    Values are kept as written (trimmed, empty stays empty); absent labels are
    absent keys; repeated blocks publish again.
    """
    with_id = blocks.select("posicion", "value", header_id("value").alias("_id"))
    valid = with_id.where(F.col("_id").isNotNull())
    return valid.select(
        "posicion",
        F.map_concat(label_map("value", list(RESERVATION_LABELS)),
                     F.create_map(F.lit(RESERVATION_ID_LABEL), F.col("_id"))).alias("mensaje"))


def client_messages(documents: DataFrame) -> DataFrame:
    """``(_id, value)``: each document as a JSON object with all five keys."""
    return documents.select("_id", encode_json(*CLIENT_FIELDS).alias("value"))


def menu_dish_messages(flat: DataFrame) -> DataFrame:
    """``(id_menu, id_plato, value)``: each menu-dish row as a JSON object."""
    return flat.select("id_menu", "id_plato", encode_json(*MENU_DISH_FIELDS).alias("value"))


def send_to_topic(messages: DataFrame, value: str, servers: str, topic: str,
                  key: str | None = None, **options) -> None:
    """Write messages (UTF-8 JSON text in ``value``) to a Kafka topic in one batch job."""
    cols = [F.col(value).cast("string").alias("value")]
    if key:
        cols.append(F.col(key).cast("string").alias("key"))
    (messages.select(*cols).write.format("kafka")
     .option("kafka.bootstrap.servers", servers).option("topic", topic)
     .options(**options).save())


def send_to_folder(messages: DataFrame, value: str, path: str) -> None:
    """Write messages as text lines into a message folder (file transport)."""
    messages.select(F.col(value).cast("string").alias("value")).write.mode("append").text(path)


def encode_message_map(messages: DataFrame, column: str = "mensaje") -> DataFrame:
    """The JSON text of a label map column, as the topic receives it."""
    return messages.withColumn("value", F.to_json(F.col(column)))


# Reference SQL (DuckDB): the label map of every valid block.

def _raw_label_sql(label: str) -> str:
    line = f"list_filter(lines, lambda l: starts_with(l, '{label}:'))[-1]"
    return f"trim(regexp_replace(substr({line}, {len(label) + 2}), '\\r$', ''), ' ' || chr(9))"


PUBLISH_RESERVATIONS_SQL = (
    "SELECT posicion, map_from_entries(list_filter(["
    + ", ".join(f"{{'key': '{lbl}', 'value': {_raw_label_sql(lbl)}}}" for lbl in RESERVATION_LABELS)
    + f"], lambda e: e.value IS NOT NULL) || [{{'key': '{RESERVATION_ID_LABEL}', 'value': id_text}}]) AS mensaje "
    "FROM (SELECT posicion, string_split(value, chr(10)) AS lines, "
    "regexp_extract(value, '^\\*\\*\\* Reserva ([0-9]{1,18}) \\*\\*\\*\\r?(\\n|$)', 1) AS id_text "
    "FROM reserva_bloques) WHERE id_text <> ''")

PUBLISH_CLIENTS_SQL = (
    "SELECT _id, to_json({'_id': _id, 'id_cliente': id_cliente, 'nombre': nombre, 'direccion': direccion, "
    "'preferencias_alimenticias': preferencias_alimenticias}) AS value FROM (SELECT DISTINCT _id, "
    "id_cliente, nombre, direccion, preferencias_alimenticias FROM clientes)")
