"""Reservations from both channels: the text export and the message topic.

Messages carry the seven reservation labels and ``ID Reserva`` as JSON; a
message that does not decode, or has no usable reservation id, is skipped.
Parsed messages are typed exactly like exported blocks.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from posada.functions.codec import STRICT, decode_json, is_json_object, nothing_behind
from posada.functions.text import trim_blanks
from posada.plans.loaders import LOADED_RESERVATIONS_SQL, date_sql, int_sql, type_reservation
from posada.schemas import (DATE_COLUMNS, INTEGER_COLUMNS, RESERVATION_COLUMNS, RESERVATION_ID_LABEL,
                            RESERVATION_LABELS, RESERVATION_MESSAGE)
from posada.sinks.keyed import KeyedTable

#: Names of the variant types that are no numbers, and what JSON calls them.
JSON_TYPES = {"STRING": "string", "BOOLEAN": "boolean", "VOID": "null", "OBJECT": "object", "ARRAY": "array"}
#: Lets a variant's objects repeat a name; the last value counts.
VARIANT_REPEATS = "spark.sql.variant.allowDuplicateKeys"


def decode_reservation_messages(messages: DataFrame, *more: str) -> DataFrame:
    """Raw message fields as text plus ``_ok`` (decodes to a JSON object) and the columns named in ``more``."""
    decoded = messages.select("msg_offset", "ts_kafka", "value", *more,
                              decode_json(F.col("value"), RESERVATION_MESSAGE).alias("m"))
    return decoded.select(
        "msg_offset", "ts_kafka", "value", *more,
        is_json_object(F.col("value"), F.col("m")).alias("_ok"),
        trim_blanks(F.col("m")[RESERVATION_ID_LABEL]).alias("id_text"),
        *[trim_blanks(F.col("m")[label]).alias(col) for label, col in RESERVATION_LABELS.items()])


def parse_reservation_messages(messages: DataFrame, *more: str) -> DataFrame:
    """``msg_offset, ts_kafka``, the columns named in ``more`` and the typed reservation of every usable message."""
    fields = decode_reservation_messages(messages, *more).where(F.col("_ok")).drop("value", "_ok")
    typed = type_reservation(fields)
    return (typed.where(F.col("id_reserva").isNotNull())
            .select("msg_offset", "ts_kafka", *more, *RESERVATION_COLUMNS))


def all_reservation_records(reservas: DataFrame, messages: DataFrame) -> DataFrame:
    """Batch reservations and parsed messages in one record set, repeats kept."""
    batch = reservas.select(F.lit("batch").alias("source"), F.lit(None).cast("bigint").alias("msg_offset"),
                            *RESERVATION_COLUMNS)
    stream = parse_reservation_messages(messages).select(
        F.lit("stream").alias("source"), "msg_offset", *RESERVATION_COLUMNS)
    return batch.unionByName(stream)


def clients_in_both_channels(reservas: DataFrame, messages: DataFrame) -> DataFrame:
    """Distinct clients who booked through both the export and the topic."""
    batch = reservas.where(F.col("id_cliente").isNotNull()).select("id_cliente").distinct()
    stream = (parse_reservation_messages(messages).where(F.col("id_cliente").isNotNull())
              .select("id_cliente").distinct())
    return batch.join(stream, "id_cliente", "left_semi")


def reservation_upsert(reservas: DataFrame, messages: DataFrame) -> DataFrame:
    """Reservations after applying the topic's changes: per id, the latest message wins.

    Changes are reduced to their latest message per id with a group-limited
    window (cut map-side before the shuffle) and merged with a full outer
    join on the id, so reapplying the same messages gives the same table.
    """
    cols = [c for c in RESERVATION_COLUMNS if c != "id_reserva"]
    newest_first = Window.partitionBy("id_reserva").orderBy(F.desc("msg_offset"))
    latest = (parse_reservation_messages(messages)
              .withColumn("_rank", F.row_number().over(newest_first)).where(F.col("_rank") == 1)
              .select("id_reserva", F.lit(True).alias("_changed"),
                      *[F.col(c).alias(f"_new_{c}") for c in cols]))
    merged = reservas.join(latest, "id_reserva", "full")
    return merged.select("id_reserva", *[
        F.when(F.col("_changed"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) for c in cols])


def reservation_change_log(reservas: DataFrame, messages: DataFrame) -> DataFrame:
    """One row per message and field that it changed in its reservation, with the values before and after as text.

    A reservation's versions are its loaded row, if any, and then its messages by offset,
    partition and topic. The first version changes nothing.

    Only a reservation's first message is compared with the loaded row. Loading leaves the rows
    dealt out by reservation number, so they are joined where they lie and only messages are moved.
    """
    source = ["topic", "particion", "msg_offset", "ts_kafka"]
    fields = [c for c in RESERVATION_COLUMNS if c != "id_reserva"]
    in_order = Window.partitionBy("id_reserva").orderBy("msg_offset", "particion", "topic")
    versions = (parse_reservation_messages(messages, "topic", "particion").select("id_reserva", *source, F.struct(*fields).alias("state"))
                .withColumn("before", F.lag("state").over(in_order))
                .join(reservas.select("id_reserva", F.struct(*fields).alias("loaded")), "id_reserva", "left")
                .withColumn("before", F.coalesce("before", "loaded")))
    changes = F.array(*[F.struct(F.lit(c).alias("campo"), F.col("before")[c].cast("string").alias("antes"),
                                 F.col("state")[c].cast("string").alias("despues")) for c in fields])
    changed = F.filter(changes, lambda c: ~c["antes"].eqNullSafe(c["despues"]))
    return versions.where(F.col("before").isNotNull()).select(*source, "id_reserva", F.inline(changed))


def merge_reservations(table: KeyedTable, messages: DataFrame) -> None:
    """Apply the topic's changes to the stored reservations in place; see :func:`reservation_upsert`."""
    newest = Window.partitionBy("id_reserva").orderBy(F.desc("msg_offset"))
    changes = (parse_reservation_messages(messages).withColumn("_rank", F.row_number().over(newest)).where("_rank = 1")
               .select(*RESERVATION_COLUMNS))
    table.merge(changes, lambda stored, changed: stored.join(changed, "id_reserva", "left_anti").unionByName(changed))


def booking_lead_time(messages: DataFrame) -> DataFrame:
    """Days between a reservation's first message (broker date, UTC) and its arrival."""
    first = (parse_reservation_messages(messages).groupBy("id_reserva")
             .agg(F.min_by(F.struct("ts_kafka", "fecha_llegada"), F.col("msg_offset")).alias("f")))
    # The UTC calendar day of the broker time, whatever the session's time zone.
    utc_day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col("f.ts_kafka")) / 86400).cast("int"))
    lead = F.datediff(F.col("f.fecha_llegada"), utc_day)
    return (first.where(F.col("f.fecha_llegada").isNotNull())
            .groupBy(lead.cast("int").alias("dias_antelacion")).agg(F.count("*").alias("n")))


def message_field_profile(messages: DataFrame) -> DataFrame:
    """In how many messages each top-level field has which JSON type, to notice a producer that changes the format.

    Messages are parsed without a schema, as maps of variants, so unexpected names are
    found too; names are compared exactly. Of a name that repeats within a message the
    last value counts. Objects inside a value may repeat names only where the session
    sets ``VARIANT_REPEATS``.
    """
    text = F.col("value").cast("string")
    objects = (messages.where(F.is_valid_utf8(text) & nothing_behind(text))
               .select(F.map_entries(F.from_json(text, "map<string,variant>", STRICT)).alias("fields")))
    names = F.col("fields.key")
    last_ones = F.filter("fields", lambda field, i: F.array_position(F.slice(names, i + 2, F.size("fields")), field["key"]) == 0)
    fields = F.when(F.size(F.array_distinct(names)) < F.size(names), last_ones).otherwise(F.col("fields"))
    kind = F.regexp_extract(F.schema_of_variant("field.value"), "^[A-Z]+", 0)
    tipo = F.coalesce(F.create_map(*map(F.lit, chain(*JSON_TYPES.items())))[kind], F.lit("number"))
    return (objects.select(F.explode(fields).alias("field")).groupBy(F.col("field.key").alias("campo"), tipo.alias("tipo"))
            .agg(F.count("*").alias("n")))


# Reference SQL (DuckDB): messages decoded with DuckDB's JSON functions.

def _message_field_sql(label: str) -> str:
    return (f"nullif(trim(json_extract_string(j, '$.\"{label}\"'), ' ' || chr(9)), '')")


def _typed_message_sql() -> str:
    parts = [f"{int_sql(_message_field_sql(RESERVATION_ID_LABEL))} AS id_reserva"]
    for label, col in RESERVATION_LABELS.items():
        raw = _message_field_sql(label)
        if col in INTEGER_COLUMNS:
            parts.append(f"{int_sql(raw)} AS {col}")
        elif col in DATE_COLUMNS:
            parts.append(f"{date_sql(raw)} AS {col}")
        else:
            parts.append(f"{raw} AS {col}")
    return ", ".join(parts)


def parsed_messages_sql(source: str) -> str:
    """Typed reservation messages of a relation with the topic's columns."""
    return (f"SELECT msg_offset, ts_kafka, {_typed_message_sql()} FROM ("
            f"SELECT msg_offset, ts_kafka, CAST(decode(value) AS JSON) AS j FROM {source} "
            "WHERE json_valid(decode(value)) AND json_type(CAST(decode(value) AS JSON)) = 'OBJECT')")


PARSED_MESSAGES_SQL = parsed_messages_sql("reserva_mensajes")

_COLS = ", ".join(RESERVATION_COLUMNS)

ALL_RESERVATION_RECORDS_SQL = (
    f"WITH reservas AS ({LOADED_RESERVATIONS_SQL}), m AS ({PARSED_MESSAGES_SQL}) "
    f"SELECT 'batch' AS source, CAST(NULL AS BIGINT) AS msg_offset, {_COLS} FROM reservas "
    f"UNION ALL SELECT 'stream', msg_offset, {_COLS} FROM m WHERE id_reserva IS NOT NULL")

CLIENTS_IN_BOTH_CHANNELS_SQL = (
    f"WITH reservas AS ({LOADED_RESERVATIONS_SQL}), m AS ({PARSED_MESSAGES_SQL}) "
    "SELECT DISTINCT id_cliente FROM reservas WHERE id_cliente IN "
    "(SELECT id_cliente FROM m WHERE id_reserva IS NOT NULL AND id_cliente IS NOT NULL)")

RESERVATION_UPSERT_SQL = (
    f"WITH reservas AS ({LOADED_RESERVATIONS_SQL}), m AS ({PARSED_MESSAGES_SQL}), "
    f"latest AS (SELECT {_COLS} FROM m WHERE id_reserva IS NOT NULL "
    "QUALIFY row_number() OVER (PARTITION BY id_reserva ORDER BY msg_offset DESC) = 1) "
    f"SELECT * FROM latest UNION ALL SELECT * FROM reservas "
    "WHERE id_reserva NOT IN (SELECT id_reserva FROM latest)")

_VALUES_SQL = ", ".join(f"CAST({c} AS VARCHAR) AS {c}" for c in RESERVATION_COLUMNS if c != "id_reserva")

# Each field is compared on its own; offsets identify the messages of a partition and topic.
RESERVATION_CHANGE_LOG_SQL = (
    f"WITH reservas AS ({LOADED_RESERVATIONS_SQL}), m AS ("
    + " UNION ALL ".join(["SELECT NULL AS topic, NULL AS particion, NULL AS msg_offset, NULL AS ts_kafka, id_reserva, "
                          f"{_VALUES_SQL} FROM reservas",
                          f"SELECT r.topic, r.particion, r.msg_offset, r.ts_kafka, p.id_reserva, {_VALUES_SQL} "
                          f"FROM ({PARSED_MESSAGES_SQL}) p JOIN reserva_mensajes r USING (msg_offset) WHERE p.id_reserva IS NOT NULL"])
    + "), v AS (SELECT *, row_number() OVER w AS version FROM m "
    "WINDOW w AS (PARTITION BY id_reserva ORDER BY msg_offset NULLS FIRST)) "
    + " UNION ALL ".join(f"SELECT b.topic, b.particion, b.msg_offset, b.ts_kafka, b.id_reserva, '{c}' AS campo, a.{c} AS antes, "
                         f"b.{c} AS despues FROM v a JOIN v b ON b.id_reserva = a.id_reserva AND b.version = a.version + 1 "
                         f"WHERE a.{c} IS DISTINCT FROM b.{c}" for c in RESERVATION_COLUMNS if c != "id_reserva"))

BOOKING_LEAD_TIME_SQL = (
    f"WITH m AS ({PARSED_MESSAGES_SQL}), first AS (SELECT * FROM m WHERE id_reserva IS NOT NULL "
    "QUALIFY row_number() OVER (PARTITION BY id_reserva ORDER BY msg_offset) = 1) "
    "SELECT CAST(fecha_llegada - CAST(timezone('UTC', ts_kafka) AS DATE) AS INTEGER) AS dias_antelacion, "
    "count(*) AS n FROM first WHERE fecha_llegada IS NOT NULL GROUP BY 1")

STREAM_ARRIVALS_PER_DAY_SQL = (
    "SELECT fecha_llegada, count(*) AS n FROM ("
    + parsed_messages_sql("(SELECT min(msg_offset) AS msg_offset, any_value(ts_kafka) AS ts_kafka, value "
                          "FROM reserva_mensajes GROUP BY value)")
    + ") WHERE id_reserva IS NOT NULL AND fecha_llegada IS NOT NULL GROUP BY 1")
