"""Topics from end to end: confirmed publishing, and consumers that feed the lake.

A topic is a Kafka topic or, without a broker, a folder of Parquet files with the
messages' bytes. A consumer writes each micro-batch to two places, usable rows to
the lake and all other messages to quarantine, both under the batch's number. A batch
that was stopped between the two is repeated on restart and replaces what it had written.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from posada.functions.codec import CORRUPT, STRICT, is_json_object
from posada.plans.lake import fingerprint
from posada.sinks.files import sink_csv, sink_parquet
from posada.sources.files import scan_format
from posada.streaming.jobs import BATCH, CLIENT_ROW, start_batches
from posada.streaming.publish import CLIENT_FIELDS, MENU_DISH_FIELDS, send_to_topic
from posada.streaming.sources import read_topic, stream_files, stream_source

MENU_DISH_ROW = ", ".join(f"{name} string" for name in MENU_DISH_FIELDS)


@dataclass(frozen=True)
class KafkaTopic:
    servers: str
    name: str

    def send(self, messages: DataFrame) -> None:
        send_to_topic(messages, "value", self.servers, self.name)

    def read(self, spark: SparkSession) -> DataFrame:
        return read_topic(spark, self.servers, self.name).select("value")

    def stream(self, spark: SparkSession) -> DataFrame:
        return stream_source(spark, self.servers, self.name, "earliest").select("value")


@dataclass(frozen=True)
class FolderTopic:
    """Messages as Parquet files in a folder; each file that is added is delivered once."""

    path: str
    files_per_batch: int | None = None

    def send(self, messages: DataFrame) -> None:
        messages.select(F.col("value").cast("binary").alias("value")).write.mode("append").parquet(self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema("value binary").parquet(self.path)

    def stream(self, spark: SparkSession) -> DataFrame:
        return stream_files(spark, self.path, "value binary", max_files_per_trigger=self.files_per_batch)


Topic = KafkaTopic | FolderTopic


def publish_topics(spark: SparkSession, due: dict[str, tuple[DataFrame, Topic]], outbox: str) -> DataFrame:
    """Send each topic its messages (column ``value``), read all topics back and compare.

    The messages are first written to ``outbox``, so that what was due stays the same when
    the sources change meanwhile. The topics must be empty before. A message that is lost,
    changed, sent twice or not due makes the job fail. Returns per topic how many
    messages were due and how many were read.
    """
    for name, (messages, topic) in due.items():
        messages.select(F.col("value").cast("binary").alias("value")).write.parquet(f"{outbox}/{name}")
        topic.send(spark.read.parquet(f"{outbox}/{name}"))
    rows = []
    for name, (_, topic) in due.items():
        sent, read = fingerprint(spark.read.parquet(f"{outbox}/{name}")), fingerprint(topic.read(spark))
        if sent != read:
            raise ValueError(f"{name}: {sent[0]} messages were due and {read[0]} read back, or some of them differ")
        rows.append((name, sent[0], read[0]))
    return spark.createDataFrame(rows, "topic string, n_enviados bigint, n_leidos bigint")


def typed_fields(messages: DataFrame, names: tuple[str, ...]) -> DataFrame:
    """``value``, each declared field with its JSON type kept, and ``_ok``: the message is one JSON object."""
    schema = ", ".join(f"`{name}` variant" for name in names) + f", {CORRUPT} string"
    parsed = messages.select("value", F.from_json(F.col("value").cast("string"), schema,
                                                  {**STRICT, "columnNameOfCorruptRecord": CORRUPT}).alias("m"))
    return parsed.select("value", is_json_object(F.col("value"), F.col("m")).alias("_ok"), *[F.col("m")[name].alias(name) for name in names])


def json_type(field: str) -> Column:
    """``STRING``, ``BIGINT``, ``BOOLEAN``, ``VOID`` for JSON null and so on; null for an absent field."""
    return F.schema_of_variant(field)


def text_of(field: str) -> Column:
    return F.col(field).cast("string")


def client_rows(messages: DataFrame) -> DataFrame:
    """Client documents from topic messages, with ``value`` and ``_good``.

    A message is good if ``_id`` is text, ``id_cliente`` a whole number of at most 64 bits,
    and each other field text, null or absent.
    """
    fields = typed_fields(messages, CLIENT_FIELDS)
    good = F.col("_ok") & (json_type("_id") == "STRING") & (json_type("id_cliente") == "BIGINT")
    for name in CLIENT_FIELDS[2:]:
        good = good & F.coalesce(json_type(name), F.lit("VOID")).isin("STRING", "VOID")
    return fields.select("value", F.coalesce(good, F.lit(False)).alias("_good"), text_of("_id").alias("_id"),
                         F.try_variant_get("id_cliente", "$", "bigint").alias("id_cliente"),
                         *[text_of(name).alias(name) for name in CLIENT_FIELDS[2:]])


def menu_dish_rows(messages: DataFrame) -> DataFrame:
    """Menu-dish rows as text from topic messages, with ``value`` and ``_good``.

    A message is good if neither id is null or absent. A price that came as a number has two decimals.
    """
    fields = typed_fields(messages, MENU_DISH_FIELDS)
    price = (F.when(json_type("precio") == "STRING", text_of("precio"))
             .otherwise(F.coalesce(F.try_variant_get("precio", "$", "decimal(38,2)").cast("string"), text_of("precio"))))
    good = F.col("_ok") & text_of("id_menu").isNotNull() & text_of("id_plato").isNotNull()
    return fields.select("value", F.coalesce(good, F.lit(False)).alias("_good"),
                         *[(price if name == "precio" else text_of(name)).alias(name) for name in MENU_DISH_FIELDS])


def consume(messages: DataFrame, decode: Callable[[DataFrame], DataFrame], sink: Callable[[DataFrame, str], None],
            lake: str, quarantine: str, checkpoint: str, available_now: bool = False,
            processing_time: str | None = None) -> StreamingQuery:
    """Write each batch's good rows to ``lake`` by ``sink`` and the bytes of its other messages to ``quarantine``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = decode(batch)
        sink(rows.where("_good").drop("value", "_good"), f"{lake}/{BATCH}={batch_id}")
        sink_parquet(rows.where("NOT _good").select("value"), f"{quarantine}/{BATCH}={batch_id}")

    return start_batches(messages, write, checkpoint, available_now, processing_time)


def client_topic_to_lake(messages: DataFrame, lake: str, quarantine: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Client documents from their topic into CSV files with a header."""
    return consume(messages, client_rows, sink_csv, lake, quarantine, checkpoint, **trigger)


def menu_dish_topic_to_lake(messages: DataFrame, lake: str, quarantine: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Menu-dish rows from their topic into Parquet files, every field as text."""
    return consume(messages, menu_dish_rows, sink_parquet, lake, quarantine, checkpoint, **trigger)


def lake_clients(spark: SparkSession, lake: str) -> DataFrame:
    return scan_format(spark, "csv", lake, CLIENT_ROW).drop(BATCH)


def lake_menu_dishes(spark: SparkSession, lake: str) -> DataFrame:
    return spark.read.schema(MENU_DISH_ROW).parquet(lake).drop(BATCH)


def quarantined(spark: SparkSession, quarantine: str) -> DataFrame:
    return spark.read.schema("value binary").parquet(quarantine).drop(BATCH)
