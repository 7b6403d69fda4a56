"""Streaming sources: Kafka topics and folders of files, with one column layout."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from posada.schemas import KAFKA_COLUMNS
from posada.session import is_local_path, local_path


def topic_columns(kafka_rows: DataFrame) -> DataFrame:
    """Rename Kafka's columns to the topic table's names
    (``msg_offset, particion, topic, ts_kafka, key, value``)."""
    return kafka_rows.select(*[F.col(k).alias(v) for k, v in KAFKA_COLUMNS.items()])


def stream_source(spark: SparkSession, servers: str, topic: str,
                  starting_offsets: str = "latest", **options) -> DataFrame:
    """Subscribe to a Kafka topic (``earliest`` to replay it from the start);
    the stream has the topic table's column names."""
    raw = (spark.readStream.format("kafka")
           .option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic)
           .option("startingOffsets", starting_offsets)
           .options(**options).load())
    return topic_columns(raw)


def read_topic(spark: SparkSession, servers: str, topic: str, **options) -> DataFrame:
    """A batch read of a Kafka topic from its earliest to its latest offsets."""
    raw = (spark.read.format("kafka")
           .option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic)
           .options(**options).load())
    return topic_columns(raw)


def stream_files(spark: SparkSession, path: str, schema: str, fmt: str = "parquet",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of a folder (or one file) with a declared schema.

    New files dropped into the folder are picked up by later micro-batches.
    """
    reader = spark.readStream.format(fmt).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_local_path(path) and os.path.isfile(local_path(path)):
        folder, name = os.path.split(local_path(path))
        return reader.option("pathGlobFilter", name).load(folder)
    return reader.load(path)
