"""Structured Streaming jobs.

Every job takes a streaming DataFrame and the locations of its sink and
checkpoint, and returns the started query. Restarting a job on the same
checkpoint resumes after the last committed micro-batch; sinks written from
``foreachBatch`` overwrite their own batch's folder, so a retried batch
replaces its earlier attempt instead of adding to it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from posada.functions.codec import decode_json
from posada.functions.text import guard_null_marker
from posada.plans.channels import decode_reservation_messages, parse_reservation_messages
from posada.plans.graph import flatten_menu_graph, MenuGraph
from posada.schemas import CLIENT_MESSAGE
from posada.session import setting
from posada.sinks.files import EXACT_CSV
from posada.sinks.keyed import KeyedTable

BATCH = "batch_id"
#: Keeps the state of long-running jobs on executors' disks, with snapshots in the checkpoint.
STATE_ON_DISK = ("spark.sql.streaming.stateStore.providerClass",
                 "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


def _trigger(writer, available_now: bool, processing_time: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    return writer


def start_batches(stream: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str,
                  available_now: bool = False, processing_time: str | None = None) -> StreamingQuery:
    """Hand every micro-batch and its number to ``write``; after a stop, the open batch is repeated under its number."""
    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, processing_time).start()


def _batch_path(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/{BATCH}={batch_id}"


def decode_client_messages(messages: DataFrame) -> DataFrame:
    """Client documents from topic messages (declared schema; bad JSON gives nulls)."""
    return (messages.select(decode_json(F.col("value"), CLIENT_MESSAGE).alias("d"))
            .select(*[F.col(f"d.{f.name}").alias(f.name) for f in CLIENT_MESSAGE.fields]))


def stream_clients_to_lake(documents: DataFrame, path: str, checkpoint: str,
                           available_now: bool = False,
                           processing_time: str | None = None) -> StreamingQuery:
    """Append client documents to CSV files with a header, resuming from the checkpoint."""
    writer = (guard_null_marker(documents).writeStream.format("csv").outputMode("append")
              .options(**EXACT_CSV).option("header", "true")
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now, processing_time).start(path)


def stream_menu_dishes(edges: DataFrame, graph: MenuGraph, path: str, checkpoint: str,
                       available_now: bool = False,
                       processing_time: str | None = None) -> StreamingQuery:
    """Enrich streamed menu-dish edges with their menu and dish fields (stream-static
    joins against the loaded catalogues) and append them as Parquet."""
    flat = flatten_menu_graph(MenuGraph(graph.menus, graph.dishes, edges))
    writer = (flat.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now, processing_time).start(path)


def stream_reservation_dedup(messages: DataFrame, path: str, checkpoint: str,
                             available_now: bool = False,
                             processing_time: str | None = None) -> StreamingQuery:
    """Append each distinct message value once, with the smallest offset of the micro-batch that brought it.

    The state holds every value (byte-exact) with the time of the micro-batch in
    which it first came. Only values whose time is that of the current
    micro-batch are written, so a redelivery in a later one adds nothing. A
    repeated micro-batch keeps its time and replaces its own folder.
    """
    now = F.current_timestamp()
    firsts = (messages.select("value", "msg_offset", now.alias("seen")).groupBy("value")
              .agg(F.min("msg_offset").alias("msg_offset"), F.min("seen").alias("first_seen"))
              .where(F.col("first_seen") == now).select("msg_offset", "value"))
    writer = (firsts.writeStream.outputMode("update").foreachBatch(_log_writer(path))
              .option("checkpointLocation", checkpoint))
    with setting(messages.sparkSession, *STATE_ON_DISK):
        return _trigger(writer, available_now, processing_time).start()


def first_copies(spark: SparkSession, path: str) -> DataFrame:
    """The kept messages: one row per distinct value with its first offset."""
    return read_log(spark, path, "msg_offset bigint, value binary").drop(BATCH)


def _log_writer(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_path(path, batch_id))
    return write


def read_log(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All batches of an update log, with their ``batch_id``."""
    return spark.read.schema(f"{schema}, {BATCH} bigint").parquet(path)


def stream_arrivals_per_day(messages: DataFrame, path: str, checkpoint: str,
                            available_now: bool = False,
                            processing_time: str | None = None) -> StreamingQuery:
    """Count usable reservation messages per arrival date, ignoring redeliveries.

    Each micro-batch appends the dates whose counts changed, with their new
    totals, to an update log; :func:`arrivals_per_day_table` keeps the latest
    total per date.
    """
    unique = messages.select("msg_offset", "ts_kafka", "value").dropDuplicates(["value"])
    parsed = parse_reservation_messages(unique).where(F.col("fecha_llegada").isNotNull())
    counts = parsed.groupBy("fecha_llegada").agg(F.count("*").alias("n"))
    writer = (counts.writeStream.outputMode("update").foreachBatch(_log_writer(path))
              .option("checkpointLocation", checkpoint))
    with setting(messages.sparkSession, *STATE_ON_DISK):
        return _trigger(writer, available_now, processing_time).start()


def arrivals_per_day_table(spark: SparkSession, path: str) -> DataFrame:
    log = read_log(spark, path, "fecha_llegada date, n bigint")
    return log.groupBy("fecha_llegada").agg(F.max_by("n", BATCH).alias("n"))


def _hourly(messages: DataFrame) -> DataFrame:
    return (messages.groupBy(F.window("ts_kafka", "1 hour").alias("w"))
            .agg(F.count("*").alias("n"))
            .select(F.col("w.start").alias("inicio"), "n"))


def stream_messages_per_hour(messages: DataFrame, path: str, checkpoint: str,
                             lateness: str = "3 days", available_now: bool = False,
                             processing_time: str | None = None) -> StreamingQuery:
    """Messages per UTC hour of broker time, accepting rows up to ``lateness`` late.

    Append mode with a watermark: an hour is written once, when the latest
    broker time seen minus ``lateness`` has passed its end, and is then
    dropped from state. Hours still open when the input pauses are not
    written yet; :func:`messages_per_hour_table` completes them.
    """
    counts = _hourly(messages.withWatermark("ts_kafka", lateness))
    writer = (counts.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now, processing_time).start(path)


def messages_per_hour_table(spark: SparkSession, path: str, messages: DataFrame) -> DataFrame:
    """Closed hours from the stream's sink plus a batch count of the still-open
    hours (after the last closed one) from the messages themselves."""
    closed = spark.read.schema("inicio timestamp, n bigint").parquet(path)
    last = closed.agg(F.max("inicio")).first()[0]
    recent = messages if last is None else messages.where(
        F.col("ts_kafka") >= F.lit(last) + F.expr("INTERVAL 1 HOUR"))
    return closed.unionByName(_hourly(recent))


def bad_messages(messages: DataFrame) -> DataFrame:
    """Messages that cannot be used, with the reason: ``malformed`` or ``missing_id``."""
    fields = decode_reservation_messages(messages)
    motivo = (F.when(~F.col("_ok"), F.lit("malformed"))
              .when(~F.coalesce(F.col("id_text").rlike(r"^[0-9]{1,18}\z"), F.lit(False)),
                    F.lit("missing_id")))
    return (fields.select("msg_offset", motivo.alias("motivo"), "value")
            .where(F.col("motivo").isNotNull()))


def stream_bad_messages(messages: DataFrame, path: str, checkpoint: str,
                        available_now: bool = False,
                        processing_time: str | None = None) -> StreamingQuery:
    """Append quarantined messages to their own Parquet sink."""
    writer = (bad_messages(messages).writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now, processing_time).start(path)


CLIENT_ROW = "_id string, id_cliente bigint, nombre string, direccion string, preferencias_alimenticias string"


def _latest_documents(docs: DataFrame) -> DataFrame:
    fields = ("_id", "nombre", "direccion", "preferencias_alimenticias")
    return (docs.groupBy("id_cliente").agg(F.max_by(F.struct(*fields), F.col("_id")).alias("d"))
            .select(F.col("d._id").alias("_id"), "id_cliente",
                    *[F.col(f"d.{f}").alias(f) for f in fields[1:]]))


def clients_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, CLIENT_ROW, "id_cliente")


def client_upsert_stream(documents: DataFrame, path: str, checkpoint: str,
                         available_now: bool = False,
                         processing_time: str | None = None) -> StreamingQuery:
    """Upsert client documents by ``id_cliente``; a document wins only with a greater ``_id``.

    Every micro-batch becomes one version of the clients table, so that a batch that is
    repeated after a stop changes nothing more, and the result does not depend on batch
    boundaries or arrival order. Start a table with a new checkpoint.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        clients_table(batch.sparkSession, path).merge(
            _latest_documents(batch), lambda stored, arrived: _latest_documents(stored.unionByName(arrived)), batch_id)

    return start_batches(documents, merge, checkpoint, available_now, processing_time)


def current_clients(spark: SparkSession, path: str) -> DataFrame:
    """The clients table: per client, the stored document with the greatest ``_id``."""
    return clients_table(spark, path).read().select("id_cliente", "nombre", "direccion",
                                                    F.col("preferencias_alimenticias").alias("preferencias_dieteticas"))


def run_to_end(query: StreamingQuery) -> None:
    """Wait for a query started with ``available_now`` and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_sink_console(stream: DataFrame, checkpoint: str, available_now: bool = False,
                        processing_time: str | None = None, rows: int = 20) -> StreamingQuery:
    """Print each appended micro-batch (for watching a topic while developing)."""
    writer = (stream.writeStream.outputMode("append").format("console")
              .option("numRows", rows).option("truncate", "false")
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now, processing_time).start()


def stream_sink_memory(stream: DataFrame, name: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Append micro-batches to an in-memory table ``name`` of the driver (tests, notebooks)."""
    writer = (stream.writeStream.outputMode("append").format("memory").queryName(name)
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now, None).start()


# Reference SQL (DuckDB): what each stream's final result holds.

STREAM_CLIENTS_TO_LAKE_SQL = (
    "SELECT _id, id_cliente, nombre, direccion, preferencias_alimenticias FROM clientes")

STREAM_RESERVATION_DEDUP_SQL = (
    "SELECT min(msg_offset) AS msg_offset, value FROM reserva_mensajes GROUP BY value")

STREAM_MESSAGES_PER_HOUR_SQL = (
    "SELECT date_trunc('hour', timezone('UTC', ts_kafka)) AS inicio, count(*) AS n "
    "FROM reserva_mensajes GROUP BY 1")

STREAM_BAD_MESSAGES_SQL = (
    "SELECT msg_offset, motivo, value FROM (SELECT msg_offset, value, CASE "
    "WHEN t IS NULL OR NOT json_valid(t) OR json_type(CAST(t AS JSON)) <> 'OBJECT' THEN 'malformed' "
    "WHEN NOT coalesce(regexp_full_match(trim(json_extract_string(CAST(t AS JSON), '$.\"ID Reserva\"'), "
    "' ' || chr(9)), '[0-9]{1,18}'), false) THEN 'missing_id' END AS motivo "
    "FROM (SELECT msg_offset, value, try(decode(value)) AS t FROM reserva_mensajes)) "
    "WHERE motivo IS NOT NULL")
