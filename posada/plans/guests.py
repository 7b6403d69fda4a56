"""Guest analyses: how clients return, how they differ, and what was known about them when they booked."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from posada.functions.text import nfc
from posada.operators.hotels import attach_hotel, stay_nights
from posada.plans.channels import parse_reservation_messages, parsed_messages_sql
from posada.plans.clients import CLIENT_PROFILE_HISTORY_SQL, client_profile_history
from posada.plans.loaders import with_loaded
from posada.session import run_dir

SEGMENTS = 5
MEASURES = ("n_reservas", "noches", "gasto")
#: What the published statistics group by, from the most detailed level to the least.
DETAIL = (("month_year", "id_hotel", "tipo_habitacion", "preferencia"), ("month_year", "id_hotel", "preferencia"),
          ("id_hotel", "preferencia"), ("preferencia",))
#: Tasks that share the clients of one group.
PARTS = 8


def client_retention(reservas: DataFrame) -> DataFrame:
    """Clients by the month of their first arrival, and how many of them arrive again in each later month."""
    month = F.year("fecha_llegada") * 12 + F.month("fecha_llegada") - 1
    active = (reservas.where(F.col("id_cliente").isNotNull() & F.col("fecha_llegada").isNotNull())
              .select("id_cliente", month.alias("mes")).distinct()
              .withColumn("primero", F.min("mes").over(Window.partitionBy("id_cliente"))))
    counts = active.groupBy("primero", (F.col("mes") - F.col("primero")).alias("meses")).agg(F.count("*").alias("n_clientes"))
    cohort = F.max(F.when(F.col("meses") == 0, F.col("n_clientes"))).over(Window.partitionBy("primero"))
    name = F.date_format(F.make_date(F.floor(F.col("primero") / 12).cast("int"), F.col("primero") % 12 + 1, F.lit(1)), "yyyy-MM")
    return counts.select(name.alias("cohorte"), "meses", "n_clientes", (F.col("n_clientes") / cohort).alias("retencion"))


def _sum_large_groups(guests: DataFrame, names: tuple[str, ...], k: int) -> DataFrame:
    """Groups with at least ``k`` clients as one row without ``id_cliente``; smaller groups keep a row per client."""
    in_order = Window.partitionBy(*names).orderBy("id_cliente")
    whole = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    large = F.col("clients") >= k
    return (guests.withColumns({"clients": F.sum("n_clientes").over(whole), "stays": F.sum("n_reservas").over(whole),
                                "place": F.row_number().over(in_order)})
            .where(~large | (F.col("place") == 1))
            .select(*names, F.when(~large, F.col("id_cliente")).alias("id_cliente"),
                    F.when(large, F.col("stays")).otherwise(F.col("n_reservas")).alias("n_reservas"),
                    F.when(large, F.col("clients")).otherwise(F.col("n_clientes")).alias("n_clientes")))


def anonymous_guest_statistics(reservas: DataFrame, restaurantes: DataFrame, k: int = 5) -> DataFrame:
    """Food requests in groups of at least ``k`` distinct clients, each reservation in the most detailed one that has them.

    A level of ``DETAIL`` groups only what the levels before it have not released; the columns it leaves
    out are null. Reservations that no level releases appear nowhere.

    A group's clients are first counted in ``PARTS`` parts, each in its own task. A part with ``k`` clients
    is enough to release the group and goes on as one row, so even a very large group is never gathered whole.
    """
    spark, path = reservas.sparkSession, run_dir(reservas.sparkSession, "guest-groups")
    tidy = lambda c: nfc(F.lower(F.regexp_replace(c, r"^\s+|\s+$", "")))
    rest = (attach_hotel(reservas.where(F.col("id_cliente").isNotNull()), restaurantes)
            .select(F.date_format("fecha_llegada", "yyyy-MM").alias("month_year"), F.col("id_hotel").cast("bigint").alias("id_hotel"),
                    tidy("tipo_habitacion").alias("tipo_habitacion"), tidy("preferencias_comida").alias("preferencia"), "id_cliente")
            .withColumn("n_reservas", F.lit(1).cast("bigint")))
    types, levels = dict(rest.dtypes), []
    for level, names in enumerate(DETAIL, 1):
        part = (*names, "part")
        by_client = Window.partitionBy(*part).orderBy("id_cliente")
        guests = (rest.withColumn("part", F.pmod(F.hash("id_cliente"), F.lit(PARTS)))
                  .withColumns({"n_reservas": F.sum("n_reservas").over(by_client.rangeBetween(Window.currentRow, Window.currentRow)),
                                "before": F.lag("id_cliente").over(by_client)})
                  .where(~F.col("before").eqNullSafe(F.col("id_cliente"))).withColumn("n_clientes", F.lit(1).cast("bigint")))
        _sum_large_groups(_sum_large_groups(guests, part, k), names, k).write.parquet(f"{path}/{level}")
        groups = spark.read.parquet(f"{path}/{level}")
        levels.append(groups.where("id_cliente IS NULL").select(
            F.lit(level).alias("nivel"), *[F.col(c) if c in names else F.lit(None).cast(types[c]).alias(c) for c in DETAIL[0]],
            "n_reservas", "n_clientes"))
        rest = groups.where("id_cliente IS NOT NULL")
    return reduce(DataFrame.unionByName, levels)


def client_measures(clientes: DataFrame, reservas: DataFrame, habitaciones: DataFrame) -> DataFrame:
    """Per client the number of reservations, the nights and what the rooms cost; 0 where there is nothing to count.

    Reservations are summed per client and room first, so that a frequent client joins the rates with few rows.
    """
    nights = F.when(stay_nights() > 0, stay_nights()).otherwise(0)
    rates = habitaciones.select(F.col("numero_habitacion").alias("id_habitacion"), "tarifa_por_noche")
    use = (reservas.groupBy("id_cliente", "id_habitacion").agg(F.count("*").alias("n"), F.sum(nights).alias("noches"))
           .join(rates, "id_habitacion", "left").groupBy("id_cliente")
           .agg(F.sum("n").alias("n_reservas"), F.sum("noches").alias("noches"),
                F.sum(F.col("tarifa_por_noche") * F.col("noches")).cast("decimal(38,2)").alias("gasto")))
    return (clientes.select("id_cliente").join(use, "id_cliente", "left")
            .select("id_cliente", *[F.coalesce(m, F.lit(0).cast(use.schema[m].dataType)).alias(m) for m in MEASURES]))


def client_segments(clientes: DataFrame, reservas: DataFrame, habitaciones: DataFrame, seed: int = 11) -> DataFrame:
    """Divide clients into five segments by their measures, with k-means on a logarithmic scale.

    The model is fitted on each combination of measures once, weighted by how many
    clients have it; clients with equal measures therefore share a segment.
    """
    measured = client_measures(clientes, reservas, habitaciones)
    logs = measured.select("*", *[F.log1p(F.greatest(F.col(m).cast("double"), F.lit(0.0))).alias(f"_{m}") for m in MEASURES])
    spread = logs.agg(*[F.stddev_pop(f"_{m}").alias(m) for m in MEASURES]).first()
    varied = [m for m in MEASURES if spread[m]]
    if not varied:  # no clients, or all alike
        return measured.withColumn("segmento", F.lit(1))
    points = VectorAssembler(inputCols=[f"_{m}" for m in varied], outputCol="features").transform(
        logs.withColumns({f"_{m}": F.col(f"_{m}") / spread[m] for m in varied}))
    weighted = points.groupBy("features").agg(F.count("*").cast("double").alias("weight"))
    model = KMeans(k=SEGMENTS, weightCol="weight", seed=seed, maxIter=50).fit(weighted)
    return model.transform(points).select("id_cliente", *MEASURES, (F.col("prediction") + 1).alias("segmento"))


def profile_at_booking(messages: DataFrame, docs: DataFrame) -> DataFrame:
    """Each parsed reservation message with the client's profile at the time of the message, or nulls.

    Versions of a client follow each other without gaps, so at most one is valid at a time.
    The join is by client, and a client with very many messages can be split over tasks.
    """
    place = F.struct("topic", "particion", "msg_offset")
    booked = parse_reservation_messages(messages.withColumn("msg_offset", place)).select("msg_offset.*", "ts_kafka", "id_reserva", "id_cliente")
    profiles = client_profile_history(docs).select(F.col("id_cliente").alias("_cliente"), "_id", "preferencias_alimenticias",
                                                   "valido_desde", "valido_hasta")
    valid = ((F.col("id_cliente") == F.col("_cliente")) & (F.col("ts_kafka") >= F.col("valido_desde"))
             & (F.col("valido_hasta").isNull() | (F.col("ts_kafka") < F.col("valido_hasta"))))
    return (booked.join(profiles, valid, "left")
            .select("topic", "particion", "msg_offset", "id_reserva", "id_cliente", "_id", "preferencias_alimenticias"))


# Reference SQL (DuckDB).

CLIENT_RETENTION_SQL = with_loaded(
    "SELECT strftime(c, '%Y-%m') AS cohorte, CAST(datediff('month', c, m) AS INTEGER) AS meses, count(*) AS n_clientes, "
    "count(*) / max(size) AS retencion FROM (SELECT *, count(*) FILTER (WHERE m = c) OVER (PARTITION BY c) AS size FROM ("
    "SELECT id_cliente, m, min(m) OVER (PARTITION BY id_cliente) AS c FROM ("
    "SELECT DISTINCT id_cliente, date_trunc('month', fecha_llegada) AS m FROM reservas "
    "WHERE id_cliente IS NOT NULL AND fecha_llegada IS NOT NULL))) GROUP BY c, m", "reservas")

CLIENT_MEASURES_SQL = with_loaded(
    "SELECT c.id_cliente, count(r.id_reserva) AS n_reservas, "
    "CAST(coalesce(sum(greatest(r.fecha_salida - r.fecha_llegada, 0)), 0) AS BIGINT) AS noches, "
    "CAST(coalesce(sum(h.tarifa_por_noche * greatest(r.fecha_salida - r.fecha_llegada, 0)), 0) AS DECIMAL(38,2)) AS gasto "
    "FROM clientes_actuales c LEFT JOIN reservas r ON r.id_cliente = c.id_cliente "
    "LEFT JOIN habitaciones h ON h.numero_habitacion = r.id_habitacion GROUP BY 1", "reservas", "clientes_actuales")

_PLACED_MESSAGES_SQL = parsed_messages_sql(
    "(SELECT {'t': topic, 'p': particion, 'o': msg_offset} AS msg_offset, ts_kafka, value FROM reserva_mensajes)")

PROFILE_AT_BOOKING_SQL = (
    f"WITH m AS ({_PLACED_MESSAGES_SQL}), p AS ({CLIENT_PROFILE_HISTORY_SQL}) "
    "SELECT m.msg_offset.t, m.msg_offset.p, m.msg_offset.o, m.id_reserva, m.id_cliente, p._id, p.preferencias_alimenticias "
    "FROM m LEFT JOIN p ON p.id_cliente = m.id_cliente AND p.valido_desde <= timezone('UTC', m.ts_kafka) "
    "WHERE m.id_reserva IS NOT NULL "
    "QUALIFY row_number() OVER (PARTITION BY m.msg_offset ORDER BY p._id DESC NULLS LAST) = 1")


def _anonymous_sql(k: int = 5) -> str:
    tidy = lambda c: f"nfc_normalize(lower(regexp_replace({c}, '^\\s+|\\s+$', '', 'g')))"
    steps = [f"l0 AS (SELECT strftime(fecha_llegada, '%Y-%m') AS month_year, h.id_hotel, {tidy('tipo_habitacion')} AS tipo_habitacion, "
             f"{tidy('preferencias_comida')} AS preferencia, id_cliente, 0 AS nivel FROM reservas r "
             "LEFT JOIN restaurantes h ON h.id_restaurante = r.id_restaurante WHERE id_cliente IS NOT NULL)"]
    parts = []
    for level, names in enumerate(DETAIL, 1):
        group = ", ".join(names)
        steps.append(f"l{level} AS (SELECT * EXCLUDE (nivel), CASE WHEN nivel > 0 THEN nivel WHEN count(DISTINCT id_cliente) "
                     f"OVER (PARTITION BY nivel, {group}) >= {k} THEN {level} ELSE 0 END AS nivel FROM l{level - 1})")
        shown = ", ".join(c if c in names else f"NULL AS {c}" for c in DETAIL[0])
        parts.append(f"SELECT {level} AS nivel, {shown}, count(*) AS n_reservas, count(DISTINCT id_cliente) AS n_clientes "
                     f"FROM l{len(DETAIL)} WHERE nivel = {level} GROUP BY {group}")
    return with_loaded(f"SELECT * FROM (WITH {', '.join(steps)} {' UNION ALL '.join(parts)})", "reservas")


# Each reservation is marked with the first level that releases it.
ANONYMOUS_GUEST_STATISTICS_SQL = _anonymous_sql()
