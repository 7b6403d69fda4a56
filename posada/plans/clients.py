"""Client analyses: names, profile history and preference checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from posada.functions.text import nfc
from posada.functions.udf import apply_function, to_upper
from posada.plans.loaders import with_loaded


def client_names_upper(clientes: DataFrame, fn=to_upper) -> DataFrame:
    """Each client's name passed through a user function (upper case by default)."""
    return clientes.select("id_cliente", apply_function("nombre", fn).alias("nombre_mayus"))


def client_profile_history(docs: DataFrame) -> DataFrame:
    """Every distinct document version with its validity interval.

    A version is valid from the creation second encoded in its ``_id`` until
    the next version of the same client. Both steps are windows over the
    client's versions ordered by ``_id`` (verbatim copies sit next to each
    other and are dropped), so the documents are shuffled once, by client.
    """
    by_client = Window.partitionBy("id_cliente").orderBy("_id")
    versions = (docs.withColumn("_prev_id", F.lag("_id").over(by_client))
                .where(F.col("_prev_id").isNull() | (F.col("_prev_id") != F.col("_id")))
                .drop("_prev_id"))
    since = F.timestamp_seconds(F.conv(F.substring("_id", 1, 8), 16, 10).cast("bigint"))
    return (versions.withColumn("valido_desde", since)
            .withColumn("valido_hasta", F.lead("valido_desde").over(by_client))
            .withColumn("actual", F.lead("_id").over(by_client).isNull())
            .select("_id", "id_cliente", "nombre", "direccion", "preferencias_alimenticias",
                    "valido_desde", "valido_hasta", "actual"))


def _comparable(c: str):
    v = F.lower(nfc(F.regexp_replace(F.col(c), r"^\s+|\s+$", "")))
    return F.when(v != "", v)


def preference_mismatch(reservas: DataFrame, clientes: DataFrame) -> DataFrame:
    """Per restaurant: reservations whose requested food can be compared with the
    client's stored preference, and how many of them differ (case, padding and
    accent encoding ignored).

    Reservations are counted per (client, restaurant, raw requested food)
    before anything else, which folds a hot client into few rows; the texts
    are normalised after that count, so the normalisation sees each distinct
    text of a group once instead of once per reservation.
    """
    asked = (reservas.where(F.col("id_cliente").isNotNull() & F.col("preferencias_comida").isNotNull())
             .groupBy("id_cliente", "id_restaurante", "preferencias_comida").agg(F.count("*").alias("n"))
             .select("id_cliente", "id_restaurante", _comparable("preferencias_comida").alias("pedida"), "n")
             .where(F.col("pedida").isNotNull()))
    stored = (clientes.select("id_cliente", _comparable("preferencias_dieteticas").alias("guardada"))
              .where(F.col("guardada").isNotNull()))
    both = asked.join(stored, "id_cliente")
    return (both.groupBy("id_restaurante")
            .agg(F.sum("n").alias("n_comparadas"),
                 F.sum(F.when(F.col("pedida") != F.col("guardada"), F.col("n")).otherwise(0))
                 .cast("bigint").alias("n_distintas")))


# Reference SQL (DuckDB).

CLIENT_NAMES_UPPER_SQL = with_loaded(
    "SELECT id_cliente, upper(nombre) AS nombre_mayus FROM clientes_actuales", "clientes_actuales")

CLIENT_PROFILE_HISTORY_SQL = (
    "SELECT _id, id_cliente, nombre, direccion, preferencias_alimenticias, "
    "make_timestamp(CAST(('0x' || substr(_id, 1, 8)) AS BIGINT) * 1000000) AS valido_desde, "
    "lead(make_timestamp(CAST(('0x' || substr(_id, 1, 8)) AS BIGINT) * 1000000)) "
    "OVER (PARTITION BY id_cliente ORDER BY _id) AS valido_hasta, "
    "lead(_id) OVER (PARTITION BY id_cliente ORDER BY _id) IS NULL AS actual "
    "FROM (SELECT DISTINCT _id, id_cliente, nombre, direccion, preferencias_alimenticias FROM clientes)")

PREFERENCE_MISMATCH_SQL = with_loaded(
    "SELECT r.id_restaurante, count(*) AS n_comparadas, "
    "count(*) FILTER (WHERE lower(nfc_normalize(regexp_replace(r.preferencias_comida, '^\\s+|\\s+$', '', 'g'))) <> "
    "lower(nfc_normalize(regexp_replace(c.preferencias_dieteticas, '^\\s+|\\s+$', '', 'g')))) AS n_distintas "
    "FROM reservas r JOIN clientes_actuales c ON c.id_cliente = r.id_cliente "
    "WHERE regexp_replace(r.preferencias_comida, '^\\s+|\\s+$', '', 'g') <> '' "
    "AND regexp_replace(c.preferencias_dieteticas, '^\\s+|\\s+$', '', 'g') <> '' GROUP BY 1",
    "reservas", "clientes_actuales")


def client_address_changes(docs: DataFrame) -> DataFrame:
    """Each document version whose address differs from the client's previous
    version (nulls compared as values), with both addresses and the instant
    of the change (the new version's creation second)."""
    versions = client_profile_history(docs)
    w = Window.partitionBy("id_cliente").orderBy("_id")
    previous = F.lag("direccion").over(w)
    has_previous = F.lag("_id").over(w).isNotNull()
    return (versions.select("id_cliente", "_id", previous.alias("direccion_anterior"), "direccion",
                            F.col("valido_desde").alias("fecha_cambio"), has_previous.alias("_prev"))
            .where(F.col("_prev") & ~F.col("direccion").eqNullSafe(F.col("direccion_anterior")))
            .drop("_prev"))


CLIENT_ADDRESS_CHANGES_SQL = (
    "SELECT id_cliente, _id, direccion_anterior, direccion, fecha_cambio FROM ("
    "SELECT id_cliente, _id, direccion, lag(direccion) OVER w AS direccion_anterior, "
    "lag(_id) OVER w AS prev_id, make_timestamp(CAST(('0x' || substr(_id, 1, 8)) AS BIGINT) * 1000000) "
    "AS fecha_cambio FROM (SELECT DISTINCT _id, id_cliente, nombre, direccion, preferencias_alimenticias "
    "FROM clientes) WINDOW w AS (PARTITION BY id_cliente ORDER BY _id)) "
    "WHERE prev_id IS NOT NULL AND direccion IS DISTINCT FROM direccion_anterior")
