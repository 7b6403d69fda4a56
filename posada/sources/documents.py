"""Client document exports.

A document store export is JSON; ``_id`` is either plain text or an
extended-JSON object ``{"$oid": "..."}``. Both are read as text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_FIELDS = ("id_cliente bigint, nombre string, direccion string, "
                   "preferencias_alimenticias string")


def scan_documents(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Documents with ``_id`` as text, whichever of the two forms the export used."""
    schema = f"_id string, {DOCUMENT_FIELDS}"
    reader = spark.read.schema(schema).option("multiLine", multiline)
    docs = reader.json(path)
    oid = F.get_json_object(F.col("_id"), "$.$oid")
    return docs.select(F.coalesce(F.when(F.col("_id").startswith("{"), oid), F.col("_id")).alias("_id"),
                       "id_cliente", "nombre", "direccion", "preferencias_alimenticias")
