"""Spread records over weighted shards by rendezvous hashing.

Every (key, shard) pair gets a repeatable score and a key goes to the shard
with its highest score, so a key's shard depends on nothing but the key and the
shards. A new shard only takes the keys that score highest there; no record
moves between the old shards. Weights follow Schindelhauer and Schomaker: with
``u`` uniform in (0, 1), ``-weight / ln(u)`` is highest for a shard in
proportion to its weight.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows of the table of offsets that number the records of all shards; it is sent to every executor.
OFFSET_ROWS = 40_960


def shard_score(key: Column, shard: Column, weight: Column) -> Column:
    """The score of one key in one shard; the highest wins."""
    unit = (F.shiftrightunsigned(F.xxhash64(key, shard.cast("int")), 11) + F.lit(0.5)) / F.lit(float(2 ** 53))
    return -weight / F.log(unit)


def choose_shard(key: Column, weights: Mapping[int, float]) -> Column:
    """The shard of a key; ``weights`` maps shard numbers to positive weights.

    Keys that are null form one key. Equal scores go to the higher shard number.
    """
    if not weights or min(weights.values()) <= 0:
        raise ValueError("every shard needs a positive weight")
    shards = F.array(*[F.struct(F.lit(int(s)).alias("shard"), F.lit(float(w)).alias("weight"))
                       for s, w in sorted(weights.items())])
    scored = F.transform(shards, lambda s: F.struct(shard_score(key, s["shard"], s["weight"]).alias("score"),
                                                    s["shard"].alias("shard")))
    return F.array_max(scored)["shard"]


def number_within_shards(df: DataFrame, n_shards: int) -> DataFrame:
    """Add ``slot``: 0, 1, 2, ... without gaps within each ``shard`` of ``df``.

    A shard's records are cut into buckets by their hash. Each bucket is numbered
    on its own and starts after the records of the buckets before it, so no task
    sorts a whole shard.
    """
    buckets = max(1, OFFSET_ROWS // n_shards)
    columns = [F.col(c) for c in df.columns]
    placed = df.withColumn("_bucket", F.pmod(F.xxhash64(*columns), F.lit(buckets)))
    before = Window.partitionBy("shard").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy("shard", "_bucket").agg(F.count("*").alias("_n"))
               .select("shard", "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")))
    rank = F.row_number().over(Window.partitionBy("shard", "_bucket").orderBy(*columns))
    return (placed.withColumn("_rank", rank).join(F.broadcast(offsets), ["shard", "_bucket"])
            .select(*df.columns, (F.col("_start") + F.col("_rank") - 1).alias("slot")))


def shard_records(df: DataFrame, key: str, text: str, weights: Mapping[int, float],
                  added: Mapping[int, float] | None = None) -> DataFrame:
    """One row per record: its key, size, checksum, shard and place in the shard.

    ``size`` is the text's UTF-8 length plus 16 bytes for the record's frame; a null
    text counts as empty. ``grown_shard`` is the record's shard once the shards in
    ``added`` exist too (null without ``added``). Records with the same key share a
    shard. Other columns of ``df`` are ignored; an empty table gives an empty result.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    grown = choose_shard(F.col(key), {**weights, **added}) if added else F.lit(None).cast("int")
    rows = df.select(F.col(key).alias("doc_id"),
                     (F.octet_length(body).cast("bigint") + 16).alias("size"),
                     F.crc32(body.cast("binary")).alias("text_crc32"),
                     F.lit("key").alias("law"),
                     choose_shard(F.col(key), weights).alias("shard"),
                     grown.alias("grown_shard"))
    return (number_within_shards(rows, len(weights))
            .select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"))
