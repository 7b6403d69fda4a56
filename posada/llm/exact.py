"""Find documents with equal texts by fingerprints that can be put together from parts.

A text's bytes are the coefficients of a polynomial, evaluated at a fixed point
modulo a prime. The values of two neighbouring chunks combine as
``left * point ** len(right) + right``, so chunks of a huge document are hashed in
parallel and their shifted values only have to be summed. Texts with equal
fingerprints are then compared chunk by chunk; should two different texts share
a fingerprint, their group is divided by SHA-256.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posada.llm.frames import saved, small_side

#: (prime, point) of each of a fingerprint's two values.
FIELDS = ((2_147_483_647, 1_103_515_245), (2_147_483_629, 69_069_069))
#: Bytes whose products with powers below 2^31 sum to less than 2^63.
STEP = 1 << 16
#: Bytes of a chunk of a huge document.
CHUNK_BYTES = 1 << 20


@lru_cache(maxsize=4)
def powers(prime: int, point: int) -> np.ndarray:
    """``point`` to the powers STEP - 1 down to 0."""
    values = np.empty(STEP, dtype=np.int64)
    value = 1
    for i in range(STEP - 1, -1, -1):
        values[i] = value
        value = value * point % prime
    return values


def combine(left: int, right: int, right_bytes: int, prime: int, point: int) -> int:
    """The value of two chunks in a row."""
    return (left * pow(point, right_bytes, prime) + right) % prime


def polynomial(data: bytes, prime: int, point: int) -> int:
    """The value of a chunk; each byte counts one more than its number, so that zero bytes count too."""
    codes, table, value = np.frombuffer(data, dtype=np.uint8).astype(np.int64) + 1, powers(prime, point), 0
    for i in range(0, len(codes), STEP):
        part = codes[i:i + STEP]
        value = combine(value, int(np.dot(part, table[STEP - len(part):]) % prime), len(part), prime, point)
    return value


def fingerprint_chunks(chunks: DataFrame, fields: tuple = FIELDS) -> DataFrame:
    """Replace ``chunk`` by its two values, shifted by the ``after`` bytes that follow it in its document."""
    def values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[polynomial(chunk.as_py(), p, x) * pow(x, after.as_py(), p) % p for p, x in fields]
                     for chunk, after in zip(batch["chunk"], batch["after"])]
            columns = [*(batch[name] for name in kept), *(pa.array([f[i] for f in found], pa.int64()) for i in range(2))]
            yield pa.RecordBatch.from_arrays(columns, names=[*kept, "f1", "f2"])

    kept = ["doc_id", "size", "text_sha256", "after"]
    return chunks.mapInArrow(values, "doc_id bigint, size bigint, text_sha256 string, after bigint, f1 bigint, f2 bigint")


def fingerprint_texts(df: DataFrame, chunk_bytes: int = CHUNK_BYTES, fields: tuple = FIELDS) -> DataFrame:
    """``doc_id``, ``size`` in bytes, the values ``f1`` and ``f2`` and ``text_sha256`` of each ``body``."""
    def short(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = [body.as_py() for body in batch["body"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([len(d) for d in data], pa.int64()),
                 *(pa.array([polynomial(d, p, x) for d in data], pa.int64()) for p, x in fields),
                 pa.array([hashlib.sha256(d).hexdigest() for d in data])],
                names=["doc_id", "size", "f1", "f2", "text_sha256"])

    sized = df.select("doc_id", F.col("body").cast("binary").alias("body"))
    columns = "doc_id bigint, size bigint, f1 bigint, f2 bigint, text_sha256 string"
    whole = sized.where(F.octet_length("body") <= chunk_bytes).mapInArrow(short, columns)

    start = F.col("number") * chunk_bytes
    chunks = (sized.where(F.octet_length("body") > chunk_bytes)
              .select("doc_id", "body", F.octet_length("body").cast("bigint").alias("size"), F.sha2("body", 256).alias("text_sha256"))
              .select("*", F.explode(F.sequence(F.lit(0), F.floor((F.col("size") - 1) / chunk_bytes).cast("int"))).alias("number"))
              .select("doc_id", "size", "text_sha256", F.substring("body", start + 1, F.lit(chunk_bytes)).alias("chunk"),
                      F.greatest(F.col("size") - start - chunk_bytes, F.lit(0)).cast("bigint").alias("after"))
              .repartition("doc_id", "after"))
    document = ["doc_id", "size", "text_sha256"]
    summed = (fingerprint_chunks(chunks, fields)
              .groupBy(*document, "after").agg(F.max("f1").alias("f1"), F.max("f2").alias("f2"), F.count("*").alias("copies"))
              .groupBy(*document).agg(*[F.pmod(F.sum(f"f{i + 1}"), F.lit(p)).alias(f"f{i + 1}") for i, (p, _) in enumerate(fields)],
                                      F.max("copies").alias("copies"))
              .select("doc_id", "size", "f1", "f2", "text_sha256", F.explode(F.sequence(F.lit(1), "copies"))).drop("col"))
    return whole.unionByName(summed)


def colliding_fingerprints(texts: DataFrame, prints: DataFrame, chunk_bytes: int) -> DataFrame:
    """Fingerprints that different texts share, found by comparing the texts chunk by chunk.

    A position's smallest and largest chunk are equal only if all are, and both are
    found before the shuffle, however many copies a group has.
    """
    shared = prints.groupBy("size", "f1", "f2").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    members = saved(prints.join(shared, ["size", "f1", "f2"], "left_semi").select("doc_id", "size", "f1", "f2").distinct())
    start = F.col("number") * chunk_bytes
    chunks = (texts.join(small_side(members, 40), "doc_id")
              .select("size", "f1", "f2", F.col("body").cast("binary").alias("body"),
                      F.explode(F.sequence(F.lit(0), F.floor(F.col("size") / chunk_bytes).cast("int"))).alias("number"))
              .select("size", "f1", "f2", "number", F.substring("body", start + 1, F.lit(chunk_bytes)).alias("chunk")))
    return (chunks.groupBy("size", "f1", "f2", "number").agg(F.min("chunk").alias("low"), F.max("chunk").alias("high"))
            .where("low != high").select("size", "f1", "f2").distinct())


def group_equal_texts(df: DataFrame, key: str = "doc_id", text: str = "text", chunk_bytes: int = CHUNK_BYTES,
                      fields: tuple = FIELDS) -> DataFrame:
    """One row per document: the largest id among equal texts, the group's size and whether this row stays.

    Texts are equal only if identical; a null text counts as empty. If an id with one text
    repeats, all its rows are marked as kept. Other columns are ignored.
    """
    texts = df.select(F.col(key).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("body"))
    prints = saved(fingerprint_texts(texts, chunk_bytes, fields))
    collisions = saved(colliding_fingerprints(texts, prints, chunk_bytes)).withColumn("collides", F.lit(True))
    group = ["size", "f1", "f2", "part"]
    divided = (prints.join(small_side(collisions, 40), ["size", "f1", "f2"], "left")
               .withColumn("part", F.when(F.col("collides"), F.col("text_sha256")).otherwise("")).drop("collides"))
    groups = divided.groupBy(*group).agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return divided.join(groups, group).select("doc_id", "keep_id", "group_size",
                                              (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256")
