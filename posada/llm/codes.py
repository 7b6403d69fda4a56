"""Compress vectors to one byte per part, by product quantisation with an exact k-means.

A vector is cut into equal parts, and each part position has a codebook whose entries
move for a few rounds. Most distances need no second look: a part keeps, for every group
of entries, a lower bound on its distance to them and the round in which the bound was
taken. As all earlier codebooks are retained, the bound shrinks only by how far an entry
is from where it was in that round, not by the sum of all its moves (Newling and Fleuret,
"Fast k-means with accurate bounds"). Only groups whose bound no longer exceeds the
distance to the part's own entry are scanned again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posada.llm.frames import discard, packed_row, saved, small_side
from posada.session import run_dir

#: Components become whole numbers of this fraction.
SCALE = 1024
#: Neighbouring entries that share a bound.
GROUP = 16
#: Bounds are kept as half-precision numbers; this share covers their rounding, and the next one all other rounding.
HALF, SLACK = 2.0 ** -10, 2.0 ** -20
LARGEST_HALF = 65504


def squared_distances(x: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances of whole-number rows; a product of doubles is exact while its sums stay below 2^53."""
    largest = float(max(np.abs(x).max(initial=0), np.abs(entries).max(initial=0)))
    kind = np.float64 if 4 * x.shape[1] * largest ** 2 < 2 ** 53 else np.int64
    x, entries = x.astype(kind), entries.astype(kind)
    return ((x * x).sum(axis=1)[:, None] - 2 * (x @ entries.T) + (entries * entries).sum(axis=1)).astype(np.int64)


@dataclass
class Codebook:
    """The entries of one part position, as they were in every round so far."""

    history: list[np.ndarray]

    def __post_init__(self) -> None:
        self.entries, self.round = self.history[-1], len(self.history) - 1
        n = len(self.entries)
        self.firsts = np.arange(0, n, GROUP)
        #: How far any entry of a group, other than the part's own one, is from its place in an earlier round.
        self.moved = np.zeros((len(self.history), n, len(self.firsts)))
        for stamp, old in enumerate(self.history):
            move = np.sqrt(((self.entries - old).astype(float) ** 2).sum(axis=1)) * (1 + SLACK)
            self.moved[stamp] = np.maximum.reduceat(np.where(np.eye(n, dtype=bool), 0.0, move), self.firsts, axis=1)

    def assign(self, x: np.ndarray, code: np.ndarray, low: np.ndarray, stamp: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each row of ``x``, the first of equally near ones, and its squared distance.

        ``code`` is any entry, best that of the round before. ``low[i, g]`` bounds the distance of row
        ``i`` to the entries of group ``g`` except its own one, as they were in round ``stamp[i, g]``;
        both are brought up to date in place.
        """
        rows, groups = np.arange(len(x)), np.arange(len(self.firsts))
        own = ((x - self.entries[code]) ** 2).sum(axis=1)
        bound = low - self.moved[stamp, code[:, None], groups]
        scan = bound <= np.sqrt(own)[:, None] * (1 + SLACK)
        best, error, nearest, second = code.copy(), own.copy(), bound.copy(), bound.copy()
        for group, first in enumerate(self.firsts):
            open_ = np.flatnonzero(scan[:, group])
            found = squared_distances(x[open_], self.entries[first:first + GROUP])
            at, every = found.argmin(axis=1), np.arange(len(open_))
            distance = found[every, at]
            nearest[open_, group] = np.sqrt(distance)
            found[every, at] = np.iinfo(np.int64).max
            second[open_, group] = np.sqrt(found.min(axis=1, initial=np.iinfo(np.int64).max))
            better = (distance < error[open_]) | ((distance == error[open_]) & (at + first < best[open_]))
            best[open_[better]], error[open_[better]] = at[better] + first, distance[better]
        # The new own entry does not count in its group, and the old one does again.
        nearest[rows, best // GROUP] = second[rows, best // GROUP]
        left = np.flatnonzero(best != code)
        group = code[left] // GROUP
        nearest[left, group] = np.minimum(nearest[left, group], np.sqrt(own[left]))
        scan[left, group] = True
        low[scan] = np.clip(nearest[scan] * (1 - HALF), 0, LARGEST_HALF)
        stamp[scan] = self.round
        return best, error


def next_codebooks(state: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Each entry becomes the mean, rounded down, of the parts that chose it; an entry that none chose stays.

    Every task sums its own parts, so what is shuffled and sent to the driver depends on the
    size of the codebooks alone.
    """
    parts, entries, width = codebooks.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts, entries, width + 1), dtype=np.int64)
        for batch in batches:
            x, code = part_rows(batch["vector"], parts), code_rows(batch["code"], parts)
            for part in range(parts):
                np.add.at(sums[part], code[:, part], np.pad(x[:, part], ((0, 0), (0, 1)), constant_values=1))
        cells = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(sums.ravel()[cells])], names=["cell", "total"])

    sums = np.zeros(parts * entries * (width + 1), dtype=np.int64)
    added = state.select("vector", "code").mapInArrow(add_up, "cell bigint, total bigint").groupBy("cell").agg(F.sum("total"))
    for cell, total in added.collect():
        sums[cell] = total
    sums = sums.reshape(parts, entries, width + 1)
    count = sums[:, :, -1:]
    return np.where(count > 0, sums[:, :, :-1] // np.maximum(count, 1), codebooks)


def part_rows(vectors: pa.Array, parts: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), parts, -1)


def code_rows(codes: pa.Array, parts: int) -> np.ndarray:
    return np.frombuffer(b"".join(codes.to_pylist()), dtype=np.uint8).reshape(len(codes), parts).astype(np.int64)


def byte_rows(values: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in values], pa.binary())


def assign_codes(state: DataFrame, history: list[np.ndarray]) -> DataFrame:
    """``state`` with the code of each vector's parts in the latest codebooks, their error and their bounds."""
    shared = state.sparkSession.sparkContext.broadcast(history)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = shared.value[0].shape[0]
        books = [Codebook([codebooks[part] for codebooks in shared.value]) for part in range(parts)]
        shape = (-1, parts, len(books[0].firsts))
        for batch in batches:
            x = part_rows(batch["vector"], parts)
            if len(shared.value) == 1:
                code, low = np.zeros((len(x), parts), dtype=np.int64), np.zeros((len(x), *shape[1:]), dtype=np.float16)
                stamp = np.zeros_like(low, dtype=np.uint8)
            else:
                code = code_rows(batch["code"], parts)
                low = np.frombuffer(b"".join(batch["low"].to_pylist()), dtype=np.float16).reshape(shape).copy()
                stamp = np.frombuffer(b"".join(batch["stamp"].to_pylist()), dtype=np.uint8).reshape(shape).copy()
            error = np.zeros(len(x), dtype=np.int64)
            for part, book in enumerate(books):
                code[:, part], distance = book.assign(x[:, part], code[:, part], low[:, part], stamp[:, part])
                error += distance
            yield pa.RecordBatch.from_arrays([batch["row"], batch["vector"], byte_rows(code.astype(np.uint8)), pa.array(error),
                                              byte_rows(low), byte_rows(stamp)],
                                             names=["row", "vector", "code", "error", "low", "stamp"])

    row = state.schema["row"].dataType.simpleString()
    return state.mapInArrow(assign, f"row {row}, vector array<bigint>, code binary, error bigint, low binary, stamp binary")


def compress_vectors(df: DataFrame, key: str = "vec_id", vector: str = "embedding", parts: int = 4, entries: int = 256,
                     rounds: int = 4) -> tuple[DataFrame, np.ndarray]:
    """``row`` (the other columns of ``df`` in a struct), the ``code`` of its vector with one byte per part, and its ``error``.

    The second result holds the codebooks, by part, entry and position. They start as the
    parts of the vectors with the smallest ids. Null and empty vectors, and those with a
    component that is null or not finite, are left out; repeated rows count each. All others
    must have one length, a multiple of ``parts``, and components below 2^18 in size.
    """
    spark = df.sparkSession
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & (F.size(vector) > 0)
    state = (df.where(usable)
             .select(packed_row(df.drop(vector)).alias("row"),
                     F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE).cast("bigint")).alias("vector")))
    first = [r["vector"] for r in state.orderBy(F.col("row")[key], "vector").limit(entries).select("vector").collect()]
    if not first:
        return state.select("row", F.lit(b"").alias("code"), F.lit(0).cast("bigint").alias("error")), np.zeros((parts, 0, 0), np.int64)
    history = [np.array(first, dtype=np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2)]
    base, previous = run_dir(spark, "codes"), None
    for number in range(rounds):
        path = f"{base}/{number}"
        assign_codes(state, history).write.parquet(path)
        state = spark.read.parquet(path)
        history.append(next_codebooks(state, history[-1]))
        if previous:
            discard(spark, previous)
        previous = path
    return assign_codes(state, history).select("row", "code", "error"), history[-1]


def code_report(df: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """Per vector its code in hexadecimal digits, its error, the error of all vectors of its label, and the codebooks' checksum."""
    codes, codebooks = compress_vectors(df.select(key, vector, label), key, vector)
    codes = saved(codes.select(F.col("row")[key].alias(key), F.col("row")[label].alias("_label"), "code", "error"))
    labels = saved(codes.groupBy(F.col("_label").alias("_same")).agg(F.sum("error").alias("label_error")))
    checksum = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return (codes.join(small_side(labels, 64), F.col("_label").eqNullSafe(F.col("_same")))
            .select(key, F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(checksum).alias("codebooks_sha256")))
