"""Pack tokenised examples into training sequences of a fixed length.

An example takes tokens, one segment and loss-bearing tokens from a sequence,
and each of the three is limited. Among the open sequences that can hold it, it
goes to the one whose free room points most in the example's direction: the
highest dot product of the two vectors, each measured in units of the limits
(Panigrahy et al., "Heuristics for Vector Bin Packing"). If none can hold it,
the example is cut so that a sequence becomes exactly full.

Every task packs the rows that it reads and keeps a few open sequences, so
nothing is shuffled and a repeated task gives the same sequences.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posada.llm.tokens import encode, load_encoding, read_vocabulary

PIECE_SCHEMA = ("doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, "
                "offset bigint, token_bytes binary")
#: Ends every document.
END_ID = 1
#: Tokens in pieces that a task gathers before it hands them to Spark.
BATCH_TOKENS = 1 << 20


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold; the defaults suit instruction data."""

    tokens: int = 2048
    segments: int = 256
    loss_tokens: int = 2048


@dataclass
class Piece:
    """Tokens ``start`` to ``start + len(ids)`` of an example; loss falls on example tokens from ``loss_from`` on."""

    key: int
    start: int
    total: int
    ids: np.ndarray
    loss_from: int = 0

    def loss(self, length: int) -> int:
        return max(0, self.start + length - max(self.start, self.loss_from))

    def split(self, length: int) -> tuple[Piece, Piece]:
        return (Piece(self.key, self.start, self.total, self.ids[:length], self.loss_from),
                Piece(self.key, self.start + length, self.total, self.ids[length:], self.loss_from))


@dataclass
class Packer:
    """Places pieces into at most ``n_open`` open sequences; ``closed`` receives each finished one."""

    limits: Limits
    n_open: int = 32
    closed: list[list[Piece]] = field(default_factory=list)

    def __post_init__(self) -> None:
        self.full = np.array([self.limits.tokens, self.limits.segments, self.limits.loss_tokens], dtype=np.int64)
        self.room = np.tile(self.full, (self.n_open, 1))
        self.held: list[list[Piece]] = [[] for _ in range(self.n_open)]

    def add(self, piece: Piece) -> None:
        while len(piece.ids):
            need = np.array([len(piece.ids), 1, piece.loss(len(piece.ids))])
            fits = (self.room >= need).all(axis=1)
            # A sequence's last segment is kept for a piece that fills it.
            fits &= (self.room[:, 1] > 1) | (self.room[:, 0] == need[0])
            if fits.any():
                match = (self.room / self.full) @ (need / self.full)
                self.place(int(np.where(fits, match, -1.0).argmax()), piece)
                return
            usable = [self.usable(piece, i) for i in range(self.n_open)]
            best = int(np.argmax(usable))
            if usable[best]:
                first, piece = piece.split(usable[best])
                self.place(best, first)
            else:
                self.close(int(self.room[:, 0].argmin()))

    def usable(self, piece: Piece, i: int) -> int:
        """How many of the piece's first tokens the open sequence can take."""
        tokens, segments, loss = self.room[i]
        if segments == 0:
            return 0
        before_loss = max(0, piece.loss_from - piece.start)
        return int(min(tokens, len(piece.ids), before_loss + loss))

    def place(self, i: int, piece: Piece) -> None:
        self.held[i].append(piece)
        self.room[i] -= (len(piece.ids), 1, piece.loss(len(piece.ids)))
        if self.room[i, 0] == 0 or self.room[i, 1] == 0:
            self.close(i)

    def close(self, i: int) -> None:
        if self.held[i]:
            self.closed.append(self.held[i])
        self.held[i] = []
        self.room[i] = self.full

    def finish(self) -> None:
        """Refill the open sequences one after another and cut the last into lengths that are powers of two."""
        rest = [piece for held in self.held for piece in held]
        self.n_open = 1
        self.__post_init__()
        for piece in rest:
            while len(piece.ids):
                length = self.usable(piece, 0)
                if length == 0:
                    self.close(0)
                    continue
                first, piece = piece.split(length)
                self.place(0, first)
        tail, self.held[0] = self.held[0], []
        left = sum(len(piece.ids) for piece in tail)
        while left:
            size, sequence = 1 << (left.bit_length() - 1), []
            left -= size
            while size:
                first, rest_of_it = tail[0].split(min(size, len(tail[0].ids)))
                sequence.append(first)
                size -= len(first.ids)
                tail = ([rest_of_it] if len(rest_of_it.ids) else []) + tail[1:]
            self.closed.append(sequence)


def piece_batch(sequences: list[list[Piece]], first_id: int) -> pa.RecordBatch:
    rows = {name: [] for name in ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")}
    blobs = []
    for number, sequence in enumerate(sequences):
        offset = 0
        for piece in sequence:
            for name, value in zip(rows, (piece.key, piece.start, len(piece.ids), piece.total, first_id + number, offset)):
                rows[name].append(value)
            blobs.append(piece.ids.tobytes())
            offset += len(piece.ids)
    return pa.RecordBatch.from_arrays([*(pa.array(v, pa.int64()) for v in rows.values()), pa.array(blobs, pa.binary())],
                                      names=[*rows, "token_bytes"])


def pack_documents(df: DataFrame, key: str = "doc_id", text: str = "text", limits: Limits | None = None,
                   tokenizer_dir: str | None = None, loss_from: str | None = None) -> DataFrame:
    """One row per piece of a document: where it starts there, where it lies in which sequence, and its ids.

    ``token_bytes`` holds the ids as unsigned 32-bit little-endian numbers. A null
    text counts as empty and gives the end mark alone; a document may be cut
    anywhere and each of its ids lies in exactly one piece. Repeated rows are packed
    each on their own, other columns are ignored, an empty table gives no rows.

    ``loss_from`` names a column with the number, from 0, of the first token that loss
    falls on, such as the first of an answer. Without it, or where it is null, loss falls
    on all tokens, and the default limits let a sequence hold as many segments as tokens, so
    that very short texts fill it too.
    """
    if limits is None:
        limits = Limits(segments=Limits.tokens) if loss_from is None else Limits()
    vocabulary = df.sparkSession.sparkContext.broadcast(read_vocabulary(tokenizer_dir))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(vocabulary.value)
        packer = Packer(limits)
        next_id = TaskContext.get().partitionId() << 33
        gathered = 0
        for batch in batches:
            for doc, body, first_loss in zip(*batch.columns):
                ids = np.array([*encode(encoding, body.as_py()), END_ID], dtype="<u4")
                packer.add(Piece(doc.as_py(), 0, len(ids), ids, first_loss.as_py()))
                gathered += len(ids)
                if gathered >= BATCH_TOKENS:
                    yield piece_batch(packer.closed, next_id)
                    next_id, gathered, packer.closed = next_id + len(packer.closed), 0, []
        packer.finish()
        yield piece_batch(packer.closed, next_id)

    first_loss = F.lit(0) if loss_from is None else F.greatest(F.col(loss_from), F.lit(0))
    return (df.select(F.col(key).cast("bigint").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("body"),
                      first_loss.cast("bigint").alias("first_loss"))
            .mapInArrow(pack, PIECE_SCHEMA))


def packed_pieces(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Packed pieces with a checksum of their ids in place of the ids."""
    return pack_documents(df, key, text).select("doc_id", "start", "length", F.crc32("token_bytes").alias("ids_crc32"),
                                                "doc_tokens", "sequence_id", "offset")
