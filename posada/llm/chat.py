"""Format conversations as training texts of a limited number of tokens.

A running sum of turn lengths cuts a conversation between turns. Each window
starts with the system turn if that fills no more than half of it, repeats the last turns before the
cut as far as ``history_tokens`` allow, and goes on with new turns. Only the texts of new
assistant turns bear loss, so each is learned once.

A turn is written as ``<turn role>``, a line end, its text and ``</turn>``. Where a text
itself holds ``<turn`` or ``</turn``, a backslash after ``<`` keeps it from counting as a mark;
reading takes one backslash away again, so every text comes back as it was.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass, field
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posada.llm.tokens import encode, load_encoding, read_vocabulary

WINDOW_SCHEMA = pa.schema([("conv_id", pa.int64()), ("window", pa.int64()), ("text", pa.string()),
                           ("n_repeated", pa.int64()), ("loss_starts", pa.list_(pa.int64())),
                           ("loss_ends", pa.list_(pa.int64()))])
WINDOW_COLUMNS = ("conv_id bigint, window bigint, text string, n_repeated bigint, loss_starts array<bigint>, "
                  "loss_ends array<bigint>")
DIGEST_COLUMNS = ("conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
                  "formatted_chars bigint")
_MARK = re.compile(r"<(\\*/?turn)")
_ESCAPED = re.compile(r"<\\(\\*/?turn)")
_TURN = re.compile(r"<turn ([^>]*)>\n(.*?)</turn>\n", re.DOTALL)


def escape(text: str) -> str:
    return _MARK.sub(r"<\\\1", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1", text)


def format_turn(role: str, text: str) -> tuple[str, int, int]:
    """A turn with its marks, and where its text starts and ends."""
    head, body = f"<turn {quote(role, safe=' ')}>\n", escape(text)
    return f"{head}{body}</turn>\n", len(head), len(head) + len(body)


def read_turns(text: str) -> Iterator[tuple[str, str]]:
    """Role and text of each turn of a formatted text."""
    for role, body in _TURN.findall(text):
        yield unquote(role), unescape(body)


@dataclass
class Turn:
    role: str
    text: str
    body_start: int
    body_end: int
    tokens: int


@dataclass
class Conversation:
    """The turns that the next window may still need: the system turn, some history and the new turns."""

    conv_id: int
    window_tokens: int
    history_tokens: int
    system: Turn | None = None
    turns: list[Turn] = field(default_factory=list)
    sums: list[int] = field(default_factory=lambda: [0])
    n_old: int = 0
    windows: int = 0

    def add(self, turn: Turn) -> Iterator[tuple]:
        if turn.role == "system" and self.system is None and not self.turns and not self.windows:
            self.system = turn
            return
        fixed = self.system.tokens if self.system else 0
        if len(self.turns) > self.n_old and fixed + self.sums[-1] + turn.tokens > self.window_tokens:
            yield self.window()
        self.turns.append(turn)
        self.sums.append(self.sums[-1] + turn.tokens)
        # History gives way if the new turns alone need the room.
        spare = bisect_left(self.sums, fixed + self.sums[-1] - self.window_tokens)
        self.forget(min(spare, self.n_old))

    def forget(self, n: int) -> None:
        if n:
            gone = self.sums[n]
            self.turns, self.sums, self.n_old = self.turns[n:], [s - gone for s in self.sums[n:]], self.n_old - n

    def window(self) -> tuple:
        """The finished window; its last turns remain as history."""
        first_system = self.system is not None and self.windows == 0
        shown = ([self.system] if self.system else []) + self.turns
        n_repeated = self.n_old + (self.system is not None and not first_system)
        parts, starts, ends, at = [], [], [], 0
        for i, turn in enumerate(shown):
            if i >= n_repeated and turn.role == "assistant":
                starts.append(at + turn.body_start)
                ends.append(at + turn.body_end)
            parts.append(turn.text)
            at += len(turn.text)
        row = (self.conv_id, self.windows, "".join(parts), n_repeated, starts, ends)
        self.windows += 1
        if self.system and 2 * self.system.tokens > self.window_tokens:
            self.system = None  # repeated with every window, it would leave no room for turns
        self.n_old = len(self.turns)
        self.forget(bisect_left(self.sums, self.sums[-1] - self.history_tokens))
        return row


def format_conversations(df: DataFrame, window_tokens: int = 2048, history_tokens: int = 512,
                         tokenizer_dir: str | None = None) -> DataFrame:
    """One row per window: its text, how many of its turns are repeated, and the spans of characters that bear loss.

    ``df`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Turns are taken in
    the order of ``turn``, then role and text; null roles and texts count as empty. A turn
    that is longer than a window gets one of its own, whole; a system turn of more than half a window
    stands in the first one only. A conversation passes through
    one task as a stream that holds no more than a window.
    """
    vocabulary = df.sparkSession.sparkContext.broadcast(read_vocabulary(tokenizer_dir))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, talk = load_encoding(vocabulary.value), None
        for batch in batches:
            rows = []
            for conv_id, role, text in zip(*(batch[name].to_pylist() for name in ("conv_id", "role", "text"))):
                if talk is None or talk.conv_id != conv_id:
                    if talk:
                        rows.append(talk.window())
                    talk = Conversation(conv_id, window_tokens, history_tokens)
                marked, start, end = format_turn(role, text)
                rows.extend(talk.add(Turn(role, marked, start, end, len(encode(encoding, marked)))))
            yield as_batch(rows)
        if talk:
            yield as_batch([talk.window()])

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([row[i] for row in rows], kind.type)
                                           for i, kind in enumerate(WINDOW_SCHEMA)], schema=WINDOW_SCHEMA)

    turns = df.select(F.col("conv_id").cast("bigint").alias("conv_id"), "turn",
                      *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")])
    return (turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .mapInArrow(windows, WINDOW_COLUMNS))


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of what the windows of each conversation say, to compare with the conversation itself.

    ``turns_sha256`` covers role, line end, text and line end of every turn that is not a
    repetition; ``loss_sha256`` covers the texts that bear loss, one after another.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None

        def row() -> pa.RecordBatch:
            n_turns, turns, n_loss, loss, chars = state
            values = (current, n_turns, turns.hexdigest(), n_loss, loss.hexdigest(), chars)
            return pa.RecordBatch.from_pylist([dict(zip(names, values))])

        names = [column.split()[0] for column in DIGEST_COLUMNS.split(", ")]
        for batch in batches:
            for window in batch.to_pylist():
                if state is None or window["conv_id"] != current:
                    if state:
                        yield row()
                    current, state = window["conv_id"], [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                text = window["text"]
                for i, (role, body) in enumerate(read_turns(text)):
                    if i >= window["n_repeated"]:
                        state[0] += 1
                        state[1].update(f"{role}\n{body}\n".encode())
                for start, end in zip(window["loss_starts"], window["loss_ends"]):
                    body = unescape(text[start:end])
                    state[2] += len(body)
                    state[3].update(body.encode())
                state[4] += len(text)
        if state:
            yield row()

    return (formatted.repartition("conv_id").sortWithinPartitions("conv_id", "window")
            .mapInArrow(digest, DIGEST_COLUMNS))
