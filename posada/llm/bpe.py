"""Encode texts with a word-level BPE vocabulary, and decode them, by cuts that no token can span.

Two neighbouring bytes that stand side by side in no token of the vocabulary are
never merged. A word is therefore cut between them, each fragment is merged on its
own and the ids are put behind each other. White space is such a cut as well, so
that a document of any length is encoded in parts.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import struct
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from posada.llm.frames import packed_row, slices

VOCABULARY_FILE = "word_bpe_49k.json"
#: How the vocabulary's tokenizer finds words in normalised text.
WORDS = regex.compile(r"'(?:[stmd]|re|ve|ll)|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
#: Other characters may be letters in one version of Unicode and unassigned in another.
SETTLED = re.compile(r"[\0-\u052f\u1e00-\u1fff\u2010-\u2027\u3040-\u3096\u30a1-\u30fa\u4e00-\u9fa5\uac00-\ud7a3]*")
SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
#: Characters that are encoded together, up to the next white space.
PART_CHARS = 1 << 18
#: Words whose ids a task remembers at most.
REMEMBERED = 1 << 18
#: Longer fragments are merged one by one.
SHORT = 64
NEVER = 1 << 30
#: Text that a task encodes before it hands the ids to Spark; a longer text goes alone.
BATCH_BYTES = 4 << 20
#: Tokens whose text is put together at once.
BATCH_TOKENS = 1 << 20


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file."""
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(others)}


class WordBpe:
    """Gives the ids of texts as little-endian 32-bit numbers."""

    def __init__(self, vocabulary: bytes) -> None:
        content = json.loads(vocabulary)
        model = content["model"]
        end = model["end_of_word_suffix"]
        self.tokenizer = Tokenizer.from_buffer(vocabulary)
        self.special = {token["content"]: token["id"] for token in content["added_tokens"]}
        self.cut_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        ids = model["vocab"]
        self.rank = {(ids[a], ids[b]): rank for rank, (a, b) in enumerate(model["merges"])}
        self.result = np.array([ids[a + b] for a, b in model["merges"]])
        pairs = np.array([a << 16 | b for a, b in self.rank])
        self.pair_rank = np.argsort(pairs)
        self.pairs = pairs[self.pair_rank]
        self.byte = byte_characters()
        self.inner, self.final = (np.array([ids[char + mark] for char in sorted(self.byte, key=self.byte.get)]) for mark in ("", end))
        #: Whether two neighbouring bytes stand side by side in any token.
        self.joined = np.zeros((256, 256), dtype=bool)
        for token in ids:
            codes = [self.byte[char] for char in token.removesuffix(end)]
            self.joined[codes[:-1], codes[1:]] = True
        self.known: dict[str, bytes] = {}

    def find_words(self, text: str) -> list[str]:
        """The words of a text, composed and in lower case."""
        if SETTLED.fullmatch(text):
            # A capital sigma becomes the ordinary small one at a word's end too.
            return WORDS.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())
        cut = self.tokenizer.pre_tokenizer.pre_tokenize_str(self.tokenizer.normalizer.normalize_str(text))
        return [bytes(map(self.byte.__getitem__, word)).decode() for word, _ in cut]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text; a special token's string is that token wherever it stands."""
        found: list[list[bytes]] = [[] for _ in texts]
        waiting, chars = [], 0
        for number, text in enumerate(texts):
            for i, section in enumerate(self.cut_special.split(text)):
                if i % 2:
                    waiting.append((number, [section]))
                    continue
                start = 0
                while start < len(section):
                    space = SPACE.search(section, start + PART_CHARS)
                    stop = space.start() if space else len(section)
                    waiting.append((number, self.find_words(section[start:stop])))
                    chars, start = chars + stop - start, stop
                    if chars > PART_CHARS:
                        self.encode_waiting(waiting, found)
                        waiting, chars = [], 0
        self.encode_waiting(waiting, found)
        return [b"".join(parts) for parts in found]

    def encode_waiting(self, waiting: list[tuple[int, list[str]]], found: list[list[bytes]]) -> None:
        words = set().union(*(words for _, words in waiting))
        if len(self.known) + len(words) > REMEMBERED:
            self.known = {}
        if not self.known:
            self.known = {token: struct.pack("<i", i) for token, i in self.special.items()}
        new = [word for word in words if word not in self.known]
        if new:
            self.known.update(zip(new, self.encode_words([word.encode() for word in new])))
        for number, words in waiting:
            found[number].append(b"".join(map(self.known.__getitem__, words)))

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """Cut words between bytes that no token joins, merge each fragment on its own and join the ids per word."""
        codes = np.frombuffer(b"".join(words), dtype=np.uint8)
        stops = np.cumsum([len(word) for word in words])
        ids, cut = self.inner[codes], np.ones(len(codes), dtype=bool)
        ids[stops - 1] = self.final[codes[stops - 1]]
        cut[:-1] = ~self.joined[codes[:-1], codes[1:]]
        cut[stops - 1] = True
        ends = np.flatnonzero(cut) + 1
        sizes = np.diff(ends, prepend=0)
        long = np.repeat(sizes > SHORT, sizes)
        merged = np.empty_like(ids)
        merged[~long] = self.merge(ids[~long], cut[~long])
        for stop, size in zip(ends[sizes > SHORT], sizes[sizes > SHORT]):
            merged[stop - size:stop] = self.merge_long(ids[stop - size:stop].tolist())
        left = np.concatenate([[0], np.cumsum(merged >= 0)])[np.concatenate([[0], stops])] * 4
        data = merged[merged >= 0].astype("<i4").tobytes()
        return [data[start:stop] for start, stop in pairwise(left.tolist())]

    def ranks(self, ids: np.ndarray, last: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The rank of the pair that starts at each place ``at``; never at a fragment's last token."""
        pair = ids[at] << 16 | ids[np.minimum(at + 1, len(ids) - 1)]
        place = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(last[at] | (self.pairs[place] != pair), NEVER, self.pair_rank[place])

    def merge(self, ids: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Merge neighbours, in each fragment the first pair of the lowest rank, until no pair is left.

        All fragments take a step at once. The result has -1 where a token went into the one before it.
        """
        merged, home = np.full(len(ids), -1), np.arange(len(ids))
        rank = self.ranks(ids, last, home)
        while len(ids):
            stops = np.flatnonzero(last) + 1
            starts = np.concatenate([[0], stops[:-1]])
            first = np.minimum.reduceat(rank << 32 | np.arange(len(ids)), starts)
            open_ = first >> 32 < NEVER
            stay = np.repeat(open_, stops - starts)
            merged[home[~stay]] = ids[~stay]
            at = first[open_] & 0xFFFFFFFF
            ids[at], last[at], stay[at + 1] = self.result[first[open_] >> 32], last[at + 1], False
            at = np.cumsum(stay)[at] - 1
            ids, last, home, rank = ids[stay], last[stay], home[stay], rank[stay]
            at = np.concatenate([at, at[at > 0] - 1])
            rank[at] = self.ranks(ids, last, at)
        return merged

    def merge_long(self, ids: list[int]) -> list[int]:
        """As ``merge`` for one fragment, in time that grows little faster than its length."""
        size = len(ids)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        waiting = [(self.rank[pair], i) for i, pair in enumerate(pairwise(ids)) if pair in self.rank]
        heapq.heapify(waiting)
        while waiting:
            rank, left = heapq.heappop(waiting)
            right = after[left]
            if right == size or self.rank.get((ids[left], ids[right])) != rank:
                continue
            ids[left], ids[right], after[left] = int(self.result[rank]), -1, after[right]
            if after[left] < size:
                before[after[left]] = left
            for start in (before[left], left):
                if start >= 0 and after[start] < size and (pair := (ids[start], ids[after[start]])) in self.rank:
                    heapq.heappush(waiting, (self.rank[pair], start))
        return ids


def read_vocabulary(folder: str | None = None) -> bytes:
    """The tokenizer file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), "rb") as file:
        return file.read()


@lru_cache(maxsize=1)
def load_bpe(vocabulary: bytes) -> WordBpe:
    """The encoder for a tokenizer file's content; built once in each Python worker."""
    return WordBpe(vocabulary)


@lru_cache(maxsize=1)
def token_texts(vocabulary: bytes) -> pa.Array:
    """Every token as the file writes it, in the order of the ids."""
    content = json.loads(vocabulary)
    texts = {i: token for token, i in content["model"]["vocab"].items()} | {t["id"]: t["content"] for t in content["added_tokens"]}
    return pa.array([texts.get(i) for i in range(max(texts) + 1)])


def encode_texts(df: DataFrame, text: str = "text", tokenizer_dir: str | None = None) -> DataFrame:
    """``row`` (all columns of ``df`` in a struct) and ``token_ids`` of the whole text.

    Null and empty texts have no ids. Every row is encoded on its own, repeated ones too;
    an empty table gives no rows. Long texts are encoded part by part, in one task.
    """
    vocabulary = df.sparkSession.sparkContext.broadcast(read_vocabulary(tokenizer_dir))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_bpe(vocabulary.value)
        for batch in batches:
            for rows in slices(batch, pc.binary_length(batch["body"]), BATCH_BYTES):
                found = bpe.encode(rows["body"].to_pylist())
                ends = np.cumsum([0, *(len(ids) // 4 for ids in found)], dtype=np.int32)
                ids = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(found))])
                yield pa.RecordBatch.from_arrays([rows["row"], pa.ListArray.from_arrays(ends, ids)], names=["row", "token_ids"])

    rows = df.select(packed_row(df).alias("row"), F.coalesce(F.col(text), F.lit("")).alias("body"))
    return rows.mapInArrow(encode, f"row {rows.schema['row'].dataType.simpleString()}, token_ids array<int>")


def decode_ids(df: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``df`` with the column ``decoded``: the tokens of ``token_ids`` with one space between them.

    The vocabulary's tokenizer has no decoder, so tokens appear as they stand in its file:
    bytes as printable characters, and the mark of a word's end behind it.
    """
    vocabulary = df.sparkSession.sparkContext.broadcast(read_vocabulary(tokenizer_dir))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = token_texts(vocabulary.value)
        for batch in batches:
            for rows in slices(batch, pc.list_value_length(batch["token_ids"]), BATCH_TOKENS):
                ids = rows["token_ids"]
                ends = pc.subtract(ids.offsets, ids.offsets[0])
                texts = pc.binary_join(pa.ListArray.from_arrays(ends, tokens.take(ids.flatten())), " ")
                yield pa.RecordBatch.from_arrays([*rows.columns, texts], names=[*rows.schema.names, "decoded"])

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)
    return df.mapInArrow(decode, f"{columns}, decoded string")


def encoding_report(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document the number of its tokens, and checksums of its ids and of the text decoded from them."""
    encoded = encode_texts(df.select(F.col(key).alias("doc_id"), F.col(text).alias("text")))
    return (decode_ids(encoded.select(F.col("row.doc_id").alias("doc_id"), "token_ids"))
            .select("doc_id", F.size("token_ids").cast("bigint").alias("n_tokens"),
                    F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                    F.sha2("decoded", 256).alias("decoded_sha256")))
