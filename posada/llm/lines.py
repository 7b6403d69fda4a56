"""Remove lines that repeat an earlier line of the corpus, exactly or with a few edits.

Lines within ``edits`` edits of each other are found by segment partition (Li et
al., "Pass-Join"): a line is cut into ``edits + 1`` segments, and a line at most
``edits`` away must contain one of them unchanged, near the same place. Each line
therefore enters its segments in an index by line length and looks up the few of its
own substrings that can match there. As one earlier line is enough for a line to go, a list
is compared with its earliest line first, and only lines that are still open with the others.
Candidates whose letter counts allow it are verified by an automaton whose
states are the bits of a narrow band around the diagonal.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from posada.llm.frames import packed_row, saved, small_side
from posada.llm.shingles import mix, powers

#: Most edits between two lines that count as the same.
EDITS = 2
#: Shorter lines stay as they are: they repeat by chance.
MIN_CHARS = 40
#: Lines of one index list that a task holds in memory while the list passes by.
HELD_LINES = 2048
#: Characters that are hashed together.
STEP = 1 << 20
BASE = 0x9E3779B97F4A7C15
POWERS = powers(BASE, STEP + 1), powers(pow(BASE, -1, 2 ** 64), STEP + 1)


def within_edits(a: str, b: str, edits: int) -> bool:
    """Whether insertions, deletions and replacements of at most ``edits`` characters turn ``a`` into ``b``.

    Bit ``d`` of ``states[e]`` says that the first ``j + d - edits`` characters of ``a``
    match the first ``j`` of ``b`` with at most ``e`` edits.
    """
    if abs(len(a) - len(b)) > edits:
        return False
    width = (1 << (2 * edits + 1)) - 1
    states = [((1 << (e + 1)) - 1) << edits & width for e in range(edits + 1)]
    for j, char in enumerate(b):
        same = 0
        for d in range(2 * edits + 1):
            i = j + d - edits
            if 0 <= i < len(a) and a[i] == char:
                same |= 1 << d
        following = [states[0] & same]
        for e in range(1, edits + 1):
            following.append((states[e] & same | states[e - 1] | states[e - 1] >> 1 | following[e - 1] << 1) & width)
        states = following
        if not states[edits]:
            return False
    return bool(states[edits] >> (len(a) - len(b) + edits) & 1)


@dataclass
class Lines:
    """The lines of at least ``min_chars`` characters of some texts, as positions in one array of characters.

    Running sums of weighted characters give the hash of any substring in one step, for
    all lines at once.
    """

    doc: np.ndarray
    number: np.ndarray
    start: np.ndarray
    size: np.ndarray
    codes: np.ndarray

    def __post_init__(self) -> None:
        n = len(self.codes)
        self.up, self.down = (POWERS if n <= STEP else (powers(BASE, n + 1), powers(pow(BASE, -1, 2 ** 64), n + 1)))
        self.sums = self.running(mix(self.codes + np.uint64(1)) * self.up[:n])

    @staticmethod
    def running(values: np.ndarray) -> np.ndarray:
        return np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(values, dtype=np.uint64)])

    def hashes(self, start: np.ndarray, size: np.ndarray) -> np.ndarray:
        """The hash of ``size`` characters from ``start`` on, within each line."""
        first = self.start + start
        return mix((self.sums[first + size] - self.sums[first]) * self.down[first])

    def identity(self) -> tuple[np.ndarray, np.ndarray]:
        """Two independent hashes of each whole line."""
        other = self.running(mix(self.codes + np.uint64(1 << 40)) * self.up[:len(self.codes)])
        return (self.hashes(np.zeros_like(self.size), self.size),
                mix((other[self.start + self.size] - other[self.start]) * self.down[self.start]))

    def letters(self) -> np.ndarray:
        """How many characters of each of 8 kinds a line has, modulo 256, in one number."""
        kind, packed = (self.codes % np.uint64(8)).astype(np.intp), np.zeros(len(self.size), dtype=np.uint64)
        for pair in range(4):
            ones = np.zeros(8, dtype=np.uint64)
            ones[2 * pair:2 * pair + 2] = 1, 1 << 32
            sums = self.running(ones[kind])
            both = sums[self.start + self.size] - sums[self.start]
            packed |= (both & np.uint64(255) | (both >> np.uint64(32) & np.uint64(255)) << np.uint64(8)) << np.uint64(16 * pair)
        return packed

    def segment(self, size: np.ndarray, i: int, edits: int) -> tuple[np.ndarray, np.ndarray]:
        """Start and size of segment ``i`` of lines of ``size`` characters; the last segments are the longer ones."""
        short, longer = np.divmod(size, edits + 1)
        return short * i + np.maximum(longer - (edits + 1 - i), 0), short + (longer >= edits + 1 - i)

    def key(self, i: int, size: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        return mix(hashes + np.uint64((i + 1) * BASE % 2 ** 64) + size.astype(np.uint64) * np.uint64(0xD1342543DE82EF95))

    def matching_substrings(self, edits: int) -> Iterator[tuple[np.ndarray, bool]]:
        """The keys of all substrings that a line at most ``edits`` away, and not longer, can have as a segment.

        For a line shorter by ``less`` characters, segment ``i`` can have moved by at most ``i``
        edits before it, and by what the edits behind it leave over. The second value says
        whether these substrings are the segments of the lines themselves.
        """
        for less in range(edits + 1):
            for i in range(edits + 1):
                start, size = self.segment(self.size - less, i, edits)
                for shift in range(max(-i, less - (edits - i)), min(i, less + edits - i) + 1):
                    yield self.key(i, self.size - less, self.hashes(start + shift, size)), less == shift == 0


def lines_in(batch: pa.RecordBatch, min_chars: int) -> Iterator[Lines]:
    """The lines of a batch of documents, about ``STEP`` characters at a time; no line is cut."""
    docs, texts, first, chars = [], [], [], 0
    for doc, text in zip(batch["doc_id"].to_pylist(), batch["body"]):
        text, number = text.as_py(), 0
        while text is not None:
            end = text.find("\n", STEP) if len(text) > STEP else -1
            part, text = (text, None) if end < 0 else (text[:end], text[end + 1:])
            if texts and chars + len(part) > STEP:
                yield from cut_lines(docs, texts, first, min_chars)
                docs, texts, first, chars = [], [], [], 0
            docs.append(doc)
            texts.append(part)
            first.append(number)
            chars += len(part) + 1
            number += part.count("\n") + 1
    if texts:
        yield from cut_lines(docs, texts, first, min_chars)


def cut_lines(docs: list[int], texts: list[str], first: list[int], min_chars: int) -> Iterator[Lines]:
    codes = np.frombuffer("\n".join(texts).encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
    breaks = np.flatnonzero(codes == 10)
    start = np.concatenate([[0], breaks + 1])
    size = np.concatenate([breaks, [len(codes)]]) - start
    text_start = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])[:-1]])
    text = np.searchsorted(text_start, start, side="right") - 1
    number = np.arange(len(start)) - np.searchsorted(start, text_start)[text] + np.array(first)[text]
    long = size >= min_chars
    if long.any():
        yield Lines(np.array(docs, dtype=np.int64)[text][long], number[long], start[long], size[long], codes)


def signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def line_places(texts: DataFrame, min_chars: int) -> DataFrame:
    """Document, number and identity (``h1``, ``h2``) of every line of at least ``min_chars`` characters."""
    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lines in lines_in(batch, min_chars):
                h1, h2 = lines.identity()
                yield pa.RecordBatch.from_arrays([pa.array(lines.doc), pa.array(lines.number, pa.int32()), signed(h1), signed(h2)],
                                                 names=["doc_id", "line_no", "h1", "h2"])

    return texts.mapInArrow(places, "doc_id bigint, line_no int, h1 bigint, h2 bigint")


def index_entries(texts: DataFrame, edits: int, min_chars: int) -> DataFrame:
    """``h1``, ``letters`` and each ``key`` of every line; ``own`` marks the keys of its own segments."""
    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lines in lines_in(batch, min_chars):
                h1, once = np.unique(lines.identity()[0], return_index=True)
                letters = lines.letters()[once]
                for key, own in lines.matching_substrings(edits):
                    yield pa.RecordBatch.from_arrays([signed(h1), signed(letters), signed(key[once]), pa.array(np.full(len(h1), own))],
                                                     names=["h1", "letters", "key", "own"])

    return texts.mapInArrow(entries, "h1 bigint, letters bigint, key bigint, own boolean")


def letter_distance(x: str, y: str) -> Column:
    """By how many characters two lines differ in their letter counts; an edit changes it by at most 2."""
    total = F.lit(0)
    for kind in range(8):
        count = lambda c: F.shiftrightunsigned(c, 8 * kind).bitwiseAND(F.lit(255))
        apart = F.abs(count(x) - count(y))
        total = total + F.least(apart, 256 - apart)
    return total


def index_lists(texts: DataFrame, first: DataFrame, edits: int, min_chars: int) -> DataFrame:
    """The lists of lines that share a key, with each ``line`` and its first place; lists without a possible match are gone.

    Two lines of a list can match if the key belongs to a segment of one of them.
    """
    # Partitioned by key, copies of a line meet without a shuffle of their own.
    entries = (index_entries(texts, edits, min_chars).repartition("key")
               .groupBy("key", "h1", "letters").agg(F.max("own").alias("own")))
    whole = Window.partitionBy("key")
    lists = saved(entries.withColumn("_lines", F.count("*").over(whole)).withColumn("_own", F.max("own").over(whole))
                  .where("_lines > 1 AND _own").drop("_lines", "_own"))
    wanted = saved(first.join(lists.select("h1").distinct(), "h1").select("h1", "first.doc_id", "first.line_no"))
    found = saved(texts.join(small_side(wanted, 40), "doc_id")
                  .select("h1", "doc_id", "line_no", F.get(F.split("body", "\n"), F.col("line_no")).alias("line"))
                  .where("line IS NOT NULL").distinct())
    return saved(lists.join(found, "h1"))


def near_first_lines(lists: DataFrame, edits: int) -> DataFrame:
    """``h1`` of the lines at most ``edits`` away from the earliest line of one of their lists."""
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = [within_edits(x, y, edits) for x, y in zip(batch["line"].to_pylist(), batch["earliest"].to_pylist())]
            yield batch.select(["h1"]).filter(pa.array(near, pa.bool_()))

    head = F.min(F.struct("doc_id", "line_no", "h1", "letters", "own", "line")).over(Window.partitionBy("key"))
    return (lists.withColumn("head", head)
            .where((F.col("h1") != F.col("head.h1")) & (F.col("own") | F.col("head.own"))
                   & (letter_distance(F.col("letters"), F.col("head.letters")) <= 2 * edits))
            .select("h1", "line", F.col("head.line").alias("earliest")).mapInArrow(verify, "h1 bigint").distinct())


def letter_counts(letters: list[int]) -> np.ndarray:
    return np.array(letters, dtype=np.int64).view(np.uint8).reshape(-1, 8).astype(np.int64)


def near_later_lines(lists: DataFrame, near: DataFrame, edits: int) -> DataFrame:
    """``h1`` of further lines that resemble an earlier line of a list, other than its earliest.

    The lines of a list that are still open are held in blocks of bounded size, and the whole
    list passes by each block. A block returns each of its lines once at most.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, held, counts, still_open = None, [], None, None
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                if (row["key"], row["block"]) != place:
                    place, held, counts = (row["key"], row["block"]), [], None
                if row["role"] == 0:
                    held.append(row)
                    continue
                if counts is None:
                    counts, still_open = letter_counts([r["letters"] for r in held]), np.ones(len(held), dtype=bool)
                apart = np.abs(counts - letter_counts([row["letters"]]))
                close = np.minimum(apart, 256 - apart).sum(axis=1) <= 2 * edits
                for i in np.flatnonzero(still_open & close).tolist():
                    later = held[i]
                    if ((row["doc_id"], row["line_no"]) < (later["doc_id"], later["line_no"]) and (row["own"] or later["own"])
                            and within_edits(row["line"], later["line"], edits)):
                        still_open[i] = False
                        found.append(later["h1"])
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64())], names=["h1"])

    whole = Window.partitionBy("key")
    marked = saved(lists.join(near.withColumn("_near", F.lit(True)), "h1", "left")
                   .withColumn("_head", F.min(F.struct("doc_id", "line_no")).over(whole))
                   .withColumn("open", F.col("_near").isNull() & (F.struct("doc_id", "line_no") != F.col("_head")))
                   .withColumn("blocks", F.ceil(F.count_if("open").over(whole) / HELD_LINES).cast("int"))
                   .where((F.col("blocks") > 0)).drop("_near", "_head"))
    held = marked.where("open").withColumn("block", F.pmod(F.xxhash64("h1"), "blocks").cast("int")).withColumn("role", F.lit(0))
    passing = marked.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumn("role", F.lit(1))
    return (held.unionByName(passing).repartition("key", "block").sortWithinPartitions("key", "block", "role")
            .mapInArrow(search, "h1 bigint"))


def repeated_lines(texts: DataFrame, edits: int, min_chars: int) -> DataFrame:
    """Per document the sorted numbers of its lines that equal or resemble an earlier line of the corpus.

    Lines are ordered by document id and place. A line also goes if the earlier line that
    it resembles goes itself, for that one resembles a line that is earlier still.
    """
    places = saved(line_places(texts, min_chars))
    first = (places.groupBy("h1", "h2").agg(F.min(F.struct("doc_id", "line_no")).alias("first"), F.count("*").alias("n")))
    first = saved(first.select("h1", "h2", "n", "first"))
    lists = index_lists(texts, first, edits, min_chars)
    near = saved(near_first_lines(lists, edits))
    near = near.unionByName(near_later_lines(lists, near, edits)).distinct().withColumn("near", F.lit(True))
    repeated = (first.join(near, "h1", "left").withColumn("resembles", F.col("near").isNotNull())
                .where("n > 1 OR resembles").select("h1", "h2", "first", "resembles"))
    return (places.join(small_side(saved(repeated), 64), ["h1", "h2"])
            .where(F.col("resembles") | (F.struct("doc_id", "line_no") != F.col("first")))
            .groupBy("doc_id").agg(F.array_sort(F.collect_set("line_no")).alias("removed")))


def remove_repeated_lines(df: DataFrame, key: str = "doc_id", text: str = "text", edits: int = EDITS,
                          min_chars: int = MIN_CHARS) -> DataFrame:
    """``row`` (all columns of ``df`` in a struct), ``n_lines``, ``removed`` line numbers from 0, and the ``clean`` text.

    The first occurrence of a line in the corpus stays. A null text has no lines and stays
    null; lines under ``min_chars`` characters always stay. Rows that repeat an id are
    taken as one document; rows without an id keep all their lines and are compared with none.
    """
    texts = df.where(F.col(key).isNotNull()).select(F.col(key).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("body"))
    removed = small_side(saved(repeated_lines(texts, edits, min_chars)), 200)
    rows = (df.select(packed_row(df).alias("row"), F.col(key).alias("_doc"), F.col(text).alias("_text"))
            .join(removed.withColumnRenamed("doc_id", "_doc"), "_doc", "left"))
    lines = F.split("_text", "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), F.col("removed"))
    clean = F.when(F.col("removed").isNull(), F.col("_text")).otherwise(
        F.array_join(F.transform(kept, lambda i: F.get("_lines", i)), "\n"))
    return (rows.withColumn("_lines", lines)
            .select("row", F.coalesce(F.size("_lines"), F.lit(0)).alias("n_lines"),
                    F.coalesce("removed", F.array().cast("array<int>")).alias("removed"), clean.alias("clean")))


def line_report(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: how many lines it has, which were removed, and the text that is left."""
    return remove_repeated_lines(df, key, text).select(F.col("row")[key].alias("doc_id"), "n_lines",
                                                       F.size("removed").alias("n_removed"), "removed", "clean")


def keep_new_lines(df: DataFrame, text: str = "text", min_chars: int = MIN_CHARS) -> DataFrame:
    """``df`` without repeated lines, and without documents of which they leave nothing new.

    A document that lost lines stays if it still has a line of at least ``min_chars``
    characters, or a shorter one with a letter or digit that no earlier document has. So
    every such short line stays in the first document that holds it.
    """
    done = remove_repeated_lines(df, text=text, min_chars=min_chars).withColumn("_id", F.col("row")["doc_id"])
    only_short = (F.size("removed") > 0) & ~F.exists(F.split("clean", "\n"), lambda line: F.char_length(line) >= min_chars)
    short = (df.select("doc_id", F.explode(F.split(text, "\n")).alias("line"))
             .where((F.char_length("line") < min_chars) & F.col("line").rlike("[\\p{L}\\p{N}]")))
    with_new = short.groupBy("line").agg(F.min("doc_id").alias("_id")).select("_id").distinct()
    nothing_new = saved(done.where(only_short).select("_id").distinct().join(with_new, "_id", "left_anti")
                        .withColumn("_old", F.lit(True)))
    return (done.join(small_side(nothing_new, 16), "_id", "left").where(~only_short | F.col("_old").isNull())
            .select(*[(F.col("clean") if name == text else F.col("row")[name]).alias(name) for name in df.columns]))
