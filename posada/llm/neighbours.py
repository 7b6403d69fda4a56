"""Link documents whose sets of word shingles have a Jaccard similarity of 0.75 or more.

Comparing all sets is avoided by using how sets relate to each other:

* Equal sets are one vertex, however many documents share them.
* Index lists: a set is entered in 48 lists, each under three of its smallest
  shingle hashes. Two sets with similarity 0.75 miss each other in all lists with
  a chance below 4e-12, while sets that only share a passage rarely meet.
* Every list has one leading set. Each member is compared with it in full, which
  needs one comparison a member rather than one a pair.
* Answers of the leader are carried over: members linked to it belong together and
  need no comparison with each other. Only members that are not linked to it are
  compared with the rest of its members, many at once through an index of their shingles
  that skips those whose size rules a link out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posada.llm.frames import packed_row, saved, small_side
from posada.llm.shingles import mix, shingle_sets
from posada.operators.components import connected_components

#: Two sets are linked if 100 * shared >= PERCENT * union.
PERCENT = 75
LISTS = 48
HASHES_PER_LIST = 3
#: The members of one leading set are compared in up to so many tasks.
SPREAD = 64
#: Shingles that are indexed in memory at once, and sets that pass by them in one task.
INDEX_SHINGLES = 1_000_000
MEMBERS_PER_TASK = 5_000

_ROLL = np.random.default_rng(7)
_FACTORS = _ROLL.integers(0, 2 ** 32, LISTS * HASHES_PER_LIST, dtype=np.uint32) | np.uint32(1)
_SHIFTS = _ROLL.integers(0, 2 ** 32, LISTS * HASHES_PER_LIST, dtype=np.uint32)


def list_keys(sets: list[np.ndarray]) -> np.ndarray:
    """The keys of the lists of each set, one row per set; no set may be empty."""
    short = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = np.concatenate([[0], np.cumsum([len(s) for s in sets])[:-1]]).astype(np.int64)
    keys = np.empty((len(sets), LISTS), dtype=np.uint64)
    for i in range(LISTS):
        key = np.full(len(sets), i, dtype=np.uint64)
        for k in range(i * HASHES_PER_LIST, (i + 1) * HASHES_PER_LIST):
            key = mix(key * np.uint64(0x9E3779B97F4A7C15) + np.minimum.reduceat(short * _FACTORS[k] + _SHIFTS[k], starts))
        keys[:, i] = key
    return keys


def sketch_documents(texts: DataFrame) -> DataFrame:
    """Each document's number of shingles, a hash of its whole set and the keys of its lists."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 512):
                part = batch.slice(at, 512)
                sets = shingle_sets(part["body"])
                full = [s for s in sets if len(s)]
                keys = iter(list_keys(full).view(np.int64) if full else ())
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([int(mix(s ^ np.uint64(99)).sum(dtype=np.uint64).astype(np.int64)) for s in sets], pa.int64()),
                     pa.array([next(keys) if len(s) else [] for s in sets], pa.list_(pa.int64()))],
                    names=["doc_id", "n_shingles", "set_hash", "keys"])

    return texts.mapInArrow(sketch, "doc_id bigint, n_shingles bigint, set_hash bigint, keys array<bigint>")


def compare_sets(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Add ``shared``, the number of common shingles, to pairs of documents ``a`` and ``b``.

    The texts of all ``a`` compared with one ``b`` pass through a task in a stream, behind
    that of ``b``. A ``b`` with many partners is spread over several tasks.
    """
    spread = pairs.select("a", "b", F.pmod(F.xxhash64("a"), F.lit(SPREAD)).alias("part"))
    ends = pairs.select(F.col("a").alias("doc_id")).unionByName(pairs.select(F.col("b").alias("doc_id"))).distinct()
    bodies = saved(texts.join(small_side(saved(ends), 16), "doc_id"))
    heads = spread.select("b", "part").distinct().select(F.col("b").alias("doc_id"), "b", "part", F.lit(0).alias("role"))
    rows = (heads.unionByName(spread.select(F.col("a").alias("doc_id"), "b", "part", F.lit(1).alias("role")))
            .join(bodies, "doc_id").repartition("b", "part").sortWithinPartitions("b", "part", "role"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head = np.empty(0, dtype=np.uint64)
        for batch in batches:
            for at in range(0, len(batch), 512):
                part = batch.slice(at, 512)
                found = []
                for a, b, role, own in zip(part["doc_id"].to_pylist(), part["b"].to_pylist(), part["role"].to_pylist(),
                                           shingle_sets(part["body"])):
                    if role == 0:
                        head = own
                    else:
                        found.append((a, b, len(np.intersect1d(own, head, assume_unique=True))))
                columns = zip(*found) if found else ((), (), ())
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["a", "b", "shared"])

    return rows.select("doc_id", "b", "role", "body").mapInArrow(compare, "a bigint, b bigint, shared bigint")


def linked(shared, n, m):
    """Whether two sets of ``n`` and ``m`` members with ``shared`` common ones are similar enough."""
    return 100 * shared >= PERCENT * (n + m - shared)


class SetIndex:
    """Sets in memory with their shingles in one sorted list, to count what another set shares with each of them."""

    def __init__(self, sets: list[np.ndarray]) -> None:
        self.sizes = np.array([len(s) for s in sets])
        order = np.argsort(self.sizes, kind="stable")
        self.order, self.sizes = order, self.sizes[order]
        shingles = np.concatenate([sets[i] for i in order])
        owners = np.repeat(np.arange(len(sets)), self.sizes)
        by_shingle = np.argsort(shingles, kind="stable")
        self.shingles, self.owners = shingles[by_shingle], owners[by_shingle]

    def links(self, own: np.ndarray) -> np.ndarray:
        """The positions of all sets that ``own`` is linked to."""
        low, high = np.searchsorted(self.sizes, [len(own) * PERCENT / 100, len(own) * 100 / PERCENT + 1])
        if low == high:
            return self.order[:0]
        starts, ends = (np.searchsorted(self.shingles, own, side=side) for side in ("left", "right"))
        counts = ends - starts
        places = np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        shared = np.bincount(self.owners[places], minlength=len(self.sizes))[low:high]
        return self.order[low:high][linked(shared, len(own), self.sizes[low:high])]


def links_past_leaders(pairs: DataFrame, groups: DataFrame, texts: DataFrame) -> DataFrame:
    """Links between two members of one leading set that lie in different groups so far.

    Members that are not grouped with their leader are indexed in blocks of bounded size,
    and all members of that leader pass by each block in several tasks. One link from a
    set to each other group is enough, so no more are returned.
    """
    group = groups.select(F.col("vertex").alias("a"), F.col("component").alias("a_group"))
    lead = groups.select(F.col("vertex").alias("b"), F.col("component").alias("b_group"))
    members = saved(pairs.join(group, "a", "left").join(lead, "b", "left")
                    .select("a", "b", "n", F.coalesce("a_group", "a").alias("group"),
                            (F.coalesce("a_group", "a") != F.coalesce("b_group", "b")).alias("loose")))
    plan = (members.groupBy("b").agg(F.sum(F.when(F.col("loose"), F.col("n"))).alias("n_indexed"), F.count("*").alias("n_members"))
            .where("n_indexed > 0 AND n_members > 1")
            .select("b", F.ceil(F.col("n_indexed") / INDEX_SHINGLES).cast("int").alias("blocks"),
                    F.ceil(F.col("n_members") / MEMBERS_PER_TASK).cast("int").alias("parts")))
    planned = members.join(plan, "b").withColumn("hash", F.xxhash64("a"))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    indexed = planned.where("loose").select("a", "b", "group", F.pmod("hash", "blocks").cast("int").alias("block"),
                                            every("parts").alias("part"), F.lit(0).alias("role"))
    passing = planned.select("a", "b", "group", every("blocks").alias("block"),
                             F.pmod("hash", "parts").cast("int").alias("part"), F.lit(1).alias("role"))
    bodies = saved(texts.join(small_side(saved(planned.select(F.col("a").alias("doc_id")).distinct()), 16), "doc_id"))
    rows = (indexed.unionByName(passing).withColumnRenamed("a", "doc_id").join(bodies, "doc_id")
            .repartition("b", "block", "part").sortWithinPartitions("b", "block", "part", "role"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, index, waiting, known = None, None, [], set()
        for batch in batches:
            for at in range(0, len(batch), 512):
                part = batch.slice(at, 512)
                found = []
                columns = (part[name].to_pylist() for name in ("b", "block", "part", "role", "doc_id", "group"))
                for *here, role, doc, group, own in zip(*columns, shingle_sets(part["body"])):
                    if here != place:
                        place, index, waiting, known = here, None, [], set()
                    if role == 0:
                        waiting.append((doc, group, own))
                        continue
                    if index is None:
                        index = SetIndex([entry[2] for entry in waiting])
                    for i in index.links(own):
                        other, other_group, _ = waiting[i]
                        if other_group != group and (other, group) not in known:
                            known.add((other, group))
                            found.append((other, doc))
                columns = zip(*found) if found else ((), ())
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["a", "b"])

    return rows.select("b", "block", "part", "role", "doc_id", "group", "body").mapInArrow(search, "a bigint, b bigint")


def link_documents(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document the size of its shingle set and the smallest id that links lead to.

    Documents without words have no shingles and stay alone. Null texts count as
    empty, other columns are ignored; rows that repeat an id are one vertex.
    """
    texts = df.select(F.col(key).cast("bigint").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("body"))
    sketches = saved(sketch_documents(texts))
    sets = (sketches.where("n_shingles > 0").groupBy("set_hash", F.col("n_shingles").alias("n"))
            .agg(F.min("doc_id").alias("doc_id"), F.first("keys").alias("keys")))
    entries = sets.select("doc_id", "n", F.explode("keys").alias("key"))
    leaders = (entries.groupBy("key").agg(F.min(F.struct("doc_id", "n")).alias("lead"), F.count("*").alias("members"))
               .where("members > 1").select("key", F.col("lead.doc_id").alias("lead"), F.col("lead.n").alias("lead_n")))
    entries = entries.join(leaders, "key").where("doc_id != lead")
    pairs = saved(entries.select(F.col("doc_id").alias("a"), F.col("lead").alias("b"), "n", "lead_n").distinct())
    links = saved(compare_sets(pairs.select("a", "b"), texts).join(pairs, ["a", "b"])
                  .where(linked(F.col("shared"), F.col("n"), F.col("lead_n"))).select("a", "b"))
    groups = saved(connected_components(links, "a", "b"))
    more = saved(links_past_leaders(pairs, groups, texts))
    if not more.isEmpty():
        groups = saved(connected_components(links.unionByName(more), "a", "b"))

    members = (sets.select("set_hash", "n", "doc_id").join(groups.withColumnRenamed("vertex", "doc_id"), "doc_id", "left")
               .select("set_hash", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id")))
    return (sketches.select("doc_id", "n_shingles", "set_hash").join(members, ["set_hash", "n_shingles"], "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def drop_repeated_rows(df: DataFrame, key: str, text: str) -> DataFrame:
    """``df`` with one row for each id and text.

    Only rows whose id occurs again are grouped; each task folds its own before they are shuffled.
    """
    ids = saved(df.groupBy(F.col(key).alias("_id")).count().where("count > 1").select("_id"))
    if ids.isEmpty():
        return df
    ids = small_side(ids, 16)
    same_id = df[key].eqNullSafe(ids["_id"])
    row = packed_row(df)
    folded = (df.join(ids, same_id, "left_semi")
              .groupBy(F.col(key).alias("_id"), F.sha2(F.col(text), 256).alias("_text"))
              .agg(F.min_by(row, F.xxhash64(F.to_json(row))).alias("row")))
    return df.join(ids, same_id, "left_anti").unionByName(saved(folded.select("row")).select("row.*"))


def keep_one_of_each_group(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``df`` without repeated rows and without documents that links connect to one with a smaller id."""
    df = drop_repeated_rows(df, key, text)
    others = saved(link_documents(df, key, text).where("doc_id != component_id").select(F.col("doc_id").alias("_id")))
    return df.join(small_side(others, 16), df[key] == others["_id"], "left_anti")
