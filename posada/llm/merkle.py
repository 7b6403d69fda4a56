"""A Merkle tree over the rows of a dataset: one digest per source, one for all, and a proof for every row.

The rows of a source, in the order of their ids, are the leaves of a tree in which
every ``FAN`` neighbours are hashed into one parent. Aligned blocks of a source hold
one level as a single string of hexadecimal digests of equal width. A parent is the
hash of a fixed-width substring, and the siblings that a row's proof needs are the
substrings at either side of its own digest. The roots of the blocks are the leaves of
the next round, until each source has one root; the roots of the sources form the last tree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from posada.llm.frames import packed_row, saved, small_side

#: Neighbouring nodes that share a parent.
FAN = 3
#: Levels of the tree that one block spans; it holds ``FAN ** LEVELS`` leaves.
LEVELS = 6
#: Characters of a digest.
WIDTH = 64


def leaf_digest(*values: Column) -> Column:
    """The digest of a row: each value as the number of its UTF-8 bytes, a colon and its text; ``-`` for null."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
                             for text in texts]), 256)


def numbered(nodes: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``nodes`` with their ``place``, from 0, among the ``size`` nodes of their group.

    The rows are cut into ranges by group and order, so that a large group spreads over
    many tasks; a row's place is its number in its range plus the group's rows before it.
    """
    by = [F.col(group).asc_nulls_first(), *order]
    # The ranges come from a sample, so they are saved: a repeated task must not draw them anew.
    ranged = saved(nodes.repartitionByRange(*by).sortWithinPartitions(*by)
                   .select("*", F.spark_partition_id().alias("_range"), F.monotonically_increasing_id().alias("_row")))
    counts = ranged.groupBy(group, "_range").agg(F.count("*").alias("_n"), F.min("_row").alias("_first"))
    whole = Window.partitionBy(group)
    before = whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = saved(counts.select(F.col(group).alias("_group"), F.col("_range").alias("_of"), F.sum("_n").over(whole).alias("size"),
                                  (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift")))
    return (ranged.join(small_side(offsets, 100), (F.col("_range") == F.col("_of")) & F.col(group).eqNullSafe(F.col("_group")))
            .withColumn("place", F.col("_row") + F.col("_shift")).drop("_range", "_row", "_of", "_group", "_shift"))


def digest_at(level: Column, place: Column, count: int = 1) -> Column:
    """``count`` digests of a level from ``place`` on; fewer at its end. Bytes, unlike characters, are found in one step."""
    return F.substring(level, (place * WIDTH + 1).cast("int"), F.lit(count * WIDTH))


def parents(level: Column) -> Column:
    """The level above: the hash of every ``FAN`` digests."""
    runs = F.sequence(F.lit(0), F.ceil(F.octet_length(level) / (FAN * WIDTH)).cast("int") - 1)
    return F.array_join(F.transform(runs, lambda run: F.sha2(digest_at(level, run * FAN, FAN), 256)), "").cast("binary")


def siblings(level: Column, own: Column) -> Column:
    """The digests at the left and at the right of place ``own`` that share its parent."""
    inside = (own % FAN).cast("int")
    run = digest_at(level, own - inside, FAN)
    return F.struct(F.substring(run, F.lit(1), inside * WIDTH).cast("string").alias("left"),
                    F.substring(run, (inside + 1) * WIDTH + 1, F.lit(FAN * WIDTH)).cast("string").alias("right"))


def block_levels(nodes: DataFrame, group: str, order: list[str], levels: int) -> DataFrame:
    """One row per block of a group: its ``nodes`` and, as strings of digests, all ``levels`` up to its own root."""
    span = FAN ** levels
    # A tree that fits in one block ends where one node is left; of a larger one each block has the full height.
    height = F.lit(levels)
    for h in reversed(range(levels)):
        height = F.when(F.col("size") <= FAN ** h, h).otherwise(height)
    return (numbered(nodes, group, order)
            .groupBy(F.col(group).alias("group"), F.floor(F.col("place") / span).alias("block"))
            .agg(F.sort_array(F.collect_list(F.struct((F.col("place") % span).cast("int").alias("place"), "digest",
                                                      packed_row(nodes).alias("row")))).alias("nodes"),
                 F.max("size").alias("size"))
            .withColumn("levels", F.aggregate(
                F.slice(F.array(*map(F.lit, range(levels))), F.lit(1), height),
                F.array(F.array_join("nodes.digest", "").cast("binary")),
                lambda below, _: F.concat(below, F.array(parents(F.element_at(below, -1)))))))


def grow(nodes: DataFrame, group: str, order: list[str], levels: int) -> tuple[DataFrame, DataFrame]:
    """The blocks of each group's tree over ``digest``, and for every block the ``subroot`` and the ``steps`` up to it."""
    blocks = saved(block_levels(nodes, group, order, levels))
    tops = blocks.select("group", "block", F.element_at("levels", -1).cast("string").alias("digest"))
    if blocks.where("block > 0").isEmpty():
        no_steps = F.array().cast("array<struct<left:string,right:string>>")
        return blocks, tops.select("group", "block", F.col("digest").alias("subroot"), no_steps.alias("steps"))
    return blocks, saved(descend(*grow(tops, "group", ["block"], levels)).select("row.group", "row.block", "subroot", "steps"))


def descend(blocks: DataFrame, above: DataFrame) -> DataFrame:
    """Each node's ``row`` with the columns of ``above`` for its block; ``steps`` starts at the node itself."""
    def steps(node: Column) -> Column:
        inside = F.transform(F.slice("levels", F.lit(1), F.size("levels") - 1),
                             lambda level, h: siblings(level, F.floor(node["place"] / F.pow(F.lit(FAN), h)).cast("int")))
        return F.struct(node["row"].alias("row"), F.concat(inside, F.col("steps")).alias("steps"))

    more = [name for name in above.columns if name not in ("group", "block", "steps")]
    above = above.withColumnsRenamed({"group": "_group", "block": "_block"})
    return (blocks.join(small_side(above, 4096), (F.col("block") == F.col("_block")) & F.col("group").eqNullSafe(F.col("_group")))
            .select(*more, F.explode(F.transform("nodes", steps)).alias("node"))
            .select("node.row", *more, "node.steps"))


def add_proofs(leaves: DataFrame, levels: int = LEVELS) -> DataFrame:
    """``row`` (all columns of ``leaves`` in a struct) with its source's ``subroot``, the ``root`` and the ``steps`` to it.

    ``leaves`` has the columns ``source``, ``doc_id`` and ``digest``. Rows of a source are
    ordered by id, equal ids by digest, and null ids and the null source come first. A
    step holds the digests that stand at the left and at the right on one level.
    """
    blocks, above = grow(leaves, "source", ["doc_id", "digest"], levels)
    above = saved(above)
    sources = above.groupBy("group").agg(F.max("subroot").alias("digest")).select(F.lit(0).alias("all"), "group", "digest")
    tops = saved(descend(*grow(sources, "all", ["group"], levels))
                 .select(F.col("row.group").alias("_source"), F.col("subroot").alias("root"), F.col("steps").alias("_up")))
    above = (above.join(small_side(tops, 4096), F.col("group").eqNullSafe(F.col("_source")))
             .select("group", "block", "subroot", "root", F.concat("steps", "_up").alias("steps")))
    return descend(blocks, saved(above))


def fold(leaf: Column, steps: Column) -> Column:
    """The root that follows from a leaf's digest and its proof."""
    return F.aggregate(steps, leaf, lambda digest, step: F.sha2(F.concat(step["left"], digest, step["right"]), 256))


def audit_copies(df: DataFrame, received: str, levels: int = LEVELS) -> DataFrame:
    """Build the tree over documents and check the text in column ``received`` against it, row by row.

    Returns the digests ``leaf``, ``subroot`` and ``root``, a checksum of the proof, the root
    folded from the received text, and whether it is ``verified``, that is equal to the root.
    Nulls in any column have their own digest, texts are hashed whole, repeated rows are
    leaves of their own, other columns are ignored, and an empty table gives no rows.
    """
    stored = ["doc_id", "source", "lang", "n_chars"]
    leaves = saved(df.select("source", "doc_id", leaf_digest(*map(F.col, [*stored, "text"])).alias("digest"),
                             leaf_digest(*map(F.col, [*stored, received])).alias("received")))
    siblings_text = F.array_join(F.transform("steps", lambda step: F.concat(step["left"], step["right"])), "")
    return (add_proofs(leaves, levels)
            .select("row.doc_id", F.col("row.digest").alias("leaf"), "subroot", "root", F.sha2(siblings_text, 256).alias("proof_sha256"),
                    fold(F.col("row.received"), F.col("steps")).alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
