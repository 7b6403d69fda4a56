"""Connected components of an undirected graph given as an edge DataFrame.

The graph is processed with the alternating large-star / small-star rounds of
Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014).
Each round is a grouped minimum and a join, so no vertex's neighbourhood is
ever gathered in one place, and the number of rounds grows with the log of the
graph size rather than its diameter. Every round's edge set is checkpointed to
the shared folder to keep lineage short and to survive lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posada.session import shared_dir


def _large_star(edges: DataFrame) -> DataFrame:
    sym = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    mins = sym.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
    return (sym.where(F.col("b") > F.col("a")).join(mins, "a")
            .select(F.col("b").alias("a"), F.col("m").alias("b"))
            .where(F.col("a") != F.col("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    oriented = edges.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct()
    mins = oriented.groupBy("hi").agg(F.min("lo").alias("m"))
    spokes = oriented.join(mins, "hi").select(F.col("lo").alias("a"), F.col("m").alias("b"))
    centre = mins.select(F.col("hi").alias("a"), F.col("m").alias("b"))
    return spokes.unionByName(centre).where(F.col("a") != F.col("b")).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    """The number of edges and two sums of their hashes: equal for equal edge sets."""
    hashes = [F.sum(F.xxhash64("a", "b", F.lit(seed)).cast("decimal(20,0)")) for seed in (1, 2)]
    return tuple(edges.agg(F.count("*"), *hashes).first())


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst",
                         max_rounds: int = 200) -> DataFrame:
    """``(vertex, component)`` for every vertex that has an edge.

    ``component`` is the smallest vertex id of the vertex's component. Vertex
    ids are bigints; self loops and repeated edges are allowed.
    """
    shared_dir(edges.sparkSession)
    current = (edges.select(F.col(src).alias("a"), F.col(dst).alias("b"))
               .where(F.col("a") != F.col("b")).distinct().checkpoint())
    before = _fingerprint(current)
    for _ in range(max_rounds):
        nxt = _small_star(_large_star(current)).checkpoint()
        fingerprint = _fingerprint(nxt)
        current = nxt
        if fingerprint == before:
            break
        before = fingerprint
    else:
        raise RuntimeError("connected components did not converge")
    vertices = (edges.select(F.col(src).alias("v")).unionByName(edges.select(F.col(dst).alias("v")))
                .distinct())
    pointers = current.groupBy("a").agg(F.min("b").alias("c"))
    return (vertices.join(pointers, vertices["v"] == pointers["a"], "left")
            .select(F.col("v").alias("vertex"), F.coalesce("c", "v").alias("component")))
