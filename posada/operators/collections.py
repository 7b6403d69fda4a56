"""Set and grouping operators with the semantics of key-value collections.

Spark's ``subtract`` removes repeats and ``exceptAll`` subtracts counts; the
collection semantics here (remove every row that occurs on the right at all,
keep surviving repeats) is a null-safe anti join. ``cogroup`` is one
aggregation over both sides tagged and unioned, so each key is shuffled once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def subtract_rows(left: DataFrame, right: DataFrame, on: list[str] | None = None) -> DataFrame:
    """Left rows whose ``on`` values (all columns by default) never occur on the right.

    Surviving repeats stay; nulls compare equal. The right side is reduced to
    its distinct keys before the join.
    """
    on = on or left.columns
    keys = right.select(*[F.col(c).alias(f"_r_{c}") for c in on]).distinct()
    cond = reduce(lambda a, b: a & b,
                  [left[c].eqNullSafe(keys[f"_r_{c}"]) for c in on])
    return left.join(keys, cond, "left_anti")


def union_all(left: DataFrame, right: DataFrame) -> DataFrame:
    """Concatenation by column name, repeats kept."""
    return left.unionByName(right)


def intersect_distinct(left: DataFrame, right: DataFrame) -> DataFrame:
    """Distinct rows found on both sides."""
    return left.intersect(right)


def sorted_list(value: Column, order: Column | None = None) -> Column:
    """All values of a group, repeats kept, sorted (by ``order`` when given).

    ``collect_list`` alone has no order and drops nulls; wrapping each value in
    a struct, behind its sort key if it has one, keeps nulls and makes the order total.
    """
    keys = [] if order is None else [order.alias("k")]
    items = F.sort_array(F.collect_list(F.struct(*keys, value.alias("v"))))
    return F.transform(items, lambda s: s["v"])


def cogroup(left: DataFrame, right: DataFrame, key: str, left_value: str,
            right_value: str, left_name: str, right_name: str,
            keep_nulls: bool = True) -> DataFrame:
    """For each key on either side, the sorted list of values from each side.

    A side with no rows for a key gives an empty list, never null. With
    ``keep_nulls=False`` null values are left out of the lists while their
    keys still appear. Both sides are tagged and unioned, then grouped once.
    """
    ltype = left.schema[left_value].dataType
    rtype = right.schema[right_value].dataType
    tagged = (left.select(F.col(key).alias("_k"), F.lit(True).alias("_left"),
                          F.col(left_value).alias("_l"), F.lit(None).cast(rtype).alias("_r"))
              .unionByName(
              right.select(F.col(key).alias("_k"), F.lit(False).alias("_left"),
                           F.lit(None).cast(ltype).alias("_l"), F.col(right_value).alias("_r"))))

    def side(flag: Column, value: str) -> Column:
        if not keep_nulls:
            flag = flag & F.col(value).isNotNull()
        items = F.sort_array(F.collect_list(F.when(flag, F.struct(F.col(value).alias("v")))))
        return F.transform(items, lambda s: s["v"])

    return (tagged.groupBy("_k")
            .agg(side(F.col("_left"), "_l").alias(left_name),
                 side(~F.col("_left"), "_r").alias(right_name))
            .withColumnRenamed("_k", key))


def group_collect(df: DataFrame, key: str, value: str, name: str = "valores") -> DataFrame:
    """Every value per key, repeats kept, sorted ascending."""
    return df.groupBy(key).agg(sorted_list(F.col(value)).alias(name))
