"""Generic operators against literal examples and brute-force Python versions."""

from __future__ import annotations

import random
import statistics
from collections import Counter

from pyspark.sql import functions as F

from posada.operators.collections import cogroup, group_collect, intersect_distinct, subtract_rows, union_all
from posada.operators.components import connected_components
from posada.operators.describe import describe_numeric
from posada.operators.intervals import nightly_counts, overlap_stats
from posada.operators.words import word_count
import datetime as dt


def test_join_types_on_three_rows(spark):
    names = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "id int, name string")
    ages = spark.createDataFrame([(1, 30), (2, 40), (4, 50)], "id int, age int")
    cond = names.id == ages.id
    assert names.join(ages, cond, "inner").count() == 2
    assert names.join(ages, "id").columns == ["id", "name", "age"]
    assert names.join(ages, cond, "left").count() == 3
    assert names.join(ages, cond, "right").count() == 3
    assert names.join(ages, cond, "full").count() == 4


def test_collection_examples(spark):
    nums = spark.createDataFrame([(i,) for i in range(1, 6)], "v int")
    evens = nums.where(F.col("v") % 2 == 0)
    assert nums.agg(F.sum("v")).first()[0] == 15
    assert union_all(nums, evens).count() == 7
    assert sorted(r.v for r in intersect_distinct(nums, evens).collect()) == [2, 4]
    assert sorted(r.v for r in subtract_rows(nums, evens).collect()) == [1, 3, 5]


def test_subtract_keeps_surviving_repeats_and_matches_nulls(spark):
    left = spark.createDataFrame([(1,), (1,), (2,), (2,), (3,), (None,), (None,)], "v int")
    right = spark.createDataFrame([(2,), (None,)], "v int")
    assert sorted(r.v for r in subtract_rows(left, right).collect()) == [1, 1, 3]


def test_pairs_reduce_join_and_cogroup(spark):
    left = spark.createDataFrame([("a", 1), ("b", 2), ("a", 3)], "k string, v int")
    right = spark.createDataFrame([("a", 4), ("b", 5), ("c", 6)], "k string, w int")
    sums = {r.k: r.s for r in left.groupBy("k").agg(F.sum("v").alias("s")).collect()}
    assert sums == {"a": 4, "b": 2}
    assert left.join(right, "k").count() == 3
    got = {r.k: (r.l, r.r) for r in cogroup(left, right, "k", "v", "w", "l", "r").collect()}
    assert got == {"a": ([1, 3], [4]), "b": ([2], [5]), "c": ([], [6])}


def test_group_collect_keeps_repeats_sorted(spark):
    df = spark.createDataFrame([("a", 3), ("a", 1), ("a", 3), ("b", 2)], "k string, v int")
    got = {r.k: r.valores for r in group_collect(df, "k", "v").collect()}
    assert got == {"a": [1, 3, 3], "b": [2]}


def _components_brute(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    verts = {v for e in edges for v in e}
    groups = {}
    for v in verts:
        groups.setdefault(find(v), []).append(v)
    return {v: min(g) for g in groups.values() for v in g}


def test_connected_components_match_union_find(spark):
    rng = random.Random(7)
    # A long path (large diameter), a star, random sparse pieces and a self loop.
    edges = [(i, i + 1) for i in range(100, 160)]
    edges += [(500, j) for j in range(501, 530)]
    edges += [(rng.randint(1000, 1200), rng.randint(1000, 1200)) for _ in range(150)]
    edges += [(7, 7), (8, 9), (9, 8), (8, 9)]
    df = spark.createDataFrame(edges, "src bigint, dst bigint")
    got = {r.vertex: r.component for r in connected_components(df).collect()}
    assert got == _components_brute(edges)


def test_word_count_counts_empty_tokens_and_line_breaks(spark):
    texts = ["a b  a", "x\r\ny\rz\n\nA a", None, " lead trail "]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    want = Counter()
    for t in texts:
        if t is None:
            continue
        for line in t.replace("\r\n", "\n").replace("\r", "\n").split("\n"):
            want.update(line.split(" "))
    got = {r.word: r.n for r in word_count(df).collect()}
    assert got == dict(want)


def test_describe_numeric(spark):
    vals = [3.5, None, 1.0, 10.25, 1.0]
    df = spark.createDataFrame([(v, None) for v in vals], "x double, y double")
    rows = {r.statistic: (r.x, r.y) for r in describe_numeric(df, ["x", "y"]).collect()}
    present = [v for v in vals if v is not None]
    assert rows["count"] == (4.0, 0.0)
    assert abs(rows["mean"][0] - statistics.mean(present)) < 1e-12
    assert abs(rows["stddev"][0] - statistics.stdev(present)) < 1e-12
    assert rows["min"] == (1.0, None) and rows["max"] == (10.25, None)
    assert rows["mean"][1] is None and rows["stddev"][1] is None


def _random_stays(rng, n):
    base = dt.date(2024, 1, 1)
    rows = []
    for i in range(n):
        a = base + dt.timedelta(days=rng.randint(0, 40))
        length = rng.choice([-2, 0, 1, 1, 2, 3, 5, 9])
        room = rng.choice([1, 2, 3, None])
        rows.append((i, room, a if rng.random() > 0.05 else None, a + dt.timedelta(days=length)))
    return rows


def test_nightly_counts_and_overlaps_match_brute_force(spark):
    rng = random.Random(3)
    rows = _random_stays(rng, 300)
    df = spark.createDataFrame(rows, "id_reserva bigint, id_habitacion bigint, fecha_llegada date, fecha_salida date")
    nights = Counter()
    for _, _, a, d in rows:
        if a is None or d <= a:
            continue
        for k in range((d - a).days):
            nights[a + dt.timedelta(days=k)] += 1
    got = {r.fecha: r.n for r in nightly_counts(df).collect()}
    assert got == dict(nights)

    want = {}
    for room in (1, 2, 3):
        stays = [(a, d) for _, r, a, d in rows if r == room and a is not None and d > a]
        pairs = sum(1 for i in range(len(stays)) for j in range(i + 1, len(stays))
                    if stays[i][0] < stays[j][1] and stays[j][0] < stays[i][1])
        occ = Counter()
        for a, d in stays:
            for k in range((d - a).days):
                occ[a + dt.timedelta(days=k)] += 1
        if pairs:
            want[room] = (pairs, max(occ.values()))
    stays_df = df.where(F.col("id_habitacion").isNotNull())
    got = {r.id_habitacion: (r.n_pares, r.max_simultaneas)
           for r in overlap_stats(stays_df, "id_habitacion").collect()}
    assert got == want


def test_text_normalisation(spark):
    from posada.functions.text import nfc, normalise_token, parse_flag, strict_bigint, strict_date
    decomposed = "Omni\u0301vora"
    assert decomposed != "Omn\u00edvora"
    df = spark.createDataFrame([(decomposed,), ("  SIN Gluten\t",), (None,), ("",)], "t string")
    got = [r[0] for r in df.select(nfc("t")).collect()]
    assert got == ["Omn\u00edvora", "  SIN Gluten\t", None, ""]
    got = [r[0] for r in df.select(normalise_token("t")).collect()]
    assert got == ["omn\u00edvora", "sin gluten", None, None]
    vals = spark.createDataFrame([(" True ",), ("FALSE",), ("yes",), ("007",), ("2024-02-29",),
                                  ("2023-02-29",), ("1234567890123456789",)], "v string")
    rows = vals.select(parse_flag("v"), strict_bigint("v"), strict_date("v")).collect()
    assert [r[0] for r in rows] == [True, False, None, None, None, None, None]
    assert [r[1] for r in rows] == [None, None, None, 7, None, None, None]
    assert [r[2] for r in rows] == [None, None, None, None, dt.date(2024, 2, 29), None, None]


def test_menu_cogroup_keeps_keys_with_only_null_prices(spark):
    from posada.plans.graph import menu_cogroup
    edges = spark.createDataFrame([(1, 5), (1, 3), (1, 5), (2, 9)], "id_menu bigint, id_plato bigint")
    menus = spark.createDataFrame([(1, "4.50"), (3, None), (3, None), (4, "2.00"), (4, "1.00")],
                                  "id_menu bigint, precio string") \
        .withColumn("precio", F.col("precio").cast("decimal(12,2)"))
    got = {r.id_menu: (r.platos, [float(p) for p in r.precios]) for r in menu_cogroup(edges, menus).collect()}
    assert got == {1: ([3, 5, 5], [4.5]), 2: ([9], []), 3: ([], []), 4: ([], [1.0, 2.0])}


def test_nightly_counts_across_years(spark):
    d = dt.date
    rows = [(1, 1, d(2023, 12, 30), d(2024, 1, 3)), (2, 1, d(2021, 12, 31), d(2024, 1, 2)),
            (3, 2, d(2026, 5, 1), d(2026, 5, 2)), (4, 2, d(2024, 1, 2), d(2024, 1, 2)),
            (5, 3, d(2019, 6, 1), d(2019, 6, 4)), (6, 3, d(2019, 6, 3), d(2020, 1, 1))]
    df = spark.createDataFrame(rows, "id_reserva bigint, id_habitacion bigint, fecha_llegada date, fecha_salida date")
    want = Counter()
    for _, _, a, e in rows:
        for k in range(max(0, (e - a).days)):
            want[a + dt.timedelta(days=k)] += 1
    assert {r.fecha: r.n for r in nightly_counts(df).collect()} == dict(want)


def test_collection_catalogue_examples(spark):
    nums = spark.createDataFrame([(i,) for i in range(1, 6)], "v int")
    assert [r.sq for r in nums.select((F.col("v") * F.col("v")).alias("sq")).collect()] == [1, 4, 9, 16, 25]
    doubled = nums.select(F.explode(F.array(F.col("v"), F.col("v") * 2)).alias("x"))
    assert sorted(r.x for r in doubled.collect()) == sorted([1, 2, 3, 4, 5, 2, 4, 6, 8, 10])
    assert [r.v for r in nums.where(F.pmod("v", F.lit(2)) == 0).collect()] == [2, 4]
    assert nums.orderBy(F.desc("v")).limit(2).collect()[1].v == 4
    assert nums.select(F.try_divide(F.col("v"), F.lit(0)).alias("q")).first().q is None
    pairs = spark.createDataFrame([("a", 1), ("a", 3), ("b", 2)], "k string, v int")
    mapped = pairs.groupBy("k").agg(F.transform(F.sort_array(F.collect_list("v")), lambda x: x * 10).alias("l"))
    assert {r.k: r.l for r in mapped.collect()} == {"a": [10, 30], "b": [20]}
    assert pairs.distinct().count() == 3 and pairs.select("k").distinct().count() == 2


def test_hotel_link_modes(spark):
    from posada.operators.hotels import attach_hotel
    rows = spark.createDataFrame([(1, 10), (2, None), (3, 30)], "id_reserva bigint, id_restaurante bigint")
    rest = spark.createDataFrame([(10, 100), (30, None)], "id_restaurante bigint, id_hotel bigint")
    linked = {r.id_reserva: r.id_hotel for r in attach_hotel(rows, rest).collect()}
    assert linked == {1: 100, 2: None, 3: None}
    same_id = {r.id_reserva: r.id_hotel for r in attach_hotel(rows, None).collect()}
    assert same_id == {1: 10, 2: None, 3: 30}
    carried = rows.withColumn("id_hotel", F.lit(7).cast("bigint"))
    assert {r.id_hotel for r in attach_hotel(carried, rest).collect()} == {7}


def test_monthly_arrival_lines_strict_and_lenient(spark):
    from posada.plans.analyses import reservations_per_month
    # Made-up export blocks.
    blocks = spark.createDataFrame([
        (1, "*** Reserva 1 ***\nFecha Llegada: 2023-02-30\nFecha Llegada: 2023-01-15\r\n"),
        (2, "Fecha Llegada: 2023-01-02\nFecha Llegada:2023-01-03\n Fecha Llegada: 2023-01-04\n"),
        (3, "*** Reserva 3 ***\nFecha Llegada: 2023-2-3\nFecha Llegada: 2023-01-05 (tarde)\n"),
    ], "posicion bigint, value string")
    strict = {r.month_year: r.n for r in reservations_per_month(blocks).collect()}
    assert strict == {"2023-01": 2}
    lenient = {r.month_year: r.n for r in reservations_per_month(blocks, lenient=True).collect()}
    assert lenient == {"2023-01": 2, "2023-03": 1}
