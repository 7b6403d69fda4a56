"""Double bookings against a plain loop, and how well segments describe clients."""

from __future__ import annotations

import datetime as dt
import math
import random
import re
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from posada.plans import guests, jobs, rooms
from posada.schemas import CLIENTES, RESERVAS
from tests.conftest import assert_same_rows, data_dir, duck_rows


def settled_one_by_one(stays):
    """Decide (id, room, arrival, departure) in order of id, comparing each with all confirmed ones."""
    confirmed, rows = [], []
    for number, room, arrival, departure in sorted(stays):
        met = [n for n, r, a, d in confirmed if r == room and a < departure and arrival < d]
        if not met:
            confirmed.append((number, room, arrival, departure))
        rows.append((number, room, not met, min(met, default=None)))
    return rows


def test_double_bookings_are_settled_by_reservation_number(spark):
    pick = random.Random(4)
    stays = [(n, pick.randint(1, 3), start := pick.randint(19000, 19150), start + pick.randint(-1, 9)) for n in range(600)]
    reservas = spark.createDataFrame(stays, "id_reserva bigint, id_habitacion bigint, a int, b int").selectExpr(
        "id_reserva", "id_habitacion", "date_from_unix_date(a) AS fecha_llegada", "date_from_unix_date(b) AS fecha_salida")
    want = settled_one_by_one([s for s in stays if s[3] > s[2]])
    assert_same_rows(rooms.settle_double_bookings(reservas), want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_double_bookings_of_the_tables(spark, folder):
    loaded = jobs.load_reservations(spark, data_dir(folder)).where("id_habitacion IS NOT NULL AND fecha_salida > fecha_llegada")
    stays = [tuple(r) for r in loaded.select("id_reserva", "id_habitacion", "fecha_llegada", "fecha_salida").collect()]
    assert_same_rows(jobs.settle_double_bookings(spark, data_dir(folder)), settled_one_by_one(stays))


def moved_one_by_one(stays, group):
    """Look through all rooms with the booked room's hotel and category; ``stays`` by number, ``group`` by room."""
    nights = lambda number: {stays[number][2] + dt.timedelta(i) for i in range((stays[number][3] - stays[number][2]).days)}
    settled, taken, rows = settled_one_by_one(stays.values()), defaultdict(set), []
    for number, room, confirmed, _ in settled:
        if confirmed:
            taken[room] |= nights(number)
    for number, room, confirmed, _ in settled:
        if not confirmed:
            own = nights(number)
            new = next((r for r in sorted(group) if group[r] == group.get(room) and not taken[r] & own), None)
            if new is not None:
                taken[new] |= own
            rows.append((number, room, new))
    return rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_refused_stays_move_to_the_first_free_room(spark, folder):
    base = data_dir(folder)
    read = lambda name: [tuple(r) for r in spark.read.parquet(f"{base}/{name}.parquet").collect()]
    hotels, kinds = dict(read("habitaciones_hotel")), {r[0]: r[1] for r in read("habitaciones")}
    group = {room: (hotel, kinds[room]) for room, hotel in hotels.items() if hotel is not None and kinds.get(room) is not None}
    stays = jobs.load_reservations(spark, base).where("id_habitacion IS NOT NULL AND fecha_salida > fecha_llegada")
    stays = {r[0]: tuple(r) for r in stays.select("id_reserva", "id_habitacion", "fecha_llegada", "fecha_salida").collect()}
    assert_same_rows(jobs.move_refused_stays(spark, base), moved_one_by_one(stays, group))


def test_refused_stays_of_crowded_and_unknown_rooms(spark):
    pick = random.Random(5)
    day = lambda n: dt.date(2024, 1, 1) + dt.timedelta(n)
    stays = {n: (n, pick.choice([1, 2, 3, 4, 5, 6, 7, 99, None]), start := day(pick.randint(0, 20)), start + dt.timedelta(pick.randint(0, 3)))
             for n in range(400)}
    owned, kinds = {1: 1, 2: 1, 3: 1, 4: 1, 5: 2, 6: None, 7: 2}, {1: "doble", 2: "doble", 3: "doble", 4: "suite", 5: "doble", 6: "doble", 7: None}
    table = lambda rows, schema: spark.createDataFrame([*rows], schema)
    found = rooms.move_refused_stays(
        table(stays.values(), "id_reserva bigint, id_habitacion bigint, fecha_llegada date, fecha_salida date"),
        table(kinds.items(), "numero_habitacion bigint, categoria string"), table(owned.items(), "numero_habitacion bigint, id_hotel bigint"))
    group = {room: (owned[room], kinds[room]) for room in owned if owned[room] and kinds[room]}
    assert_same_rows(found, moved_one_by_one({n: s for n, s in stays.items() if s[1] and s[3] > s[2]}, group))
    # Stays are not moved by room and dates to learn which were refused.
    assert not re.search(r"Join \[id_habitacion#\w+, desde", found._jdf.queryExecution().executedPlan().toString())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_accounts_add_up_every_night(spark, folder):
    base = data_dir(folder)
    read = lambda name: [tuple(r) for r in spark.read.parquet(f"{base}/{name}.parquet").collect()]
    owned, rates = {room: hotel for room, hotel in read("habitaciones_hotel") if hotel is not None}, {r[0]: r[2] for r in read("habitaciones")}
    stays = jobs.reservation_upsert(spark, base).where("id_habitacion IS NOT NULL AND fecha_salida > fecha_llegada")
    stays = {r[0]: tuple(r) for r in stays.select("id_reserva", "id_habitacion", "fecha_llegada", "fecha_salida").collect()}
    nights, income = Counter(), defaultdict(Decimal)
    for number, room, confirmed, _ in settled_one_by_one(stays.values()):
        _, _, arrival, departure = stays[number]
        for day in range((departure - arrival).days if confirmed and room in owned else 0):
            month = f"{arrival + dt.timedelta(day):%Y-%m}"
            nights[owned[room], month] += 1
            income[owned[room], month] += rates.get(room) or 0
    days = lambda month: (dt.date(int(month[:4]) + (month[5:] == "12"), int(month[5:]) % 12 + 1, 1) - dt.date.fromisoformat(f"{month}-01")).days
    size, sums = Counter(owned.values()), defaultdict(lambda: [0, 0, Decimal(0)])
    for (hotel, month), n in nights.items():
        for group in ((hotel, month), (hotel, None), (None, month), (None, None)):
            for i, value in enumerate((n, size[hotel] * days(month), income[hotel, month])):
                sums[group][i] += value
    want = [(*group, n, free, earned, float(earned) / n, float(earned) / free) for group, (n, free, earned) in sums.items()]
    assert want
    assert_same_rows(jobs.hotel_monthly_accounts(spark, base), want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_segments_hold_similar_clients(spark, folder):
    rows = jobs.client_segments(spark, data_dir(folder)).collect()
    measured = [tuple(r)[:4] for r in rows]
    assert sorted(measured) == sorted(duck_rows(data_dir(folder), guests.CLIENT_MEASURES_SQL))
    assert {r.segmento for r in rows} <= {1, 2, 3, 4, 5}
    assert len({tuple(r)[1:] for r in rows}) == len({m[1:] for m in measured})

    def squares(points):
        means = [sum(p) / len(points) for p in zip(*points)]
        return sum((x - m) ** 2 for p in points for x, m in zip(p, means))

    logs = [[math.log1p(max(0, float(x))) for x in m[1:]] for m in measured]
    spread = [math.sqrt(squares([[x] for x in c]) / len(c)) or math.inf for c in zip(*logs)]
    scaled = [[x / s for x, s in zip(p, spread)] for p in logs]
    within = sum(squares([p for p, r in zip(scaled, rows) if r.segmento == k]) for k in {r.segmento for r in rows})
    assert within <= 0.3 * squares(scaled)


def test_each_stay_counts_in_the_most_detailed_group_with_enough_clients(spark):
    """Large and small groups, clients with several stays and missing values; made up for the test."""
    pick = random.Random(7)
    rows = [(n, pick.choice([None, *range(60)]), pick.choice([None, 1, 2, 3, 9]), pick.choice([None, "Suite", " suite"]),
             pick.choice(["Vegana", "vegana ", None, *"abcdefgh"]), pick.choice([None, "2024-01-05", "2024-01-31", "2024-02-01"])) for n in range(500)]
    rows += [(1000 + n, n % 300, 1, "doble", "ninguna", "2024-03-01") for n in range(600)]
    rows += [(2000 + n, 7, 1, "doble", "sin sal", "2024-03-01") for n in range(50)]
    rows += [(3000 + n, n, 1 + n % 2 * 2, "doble", "cruda", "2024-03-01") for n in range(8)]
    stays = spark.createDataFrame(rows, "id_reserva bigint, id_cliente bigint, id_restaurante bigint, tipo_habitacion string, "
                                        "preferencias_comida string, dia string").withColumn("fecha_llegada", F.to_date("dia"))
    hotels = {1: 10, 2: 10, 3: None}
    tidy = lambda text: text and text.strip().lower()
    rest = [((day and day[:7], hotels.get(place), tidy(kind), tidy(food)), client) for _, client, place, kind, food, day in rows if client is not None]
    want = []
    for level, kept in enumerate([(0, 1, 2, 3), (0, 1, 3), (1, 3), (3,)], 1):
        groups = defaultdict(list)
        for values, client in rest:
            groups[tuple(v if i in kept else None for i, v in enumerate(values))].append((values, client))
        large = {key: found for key, found in groups.items() if len({client for _, client in found}) >= 5}
        want += [(level, *key, len(found), len({client for _, client in found})) for key, found in large.items()]
        rest = [visit for key, found in groups.items() if key not in large for visit in found]
    assert {w[0] for w in want} == {1, 2, 3, 4} and rest
    found = guests.anonymous_guest_statistics(stays, spark.createDataFrame([*hotels.items()], "id_restaurante bigint, id_hotel bigint"))
    assert_same_rows(found, want)
    # Every level is saved once; putting them together moves no rows.
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()


def test_no_reservations(spark):
    none = spark.createDataFrame([], RESERVAS)
    some_rooms = spark.createDataFrame([(1, None), (2, None)], "numero_habitacion bigint, tarifa_por_noche decimal(12,2)")
    assert rooms.room_free_periods(none, some_rooms).collect() == []
    assert rooms.settle_double_bookings(none).collect() == []
    clients = spark.createDataFrame([(5, "a", "b", "c")], CLIENTES)
    assert [tuple(map(int, r)) for r in guests.client_segments(clients, none, some_rooms).collect()] == [(5, 0, 0, 0, 1)]
