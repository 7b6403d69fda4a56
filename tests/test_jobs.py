"""Jobs whose results are checked by round trips, tolerances or held-out accuracy."""

from __future__ import annotations

import datetime as dt
import json
import tempfile
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from posada.plans import channels, forecast, jobs, lake, loaders, prediction, report
from posada.plans.inputs import HotelInputs
from posada.schemas import RAW


def test_publish_reservations_messages(spark, sf001):
    msgs = {r.posicion: r.mensaje for r in jobs.publish_reservations(spark, sf001).collect()}
    blocks = pq.read_table(f"{sf001}/reserva_bloques.parquet").to_pandas()
    labels = ("ID Cliente", "Fecha Llegada", "Fecha Salida", "Tipo Habitacion",
              "Preferencias Comida", "Id Habitacion", "ID Restaurante")
    checked = 0
    for pos, value in zip(blocks.posicion, blocks.value):
        lines = [ln[:-1] if ln.endswith("\r") else ln for ln in value.split("\n")]
        head = lines[0]
        if not (head.startswith("*** Reserva ") and head.endswith(" ***")
                and head[12:-4].isdigit() and head[12:-4].isascii() and len(head[12:-4]) <= 18):
            assert pos not in msgs
            continue
        want = {"ID Reserva": head[12:-4]}
        for ln in lines:
            for lbl in labels:
                if ln.startswith(lbl + ":"):
                    want[lbl] = ln[len(lbl) + 1:].strip(" \t")
        assert msgs[pos] == want
        checked += 1
    assert checked == len(msgs)


def test_publish_clients_writes_all_keys(spark, sf001):
    rows = jobs.publish_clients(spark, sf001).collect()
    docs = {r._id: r for r in jobs.load_documents(spark, sf001).collect()}
    assert len(rows) == len(docs)
    for r in rows:
        obj = json.loads(r.value)
        assert set(obj) == {"_id", "id_cliente", "nombre", "direccion", "preferencias_alimenticias"}
        assert obj == docs[r._id].asDict()


def test_publish_menu_dishes_round_trip(spark, sf001):
    msgs = jobs.publish_menu_dishes(spark, sf001)
    flat = jobs.flatten_menu_graph(spark, sf001)
    parsed = [json.loads(r.value) for r in msgs.collect()]
    want = [{k: (float(v) if k == "precio" and v is not None else v) for k, v in r.asDict().items()}
            for r in flat.collect()]
    def key(d):
        return json.dumps(d, sort_keys=True)
    assert Counter(map(key, parsed)) == Counter(map(key, want))


def test_lake_jobs_round_trip(spark, sf001):
    staged = {r.dataset: r.n for r in jobs.stage_restaurants_rooms(spark, sf001).collect()}
    t = HotelInputs(spark, sf001)
    assert staged == {"restaurantes": t.restaurants.count(), "habitaciones": t.rooms.count()}
    headerless = lake.stage_restaurants_rooms(spark, t.restaurants, t.rooms,
                                              tempfile.mkdtemp(prefix="stage-"), rooms_header=False)
    assert {r.dataset: r.n for r in headerless.collect()} == staged
    landed = {r.dataset: r.n for r in jobs.land_raw_datasets(spark, sf001).collect()}
    assert landed == {n: t.raw(n).count() for n in ("clientes", "restaurantes", "habitaciones", "menus", "platos")}
    snap = {r.tabla: r.n for r in jobs.export_tables_to_lake(spark, sf001).collect()}
    assert snap == {"empleados": t.employees.count(), "hoteles": t.hotels.count()}


def test_full_report_sizes_match_each_analysis(spark, sf001):
    got = {r.analysis: (r.section, r.n) for r in jobs.full_report(spark, sf001).collect()}
    assert len(got) == 14
    for section, names in report.SECTIONS:
        for name in names:
            assert got[name] == (section, getattr(jobs, name)(spark, sf001).count())


def test_approx_distinct_clients_within_tolerance(spark, sf001):
    approx = {r.id_restaurante: r.n_clientes for r in
              jobs.approx_distinct_clients_per_restaurant(spark, sf001).collect()}
    exact = {r.id_restaurante: r.n for r in jobs.load_reservations(spark, sf001)
             .groupBy("id_restaurante").agg(F.countDistinct("id_cliente").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    close = 0
    for k, n in exact.items():
        if n == 0:
            assert approx[k] == 0
            close += 1
            continue
        err = abs(approx[k] - n) / n
        assert err <= 0.15
        close += err <= 0.05
    assert close >= 0.95 * len(exact)


def test_stay_length_quantiles_rank_tolerance(spark, sf001):
    got = {r.id_hotel: r for r in jobs.stay_length_quantiles(spark, sf001).collect()}
    t = HotelInputs(spark, sf001)
    stays = (t.reservations.where(F.col("fecha_llegada").isNotNull() & F.col("fecha_salida").isNotNull())
             .join(t.restaurants.select("id_restaurante", "id_hotel"), "id_restaurante", "left")
             .select("id_hotel", F.datediff("fecha_salida", "fecha_llegada").alias("d")).collect())
    groups = {}
    for r in stays:
        groups.setdefault(r.id_hotel, []).append(r.d)
    assert got.keys() == groups.keys()
    for h, vals in groups.items():
        vals.sort()
        n = len(vals)
        assert got[h].n == n
        for q, v in ((0.5, got[h].p50), (0.9, got[h].p90)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n


def squared_errors(history, restaurants, daily, cut, days=28):
    """Mean squared error of the forecast and of each hotel's flat daily mean over the ``days`` after ``cut``."""
    pred = {(r.id_hotel, r.fecha): r.llegadas_previstas
            for r in forecast.arrival_forecast(history, restaurants, as_of=cut, horizon_days=days).collect()}
    rows = [(r.id_hotel, r.fecha, r.llegadas) for r in daily.collect()]
    first = min(day for _, day, _ in rows)
    flat, actual = {}, {}
    for hotel, day, n in rows:
        if day <= cut:
            flat[hotel] = flat.get(hotel, 0) + n / ((cut - first).days + 1)
        else:
            actual[hotel, day] = n
    error = lambda guess: sum((guess(k) - actual.get(k, 0)) ** 2 for k in pred) / len(pred)
    return error(pred.get), error(lambda k: flat.get(k[0], 0)), pred


def test_arrival_forecast_is_no_worse_than_a_flat_mean(spark, sf001):
    t = HotelInputs(spark, sf001)
    daily = forecast.daily_arrivals(t.reservations, t.restaurants)
    last = daily.agg(F.max("fecha")).first()[0]
    cut = last - dt.timedelta(days=28)
    history = t.reservations.where(F.col("fecha_llegada") <= F.lit(cut))
    error, flat, pred = squared_errors(history, t.restaurants, daily, cut)
    assert error <= 1.02 * flat
    assert sum(n for (hotel, _), n in pred.items() if hotel is None) > 0


def test_arrival_forecast_learns_weeks_years_and_the_unknown_hotel(spark):
    # Made-up arrivals: three times as many on Saturdays, twice as many in August; restaurant 2 has no hotel.
    start = dt.date(2021, 1, 1)
    days = [start + dt.timedelta(days=i) for i in range(973)]
    rows = [(r, day) for r in (1, 2) for day in days
            for _ in range(2 * (3 if day.weekday() == 5 else 1) * (2 if day.month == 8 else 1))]
    stays = spark.createDataFrame(rows, "id_restaurante bigint, fecha_llegada date")
    restaurants = spark.createDataFrame([(1, 10), (2, None)], "id_restaurante bigint, id_hotel bigint")
    cut = dt.date(2023, 8, 3)
    error, flat, pred = squared_errors(stays.where(F.col("fecha_llegada") <= F.lit(cut)), restaurants,
                                       forecast.daily_arrivals(stays, restaurants), cut)
    assert error < 0.3 * flat
    assert {hotel for hotel, _ in pred} == {10, None}
    assert min(n for (hotel, _), n in pred.items() if hotel is None) > 1


def test_preference_prediction_covers_clients_without_preference(spark, sf001):
    t = HotelInputs(spark, sf001)
    preds = prediction.preference_prediction(t.reservations, t.clients)
    missing = {r.id_cliente for r in t.clients.where(
        F.col("preferencias_dieteticas").isNull() | (F.trim("preferencias_dieteticas") == "")).collect()}
    got = preds.collect()
    assert {r.id_cliente for r in got} <= missing
    assert all(0 <= r.confianza <= 1 and r.preferencia_predicha for r in got)
    acc = prediction.prediction_accuracy(t.reservations, t.clients).first()
    # On held-out clients the model must do at least as well as always
    # answering the most common preference.
    assert acc.clientes > 0 and acc.acierto >= acc.acierto_mayoritaria


def test_user_function_upper_cases_and_keeps_nulls(spark):
    from posada.plans.clients import client_names_upper
    df = spark.createDataFrame([(1, "straße ñu"), (2, None), (3, "  a b ")], "id_cliente bigint, nombre string")
    got = {r.id_cliente: r.nombre_mayus for r in client_names_upper(df).collect()}
    assert got == {1: "STRASSE ÑU", 2: None, 3: "  A B "}


def test_sample_is_repeatable_and_grows_with_fraction(spark, sf001):
    small = {r.id_reserva for r in jobs.sample_reservations(spark, sf001, 0.01).collect()}
    again = {r.id_reserva for r in jobs.sample_reservations(spark, sf001, 0.01).collect()}
    large = {r.id_reserva for r in jobs.sample_reservations(spark, sf001, 0.1).collect()}
    assert small == again and small <= large and len(large) > len(small)


def test_components_are_labelled_by_smallest_menu(spark, sf001):
    comps = jobs.menu_dish_components(spark, sf001)
    edges = jobs.build_menu_graph(spark, sf001).distinct().collect()
    label = {(r.tipo, r.id): r.componente for r in comps.collect()}
    for e in edges:
        assert label[("menu", e.id_menu)] == label[("plato", e.id_plato)]
    menus_by_comp = {}
    for (tipo, i), c in label.items():
        if tipo == "menu":
            menus_by_comp.setdefault(c, []).append(i)
    assert all(min(v) == c for c, v in menus_by_comp.items())


def test_fingerprints_tell_multisets_apart(spark):
    a = spark.createDataFrame([(1, None), (None, 1), (2, 2)], "x int, y int")
    b = spark.createDataFrame([(None, 1), (2, 2), (1, None)], "x int, y int")
    moved_null = spark.createDataFrame([(1, None), (1, None), (2, 2)], "x int, y int")
    assert lake.same_rows(a, b) and lake.same_rows(a, b, exact=True)
    assert not lake.same_rows(a, moved_null) and not lake.same_rows(a, moved_null, exact=True)
    assert not lake.same_rows(a, a.limit(2))


def test_preference_model_learns_a_signal(spark):
    import random
    rng = random.Random(11)
    prefs = ["vegana", "halal", "kosher", "ninguna"]
    clients, reservations = [], []
    # Made-up clients: most requests name the stored preference, the rest are noise;
    # "ninguna" is the most common stored preference.
    for cid in range(1, 601):
        pref = "ninguna" if cid % 3 == 0 else prefs[cid % 4]
        clients.append((cid, f"Cliente {cid}", "Calle", pref if cid % 10 else None))
        for k in range(rng.randint(1, 6)):
            food = pref if rng.random() < 0.7 else rng.choice(prefs)
            reservations.append((cid * 10 + k, cid, food.upper() if k % 2 else f" {food} "))
    cdf = spark.createDataFrame(clients, "id_cliente bigint, nombre string, direccion string, "
                                         "preferencias_dieteticas string")
    rdf = spark.createDataFrame(reservations, "id_reserva bigint, id_cliente bigint, preferencias_comida string")
    acc = prediction.prediction_accuracy(rdf, cdf, holdout=0.3).first()
    assert acc.acierto > acc.acierto_mayoritaria + 0.3
    missing = {r.id_cliente: r.preferencia_predicha for r in prediction.preference_prediction(rdf, cdf).collect()}
    assert set(missing) == {c for c, _, _, p in clients if p is None}
    truth = {cid: ("ninguna" if cid % 3 == 0 else prefs[cid % 4]) for cid in missing}
    assert sum(missing[c] == truth[c] for c in missing) >= 0.8 * len(missing)


def test_reservation_upsert_is_idempotent(spark, sf001):
    from posada.plans import channels
    t = HotelInputs(spark, sf001)
    once = channels.reservation_upsert(t.reservations, t.messages)
    twice = channels.reservation_upsert(once, t.messages)
    assert lake.same_rows(once, twice, exact=True)
    assert once.select("id_reserva").distinct().count() == once.count()


def test_change_log_compares_each_version_with_the_one_before(spark):
    """The blocks and messages are made up for the test."""
    blocks = [(1, "*** Reserva 1 ***\nID Cliente: 5\nFecha Llegada: 2024-01-02"), (2, "*** Reserva 2 ***\nID Cliente: 6"),
              (3, "*** Reserva 1 ***\nID Cliente: 7\nFecha Llegada: 2024-01-02")]
    sent = [(4, 0, {"ID Reserva": "1", "ID Cliente": "8"}), (3, 1, {"ID Reserva": "1", "ID Cliente": "7", "Fecha Llegada": "2024-01-02"}),
            (5, 0, {"ID Reserva": "9", "Tipo Habitacion": "Suite"}), (5, 1, {"ID Reserva": "9", "Tipo Habitacion": "suite"}),
            (6, 0, {"ID Reserva": "x", "ID Cliente": "8"}), (7, 0, {"ID Reserva": "9", "Tipo Habitacion": "suite"})]
    when = dt.datetime(2024, 1, 1)
    messages = spark.createDataFrame([(offset, part, "reservas", when, None, bytearray(json.dumps(m).encode())) for offset, part, m in sent],
                                     RAW["reserva_mensajes"])
    log = channels.reservation_change_log(loaders.load_reservations(spark.createDataFrame(blocks, RAW["reserva_bloques"])), messages)
    assert sorted(tuple(r)[1:3] + tuple(r)[4:] for r in log.collect()) == [
        (0, 4, 1, "fecha_llegada", "2024-01-02", None), (0, 4, 1, "id_cliente", "7", "8"), (1, 5, 9, "tipo_habitacion", "Suite", "suite")]
    # Loaded reservations are not mixed with the messages, which would move all of them once more.
    assert "Union" not in log._jdf.queryExecution().executedPlan().toString()


def test_user_function_gets_whole_numbers_from_a_nullable_column(spark):
    from posada.functions.udf import apply_function
    df = spark.createDataFrame([(1,), (None,)], "n bigint")
    assert sorted(r[0] or "" for r in df.select(apply_function("n", repr)).collect()) == ["", "1"]


def test_values_with_line_ends_are_refused(spark):
    from posada.functions.labels import label_value
    from posada.functions.text import strict_bigint, strict_date
    row = spark.createDataFrame([("5\n", "2023-01-01\n", "ID Cliente: 7\r\r\n")], "n string, d string, b string").select(
        strict_bigint("n"), strict_date("d"), label_value("b", "ID Cliente")).first()
    assert tuple(row) == (None, None, "7\r")


def test_only_whole_json_objects_are_messages(spark):
    from posada.functions.codec import decode_json, is_json_object
    from posada.schemas import RESERVATION_MESSAGE
    texts = {'{"ID Reserva":"1"}': True, ' {"ID Reserva":2} ': True, '{"ID Reserva":"1"} xyz': False, "{'ID Reserva':'2'}": False,
             '{"ID Reserva":"1"}}': False, '{"ID Reserva":NaN}': False, '{"a":1},{"a":2}': False, "[]": False, "": False}
    df = spark.createDataFrame([(bytearray(t, "utf-8"),) for t in texts], "value binary")
    got = df.withColumn("m", decode_json(F.col("value"), RESERVATION_MESSAGE)).select(
        F.col("value").cast("string"), is_json_object(F.col("value"), F.col("m"))).collect()
    assert {r[0]: r[1] for r in got} == texts
