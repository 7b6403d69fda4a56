"""Queries over a folder of hotel tables: each takes ``(spark, base_dir)``.

These are the entry points a scheduler runs. Each loads what it needs through
:class:`HotelInputs` and returns the result as a DataFrame. Jobs whose work is
writing (lake copies, the report, streams) write under a new folder inside the
shared folder named by ``spark.checkpoint.dir`` and return what they wrote or
read back; the others leave the sink to the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from posada.plans import (analyses, catalog, channels, clients, dining, forecast, graph, guests, lake, loaders,
                          prediction, quality, references, report, rooms, stays, texts)
from posada.plans.inputs import HotelInputs
from posada.schemas import RAW, RESERVAS
from posada.session import run_dir, setting
from posada.sinks.keyed import KeyedTable
from posada.sources.files import scan_format
from posada.sources.tables import table_path
from posada.streaming import jobs as streams
from posada.streaming import publish, topics
from posada.streaming.sources import stream_files


# Loaders --------------------------------------------------------------------

def load_reservations(spark: SparkSession, base_dir: str) -> DataFrame:
    return HotelInputs(spark, base_dir).reservations


def load_clients(spark: SparkSession, base_dir: str) -> DataFrame:
    return HotelInputs(spark, base_dir).clients


def load_menus(spark: SparkSession, base_dir: str) -> DataFrame:
    return HotelInputs(spark, base_dir).menus


def load_dishes(spark: SparkSession, base_dir: str) -> DataFrame:
    return HotelInputs(spark, base_dir).dishes


def load_employees(spark: SparkSession, base_dir: str) -> DataFrame:
    return HotelInputs(spark, base_dir).employees


def load_hotels(spark: SparkSession, base_dir: str) -> DataFrame:
    return HotelInputs(spark, base_dir).hotels


def load_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return loaders.load_documents(HotelInputs(spark, base_dir).documents)


def assign_serial_keys(spark: SparkSession, base_dir: str, start: int = 0) -> DataFrame:
    return loaders.assign_serial_keys(HotelInputs(spark, base_dir).blocks, start)


# Business analyses ----------------------------------------------------------

def dietary_preferences(spark: SparkSession, base_dir: str) -> DataFrame:
    return analyses.dietary_preferences(HotelInputs(spark, base_dir).clients)


def avg_menu_price(spark: SparkSession, base_dir: str) -> DataFrame:
    return analyses.avg_menu_price(HotelInputs(spark, base_dir).menus)


def menu_availability(spark: SparkSession, base_dir: str) -> DataFrame:
    return analyses.menu_availability(HotelInputs(spark, base_dir).menus)


def avg_stay_by_hotel(spark: SparkSession, base_dir: str) -> DataFrame:
    t = HotelInputs(spark, base_dir)
    return analyses.avg_stay_by_hotel(t.reservations, t.restaurants)


def peak_arrival_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    return analyses.peak_arrival_dates(HotelInputs(spark, base_dir).reservations)


def avg_employees_per_hotel(spark: SparkSession, base_dir: str) -> DataFrame:
    return analyses.avg_employees_per_hotel(HotelInputs(spark, base_dir).hotels)


def occupancy_by_room_type(spark: SparkSession, base_dir: str) -> DataFrame:
    t = HotelInputs(spark, base_dir)
    return analyses.occupancy_by_room_type(t.reservations, t.restaurants)


def revenue_by_hotel(spark: SparkSession, base_dir: str) -> DataFrame:
    t = HotelInputs(spark, base_dir)
    return analyses.revenue_by_hotel(t.reservations, t.menus, t.restaurants)


def dish_popularity(spark: SparkSession, base_dir: str) -> DataFrame:
    t = HotelInputs(spark, base_dir)
    return analyses.dish_popularity(t.edges, t.menus, t.dishes_raw)


def common_ingredients(spark: SparkSession, base_dir: str) -> DataFrame:
    return analyses.common_ingredients(HotelInputs(spark, base_dir).dishes)


def seasonal_preferences(spark: SparkSession, base_dir: str) -> DataFrame:
    t = HotelInputs(spark, base_dir)
    return analyses.seasonal_preferences(t.reservations, t.clients)


def preferences_by_restaurant(spark: SparkSession, base_dir: str) -> DataFrame:
    t = HotelInputs(spark, base_dir)
    return analyses.preferences_by_restaurant(t.reservations, t.clients)


def availability_vs_reservations(spark: SparkSession, base_dir: str) -> DataFrame:
    t = HotelInputs(spark, base_dir)
    return analyses.availability_vs_reservations(t.menus, t.reservations)


def price_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    t = HotelInputs(spark, base_dir)
    return analyses.price_comparison(t.hotels, t.restaurants, t.menus)


def reservations_per_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return analyses.reservations_per_month(HotelInputs(spark, base_dir).blocks)


def reservations_since(spark: SparkSession, base_dir: str, since: str = "2025-01-01") -> DataFrame:
    return analyses.reservations_since(HotelInputs(spark, base_dir).reservations, since)


def client_reservations(spark: SparkSession, base_dir: str) -> DataFrame:
    t = HotelInputs(spark, base_dir)
    return analyses.client_reservations(t.clients, t.reservations)


def reservations_by_room_type(spark: SparkSession, base_dir: str) -> DataFrame:
    return analyses.reservations_by_room_type(HotelInputs(spark, base_dir).reservations)


# Menu graph -----------------------------------------------------------------


def _graph(t: HotelInputs) -> graph.MenuGraph:
    return graph.build_menu_graph(t.menus, t.raw("menus"), t.dishes_raw, t.edges)


def build_menu_graph(spark: SparkSession, base_dir: str) -> DataFrame:
    return _graph(HotelInputs(spark, base_dir)).edges


def flatten_menu_graph(spark: SparkSession, base_dir: str) -> DataFrame:
    return graph.flatten_menu_graph(_graph(HotelInputs(spark, base_dir)))


def dangling_menu_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    t = HotelInputs(spark, base_dir)
    return graph.dangling_menu_edges(t.edges, _graph(t).edges)


def menu_cogroup(spark: SparkSession, base_dir: str) -> DataFrame:
    t = HotelInputs(spark, base_dir)
    return graph.menu_cogroup(t.edges, t.raw("menus"))


def dish_ingredients(spark: SparkSession, base_dir: str) -> DataFrame:
    return graph.dish_ingredients(HotelInputs(spark, base_dir).dishes_raw)


def ingredient_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    return graph.ingredient_frequency(HotelInputs(spark, base_dir).dishes_raw)


def menu_allergens(spark: SparkSession, base_dir: str) -> DataFrame:
    t = HotelInputs(spark, base_dir)
    return graph.menu_allergens(_graph(t).edges, t.dishes_raw)


def dietary_need_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    t = HotelInputs(spark, base_dir)
    return dining.dietary_need_coverage(t.reservations, t.menus, graph.menu_allergens(_graph(t).edges, t.dishes_raw))


def dishes_served_together(spark: SparkSession, base_dir: str) -> DataFrame:
    return dining.dishes_served_together(_graph(HotelInputs(spark, base_dir)).edges)


def menu_dish_components(spark: SparkSession, base_dir: str) -> DataFrame:
    return graph.menu_dish_components(_graph(HotelInputs(spark, base_dir)).edges)


# Stays ----------------------------------------------------------------------

def nights_per_client(spark: SparkSession, base_dir: str) -> DataFrame:
    return stays.nights_per_client(HotelInputs(spark, base_dir).reservations)


def stay_stats_by_room_type(spark: SparkSession, base_dir: str) -> DataFrame:
    return stays.stay_stats_by_room_type(HotelInputs(spark, base_dir).reservations)


def top_clients_by_nights(spark: SparkSession, base_dir: str, k: int = 100) -> DataFrame:
    return stays.top_clients_by_nights(HotelInputs(spark, base_dir).reservations, k)


def stay_length_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return stays.stay_length_distribution(HotelInputs(spark, base_dir).reservations)


def guest_visit_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    return stays.guest_visit_frequency(HotelInputs(spark, base_dir).reservations)


def nightly_occupancy(spark: SparkSession, base_dir: str) -> DataFrame:
    return stays.nightly_occupancy(HotelInputs(spark, base_dir).reservations)


def room_revenue_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    t = HotelInputs(spark, base_dir)
    return stays.room_revenue_by_month(t.reservations, t.rooms)


def room_double_bookings(spark: SparkSession, base_dir: str) -> DataFrame:
    return stays.room_double_bookings(HotelInputs(spark, base_dir).reservations)


def stay_length_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    t = HotelInputs(spark, base_dir)
    return stays.stay_length_quantiles(t.reservations, t.restaurants)


def approx_distinct_clients_per_restaurant(spark: SparkSession, base_dir: str) -> DataFrame:
    return stays.approx_distinct_clients_per_restaurant(HotelInputs(spark, base_dir).reservations)


def client_stay_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return stays.client_stay_history(HotelInputs(spark, base_dir).reservations)


def sample_reservations(spark: SparkSession, base_dir: str, fraction: float = 0.01,
                        seed: int = 42) -> DataFrame:
    return stays.sample_reservations(HotelInputs(spark, base_dir).reservations, fraction, seed)


def occupancy_rate_by_hotel(spark: SparkSession, base_dir: str) -> DataFrame:
    t = HotelInputs(spark, base_dir)
    return rooms.occupancy_rate_by_hotel(t.reservations, t.raw("habitaciones_hotel"))


def room_free_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    t = HotelInputs(spark, base_dir)
    return rooms.room_free_periods(t.reservations, t.rooms)


def move_refused_stays(spark: SparkSession, base_dir: str) -> DataFrame:
    t = HotelInputs(spark, base_dir)
    return rooms.move_refused_stays(t.reservations, t.rooms, t.raw("habitaciones_hotel"))


def anonymous_guest_statistics(spark: SparkSession, base_dir: str) -> DataFrame:
    t = HotelInputs(spark, base_dir)
    return guests.anonymous_guest_statistics(t.reservations, t.restaurants)


def hotel_monthly_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts of the reservations as the topic's messages have changed them."""
    t = HotelInputs(spark, base_dir)
    return rooms.hotel_monthly_accounts(channels.reservation_upsert(t.reservations, t.messages), t.rooms, t.raw("habitaciones_hotel"))


def settle_double_bookings(spark: SparkSession, base_dir: str) -> DataFrame:
    return rooms.settle_double_bookings(HotelInputs(spark, base_dir).reservations)


# Clients --------------------------------------------------------------------

def client_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    return guests.client_retention(HotelInputs(spark, base_dir).reservations)


def client_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    t = HotelInputs(spark, base_dir)
    return guests.client_segments(t.clients, t.reservations, t.rooms)


def profile_at_booking(spark: SparkSession, base_dir: str) -> DataFrame:
    t = HotelInputs(spark, base_dir)
    return guests.profile_at_booking(t.messages, t.documents)


def client_names_upper(spark: SparkSession, base_dir: str) -> DataFrame:
    return clients.client_names_upper(HotelInputs(spark, base_dir).clients)


def client_profile_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return clients.client_profile_history(HotelInputs(spark, base_dir).documents)


def preference_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    t = HotelInputs(spark, base_dir)
    return clients.preference_mismatch(t.reservations, t.clients)


# Catalogues and quality -----------------------------------------------------

def describe_menu_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog.describe_menu_prices(HotelInputs(spark, base_dir).menus)


def menu_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog.menu_totals(HotelInputs(spark, base_dir).menus)


def unknown_room_types(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog.unknown_room_types(HotelInputs(spark, base_dir).reservations)


def hotel_staff_roster(spark: SparkSession, base_dir: str) -> DataFrame:
    t = HotelInputs(spark, base_dir)
    return catalog.hotel_staff_roster(t.hotels, t.employees)


def restaurant_menu_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    t = HotelInputs(spark, base_dir)
    return catalog.restaurant_menu_reconciliation(t.restaurants, t.menus)


def check_constraints(spark: SparkSession, base_dir: str) -> DataFrame:
    t = HotelInputs(spark, base_dir)
    return quality.check_constraints(t.raw("clientes"), t.raw("menus"), t.raw("platos"),
                                     t.raw("empleados"), t.raw("hoteles"), t.blocks)


def cluster_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return texts.cluster_word_count(spark.read.parquet(f"{base_dir.rstrip('/')}/documents.parquet")
                                    .select("text"))


# Both channels --------------------------------------------------------------

def all_reservation_records(spark: SparkSession, base_dir: str) -> DataFrame:
    t = HotelInputs(spark, base_dir)
    return channels.all_reservation_records(t.reservations, t.messages)


def clients_in_both_channels(spark: SparkSession, base_dir: str) -> DataFrame:
    t = HotelInputs(spark, base_dir)
    return channels.clients_in_both_channels(t.reservations, t.messages)


def reservation_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    t = HotelInputs(spark, base_dir)
    table = KeyedTable(spark, run_dir(spark, "reservas"), RESERVAS, "id_reserva")
    table.replace(t.reservations)
    channels.merge_reservations(table, t.messages)
    return table.read()


def reservation_change_log(spark: SparkSession, base_dir: str) -> DataFrame:
    t = HotelInputs(spark, base_dir)
    return channels.reservation_change_log(t.reservations, t.messages)


def missing_references(spark: SparkSession, base_dir: str) -> DataFrame:
    return references.missing_references(HotelInputs(spark, base_dir))


def booking_lead_time(spark: SparkSession, base_dir: str) -> DataFrame:
    return channels.booking_lead_time(HotelInputs(spark, base_dir).messages)


def message_field_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    out = run_dir(spark, "field-profile")
    with setting(spark, channels.VARIANT_REPEATS, "true"):
        channels.message_field_profile(HotelInputs(spark, base_dir).messages).write.parquet(out)
    return spark.read.parquet(out)


# Lake, publishing, report, forecast ----------------------------------------

def stage_restaurants_rooms(spark: SparkSession, base_dir: str) -> DataFrame:
    t = HotelInputs(spark, base_dir)
    return lake.stage_restaurants_rooms(spark, t.restaurants, t.rooms, run_dir(spark, "stage"))


def export_tables_to_lake(spark: SparkSession, base_dir: str) -> DataFrame:
    t = HotelInputs(spark, base_dir)
    return lake.export_tables_to_lake(spark, {"empleados": t.employees, "hoteles": t.hotels},
                                      run_dir(spark, "snapshots"))


def land_raw_datasets(spark: SparkSession, base_dir: str) -> DataFrame:
    t = HotelInputs(spark, base_dir)
    root = run_dir(spark, "landing")
    manifest = [
        lake.Landing("clientes", t.raw("clientes"), "json", f"{root}/clientes", RAW["clientes"]),
        lake.Landing("restaurantes", t.restaurants, "json", f"{root}/restaurantes", RAW["restaurantes"]),
        lake.Landing("habitaciones", t.rooms, "csv", f"{root}/habitaciones", RAW["habitaciones"]),
        lake.Landing("menus", t.raw("menus"), "csv", f"{root}/menus", RAW["menus"]),
        lake.Landing("platos", t.dishes_raw, "csv", f"{root}/platos", RAW["platos"]),
    ]
    return lake.land(spark, manifest)


def publish_reservations(spark: SparkSession, base_dir: str) -> DataFrame:
    return publish.reservation_messages(HotelInputs(spark, base_dir).blocks)


def publish_clients(spark: SparkSession, base_dir: str) -> DataFrame:
    return publish.client_messages(loaders.load_documents(HotelInputs(spark, base_dir).documents))


def publish_menu_dishes(spark: SparkSession, base_dir: str) -> DataFrame:
    return publish.menu_dish_messages(graph.flatten_menu_graph(_graph(HotelInputs(spark, base_dir))))


def publish_topics(spark: SparkSession, base_dir: str) -> DataFrame:
    """All three topics, each a folder of message files, sent and read back."""
    root = run_dir(spark, "topics")
    due = {"reservas_topic": publish.encode_message_map(publish_reservations(spark, base_dir)),
           "clientes_stream": publish_clients(spark, base_dir), "menus_stream": publish_menu_dishes(spark, base_dir)}
    return topics.publish_topics(spark, {name: (messages, topics.FolderTopic(f"{root}/{name}")) for name, messages in due.items()},
                                 f"{root}/outbox")


def full_report(spark: SparkSession, base_dir: str) -> DataFrame:
    t = HotelInputs(spark, base_dir)
    return report.full_report(spark, t.reservations, t.clients, t.menus, t.dishes_raw, t.dishes,
                              t.edges, t.hotels, t.restaurants, run_dir(spark, "report"))


def arrival_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    t = HotelInputs(spark, base_dir)
    return forecast.arrival_forecast(t.reservations, t.restaurants)


def preference_prediction(spark: SparkSession, base_dir: str) -> DataFrame:
    t = HotelInputs(spark, base_dir)
    return prediction.preference_prediction(t.reservations, t.clients)


# Streams over the tables, run until the available input is consumed --------

def _stream_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return stream_files(spark, table_path(base_dir, name), RAW[name])


def stream_clients_to_lake(spark: SparkSession, base_dir: str) -> DataFrame:
    out, cp = run_dir(spark, "clients-csv"), run_dir(spark, "clients-csv-cp")
    streams.run_to_end(streams.stream_clients_to_lake(
        _stream_table(spark, base_dir, "clientes").select(*publish.CLIENT_FIELDS), out, cp,
        available_now=True))
    return scan_format(spark, "csv", out, streams.CLIENT_ROW)


def stream_menu_dishes(spark: SparkSession, base_dir: str) -> DataFrame:
    t = HotelInputs(spark, base_dir)
    out, cp = run_dir(spark, "menu-dishes"), run_dir(spark, "menu-dishes-cp")
    edges = _stream_table(spark, base_dir, "relaciones")
    kept = graph.MenuGraph(t.menus, t.dishes, None)
    streams.run_to_end(streams.stream_menu_dishes(edges, kept, out, cp, available_now=True))
    return spark.read.parquet(out)


def stream_reservation_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    out, cp = run_dir(spark, "dedup"), run_dir(spark, "dedup-cp")
    streams.run_to_end(streams.stream_reservation_dedup(
        _stream_table(spark, base_dir, "reserva_mensajes"), out, cp, available_now=True))
    return streams.first_copies(spark, out)


def stream_arrivals_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    out, cp = run_dir(spark, "arrivals"), run_dir(spark, "arrivals-cp")
    streams.run_to_end(streams.stream_arrivals_per_day(
        _stream_table(spark, base_dir, "reserva_mensajes"), out, cp, available_now=True))
    return streams.arrivals_per_day_table(spark, out)


def stream_messages_per_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    out, cp = run_dir(spark, "per-hour"), run_dir(spark, "per-hour-cp")
    streams.run_to_end(streams.stream_messages_per_hour(
        _stream_table(spark, base_dir, "reserva_mensajes"), out, cp, available_now=True))
    return streams.messages_per_hour_table(spark, out, HotelInputs(spark, base_dir).messages)


def stream_bad_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    out, cp = run_dir(spark, "bad-messages"), run_dir(spark, "bad-messages-cp")
    streams.run_to_end(streams.stream_bad_messages(
        _stream_table(spark, base_dir, "reserva_mensajes"), out, cp, available_now=True))
    return spark.read.schema("msg_offset bigint, motivo string, value binary").parquet(out)


def client_upsert_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    out, cp = run_dir(spark, "clients-table"), run_dir(spark, "clients-table-cp")
    streams.run_to_end(streams.client_upsert_stream(
        _stream_table(spark, base_dir, "clientes"), out, cp, available_now=True))
    return streams.current_clients(spark, out)


# Further catalogue and client queries ---------------------------------------

def menu_price_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog.menu_price_bands(HotelInputs(spark, base_dir).menus)


def hotel_staff_by_post(spark: SparkSession, base_dir: str) -> DataFrame:
    t = HotelInputs(spark, base_dir)
    return catalog.hotel_staff_by_post(t.hotels, t.employees)


def client_address_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return clients.client_address_changes(HotelInputs(spark, base_dir).documents)
