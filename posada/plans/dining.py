"""Menus against guests' needs, and dishes that are served together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posada.functions.text import normalise_token
from posada.plans.graph import BUILD_MENU_GRAPH_SQL, MENU_ALLERGENS_SQL
from posada.plans.loaders import with_loaded

#: What guests ask to avoid ("sin gluten", "sin lactosa") and dishes declare as allergen.
NEEDS = ("gluten", "lactosa")


def dietary_need_coverage(reservas: DataFrame, menus: DataFrame, allergens: DataFrame) -> DataFrame:
    """Per restaurant and need: reservations that ask for it, and available menus that are safe for it.

    ``allergens`` has each menu's allergens; a menu with an undeclared dish, or without dishes, is not safe.
    """
    asked = reservas.groupBy("id_restaurante", "preferencias_comida").agg(F.count("*").alias("n"))
    text, need = normalise_token("preferencias_comida"), F.lit(None).cast("string")
    for name in NEEDS:
        need = F.when(F.col("texto").startswith(f"sin {name}"), F.lit(name)).otherwise(need)
    wanted = (asked.select("id_restaurante", text.alias("texto"), "n").select("id_restaurante", need.alias("necesidad"), "n")
              .where(F.col("necesidad").isNotNull())
              .groupBy("id_restaurante", "necesidad").agg(F.sum("n").alias("n_reservas")))
    fit = F.explode(F.array_except(F.array(*map(F.lit, NEEDS)), F.col("alergenos")))
    safe = (menus.where("disponibilidad").join(allergens.where("NOT incompleto"), "id_menu")
            .select("id_restaurante", fit.alias("necesidad"))
            .groupBy("id_restaurante", "necesidad").agg(F.count("*").alias("n_menus_seguros")))
    return (wanted.join(safe, ["id_restaurante", "necesidad"], "left")
            .select("id_restaurante", "necesidad", "n_reservas", F.coalesce("n_menus_seguros", F.lit(0)).alias("n_menus_seguros")))


def dishes_served_together(edges: DataFrame) -> DataFrame:
    """Pairs of dishes that share a menu, with the number of such menus and the lift.

    A lift above 1 says that the two meet more often than if dishes were spread over menus by chance.
    """
    held = edges.select("id_menu", "id_plato").distinct()
    pairs = (held.withColumnRenamed("id_plato", "id_plato_a").join(held.withColumnRenamed("id_plato", "id_plato_b"), "id_menu")
             .where("id_plato_a < id_plato_b").groupBy("id_plato_a", "id_plato_b").agg(F.count("*").alias("n_menus")))
    uses = held.groupBy("id_plato").agg(F.count("*").cast("double").alias("n"))
    menus = held.agg(F.count_distinct("id_menu")).scalar()
    return (pairs.join(uses.toDF("id_plato_a", "n_a"), "id_plato_a").join(uses.toDF("id_plato_b", "n_b"), "id_plato_b")
            .select("id_plato_a", "id_plato_b", "n_menus", (F.col("n_menus") * menus / (F.col("n_a") * F.col("n_b"))).alias("lift")))


# Reference SQL (DuckDB).

DIETARY_NEED_COVERAGE_SQL = with_loaded(
    "SELECT p.id_restaurante, x AS necesidad, count(*) AS n_reservas, (SELECT count(*) FROM menus_cargados m "
    f"JOIN ({MENU_ALLERGENS_SQL}) a ON a.id_menu = m.id_menu WHERE m.id_restaurante = p.id_restaurante "
    "AND m.disponibilidad AND NOT a.incompleto AND NOT list_contains(a.alergenos, x)) AS n_menus_seguros "
    "FROM (SELECT id_restaurante, nfc_normalize(lower(regexp_replace(preferencias_comida, '^\\s+|\\s+$', '', 'g'))) AS t "
    "FROM reservas) p JOIN (VALUES ('gluten'), ('lactosa')) AS needs(x) ON starts_with(t, 'sin ' || x) GROUP BY 1, 2",
    "reservas", "menus_cargados")

DISHES_SERVED_TOGETHER_SQL = (
    f"WITH k AS (SELECT DISTINCT * FROM ({BUILD_MENU_GRAPH_SQL})), u AS (SELECT id_plato, count(*) AS n FROM k GROUP BY 1) "
    "SELECT a.id_plato, b.id_plato, count(*) AS n_menus, count(*) * (SELECT count(DISTINCT id_menu) FROM k) "
    "/ (any_value(ua.n) * any_value(ub.n)) AS lift FROM k a JOIN k b ON a.id_menu = b.id_menu AND a.id_plato < b.id_plato "
    "JOIN u ua ON ua.id_plato = a.id_plato JOIN u ub ON ub.id_plato = b.id_plato GROUP BY 1, 2")
