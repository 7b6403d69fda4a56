"""The menu-dish graph: vertices, kept edges, one-hop matches and components.

Menus and dishes are vertices; ``relaciones`` rows are ``INCLUYE`` edges from a
menu to a dish. An edge is kept only when both ends exist; repeated edges stay.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posada.functions.text import normalise_token, split_list
from posada.operators.collections import cogroup, subtract_rows
from posada.operators.components import connected_components
from posada.plans.loaders import load_dishes, with_loaded


class MenuGraph(NamedTuple):
    menus: DataFrame
    dishes: DataFrame
    edges: DataFrame


def kept_edges(edges: DataFrame, menus: DataFrame, platos: DataFrame) -> DataFrame:
    """Edges whose menu id is in the menu catalogue and whose dish id is a known ``platoID``.

    Semi joins against the distinct ids keep every edge row (repeats stay) and
    never multiply them.
    """
    return (edges.join(menus.select("id_menu"), "id_menu", "left_semi")
            .join(platos.select(F.col("platoID").alias("id_plato")), "id_plato", "left_semi")
            .select("id_menu", "id_plato"))


def build_menu_graph(menus_loaded: DataFrame, menus_raw: DataFrame, platos: DataFrame,
                     edges: DataFrame) -> MenuGraph:
    """Menu vertices (loaded menus), dish vertices (``id_plato``) and kept edges."""
    return MenuGraph(menus_loaded, load_dishes(platos), kept_edges(edges, menus_raw, platos))


def flatten_menu_graph(graph: MenuGraph) -> DataFrame:
    """One row per kept edge with its four menu and four dish fields.

    Edges to menus that loading quarantined have no menu vertex and drop.
    """
    return (graph.edges.join(graph.menus, "id_menu").join(graph.dishes, "id_plato")
            .select("id_menu", "precio", "disponibilidad", "id_restaurante",
                    "id_plato", "nombre", "ingredientes", "alergenos"))


def dangling_menu_edges(edges: DataFrame, kept: DataFrame) -> DataFrame:
    """Edge rows whose pair is not among the kept edges; surviving repeats stay."""
    return subtract_rows(edges.select("id_menu", "id_plato"), kept, ["id_menu", "id_plato"])


def menu_cogroup(edges: DataFrame, menus: DataFrame) -> DataFrame:
    """Per menu id on either side: its dish ids and its non-null prices, sorted."""
    return cogroup(edges, menus, "id_menu", "id_plato", "precio", "platos", "precios",
                   keep_nulls=False)


def dish_terms(platos: DataFrame, column: str, drop: tuple[str, ...] = ()) -> DataFrame:
    """``(id_plato, term)`` for each normalised piece of a dish's list text, distinct."""
    pieces = platos.select(F.col("platoID").alias("id_plato"),
                           F.explode(split_list(F.col(column))).alias("raw"))
    terms = pieces.select("id_plato", normalise_token("raw").alias("term"))
    keep = F.col("term").isNotNull()
    for word in drop:
        keep = keep & (F.col("term") != word)
    return terms.where(keep).distinct()


def dish_ingredients(platos: DataFrame) -> DataFrame:
    """One row per distinct (dish, normalised ingredient)."""
    return (dish_terms(platos.where(F.col("ingredientes").isNotNull()), "ingredientes")
            .withColumnRenamed("term", "ingrediente"))


def ingredient_frequency(platos: DataFrame) -> DataFrame:
    """Dishes per normalised ingredient, most used first."""
    return (dish_ingredients(platos).groupBy("ingrediente").agg(F.count("*").alias("n_platos"))
            .orderBy(F.desc("n_platos"), "ingrediente"))


def menu_allergens(kept: DataFrame, platos: DataFrame) -> DataFrame:
    """Per menu with edges: the sorted distinct allergens of its dishes, and
    whether any of its dishes leaves its allergens undeclared (null)."""
    pairs = kept.select("id_menu", "id_plato").distinct()
    undeclared = platos.select(F.col("platoID").alias("id_plato"),
                               F.col("alergenos").isNull().alias("_sin_dato"))
    flags = (pairs.join(undeclared, "id_plato", "left")
             .groupBy("id_menu").agg(F.coalesce(F.bool_or("_sin_dato"), F.lit(False)).alias("incompleto")))
    allergens = dish_terms(platos, "alergenos", drop=("ninguno",))
    per_menu = (pairs.join(allergens, "id_plato").select("id_menu", "term").distinct()
                .groupBy("id_menu").agg(F.sort_array(F.collect_list("term")).alias("alergenos")))
    return (flags.join(per_menu, "id_menu", "left")
            .select("id_menu",
                    F.coalesce(F.col("alergenos"), F.array().cast("array<string>")).alias("alergenos"),
                    "incompleto"))


def menu_dish_components(kept: DataFrame) -> DataFrame:
    """Connected components of the menu-dish graph, labelled by their smallest menu id.

    Menus and dishes share one vertex space by encoding menu ``m`` as ``2m`` and
    dish ``p`` as ``2p + 1``; ids must lie within ±2^62.
    """
    encoded = kept.select((F.col("id_menu") * 2).alias("src"), (F.col("id_plato") * 2 + 1).alias("dst"))
    labelled = connected_components(encoded)
    decoded = labelled.select(
        F.when(F.pmod(F.col("vertex"), F.lit(2)) == 0, F.lit("menu")).otherwise(F.lit("plato"))
         .alias("tipo"),
        F.shiftright(F.col("vertex"), 1).alias("id"),
        "component")
    smallest_menu = (decoded.where(F.col("tipo") == "menu").groupBy("component")
                     .agg(F.min("id").alias("componente")))
    return decoded.join(smallest_menu, "component").select("tipo", "id", "componente")


# Reference SQL (DuckDB).

BUILD_MENU_GRAPH_SQL = (
    "SELECT e.id_menu, e.id_plato FROM relaciones e "
    "WHERE e.id_menu IN (SELECT id_menu FROM menus) AND e.id_plato IN (SELECT platoID FROM platos)")

FLATTEN_MENU_GRAPH_SQL = with_loaded(
    f"SELECT m.id_menu, m.precio, m.disponibilidad, m.id_restaurante, p.platoID AS id_plato, "
    f"p.nombre, p.ingredientes, p.alergenos FROM ({BUILD_MENU_GRAPH_SQL}) e "
    f"JOIN menus_cargados m ON m.id_menu = e.id_menu JOIN platos p ON p.platoID = e.id_plato",
    "menus_cargados")

DANGLING_MENU_EDGES_SQL = (
    f"SELECT id_menu, id_plato FROM relaciones e WHERE NOT EXISTS ("
    f"SELECT 1 FROM ({BUILD_MENU_GRAPH_SQL}) k WHERE k.id_menu = e.id_menu AND k.id_plato = e.id_plato)")

MENU_COGROUP_SQL = (
    "SELECT k.id_menu, "
    "coalesce((SELECT list(id_plato ORDER BY id_plato) FROM relaciones e WHERE e.id_menu = k.id_menu), []) AS platos, "
    "coalesce((SELECT list(precio ORDER BY precio) FROM menus m WHERE m.id_menu = k.id_menu "
    "AND precio IS NOT NULL), []) AS precios "
    "FROM (SELECT id_menu FROM relaciones UNION SELECT id_menu FROM menus) k")

_TERMS_SQL = (
    "SELECT DISTINCT platoID AS id_plato, t FROM (SELECT platoID, nfc_normalize(lower(regexp_replace("
    "unnest(regexp_split_to_array({col}, '[,;]')), '^\\s+|\\s+$', '', 'g'))) AS t FROM platos "
    "WHERE {col} IS NOT NULL) WHERE t <> ''")

DISH_INGREDIENTS_SQL = (
    "SELECT id_plato, t AS ingrediente FROM (" + _TERMS_SQL.format(col="ingredientes") + ")")

INGREDIENT_FREQUENCY_SQL = (
    "SELECT t AS ingrediente, count(*) AS n_platos FROM (" + _TERMS_SQL.format(col="ingredientes")
    + ") GROUP BY 1")

MENU_ALLERGENS_SQL = (
    f"WITH k AS ({BUILD_MENU_GRAPH_SQL}), d AS (SELECT * FROM ("
    + _TERMS_SQL.format(col="alergenos") + ") WHERE t <> 'ninguno') "
    "SELECT k.id_menu, list_sort(list_distinct(list(d.t))) AS alergenos, "
    "bool_or(p.alergenos IS NULL) AS incompleto FROM k JOIN platos p ON p.platoID = k.id_plato "
    "LEFT JOIN d ON d.id_plato = k.id_plato GROUP BY 1")

# Components by label propagation: every vertex starts from the smallest menu
# id among itself and its neighbours, and labels flow along edges while they
# decrease (a keyed recursive query keeps one label per vertex).
MENU_DISH_COMPONENTS_SQL = (
    f"WITH RECURSIVE k AS (SELECT DISTINCT id_menu, id_plato FROM ({BUILD_MENU_GRAPH_SQL})), "
    "adj AS (SELECT 'menu' AS ta, id_menu AS a, 'plato' AS tb, id_plato AS b FROM k "
    "UNION ALL SELECT 'plato', id_plato, 'menu', id_menu FROM k), "
    "lab(tipo, id, componente) USING KEY (tipo, id) AS ("
    "SELECT ta, a, min(CASE WHEN ta = 'menu' THEN a ELSE b END) FROM adj GROUP BY ta, a "
    "UNION SELECT adj.tb, adj.b, min(lab.componente) FROM lab "
    "JOIN adj ON adj.ta = lab.tipo AND adj.a = lab.id "
    "JOIN recurring.lab cur ON cur.tipo = adj.tb AND cur.id = adj.b "
    "GROUP BY adj.tb, adj.b HAVING min(lab.componente) < min(cur.componente)) "
    "SELECT tipo, id, componente FROM lab")
