"""The full business report: fourteen analyses over inputs loaded once.

The loaded reservations, clients and menus feed several analyses each, so they
are saved as tables in the shared folder first: each analysis reads the columns
it needs, and a lost executor takes nothing with it. Each result is written to its own location;
the report's own result lists every analysis with its heading and row count.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from posada.plans import analyses
from posada.session import run_dir
from posada.sinks.files import sink_parquet

# Report headings, in report order, with the analyses listed under each.
SECTIONS = [
    ("Análisis de las preferencias de los clientes", ["dietary_preferences"]),
    ("Análisis del rendimiento del restaurante", ["avg_menu_price", "menu_availability"]),
    ("Patrones de reserva", ["avg_stay_by_hotel", "peak_arrival_dates"]),
    ("Gestión de empleados", ["avg_employees_per_hotel"]),
    ("Ocupación e ingresos del hotel", ["occupancy_by_room_type", "revenue_by_hotel"]),
    ("Análisis de menús", ["dish_popularity", "common_ingredients"]),
    ("Comportamiento de los clientes", ["seasonal_preferences", "preferences_by_restaurant"]),
    ("Garantía de calidad", ["availability_vs_reservations"]),
    ("Análisis de mercado", ["price_comparison"]),
]


def report_plans(reservas: DataFrame, clientes: DataFrame, menus: DataFrame, platos_raw: DataFrame,
                 platos: DataFrame, edges: DataFrame, hoteles: DataFrame,
                 restaurantes: DataFrame) -> dict[str, DataFrame]:
    return {
        "dietary_preferences": analyses.dietary_preferences(clientes),
        "avg_menu_price": analyses.avg_menu_price(menus),
        "menu_availability": analyses.menu_availability(menus),
        "avg_stay_by_hotel": analyses.avg_stay_by_hotel(reservas, restaurantes),
        "peak_arrival_dates": analyses.peak_arrival_dates(reservas),
        "avg_employees_per_hotel": analyses.avg_employees_per_hotel(hoteles),
        "occupancy_by_room_type": analyses.occupancy_by_room_type(reservas, restaurantes),
        "revenue_by_hotel": analyses.revenue_by_hotel(reservas, menus, restaurantes),
        "dish_popularity": analyses.dish_popularity(edges, menus, platos_raw),
        "common_ingredients": analyses.common_ingredients(platos),
        "seasonal_preferences": analyses.seasonal_preferences(reservas, clientes),
        "preferences_by_restaurant": analyses.preferences_by_restaurant(reservas, clientes),
        "availability_vs_reservations": analyses.availability_vs_reservations(menus, reservas),
        "price_comparison": analyses.price_comparison(hoteles, restaurantes, menus),
    }


def full_report(spark: SparkSession, reservas: DataFrame, clientes: DataFrame, menus: DataFrame,
                platos_raw: DataFrame, platos: DataFrame, edges: DataFrame, hoteles: DataFrame,
                restaurantes: DataFrame, output_root: str, parallel_jobs: int | None = None) -> DataFrame:
    """Write all fourteen results under ``output_root`` and list them with row counts.

    The shared inputs are loaded once; the fourteen writes are then
    independent Spark jobs, submitted ``parallel_jobs`` at a time (by default
    one per two cores, between 2 and 8) so that small analyses do not leave
    the cluster idle.
    """
    if parallel_jobs is None:
        parallel_jobs = min(8, max(2, spark.sparkContext.defaultParallelism // 2))
    root, inputs = output_root.rstrip("/"), run_dir(spark, "report-inputs")

    def save(name: str, df: DataFrame) -> DataFrame:
        sink_parquet(df, f"{inputs}/{name}")
        return spark.read.schema(df.schema).parquet(f"{inputs}/{name}")

    def write(name: str) -> int:
        path = f"{root}/{name}"
        sink_parquet(plans[name], path)
        return spark.read.parquet(path).count()

    names = [name for _, names in SECTIONS for name in names]
    with ThreadPoolExecutor(max_workers=max(1, parallel_jobs)) as pool:
        shared = pool.map(save, ("reservas", "clientes", "menus"), (reservas, clientes, menus))
        plans = report_plans(*shared, platos_raw, platos, edges, hoteles, restaurantes)
        counts = dict(zip(names, pool.map(write, names)))
    rows = [(section, name, counts[name]) for section, names in SECTIONS for name in names]
    return spark.createDataFrame(rows, "section string, analysis string, n bigint")


# Reference SQL (DuckDB): the size of every analysis, from each one's own SQL.

def _full_report_sql() -> str:
    parts = []
    for section, names in SECTIONS:
        for name in names:
            sql = getattr(analyses, f"{name.upper()}_SQL")
            parts.append(f"SELECT '{section}' AS section, '{name}' AS analysis, "
                         f"(SELECT count(*) FROM ({sql})) AS n")
    return " UNION ALL ".join(parts)


FULL_REPORT_SQL = _full_report_sql()
