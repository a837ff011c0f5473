"""Per-city audit results: corrected exposure, its gap from the network mean, and the best site for a new monitor."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, count, expr

from hazegrid.functions.formulas import weighted_mean
from hazegrid.operators import exposure, grids
from hazegrid.operators.exposure import CITY_MONTH_KEY
from hazegrid.operators.salting import join_replicated_lookup
from hazegrid.operators.sampling import CELL_KEY
from hazegrid.storage import broadcast_if_small

MAX_LOOKUP_ROWS = 2_000_000  # broadcast threshold in city-months or monitors; larger lookups use a shuffle join


def monthly_gaps(
    corrected_cells: DataFrame, city_months: DataFrame, station_months: DataFrame
) -> DataFrame:
    """Run `exposure.network_gap` per city-month, adding population-weighted `corrected_pm25` and its gap."""
    means = corrected_cells.groupBy(*CITY_MONTH_KEY).agg(
        weighted_mean("satellite_pm25", "people").alias("exposure_pm25"),
        weighted_mean("corrected_pm25", "people").alias("corrected_pm25"),
    )
    exposures = city_months.select(CITY_MONTH_KEY).join(means, CITY_MONTH_KEY, "left")
    gaps = exposure.network_gap(exposures, station_months, "corrected_pm25")
    return gaps.withColumn("corrected_gap", expr("corrected_pm25 - network_pm25"))


def _find_best_sites(
    corrected_cells: DataFrame, audited_months: DataFrame, monitored_cells: DataFrame
) -> DataFrame:
    """Find each city's populated, unmonitored cell where a new monitor would minimise the absolute mean gap.

    The monitor is assumed to report in every audited month.
    """
    month_map_expr = "map_from_entries(collect_list(struct(month, struct(n_stations, network_pm25, corrected_pm25))))"
    networks = audited_months.groupBy("city_id").agg(
        expr(f"{month_map_expr} AS networks")
    )
    populated_cells = corrected_cells.filter("people > 0")
    if audited_months.count() <= MAX_LOOKUP_ROWS:
        populated_cells = populated_cells.join(broadcast(networks), "city_id")
    else:
        populated_cells = join_replicated_lookup(
            populated_cells, networks, ["city_id"], "row_idx"
        )
    new_network_mean = "(network.network_pm25 * network.n_stations + corrected_pm25) / (network.n_stations + 1)"
    sort_key = "struct(round(abs(remaining_gap), 6) AS distance, row_idx, col_idx, remaining_gap)"
    return (
        populated_cells.selectExpr(
            "*", "networks[month] AS network", "size(networks) AS n_months"
        )
        .filter("network IS NOT NULL")
        .groupBy(*CELL_KEY, "n_months")
        .agg(
            count("*").alias("n_values"),
            expr(f"avg(network.corrected_pm25 - {new_network_mean}) AS remaining_gap"),
        )
        .filter("n_values = n_months")
        .join(
            broadcast_if_small(monitored_cells, MAX_LOOKUP_ROWS), CELL_KEY, "left_anti"
        )
        .groupBy("city_id")
        .agg(expr(f"min({sort_key}) AS best"))
        .select("city_id", "best.*")
    )


def build_verdicts(
    gaps: DataFrame,
    corrected_cells: DataFrame,
    monitored_cells: DataFrame,
    clipped_grids: DataFrame,
) -> DataFrame:
    """Build one summary row per grid from the months with a non-null gap. `monitored_cells` already have a monitor."""
    audited_months = gaps.filter("gap IS NOT NULL")
    metric_columns = ["exposure_pm25", "network_pm25", "corrected_pm25"]
    mean_exprs = [avg(name).alias(name) for name in metric_columns]
    means = audited_months.groupBy("city_id").agg(
        count("*").alias("n_months"), *mean_exprs
    )
    best_sites = _find_best_sites(corrected_cells, audited_months, monitored_cells)
    cities = clipped_grids.join(means, "city_id", "left").join(
        best_sites, "city_id", "left"
    )
    return grids.with_centres(cities).selectExpr(
        "city_id",
        "coalesce(n_months, 0) AS n_months",
        *metric_columns,
        "corrected_pm25 - network_pm25 AS corrected_gap",
        "row_idx",
        "col_idx",
        "lon",
        "lat",
        "remaining_gap",
    )
