"""Build the station-month table and summarise source alignment per city."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list

from hazegrid.functions.formulas import sum_or_zero
from hazegrid.operators.salting import join_replicated_lookup
from hazegrid.settings import DEFAULTS

COLUMNS = [
    "row_id",
    "month",
    "city_id",
    "station_id",
    "satellite_pm25",
    "station_name",
    "city",
    "state",
    "latitude",
    "longitude",
    "station_type",
    "population_at_station",
    "ground_pm25",
    "days_reported",
    "latitude_openaq",
    "longitude_openaq",
    "days_in_month",
    "completeness",
    "reliable",
]
_GROUND_COLUMN_RENAMES = {
    "location_id": "station_id",
    "mean_pm25": "ground_pm25",
    "latitude": "latitude_openaq",
    "longitude": "longitude_openaq",
}


def _get_station_join_key(means: DataFrame) -> list[str]:
    """Return the station join key. IDs are unique nationwide, unless each city has its own archive."""
    return ["city_id", "station_id"] if "city_id" in means.columns else ["station_id"]


def join_ground(
    station_months: DataFrame, means: DataFrame, how: str = "left"
) -> DataFrame:
    """Join the monthly ground means by month and an exact match of location ID to station ID."""
    return station_months.join(
        means.withColumnsRenamed(_GROUND_COLUMN_RENAMES),
        [*_get_station_join_key(means), "month"],
        how,
    )


def build_ground_months(stations: DataFrame, means: DataFrame) -> DataFrame:
    """Return one row per station and month with ground readings, regardless of satellite coverage."""
    return stations.join(
        means.withColumnsRenamed(_GROUND_COLUMN_RENAMES), _get_station_join_key(means)
    )


def summarise(
    windows: DataFrame,
    satellite_months: DataFrame,
    source_population: DataFrame,
    aligned_population: DataFrame,
    stations: DataFrame,
    means: DataFrame,
    low_match_share: float = DEFAULTS.low_match_share,
) -> DataFrame:
    """Return one row per aligned city with its grid, population before and after clipping, and station match counts.

    `stations` holds the usable stations with their `population_at_station`. A `low_match` usually means that the
    registry and the archive use different identifiers.
    """
    months = satellite_months.groupBy("city_id").agg(
        collect_list("month").alias("months")
    )
    with_months = join_replicated_lookup(
        stations.select("city_id", "station_id"),
        months,
        ["city_id"],
        "station_id",
        "left",
    )
    ground_months = build_ground_months(with_months, means)
    # Each table contributes its own columns to one union, so a single aggregate replaces a chain of outer joins.
    unioned = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        [
            months.selectExpr("city_id", "size(months) AS n_months"),
            source_population.selectExpr("city_id", "people AS population_before"),
            aligned_population.selectExpr("city_id", "people AS population_after"),
            stations.selectExpr(
                "city_id",
                "1 AS n_stations",
                "int(population_at_station IS NULL) AS n_without_pixel",
            ),
            ground_months.selectExpr(
                "city_id",
                "1 AS ground_months",
                "int(reliable) AS reliable_months",
                "int(array_contains(months, month)) AS n_matched",
            ),
            windows.select("city_id"),
        ],
    )
    measures = [name for name in unioned.columns if name != "city_id"]
    totals = unioned.groupBy("city_id").agg(
        *(sum_or_zero(name).alias(name) for name in measures)
    )
    return (
        windows.filter("clipped_width > 0 AND clipped_height > 0")
        .join(totals, "city_id")
        .selectExpr(
            "city_id",
            "epsg",
            "width",
            "height",
            "clipped_width",
            "clipped_height",
            "n_months",
            "population_before",
            "population_after",
            "n_stations",
            "n_without_pixel",
            "ground_months",
            "reliable_months",
            "n_stations * n_months AS n_rows",
            "n_matched",
            f"n_matched < {float(low_match_share)}D * n_stations * n_months AS low_match",
        )
    )
