"""Queries on the station registry and the readings archive in `data_dir`."""

from pyspark.sql import DataFrame, SparkSession

from hazegrid.operators import (
    archive_audit,
    monthly,
    proximity,
    quality,
    readings,
    stations,
)
from hazegrid.plans.inputs import RawInputs
from hazegrid.settings import DEFAULTS, Settings
from hazegrid.sources import tables


def _load_parsed_readings(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    return RawInputs(spark, data_dir, settings).parsed_readings


def parse_readings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the archive's PM2.5 readings with parsed numbers and timestamps, plus their UTC day and month."""
    readings_df = readings.with_calendar(
        _load_parsed_readings(spark, data_dir, settings)
    )
    return readings_df.select(
        "row_id", *readings.COLUMNS, "day", "month", "days_in_month"
    )


def usable_readings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the PM2.5 readings that pass all validation checks."""
    validated_df = readings.validate(
        _load_parsed_readings(spark, data_dir, settings), settings
    )
    return quality.drop_flagged(validated_df).select("row_id", *readings.COLUMNS)


def usable_stations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the registry rows used for alignment; `strictly_clean` marks those that pass every check."""
    usable_df = RawInputs(spark, data_dir, settings).stations
    return usable_df.select("row_id", *stations.COLUMNS, "city_id", "strictly_clean")


def project_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the UTM zone and projected coordinates, in metres, of each registry row."""
    return stations.project_to_utm(RawInputs(spark, data_dir).parsed_stations).select(
        "row_id", "station_id", "epsg", "x", "y"
    )


def monthly_station_means(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    keep_flagged: bool = False,
) -> DataFrame:
    """Compute monthly PM2.5 means per location, marked reliable if completeness is at least `settings.min_completeness`.

    Set `keep_flagged` to include duplicates and out-of-range values in the means.
    """
    inputs = RawInputs(spark, data_dir, settings)
    readings_df = (
        readings.get_averageable_readings(inputs.parsed_readings, settings)
        if keep_flagged
        else inputs.usable_readings
    )
    return monthly.compute_means(readings_df, settings.min_completeness)


def monthly_completeness(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the share of days reported per location and month, and whether it is below the threshold."""
    return monthly.compute_completeness(
        _load_parsed_readings(spark, data_dir, settings), settings.min_completeness
    )


def daily_exceedances(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    standard: float = 60.0,
) -> DataFrame:
    """Count days above the 24-hour standard per location and month. `standard` is in µg/m³ and defaults to India's."""
    return monthly.count_exceedances(
        RawInputs(spark, data_dir, settings).usable_readings, standard
    )


def discarded_readings_by_reason(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count discarded raw readings by location and reason."""
    return archive_audit.count_discarded_by_reason(
        tables.read_readings(spark, data_dir), settings
    )


def flagged_row_sensitivity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare monthly means and their reliability with and without flagged readings."""
    return archive_audit.flagged_row_sensitivity(
        _load_parsed_readings(spark, data_dir, settings), settings
    )


def conflicting_duplicates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find duplicate readings with conflicting values, and report whether keeping the first drops a valid value."""
    return archive_audit.find_conflicting_duplicates(
        _load_parsed_readings(spark, data_dir, settings), settings
    )


def reporting_outages(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find periods of consecutive days without a usable reading for each location."""
    return archive_audit.find_outages(
        RawInputs(spark, data_dir, settings).usable_readings
    )


def reconcile_station_ids(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare registry and archive IDs to help diagnose a low match rate."""
    inputs = RawInputs(spark, data_dir, settings)
    return archive_audit.reconcile_ids(inputs.stations, inputs.usable_readings)


def approx_reading_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the median and upper percentiles per location and month, to reveal pollution spikes that a mean hides."""
    return archive_audit.monthly_quantiles(
        RawInputs(spark, data_dir, settings).usable_readings
    )


def approx_network_activity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return approximate distinct counts of reporting locations and location-days, per month and overall."""
    return archive_audit.network_activity(
        _load_parsed_readings(spark, data_dir, settings)
    )


def match_locations_to_stations(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    radius_m: float = proximity.MATCH_RADIUS_M,
) -> DataFrame:
    """Match each archive location to the nearest registered station within `radius_m`, regardless of their IDs."""
    inputs = RawInputs(spark, data_dir, settings)
    return proximity.match_locations(
        inputs.usable_readings, inputs.stations, radius_m, settings.valid_box
    )


def colocated_site_groups(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    radius_m: float = proximity.SITE_RADIUS_M,
) -> DataFrame:
    """Cluster registry rows into sites to distinguish co-located and duplicate entries from independent monitors."""
    clusters_df = proximity.cluster_sites(
        RawInputs(spark, data_dir).parsed_stations, radius_m, settings.valid_box
    )
    return clusters_df.select(
        "row_id", "station_id", "group_id", "group_size", "n_positions"
    )
