"""Monitoring network audit: population exposure, the gap between it and monitor readings, and new monitor siting.

If no output directory is given, jobs write to a new directory under `spark.checkpoint.dir`.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from hazegrid.functions.flags import in_bounding_box
from hazegrid.operators import (
    cubes,
    exposure,
    gap_filling,
    random_networks,
    rasters,
    sampling,
    siting,
    station_months,
    surfaces,
    wards,
)
from hazegrid.operators.boundaries import FEATURE_KEY
from hazegrid.operators.exposure import CITY_MONTH_KEY
from hazegrid.operators.patches import Patches
from hazegrid.operators.sampling import LAYER_CELL_KEY
from hazegrid.plans.alignment import SAMPLE_COLUMNS
from hazegrid.plans.inputs import RawInputs
from hazegrid.plans.study import Study
from hazegrid.session import run_concurrently
from hazegrid.settings import DEFAULTS, Settings
from hazegrid.storage import new_scratch_path, save, snapshot, temporary_snapshots


def city_exposure(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute population-weighted mean PM2.5 per city and month."""
    cells = Study.from_tables(spark, data_dir, settings).exposure_tiles.cells()
    return exposure.compute_exposure(cells).drop("n_cells", "max_pm25")


def exposure_by_area(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute `city_exposure` with area-weighted population allocation, so rescaling does not inflate city totals."""
    return city_exposure(spark, data_dir, replace(settings, population_by_area=True))


def network_gap(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the gap between each city's exposure and its monitor readings, and the part due to monitor siting."""
    gaps = Study.from_tables(spark, data_dir, settings).gaps
    return save(gaps, f"{output_dir or new_scratch_path(spark, 'output')}/network_gap")


def rank_cities_by_gap(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank all cities by how much their monitor siting understates population exposure."""
    return exposure.rank_cities(Study.from_tables(spark, data_dir, settings).gaps)


def reported_versus_exposure_change(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the PM2.5 reduction reported by each city's monitors with the change in exposure."""
    study = Study.from_tables(spark, data_dir, settings)
    return exposure.compare_reported_and_exposure_change(
        study.gaps, study.station_months
    )


def monitor_removal_impact(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the reduction a city could report by removing one monitor, with no change in air quality."""
    inputs = RawInputs(spark, data_dir, settings)
    registered_stations = inputs.stations.select("row_id", "station_id", "city_id")
    return exposure.compute_removal_impact(
        station_months.build_ground_months(registered_stations, inputs.monthly_means)
    )


def gap_filled_exposure(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute exposure before and after filling cloud gaps, to show the bias from excluding the affected population."""
    study = Study(
        RawInputs(spark, data_dir, settings)
    )  # Gap filling may use cells far outside the city's window

    def build_filled_patches() -> Patches:
        tiles, cube = study.together("clipped_tiles", "inputs.satellite")
        cells = cubes.with_indices(study.inputs.satellite_cells, study.inputs.cube_axes)
        with temporary_snapshots(spark):
            segments = rasters.pack_segments(
                gap_filling.fill_gaps(cells.select(*LAYER_CELL_KEY, "pm25")),
                "pm25",
                CITY_MONTH_KEY,
            )
            return tiles.patches(replace(cube, segments=segments), "pm25")

    tiles, patches = run_concurrently(
        spark, lambda: study.exposure_tiles, build_filled_patches
    )
    observed_exposure = exposure.compute_exposure(tiles.cells()).select(
        *CITY_MONTH_KEY, "population", "covered_population", "exposure_pm25"
    )
    filled_exposure = exposure.compute_exposure(
        study.resident_tiles.read(patches).cells()
    ).selectExpr(
        *CITY_MONTH_KEY,
        "covered_population AS filled_population",
        "exposure_pm25 AS filled_exposure_pm25",
    )
    return observed_exposure.join(filled_exposure, CITY_MONTH_KEY)


def ward_exposure(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute population and exposure per ward and month. A cell in overlapping wards counts in full for each."""
    return _compute_ward_exposure(Study.from_tables(spark, data_dir, settings))


def ward_network_gap(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write each ward's monthly exposure and the ground mean of its sensors, including unregistered sensors.

    A positive `gap` means that the sensors understate exposure. Wards without a reliable sensor are kept with a null
    gap, so the table also shows the unmonitored population.
    """
    study = Study.from_tables(spark, data_dir, settings)

    def compute_ward_ground_means() -> DataFrame:
        valid_readings = study.inputs.usable_readings.select(
            "row_id", "location_id", "date", "value", "latitude", "longitude"
        )
        return wards.compute_ground_means(
            snapshot(valid_readings, "usable-readings"),
            study.features,
            settings.min_completeness,
        )

    with temporary_snapshots(spark):
        exposures, ground_means = run_concurrently(
            spark, lambda: _compute_ward_exposure(study), compute_ward_ground_means
        )
        gaps = exposures.join(ground_means, ["feature_id", "month"], "left").selectExpr(
            "feature_id",
            "month",
            "city_id",
            "ward_name",
            "population",
            "exposure_pm25",
            "coalesce(n_locations, 0) AS n_locations",
            "coalesce(n_reliable, 0) AS n_reliable",
            "ground_pm25",
            "exposure_pm25 - ground_pm25 AS gap",
        )
        return save(
            gaps, f"{output_dir or new_scratch_path(spark, 'output')}/ward_network_gap"
        )


def _compute_ward_exposure(study: Study) -> DataFrame:
    ward_month_key = [*FEATURE_KEY, "month"]
    exposures = exposure.compute_exposure(
        study.ward_tiles.cells(inside_only=True), ward_month_key
    )
    sum_columns = ["n_cells", "population", "covered_population"]
    aligned_months = study.months.join(study.clipped_grids, "city_id", "left_semi")
    return (
        sampling.expand_by_month(study.features, aligned_months, "feature_id")
        .join(exposures, ward_month_key, "left")
        .select(
            "feature_id",
            "month",
            "city_id",
            "ward_name",
            *sum_columns,
            "exposure_pm25",
            "max_pm25",
        )
        .fillna(0, sum_columns)  # Zero-fill wards too small to contain a cell centre
    )


def approx_exposure_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate each city's population-weighted 10th, 50th and 90th PM2.5 percentiles to show exposure inequality."""
    return exposure.compute_weighted_quantiles(
        Study.from_tables(spark, data_dir, settings).exposure_tiles.cells(
            inside_only=True
        )
    )


def station_siting_percentile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute, per monitor and month, the share of the city's population exposed to higher PM2.5 than its site."""
    samples, tiles = Study.from_tables(spark, data_dir, settings).together(
        "satellite_samples", "exposure_tiles"
    )
    return exposure.add_population_above_station_pm25(
        samples.select(SAMPLE_COLUMNS), tiles
    )


def monitor_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarise the distance from each city's residents to its nearest monitor."""
    tiles, stations = Study.from_tables(spark, data_dir, settings).together(
        "population_tiles", "stations"
    )
    return siting.compute_monitor_coverage(
        tiles, stations.filter(in_bounding_box(settings.valid_box))
    )


def ground_surface_idw(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    radius_m: float = 5000.0,
) -> DataFrame:
    """Interpolate PM2.5 for every city cell by inverse-distance weighting, using only reliable ground means."""
    study = Study.from_tables(spark, data_dir, settings)
    tiles, stations, means = study.together("city_tiles", "stations", "monthly_means")
    ground_months = station_months.build_ground_months(
        stations.filter(in_bounding_box(settings.valid_box)), means.filter("reliable")
    )
    return surfaces.interpolate_idw(tiles, ground_months, radius_m)


def _assess_network(study: Study) -> siting.Network:
    return siting.Network.assess(*study.together("weighted_tiles", "stations"))


def next_monitor_sites(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    count: int = 5,
) -> DataFrame:
    """Write the top `count` cells per city where adding one monitor would most reduce the network gap."""
    study = Study.from_tables(spark, data_dir, settings)
    with temporary_snapshots(spark):
        sites = _assess_network(study).best_sites(study.clipped_grids, count)
        return save(
            sites,
            f"{output_dir or new_scratch_path(spark, 'output')}/next_monitor_sites",
        )


def greedy_monitor_placement(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    budget: int = 10,
    tolerance: float = 0.01,
) -> DataFrame:
    """Greedily place new monitors until each city's network gap is within `tolerance` or its `budget` is exhausted."""
    with temporary_snapshots(spark):
        plan = _assess_network(
            Study.from_tables(spark, data_dir, settings)
        ).greedy_plan(budget, tolerance)
        return save(plan, new_scratch_path(spark, "monitor-placement"))


def siting_bias_significance(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    trials: int = 20_000,
) -> DataFrame:
    """Estimate per-city p-values: how often a population-weighted random network sees PM2.5 as low as the real one."""
    with temporary_snapshots(spark):
        network = _assess_network(Study.from_tables(spark, data_dir, settings))
        return save(
            random_networks.estimate_p_values(network, trials),
            new_scratch_path(spark, "siting-significance"),
        )
