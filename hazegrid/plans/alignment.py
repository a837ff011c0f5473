"""Stage two: align satellite, population and ground data to one grid and calendar, and join them by station and month.

If no output directory is given, jobs write to a new one under `spark.checkpoint.dir`.
"""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hazegrid.functions.calendar import utc_month
from hazegrid.operators import (
    cubes,
    grids,
    proximity,
    salting,
    sampling,
    station_months,
)
from hazegrid.operators.sampling import CELL_KEY, LAYER_CELL_KEY
from hazegrid.plans import stage_status
from hazegrid.plans.ingestion import ValidatedTables
from hazegrid.plans.inputs import RawInputs, StoredInputs, open_inputs, read_stored
from hazegrid.plans.study import Study
from hazegrid.session import run_concurrently
from hazegrid.settings import DEFAULTS, Settings
from hazegrid.sources.manifest import read_boundaries
from hazegrid.storage import (
    COMPRESSION_OPTIONS,
    checkpoint,
    new_scratch_path,
    save,
    snapshot,
    temporary_snapshots,
)

log = logging.getLogger(__name__)

SAMPLE_COLUMNS = ["row_id", "month", "station_id", "city_id", "satellite_pm25"]


def aligned_station_months(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run both stages under `work_dir` to build the station-month table from the national tables.

    Each source is aligned as soon as its validated table is written. If the job is interrupted, `run_alignment` can
    resume from `work_dir/interim` without repeating validation.
    """
    work_dir = work_dir or new_scratch_path(spark, "alignment")
    validated = ValidatedTables(spark, data_dir, f"{work_dir}/interim", settings)
    inputs = StoredInputs(
        validated.interim_dir,
        validated.raw.table("boundaries"),
        settings,
        validated.table,
    )
    return store_alignment(
        Study(inputs, ground_positions=True),
        f"{work_dir}/output",
        f"{work_dir}/reports",
    )


def run_alignment(
    spark: SparkSession,
    boundary_path: str,
    interim_dir: str,
    output_dir: str,
    report_dir: str,
    settings: Settings = DEFAULTS,
    city_id: str | None = None,
) -> DataFrame:
    """Run the second stage from the validated tables in `interim_dir`.

    `boundary_path` is a Parquet table of boundaries, a manifest listing GeoJSON files, or a single GeoJSON file. For a
    single file, features are assigned to `city_id` if given, or otherwise by their own `city_id` property.
    """
    stage_status.require_success(spark, interim_dir)
    typed_city_id = col("city_id").cast(
        read_stored(spark, interim_dir, "stations").schema["city_id"].dataType
    )
    boundary_rows = read_boundaries(
        spark, boundary_path, report_dir, city_id
    ).withColumn("city_id", typed_city_id)
    inputs = StoredInputs(interim_dir, boundary_rows, settings)
    return store_alignment(Study(inputs, ground_positions=True), output_dir, report_dir)


def store_alignment(study: Study, output_dir: str, report_dir: str) -> DataFrame:
    """Write the aligned rasters, station-month table and reports, and return the table as read back from storage."""
    saved_station_months, *_ = run_concurrently(
        study.spark,
        lambda: _store_station_months(study, output_dir),
        lambda: _store_satellite(study, output_dir),
        lambda: _store_grids(study, output_dir),
        lambda: _store_summary(
            study, partial(_store_population, study, output_dir), report_dir
        ),
        lambda: _report_unaligned_cities(study, report_dir),
    )
    return saved_station_months


def _store_station_months(study: Study, output_dir: str) -> DataFrame:
    return save(
        study.station_months_with_population.select(station_months.COLUMNS),
        f"{output_dir}/station_months",
    )


def _store_grids(study: Study, output_dir: str) -> DataFrame:
    return save(study.clipped_grids, f"{output_dir}/grids")


def _store_satellite(study: Study, output_dir: str) -> DataFrame:
    def store_cells() -> DataFrame:
        cells = study.satellite_tiles.cells().select(*LAYER_CELL_KEY, "pm25")
        return save(
            cells,
            f"{output_dir}/satellite",
            partition_by=["month"],
            options=COMPRESSION_OPTIONS,
        )

    def store_band_lookup() -> DataFrame:
        aligned_months = study.months.join(study.clipped_grids, "city_id", "left_semi")
        return save(
            cubes.build_band_lookup(aligned_months), f"{output_dir}/band_months"
        )

    return run_concurrently(study.spark, store_cells, store_band_lookup)[0]


def _store_population(study: Study, output_dir: str) -> DataFrame:
    return save(
        study.population_tiles.cells().select(*CELL_KEY, "people"),
        f"{output_dir}/population",
        options=COMPRESSION_OPTIONS,
    )


def _store_summary(
    study: Study, get_aligned_population: Callable[[], DataFrame], report_dir: str
) -> DataFrame:
    aligned_population, (population_samples, months, monthly_means) = run_concurrently(
        study.spark,
        get_aligned_population,
        lambda: study.together("population_samples", "months", "monthly_means"),
    )
    summary = station_months.summarise(
        study.crop_windows,
        months,
        study.inputs.population_cells,
        aligned_population,
        population_samples,
        monthly_means,
        study.settings.low_match_share,
    )
    return save(summary, f"{report_dir}/alignment_summary")


def _report_unaligned_cities(study: Study, report_dir: str) -> None:
    known_cities = study.inputs.boundaries.select("city_id").union(
        study.inputs.stations.select("city_id")
    )
    unaligned = grids.find_cities_without_grid(
        known_cities, study.vertices, study.clipped_grids
    )
    if count := save(unaligned, f"{report_dir}/unaligned_cities").count():
        log.warning(
            "%d cities have no usable boundary; see %s/unaligned_cities.",
            count,
            report_dir,
        )


def align_satellite(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write each city's satellite cube on its clipped grid, partitioned by month, with the grids and band lookup."""
    study = Study.from_tables(spark, data_dir, settings)
    target_dir = output_dir or new_scratch_path(spark, "output")
    cells, _ = run_concurrently(
        spark,
        lambda: _store_satellite(study, target_dir),
        lambda: _store_grids(study, target_dir),
    )
    return cells


def align_population(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write each city's population on its clipped grid, rescaled before clipping, along with the grids."""
    study = Study.from_tables(spark, data_dir, settings)
    target_dir = output_dir or new_scratch_path(spark, "output")
    cells, _ = run_concurrently(
        spark,
        lambda: _store_population(study, target_dir),
        lambda: _store_grids(study, target_dir),
    )
    return cells


def alignment_summary(
    spark: SparkSession,
    data_dir: str,
    report_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write a per-city summary: grid, population before and after clipping, station coverage and ground match rate."""
    study = Study.from_tables(spark, data_dir, settings)
    target_dir = report_dir or new_scratch_path(spark, "reports")
    return _store_summary(
        study, lambda: study.population_tiles.cells(inside_only=True), target_dir
    )


def sample_population_at_stations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sample the aligned population at each station's assigned cell and at the cell that contains the station."""
    tiles, stations = Study.from_tables(spark, data_dir, settings).together(
        "population_tiles", "stations"
    )
    containing_cells = sampling.with_cell_indices(stations, "floor")
    cells = checkpoint(
        tiles.cells_at(stations.unionByName(containing_cells)).select(
            *CELL_KEY, "people"
        )
    )
    cell_population = sampling.sample(
        containing_cells, cells, "people", "population_in_cell"
    ).select("row_id", "population_in_cell")
    return (
        sampling.sample(stations, cells, "people", "population_at_station")
        .join(cell_population, "row_id")
        .select(
            "row_id",
            "station_id",
            *CELL_KEY,
            "population_at_station",
            "population_in_cell",
        )
    )


def find_unsampled_stations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the stations in aligned cities that have no population value, with a `reason` for troubleshooting."""
    study = Study.from_tables(spark, data_dir, settings)
    tiles, stations = study.together("resident_tiles", "stations")
    swapped_coords = stations.selectExpr(
        "row_id", "city_id", "longitude AS latitude", "latitude AS longitude"
    )
    swapped_cells = sampling.with_cell_indices(
        sampling.place(swapped_coords, study.clipped_grids)
    )
    reason = """CASE WHEN row_idx IS NULL THEN if(fits_swapped, 'coordinates swapped', 'off the grid')
                     WHEN NOT inside THEN 'outside the boundary'
                     WHEN people_scale IS NULL THEN 'no population raster'
                     ELSE 'no valid population cell' END"""
    return (
        stations.join(
            tiles.cells_at(stations).select(
                *CELL_KEY, "inside", "people_scale", "people"
            ),
            CELL_KEY,
            "left",
        )
        .filter("people IS NULL")
        .join(
            swapped_cells.selectExpr("row_id", "row_idx IS NOT NULL AS fits_swapped"),
            "row_id",
        )
        .selectExpr(
            "row_id",
            "station_id",
            "city_id",
            "latitude",
            "longitude",
            f"{reason} AS reason",
        )
    )


def sample_satellite_at_stations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sample the aligned satellite value at each station for every month available for its city."""
    return Study.from_tables(spark, data_dir, settings).satellite_samples.select(
        SAMPLE_COLUMNS
    )


def sample_satellite_at_readings(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the city and satellite value for each usable reading, located by coordinates to support mobile sensors.

    The spatial lookup runs once per distinct position and month, and its results are joined back to the readings.
    """
    with temporary_snapshots(spark):
        sampled = _sample_at_readings(open_inputs(spark, data_dir, settings))
        return save(
            sampled,
            f"{output_dir or new_scratch_path(spark, 'output')}/satellite_at_readings",
        )


def _sample_at_readings(inputs: RawInputs) -> DataFrame:
    spark, study = inputs.spark, Study(inputs)
    join_key = ["latitude", "longitude", "month"]
    with_month = inputs.usable_readings.withColumn("month", utc_month("date"))
    with_month = with_month.select("row_id", "location_id", "value", *join_key)
    readings, tiles = run_concurrently(
        spark,
        lambda: snapshot(with_month, "usable-readings"),
        lambda: study.satellite_tiles,
    )

    key_counts = snapshot(readings.groupBy(join_key).count(), "positions")
    positions = sampling.find_containing_city(
        key_counts.select(join_key), study.envelopes
    )
    position_cells = checkpoint(
        sampling.with_cell_indices(
            sampling.place(positions, study.clipped_grids, "left")
        )
    )
    samples = sampling.sample(
        position_cells, tiles.cells_at(position_cells), "pm25", "satellite_pm25"
    )
    satellite_lookup = snapshot(
        samples.select(*join_key, "city_id", "satellite_pm25"), "position-values"
    )
    return salting.join_group_results(
        readings, key_counts, satellite_lookup, join_key, "row_id"
    ).select("row_id", "location_id", "month", "value", "city_id", "satellite_pm25")


def station_months_by_proximity(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    radius_m: float = proximity.MATCH_RADIUS_M,
) -> DataFrame:
    """Build the station-month table, falling back to the nearest unregistered location if an id has no ground value."""
    study = Study(open_inputs(spark, data_dir, settings), ground_positions=True)
    samples, monthly_means = study.together("satellite_samples", "monthly_means")
    matched = proximity.join_ground_by_proximity(
        samples, study.inputs.stations, monthly_means, radius_m, settings.valid_box
    )
    return matched.select(
        *SAMPLE_COLUMNS, "matched_by", "location_id", "ground_pm25", "reliable"
    )
