"""Queries on the city boundaries in `data_dir` and the grids derived from them."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from hazegrid.operators import boundaries, grids, masks, outlines, wards
from hazegrid.plans.inputs import RawInputs
from hazegrid.plans.study import Study
from hazegrid.session import run_concurrently
from hazegrid.settings import DEFAULTS, Settings
from hazegrid.storage import (
    checkpoint,
    new_scratch_path,
    save,
    snapshot,
    temporary_snapshots,
)

log = logging.getLogger(__name__)


def reproject_boundaries(
    spark: SparkSession, data_dir: str, report_dir: str | None = None
) -> DataFrame:
    """Return each valid vertex in lon/lat and in its city's UTM zone. Report rejected features with the reason."""
    study = Study.from_tables(spark, data_dir)
    report_path = (
        f"{report_dir or new_scratch_path(spark, 'reports')}/rejected_features"
    )
    run_concurrently(
        spark,
        lambda: study.vertices,
        lambda: save(
            boundaries.get_rejected_features(study.inputs.boundaries), report_path
        ),
    )
    zones_df = checkpoint(study.envelopes.select("city_id", "epsg"))
    return boundaries.project_vertices(study.vertices, zones_df).select(
        "feature_id",
        "polygon_idx",
        "ring_idx",
        "vertex_idx",
        "city_id",
        "lon",
        "lat",
        "epsg",
        "x",
        "y",
    )


def dissolve_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dissolve each city's wards into a single GeoJSON geometry and return it with its bounding box."""
    return boundaries.dissolve(checkpoint(RawInputs(spark, data_dir).boundaries))


def trace_city_outlines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    report_dir: str | None = None,
) -> DataFrame:
    """Write each city's outline, with internal borders and overlaps removed, as ordered rings for mapping and clipping.

    Cities without an outline are listed in `report_dir/cities_without_outline`, with the reason.
    """
    output_dir = output_dir or new_scratch_path(spark, "output")
    report_dir = report_dir or new_scratch_path(spark, "reports")
    with temporary_snapshots(spark):
        features_df = snapshot(RawInputs(spark, data_dir).boundaries, "features")
        rings_df = save(
            outlines.trace_outlines(boundaries.get_valid_features(features_df)),
            f"{output_dir}/outlines",
        )
        reason = expr(
            "if(bool_or(rejection IS NULL), 'its wards enclose no area', 'no usable boundary') AS reason"
        )
        missing_outlines_df = (
            features_df.groupBy("city_id")
            .agg(reason)
            .join(rings_df.select("city_id").distinct(), "city_id", "left_anti")
        )
        save(missing_outlines_df, f"{report_dir}/cities_without_outline")
    return rings_df


def assign_readings_to_wards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spatially join PM2.5 readings to wards, using each reading's own coordinates to support mobile sensors."""
    inputs = RawInputs(spark, data_dir)
    joined_df = wards.with_ward(
        inputs.parsed_readings, boundaries.get_valid_features(inputs.boundaries)
    )
    return joined_df.select(
        "row_id", "location_id", "n_features", "feature_id", "city_id", "ward_name"
    )


def common_grids(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each city's UTM zone and the grid shared by all its layers, at `settings.resolution_m`."""
    return Study.from_tables(spark, data_dir, settings).common_grids.drop("cell_size")


def common_grid_cells(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each common grid cell with its centre in metres and degrees, for mapping and covariate lookups."""
    cells_df = grids.explode_grid_cells(
        Study.from_tables(spark, data_dir, settings).common_grids
    )
    return cells_df.select("city_id", "row_idx", "col_idx", "x", "y", "lon", "lat")


def clipped_grids(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    report_dir: str | None = None,
) -> DataFrame:
    """Crop each common grid to the window around its city boundary.

    Boundaries that do not overlap their grid are listed in `report_dir/missed_grids`; the count is logged as an error.
    """
    study = Study.from_tables(spark, data_dir, settings)
    non_overlapping_df = study.crop_windows.filter(
        "clipped_width = 0 OR clipped_height = 0"
    ).select(grids.GRID_COLUMNS)
    report_path = f"{report_dir or new_scratch_path(spark, 'reports')}/missed_grids"
    if count := save(non_overlapping_df, report_path).count():
        log.error(
            "The boundaries of %d cities miss their grids; see %s.", count, report_path
        )
    return study.clipped_grids.drop("cell_size")


def city_mask(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the clipped grid cells inside each city, with the number of wards containing each cell."""
    study = Study.from_tables(spark, data_dir, settings)
    return masks.explode_mask_cells(study.mask_words, study.clipped_tiles.tasks)
