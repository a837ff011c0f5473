"""Queries on the source rasters in `data_dir`: georeferences, missing data, and resampling onto other grids.

Jobs on the common grids read only each city's window from `settings.raster_store`. Rasters missing from the store are
written to it first, so the cost of later runs depends only on their cities, for any boundaries and resolution.
"""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from hazegrid.operators import cubes, gap_filling, grids, population, rasters
from hazegrid.operators.rasters import GEOREFERENCE_COLUMNS
from hazegrid.operators.sampling import CELL_KEY, LAYER_CELL_KEY
from hazegrid.operators.tiles import Tiles
from hazegrid.plans.inputs import RasterStoreInputs, RawInputs
from hazegrid.plans.study import Study
from hazegrid.session import run_concurrently
from hazegrid.settings import DEFAULTS, Settings
from hazegrid.storage import checkpoint, new_scratch_path, save, temporary_snapshots


def _cube_georeferences(inputs: RawInputs) -> DataFrame:
    return cubes.infer_georeferences(
        cubes.build_axis_indices(inputs.satellite_cells)
    ).withColumn("layer", lit("satellite"))


def _georeferences(inputs: RawInputs) -> DataFrame:
    return inputs.raster_headers.select(
        "city_id", "layer", *GEOREFERENCE_COLUMNS
    ).unionByName(_cube_georeferences(inputs))


def raster_georeferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source raster's grid and extent. For satellite cubes, these are inferred from cell coordinates."""
    return rasters.with_extent(_georeferences(RawInputs(spark, data_dir)))


def default_target_grids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a metric grid for each source raster, with the same extent and approximately its native resolution."""
    inputs = RawInputs(spark, data_dir)
    return grids.build_native_grids(_georeferences(inputs), Study(inputs).common_grids)


def band_month_lookup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Map each city's satellite months to band numbers, and write the lookup as one tab-separated file per city."""
    lookup = checkpoint(
        cubes.build_band_lookup(RawInputs(spark, data_dir).table("satellite_cells"))
    )
    path = f"{output_dir or new_scratch_path(spark, 'output')}/band_months_by_city"
    # The table is small, but each city opens its own file, so repartition explicitly to parallelise the write.
    partitioned = lookup.repartition(spark.sparkContext.defaultParallelism, "city_id")
    partitioned.sortWithinPartitions("city_id", "band").write.partitionBy(
        "city_id"
    ).csv(path, mode="overwrite", sep="\t")
    return lookup


def missing_satellite_months(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find months missing from each city's satellite series, which its station-month table would silently omit."""
    inputs = RawInputs(spark, data_dir, settings)
    return cubes.find_missing_months(inputs.satellite_cells, inputs.table("boundaries"))


def fill_satellite_gaps(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the satellite cubes with cloud gaps filled from their edges inward."""
    inputs = RawInputs(spark, data_dir, settings)
    cells = cubes.with_indices(inputs.satellite_cells, inputs.cube_axes).select(
        *LAYER_CELL_KEY, "lat", "lon", "pm25"
    )
    with temporary_snapshots(spark):
        filled = gap_filling.fill_gaps(cells).drop("row_idx", "col_idx")
        return save(
            filled,
            f"{output_dir or new_scratch_path(spark, 'output')}/filled_satellite",
        )


def store_city_rasters(
    spark: SparkSession, data_dir: str, raster_dir: str, settings: Settings = DEFAULTS
) -> None:
    """Validate the satellite, population and land-use rasters and store them by location, overwriting existing data."""
    inputs = RasterStoreInputs(
        spark, data_dir, replace(settings, raster_store=raster_dir)
    )
    run_concurrently(spark, *(partial(inputs.store, name) for name in inputs.RASTERS))


def resample_satellite_bilinear(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Resample each monthly satellite layer onto its city's full common grid using bilinear interpolation."""
    study = Study(RasterStoreInputs(spark, data_dir, settings))
    tiles, satellite = study.together("common_tiles", "inputs.satellite")
    return tiles.resample(satellite, "pm25").select(*LAYER_CELL_KEY, "pm25")


def reproject_satellite_native(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reproject full satellite cubes to metric coordinates at native resolution, for when no target grid is given."""
    study = Study(RawInputs(spark, data_dir, settings))
    common_grids, satellite = study.together("common_grids", "inputs.satellite")
    source_grids = cubes.infer_georeferences(study.inputs.cube_axes).withColumn(
        "layer", lit("satellite")
    )
    tiles = Tiles.over(checkpoint(grids.build_native_grids(source_grids, common_grids)))
    return tiles.resample(satellite, "pm25").select(*LAYER_CELL_KEY, "pm25")


def resample_land_use_nearest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Resample land use onto each city's full common grid, using nearest neighbour as the codes are categorical."""
    study = Study(RasterStoreInputs(spark, data_dir, settings))
    tiles, land_use = study.together("common_tiles", "inputs.land_use")
    return tiles.resample(land_use, "land_class", "nearest").select(
        *CELL_KEY, col("land_class").cast("int")
    )


def footprint_population(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sum the source population within each common grid's footprint. Resampling must preserve this total."""
    study = Study(RasterStoreInputs(spark, data_dir, settings))
    return population.compute_footprint_totals(
        study.footprint_windows, study.inputs.population, study.common_tiles.tasks
    )


def resample_population_preserving_total(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Resample population counts onto each full common grid, rescaled to preserve the footprint total."""
    study = Study(RasterStoreInputs(spark, data_dir, settings))
    city_params = study.population_scale.join(
        study.crop_windows.select("city_id", "row_start", "col_start"), "city_id"
    )
    cells = (
        study.padded_tiles.annotate(city_params).read(study.population_patches).cells()
    )
    return cells.selectExpr(
        "city_id",
        "row_idx + row_start AS row_idx",
        "col_idx + col_start AS col_idx",
        "people",
    )
