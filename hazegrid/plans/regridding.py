"""Regridding jobs: area-weighted regridding, downsampling, and handling of rotated or incomplete rasters.

Output paths default to a new directory under `spark.checkpoint.dir`. Rasters are read as described in `resampling`.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from hazegrid.functions.formulas import sum_or_zero
from hazegrid.operators import (
    cubes,
    downsampling,
    lattice,
    overlaps,
    population,
    rasters,
)
from hazegrid.operators.rasters import Raster
from hazegrid.operators.salting import join_replicated_lookup
from hazegrid.operators.sampling import LAYER_CELL_KEY
from hazegrid.plans.inputs import RasterStoreInputs, RawInputs, StoredInputs
from hazegrid.plans.study import Study
from hazegrid.session import run_concurrently
from hazegrid.settings import DEFAULTS, Settings
from hazegrid.sources.manifest import read_boundaries
from hazegrid.storage import (
    checkpoint,
    new_scratch_path,
    require_path,
    save,
    snapshot,
    temporary_snapshots,
)

KILOMETRE_GRID = Settings(resolution_m=1000.0)


def regrid_population_by_area(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    report_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Distribute each source cell's population across grid cells by overlap area, and write the cells and grids.

    Counts move at most one source cell and are not rescaled. `report_dir/population_totals` compares each city's total
    with the footprint total that interpolation is rescaled to, and reports the latter's excess as `overstates_pct`.
    """
    study = Study(RasterStoreInputs(spark, data_dir, settings))
    output_dir, report_dir = output_dir or new_scratch_path(
        spark, "output"
    ), report_dir or new_scratch_path(spark, "reports")
    tiles, source = study.together("common_tiles", "inputs.population")
    cells, footprints, _ = run_concurrently(
        spark,
        lambda: save(
            overlaps.regrid(tiles, source, "people"), f"{output_dir}/population"
        ),
        lambda: checkpoint(
            population.compute_footprint_totals(
                study.footprint_windows, source, tiles.tasks
            )
        ),
        lambda: save(study.common_grids, f"{output_dir}/grids"),
    )
    totals = (
        cells.groupBy("city_id")
        .agg(sum_or_zero("people").alias("regridded_total"))
        .join(footprints, "city_id")
    )
    excess_sql = (
        "100 * (try_divide(footprint_total, regridded_total) - 1) AS overstates_pct"
    )
    save(
        totals.selectExpr("city_id", "regridded_total", "footprint_total", excess_sql),
        f"{report_dir}/population_totals",
    )
    return cells


def population_overlap_weights(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return overlap weights from population cells to grid cells. Join them to regrid other counts on those rasters."""
    study = Study(RasterStoreInputs(spark, data_dir, settings))
    return overlaps.compute_overlap_weights(
        *study.together("common_tiles", "inputs.population")
    )


def _downsample_satellite(study: Study) -> DataFrame:
    target_grids, raster = study.together("common_grids", "inputs.satellite")
    windows, n_tasks = downsampling.kernel_windows(target_grids, raster)
    return downsampling.convolve(windows, raster, "value", n_tasks).withColumn(
        "layer", lit("satellite")
    )


def _downsample_population(study: Study) -> DataFrame:
    target_grids, raster = study.together("common_grids", "inputs.population")
    build_windows = partial(downsampling.kernel_windows, target_grids, raster)
    (windows, n_tasks), footprints = run_concurrently(
        study.spark, build_windows, lambda: study.footprint_windows
    )
    source = raster.cut_out(windows, footprints)
    means = snapshot(
        downsampling.convolve(windows, source, "people", n_tasks), "coarse-population"
    )
    totals = population.compute_footprint_totals(
        footprints, source, n_tasks
    ), population.compute_resampled_totals(means)
    with_scale = join_replicated_lookup(
        means,
        population.compute_scale_factors(*totals),
        ["city_id"],
        "row_idx, col_idx",
    )
    return with_scale.selectExpr(
        "*",
        "people * people_scale AS value",
        "'population' AS layer",
        "date(NULL) AS month",
    )


def downsample_rasters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = KILOMETRE_GRID,
) -> DataFrame:
    """Downsample the satellite and population rasters to coarse city grids, using a kernel covering every source cell.

    Population is rescaled to the source total within the grid's footprint. Writes both the cells and the grids.
    """
    study = Study(RasterStoreInputs(spark, data_dir, settings))
    target_dir = output_dir or new_scratch_path(spark, "output")
    columns = ["city_id", "layer", "month", "row_idx", "col_idx", "value"]
    with temporary_snapshots(spark):
        pm25, people = run_concurrently(
            spark,
            partial(_downsample_satellite, study),
            partial(_downsample_population, study),
        )
        save(study.common_grids, f"{target_dir}/grids")
        return save(
            pm25.select(columns).union(people.select(columns)), f"{target_dir}/cells"
        )


def restore_cube_grids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    report_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Restore the regular grid of satellite cubes with entire rows or columns missing; see `store_restored_cubes`."""
    cells = RawInputs(spark, data_dir).table("satellite_cells")
    target_dirs = output_dir or new_scratch_path(
        spark, "output"
    ), report_dir or new_scratch_path(spark, "reports")
    return store_restored_cubes(cells, *target_dirs, settings)


def store_restored_cubes(
    cells: DataFrame, output_dir: str, report_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reindex each cube to its full lattice and write it, flagging cells that are missing from the input as absent.

    `output_dir/satellite_cells.parquet` is a drop-in replacement for the input table in every other job.
    `output_dir/grids` holds the georeferences. `report_dir` holds the `absent_lines` and `cubes_without_grid` reports.
    """
    validated = rasters.validate(
        cells.filter("abs(lat) <= 90 AND abs(lon) <= 360"), "pm25", settings.pm25_range
    )
    with temporary_snapshots(cells.sparkSession):
        axes = snapshot(cubes.build_axis_indices(validated), "cube-axes")
        fitted_axes = snapshot(lattice.fit_axes(axes), "fitted-axes")
        georeferences = checkpoint(lattice.infer_georeferences(fitted_axes))
        lattices = georeferences.filter("reason IS NULL").drop("reason")
        layers = cubes.months(axes).join(lattices, "city_id")
        tables = {
            f"{output_dir}/satellite_cells.parquet": lattice.reindex_to_lattice(
                validated, fitted_axes, layers
            ),
            f"{output_dir}/grids": lattices,
            f"{report_dir}/absent_lines": lattice.find_missing_lines(
                fitted_axes, lattices
            ),
            f"{report_dir}/cubes_without_grid": georeferences.filter(
                "reason IS NOT NULL"
            ).select("city_id", "reason"),
        }
        return run_concurrently(
            cells.sparkSession,
            *(partial(save, table, path) for path, table in tables.items()),
        )[0]


class _AffineInputs(StoredInputs):
    """Boundaries and raw rasters georeferenced by six-parameter affine transforms. Has no stations or readings."""

    def __init__(
        self, boundary_rows: DataFrame, tables: dict[str, DataFrame], settings: Settings
    ) -> None:
        super().__init__("", boundary_rows, settings, tables.get)

    def _raster(self, name: str, column: str, layer_key: list[str]) -> Raster:
        valid_range = (
            self.settings.pm25_range
            if column == "pm25"
            else self.settings.population_range
        )
        cells = rasters.validate(self.table(f"{name}_cells"), column, valid_range)
        grids = rasters.parse_affine_headers(
            self.table("grids").filter(col("layer") == name)
        )
        if "month" in layer_key:
            grids = cells.select(layer_key).distinct().join(grids, "city_id", "left")
        return Raster(
            checkpoint(grids), rasters.pack_segments(cells, column, layer_key)
        )


def align_affine_rasters(
    spark: SparkSession,
    boundary_path: str,
    source_dir: str,
    output_dir: str,
    report_dir: str,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Align rasters with arbitrary affine transforms. See `store_affine_alignment` for the tables in `source_dir`."""
    names = "grids", "satellite_cells", "population_cells"
    tables = (
        spark.read.parquet(
            require_path(spark, f"{source_dir}/{name}", f"the table {name}")
        )
        for name in names
    )
    return store_affine_alignment(
        read_boundaries(spark, boundary_path, report_dir), *tables, output_dir, settings
    )


def store_affine_alignment(
    boundary_rows: DataFrame,
    grids: DataFrame,
    satellite_cells: DataFrame,
    population_cells: DataFrame,
    output_dir: str,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write `pm25` and rescaled `people` per month for every cell inside each city's boundary, along with the grids.

    `grids` has one row per `city_id` and `layer` ('satellite' or 'population') with `crs`, `width`, `height`, `nodata`
    and six affine coefficients: x = `a` col + `b` row + `c` and y = `d` col + `e` row + `f`, with cell centres at
    index + 0.5. The cell tables have `city_id`, `row_idx`, `col_idx` and either `people`, or `month` and `pm25`.
    A raster with a missing or non-invertible transform yields nulls.
    """
    tables = {
        "grids": grids,
        "satellite_cells": satellite_cells,
        "population_cells": population_cells,
    }
    study = Study(_AffineInputs(boundary_rows, tables, settings))
    cells = study.exposure_tiles.cells(inside_only=True).select(
        *LAYER_CELL_KEY, "pm25", "people"
    )
    save(study.clipped_grids, f"{output_dir}/grids")
    return save(cells, f"{output_dir}/cells", partition_by=["month"])
