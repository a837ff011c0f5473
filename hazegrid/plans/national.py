"""Jobs that build a national satellite cube and population raster, and read per-city windows from them.

A national raster is a directory with two tables and no city key. `cells` has `row_idx`, `col_idx` and either `people`,
or `month` and `pm25`; a cell without a row is nodata. `grid` has the georeference: one row, or one per `month`. If the
cells are Z-ordered, as these jobs write them, a city's window can be read without a full scan.

If no output directory is given, jobs write to a new directory under `spark.checkpoint.dir`.
"""

from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import collect_list, from_json, inline, lit, struct, to_json

from hazegrid.functions import zorder
from hazegrid.functions.formulas import sum_or_zero
from hazegrid.operators import cubes, mosaic, population, rasters
from hazegrid.operators.rasters import Raster
from hazegrid.operators.sampling import LAYER_CELL_KEY
from hazegrid.plans.inputs import RawInputs, StoredInputs
from hazegrid.plans.study import Study
from hazegrid.session import once, run_concurrently
from hazegrid.settings import DEFAULTS, Settings
from hazegrid.sorted_store import KeyPrefixSet, SortedTable
from hazegrid.sources.manifest import read_boundaries
from hazegrid.storage import (
    new_scratch_path,
    require_path,
    save,
    snapshot,
    temporary_snapshots,
)

_VALUE_COLUMNS = {"satellite": "pm25", "population": "people"}


def _mask_invalid_cells(cells: DataFrame, settings: Settings) -> DataFrame:
    value_column, valid_range = (
        ("pm25", settings.pm25_range)
        if "pm25" in cells.columns
        else ("people", settings.population_range)
    )
    return rasters.validate(cells, value_column, valid_range).select(cells.columns)


class _NationalInputs(StoredInputs):
    """City boundaries and the two national rasters shared by all cities. Provides no stations or readings."""

    def __init__(
        self,
        boundary_rows: DataFrame,
        satellite_dir: str,
        population_dir: str,
        settings: Settings,
    ) -> None:
        self.folders = {"satellite": satellite_dir, "population": population_dir}
        super().__init__("", boundary_rows, settings, self._read_part)

    def _read_part(self, name: str) -> DataFrame:
        raster, table = name.split("_")
        return self.spark.read.parquet(
            require_path(
                self.spark, f"{self.folders[raster]}/{table}", f"the {raster} raster"
            )
        )

    def _for_every_city(self, grid: DataFrame) -> DataFrame:
        """Replicate the grid headers for every city. At one row per layer, they are small enough to inline in the plan."""
        headers_json = grid.agg(to_json(collect_list(struct("*")))).first()[0]
        headers = inline(
            from_json(lit(headers_json), f"ARRAY<{grid.schema.simpleString()}>")
        )
        return snapshot(
            self.boundary_rows.select("city_id").distinct().select("city_id", headers),
            "shared-grids",
        )

    def _raster(self, name: str, value_column: str, layer_key: list[str]) -> Raster:
        def pack_cells(cells: DataFrame) -> DataFrame:
            return rasters.pack_segments(
                _mask_invalid_cells(cells, self.settings), value_column, layer_key[1:]
            )

        return Raster.stored(
            self._for_every_city(self.table(f"{name}_grid")),
            f"{self.folders[name]}/cells",
            pack_cells,
        )

    @once
    def national_population(self) -> float:
        """The population total recorded when the raster was written, falling back to the sum of its valid cells."""
        grid = self.table("population_grid")
        if "total" in grid.columns:
            return grid.first().total
        return (
            _mask_invalid_cells(self.table("population_cells"), self.settings)
            .agg(sum_or_zero("people"))
            .first()[0]
        )


def _store_raster(cells: DataFrame, grid: DataFrame, folder: str) -> None:
    observation = Observation()
    observe_args = (
        (observation, sum_or_zero("people").alias("total"))
        if "people" in cells.columns
        else ()
    )
    rasters.store_by_place(cells, f"{folder}/cells", city=None, observed=observe_args)
    save(
        (
            grid.withColumn("total", lit(observation.get["total"]))
            if observe_args
            else grid
        ),
        f"{folder}/grid",
    )


def store_national_raster(
    spark: SparkSession, source_dir: str, raster_dir: str, settings: Settings = DEFAULTS
) -> None:
    """Write a masked, Z-ordered copy of a national raster to `raster_dir`. The source cells need not be sorted."""
    cells, grid = (
        spark.read.parquet(require_path(spark, f"{source_dir}/{table}", "a raster"))
        for table in ("cells", "grid")
    )
    _store_raster(_mask_invalid_cells(cells.drop("place"), settings), grid, raster_dir)


def merge_national_rasters(
    spark: SparkSession,
    data_dir: str,
    raster_dir: str,
    settings: Settings = DEFAULTS,
    satellite_cells_per_degree: int = 50,
    population_cells_per_degree: int = 1200,
) -> None:
    """Mosaic all city rasters into `raster_dir/satellite` and `raster_dir/population`.

    Each national cell is the unweighted mean of the valid source cells whose centres fall in it. Rasters in a CRS
    other than WGS84 or its UTM zones are skipped. A month with no valid cells still gets a layer in the cube.
    """
    inputs = RawInputs(spark, data_dir, settings)
    satellite_cells = mosaic.average_by_cell(
        inputs.satellite_cells, "pm25", satellite_cells_per_degree, ["month"]
    )
    population_cells = mosaic.average_by_cell(
        mosaic.compute_cell_centres(inputs.population, "people"),
        "people",
        population_cells_per_degree,
    )
    months = inputs.satellite_cells.select("month").distinct()
    satellite_grid = months.selectExpr(
        "month", *mosaic.global_grid_exprs(satellite_cells_per_degree)
    )
    population_grid = spark.range(0, 1, 1, 1).selectExpr(
        *mosaic.global_grid_exprs(population_cells_per_degree)
    )
    run_concurrently(
        spark,
        partial(
            _store_raster, satellite_cells, satellite_grid, f"{raster_dir}/satellite"
        ),
        partial(
            _store_raster, population_cells, population_grid, f"{raster_dir}/population"
        ),
    )


def _read_window_cells(study: Study, layer: str) -> tuple[DataFrame, dict]:
    """Return the cells of one national raster within each city's window, along with scan metrics."""
    grids, raster = study.together("common_grids", f"inputs.{layer}")
    path = f"{study.inputs.folders[layer]}/cells"
    if not SortedTable.exists(study.spark, path):
        raise ValueError(f"{path} is not stored by place; see store_national_raster.")
    windows = population.footprint_windows(grids, raster).filter(
        "row_start < row_stop AND col_start < col_stop"
    )
    windows = windows.select(
        *raster.layer_key, "row_start", "row_stop", "col_start", "col_stop"
    )
    index_ranges = ("row_start", "row_stop - 1"), ("col_start", "col_stop - 1")
    blocks = snapshot(
        zorder.explode_zorder_keys(windows, *index_ranges), "window-blocks"
    )
    table = SortedTable.open(study.spark, path)
    pruned_scan, table_size = run_concurrently(
        study.spark, lambda: table.within(KeyPrefixSet.of(blocks)), table.size
    )
    cells = (
        pruned_scan.rows.join(blocks, ["place", *raster.layer_key[1:]])
        .filter(
            "row_idx >= row_start AND row_idx < row_stop AND col_idx >= col_start AND col_idx < col_stop"
        )
        .selectExpr(
            "city_id",
            f"'{layer}' AS layer",
            "month" if raster.monthly else "date(NULL) AS month",
            "row_idx",
            "col_idx",
            f"{_VALUE_COLUMNS[layer]} AS value",
        )
    )
    scan_metrics = {
        "layer": layer,
        "files_read": pruned_scan.n_files,
        "files_stored": table_size.n_files,
        "rows_read": pruned_scan.n_rows,
        "rows_stored": table_size.n_rows,
        "bytes_read": pruned_scan.n_bytes,
        "bytes_stored": table_size.n_bytes,
    }
    return cells.filter("value IS NOT NULL"), scan_metrics


def cut_city_windows(
    spark: SparkSession,
    boundary_path: str,
    raster_dir: str,
    output_dir: str,
    report_dir: str,
    settings: Settings = DEFAULTS,
    city_id: str | None = None,
) -> DataFrame:
    """Write the national cells within the grid extent of one or more cities, without resampling or clipping.

    `raster_dir` holds the Z-ordered `satellite` and `population` rasters. Only the files and pages that overlap the
    windows are read; `report_dir/raster_reads` compares the amount read with the total size. A cell in overlapping
    windows appears once per city. See `run_alignment` for `boundary_path` and `city_id`.
    """
    layer_dirs = (f"{raster_dir}/{layer}" for layer in _VALUE_COLUMNS)
    with temporary_snapshots(spark):
        study = Study(
            _NationalInputs(
                read_boundaries(spark, boundary_path, report_dir, city_id),
                *layer_dirs,
                settings,
            )
        )
        cells, scan_metrics = zip(
            *run_concurrently(
                spark,
                *(
                    partial(_read_window_cells, study, layer)
                    for layer in _VALUE_COLUMNS
                ),
            )
        )
        save(
            spark.createDataFrame(pa.Table.from_pylist(list(scan_metrics))).coalesce(1),
            f"{report_dir}/raster_reads",
        )
        return save(reduce(DataFrame.union, cells), f"{output_dir}/city_windows")


def extract_city_windows(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the two Z-ordered national rasters under `work_dir`, then extract each city's source cells from them."""
    work_dir = work_dir or new_scratch_path(spark, "national")
    merge_national_rasters(spark, data_dir, f"{work_dir}/rasters", settings)
    subdirs = (f"{work_dir}/{name}" for name in ("rasters", "output", "reports"))
    return cut_city_windows(spark, f"{data_dir}/boundaries.parquet", *subdirs, settings)


def align_shared_rasters(
    spark: SparkSession,
    boundary_path: str,
    satellite_dir: str,
    population_dir: str,
    output_dir: str,
    report_dir: str,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write `pm25` and `people` for every cell inside every city, in every month of the national cube.

    Raster reads are limited to the city windows. Population is rescaled to the total within the city's own grid
    extent, never to the national total; `report_dir/population_totals` reports both. The clipped grids and the band
    lookup are written as well.
    """
    inputs = _NationalInputs(
        read_boundaries(spark, boundary_path, report_dir),
        satellite_dir,
        population_dir,
        settings,
    )
    study = Study(inputs)

    def write_cells() -> DataFrame:
        cells = study.exposure_tiles.cells(inside_only=True).select(
            *LAYER_CELL_KEY, "pm25", "people"
        )
        return save(cells, f"{output_dir}/cells", partition_by=["month"])

    def write_grids() -> None:
        saved_grids = save(study.clipped_grids, f"{output_dir}/grids")
        save(
            cubes.build_band_lookup(
                study.months.join(saved_grids, "city_id", "left_semi")
            ),
            f"{output_dir}/band_months",
        )

    def write_population_totals() -> None:
        national_total = lit(inputs.national_population)
        city_totals = (
            study.population_tiles.cells()
            .groupBy("city_id")
            .agg(sum_or_zero("people").alias("population_after"))
        )
        save(
            city_totals.withColumn("national_population", national_total),
            f"{report_dir}/population_totals",
        )

    return run_concurrently(spark, write_cells, write_grids, write_population_totals)[0]


def align_national_rasters(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Mosaic the city rasters into two national rasters under `work_dir`, then align every city using only those."""
    work_dir = work_dir or new_scratch_path(spark, "national")
    merge_national_rasters(spark, data_dir, f"{work_dir}/rasters", settings)
    subdirs = (
        f"{work_dir}/{name}"
        for name in ("rasters/satellite", "rasters/population", "output", "reports")
    )
    return align_shared_rasters(
        spark, f"{data_dir}/boundaries.parquet", *subdirs, settings
    )
