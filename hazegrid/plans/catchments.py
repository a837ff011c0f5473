"""Compute the population of any rectangle of a raster from a stored summed-area table.

The store directory contains `running_totals` (one row per cell, in Z-order) and `grids`. If no directory is given,
jobs write to a new one under `spark.checkpoint.dir`.
"""

from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from hazegrid.operators import grids, population, rasters, summed_area
from hazegrid.operators.sampling import CELL_KEY
from hazegrid.operators.tiling import EXTENT_COLUMNS
from hazegrid.plans.inputs import RawInputs
from hazegrid.plans.study import Study
from hazegrid.session import run_concurrently
from hazegrid.settings import DEFAULTS, Settings
from hazegrid.sorted_store import SortedTable
from hazegrid.sources.manifest import read_table_at
from hazegrid.storage import checkpoint, new_scratch_path, save

_CATCHMENT_RADII_CELLS = (
    5,
    20,
    50,
)  # in source cells: neighbourhood, district and town scale at the usual 90 m
_RESOLUTIONS_M = (50.0, 100.0, 250.0, 500.0, 1000.0)


def store_running_totals(
    spark: SparkSession, data_dir: str, store_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the summed-area table of valid population counts, along with the grids."""
    inputs = RawInputs(spark, data_dir, settings)
    save(inputs.grids_of("population"), f"{store_dir}/grids")
    totals = summed_area.build_summed_area_table(inputs.population_cells, "people")
    return rasters.store_by_place(totals, f"{store_dir}/running_totals").rows


def _sum_window_population(windows: DataFrame, store_dir: str) -> DataFrame:
    spark = windows.sparkSession
    path = f"{store_dir}/running_totals"
    if not SortedTable.exists(spark, path):
        raise FileNotFoundError(
            f"{path} is absent or incomplete; run store_running_totals first."
        )
    source_grids = spark.read.parquet(f"{store_dir}/grids")
    return summed_area.with_window_totals(
        windows, SortedTable.open(spark, path), source_grids, "people"
    )


def window_population(
    spark: SparkSession, store_dir: str, windows_path: str
) -> DataFrame:
    """Add `people` to a Parquet or CSV table of rectangles, using four lookups per rectangle regardless of its size.

    A rectangle is `city_id`, `row_from`, `row_to`, `col_from` and `col_to` in the source raster, bounds inclusive.
    """
    windows = read_table_at(spark, windows_path, "the table of windows")
    return _sum_window_population(
        windows.withColumns(
            {name: windows[name].cast("int") for name in EXTENT_COLUMNS}
        ),
        store_dir,
    )


def catchment_population(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the summed-area table and compute the population within 5, 20 and 50 cells of every population cell."""
    totals = store_running_totals(
        spark,
        data_dir,
        store_dir or new_scratch_path(spark, "running-totals"),
        settings,
    )
    return summed_area.with_neighbourhood_totals(
        totals, _CATCHMENT_RADII_CELLS
    ).selectExpr(
        *CELL_KEY,
        "double(running_total) AS cumulative_people",
        *(
            f"double(within_{radius}) AS people_within_{radius}"
            for radius in _CATCHMENT_RADII_CELLS
        ),
    )


def footprints_by_resolution(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute the total that each city's population would be rescaled to, at resolutions from 50 m to 1 km.

    A coarser grid has a wider margin, so it covers more of the city's surroundings. Each total matches
    `footprint_population` at that resolution, but the raster is summed only once for all resolutions.
    """
    study = Study.from_tables(spark, data_dir, settings)
    store_dir = store_dir or new_scratch_path(spark, "running-totals")
    store_totals = partial(store_running_totals, spark, data_dir, store_dir, settings)
    envelopes, _ = run_concurrently(
        spark, lambda: checkpoint(study.envelopes), store_totals
    )

    def build_footprint_windows(resolution_m: float) -> DataFrame:
        target_grids = grids.common_grids(
            envelopes, replace(settings, resolution_m=resolution_m)
        )
        return population.footprint_windows(
            target_grids, study.inputs.population
        ).selectExpr(
            "city_id",
            f"{resolution_m}D AS resolution_m",
            "row_start AS row_from",
            "row_stop - 1 AS row_to",
            "col_start AS col_from",
            "col_stop - 1 AS col_to",
        )

    windows = checkpoint(
        reduce(DataFrame.union, map(build_footprint_windows, _RESOLUTIONS_M))
    )
    return _sum_window_population(windows, store_dir).selectExpr(
        "city_id",
        "resolution_m",
        "bigint(row_to + 1 - row_from) * (col_to + 1 - col_from) AS n_cells",
        "people AS footprint_total",
    )
