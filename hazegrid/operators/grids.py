"""Target grids: north-up grids with square cells in a UTM zone, one per city.

A grid is a row of `city_id`, `epsg`, the top-left corner `x0` and `y0`, `cell_size`, `width` and `height`. Indices are
zero-based; columns increase eastward and rows increase southward.
"""

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, hypot

from hazegrid.functions import projection
from hazegrid.settings import DEFAULTS, Settings

GRID_COLUMNS = ["city_id", "epsg", "x0", "y0", "cell_size", "width", "height"]
CENTRE_X = "x0 + cell_size * (col_idx + 0.5D)"
CENTRE_Y = "y0 - cell_size * (row_idx + 0.5D)"

_CELLS_PER_TASK = 2_000_000
_EDGE_STEPS = 20  # raster edges curve when reprojected, so each is densified into this many segments


def estimate_tasks_for_cells(spark: SparkSession, n_cells: int) -> int:
    """Estimate the number of tasks needed to generate `n_cells` cells.

    Adaptive query execution sizes partitions by shuffled bytes, and cannot account for a small row exploding into
    thousands of cells.
    """
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(n_cells / _CELLS_PER_TASK)
    )


def estimate_tasks_for_grids(grids: DataFrame) -> int:
    """Estimate the number of tasks needed to generate all cells of `grids`."""
    return estimate_tasks_for_cells(
        grids.sparkSession,
        grids.selectExpr("coalesce(sum(bigint(width) * height), 0)").first()[0],
    )


def common_grids(envelopes: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Build the padded grid shared by all of a city's layers from its envelope's south-west and north-east corners.

    Away from the zone's central meridian the other two corners extend beyond that extent, so a sliver of a large city
    may be clipped unless `settings.grid_on_all_corners` is set.
    """
    corners = (
        envelopes.selectExpr("*", "explode(array(false, true)) AS is_east")
        .selectExpr("*", "explode(array(false, true)) AS is_north")
        .filter(f"is_east = is_north OR {settings.grid_on_all_corners}")
    )
    lon = "if(is_east, lon_max, lon_min)"
    lat = "if(is_north, lat_max, lat_min)"
    bounds = (
        projection.from_degrees(corners, lon, lat, "epsg")
        .groupBy("city_id", "epsg")
        .agg(
            expr("min(x) FILTER (WHERE NOT is_east) AS west"),
            expr("min(y) FILTER (WHERE NOT is_north) AS south"),
            expr("max(x) FILTER (WHERE is_east) AS east"),
            expr("max(y) FILTER (WHERE is_north) AS north"),
        )
    )
    cell_size = float(settings.resolution_m)
    padding = cell_size * settings.padding_cells
    return bounds.selectExpr(
        "city_id",
        "epsg",
        f"west - {padding}D AS x0",
        f"north + {padding}D AS y0",
        f"{cell_size}D AS cell_size",
        f"try_cast(ceil((east - west + {2 * padding}D) / {cell_size}D) AS INT) AS width",
        f"try_cast(ceil((north - south + {2 * padding}D) / {cell_size}D) AS INT) AS height",
    ).filter("width > 0 AND height > 0")


def crop_windows(vertices: DataFrame, grids: DataFrame) -> DataFrame:
    """Return each common grid with the crop window bounding its city's projected vertices. The window may be empty."""
    bound_aggs = (
        expr(f"{agg}({axis}) AS {axis}_{agg}")
        for axis in "xy"
        for agg in ("min", "max")
    )
    windows = (
        vertices.groupBy("city_id")
        .agg(*bound_aggs)
        .join(grids, "city_id")
        .selectExpr(
            *GRID_COLUMNS,
            "int(least(height, greatest(0, floor((y0 - y_max) / cell_size)))) AS row_start",
            "int(least(height, greatest(0, ceil((y0 - y_min) / cell_size)))) AS row_stop",
            "int(least(width, greatest(0, floor((x_min - x0) / cell_size)))) AS col_start",
            "int(least(width, greatest(0, ceil((x_max - x0) / cell_size)))) AS col_stop",
        )
    )
    return windows.selectExpr(
        *GRID_COLUMNS,
        "row_start",
        "col_start",
        "col_stop - col_start AS clipped_width",
        "row_stop - row_start AS clipped_height",
    )


def clipped_grids(windows: DataFrame) -> DataFrame:
    """Convert each non-empty window to a grid, keeping its offset in the common grid. Cell centres are unchanged."""
    return windows.filter("clipped_width > 0 AND clipped_height > 0").selectExpr(
        "city_id",
        "epsg",
        "row_start",
        "col_start",
        "clipped_width AS width",
        "clipped_height AS height",
        "x0 + cell_size * col_start AS x0",
        "y0 - cell_size * row_start AS y0",
        "cell_size",
    )


def reindex_to_clipped_origin(windows: DataFrame) -> DataFrame:
    """Reindex each full common grid from its crop window's origin, so that its tiles align with the clipped grid's."""
    return windows.selectExpr(
        "* EXCEPT (x0, y0)",
        "x0 + cell_size * col_start AS x0",
        "y0 - cell_size * row_start AS y0",
        "-row_start AS row_from",
        "height - 1 - row_start AS row_to",
        "-col_start AS col_from",
        "width - 1 - col_start AS col_to",
    )


def find_cities_without_grid(
    cities: DataFrame, features: DataFrame, clipped: DataFrame
) -> DataFrame:
    """Return each `city_id` in `cities` that cannot be aligned to a grid, with the `reason`."""
    steps = (
        df.selectExpr("city_id", f"{step} AS step")
        for step, df in enumerate([cities, features, clipped])
    )
    return (
        reduce(DataFrame.union, steps)
        .groupBy("city_id")
        .agg(F.max("step").alias("reached"))
        .filter("city_id IS NOT NULL AND reached < 2")
        .selectExpr(
            "city_id",
            "if(reached = 1, 'boundary misses its grid', 'no usable boundary') AS reason",
        )
    )


def explode_grid_rows(grids: DataFrame) -> DataFrame:
    """Explode each grid to one row per `row_idx`, with enough partitions to explode those rows into cells."""
    grid_rows = grids.filter("width > 0 AND height > 0").selectExpr(
        "*", "explode(sequence(0, height - 1)) AS row_idx"
    )
    return grid_rows.repartition(estimate_tasks_for_grids(grids), "city_id", "row_idx")


def with_centres(cells: DataFrame) -> DataFrame:
    """Add the cell centre as `x`, `y`, `lon` and `lat` to rows that have grid columns and cell indices."""
    return projection.to_degrees(
        cells.selectExpr("*", f"{CENTRE_X} AS x", f"{CENTRE_Y} AS y"), "x", "y", "epsg"
    )


def explode_grid_cells(grids: DataFrame) -> DataFrame:
    """Explode each grid to one row per cell, with the cell centre in metres and in degrees."""
    return with_centres(
        explode_grid_rows(grids).selectExpr(
            "*", "explode(sequence(0, width - 1)) AS col_idx"
        )
    )


def build_native_grids(georeferences: DataFrame, zones: DataFrame) -> DataFrame:
    """Build a grid in the city's zone for each source raster (`city_id`, `layer`), matching its extent and cell count.

    The cell size is chosen so that the projected extent has as many cells along its diagonal as the source.
    """
    edge_points = (
        georeferences.filter(projection.is_supported("epsg"))
        .join(zones.selectExpr("city_id", "epsg AS zone"), "city_id")
        .selectExpr(
            "*",
            f"explode(transform(sequence(0, {_EDGE_STEPS}), step -> step / {_EDGE_STEPS})) AS t",
        )
        .selectExpr("*", "stack(4, t, 0D, t, 1D, 0D, t, 1D, t) AS (across, down)")
        .selectExpr(
            "*",
            "x0 + across * width * dx AS edge_x",
            "y0 + down * height * dy AS edge_y",
        )
    )
    extents = (
        projection.reproject(
            edge_points, "edge_x", "edge_y", "epsg", "zone", into=("x", "y")
        )
        .groupBy("city_id", "layer", "zone", hypot("width", "height").alias("diagonal"))
        .agg(
            *map(
                expr,
                [
                    "min(x) AS x0",
                    "max(y) AS y0",
                    "max(x) - min(x) AS wide",
                    "max(y) - min(y) AS high",
                ],
            )
        )
        .withColumn("cell_size", expr("try_divide(hypot(wide, high), diagonal)"))
    )
    return extents.selectExpr(
        "city_id",
        "layer",
        "zone AS epsg",
        "x0",
        "y0",
        "cell_size",
        "greatest(1, try_cast(floor(try_divide(wide, cell_size) + 0.5D) AS INT)) AS width",
        "greatest(1, try_cast(floor(try_divide(high, cell_size) + 0.5D) AS INT)) AS height",
    )
