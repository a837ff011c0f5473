"""Preserve population totals when resampling counts to another grid.

Counts are per cell, so interpolating them onto cells of another size changes the total. A scale factor per city
restores the source total within the target grid's footprint, not that of the whole raster, which may cover far more.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from hazegrid.functions import projection
from hazegrid.operators.rasters import SEGMENT_SIZE, Raster, coordinates_to_cell


def footprint_windows(grids: DataFrame, raster: Raster) -> DataFrame:
    """Return each layer's half-open source window: the bounding box of its target grid's corners, rounded outward."""
    corners = (
        grids.join(raster.sources(), "city_id")
        .selectExpr("*", "explode(array(x0, x0 + width * cell_size)) AS corner_x")
        .selectExpr("*", "explode(array(y0, y0 - height * cell_size)) AS corner_y")
    )
    box_corners = (
        projection.reproject(
            corners, "corner_x", "corner_y", "epsg", "source.epsg", into=("x", "y")
        )
        .groupBy(*raster.layer_key, "source")
        .agg(expr("array(min(x), max(x)) AS xs"), expr("array(min(y), max(y)) AS ys"))
        .selectExpr("*", "explode(xs) AS x")
        .selectExpr("*", "explode(ys) AS y")
    )
    u, v = coordinates_to_cell(box_corners, "source", "x", "y")
    windows = box_corners.groupBy(*raster.layer_key, "source").agg(
        expr(f"int(least(source.height, greatest(0, floor(min({v}))))) AS row_start"),
        expr(f"int(least(source.height, greatest(0, ceil(max({v}))))) AS row_stop"),
        expr(f"int(least(source.width, greatest(0, floor(min({u}))))) AS col_start"),
        expr(f"int(least(source.width, greatest(0, ceil(max({u}))))) AS col_stop"),
    )
    return windows.selectExpr(
        "*",
        "row_start AS first_row",
        "row_stop AS last_row",  # Include the stop indices so empty windows are not dropped
        f"int(col_start div {SEGMENT_SIZE}) AS first_segment",
        f"int(col_stop div {SEGMENT_SIZE}) AS last_segment",
    )


def compute_footprint_totals(
    windows: DataFrame, raster: Raster, tasks: int
) -> DataFrame:
    """Return the cell count (`n_cells`) and population (`footprint_total`) of each city's footprint window.

    Cells on the window's border count in full, so the total slightly exceeds the population strictly inside the grid.
    """
    required_segments = (
        windows.selectExpr("*", "explode(sequence(first_row, last_row)) AS row_idx")
        .repartition(tasks, "city_id", "row_idx")
        .selectExpr("*", "explode(sequence(first_segment, last_segment)) AS segment")
    )
    start = f"greatest(0, col_start - segment * {SEGMENT_SIZE})"
    stop = f"col_stop - segment * {SEGMENT_SIZE}"
    window_cells = (
        f"slice(cells, {start} + 1, if(row_idx < row_stop, {stop} - {start}, 0))"
    )
    return (
        raster.pruned(windows)
        .read(required_segments)
        .selectExpr(
            "city_id",
            "bigint(row_stop - row_start) * (col_stop - col_start) AS n_cells",
            f"aggregate({window_cells}, 0D, (total, people) -> total + coalesce(people, 0D)) AS people",
        )
        .groupBy("city_id", "n_cells")
        .agg(F.sum("people").alias("footprint_total"))
    )


def compute_resampled_totals(cells: DataFrame) -> DataFrame:
    """Sum the interpolated counts per city, before any rescaling."""
    return cells.groupBy("city_id").agg(F.sum("people").alias("resampled_total"))


def compute_scale_factors(
    footprint_totals: DataFrame, resampled_totals: DataFrame
) -> DataFrame:
    """Return each city's `people_scale`, the ratio of footprint total to resampled total, for `Tiles.annotate`."""
    scale = "if(footprint_total > 0 AND resampled_total > 0, footprint_total / resampled_total, 1D)"
    return footprint_totals.join(resampled_totals, "city_id").selectExpr(
        "city_id", f"{scale} AS people_scale"
    )
