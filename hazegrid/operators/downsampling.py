"""Downsample onto coarse grids with a tent kernel that widens with the scale factor, so no source cell is skipped.

Bilinear interpolation reads four source cells regardless of how many a target cell covers, which aliases fine patterns.
This kernel has a radius of one target cell. Its support is never collected into one row: each source segment
contributes to a partial sum, so any cell size ratio is supported. At a ratio of 1 or less it is equivalent to bilinear
interpolation.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hazegrid.functions.formulas import with_formulas
from hazegrid.operators import grids
from hazegrid.operators.grids import GRID_COLUMNS
from hazegrid.operators.patches import compute_source_position
from hazegrid.operators.rasters import SEGMENT_SIZE, Raster
from hazegrid.storage import checkpoint, checkpoint_and_sum


def _compute_kernel_radii(targets: DataFrame, raster: Raster) -> DataFrame:
    """Join each grid to every `source` of its city and compute the kernel radii `rx` and `ry`, in source cells."""
    corners = (
        targets.select(GRID_COLUMNS)
        .join(raster.sources(), "city_id")
        .selectExpr("*", "explode(array(-0.5D, height - 0.5D)) AS row_idx")
        .selectExpr("*", "explode(array(-0.5D, width - 0.5D)) AS col_idx")
    )
    corners, u, v = compute_source_position(
        grids.with_centres(corners), "source", raster.in_degrees
    )
    return corners.groupBy(*GRID_COLUMNS, *raster.layer_key[1:], "source").agg(
        expr(f"greatest(1D, (max({u}) - min({u})) / width) AS rx"),
        expr(f"greatest(1D, (max({v}) - min({v})) / height) AS ry"),
    )


def kernel_windows(targets: DataFrame, raster: Raster) -> tuple[DataFrame, int]:
    """Compute the centre (`u`, `v`) and kernel window in source coordinates for each target cell and layer.

    The window is empty if the centre is outside the raster. Also returns the number of tasks needed to read all
    windows.
    """
    cells, u, v = compute_source_position(
        grids.explode_grid_cells(checkpoint(_compute_kernel_radii(targets, raster))),
        "source",
        raster.in_degrees,
    )
    intermediate_exprs = {
        "_u": u,
        "_v": v,
        "_on_raster": "_u >= 0D AND _u < source.width AND _v >= 0D AND _v < source.height",
    }
    bounds = {
        "first_row": "greatest(0, ceil(_v - 0.5D - ry))",
        "last_row": "least(source.height - 1, floor(_v - 0.5D + ry))",
        "first_segment": f"greatest(0, ceil(_u - 0.5D - rx)) div {SEGMENT_SIZE}",
        "last_segment": f"least(source.width - 1, floor(_u - 0.5D + rx)) div {SEGMENT_SIZE}",
    }
    masked_bounds = {
        name: f"if(_on_raster, int({bound}), -1)" for name, bound in bounds.items()
    }
    windows = with_formulas(
        cells, intermediate_exprs, {"u": "_u", "v": "_v", **masked_bounds}
    ).select(
        *raster.layer_key, "row_idx", "col_idx", "source", "u", "v", "rx", "ry", *bounds
    )
    cell_count_expr = f"bigint(last_row - first_row + 1) * (last_segment - first_segment + 1) * {SEGMENT_SIZE}"
    windows, [n_cells] = checkpoint_and_sum(windows, cell_count_expr)
    return windows, grids.estimate_tasks_for_cells(targets.sparkSession, n_cells)


def convolve(
    windows: DataFrame, raster: Raster, output_col: str, num_partitions: int
) -> DataFrame:
    """Compute the kernel-weighted mean of the valid cells in each window from `kernel_windows`.

    The result is null if the source cell at the window's centre is missing or invalid.
    """
    required_segments = (
        windows.withColumnsRenamed({"row_idx": "target_row", "col_idx": "target_col"})
        .selectExpr("*", "explode(sequence(first_row, last_row)) AS row_idx")
        .repartition(num_partitions, "city_id", "row_idx")
        .selectExpr("*", "explode(sequence(first_segment, last_segment)) AS segment")
    )
    weighted_cells = (
        raster.pruned(windows)
        .read(required_segments)
        .selectExpr("*", "posexplode(cells) AS (slot, value)")
        .selectExpr("*", f"segment * {SEGMENT_SIZE} + slot AS col_idx")
        .selectExpr(
            "*",
            "greatest(0D, 1D - abs(col_idx + 0.5D - u) / rx) AS across",
            "across * greatest(0D, 1D - abs(row_idx + 0.5D - v) / ry) AS weight",
            "value IS NOT NULL AND row_idx = floor(v) AND col_idx = floor(u) AS holds_centre",
        )
    )
    mean_expr = "if(bool_or(holds_centre), sum(weight * value) / sum(if(value IS NULL, 0D, weight)), NULL)"
    return (
        weighted_cells.groupBy(*raster.layer_key, "target_row", "target_col")
        .agg(expr(mean_expr).alias(output_col))
        .withColumnsRenamed({"target_row": "row_idx", "target_col": "col_idx"})
    )
