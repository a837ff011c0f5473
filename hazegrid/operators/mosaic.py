"""Mosaic city rasters into a single sparse global raster on a longitude/latitude grid."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, expr, isnotnull

from hazegrid.functions import projection
from hazegrid.functions.projection import WGS84
from hazegrid.operators.rasters import Raster


def global_grid_exprs(cells_per_degree: int) -> list[str]:
    """Return SQL expressions for a global north-up georeference with cell edges at multiples of the cell size."""
    cell_size = f"1D / {cells_per_degree}"
    return [
        f"{WGS84} AS epsg",
        "-180D AS x0",
        "90D AS y0",
        f"{cell_size} AS dx",
        f"-{cell_size} AS dy",
        f"{360 * cells_per_degree} AS width",
        f"{180 * cells_per_degree} AS height",
    ]


def compute_cell_centres(raster: Raster, column: str) -> DataFrame:
    """Return the non-null cells with their centre's `lon` and `lat`, which are null for an unsupported CRS."""
    cells = raster.cells(column, "epsg", "x0", "y0", "dx", "dy").filter(
        isnotnull(column)
    )
    return projection.to_degrees(
        cells, "x0 + (col_idx + 0.5D) * dx", "y0 + (row_idx + 0.5D) * dy", "epsg"
    )


def average_by_cell(
    points: DataFrame, column: str, cells_per_degree: int, by: Sequence[str] = ()
) -> DataFrame:
    """Bin points by `lon` and `lat` on the `global_grid_exprs` grid and return each non-empty cell's unweighted mean."""
    valid_points = points.filter(
        f"{column} IS NOT NULL AND lon >= -180 AND lon < 180 AND lat > -90 AND lat <= 90"
    )
    row_idx = expr(f"int((90 - lat) * {cells_per_degree}) AS row_idx")
    col_idx = expr(f"int((lon + 180) * {cells_per_degree}) AS col_idx")
    return valid_points.groupBy(*by, row_idx, col_idx).agg(avg(column).alias(column))
