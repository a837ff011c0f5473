"""Summed-area tables (Crow, 1984): each cell holds the sum of all cells up to its row and column.

Summing any rectangle then takes four lookups. Sums use fixed-point decimals so that subtracting large totals is exact:
an empty rectangle sums to exactly 0, and enlarging a rectangle never lowers its sum. Window functions are partitioned
by raster row or column, so task memory scales with the raster's side length rather than its cell count.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hazegrid.functions import zorder
from hazegrid.operators.salting import join_replicated_lookup
from hazegrid.operators.sampling import CELL_KEY
from hazegrid.operators.tiling import EXTENT_COLUMNS
from hazegrid.sorted_store import KeyPrefixSet, SortedTable
from hazegrid.storage import snapshot

_DECIMAL_TYPE = "DECIMAL(30, 12)"
_ROW_WINDOW = "PARTITION BY city_id, row_idx ORDER BY col_idx"
_COLUMN_WINDOW = "PARTITION BY city_id, col_idx ORDER BY row_idx"


def build_summed_area_table(cells: DataFrame, column: str) -> DataFrame:
    """Compute the 2D prefix sum of `column` as `running_total`, given each city's full grid. Nulls count as 0."""
    totals = cells.selectExpr(
        *CELL_KEY, f"CAST(coalesce({column}, 0) AS {_DECIMAL_TYPE}) AS running_total"
    )
    for window_spec in (_ROW_WINDOW, _COLUMN_WINDOW):
        prefix_sum = f"sum(running_total) OVER ({window_spec} ROWS UNBOUNDED PRECEDING)"
        totals = totals.selectExpr(
            *CELL_KEY, f"CAST({prefix_sum} AS {_DECIMAL_TYPE}) AS running_total"
        )
    return totals


def _range_sum_expr(column: str, radius: int, window_spec: str) -> str:
    last_total = f"last({column}) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    return f"coalesce(lead({column}, {radius}) OVER ({window_spec}), {last_total}) - lag({column}, {radius + 1}, 0) OVER ({window_spec})"


def with_neighbourhood_totals(totals: DataFrame, radii: Sequence[int]) -> DataFrame:
    """Add `within_<radius>` for each radius: the sum of the cells at most that many rows and columns away.

    Because every cell is queried, the four lookups become lead/lag offsets along columns and then rows, avoiding a join.
    """
    band_sums = (
        f"{_range_sum_expr('running_total', radius, _COLUMN_WINDOW)} AS band_{radius}"
        for radius in radii
    )
    box_sums = (
        f"{_range_sum_expr(f'band_{radius}', radius, _ROW_WINDOW)} AS within_{radius}"
        for radius in radii
    )
    return totals.selectExpr(*CELL_KEY, "running_total", *band_sums).selectExpr(
        *CELL_KEY, "running_total", *box_sums
    )


def with_window_totals(
    windows: DataFrame, totals: SortedTable, grids: DataFrame, output_column: str
) -> DataFrame:
    """Add the sum of each rectangle (`city_id`, `row_from`, `row_to`, `col_from`, `col_to`), bounds inclusive.

    Only the pages containing the corners are read. Cells outside the raster count as 0, as do rectangles with inverted
    bounds. The sum is null if the city has no raster or any bound is null.
    """
    window_key = ["city_id", *EXTENT_COLUMNS]
    distinct_windows = windows.select(window_key).dropna().distinct()
    with_grid_size = join_replicated_lookup(
        distinct_windows,
        grids.select("city_id", "width", "height"),
        ["city_id"],
        ", ".join(EXTENT_COLUMNS),
    )
    corners = (
        with_grid_size.selectExpr(
            "*",
            "stack(2, greatest(row_to, row_from - 1L), 1, row_from - 1L, -1) AS (row, row_sign)",
        )
        .selectExpr(
            "*",
            "stack(2, greatest(col_to, col_from - 1L), 1, col_from - 1L, -1) AS (col, col_sign)",
        )
        .selectExpr(
            *window_key,
            "int(greatest(-1, least(height - 1, row))) AS row_idx",
            "int(greatest(-1, least(width - 1, col))) AS col_idx",
            "row_sign = col_sign AS adds",
        )
    )
    corners = snapshot(corners, "window-corners")
    zorder_keys = corners.filter("row_idx >= 0 AND col_idx >= 0").select(
        zorder.place(city="city_id").alias("place")
    )
    corner_totals = corners.join(
        totals.within(KeyPrefixSet.of(zorder_keys)).rows, CELL_KEY, "left"
    )
    total = expr(
        "double(coalesce(sum(if(adds, running_total, -running_total)), 0))"
    ).alias(output_column)
    return windows.join(
        corner_totals.groupBy(window_key).agg(total), window_key, "left"
    )
