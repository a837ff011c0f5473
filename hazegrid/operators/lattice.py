"""Fit a regular lattice to the coordinates of cubes that are missing entire rows or columns.

`cubes` indexes coordinates by rank, so one missing grid line would shift all subsequent cells. This module infers the
number of steps along an axis from its smallest gap, and snaps each coordinate to the nearest evenly spaced position.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count, expr

from hazegrid.functions.projection import WGS84
from hazegrid.operators import cubes, grids
from hazegrid.operators.sampling import LAYER_CELL_KEY

_AXIS_WINDOW = "PARTITION BY city_id, axis"


def fit_axes(cube_axes: DataFrame, max_positions_per_line: int = 1000) -> DataFrame:
    """Compute the lattice `position`, `previous` position and `n_steps` for each line from `cubes.build_axis_indices`.

    These are null if an axis has only one line, or if its lattice would have over `max_positions_per_line` positions
    per input line: its smallest gap is then rounding noise rather than the step size.
    """
    ordered_window = f"OVER ({_AXIS_WINDOW} ORDER BY rank)"
    return (
        cube_axes.filter("axis != 'month'")
        .withColumnRenamed("position", "rank")
        .selectExpr(
            "*",
            f"abs(coordinate - first(coordinate) {ordered_window}) AS distance",
            f"abs(coordinate - lag(coordinate) {ordered_window}) AS gap",
        )
        .selectExpr(
            "*",
            f"max(distance) OVER ({_AXIS_WINDOW}) AS span",
            f"max(distance) OVER ({_AXIS_WINDOW}) / min(gap) OVER ({_AXIS_WINDOW}) AS gaps_in_span",
            f"count(*) OVER ({_AXIS_WINDOW}) AS n_lines",
        )
        .selectExpr(
            "*", f"gaps_in_span < n_lines * {max_positions_per_line} AS is_plausible"
        )
        .selectExpr("*", "if(is_plausible, int(gaps_in_span + 0.5D), NULL) AS n_steps")
        .selectExpr("*", "int(try_divide(distance, span) * n_steps + 0.5D) AS position")
        .selectExpr(
            "city_id",
            "axis",
            "coordinate",
            "position",
            f"lag(position) {ordered_window} AS previous",
            "n_steps",
        )
    )


def infer_georeferences(fitted_axes: DataFrame) -> DataFrame:
    """Return the north-up georeference of each city's lattice, or the `reason` it cannot be inferred."""
    lon_filter = "FILTER (WHERE axis = 'lon')"
    lat_filter = "FILTER (WHERE axis = 'lat')"
    extents = fitted_axes.groupBy("city_id").agg(
        expr(f"min(coordinate) {lon_filter} AS west"),
        expr(f"max(coordinate) {lat_filter} AS north"),
        expr(
            f"(max(coordinate) {lon_filter} - min(coordinate) {lon_filter}) / max(n_steps) {lon_filter} AS dx"
        ),
        expr(
            f"(min(coordinate) {lat_filter} - max(coordinate) {lat_filter}) / max(n_steps) {lat_filter} AS dy"
        ),
        expr(f"max(n_steps) {lon_filter} + 1 AS width"),
        expr(f"max(n_steps) {lat_filter} + 1 AS height"),
        expr(
            f"""CASE WHEN count(*) {lon_filter} < 2 OR count(*) {lat_filter} < 2 THEN 'fewer than two lines on an axis'
                        WHEN count(n_steps) < count(*) THEN 'coordinates that nearly coincide' END AS reason"""
        ),
    )
    return extents.selectExpr(
        "city_id",
        f"{WGS84} AS epsg",
        "west - dx / 2 AS x0",
        "north - dy / 2 AS y0",
        "dx",
        "dy",
        "width",
        "height",
        "reason",
    )


def find_missing_lines(fitted_axes: DataFrame, lattices: DataFrame) -> DataFrame:
    """Return the lattice rows (`axis` 'lat') and columns ('lon') that have no cells in any month."""
    return (
        fitted_axes.filter("position > previous + 1")
        .selectExpr(
            "city_id",
            "axis",
            "explode(sequence(previous + 1, position - 1)) AS position",
        )
        .join(lattices, "city_id")
        .selectExpr(
            "city_id",
            "axis",
            "position",
            "if(axis = 'lon', x0 + (position + 0.5D) * dx, y0 + (position + 0.5D) * dy) AS coordinate",
        )
    )


def reindex_to_lattice(
    cells: DataFrame, fitted_axes: DataFrame, layers: DataFrame
) -> DataFrame:
    """Return every lattice position in `layers` with its `pm25`, flagging positions without a cell as `absent`.

    Values are not interpolated. Unevenly spaced cells that snap to the same position are averaged.
    """
    cell_means = (
        cubes.with_indices(cells, fitted_axes)
        .groupBy(LAYER_CELL_KEY)
        .agg(avg("pm25").alias("pm25"), count("*").alias("n_cells"))
    )
    positions = grids.explode_grid_rows(layers).selectExpr(
        "*", "explode(sequence(0, width - 1)) AS col_idx"
    )
    return positions.join(cell_means.hint("merge"), LAYER_CELL_KEY, "left").selectExpr(
        *LAYER_CELL_KEY,
        "y0 + (row_idx + 0.5D) * dy AS lat",
        "x0 + (col_idx + 0.5D) * dx AS lon",
        "pm25",
        "n_cells IS NULL AS absent",
    )
