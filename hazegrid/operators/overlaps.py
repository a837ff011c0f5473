"""Conservative regridding: distribute each source cell's count over the target cells in proportion to their overlap.

Unlike interpolation, this preserves totals everywhere and needs no rescaling. A source cell is the quadrilateral formed
by its projected corners. Its overlap with a target cell is a sum over its four edges (Green's theorem), so it needs no
polygon clipping and runs entirely in generated code. Work is partitioned by tile; only source segments are shuffled.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hazegrid.functions import projection
from hazegrid.functions.formulas import sum_or_zero, with_formulas
from hazegrid.operators.grids import estimate_tasks_for_cells
from hazegrid.operators.patches import compute_source_windows
from hazegrid.operators.rasters import (
    SEGMENT_SIZE,
    Raster,
    cell_to_coordinates,
    pack_segments,
)
from hazegrid.operators.tiles import Tiles
from hazegrid.operators.tiling import TILE_KEY
from hazegrid.storage import checkpoint_and_sum

_MIN_OVERLAP_M2 = 1e-6  # Smaller overlaps are rounding error from coincident edges
_CORNERS = [
    (0, 0),
    (1, 0),
    (1, 1),
    (0, 1),
]  # (column, row) offsets from a cell's index, in ring order


def _join_source_cells(tiles: Tiles, raster: Raster) -> DataFrame:
    """Join each subtile to the valid source cells near it, plus one placeholder row with a null `value`."""
    windows = compute_source_windows(tiles.grids, raster, tiles.tasks, whole_cells=True)
    if raster.monthly:
        windows = windows.selectExpr("* EXCEPT (months)", "explode(months) AS month")
    cell_count_expr = f"bigint(last_row - first_row + 1) * (last_segment - first_segment + 1) * {SEGMENT_SIZE}"
    windows, [n_cells] = checkpoint_and_sum(windows, cell_count_expr)
    segments = (
        raster.pruned(windows)
        .read_windows(windows)
        .unionByName(windows, allowMissingColumns=True)
    )
    return (
        segments.repartition(
            max(tiles.tasks, estimate_tasks_for_cells(windows.sparkSession, n_cells)),
            *TILE_KEY,
        )
        .selectExpr("*", "posexplode_outer(cells) AS (slot, value)")
        .filter("value IS NOT NULL OR slot IS NULL")
        .selectExpr(
            "* EXCEPT (row_idx, cells)",
            "row_idx AS source_row",
            f"segment * {SEGMENT_SIZE} + slot AS source_col",
        )
    )


def _with_corners(cells: DataFrame) -> DataFrame:
    """Add the corners (`u0`, `v0`) to (`u3`, `v3`), in target cells from the grid's top left, and the signed `area`."""
    for n, (col_offset, row_offset) in enumerate(_CORNERS):
        x, y = cell_to_coordinates(
            cells,
            "source",
            f"(source_col + {col_offset})",
            f"(source_row + {row_offset})",
        )
        cells = projection.reproject(
            cells, x, y, "source.epsg", "epsg", into=("_x", "_y")
        ).selectExpr(
            "* EXCEPT (_x, _y)",
            f"(_x - x0) / cell_size AS u{n}",
            f"(y0 - _y) / cell_size AS v{n}",
        )
    return cells.selectExpr(
        "*", "((v2 - v0) * (u3 - u1) - (u2 - u0) * (v3 - v1)) * 0.5D AS area"
    )


def _clamp_to_cell(position: str) -> str:
    return f"greatest(0D, least(1D, {position}))"


def _with_edge_term(pairs: DataFrame, a: int, b: int) -> DataFrame:
    """Add `edge<a>`: the integral of v du from corner `a` to corner `b`, with u and v clamped to the target cell."""
    steps = {
        "_from": _clamp_to_cell(f"u{a} - col_idx"),
        "_to": _clamp_to_cell(f"u{b} - col_idx"),
        "_slope": f"if(_from = _to, 0D, (v{b} - v{a}) / (u{b} - u{a}))",
        "_enters": f"v{a} - row_idx + (_from - (u{a} - col_idx)) * _slope",
        "_leaves": f"v{b} - row_idx + (_to - (u{b} - col_idx)) * _slope",
        "_first": _clamp_to_cell("_enters"),
        "_last": _clamp_to_cell("_leaves"),
        "_beyond": "greatest(1D, _leaves) - greatest(1D, _enters)",
    }
    mean_height = "if(_first = _last, _first, ((_last - _first) * (_last + _first) * 0.5D + _beyond) / (_leaves - _enters))"
    return with_formulas(pairs, steps, {f"edge{a}": f"(_to - _from) * {mean_height}"})


def _build_candidate_pairs(tiles: Tiles, raster: Raster) -> DataFrame:
    """Pair each source cell with the target cells in its bounding box. A placeholder row matches its whole subtile."""
    with_bounds = with_formulas(
        _with_corners(_join_source_cells(tiles, raster)),
        {},
        {
            "top": "int(greatest(row_from, floor(least(v0, v1, v2, v3))))",
            "bottom": "int(least(row_to, floor(greatest(v0, v1, v2, v3))))",
            "west": "int(greatest(col_from, floor(least(u0, u1, u2, u3))))",
            "east": "int(least(col_to, floor(greatest(u0, u1, u2, u3))))",
        },
    )
    pairs = (
        with_bounds.filter("top <= bottom AND west <= east")
        .selectExpr("*", "explode(sequence(top, bottom)) AS row_idx")
        .selectExpr("*", "explode(sequence(west, east)) AS col_idx")
    )
    for corner in range(len(_CORNERS)):
        pairs = _with_edge_term(pairs, corner, (corner + 1) % len(_CORNERS))
    is_valid_overlap = (
        f"value IS NOT NULL AND _overlap * cell_size * cell_size >= {_MIN_OVERLAP_M2}D"
    )
    return with_formulas(
        pairs,
        {"_overlap": "abs(edge0 + edge1 + edge2 + edge3)"},
        {
            "target_share": f"if({is_valid_overlap}, _overlap, NULL)",
            "source_share": f"if({is_valid_overlap}, _overlap / abs(area), NULL)",
        },
    )


def compute_overlap_weights(tiles: Tiles, raster: Raster) -> DataFrame:
    """Return the sparse weight matrix, with one row per overlapping pair of valid source cell and target cell.

    `source_share` and `target_share` give the overlap as a fraction of each cell. The shares of a source cell fully
    inside the grid sum to 1. Join on `source_row` and `source_col` to apply them to any raster on the same source grid.
    """
    return (
        _build_candidate_pairs(tiles, raster)
        .filter("source_share IS NOT NULL")
        .select(
            *raster.layer_key,
            "source_row",
            "source_col",
            "row_idx",
            "col_idx",
            "source_share",
            "target_share",
        )
    )


def regrid(tiles: Tiles, raster: Raster, output_col: str) -> DataFrame:
    """Return every target cell with its `covered_share` and its value in `output_col` (null if nothing overlaps it)."""
    regridded = (
        _build_candidate_pairs(tiles, raster)
        .groupBy(*raster.layer_key, "tile_row", "tile_col", "row_idx", "col_idx")
        .agg(
            expr("sum(value * source_share)").alias(output_col),
            sum_or_zero("target_share").alias("covered_share"),
        )
    )
    return regridded.drop("tile_row", "tile_col")


def regrid_to_raster(tiles: Tiles, raster: Raster) -> Raster:
    """Return the result of `regrid` as a `Raster`. Resampling it onto the same cells leaves the values unchanged."""
    grids = tiles.grids.join(
        raster.grids.select(raster.layer_key), "city_id"
    ).selectExpr(
        *raster.layer_key,
        "epsg",
        "x0",
        "y0",
        "cell_size AS dx",
        "-cell_size AS dy",
        "width",
        "height",
    )
    return Raster(
        grids,
        pack_segments(regrid(tiles, raster, "received"), "received", raster.layer_key),
    )
