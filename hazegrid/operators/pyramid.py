"""Overview pyramids: aggregate a grid's cells into blocks of 2x2, 4x4 and so on, until one block covers the grid.

Levels are built from sums and maxima, never means, so each is exact however many cells are missing. A tile is a level 6
block, so levels up to 6 are computed within the tile's task and only one row per tile is shuffled.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazegrid.operators.tiling import TILE_SIZE, TILE_KEY
from hazegrid.storage import snapshot

_TILE_LEVEL = TILE_SIZE.bit_length() - 1
_MAX_LEVEL = "length(bin(greatest(width, height) - 1))"


def build_overviews(
    cells: DataFrame, group_cols: Sequence[str], measures: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Aggregate `Tiles.cells` to one row per city, `group_cols`, `zoom_out` (from 1) and block (`row_idx`, `col_idx`).

    Each measure is a pair of an aggregate function and an expression over the cells. The function must support
    re-aggregating its own results, as `sum` and `max` do.
    """

    def roll_up(
        blocks: DataFrame, within: Sequence[str], input_level: int, level_range: str
    ) -> DataFrame:
        parent_indices = (
            F.expr(f"shiftright({index}, zoom_out - {input_level}) AS {index}")
            for index in ("row_idx", "col_idx")
        )
        return (
            blocks.withColumn("zoom_out", F.expr(f"explode(sequence({level_range}))"))
            .groupBy(*within, *group_cols, "last_level", "zoom_out", *parent_indices)
            .agg(
                *(
                    F.expr(f"{agg_func}({name}) AS {name}")
                    for name, (agg_func, _) in measures.items()
                )
            )
        )

    measure_exprs = (f"{expr} AS _{name}" for name, (_, expr) in measures.items())
    cell_measures = cells.selectExpr(
        *TILE_KEY,
        *group_cols,
        "row_idx",
        "col_idx",
        f"{_MAX_LEVEL} AS last_level",
        *measure_exprs,
    )
    first_level = roll_up(
        cell_measures.withColumnsRenamed({f"_{name}": name for name in measures}),
        TILE_KEY,
        0,
        "1, 1",
    )
    tile_levels = roll_up(
        first_level, TILE_KEY, 1, f"1, least(last_level, {_TILE_LEVEL})"
    )
    lower_levels = snapshot(tile_levels.drop("tile_row", "tile_col"), "overviews")
    whole_tiles = lower_levels.filter(
        f"zoom_out = {_TILE_LEVEL} AND last_level > {_TILE_LEVEL}"
    )
    upper_levels = roll_up(
        whole_tiles, ["city_id"], _TILE_LEVEL, f"{_TILE_LEVEL + 1}, last_level"
    )
    return lower_levels.unionByName(upper_levels).drop("last_level")


def build_level_grids(grids: DataFrame) -> DataFrame:
    """Return the grid of each `zoom_out` level. It keeps the origin, and its last blocks may extend past the cells."""
    return grids.selectExpr(
        "*", f"explode(sequence(1, {_MAX_LEVEL})) AS zoom_out"
    ).selectExpr(
        "city_id",
        "zoom_out",
        "epsg",
        "x0",
        "y0",
        "cell_size * shiftleft(1L, zoom_out) AS cell_size",
        "shiftright(width - 1, zoom_out) + 1 AS width",
        "shiftright(height - 1, zoom_out) + 1 AS height",
    )
