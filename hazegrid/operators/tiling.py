"""Split target grids into tiles. Each tile record covers a rectangle of cells, its *extent*, with inclusive bounds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

TILE_SIZE = (
    64  # cells per side, so that the bitmask for one row of a tile fits in a long
)
TILE_KEY = ["city_id", "tile_row", "tile_col"]
EXTENT_COLUMNS = ["row_from", "row_to", "col_from", "col_to"]


def tile_index_expr(cell_index: str) -> str:
    """Return a SQL expression mapping a cell index, which may be negative, to its tile row or column."""
    return f"int(floor({cell_index} * {1 / TILE_SIZE}D))"


def tile_key_exprs() -> list[Column | str]:
    """Return the expressions for the key of the tile containing a cell."""
    return [
        "city_id",
        expr(f"{tile_index_expr('row_idx')} AS tile_row"),
        expr(f"{tile_index_expr('col_idx')} AS tile_col"),
    ]


def split_at_tile_borders(extents: DataFrame) -> DataFrame:
    """Split each extent at tile borders into one row per tile, adding `tile_row` and `tile_col`."""
    return (
        extents.selectExpr(
            "*",
            f"explode(sequence({tile_index_expr('row_from')}, {tile_index_expr('row_to')})) AS tile_row",
        )
        .selectExpr(
            "*",
            f"explode(sequence({tile_index_expr('col_from')}, {tile_index_expr('col_to')})) AS tile_col",
        )
        .selectExpr(
            "* EXCEPT (row_from, row_to, col_from, col_to)",
            f"greatest(row_from, tile_row * {TILE_SIZE}) AS row_from",
            f"least(row_to, tile_row * {TILE_SIZE} + {TILE_SIZE - 1}) AS row_to",
            f"greatest(col_from, tile_col * {TILE_SIZE}) AS col_from",
            f"least(col_to, tile_col * {TILE_SIZE} + {TILE_SIZE - 1}) AS col_to",
        )
    )
