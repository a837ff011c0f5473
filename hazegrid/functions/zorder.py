"""Z-order (Morton) keys for raster cells. A cell's `place` is the key of its 16 x 16 block.

The key interleaves the bits of the block's row and column, so every aligned square of blocks is one contiguous key
range, and any window is a few ranges. Per-city rasters are separated by a hash of the city in the high bits.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

_BLOCK_BITS = 4
_AXIS_BITS = 20  # keys collide for blocks 16 million cells apart, which only costs a few extra reads
_CITY_BITS = 23

# Lookup table that inserts a zero before each bit of a 5-bit value, built by parsing its binary digits in base 4.
_TABLE_BITS = 5
_BIT_SPREAD_TABLE_SQL = "array({})".format(
    ", ".join(f"{int(format(bits, 'b'), 4)}L" for bits in range(1 << _TABLE_BITS))
)


def _zorder_key(block_row: str, block_col: str, city: str | None) -> Column:
    parts = [
        f"shiftleft(get({_BIT_SPREAD_TABLE_SQL}, int(shiftright({index}, {bit}) & {(1 << _TABLE_BITS) - 1})), {2 * bit + axis})"
        for axis, index in enumerate((block_col, block_row))
        for bit in range(0, _AXIS_BITS, _TABLE_BITS)
    ]
    if city:
        parts.append(
            f"shiftleft(xxhash64(string({city})) & {(1 << _CITY_BITS) - 1}L, {2 * _AXIS_BITS})"
        )
    return expr(" | ".join(parts))


def _block_index_sql(index: str) -> str:
    return f"shiftright({index}, {_BLOCK_BITS})"


def place(
    row: str = "row_idx", col: str = "col_idx", city: str | None = None
) -> Column:
    """Return a cell's Z-order key, prefixed with a hash of the `city` column if given. Null indices default to 0."""
    return _zorder_key(
        _block_index_sql(f"coalesce({row}, 0)"),
        _block_index_sql(f"coalesce({col}, 0)"),
        city,
    )


def explode_zorder_keys(
    windows: DataFrame,
    row_range: tuple[str, str],
    col_range: tuple[str, str],
    city: str | None = None,
) -> DataFrame:
    """Explode each window into one row per Z-order key (`place`) it overlaps. Both ranges are inclusive."""
    return (
        windows.selectExpr(
            "*",
            "explode(sequence({}, {})) AS _block_row".format(
                *map(_block_index_sql, row_range)
            ),
        )
        .selectExpr(
            "*",
            "explode(sequence({}, {})) AS _block_col".format(
                *map(_block_index_sql, col_range)
            ),
        )
        .withColumn("place", _zorder_key("_block_row", "_block_col", city))
        .drop("_block_row", "_block_col")
    )
