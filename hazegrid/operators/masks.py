"""Scanline rasterisation of boundaries into cell masks, avoiding a point-in-polygon test per cell.

Each edge is exploded to the grid rows whose centre line it crosses. Within a row, a polygon's sorted crossings are
paired into interior spans; this even-odd rule excludes holes and ignores ring orientation. The cost scales with a
boundary's perimeter rather than its area.

Results are stored as *bitmasks*: for each `row_idx` and `tile_col`, the 64-bit long `bits` flags the interior cells.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, collect_list, count, expr, sort_array

from hazegrid.operators.boundaries import FEATURE_KEY
from hazegrid.operators.grids import GRID_COLUMNS
from hazegrid.operators.salting import join_replicated_lookup, with_group_aggregates
from hazegrid.operators.tiling import TILE_SIZE, TILE_KEY, tile_index_expr
from hazegrid.storage import checkpoint

_WORD_KEY = ["city_id", "row_idx", "tile_col"]
_WARDS_PER_BUCKET = 32


def rasterise(vertices: DataFrame, grids: DataFrame) -> DataFrame:
    """Convert projected vertices to bitmasks of the cells centred in each feature. A key may have several rows."""
    ring_window = "OVER (PARTITION BY city_id, feature_id, polygon_idx, ring_idx ORDER BY vertex_idx)"
    points = vertices.select(
        *FEATURE_KEY, "polygon_idx", "ring_idx", "vertex_idx", "x", "y"
    )
    crossings = (
        join_replicated_lookup(
            points, grids.select(GRID_COLUMNS), ["city_id"], "feature_id"
        )
        .repartition(
            *FEATURE_KEY
        )  # by ward rather than city, to avoid skew from cities with many wards
        # Convert to grid coordinates, where cell centres fall on integers.
        .selectExpr(
            "*", "(x - x0) / cell_size - 0.5D AS u", "(y0 - y) / cell_size - 0.5D AS v"
        )
        .selectExpr(
            "*", f"lead(u) {ring_window} AS next_u", f"lead(v) {ring_window} AS next_v"
        )
        .selectExpr(
            "*",
            "greatest(0, ceil(least(v, next_v))) AS row_start",
            "least(height, ceil(greatest(v, next_v))) AS row_stop",
        )
        .filter("row_start < row_stop")
        .selectExpr(
            "*", "explode(sequence(int(row_start), int(row_stop) - 1)) AS row_idx"
        )
        .selectExpr(
            "*",
            "int(least(width, greatest(0, ceil(u + (row_idx - v) / (next_v - v) * (next_u - u))))) AS col",
        )
    )
    spans = (
        crossings.groupBy("city_id", "feature_id", "polygon_idx", "row_idx")
        .agg(
            sort_array(collect_list("col")).alias("cols")
        )  # at most one crossing per edge of one polygon
        .selectExpr("*", "explode(sequence(0, size(cols) - 2, 2)) AS pair")
        .selectExpr(
            "city_id",
            "feature_id",
            "row_idx",
            "cols[pair] AS first_col",
            "cols[pair + 1] - 1 AS last_col",
        )
        .filter("first_col <= last_col")
    )
    tile_spans = spans.selectExpr(
        "*",
        f"explode(sequence({tile_index_expr('first_col')}, {tile_index_expr('last_col')})) AS tile_col",
    )
    start_mask = f"shiftleft(-1L, greatest(0, first_col - tile_col * {TILE_SIZE}))"
    end_mask = f"shiftrightunsigned(-1L, greatest(0, tile_col * {TILE_SIZE} + {TILE_SIZE - 1} - last_col))"
    return tile_spans.selectExpr(
        *_WORD_KEY, "feature_id", f"{start_mask} & {end_mask} AS bits"
    )


def _merge(bitmasks: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Bitwise-OR the bitmasks that share a key, across all features or grouped by the extra `by` columns."""
    return bitmasks.groupBy(*_WORD_KEY, *by).agg(bit_or("bits").alias("bits"))


def build_tile_masks(bitmasks: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate bitmasks into one `mask` per tile and optional `by` columns: a map from `row_idx` to `bits`."""
    grouped = _merge(bitmasks, by).groupBy(
        "city_id", expr(f"{tile_index_expr('row_idx')} AS tile_row"), "tile_col", *by
    )
    return grouped.agg(
        expr("map_from_entries(collect_list(struct(row_idx, bits))) AS mask")
    )


def build_tile_ward_masks(bitmasks: DataFrame) -> DataFrame:
    """Build one mask per tile and feature for `Tiles.join`. Features in dense tiles are hashed into `share` buckets."""
    ward_masks = checkpoint(build_tile_masks(bitmasks, by=["feature_id"]))
    bucket_count = expr(f"ceil(count(*) / {_WARDS_PER_BUCKET}) AS n_shares")
    masks_with_counts = with_group_aggregates(
        ward_masks, TILE_KEY, "feature_id", bucket_count
    )
    return masks_with_counts.selectExpr(
        "* EXCEPT (n_shares)", "pmod(hash(feature_id), n_shares) AS share"
    )


def explode_mask_cells(bitmasks: DataFrame, n_partitions: int) -> DataFrame:
    """Return one row per cell inside any feature, with the number of such features and the smallest `feature_id`."""
    distinct_masks = (
        _merge(bitmasks, ["feature_id"])
        .groupBy(*_WORD_KEY, "bits")
        .agg(  # deduplicates identical wards
            F.min("feature_id").alias("feature_id"), count("*").alias("n_features")
        )
    )
    return (
        distinct_masks.repartition(
            n_partitions, *_WORD_KEY
        )  # co-locates each key's cells, so they are never shuffled
        .selectExpr("*", f"explode(sequence(0, {TILE_SIZE - 1})) AS bit")
        .filter("getbit(bits, bit) = 1")
        .groupBy(*_WORD_KEY, "bit")
        .agg(
            F.min("feature_id").alias("feature_id"),
            F.sum("n_features").alias("n_features"),
        )
        .selectExpr(
            "city_id",
            "row_idx",
            f"tile_col * {TILE_SIZE} + bit AS col_idx",
            "feature_id",
            "n_features",
        )
    )
