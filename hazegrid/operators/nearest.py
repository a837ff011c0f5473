"""Exact planar nearest-neighbour joins that scale linearly regardless of how densely sites are clustered.

Space is partitioned into square boxes, each with a *candidate list*: the sites that can be among the k nearest for some
point in the box. A box with too many candidates is split, and each child prunes the sites dominated throughout it,
as in the filtering step of Kanungo et al., "An efficient k-means clustering algorithm" (2002). Pruning never removes
a possible nearest neighbour, and sparse data needs no splitting.

Sites have `site_x`, `site_y` and a `site_order` that breaks ties. Each group of `keys` is searched independently.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    lit,
    sort_array,
    struct,
)

from hazegrid.operators.grids import estimate_tasks_for_cells
from hazegrid.operators.ordering import get_top_k_per_group
from hazegrid.operators.tiling import TILE_SIZE, split_at_tile_borders
from hazegrid.storage import checkpoint, snapshot

# Maps a station from `sampling.place` to the site schema.
PLACED_STATION_EXPRS = [
    "grid.width",
    "grid.height",
    "grid_x AS site_x",
    "grid_y AS site_y",
    "row_id AS site_order",
]

_BOX_KEY = ["box_size", "box_col", "box_row"]
_SPLIT_FACTOR = 4  # children along each side; a power of two, so that boxes nest exactly in floating point
_MAX_EXTRA_SITES = (
    64  # a box is split when its candidate count exceeds k by more than this
)
_MAX_CANDIDATES_PER_BOX = (
    512  # above this count, even the smallest multi-cell box is split
)
_MIN_BOX_SIZE_M = 1e-4


def _split_boxes(candidates: DataFrame, n_rows: int) -> DataFrame:
    """Replicate each row to its box's children, repartitioning first to avoid skew from dense boxes."""
    candidates = candidates.repartition(
        estimate_tasks_for_cells(candidates.sparkSession, n_rows * _SPLIT_FACTOR**2)
    )
    for index_col in ("box_col", "box_row"):
        child_indices = f"explode(sequence({index_col} * {_SPLIT_FACTOR}, {index_col} * {_SPLIT_FACTOR} + {_SPLIT_FACTOR - 1}))"
        candidates = candidates.withColumn(index_col, expr(child_indices))
    return candidates.withColumn("box_size", col("box_size") / _SPLIT_FACTOR)


def _prune_candidates(
    candidates: DataFrame, box_keys: Sequence[str], k: int, inset: float
) -> DataFrame:
    """Drop sites that are farther than each of the k sites nearest the box centre, even at their best-case corner."""
    squared_distance = "pow(site_x - (box_col + 0.5D) * box_size, 2) + pow(site_y - (box_row + 0.5D) * box_size, 2)"
    with_distances = candidates.withColumn("squared", expr(squared_distance))
    nearest_to_centre = (
        get_top_k_per_group(
            with_distances, box_keys, ["squared", "site_order"], k, "rank"
        )
        .groupBy(*box_keys)
        .agg(expr("collect_list(struct(site_x AS x, site_y AS y, squared)) AS leaders"))
    )
    is_candidate = " OR ".join(  # unrolled over the k neighbours, since `exists` does not support codegen
        f"""squared * (1 - 1e-12) - {neighbour}.squared
            <= (box_size - {2 * inset}D) * (abs(site_x - {neighbour}.x) + abs(site_y - {neighbour}.y))"""
        for neighbour in (f"get(leaders, {rank})" for rank in range(k))
    )
    return (
        with_distances.join(snapshot(nearest_to_centre, "leaders"), list(box_keys))
        .filter(is_candidate)
        .drop("squared", "leaders")
    )


def _build_candidate_lists(
    candidates: DataFrame,
    keys: Sequence[str],
    k: int,
    needed: Callable[[DataFrame], DataFrame],
    worth_splitting: str,
    inset: float = 0.0,
) -> tuple[DataFrame, int]:
    """Split boxes until all candidate lists are short. Return one row per leaf box and site, and the split depth.

    `needed` filters to boxes that contain a query point; those points must be at least `inset` from the box's edges.
    `worth_splitting` is an additional SQL predicate on a box's `box_size` and its `count` of sites.
    """
    box_keys = [*keys, *_BOX_KEY]
    # Among sites with identical coordinates, only the first k can be selected.
    pending = checkpoint(
        get_top_k_per_group(
            candidates, [*box_keys, "site_x", "site_y"], ["site_order"], k, "rank"
        ).drop("rank")
    )
    leaves_by_level = []
    while True:
        dense_boxes = (
            pending.groupBy(*box_keys)
            .count()
            .filter(f"count > {k + _MAX_EXTRA_SITES} AND {worth_splitting}")
        )
        if not (n_rows := dense_boxes.agg(F.sum("count")).first()[0]):
            return reduce(DataFrame.unionByName, leaves_by_level, pending), len(
                leaves_by_level
            )
        dense_boxes = checkpoint(
            dense_boxes
        )  # materialised so that AQE can split skewed partitions in the joins below
        leaves_by_level.append(pending.join(dense_boxes, box_keys, "left_anti"))
        pending = checkpoint(
            _prune_candidates(
                needed(
                    _split_boxes(
                        pending.join(dense_boxes, box_keys, "left_semi"), n_rows
                    )
                ),
                box_keys,
                k,
                inset,
            )
        )


def find_candidates_within_radius(
    points: DataFrame, sites: DataFrame, keys: Sequence[str], radius: float
) -> DataFrame:
    """Join each point (`x`, `y`) to a few candidate sites within `radius`, including the nearest, and add `distance`."""
    root_size = 2.0 * max(radius, _MIN_BOX_SIZE_M)

    def assign_points_to_boxes(depth: int) -> DataFrame:
        box_sizes = lit(
            [root_size / _SPLIT_FACTOR**level for level in range(depth + 1)]
        )
        return points.withColumn("box_size", explode(box_sizes)).selectExpr(
            "*", "floor(x / box_size) AS box_col", "floor(y / box_size) AS box_row"
        )

    def boxes_in_radius_expr(axis: str) -> str:
        return f"explode(sequence(floor(({axis} - {radius}D) / {root_size}D), floor(({axis} + {radius}D) / {root_size}D)))"

    candidates = sites.selectExpr(
        "*", f"{root_size}D AS box_size", f"{boxes_in_radius_expr('site_x')} AS box_col"
    )
    candidates = candidates.selectExpr(
        "*", f"{boxes_in_radius_expr('site_y')} AS box_row"
    )
    max_depth = next(
        level
        for level in range(64)
        if root_size / _SPLIT_FACTOR**level <= _MIN_BOX_SIZE_M
    )
    occupied_boxes = (
        assign_points_to_boxes(max_depth)
        .select(*keys, *_BOX_KEY)
        .distinct()
        .hint("merge")
    )
    candidate_lists, depth = _build_candidate_lists(
        candidates,
        keys,
        k=1,
        needed=lambda boxes: boxes.join(
            occupied_boxes, [*keys, *_BOX_KEY], "left_semi"
        ),
        worth_splitting=f"box_size > {_MIN_BOX_SIZE_M}D",
    )
    pairs = (
        assign_points_to_boxes(depth)
        .join(candidate_lists.hint("merge"), [*keys, *_BOX_KEY])
        .drop(*_BOX_KEY)
    )
    return pairs.withColumn("distance", expr("hypot(x - site_x, y - site_y)")).filter(
        col("distance") <= radius
    )


def find_tile_candidate_sites(
    layers: DataFrame, sites: DataFrame, keys: Sequence[str], k: int
) -> DataFrame:
    """Partition grids into tile fragments, each with a `sites` array containing the k nearest for all of its cells.

    `layers` has one row per value of `keys`, which must include `city_id`. Both inputs have the grid's `width` and
    `height`. Site coordinates are in cells from the grid's top-left corner and may lie outside the grid. The array is
    sorted by `site_order`, and is null for a layer without sites. The result can be passed to `Tiles.join`.
    """
    layer_keys = [*keys, "width", "height"]
    root_size_expr = f"pow({_SPLIT_FACTOR}, ceil(log({_SPLIT_FACTOR}, greatest(width, height) + 0.5D)))"
    candidates = sites.selectExpr(
        "*", f"{root_size_expr} AS box_size", "0L AS box_col", "0L AS box_row"
    )
    overlaps_grid = "box_col * box_size < width AND box_row * box_size < height"
    # A box smaller than a tile may keep more candidates, as long as it yields no more cell-site pairs.
    too_many_pairs = f"count * box_size * box_size > {_MAX_EXTRA_SITES * TILE_SIZE**2}"
    should_split = (
        f"box_size > 1 AND ({too_many_pairs} OR count > {_MAX_CANDIDATES_PER_BOX})"
    )
    candidate_lists, _ = _build_candidate_lists(
        candidates,
        layer_keys,
        k,
        lambda boxes: boxes.filter(overlaps_grid),
        should_split,
        inset=0.5,
    )

    site_struct = struct(
        "site_order",
        *(name for name in sites.columns if name not in (*layer_keys, "site_order")),
    )
    boxes = candidate_lists.groupBy(*layer_keys, *_BOX_KEY).agg(
        sort_array(collect_list(site_struct)).alias("sites")
    )
    cell_ranges = (
        layers.select(layer_keys)
        .join(boxes, layer_keys, "left")
        .selectExpr(
            *keys,
            "sites",
            "int(coalesce(box_row * box_size, 0)) AS row_from",
            "int(least(height, (box_row + 1) * box_size)) - 1 AS row_to",
            "int(coalesce(box_col * box_size, 0)) AS col_from",
            "int(least(width, (box_col + 1) * box_size)) - 1 AS col_to",
        )
    )
    return split_at_tile_borders(cell_ranges)
