"""Fill cloud gaps in satellite layers iteratively, from their edges inward.

In each iteration, every null cell with non-null neighbours is set to their mean. Values propagate one cell per
iteration, so a block with a halo of h cells can run h iterations independently and still produce exact results for its
core. Halos are exchanged by a shuffle between these passes. One pass fills gaps up to 2h cells wide; wider gaps need
further passes over the remaining null cells.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    isnotnull,
    isnull,
    struct,
    when,
)

from hazegrid.session import register_pickle_by_value
from hazegrid.storage import snapshot


def fill_gaps(cells: DataFrame, block: int = 512, halo: int = 64) -> DataFrame:
    """Fill null `pm25` values per layer, for cells keyed by `city_id`, `month`, `row_idx` and `col_idx`.

    Adds `fill_round`: the iteration that filled the cell, 0 if it already had a value, or null if it remains unfilled.
    """
    register_pickle_by_value()
    pending = cells.withColumn("fill_round", when(isnotnull("pm25"), 0))
    finished, last_iteration = [], 0
    while True:
        iterations = range(last_iteration + 1, last_iteration + halo + 1)
        next_state = _build_halo_blocks(pending, block, halo).mapInArrow(
            partial(_fill_block_batches, iterations), pending.schema.toNullable()
        )
        state = snapshot(next_state, "gap-fill")
        last_iteration = iterations[-1]

        # Only cells filled in the last iteration can still have a null neighbour.
        is_frontier = col("fill_round") == last_iteration
        if state.where(is_frontier).isEmpty():
            return reduce(DataFrame.union, finished, state)
        finished.append(state.where(~is_frontier))
        pending = state.where(is_frontier | isnull("fill_round"))


def _build_halo_blocks(cells: DataFrame, block: int, halo: int) -> DataFrame:
    """Return one row per block, with an array of at most (block + 2 * halo)² cells, each with a `core` flag."""
    replicated_cells = cells
    for axis in ("row", "col"):
        block_indices = f"sequence(greatest(0, {axis}_idx - {halo}) div {block}, ({axis}_idx + {halo}) div {block})"
        replicated_cells = replicated_cells.withColumn(
            f"block_{axis}", explode(expr(block_indices))
        )
    is_core = expr(
        f"row_idx div {block} = block_row AND col_idx div {block} = block_col AS core"
    )
    blocks = replicated_cells.groupBy("city_id", "month", "block_row", "block_col")
    return blocks.agg(
        collect_list(struct(*cells.columns, is_core)).alias("cells")
    ).select("cells")


def _fill_block_batches(
    waves: range, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Run the fill iterations in `waves`, vectorised over all blocks in each batch, and yield the core cells."""
    for batch in batches:
        cells = pa.RecordBatch.from_struct_array(batch["cells"].flatten())
        values = np.append(
            cells["pm25"].to_numpy(zero_copy_only=False), np.nan
        )  # Sentinel for missing neighbours
        fill_rounds = cells["fill_round"].to_numpy(zero_copy_only=False).astype(float)
        gap_indices = np.flatnonzero(np.isnan(values[:-1]))
        neighbour_indices = _find_neighbour_indices(
            batch["cells"].value_parent_indices().to_numpy(), cells, gap_indices
        )
        for iteration in waves:
            neighbour_values = values[neighbour_indices]
            valid_counts = (~np.isnan(neighbour_values)).sum(axis=1)
            can_fill = valid_counts > 0
            if not can_fill.any():
                break
            values[gap_indices[can_fill]] = (
                np.nansum(neighbour_values[can_fill], axis=1) / valid_counts[can_fill]
            )
            fill_rounds[gap_indices[can_fill]] = iteration
            gap_indices = gap_indices[~can_fill]
            neighbour_indices = neighbour_indices[~can_fill]

        for name, column in (("pm25", values[:-1]), ("fill_round", fill_rounds)):
            field_index = cells.schema.get_field_index(name)
            cells = cells.set_column(
                field_index,
                name,
                pa.array(column, cells.field(name).type, from_pandas=True),
            )
        yield cells.filter(cells["core"]).drop_columns("core")


def _find_neighbour_indices(
    block_ids: np.ndarray, cells: pa.RecordBatch, cell_indices: np.ndarray
) -> np.ndarray:
    """Return the indices in `cells` of each selected cell's four neighbours within its block, or -1 where missing."""
    rows = cells["row_idx"].to_numpy()
    cols = cells["col_idx"].to_numpy()
    height = int(rows.max(initial=0)) + 2
    width = int(cols.max(initial=0)) + 2
    cell_keys = (block_ids * height + rows) * width + cols
    sort_order = np.argsort(cell_keys)
    neighbour_keys = cell_keys[cell_indices, None] + [-width, -1, 1, width]
    candidate_indices = sort_order[
        np.searchsorted(cell_keys, neighbour_keys, sorter=sort_order).clip(
            max=len(sort_order) - 1
        )
    ]
    return np.where(
        cell_keys[candidate_indices] == neighbour_keys, candidate_indices, -1
    )
