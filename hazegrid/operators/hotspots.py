"""Hotspot detection: connected components of cells with above-average PM2.5.

Cells are first labelled locally within their tile, giving a few local components (*parts*) per tile. Only those parts
and the tiles' border cells are shuffled to merge components across tiles, so a hotspot may be as large as any city.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    collect_list,
    count,
    expr,
    sort_array,
)

from hazegrid.functions.formulas import sum_or_zero
from hazegrid.operators.components import find_connected_components
from hazegrid.operators.sampling import CELL_KEY
from hazegrid.operators.tiles import Tiles
from hazegrid.operators.tiling import TILE_SIZE, TILE_KEY, tile_key_exprs
from hazegrid.session import register_pickle_by_value
from hazegrid.storage import snapshot

MIN_PM25_EXCESS = (
    0.001  # µg/m³; prevents rounding noise from creating hotspots in a uniform field
)
_INDEX_IN_TILE = f"row_idx % {TILE_SIZE} * {TILE_SIZE} + col_idx % {TILE_SIZE}"  # row-major cell index within a tile (`slot`)


def first_connected_slots(tiles: pa.Array) -> pa.Array:
    """Label each slot with the smallest slot in its 4-connected component. Each tile's slots must be ascending."""
    slots = tiles.flatten().to_numpy()
    cell_ids = (
        pc.list_parent_indices(tiles).to_numpy() * 2 * TILE_SIZE**2 + slots
    )  # the gap prevents edges between tiles
    left = np.flatnonzero((np.diff(cell_ids) == 1) & (slots[1:] % TILE_SIZE > 0))
    _, above, below = np.intersect1d(
        cell_ids + TILE_SIZE, cell_ids, assume_unique=True, return_indices=True
    )
    edges = np.hstack([[left, left + 1], [above, below]])
    parent = np.arange(len(cell_ids))
    while edges.size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        edges = parent[edges]
        edges = edges[:, edges[0] != edges[1]]
    return pa.ListArray.from_arrays(
        pc.subtract(tiles.offsets, tiles.offsets[0]), slots[parent]
    )


def _find_hotspot_cells(
    tiles: Tiles, exposures: DataFrame, stations: DataFrame
) -> DataFrame:
    thresholds = exposures.groupBy("city_id").agg(
        expr(
            f"map_from_entries(collect_list(struct(month, exposure_pm25 + {MIN_PM25_EXCESS}D))) AS limits"
        )
    )
    stations_per_cell = stations.filter("row_idx IS NOT NULL").groupBy(CELL_KEY).count()
    station_counts = stations_per_cell.groupBy(*tile_key_exprs()).agg(
        expr(
            f"map_from_entries(collect_list(struct({_INDEX_IN_TILE}, count))) AS sites"
        )
    )
    return (
        tiles.annotate(thresholds)
        .join(station_counts, "left")
        .cells()
        .filter("pm25 > limits[month]")
        .selectExpr(
            *TILE_KEY,
            "month",
            f"struct({_INDEX_IN_TILE} AS slot, pm25, people, sites[{_INDEX_IN_TILE}] AS n_stations) AS cell",
        )
    )


def _parts(hotspot_cells: DataFrame) -> DataFrame:
    """Aggregate each tile-local component, identified by its first cell (`part`), with its border slots in `rim`."""
    register_pickle_by_value()
    label_components = arrow_udf(first_connected_slots, "array<int>")
    on_border = f"cell.slot div {TILE_SIZE} IN (0, {TILE_SIZE - 1}) OR cell.slot % {TILE_SIZE} IN (0, {TILE_SIZE - 1})"
    first_cell = f"int(tile_row * {TILE_SIZE} + first div {TILE_SIZE}) AS row_idx, tile_col * {TILE_SIZE} + first % {TILE_SIZE} AS col_idx"
    return (
        hotspot_cells.groupBy(*TILE_KEY, "month")
        .agg(sort_array(collect_list("cell")).alias("cell"))
        .withColumn("first", label_components("cell.slot"))
        .selectExpr(*TILE_KEY, "month", "inline(arrays_zip(cell, first))")
        .groupBy(*TILE_KEY, "month", "first")
        .agg(
            count("*").alias("n_cells"),
            F.max("cell.pm25").alias("max_pm25"),
            sum_or_zero("cell.people").alias("population"),
            expr("sum(cell.pm25 * cell.people) AS dose"),
            sum_or_zero("cell.n_stations").alias("n_stations"),
            expr(f"collect_list(if({on_border}, cell.slot, NULL)) AS rim"),
        )
        .selectExpr("*", f"struct(city_id, month, {first_cell}) AS part")
    )


def _find_adjacent_parts(parts: DataFrame) -> DataFrame:
    """Return pairs of parts that share a cell edge. Each edge is keyed by the sum of its two cells' indices."""

    def border_edge_expr(index: str) -> str:
        return f"CASE {index} % {TILE_SIZE} WHEN 0 THEN 2 * {index} - 1 WHEN {TILE_SIZE - 1} THEN 2 * {index} + 1 END"

    border_edges = (
        parts.selectExpr("*", "explode(rim) AS slot")
        .selectExpr(
            "*",
            f"tile_row * {TILE_SIZE}L + slot div {TILE_SIZE} AS row",
            f"tile_col * {TILE_SIZE}L + slot % {TILE_SIZE} AS col",
        )
        .selectExpr(
            "*",
            f"stack(2, {border_edge_expr('row')}, 2 * col, 2 * row, {border_edge_expr('col')}) AS (side_row, side_col)",
        )
        .filter("side_row IS NOT NULL AND side_col IS NOT NULL")
    )
    pair_aggs = F.min("part").alias("a"), F.max("part").alias("b")
    return border_edges.groupBy("city_id", "month", "side_row", "side_col").agg(
        *pair_aggs
    )


def find_hotspots(tiles: Tiles, exposures: DataFrame, stations: DataFrame) -> DataFrame:
    """Return one row per connected component of cells whose `pm25` exceeds their city's `exposure_pm25` that month.

    Uses 4-connectivity (no diagonals). Each hotspot is identified by its first cell and has a count of its `stations`.
    """
    parts = snapshot(
        _parts(_find_hotspot_cells(tiles, exposures, stations)), "hotspot-parts"
    )
    roots = find_connected_components(_find_adjacent_parts(parts)).withColumnRenamed(
        "node", "part"
    )
    hotspots = (
        parts.join(roots, "part", "left")
        .groupBy(coalesce("root", "part").alias("first"))
        .agg(
            F.sum("n_cells").alias("n_cells"),
            F.max("max_pm25").alias("max_pm25"),
            F.sum("population").alias("population"),
            expr("try_divide(sum(dose), sum(population)) AS exposure_pm25"),
            F.sum("n_stations").alias("n_stations"),
        )
    )
    return hotspots.selectExpr(
        "first.*", "* EXCEPT (first)", "n_stations = 0 AS unmonitored"
    )
