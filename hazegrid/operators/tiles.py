"""Tile-based resampling and clipping that avoids shuffling target cells.

Target grids are split into tiles of 64 by 64 cells, and all shuffles and joins happen at tile level. Each tile is
joined to a patch of each source raster and to the boundary mask. Only then is it exploded into cells, which are
projected and interpolated in generated code. Multiple rasters are read in one pass, so combining pollution with
population needs no cell-level join. Larger cities simply produce more tiles.

    tiles = Tiles.over(grids)
    cells = tiles.clip(masks.build_tile_masks(words)).read(tiles.patches(satellite, "pm25")).cells()
"""

from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, struct

from hazegrid.functions import projection
from hazegrid.operators.grids import (
    CENTRE_X,
    CENTRE_Y,
    GRID_COLUMNS,
    estimate_tasks_for_grids,
)
from hazegrid.operators.patches import ResamplingMethod, Patches, compute_source_windows
from hazegrid.operators.rasters import Raster
from hazegrid.operators.tiling import (
    EXTENT_COLUMNS,
    TILE_SIZE,
    TILE_KEY,
    split_at_tile_borders,
    tile_key_exprs,
)
from hazegrid.storage import checkpoint

_FULL_GRID_EXTENT = [
    "0 AS row_from",
    "height - 1 AS row_to",
    "0 AS col_from",
    "width - 1 AS col_to",
]
_IS_INSIDE_MASK = f"getbit(word, col_idx & {TILE_SIZE - 1}) = 1"


@dataclass(frozen=True)
class Tiles:
    """A set of tiled grids, with the tables and raster layers to be joined to them."""

    grids: DataFrame
    tasks: int
    joins: tuple[tuple[DataFrame, str], ...] = ()
    layers: tuple[Patches, ...] = ()

    @classmethod
    def over(cls, grids: DataFrame, tasks: int | None = None) -> Self:
        """Tile each full grid, or only its extent if `grids` has extent columns. Extent indices may be negative."""
        extent = EXTENT_COLUMNS if "row_from" in grids.columns else _FULL_GRID_EXTENT
        return cls(
            grids.selectExpr(*GRID_COLUMNS, *extent),
            tasks or estimate_tasks_for_grids(grids),
        )

    def patches(
        self, raster: Raster, name: str, method: ResamplingMethod = "bilinear"
    ) -> Patches:
        """Extract and checkpoint the patches of `raster` that these tiles need."""
        windows = compute_source_windows(
            self.grids.select(*GRID_COLUMNS, *EXTENT_COLUMNS), raster, self.tasks
        )
        return Patches.gather(windows, raster, name, method)

    def read(self, patches: Patches, how: str = "inner") -> Self:
        """Add a raster layer as a cell column. Monthly rasters produce one row per cell and `month`.

        With `how="left"`, cities without the raster are retained.
        """
        tasks = max(self.tasks, patches.tasks)
        return replace(
            self.join(patches.rows, how), layers=(*self.layers, patches), tasks=tasks
        )

    def clip(self, tile_masks: DataFrame) -> Self:
        """Restrict raster values to the cells inside a boundary."""
        return self.join(tile_masks, "left")

    def join(self, table: DataFrame, how: str = "inner") -> Self:
        """Join a table keyed by tile. If it has extent columns, only cells in the intersection of the extents remain.

        A skewed table with many rows per tile should have a `share` sub-partition key and be joined last, so that the
        sub-partitions of a tile are exploded in separate tasks. Tables with a `month` column are also joined on it.
        """
        return replace(self, joins=(*self.joins, (table, how)))

    def annotate(self, city_attributes: DataFrame) -> Self:
        """Left-join `city_attributes` to the grids, so that cells inherit its columns without a cell-level join."""
        return replace(
            self, grids=checkpoint(self.grids.join(city_attributes, "city_id", "left"))
        )

    def cells(self, inside_only: bool = False, **tile_columns: Column) -> DataFrame:
        """Explode the tiles into cells with `row_idx`, `col_idx` and the joined columns.

        Cells outside a clipping boundary have null raster values, or are dropped if `inside_only` is set.
        `tile_columns` are extra columns computed once per tile record, before it is exploded.
        """
        tiles = self._rows().withColumns(tile_columns) if tile_columns else self._rows()
        scanlines = _with_mask_word(
            tiles.selectExpr("*", "explode(sequence(row_from, row_to)) AS row_idx")
        )
        if inside_only:
            scanlines = scanlines.filter("word != 0")
        cells = scanlines.selectExpr(
            "*", "explode(sequence(col_from, col_to)) AS col_idx"
        )
        return self._interpolate(
            cells.filter(_IS_INSIDE_MASK) if inside_only else cells
        )

    def cells_at(self, requested_cells: DataFrame) -> DataFrame:
        """Like `cells`, but return only the distinct cells in `requested_cells`, each with an `inside` flag."""
        cells_by_tile = (
            requested_cells.filter("row_idx IS NOT NULL")
            .groupBy(*tile_key_exprs())
            .agg(
                expr("collect_set(struct(row_idx, col_idx)) AS wanted")
            )  # bounded by the cell count of one tile
        )
        cells = (
            self.join(cells_by_tile)
            ._rows()
            .selectExpr("* EXCEPT (wanted)", "inline(wanted)")
        )
        in_extent = cells.filter(
            "row_idx BETWEEN row_from AND row_to AND col_idx BETWEEN col_from AND col_to"
        )
        return self._interpolate(
            _with_mask_word(in_extent).withColumn(
                "inside", expr(f"({_IS_INSIDE_MASK}) IS TRUE")
            )
        )

    def resample(
        self, raster: Raster, name: str, method: ResamplingMethod = "bilinear"
    ) -> DataFrame:
        """Resample a single raster onto these tiles and return the cells."""
        return self.read(self.patches(raster, name, method)).cells()

    def _rows(self) -> DataFrame:
        tiles = split_at_tile_borders(self.grids).repartition(self.tasks, *TILE_KEY)
        for table, how in self.joins:
            key = [*TILE_KEY, *({"month"} & set(tiles.columns) & set(table.columns))]
            if "share" in table.columns:
                key = [*TILE_KEY, "share"]
                tiles = self._attach(
                    tiles, table.select(key).distinct(), TILE_KEY, how
                ).repartition(self.tasks, *key)
            tiles = self._attach(tiles, table, key, how)
        return tiles.filter("row_from <= row_to AND col_from <= col_to")

    def _attach(
        self, tiles: DataFrame, table: DataFrame, key: list[str], how: str
    ) -> DataFrame:
        has_extent = "row_from" in table.columns
        if has_extent:
            table = table.withColumn("other", struct(*EXTENT_COLUMNS)).drop(
                *EXTENT_COLUMNS
            )
        # Size estimates ignore `explode`, so without the hint a large table of tiles could be broadcast.
        joined = tiles.join(table.repartition(self.tasks, *key).hint("merge"), key, how)
        if not has_extent:
            return joined
        return joined.selectExpr(
            "* EXCEPT (other, row_from, row_to, col_from, col_to)",
            "greatest(row_from, other.row_from) AS row_from",
            "least(row_to, other.row_to) AS row_to",
            "greatest(col_from, other.col_from) AS col_from",
            "least(col_to, other.col_to) AS col_to",
        )

    def _interpolate(self, cells: DataFrame) -> DataFrame:
        if not self.layers:
            return cells
        # A null centre propagates through every later step, so nothing is computed outside the boundary.
        centre_exprs = (
            f"if({_IS_INSIDE_MASK}, {CENTRE_X}, NULL) AS x",
            f"if({_IS_INSIDE_MASK}, {CENTRE_Y}, NULL) AS y",
        )
        cells = projection.to_degrees(
            cells.selectExpr("*", *centre_exprs), "x", "y", "epsg"
        )
        for layer in sorted(
            self.layers, key=lambda layer: layer.monthly
        ):  # monthly layers fan out, so apply them last
            cells = layer.interpolate(cells)
        return cells


def _with_mask_word(scanlines: DataFrame) -> DataFrame:
    """Add the bitmask for each tile scanline as `word`; all bits are set if there is no mask."""
    return scanlines.withColumn(
        "word", expr("mask[row_idx]" if "mask" in scanlines.columns else "-1L")
    )
