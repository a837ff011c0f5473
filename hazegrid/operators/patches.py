"""Raster patches: the source window covering one tile, stored as a dense array for interpolating the tile's cells."""

from dataclasses import dataclass, replace
from typing import Literal, Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, expr, sort_array, struct

from hazegrid.functions import projection
from hazegrid.functions.formulas import with_formulas
from hazegrid.functions.projection import METRES_PER_DEGREE, WGS84
from hazegrid.operators import grids
from hazegrid.operators.rasters import (
    SEGMENT_SIZE,
    Raster,
    coordinates_to_cell,
    is_rotated,
)
from hazegrid.operators.tiling import (
    EXTENT_COLUMNS,
    TILE_SIZE,
    TILE_KEY,
    split_at_tile_borders,
)
from hazegrid.storage import checkpoint, checkpoint_and_sum

ResamplingMethod = Literal["bilinear", "nearest"]

# A tile is split into subtiles if its side exceeds either limit. The source cell limit bounds the patch size, and the
# distance limit bounds how far its edges curve in the source projection.
_PIECE_SOURCE_CELLS = 256
_PIECE_METRES = 50_000
_MONTHS_PER_ROW = 12


@dataclass(frozen=True)
class Patches:
    """One raster's patches, keyed by tile, with the settings for resampling them into the column `name`.

    A patch is a struct of row-major `cells` and their georeference, `frame`. Monthly rasters have `layers` instead of
    `cells`, holding up to twelve months that share a frame. `tasks` is sized for all cells across all months.
    """

    rows: DataFrame
    name: str
    method: ResamplingMethod
    monthly: bool
    in_degrees: bool
    tasks: int

    @classmethod
    def gather(
        cls, windows: DataFrame, raster: Raster, name: str, method: ResamplingMethod
    ) -> Self:
        """Build patches for `windows` from `compute_source_windows`. Segments outside them are never shuffled."""
        if method not in _KERNELS:
            raise ValueError(
                f"Unknown resampling method {method!r}; use one of {sorted(_KERNELS)}."
            )
        cell_count_expr = f"bigint(row_to - row_from + 1) * (col_to - col_from + 1) * {'size(months)' if raster.monthly else 1}"
        windows, [n_cells] = checkpoint_and_sum(windows, cell_count_expr)
        raster = raster.pruned(windows)
        tasks = grids.estimate_tasks_for_cells(windows.sparkSession, n_cells)
        if raster.monthly:
            windows = windows.selectExpr(
                "* EXCEPT (months)", "posexplode(months) AS (month_idx, month)"
            )
        frame = f"""struct(source.*, first_row, first_segment * {SEGMENT_SIZE} AS first_col,
                           (last_segment - first_segment + 1) * {SEGMENT_SIZE} AS stride)"""
        cells = (
            "flatten(sort_array(collect_list(struct(row_idx, segment, cells))).cells)"
        )
        rows = (
            raster.read_windows(windows)
            .withColumn(
                "frame",
                expr(
                    f"if(row_idx = first_row AND segment = first_segment, {frame}, NULL)"
                ),
            )
            .repartition(tasks, *TILE_KEY)
            .groupBy(
                *TILE_KEY,
                *EXTENT_COLUMNS,
                *(["month_idx", "month"] if raster.monthly else []),
            )
            .agg(expr("first(frame, true) AS frame"), expr(f"{cells} AS cells"))
        )
        if raster.monthly:
            month_batches = rows.groupBy(
                *TILE_KEY,
                *EXTENT_COLUMNS,
                "frame",
                expr(f"month_idx div {_MONTHS_PER_ROW}"),
            )
            rows = month_batches.agg(
                expr("collect_list(struct(month, cells)) AS layers")
            )
        patch = struct("frame", "layers" if raster.monthly else "cells").alias(
            f"{name}_patch"
        )
        checkpointed = checkpoint(rows.select(*TILE_KEY, *EXTENT_COLUMNS, patch))
        return cls(checkpointed, name, method, raster.monthly, raster.in_degrees, tasks)

    def by_month(self) -> Self:
        """Explode monthly patches into one row per `month`, which becomes part of the join key in later tile joins."""
        patch = f"{self.name}_patch"
        layers = self.rows.selectExpr(
            *TILE_KEY, *EXTENT_COLUMNS, f"{patch}.frame", f"inline({patch}.layers)"
        )
        rows = layers.selectExpr(
            "* EXCEPT (frame, cells)", f"struct(frame, cells) AS {patch}"
        )
        return replace(self, rows=rows, monthly=False)

    def interpolate(self, cells: DataFrame) -> DataFrame:
        """Add the resampled value, times `<name>_scale` if present, to cells with a centre and their tile's patch.

        Both methods return null where the source cell containing the centre is missing. Otherwise, 'bilinear' weights
        the valid cells among the four surrounding ones; 'nearest' uses the containing cell, as categorical data needs.
        """
        patch = f"{self.name}_patch"
        frame = f"{self.name}_patch.frame"
        scale = f"{self.name}_scale"
        cells, u, v = compute_source_position(cells, frame, self.in_degrees)
        values = f"{self.name}_layer" if self.monthly else f"{patch}.cells"
        if self.monthly:
            cells = cells.selectExpr(
                "*", f"inline({patch}.layers) AS (month, {values})"
            )
        lookup = {
            "_u": u,
            "_v": v,
            "_col": f"if(_u >= 0D AND _u < {frame}.width, int(_u), NULL)",
            "_row": f"if(_v >= 0D AND _v < {frame}.height, int(_v), NULL)",
            "_at": f"(_row - {frame}.first_row) * {frame}.stride + _col - {frame}.first_col",
            "_own": f"get({values}, _at)",
        }
        steps, value = _KERNELS[self.method](values, frame)
        if scale in cells.columns:
            value = f"({value}) * {scale}"
        return with_formulas(cells, {**lookup, **steps}, {self.name: value})


def _split_tiles(tiles: DataFrame) -> DataFrame:
    side_lengths = "abs(source.dx), abs(source.dy)"
    if is_rotated(tiles, "source"):
        side_lengths = (
            "hypot(source.dx, source.y_per_col), hypot(source.dy, source.x_per_row)"
        )
    source_cell_m = (
        f"least({side_lengths}) * if(source.epsg = {WGS84}, {METRES_PER_DEGREE}D, 1D)"
    )
    subtile_m = f"least({_PIECE_METRES}D, {_PIECE_SOURCE_CELLS}D * {source_cell_m})"
    return (
        tiles.selectExpr(
            "*",
            f"int(greatest(1D, least({TILE_SIZE}D, {subtile_m} / cell_size))) AS side",
        )
        .selectExpr(
            "* EXCEPT (row_from)",
            "explode(sequence(row_from, row_to, side)) AS row_from",
        )
        .selectExpr(
            "* EXCEPT (col_from)",
            "explode(sequence(col_from, col_to, side)) AS col_from",
        )
        .selectExpr(
            "* EXCEPT (row_to, col_to)",
            "least(row_to, row_from + side - 1) AS row_to",
            "least(col_to, col_from + side - 1) AS col_to",
        )
    )


def compute_source_windows(
    targets: DataFrame, raster: Raster, tasks: int, whole_cells: bool = False
) -> DataFrame:
    """Return the range of `raster` rows and segments that each subtile of `targets` may read.

    `targets` are grids with an extent. Windows depend only on a layer's georeference, so `months` with the same one
    share them. With `whole_cells`, windows extend to the target cells' edges rather than just their centres.
    """
    sources = raster.sources()
    month_cols = ["months"] if raster.monthly else []
    if raster.monthly:
        sources = sources.groupBy("city_id", "source").agg(
            sort_array(collect_list("month")).alias("months")
        )
    subtiles = _split_tiles(
        split_at_tile_borders(targets.join(sources, "city_id")).repartition(
            tasks, *TILE_KEY
        )
    )
    padding = "0.5D" if whole_cells else 0
    north = f"row_from - {padding}"
    south = f"row_to + {padding}"
    west = f"col_from - {padding}"
    east = f"col_to + {padding}"
    corner_cells = (
        f"stack(4, {north}, {west}, {north}, {east}, {south}, {west}, {south}, {east})"
    )
    corners = grids.with_centres(
        subtiles.selectExpr("*", f"{corner_cells} AS (row_idx, col_idx)")
    )
    corners, u, v = compute_source_position(corners, "source", raster.in_degrees)
    top, bottom = _padded_range_exprs("v", "source.height")
    left, right = _padded_range_exprs("u", "source.width")
    return (
        corners.selectExpr("*", f"{u} AS u", f"{v} AS v")
        .groupBy(
            *TILE_KEY,
            *EXTENT_COLUMNS,
            "epsg",
            "x0",
            "y0",
            "cell_size",
            "source",
            *month_cols,
        )
        .agg(
            expr(f"int(floor({top})) AS first_row"),
            expr(f"int(floor({bottom})) AS last_row"),
            expr(f"int(floor({left} / {SEGMENT_SIZE})) AS first_segment"),
            expr(f"int(floor({right} / {SEGMENT_SIZE})) AS last_segment"),
        )
    )


def _padded_range_exprs(position: str, size: str) -> list[str]:
    """Return SQL for the corners' padded range, clamped to one cell outside the raster.

    The padding allows half a cell for the kernel and 1% for edge curvature.
    """
    margin = f"(0.6D + 0.01D * (max({position}) - min({position})))"
    bounds = f"min({position}) - {margin}", f"max({position}) + {margin}"
    return [f"greatest(-1D, least(double({size}), {bound}))" for bound in bounds]


def compute_source_position(
    points: DataFrame, source: str, in_degrees: bool
) -> tuple[DataFrame, str, str]:
    """Return the points and SQL for their fractional column and row in the raster described by the struct `source`."""
    x, y = "lon", "lat"
    if not in_degrees:
        # Converting to WGS84 is a no-op. The EPSG codes go in separate columns because Spark 4.1 may prune a struct
        # too early if a generator reads it.
        with_crs = points.selectExpr(
            "*",
            f"{source}.epsg = epsg AS _same",
            f"if(_same, {WGS84}, {source}.epsg) AS _to",
        )
        x, y = "source_x", "source_y"
        projected = projection.from_degrees(
            with_crs, "if(_same, x, lon)", "if(_same, y, lat)", "_to", into=(x, y)
        )
        points = projected.drop("_same", "_to")
    return points, *coordinates_to_cell(points, source, x, y)


def _nearest(values: str, frame: str) -> tuple[dict[str, str], str]:
    return {}, "_own"


def _bilinear(values: str, frame: str) -> tuple[dict[str, str], str]:
    """Interpolate by adding weighted neighbour deltas to the containing cell, preserving constant fields exactly."""
    steps = {
        "_a": "abs(_u - _col - 0.5D)",
        "_b": "abs(_v - _row - 0.5D)",
        "_across": "if(_u - _col < 0.5D, -1, 1)",
        "_down": f"if(_v - _row < 0.5D, -1, 1) * {frame}.stride",
    }
    neighbours = {
        "_across": "_a * (1D - _b)",
        "_down": "(1D - _a) * _b",
        "_across + _down": "_a * _b",
    }
    weighted_deltas = []
    weights = ["(1D - _a) * (1D - _b)"]
    for n, (offset, weight) in enumerate(neighbours.items()):
        steps[f"_next{n}"] = f"get({values}, _at + {offset})"
        weighted_deltas.append(f"coalesce({weight} * (_next{n} - _own), 0D)")
        weights.append(f"if(_next{n} IS NULL, 0D, {weight})")
    return steps, f"_own + ({' + '.join(weighted_deltas)}) / ({' + '.join(weights)})"


_KERNELS = {"bilinear": _bilinear, "nearest": _nearest}
