"""Validate and profile source raster cells, and pack them for resampling.

A *georeference* is `epsg`, `x0`, `y0`, `dx`, `dy`, `width` and `height`. Cell (`row_idx`, `col_idx`) has its centre at
`x0 + (col_idx + 0.5) * dx` and `y0 + (row_idx + 0.5) * dy`. A rotated or sheared raster also has the affine terms
`x_per_row` and `y_per_col`: the x offset per row and the y offset per column. A missing value is null, never NaN.

A *window* of a city's raster spans `first_row` to `last_row` and `first_segment` to `last_segment`.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    count,
    count_if,
    expr,
    isnull,
    lit,
    nanvl,
    when,
)

from hazegrid.functions import projection, zorder
from hazegrid.functions.formulas import percentage, sum_or_zero
from hazegrid.operators.grids import explode_grid_rows
from hazegrid.settings import Range
from hazegrid.sorted_store import ROWS_PER_PAGE, KeyPrefixSet, SortedTable
from hazegrid.storage import checkpoint, save

GEOREFERENCE_COLUMNS = ["epsg", "x0", "y0", "dx", "dy", "width", "height"]
ROTATION_COLUMNS = ["x_per_row", "y_per_col"]
WINDOW_COLUMNS = ["city_id", "first_row", "last_row", "first_segment", "last_segment"]
SEGMENT_SIZE = 16  # cells
_SEGMENT_KEY = ["city_id", "row_idx", "segment"]


@dataclass(frozen=True)
class Raster:
    """One raster per city, or per city and `month`, packed for the resampler's join.

    `grids` has one georeference per layer and an optional `nodata` value. `segments` splits each raster row into runs
    of `SEGMENT_SIZE` cells, stored in the array `cells`, so shuffles move a sixteenth of the rows. Segments without a
    `city_id` form a single raster shared by all cities in `grids`.
    """

    grids: DataFrame
    segments: DataFrame
    in_degrees: bool = (
        False  # every layer is known to be in WGS84, so readers can skip reprojection
    )
    fetch: Callable[[KeyPrefixSet], DataFrame] | None = (
        None  # reads segments by key prefix, if stored in Z-order
    )
    is_cut_out: bool = False

    @classmethod
    def stored(
        cls,
        grids: DataFrame,
        path: str,
        to_segments: Callable[[DataFrame], DataFrame],
        in_degrees: bool = False,
    ) -> Self:
        """Open a raster backed by the table at `path`. If it is Z-ordered, windowed reads use data skipping."""
        spark = grids.sparkSession
        if not SortedTable.exists(spark, path):
            return cls(grids, to_segments(spark.read.parquet(path)), in_degrees)
        table = SortedTable.open(spark, path)
        return cls(
            grids,
            to_segments(table.rows),
            in_degrees,
            lambda prefixes: to_segments(table.within(prefixes).rows),
        )

    def save(self, folder: str) -> None:
        """Write the grids and the Z-ordered segments, so they can be loaded without repacking."""
        save(self.grids, f"{folder}/grids")
        keyed_segments = self.segments.withColumn("place", self._place)
        SortedTable.write(
            keyed_segments, f"{folder}/segments", ROWS_PER_PAGE // SEGMENT_SIZE
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str, in_degrees: bool = False) -> Self:
        """Load a raster written by `save`."""
        grids = spark.read.parquet(f"{folder}/grids")
        return cls.stored(
            grids, f"{folder}/segments", lambda df: df.drop("place"), in_degrees
        )

    @property
    def _owner(self) -> str | None:
        return "city_id" if "city_id" in self.segments.columns else None

    @property
    def _place(self) -> Column:
        return zorder.place(col=f"segment * {SEGMENT_SIZE}", city=self._owner)

    @property
    def monthly(self) -> bool:
        return "month" in self.segments.columns

    @property
    def layer_key(self) -> list[str]:
        return ["city_id", "month"] if self.monthly else ["city_id"]

    def pruned(self, windows: DataFrame) -> Self:
        """Prune segments that are far from all `windows`, before any packing or shuffling.

        If the raster is stored in Z-order, the pruned data is skipped at read time.
        """
        if self.is_cut_out:
            return self
        col_range = f"first_segment * {SEGMENT_SIZE}", f"last_segment * {SEGMENT_SIZE}"
        prefixes = KeyPrefixSet.of(
            zorder.explode_zorder_keys(
                windows, ("first_row", "last_row"), col_range, self._owner
            )
        )
        return replace(
            self,
            segments=prefixes.keep(
                self.fetch(prefixes) if self.fetch else self.segments, self._place
            ),
        )

    def cut_out(self, *windows: DataFrame) -> Self:
        """Read, pack and checkpoint the segments for all `windows` once. The result is valid only for those windows."""
        pruned_raster = self.pruned(
            reduce(DataFrame.union, (df.select(WINDOW_COLUMNS) for df in windows))
        )
        return replace(
            pruned_raster, segments=checkpoint(pruned_raster.segments), is_cut_out=True
        )

    def sources(self) -> DataFrame:
        """Return one row per layer, with its georeference and `nodata` in the struct `source`."""
        fields = [
            *GEOREFERENCE_COLUMNS,
            *(name for name in ROTATION_COLUMNS if name in self.grids.columns),
        ]
        nodata = "nodata" if "nodata" in self.grids.columns else "NULL"
        source = f"struct({', '.join(fields)}, double({nodata}) AS nodata) AS source"
        return self.grids.selectExpr(*self.layer_key, source)

    def read_windows(self, windows: DataFrame) -> DataFrame:
        """Explode `windows`, which must include `source`, to one row per `row_idx` and `segment`, and `read` them."""
        window_rows = windows.selectExpr(
            "*", "explode(sequence(first_row, last_row)) AS row_idx"
        )
        return self.read(
            window_rows.selectExpr(
                "*", "explode(sequence(first_segment, last_segment)) AS segment"
            )
        )

    def read(self, requested_segments: DataFrame) -> DataFrame:
        """Add `cells` to rows of `sources` that specify a `row_idx` and `segment`.

        Cells that are missing, out of bounds or equal to `nodata` are null. Headers are joined to cells per segment,
        so a large raster never becomes a hot key.
        """
        on_grid = f"if(row_idx >= 0 AND row_idx < source.height, source.width - segment * {SEGMENT_SIZE}, 0)"
        slots = (
            f"if({slot} < _on_grid, nullif(get(cells, {slot}), _nodata), NULL)"
            for slot in range(SEGMENT_SIZE)
        )
        join_key = [
            name
            for name in (*self.layer_key, "row_idx", "segment")
            if name in self.segments.columns
        ]
        return (
            requested_segments.join(self.segments.hint("merge"), join_key, "left")
            .selectExpr("*", f"{on_grid} AS _on_grid", "source.nodata AS _nodata")
            .selectExpr(
                "* EXCEPT (cells, _on_grid, _nodata)",
                f"array({', '.join(slots)}) AS cells",
            )
        )

    def cells(self, column: str, *header_fields: str) -> DataFrame:
        """Return exactly one row per grid cell, with its value as `column` and the requested georeference fields."""
        header_columns = [f"source.{name}" for name in header_fields]
        grid_rows = explode_grid_rows(
            self.sources().selectExpr("*", "source.width", "source.height")
        )
        return (
            self.read(
                grid_rows.selectExpr(
                    "*",
                    f"explode(sequence(0, int((width - 1) div {SEGMENT_SIZE}))) AS segment",
                )
            )
            .selectExpr(
                "*",
                f"posexplode(slice(cells, 1, width - segment * {SEGMENT_SIZE})) AS (slot, {column})",
            )
            .selectExpr(
                *self.layer_key,
                "row_idx",
                f"segment * {SEGMENT_SIZE} + slot AS col_idx",
                column,
                *header_columns,
            )
        )


def store_by_place(
    cells: DataFrame, path: str, city: str | None = "city_id", observed: Sequence = ()
) -> SortedTable:
    """Write cells in Z-order, per `city` or as a single shared raster. See `Raster.stored`."""
    return SortedTable.write(
        cells, path, observed=observed, place=zorder.place(city=city)
    )


def is_rotated(df: DataFrame, source: str) -> bool:
    """Return whether the georeference in the struct `source` has rotation terms."""
    return ROTATION_COLUMNS[0] in df.select(f"{source}.*").columns


def cell_to_coordinates(
    df: DataFrame, source: str, col: str, row: str
) -> tuple[str, str]:
    """Return SQL expressions for the x and y of a fractional column and row in the georeference `source`."""
    x = f"{source}.x0 + {col} * {source}.dx"
    y = f"{source}.y0 + {row} * {source}.dy"
    if is_rotated(df, source):
        x = f"{x} + {row} * {source}.x_per_row"
        y = f"{y} + {col} * {source}.y_per_col"
    return f"({x})", f"({y})"


def coordinates_to_cell(df: DataFrame, source: str, x: str, y: str) -> tuple[str, str]:
    """Return SQL expressions for the fractional column and row of a point in the CRS of the georeference `source`."""
    x_offset = f"({x} - {source}.x0)"
    y_offset = f"({y} - {source}.y0)"
    if not is_rotated(df, source):
        return f"{x_offset} / {source}.dx", f"{y_offset} / {source}.dy"
    determinant = f"{source}.dx * {source}.dy - {source}.x_per_row * {source}.y_per_col"
    return (
        f"try_divide({x_offset} * {source}.dy - {y_offset} * {source}.x_per_row, {determinant})",
        f"try_divide({y_offset} * {source}.dx - {x_offset} * {source}.y_per_col, {determinant})",
    )


def parse_headers(raster_grids: DataFrame) -> DataFrame:
    """Replace each raster header's `crs` with its `epsg` code. A missing CRS defaults to WGS84."""
    epsg = when(isnull("crs"), projection.WGS84).otherwise(
        projection.epsg_code(F.col("crs"))
    )
    return raster_grids.withColumn("epsg", epsg).drop("crs")


def parse_affine_headers(grids: DataFrame) -> DataFrame:
    """Like `parse_headers`, for affine transforms x = `a` col + `b` row + `c` and y = `d` col + `e` row + `f`."""
    renames = {
        "a": "dx",
        "b": "x_per_row",
        "c": "x0",
        "d": "y_per_col",
        "e": "dy",
        "f": "y0",
    }
    return parse_headers(grids).withColumnsRenamed(renames)


def with_extent(georeferences: DataFrame) -> DataFrame:
    """Add each raster's bounding box, with min and max ordered regardless of axis direction."""
    return georeferences.selectExpr(
        "*",
        "least(x0, x0 + width * dx) AS x_min",
        "least(y0, y0 + height * dy) AS y_min",
        "greatest(x0, x0 + width * dx) AS x_max",
        "greatest(y0, y0 + height * dy) AS y_max",
    )


def validate(
    cells: DataFrame, column: str, valid_range: Range, mask: bool = True
) -> DataFrame:
    """Flag missing and out-of-range cells. NaN becomes null, as do out-of-range values if `mask` is set."""
    value = nanvl(F.col(column).cast("double"), lit(None))
    return cells.withColumns(
        {
            column: when(value.between(*valid_range), value) if mask else value,
            "_flag_missing": value.isNull(),
            "_flag_out_of_range": coalesce(~value.between(*valid_range), lit(False)),
        }
    )


def profile(
    validated: DataFrame,
    column: str,
    by: Sequence[str],
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Count the cells that were missing or out of range before masking, and summarise the remaining values."""
    stats = validated.groupBy(*by).agg(
        count("*").alias("n_cells"),
        count_if("_flag_missing").alias("n_missing"),
        count_if("_flag_out_of_range").alias("n_out_of_range"),
        F.min(column).alias("min"),
        F.max(column).alias("max"),
        avg(column).alias("mean"),
        sum_or_zero(column).alias("total"),
        *extra_aggs,
    )
    return stats.withColumns(
        {
            f"pct_{check}": coalesce(percentage(f"n_{check}", "n_cells", 3), lit(0.0))
            for check in ("missing", "out_of_range")
        }
    )


def pack_segments(
    cells: DataFrame, column: str, layer_key: Sequence[str] = ("city_id",)
) -> DataFrame:
    """Pivot cells into segments. Using a plain aggregate allows partial aggregation before the shuffle."""
    slots = ", ".join(
        f"max(if(slot = {slot}, value, NULL))" for slot in range(SEGMENT_SIZE)
    )
    return (
        cells.filter("col_idx >= 0")
        .selectExpr(
            *layer_key,
            "row_idx",
            f"int(col_idx div {SEGMENT_SIZE}) AS segment",
            f"col_idx % {SEGMENT_SIZE} AS slot",
            f"double({column}) AS value",
        )
        .groupBy(*layer_key, "row_idx", "segment")
        .agg(expr(f"array({slots}) AS cells"))
    )


def split_strips(strips: DataFrame, column: str) -> DataFrame:
    """Split whole raster rows, stored as arrays, into segments without a shuffle."""
    exploded = strips.selectExpr(
        "*",
        f"explode(sequence(0, int((size({column}) - 1) div {SEGMENT_SIZE}))) AS segment",
    )
    slice_expr = f"slice({column}, segment * {SEGMENT_SIZE} + 1, {SEGMENT_SIZE})"
    return exploded.selectExpr(
        *_SEGMENT_KEY, f"cast({slice_expr} AS ARRAY<DOUBLE>) AS cells"
    )
