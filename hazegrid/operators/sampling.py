"""Sample aligned rasters at points given by `latitude` and `longitude`."""

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, explode, struct

from hazegrid.functions import projection
from hazegrid.functions.formulas import with_formulas
from hazegrid.operators.grids import GRID_COLUMNS
from hazegrid.operators.salting import join_replicated_lookup

CELL_KEY = ["city_id", "row_idx", "col_idx"]
LAYER_CELL_KEY = ["city_id", "month", "row_idx", "col_idx"]

# 'round' selects the cell with the nearest top-left corner (rounding half to even), which is often a neighbour of the
# cell containing the point. The station-month table uses this rule. 'floor' selects the cell containing the point.
IndexRule = Literal["round", "floor"]
_INDEX_FUNCTIONS = {"round": "rint", "floor": "floor"}

_BUCKET_DEGREES = 0.05  # about the size of a town


def place(points: DataFrame, grids: DataFrame, how: str = "inner") -> DataFrame:
    """Project points onto their city's grid. Points in cities without a grid are kept only with `how="left"`.

    Adds the struct `grid`, plus `grid_x` and `grid_y`, the position in cells from its top-left corner. Invalid
    coordinates get a null position.
    """
    salt_by = "row_id" if "row_id" in points.columns else "latitude, longitude"
    grid_lookup = grids.select("city_id", struct(*GRID_COLUMNS[1:]).alias("grid"))
    with_grid = join_replicated_lookup(points, grid_lookup, ["city_id"], salt_by, how)
    longitude = "if(abs(latitude) <= 90 AND abs(longitude) <= 180, longitude, NULL)"
    return projection.from_degrees(
        with_grid, longitude, "latitude", "grid.epsg", into=("_x", "_y")
    ).selectExpr(
        "* EXCEPT (_x, _y)",
        "(_x - grid.x0) / grid.cell_size AS grid_x",
        "(grid.y0 - _y) / grid.cell_size AS grid_y",
    )


def with_cell_indices(points: DataFrame, rule: IndexRule = "round") -> DataFrame:
    """Add `row_idx` and `col_idx` to points projected by `place`. Both are null outside the grid."""
    steps = {
        "_row": f"{_INDEX_FUNCTIONS[rule]}(nanvl(grid_y, NULL))",
        "_col": f"{_INDEX_FUNCTIONS[rule]}(nanvl(grid_x, NULL))",
        "_on_grid": "_row >= 0 AND _row < grid.height AND _col >= 0 AND _col < grid.width",
    }
    return with_formulas(
        points,
        steps,
        {f"{axis}_idx": f"if(_on_grid, int(_{axis}), NULL)" for axis in ("row", "col")},
    )


def sample(
    points: DataFrame, cells: DataFrame, column: str, output_column: str
) -> DataFrame:
    """Left-join `column` to each point as `output_column`, matching on cell and, if `cells` has one, on month."""
    join_key = [*CELL_KEY, "month"] if "month" in cells.columns else CELL_KEY
    return points.join(
        cells.select(*join_key, col(column).alias(output_column)), join_key, "left"
    )


def expand_by_month(df: DataFrame, months: DataFrame, salt_by: str) -> DataFrame:
    """Explode each row into one row per `month` listed for its city in `months`."""
    city_months = months.groupBy("city_id").agg(collect_list("month").alias("month"))
    return join_replicated_lookup(df, city_months, ["city_id"], salt_by).withColumn(
        "month", explode("month")
    )


def find_containing_city(positions: DataFrame, envelopes: DataFrame) -> DataFrame:
    """Assign each distinct row of `positions` the smallest `city_id` whose envelope contains it; drop unmatched rows.

    Envelopes are exploded to every bucket they overlap, which turns the range join into an equi-join.
    """

    def bucket(degrees: str) -> str:
        return f"floor({degrees} / {_BUCKET_DEGREES}D)"

    envelope_buckets = envelopes.selectExpr(
        "*",
        f"explode(sequence({bucket('lat_min')}, {bucket('lat_max')})) AS lat_bucket",
    ).selectExpr(
        "*",
        f"explode(sequence({bucket('lon_min')}, {bucket('lon_max')})) AS lon_bucket",
    )
    bucketed = positions.selectExpr(
        "*",
        f"{bucket('latitude')} AS lat_bucket",
        f"{bucket('longitude')} AS lon_bucket",
    )
    return (
        join_replicated_lookup(
            bucketed,
            envelope_buckets,
            ["lat_bucket", "lon_bucket"],
            "latitude, longitude",
        )
        .filter(
            "latitude BETWEEN lat_min AND lat_max AND longitude BETWEEN lon_min AND lon_max"
        )
        .groupBy(*positions.columns)
        .agg(F.min("city_id").alias("city_id"))
    )
