"""Operators for satellite cubes: rows of `city_id`, `month`, `lat`, `lon` and `pm25`, located only by coordinates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_format,
    explode,
    expr,
    lit,
    row_number,
    sequence,
)

from hazegrid.functions.calendar import month_start
from hazegrid.functions.projection import WGS84
from hazegrid.operators import rasters
from hazegrid.operators.rasters import Raster


def build_axis_indices(cells: DataFrame) -> DataFrame:
    """Index each city's distinct coordinates from 0, with longitudes and months ascending and latitudes descending.

    All three axes are extracted in a single scan. Each window partition holds one axis of one city, so its size scales
    with the axis length rather than the cell count.
    """
    coordinates = cells.selectExpr(
        "city_id",
        "stack(3, 'lon', lon, 'lat', lat, 'month', double(unix_date(month))) AS (axis, coordinate)",
    ).distinct()
    axis_window = Window.partitionBy("city_id", "axis").orderBy(
        expr("if(axis = 'lat', -coordinate, coordinate)")
    )
    return coordinates.withColumn("position", row_number().over(axis_window) - 1)


def months(cube_axes: DataFrame) -> DataFrame:
    """Return each city's months, including those without a valid cell."""
    return cube_axes.filter("axis = 'month'").selectExpr(
        "city_id", "date_from_unix_date(int(coordinate)) AS month"
    )


def infer_georeferences(cube_axes: DataFrame) -> DataFrame:
    """Infer a north-up georeference for each cube with at least two longitudes and two latitudes."""
    lon = "if(axis = 'lon', coordinate, NULL)"
    lat = "if(axis = 'lat', coordinate, NULL)"
    extents = cube_axes.groupBy("city_id").agg(
        expr(f"int(count({lon})) AS width"),
        expr(f"int(count({lat})) AS height"),
        expr(f"min({lon}) AS west"),
        expr(f"max({lat}) AS north"),
        expr(f"try_divide(max({lon}) - min({lon}), count({lon}) - 1) AS dx"),
        expr(f"try_divide(min({lat}) - max({lat}), count({lat}) - 1) AS dy"),
    )
    return extents.filter("width > 1 AND height > 1").selectExpr(
        "city_id",
        f"{WGS84} AS epsg",
        "west - dx / 2 AS x0",
        "north - dy / 2 AS y0",
        "dx",
        "dy",
        "width",
        "height",
    )


def layers(cube_axes: DataFrame) -> DataFrame:
    """Return one row per city and month with the cube's georeference, or nulls if it has none."""
    return months(cube_axes).join(infer_georeferences(cube_axes), "city_id", "left")


def with_indices(
    cells: DataFrame, cube_axes: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add `row_idx` and `col_idx`. Each join key covers one row or column of a cube, so no city becomes a hot key."""
    for axis, index_col in (("lon", "col_idx"), ("lat", "row_idx")):
        coordinates = cube_axes.filter(col("axis") == axis)
        index_lookup = coordinates.selectExpr(
            "city_id", f"coordinate AS {axis}", f"position AS {index_col}"
        )
        cells = cells.join(index_lookup, ["city_id", axis], how)
    return cells


def as_raster(validated_cells: DataFrame, cube_axes: DataFrame) -> Raster:
    """Convert the cubes to a `Raster` for resampling."""
    segments = rasters.pack_segments(
        with_indices(validated_cells, cube_axes), "pm25", ["city_id", "month"]
    )
    return Raster(layers(cube_axes), segments, in_degrees=True)


def profile(validated_cells: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the `rasters.profile` statistics plus temporal coverage."""
    coverage_aggs = [
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        count_distinct("month").alias("n_months"),
    ]
    return rasters.profile(validated_cells, "pm25", by, coverage_aggs)


def build_band_lookup(city_months: DataFrame) -> DataFrame:
    """Assign each city's distinct months a 1-based `band` index and a YYYY-MM `label`."""
    return (
        city_months.select("city_id", "month")
        .distinct()
        .select(
            "city_id",
            row_number()
            .over(Window.partitionBy("city_id").orderBy("month"))
            .alias("band"),
            date_format("month", "yyyy-MM").alias("label"),
        )
    )


def find_missing_months(
    validated_cells: DataFrame, additional_cities: DataFrame
) -> DataFrame:
    """Return the city-months in the table's date range that have no valid cell, labelled 'absent' or 'all_invalid'."""
    month_bounds = validated_cells.agg(
        month_start(F.min("month")), month_start(F.max("month"))
    ).first()
    expected_months = sequence(
        *(lit(bound).cast("date") for bound in month_bounds), expr("INTERVAL 1 MONTH")
    )
    valid_counts = validated_cells.groupBy(
        "city_id", month_start("month").alias("month")
    ).agg(count("pm25").alias("n_valid"))
    return (
        valid_counts.select("city_id")
        .unionByName(additional_cities.select("city_id"))
        .distinct()
        .withColumn("month", explode(expected_months))
        .join(valid_counts, ["city_id", "month"], "left")
        .filter("n_valid IS NULL OR n_valid = 0")
        .selectExpr(
            "city_id", "month", "if(n_valid IS NULL, 'absent', 'all_invalid') AS reason"
        )
    )
