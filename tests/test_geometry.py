import json
import math

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from hazegrid import Settings
from hazegrid.functions import projection
from hazegrid.operators import boundaries, grids, rasters, sampling
from hazegrid.operators.rasters import Raster
from hazegrid.operators.tiles import Tiles
from hazegrid.plans import geometry
from tests import awkward_tables
from tests.awkward_tables import multipolygon, polygon, ring

GRID_SCHEMA = "city_id BIGINT, epsg INT, x0 DOUBLE, y0 DOUBLE, cell_size DOUBLE, width INT, height INT"


def features(spark, *geometries, crs="EPSG:4326"):
    rows = [
        (1, feature_id, crs, geojson) for feature_id, geojson in enumerate(geometries)
    ]
    return boundaries.parse(
        spark.createDataFrame(
            rows, "city_id BIGINT, feature_id BIGINT, crs STRING, geojson STRING"
        )
    )


def test_utm_zone_epsg_codes(spark):
    expected = {
        (77.1, 28.6): 32643,
        (151.2, -33.9): 32756,
        (180.0, 0.0): 32660,
        (-180.0, -1.0): 32701,
        (78.0, 5.0): 32644,
    }
    zones_df = spark.createDataFrame(list(expected), ["lon", "lat"]).select(
        "*", projection.utm_epsg(col("lon"), col("lat"))
    )
    assert {(lon, lat): epsg for lon, lat, epsg in zones_df.collect()} == expected


def test_central_meridian_northing_equals_scaled_arc_length(spark):
    squared_eccentricity = (2 - 1 / 298.257223563) / 298.257223563
    nodes, weights = np.polynomial.legendre.leggauss(40)
    points_df = spark.createDataFrame(
        [(75.0, lat) for lat in (0.0, 12.5, 45.0, 84.0)], ["lon", "lat"]
    )
    for row in projection.from_degrees(points_df, "lon", "lat", "32643").collect():
        half_lat = math.radians(row.lat) / 2
        sines = np.sin(half_lat * (nodes + 1))
        meridian_radius = (
            6_378_137
            * (1 - squared_eccentricity)
            / (1 - squared_eccentricity * sines**2) ** 1.5
        )
        assert (row.x, row.y) == pytest.approx(
            (500_000, 0.9996 * half_lat * weights @ meridian_radius), abs=1e-6, rel=0
        )


def test_projection_round_trips_far_outside_zone(spark):
    points_df = spark.range(10_000).selectExpr(
        "55 + id % 100 * 0.4D AS lon0", "-79 + id div 100 * 1.6D AS lat0"
    )
    points_df = points_df.withColumn("epsg", expr("if(lat0 < 0, 32743, 32643)"))
    round_trip_df = projection.to_degrees(
        projection.from_degrees(points_df, "lon0", "lat0", "epsg"), "x", "y", "epsg"
    )
    assert (
        round_trip_df.selectExpr("max(hypot(lon - lon0, lat - lat0))").first()[0]
        < 1e-10
    )


def test_grid_dimensions_for_35_km_wide_city(spark, tmp_path):
    angles = [2 * math.pi * (vertex % 128) / 128 for vertex in range(129)]
    circle = polygon(
        [
            [77.1 + 0.17 * math.cos(angle), 28.6 + 0.17 * math.sin(angle)]
            for angle in angles
        ]
    )
    data_dir = awkward_tables.write(
        tmp_path, {"boundaries": [(1, 1, "Town", None, "EPSG:4326", circle)]}
    )
    assert geometry.common_grids(spark, data_dir).select(
        "epsg", "width", "height"
    ).collect() == [(32643, 330, 387)]
    assert geometry.clipped_grids(spark, data_dir).select(
        "width", "height"
    ).collect() == [(330, 377)]
    assert (
        geometry.common_grids(spark, data_dir, Settings(resolution_m=1000))
        .first()
        .width
        == 37
    )
    assert (
        geometry.clipped_grids(spark, data_dir, Settings(grid_on_all_corners=True))
        .first()
        .width
        >= 333
    )


def test_invalid_features_are_rejected_with_a_reason(spark):
    square = ring(77, 28, 0.1, corners=4)
    expected = {
        polygon(square): None,
        None: "no geometry",
        polygon(): "empty geometry",
        multipolygon([]): "empty geometry",
        '{"type": "LineString", "coordinates": [[1, 2], [3, 4]]}': "not a polygon",
        polygon(square)[:-1]: "malformed geometry",
        polygon(square[:-1]): "malformed geometry",
        polygon([[1], [2], [3], [1]]): "malformed geometry",
        polygon(*square): "malformed geometry",
        "{}": "malformed geometry",
        polygon(ring(400_000, 2_500_000, 900)): "impossible coordinates",
    }
    assert [
        row.rejection
        for row in features(spark, *expected).orderBy("feature_id").collect()
    ] == list(expected.values())


def test_outline_deduplicates_polygons_and_uses_degrees(spark):
    main = [ring(500_000, 0, 900), ring(500_000, 0, 200)]
    exclave = [ring(505_000, 0, 100)]
    parsed_df = features(
        spark, multipolygon(main, exclave), polygon(*main), None, crs="EPSG:32643"
    )
    [city] = boundaries.dissolve(parsed_df).collect()
    outline = json.loads(city.outline)
    assert (city.n_features, city.n_rejected, outline["type"]) == (2, 1, "MultiPolygon")
    assert sorted(map(len, outline["coordinates"])) == [1, 2]
    lons = [lon for rings in outline["coordinates"] for lon, _ in rings[0]]
    assert (
        (city.lon_min, city.lon_max)
        == (min(lons), max(lons))
        == pytest.approx((74.992, 75.046), abs=1e-3)
    )


def test_cities_without_grid_are_classified_by_reason(spark):
    cities_df = spark.range(1, 4).toDF("city_id")
    reasons_df = grids.find_cities_without_grid(
        cities_df, cities_df.filter("city_id < 3"), cities_df.filter("city_id = 1")
    )
    assert dict(reasons_df.collect()) == {
        2: "boundary misses its grid",
        3: "no usable boundary",
    }


def test_cell_indices_round_half_to_even_by_default(spark):
    positions = [-0.6, -0.5, 0.6, 1.5, 2.5, 3.5, math.nan, math.inf]
    points_df = spark.createDataFrame(
        [(x, 0.0, (4, 1)) for x in positions],
        "grid_x DOUBLE, grid_y DOUBLE, grid STRUCT<width INT, height INT>",
    )
    assert [row.col_idx for row in sampling.with_cell_indices(points_df).collect()] == [
        None,
        0,
        1,
        2,
        2,
        None,
        None,
        None,
    ]
    assert [
        row.col_idx for row in sampling.with_cell_indices(points_df, "floor").collect()
    ] == [None, None, 0, 1, 2, 3, None, None]


def make_planar_raster(spark, step: float, size: int, south_up: bool = False) -> Raster:
    """Build a raster centred on (77.1, 28.6) with values 300 * lon - 200 * lat."""
    x0 = 77.1 - step * size / 2
    dy = step if south_up else -step
    y0 = 28.6 - dy * size / 2
    header_df = spark.createDataFrame(
        [(1, 4326, x0, y0, step, dy, size, size)],
        "city_id BIGINT, epsg INT, x0 DOUBLE, y0 DOUBLE, dx DOUBLE, dy DOUBLE, width INT, height INT",
    )
    cells_df = spark.range(size * size).selectExpr(
        "1L AS city_id",
        f"int(id div {size}) AS row_idx",
        f"int(id % {size}) AS col_idx",
        f"300 * ({x0}D + (col_idx + 0.5D) * {step}D) - 200 * ({y0}D + (row_idx + 0.5D) * {dy}D) AS value",
    )
    return Raster(header_df, rasters.pack_segments(cells_df, "value"))


@pytest.mark.parametrize(
    ("cell_size", "cells_across", "step", "size", "south_up"),
    [
        (100.0, 150, 0.01, 30, False),
        (100.0, 150, 0.0009, 220, True),
        (100.0, 70, 0.0001, 800, False),
        (9000.0, 70, 0.02, 400, False),
    ],
    ids=["coarse source", "south-up source", "very fine source", "very coarse target"],
)
def test_bilinear_resampling_reproduces_a_plane_across_tiles(
    spark, cell_size, cells_across, step, size, south_up
):
    half_extent = cell_size * cells_across / 2
    grid_df = spark.createDataFrame(
        [
            (
                1,
                32643,
                705_350 - half_extent,
                3_165_500 + half_extent,
                cell_size,
                cells_across,
                cells_across,
            )
        ],
        GRID_SCHEMA,
    )
    tiles = Tiles.over(grid_df)
    patches = tiles.patches(make_planar_raster(spark, step, size, south_up), "value")
    cells_df = tiles.read(patches).cells()
    n_values, max_error = cells_df.selectExpr(
        "count(value)", "max(abs(value - (300 * lon - 200 * lat)))"
    ).first()
    assert n_values == cells_across**2
    assert max_error < 1e-8
    assert patches.rows.selectExpr("max(size(value_patch.cells))").first()[0] < 400**2


def test_unknown_resampling_method_raises(spark):
    with pytest.raises(ValueError, match="cubic"):
        Tiles.over(spark.createDataFrame([], GRID_SCHEMA), tasks=1).patches(
            make_planar_raster(spark, 0.01, 2), "value", "cubic"
        )
