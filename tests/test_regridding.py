"""Check area regridding, downsampling, prefix sums, rotated rasters and cube restoration against naive references."""

import datetime
import math
from itertools import pairwise, product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import lit

from hazegrid.operators import downsampling, overlaps, population, rasters
from hazegrid.operators.rasters import Raster
from hazegrid.operators.tiles import Tiles
from hazegrid.plans import catchments, network_audit, regridding, resampling, sql
from tests import awkward_tables
from tests.comparison import assert_same_rows, run_sql

WEST, NORTH = 500_000.0, 3_000_000.0


def make_target_grid(spark, cell_size: float, n_cells: int):
    return spark.sql(
        f"""SELECT 1L AS city_id, 32643 AS epsg, {WEST}D AS x0, {NORTH}D AS y0, {cell_size}D AS cell_size,
                                {n_cells} AS width, {n_cells} AS height"""
    )


def make_raster(spark, values: np.ndarray, affine: tuple) -> Raster:
    """Build a raster in the target grid's UTM zone. NaN marks a missing value."""
    header = {
        "city_id": 1,
        "crs": "EPSG:32643",
        **dict(zip("abcdef", map(float, affine))),
    }
    grids_df = spark.createDataFrame([header]).withColumns(
        dict(zip(("height", "width"), map(lit, values.shape)))
    )
    rows, cols = np.indices(values.shape, np.int32).reshape(2, -1)
    cells_df = spark.createDataFrame(
        pd.DataFrame(
            {"city_id": 1, "row_idx": rows, "col_idx": cols, "n": values.ravel()}
        )
    )
    return Raster(
        rasters.parse_affine_headers(grids_df),
        rasters.pack_segments(rasters.validate(cells_df, "n", (-1e9, 1e9)), "n"),
    )


def rotated_affine(
    cell_size: float, degrees: float, x: float, y: float, shear: float = 0.0
) -> tuple:
    cos = cell_size * math.cos(math.radians(degrees))
    sin = cell_size * math.sin(math.radians(degrees))
    return cos, sin + shear, x, sin, -cos, y


def apply_affine(affine: tuple, col, row):
    a, b, c, d, e, f = affine
    return a * col + b * row + c, d * col + e * row + f


def clip_to_half_plane(polygon: list, axis: int, limit: float, side: int) -> list:
    """Clip a polygon to an axis-aligned half-plane (one Sutherland-Hodgman step)."""
    clipped = []
    for p, q in pairwise(polygon + polygon[:1]):
        if side * (p[axis] - limit) >= 0:
            clipped.append(p)
        if (p[axis] - limit) * (q[axis] - limit) < 0:
            t = (limit - p[axis]) / (q[axis] - p[axis])
            clipped.append((p[0] + t * (q[0] - p[0]), p[1] + t * (q[1] - p[1])))
    return clipped


def polygon_area(polygon: list) -> float:
    return (
        abs(sum(p[0] * q[1] - p[1] * q[0] for p, q in pairwise(polygon + polygon[:1])))
        / 2
    )


@pytest.mark.parametrize(
    "affine",
    [
        rotated_affine(270, 25, WEST - 2500, NORTH - 700, shear=40),
        (30, 0, WEST + 5800, 0, 30, NORTH - 7100),
    ],
    ids=["coarse, turned and sheared", "fine and south-up, with coinciding edges"],
)
def test_overlap_weights_match_polygon_clipping(spark, affine):
    values = np.random.default_rng(1).choice([np.nan, 0, 3, 50.5, 700], (40, 40))
    expected, contained_cells = {}, []
    for row, col in np.argwhere(~np.isnan(values)).tolist():
        corners = (
            apply_affine(affine, col + d_col, row + d_row)
            for d_col, d_row in [(0, 0), (1, 0), (1, 1), (0, 1)]
        )
        us, vs = zip(
            *(cell := [((x - WEST) / 100, (NORTH - y) / 100) for x, y in corners])
        )
        if 0 <= min(us + vs) and max(us + vs) <= 70:
            contained_cells.append((row, col))
        bbox_ranges = (
            range(max(0, math.floor(min(coords))), min(70, math.ceil(max(coords))))
            for coords in (vs, us)
        )
        for target_row, target_col in product(*bbox_ranges):
            clipped = [(u - target_col, v - target_row) for u, v in cell]
            for axis, (limit, side) in product((0, 1), [(0, 1), (1, -1)]):
                clipped = clip_to_half_plane(clipped, axis, limit, side)
            if polygon_area(clipped) >= 1e-10:
                expected[row, col, target_row, target_col] = polygon_area(
                    clipped
                ) / polygon_area(cell), polygon_area(clipped)

    tiles = Tiles.over(make_target_grid(spark, 100, 70))
    source = make_raster(spark, values, affine)
    weights = (
        overlaps.compute_overlap_weights(tiles, source)
        .toPandas()
        .drop(columns="city_id")
    )
    weights = weights.set_index(
        ["source_row", "source_col", "row_idx", "col_idx"]
    ).sort_index()
    assert weights.index.tolist() == sorted(expected)
    np.testing.assert_allclose(
        weights, [expected[key] for key in weights.index], atol=1e-10
    )
    share_sums = weights.source_share.groupby(level=[0, 1]).sum()
    assert 300 < len(contained_cells) < len(share_sums) and np.allclose(
        share_sums[contained_cells], 1, rtol=0, atol=1e-9
    )

    people, coverage = np.zeros((2, 70, 70))
    for (row, col, target_row, target_col), (
        source_share,
        target_share,
    ) in expected.items():
        people[target_row, target_col] += values[row, col] * source_share
        coverage[target_row, target_col] += target_share
    cells = (
        overlaps.regrid(tiles, source, "people")
        .toPandas()
        .sort_values(["row_idx", "col_idx"])
    )
    np.testing.assert_allclose(
        cells.people, np.where(coverage > 0, people, np.nan).ravel(), atol=1e-7
    )
    np.testing.assert_allclose(cells.covered_share, coverage.ravel(), atol=1e-9)


def test_regridding_conserves_population_within_each_grid(spark, awkward_dir, tmp_path):
    dirs = f"{tmp_path}/out", f"{tmp_path}/reports"
    cells = regridding.regrid_population_by_area(spark, awkward_dir, *dirs).toPandas()
    corners = run_sql(
        f"""
        WITH points AS (
            SELECT city_id, row_idx, col_idx, people, g.epsg, r.epsg = g.epsg AS is_same, g.x0, g.y0, g.width, g.height,
                   unnest([0, 1, 2, 3]) AS corner, r.x0 + (col_idx + unnest([0, 1, 1, 0])) * dx AS lon,
                   r.y0 + (row_idx + unnest([0, 0, 1, 1])) * dy AS lat
            FROM ({sql.statement("validate_population")}) JOIN ({sql.statement("common_grids")}) g USING (city_id)
            JOIN ({sql.statement("raster_georeferences")}) r USING (city_id)
            WHERE layer = 'population' AND people IS NOT NULL AND r.epsg IS NOT NULL
        )
        SELECT city_id, people, width, height,
               list([(if(is_same, lon, x) - x0) / 100, (y0 - if(is_same, lat, y)) / 100] ORDER BY corner) AS cell
        FROM ({sql.RELATIONS["utm_from_degrees"]})
        GROUP BY city_id, row_idx, col_idx, people, width, height""",
        awkward_dir,
    )
    expected = dict.fromkeys([1, 2, 3, 4, 6], 0.0)
    for city_id, people, width, height, cell in zip(*corners.to_pydict().values()):
        clipped = cell
        for half_plane in [(0, 0, 1), (0, width, -1), (1, 0, 1), (1, height, -1)]:
            clipped = clip_to_half_plane(clipped, *half_plane)
        expected[city_id] += people * polygon_area(clipped) / polygon_area(cell)

    totals = pd.read_parquet(tmp_path / "reports/population_totals").set_index(
        "city_id"
    )
    assert (
        totals.regridded_total.to_dict() == pytest.approx(expected)
        and (totals.overstates_pct[[1, 2, 3]] > 0).all()
    )
    grid_sizes = (
        pd.read_parquet(tmp_path / "out/grids")
        .set_index("city_id")
        .eval("width * height")
    )
    assert (
        cells.groupby("city_id").size().to_dict()
        == grid_sizes[list(expected)].to_dict()
    )
    assert (
        cells.covered_share.between(0, 1 + 1e-9).all()
        and (cells.people.isna() == (cells.covered_share == 0)).all()
    )


def test_exposure_by_area_is_weighted_by_regridded_city_population(
    spark, awkward_dir, tmp_path
):
    regridding.regrid_population_by_area(spark, awkward_dir, str(tmp_path))
    expected = run_sql(
        f"""
        WITH residents AS (
            SELECT city_id, row_idx - round((whole.y0 - crop.y0) / 100) AS row_idx,
                   col_idx - round((crop.x0 - whole.x0) / 100) AS col_idx, people
            FROM '{tmp_path}/population/*.parquet' JOIN ({sql.statement("common_grids")}) whole USING (city_id)
            JOIN ({sql.statement("clipped_grids")}) crop USING (city_id)
        ), inside AS (
            FROM residents SEMI JOIN ({sql.statement("city_mask")}) USING (city_id, row_idx, col_idx)
        ), paired_cells AS (
            FROM ({sql.statement("align_satellite")}) LEFT JOIN inside USING (city_id, row_idx, col_idx)
        ) {sql.RELATIONS["city_exposure"]}""",
        awkward_dir,
    )
    assert_same_rows(
        network_audit.exposure_by_area(spark, awkward_dir).toArrow(), expected
    )
    by_area, rescaled = (
        table.to_pandas().groupby("city_id").population.first()[[1, 3]]
        for table in (expected, run_sql(sql.statement("city_exposure"), awkward_dir))
    )
    assert (by_area / rescaled).between(0.8, 1, inclusive="neither").all()


def test_downsampled_checkerboard_is_near_mean_and_matches_reference_convolution(spark):
    checkerboard = 100.0 * (np.indices((110, 110)).sum(axis=0) % 2)
    checkerboard[34:37, 44:47] = np.nan
    source = make_raster(
        spark, checkerboard, (100, 0, WEST - 1050, 0, -100, NORTH + 1050)
    )
    grid_df = make_target_grid(spark, 1000, 11)
    windows, tasks = downsampling.kernel_windows(grid_df, source)
    means = (
        downsampling.convolve(windows, source, "mean", tasks)
        .toPandas()
        .sort_values(["row_idx", "col_idx"])
    )

    centres = np.arange(11) * 10 + 15
    kernel = np.maximum(0, 1 - abs(np.arange(110) - centres[:, None]) / 10)
    expected = (
        kernel
        @ np.nan_to_num(checkerboard)
        @ kernel.T
        / (kernel @ ~np.isnan(checkerboard) @ kernel.T)
    )
    expected[2, 3] = expected[10, :] = expected[:, 10] = (
        np.nan
    )  # cell centres on nodata or outside the raster
    np.testing.assert_allclose(means["mean"], expected.ravel())
    assert np.nanmax(abs(expected - 50)) < 0.5
    interpolated = Tiles.over(grid_df).resample(source, "value").toPandas().value
    assert interpolated.max() == pytest.approx(
        0, abs=1e-6
    )  # bilinear sampling uses only four cells, so it aliases


def test_rotated_raster_reproduces_plane_and_footprint_matches_corner_bbox(spark):
    affine = rotated_affine(45, 110, WEST + 9000, NORTH - 21_000, shear=9)
    x, y = apply_affine(affine, *(np.indices((500, 500))[::-1] + 0.5))
    source, grid_df = make_raster(
        spark, plane := 0.3 * (x - WEST) - 0.2 * (y - NORTH), affine
    ), make_target_grid(spark, 100, 90)
    cells = (
        Tiles.over(grid_df)
        .resample(source, "value")
        .select("x", "y", "value")
        .toPandas()
    )
    inverse = np.linalg.inv([affine[:2], affine[3:5]])
    source_coords = inverse @ [cells.x - affine[2], cells.y - affine[5]]
    in_bounds = ((source_coords >= 0) & (source_coords < 500)).all(axis=0)
    interior = cells[((source_coords >= 0.5) & (source_coords <= 499.5)).all(axis=0)]
    assert (
        2000 < len(interior) < len(cells) and (cells.value.notna() == in_bounds).all()
    )
    np.testing.assert_allclose(
        interior.value,
        0.3 * (interior.x - WEST) - 0.2 * (interior.y - NORTH),
        atol=1e-6,
    )

    corners = (
        inverse
        @ (
            np.array([*product([WEST, WEST + 9000], [NORTH, NORTH - 9000])])
            - affine[2::3]
        ).T
    )
    (left, top), (right, bottom) = (
        np.clip(bound, 0, 500).astype(int)
        for bound in (np.floor(corners.min(axis=1)), np.ceil(corners.max(axis=1)))
    )
    [total] = population.compute_footprint_totals(
        population.footprint_windows(grid_df, source), source, 2
    ).collect()
    assert total[1:] == (
        plane[top:bottom, left:right].size,
        pytest.approx(plane[top:bottom, left:right].sum()),
    )


def test_rasters_rotated_90_degrees_align_like_originals(spark, awkward_dir, tmp_path):
    def write_query_result(name: str, query: str) -> None:
        spark.createDataFrame(run_sql(query, awkward_dir)).write.parquet(
            f"{tmp_path}/{name}"
        )

    grids_sql = sql.statement("raster_georeferences")
    write_query_result(
        "grids",
        f"""SELECT city_id, layer, 'EPSG:' || coalesce(epsg, 1) AS crs, height AS width, width AS height,
                              0e0 AS a, dx AS b, x0 AS c, -dy AS d, 0e0 AS e, y0 + g.height * dy AS f
                       FROM ({grids_sql}) g""",
    )
    write_query_result(
        "population_cells",
        f"""SELECT city_id, col_idx AS row_idx, height - 1 - row_idx AS col_idx, people
        FROM ({sql.statement("validate_population")}) JOIN ({grids_sql}) USING (city_id) WHERE layer = 'population'""",
    )
    write_query_result(
        "satellite_cells",
        f"""
        SELECT raster[1] AS city_id, raster[2] AS month, source_col::INT AS row_idx,
               (height - 1 - source_row)::INT AS col_idx, source_value AS pm25
        FROM ({sql.statement("satellite_source_cells")})
        LEFT JOIN ({grids_sql}) g ON g.city_id = raster[1] AND layer = 'satellite'""",
    )
    dirs = (f"{tmp_path}/{name}" for name in ("", "out", "reports"))
    aligned_df = regridding.align_affine_rasters(
        spark, f"{awkward_dir}/boundaries.parquet", *dirs
    )
    expected_sql = f"""SELECT city_id, month, row_idx, col_idx, pm25, people FROM ({sql.statement("paired_cells")})
                   JOIN ({sql.statement("city_mask")}) USING (city_id, row_idx, col_idx)"""
    assert_same_rows(aligned_df.toArrow(), run_sql(expected_sql, awkward_dir))


def test_prefix_sum_window_totals_match_direct_sums(spark, awkward_dir, tmp_path):
    by_resolution = catchments.footprints_by_resolution(
        spark, awkward_dir, store_dir := f"{tmp_path}/store"
    ).toArrow()
    totals_100m = by_resolution.filter(
        np.array(by_resolution["resolution_m"]) == 100
    ).drop_columns("resolution_m")
    assert_same_rows(
        totals_100m, run_sql(sql.statement("footprint_population"), awkward_dir)
    )

    cells = run_sql(sql.statement("validate_population"), awkward_dir).to_pandas()
    rng = np.random.default_rng(4)
    windows = pd.DataFrame(
        rng.integers(-15, 115, (400, 4)),
        columns=["row_from", "row_to", "col_from", "col_to"],
    )
    windows["city_id"] = rng.choice([1, 1, 1, 2, 3], 400)
    edge_cases = [
        (-(2**31), 2**31 - 1, -(2**31), 2**31 - 1, 1),
        (4, 7, 10, 90, 1),
        (4, 7, 10, 90, 1),
        (0, 3, 0, 3, 99),
    ]
    windows = pd.concat(
        [windows, pd.DataFrame(edge_cases, columns=windows.columns)], ignore_index=True
    )
    windows.to_csv(tmp_path / "windows.csv", index_label="label")
    results = catchments.window_population(
        spark, store_dir, f"{tmp_path}/windows.csv"
    ).collect()
    totals = [row.people for row in sorted(results, key=lambda row: int(row.label))]
    assert totals[:-1] == pytest.approx(
        [
            cells.query(
                f"city_id == {city_id} and {top} <= row_idx <= {bottom} and {left} <= col_idx <= {right}"
            ).people.sum()
            for top, bottom, left, right, city_id in windows[:-1].to_numpy()
        ]
    )
    assert totals[-3:] == [
        0,
        0,
        None,
    ]  # cells with no stored record sum to exactly zero


def test_restoring_cube_with_missing_lines_preserves_cell_positions(spark, tmp_path):
    january = datetime.date(2024, 1, 1)
    february = datetime.date(2024, 2, 1)
    cells = [
        (
            1,
            month,
            28.1 - 0.02 * row,
            77.0 + 0.01 * col,
            2000.0 if row == col == 4 else 10.0 * row + col,
        )
        for month, row, col in product([january, february], [0, 1, 3, 4], [0, 3, 4, 5])
        if (month, row) != (february, 0)
    ]
    cells += [(2, january, 20.0 + row, 80.0, 1.0) for row in range(3)]
    cells += [
        (3, january, lat, lon, 1.0)
        for lat, lon in product([20.0, 20.0 + 1e-12, 20.1], [80.0, 80.1])
    ]
    data_dir = awkward_tables.write(tmp_path, {"satellite_cells": cells})
    restored = regridding.restore_cube_grids(
        spark, data_dir, f"{tmp_path}/out", f"{tmp_path}/reports"
    ).collect()

    assert sorted(row[:4] for row in restored) == [
        *product([1], [january, february], range(5), range(6))
    ]
    for _, month, row, col, lat, lon, pm25, is_missing in restored:
        assert (lat, lon) == pytest.approx(
            (28.1 - 0.02 * row, 77.0 + 0.01 * col), abs=1e-12
        )
        assert is_missing == (
            row == 2 or col in (1, 2) or (month, row) == (february, 0)
        )
        assert pm25 == (None if is_missing or row == col == 4 else 10 * row + col)
    assert sorted(spark.read.parquet(f"{tmp_path}/reports/absent_lines").collect()) == [
        (1, "lat", 2, pytest.approx(28.06)),
        (1, "lon", 1, pytest.approx(77.01)),
        (1, "lon", 2, pytest.approx(77.02)),
    ]
    assert dict(
        spark.read.parquet(f"{tmp_path}/reports/cubes_without_grid").collect()
    ) == {2: "fewer than two lines on an axis", 3: "coordinates that nearly coincide"}
    (tmp_path / "out/raster_grids.parquet").write_bytes(
        (tmp_path / "raster_grids.parquet").read_bytes()
    )
    restored_grids_df = spark.read.parquet(f"{tmp_path}/out/grids")
    rank_based_grids_df = resampling.raster_georeferences(
        spark, f"{tmp_path}/out"
    ).select(restored_grids_df.columns)
    assert_same_rows(rank_based_grids_df.toArrow(), restored_grids_df.toArrow())
