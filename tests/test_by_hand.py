"""Check hand-computed results and invariants on a synthetic town.

The town is four cells wide and three high. From west to east, its columns have 55, 65, 75 and 85 µg/m³, and 10, 10, 10 and 70
people per cell. Stations A, B and C are in the first, second and last cells of the top row; C is unreliable.
"""

import datetime
import itertools
import json
import math
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from hazegrid.operators import calibration, nearest, random_networks, surfaces
from hazegrid.operators.siting import Network
from hazegrid.plans import geometry, network_audit, resampling
from tests import awkward_tables
from tests.awkward_tables import polygon

WEST, NORTH = 500_000, 3_000_300  # In UTM zone 43, on its central meridian of 75° E
NORTH_LATITUDE = 27.125178
METRES_PER_LATITUDE = 110_761
METRES_PER_LONGITUDE = 99_106
STATIONS = {
    "A": (20, 40, 16),
    "B": (120, 60, 16),
    "C": (320, 500, 3),
}  # (metres east, value, days); all 20 m south
JANUARY = datetime.date(2024, 1, 1)


def strip(west: int, east: int) -> str:
    corners = [(west, 0), (east, 0), (east, 300), (west, 300), (west, 0)]
    return polygon([[WEST + x, NORTH - y] for x, y in corners])


@pytest.fixture(scope="module")
def town(spark, tmp_path_factory):
    """Run each job on the synthetic town and return the results keyed by job name."""
    builder = awkward_tables.Builder()
    builder.ward(1, strip(0, 200), "EPSG:32643")
    builder.ward(1, strip(100, 400), "EPSG:32643")
    for row, col in np.ndindex(9, 7):
        east = (col - 2) * 0.002
        cell = (27.116 + 0.002 * row, 75 + east, 50 + east * METRES_PER_LONGITUDE / 10)
        builder.tables["satellite_cells"].append((1, JANUARY, *cell))
    builder.tables["raster_grids"].append(
        (1, "population", "EPSG:32643", WEST - 100, NORTH + 100, 100, -100, 6, 5, None)
    )
    for (row, col), population in np.ndenumerate(
        np.pad(np.tile([10, 10, 10, 70], (3, 1)), 1)
    ):
        builder.tables["population_cells"].append((1, row, col, population))
    for code, (east, value, n_days) in STATIONS.items():
        lon = str(75 + east / METRES_PER_LONGITUDE)
        lat = str(NORTH_LATITUDE - 20 / METRES_PER_LATITUDE)
        builder.station(1, code, lon, lat, days=[])
        for day in range(1, n_days + 1):
            builder.reading(code, lon, lat, str(value), f"2024-01-{day:02}")
    data_dir = awkward_tables.write(tmp_path_factory.mktemp("town"), builder.tables)
    jobs = [
        network_audit.network_gap,
        network_audit.ward_exposure,
        network_audit.ground_surface_idw,
        network_audit.monitor_coverage,
        network_audit.next_monitor_sites,
        network_audit.siting_bias_significance,
        geometry.city_mask,
        geometry.dissolve_boundaries,
        resampling.resample_population_preserving_total,
    ]
    with ThreadPoolExecutor(4) as pool:
        return dict(
            pool.map(lambda job: (job.__name__, job(spark, data_dir).toPandas()), jobs)
        )


def as_grid(cells: pd.DataFrame, column: str) -> np.ndarray:
    return cells.pivot(index="row_idx", columns="col_idx", values=column).to_numpy()


def test_city_mask_counts_overlapping_wards(town):
    assert as_grid(town["city_mask"], "n_features").tolist() == [[1, 2, 1, 1]] * 3


def test_outline_contains_both_wards(town):
    [city] = town["dissolve_boundaries"].itertuples()
    assert len(json.loads(city.outline)["coordinates"]) == 2
    assert (city.lon_min, city.lon_max, city.lat_max) == approx(
        (75, 75 + 400 / METRES_PER_LONGITUDE, NORTH_LATITUDE)
    )


def test_resampling_preserves_population_total_and_distribution(town):
    population = town["resample_population_preserving_total"].people.dropna()
    assert population.sum() == approx(300, rel=1e-12)
    assert sorted(population[population > 1]) == approx([10] * 9 + [70] * 3, abs=0.02)


def test_network_gap_uses_only_reliable_stations(town):
    gap = town["network_gap"][
        ["exposure_pm25", "n_stations", "network_pm25", "gap", "gap_pct", "siting_gap"]
    ]
    assert gap.to_numpy() == approx(
        np.array([[79, 2, 50, 29, 2900 / 79, 79 - 60]]), abs=0.01
    )


def test_overlapping_cells_count_towards_both_wards(town):
    wards = town["ward_exposure"].sort_values("feature_id")[
        ["n_cells", "population", "exposure_pm25", "max_pm25"]
    ]
    assert wards.to_numpy() == approx(
        np.array([[6, 60, 60, 65], [9, 270, 7350 / 90, 85]]), abs=0.02
    )


def test_idw_surface_stays_within_input_range(town):
    surface = as_grid(town["ground_surface_idw"], "pm25")
    assert surface[0, 0] == approx(
        (40 / 1800 + 60 / 5800) / (1 / 1800 + 1 / 5800), abs=0.02
    )
    assert surface.shape == (3, 4) and 40 < surface.min() < surface.max() < 60


def test_coverage_uses_distance_to_nearest_station(town):
    cells = itertools.product([30, 130, 230], [(30, 10), (30, 10), (70, 10), (30, 70)])
    mean_distance = (
        sum(population * math.hypot(dy, dx) for dy, (dx, population) in cells) / 300
    )
    coverage = town["monitor_coverage"][
        ["n_monitors", "population", "population_within_1km", "mean_distance_m"]
    ]
    assert coverage.to_numpy() == approx(
        np.array([[3, 300, 300, mean_distance]]), abs=0.2
    )


def test_next_monitor_site_is_unmonitored_cell_with_highest_pm25(town):
    sites = town["next_monitor_sites"].sort_values("site_rank")
    assert sites.network_pm25.tolist() == approx(
        [(205 + 85) / 4] * 2 + [(205 + 75) / 4] * 3, abs=0.01
    )
    assert sorted(sites.row_idx[:2] - town["city_mask"].row_idx.min()) == [1, 2]


def test_network_biased_to_low_pm25_has_small_p_value(town):
    [city] = town["siting_bias_significance"].itertuples()
    assert (city.n_stations, city.network_pm25, city.target_pm25) == approx(
        (3, 205 / 3, 79), abs=0.01
    )
    assert (
        0.038 < city.p_value < 0.086 + 0.01
    )  # The bounds are P(sum < 205) and P(sum <= 205)


def test_estimated_p_values_are_close_to_exact_values(spark):
    cell_ids = np.arange(30_000)
    cases = [  # (levels, population, station count, network mean, exact p-value)
        ([40, 40 + 1e-9, 40], [1, 2, 3], 4, 40, 1),
        ([10, 20, 30], [1, 2, 1], 2, 15, 5 / 16),
        ([10, 20], [1, 1], 1, 9, 0),
        (
            [0, 1],
            [1, 1],
            400,
            0.475,
            sum(math.comb(400, k) for k in range(191)) / 2**400,
        ),
        (
            cell_ids / 1000,
            np.where(cell_ids == 10_000, 30_001, 1),
            1,
            10,
            40_001 / 60_000,
        ),
    ]
    population_cells = pd.concat(
        pd.DataFrame(
            {
                "city_id": city_id,
                "level_pm25": np.float64(levels),
                "people": np.float64(population),
            }
        )
        for city_id, (levels, population, *_) in enumerate(cases)
    )
    cities = pd.DataFrame(
        [
            (city_id, n_sites, float(n_sites * mean), 0.0)
            for city_id, (_, _, n_sites, mean, _) in enumerate(cases)
        ],
        columns=["city_id", "n_sites", "level_sum", "target_pm25"],
    )

    def collect_p_values(cells: pd.DataFrame) -> dict:
        network = Network(
            spark.createDataFrame(cities), None, spark.createDataFrame(cells)
        )
        return dict(
            random_networks.estimate_p_values(network)
            .select("city_id", "p_value")
            .collect()
        )

    estimates = collect_p_values(population_cells)
    for city_id, (*_, exact) in enumerate(cases):
        assert estimates[city_id] == approx(
            exact, abs=0.03 * math.sqrt(exact * (1 - exact))
        )
    assert collect_p_values(population_cells[::-1]) == estimates


def test_leave_one_station_out_is_stable_with_low_predictor_variance(spark):
    rows = []
    cases = [(2e-6, 1.5, 7.0), (2e-6, 1.5, 900.0), (1e-5, 1.5, 7.0), (1e-3, 5e5, 7.0)]
    for city_id, (step, offset, label) in enumerate(cases):
        rows += [(1 + n // 2, n, city_id, 180.3 + n * step, 50.0 + n) for n in range(3)]
        rows.append((9, 0, city_id, 180.3 + offset * step, label))
    rows += [
        (station, 0, 9, station / 7, 3 * station + 2.0 + (station == 9) * 99)
        for station in range(600)
    ]
    pairs = pd.DataFrame(
        rows, columns=["row_id", "month", "city_id", "satellite_pm25", "ground_pm25"]
    )
    held_out_df = (
        calibration.leave_one_station_out(spark.createDataFrame(pairs))
        .where("row_id = 9")
        .orderBy("city_id")
    )
    n_train, predicted = zip(*held_out_df.select("n_train", "predicted_pm25").collect())
    assert n_train == (3, 3, 3, 3, 599) and predicted[0] == predicted[1]
    assert predicted == approx((51.5, 51.5, 51.5, 500_050, 29), abs=1e-6, rel=1e-10)


def test_kriging_with_ten_thousand_stations_within_200_metres(spark):
    rng = np.random.default_rng(3)
    (x, y), residual = rng.uniform(3, 5, (2, 10_000)), rng.normal(0, 9, 10_000)
    grid = {"city_id": 1, "width": 8, "height": 8}
    sites = pd.DataFrame(
        {
            **grid,
            "site_x": x,
            "site_y": y,
            "residual": residual,
            "site_order": range(10_000),
        }
    )
    layers_df = spark.createDataFrame(pd.DataFrame([grid]))
    tiles = nearest.find_tile_candidate_sites(
        layers_df, spark.createDataFrame(sites), ["city_id"], 16
    ).toPandas()
    tiles["cell_size"] = 100.0
    for name in ("site_x", "site_y", "residual"):
        tiles[name] = [
            np.array([site[name] for site in tile_sites]) for tile_sites in tiles.sites
        ]
    assert tiles.sites.map(len).max() <= 512
    for tile in tiles.itertuples():
        distance = np.hypot(x - tile.col_from - 0.5, y - tile.row_from - 0.5)
        knn_idx = np.argsort(distance)[:16]
        system = 1 - np.diag([0.0] * 16 + [1])
        system[:16, :16] = (
            np.exp(
                -np.hypot(x[knn_idx, None] - x[knn_idx], y[knn_idx, None] - y[knn_idx])
                / 20
            )
            + np.eye(16) / 10
        )
        weights = np.linalg.solve(system, [*np.exp(-distance[knn_idx] / 20), 1])[:16]
        assert surfaces._krige_piece(tile, 16, 2000.0, 0.1)[0] == approx(
            weights @ residual[knn_idx]
        )


def test_every_boundary_that_misses_its_grid_is_reported(spark, tmp_path):
    builder = awkward_tables.Builder()
    builder.ward(0, strip(0, 400), "EPSG:32643")
    for city_id in range(1, 13):
        builder.ward(
            city_id, polygon([[75, 20]] * 4)
        )  # Degenerate polygon: a single point on a grid cell corner
    grids_df = geometry.clipped_grids(
        spark, awkward_tables.write(tmp_path, builder.tables), report_dir=str(tmp_path)
    )
    assert [row.city_id for row in grids_df.collect()] == [0]
    assert sorted(pd.read_parquet(tmp_path / "missed_grids").city_id) == list(
        range(1, 13)
    )
