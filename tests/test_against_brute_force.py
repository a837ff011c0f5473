"""Check jobs and operators with no SQL equivalent against brute-force references or their error bounds."""

import math
from itertools import product

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from hazegrid.operators import (
    components,
    gap_filling,
    nearest,
    proximity,
    siting,
    stations,
)
from hazegrid.plans import ground, modelling, network_audit, resampling, sql
from tests import awkward_tables
from tests.comparison import assert_same_rows, run_sql


def table(name: str, data_dir: str) -> pd.DataFrame:
    return run_sql(sql.statement(name), data_dir).to_pandas()


def fill_layer(values: dict[tuple, float]) -> dict[tuple, tuple]:
    filled, fill_round = {
        cell: (value, 0) for cell, value in values.items() if not math.isnan(value)
    }, 0
    while True:
        fill_round, newly_filled = fill_round + 1, {}
        for row, col in values.keys() - filled.keys():
            neighbours = [
                filled[c][0]
                for c in (
                    (row - 1, col),
                    (row + 1, col),
                    (row, col - 1),
                    (row, col + 1),
                )
                if c in filled
            ]
            if neighbours:
                newly_filled[row, col] = (sum(neighbours) / len(neighbours), fill_round)
        if not newly_filled:
            return {cell: filled.get(cell, (math.nan, math.nan)) for cell in values}
        filled |= newly_filled


def assert_filled(result: pd.DataFrame, source: pd.DataFrame) -> None:
    assert len(result) == len(source)
    for key, layer in result.groupby(["city_id", "month"]):
        source_layer = source.groupby(["city_id", "month"]).get_group(key)
        expected = fill_layer(
            dict(
                zip(zip(source_layer.row_idx, source_layer.col_idx), source_layer.pm25)
            )
        )
        np.testing.assert_allclose(
            layer[["pm25", "fill_round"]],
            [expected[c] for c in zip(layer.row_idx, layer.col_idx)],
        )


def test_gaps_wider_than_blocks_and_halos_are_filled_exactly(spark):
    rng = np.random.default_rng(3)
    cells = pd.DataFrame(
        [(1, *cell) for cell in np.ndindex(3, 14, 17)],
        columns=["city_id", "month", "row_idx", "col_idx"],
    )
    cells["pm25"] = np.where(
        rng.random(len(cells)) < cells.month.map({0: 0.5, 1: 0.01, 2: 0}),
        rng.random(len(cells)),
        np.nan,
    )
    cells = cells[
        rng.random(len(cells)) < 0.85
    ]  # Drop some cells so the fill must propagate around them
    input_df = spark.createDataFrame(cells).selectExpr(
        "* EXCEPT (pm25)", "nanvl(pm25, NULL) AS pm25"
    )
    result = gap_filling.fill_gaps(input_df, block=5, halo=4).toPandas()
    assert result.fill_round.max() > 8
    assert_filled(result, cells)


def test_satellite_gap_filling_matches_reference(spark, awkward_dir):
    def with_grid_indices(cells: pd.DataFrame) -> pd.DataFrame:
        ranks = cells.groupby("city_id")[["lat", "lon"]].rank(method="dense")
        return cells.assign(row_idx=ranks.lat, col_idx=ranks.lon)

    result = resampling.fill_satellite_gaps(spark, awkward_dir).toPandas()
    assert_filled(
        with_grid_indices(result),
        with_grid_indices(table("validate_satellite", awkward_dir)),
    )


def test_gap_filled_exposure_matches_exposure_of_filled_cubes(
    spark, awkward_dir, tmp_path
):
    filled_dir = awkward_tables.write(tmp_path, awkward_tables.build())
    pq.write_table(
        resampling.fill_satellite_gaps(spark, awkward_dir).toArrow(),
        tmp_path / "satellite_cells.parquet",
    )
    result = network_audit.gap_filled_exposure(spark, awkward_dir).toArrow()
    shared_cols = ["city_id", "month", "population"]
    metric_cols = ["covered_population", "exposure_pm25"]
    for data_dir, columns in (
        (awkward_dir, metric_cols),
        (filled_dir, ["filled_population", "filled_exposure_pm25"]),
    ):
        expected = run_sql(sql.statement("city_exposure"), data_dir).select(
            shared_cols + metric_cols
        )
        assert_same_rows(
            result.select(shared_cols + columns).rename_columns(
                shared_cols + metric_cols
            ),
            expected,
        )


def test_nearest_site_search_is_exact_with_bounded_candidates_in_dense_cluster(spark):
    rng = np.random.default_rng(5)
    sites = np.vstack(
        [
            rng.normal(0, 15, (1500, 2)),
            rng.uniform(-3000, 3000, (60, 2)),
            np.zeros((300, 2)),
        ]
    )
    points = np.vstack(
        [
            rng.normal(5, 40, (700, 2)),
            rng.uniform(-3000, 3000, (300, 2)),
            np.zeros((1, 2)),
        ]
    )
    pairs = nearest.find_candidates_within_radius(
        spark.createDataFrame(
            pd.DataFrame(points, columns=["x", "y"]).reset_index(names="point")
        ),
        spark.createDataFrame(
            pd.DataFrame(sites, columns=["site_x", "site_y"]).reset_index(
                names="site_order"
            )
        ),
        keys=[],
        radius=500,
    ).toPandas()
    distances = np.linalg.norm(points[:, None] - sites, axis=2)
    expected = {
        point: row.argmin() for point, row in enumerate(distances) if row.min() <= 500
    }
    assert (
        pairs.sort_values(["distance", "site_order"])
        .groupby("point")
        .site_order.first()
        .to_dict()
        == expected
    )
    assert pairs.groupby("point").size().max() <= 65


def test_tile_candidates_include_k_nearest_sites_of_every_cell(spark):
    rng = np.random.default_rng(6)
    k = 3
    width = 90
    height = 70
    sites = np.vstack([rng.normal(40, 3, (1500, 2)), rng.uniform(-200, 300, (100, 2))])
    sites_pdf = pd.DataFrame(sites, columns=["site_x", "site_y"]).reset_index(
        names="site_order"
    )
    sites_df = spark.createDataFrame(
        sites_pdf.assign(city_id=1, width=width, height=height)
    )
    layers_df = sites_df.select("city_id", "width", "height").distinct()
    match_counts = np.zeros((height, width), int)
    for tile in nearest.find_tile_candidate_sites(
        layers_df, sites_df, ["city_id"], k
    ).collect():
        candidates = {site.site_order for site in tile.sites}
        for row, col in product(
            range(tile.row_from, tile.row_to + 1), range(tile.col_from, tile.col_to + 1)
        ):
            match_counts[row, col] += candidates >= set(
                np.linalg.norm(sites - (col + 0.5, row + 0.5), axis=1).argsort()[:k]
            )
    assert (match_counts == 1).all()


def reference_component_labels(n_nodes: int, edges) -> np.ndarray:
    labels = np.arange(n_nodes)
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        labels[labels == high] = low
    return labels


def test_connected_components_of_long_shuffled_chains(spark):
    order = np.random.default_rng(2).permutation(600).tolist()
    edges = [
        (a, b)
        for position, (a, b) in enumerate(zip(order, order[1:]))
        if position % 250 != 7
    ] + [(4, 4)]
    roots = dict(
        components.find_connected_components(
            spark.createDataFrame(edges, ["a", "b"])
        ).collect()
    )
    assert [roots.get(node, node) for node in range(600)] == reference_component_labels(
        600, edges
    ).tolist()


def test_connected_components_converge_on_very_long_chain(spark):
    roots_df = components.find_connected_components(
        spark.range(10_000).selectExpr("id AS a", "id + 1 AS b")
    )
    assert roots_df.groupBy("root").count().collect() == [(0, 10_000)]


def test_site_clustering_matches_reference_on_dense_positions(spark):
    rng = np.random.default_rng(8)
    offsets_m = np.vstack(
        [
            rng.normal((0, 0), 12, (150, 2)),
            rng.normal((250, 0), 12, (150, 2)),
            rng.uniform(0, 3000, (150, 2)),
        ]
    )
    registry = pd.DataFrame(
        {
            "row_id": range(len(offsets_m)),
            "longitude": 75 + offsets_m[:, 0] / 1e5,
            "latitude": 25 + offsets_m[:, 1] / 1e5,
        }
    )
    groups = (
        stations.project_to_utm(
            proximity.cluster_sites(spark.createDataFrame(registry))
        )
        .orderBy("row_id")
        .toPandas()
    )
    positions = groups[["x", "y"]].to_numpy()
    edges = np.argwhere(np.linalg.norm(positions[:, None] - positions, axis=2) <= 200)
    assert (
        groups.group_id.tolist()
        == reference_component_labels(len(groups), edges).tolist()
    )


def test_folds_keep_site_groups_together_and_are_balanced(spark, medium_dir):
    folds = modelling.station_folds(spark, medium_dir).toPandas()
    groups = table("colocated_site_groups", medium_dir).set_index("row_id").group_id
    assert sorted(folds.row_id) == sorted(table("usable_stations", medium_dir).row_id)
    assert folds.site_group.tolist() == [
        groups.get(row_id, row_id) for row_id in folds.row_id
    ]
    assert folds.groupby("site_group").fold.nunique().max() == 1
    fold_fractions = folds.drop_duplicates("site_group").fold.value_counts(
        normalize=True
    )
    assert (
        sorted(fold_fractions.index) == [0, 1, 2, 3, 4]
        and fold_fractions.between(0.05, 0.35).all()
    )


def test_kriging_matches_reference(spark, awkward_dir):
    join_keys = ["city_id", "month", "row_idx", "col_idx"]
    cells = (
        table("align_satellite", awkward_dir)
        .dropna()
        .merge(table("clipped_cells", awkward_dir))
    )
    result = cells.merge(
        modelling.kriged_residual_surface(spark, awkward_dir).toPandas(),
        on=join_keys,
        how="outer",
        validate="1:1",
    )
    pairs = table("calibration_pairs", awkward_dir).merge(
        table("stations_on_grids", awkward_dir)[["row_id", "x", "y"]]
    )
    assert (
        pairs.groupby(["city_id", "month"]).size().max() > 100
    )  # Enough stations to force candidate lists to split
    for (city_id, month), layer in result.groupby(["city_id", "month"]):
        inputs = pairs[(pairs.city_id == city_id) & (pairs.month == month)].sort_values(
            "row_id"
        )
        sites = inputs[["x", "y"]].to_numpy()
        residuals = (inputs.ground_pm25 - inputs.satellite_pm25).to_numpy()
        n = min(16, len(inputs))
        expected = layer.pm25.to_numpy().copy()
        for i, centre in enumerate(layer[["x", "y"]].to_numpy() if n else []):
            distances = np.linalg.norm(sites - centre, axis=1)
            knn_idx = np.argsort(distances, kind="stable")[:n]
            covariance = np.exp(
                -np.linalg.norm(sites[knn_idx, None] - sites[knn_idx], axis=2) / 2000
            ) + 0.1 * np.eye(n)
            system = np.block(
                [[covariance, np.ones((n, 1))], [np.ones((1, n)), np.zeros((1, 1))]]
            )
            expected[i] += (
                np.linalg.solve(system, [*np.exp(-distances[knn_idx] / 2000), 1])[:n]
                @ residuals[knn_idx]
            )
        assert (layer.n_stations == n).all()
        np.testing.assert_allclose(
            layer.corrected_pm25, expected, atol=1e-6, equal_nan=False
        )


def reference_greedy_plan(levels: pd.DataFrame) -> list[tuple]:
    steps = []
    for city_id, cells in levels.dropna(subset="target_pm25").groupby("city_id"):
        target, site_levels = (
            cells.target_pm25.iloc[0],
            cells.level_pm25.repeat(cells.n_sites).tolist(),
        )
        unmonitored = cells[(cells.people > 0) & (cells.n_sites == 0)]
        candidates = set(
            zip(unmonitored.row_idx, unmonitored.col_idx, unmonitored.level_pm25)
        )
        for step in range(1, 11):
            gap = abs(target - np.mean(site_levels)) if site_levels else math.inf
            if gap <= 0.01 * target or not candidates:
                break
            total, count = sum(site_levels), len(site_levels) + 1
            best = min(
                candidates,
                key=lambda cell: (
                    round(abs(target - (total + cell[2]) / count), 6),
                    cell,
                ),
            )
            if gap - abs(target - (total + best[2]) / count) <= 1e-6:
                break
            candidates.remove(best)
            site_levels.append(best[2])
            steps.append((city_id, step, *best, np.mean(site_levels), target))
    return steps


def test_greedy_placement_matches_reference(spark, medium_dir):
    expected = reference_greedy_plan(table("cell_levels", medium_dir))
    assert max(step for _, step, *_ in expected) > 3
    np.testing.assert_allclose(
        sorted(network_audit.greedy_monitor_placement(spark, medium_dir).collect()),
        expected,
    )


def test_greedy_placement_stops_without_improvement_or_candidates(spark):
    cities_df = spark.createDataFrame(
        [(1, 0, 50.0, 1, 60.0), (2, 0, 50.0, 0, 0.0)],
        "city_id BIGINT, last_tile_row INT, target_pm25 DOUBLE, n_sites BIGINT, level_sum DOUBLE",
    )
    candidates_df = spark.createDataFrame(
        [
            (1, 0, 0, 0, 70.0),
            (2, 0, 1, 0, 30.0),
            (2, 0, 0, 0, 70.0),
            (2, 1, 0, 0, 90.0),
        ],
        "city_id BIGINT, row_idx INT, col_idx INT, tile_row INT, level_pm25 DOUBLE",
    )
    plan_df = siting.Network(cities_df, candidates_df).greedy_plan()
    assert sorted(plan_df.select("city_id", "step", "level_pm25").collect()) == [
        (2, 1, 70),
        (2, 2, 30),
    ]


def test_reading_quantiles_are_within_rank_error_bounds(spark, medium_dir):
    readings = table("usable_readings", medium_dir)
    groups = readings.groupby(
        ["location_id", readings.date.dt.to_period("M").dt.start_time.dt.date]
    ).value
    result = ground.approx_reading_quantiles(spark, medium_dir).collect()
    assert len(result) == len(groups)
    for row in result:
        values = groups.get_group((row.location_id, row.month)).to_numpy()
        assert row.n_readings == len(values)
        for q, estimate in ((0.5, row.p50), (0.9, row.p90), (0.98, row.p98)):
            assert estimate in values
            assert (values < estimate).mean() <= q + 0.002 and (
                values <= estimate
            ).mean() >= q - 0.002


def test_network_activity_is_close_to_exact_counts(spark, medium_dir):
    readings = table("parse_readings", medium_dir).dropna(
        subset=["location_id", "date"]
    )
    periods = {
        "all": readings,
        **dict(list(readings.groupby(readings.date.dt.strftime("%Y-%m")))),
    }
    result = {
        row.period: row
        for row in ground.approx_network_activity(spark, medium_dir).collect()
    }
    assert result.keys() == periods.keys()
    for period, group in periods.items():
        assert result[period].n_readings == len(group)
        exact = (
            group.location_id.nunique(),
            len(group.drop_duplicates(["location_id", "day"])),
        )
        assert (
            result[period].n_locations,
            result[period].n_location_days,
        ) == pytest.approx(exact, rel=0.02)


def test_exposure_quantiles_are_within_half_a_bin(spark, awkward_dir):
    layers = (
        table("paired_cells", awkward_dir)
        .dropna()
        .query("people > 0")
        .groupby(["city_id", "month"])
    )
    result = network_audit.approx_exposure_quantiles(spark, awkward_dir).collect()
    assert len(result) == len(layers)
    for row in result:
        cells = layers.get_group((row.city_id, row.month)).sort_values("pm25")
        exact = cells.pm25.iloc[
            np.searchsorted(cells.people.cumsum() / cells.people.sum(), [0.1, 0.5, 0.9])
        ]
        assert row.covered_population == pytest.approx(cells.people.sum())
        assert [row.p10, row.p50, row.p90] == pytest.approx(exact.tolist(), abs=0.032)
