"""Tests of hotspot detection against a reference flood fill, and of map pyramid storage."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from hazegrid.operators.hotspots import first_connected_slots
from hazegrid.plans import maps, sql
from tests.comparison import assert_same_rows, run_sql


def flood_fill(cells: set[tuple[int, int]]) -> list[list[tuple[int, int]]]:
    components, unvisited = [], set(cells)
    while unvisited:
        component = [unvisited.pop()]
        for row, col in component:
            neighbours = unvisited & {
                (row - 1, col),
                (row + 1, col),
                (row, col - 1),
                (row, col + 1),
            }
            unvisited -= neighbours
            component += neighbours
        components.append(sorted(component))
    return components


def test_components_use_four_connectivity_within_each_tile():
    rng = np.random.default_rng(2)
    tiles = [
        np.flatnonzero(rng.random(4096) < density).tolist()
        for density in (0.5, 0.1, 0.55, 0.6, 1, 0, 1, 0.7)
    ]
    tiles.append([63, 64, 129, 4095])
    for slots, labels in zip(
        tiles[1:], first_connected_slots(pa.array(tiles)[1:]).to_pylist(), strict=True
    ):
        components = flood_fill({divmod(slot, 64) for slot in slots})
        assert dict(zip(slots, labels)) == {
            64 * r + c: 64 * cells[0][0] + cells[0][1]
            for cells in components
            for r, c in cells
        }


@pytest.mark.parametrize("tables", ["awkward_dir", "medium_dir"])
def test_hotspots_match_citywide_flood_fill(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    cells, means, stations = (
        run_sql(sql.statement(name), data_dir).to_pandas()
        for name in ("paired_cells", "city_exposure", "sample_population_at_stations")
    )
    site_counts = (
        stations.groupby(["city_id", "row_idx", "col_idx"])
        .size()
        .rename("sites")
        .reset_index()
        .astype(int)
    )
    hotspot_cells = (
        cells.merge(means)
        .query("pm25 - exposure_pm25 > 0.001")
        .merge(site_counts, how="left")
    )
    expected = []
    for (city, month), layer in hotspot_cells.set_index(["row_idx", "col_idx"]).groupby(
        ["city_id", "month"]
    ):
        for component in flood_fill(set(layer.index)):
            hotspot = layer.loc[component]
            population = hotspot.people.sum()
            n_sites = int(hotspot.sites.sum())
            weighted_mean = (
                (hotspot.pm25 * hotspot.people).sum() / population
                if population
                else None
            )
            expected.append(
                (
                    city,
                    month,
                    *component[0],
                    len(component),
                    hotspot.pm25.max(),
                    population,
                    weighted_mean,
                    n_sites,
                    n_sites == 0,
                )
            )

    result = maps.unmonitored_hotspots(spark, data_dir).toArrow()
    assert_same_rows(result, pa.table(list(zip(*expected)), schema=result.schema))
    assert max(result["n_cells"].to_pylist()) > 1000


def test_pyramid_level_and_month_partition_is_readable_with_its_grid(
    spark, awkward_dir, tmp_path
):
    blocks = maps.exposure_map_pyramid(spark, awkward_dir, str(tmp_path))
    block_counts = (
        pd.read_parquet(tmp_path / "blocks/zoom_out=3/month=2024-01-01")
        .groupby("city_id")
        .size()
    )
    grids = (
        pd.read_parquet(tmp_path / "grids")
        .query("zoom_out == 3")
        .set_index("city_id")
        .loc[block_counts.index]
    )
    assert (grids.cell_size == 800).all() and (
        grids.width * grids.height == block_counts
    ).all()

    coarsest_levels = spark.read.parquet(f"{tmp_path}/grids").where(
        "width = 1 AND height = 1"
    )
    expected = run_sql(sql.statement("city_exposure"), awkward_dir)
    coarsest_blocks = blocks.join(coarsest_levels, ["city_id", "zoom_out"])
    assert_same_rows(coarsest_blocks.select(expected.column_names).toArrow(), expected)
