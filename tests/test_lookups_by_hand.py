"""Tests of grids, windows and sampling against hand-calculated values for synthetic towns.

Town 1 is four cells wide and three high. From west to east, its columns have 55, 65, 75 and 85 µg/m³ in January and 10
more in February, and 10, 10, 10 and 70 people per cell. Towns 2 and 3 overlap it. They are 350 m wide and lie in
large rasters with one person per cell. Town 3's raster is stored from south to north.
"""

import datetime
import math
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest
from pytest import approx

from hazegrid.plans import alignment, ground, resampling
from tests import awkward_tables
from tests.test_by_hand import (
    JANUARY,
    METRES_PER_LATITUDE,
    METRES_PER_LONGITUDE,
    NORTH,
    NORTH_LATITUDE,
    WEST,
    strip,
)

FEBRUARY = datetime.date(2024, 2, 1)
ZONE = "EPSG:32643"
METRES_EAST = {
    "A": 20,
    "B": 270,
    "FAR": 5_000,
}  # All stations are 20 m south of the northern boundary
READINGS = [
    *(("A", "40", f"2024-01-{day:02}") for day in range(1, 16)),
    (
        "A",
        "41",
        "2024-01-15T12:00:00Z",
    ),  # Second reading on a day that is already counted
    (
        "A",
        "-999",
        "2024-02-01T02:00:00+05:30",
    ),  # Invalid value, but counts as a report for 31 January in UTC
    *(("B", "60", f"2024-02-{day:02}") for day in range(1, 15)),
    ("B", "60", "2024-03-01"),
    *(("FAR", "80", f"2024-04-{day:02}") for day in range(1, 16)),
]


def add_rasters(tables: dict) -> None:
    for month, base_pm25 in ((JANUARY, 50), (FEBRUARY, 60)):
        for row, col in np.ndindex(9, 7):
            lon_offset = (col - 2) * 0.002
            cell = (
                27.116 + 0.002 * row,
                75 + lon_offset,
                base_pm25 + lon_offset * METRES_PER_LONGITUDE / 10,
            )
            tables["satellite_cells"].append((1, month, *cell))
    tables["raster_grids"] += [
        (1, "population", ZONE, WEST - 100, NORTH + 100, 100, -100, 6, 5, None),
        (1, "land_use", ZONE, WEST + 5, NORTH - 5, 60, -60, 5, 3, 0),
        (2, "population", ZONE, WEST - 1030, NORTH + 1030, 100, -100, 30, 30, 7),
        (3, "population", ZONE, WEST - 1030, NORTH - 1970, 100, 100, 30, 30, None),
    ]
    with_invalid, with_outliers = np.ones((2, 30, 30))
    with_invalid[8, 8], with_invalid[16, 16] = (
        7,
        -1,
    )  # Nodata and a negative value at the window corners
    with_outliers[[12, 13, 21, 22], 10] = (
        1001,
        11,
        101,
        10_001,
    )  # Just outside and inside the window edges
    for city, cells in enumerate(
        [np.pad(np.tile([10, 10, 10, 70], (3, 1)), 1), with_invalid, with_outliers], 1
    ):
        tables["population_cells"] += [
            (city, *cell, population) for cell, population in np.ndenumerate(cells)
        ]
    tables["land_use_strips"] += [
        (1, 0, [1, 2, 3, 4, 5]),
        (1, 1, [6] * 5),
        (1, 2, [5, 4, 0, 2, 1]),
    ]


@pytest.fixture(scope="module")
def towns(spark, tmp_path_factory):
    """Run each job on the synthetic towns and return the collected rows, keyed by job name."""
    builder = awkward_tables.Builder()
    for city, width in ((1, 400), (2, 350), (3, 350)):
        builder.ward(city, strip(0, width), ZONE)
    add_rasters(builder.tables)
    lat = str(NORTH_LATITUDE - 20 / METRES_PER_LATITUDE)
    lons = {
        station_id: str(75 + metres_east / METRES_PER_LONGITUDE)
        for station_id, metres_east in METRES_EAST.items()
    }
    for station_id, lon in lons.items():
        builder.station(1, station_id, lon, lat, days=[])
    for station_id, value, date in READINGS:
        builder.reading(station_id, lons[station_id], lat, value, date)
    data_dir = awkward_tables.write(tmp_path_factory.mktemp("towns"), builder.tables)
    jobs = [
        alignment.sample_population_at_stations,
        alignment.sample_satellite_at_stations,
        alignment.sample_satellite_at_readings,
        resampling.resample_land_use_nearest,
        resampling.footprint_population,
        resampling.raster_georeferences,
        resampling.default_target_grids,
        ground.monthly_completeness,
    ]
    with ThreadPoolExecutor(4) as pool:
        return dict(
            pool.map(lambda job: (job.__name__, job(spark, data_dir).collect()), jobs)
        )


def select_fields(rows: list, columns: str) -> list[tuple]:
    return [tuple(row[name] for name in columns.split()) for row in rows]


def index_by_raster(rows: list, columns: str) -> dict:
    return dict(zip(select_fields(rows, "city_id layer"), select_fields(rows, columns)))


def test_cube_origin_is_half_a_cell_before_first_cell_centre(towns):
    grids = index_by_raster(
        towns["raster_georeferences"],
        "epsg x0 y0 dx dy width height x_min y_min x_max y_max",
    )
    assert len(grids) == 5
    assert grids[1, "satellite"] == approx(
        (4326, 74.995, 27.133, 0.002, -0.002, 7, 9, 74.995, 27.115, 75.009, 27.133)
    )
    extent = WEST - 1030, NORTH - 1970, WEST + 1970, NORTH + 1030
    assert grids[2, "population"][-4:] == grids[3, "population"][-4:] == extent


def test_default_grid_preserves_diagonal_cell_count(towns):
    grids = index_by_raster(
        towns["default_target_grids"], "epsg x0 y0 cell_size width height"
    )
    assert grids[1, "land_use"] == approx(
        (32643, WEST + 5, NORTH - 5, 60, 5, 3), abs=1e-3
    )
    assert grids[3, "population"] == approx(
        (32643, WEST - 1030, NORTH + 1030, 100, 30, 30), abs=1e-3
    )
    origin = (
        WEST - 0.005 * METRES_PER_LONGITUDE,
        NORTH + (27.133 - NORTH_LATITUDE) * METRES_PER_LATITUDE,
    )
    cell_size = math.hypot(
        0.014 * METRES_PER_LONGITUDE, 0.018 * METRES_PER_LATITUDE
    ) / math.hypot(7, 9)
    assert grids[1, "satellite"] == approx((32643, *origin, cell_size, 7, 9), abs=0.2)


def test_land_use_is_resampled_by_nearest_neighbour(towns):
    cells = select_fields(
        towns["resample_land_use_nearest"], "city_id row_idx col_idx land_class"
    )
    classified_cells = sorted(cell for cell in cells if cell[-1] is not None)
    assert classified_cells == [
        (1, 2, 2, 1),
        (1, 2, 3, 3),
        (1, 2, 4, 5),
        (1, 3, 2, 5),
        (1, 3, 4, 1),
    ]


def test_footprint_counts_full_population_of_all_touched_cells(towns):
    totals = sorted(
        select_fields(towns["footprint_population"], "city_id n_cells footprint_total")
    )
    assert totals == [(1, 6 * 5, 300), (2, 9 * 9, 81 - 2), (3, 9 * 9, 81 + 10 + 100)]


def test_station_samples_cell_at_nearest_grid_corner(towns):
    columns = "station_id row_idx col_idx population_at_station population_in_cell"
    station_a, station_b, station_far = sorted(
        select_fields(towns["sample_population_at_stations"], columns)
    )
    assert station_a == approx(("A", 0, 0, 10, 10), abs=0.02)
    assert station_b == approx(("B", 0, 3, 70, 10), abs=0.02)
    assert station_far == ("FAR", None, None, None, None)


def test_every_station_is_sampled_in_every_month(towns):
    samples = sorted(
        select_fields(
            towns["sample_satellite_at_stations"], "station_id month satellite_pm25"
        )
    )
    assert [row[:2] for row in samples] == [
        (station_id, month)
        for station_id in METRES_EAST
        for month in (JANUARY, FEBRUARY)
    ]
    assert [row[2] for row in samples] == approx([55, 65, 85, 95, None, None], abs=0.01)


def test_reading_is_sampled_from_first_containing_city_in_matching_month(towns):
    samples = sorted(
        select_fields(
            towns["sample_satellite_at_readings"],
            "location_id month city_id satellite_pm25",
        )
    )
    assert [row[2] for row in samples] == [1] * 31 + [None] * 15
    assert [row[3] for row in samples] == approx(
        [55] * 16 + [95] * 14 + [None] * 16, abs=0.01
    )


def test_completeness_counts_distinct_utc_days_and_passes_at_50_percent(towns):
    columns = (
        "location_id month days_reported days_in_month completeness below_threshold"
    )
    assert sorted(select_fields(towns["monthly_completeness"], columns)) == [
        ("A", JANUARY, 16, 31, 16 / 31, False),
        ("B", FEBRUARY, 14, 29, 14 / 29, True),
        ("B", datetime.date(2024, 3, 1), 1, 31, 1 / 31, True),
        ("FAR", datetime.date(2024, 4, 1), 15, 30, 0.5, False),
    ]
