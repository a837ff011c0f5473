"""Small synthetic input tables in which each city covers different edge cases."""

import datetime
import json
import math
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

_TEXT = pa.string()
SCHEMAS = {
    "stations": {
        "row_id": pa.int64(),
        "station_id": _TEXT,
        "station_name": _TEXT,
        "city": _TEXT,
        "state": _TEXT,
        "latitude": _TEXT,
        "longitude": _TEXT,
        "station_type": _TEXT,
        "city_id": pa.int64(),
    },
    "readings": {
        "row_id": pa.int64(),
        "location_id": _TEXT,
        "city": _TEXT,
        "latitude": _TEXT,
        "longitude": _TEXT,
        "parameter": _TEXT,
        "value": _TEXT,
        "unit": _TEXT,
        "date": _TEXT,
        "received_at": pa.timestamp("us", "UTC"),
    },
    "boundaries": {
        "feature_id": pa.int64(),
        "city_id": pa.int64(),
        "city": _TEXT,
        "ward_name": _TEXT,
        "crs": _TEXT,
        "geojson": _TEXT,
    },
    "satellite_cells": {
        "city_id": pa.int64(),
        "month": pa.date32(),
        "lat": pa.float64(),
        "lon": pa.float64(),
        "pm25": pa.float64(),
    },
    "raster_grids": {
        "city_id": pa.int64(),
        "layer": _TEXT,
        "crs": _TEXT,
        "x0": pa.float64(),
        "y0": pa.float64(),
        "dx": pa.float64(),
        "dy": pa.float64(),
        "width": pa.int32(),
        "height": pa.int32(),
        "nodata": pa.float32(),
    },
    "population_cells": {
        "city_id": pa.int64(),
        "row_idx": pa.int32(),
        "col_idx": pa.int32(),
        "people": pa.float32(),
    },
    "land_use_strips": {
        "city_id": pa.int64(),
        "row_idx": pa.int32(),
        "classes": pa.list_(pa.int32()),
    },
    "weather_days": {
        "city_id": pa.int64(),
        "day": pa.date32(),
        "temperature_c": pa.float64(),
        "humidity_pct": pa.float64(),
        "wind_ms": pa.float64(),
    },
    "raw_files": {
        "file_id": pa.int64(),
        "package": _TEXT,
        "path": _TEXT,
        "content": pa.binary(),
    },
}
MONTHS = [datetime.date(2024, month, 1) for month in (1, 2, 4)]
_BASE_TIMESTAMP = datetime.datetime(2024, 1, 1, tzinfo=datetime.UTC)


def write(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every table to Parquet in shuffled row order. Tables missing from `tables` are written empty."""
    for name, columns in SCHEMAS.items():
        table = pa.Table.from_pylist(
            [dict(zip(columns, row)) for row in tables.get(name, [])],
            pa.schema(columns),
        )
        pq.write_table(
            table.take(np.random.default_rng(1).permutation(len(table))),
            folder / f"{name}.parquet",
        )
    return str(folder)


def ring(x: float, y: float, radius: float, corners: int = 9) -> list[list[float]]:
    angles = [
        2 * math.pi * (corner % corners) / corners + 0.3
        for corner in range(corners + 1)
    ]
    return [
        [x + radius * math.cos(angle), y + radius * math.sin(angle)] for angle in angles
    ]


def polygon(*rings: list) -> str:
    return json.dumps({"type": "Polygon", "coordinates": rings})


def multipolygon(*polygons: list) -> str:
    return json.dumps({"type": "MultiPolygon", "coordinates": polygons})


class Builder:
    def __init__(self) -> None:
        self.tables = defaultdict(list)
        self.random = np.random.default_rng(7)

    def _numbered(self, table: str, *values) -> None:
        self.tables[table].append((3 * len(self.tables[table]) + 5, *values))

    def ward(
        self, city_id: int, geojson: str | None, crs: str | None = "EPSG:4326"
    ) -> None:
        self._numbered(
            "boundaries",
            city_id,
            f"City {city_id}",
            f"Ward {len(self.tables['boundaries'])}",
            crs,
            geojson,
        )

    def cube(
        self,
        city_id: int,
        lon: float,
        lat: float,
        width: int,
        height: int,
        months=MONTHS,
        cloudy: float = 0.1,
    ) -> None:
        for month in months:
            for row, col in np.ndindex(height, width):
                value = (
                    60 + 4 * row - 2 * col + 9 * month.month + self.random.normal(0, 6)
                )
                if self.random.random() < cloudy:
                    value = self.random.choice([math.nan, None, -4.0, 1500.0, math.inf])
                self.tables["satellite_cells"].append(
                    (city_id, month, lat + 0.01 * row, lon + 0.01 * col, value)
                )

    def population(
        self,
        city_id: int,
        crs: str | None,
        origin: tuple,
        cell_size: tuple,
        size: tuple,
        nodata=None,
    ) -> None:
        self.tables["raster_grids"].append(
            (city_id, "population", crs, *origin, *cell_size, *size, nodata)
        )
        for row, col in np.ndindex(
            size[1] + 2, size[0] + 2
        ):  # includes a border of out-of-bounds cells
            people = self.random.gamma(2, 15)
            if self.random.random() < 0.08:
                people = self.random.choice(
                    [math.nan, None, -10.0, 60_000.0, 0.0, nodata]
                )
            if not (4 < row < 9 and col > 6):
                self.tables["population_cells"].append(
                    (city_id, row - 1, col - 1, people)
                )

    def land_use(
        self,
        city_id: int,
        crs: str | None,
        origin: tuple,
        cell_size: tuple,
        size: tuple,
        nodata=0.0,
    ) -> None:
        self.tables["raster_grids"].append(
            (city_id, "land_use", crs, *origin, *cell_size, *size, nodata)
        )
        for row in range(size[1] + 1):
            length = self.random.choice(
                [size[0], size[0], size[0] + 3, size[0] // 2, 0]
            )
            if row % 11 != 5:
                codes = self.random.choice([0, 1, 2, 3, 4, 5, 6, None], length).tolist()
                self.tables["land_use_strips"].append((city_id, row, codes))

    def station(
        self, city_id: int | None, station_id: str | None, lon, lat, days=range(-3, 121)
    ) -> None:
        station_type = self.random.choice(
            ["Residential", " traffic", "Traffic", "Industrial", None]
        )
        lon, lat = (
            f"{value:.6f}" if isinstance(value, float) else value
            for value in (lon, lat)
        )
        self._numbered(
            "stations",
            station_id,
            f"Site\n{station_id}",
            f"City {city_id}",
            None,
            lat,
            lon,
            station_type,
            city_id,
        )
        self.series(station_id, lon, lat, days)

    def series(
        self, location_id: str | None, lon: str, lat: str, days=range(121)
    ) -> None:
        baseline = self.random.uniform(50, 140)
        for day in days:
            if self.random.random() < 0.62:
                measured_at = _BASE_TIMESTAMP + datetime.timedelta(days=day, hours=20)
                self.reading(
                    location_id,
                    lon,
                    lat,
                    f"{baseline + self.random.normal(0, 15):.1f}",
                    f"{measured_at:%Y-%m-%dT%H:%M:%S}",
                    day,
                )

    def reading(
        self, location_id, lon, lat, value, date, day: int = 40, parameter="pm25"
    ) -> None:
        received_at = _BASE_TIMESTAMP + datetime.timedelta(
            days=day + int(self.random.choice([1, 1, 1, 1, 4, 33]))
        )
        self._numbered(
            "readings",
            location_id,
            'A "b",\r\nc',
            lat,
            lon,
            parameter,
            value,
            "µg/m³",
            date,
            received_at,
        )


def build() -> dict[str, list[tuple]]:
    builder = Builder()
    _add_large_city(builder)
    _add_small_cities(builder)
    _add_edge_case_stations(builder)
    _add_edge_case_readings(builder)
    for city_id in (1, 2):
        for day in [*range(45), 3, 3]:
            values = (
                15.0 + day / 9,
                None if day % 7 == 0 else 70.0 - day,
                None if city_id == 2 else 2.0 + day % 3,
            )
            builder.tables["weather_days"].append(
                (city_id, MONTHS[0] + datetime.timedelta(days=day), *values)
            )
    for file_id, name in enumerate(
        [
            "pm25_2024-01.tif",
            "redone_202401.tiff",
            "v20241301.tif",
            "000001.tif",
            "2024_02.TIF",
            "old/2024_03.tif",
            "overview.tif",
            "2024_04.txt",
            "a2024-5_2023_06.tif",
        ]
    ):
        builder.tables["raw_files"].append((file_id, "town", f"satellite/{name}", b""))
    return builder.tables


def _add_large_city(builder: Builder) -> None:
    """Add a city that spans several tiles and two UTM zones, with overlapping wards and densely clustered stations."""
    with_hole = polygon(ring(77.99, 28.6, 0.035), ring(77.985, 28.595, 0.008)[::-1])
    for geojson in (
        with_hole,
        with_hole,
        polygon(ring(77.987, 28.596, 0.003)),
        polygon(ring(78.0, 28.61, 0.00002)),
    ):
        builder.ward(1, geojson)
    builder.ward(
        1,
        multipolygon(
            [ring(78.02, 28.62, 0.02)],
            [ring(78.025, 28.615, 0.012)],
            [ring(78.04, 28.57, 0.004)],
        ),
    )
    for invalid_geojson in (
        None,
        polygon(),
        '{"type": "Point", "coordinates": [70, 20]}',
        '{"type": "Polygon", "coordi',
    ):
        builder.ward(1, invalid_geojson)
    builder.cube(1, 77.955, 28.555, 9, 10)
    builder.population(
        1, "EPSG:4326", (77.9503, 28.6497), (0.0009, -0.0009), (104, 99), nodata=9999.0
    )
    builder.land_use(
        1, "EPSG:32644", (202_000.0, 3_172_000.0), (60.0, -60.0), (150, 140)
    )
    for i in range(150):
        lon, lat = builder.random.normal(
            (77.997, 28.607), 0.0006 if i % 3 == 0 else 0.013
        ).tolist()
        builder.station(1, f"L-{i}", lon, lat, range(-3, 121) if i < 25 else range(31))
    for i in range(20):
        builder.station(1, f"MAST-{i}", 78.00021, 28.61503, range(31))


def _add_small_cities(builder: Builder) -> None:
    builder.ward(
        2,
        polygon([[x, y, 12.0] for x, y in ring(400_000, 2_500_000, 900)]),
        "EPSG:32645",
    )
    builder.cube(2, 86.005, 22.585, 4, 5, MONTHS[:2])
    builder.cube(2, 86.005, 22.585, 4, 5, MONTHS[2:], cloudy=1)
    builder.population(
        2,
        "EPSG:32645",
        (398_700.0, 2_498_700.0),
        (270.0, 270.0),
        (6, 12),
        nodata=-9999.0,
    )  # south-up
    builder.land_use(
        2, "EPSG:32645", (399_500.0, 2_500_500.0), (2.0, -2.0), (500, 450), nodata=None
    )  # high resolution
    for i, (lon, lat) in enumerate(
        [(86.0271, 22.6049), (86.0242, 22.6031), (86.0301, 22.6072), (86.2, 22.6)]
    ):
        builder.station(2, f"U-{i}", lon, lat)

    builder.ward(
        3, polygon(ring(72.4, -7.3, 0.008))
    )  # south of the equator, with a single-column satellite cube
    builder.cube(3, 72.4, -7.32, 1, 5)
    builder.population(3, None, (72.385, -7.285), (0.001, -0.001), (30, 30))
    builder.station(3, "SOUTH", 72.401, -7.301)

    builder.ward(
        4, polygon(ring(90.2, 25.1, 0.007))
    )  # rasters lie outside the city or use an unsupported CRS
    builder.cube(4, 90.18, 25.08, 5, 5, cloudy=0)
    builder.population(4, "EPSG:4326", (91.0, 26.0), (0.001, -0.001), (9, 9))
    builder.land_use(
        4, "EPSG:3857", (10_040_000.0, 2_890_000.0), (60.0, -60.0), (20, 20)
    )
    builder.station(4, "LONE", 90.2011, 25.1004)

    builder.ward(
        5, polygon(ring(90.206, 25.104, 0.007))
    )  # overlaps city 4; no stations and no population raster
    builder.cube(5, 90.185, 25.085, 5, 5, MONTHS[1:])
    builder.ward(6, polygon(ring(75.0, 15.0, 0.006)))  # no satellite cube
    builder.population(6, "a local grid", (0.0, 0.0), (1.0, -1.0), (5, 5))
    builder.station(6, "NO-CUBE", 75.0, 15.0)
    builder.ward(7, polygon(ring(80.0, 20.0, 0.01)), None)  # no usable boundary
    builder.ward(7, polygon(ring(80.0, 20.0, 0.01)), "EPSG:3857")
    builder.cube(7, 79.98, 19.98, 4, 4)
    builder.station(7, "NO-GRID", 80.0, 20.0)


def _add_edge_case_stations(builder: Builder) -> None:
    for station_id, lon, lat in [
        ("LATE-FIX", None, "28.6"),
        ("LATE-FIX", "78.01", "28.6"),
        ("L-1", "78.0", "28.6"),
        (None, "77.98", "28.61"),
        (None, "77.980", " 28.610 "),
        ("WRAPPED", "437.99", "28.6"),
        ("HUGE", "1e300", "-1e300"),
        ("ZERO", "0", "-0.0"),
        ("SWAPPED", "28.6", "77.99"),
        ("COMMA", "77,99", "28,6"),
        ("DATELINE", "180", "84"),
        ("", "78.003", "28.59"),
    ]:
        builder.station(1, station_id, lon, lat, range(31))
    builder.station(None, "HOMELESS", 77.99, 28.62)
    builder.station(1, " near-miss ", 77.9995, 28.5801, days=[])
    builder.series(
        "NEAR-MISS", "78.0011", "28.5803"
    )  # the same site, just across the UTM zone boundary
    builder.series("0007", "78.0011", "28.5803", range(31))
    builder.series("private", "90.2042", "25.1031")
    for i in range(14):  # a chain of sites 170 m apart that crosses a UTM zone boundary
        builder.station(8, f"CHAIN-{i}", 83.988 + 0.0016 * (i * 5 % 14), 18.0, days=[])


def _add_edge_case_readings(builder: Builder) -> None:
    def add_reading(
        value, date, location_id="ODD", parameter="pm25", lat="28.6"
    ) -> None:
        builder.reading(location_id, "77.99", lat, value, date, parameter=parameter)

    values = [
        "0",
        "1000",
        "1000.1",
        "-0.1",
        " 12.5 ",
        "+.5",
        "5.",
        "1e2",
        "12,5",
        "7d",
        "NaN",
        "inf",
        "",
        None,
        "1 2",
        "\t3",
    ]
    for hour, value in enumerate(values):
        add_reading(value, f"2024-01-20 {hour:02}:00:00Z")
    for date in [
        "2024-02-01T02:00:00+05:30",
        "2024-01-31T20:30:00Z",
        "2024-02-29",
        " 2024-03-31T23:00:00-01:00 ",
        "2023-02-29",
        "2024-02-03T01:02:03.1234567Z",
        "2024-02-03T24:00:00",
        "2024-2-3",
        "03/02/2024 10:00",
        "2024-02-03T10:00",
        "",
        None,
    ]:
        add_reading("50", date)
    for parameter in ["PM2.5", "Pm25", "pm2.5", " pm25", "pm2_5", "no2", None]:
        add_reading("60", "2024-02-10", parameter=parameter)
    for day, first, second in [
        (11, "5000", "80"),
        (12, "12", "12.0"),
        (13, None, "4"),
        (14, "70", "71"),
        (15, "x", "y"),
    ]:
        add_reading(first, f"2024-02-{day}")
        add_reading(second, f"2024-02-{day}T00:00:00Z")
    add_reading("30", "2024-02-16", location_id=None)
    add_reading("31", "2024-02-16", location_id=None)
    add_reading("32", "2024-02-17", lat="55")
    add_reading("33", "2024-02-18", lat=None)
