"""End-to-end tests from raw package files to station-months. The towns and their malformed files are synthetic."""

import datetime
import gzip
import json

import numpy as np
import pytest

from hazegrid.plans import alignment, named_files, packages
from tests.awkward_tables import polygon, ring
from tests.comparison import assert_same_rows
from tests.file_writers import build_geotiff, build_netcdf, build_workbook


def build_feature_collection(geometry: str, crs: str | None = None) -> bytes:
    features = [
        {"properties": None, "geometry": None},
        {"properties": {"name": "Centre"}, "geometry": json.loads(geometry)},
    ]
    crs_member = {"crs": {"type": "name", "properties": {"name": crs}}} if crs else {}
    return json.dumps(
        {"type": "FeatureCollection", **crs_member, "features": features}
    ).encode()


def cube(days=(0, 31), name="PM2_5") -> bytes:
    values = np.stack([np.full((4, 4), 40.0), np.full((4, 4), 60.0)])
    values[0, 0, 0] = 1500
    return build_netcdf(
        days,
        28.585 + np.arange(4) / 100,
        77.085 + np.arange(4) / 100,
        {name: (values, {})},
    )


JANUARY_TIFF = build_geotiff(np.full((4, 4), 40, "f4"), (77.08, 28.62), 0.01, epsg=None)
FEBRUARY_TIFF = build_geotiff(
    np.full((5, 5), 60, "f4"), (703_000.0, 3_168_000.0), 1000.0, epsg=32643
)
READINGS_CSV = "Location,lat,lng,Pollutant,value,date,note\n" + "".join(
    f"007,28.6,77.1,{pollutant},{value},2024-01-{day:02},ok\n"
    for day in range(1, 17)
    for pollutant, value in (("pm25", 80), ("no2", 1))
)
VALID_PACKAGE = {
    "stations.xlsx": build_workbook(
        [
            ["ID", "Lat", "Long", "Owner"],
            ["007", 28.6, 77.1, "x"],
            ["007", 28.601, 77.1],
            ["far", 29, 77],
        ]
    ),
    "readings.csv": (
        READINGS_CSV + "007,28.6,77.1,pm25,500,2024-01-01,again\n"
    ).encode(),
    "satellite.nc": cube(),
    "population.tif": build_geotiff(
        np.full((40, 40), 10, "f4"), (703_350.0, 3_167_500.0), 100.0, epsg=32643
    ),
    "boundary.geojson": build_feature_collection(polygon(ring(77.1, 28.6, 0.006))),
}
MONTHLY_FILES = {
    "satellite.nc": None,
    "satellite/a_2024-01.tif": JANUARY_TIFF,
    "satellite/202402.tiff": FEBRUARY_TIFF,
}
PACKAGE_OVERRIDES = {
    "sound": {},
    "both archives": {"readings.json": b"[cut off", "satellite/2024_13.tif": b""},
    "monthly": {
        **MONTHLY_FILES,
        "satellite/overview.tif": b"",
        "boundary.geojson": build_feature_collection(
            polygon(ring(705_350, 3_165_500, 600)), "urn:ogc:def:crs:EPSG::32643"
        ),
    },
    "json": {
        "readings.csv": None,
        "readings.JSON": b'[{"location": "far", "lat": 29, "lon": 77, "value": 9, "date": "2024-02-02"}]',
    },
    "no dates": {
        "readings.csv": b"location,lat,lon,value\nA,28.6,77.1,5\nA,28.6,77.1,6\n"
    },
    "broken": {
        "stations.xlsx": None,
        "readings.csv": b"",
        "satellite.nc": cube()[:-8],
        "population.tif": b"II*",
    },
    "no pm": {"satellite.nc": cube(name="aod")},
    "month twice": {"satellite.nc": cube(days=(0, 30))},
    "layer twice": {**MONTHLY_FILES, "satellite/redone_202401.tif": JANUARY_TIFF},
    "impossible": {**MONTHLY_FILES, "satellite/2024_13.tif": JANUARY_TIFF},
    "undated": {"satellite.nc": None, "satellite/overview.tif": JANUARY_TIFF},
    "mercator": {
        "boundary.geojson": build_feature_collection(
            polygon(ring(8e6, 3e6, 600)), "urn:ogc:def:crs:EPSG::3857"
        )
    },
}


@pytest.fixture(scope="module")
def raw_dir(tmp_path_factory):
    root = tmp_path_factory.mktemp("raw")
    for package, overrides in PACKAGE_OVERRIDES.items():
        (root / package / "satellite").mkdir(parents=True)
        for path, content in (VALID_PACKAGE | overrides).items():
            if content is not None:
                (root / package / path).write_bytes(content)
    return str(root)


@pytest.fixture(scope="module")
def work_dir(tmp_path_factory):
    return tmp_path_factory.mktemp("work")


@pytest.fixture(scope="module")
def status(spark, raw_dir, work_dir):
    rows = packages.ingest_packages(
        spark, raw_dir, f"{work_dir}/interim", f"{work_dir}/reports"
    ).collect()
    return {
        (row.package, row.source): (row.status, row.n_records, row.n_flags)
        for row in rows
    }


def test_each_package_source_is_ingested_independently(spark, status, work_dir):
    default_status = {
        "CPCB": ("ok", 3, 1),
        "OpenAQ": ("ok", 17, 1),
        "SatPM": ("ok", 32, 1),
        "WorldPop": ("ok", 1600, 0),
    }
    failed = ("failed", None, None)
    assert status == {
        (package, source): counts
        for package in PACKAGE_OVERRIDES
        for source, counts in default_status.items()
    } | {
        ("monthly", "SatPM"): ("ok", 41, 0),
        ("json", "OpenAQ"): ("ok", 1, 0),
        ("no dates", "OpenAQ"): ("ok", 2, 1),
        ("broken", "CPCB"): ("missing", None, None),
        ("broken", "OpenAQ"): failed,
        ("broken", "SatPM"): failed,
        ("broken", "WorldPop"): failed,
        ("no pm", "SatPM"): ("ok", 0, 0),
        ("layer twice", "SatPM"): ("ok", 57, 0),
        ("impossible", "SatPM"): failed,
        ("undated", "SatPM"): failed,
    }
    stored = (
        spark.read.parquet(f"{work_dir}/interim/satellite_cells")
        .filter("lat IS NULL")
        .select("package")
    )
    assert {row.package for row in stored.collect()} == {"monthly", "layer twice"}
    source_status = spark.read.parquet(f"{work_dir}/interim/source_status")
    assert source_status.filter("status = 'failed' AND reason IS NULL").isEmpty()


def test_alignment_resumes_after_ingestion_and_reports_skipped_packages(
    spark, raw_dir, work_dir, status
):
    ingested_files = sorted(work_dir.glob("interim/*/*"))
    station_months = packages.packages_to_station_months(
        spark, raw_dir, str(work_dir), resume=True
    ).collect()
    assert sorted(work_dir.glob("interim/*/*")) == ingested_files

    aligned = {"sound", "both archives", "monthly", "json"}
    january = datetime.date(2024, 1, 1)
    february = datetime.date(2024, 2, 1)
    assert {
        (row.package, row.line, row.month): row.satellite_pm25 for row in station_months
    } == {
        (package, line, month): pm25 if line == 1 else None
        for package in aligned
        for line in (1, 3)
        for month, pm25 in ((january, 40), (february, 60))
    }
    assert {
        (row.package, row.line, row.month, row.ground_pm25, row.reliable)
        for row in station_months
        if row.ground_pm25
    } == {
        ("json", 3, february, 9, False),
        *((package, 1, january, 80, True) for package in aligned - {"json"}),
    }
    assert all(
        10 <= row.population_at_station < 12 for row in station_months if row.line == 1
    )

    skipped = dict(spark.read.parquet(f"{work_dir}/reports/skipped_packages").collect())
    assert skipped.keys() == PACKAGE_OVERRIDES.keys() - aligned
    assert (
        "date" in skipped["no dates"]
        and "twice" in skipped["month twice"]
        and "3857" in skipped["mercator"]
    )


def test_manifest_files_are_combined_into_one_national_table(spark, tmp_path):
    second_registry = build_workbook(
        [["ID", "Lat", "Long"], ["007", 28.6, 77.1], ["B", 28.6, 77.1]]
    )
    # No pollutant column. The first record duplicates one in the first archive; the second belongs to the first city.
    second_archive = json.dumps(
        [
            {"location": "007", "lat": 28.6, "lon": 77.1, "value": 9, "date": date}
            for date in ("2024-01-02", "2024-02-02")
        ]
    )
    entries = [
        ("stations", "a", "x1.xlsx", VALID_PACKAGE["stations.xlsx"]),
        ("stations", "b", "x0.xlsx", second_registry),
        (
            "stations",
            "c",
            "x2.xlsx",
            build_workbook([["ID", "Lat", "Long"], ["C", 28.6, 77.1]]),
        ),
        ("readings", "", "x3.csv.gz", gzip.compress(VALID_PACKAGE["readings.csv"])),
        ("readings", "", "x4.json", b"[cut off"),
        ("readings", "b", "x5.JSON", second_archive.encode()),
        ("satellite", "a", "x6.nc", cube()),
        ("satellite", "b", "x7", None),
        ("satellite", "c", "x8.nc", cube(days=(0, 30))),
        ("population", "a", "x9.tif", VALID_PACKAGE["population.tif"]),
        ("population", "b", "xa.tif", b"II*"),
        ("population", "c", "xb.tif", None),
        *(
            ("boundary", city, "xc.geojson", VALID_PACKAGE["boundary.geojson"])
            for city in "abc"
        ),
    ]
    (tmp_path / "x7").mkdir()
    satellite_files = {
        "x7/2024-01.tif": JANUARY_TIFF,
        "x7/202402.tif": FEBRUARY_TIFF,
        "x7/overview.tif": b"",
    }
    for name, content in (
        satellite_files | {name: content for *_, name, content in entries if content}
    ).items():
        (tmp_path / name).write_bytes(content)
    lines = [
        f"{position},{source},{city},{tmp_path}/{name}"
        for position, (source, city, name, _) in enumerate(entries)
    ]
    (tmp_path / "manifest.csv").write_text(
        "\n".join(["position,source,city_id,path", *reversed(lines)])
    )

    station_months = named_files.named_files_to_station_months(
        spark, str(tmp_path / "manifest.csv"), str(tmp_path / "work")
    )
    result = station_months.selectExpr(
        "city_id",
        "line",
        "month(month)",
        "satellite_pm25",
        "population_at_station IS NOT NULL",
        "ground_pm25",
    )
    assert sorted(result.collect()) == [
        ("a", 1, 1, 40, True, 80),
        ("a", 1, 2, 60, True, 9),
        ("a", 3, 1, None, False, None),
        ("a", 3, 2, None, False, None),
        ("b", 2, 1, 40, False, None),
        ("b", 2, 2, 60, False, None),
    ]
    problem_files = spark.read.parquet(f"{tmp_path}/work/reports/file_status").filter(
        "status != 'ok'"
    )
    assert dict(
        problem_files.selectExpr("substring_index(uri, '/', -1)", "status").collect()
    ) == {
        "x4.json": "skipped",
        "overview.tif": "skipped",
        "x8.nc": "failed",
        "xa.tif": "failed",
        "xb.tif": "missing",
    }

    paths = (
        str(tmp_path / name)
        for name in ("xc.geojson", "work/interim", "one/output", "one/reports")
    )
    single_city = alignment.run_alignment(spark, *paths, city_id="a")
    assert_same_rows(
        single_city.toArrow(),
        station_months.filter("city_id = 'a'").select(single_city.columns).toArrow(),
    )
