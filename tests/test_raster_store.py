"""Tests that spatially sorted rasters return the same rows as a full scan while reading far fewer bytes."""

import json
from itertools import batched

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from hazegrid import sorted_store
from hazegrid.functions import zorder
from hazegrid.operators import mosaic
from hazegrid.plans import national, network_audit, resampling, sql
from hazegrid.session import clone_session
from hazegrid.settings import Settings
from hazegrid.sorted_store import KeyPrefixSet, SortedTable
from tests import awkward_tables
from tests.comparison import assert_same_rows, run_sql
from tests.reading_meter import metered, count_scanned_rows

# Indices of the national population cell containing 77.2 E, 28.6 N.
CENTRE_ROW, CENTRE_COL = 73_680, 308_640


def test_spatial_keys_follow_z_order_curve(spark):
    cells = [
        (0, 15),
        (0, 16),
        (16, 0),
        (31, 31),
        (0, 32),
        (48, 80),
        (1 << 23, 0),
        (None, None),
    ]
    keys_df = spark.createDataFrame(cells, "row_idx INT, col_idx INT").select(
        zorder.place()
    )
    assert [key for (key,) in keys_df.collect()] == [
        0,
        1,
        2,
        3,
        4,
        0b011011,
        1 << 39,
        0,
    ]


@pytest.fixture(scope="module")
def numbers(spark, tmp_path_factory) -> SortedTable:
    """Write a sorted table with three rows for every tenth key from -100,000, in eight files with 100-row pages."""
    no_coalesce_session = clone_session(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    df = no_coalesce_session.range(60_000).selectExpr(
        "id", "id div 3 * 10 - 100000 AS place"
    )
    return SortedTable.write(
        df, str(tmp_path_factory.mktemp("sorted")), rows_per_page=100
    )


def test_index_matches_parquet_pages(numbers):
    expected = []
    for path in numbers.rows.inputFiles():
        pages = batched(
            pq.read_table(path.removeprefix("file://"))["place"].to_pylist(), 100
        )
        expected += [
            (path.split("/")[-1], n, page[0], page[-1], len(page))
            for n, page in enumerate(pages)
        ]
    assert sorted(numbers.index.drop("n_bytes").collect()) == sorted(expected)
    assert numbers.size()[:2] == (8, 60_000)


@pytest.mark.parametrize(
    ("wanted", "n_files", "most_rows"),
    [
        (range(0), 0, 0),
        (range(10**6, 10**6 + 5), 0, 0),
        (range(-95_000, -94_990), 1, 200),
        (range(-100_000, 100_000, 1990), 8, 11_000),
        (range(-100_000, 100_000, 20), 8, 60_000),
    ],
)
def test_reads_only_pages_with_requested_keys(
    spark, numbers, wanted, n_files, most_rows
):
    prefixes = KeyPrefixSet.of(
        spark.range(wanted.start, wanted.stop, wanted.step).toDF("place")
    )
    scan = numbers.within(prefixes)
    actual = prefixes.keep(scan.rows, col("place")).toArrow()["place"].to_pylist()
    assert sorted(actual) == sorted(
        3 * [key for key in wanted if key % 10 == 0 and key < 100_000]
    )
    assert (
        count_scanned_rows(scan.rows) == scan.n_rows <= most_rows
        and scan.n_files == n_files
    )


def test_oversized_prefix_set_coarsens_without_losing_keys(spark, numbers, monkeypatch):
    monkeypatch.setattr(sorted_store, "_MAX_PREFIXES", 30)
    monkeypatch.setattr(sorted_store, "_MAX_RANGES", 2)
    keys_df = spark.range(3000).selectExpr(
        "id % 1000 + array(-90000, -85000, 70000)[int(id div 1000)] AS place"
    )
    prefixes = KeyPrefixSet.of(keys_df)
    scan = numbers.within(prefixes)
    assert (
        prefixes.shift == 8
        and len(prefixes.ranges(9)) == 3
        and len(prefixes.ranges(2)) == 2
        and scan.n_rows < 3000
    )
    assert scan.rows.join(keys_df, "place").count() == 900


def write_national_rasters(spark, base_dir, size: int) -> None:
    """Write square rasters centred on one town in scrambled row order, then store spatially sorted copies."""
    for layer, column, per_degree, width in [
        ("population", "people", 1200, size),
        ("satellite", "pm25", 50, size // 8),
    ]:
        top, left = (
            centre * per_degree // 1200 - width // 2
            for centre in (CENTRE_ROW, CENTRE_COL)
        )
        month_exprs = ["DATE '2024-01-01' AS month"] if layer == "satellite" else []
        spark.range(width**2).selectExpr(f"id * 7919 % {width**2} AS id").selectExpr(
            *month_exprs,
            f"int({top} + id div {width}) AS row_idx",
            f"int({left} + id % {width}) AS col_idx",
            f"pmod(hash(row_idx, col_idx), 9000) / 10D AS {column}",
        ).write.parquet(f"{base_dir}/unsorted/{layer}/cells")
        grid_df = spark.range(1).selectExpr(
            *month_exprs, *mosaic.global_grid_exprs(per_degree)
        )
        grid_df.write.parquet(f"{base_dir}/unsorted/{layer}/grid")
        national.store_national_raster(
            spark, f"{base_dir}/unsorted/{layer}", f"{base_dir}/{layer}"
        )


def test_100x_larger_raster_returns_same_rows_with_similar_bytes_read(spark, tmp_path):
    boundary_path = tmp_path / "town.geojson"
    geometry = json.loads(awkward_tables.polygon(awkward_tables.ring(77.2, 28.6, 0.09)))
    feature = {"type": "Feature", "geometry": geometry, "properties": {"city_id": "T"}}
    boundary_path.write_text(
        json.dumps({"type": "FeatureCollection", "features": [feature]})
    )
    windows, reports, io_metrics = [], [], []
    for size in (256, 2560):
        write_national_rasters(spark, root := tmp_path / str(size), size)
        with metered(spark) as metrics:
            windows.append(
                national.cut_city_windows(
                    spark,
                    str(boundary_path),
                    str(root),
                    f"{root}/out",
                    f"{root}/reports",
                )
            )
        reports.append(
            pd.read_parquet(root / "reports/raster_reads")
            .set_index("layer")
            .loc["population"]
        )
        io_metrics.append(metrics)

    assert_same_rows(windows[1].toArrow(), windows[0].toArrow())
    assert (
        windows[0].count() > 40_000
        and reports[1].rows_stored == 100 * reports[0].rows_stored
    )
    assert (
        reports[1].bytes_read < 2 * reports[0].bytes_read
        and reports[1].bytes_read < reports[1].bytes_stored / 50
    )
    assert (
        reports[1].bytes_read < io_metrics[1]["read"] < 2.5 * io_metrics[0]["read"]
    )  # includes footers and dictionaries

    def run_alignment(base_dir):
        dirs = (
            f"{base_dir}/satellite",
            f"{base_dir}/population",
            f"{base_dir}/aligned",
            f"{base_dir}/reports",
        )
        with metered(spark) as metrics:
            cells_df = national.align_shared_rasters(spark, str(boundary_path), *dirs)
        return (
            cells_df.toArrow(),
            metrics["read"],
            pd.read_parquet(f"{base_dir}/reports/population_totals"),
        )

    (pruned, pruned_bytes, pruned_totals), (full, full_bytes, full_totals) = (
        run_alignment(root),
        run_alignment(root / "unsorted"),
    )
    assert_same_rows(pruned, full)
    assert pruned_bytes < full_bytes / 5
    pd.testing.assert_frame_equal(pruned_totals, full_totals)


def test_stored_city_rasters_are_reusable_without_source_tables(
    spark, awkward_dir, tmp_path
):
    resampling.store_city_rasters(
        spark, awkward_dir, store_dir := str(tmp_path / "rasters")
    )
    boundaries_only_dir = awkward_tables.write(
        tmp_path, {"boundaries": awkward_tables.build()["boundaries"]}
    )
    totals_df = resampling.footprint_population(
        spark, boundaries_only_dir, settings := Settings(raster_store=store_dir)
    )
    assert_same_rows(
        totals_df.toArrow(), run_sql(sql.statement("footprint_population"), awkward_dir)
    )
    exposure_df = network_audit.city_exposure(spark, boundaries_only_dir, settings)
    assert_same_rows(
        exposure_df.toArrow(), run_sql(sql.statement("city_exposure"), awkward_dir)
    )
    with pytest.raises(ValueError, match="was masked to the range"):
        resampling.footprint_population(
            spark,
            awkward_dir,
            Settings(raster_store=store_dir, population_range=(0.0, 9.0)),
        )
