"""Tests of query plan and storage properties that are not visible in results but matter at cluster scale."""

import os
import re
import subprocess
import sys
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull, lit, size, spark_partition_id

from hazegrid import storage
from hazegrid.operators import (
    exposure,
    grids,
    patches,
    quality,
    rasters,
    salting,
    sampling,
)
from hazegrid.operators.tiles import Tiles
from hazegrid.plans import ground
from hazegrid.plans.modelling import CovariateStudy
from hazegrid.session import run_concurrently, clone_session


def get_final_plan(df, capsys, mode: str = "simple") -> str:
    """Execute `df` and return the final plan chosen by adaptive query execution."""
    df.collect()
    df.explain(mode)
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


def test_monthly_means_prune_columns_and_push_down_filters_without_sorting(
    spark, awkward_dir, capsys
):
    plan = get_final_plan(ground.monthly_station_means(spark, awkward_dir), capsys)
    assert "PushedFilters: [In(parameter" in plan
    assert not re.search(r"Sort|Window|Python|Arrow|unit#|city#", plan)
    assert plan.count("Exchange") == 2


def test_cells_are_computed_in_one_jit_compilable_codegen_stage_without_shuffle(
    spark, awkward_dir, capsys
):
    study = CovariateStudy.from_tables(spark, awkward_dir)
    cells = study.exposure_tiles.read(study.land_use_patches, "left").cells()
    by_land_use = exposure.compute_exposure(cells, ["month", "land_class"])

    plan = get_final_plan(by_land_use, capsys)
    cell_operators = plan[
        plan.index("partial_sum") : plan.index("SortMergeJoin")
    ].splitlines()[1:]
    assert all("*(" in operator for operator in cell_operators)
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", get_final_plan(by_land_use, capsys, "codegen")
    )
    assert (
        max(map(int, method_sizes)) < 8000
    )  # The JVM does not JIT-compile larger methods


def test_hot_key_is_salted_and_other_duplicate_keys_yield_one_row(spark):
    df = spark.range(9000).selectExpr(
        "id AS row_id", "if(id % 3 = 0, NULL, id div 3) AS key"
    )
    duplicate_keys = quality.find_duplicate_keys(df, ["key"])
    assert dict(duplicate_keys.groupBy(isnull("key")).count().collect()) == {
        True: 64,
        False: 3000,
    }
    deduplicated = quality.flag_duplicates(
        df, ["key"], duplicate_keys, "repeat"
    ).filter("NOT repeat")
    assert sorted(row.row_id for row in deduplicated.collect()) == [
        0,
        *range(1, 9000, 3),
    ]
    with_group_size = salting.with_group_aggregates(
        df, ["key"], "row_id", count("*").alias("size")
    )
    assert dict(with_group_size.groupBy("size").count().collect()) == {
        3000: 3000,
        2: 6000,
    }


def test_cleanup_removes_only_snapshots_created_in_scope(spark, tmp_path):
    outer_snapshot = storage.snapshot(spark.range(3), "outside")
    with storage.temporary_snapshots(spark):
        [inner_snapshot] = run_concurrently(
            spark, lambda: storage.snapshot(outer_snapshot, "inside")
        )
        stored = storage.save(inner_snapshot, str(tmp_path / "kept"))
    assert not any(storage.exists(spark, path) for path in inner_snapshot.inputFiles())
    assert outer_snapshot.count() == stored.count() == 3


def session_stub(master: str, conf: dict) -> SimpleNamespace:
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=lambda directory: None,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_cluster_requires_shared_checkpoint_dir():
    assert (
        storage.shared_root(
            session_stub("yarn", {"spark.checkpoint.dir": "hdfs:///scratch/"})
        )
        == "hdfs:///scratch"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.shared_root(session_stub("yarn", {}))


def test_progress_marker_recovers_from_torn_write(spark, tmp_path):
    marker = storage.Bookmark(spark, str(tmp_path))
    assert marker.read("step", 0) == 0
    for step in (1, 2, 3):
        marker.write(step=step)
    assert storage.Bookmark(spark, str(tmp_path)).read("step", 0) == 3
    (tmp_path / "odd.json").write_bytes(b"")
    assert marker.read("step", 0) == 2


CITY_GRID = "1L AS city_id, 32643 AS epsg, 5e5D AS x0, 3e6D AS y0, 100D AS cell_size, 50 AS width, 50 AS height"


def make_sloped_raster(spark, side: int, n_months: int) -> rasters.Raster:
    """Build a square raster with the same origin and cell size as `CITY_GRID`."""
    month_expr = f"explode(transform(sequence(1, {n_months}), n -> add_months(DATE '2000-01-01', n))) AS month"
    header = spark.sql(f"SELECT {CITY_GRID}, 100D AS dx, -100D AS dy, {month_expr}")
    cells = spark.range(side**2).selectExpr(
        "1L AS city_id",
        f"int(id div {side}) AS row_idx",
        f"int(id % {side}) AS col_idx",
        "row_idx - col_idx AS pm25",
    )
    segments = rasters.pack_segments(
        cells.selectExpr("*", month_expr), "pm25", ["city_id", "month"]
    )
    return rasters.Raster(
        header.withColumns({"width": lit(side), "height": lit(side)}), segments
    )


def test_source_cells_far_from_city_are_pruned_before_shuffle(spark, capsys):
    tiles = Tiles.over(spark.sql(f"SELECT {CITY_GRID}"))
    large_raster = make_sloped_raster(spark, 640, 1)
    cells = tiles.resample(large_raster, "pm25")
    assert (
        cells.selectExpr("count_if(abs(pm25 - row_idx + col_idx) < 1e-9)").first()[0]
        == 2500
    )

    segments = large_raster.pruned(
        patches.compute_source_windows(tiles.grids, large_raster, 1).checkpoint()
    ).segments
    assert segments.count() == 64 * 64 // rasters.SEGMENT_SIZE
    plan = get_final_plan(segments, capsys)
    assert (
        plan.index("Exchange hashpartitioning")
        < plan.index("partial_max")
        < plan.index("LeftSemi")
    )


def test_long_time_series_increases_task_count_not_row_width(spark, monkeypatch):
    tiles = Tiles.over(spark.sql(f"SELECT {CITY_GRID}"))
    monkeypatch.setattr(grids, "_CELLS_PER_TASK", 2500)
    n_months = tiles.tasks + 20
    series = tiles.patches(make_sloped_raster(spark, 50, n_months), "pm25")
    assert tiles.read(series).tasks == n_months
    assert series.rows.agg(F.max(size("pm25_patch.layers"))).first()[0] == 12
    assert (
        tiles.read(series).cells().filter("pm25 IS NOT NULL").count() == 2500 * n_months
    )


def test_points_in_one_large_city_do_not_cause_partition_skew(spark):
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    no_aqe_session = clone_session(spark, conf)
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
    points = no_aqe_session.range(8000).selectExpr(
        "27.11D + id / 1e7D AS latitude", "75.01D AS longitude"
    )
    city = no_aqe_session.sql(
        f"SELECT {CITY_GRID}, 27.1D AS lat_min, 27.2D AS lat_max, 75D AS lon_min, 75.1D AS lon_max"
    )
    grid_points = sampling.place(sampling.find_containing_city(points, city), city)
    monthly_points = sampling.expand_by_month(
        grid_points, city.selectExpr("city_id", "current_date() AS month"), "latitude"
    )
    for df in (grid_points, monthly_points):
        partition_sizes = [
            row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
        ]
        assert sum(partition_sizes) == 8000 and max(partition_sizes) < 2500
