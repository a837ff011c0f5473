"""Data that grows with the archive must not be broadcast and should be shuffled at most once. All rows are synthetic."""

import pytest
from pyspark.sql.functions import expr, lit

from hazegrid.functions.calendar import utc_month
from hazegrid.operators import boundaries, readings, sieve, wards
from hazegrid.operators.polygon_index import PolygonIndex
from hazegrid.plans import alignment
from hazegrid.plans.inputs import RawInputs
from hazegrid.session import clone_session
from hazegrid.sorted_store import join_pages
from hazegrid.streaming.history import HistoryTable
from hazegrid.streaming.monthly_store import MonthlyMeansStore
from tests.reading_meter import count_exchanged_rows


def square_ward(spark):
    square = '{"type": "Polygon", "coordinates": [[[77, 28], [78, 28], [78, 29], [77, 29], [77, 28]]]}'
    ward_sql = f"SELECT 1L AS feature_id, 1L AS city_id, 'A' AS ward_name, 'EPSG:4326' AS crs, '{square}' AS geojson"
    return boundaries.get_valid_features(boundaries.parse(spark.sql(ward_sql)))


def test_ward_join_broadcasts_only_skewed_positions(spark):
    positions_df = spark.range(
        45_000
    ).selectExpr(  # A third share one position and a third have a null longitude
        "id AS row_id",
        "28.5D AS latitude",
        "get(array(77.5D, NULL, 77.25D + id % 900 / 900), int(id % 3)) AS longitude",
    )
    joined_df = wards.with_ward(positions_df, square_ward(spark))
    exchange_counts = count_exchanged_rows(joined_df)
    assert (
        exchange_counts["broadcast"] <= 4 and exchange_counts["shuffled"] < 45_000 + 500
    )
    assert dict(joined_df.groupBy("n_features").count().collect()) == {
        1: 15_000 + 11_250,
        0: 15_000 + 3750,
    }


def test_neither_points_nor_edges_are_broadcast(spark):
    index = PolygonIndex.of(
        boundaries.build_edges(boundaries.vertices(square_ward(spark)))
    )
    contained_df = index.containing(
        spark.range(200).selectExpr("77.005D + id / 100 AS x", "28.5D AS y")
    )
    assert (
        count_exchanged_rows(contained_df)["broadcast"] == 0
        and contained_df.count() == 100
    )


def test_page_join_avoids_broadcast_and_does_not_shuffle_new_keys(spark):
    pages_df = spark.range(10).selectExpr(
        "id AS page", "id * 100 AS first", "id * 100 + 99 AS last"
    )
    joined_df = join_pages(spark.range(500, 50_000).toDF("place"), pages_df)
    exchange_counts = count_exchanged_rows(joined_df)
    assert exchange_counts["broadcast"] == 0 and exchange_counts["shuffled"] < 1100
    assert sorted(joined_df.select("place", "page").collect()) == [
        (key, key // 100) for key in range(500, 1000)
    ]


def make_measurements(spark, location_id_expr: str, n_rows: int):
    return spark.range(n_rows).selectExpr(
        "id AS row_id",
        f"string({location_id_expr}) AS location_id",
        "timestamp_seconds(1704067200) AS date",
        "'pm25' AS parameter",
    )


def test_history_lookup_deduplicates_batch_keys(spark, tmp_path):
    history = HistoryTable(
        spark, str(tmp_path), "location_id STRING, date TIMESTAMP_LTZ, parameter STRING"
    )
    history.append(make_measurements(spark, "id", 100))
    matched_df = history.matching(make_measurements(spark, "id % 10", 20_000)).rows
    assert count_exchanged_rows(matched_df)["broadcast"] == 10
    assert sorted(int(row.location_id) for row in matched_df.collect()) == list(
        range(10)
    )


def test_batch_deduplication_shuffles_only_duplicates(spark, tmp_path):
    extra_cols = (
        "DATE '2024-01-01' AS month",
        "28D AS latitude",
        "77D AS longitude",
        "50D AS value",
    )
    batch_df = make_measurements(spark, "id % 20000", 20_100).selectExpr(
        "*", *extra_cols
    )
    known_df = batch_df.filter("row_id IN (500, 501)").withColumns(
        {"load": lit(1), "row_id": expr("row_id * 2 - 500")}
    )
    deduplicated_df = MonthlyMeansStore(spark, str(tmp_path))._new_firsts(
        batch_df, known_df, 2
    )
    assert count_exchanged_rows(deduplicated_df)["shuffled"] < 300
    assert sorted(row.row_id for row in deduplicated_df.collect()) == [
        *range(500),
        *range(501, 20_000),
    ]
    assert deduplicated_df.filter("known_row_id IS NOT NULL").select(
        "row_id", "known_row_id"
    ).collect() == [(501, 502)]


@pytest.mark.parametrize("is_full", [False, True])
def test_validation_shuffles_only_duplicates_and_is_exact_with_saturated_prefilter(
    spark, monkeypatch, is_full
):
    if is_full:
        monkeypatch.setattr(sieve, "_WORD", "0L")
    no_auto_broadcast_spark = clone_session(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    extra_cols = (
        "28D AS latitude",
        "77D AS longitude",
        "50D AS value",
        "CAST(array() AS ARRAY<STRING>) AS absent_columns",
    )
    input_df = make_measurements(
        no_auto_broadcast_spark, "id % 20000", 20_100
    ).selectExpr("*", *extra_cols)
    validated_df = readings.validate(
        input_df, earlier=input_df.filter("row_id = 500").withColumn("row_id", lit(-1))
    )
    assert is_full or count_exchanged_rows(validated_df)["shuffled"] < 1000
    flags = sorted(validated_df.select("row_id", "_flag_duplicate").collect())
    assert flags == [
        (row_id, row_id == 500 or row_id >= 20_000) for row_id in range(20_100)
    ]


def test_satellite_values_are_shuffled_once_per_position_and_month(spark, awkward_dir):
    sampled_df = alignment._sample_at_readings(RawInputs(spark, awkward_dir))
    exchange_counts = count_exchanged_rows(sampled_df)
    n_readings = sampled_df.count()
    keys_df = RawInputs(spark, awkward_dir).usable_readings.select(
        "latitude", "longitude", utc_month("date")
    )
    assert (
        exchange_counts["broadcast"] == 0
        and exchange_counts["shuffled"] <= n_readings + keys_df.distinct().count()
    )
