"""Tests that write, shuffle and memory costs stay proportional to input size. All data is synthetic."""

import tracemalloc
from itertools import accumulate, pairwise

import pyarrow as pa
import pytest
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.classic import dataframe as classic

from hazegrid import sorted_store
from hazegrid.operators import cycles, rasters, readings, verdicts
from hazegrid.plans import ingestion
from hazegrid.session import clone_session
from hazegrid.sources import files, tables
from hazegrid.sources.headers import READING_LAYOUT, standardise_columns
from hazegrid.streaming.gap_store import NetworkGapStore
from hazegrid.streaming.history import HistoryTable
from tests.reading_meter import count_exchanged_rows


def session_without_broadcasts(spark):
    """Clone the session with automatic broadcast joins disabled, so it plans as it would for large tables."""
    return clone_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})


def test_file_date_layout_is_joined_to_records_without_shuffle(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "a.csv").write_text(
        "location,date\n" + "".join(f"{i},31/01/2024\n" for i in range(3000))
    )
    monkeypatch.setattr(
        ingestion,
        "_store_readings",
        lambda df, *_: (count_exchanged_rows(df), df.collect()),
    )
    paths = [str(tmp_path / "a.csv")]
    interim_dir = str(tmp_path / "interim")
    exchange_counts, records = ingestion.ingest_dated_archives(
        session_without_broadcasts(spark), paths, interim_dir
    )
    assert (
        exchange_counts["shuffled"] == 0
        and [record.layout for record in records] == [2] * 3000
    )


def test_best_site_search_shuffles_each_cell_once_across_months(spark, monkeypatch):
    spark = session_without_broadcasts(spark)
    month_expr = "add_months(DATE '2024-01-01', int(id % 12)) AS month"
    cell_exprs = (
        "1L AS city_id",
        "int(id div 120) AS row_idx",
        "int(id div 12 % 10) AS col_idx",
    )
    corrected = spark.range(0, 12_000, 1, 2).selectExpr(
        *cell_exprs, month_expr, "1D AS people", "id div 12 * 1D AS corrected_pm25"
    )
    network_exprs = "1L AS n_stations", "100D AS network_pm25", "200D AS corrected_pm25"
    audited = spark.range(12).selectExpr("1L AS city_id", month_expr, *network_exprs)
    occupied_cells = spark.sql("SELECT 1L AS city_id, 30 AS row_idx, 0 AS col_idx")
    sites = verdicts._find_best_sites(corrected, audited, occupied_cells)
    assert count_exchanged_rows(sites)["shuffled"] < 1100 and sites.collect() == [
        (1, 0.5, 29, 9, 0.5)
    ]
    monkeypatch.setattr(verdicts, "MAX_LOOKUP_ROWS", 0)
    assert (
        verdicts._find_best_sites(corrected, audited, occupied_cells).collect()
        == sites.collect()
    )


def record_shuffled_columns(monkeypatch) -> list[list[str]]:
    """Patch `repartitionByRange` and return a list that collects the input columns of each call."""
    shuffled_columns = []
    original = classic.DataFrame.repartitionByRange
    monkeypatch.setattr(
        classic.DataFrame,
        "repartitionByRange",
        lambda *args: shuffled_columns.append(args[0].columns) or original(*args),
    )
    return shuffled_columns


def test_history_sort_does_not_shuffle_place_column(spark, tmp_path, monkeypatch):
    shuffled_columns = record_shuffled_columns(monkeypatch)
    df = spark.range(500).selectExpr(
        "string(id) location_id",
        "timestamp_seconds(id * 9000) date",
        "'pm25' parameter",
    )
    history = HistoryTable(
        spark, str(tmp_path), "location_id STRING, date TIMESTAMP_LTZ, parameter STRING"
    )
    history.append(df)
    assert shuffled_columns == [df.columns]
    assert sorted(history.matching(df).rows.collect()) == sorted(df.collect())


def test_gap_batch_is_parsed_once_and_joined_to_stations_without_shuffle(
    spark, tmp_path, monkeypatch
):
    spark = session_without_broadcasts(spark)
    shuffle_counts = []
    parse = readings.parse
    monkeypatch.setattr(
        readings,
        "parse",
        lambda df, *args: shuffle_counts.append(count_exchanged_rows(df)["shuffled"])
        or parse(df, *args),
    )
    raw = spark.range(620).selectExpr(
        "id AS row_id",
        "string(id % 20) AS location_id",
        "'28' AS latitude",
        "'77' AS longitude",
        "'pm25' AS parameter",
        "string(id % 20) AS value",
        "string(DATE '2024-01-01' + int(id div 20)) AS date",
    )
    stations = spark.range(2, 5).selectExpr("string(id) AS station_id", "1L AS city_id")
    exposures = spark.sql(
        "SELECT 1L AS city_id, DATE '2024-01-01' AS month, 10D AS exposure_pm25"
    )
    store = NetworkGapStore(spark, str(tmp_path))
    store.apply(0, standardise_columns(raw, READING_LAYOUT), stations, exposures)
    assert shuffle_counts == [0] and store.read().select(
        "n_stations", "network_pm25", "gap"
    ).collect() == [(3, 3, 7)]


def test_prefix_set_for_sparse_keys_is_built_in_two_attempts(spark, monkeypatch):
    calls, to_arrow = [], classic.DataFrame.toArrow
    monkeypatch.setattr(
        classic.DataFrame, "toArrow", lambda df: calls.append(df) or to_arrow(df)
    )
    monkeypatch.setattr(sorted_store, "_MAX_PREFIXES", 100)
    prefix_set = sorted_store.KeyPrefixSet.of(
        spark.range(1024).selectExpr("shiftleft(id, 36) AS place")
    )
    assert (
        len(calls) == 2
        and prefix_set.shift == 40
        and prefix_set.prefixes.tolist() == list(range(64))
    )


def test_archive_split_size_is_bounded_regardless_of_session_config(
    spark, tmp_path, monkeypatch
):
    spark = clone_session(
        spark,
        {
            "spark.sql.files.minPartitionNum": "1",
            "spark.sql.files.openCostInBytes": "1",
        },
    )
    spark.range(0, 40_000, 1, 4).selectExpr(
        "md5(string(id)) AS location"
    ).write.parquet(f"{tmp_path}/readings.parquet")
    monkeypatch.setattr(tables, "_SPLIT_BYTES", 400_000, raising=False)
    df = tables.read_readings(spark, str(tmp_path))
    assert [
        partition["count"]
        for partition in df.groupBy(spark_partition_id()).count().collect()
    ] == [10_000] * 4
    assert df.sparkSession is spark


def test_rank_cycles_excludes_finished_cycles_from_later_iterations(spark, monkeypatch):
    row_counts = []
    original_snapshot = cycles.snapshot

    def snapshot_and_count(df, label, **options):
        stored = original_snapshot(df, label, **options)
        row_counts.extend([stored.count()] if label == "cycles" else [])
        return stored

    monkeypatch.setattr(cycles, "snapshot", snapshot_and_count)
    starts = list(accumulate([0, *range(1, 12), 31, 32, 33]))
    rings = [range(start, stop) for start, stop in pairwise(starts)]
    edges = [
        (node, ring[(i + 1) % len(ring)])
        for ring in rings
        for i, node in enumerate(ring)
    ]
    ranked = cycles.rank_cycles(
        spark.createDataFrame(pa.table(list(zip(*edges)), ["node", "next"]))
    ).collect()
    assert sorted(ranked) == [
        (node, ring[0], -i % len(ring)) for ring in rings for i, node in enumerate(ring)
    ]
    assert row_counts == [162, 162, 159, 126, 33]


def test_raster_sort_does_not_shuffle_place_column(spark, tmp_path, monkeypatch):
    shuffled_columns = record_shuffled_columns(monkeypatch)
    cells = spark.range(900).selectExpr(
        "1L AS city_id", "int(id div 30) AS row_idx", "int(id % 30) AS col_idx"
    )
    stored = rasters.store_by_place(cells, str(tmp_path)).rows
    assert shuffled_columns == [cells.columns] and stored.columns == [
        "place",
        *cells.columns,
    ]
    assert sorted(stored.drop("place").collect()) == cells.collect()


def test_file_inspection_memory_does_not_grow_with_file_count(spark):
    def describe(row: dict) -> dict:
        return {"headers": ["made", "up"] * 5, "held": pa.total_allocated_bytes()}

    results = files.inspect_blocks(
        spark.range(0, 5000, 1, 1), describe, "headers ARRAY<STRING>, held BIGINT"
    ).collect()
    allocated_bytes = [row.held for row in results]
    assert [row.id for row in results] == list(range(5000)) and max(
        allocated_bytes
    ) - min(allocated_bytes) < 500_000


def csv_with_line_breaks(n_records: int, last_record: str) -> str:
    """Build a synthetic CSV with quoted line breaks, ending in `last_record`, which may be deliberately malformed."""
    return (
        "city,value\n"
        + "".join(f'"a\nb",{i}\n' for i in range(n_records))
        + last_record
    )
