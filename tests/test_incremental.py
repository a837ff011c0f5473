"""Tests that streaming and incremental jobs match the batch results, including after failures and replays."""

import datetime
import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from hazegrid.functions import bloom
from hazegrid.plans import feeds, ground, incremental, ingestion, sql
from hazegrid.plans.study import Study
from hazegrid.sources import tables
from hazegrid.streaming import feed, validation
from hazegrid.streaming.gap_store import NetworkGapStore
from hazegrid.streaming.history import HistoryTable
from hazegrid.streaming.monthly_store import MonthlyMeansStore
from tests import awkward_tables
from tests.comparison import assert_same_rows, run_sql
from tests.reading_meter import metered


@pytest.fixture(scope="module")
def feed_dir(awkward_dir, tmp_path_factory):
    """Split the archive into three files, with the last split between a measurement and its duplicate."""
    directory = tmp_path_factory.mktemp("feed")
    archive = pq.read_table(f"{awkward_dir}/readings.parquet").sort_by("row_id")
    offsets = [0, 2000, pc.index(archive["value"], "5000").as_py() + 1, len(archive)]
    for i, (start, stop) in enumerate(zip(offsets, offsets[1:])):
        path = directory / f"{i}.parquet"
        pq.write_table(archive[start:stop], path)
        os.utime(path, (path.stat().st_atime, path.stat().st_mtime - 60 + i))
    return str(directory)


def fail_after_second_call(monkeypatch, target, name: str) -> None:
    """Patch a write to raise after its second call succeeds, before the batch is committed."""
    original, results = getattr(target, name), []

    def wrapper(*args):
        results.append(original(*args))
        if len(results) == 2:
            raise RuntimeError("stopped for the test")
        return results[-1]

    monkeypatch.setattr(target, name, wrapper)


def run_until_failure(spark, start_query, feed_dir: str, store_dir) -> None:
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        start_query(
            feed.read_feed(spark, feed_dir, max_files_per_batch=1), str(store_dir)
        ).awaitTermination()


def test_validation_recovers_from_failure(
    spark, awkward_dir, feed_dir, tmp_path, monkeypatch
):
    fail_after_second_call(monkeypatch, validation, "save")
    run_until_failure(spark, feed.start_validation, feed_dir, tmp_path)
    result = feeds.stream_validate_readings(spark, feed_dir, str(tmp_path))
    assert len(list(tmp_path.glob("readings/batch=*"))) == 3
    assert_same_rows(
        result.toArrow(), run_sql(sql.statement("validate_readings"), awkward_dir)
    )


@pytest.mark.parametrize(
    ("owner", "step"),
    [(MonthlyMeansStore, "_parts"), (HistoryTable, "commit")],
    ids=["between its tables", "after both"],
)
def test_monthly_means_recover_from_failure(
    spark, awkward_dir, feed_dir, tmp_path, monkeypatch, owner, step
):
    fail_after_second_call(monkeypatch, owner, step)
    run_until_failure(spark, feed.start_monthly_means, feed_dir, tmp_path)
    result = feeds.stream_monthly_station_means(spark, feed_dir, str(tmp_path))
    assert_same_rows(
        result.toArrow(), run_sql(sql.statement("monthly_station_means"), awkward_dir)
    )


def test_delivery_quality_recovers_from_failure(
    spark, awkward_dir, feed_dir, tmp_path, monkeypatch
):
    fail_after_second_call(monkeypatch, feed, "save")
    run_until_failure(spark, feed.start_delivery_quality, feed_dir, tmp_path)
    result = feeds.stream_delivery_quality(spark, feed_dir, str(tmp_path))
    assert_same_rows(
        result.toArrow(), run_sql(sql.statement("delivery_quality"), awkward_dir)
    )


@pytest.mark.parametrize(
    "store",
    [MonthlyMeansStore, NetworkGapStore],
    ids=["after the means", "after the gaps"],
)
def test_streaming_network_gap_recovers_from_failure(
    spark, awkward_dir, feed_dir, tmp_path, monkeypatch, store
):
    static_tables = Study.from_tables(spark, awkward_dir).together(
        "stations", "exposures"
    )
    fail_after_second_call(monkeypatch, store, "apply")
    run_until_failure(
        spark,
        lambda df, store_dir: feed.start_network_gap(df, *static_tables, store_dir),
        feed_dir,
        tmp_path,
    )
    result = feeds.stream_network_gap(
        spark, feed_dir, awkward_dir, str(tmp_path)
    ).toArrow()
    expected = run_sql(sql.statement("network_gap"), awkward_dir).filter(
        pc.field("n_stations") > 0
    )
    assert_same_rows(result, expected.select(result.column_names))


def test_late_reading_updates_gap_for_its_city_only(spark, tmp_path):
    def make_reading(row_id: int, station: int, day: int, value: int) -> tuple:
        return (
            row_id,
            f"S{station}",
            None,
            "28",
            "77",
            "pm25",
            str(value),
            None,
            f"2024-01-{day:02}",
            None,
        )

    on_time = [
        make_reading(100 * station + day, station, day, 50)
        for station in range(1, 6)
        for day in range(1, 17)
    ]
    late = make_reading(900, 2, 17, 84)
    earlier_implausible = make_reading(0, 1, 16, 5000)
    data_dir = awkward_tables.write(
        tmp_path, {"readings": [*on_time, late, earlier_implausible]}
    )
    archive = tables.read_readings(spark, data_dir)
    store = NetworkGapStore(spark, str(tmp_path / "store"))
    stations = spark.range(1, 6).selectExpr(
        "'S' || id AS station_id", "id div 2 AS city_id"
    )
    exposures = spark.range(3).selectExpr(
        "id AS city_id", "DATE '2024-01-01' AS month", "80D AS exposure_pm25"
    )
    for batch_id, (predicate, n_written, expected) in enumerate(
        [
            ("row_id BETWEEN 1 AND 899", 3, [(0, 1, 30), (1, 2, 30), (2, 2, 30)]),
            ("row_id = 900", 1, [(0, 1, 30), (1, 2, 29), (2, 2, 30)]),
            (
                "row_id = 0",
                1,
                [(1, 2, 29), (2, 2, 30)],
            ),  # City 0's only station drops to 15 valid days out of 31
        ]
    ):
        store.apply(batch_id, archive.filter(predicate), stations, exposures)
        assert (
            sorted(store.read().select("city_id", "n_stations", "gap").collect())
            == expected
        )
        assert (
            pq.read_table(tmp_path / f"store/gaps/part-0-{batch_id}").num_rows
            == n_written
        )


def test_later_load_with_earlier_delivery_supersedes_stored_reading(
    spark, awkward_dir, tmp_path
):
    store = MonthlyMeansStore(spark, str(tmp_path))
    archive = tables.read_readings(spark, awkward_dir)
    late_predicate = "value = '5000'"
    store.apply(1, archive.filter(f"({late_predicate}) IS NOT TRUE"))
    initial_rows = set(store.read().collect())
    initial_files = sorted(tmp_path.glob("means/part-0-0/*"))

    store.apply(2, archive.filter(late_predicate))
    [updated_row] = set(store.read().collect()) - initial_rows
    assert (updated_row.location_id, updated_row.month) == (
        "ODD",
        datetime.date(2024, 2, 1),
    )
    assert sorted(tmp_path.glob("means/part-0-0/*")) == initial_files != []
    assert pq.read_table(tmp_path / "means/part-0-1").num_rows == 1

    store.apply(2, archive.filter(late_predicate))
    expected = run_sql(sql.statement("monthly_station_means"), awkward_dir)
    assert_same_rows(store.read().select(expected.column_names).toArrow(), expected)


def test_month_is_deleted_when_invalid_reading_supersedes_its_only_reading(
    spark, awkward_dir, tmp_path
):
    store = MonthlyMeansStore(spark, str(tmp_path))
    measurement = tables.read_readings(spark, awkward_dir).filter(
        "location_id = 'ODD' AND date LIKE '2024-02-11%'"
    )
    store.apply(1, measurement.filter("value = '80'"))
    assert store.read().count() == 1
    store.apply(2, measurement.filter("value = '5000'"))
    assert store.read().count() == 0


def test_satellite_month_appends_are_order_independent_and_idempotent(
    spark, awkward_dir, tmp_path
):
    for _ in range(2):
        incremental.append_satellite_month(
            spark, awkward_dir, str(tmp_path), datetime.date(2024, 4, 1)
        )
    april_files = sorted(tmp_path.glob("cells/month=2024-04-01/*"))
    summary = incremental.append_satellite_months(spark, awkward_dir, str(tmp_path))
    assert sorted(tmp_path.glob("cells/month=2024-04-01/*")) == april_files

    assert_same_rows(
        summary.toArrow(),
        run_sql(sql.statement("aligned_layer_statistics"), awkward_dir),
    )
    stored = incremental.AlignedCubeStore(spark, str(tmp_path)).cells()
    assert_same_rows(
        stored.toArrow(), run_sql(sql.statement("align_satellite"), awkward_dir)
    )
    bands = (
        spark.read.parquet(f"{tmp_path}/band_months")
        .filter("city_id = 1")
        .select("band", "label")
    )
    assert sorted(bands.collect()) == [(1, "2024-01"), (2, "2024-02"), (3, "2024-04")]


def test_loads_can_arrive_out_of_order_or_be_replayed_with_more_rows(
    spark, awkward_dir, tmp_path
):
    store = MonthlyMeansStore(spark, str(tmp_path))
    archive = tables.read_readings(spark, awkward_dir)
    readings = archive.filter("location_id = 'LONE' AND date LIKE '2024-03%'")
    for load_id, predicate in [
        (2, "row_id % 4 = 0"),
        (1, "row_id % 2 = 1"),
        (2, "row_id % 2 = 0"),
    ]:
        store.apply(load_id, readings.filter(predicate))
    provenance = store.read().select("n_readings", "first_load", "last_load", "n_loads")
    assert provenance.collect() == [(readings.count(), 1, 2, 2)]


def test_out_of_range_dates_do_not_fail_jobs(spark, tmp_path):
    arrival_time = datetime.datetime(2024, 1, 5, tzinfo=datetime.UTC)
    dates = [
        "0001-01-01T00:00:00+05:30",
        "9999-12-31T23:00:00-05:00",
        *(f"2024-01-{day:02}" for day in range(1, 17)),
    ]
    rows = [
        (i, "A", None, "28", "77", "pm25", "50", None, date, arrival_time)
        for i, date in enumerate(dates + dates[:2])
    ]
    data_dir = awkward_tables.write(tmp_path, {"readings": rows})
    feed_dir = str(tmp_path / "feed")
    spark.read.parquet(f"{data_dir}/readings.parquet").write.parquet(feed_dir)
    means = ground.monthly_station_means(spark, data_dir).toArrow()
    assert means.num_rows == 3

    validated = feeds.stream_validate_readings(
        spark, feed_dir, str(tmp_path / "validated")
    )
    assert_same_rows(
        validated.toArrow(), ingestion.validate_readings(spark, data_dir).toArrow()
    )
    assert_same_rows(
        feeds.stream_monthly_station_means(
            spark, feed_dir, str(tmp_path / "means")
        ).toArrow(),
        means,
    )
    common_columns = ["location_id", "month", "mean_pm25", "days_reported", "reliable"]
    assert_same_rows(
        incremental.upsert_late_readings(spark, data_dir)
        .select(common_columns)
        .toArrow(),
        means.select(common_columns),
    )
    city = spark.sql(
        "SELECT 'A' AS station_id, 1L AS city_id, DATE '2024-01-01' AS month, 80D AS exposure_pm25"
    )
    feed.start_network_gap(
        feed.read_feed(spark, feed_dir), city, city, str(tmp_path / "gap")
    ).awaitTermination()
    assert feed.read_network_gap(spark, str(tmp_path / "gap")).select(
        "n_stations", "gap"
    ).collect() == [(1, 30)]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    [words] = spark.range(bloom.CAPACITY).agg(bloom.bloom_filter_agg("id")).first()
    probes = spark.createDataFrame([(words,)], ["words"]).selectExpr(
        "*", "explode(sequence(0L, 400000)) AS id"
    )
    matched_keys = [
        key
        for (key,) in probes.filter(bloom.might_contain("words", "id"))
        .select("id")
        .collect()
    ]
    assert (
        matched_keys[: bloom.CAPACITY] == list(range(bloom.CAPACITY))
        and len(matched_keys) < bloom.CAPACITY + 80
    )


def test_history_stays_compacted_with_bounded_reads_over_thirty_batches(
    spark, tmp_path, capsys
):
    history = HistoryTable(
        spark, str(tmp_path), "location_id STRING, date TIMESTAMP_LTZ, parameter STRING"
    )

    def make_readings(locations: range, day: int):
        return spark.range(locations.start, locations.stop, 1, 1).selectExpr(
            "string(id) AS location_id",
            f"timestamp_seconds({19_700 + day} * 86400L) AS date",
            "'pm25' AS parameter",
        )

    bytes_read = {}
    for day in range(30):
        if day in (6, 14, 22, 29):
            late = make_readings(range(9000, 9040), day - 2).union(
                make_readings(range(9000, 9040), day // 2)
            )
            batch = (
                make_readings(range(8192), day)
                .union(late)
                .union(make_readings(range(10), day // 3))
            )
            with metered(spark) as metrics:
                duplicates = history.matching(batch)
                assert sorted(duplicates.rows.collect()) == sorted(
                    make_readings(range(10), day // 3).collect()
                )
            assert (
                duplicates.n_rows == 8192
            )  # Bloom filters prune the days that the late rows fall on
            bytes_read[day] = metrics["read"]
        history.append(make_readings(range(8192), day))

    assert max(bytes_read.values()) < 1.5 * bytes_read[6]
    assert history.read().distinct().count() == history.read().count() == 30 * 8192
    assert (
        len({path.rsplit("/", 1)[0] for path in history.read().inputFiles()}) == 3 + 6
    )
    assert len(list(tmp_path.glob("part-*"))) == 3 + 7
    duplicates.rows.explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out


def test_history_lookup_reads_only_pages_for_requested_location(spark, tmp_path):
    history = HistoryTable(
        spark,
        str(tmp_path),
        "location_id STRING, date TIMESTAMP_LTZ, parameter STRING, month DATE",
    )
    df = spark.range(
        900_000
    ).selectExpr(  # 30 January to 1 February, with a third of the rows on one hot key
        "if(id % 3 = 0, 'hot', string(id % 30000)) AS location_id",
        "timestamp_millis(19752 * 86400000L + id * 288) AS date",
        "'pm25' AS parameter",
        "if(id < 600000, DATE '2024-01-01', DATE '2024-02-01') AS month",
    )
    assert history.of_months(df.select("location_id", "month")).rows.isEmpty()
    history.append(df)
    for location, n_rows in [("7", 20), ("hot", 200_000)]:
        expected = df.filter(f"location_id = '{location}' AND month = '2024-01-01'")
        for result in history.of_months(
            expected.select("location_id", "month").limit(1)
        ), history.matching(expected):
            assert (
                result.rows.count() == n_rows
                and expected.exceptAll(result.rows).isEmpty()
            )
            assert result.n_rows <= n_rows + 4 * bloom.CAPACITY


def test_incremental_validation_resumes_after_failure_and_matches_batch(
    spark, awkward_dir, tmp_path, monkeypatch
):
    fail_after_second_call(monkeypatch, HistoryTable, "prepare")
    with pytest.raises(RuntimeError, match="stopped for the test"):
        incremental.validate_in_loads(spark, awkward_dir, str(tmp_path), n_loads=3)
    flagged = incremental.validate_in_loads(
        spark, awkward_dir, str(tmp_path), n_loads=3
    )
    assert_same_rows(
        flagged.toArrow(), run_sql(sql.statement("validate_readings"), awkward_dir)
    )
    assert pq.read_table(tmp_path / "history_reads").num_rows == 3


@pytest.mark.parametrize("first", [0, 1])
def test_cube_updates_when_source_adds_city_and_expands_extent(spark, tmp_path, first):
    months = awkward_tables.MONTHS[:2]
    builder = awkward_tables.Builder()
    for city in (1, 2, 3):
        builder.ward(
            city, awkward_tables.polygon(awkward_tables.ring(76.0 + city, 28.6, 0.008))
        )
    builder.cube(1, 76.98, 28.58, 5, 5, months)
    builder.cube(2, 77.98, 28.58, 3, 5, months[:1])
    builder.cube(2, 77.96, 28.57, 8, 7, months[1:])
    builder.cube(3, 78.98, 28.58, 5, 5, months[1:])
    initial_cells = [
        cell for cell in builder.tables["satellite_cells"] if cell[1] == months[first]
    ]
    for cells in (initial_cells, builder.tables["satellite_cells"]):
        data_dir = awkward_tables.write(
            tmp_path, {**builder.tables, "satellite_cells": cells}
        )
        summary = incremental.append_satellite_months(
            spark, data_dir, str(tmp_path / "store")
        )
    assert_same_rows(
        summary.toArrow(), run_sql(sql.statement("aligned_layer_statistics"), data_dir)
    )
    stored = incremental.AlignedCubeStore(spark, str(tmp_path / "store")).cells()
    assert_same_rows(
        stored.toArrow(), run_sql(sql.statement("align_satellite"), data_dir)
    )
