import datetime
import math

import pytest
from pyspark.sql.functions import col, lit, unix_seconds

from hazegrid import Box, Settings
from hazegrid.functions.calendar import utc_day
from hazegrid.functions.parsing import parse_number, parse_timestamp
from hazegrid.operators import monthly, quality, rasters, readings, reports, stations
from hazegrid.sources.headers import (
    READING_LAYOUT,
    STATION_LAYOUT,
    TableLayout,
    standardise_columns,
)


def make_readings(spark, *rows):
    """Build parsed readings for one location from (value, date) pairs given in arrival order."""
    df = spark.createDataFrame(
        [
            (row_id, "A", "28.6", "77.1", "pm25", *row)
            for row_id, row in enumerate(rows)
        ],
        "row_id BIGINT, location_id STRING, lat STRING, lon STRING, parameter STRING, value STRING, date STRING",
    )
    return readings.parse(standardise_columns(df, READING_LAYOUT))


def evaluate(spark, column_fn, inputs):
    df = spark.createDataFrame([(text,) for text in inputs], "text STRING")
    return dict(df.select("text", column_fn(col("text"))).collect())


def test_numbers_parse_strictly(spark):
    valid_cases = {"12": 12, " -1.5 ": -1.5, "+.5": 0.5, "5.": 5, "1E3": 1000, "007": 7}
    invalid_cases = dict.fromkeys(
        [
            "",
            " ",
            "NaN",
            "inf",
            "12,5",
            "7d",
            "1f",
            "0x1p3",
            "1 2",
            ".",
            "1e",
            "--1",
            "\t3",
            "3\n",
            "１２",
            None,
        ]
    )
    assert evaluate(spark, parse_number, [*valid_cases, *invalid_cases]) == {
        **valid_cases,
        **invalid_cases,
    }


def test_timestamps_parse_to_utc(spark):
    expected = {
        "2024-02-01T02:00:00+05:30": datetime.date(2024, 1, 31),
        " 2024-02-29 ": datetime.date(2024, 2, 29),
        "2024-03-10 02:30:00": datetime.date(
            2024, 3, 10
        ),  # falls in the session time zone's DST gap
        "2023-12-31T23:59:59.9999999Z": datetime.date(2023, 12, 31),
        "1969-12-31T23:59:59.5Z": datetime.date(1969, 12, 31),
        **dict.fromkeys(
            [
                "2023-02-29",
                "2024-2-3",
                "2024-02-03T10:00",
                "2024-02-03Z",
                "0000-01-01",
                "today",
                None,
            ]
        ),
    }
    assert (
        evaluate(spark, lambda text: utc_day(parse_timestamp(text)), expected)
        == expected
    )


def test_parses_custom_timestamp_formats(spark):
    expected = {
        "03/02/2024 23:30": 1707003000,
        "2024-02-03T23:30:00": 1707003000,
        "31/02/2024 10:00": None,
    }
    assert (
        evaluate(
            spark,
            lambda text: unix_seconds(parse_timestamp(text, ["dd/MM/yyyy HH:mm"])),
            expected,
        )
        == expected
    )


def test_uses_highest_priority_alias_and_preserves_other_columns(spark):
    df = spark.createDataFrame(
        [("1", "2", "3", "4", "5")],
        ["ID", "S.No", "Latitude", " LATITUDE ", "Station Type"],
    )
    row = standardise_columns(df, STATION_LAYOUT).first()
    assert (row.station_id, row.latitude, row.station_type) == ("2", "4", None)
    assert (row["ID"], row["Latitude_2"], row["Station Type"]) == ("1", "3", "5")
    assert row.absent_columns == [
        "station_name",
        "city",
        "state",
        "longitude",
        "station_type",
    ]


def test_aliases_are_configurable():
    layout = TableLayout({"station_type": ("Station Type",)}, required=())
    assert layout.positions([None, "station type "]) == [1]


@pytest.mark.parametrize(
    ("columns", "expected"),
    [
        (["remark"], [(True, True, False, False)] * 2),
        (["location"], [(False, True, False, False), (False, True, False, True)]),
        (["value", "lat"], [(False, True, False, False)] * 2),
    ],
)
def test_missing_column_differs_from_all_null_column(spark, columns, expected):
    df = spark.range(2).select(
        col("id").alias("row_id"), *(lit("20").alias(name) for name in columns)
    )
    validated_df = readings.validate(
        readings.parse(standardise_columns(df, READING_LAYOUT))
    )
    assert validated_df.orderBy("row_id").select(readings.FLAGS).collect() == expected
    assert (
        "date"
        in reports.reading_metrics(validated_df)
        .filter("metric = 'records_in'")
        .first()
        .note
    )


def test_valid_duplicate_is_dropped_even_if_first_row_is_invalid(spark):
    parsed_df = make_readings(
        spark,
        ("5000", "2024-01-01"),
        ("80", "2024-01-01T05:30:00+05:30"),
        ("80", "2024-01-02"),
    )
    cleaned_df = quality.drop_flagged(readings.validate(parsed_df))
    assert (
        [row.row_id for row in cleaned_df.collect()]
        == [row.row_id for row in readings.get_valid_readings(parsed_df).collect()]
        == [2]
    )
    assert quality.drop_flagged(cleaned_df).count() == 1


def test_bbox_and_value_range_are_configurable(spark):
    settings = Settings(valid_box=Box(0, 10, 0, 10), pm25_range=(0, 9000))
    row = readings.with_row_flags(
        make_readings(spark, ("5000", "2024-01-01")), settings
    ).first()
    assert (row["_flag_out_of_bbox"], row["_flag_out_of_range"]) == (True, False)


def test_monthly_mean_weights_readings_equally_and_is_reliable_at_half_completeness(
    spark,
):
    january = [
        ("10", "2024-01-05T01:00:00"),
        ("20", "2024-01-05T02:00:00"),
        ("60", "2024-01-31"),
    ]
    other_months = [
        ("1", f"2024-{month:02}-{day + 1:02}")
        for month, days in ((2, 14), (4, 15))
        for day in range(days)
    ]
    valid_df = readings.get_valid_readings(
        make_readings(spark, *january, *other_months)
    )
    summary_cols = ["mean_pm25", "days_reported", "days_in_month", "reliable"]
    assert monthly.compute_means(valid_df).orderBy("month").select(
        summary_cols
    ).collect() == [(30, 2, 31, False), (1, 14, 29, False), (1, 15, 30, True)]
    assert (
        monthly.compute_means(valid_df, min_completeness=0.4).filter("reliable").count()
        == 2
    )


def test_lenient_means_keep_duplicates_and_outliers(spark):
    parsed_df = make_readings(
        spark,
        ("5000", "2024-01-01"),
        ("80", "2024-01-01"),
        ("bad", "2024-01-02"),
        ("7", "never"),
    )
    assert [
        row.mean_pm25
        for row in monthly.compute_means(
            readings.get_averageable_readings(parsed_df)
        ).collect()
    ] == [2540]


def test_station_report_counts_flags_and_identifies_top_issue(spark):
    rows = [(i, f"S{i}", "Town", 28.4 + i / 50, 77.0) for i in range(12)]
    rows[2], rows[5] = (2, "S2", "Town", None, 77.0), (5, "S5", "Town", 55.0, 10.0)
    df = spark.createDataFrame(
        [*rows, (12, *rows[0][1:])],
        ["row_id", "Station Code", "City", "Latitude", "Longitude"],
    )
    validated_df = stations.validate(
        stations.parse(standardise_columns(df, STATION_LAYOUT))
    )
    report_df = reports.station_metrics(validated_df)
    checks = report_df.filter("is_check").orderBy("position").collect()
    assert [(row.value, row.pct) for row in checks] == [
        (1, 7.7),
        (2, 15.4),
        (1, 7.7),
        (1, 7.7),
    ]
    assert "share coordinates" in checks[-1].note
    assert reports.summarise_top_issues(report_df).collect() == [
        ("CPCB", "tabular", 13, "_flag_out_of_bbox", 2)
    ]
    assert stations.get_usable_stations(validated_df).count() == 11


def test_cells_can_be_flagged_without_being_masked(spark):
    cells_df = spark.createDataFrame([(5.0,), (math.nan,), (1500.0,)], "pm25 DOUBLE")
    assert rasters.validate(cells_df, "pm25", (0, 1000), mask=False).collect() == [
        (5, False, False),
        (None, True, False),
        (1500, False, True),
    ]


def test_percentages_round_half_up(spark):
    cells_df = rasters.validate(
        spark.range(40_000).selectExpr("id - 1 AS people"), "people", (0, 50_000)
    )
    assert rasters.profile(cells_df, "people", by=[]).first().pct_out_of_range == 0.003


@pytest.mark.parametrize("change", [{"resolution_m": 0}, {"min_completeness": 50}])
def test_invalid_settings_are_rejected(change):
    with pytest.raises(ValueError):
        Settings(**change)
