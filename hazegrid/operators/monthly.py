"""Aggregate ground readings to one row per location and UTC month, matching the satellite data's time grain."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, avg, col, length, min_by, split, when

from hazegrid.functions.calendar import (
    count_distinct_days,
    day_bitmap_agg,
    days_in_month,
)
from hazegrid.operators.readings import with_calendar
from hazegrid.settings import DEFAULTS

LOCATION_MONTH_KEY = ["location_id", "month"]
MEAN_COLUMNS = [
    *LOCATION_MONTH_KEY,
    "mean_pm25",
    "days_reported",
    "latitude",
    "longitude",
    "days_in_month",
    "completeness",
    "reliable",
]


def compute_means(
    readings: DataFrame,
    min_completeness: float = DEFAULTS.min_completeness,
    within: Sequence[str] = (),
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Compute the mean reading per location and month, plus any `extra_aggs`.

    The mean is over readings, not over daily means. Coordinates come from the month's first reading. A month is
    reliable when it has readings on at least `min_completeness` of its days.
    """
    monthly_means = (
        with_calendar(readings)
        .groupBy(*within, *LOCATION_MONTH_KEY)
        .agg(
            avg("value").alias("mean_pm25"),
            count_distinct_days("day").alias("days_reported"),
            min_by("latitude", "row_id").alias("latitude"),
            min_by("longitude", "row_id").alias("longitude"),
            *extra_aggs,
        )
    )
    return with_reliability(monthly_means, min_completeness)


def with_reliability(monthly_stats: DataFrame, min_completeness: float) -> DataFrame:
    """Add `days_in_month`, `completeness` and `reliable` to rows with a `month` and its `days_reported`."""
    return _with_completeness(monthly_stats).withColumn(
        "reliable", col("completeness") >= min_completeness
    )


def compute_completeness(
    readings: DataFrame,
    min_completeness: float = DEFAULTS.min_completeness,
    within: Sequence[str] = (),
) -> DataFrame:
    """Compute the fraction of each month's days on which a location has any reading, including flagged ones."""
    day_counts = (
        with_calendar(readings.filter("location_id IS NOT NULL"))
        .groupBy(*within, *LOCATION_MONTH_KEY)
        .agg(count_distinct_days("day").alias("days_reported"))
        .filter(
            "days_reported > 0"
        )  # drops undated rows without parsing every date a second time in a filter
    )
    return _with_completeness(day_counts).withColumn(
        "below_threshold", col("completeness") < min_completeness
    )


def count_exceedances(readings: DataFrame, standard: float) -> DataFrame:
    """Count the days per location and month with a mean above the daily `standard`, and their longest streak."""
    daily_means = (
        with_calendar(readings)
        .groupBy(*LOCATION_MONTH_KEY, "day")
        .agg(avg("value").alias("day_mean"))
    )
    exceedance_day = when(
        F.round("day_mean", 9) > standard, col("day")
    )  # rounded so summation order has no effect
    streaks = split(F.bin(day_bitmap_agg(exceedance_day)), "0")
    return daily_means.groupBy(*LOCATION_MONTH_KEY).agg(
        count_distinct_days("day").alias("days_reported"),
        count_distinct_days(exceedance_day).alias("days_exceeded"),
        length(array_max(streaks)).alias("longest_run"),
        F.max("day_mean").alias("worst_day_pm25"),
    )


def _with_completeness(monthly_stats: DataFrame) -> DataFrame:
    n_days = days_in_month("month")
    return monthly_stats.withColumns(
        {"days_in_month": n_days, "completeness": col("days_reported") / n_days}
    )
