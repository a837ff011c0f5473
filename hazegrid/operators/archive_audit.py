"""Data quality reports for the reading archive: discarded rows, conflicts, gaps and summary statistics.

Reports that need the duplicate flag group by measurement key and evaluate the first row of each group. This takes a
single pass, and duplicates are aggregated before the shuffle.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_format,
    date_sub,
    datediff,
    explode,
    expr,
    isnotnull,
    lag,
    lit,
    lower,
    max_by,
    min_by,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trim,
    unix_micros,
    when,
    xxhash64,
)

from hazegrid.functions import calendar
from hazegrid.functions.flags import any_flag
from hazegrid.operators import monthly, readings
from hazegrid.operators.readings import MEASUREMENT_KEY
from hazegrid.operators.salting import with_group_aggregates
from hazegrid.settings import DEFAULTS, Settings
from hazegrid.storage import checkpoint

_QUANTILE_ACCURACY = 1000  # Rank error is at most 0.1% of the group size
_SKETCH_LOG_SIZE = 15  # Distinct counts are exact up to 32,768, with a standard error of 0.55% above that


def _first_by_row_id(column: Column | str) -> Column:
    return min_by(column, "row_id")


def _with_clean_flag(parsed: DataFrame, settings: Settings) -> DataFrame:
    flagged = readings.with_row_flags(parsed, settings)
    return flagged.withColumn("clean", ~any_flag(flagged.columns))


def _check_all_pollutants(raw: DataFrame, settings: Settings) -> DataFrame:
    """Add `pm25` and the quality flags to every row. Other pollutants are only counted, so their fields aren't parsed."""
    fields = ("date", "parameter", "latitude", "longitude", "value")
    masked_fields = {name: when(col("pm25"), col(name)) for name in fields}
    masked = raw.withColumn(
        "pm25", coalesce(readings.is_pm25_reading(), lit(False))
    ).withColumns(masked_fields)
    return _with_clean_flag(readings.convert_types(masked, settings), settings)


def delivery_quality(
    raw: DataFrame, settings: Settings = DEFAULTS, late_after_hours: int = 48
) -> DataFrame:
    """Count all rows, PM2.5 rows, and PM2.5 rows that fail each check or arrive late, per UTC arrival day."""
    is_late = (
        unix_micros("received_at") - unix_micros("date")
        > late_after_hours * 3600 * 10**6
    )
    failure_flags = {
        f"n_{check}": col(f"_flag_{check}")
        for check in ("missing_core", "out_of_bbox", "out_of_range")
    }
    return (
        _check_all_pollutants(raw, settings)
        .groupBy(calendar.utc_day("received_at").alias("day"))
        .agg(
            count("*").alias("n_rows"),
            count_if("pm25").alias("n_pm25"),
            *(
                count_if(col("pm25") & flag).alias(name)
                for name, flag in {**failure_flags, "n_late": is_late}.items()
            ),
        )
    )


def count_discarded_by_reason(
    raw: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count each location's delivered rows, across all pollutants, by the first discard reason that applies."""
    checks = {
        "n_other_pollutant": "NOT pm25",
        "n_missing_core": "pm25 AND _flag_missing_core",
        "n_out_of_bbox": "NOT _flag_missing_core AND _flag_out_of_bbox",
        "n_out_of_range": "NOT _flag_missing_core AND NOT _flag_out_of_bbox AND _flag_out_of_range",
        "n_clean": "clean",
    }
    measurements = (
        _check_all_pollutants(raw, settings)
        .groupBy(*MEASUREMENT_KEY)
        .agg(
            count("*").alias("n_rows"),
            *(count_if(expr(check)).alias(name) for name, check in checks.items()),
            _first_by_row_id("clean").alias("kept"),
        )
    )
    return measurements.groupBy("location_id").agg(
        *(F.sum(name).alias(name) for name in ["n_rows", *checks] if name != "n_clean"),
        (F.sum("n_clean") - count_if("kept")).alias("n_duplicate"),
        count_if("kept").alias("n_kept"),
    )


def flagged_row_sensitivity(
    parsed: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare monthly means including duplicates and out-of-range values (lenient) with unflagged rows only (strict)."""
    lenient_value = when(readings.can_be_averaged(), col("value"))
    measurements = (
        _with_clean_flag(parsed, settings)
        .groupBy(*MEASUREMENT_KEY)
        .agg(
            count(lenient_value).alias("n_lenient"),
            F.sum(lenient_value).alias("sum_lenient"),
            _first_by_row_id(when(col("clean"), col("value"))).alias("strict_value"),
        )
    )

    def meets_completeness(day: Column) -> Column:
        return (
            calendar.count_distinct_days(day) / calendar.days_in_month("month")
            >= settings.min_completeness
        )

    return (
        readings.with_calendar(measurements.filter("n_lenient > 0"))
        .groupBy(*monthly.LOCATION_MONTH_KEY)
        .agg(
            F.sum("n_lenient").alias("n_lenient"),
            (F.sum("sum_lenient") / F.sum("n_lenient")).alias("mean_lenient"),
            meets_completeness(col("day")).alias("reliable_lenient"),
            count("strict_value").alias("n_strict"),
            avg("strict_value").alias("mean_strict"),
            meets_completeness(when(isnotnull("strict_value"), col("day"))).alias(
                "reliable_strict"
            ),
        )
    )


def find_conflicting_duplicates(
    parsed: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return measurements delivered with more than one distinct value, counting null as a value."""
    values_differ = (
        "min(value) < max(value) OR (count(value) > 0 AND count(value) < count(*))"
    )
    measurements = (
        _with_clean_flag(parsed.filter("location_id IS NOT NULL"), settings)
        .groupBy(*MEASUREMENT_KEY)
        .agg(
            count("*").alias("n_rows"),
            F.min("row_id").alias("first_row_id"),
            _first_by_row_id("value").alias("earliest_value"),
            max_by("value", "row_id").alias("latest_value"),
            (~_first_by_row_id("clean") & bool_or("clean")).alias("loses_good_row"),
            expr(f"count(date) > 0 AND ({values_differ})").alias("conflicts"),
        )
    )
    return measurements.filter("conflicts").drop("conflicts")


def find_outages(usable: DataFrame) -> DataFrame:
    """Return each location's gaps: consecutive days without data between two days with readings.

    The window runs on one row per location and day, so partition size is bounded by the date range, even under skew.
    """
    days = usable.select(
        "location_id", calendar.utc_day("date").alias("day")
    ).distinct()
    previous_day = lag("day").over(Window.partitionBy("location_id").orderBy("day"))
    return days.select(
        "location_id",
        date_add(previous_day, 1).alias("first_day"),
        date_sub("day", 1).alias("last_day"),
        (datediff("day", previous_day) - 1).alias("n_days"),
    ).filter("n_days > 0")


def reconcile_ids(usable_stations: DataFrame, usable_readings: DataFrame) -> DataFrame:
    """Report whether each id is in the registry, the archive or both, and any match after trimming and lowercasing."""
    registry = usable_stations.selectExpr("station_id AS site_id", "true AS registered")
    archive = usable_readings.selectExpr(
        "location_id AS site_id", "false AS registered"
    )
    sites = (
        registry.unionByName(archive)
        .filter("site_id IS NOT NULL")
        .groupBy("site_id")
        .agg(
            bool_or("registered").alias("registered"),
            count_if(~col("registered")).alias("n_readings"),
        )
        .withColumn("plain_id", lower(trim("site_id")))
    )
    sites_with_matches = with_group_aggregates(
        checkpoint(sites),
        ["plain_id"],
        "site_id",
        F.min(when(col("registered"), col("site_id"))).alias("in_registry"),
        F.min(when(col("n_readings") > 0, col("site_id"))).alias("in_archive"),
    )
    return sites_with_matches.selectExpr(
        "site_id",
        "if(registered, if(n_readings > 0, 'both', 'registry_only'), 'archive_only') AS status",
        "n_readings",
        "CASE WHEN NOT registered THEN in_registry WHEN n_readings = 0 THEN in_archive END AS near_miss",
    )


def monthly_quantiles(
    usable: DataFrame, percentiles: tuple[int, ...] = (50, 90, 98)
) -> DataFrame:
    """Compute approximate percentiles per location and month, using sketches that are merged before the shuffle."""
    estimates = percentile_approx(
        "value", [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    grouped = readings.with_calendar(usable).groupBy(*monthly.LOCATION_MONTH_KEY)
    return grouped.agg(
        count("*").alias("n_readings"), estimates.alias("estimates")
    ).select(
        *monthly.LOCATION_MONTH_KEY,
        "n_readings",
        *(
            col("estimates")[i].alias(f"p{percentile}")
            for i, percentile in enumerate(percentiles)
        ),
    )


def network_activity(parsed: DataFrame) -> DataFrame:
    """Estimate the distinct locations and location-days per month and overall (period 'all').

    Only sketches are shuffled. Theta sketches keep the smallest hashes, so row order and duplicates don't affect the
    estimates.
    """
    sketch_keys = {
        "n_locations": xxhash64("location_id"),
        "n_location_days": xxhash64("location_id", "day"),
    }
    monthly_sketches = (
        readings.with_calendar(parsed.filter("location_id IS NOT NULL"))
        .groupBy("month")
        .agg(
            count("day").alias("n_readings"),
            *(
                theta_sketch_agg(key, _SKETCH_LOG_SIZE).alias(name)
                for name, key in sketch_keys.items()
            ),
        )
    )
    period_labels = explode(array(date_format("month", "yyyy-MM"), lit("all")))
    period_sketches = monthly_sketches.filter("n_readings > 0").withColumn(
        "period", period_labels
    )
    return period_sketches.groupBy("period").agg(
        F.sum("n_readings").alias("n_readings"),
        *(
            theta_sketch_estimate(theta_union_agg(name, _SKETCH_LOG_SIZE)).alias(name)
            for name in sketch_keys
        ),
    )
