"""UTC day and month expressions, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    coalesce,
    date_from_unix_date,
    dayofmonth,
    floor,
    last_day,
    lit,
    trunc,
    unix_seconds,
)

_SECONDS_PER_DAY = 86_400


def utc_day(timestamp: Column | str) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month, which serves as the month key."""
    return trunc(day, "month")


def utc_month(timestamp: Column | str) -> Column:
    return month_start(utc_day(timestamp))


def days_in_month(day: Column | str) -> Column:
    return dayofmonth(last_day(day))


def day_bitmap_agg(day: Column | str) -> Column:
    """Aggregate dates into a bitmap with one bit per day. The group must fall within a single month."""
    bit = call_function("shiftleft", lit(1), dayofmonth(day) - 1)
    return coalesce(bit_or(bit), lit(0))


def count_distinct_days(day: Column | str) -> Column:
    """Count the distinct days in a single-month group. Unlike `count_distinct`, this combines before the shuffle."""
    return bit_count(day_bitmap_agg(day))
