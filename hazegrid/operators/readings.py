"""Parse raw ground readings into typed PM2.5 measurements with data-quality flags.

`row_id` is the ingestion order. `within` names the columns that separate independent archives in the same table.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, lit, xxhash64
from pyspark.sql.types import TimestampType

from hazegrid.functions import calendar, flags
from hazegrid.functions.parsing import is_pm25, parse_number, parse_timestamp
from hazegrid.operators import quality
from hazegrid.operators.sieve import BloomFilter
from hazegrid.settings import DEFAULTS, Settings
from hazegrid.storage import snapshot

SOURCE = "OpenAQ"
COLUMNS = [
    "location_id",
    "city",
    "latitude",
    "longitude",
    "parameter",
    "value",
    "unit",
    "date",
    "source",
]
FLAGS = [
    "_flag_missing_core",
    "_flag_out_of_bbox",
    "_flag_out_of_range",
    "_flag_duplicate",
]
MEASUREMENT_KEY = ["location_id", "date", "parameter"]
_CORE_COLUMNS = ["location_id", "latitude", "longitude", "value", "date"]


def is_pm25_reading() -> Column:
    """Return whether a row is a PM2.5 reading. An archive without a `parameter` column is assumed to be all PM2.5."""
    return is_pm25(col("parameter")) | ~flags.has_column("parameter")


def convert_types(raw: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Parse the numeric and timestamp columns of a standardised archive, for all pollutants."""
    typed_columns = {
        name: parse_number(col(name).cast("string"))
        for name in ("latitude", "longitude", "value")
    }
    if raw.schema["date"].dataType != TimestampType():
        typed_columns["date"] = parse_timestamp(
            col("date").cast("string"), settings.time_formats
        )
    return raw.withColumns({**typed_columns, "source": lit(SOURCE)})


def parse(raw: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Filter a standardised archive to PM2.5 rows and convert their types."""
    return convert_types(raw.filter(is_pm25_reading()), settings)


def with_calendar(readings: DataFrame) -> DataFrame:
    """Add the UTC `day`, its `month` and `days_in_month`."""
    with_day = readings.withColumn("day", calendar.utc_day("date"))
    return with_day.withColumns(
        {
            "month": calendar.month_start("day"),
            "days_in_month": calendar.days_in_month("day"),
        }
    )


def with_row_flags(readings: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add the three row-level validation flags."""
    return readings.withColumns(
        {
            "_flag_missing_core": flags.has_missing_values(_CORE_COLUMNS),
            "_flag_out_of_bbox": ~flags.in_bounding_box(settings.valid_box),
            "_flag_out_of_range": flags.out_of_range("value", settings.pm25_range),
        }
    )


def validate(
    readings: DataFrame,
    settings: Settings = DEFAULTS,
    within: Sequence[str] = (),
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Add all four flags to parsed readings without dropping any rows.

    A row is a duplicate if any previous row, valid or not, has the same location, time and pollutant, including rows
    in `earlier`. Only key hashes are shuffled to find candidate duplicates. Candidates are then compared on the full
    key, and the remaining rows are never shuffled.
    """
    key = [*within, *MEASUREMENT_KEY]
    if earlier is not None:
        earlier = snapshot(earlier.select("row_id", *key), "earlier-readings")

    def union_earlier_keys(df: DataFrame) -> DataFrame:
        keys = df.select("row_id", *key)
        return keys if earlier is None else keys.unionByName(earlier)

    candidates, unique_rows = BloomFilter.of_repeats(
        union_earlier_keys(readings), key
    ).split(readings, xxhash64(*key))
    candidates = snapshot(candidates, "repeated-readings")
    duplicate_keys = quality.find_duplicate_keys(
        union_earlier_keys(candidates), key
    ).hint("merge")
    checked = quality.flag_duplicates(
        with_row_flags(candidates, settings), key, duplicate_keys, "_flag_duplicate"
    )
    flagged = (
        with_row_flags(unique_rows, settings)
        .withColumn("_flag_duplicate", lit(False))
        .union(checked)
    )
    return flagged.withColumn(
        "_flag_duplicate",
        col("_flag_duplicate") & flags.has_any_column(MEASUREMENT_KEY),
    )


def get_valid_readings(readings: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the parsed readings that `validate` would leave unflagged. A single-pass fast path for aggregation."""
    return quality.deduplicate_and_drop_flagged(
        with_row_flags(readings, settings), MEASUREMENT_KEY
    )


def get_averageable_readings(
    readings: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the parsed readings that can be averaged, including duplicates and out-of-range values."""
    return with_row_flags(readings, settings).filter(can_be_averaged())


def can_be_averaged() -> Column:
    """Return whether a validated reading is inside the bounding box and has a location ID, value and timestamp."""
    return (
        ~col("_flag_out_of_bbox")
        & isnotnull("location_id")
        & isnotnull("value")
        & isnotnull("date")
    )
