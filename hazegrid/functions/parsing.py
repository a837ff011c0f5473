"""Strict parsers for raw input strings. Malformed values become null and never fail a job."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    octet_length,
    substring,
    trim,
    try_to_timestamp,
    when,
)

# Spark's casts are too permissive: they accept '7d', 'NaN' and '2024-1'. These patterns validate the input first.
_NUMERIC_CHARS_PATTERN = r"^[0-9.eE+\- ]++\z"
_ISO_TIMESTAMP_PATTERN = (
    r"^(?!0000)\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d:\d\d(?:\.\d++)?(?:Z|[+-]\d\d:\d\d)?)?\z"
)

# All case variants of 'pm25' and 'pm2.5'. Listing them allows Parquet predicate pushdown, which `lower` would prevent.
PM25_NAMES = [
    prefix + size for prefix in ("pm", "PM", "Pm", "pM") for size in ("25", "2.5")
]


def parse_number(text: Column) -> Column:
    """Parse a decimal number as a double, allowing a sign, an exponent and surrounding spaces."""
    return when(text.rlike(_NUMERIC_CHARS_PATTERN), text.try_cast("double"))


def parse_timestamp(text: Column, fallback_formats: Sequence[str] = ()) -> Column:
    """Parse an ISO date or timestamp, else try `fallback_formats`. Values without an offset are always read as UTC."""
    text = trim(text)
    is_date_only = octet_length(text) == 10
    has_offset = text.endswith("Z") | substring(text.cast("binary"), -6, 1).isin(
        b"+", b"-"
    )
    suffix = when(is_date_only, "T00:00:00Z").when(has_offset, "").otherwise("Z")
    iso = when(
        text.rlike(_ISO_TIMESTAMP_PATTERN),
        concat(text, suffix).try_cast("timestamp_ltz"),
    )
    fallbacks = [
        try_to_timestamp(concat(text, lit("Z")), lit(f"{pattern}X"))
        for pattern in fallback_formats
    ]
    return coalesce(iso, *fallbacks)


def is_pm25(pollutant: Column) -> Column:
    """Check whether a pollutant name is PM2.5. Ignores case, does not trim whitespace, and propagates nulls."""
    return pollutant.isin(PM25_NAMES)
