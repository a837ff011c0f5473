"""Row-level data quality checks. Every flag is a non-null boolean.

A column missing from the source schema is different from an all-null column. Tables therefore carry `absent_columns`,
the standard columns missing from each row's source, so that one plan can validate thousands of files with different
headers. For a single table the list is a literal, and the optimizer constant-folds the checks on it.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import array_contains, coalesce, col, greatest, isnull, lit

from hazegrid.settings import Box, Range

FLAG_PREFIX = "_flag_"
ABSENT_COLUMNS = "absent_columns"


def has_column(name: str) -> Column:
    """Check whether the column is present in the row's source schema."""
    return ~array_contains(ABSENT_COLUMNS, name)


def has_any_column(names: Sequence[str]) -> Column:
    return reduce(operator.or_, map(has_column, names))


def in_range(column: str, valid_range: Range) -> Column:
    """Check whether the value is within the inclusive range; false for null and NaN."""
    return coalesce(col(column).between(*valid_range), lit(False))


def in_bounding_box(box: Box) -> Column:
    """Check whether `latitude` and `longitude` are within the bounding box; false if either is null."""
    return in_range("latitude", (box.lat_min, box.lat_max)) & in_range(
        "longitude", (box.lon_min, box.lon_max)
    )


def has_missing_values(columns: Sequence[str]) -> Column:
    """Flag rows where any of the `columns` present in the source is null, or where the source has none of them."""
    return reduce(
        operator.or_,
        (has_column(name) & isnull(name) for name in columns),
        ~has_any_column(columns),
    )


def out_of_range(column: str, valid_range: Range) -> Column:
    """Flag null or out-of-range values; false if the column is missing from the source."""
    return has_column(column) & ~in_range(column, valid_range)


def any_flag(columns: Sequence[str]) -> Column:
    """Check whether any flag column in `columns` is set.

    Uses a single `greatest` rather than a chain of ORs: Catalyst would split the chain into separate filters and push
    each down with its own copy of the parsing expressions.
    """
    flags = [name for name in columns if name.startswith(FLAG_PREFIX)]
    return greatest(lit(False), *flags) if flags else lit(False)
