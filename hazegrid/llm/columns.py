"""Column expressions shared by the text operators. All of them run in the JVM."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    call_function,
    coalesce,
    col,
    concat_ws,
    get,
    greatest,
    length,
    lit,
    log2,
    make_valid_utf8,
    sequence,
    size,
    struct,
    transform,
    zip_with,
)


def sanitized_text() -> Column:
    """Return the `text` column, replacing nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `func`. Spark has no subexpression elimination in higher-order functions."""
    return transform(F.array(value), lambda bound: func(bound))[0]


def prefix_sums(values: Column) -> Column:
    """Compute the inclusive prefix sums of an array in O(n log n); appending to an accumulator would be O(n^2)."""

    def scan_step(sums: Column, level: Column) -> Column:
        stride = call_function("shiftleft", lit(1), level)
        return transform(
            sums,
            lambda total, index: total + coalesce(get(sums, index - stride), lit(0)),
        )

    def scan(array: Column) -> Column:
        max_level = log2(greatest(size(array), lit(1))).cast("int")
        return aggregate(sequence(lit(0), max_level), array, scan_step)

    return bind(values, scan)


def part_spans(separators: Column, parts: Column) -> Column:
    """Return each part's span in the `interleave` output: zero-based `start` and exclusive `end`, in code points."""
    lengths = zip_with(
        F.slice(separators, 1, size(parts)),
        parts,
        lambda sep, part: length(sep) + length(part),
    )
    return zip_with(
        parts,
        prefix_sums(lengths),
        lambda part, end: struct((end - length(part)).alias("start"), end.alias("end")),
    )


def interleave(separators: Column, parts: Column) -> Column:
    """Concatenate two string arrays as separator, part, separator, part, etc. This is the inverse of a split."""
    return array_join(
        zip_with(separators, parts, lambda sep, part: concat_ws("", sep, part)), ""
    )
