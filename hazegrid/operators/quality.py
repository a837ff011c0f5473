"""Duplicate detection and quality flags for any table. Validation only flags rows; dropping them is a later step."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, min_by

from hazegrid.functions.flags import FLAG_PREFIX, any_flag
from hazegrid.functions.formulas import quoted
from hazegrid.operators import salting


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, salted, with their smallest `row_id`. Nulls compare equal.

    Uses an aggregate rather than a window to handle skew: duplicates are combined before the shuffle, so a hot key with
    a third of all rows costs no more than any other.
    """
    groups = df.groupBy(*keys).agg(
        F.min("row_id").alias("first_row_id"),
        count("*").alias("n_rows"),
        salting.collect_salt_mask("row_id"),
    )
    # The first row needs no match, so drop its salt unless a later row may share it.
    duplicate_salts = f"if(n_rows = bit_count(salts), salts ^ {salting.salt_bit('first_row_id')}, salts)"
    return salting.explode_salts(
        groups.filter("n_rows > 1")
        .withColumn("salts", expr(duplicate_salts))
        .drop("n_rows")
    )


def flag_duplicates(
    df: DataFrame, keys: Sequence[str], duplicate_keys: DataFrame, flag_col: str
) -> DataFrame:
    """Add `flag_col`, true if an earlier row has the same key. `duplicate_keys` comes from `find_duplicate_keys`."""
    with_first_id = salting.join_salted_groups(df, duplicate_keys, keys, "row_id")
    return with_first_id.withColumn(
        flag_col, expr("coalesce(row_id > first_row_id, false)")
    ).drop("first_row_id")


def deduplicate_and_drop_flagged(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the row with the smallest `row_id` per key, unless it is flagged, and drop the flag columns.

    Runs as a single aggregate whose shuffle carries only the columns used downstream.
    """
    columns = [name for name in df.columns if name not in get_flag_columns(df)]
    first_values = [
        min_by(col(quoted(name)), "row_id").alias(name)
        for name in columns
        if name not in (*keys, "row_id")
    ]
    groups = df.withColumn("_flagged", any_flag(df.columns)).groupBy(*keys)
    deduplicated = groups.agg(
        F.min("row_id").alias("row_id"),
        min_by("_flagged", "row_id").alias("_flagged"),
        *first_values,
    )
    return deduplicated.filter("NOT _flagged").select(*map(quoted, columns))


def get_flag_columns(df: DataFrame) -> list[str]:
    return [name for name in df.columns if name.startswith(FLAG_PREFIX)]


def drop_flagged(df: DataFrame) -> DataFrame:
    """Keep the rows with no `_flag_` column set, and drop the flag columns."""
    return df.filter(~any_flag(df.columns)).drop(*get_flag_columns(df))


def count_flags(validated: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the total (`n_records`) and flagged (`n_flagged`) record counts for each row of `groups` and `flag`."""
    flag_cols = get_flag_columns(validated)
    flag_counts = [count_if(flag).alias(flag) for flag in flag_cols]
    counts = validated.groupBy(*groups.columns).agg(
        count("*").alias("n_records"), *flag_counts
    )
    all_groups = groups.join(counts, groups.columns, "left").fillna(
        0, ["n_records", *flag_cols]
    )
    per_flag = all_groups.unpivot(
        [*groups.columns, "n_records"], flag_cols, "flag", "n_flagged"
    )
    return per_flag.select(*groups.columns, "flag", "n_records", "n_flagged")
