"""Parquet tables sorted by a long key, `place`, so that the cost of a lookup scales with the data requested.

Each table has small pages and an index of their key ranges. Requested keys are reduced to a bounded list of ranges.
The index prunes files outside those ranges, and Parquet statistics skip non-matching row groups and pages in the rest.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import batched
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    approx_count_distinct,
    array,
    broadcast,
    col,
    explode,
    expr,
    get,
    lit,
    row_number,
    shiftright,
    split,
    when,
)

from hazegrid.storage import COMPRESSION_OPTIONS, is_write_complete, save

ROWS_PER_PAGE = 2048
_PAGES_PER_ROW_GROUP = 16
_DICTIONARY_BYTES = 8192  # a column's dictionary is read in full even when only a few of its pages are needed
_INDEX_PATH = (
    "_index/pages"  # ignored by readers of the table and overwritten along with it
)
_MAX_PREFIXES = 100_000  # under 1 MB on the driver and in a broadcast
_MAX_RANGES = 4096
_RANGES_PER_SCAN = (
    48  # a predicate with this many ranges still compiles to one short method
)

KeyRange = tuple[int, int]


@dataclass(frozen=True)
class KeyPrefixSet:
    """A bounded-size key set. It contains every key for which `key >> shift` is in the sorted `prefixes`."""

    prefixes: np.ndarray
    shift: int

    @classmethod
    def of(cls, keys_df: DataFrame, least_shift: int = 0) -> Self:
        """Build the most selective prefix set covering the `place` column. More keys mean more false positives.

        If `least_shift` yields too many prefixes, estimate the counts for coarser shifts in a single pass and skip
        those that are well over the limit.
        """

        def candidate_shifts() -> Iterator[int]:
            yield least_shift
            coarser_shifts = range(least_shift + 4, 63, 4)
            count_exprs = (
                approx_count_distinct(shiftright("place", shift))
                for shift in coarser_shifts
            )
            approx_counts = keys_df.select(array(*count_exprs)).first()[0]
            yield from (
                shift
                for shift, count in zip(coarser_shifts, approx_counts)
                if count <= 1.25 * _MAX_PREFIXES
            )
            yield 63

        for shift in candidate_shifts():
            prefixes_df = keys_df.select(shiftright("place", shift)).dropna().distinct()
            prefixes = prefixes_df.limit(_MAX_PREFIXES + 1).toArrow()[0].to_numpy()
            if len(prefixes) <= _MAX_PREFIXES:
                return cls(np.sort(prefixes), shift)

    def ranges(self, max_ranges: int) -> list[KeyRange]:
        """Return up to `max_ranges` inclusive key ranges covering the set, merging across the smallest gaps first."""
        gaps = np.diff(self.prefixes).view(np.uint64)
        largest_gap_indices = np.argsort(gaps, kind="stable")[::-1][: max_ranges - 1]
        runs = np.split(
            self.prefixes,
            np.sort(largest_gap_indices[gaps[largest_gap_indices] > 1]) + 1,
        )
        return [
            (int(run[0]) << self.shift, (int(run[-1]) + 1 << self.shift) - 1)
            for run in runs
            if len(run)
        ]

    def keep(self, rows: DataFrame, place: Column) -> DataFrame:
        """Filter to rows whose key is in the set, using a broadcast semi-join to avoid a shuffle."""
        prefixes_df = broadcast(
            rows.sparkSession.createDataFrame(pa.table({"_prefix": self.prefixes}))
        )
        return rows.join(
            prefixes_df, shiftright(place, self.shift) == col("_prefix"), "left_semi"
        )


@dataclass(frozen=True)
class PrunedScan:
    """The `rows` matching a prefix set, possibly with neighbouring rows, and size metrics for the pages scanned."""

    rows: DataFrame
    n_files: int
    n_rows: int
    n_bytes: int


def _parquet_page_options(rows_per_page: int) -> dict[str, int]:
    return {
        "parquet.page.row.count.limit": rows_per_page,
        "parquet.page.size.row.check.min": 1,
        "parquet.block.row.count.limit": rows_per_page * _PAGES_PER_ROW_GROUP,
        "parquet.dictionary.page.size": _DICTIONARY_BYTES,
    }


def _range_overlap_predicate(
    ranges: Sequence[KeyRange], min_col: str = "place", max_col: str = "place"
) -> str:
    """Build a SQL predicate for overlap with any of `ranges`, as a binary search that supports Parquet pushdown."""
    if len(ranges) == 1:
        return f"{max_col} >= {ranges[0][0]}L AND {min_col} <= {ranges[0][1]}L"
    lower = ranges[: len(ranges) // 2]
    upper = ranges[len(ranges) // 2 :]
    lower_predicate = f"{min_col} <= {lower[-1][1]}L AND {_range_overlap_predicate(lower, min_col, max_col)}"
    return f"({lower_predicate} OR {max_col} >= {upper[0][0]}L AND {_range_overlap_predicate(upper, min_col, max_col)})"


def join_pages(keys_df: DataFrame, pages_df: DataFrame) -> DataFrame:
    """Range-join each `place` to the index rows whose key range contains it.

    A range spans at most two prefix buckets of roughly its own width, which turns the range join into an equi-join.
    Neither side is broadcast: the keys grow with the batch, and the page summaries with the table. Keys outside the
    overall bounds for a bucket width, such as those of new days, are filtered out before the shuffle.
    """
    pages_df = pages_df.selectExpr(
        "*", "least(63, (length(bin(last div 2 - first div 2)) + 3) & -2) AS _shift"
    )
    bounds = pages_df.groupBy("_shift").agg(F.min("first"), F.max("last")).collect()
    shifts = array(
        *(
            when(col("place").between(min_key, max_key), shift)
            for shift, min_key, max_key in bounds
        )
    )
    prefix_expr = "explode(sequence(shiftright(first, _shift), shiftright(last, _shift))) AS _prefix"
    return (
        keys_df.withColumn("_shift", explode(shifts.cast("array<int>")))
        .filter("_shift IS NOT NULL")
        .selectExpr("*", "shiftright(place, _shift) AS _prefix")
        .join(
            pages_df.selectExpr("*", prefix_expr).hint("merge"), ["_shift", "_prefix"]
        )
        .filter("place >= first AND place <= last")
        .drop("_shift", "_prefix")
    )


def _count_at_most(sorted_values: Sequence[int], upper_bound: Column) -> Column:
    """Count the values less than or equal to `upper_bound` by binary search. Values must be in ascending order."""
    values_array = split(lit(",".join(map(str, sorted_values))), ",").cast(
        "array<long>"
    )
    steps = lit([1 << bit for bit in reversed(range(len(sorted_values).bit_length()))])

    def advance(acc: Column, step: Column) -> Column:
        return when(
            get(values_array, acc + step - 1) <= upper_bound, acc + step
        ).otherwise(acc)

    return aggregate(steps, lit(0), advance)


@dataclass(frozen=True)
class SortedTable:
    """The `rows` of one or more sorted tables, and their page `index`.

    The index has one row per `file` and `page`, with the minimum and maximum key (`first`, `last`), `n_rows`, the
    page's prorated share of the file size (`n_bytes`), and any summaries supplied at write time.
    """

    rows: DataFrame
    index: DataFrame

    @classmethod
    def write(
        cls,
        df: DataFrame,
        path: str,
        rows_per_page: int = ROWS_PER_PAGE,
        summaries: Sequence[Column] = (),
        observed: Sequence = (),
        place: Column | None = None,
    ) -> Self:
        """Write `df` sorted by `place`, overwriting any existing table. `observed` holds the arguments to `observe`.

        Rows are range-partitioned on sampled keys, so file sizes stay balanced even when keys are skewed. `summaries`
        are per-page aggregates; they may be large, since each page's can be read separately. If `place` can be derived
        from other columns, pass it as an expression to keep it out of the shuffle.
        """
        tiebreaker = F.hash(
            lit(0),
            *(name for name, dtype in df.dtypes if dtype in ("int", "bigint", "date")),
        )
        if place is None:
            partitioned_df = df.repartitionByRange("place", tiebreaker)
        else:
            partitioned_df = df.repartitionByRange(place, tiebreaker).select(
                place.alias("place"), "*"
            )
        sorted_df = partitioned_df.sortWithinPartitions("place")
        options = _parquet_page_options(rows_per_page) | COMPRESSION_OPTIONS
        saved_df = save(
            sorted_df.observe(*observed) if observed else sorted_df,
            path,
            options=options,
        )
        page_exprs = (
            "_metadata.file_name AS file",
            f"_metadata.row_index div {rows_per_page} AS page",
        )
        pages_df = (
            saved_df.selectExpr("*", *page_exprs, "_metadata.file_size")
            .groupBy("file", "page", "file_size")
            .agg(
                F.min("place").alias("first"),
                F.max("place").alias("last"),
                F.count("*").alias("n_rows"),
                *summaries,
            )
        )
        page_bytes_expr = (
            "file_size * n_rows div sum(n_rows) OVER (PARTITION BY file) AS n_bytes"
        )
        index_df = pages_df.selectExpr(
            "* EXCEPT (file_size)", page_bytes_expr
        ).sortWithinPartitions("first")
        return cls(
            saved_df,
            save(
                index_df,
                f"{path}/{_INDEX_PATH}",
                options=_parquet_page_options(1 if summaries else ROWS_PER_PAGE),
            ),
        )

    @classmethod
    def open(cls, spark: SparkSession, *paths: str) -> Self:
        return cls(
            spark.read.parquet(*paths),
            spark.read.parquet(*(f"{path}/{_INDEX_PATH}" for path in paths)),
        )

    @staticmethod
    def exists(spark: SparkSession, path: str) -> bool:
        """Return whether `path` contains a fully written sorted table."""
        return is_write_complete(spark, f"{path}/{_INDEX_PATH}")

    def size(self) -> Row:
        """Return the table's total `n_files`, `n_rows` and `n_bytes`."""
        sum_exprs = (
            expr(f"coalesce(sum({name}), 0) AS {name}")
            for name in ("n_rows", "n_bytes")
        )
        return self.index.agg(expr("count_if(page = 0) AS n_files"), *sum_exprs).first()

    def pages_near(self, prefix_set: KeyPrefixSet) -> DataFrame:
        """Return index rows overlapping `prefix_set`, and possibly some in between. Other summaries are not read."""
        ranges = prefix_set.ranges(_RANGES_PER_SCAN)
        return self.index.filter(
            _range_overlap_predicate(ranges, "first", "last") if ranges else "false"
        )

    def within(self, prefix_set: KeyPrefixSet) -> PrunedScan:
        """Scan the pages overlapping `prefix_set`, pruning all other files and pages."""
        ranges = prefix_set.ranges(_MAX_RANGES)
        page_runs = self._runs(ranges) if ranges else []
        merged_ranges: list[tuple[KeyRange, set[str]]] = []
        for run in sorted(page_runs, key=lambda run: run.first_range):
            low = ranges[run.first_range][0]
            high = ranges[run.last_range][1]
            files = set()
            if merged_ranges and merged_ranges[-1][0][1] >= low:
                (low, previous_high), files = merged_ranges.pop()
                high = max(high, previous_high)
            files.add(run.file)
            merged_ranges.append(((low, high), files))
        scans = [
            self._scan(*zip(*batch))
            for batch in batched(merged_ranges, _RANGES_PER_SCAN)
        ]
        return PrunedScan(
            reduce(DataFrame.union, scans) if scans else self.rows.limit(0),
            len({run.file for run in page_runs}),
            sum(run.n_rows for run in page_runs),
            sum(run.n_bytes for run in page_runs),
        )

    def _scan(self, ranges: Sequence[KeyRange], files: Sequence[set[str]]) -> DataFrame:
        return self.rows.filter(
            col("_metadata.file_name").isin(sorted(set().union(*files)))
        ).filter(_range_overlap_predicate(ranges))

    def _runs(self, ranges: Sequence[KeyRange]) -> list[Row]:
        """Collect runs of consecutive pages overlapping `ranges`: at most one per range and file in each table."""
        lower_bounds, upper_bounds = zip(*ranges)
        overlapping_df = (
            self.index.filter(
                f"last >= {lower_bounds[0]}L AND first <= {upper_bounds[-1]}L"
            )
            .withColumns(
                {
                    "first_range": _count_at_most(upper_bounds, col("first") - 1),
                    "last_range": _count_at_most(lower_bounds, col("last")) - 1,
                }
            )
            .filter("first_range <= last_range")
        )
        run_id = col("page") - row_number().over(
            Window.partitionBy("file").orderBy("page")
        )
        return (
            overlapping_df.withColumn("run", run_id)
            .groupBy("file", "run")
            .agg(
                F.min("first_range").alias("first_range"),
                F.max("last_range").alias("last_range"),
                F.sum("n_rows").alias("n_rows"),
                F.sum("n_bytes").alias("n_bytes"),
            )
            .collect()
        )
