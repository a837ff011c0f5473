"""Stored monthly means, updated incrementally from loads of readings that may arrive arbitrarily late."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    min_by,
    when,
    xxhash64,
)

from hazegrid.functions.calendar import day_bitmap_agg, utc_day, utc_month
from hazegrid.functions.flags import any_flag
from hazegrid.operators import monthly, readings
from hazegrid.operators.readings import MEASUREMENT_KEY
from hazegrid.operators.sieve import BloomFilter
from hazegrid.session import run_concurrently
from hazegrid.settings import DEFAULTS, Settings
from hazegrid.storage import (
    COMPRESSION_OPTIONS,
    Bookmark,
    snapshot,
    temporary_snapshots,
)
from hazegrid.streaming.history import HistoryTable, newest

_FIRST_DELIVERIES_SCHEMA = """location_id STRING, date TIMESTAMP_LTZ, parameter STRING, month DATE, row_id BIGINT, load BIGINT,
             latitude DOUBLE, longitude DOUBLE, value DOUBLE"""
_SUMS_SCHEMA = """location_id STRING, month DATE, version BIGINT, total DOUBLE, n_readings BIGINT, days INT,
           first_row_id BIGINT, latitude DOUBLE, longitude DOUBLE,
           first_load BIGINT, last_load BIGINT, n_loads BIGINT"""
_KEY = monthly.LOCATION_MONTH_KEY

# Expressions that merge partial aggregates from different loads.
_MERGE_AGGREGATES = {
    "total": "sum(total)",
    "n_readings": "coalesce(sum(n_readings), 0)",
    "days": "bit_or(days)",
    "first_row_id": "min(first_row_id)",
    "latitude": "min_by(latitude, first_row_id)",
    "longitude": "min_by(longitude, first_row_id)",
    "first_load": "min(first_load)",
    "last_load": "max(last_load)",
    "n_loads": "sum(n_loads)",
}


def _get_first_deliveries(deliveries: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the delivery with the smallest `row_id` for each measurement."""
    first_values = [
        min_by(name, "row_id").alias(name)
        for name in ("row_id", "load", "latitude", "longitude", "value")
    ]
    return deliveries.groupBy(*MEASUREMENT_KEY, "month").agg(*first_values, *extra_aggs)


def _running_sums(first_deliveries: DataFrame) -> DataFrame:
    return (
        first_deliveries.filter("value IS NOT NULL")
        .groupBy(*_KEY)
        .agg(
            F.sum("value").alias("total"),
            count("*").alias("n_readings"),
            day_bitmap_agg(utc_day("date")).alias("days"),
            F.min("row_id").alias("first_row_id"),
            *(min_by(name, "row_id").alias(name) for name in ("latitude", "longitude")),
            F.min("load").alias("first_load"),
            F.max("load").alias("last_load"),
            count_distinct("load").alias("n_loads"),
        )
    )


def _latest(versions: DataFrame) -> DataFrame:
    return newest(versions, _KEY)


class MonthlyMeansStore:
    """Two tables under `folder` that commit atomically. A load reads and writes only the data it affects.

    `history` keeps the first delivery of every measurement, with a null `value` if it is flagged, and sets no limit
    on lateness. `means` holds the running sums for each location and month. A load appends a new version of the sums it
    changes, and compaction drops older versions. A row with zero `n_readings` is a tombstone for a month whose
    readings were all superseded.
    """

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings = DEFAULTS
    ) -> None:
        self.spark = spark
        self.settings = settings
        progress_marker = Bookmark(spark, f"{folder}/loads")
        self._history = HistoryTable(
            spark,
            f"{folder}/history",
            _FIRST_DELIVERIES_SCHEMA,
            MEASUREMENT_KEY,
            progress_marker,
        )
        self._sums = HistoryTable(
            spark, f"{folder}/means", _SUMS_SCHEMA, _KEY, progress_marker, _latest
        )

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Return one row per location and month. If `keys` (`location_id`, `month`) is given, read only those."""
        versions = self._sums.read() if keys is None else self._sums.matching(keys).rows
        sums = _latest(versions).filter("n_readings > 0").drop("version")
        means = sums.selectExpr(
            "*", "total / n_readings AS mean_pm25", "bit_count(days) AS days_reported"
        )
        return monthly.with_reliability(means, self.settings.min_completeness)

    def apply(
        self, load_id: int, raw_df: DataFrame, batch: DataFrame | None = None
    ) -> None:
        """Merge a load of standardised archive rows. Pass `batch` to reuse the result of an earlier `parse` call.

        The merge is idempotent, as a replayed load contains only duplicates. A load that fails midway has no effect.
        """
        with temporary_snapshots(self.spark):
            self._merge(load_id, self.parse(raw_df) if batch is None else batch)

    def parse(self, raw_df: DataFrame) -> DataFrame:
        """Return a snapshot of the parsed PM2.5 readings with their `month`. Flagged readings get a null `value`."""
        parsed = readings.parse(raw_df.filter("location_id IS NOT NULL"), self.settings)
        with_flags = readings.with_row_flags(parsed, self.settings)
        value = when(~any_flag(with_flags.columns), col("value")).alias("value")
        with_month = with_flags.withColumn("month", utc_month("date"))
        batch = with_month.select(
            "row_id", *MEASUREMENT_KEY, "month", "latitude", "longitude", value
        )
        return snapshot(batch, "batch", options=COMPRESSION_OPTIONS)

    def _merge(self, load_id: int, batch: DataFrame) -> None:
        def snapshot_first_deliveries() -> DataFrame:
            new_deliveries = self._new_firsts(
                batch, self._history.matching(batch).rows, load_id
            )
            return snapshot(
                new_deliveries, "first-deliveries", options=COMPRESSION_OPTIONS
            )

        with temporary_snapshots(self.spark):
            months = batch.select(_KEY).distinct()
            first_deliveries, sums_scan = run_concurrently(
                self.spark,
                snapshot_first_deliveries,
                partial(self._sums.matching, months),
            )

            def prepare_sums() -> None:
                partial_sums = self._parts(
                    _latest(sums_scan.rows).drop("version"), first_deliveries, load_id
                )
                sums = partial_sums.groupBy(*_KEY).agg(
                    *(
                        F.expr(f"{expr} AS {name}")
                        for name, expr in _MERGE_AGGREGATES.items()
                    )
                )
                self._sums.prepare(
                    sums.withColumn("version", lit(self._sums.n_batches))
                )

            run_concurrently(
                self.spark,
                prepare_sums,
                partial(self._history.prepare, first_deliveries),
            )
            self._history.commit()

    def _new_firsts(
        self, batch: DataFrame, existing: DataFrame, load_id: int
    ) -> DataFrame:
        """Return the load's first deliveries: new measurements, and rows that supersede a stored delivery.

        Only potential duplicates are shuffled for comparison.
        """
        incoming = batch.filter("month IS NOT NULL").withColumn(
            "load", lit(load_id).cast("bigint")
        )
        existing = snapshot(existing, "known-deliveries").withColumn(
            "known_row_id", col("row_id")
        )
        deliveries = incoming.unionByName(existing, allowMissingColumns=True)
        candidates, unique = BloomFilter.of_repeats(deliveries, MEASUREMENT_KEY).split(
            deliveries, xxhash64(*MEASUREMENT_KEY)
        )
        deduplicated = _get_first_deliveries(
            candidates, F.min("known_row_id").alias("known_row_id")
        )
        return deduplicated.unionByName(unique).filter(
            "row_id IS DISTINCT FROM known_row_id"
        )

    def _parts(
        self, stored_sums: DataFrame, first_deliveries: DataFrame, load_id: int
    ) -> DataFrame:
        """Return the partial aggregates to merge into the updated means.

        Running sums can't retract a superseded reading, or show whether they already include an out-of-order load.
        The rare location-months affected are recomputed from their own pages of the history.
        """
        out_of_order = stored_sums.filter(col("last_load") >= load_id).join(
            first_deliveries.select(_KEY).distinct(), _KEY, "left_semi"
        )
        replacements = first_deliveries.filter("known_row_id IS NOT NULL")
        stale_keys = snapshot(
            replacements.select(_KEY).union(out_of_order.select(_KEY)).distinct(),
            "revised-months",
        )
        partial_sums = stored_sums.unionByName(_running_sums(first_deliveries))
        if stale_keys.isEmpty():
            return partial_sums
        incoming = first_deliveries.join(stale_keys, _KEY, "left_semi")
        deliveries = self._history.of_months(stale_keys).rows.unionByName(
            incoming, allowMissingColumns=True
        )
        recomputed = _running_sums(_get_first_deliveries(deliveries)).unionByName(
            stale_keys, allowMissingColumns=True
        )
        return partial_sums.join(stale_keys, _KEY, "left_anti").unionByName(recomputed)
