"""Streaming jobs over a feed: a directory in which Parquet files of archive rows arrive in `row_id` order.

Each `start_` function returns a running query that stores its table and checkpoint under `store_dir`; the matching
`read_` function returns the table. By default a query processes all available data and stops; pass `trigger` to
override this. Writes are idempotent, so a batch replayed after a restart is never counted twice.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hazegrid.operators import archive_audit, monthly
from hazegrid.session import clone_session
from hazegrid.settings import DEFAULTS, Settings
from hazegrid.sources.headers import READING_LAYOUT, standardise_columns
from hazegrid.storage import read_or_empty, save, snapshot, temporary_snapshots
from hazegrid.streaming.gap_store import NetworkGapStore
from hazegrid.streaming.monthly_store import MonthlyMeansStore
from hazegrid.streaming.validation import ValidatedStore

FEED_SCHEMA = """row_id BIGINT, location_id STRING, city STRING, latitude STRING, longitude STRING, parameter STRING,
                 value STRING, unit STRING, date STRING, received_at TIMESTAMP_LTZ"""

_DAILY_QUALITY_SCHEMA = """day DATE, n_rows BIGINT, n_pm25 BIGINT, n_missing_core BIGINT, n_out_of_bbox BIGINT,
                    n_out_of_range BIGINT, n_late BIGINT"""

BatchHandler = Callable[[DataFrame, int], object]
Trigger = (
    Mapping[str, object] | None
)  # keyword arguments for `DataStreamWriter.trigger`


def read_feed(
    spark: SparkSession, feed_dir: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Read the feed as a stream. Files are discovered recursively and processed oldest first."""
    reader = spark.readStream.schema(FEED_SCHEMA).option("recursiveFileLookup", True)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return standardise_columns(reader.parquet(feed_dir), READING_LAYOUT)


def _start(
    stream_df: DataFrame,
    store_dir: str,
    batch_handler: BatchHandler,
    trigger: Trigger,
    mode: str = "append",
) -> StreamingQuery:
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_snapshots(batch_df.sparkSession):
            batch_handler(batch_df, batch_id)

    writer = stream_df.writeStream.outputMode(mode).option(
        "checkpointLocation", f"{store_dir}/progress"
    )
    return (
        writer.trigger(**(trigger or {"availableNow": True}))
        .foreachBatch(process_batch)
        .start()
    )


def start_validation(
    feed: DataFrame,
    store_dir: str,
    settings: Settings = DEFAULTS,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Append every PM2.5 reading with its four validation flags. Duplicates are flagged however late they arrive."""
    store = ValidatedStore(feed.sparkSession, store_dir, settings)
    return _start(
        feed,
        store_dir,
        lambda batch_df, batch_id: store.apply(batch_id, batch_df),
        trigger,
    )


def read_validated(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return all PM2.5 readings ingested so far, with their validation flags."""
    return ValidatedStore(spark, store_dir).read()


def start_monthly_means(
    feed: DataFrame,
    store_dir: str,
    settings: Settings = DEFAULTS,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Incrementally update the mean per location and month. A late reading updates its event-time month."""
    store = MonthlyMeansStore(feed.sparkSession, store_dir, settings)
    return _start(
        feed,
        store_dir,
        lambda batch_df, batch_id: store.apply(batch_id, batch_df),
        trigger,
    )


def read_monthly_means(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return one row per location and month, as of the latest batch."""
    return MonthlyMeansStore(spark, store_dir).read().select(monthly.MEAN_COLUMNS)


def small_state_session(spark: SparkSession) -> SparkSession:
    """Return a session with few shuffle partitions, for reading the feed of a query with little state.

    Each partition adds overhead because it commits state files on every batch.
    """
    return clone_session(spark, {"spark.sql.shuffle.partitions": "2"})


def start_delivery_quality(
    feed: DataFrame,
    store_dir: str,
    settings: Settings = DEFAULTS,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Count invalid and late rows per arrival date. Uses complete mode, since the state is only one row per day."""

    def overwrite_daily_quality(batch_df: DataFrame, batch_id: int) -> None:
        save(batch_df.repartition(1), f"{store_dir}/daily_quality")

    return _start(
        archive_audit.delivery_quality(feed, settings),
        store_dir,
        overwrite_daily_quality,
        trigger,
        mode="complete",
    )


def read_delivery_quality(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return one row per arrival date, as of the latest batch."""
    return read_or_empty(spark, f"{store_dir}/daily_quality", _DAILY_QUALITY_SCHEMA)


def start_network_gap(
    feed: DataFrame,
    stations: DataFrame,
    exposures: DataFrame,
    store_dir: str,
    settings: Settings = DEFAULTS,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Incrementally update each city's network mean and its gap from exposure, given usable stations and exposures."""
    store = NetworkGapStore(feed.sparkSession, store_dir, settings)
    stations = snapshot(stations.select("station_id", "city_id"), "stations")
    exposures = snapshot(exposures, "exposures")
    return _start(
        feed,
        store_dir,
        lambda batch_df, batch_id: store.apply(batch_id, batch_df, stations, exposures),
        trigger,
    )


def read_network_gap(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return one row per city and month with at least one reliable station, as of the latest batch."""
    return NetworkGapStore(spark, store_dir).read()
