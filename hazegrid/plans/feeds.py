"""Streaming jobs that read files from `feed_dir` and write their tables and checkpoints to `store_dir`.

By default, each job processes the available files, stops and returns its table, so a scheduler can run it after each
delivery. If `every_seconds` is set, the job keeps running and polls for new files at that interval.
"""

from pyspark.sql import DataFrame, SparkSession

from hazegrid.plans.study import Study
from hazegrid.settings import DEFAULTS, Settings
from hazegrid.streaming import feed


def _build_trigger(every_seconds: int | None) -> feed.Trigger:
    return {"processingTime": f"{every_seconds} seconds"} if every_seconds else None


def stream_validate_readings(
    spark: SparkSession,
    feed_dir: str,
    store_dir: str,
    settings: Settings = DEFAULTS,
    every_seconds: int | None = None,
) -> DataFrame:
    """Validate incoming readings, keeping state across deliveries to flag late-arriving duplicates."""
    stream_df = feed.read_feed(spark, feed_dir)
    feed.start_validation(
        stream_df, store_dir, settings, _build_trigger(every_seconds)
    ).awaitTermination()
    return feed.read_validated(spark, store_dir)


def stream_monthly_station_means(
    spark: SparkSession,
    feed_dir: str,
    store_dir: str,
    settings: Settings = DEFAULTS,
    every_seconds: int | None = None,
) -> DataFrame:
    """Update the monthly means and their reliability flags as readings arrive."""
    stream_df = feed.read_feed(spark, feed_dir)
    feed.start_monthly_means(
        stream_df, store_dir, settings, _build_trigger(every_seconds)
    ).awaitTermination()
    return feed.read_monthly_means(spark, store_dir)


def stream_delivery_quality(
    spark: SparkSession,
    feed_dir: str,
    store_dir: str,
    settings: Settings = DEFAULTS,
    every_seconds: int | None = None,
) -> DataFrame:
    """Track daily data quality metrics for the feed: missing fields, out-of-range values and late rows."""
    stream_df = feed.read_feed(feed.small_state_session(spark), feed_dir)
    feed.start_delivery_quality(
        stream_df, store_dir, settings, _build_trigger(every_seconds)
    ).awaitTermination()
    return feed.read_delivery_quality(spark, store_dir)


def stream_network_gap(
    spark: SparkSession,
    feed_dir: str,
    data_dir: str,
    store_dir: str,
    settings: Settings = DEFAULTS,
    every_seconds: int | None = None,
) -> DataFrame:
    """Update each city's monitor mean and its gap to exposure as readings arrive. `data_dir` holds the static tables."""
    stations_df, exposures_df = Study.from_tables(spark, data_dir, settings).together(
        "stations", "exposures"
    )
    stream_df = feed.read_feed(spark, feed_dir)
    query = feed.start_network_gap(
        stream_df,
        stations_df,
        exposures_df,
        store_dir,
        settings,
        _build_trigger(every_seconds),
    )
    query.awaitTermination()
    return feed.read_network_gap(spark, store_dir)
