"""Persisted network gaps, updated incrementally per city as readings arrive."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64

from hazegrid.operators import exposure, sampling, station_months
from hazegrid.operators.exposure import CITY_MONTH_KEY
from hazegrid.operators.sieve import BloomFilter
from hazegrid.session import run_concurrently
from hazegrid.settings import DEFAULTS, Settings
from hazegrid.storage import snapshot, temporary_snapshots
from hazegrid.streaming.history import HistoryTable, newest
from hazegrid.streaming.monthly_store import MonthlyMeansStore

_GAPS_SCHEMA = """city_id BIGINT, month DATE, version BIGINT,
           exposure_pm25 DOUBLE, n_stations BIGINT, network_pm25 DOUBLE, gap DOUBLE"""


class NetworkGapStore:
    """Stores monthly station means, and the `gaps` between their average and each city's exposure, under `store_dir`.

    Each batch appends a new version of the city-months in which its readings were measured and reads only their means,
    so a late reading recomputes one city rather than the whole country. A version with no stations acts as a tombstone
    for earlier versions.
    """

    def __init__(
        self, spark: SparkSession, store_dir: str, settings: Settings = DEFAULTS
    ) -> None:
        self.spark, self.settings = spark, settings
        self._means = MonthlyMeansStore(spark, store_dir, settings)
        self._gaps = HistoryTable(
            spark,
            f"{store_dir}/gaps",
            _GAPS_SCHEMA,
            CITY_MONTH_KEY,
            compact=partial(newest, key=CITY_MONTH_KEY),
        )

    def read(self) -> DataFrame:
        """Return one row per city and month with at least one reliable station."""
        return (
            newest(self._gaps.read(), CITY_MONTH_KEY)
            .filter("n_stations > 0")
            .drop("version")
        )

    def apply(
        self,
        batch_id: int,
        batch_df: DataFrame,
        stations_df: DataFrame,
        exposures_df: DataFrame,
    ) -> None:
        """Merge a micro-batch of standardised archive rows, given the usable stations and city exposures.

        Replaying a batch leaves the means unchanged and recomputes its gaps, which recovers from a failure between the
        two writes. A Bloom filter drops unregistered locations at scan time. Its few false positives get means that
        are never joined to a station.
        """
        station_cities_df = stations_df.selectExpr(
            "station_id AS location_id", "city_id"
        )
        location_hash = xxhash64(col("location_id").cast("string"))
        with temporary_snapshots(self.spark):
            registered_df, _ = BloomFilter.of(
                station_cities_df.select(location_hash.alias("digest"))
            ).split(batch_df, location_hash)
            parsed_df = self._means.parse(registered_df)
            location_months_df = parsed_df.select("location_id", "month").distinct()
            affected_keys_df = (
                location_months_df.join(station_cities_df, "location_id")
                .select(CITY_MONTH_KEY)
                .distinct()
            )
            _, affected_exposures_df = run_concurrently(
                self.spark,
                partial(self._means.apply, batch_id, registered_df, parsed_df),
                partial(
                    snapshot,
                    exposures_df.join(affected_keys_df, CITY_MONTH_KEY, "left_semi"),
                    "outdated-gaps",
                ),
            )
            self._renew(affected_exposures_df, stations_df)

    def _renew(self, exposures_df: DataFrame, stations_df: DataFrame) -> None:
        station_months_df = sampling.expand_by_month(
            stations_df, exposures_df.select(CITY_MONTH_KEY), "station_id"
        )
        means_df = self._means.read(
            station_months_df.selectExpr("station_id AS location_id", "month")
        )
        gaps_df = exposure.network_gap(
            exposures_df, station_months.build_ground_months(stations_df, means_df)
        )
        self._gaps.append(gaps_df.withColumn("version", lit(self._gaps.n_batches)))
