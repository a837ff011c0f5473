"""Incremental monthly jobs: upsert a new load of readings or append a satellite month without a full recompute.

If no directory is given, jobs write to a new one under `spark.checkpoint.dir`.
"""

import datetime
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bit_xor, col, count, expr

from hazegrid.functions.calendar import utc_month
from hazegrid.operators import cubes, rasters
from hazegrid.operators.patches import Patches, compute_source_windows
from hazegrid.operators.rasters import Raster
from hazegrid.operators.sampling import CELL_KEY
from hazegrid.plans.inputs import RawInputs
from hazegrid.plans.study import Study
from hazegrid.session import run_concurrently
from hazegrid.settings import DEFAULTS, Settings
from hazegrid.sources import tables
from hazegrid.storage import (
    checkpoint,
    is_write_complete,
    new_scratch_path,
    read_or_empty,
    save,
    snapshot,
    temporary_snapshots,
)
from hazegrid.streaming.monthly_store import MonthlyMeansStore
from hazegrid.streaming.validation import ValidatedStore


def _collect_distinct_months(months_df: DataFrame) -> list[datetime.date]:
    return sorted(
        month for (month,) in months_df.distinct().collect()
    )  # Safe to collect: one row per month


def validate_in_loads(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    settings: Settings = DEFAULTS,
    n_loads: int = 4,
) -> DataFrame:
    """Validate the archive in equal `row_id` ranges, so a failure loses at most one load. Flags match a single full run.

    A rerun on the same archive resumes after the last completed load. `store_dir/history_reads` records how much
    data each load read from earlier loads to detect duplicates.
    """
    store = ValidatedStore(
        spark, store_dir or new_scratch_path(spark, "validated"), settings
    )
    archive_df = tables.read_readings(spark, data_dir)
    min_id, max_id = (
        bound or 0 for bound in archive_df.agg(F.min("row_id"), F.max("row_id")).first()
    )
    for load_id in range(store.history.n_batches, n_loads):
        start, stop = (
            min_id + (max_id + 1 - min_id) * i // n_loads
            for i in (load_id, load_id + 1)
        )
        read_stats = store.apply(
            load_id, archive_df.filter(col("row_id").between(start, stop - 1))
        )
        metric_exprs = (
            f"{read_stats.n_files}L AS files_read",
            f"{read_stats.n_rows}L AS rows_read",
            f"{read_stats.n_bytes}L AS bytes_read",
        )
        save(
            spark.range(0, 1, 1, 1).selectExpr(*metric_exprs),
            f"{store.folder}/history_reads/load={load_id}",
        )
    return store.read()


def apply_monthly_load(
    spark: SparkSession,
    data_dir: str,
    store_dir: str,
    month: datetime.date,
    settings: Settings = DEFAULTS,
) -> None:
    """Merge the readings received in one UTC month into the stored means, using YYYYMM as the load ID."""
    start = datetime.datetime(month.year, month.month, 1, tzinfo=datetime.UTC)
    stop = (start + datetime.timedelta(days=31)).replace(day=1)
    load_df = tables.read_readings(spark, data_dir).filter(
        (col("received_at") >= start) & (col("received_at") < stop)
    )
    MonthlyMeansStore(spark, store_dir, settings).apply(
        month.year * 100 + month.month, load_df
    )


def upsert_late_readings(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Apply all of the archive's monthly loads in order, and return the stored means with their load lineage."""
    store_dir = store_dir or new_scratch_path(spark, "monthly-means")
    for month in _collect_distinct_months(
        tables.read_readings(spark, data_dir).select(utc_month("received_at"))
    ):
        apply_monthly_load(spark, data_dir, store_dir, month, settings)
    return (
        MonthlyMeansStore(spark, store_dir)
        .read()
        .selectExpr(
            "location_id",
            "month",
            "mean_pm25",
            "n_readings",
            "days_reported",
            "reliable",
            *(
                f"make_date({load_col} div 100, {load_col} % 100, 1) AS {load_col}"
                for load_col in ("first_load", "last_load")
            ),
            "n_loads",
        )
    )


def _compute_layer_digests(source_cells_df: DataFrame) -> DataFrame:
    return source_cells_df.groupBy("city_id", "month").agg(
        expr("bit_xor(xxhash64(lat, lon, pm25)) AS digest")
    )


class AlignedCubeStore:
    """An aligned satellite cube stored under `folder` and updated incrementally by month.

    Each month has a partition in `source` (validated input cells), `cells` (aligned cells) and `layers`, which is
    written last. `layers` holds per-city statistics and a `signature` hash of the layer's inputs: the month's source
    cells, the city's cube axes across all months, its boundary and its grid. A layer is aligned only when its signature
    is new or has changed, so adding a city or extending its cube recomputes only that city's layers.
    """

    _SOURCE = "city_id BIGINT, month DATE, lat DOUBLE, lon DOUBLE, pm25 DOUBLE"
    _CELLS = "city_id BIGINT, month DATE, row_idx INT, col_idx INT, pm25 DOUBLE"
    _LAYERS = """city_id BIGINT, month DATE, n_cells BIGINT, n_valid BIGINT,
                 min_pm25 DOUBLE, mean_pm25 DOUBLE, max_pm25 DOUBLE"""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder

    def source(self) -> DataFrame:
        return read_or_empty(self.spark, f"{self.folder}/source", self._SOURCE)

    def cells(self) -> DataFrame:
        return read_or_empty(self.spark, f"{self.folder}/cells", self._CELLS)

    def layers(self) -> DataFrame:
        return read_or_empty(self.spark, f"{self.folder}/layers", self._LAYERS)

    def outstanding_months(self, incoming_df: DataFrame) -> list[datetime.date]:
        """Return the months whose incoming validated cells are missing from the store or differ from the stored ones."""
        incoming_digests_df = checkpoint(_compute_layer_digests(incoming_df))
        stored_digests_df = _compute_layer_digests(self.source()).join(
            incoming_digests_df.select("month").distinct(), "month", "left_semi"
        )
        unmatched_df = (
            incoming_digests_df.unionByName(stored_digests_df)
            .groupBy(incoming_digests_df.columns)
            .count()
            .filter("count = 1")
        )
        return _collect_distinct_months(unmatched_df.select("month"))

    def append(self, months: list[datetime.date], inputs: RawInputs) -> None:
        """Overwrite the source partitions for `months` with the incoming cells, then align all stale layers."""
        incoming_df = inputs.satellite_cells.select(
            "city_id", "month", "lat", "lon", "pm25"
        )
        for month in months:
            save(
                incoming_df.filter(col("month") == month).drop("month"),
                self._partition("source", month),
            )
        study = Study(inputs)
        with temporary_snapshots(self.spark):
            axes_df = cubes.build_axis_indices(self.source().union(incoming_df))
            tiles, axes_df = run_concurrently(
                self.spark,
                lambda: study.city_tiles,
                partial(snapshot, axes_df, "cube-axes"),
            )
            expected_df = snapshot(self._signatures(study, axes_df), "signatures")
            stale_df = snapshot(self._stale(expected_df), "stale-layers")
            cube = Raster(
                cubes.layers(axes_df).drop("month").distinct(),
                self._segments(incoming_df, axes_df),
                in_degrees=True,
            )
            windows_df = checkpoint(
                compute_source_windows(tiles.grids, cube, tiles.tasks)
            )
            for month in _collect_distinct_months(stale_df.select("month")):
                cities_df, signatures_df, cells_df = (
                    df.filter(col("month") == month).drop("month")
                    for df in (stale_df, expected_df, self.source())
                )
                layer = replace(cube, segments=self._segments(cells_df, axes_df))
                stale_windows_df = windows_df.join(
                    cities_df.join(signatures_df, "city_id"), "city_id", "left_semi"
                )
                aligned_df = tiles.read(
                    Patches.gather(stale_windows_df, layer, "pm25", "bilinear")
                ).cells()
                self._replace(
                    month,
                    cities_df,
                    aligned_df.select(*CELL_KEY, "pm25"),
                    signatures_df,
                )
        save(cubes.build_band_lookup(self.layers()), f"{self.folder}/band_months")

    def _partition(self, table: str, month: datetime.date) -> str:
        return f"{self.folder}/{table}/month={month}"

    def _is_complete(self, month: datetime.date) -> bool:
        return all(
            is_write_complete(self.spark, self._partition(table, month))
            for table in ("cells", "layers")
        )

    @staticmethod
    def _segments(cells_df: DataFrame, axes_df: DataFrame) -> DataFrame:
        return rasters.pack_segments(cubes.with_indices(cells_df, axes_df), "pm25")

    def _signatures(self, study: Study, axes_df: DataFrame) -> DataFrame:
        geometry_dfs = (
            study.clipped_grids,
            study.vertices,
            axes_df.filter("axis != 'month'"),
        )
        row_hashes_df = reduce(
            DataFrame.union,
            (df.selectExpr("city_id", "xxhash64(*) AS hash") for df in geometry_dfs),
        )
        city_hashes_df = row_hashes_df.groupBy("city_id").agg(
            bit_xor("hash").alias("hash")
        )
        layers_df = (
            _compute_layer_digests(self.source())
            .join(city_hashes_df, "city_id")
            .join(study.clipped_grids, "city_id", "left_semi")
        )
        return layers_df.selectExpr(
            "city_id", "month", "xxhash64(digest, hash) AS signature"
        )

    def _stale(self, expected_df: DataFrame) -> DataFrame:
        """Return the layers that are missing, outdated, no longer expected, or in a partially written month."""
        complete_months = [
            month
            for month in _collect_distinct_months(self.layers().select("month"))
            if self._is_complete(month)
        ]
        stored_df = read_or_empty(
            self.spark, f"{self.folder}/layers", expected_df.schema.toDDL()
        )
        combined_df = expected_df.union(
            stored_df.filter(col("month").isin(complete_months))
        )
        return (
            combined_df.groupBy(expected_df.columns)
            .count()
            .filter("count = 1")
            .select("city_id", "month")
            .distinct()
        )

    def _replace(
        self,
        month: datetime.date,
        cities_df: DataFrame,
        aligned_df: DataFrame,
        signatures_df: DataFrame,
    ) -> None:
        """Replace the given cities' cells in one month partition, then recompute that month's statistics."""
        path = self._partition("cells", month)
        with temporary_snapshots(self.spark):
            if self._is_complete(month):
                unchanged_df = self.spark.read.parquet(path).join(
                    cities_df, "city_id", "left_anti"
                )
                aligned_df = aligned_df.unionByName(
                    snapshot(unchanged_df, "other-cities")
                )
            stored_df = save(aligned_df, path)
        stats_df = stored_df.groupBy("city_id").agg(
            count("*").alias("n_cells"),
            count("pm25").alias("n_valid"),
            F.min("pm25").alias("min_pm25"),
            avg("pm25").alias("mean_pm25"),
            F.max("pm25").alias("max_pm25"),
        )
        save(stats_df.join(signatures_df, "city_id"), self._partition("layers", month))


def append_satellite_month(
    spark: SparkSession,
    data_dir: str,
    store_dir: str,
    month: datetime.date,
    settings: Settings = DEFAULTS,
) -> None:
    """Add or replace one month of the stored aligned cube."""
    AlignedCubeStore(spark, store_dir).append(
        [month], RawInputs(spark, data_dir, settings)
    )


def append_satellite_months(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load all new, changed or partially written months, and return a summary per city and month."""
    inputs = RawInputs(spark, data_dir, settings)
    store = AlignedCubeStore(
        spark, store_dir or new_scratch_path(spark, "aligned-cube")
    )
    store.append(store.outstanding_months(inputs.satellite_cells), inputs)
    return store.layers()
