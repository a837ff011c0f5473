"""Ingestion and alignment stages for delivered packages, each holding one town's station registry and readings archive.

`ingest_packages` reads the raw files; `align_packages` reads only the ingested data and the boundary files. All towns
are processed in one set of Spark jobs, and no town's rows depend on another's.
"""

import logging
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    expr,
    format_string,
    lit,
    when,
)

from hazegrid.functions.flags import ABSENT_COLUMNS
from hazegrid.operators import readings, reports, stations
from hazegrid.operators.reports import POPULATION_SOURCE, SATELLITE_SOURCE
from hazegrid.plans import stage_status
from hazegrid.plans.alignment import store_alignment
from hazegrid.plans.ingestion import store_rasters
from hazegrid.plans.inputs import PackageInputs
from hazegrid.plans.study import Study
from hazegrid.session import run_concurrently
from hazegrid.settings import DEFAULTS, Settings
from hazegrid.sources import raster_files
from hazegrid.sources.files import FILE_KEY, ScanResult
from hazegrid.sources.headers import TableLayout
from hazegrid.sources.packages import DEFAULT_LAYOUT, Delivery, PackageLayout
from hazegrid.storage import save, snapshot, temporary_snapshots

log = logging.getLogger(__name__)

_OPTIONAL_COLUMNS = (
    "city",
    "parameter",
)  # required for validation, optional for alignment


def packages_to_station_months(
    spark: SparkSession,
    raw_dir: str,
    work_dir: str,
    layout: PackageLayout = DEFAULT_LAYOUT,
    settings: Settings = DEFAULTS,
    resume: bool = False,
) -> DataFrame:
    """Run ingestion and alignment under `work_dir`. With `resume`, skip ingestion if it has already finished."""
    interim_dir = f"{work_dir}/interim"
    report_dir = f"{work_dir}/reports"
    if resume and stage_status.is_finished(spark, interim_dir):
        log.info("Resuming from the ingested data in %s.", interim_dir)
    else:
        ingest_packages(spark, raw_dir, interim_dir, report_dir, layout, settings)
    return align_packages(
        spark, raw_dir, interim_dir, f"{work_dir}/output", report_dir, layout, settings
    )


def ingest_packages(
    spark: SparkSession,
    raw_dir: str,
    interim_dir: str,
    report_dir: str,
    layout: PackageLayout = DEFAULT_LAYOUT,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load, validate and store the four sources of every package, and return the status and counts of each.

    A missing or corrupt source is skipped and recorded with the reason; the remaining sources are still loaded.
    Every table is fully overwritten. `interim_dir/source_status` is written last and serves as the completion marker.
    """
    delivery = Delivery(spark, raw_dir, layout, settings)
    stage_status.mark_started(spark, interim_dir)
    with temporary_snapshots(spark):
        status = stage_status.mark_finished(
            _load_sources(delivery, interim_dir, report_dir), interim_dir
        )
    return status.select("package", "source", "status", "n_records", "n_flags")


def _load_sources(delivery: Delivery, interim_dir: str, report_dir: str) -> DataFrame:
    spark = delivery.spark
    settings = delivery.settings
    loader = _PackageLoader(delivery, interim_dir)
    load_steps = {
        stations.SOURCE: loader.stations,
        readings.SOURCE: loader.readings,
        SATELLITE_SOURCE: loader.satellite,
        POPULATION_SOURCE: loader.population,
    }
    scans = dict(zip(load_steps, run_concurrently(spark, *load_steps.values())))

    rows_by_source = {source: scan.rows for source, scan in scans.items()}
    report = reports.quality_report(
        rows_by_source, settings.min_completeness, by=["package"]
    )
    counts = reports.summarise_totals(
        save(report, f"{report_dir}/quality_report"), by=["package"]
    )
    statuses = [
        delivery.status(scan.files, F.min("obstacle").alias("obstacle")).withColumn(
            "source", lit(source)
        )
        for source, scan in scans.items()
    ]
    return (
        reduce(DataFrame.union, statuses)
        .join(counts, ["package", "source"], "left")
        .withColumns(
            {
                name: expr(f"if(status = 'ok', coalesce({name}, 0), NULL)")
                for name in ("n_records", "n_flags")
            }
        )
    )


def align_packages(
    spark: SparkSession,
    raw_dir: str,
    interim_dir: str,
    output_dir: str,
    report_dir: str,
    layout: PackageLayout = DEFAULT_LAYOUT,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Align the ingested packages and return the station-month table for all towns.

    Writes the same outputs as `run_alignment`, using the package name as `city_id`. Packages that can't be aligned are
    listed in `report_dir/skipped_packages` with the reasons.
    """
    status = stage_status.read(spark, interim_dir)
    source_errors = _get_source_errors(status)
    valid_packages = snapshot(
        status.select("package").distinct().join(source_errors, "package", "left_anti"),
        "packages",
    )
    delivery = Delivery(spark, raw_dir, layout)
    boundary_scan = delivery.boundaries()
    study = Study(
        PackageInputs(interim_dir, boundary_scan.rows, valid_packages, settings),
        ground_positions=True,
    )

    def write_skipped_report() -> None:
        without_grid = valid_packages.join(
            study.clipped_grids.selectExpr("city_id AS package"), "package", "left_anti"
        )
        boundary_errors = without_grid.join(
            delivery.status(boundary_scan.files), "package", "left"
        ).selectExpr(
            "package",
            "concat_ws(': ', 'no usable boundary', nullif(status, 'ok'), reason) AS reason",
        )
        save(source_errors.union(boundary_errors), f"{report_dir}/skipped_packages")

    aligned, _ = run_concurrently(
        spark,
        lambda: store_alignment(study, output_dir, report_dir),
        write_skipped_report,
    )
    return aligned.selectExpr(
        "city_id AS package",
        "row_id AS line",
        "month",
        "station_id",
        "station_name",
        "station_type",
        "latitude",
        "longitude",
        "satellite_pm25",
        "population_at_station",
        "ground_pm25",
        "days_reported",
        "completeness",
        "reliable",
    )


def _get_source_errors(status: DataFrame) -> DataFrame:
    err_sql = f"""CASE WHEN status != 'ok' THEN concat_ws(': ', status, reason)
                       WHEN obstacle IS NOT NULL THEN 'unusable: ' || obstacle
                       WHEN source = '{SATELLITE_SOURCE}' AND n_records = 0 THEN 'has no cells' END"""
    return status.selectExpr("package", f"source || ' ' || {err_sql} AS reason").filter(
        "reason IS NOT NULL"
    )


class _PackageLoader:
    """Loads and stores one source per method, returning the scanned files and the stored rows.

    Adds an `obstacle` column to the files: the reason a package can't be aligned even though its files are readable.
    """

    def __init__(self, delivery: Delivery, interim_dir: str) -> None:
        self.delivery = delivery
        self.settings = delivery.settings
        self.interim_dir = interim_dir

    def stations(self) -> ScanResult:
        scan = self.delivery.stations()
        return self._store_table(
            "stations", scan, stations.validate, self.delivery.layout.station_columns
        )

    def readings(self) -> ScanResult:
        scan = self.delivery.readings(self.delivery.preferred_archives())
        return self._store_table(
            "readings", scan, readings.validate, self.delivery.layout.reading_columns
        )

    def population(self) -> ScanResult:
        scan = self.delivery.population()
        stored = store_rasters(
            scan.files,
            scan.rows,
            f"{self.interim_dir}/population",
            self.settings.population_range,
        )
        return ScanResult(
            scan.files.withColumn("obstacle", lit(None).cast("string")), stored
        )

    def satellite(self) -> ScanResult:
        delivery = self.delivery
        scans = run_concurrently(
            delivery.spark,
            delivery.cubes,
            lambda: delivery.monthly_rasters(unless_cube=True),
        )
        scan = raster_files.satellite_layers(*scans)
        stored = store_rasters(
            scan.files,
            scan.rows,
            f"{self.interim_dir}/satellite",
            self.settings.pm25_range,
        )
        package_status = scan.files.groupBy("package").agg(
            F.min("error").alias("error"),
            F.min("remark").alias("remark"),
            expr(
                "if(count(month) > count(DISTINCT month), 'a month comes twice', NULL) AS obstacle"
            ),
        )
        return ScanResult(package_status, stored)

    def _store_table(
        self,
        name: str,
        scan: ScanResult,
        validate: Callable[..., DataFrame],
        layout: TableLayout,
    ) -> ScanResult:
        rows = scan.rows.withColumnRenamed("line", "row_id")
        stored = save(
            validate(rows, self.settings, within=FILE_KEY), f"{self.interim_dir}/{name}"
        )
        required_cols = [
            column for column in layout.required if column not in _OPTIONAL_COLUMNS
        ]
        missing_cols = array_join(
            array_intersect(ABSENT_COLUMNS, lit(required_cols)), ", "
        )
        skip_reason = when(
            missing_cols != "",
            format_string("required columns are absent: %s", missing_cols),
        )
        return ScanResult(scan.files.withColumn("obstacle", skip_reason), stored)
