"""The national pipeline for files listed by path in a manifest; see `hazegrid.sources.manifest`.

Workbooks are combined into one station registry and archives into one readings table, so duplicate detection and ID
matching work across files.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, explode, expr, lit, when

from hazegrid.functions.flags import ABSENT_COLUMNS, has_column
from hazegrid.functions.projection import WGS84
from hazegrid.operators import readings, reports, stations
from hazegrid.operators.salting import with_group_aggregates
from hazegrid.plans import stage_status
from hazegrid.plans.alignment import run_alignment
from hazegrid.plans.ingestion import store_rasters
from hazegrid.plans.inputs import read_stored
from hazegrid.session import run_concurrently
from hazegrid.settings import DEFAULTS, Range, Settings
from hazegrid.sources import raster_files, tabular
from hazegrid.sources.files import ScanResult
from hazegrid.sources.headers import READING_LAYOUT, STATION_LAYOUT
from hazegrid.sources.manifest import (
    MONTHLY_FOLDER,
    Manifest,
    has_suffix,
    read_table_at,
)
from hazegrid.storage import save, snapshot, temporary_snapshots

_FILE_ORDER = ["position", "package", "path"]
_SOURCE_LABELS = {
    "stations": stations.SOURCE,
    "readings": readings.SOURCE,
    "satellite": reports.SATELLITE_SOURCE,
    "population": reports.POPULATION_SOURCE,
}


class _ManifestLoader:
    """Loads a manifest. Each public method writes one national table and returns the scanned files and saved rows."""

    def __init__(
        self, manifest: Manifest, interim_dir: str, settings: Settings
    ) -> None:
        self.manifest = manifest
        self.interim_dir = interim_dir
        self.settings = settings

    def stations(self) -> ScanResult:
        scan = tabular.scan(
            self.manifest.chosen("stations"), STATION_LAYOUT, file_order=_FILE_ORDER
        )
        validated = stations.validate(
            stations.parse(self._pooled(scan.rows)), self.settings
        )
        return ScanResult(scan.files, save(validated, f"{self.interim_dir}/stations"))

    def readings(self) -> ScanResult:
        scan = tabular.scan(
            self.manifest.chosen("readings"), READING_LAYOUT, file_order=_FILE_ORDER
        )
        with_parameter = scan.rows.withColumn(
            "parameter",
            when(has_column("parameter"), col("parameter")).otherwise("pm25"),
        )
        validated = readings.validate(
            readings.parse(self._pooled(with_parameter), self.settings), self.settings
        )
        return ScanResult(scan.files, save(validated, f"{self.interim_dir}/readings"))

    def population(self) -> ScanResult:
        scan = raster_files.scan_geotiffs(self.manifest.chosen("population"), "people")
        return self._store_rasters("population", scan, self.settings.population_range)

    def satellite(self) -> ScanResult:
        """Ingest satellite layers, rejecting a city's whole series if it has an unreadable file or duplicate month."""
        listing = self.manifest.chosen("satellite")
        scan = raster_files.satellite_layers(
            *run_concurrently(
                listing.sparkSession,
                lambda: raster_files.scan_cubes(listing.filter(has_suffix("nc"))),
                lambda: raster_files.scan_monthly_geotiffs(
                    raster_files.date_files(listing, MONTHLY_FOLDER)
                ),
            )
        )
        series_error_expr = "coalesce(min(error), if(count(month) > count(DISTINCT month), 'a month comes twice', NULL)) AS fault"
        layers = scan.files.filter(
            f"coalesce(error, string(month)) IS NOT NULL OR path NOT LIKE '{MONTHLY_FOLDER}/%'"
        )
        validated_layers = with_group_aggregates(
            layers, ["package"], "path", expr(series_error_expr)
        )
        validated_layers = snapshot(
            validated_layers.withColumn("error", coalesce("error", "fault")).drop(
                "fault"
            ),
            "layers",
        )
        cells = scan.rows.join(
            validated_layers.filter("error IS NOT NULL"), "package", "left_anti"
        )
        return self._store_rasters(
            "satellite", ScanResult(validated_layers, cells), self.settings.pm25_range
        )

    def _pooled(self, rows: DataFrame) -> DataFrame:
        """Key rows by city and clear the absent-column list, so a column missing from one file is treated as null."""
        return self.manifest.by_city(rows).withColumn(
            ABSENT_COLUMNS, array().cast("array<string>")
        )

    def _store_rasters(self, name: str, scan: ScanResult, valid: Range) -> ScanResult:
        headers, cells = map(
            self.manifest.by_city, (scan.files.fillna(WGS84, "epsg"), scan.rows)
        )
        return ScanResult(
            scan.files,
            store_rasters(headers, cells, f"{self.interim_dir}/{name}", valid),
        )


def ingest_named_files(
    spark: SparkSession,
    manifest_path: str,
    interim_dir: str,
    report_dir: str,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load, validate and store the files of a manifest as the national tables, and return the status of each file.

    Missing or unreadable files are skipped without failing the job. `row_id` is assigned in order of file `position`,
    then `line` within the file. Archives without a pollutant column default to PM2.5, and rasters without a CRS
    default to WGS84. Every table is fully overwritten.
    """
    manifest = Manifest(
        read_table_at(spark, manifest_path, "the manifest").filter(
            "source IS DISTINCT FROM 'boundary'"
        )
    )
    loader = _ManifestLoader(manifest, interim_dir, settings)
    stage_status.mark_started(spark, interim_dir)
    with temporary_snapshots(spark):
        scans = dict(
            zip(
                _SOURCE_LABELS,
                run_concurrently(
                    spark, *(getattr(loader, source) for source in _SOURCE_LABELS)
                ),
            )
        )
        tables = {_SOURCE_LABELS[source]: scan.rows for source, scan in scans.items()}
        statuses = reduce(
            DataFrame.union,
            (manifest.status(source, scan.files) for source, scan in scans.items()),
        )
        file_status, _ = run_concurrently(
            spark,
            lambda: save(statuses, f"{report_dir}/file_status"),
            lambda: save(
                reports.quality_report(tables, settings.min_completeness),
                f"{report_dir}/quality_report",
            ),
        )
    sources = spark.range(0, 1, 1, 1).select(explode(lit(list(tables))).alias("source"))
    stage_status.mark_finished(
        sources.selectExpr("source", "string(NULL) AS reason", "'ok' AS status"),
        interim_dir,
    )
    return file_status


def named_files_to_station_months(
    spark: SparkSession,
    manifest_path: str,
    work_dir: str,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Ingest and align a manifest's files under `work_dir`. The result includes each station's workbook `line`."""
    interim_dir = f"{work_dir}/interim"
    report_dir = f"{work_dir}/reports"
    ingest_named_files(spark, manifest_path, interim_dir, report_dir, settings)
    station_months = run_alignment(
        spark, manifest_path, interim_dir, f"{work_dir}/output", report_dir, settings
    )
    return station_months.join(
        read_stored(spark, interim_dir, "stations").select("row_id", "line"), "row_id"
    )
