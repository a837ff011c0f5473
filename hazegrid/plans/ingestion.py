"""Ingestion stage for the national tables: validate each source, store it without dropping rows, and report on quality.

If no directory is given, jobs write to a new one under `spark.checkpoint.dir`.
"""

import logging
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, count_if, expr, get, lit

from hazegrid.functions.flags import has_column
from hazegrid.operators import (
    cubes,
    date_layouts,
    quality,
    rasters,
    readings,
    reports,
    stations,
)
from hazegrid.plans import stage_status
from hazegrid.plans.inputs import RawInputs
from hazegrid.session import once, run_concurrently
from hazegrid.settings import DEFAULTS, Range, Settings
from hazegrid.sources import files, tabular
from hazegrid.sources.files import FILE_KEY
from hazegrid.sources.headers import READING_LAYOUT, TableLayout
from hazegrid.storage import (
    COMPRESSION_OPTIONS,
    broadcast_if_small,
    new_scratch_path,
    save,
    snapshot,
    temporary_snapshots,
)

log = logging.getLogger(__name__)

_TABLE_BY_SOURCE = {
    stations.SOURCE: "stations",
    readings.SOURCE: "readings",
    reports.SATELLITE_SOURCE: "satellite_cells",
    reports.POPULATION_SOURCE: "population_cells",
}
_NUMBERED_READING_LAYOUT = TableLayout(
    {**READING_LAYOUT.aliases, "record_id": ("row_id",)}, READING_LAYOUT.required
)


class ValidatedTables:
    """Lazily built tables in `interim_dir`. Each is validated, written and read back on first access."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        interim_dir: str | None,
        settings: Settings,
    ) -> None:
        self.raw = RawInputs(spark, data_dir, settings)
        self.interim_dir = interim_dir or new_scratch_path(spark, "interim")

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    @once
    def stations(self) -> DataFrame:
        return _store_validated_table(
            stations.validate(self.raw.parsed_stations, self.raw.settings),
            f"{self.interim_dir}/stations",
        )

    @once
    def readings(self) -> DataFrame:
        with temporary_snapshots(self.raw.spark):
            validated_df = readings.validate(
                self.raw.parsed_readings, self.raw.settings
            )
            return _store_validated_table(validated_df, f"{self.interim_dir}/readings")

    @once
    def satellite_grids(self) -> DataFrame:
        return save(
            cubes.layers(self.raw.cube_axes), f"{self.interim_dir}/satellite_grids"
        )

    @once
    def satellite_cells(self) -> DataFrame:
        return self._store_raster(
            "satellite",
            cubes.with_indices(self.raw.satellite_cells, self.raw.cube_axes, "left"),
        )

    @once
    def population_grids(self) -> DataFrame:
        return save(
            self.raw.grids_of("population"), f"{self.interim_dir}/population_grids"
        )

    @once
    def population_cells(self) -> DataFrame:
        return self._store_raster("population", self.raw.population_cells)

    def _store_raster(self, name: str, cells_df: DataFrame) -> DataFrame:
        write_tasks = partial(
            _store_validated_table, cells_df, f"{self.interim_dir}/{name}_cells"
        ), partial(self.table, f"{name}_grids")
        return run_concurrently(self.raw.spark, *write_tasks)[0]


def _store_validated_table(validated: DataFrame, path: str) -> DataFrame:
    """Write a validated table, spatially clustered if it is a raster, and log the flag counts observed during the write."""
    observation = Observation()
    flag_counts = [
        count_if(flag).alias(flag) for flag in quality.get_flag_columns(validated)
    ]
    observe_args = observation, count("*").alias("rows"), *flag_counts
    if "col_idx" in validated.columns:
        stored_df = rasters.store_by_place(validated, path, observed=observe_args).rows
    else:
        stored_df = save(
            validated.observe(*observe_args), path, options=COMPRESSION_OPTIONS
        )
    log.info("Stored %s: %s", path, observation.get)
    if n_duplicate_locations := observation.get.get("_flag_duplicate_location"):
        log.warning(
            "%d stations share their coordinates with an earlier one; see colocated_site_groups.",
            n_duplicate_locations,
        )
    return stored_df


def _store_readings(
    records_df: DataFrame, interim_dir: str, settings: Settings
) -> DataFrame:
    """Parse, validate and store a standardised archive. Parsed rows are materialised as validation reads them three times."""
    parsed_df = snapshot(
        readings.parse(records_df, settings),
        "parsed-readings",
        options=COMPRESSION_OPTIONS,
    )
    return _store_validated_table(
        readings.validate(parsed_df, settings), f"{interim_dir}/readings"
    )


def store_rasters(
    scanned_files_df: DataFrame, cells_df: DataFrame, prefix: str, valid: Range
) -> DataFrame:
    """Write the scanned files' masked cells, spatially clustered, to `<prefix>_cells` and georeferences to `<prefix>_grids`."""
    grids_df = scanned_files_df.filter("error IS NULL AND width IS NOT NULL").drop(
        "error", "remark"
    )
    value_col = "pm25" if "pm25" in cells_df.columns else "people"
    key_col = "city_id" if "city_id" in cells_df.columns else "package"
    masked_df = rasters.validate(
        cells_df.drop("epsg", "x", "y", "grid"), value_col, valid
    )
    if "lat" in cells_df.columns:
        masked_df, cube_grids_df = _index_cubes(
            snapshot(masked_df, "decoded-cells"), key_col
        )
        grids_df = grids_df.unionByName(cube_grids_df, allowMissingColumns=True)
    write_tasks = partial(
        rasters.store_by_place, masked_df, f"{prefix}_cells", key_col
    ), partial(save, grids_df, f"{prefix}_grids")
    return run_concurrently(cells_df.sparkSession, *write_tasks)[0].rows


def _index_cubes(cells_df: DataFrame, key_col: str) -> tuple[DataFrame, DataFrame]:
    """Add grid indices to cells that only have coordinates. Return all cells and the inferred grids."""
    cells_df = cells_df.withColumnRenamed(key_col, "city_id")
    unindexed_df = cells_df.filter("row_idx IS NULL").drop("row_idx", "col_idx")
    axes_df = snapshot(cubes.build_axis_indices(unindexed_df), "cube-axes")
    indexed_df = cells_df.filter("row_idx IS NOT NULL").unionByName(
        cubes.with_indices(unindexed_df, axes_df, "left")
    )
    return indexed_df.withColumnRenamed("city_id", key_col), cubes.layers(
        axes_df
    ).withColumnRenamed("city_id", key_col)


def ingest_and_validate(
    spark: SparkSession,
    data_dir: str,
    interim_dir: str | None = None,
    report_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run the full ingestion stage, and return each source's size and top data quality issue.

    A failed source is logged and recorded in `interim_dir/source_status` without stopping the others. The quality
    report covers the sources that loaded. Every table is fully overwritten, so the job is safe to rerun.
    """
    tables = ValidatedTables(spark, data_dir, interim_dir, settings)
    dfs_by_source, errors = {}, {}

    def ingest_source(source: str) -> None:
        try:
            dfs_by_source[source] = tables.table(_TABLE_BY_SOURCE[source])
        except Exception as error:
            log.exception("Source %s failed; carrying on with the others.", source)
            errors[source] = f"{type(error).__name__}: {error}"

    sources = list(_TABLE_BY_SOURCE)
    stage_status.mark_started(spark, tables.interim_dir)
    run_concurrently(spark, *(partial(ingest_source, source) for source in sources))
    errors_table = pa.table(
        {"source": sources, "reason": pa.array(map(errors.get, sources), pa.string())}
    )
    status_df = spark.createDataFrame(errors_table).withColumn(
        "status", expr("if(reason IS NULL, 'ok', 'failed')")
    )
    stage_status.mark_finished(status_df.coalesce(1), tables.interim_dir)
    if not dfs_by_source:
        raise RuntimeError(f"No source could be loaded from {data_dir}: {errors}")
    return reports.summarise_top_issues(
        _save_report(
            dfs_by_source, report_dir or new_scratch_path(spark, "reports"), settings
        )
    )


def validate_stations(
    spark: SparkSession,
    data_dir: str,
    interim_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Store the registry with flags for missing or impossible coordinates, repeated ids and shared positions."""
    stored_df = ValidatedTables(spark, data_dir, interim_dir, settings).stations
    return stored_df.select(
        "row_id", *stations.COLUMNS, "city_id", "source", *stations.FLAGS
    )


def validate_readings(
    spark: SparkSession,
    data_dir: str,
    interim_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Store the PM2.5 readings with flags for missing fields, invalid coordinates, out-of-range values and duplicates."""
    stored_df = ValidatedTables(spark, data_dir, interim_dir, settings).readings
    return stored_df.select("row_id", *readings.COLUMNS, *readings.FLAGS)


def validate_satellite(
    spark: SparkSession,
    data_dir: str,
    interim_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Store the satellite cubes, counting and masking missing and out-of-range cells."""
    stored_df = ValidatedTables(spark, data_dir, interim_dir, settings).satellite_cells
    return stored_df.select("city_id", "month", "lat", "lon", "pm25")


def validate_population(
    spark: SparkSession,
    data_dir: str,
    interim_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Store all population raster cells and their grids, masking nodata and out-of-range counts."""
    stored_df = ValidatedTables(spark, data_dir, interim_dir, settings).population_cells
    return stored_df.select("city_id", "row_idx", "col_idx", "people")


def quality_report(
    spark: SparkSession,
    data_dir: str,
    report_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the quality report, including notes, without storing the validated tables."""
    inputs = RawInputs(spark, data_dir, settings)
    validated_dfs = run_concurrently(
        spark,
        lambda: stations.validate(inputs.parsed_stations, settings),
        lambda: readings.validate(inputs.parsed_readings, settings),
        lambda: inputs.satellite_cells,
        lambda: inputs.population_cells,
    )
    dfs_by_source = dict(zip(_TABLE_BY_SOURCE, validated_dfs))
    report_df = _save_report(
        dfs_by_source, report_dir or new_scratch_path(spark, "reports"), settings
    )
    return report_df.select("source", "metric", "value", "pct")


def _save_report(
    validated: dict[str, DataFrame], report_dir: str, settings: Settings
) -> DataFrame:
    return save(
        reports.quality_report(validated, settings.min_completeness),
        f"{report_dir}/quality_report",
    )


def satellite_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Profile each city's satellite cube: missing and out-of-range rates, value statistics and time coverage."""
    return cubes.profile(
        RawInputs(spark, data_dir, settings).satellite_cells, ["city_id"]
    ).selectExpr(
        "city_id",
        "n_cells",
        "n_missing AS n_nan",
        "pct_missing AS pct_nan",
        "n_out_of_range",
        "pct_out_of_range",
        "min AS min_pm25",
        "max AS max_pm25",
        "mean AS mean_pm25",
        "first_month",
        "last_month",
        "n_months",
    )


def population_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Profile each city's population raster: nodata and out-of-range rates, and a total to check against the census."""
    inputs = RawInputs(spark, data_dir, settings)
    profiles_df = rasters.profile(inputs.population_cells, "people", ["city_id"])
    zero_fill_cols = [
        name for name in profiles_df.columns if name not in ("min", "max")
    ]
    all_profiles_df = (
        inputs.grids_of("population")
        .join(profiles_df, "city_id", "left")
        .fillna(0, zero_fill_cols)
    )
    return all_profiles_df.selectExpr(
        "city_id",
        "n_cells",
        "n_missing AS n_nodata",
        "pct_missing AS pct_nodata",
        "n_out_of_range",
        "pct_out_of_range",
        "min AS min_people",
        "max AS max_people",
        "total AS total_population_sum",
    )


def ingest_csv_archive(
    spark: SparkSession,
    archive_path: str,
    interim_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Validate and store a readings archive from a CSV file or a directory of CSV files, plain or gzipped.

    Files are treated as one archive, in filename order. `line` is the record number and determines which duplicate
    came first. It is stored as `row_id`, so the alignment stage can read this table directly. Other files in the
    directory are listed in `interim_dir/skipped_files`.
    """
    interim_dir = interim_dir or new_scratch_path(spark, "interim")
    with temporary_snapshots(spark):
        records_df = tabular.read_csv_archive(
            spark, archive_path, report_dir=interim_dir
        )
        stored_df = _store_readings(
            records_df.withColumnRenamed("line", "row_id"), interim_dir, settings
        )
    return stored_df.select(
        col("row_id").alias("line"), *readings.COLUMNS, *readings.FLAGS
    )


def ingest_dated_archives(
    spark: SparkSession,
    paths: list[str],
    interim_dir: str,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Validate and store CSV or JSON files, or directories of them, inferring the date format of each file.

    Each file uses the format that parses the most of its dates; see `date_layouts`. `interim_dir/date_layouts` records
    each file's format, whether another format tied, and the number of unparsed dates. Duplicates are detected across
    files, ordered by `row_id` if every file has that column, and otherwise by path position, filename and record number.
    """
    paths_df = spark.createDataFrame(
        pa.table({"position": range(len(paths)), "path": paths})
    )
    with temporary_snapshots(spark):
        files_df = files.list_named(
            paths_df.withColumn("package", col("position").cast("string"))
        )
        if missing_input := files_df.filter("path IS NULL").first():
            raise FileNotFoundError(
                f"Cannot find the reading archive: nothing lies at {missing_input.uri}."
            )
        files_df = files_df.filter(
            col("path").rlike(r"(?i)^(?![._]|.*/[._]).*\.(csv|csv\.gz|json)\z")
        ).filter("size > 0")
        archive = tabular.scan(
            files_df,
            _NUMBERED_READING_LAYOUT,
            keep_unknown=False,
            file_order=["position", "path"],
        )
        if failed_file := archive.files.filter("error IS NOT NULL").first():
            raise ValueError(
                f"{failed_file.path} at {paths[int(failed_file.package)]} is unreadable. {failed_file.error}"
            )

        formats_df = snapshot(date_layouts.vote(archive.rows, FILE_KEY), "date-layouts")
        report_df = (
            files_df.select(*FILE_KEY, "uri")
            .join(formats_df, FILE_KEY, "left")
            .drop(*FILE_KEY)
        )
        report_df = report_df.fillna(
            {"ambiguous": False, "n_records": 0, "n_unread": 0}
        )
        format_name = get(lit(list(date_layouts.LAYOUTS)), "layout")
        save(
            report_df.withColumn("spelling", format_name), f"{interim_dir}/date_layouts"
        )

        records_df = archive.rows.join(
            broadcast_if_small(formats_df.select(*FILE_KEY, "layout", "ambiguous")),
            FILE_KEY,
        )
        if archive.files.filter(~has_column("record_id")).isEmpty():
            records_df = records_df.withColumn(
                "row_id", col("record_id").cast("bigint")
            )
        standardised_df = records_df.withColumn(
            "date", date_layouts.parse_by_layout()
        ).drop(*FILE_KEY, "line", "record_id")
        return _store_readings(standardised_df, interim_dir, settings)
