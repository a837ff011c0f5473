"""End-to-end audit pipeline in five stages, from the raw tables to per-city audit results.

Each stage reads the output of earlier stages, and a progress marker tracks the number of completed stages.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from hazegrid.operators import verdicts
from hazegrid.operators.bias_model import BiasModel
from hazegrid.operators.exposure import CITY_MONTH_KEY
from hazegrid.operators.sampling import CELL_KEY
from hazegrid.operators.stations import get_usable_stations
from hazegrid.operators.tiles import Tiles
from hazegrid.plans.alignment import run_alignment
from hazegrid.plans.ingestion import ingest_and_validate
from hazegrid.plans.inputs import RawInputs, read_stored
from hazegrid.plans.modelling import CovariateStudy
from hazegrid.plans.stage_status import require_success
from hazegrid.session import once
from hazegrid.settings import DEFAULTS, Settings
from hazegrid.storage import (
    COMPRESSION_OPTIONS,
    Bookmark,
    broadcast_if_small,
    new_scratch_path,
    qualify_path,
    save,
    snapshot,
    temporary_snapshots,
)

log = logging.getLogger(__name__)


class _AuditCovariates(RawInputs):
    """Inputs that read land use and weather from the raw tables, and stations from the ingestion output."""

    def __init__(
        self, spark: SparkSession, data_dir: str, interim_dir: str, settings: Settings
    ) -> None:
        super().__init__(spark, data_dir, settings)
        self.interim_dir = interim_dir

    @once
    def parsed_stations(self) -> DataFrame:
        return read_stored(self.spark, self.interim_dir, "stations")

    @once
    def stations(self) -> DataFrame:
        return get_usable_stations(self.parsed_stations)


class _AuditPipeline(CovariateStudy):
    """A study that reads its aligned tables from `work_dir` and defines the stages that populate that directory."""

    def __init__(
        self, spark: SparkSession, data_dir: str, work_dir: str, settings: Settings
    ) -> None:
        self.data_dir = data_dir
        self.interim_dir = f"{work_dir}/interim"
        self.output_dir = f"{work_dir}/output"
        self.report_dir = f"{work_dir}/reports"
        super().__init__(_AuditCovariates(spark, data_dir, self.interim_dir, settings))

    def stored(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.output_dir}/{name}")

    @once
    def clipped_grids(self) -> DataFrame:
        return self.stored("grids")

    @once
    def clipped_tiles(self) -> Tiles:
        return Tiles.over(self.clipped_grids)

    @once
    def station_months_with_population(self) -> DataFrame:
        return self.stored("station_months").join(
            self.stations.select("row_id", "row_idx", "col_idx"), "row_id"
        )

    def validate(self) -> None:
        ingest_and_validate(
            self.spark, self.data_dir, self.interim_dir, self.report_dir, self.settings
        )
        require_success(self.spark, self.interim_dir)

    def align(self) -> None:
        boundaries_path = f"{self.data_dir}/boundaries.parquet"
        run_alignment(
            self.spark,
            boundaries_path,
            self.interim_dir,
            self.output_dir,
            self.report_dir,
            self.settings,
        )

    def train(self) -> None:
        training_df = save(self.training_rows, f"{self.output_dir}/training_table")
        BiasModel.fit(training_df).save(self.spark, f"{self.output_dir}/bias_model")

    def correct(self) -> None:
        population_df = self.stored("population")
        satellite_schema = population_df.selectExpr(
            *CELL_KEY, "people AS pm25", "date(NULL) AS month"
        ).schema  # There may be no month partitions to infer from
        land_use_df = (
            self.clipped_tiles.read(self.land_use_patches)
            .cells()
            .select(*CELL_KEY, "land_class")
        )
        cells_df = (
            self.spark.read.schema(satellite_schema)
            .parquet(f"{self.output_dir}/satellite")
            .join(population_df.filter("people IS NOT NULL"), CELL_KEY, "left")
            .join(land_use_df.hint("merge"), CELL_KEY, "left")
            .join(
                broadcast_if_small(
                    snapshot(self.weather, "weather"), verdicts.MAX_LOOKUP_ROWS
                ),
                CITY_MONTH_KEY,
                "left",
            )
        )
        model = BiasModel.load(self.spark, f"{self.output_dir}/bias_model")
        save(
            model.correct_cells(cells_df, self.settings.pm25_range),
            f"{self.output_dir}/corrected_map",
            options=COMPRESSION_OPTIONS,
        )

    def judge(self) -> None:
        corrected_df = self.stored("corrected_map")
        months_df = self.stored("band_months").selectExpr(
            "city_id", "date(label) AS month"
        )
        gaps_df = verdicts.monthly_gaps(
            corrected_df, months_df, self.stored("station_months")
        )
        gaps_df = save(gaps_df, f"{self.output_dir}/monthly_gaps")
        monitored_cells_df = self.stations.select(CELL_KEY).distinct()
        save(
            verdicts.build_verdicts(
                gaps_df, corrected_df, monitored_cells_df, self.clipped_grids
            ),
            f"{self.output_dir}/audit",
        )


def audit_cities(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return each city's bias-corrected exposure, its gap to the official monitors, and the recommended next monitor site.

    Runs validation, alignment, bias model training, map correction and evaluation, writing all tables under `work_dir`.
    If it holds an incomplete run with the same input path and settings, the job resumes after the last completed stage.
    """
    work_dir = work_dir or new_scratch_path(spark, "audit")
    pipeline = _AuditPipeline(spark, data_dir, work_dir, settings)
    progress = Bookmark(spark, f"{work_dir}/progress")
    stages = [
        pipeline.validate,
        pipeline.align,
        pipeline.train,
        pipeline.correct,
        pipeline.judge,
    ]
    run_key = f"{qualify_path(spark, data_dir)} {settings}"
    n_completed = (
        progress.read("finished", 0) % len(stages)
        if progress.read("run", None) == run_key
        else 0
    )
    with temporary_snapshots(spark):
        for stage_idx, stage in list(enumerate(stages))[n_completed:]:
            progress.write(run=run_key, finished=stage_idx)
            log.info(
                "Audit stage %d of %d: %s", stage_idx + 1, len(stages), stage.__name__
            )
            stage()
    progress.write(run=run_key, finished=len(stages))
    return pipeline.stored("audit")
