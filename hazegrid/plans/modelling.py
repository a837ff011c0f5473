"""Satellite bias correction using ground data: training tables, model fitting, validation and corrected maps.

If no output directory is given, jobs write to a new directory under `spark.checkpoint.dir`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, expr, map_from_entries, struct

from hazegrid.functions.formulas import weighted_mean
from hazegrid.operators import bias_model, calibration, proximity, sampling, surfaces
from hazegrid.operators.bias_model import WEATHER_COLUMNS, BiasModel
from hazegrid.operators.exposure import CITY_MONTH_KEY
from hazegrid.operators.patches import Patches
from hazegrid.operators.sampling import LAYER_CELL_KEY
from hazegrid.plans.study import Study
from hazegrid.session import once, run_concurrently
from hazegrid.settings import DEFAULTS, Settings
from hazegrid.storage import checkpoint, new_scratch_path, save


class CovariateStudy(Study):
    """A `Study` of the national tables, extended with land use, weather and cross-validation folds."""

    @once
    def folds(self) -> DataFrame:
        site_clusters = proximity.cluster_sites(
            self.inputs.parsed_stations, box=self.settings.valid_box
        )
        return checkpoint(proximity.assign_folds(self.inputs.stations, site_clusters))

    @once
    def weather(self) -> DataFrame:
        return bias_model.aggregate_monthly_weather(self.inputs.table("weather_days"))

    @once
    def land_use_patches(self) -> Patches:
        tiles, raster = self.together("clipped_tiles", "inputs.land_use")
        return tiles.patches(raster, "land_class", "nearest")

    @once
    def land_use_at_stations(self) -> DataFrame:
        patches, stations = self.together("land_use_patches", "stations")
        cells = self.clipped_tiles.read(patches).cells_at(stations)
        return checkpoint(
            cells.select(*sampling.CELL_KEY, col("land_class").cast("int"))
        )

    @once
    def training_rows(self) -> DataFrame:
        station_months, land_use, folds = self.together(
            "station_months_with_population", "land_use_at_stations", "folds"
        )
        return (
            sampling.sample(
                calibration.pairs(station_months), land_use, "land_class", "land_class"
            )
            .join(self.weather, CITY_MONTH_KEY, "left")
            .join(folds.select("row_id", "fold"), "row_id")
            .select(
                "row_id",
                "month",
                "station_id",
                "city_id",
                "station_type",
                "population_at_station",
                "satellite_pm25",
                *WEATHER_COLUMNS,
                "land_class",
                "ground_pm25",
                "fold",
            )
        )


def station_folds(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write spatial cross-validation folds, grouped so that no site is in both the training and test sets."""
    folds = CovariateStudy.from_tables(spark, data_dir, settings).folds
    return save(
        folds, f"{output_dir or new_scratch_path(spark, 'output')}/station_folds"
    )


def training_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the bias correction training table: satellite, weather, land use and site features, and the ground mean."""
    training_rows = CovariateStudy.from_tables(spark, data_dir, settings).training_rows
    return save(
        training_rows,
        f"{output_dir or new_scratch_path(spark, 'output')}/training_table",
    )


def satellite_ground_agreement(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute per-city agreement metrics between raw satellite estimates and reliable ground means."""
    return calibration.compute_agreement_metrics(
        Study.from_tables(spark, data_dir, settings).pairs
    )


def linear_bias_correction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Fit and save a per-city linear regression of ground measurements on satellite estimates."""
    linear_models = calibration.fit_linear_models(
        Study.from_tables(spark, data_dir, settings).pairs
    )
    return save(
        linear_models, f"{output_dir or new_scratch_path(spark, 'output')}/city_lines"
    )


def leave_one_station_out(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Evaluate each city's linear correction with leave-one-station-out cross-validation."""
    return calibration.leave_one_station_out(
        Study.from_tables(spark, data_dir, settings).pairs
    )


def corrected_network_gap(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Apply each city's linear correction, and write the corrected satellite cells, exposure and network gap."""
    study = Study.from_tables(spark, data_dir, settings)
    output_dir = output_dir or new_scratch_path(spark, "output")
    tiles, pairs = study.together("exposure_tiles", "pairs")
    cells = tiles.annotate(calibration.fit_linear_models(pairs)).cells(inside_only=True)
    corrected_cells = cells.filter("pm25 IS NOT NULL AND slope IS NOT NULL").select(
        *LAYER_CELL_KEY,
        calibration.apply_linear_correction("pm25", settings.pm25_range).alias("pm25"),
        "people",
    )
    saved_cells, gaps = run_concurrently(
        spark,
        lambda: save(corrected_cells, f"{output_dir}/corrected_cells"),
        lambda: study.gaps,
    )

    corrected_exposure = saved_cells.groupBy(*CITY_MONTH_KEY).agg(
        weighted_mean("pm25", "people").alias("corrected_pm25")
    )
    corrected_gaps = gaps.join(corrected_exposure, CITY_MONTH_KEY, "left").selectExpr(
        *CITY_MONTH_KEY,
        "exposure_pm25",
        "network_pm25",
        "corrected_pm25",
        "corrected_pm25 - network_pm25 AS corrected_gap",
    )
    return save(corrected_gaps, f"{output_dir}/corrected_network_gap")


def kriged_residual_surface(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Correct the satellite map locally by kriging station residuals onto every city cell."""
    study = Study.from_tables(spark, data_dir, settings)
    return surfaces.krige_residuals(
        *study.together("city_tiles", "satellite_patches", "months", "pairs")
    )


def cross_validated_bias_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train a single bias model across all cities and return its out-of-fold predictions.

    Also writes `fold_errors` (per-fold RMSE of the model and the raw satellite) and `bias_model` (trained on all rows).
    """
    output_dir = output_dir or new_scratch_path(spark, "output")
    training_rows = checkpoint(
        CovariateStudy.from_tables(spark, data_dir, settings).training_rows
    )
    predictions, _ = run_concurrently(
        spark,
        lambda: bias_model.cross_validate(training_rows, settings.pm25_range),
        lambda: BiasModel.fit(training_rows).save(spark, f"{output_dir}/bias_model"),
    )
    save(bias_model.compute_fold_rmse(predictions), f"{output_dir}/fold_errors")
    return predictions.select(
        "row_id", "month", "fold", "satellite_pm25", "ground_pm25", "predicted_pm25"
    )


def learned_exposure_surface(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build a corrected PM2.5 map by applying the saved bias model to every city cell and month with a satellite value.

    If `model_dir` is omitted, a model is trained and saved first. `people` is included for weighting exposure.
    """
    study = CovariateStudy.from_tables(spark, data_dir, settings)

    def load_or_train_model() -> BiasModel:
        path = model_dir or f"{new_scratch_path(spark, 'output')}/bias_model"
        if model_dir is None:
            BiasModel.fit(checkpoint(study.training_rows)).save(spark, path)
        return BiasModel.load(spark, path)

    model, tiles = run_concurrently(
        spark, load_or_train_model, lambda: study.exposure_tiles
    )
    weather_by_month = map_from_entries(
        collect_list(struct("month", struct(*WEATHER_COLUMNS)))
    )
    cells = (
        tiles.annotate(
            study.weather.groupBy("city_id").agg(weather_by_month.alias("weather"))
        )
        .read(study.land_use_patches, "left")
        .cells(inside_only=True)
        .withColumns({name: expr(f"weather[month].{name}") for name in WEATHER_COLUMNS})
    )
    return model.correct_cells(cells, settings.pm25_range)
