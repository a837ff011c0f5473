import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr, lit

from hazegrid.operators import bias_model
from hazegrid.operators.bias_model import BiasModel
from hazegrid.plans import modelling, sql
from tests.comparison import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def rows(spark):
    rng, n_rows = np.random.default_rng(4), 400
    training_pdf = pd.DataFrame(
        {
            "row_id": range(n_rows),
            "fold": np.arange(n_rows) % 2,
            "satellite_pm25": rng.uniform(20, 150, n_rows),
            "humidity_pct": rng.uniform(30, 90, n_rows),
            "station_type": rng.choice(
                ["Traffic", " traffic", "Background", None], n_rows
            ),
            "land_class": rng.integers(1, 7, n_rows),
            "population_at_station": rng.gamma(2, 15, n_rows),
            "temperature_c": 20.0,
            "wind_ms": math.nan,
        }
    )
    is_traffic = training_pdf.station_type.isin(["Traffic", " traffic"])
    log_factor = (
        0.3 * is_traffic
        - 0.01 * (training_pdf.humidity_pct - 70)
        + rng.normal(0, 0.03, n_rows)
    )
    training_pdf["ground_pm25"] = training_pdf.satellite_pm25 * np.exp(log_factor)
    return spark.createDataFrame(training_pdf).checkpoint()


@pytest.fixture(scope="module")
def predictions(rows):
    return bias_model.cross_validate(rows)


def test_held_out_rmse_is_far_below_satellite_baseline(predictions):
    errors = bias_model.compute_fold_rmse(predictions).collect()
    assert sum(row.n_rows for row in errors) == 400
    assert all(row.model_rmse < 0.2 * row.satellite_rmse for row in errors)


def test_cross_validation_does_not_leak_held_out_labels(rows, predictions):
    def get_first_fold(df):
        return df.where("fold = 0").select("row_id", "predicted_pm25").toArrow()

    relabelled_df = rows.withColumn(
        "ground_pm25", expr("if(fold = 0, 999, ground_pm25)")
    )
    assert_same_rows(
        get_first_fold(bias_model.cross_validate(relabelled_df)),
        get_first_fold(predictions),
    )


def test_falls_back_to_satellite_value_without_training_data(rows):
    assert (
        bias_model.cross_validate(rows.where("fold = 0"))
        .where("predicted_pm25 = satellite_pm25")
        .count()
        == 200
    )


def test_invalid_or_unseen_covariates_give_valid_predictions(rows):
    edge_case_df = rows.withColumns(
        {
            "humidity_pct": expr(
                "array(NULL, double('nan'), double('-inf'), -9e5, 9e5)[row_id % 5]"
            ),
            "population_at_station": expr("if(row_id % 2 = 0, NULL, -5D)"),
            "station_type": lit("never seen"),
            "land_class": lit(None).cast("int"),
        }
    )
    assert (
        BiasModel.fit(rows)
        .predict(edge_case_df)
        .where("predicted_pm25 BETWEEN 0 AND 1000")
        .count()
        == 400
    )


def test_saved_model_beats_satellite_baseline_and_scores_every_cell(
    spark, medium_dir, awkward_dir, tmp_path
):
    held_out = modelling.cross_validated_bias_model(
        spark, medium_dir, str(tmp_path)
    ).toPandas()
    assert (
        len(held_out)
        == run_sql(sql.statement("training_features"), medium_dir).num_rows
    )
    model_rmse, satellite_rmse = (
        (held_out[name] - held_out.ground_pm25).pow(2).mean() ** 0.5
        for name in ("predicted_pm25", "satellite_pm25")
    )
    assert model_rmse < 0.5 * satellite_rmse
    assert spark.read.parquet(f"{tmp_path}/fold_errors").count() == 5

    surface = modelling.learned_exposure_surface(
        spark, awkward_dir, f"{tmp_path}/bias_model"
    ).toPandas()
    assert len(surface) == len(
        run_sql(sql.statement("align_satellite"), awkward_dir).drop_null()
    )
    assert surface.corrected_pm25.between(0, 1000).all()

    # At a residential station, the surface value must match the model's prediction for that station.
    sites = run_sql(sql.statement("stations_on_grids"), awkward_dir).to_pandas()[
        ["row_id", "row_idx", "col_idx"]
    ]
    features_df = spark.createDataFrame(
        run_sql(sql.statement("training_features"), awkward_dir)
    )
    scored_df = BiasModel.load(spark, f"{tmp_path}/bias_model").predict(
        features_df.where("station_type = 'Residential'")
    )
    site_predictions = (
        scored_df.toPandas()
        .merge(sites)
        .merge(surface, on=["city_id", "month", "row_idx", "col_idx"])
    )
    assert len(site_predictions) > 10
    np.testing.assert_allclose(
        site_predictions.corrected_pm25, site_predictions.predicted_pm25, rtol=1e-6
    )


def test_learns_rarest_of_forty_station_types(rows):
    training_df = rows.withColumns(
        {
            "station_type": expr("if(row_id < 4, 'kiln', 'type ' || row_id % 39)"),
            "ground_pm25": expr("satellite_pm25 * if(row_id < 4, 2, 1)"),
        }
    )
    error_df = (
        BiasModel.fit(training_df)
        .predict(training_df)
        .selectExpr("max(abs(predicted_pm25 / ground_pm25 - 1))")
    )
    assert error_df.first()[0] < 0.03
