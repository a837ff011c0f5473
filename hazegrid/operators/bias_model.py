"""A satellite bias correction model shared by all cities, trained on weather, land use, population and site type.

Satellite bias is multiplicative rather than additive: humidity inflates the observed haze, and kerbside sites exceed
the background level proportionally. The model is therefore a ridge regression on the log ratio of ground to satellite
values. An untrained model applies a correction factor of 1.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial, reduce
from typing import Self

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrays_zip, avg, col, expm1, expr, inline, lit

from hazegrid.functions.calendar import month_start
from hazegrid.functions.formulas import clamp
from hazegrid.operators.sampling import LAYER_CELL_KEY
from hazegrid.session import run_concurrently
from hazegrid.settings import DEFAULTS, Range
from hazegrid.storage import checkpoint, save

WEATHER_COLUMNS = ["temperature_c", "humidity_pct", "wind_ms"]

_LAND_CLASSES = range(
    1, 7
)  # dense housing, sparse housing, industry, fields, trees, water
_SITE_TERM_PREFIX = "site:"
# Each site type gets its own term. Types are free text, so feature hashing is used to bound the model size.
_SITE_CODE_SQL = "int(pmod(xxhash64(coalesce(lower(trim(station_type)), '')), 65536))"
_PENALTY = 1e-3

# Each covariate is centered on a typical value, which is also used to impute missing values.
_COVARIATES = {
    "temperature_c": "temperature_c - 24D",
    "humidity_pct": "humidity_pct - 60D",
    "wind_ms": "wind_ms - 2.5D",
    "log_population": "log1p(population_at_station) - 3.5D",
}
_TERMS = {
    "intercept": "1D",
    "log_satellite": "log1p(satellite_pm25)",
    **{
        name: f"if(abs({expression}) < 1e6, {expression}, 0D)"
        for name, expression in _COVARIATES.items()
    },
    **{f"land:{code}": f"double(land_class <=> {code})" for code in _LAND_CLASSES},
}


def aggregate_monthly_weather(daily_weather: DataFrame) -> DataFrame:
    """Return monthly weather means per city. Duplicate daily rows count once, and nulls are ignored per column."""
    deduplicated = daily_weather.select("city_id", "day", *WEATHER_COLUMNS).distinct()
    return deduplicated.groupBy("city_id", month_start("day").alias("month")).agg(
        *(avg(name).alias(name) for name in WEATHER_COLUMNS)
    )


def _lookup_by_site_type(values_by_code: Mapping[int, float]) -> Column:
    """Look up the value for each row's site code, defaulting to 0."""
    entries = ", ".join(
        f"{code}, {float(value)!r}D" for code, value in values_by_code.items()
    )
    return expr(
        f"coalesce(CAST(map({entries}) AS MAP<INT, DOUBLE>)[{_SITE_CODE_SQL}], 0D)"
    )


@dataclass(frozen=True)
class BiasModel:
    """Fitted coefficients by term. Prediction is a single column expression, cheap enough to run on every grid cell."""

    coefficients: Mapping[str, float]

    @classmethod
    def fit(cls, training_df: DataFrame) -> Self:
        """Fit the model on rows of the training table."""
        site_codes = sorted(
            code
            for (code,) in training_df.selectExpr(_SITE_CODE_SQL).distinct().collect()
        )
        if not site_codes:
            return cls({"intercept": 0.0})
        feature_names = [
            *list(_TERMS)[1:],
            *(f"{_SITE_TERM_PREFIX}{code}" for code in site_codes),
        ]
        site_metadata = {
            "ml_attr": {"type": "nominal", "num_vals": len(site_codes) + 1}
        }  # OneHotEncoder drops the last category
        examples = training_df.select(
            array_to_vector(array(*map(expr, list(_TERMS.values())[1:]))).alias(
                "covariates"
            ),
            _lookup_by_site_type(
                {code: index for index, code in enumerate(site_codes)}
            ).alias("site", metadata=site_metadata),
            expr("log1p(ground_pm25) - log1p(satellite_pm25) AS label"),
        )
        examples = (
            OneHotEncoder(inputCol="site", outputCol="sites")
            .fit(examples)
            .transform(examples)
        )
        with_size_hint = examples.withMetadata(
            "covariates", {"ml_attr": {"num_attrs": len(_TERMS) - 1}}
        )
        examples = VectorAssembler(
            inputCols=["covariates", "sites"], outputCol="features"
        ).transform(with_size_hint)
        model = LinearRegression(regParam=_PENALTY).fit(examples)
        return cls(
            {
                "intercept": model.intercept,
                **dict(zip(feature_names, model.coefficients.toArray().tolist())),
            }
        )

    def predict(
        self, df: DataFrame, valid_range: Range = DEFAULTS.pm25_range
    ) -> DataFrame:
        """Add `predicted_pm25`, which is never null or outside `valid_range`, regardless of the covariates."""
        terms = self.coefficients.items()
        site_coefficients = {
            int(name.removeprefix(_SITE_TERM_PREFIX)): value
            for name, value in terms
            if name not in _TERMS
        }
        log_factor = _lookup_by_site_type(site_coefficients) + sum(
            expr(_TERMS[name]) * value for name, value in terms if name in _TERMS
        )
        satellite = col("satellite_pm25")
        predictions = df.withColumn(
            "predicted_pm25", satellite + (satellite + 1) * expm1(log_factor)
        )
        return predictions.withColumn(
            "predicted_pm25", clamp(col("predicted_pm25"), *valid_range)
        )

    def correct_cells(
        self, cells: DataFrame, valid_range: Range = DEFAULTS.pm25_range
    ) -> DataFrame:
        """Compute `corrected_pm25` for aligned cells with a non-null `pm25`, using `people`, land class and weather.

        Cells have no site type, so they are treated as residential: the map represents exposure where people live
        rather than at the kerbside.
        """
        features = cells.filter("pm25 IS NOT NULL").selectExpr(
            *LAYER_CELL_KEY,
            "people",
            "people AS population_at_station",
            "pm25 AS satellite_pm25",
            "land_class",
            "'residential' AS station_type",
            *WEATHER_COLUMNS,
        )
        corrected = self.predict(features, valid_range)
        return corrected.selectExpr(
            *LAYER_CELL_KEY,
            "people",
            "satellite_pm25",
            "predicted_pm25 AS corrected_pm25",
        )

    def save(self, spark: SparkSession, path: str) -> None:
        terms = arrays_zip(
            lit(list(self.coefficients)), lit(list(self.coefficients.values()))
        )
        save(
            spark.range(1, numPartitions=1).select(
                inline(terms).alias("term", "coefficient")
            ),
            path,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        return cls(
            {row.term: row.coefficient for row in spark.read.parquet(path).collect()}
        )


def cross_validate(
    df: DataFrame, valid_range: Range = DEFAULTS.pm25_range
) -> DataFrame:
    """Add an out-of-fold `predicted_pm25` to each row, using a model trained on the other folds."""

    def predict_fold(fold: int) -> DataFrame:
        return BiasModel.fit(df.filter(col("fold") != fold)).predict(
            df.filter(col("fold") == fold), valid_range
        )

    folds = [row.fold for row in df.select("fold").distinct().collect()] or [0]
    fold_predictions = run_concurrently(
        df.sparkSession, *(partial(predict_fold, fold) for fold in folds)
    )
    return checkpoint(reduce(DataFrame.union, fold_predictions))


def compute_fold_rmse(predictions: DataFrame) -> DataFrame:
    """Return the per-fold RMSE of the model and of the raw satellite baseline."""
    return predictions.groupBy("fold").agg(
        expr("count(*) AS n_rows"),
        expr("sqrt(avg(pow(predicted_pm25 - ground_pm25, 2))) AS model_rmse"),
        expr("sqrt(avg(pow(satellite_pm25 - ground_pm25, 2))) AS satellite_rmse"),
    )
