"""Compare satellite estimates with ground means and fit linear corrections.

All statistics are computed from mergeable moments, so a city's pairs are never collected in one place.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from hazegrid.functions.formulas import clamp
from hazegrid.settings import DEFAULTS, Range

_MIN_PAIRS = 3
_STATION_GROUPS = 128  # Hash buckets per city
_MIN_SPREAD = 1e-6  # µg/m³; values with a smaller range are treated as constant


def pairs(station_months: DataFrame) -> DataFrame:
    """Return the station-months that have both a reliable ground mean and a satellite value."""
    return station_months.filter("reliable AND satellite_pm25 IS NOT NULL")


def _has_enough_variation(column: str) -> str:
    return (
        f"count(*) >= {_MIN_PAIRS} AND max({column}) - min({column}) >= {_MIN_SPREAD}"
    )


def compute_agreement_metrics(city_pairs: DataFrame) -> DataFrame:
    """Compute the bias, MAE, RMSE and correlation of satellite against ground values for each city."""
    pearson = "try_divide(covar_pop(satellite_pm25, ground_pm25), stddev_pop(satellite_pm25) * stddev_pop(ground_pm25))"
    return (
        city_pairs.withColumn("error", expr("satellite_pm25 - ground_pm25"))
        .groupBy("city_id")
        .agg(
            expr("count(*) AS n_pairs"),
            expr("count(DISTINCT row_id) AS n_stations"),
            expr("avg(error) AS bias"),
            expr("avg(abs(error)) AS mae"),
            expr("sqrt(avg(error * error)) AS rmse"),
            expr(
                f"if({_has_enough_variation('satellite_pm25')} AND {_has_enough_variation('ground_pm25')}, {pearson}, NULL) AS correlation"
            ),
        )
    )


def fit_linear_models(city_pairs: DataFrame) -> DataFrame:
    """Fit a least-squares regression of ground on satellite values for each city.

    The fit is null if there are too few pairs or the satellite values are constant.
    """
    moments = city_pairs.groupBy("city_id").agg(
        expr("count(*) AS n_pairs"),
        expr("avg(satellite_pm25) AS mean_x"),
        expr("avg(ground_pm25) AS mean_y"),
        expr(
            f"if({_has_enough_variation('satellite_pm25')}, var_pop(satellite_pm25), NULL) AS var_x"
        ),
        expr("var_pop(ground_pm25) AS var_y"),
        expr("covar_pop(satellite_pm25, ground_pm25) AS covariance"),
    )
    return moments.selectExpr(
        "city_id",
        "n_pairs",
        "covariance / var_x AS slope",
        "mean_y - slope * mean_x AS intercept",
        "sqrt(abs(var_y - slope * covariance)) AS rmse",
    )


def apply_linear_correction(
    pm25_col: str, valid_range: Range = DEFAULTS.pm25_range
) -> Column:
    """Apply the row's `slope` and `intercept` to `pm25_col` and clamp the result to `valid_range`."""
    return clamp(expr(f"intercept + slope * {pm25_col}"), *valid_range)


def _moments_expr(over: str = "") -> str:
    """Build SQL for the count, means and centred sums of products of `x` and `y`, and the range of `x`.

    Aggregates by group, or over a window if an `over` clause is given.
    """
    return f"""struct(count(*) {over} AS n, avg(x) {over} AS x, avg(y) {over} AS y,
                      var_pop(x) {over} * count(*) {over} AS xx, covar_pop(x, y) {over} * count(*) {over} AS xy,
                      min(x) {over} AS low, max(x) {over} AS high)"""


def _merge_moments_expr(moments_array: str) -> str:
    """Build SQL to merge an array of partial moments (Chan, Golub and LeVeque, 1979). Evaluates to null if empty."""
    weight = "b.n / (a.n + b.n)"
    merge_expr = f"""struct(a.n + b.n AS n, a.x + (b.x - a.x) * {weight} AS x, a.y + (b.y - a.y) * {weight} AS y,
                      a.xx + b.xx + (b.x - a.x) * (b.x - a.x) * a.n * {weight} AS xx,
                      a.xy + b.xy + (b.x - a.x) * (b.y - a.y) * a.n * {weight} AS xy,
                      least(a.low, b.low) AS low, greatest(a.high, b.high) AS high)"""
    initial_value = "CAST(NULL AS STRUCT<n BIGINT, x DOUBLE, y DOUBLE, xx DOUBLE, xy DOUBLE, low DOUBLE, high DOUBLE>)"
    return f"aggregate(filter({moments_array}, part -> part.n > 0), {initial_value}, (a, b) -> if(a IS NULL, b, {merge_expr}))"


def leave_one_station_out(city_pairs: DataFrame) -> DataFrame:
    """Predict each pair's ground value from a regression fitted on the city's other stations.

    Subtracting a station's sums from the city totals would cause catastrophic cancellation when the variance is small.
    Instead, stations are hashed into buckets and the training moments are merged from three sets that exclude the
    held-out station: the other buckets, and the preceding and following stations in its own bucket.
    """
    bucket_expr = f"pmod(hash(row_id), {_STATION_GROUPS}) AS lot"
    bucketed_pairs = city_pairs.selectExpr(
        "row_id",
        "month",
        "city_id",
        "satellite_pm25 AS x",
        "ground_pm25 AS y",
        bucket_expr,
    )
    other_bucket_moments = (
        bucketed_pairs.groupBy("city_id", "lot")
        .agg(expr(f"{_moments_expr()} AS moments"))
        .groupBy("city_id")
        .agg(expr("sort_array(collect_list(struct(lot, moments))) AS lots"))
        .selectExpr("*", "explode(lots.lot) AS lot")
        .selectExpr(
            "city_id",
            "lot",
            f"{_merge_moments_expr('filter(lots, other -> other.lot != lot).moments')} AS elsewhere",
        )
    )
    window_template = "OVER (PARTITION BY city_id, lot ORDER BY row_id {} RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    same_bucket_exprs = (
        f"{_moments_expr(window_template.format('ASC'))} AS before",
        f"{_moments_expr(window_template.format('DESC'))} AS after",
    )
    with_training_moments = (
        bucketed_pairs.selectExpr("*", *same_bucket_exprs)
        .join(other_bucket_moments, ["city_id", "lot"])
        .selectExpr(
            "*", f"{_merge_moments_expr('array(elsewhere, before, after)')} AS train"
        )
    )
    can_fit = f"train.n >= {_MIN_PAIRS} AND train.high - train.low >= {_MIN_SPREAD}"
    return with_training_moments.selectExpr(
        "row_id",
        "month",
        "city_id",
        "x AS satellite_pm25",
        "y AS ground_pm25",
        "coalesce(train.n, 0) AS n_train",
        f"if({can_fit}, train.y + try_divide(train.xy, train.xx) * (x - train.x), NULL) AS predicted_pm25",
    )
