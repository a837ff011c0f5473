"""Monte Carlo test for siting bias: compare each city's monitors with random, population-weighted networks."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    pandas_udf,
    sort_array,
    struct,
)

from hazegrid.functions.formulas import weighted_mean
from hazegrid.operators.ordering import with_running_total
from hazegrid.operators.salting import with_group_aggregates
from hazegrid.operators.siting import Network
from hazegrid.session import register_pickle_by_value

_SHARE_BINS, _LEVEL_BINS = 8192, 1024
_PM25_TOLERANCE = (
    1e-6  # µg/m³; keeps floating-point error from breaking ties between networks
)
_DRAWS_PER_BATCH = 1 << 22


def _build_histograms(residents: DataFrame) -> DataFrame:
    """Build a bounded-size histogram per city, with sorted PM2.5 `levels` and their population `shares`.

    Each bin spans a narrow range of both cumulative population and level, and stores its weighted mean. A level with a
    large population share gets its own bin.
    """
    levels = residents.groupBy("city_id", "level_pm25").agg(
        F.sum("people").alias("people")
    )
    city_aggs = map(
        expr,
        [
            "sum(people) AS everyone",
            "min(level_pm25) AS low",
            "max(level_pm25) AS high",
        ],
    )
    shares = with_group_aggregates(
        levels, ["city_id"], "level_pm25", *city_aggs
    ).selectExpr("*", "people / everyone AS share")
    bins = with_running_total(
        shares, ["city_id", "level_pm25"], col("share"), "so_far"
    ).groupBy(
        "city_id",
        expr(
            f"floor((so_far - share) * {_SHARE_BINS} + 0.3)"
        ),  # the offset keeps round-number shares off bin edges
        expr(f"floor(so_far * {_SHARE_BINS} + 0.3)"),
        expr(f"floor(try_divide(level_pm25 - low, high - low) * {_LEVEL_BINS} + 0.3)"),
    )
    return (
        bins.agg(
            weighted_mean("level_pm25", "share").alias("level"),
            F.sum("share").alias("share"),
        )
        .groupBy("city_id")
        .agg(sort_array(collect_list(struct("level", "share"))).alias("bins"))
        .selectExpr("city_id", "bins.level AS levels", "bins.share AS shares")
    )


def _simulate_p_value(city, trials: int) -> float:
    """Estimate one city's p-value by sampling individual sites, or multinomial counts if sites outnumber bins."""
    rng = np.random.default_rng(city.seed)
    shares = city.shares / city.shares.sum()
    deviations = city.levels - city.network_pm25
    n_at_or_below = 0
    batch_size = max(1, _DRAWS_PER_BATCH // min(city.n_stations, len(shares)))
    for batch_start in range(0, trials, batch_size):
        batch_trials = min(batch_size, trials - batch_start)
        if city.n_stations > len(shares):
            sums = rng.multinomial(city.n_stations, shares, batch_trials) @ deviations
        else:
            sums = rng.choice(
                deviations, (batch_trials, city.n_stations), p=shares
            ).sum(axis=1)
        n_at_or_below += np.count_nonzero(sums <= _PM25_TOLERANCE * city.n_stations)
    return n_at_or_below / trials


def estimate_p_values(network: Network, trials: int = 20_000) -> DataFrame:
    """Estimate a one-sided p-value for each city with monitors.

    The p-value is the fraction of `trials` random networks of the same size whose mean level is at most the observed
    mean. Sites are sampled with replacement, weighted by population. The standard error is sqrt(p (1 - p) / trials).
    Sampling is seeded by `city_id`, so results are reproducible.
    """
    register_pickle_by_value()

    @pandas_udf("double")
    def simulate(cities: pd.DataFrame) -> pd.Series:
        return pd.Series(
            [_simulate_p_value(city, trials) for city in cities.itertuples()],
            dtype=float,
        )

    cities = network.cities.where("n_sites > 0").selectExpr(
        "city_id",
        "n_sites AS n_stations",
        "level_sum / n_sites AS network_pm25",
        "target_pm25",
    )
    seed = expr("shiftrightunsigned(xxhash64(city_id), 1) AS seed")
    p_value = simulate(struct("n_stations", "network_pm25", "levels", "shares", seed))
    return cities.join(_build_histograms(network.residents), "city_id").select(
        *cities.columns, p_value.alias("p_value")
    )
