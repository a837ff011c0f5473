"""Compute population-weighted PM2.5 exposure and compare it with the monitoring network's mean.

`cells` are aligned cells with `city_id`, `month`, `pm25` and `people`. They are always aggregated before a shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    expr,
    floor,
    isnotnull,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    try_divide,
    when,
)

from hazegrid.functions.formulas import sum_or_zero, weighted_mean
from hazegrid.operators import salting
from hazegrid.operators.ordering import with_running_total
from hazegrid.operators.tiles import Tiles
from hazegrid.storage import checkpoint

CITY_MONTH_KEY = ["city_id", "month"]

_QUANTILE_BIN_WIDTH = 0.0625  # µg/m³; quantiles are estimated at the bin midpoint
_PM25_BAND_WIDTH = 0.25  # µg/m³
_MIN_PM25_EXCESS = 0.001  # µg/m³; tolerance so that rounding error doesn't rank equal cells differently


def compute_exposure(cells: DataFrame, by: Sequence[str] = CITY_MONTH_KEY) -> DataFrame:
    """Compute population-weighted and area-mean PM2.5. Null cells are excluded rather than treated as 0."""
    return cells.groupBy(*by).agg(
        count("*").alias("n_cells"),
        sum_or_zero("people").alias("population"),
        sum_or_zero(when(isnotnull("pm25"), col("people"))).alias("covered_population"),
        weighted_mean("pm25", "people").alias("exposure_pm25"),
        avg("pm25").alias("area_pm25"),
        F.max("pm25").alias("max_pm25"),
    )


def network_gap(
    exposures: DataFrame, station_months: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Compare each city's exposure with the mean of its reliable stations. A positive gap means they understate it.

    If the stations have a `satellite_pm25` column, `siting_gap` compares exposure with the satellite mean at the
    station locations. This cancels the satellite bias and isolates the effect of station siting.
    """
    has_satellite_pm25 = "satellite_pm25" in station_months.columns
    network_means = (
        station_months.filter("reliable")
        .groupBy(*CITY_MONTH_KEY)
        .agg(
            count("*").alias("n_stations"),
            avg("ground_pm25").alias("network_pm25"),
            *(
                [avg("satellite_pm25").alias("sites_pm25")]
                if has_satellite_pm25
                else []
            ),
        )
    )
    return exposures.join(network_means, CITY_MONTH_KEY, "left").selectExpr(
        *CITY_MONTH_KEY,
        "exposure_pm25",
        "coalesce(n_stations, 0) AS n_stations",
        "network_pm25",
        "exposure_pm25 - network_pm25 AS gap",
        "try_divide(100 * (exposure_pm25 - network_pm25), exposure_pm25) AS gap_pct",
        *(["exposure_pm25 - sites_pm25 AS siting_gap"] if has_satellite_pm25 else []),
        *passthrough_cols,
    )


def rank_cities(gaps: DataFrame) -> DataFrame:
    """Rank cities by descending mean siting gap, so the most understated comes first."""
    city_means = (
        gaps.filter("siting_gap IS NOT NULL")
        .groupBy("city_id")
        .agg(
            count("*").alias("n_months"),
            avg("exposure_pm25").alias("mean_exposure"),
            avg("gap").alias("mean_gap"),
            avg("siting_gap").alias("mean_siting_gap"),
        )
    )
    return with_running_total(
        city_means,
        [F.round("mean_siting_gap", 6).desc(), "city_id"],
        lit(1),
        "city_rank",
    )


def _reduction_pct(first: Column, last: Column) -> Column:
    return try_divide(100 * (first - last), first)


def compare_reported_and_exposure_change(
    gaps: DataFrame, station_months: DataFrame
) -> DataFrame:
    """Compare the percentage reductions in network mean and exposure between each city's first and last month.

    `steady_reduction_pct` uses only stations that are reliable in both months, so it is unaffected by stations opening
    or closing.
    """

    def first_to_last_reduction(column: str) -> Column:
        return _reduction_pct(min_by(column, "month"), max_by(column, "month"))

    city_reductions = (
        gaps.filter("network_pm25 > 0 AND exposure_pm25 > 0")
        .groupBy("city_id")
        .agg(
            F.min("month").alias("first_month"),
            F.max("month").alias("last_month"),
            first_to_last_reduction("network_pm25").alias("reported_reduction_pct"),
            first_to_last_reduction("exposure_pm25").alias("exposure_reduction_pct"),
        )
    )
    station_series = (
        station_months.filter("reliable")
        .groupBy("city_id", "row_id")
        .agg(
            expr(
                "map_from_entries(collect_list(struct(month, ground_pm25))) AS ground"
            )  # One entry per month
        )
    )
    with_salt_mask = (
        station_series.groupBy("city_id")
        .agg(salting.collect_salt_mask("row_id"))
        .join(city_reductions, "city_id")
    )
    with_reductions = salting.join_salted_groups(
        station_series, salting.explode_salts(with_salt_mask), ["city_id"], "row_id"
    )
    first_pm25 = expr("ground[first_month]")
    last_pm25 = expr("ground[last_month]")
    in_both_months = first_pm25.isNotNull() & last_pm25.isNotNull()
    return (
        with_reductions.filter("first_month < last_month")
        .groupBy("city_id")
        .agg(
            *(F.first(name).alias(name) for name in city_reductions.columns[1:]),
            count_if(in_both_months).alias("n_steady"),
            _reduction_pct(
                avg(when(in_both_months, first_pm25)),
                avg(when(in_both_months, last_pm25)),
            ).alias("steady_reduction_pct"),
        )
    )


def compute_removal_impact(station_months: DataFrame) -> DataFrame:
    """Compute the city's network mean with and without each station, over months with multiple reliable stations."""
    with_network_totals = salting.with_group_aggregates(
        checkpoint(station_months.filter("reliable AND city_id IS NOT NULL")),
        CITY_MONTH_KEY,
        "row_id",
        count("*").alias("n_stations"),
        F.sum("ground_pm25").alias("total"),
    )
    station_impacts = (
        with_network_totals.filter("n_stations > 1")
        .groupBy("row_id", "station_id", "city_id")
        .agg(
            expr("count(*) AS n_months"),
            expr("avg(total / n_stations) AS network_pm25"),
            expr("avg((total - ground_pm25) / (n_stations - 1)) AS without_pm25"),
        )
    )
    return station_impacts.withColumn(
        "apparent_reduction_pct",
        _reduction_pct(col("network_pm25"), col("without_pm25")),
    )


def compute_weighted_quantiles(
    cells: DataFrame, percentiles: Sequence[int] = (10, 50, 90)
) -> DataFrame:
    """Estimate population-weighted PM2.5 percentiles for each city and month from a histogram.

    The window runs over histogram bins, so its size depends on the PM2.5 range rather than the size of the city.
    """
    histogram = (
        cells.filter("pm25 IS NOT NULL AND people > 0")
        .groupBy(*CITY_MONTH_KEY, floor(col("pm25") / _QUANTILE_BIN_WIDTH).alias("bin"))
        .agg(F.sum("people").alias("people"))
    )
    layer_window = Window.partitionBy(*CITY_MONTH_KEY)
    cdf = histogram.withColumn(
        "share",
        F.sum("people").over(layer_window.orderBy("bin"))
        / F.sum("people").over(layer_window),
    )
    bin_midpoint = (col("bin") + 0.5) * _QUANTILE_BIN_WIDTH
    return cdf.groupBy(*CITY_MONTH_KEY).agg(
        F.sum("people").alias("covered_population"),
        *(
            F.min(when(col("share") >= percentile / 100, bin_midpoint)).alias(
                f"p{percentile}"
            )
            for percentile in percentiles
        ),
    )


def add_population_above_station_pm25(samples: DataFrame, tiles: Tiles) -> DataFrame:
    """Add the number and share of city residents exposed to more than each station's `satellite_pm25`.

    To avoid joining stations to cells, the two are unioned and sorted by PM2.5, and a cumulative population sum is
    evaluated at each station. PM2.5 is binned into bands, and cells in a band with no station are aggregated to one row
    before the shuffle. The sum is computed within balanced range partitions and then offset by the preceding
    partitions' totals, so no single task processes a whole city or a heavily skewed band.
    """
    band_key = [*CITY_MONTH_KEY, "band"]
    stations = checkpoint(
        samples.filter("satellite_pm25 IS NOT NULL")
        .withColumn("level", col("satellite_pm25") + _MIN_PM25_EXCESS)
        .withColumn("band", floor(col("level") / _PM25_BAND_WIDTH))
    )
    station_bands = (  # Map size is bounded by the number of months and the PM2.5 range
        stations.groupBy(*CITY_MONTH_KEY)
        .agg(collect_set("band").alias("bands"))
        .groupBy("city_id")
        .agg(
            expr(
                "map_from_entries(collect_list(struct(month, bands))) AS station_bands"
            )
        )
    )
    population_cells = (
        tiles.annotate(station_bands)
        .cells(inside_only=True)
        .filter("pm25 IS NOT NULL AND people IS NOT NULL")
        .withColumn("band", floor(col("pm25") / _PM25_BAND_WIDTH))
        .withColumn(
            "level", expr("if(array_contains(station_bands[month], band), pm25, NULL)")
        )
        .selectExpr(*band_key, "level", "people", "0L AS salt")
    )
    population_by_level = checkpoint(
        population_cells.union(
            stations.selectExpr(*band_key, "level", "0D", salting.salt_bit("row_id"))
        )
        .groupBy(*band_key, "level")
        .agg(F.sum("people").alias("people"), bit_or("salt").alias("salts"))
    )
    sort_order = [desc("band"), desc("level")]
    partition_key = [*CITY_MONTH_KEY, "part"]
    partitioned_levels = checkpoint(
        population_by_level.repartitionByRange(*CITY_MONTH_KEY, *sort_order).withColumn(
            "part", spark_partition_id()
        )
    )

    partition_window = Window.partitionBy(*partition_key).orderBy(*sort_order)
    station_levels = partitioned_levels.withColumn(
        "higher_in_range", _sum_preceding_rows("people", partition_window)
    ).filter("salts != 0")
    offset_window = Window.partitionBy(*CITY_MONTH_KEY).orderBy("part")
    total_window = offset_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    partition_offsets = (
        partitioned_levels.groupBy(*partition_key)
        .agg(F.sum("people").alias("in_range"))
        .select(
            *partition_key,
            _sum_preceding_rows("in_range", offset_window).alias("in_higher_ranges"),
            F.sum("in_range").over(total_window).alias("everyone"),
        )
    )
    population_above = station_levels.join(partition_offsets, partition_key).selectExpr(
        *band_key,
        "level",
        "salts",
        "higher_in_range + in_higher_ranges AS people_worse_off",
        "try_divide(people_worse_off, greatest(everyone, people_worse_off)) AS share_worse_off",
    )
    enriched_stations = salting.join_salted_groups(
        stations,
        salting.explode_salts(population_above),
        [*band_key, "level"],
        "row_id",
    )
    return enriched_stations.drop("level", "band")


def _sum_preceding_rows(column: str, window: WindowSpec) -> Column:
    return coalesce(
        F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
    )
