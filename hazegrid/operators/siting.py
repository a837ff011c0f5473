"""Measure the population coverage of each city's monitors and recommend sites for new ones."""

from dataclasses import dataclass
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct

from hazegrid.functions.formulas import sum_or_zero, weighted_mean
from hazegrid.operators import grids, nearest
from hazegrid.operators.ordering import get_top_k_per_group
from hazegrid.operators.sampling import CELL_KEY
from hazegrid.operators.tiles import Tiles
from hazegrid.operators.tiling import TILE_KEY, tile_key_exprs
from hazegrid.storage import snapshot

_MIN_IMPROVEMENT = 1e-6  # µg/m³; also the precision to which candidates are ranked


def compute_monitor_coverage(population: Tiles, monitors: DataFrame) -> DataFrame:
    """Summarise residents' distance to their city's nearest monitor. `monitors` must be projected onto its grid."""
    sites = monitors.selectExpr("city_id", *nearest.PLACED_STATION_EXPRS)
    cells = population.join(
        nearest.find_tile_candidate_sites(population.grids, sites, ["city_id"], k=1)
    ).cells()
    squared_distance = (
        "pow(site.site_x - col_idx - 0.5D, 2) + pow(site.site_y - row_idx - 0.5D, 2)"
    )
    distance = f"if(people IS NULL, NULL, cell_size * sqrt(array_min(transform(sites, site -> {squared_distance}))))"
    cities = (
        cells.selectExpr("city_id", "people", f"{distance} AS distance")
        .groupBy("city_id")
        .agg(
            sum_or_zero("people").alias("population"),
            sum_or_zero(expr("if(distance <= 1000, people, NULL)")).alias(
                "population_within_1km"
            ),
            weighted_mean("distance", "people").alias("mean_distance_m"),
        )
    )
    monitor_counts = monitors.groupBy("city_id").agg(F.count("*").alias("n_monitors"))
    return monitor_counts.join(cities, "city_id", "right").fillna(0, "n_monitors")


@dataclass(frozen=True)
class Network:
    """Each city's existing monitors and the candidate cells for new ones.

    A cell's *level* is its mean PM2.5 across months, and a city's *target* is its population-weighted mean level. A
    network is representative when the unweighted mean of its sites' levels equals the target.
    """

    cities: DataFrame  # city_id, last_tile_row, target_pm25, n_sites and the sites' level_sum
    candidates: DataFrame  # populated cells with a level_pm25 and no monitor
    residents: DataFrame | None = (
        None  # all populated cells with a level_pm25, and their population
    )

    @classmethod
    def assess(cls, tiles: Tiles, stations: DataFrame) -> Self:
        """Build the network from tiles with monthly `pm25` and `people`, and from stations with cell indices."""
        cell = "struct(row_idx, col_idx)"
        station_counts = (
            stations.filter("row_idx IS NOT NULL").groupBy(*CELL_KEY).count()
        )
        counts_by_cell = expr(
            f"map_from_entries(collect_list(struct({cell}, count))) AS sites"
        )
        sites_per_tile = station_counts.groupBy(*tile_key_exprs()).agg(counts_by_cell)
        levels = (
            tiles.join(sites_per_tile, "left")
            .cells(inside_only=True)
            .filter("pm25 IS NOT NULL")
            .groupBy(
                *TILE_KEY, "row_idx", "col_idx"
            )  # include the tile key to avoid shuffling cells
            .agg(
                *map(
                    expr,
                    [
                        "avg(pm25) AS level_pm25",
                        "max(people) AS people",
                        f"max(sites[{cell}]) AS n_sites",
                    ],
                )
            )
        )
        levels = snapshot(levels.drop("tile_col"), "levels")
        cities = levels.groupBy("city_id").agg(
            F.max("tile_row").alias("last_tile_row"),
            weighted_mean("level_pm25", "people").alias("target_pm25"),
            sum_or_zero("n_sites").alias("n_sites"),
            sum_or_zero(col("n_sites") * col("level_pm25")).alias("level_sum"),
        )
        return cls(
            snapshot(cities.filter("target_pm25 IS NOT NULL"), "networks"),
            levels.filter("people > 0 AND n_sites IS NULL").select(
                *CELL_KEY, "tile_row", "level_pm25"
            ),
            levels.filter("people > 0").select("city_id", "level_pm25", "people"),
        )

    def _scored(self, cities: DataFrame) -> DataFrame:
        """Score each candidate with the `network_pm25` that would result from adding it.

        A city's state is replicated for each tile row, which salts the join in proportion to the city's size.
        """
        salted = cities.selectExpr(
            "*", "explode(sequence(0, last_tile_row)) AS tile_row"
        )
        with_state = self.candidates.join(salted, ["city_id", "tile_row"])
        return with_state.withColumn(
            "network_pm25", expr("(level_sum + level_pm25) / (n_sites + 1)")
        )

    def best_sites(self, clipped_grids: DataFrame, count: int = 5) -> DataFrame:
        """Return the `count` cells per city where one more monitor brings the network mean closest to the target."""
        top_sites = get_top_k_per_group(
            self._scored(self.cities),
            ["city_id"],
            _candidate_sort_order(),
            count,
            "site_rank",
        )
        return grids.with_centres(top_sites.join(clipped_grids, "city_id")).select(
            "city_id",
            "site_rank",
            "row_idx",
            "col_idx",
            "lon",
            "lat",
            "level_pm25",
            "target_pm25",
            "network_pm25",
        )

    def greedy_plan(self, budget: int = 10, tolerance: float = 0.01) -> DataFrame:
        """Greedily add each city's best candidate, processing all cities together in each iteration.

        A city stops when its relative gap to the target is within `tolerance`, when no candidate reduces the gap, or
        when it has `budget` new monitors.
        """
        gap = "coalesce(abs(target_pm25 - try_divide(level_sum, n_sites)), double('infinity'))"
        exceeds_tolerance = f"{gap} > {tolerance}D * target_pm25"
        cities = self.cities.filter(exceeds_tolerance).withColumn(
            "taken", expr("cast(array() AS ARRAY<BIGINT>)")
        )
        state_columns = cities.columns
        steps = []
        cell_id = "shiftleft(bigint(row_idx), 32) + col_idx"
        for step in range(1, budget + 1):
            best_candidates = (
                self._scored(cities)
                .filter(f"NOT array_contains(taken, {cell_id})")
                .groupBy(*state_columns)
                .agg(
                    F.min(
                        struct(*_candidate_sort_order(), "level_pm25", "network_pm25")
                    ).alias("best")
                )
                .select(*state_columns, "best.*")
                .filter(f"{gap} - abs(target_pm25 - network_pm25) > {_MIN_IMPROVEMENT}")
            )
            next_state = best_candidates.withColumns(
                {
                    "step": lit(step),
                    "n_sites": expr("n_sites + 1"),
                    "level_sum": expr("level_sum + level_pm25"),
                    "taken": expr(f"array_append(taken, {cell_id})"),
                }
            )
            steps.append(snapshot(next_state, "placement-step"))
            cities = steps[-1].filter(exceeds_tolerance).select(state_columns)
            if cities.isEmpty():
                break
        return reduce(DataFrame.union, steps).select(
            "city_id",
            "step",
            "row_idx",
            "col_idx",
            "level_pm25",
            "network_pm25",
            "target_pm25",
        )


def _candidate_sort_order() -> list[Column | str]:
    """Return the candidate sort keys: the remaining gap, rounded to ignore floating-point noise, then position."""
    return [
        expr("floor(abs(target_pm25 - network_pm25) * 1e6 + 0.5D)"),
        "row_idx",
        "col_idx",
    ]
