"""Spatial interpolation of station values: inverse-distance weighting (IDW) and kriging of satellite residuals."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, expr, pandas_udf, struct

from hazegrid.operators import nearest
from hazegrid.operators.patches import Patches
from hazegrid.operators.sampling import LAYER_CELL_KEY
from hazegrid.operators.tiles import Tiles
from hazegrid.operators.tiling import EXTENT_COLUMNS, TILE_KEY, split_at_tile_borders
from hazegrid.session import register_pickle_by_value
from hazegrid.storage import checkpoint

_STRIP_SIZE = 8  # cell rows per strip


def interpolate_idw(
    tiles: Tiles, observations: DataFrame, radius_m: float = 5000.0
) -> DataFrame:
    """Interpolate monthly PM2.5 for each cell inside the city from the observations within `radius_m`.

    `observations` must have grid coordinates, `month` and `ground_pm25`. Weights are inverse squared distances, with
    distances clamped to at least 1 m. Co-located stations are aggregated into one row holding all their months, which
    is replicated only to the tiles within the radius.
    """
    site_key = ["city_id", "grid", "grid_x", "grid_y"]
    sites = (
        observations.groupBy(*site_key, "month")
        .agg(count("*").alias("n_stations"), F.sum("ground_pm25").alias("total"))
        .groupBy(*site_key)
        .agg(collect_list(struct("month", "n_stations", "total")).alias("months"))
    )
    radius_cells = f"{radius_m}D / grid.cell_size"
    site_extents = checkpoint(sites).selectExpr(
        "* EXCEPT (grid)",
        f"int(least(grid.height, greatest(0, floor(grid_y - {radius_cells})))) AS row_from",
        f"int(greatest(-1, least(grid.height - 1, floor(grid_y + {radius_cells})))) AS row_to",
        f"int(least(grid.width, greatest(0, floor(grid_x - {radius_cells})))) AS col_from",
        f"int(greatest(-1, least(grid.width - 1, floor(grid_x + {radius_cells})))) AS col_to",
    )
    # Tiles near many stations cause skew, so split each tile into row strips, with `share` as the sub-partition key.
    strips = (
        split_at_tile_borders(
            site_extents.where("row_from <= row_to AND col_from <= col_to")
        )
        .withColumn(
            "share",
            expr(
                f"explode(sequence(int(row_from div {_STRIP_SIZE}), int(row_to div {_STRIP_SIZE})))"
            ),
        )
        .withColumn("row_from", expr(f"greatest(row_from, share * {_STRIP_SIZE})"))
        .withColumn(
            "row_to", expr(f"least(row_to, share * {_STRIP_SIZE} + {_STRIP_SIZE - 1})")
        )
    )

    dx = "(grid_x - col_idx - 0.5D) * cell_size"
    dy = "(grid_y - row_idx - 0.5D) * cell_size"
    return (
        tiles.join(strips)
        .cells(inside_only=True)
        .selectExpr("*", f"{dx} * {dx} + {dy} * {dy} AS squared")
        .where(col("squared") <= radius_m**2)
        .selectExpr("*", "1 / greatest(1D, squared) AS weight", "inline(months)")
        .groupBy(
            *TILE_KEY, "share", "month", "row_idx", "col_idx"
        )  # include `share` to avoid shuffling cells
        .agg(
            F.sum("n_stations").alias("n_stations"),
            expr("sum(weight * total) / sum(weight * n_stations) AS pm25"),
        )
        .select(*LAYER_CELL_KEY, "n_stations", "pm25")
    )


def krige_residuals(
    tiles: Tiles,
    satellite: Patches,
    city_months: DataFrame,
    station_pairs: DataFrame,
    n_neighbours: int = 16,
    range_m: float = 2000.0,
    nugget: float = 0.1,
) -> DataFrame:
    """Correct each `pm25` cell by ordinary kriging of the nearest stations' ground-minus-satellite residuals.

    `city_months` lists each city's months; `station_pairs` must have grid coordinates. Covariance decays as
    exp(-distance / `range_m`). `nugget` models per-station noise and prevents co-located stations from making the
    system singular. Spark finds the candidate stations for each sub-tile; NumPy solves the small linear systems.
    """
    register_pickle_by_value()

    @pandas_udf("array<double>")
    def estimate_residuals(batch: pd.DataFrame) -> pd.Series:
        estimates = [
            _krige_piece(subtile, n_neighbours, range_m, nugget)
            for subtile in batch.itertuples()
        ]
        return pd.Series(estimates, dtype=object)

    sites = station_pairs.selectExpr(
        "city_id",
        "month",
        *nearest.PLACED_STATION_EXPRS,
        "ground_pm25 - satellite_pm25 AS residual",
    )
    subtiles = nearest.find_tile_candidate_sites(
        city_months.join(tiles.grids, "city_id"),
        sites,
        ["city_id", "month"],
        n_neighbours,
    )
    site_columns = [
        col("sites")[name].alias(name) for name in ("site_x", "site_y", "residual")
    ]
    flat_index = "(row_idx - row_from) * (col_to - col_from + 1) + col_idx - col_from"
    return (
        tiles.read(satellite.by_month())
        .join(subtiles)
        .cells(
            inside_only=True,
            residuals=estimate_residuals(
                struct(*EXTENT_COLUMNS, "cell_size", *site_columns)
            ),
            n_stations=expr(f"least({n_neighbours}, coalesce(array_size(sites), 0))"),
        )
        .where("pm25 IS NOT NULL")
        .selectExpr(
            *LAYER_CELL_KEY,
            "n_stations",
            f"pm25 + coalesce(residuals[{flat_index}], 0D) AS corrected_pm25",
        )
    )


def _krige_piece(
    subtile, n_neighbours: int, range_m: float, nugget: float
) -> np.ndarray | None:
    """Return the kriging estimates for a sub-tile's cells in row-major order.

    In dual kriging the weights depend only on the stations, so the system is solved once per distinct neighbour set.
    """
    if subtile.residual is None:
        return None
    x, y = subtile.site_x, subtile.site_y
    cols = np.arange(subtile.col_from, subtile.col_to + 1) + 0.5
    rows = np.arange(subtile.row_from, subtile.row_to + 1) + 0.5
    sq_dists = ((rows[:, None, None] - y) ** 2 + (cols[:, None] - x) ** 2).reshape(
        -1, len(x)
    )

    def covariance(sq_dists_in_cells: np.ndarray) -> np.ndarray:
        return np.exp(np.sqrt(sq_dists_in_cells) * (-subtile.cell_size / range_m))

    k = min(len(x), n_neighbours)
    if k == len(x):
        neighbour_sets, cell_to_set = np.arange(k)[None], [0]
    else:
        neighbour_mask = _mask_k_smallest(sq_dists, k)
        sq_dists = sq_dists[neighbour_mask].reshape(-1, k)
        packed_mask = np.packbits(neighbour_mask, axis=1)
        set_keys = packed_mask.view(f"V{packed_mask.shape[1]}").ravel()
        _, first_indices, cell_to_set = np.unique(
            set_keys, return_index=True, return_inverse=True
        )
        neighbour_sets = np.nonzero(neighbour_mask[first_indices])[1].reshape(-1, k)

    pairwise_sq_dists = sum(
        (axis[neighbour_sets][:, :, None] - axis[neighbour_sets][:, None, :]) ** 2
        for axis in (x, y)
    )
    kriging_matrix = np.ones((len(neighbour_sets), k + 1, k + 1))
    kriging_matrix[:, :k, :k] = covariance(pairwise_sq_dists) + nugget * np.eye(k)
    kriging_matrix[:, k, k] = 0
    rhs = np.zeros((len(neighbour_sets), k + 1, 1))
    rhs[:, :k, 0] = subtile.residual[neighbour_sets]
    weights = np.linalg.solve(kriging_matrix, rhs)[cell_to_set, :, 0]
    return np.einsum("...s,...s", weights[:, :k], covariance(sq_dists)) + weights[:, k]


def _mask_k_smallest(values: np.ndarray, k: int) -> np.ndarray:
    """Return a boolean mask of the `k` smallest values in each row, breaking ties by lowest column index."""
    kth_value = np.partition(values, k - 1, axis=1)[:, k - 1, None]
    below = values < kth_value
    tied = values == kth_value
    return below | (
        tied & (tied.cumsum(axis=1) <= k - below.sum(axis=1, keepdims=True))
    )
