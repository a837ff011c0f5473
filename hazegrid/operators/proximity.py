"""Match stations and archive locations by proximity when their identifiers are mismatched or duplicated.

Distances are Euclidean within one UTM zone. A point near a zone border is also projected into the neighbouring zone,
so matches across the border are found.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    col,
    cos,
    count,
    explode,
    expr,
    isnull,
    lit,
    min_by,
    pmod,
    radians,
    sequence,
    xxhash64,
)

from hazegrid.functions import projection
from hazegrid.functions.flags import in_bounding_box
from hazegrid.operators import nearest, salting, stations
from hazegrid.operators.components import find_connected_components
from hazegrid.settings import DEFAULTS, Box
from hazegrid.storage import checkpoint

MATCH_RADIUS_M = 500.0
SITE_RADIUS_M = 200.0
N_FOLDS = 5


def _project_to_nearby_zones(points: DataFrame, radius_m: float) -> DataFrame:
    """Return one row per point and UTM zone within about `radius_m` of it, with `epsg`, `x` and `y`."""
    lat_buffer = 1.1 * radius_m / projection.METRES_PER_DEGREE
    lon_buffer = lat_buffer / cos(radians("latitude"))
    corner_zones = [
        projection.utm_epsg(
            col("longitude") + lon_sign * lon_buffer,
            col("latitude") + lat_sign * lat_buffer,
        )
        for lat_sign in (-1, 1)
        for lon_sign in (-1, 1)
    ]
    nearby_zones = array_union(sequence(*corner_zones[:2]), sequence(*corner_zones[2:]))
    return projection.from_degrees(
        points.withColumn("epsg", explode(nearby_zones)),
        "longitude",
        "latitude",
        "epsg",
    )


def match_locations(
    usable_readings: DataFrame,
    usable_stations: DataFrame,
    radius_m: float = MATCH_RADIUS_M,
    box: Box = DEFAULTS.valid_box,
) -> DataFrame:
    """Match each location, at its first reading's position, to the nearest station within the radius (null if none)."""
    first_position = [
        min_by(name, "row_id").alias(name) for name in ("latitude", "longitude")
    ]
    locations = checkpoint(
        _project_to_nearby_zones(
            usable_readings.groupBy("location_id").agg(*first_position), radius_m
        )
    )
    sites = stations.project_to_utm(
        usable_stations.filter(in_bounding_box(box))
    ).selectExpr(
        "epsg", "x AS site_x", "y AS site_y", "row_id AS site_order", "station_id"
    )
    matches = nearest.find_candidates_within_radius(
        locations, sites, ["epsg"], radius_m
    ).selectExpr(
        "location_id",
        "struct(distance AS distance_m, site_order AS station_row_id, station_id) AS match",
    )
    return (
        matches.unionByName(locations.select("location_id"), allowMissingColumns=True)
        .groupBy("location_id")
        .agg(F.min("match").alias("match"))
        .select(
            "location_id",
            "match.station_row_id",
            "match.station_id",
            "match.distance_m",
        )
    )


def join_ground_by_proximity(
    station_months: DataFrame,
    usable_stations: DataFrame,
    monthly_means: DataFrame,
    radius_m: float = MATCH_RADIUS_M,
    box: Box = DEFAULTS.valid_box,
) -> DataFrame:
    """Join ground means by id, falling back to the nearest unregistered location in the same month."""
    ground = monthly_means.withColumn(
        "ground", expr("struct(location_id, mean_pm25 AS ground_pm25, reliable)")
    )
    by_id = ground.selectExpr("location_id AS station_id", "month", "ground AS by_id")
    joined = checkpoint(station_months.join(by_id, ["station_id", "month"], "left"))

    unmatched = stations.project_to_utm(
        joined.filter(isnull("by_id") & in_bounding_box(box))
    )
    unregistered = ground.join(
        usable_stations.selectExpr("station_id AS location_id"),
        "location_id",
        "left_anti",
    )
    sites = _project_to_nearby_zones(unregistered, radius_m).selectExpr(
        "month",
        "epsg",
        "x AS site_x",
        "y AS site_y",
        "location_id AS site_order",
        "ground",
    )
    by_distance = (
        nearest.find_candidates_within_radius(
            unmatched, sites, ["month", "epsg"], radius_m
        )
        .groupBy("row_id", "month")
        .agg(expr("min(struct(distance, ground)).ground AS by_distance"))
    )
    match_type = "CASE WHEN by_id IS NOT NULL THEN 'id' WHEN by_distance IS NOT NULL THEN 'distance' ELSE 'none' END"
    return (
        joined.join(by_distance, ["row_id", "month"], "left")
        .selectExpr(
            *station_months.columns,
            f"{match_type} AS matched_by",
            "coalesce(by_id, by_distance) AS ground",
        )
        .selectExpr("* EXCEPT (ground)", "ground.*")
    )


def cluster_sites(
    registry: DataFrame, radius_m: float = SITE_RADIUS_M, box: Box = DEFAULTS.valid_box
) -> DataFrame:
    """Group the registry rows inside `box` by single-linkage clustering, with links of at most `radius_m`.

    Adds `group_id` (the group's smallest `row_id`), `group_size` and `n_positions`. A link is measured in the zone of
    its earlier row. Not all links are enumerated: a bucket's diagonal is shorter than the radius, so its positions are
    already connected and each only needs its nearest neighbour in every surrounding bucket.
    """
    sites = registry.filter(in_bounding_box(box))
    positions = sites.groupBy("latitude", "longitude").agg(
        F.min("row_id").alias("position"),
        F.max("row_id").alias("last_row"),
        count("*").alias("n_rows"),
        salting.collect_salt_mask("row_id"),
    )
    bucket_size = (
        0.999 * radius_m / math.sqrt(2)
    )  # The margin covers the scale difference between neighbouring zones
    bucket_key = ["epsg", "square_col", "square_row"]
    bucketed = checkpoint(
        _project_to_nearby_zones(positions, radius_m)
        .selectExpr(
            "*",
            f"floor(x / {bucket_size}D) AS square_col",
            f"floor(y / {bucket_size}D) AS square_row",
        )
        .withColumn(
            "own_zone",
            col("epsg") == projection.utm_epsg(col("longitude"), col("latitude")),
        )
    )
    bucketed = checkpoint(
        salting.with_group_aggregates(
            bucketed, bucket_key, "position", F.min("position").alias("leader")
        )
    )

    query_points = (
        bucketed.filter("own_zone")
        .select(*bucket_key, "x", "y", "position", "leader")
        .withColumn(
            "square_col", expr("explode(sequence(square_col - 2, square_col + 2))")
        )
        .withColumn(
            "square_row", expr("explode(sequence(square_row - 2, square_row + 2))")
        )
    )
    candidates = bucketed.selectExpr(
        *bucket_key,
        "x AS site_x",
        "y AS site_y",
        "position AS site_order",
        "last_row",
        "own_zone",
        "leader AS partner",
    )
    neighbours = nearest.find_candidates_within_radius(
        query_points, candidates, bucket_key, radius_m
    ).filter("own_zone OR position < last_row")
    links = neighbours.selectExpr("leader AS a", "partner AS b").union(
        bucketed.select("position", "leader")
    )

    members = (
        bucketed.filter("own_zone")
        .join(find_connected_components(links), col("position") == col("node"), "left")
        .selectExpr(
            "latitude",
            "longitude",
            "n_rows",
            "salts",
            "position",
            "coalesce(root, position) AS group_id",
        )
    )
    size_aggs = [F.sum("n_rows").alias("group_size"), count("*").alias("n_positions")]
    grouped = salting.with_group_aggregates(
        members, ["group_id"], "position", *size_aggs
    ).drop("n_rows", "position")
    return salting.join_salted_groups(
        sites, salting.explode_salts(grouped), ["latitude", "longitude"], "row_id"
    )


def assign_folds(
    usable_stations: DataFrame, groups: DataFrame, n_folds: int = N_FOLDS
) -> DataFrame:
    """Assign each station a cross-validation `fold`, shared by all stations in the same `site_group`.

    The fold is a hash of the group, so it doesn't change between runs or when other sites are added to the registry.
    """
    return (
        usable_stations.join(groups.select("row_id", "group_id"), "row_id", "left")
        .selectExpr("row_id", "station_id", "coalesce(group_id, row_id) AS site_group")
        .withColumn("fold", pmod(xxhash64("site_group"), lit(n_folds)).cast("int"))
    )
