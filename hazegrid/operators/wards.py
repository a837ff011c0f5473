"""Assign points to wards with a point-in-polygon join, and aggregate readings by ward."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, min_by

from hazegrid.functions.formulas import quoted
from hazegrid.operators import boundaries, monthly, salting
from hazegrid.operators.polygon_index import PolygonIndex
from hazegrid.session import run_concurrently
from hazegrid.storage import snapshot

_POSITION = ["longitude", "latitude"]


def with_ward(points: DataFrame, features: DataFrame) -> DataFrame:
    """Add the count of wards containing each point (`n_features`) and the first's `feature_id`, `city_id`, `ward_name`.

    Edges are straight lines in longitude/latitude. All rows are retained; those outside every ward or with invalid
    coordinates get 0 and nulls. The spatial join runs on deduplicated positions and geometries, and its results are
    joined back to the input rows.
    """

    def build_ward_index() -> tuple[DataFrame, PolygonIndex]:
        geometries = snapshot(
            boundaries.deduplicate_geometries(features), "distinct-wards"
        )
        return geometries, PolygonIndex.of(
            snapshot(
                boundaries.build_edges(boundaries.vertices(geometries)), "ward-edges"
            )
        )

    def count_by_position() -> DataFrame:
        return snapshot(points.groupBy(_POSITION).count(), "positions")

    (geometries, index), position_counts = run_concurrently(
        points.sparkSession, build_ward_index, count_by_position
    )
    valid_positions = position_counts.filter(
        "abs(longitude) <= 180 AND abs(latitude) <= 90"
    )
    ward_matches = (
        index.containing(valid_positions.selectExpr("longitude AS x", "latitude AS y"))
        .selectExpr("x AS longitude", "y AS latitude", "polygon.feature_id")
        .distinct()
        .join(
            geometries.select("feature_id", "city_id", "ward_name", "n_copies").hint(
                "merge"
            ),
            "feature_id",
        )
    )
    ward_lookup = ward_matches.groupBy(_POSITION).agg(
        F.sum("n_copies").alias("n_features"),
        *(
            min_by(name, "feature_id").alias(name)
            for name in ("feature_id", "city_id", "ward_name")
        ),
    )
    joined = salting.join_group_results(
        points,
        position_counts,
        snapshot(ward_lookup, "position-wards"),
        _POSITION,
        "row_id",
    )
    return joined.select(
        *map(quoted, points.columns), *ward_lookup.drop(*_POSITION).columns
    ).fillna(0, "n_features")


def compute_ground_means(
    usable_readings: DataFrame, features: DataFrame, min_completeness: float
) -> DataFrame:
    """Compute `n_locations`, `n_reliable` and the mean `ground_pm25` of reliable locations per ward and month.

    Only a location's readings inside the ward count, so a mobile sensor is reliable only in wards where it meets
    `min_completeness`. Locations are weighted equally regardless of reporting frequency. Readings in overlapping wards
    are assigned to the first ward.
    """
    ward_readings = with_ward(usable_readings, features).filter(
        "feature_id IS NOT NULL"
    )
    return (
        monthly.compute_means(ward_readings, min_completeness, within=["feature_id"])
        .groupBy("feature_id", "month")
        .agg(
            count("*").alias("n_locations"),
            count_if("reliable").alias("n_reliable"),
            expr("avg(mean_pm25) FILTER (WHERE reliable) AS ground_pm25"),
        )
    )
