"""Parse GeoJSON city boundaries into features, vertices, envelopes and dissolved outlines.

A *feature* is a ward or a whole city, with columns `city_id`, `feature_id`, `source_epsg` and `polygons`. The
`polygons` array is nested by polygon, ring, vertex and coordinate.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    collect_set,
    concat_ws,
    count,
    count_if,
    expr,
    format_string,
    isnull,
    min_by,
    sort_array,
    struct,
)

from hazegrid.functions import projection
from hazegrid.functions.formulas import with_formulas
from hazegrid.operators.salting import join_replicated_lookup

FEATURE_KEY = ["city_id", "feature_id"]
EDGE_COLUMNS = ["x1", "y1", "x2", "y2"]

STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'unparsed')"
_IS_VALID_RING = """
    size(ring) >= 4 AND slice(get(ring, 0), 1, 2) = slice(try_element_at(ring, -1), 1, 2)
    AND forall(ring, vertex -> get(vertex, 0) IS NOT NULL AND get(vertex, 1) IS NOT NULL)"""
_IS_VERTEX_IN_BOUNDS = f"""
    if(source_epsg = {projection.WGS84}, abs(get(vertex, 0)) <= 180 AND abs(get(vertex, 1)) <= 90,
       abs(get(vertex, 0)) <= 1e7 AND abs(get(vertex, 1)) <= 2e7)"""


def parse(boundaries: DataFrame) -> DataFrame:
    """Parse `crs` and `geojson` into `source_epsg` and `polygons`, with a `rejection` reason for invalid rows."""
    # Parsing is expensive relative to the input size, so repartition by feature first.
    num_partitions = max(
        boundaries.sparkSession.sparkContext.defaultParallelism,
        len(boundaries.inputFiles()),
    )
    with_epsg = boundaries.repartition(num_partitions, *FEATURE_KEY).withColumn(
        "source_epsg", projection.epsg_code(col("crs"))
    )
    intermediate_exprs = {
        "_geometry": f"from_json(geojson, 'type STRING, coordinates STRING, unparsed STRING', {STRICT_JSON_OPTIONS})",
        "_text": """CASE _geometry.type WHEN 'Polygon' THEN concat('[', _geometry.coordinates, ']')
                                        WHEN 'MultiPolygon' THEN _geometry.coordinates END""",
        "_polygons": f"from_json(_text, 'ARRAY<ARRAY<ARRAY<ARRAY<DOUBLE>>>>', {STRICT_JSON_OPTIONS})",
        "_rings": "flatten(_polygons)",
    }
    rejection_expr = f"""
        CASE WHEN crs IS NULL THEN 'no CRS'
             WHEN NOT _supported OR crs != 'EPSG:' || source_epsg THEN 'unsupported CRS'
             WHEN geojson IS NULL THEN 'no geometry'
             WHEN _geometry.unparsed IS NOT NULL THEN 'malformed geometry'
             WHEN _geometry.type NOT IN ('Polygon', 'MultiPolygon') THEN 'not a polygon'
             WHEN array_size(flatten(_rings)) = 0 THEN 'empty geometry'
             WHEN forall(_rings, ring -> {_IS_VALID_RING}) IS NOT TRUE THEN 'malformed geometry'
             WHEN NOT forall(flatten(_rings), vertex -> {_IS_VERTEX_IN_BOUNDS}) THEN 'impossible coordinates' END"""
    with_supported_flag = with_epsg.withColumn(
        "_supported", projection.is_supported("source_epsg")
    )
    parsed = with_formulas(
        with_supported_flag,
        intermediate_exprs,
        {"polygons": "_polygons", "rejection": rejection_expr},
    )
    return parsed.drop("crs", "geojson", "_supported")


def get_valid_features(parsed: DataFrame) -> DataFrame:
    return parsed.filter("rejection IS NULL").drop("rejection")


def get_rejected_features(parsed: DataFrame) -> DataFrame:
    """Return the key and rejection `reason` of each invalid feature."""
    return parsed.filter("rejection IS NOT NULL").select(
        *FEATURE_KEY, col("rejection").alias("reason")
    )


def vertices(features: DataFrame) -> DataFrame:
    """Return one row per input vertex, with `polygon_idx`, `ring_idx`, `vertex_idx`, `lon` and `lat`."""
    exploded = (
        features.selectExpr(
            "* EXCEPT (polygons)", "posexplode(polygons) AS (polygon_idx, rings)"
        )
        .selectExpr("* EXCEPT (rings)", "posexplode(rings) AS (ring_idx, ring)")
        .selectExpr("* EXCEPT (ring)", "posexplode(ring) AS (vertex_idx, vertex)")
    )
    return projection.to_degrees(
        exploded, "vertex[0]", "vertex[1]", "source_epsg"
    ).drop("vertex")


def build_edges(points: DataFrame, x_col: str = "lon", y_col: str = "lat") -> DataFrame:
    """Build each polygon's edges (`EDGE_COLUMNS`) from the output of `vertices`.

    The `polygon` column is a struct of `feature_id` and `polygon_idx`. Ring orientation is not preserved.
    """
    ring_window = "OVER (PARTITION BY city_id, feature_id, polygon_idx, ring_idx ORDER BY vertex_idx)"
    edges = points.selectExpr("*", f"{x_col} AS x1", f"{y_col} AS y1").selectExpr(
        "city_id",
        "struct(feature_id, polygon_idx) AS polygon",
        "x1",
        "y1",
        f"lead(x1) {ring_window} AS x2",
        f"lead(y1) {ring_window} AS y2",
    )
    return normalise_edge_direction(edges)


def normalise_edge_direction(edges: DataFrame) -> DataFrame:
    """Orient edges eastward (northward if vertical) so that duplicates compare equal, and drop zero-length edges."""
    return reverse_edges_where(
        edges.filter("x1 != x2 OR y1 != y2"), "x1 > x2 OR x1 = x2 AND y1 > y2"
    )


def reverse_edges_where(edges: DataFrame, condition: str) -> DataFrame:
    return edges.withColumns(
        {
            column: expr(f"if({condition}, {opposite}, {column})")
            for column, opposite in zip(
                EDGE_COLUMNS, [*EDGE_COLUMNS[2:], *EDGE_COLUMNS[:2]]
            )
        }
    )


def deduplicate_geometries(
    features: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate features by geometry, keeping the smallest `feature_id` and adding the group size as `n_copies`."""
    first_feature = min_by(struct(*features.columns), "feature_id").alias("first")
    geometry_hash = expr("sha2(to_json(struct(source_epsg, polygons)), 256)")
    return (
        features.groupBy(*within, geometry_hash)
        .agg(first_feature, count("*").alias("n_copies"))
        .select("first.*", "n_copies")
    )


def project_vertices(points: DataFrame, zones: DataFrame) -> DataFrame:
    """Project vertices to `x` and `y` in their city's zone. `zones` has one row per city with its `epsg`."""
    with_zone = join_replicated_lookup(
        points, zones, ["city_id"], "feature_id, vertex_idx", "left"
    )
    return projection.from_degrees(with_zone, "lon", "lat", "epsg")


def envelopes(points: DataFrame, by: Sequence[str] = ("city_id",)) -> DataFrame:
    """Return each group's bounding box in degrees, with the UTM zone of its centre as `epsg`."""
    bounding_boxes = points.groupBy(*by).agg(
        F.min("lon").alias("lon_min"),
        F.min("lat").alias("lat_min"),
        F.max("lon").alias("lon_max"),
        F.max("lat").alias("lat_max"),
    )
    zone_epsg = projection.utm_epsg(
        expr("(lon_min + lon_max) / 2"), expr("(lat_min + lat_max) / 2")
    )
    return bounding_boxes.withColumn("epsg", zone_epsg)


def _collect_ordered_list(
    df: DataFrame, by: Sequence[str], order_col: str, item_expr: str, output_col: str
) -> DataFrame:
    """Undo one `posexplode`. The collected arrays are no larger than those in the original input row."""
    return df.groupBy(*by).agg(
        expr(
            f"sort_array(collect_list(struct({order_col}, {item_expr} AS item))).item"
        ).alias(output_col)
    )


def _build_wgs84_polygons(features: DataFrame) -> DataFrame:
    polygon_key = [
        *(name for name in features.columns if name != "polygons"),
        "polygon_idx",
    ]
    points = vertices(
        features.repartition(*FEATURE_KEY)
    )  # Partition by feature to avoid shuffling the vertices
    rings = _collect_ordered_list(
        points, [*polygon_key, "ring_idx"], "vertex_idx", "array(lon, lat)", "ring"
    )
    return _collect_ordered_list(rings, polygon_key, "ring_idx", "ring", "polygon")


def in_degrees(features: DataFrame) -> DataFrame:
    """Reproject each feature's `polygons` to longitude and latitude."""
    feature_cols = [name for name in features.columns if name != "polygons"]
    return _collect_ordered_list(
        _build_wgs84_polygons(features),
        feature_cols,
        "polygon_idx",
        "polygon",
        "polygons",
    )


def dissolve(parsed: DataFrame) -> DataFrame:
    """Return feature counts, an envelope and a GeoJSON `outline` for each city with a valid feature.

    The outline is a MultiPolygon of the distinct polygons, so it covers exactly the wards' area and retains internal
    borders. It is for export only: the alignment jobs never collect a city's polygons into one row. See `outlines` for
    the geometric union.
    """
    polygons = _build_wgs84_polygons(
        get_valid_features(parsed).select(*FEATURE_KEY, "source_epsg", "polygons")
    ).selectExpr(
        "city_id",
        "to_json(polygon) AS text",
        "transform(flatten(polygon), vertex -> vertex[0]) AS lons",
        "transform(flatten(polygon), vertex -> vertex[1]) AS lats",
    )
    coordinates = concat_ws(",", sort_array(collect_set("text")))
    outlines = polygons.groupBy("city_id").agg(
        F.min(array_min("lons")).alias("lon_min"),
        F.min(array_min("lats")).alias("lat_min"),
        F.max(array_max("lons")).alias("lon_max"),
        F.max(array_max("lats")).alias("lat_max"),
        format_string('{"type":"MultiPolygon","coordinates":[%s]}', coordinates).alias(
            "outline"
        ),
    )
    counts = parsed.groupBy("city_id").agg(
        count_if(isnull("rejection")).alias("n_features"),
        count("rejection").alias("n_rejected"),
    )
    return counts.join(outlines, "city_id")
