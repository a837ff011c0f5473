"""Compute the union of each city's wards as rings, using edge-level joins and aggregates so no task holds a whole city.

1. Split edges where they cross or touch, using snap rounding (Hobby, 1999). Coordinates are integers in units of about
   a micrometre, and each edge is snapped to every vertex and rounded intersection whose hot pixel it passes through.
2. Keep the segments covered by wards on exactly one side. This removes shared borders and segments inside overlaps.
3. Link the segments end to end, with the city on their left, and order them into rings by pointer jumping.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count, expr, lit

from hazegrid.functions.formulas import with_formulas
from hazegrid.operators import boundaries
from hazegrid.operators.boundaries import EDGE_COLUMNS
from hazegrid.operators.cycles import rank_cycles
from hazegrid.operators.ordering import with_group_position
from hazegrid.operators.polygon_index import PolygonIndex
from hazegrid.operators.salting import (
    join_salted_groups,
    explode_salts,
    collect_salt_mask,
    with_group_aggregates,
)
from hazegrid.storage import snapshot

_UNITS_PER_DEGREE = "1e11D"
_CITY_EDGE_KEY = ["city_id", *EDGE_COLUMNS]
_MIDPOINT = "(x1 + x2) * 0.5D AS x", "(y1 + y2) * 0.5D AS y"
_BUCKET_KEY = ["city_id", "size", "square_x", "square_y"]
_IS_IN_BUCKET = "floor(x / size) = square_x AND floor(y / size) = square_y"
_MAX_BUCKET_VERTICES = 64  # Buckets with more vertices are subdivided
_SPLIT_FACTOR = 16  # Subdivisions per side of an oversized bucket


def _assign_edges_to_buckets(edges: DataFrame) -> DataFrame:
    """Assign each edge to every square bucket of its `size` that lies within one pixel of it.

    If `first_x` and `first_y` are set, only the children of the parent bucket starting there are used.
    """

    def y_at(x: str, if_vertical: str) -> str:
        return f"if(x1 = x2, {if_vertical}, y1 + ({x} - x1) / (x2 - x1) * (y2 - y1))"

    def explode_buckets(axis: str, low: str, high: str) -> str:
        first = f"greatest(first_{axis}, floor(({low} - 1) / size))"
        last = f"least(first_{axis} + {_SPLIT_FACTOR - 1}, floor(({high} + 1) / size))"
        return f"explode(if({first} <= {last}, sequence({first}, {last}), NULL)) AS square_{axis}"

    return (
        edges.selectExpr("*", explode_buckets("x", "x1", "x2"))
        .selectExpr(
            "*",
            f"{y_at('greatest(x1, square_x * size - 1)', 'y1')} AS enters",
            f"{y_at('least(x2, (square_x + 1) * size + 1)', 'y2')} AS leaves",
        )
        .selectExpr(
            *_CITY_EDGE_KEY,
            "size",
            "square_x",
            explode_buckets("y", "least(enters, leaves)", "greatest(enters, leaves)"),
        )
    )


def _get_bucket_vertices(edge_index: DataFrame) -> DataFrame:
    return edge_index.selectExpr(
        *_BUCKET_KEY, "stack(2, x1, y1, x2, y2) AS (x, y)"
    ).filter(_IS_IN_BUCKET)


def _build_edge_index(edges: DataFrame) -> DataFrame:
    """Build a spatial index that assigns each distinct edge to the buckets within one pixel of it.

    The bucket size starts near the city's mean edge length, and buckets are subdivided until they hold few vertices.
    This avoids a quadratic self-join on a detailed shoreline when the city also has long borders or an outlier vertex.
    """
    size = expr(
        "shiftleft(1L, int(log2(greatest(4, avg(hypot(x2 - x1, y2 - y1)))))) AS size"
    )
    pending = with_group_aggregates(
        edges.select(_CITY_EDGE_KEY).distinct(), ["city_id"], "x1, y1", size
    )
    pending = pending.selectExpr(
        "*", "bigint(NULL) AS first_x", "bigint(NULL) AS first_y"
    )
    completed = []
    while True:
        bucketed = snapshot(_assign_edges_to_buckets(pending), "edge-squares")
        vertex_counts = (
            _get_bucket_vertices(bucketed).distinct().groupBy(_BUCKET_KEY).count()
        )
        oversized = snapshot(
            vertex_counts.filter(
                f"count > {_MAX_BUCKET_VERTICES} AND size > {_SPLIT_FACTOR}"
            ),
            "crowded-squares",
        )
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, completed, bucketed)
        completed.append(bucketed.join(oversized, _BUCKET_KEY, "left_anti"))
        origin = (f"square_{axis} * {_SPLIT_FACTOR} AS first_{axis}" for axis in "xy")
        pending = bucketed.join(oversized, _BUCKET_KEY, "semi").selectExpr(
            *_CITY_EDGE_KEY, f"size div {_SPLIT_FACTOR} AS size", *origin
        )


def _cross_product_expr(edge: str, x: str, y: str) -> str:
    """Return SQL for twice the signed area of an edge-point triangle, positive if the point is left of the edge."""
    return f"(double({edge}x2 - {edge}x1) * ({y} - {edge}y1) - double({edge}y2 - {edge}y1) * ({x} - {edge}x1))"


def _find_intersections(edge_index: DataFrame) -> DataFrame:
    a, b = (
        edge_index.selectExpr(*_BUCKET_KEY, f"struct(x1, y1, x2, y2) AS {side}")
        for side in "ab"
    )
    return (
        a.join(b, _BUCKET_KEY)
        .selectExpr(
            "*",
            f"{_cross_product_expr('b.', 'a.x1', 'a.y1')} AS starts",
            f"{_cross_product_expr('b.', 'a.x2', 'a.y2')} AS ends",
        )
        .filter(
            f"a < b AND starts * ends < 0 AND {_cross_product_expr('a.', 'b.x1', 'b.y1')} * {_cross_product_expr('a.', 'b.x2', 'b.y2')} < 0"
        )
        .selectExpr(
            "*", "if(starts * ends < 0, starts / (starts - ends), NULL) AS share"
        )
        .transform(
            with_formulas,
            {},
            {
                axis: f"a.{axis}1 + floor(share * (a.{axis}2 - a.{axis}1) + 0.5D)"
                for axis in "xy"
            },
        )
        .filter(_IS_IN_BUCKET)
        .select(*_BUCKET_KEY, "x", "y")
    )


def _split_edges_at_intersections(edges: DataFrame) -> DataFrame:
    """Split edges into segments that meet only at endpoints. Duplicate segments within a polygon cancel in pairs."""
    edge_index = _build_edge_index(edges)
    hot_pixels = (
        _get_bucket_vertices(edge_index)
        .union(_find_intersections(edge_index))
        .distinct()
    )
    snap_points = edge_index.join(hot_pixels.hint("merge"), _BUCKET_KEY).filter(
        f"""
        x >= x1 AND x <= x2 AND y >= least(y1, y2) AND y <= greatest(y1, y2)
        AND abs({_cross_product_expr('', 'x', 'y')}) <= 0.5001D * (x2 - x1 + abs(y2 - y1))"""
    )
    edge_window = f"OVER (PARTITION BY {', '.join(_CITY_EDGE_KEY)} ORDER BY x, if(y2 > y1, y, -y))"
    segments = snap_points.selectExpr(
        *_CITY_EDGE_KEY,
        "x",
        "y",
        f"lead(x) {edge_window} AS next_x",
        f"lead(y) {edge_window} AS next_y",
    )
    polygon_segments = edges.join(segments, _CITY_EDGE_KEY).select(
        "city_id", "polygon", "x", "y", "next_x", "next_y"
    )
    undirected = boundaries.normalise_edge_direction(
        polygon_segments.toDF("city_id", "polygon", *EDGE_COLUMNS)
    )
    return (
        undirected.groupBy(*_CITY_EDGE_KEY, "polygon")
        .count()
        .filter("count % 2 = 1")
        .drop("count")
    )


def _extract_boundary_edges(segments: DataFrame) -> DataFrame:
    """Return the segments with the city on exactly one side, oriented so that the city is on the left."""
    midpoints = segments.select(_CITY_EDGE_KEY).distinct().selectExpr("*", *_MIDPOINT)
    east_polygons = (
        PolygonIndex.of(segments, within=["city_id"])
        .containing(midpoints)
        .select(segments.columns)
    )
    # A polygon covers both sides of a segment or neither, unless the segment is on its own boundary.
    per_polygon = (
        east_polygons.withColumn("east", lit(True))
        .union(segments.withColumn("east", lit(False)))
        .groupBy(segments.columns)
        .agg(bool_or("east").alias("east"), expr("count(*) = 1 AS west"))
    )
    coverage = per_polygon.groupBy(_CITY_EDGE_KEY).agg(
        bool_or("east").alias("east"), bool_or("west").alias("west")
    )
    return boundaries.reverse_edges_where(
        coverage.filter("east != west"), "east = (y2 > y1)"
    ).select(_CITY_EDGE_KEY)


def _trace_boundary_cycles(
    boundary_edges: DataFrame, within: Sequence[str], around_city: bool
) -> DataFrame:
    """Link boundary edges into cycles and add `cycle` and `steps` to each edge; see `rank_cycles`.

    At a vertex with several outgoing edges, traversal stays in the same interior sector if `around_city` is true, and
    in the same exterior sector otherwise.
    """
    rays = boundary_edges.selectExpr(
        *within,
        f"struct({', '.join(_CITY_EDGE_KEY)}) AS node",
        """stack(2,
        true, x1, y1, atan2(y2 - y1, x2 - x1), false, x2, y2, atan2(y1 - y2, x1 - x2)) AS (leaves, x, y, angle)""",
    )
    vertex_window = f"OVER (PARTITION BY {', '.join(within)}, x, y ORDER BY angle {'DESC' if around_city else ''})"
    neighbour = f"coalesce(lead(struct(node, leaves)) {vertex_window}, first(struct(node, leaves)) {vertex_window})"
    unclosed_error = (
        "raise_error('The outline does not close behind the edge ' || to_json(node))"
    )
    links = (
        rays.selectExpr("*", f"{neighbour} AS neighbour")
        .filter("NOT leaves")
        .selectExpr(
            "node", f"if(neighbour.leaves, neighbour.node, {unclosed_error}) AS next"
        )
    )
    return rank_cycles(links).select("node.*", "cycle", "steps")


def _build_rings(boundary_edges: DataFrame) -> DataFrame:
    """Build simple rings, keeping areas that meet at a point separate and splitting self-touching cycles."""
    cycles = _trace_boundary_cycles(boundary_edges, ["city_id"], around_city=True)
    self_touching = (
        cycles.groupBy("cycle", "x1", "y1")
        .count()
        .filter("count > 1")
        .select("cycle")
        .distinct()
    )
    self_touching = snapshot(self_touching, "revisiting-walks")
    if self_touching.isEmpty():
        return cycles
    split_rings = _trace_boundary_cycles(
        cycles.join(self_touching, "cycle", "left_semi"), ["cycle"], around_city=False
    )
    return cycles.join(self_touching, "cycle", "left_anti").unionByName(split_rings)


def _numbered(rings: DataFrame) -> DataFrame:
    """Return `n_vertices`, `ring_idx` and `outer_idx` per `cycle`. Holes map to their smallest enclosing outer ring."""
    x1, y1, x2, y2 = (f"CAST({column} AS DECIMAL(15))" for column in EDGE_COLUMNS)
    ring_stats = rings.groupBy("city_id", "cycle").agg(
        expr(f"sum({x1} * {y2} - {x2} * {y1}) AS area"),
        count("*").alias("n_vertices"),
        collect_salt_mask("steps"),
    )
    ranked = with_group_position(
        ring_stats, ["city_id"], [F.abs("area").desc(), "cycle"]
    )
    ranked = ranked.selectExpr(
        "* EXCEPT (position, group_size)", "int(position) AS ring_idx"
    )
    outer_rings = explode_salts(
        ranked.filter("area > 0").selectExpr("cycle", "salts", "ring_idx AS polygon")
    )
    index = PolygonIndex.of(
        join_salted_groups(rings, outer_rings, ["cycle"], "steps").dropna(),
        within=["city_id"],
    )
    holes = (
        ranked.filter("area < 0")
        .select("cycle", "cycle.*")
        .selectExpr("city_id", "cycle", *_MIDPOINT)
    )
    enclosing_rings = (
        index.containing(holes).groupBy("cycle").agg(F.max("polygon").alias("host"))
    )
    return ranked.join(enclosing_rings, "cycle", "left").selectExpr(
        "cycle",
        "salts",
        "n_vertices",
        "ring_idx",
        "coalesce(host, ring_idx) AS outer_idx",
    )


def trace_outlines(features: DataFrame) -> DataFrame:
    """Return one row per ring and vertex of each city's outline, treating edges as straight in lon/lat.

    Areas that meet only at points are separate, and no ring touches itself. Rings are numbered by descending area,
    and a hole references its outer ring in `outer_idx`. Vertices are numbered from the westernmost, then southernmost:
    counter-clockwise on outer rings and clockwise on holes. Coordinates are rounded to eleven decimals.
    """
    points = boundaries.vertices(
        boundaries.deduplicate_geometries(features, within=["city_id"])
    )
    x, y = (
        f"bigint(rint({degrees} * {_UNITS_PER_DEGREE}))" for degrees in ("lon", "lat")
    )
    edges = snapshot(boundaries.build_edges(points, x, y), "ward-edges")
    rings = _build_rings(
        _extract_boundary_edges(
            snapshot(_split_edges_at_intersections(edges), "edge-pieces")
        )
    )
    return join_salted_groups(
        rings, explode_salts(_numbered(rings)), ["cycle"], "steps"
    ).selectExpr(
        "city_id",
        "ring_idx",
        "int(pmod(-steps, n_vertices)) AS vertex_idx",
        "outer_idx",
        f"x1 / {_UNITS_PER_DEGREE} AS lon",
        f"y1 / {_UNITS_PER_DEGREE} AS lat",
    )
