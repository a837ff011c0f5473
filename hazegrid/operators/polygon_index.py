"""An exact point-in-polygon join using ray casting, implemented as two equi-joins.

Each bounding box is indexed in the few buckets it overlaps, on a grid with buckets about its own size. A point probes
one bucket of each size in use. Edges are indexed in horizontal bands a few edges high, and a point joins only the edges
in its own band. No row holds a whole polygon, so polygon size and vertex count are not limited.

Neither join is broadcast: each side is exploded from a small file, and the planner only sees the size of that file.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, expr, lit, struct

from hazegrid.operators.boundaries import EDGE_COLUMNS, reverse_edges_where
from hazegrid.operators.salting import (
    join_salted_groups,
    explode_salts,
    collect_salt_mask,
)
from hazegrid.storage import snapshot

_EDGES_PER_BAND = 4


@dataclass(frozen=True)
class PolygonIndex:
    """A spatial index of polygon bounding `boxes` and edge `bands`. The `within` columns are additional join keys."""

    boxes: DataFrame
    bands: DataFrame
    sizes: list[float]
    within: Sequence[str]

    @classmethod
    def of(cls, edges: DataFrame, within: Sequence[str] = ()) -> Self:
        """Build an index from the `EDGE_COLUMNS` of all rings of each `polygon`. `edges` is read twice."""
        upward_edges = reverse_edges_where(
            edges.select(*within, "polygon", *EDGE_COLUMNS).filter("y1 != y2"),
            "y1 > y2",
        )
        upward_edges = upward_edges.withColumns(
            {column: col(column).cast("double") for column in EDGE_COLUMNS}
        )
        polygon_key = [*within, "polygon"]
        observation = Observation()
        boxes = (
            upward_edges.groupBy(polygon_key)
            .agg(
                expr("min(least(x1, x2)) AS west"),
                expr("max(greatest(x1, x2)) AS east"),
                F.min("y1").alias("south"),
                F.max("y2").alias("north"),
                expr(f"{_EDGES_PER_BAND} * avg(y2 - y1) AS band_height"),
                collect_salt_mask("x1, y1"),
            )
            .withColumn(
                "size",
                expr("pow(2, ceil(log2(greatest(east - west, north - south, 1e-9))))"),
            )
        )
        boxes = snapshot(
            boxes.observe(observation, collect_set("size").alias("sizes")),
            "polygon-boxes",
        )
        band = "explode(sequence(floor((y1 - south) / band_height), floor((y2 - south) / band_height))) AS band"
        bands = join_salted_groups(
            upward_edges, explode_salts(boxes).hint("merge"), polygon_key, "x1, y1"
        ).selectExpr(*polygon_key, *EDGE_COLUMNS, band)
        return cls(
            boxes.drop("salts"),
            snapshot(bands, "polygon-bands"),
            sorted(observation.get["sizes"]),
            within,
        )

    def containing(self, points: DataFrame) -> DataFrame:
        """Return one row per point and `polygon` that contains it under the even-odd rule.

        `points` must be distinct rows with `x` and `y`. A point on an edge is treated as just east of it, or just north
        if the edge is horizontal, so it belongs to exactly one of two polygons that share the edge.
        """
        buckets = self.boxes.selectExpr(
            "*", "explode(sequence(floor(west / size), floor(east / size))) AS square_x"
        ).selectExpr(
            "*",
            "explode(sequence(floor(south / size), floor(north / size))) AS square_y",
        )
        candidates = (
            points.select(
                *self.within, "x", "y", struct(*points.columns).alias("point")
            )
            .withColumn("size", explode(lit(self.sizes).cast("array<double>")))
            .selectExpr(
                "*", "floor(x / size) AS square_x", "floor(y / size) AS square_y"
            )
            .join(buckets.hint("merge"), [*self.within, "size", "square_x", "square_y"])
            .filter("x >= west AND x <= east AND y >= south AND y < north")
            .selectExpr("*", "floor((y - south) / band_height) AS band")
        )
        crossings = candidates.join(
            self.bands.hint("merge"), [*self.within, "polygon", "band"]
        ).filter("y >= y1 AND y < y2 AND (x - x1) * (y2 - y1) < (y - y1) * (x2 - x1)")
        crossing_counts = (
            crossings.select("point.*", "polygon")
            .groupBy(*points.columns, "polygon")
            .count()
        )
        return crossing_counts.filter("count % 2 = 1").drop("count")
