"""Manifest-based ingestion of files with arbitrary names and locations.

A *manifest* is a Parquet or CSV table with one row per file or directory: its `path`, its `source` (stations, readings,
satellite, population or boundary), its `city_id`, and a `position` that orders files within a source. The file
extension determines how each file is read.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnotnull,
    lit,
    nullif,
    struct,
    when,
)

from hazegrid.operators.salting import with_group_aggregates
from hazegrid.sources import files, geojson
from hazegrid.sources.files import FILE_KEY
from hazegrid.storage import checkpoint, require_path, save

SOURCES = ("stations", "readings", "satellite", "population", "boundary")
MONTHLY_FOLDER = "monthly"


def has_suffix(pattern: str) -> Column:
    return col("uri").rlike(rf"(?i)\.({pattern})\z")


def read_table_at(spark: SparkSession, path: str, description: str) -> DataFrame:
    """Read a Parquet table, or a CSV file with a header row."""
    uri = require_path(spark, path, description)
    return (
        spark.read.csv(uri, header=True)
        if path.lower().endswith(".csv")
        else spark.read.parquet(uri)
    )


class Manifest:
    """A manifest expanded into a listing for the file scans, with the city ID as the `package`.

    When a city has alternative inputs for a source, only one is `chosen`: a CSV archive over a JSON one, a NetCDF cube
    over monthly GeoTIFFs, and the first of its population rasters.
    """

    def __init__(self, entries_df: DataFrame) -> None:
        if invalid_entry := entries_df.filter(
            ~coalesce(col("source").isin(*SOURCES), lit(False))
        ).first():
            raise ValueError(
                f"{invalid_entry.path} has the source {invalid_entry.source!r}; use one of {', '.join(SOURCES)}."
            )
        self._city_type = entries_df.schema["city_id"].dataType
        listing_df = files.list_named(
            entries_df.selectExpr(
                "path",
                "source",
                "bigint(position)",
                "coalesce(string(city_id), '') AS package",
            )
        )
        listing_df = listing_df.groupBy("package", "source", "uri", "path", "size").agg(
            F.min("position").alias("position")
        )
        is_layer = (col("source") == "satellite") & ~has_suffix("nc")
        is_fallback = is_layer | ((col("source") == "readings") & has_suffix("json"))
        tiebreaker = when(col("source") == "population", struct("position", "uri"))
        ranked_df = listing_df.withColumns(
            {
                "path": when(
                    is_layer, concat(lit(f"{MONTHLY_FOLDER}/"), "path")
                ).otherwise(col("uri")),
                "rank": when(
                    isnotnull("size"),
                    struct(is_fallback.alias("is_fallback"), tiebreaker.alias("turn")),
                ),
            }
        )
        best_rank_df = with_group_aggregates(
            ranked_df, ["package", "source"], "uri", F.min("rank").alias("best")
        )
        self.listing = checkpoint(
            best_rank_df.selectExpr("* EXCEPT (rank, best)", "rank = best AS chosen")
        )

    def chosen(self, source: str) -> DataFrame:
        return self.listing.filter(col("chosen") & (col("source") == source))

    def by_city(self, scanned_df: DataFrame) -> DataFrame:
        """Convert a scan's `package` column back to `city_id`."""
        return scanned_df.withColumn(
            "city_id", nullif("package", lit("")).cast(self._city_type)
        ).drop("package")

    def status(self, source: str, scanned_files_df: DataFrame) -> DataFrame:
        """Return the `status` (ok, missing, failed or skipped) and `reason` for every file of a source."""
        errors_df = scanned_files_df.groupBy(*FILE_KEY).agg(
            F.min("error").alias("error"), lit(True).alias("scanned")
        )
        status_expr = """CASE WHEN size IS NULL THEN struct('missing', 'nothing lies at this path')
                          WHEN NOT chosen THEN struct('skipped', 'another file of the city is used instead')
                          WHEN error IS NOT NULL THEN struct('failed', error AS col2)
                          WHEN scanned THEN struct('ok', NULL)
                          ELSE struct('skipped', 'not a dated GeoTIFF') END"""
        joined_df = self.by_city(
            self.listing.filter(col("source") == source).join(
                errors_df, FILE_KEY, "left"
            )
        )
        return joined_df.selectExpr(
            "city_id",
            "source",
            "uri",
            f"inline(array({status_expr})) AS (status, reason)",
        )


def read_boundaries(
    spark: SparkSession, path: str, report_dir: str, city_id: str | None = None
) -> DataFrame:
    """Read boundaries from a boundary table, the GeoJSON files in a manifest, or a single GeoJSON file.

    For a manifest, each file's status is written to `report_dir/boundary_files`. A single file must be readable; its
    features are assigned to `city_id` if given, and otherwise use their own `city_id` property.
    """
    if path.lower().endswith((".geojson", ".json")):
        scan = geojson.scan(files.list_files(spark, path, "the boundary file"))
        if failed_file := scan.files.filter("error IS NOT NULL").first():
            raise ValueError(
                f"The boundary file {path} is unreadable: {failed_file.error}"
            )
        features_df = scan.rows.withColumn(
            "city_id", col("properties.city_id") if city_id is None else lit(city_id)
        )
        if not features_df.filter("city_id IS NULL").isEmpty():
            raise ValueError(
                f"Name the city of {path}, or give each of its features the property city_id."
            )
    else:
        df = read_table_at(spark, path, "the boundary table")
        if "geojson" in df.columns:
            return df
        manifest = Manifest(df.filter("source = 'boundary'"))
        scan = geojson.scan(manifest.chosen("boundary"))
        save(manifest.status("boundary", scan.files), f"{report_dir}/boundary_files")
        features_df = manifest.by_city(scan.rows)
    return features_df.selectExpr(
        "xxhash64(path, feature_idx) AS feature_id",
        "city_id",
        "ward_name",
        "crs",
        "geojson",
    )
