"""Validated alignment inputs, read from either the raw national tables or the ingestion stage's output."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import replace
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from hazegrid.functions.projection import WGS84
from hazegrid.operators import (
    boundaries,
    cubes,
    monthly,
    quality,
    rasters,
    readings,
    stations,
)
from hazegrid.operators.rasters import GEOREFERENCE_COLUMNS, Raster
from hazegrid.session import once
from hazegrid.settings import DEFAULTS, Settings
from hazegrid.sources import tables
from hazegrid.storage import (
    Bookmark,
    checkpoint,
    checkpoint_and_sum,
    is_write_complete,
    new_scratch_path,
    snapshot,
)


class Inputs(ABC):
    """Base class for alignment inputs. Each input is loaded lazily, so a job reads only the tables that it uses."""

    def __init__(self, spark: SparkSession, settings: Settings) -> None:
        self.spark = spark
        self.settings = settings

    @property
    @abstractmethod
    def stations(self) -> DataFrame:
        """The usable stations."""

    @property
    @abstractmethod
    def monthly_means(self) -> DataFrame:
        """The monthly means of the unflagged readings."""

    @property
    @abstractmethod
    def boundaries(self) -> DataFrame:
        """The parsed boundary rows, including rejected rows."""

    @property
    @abstractmethod
    def population_cells(self) -> DataFrame:
        """All population raster cells, with invalid values masked."""

    @property
    @abstractmethod
    def population(self) -> Raster:
        """The masked population rasters, packed into segments for resampling."""

    @property
    @abstractmethod
    def satellite(self) -> Raster:
        """The masked monthly satellite layers, packed into segments for resampling."""


class RawInputs(Inputs):
    """Inputs loaded from the national tables in `data_dir` and validated on read."""

    def __init__(
        self, spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
    ) -> None:
        super().__init__(spark, settings)
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        return tables.read_table(self.spark, self.data_dir, name)

    @once
    def parsed_stations(self) -> DataFrame:
        return stations.parse(tables.read_stations(self.spark, self.data_dir))

    @once
    def stations(self) -> DataFrame:
        return stations.get_usable_stations(
            stations.validate(self.parsed_stations, self.settings)
        )

    @once
    def parsed_readings(self) -> DataFrame:
        return readings.parse(
            tables.read_readings(self.spark, self.data_dir), self.settings
        )

    @once
    def usable_readings(self) -> DataFrame:
        return readings.get_valid_readings(self.parsed_readings, self.settings)

    @once
    def monthly_means(self) -> DataFrame:
        return monthly.compute_means(
            self.usable_readings, self.settings.min_completeness
        )

    @once
    def boundaries(self) -> DataFrame:
        return boundaries.parse(self.table("boundaries"))

    @once
    def satellite_cells(self) -> DataFrame:
        return rasters.validate(
            self.table("satellite_cells"), "pm25", self.settings.pm25_range
        )

    @once
    def cube_axes(self) -> DataFrame:
        return snapshot(cubes.build_axis_indices(self.satellite_cells), "cube-axes")

    @once
    def satellite(self) -> Raster:
        cube = cubes.as_raster(self.satellite_cells, self.cube_axes)
        return replace(cube, grids=checkpoint(cube.grids))

    @once
    def raster_headers(self) -> DataFrame:
        return rasters.parse_headers(self.table("raster_grids"))

    def grids_of(self, layer: str) -> DataFrame:
        return self.raster_headers.filter(col("layer") == layer).drop("layer")

    @once
    def population_cells(self) -> DataFrame:
        raw_raster = Raster(
            self.grids_of("population"),
            rasters.pack_segments(self.table("population_cells"), "people"),
        )
        return rasters.validate(
            raw_raster.cells("people"), "people", self.settings.population_range
        )

    @once
    def population(self) -> Raster:
        masked_cells = rasters.validate(
            self.table("population_cells"), "people", self.settings.population_range
        )
        return Raster(
            self.grids_of("population"), rasters.pack_segments(masked_cells, "people")
        )

    @once
    def land_use(self) -> Raster:
        return Raster(
            self.grids_of("land_use"),
            rasters.split_strips(self.table("land_use_strips"), "classes"),
        )


class RasterStoreInputs(RawInputs):
    """`RawInputs` that loads rasters from `settings.raster_store`, reading only the city windows.

    A missing raster is validated, packed and written on first use. An existing raster is reused without checking its
    source table. Raises `ValueError` if it was masked with a valid range that differs from the current settings.
    """

    RASTERS = ("satellite", "population", "land_use")

    def __init__(self, spark: SparkSession, data_dir: str, settings: Settings) -> None:
        super().__init__(spark, data_dir, settings)
        self.folder = settings.raster_store or new_scratch_path(spark, "rasters")
        self._ranges = {
            "satellite": [*settings.pm25_range],
            "population": [*settings.population_range],
            "land_use": [],
        }

    def _label(self, name: str) -> Bookmark:
        return Bookmark(self.spark, f"{self.folder}/{name}/label")

    def store(self, name: str) -> None:
        self._label(name).write(valid=None)
        getattr(RawInputs(self.spark, self.data_dir, self.settings), name).save(
            f"{self.folder}/{name}"
        )
        self._label(name).write(valid=self._ranges[name])

    def _placed(self, name: str) -> Raster:
        if (stored_range := self._label(name).read("valid", None)) is None:
            self.store(name)
        elif stored_range != self._ranges[name]:
            raise ValueError(
                f"{self.folder}/{name} was masked to the range {stored_range}; run store_city_rasters again."
            )
        return Raster.load(
            self.spark, f"{self.folder}/{name}", in_degrees=name == "satellite"
        )

    @once
    def satellite(self) -> Raster:
        return self._placed("satellite")

    @once
    def population(self) -> Raster:
        return self._placed("population")

    @once
    def land_use(self) -> Raster:
        return self._placed("land_use")


def open_inputs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> RawInputs:
    """Return the inputs for the national tables, using the raster store if one is configured."""
    return (RasterStoreInputs if settings.raster_store else RawInputs)(
        spark, data_dir, settings
    )


def read_stored(spark: SparkSession, interim_dir: str, name: str) -> DataFrame:
    """Read a table written by the ingestion stage."""
    path = f"{interim_dir}/{name}"
    if not is_write_complete(spark, path):
        raise FileNotFoundError(
            f"{path} is absent or incomplete; run the ingestion stage first."
        )
    return spark.read.parquet(path)


class StoredInputs(Inputs):
    """Inputs loaded from the ingested tables in `interim_dir` and boundary rows with `crs` and `geojson` strings.

    `read` returns a table by name, and may materialise it first. Raster reads are limited to the city windows.
    """

    def __init__(
        self,
        interim_dir: str,
        boundary_rows: DataFrame,
        settings: Settings,
        read: Callable[[str], DataFrame] | None = None,
    ) -> None:
        super().__init__(boundary_rows.sparkSession, settings)
        self.interim_dir = interim_dir
        self.boundary_rows = boundary_rows
        self._read = cache(read or partial(read_stored, self.spark, interim_dir))

    def table(self, name: str) -> DataFrame:
        return self._by_city(self._read(name))

    def _by_city(self, df: DataFrame) -> DataFrame:
        return df

    def _raster(self, name: str, value_column: str, layer_key: list[str]) -> Raster:
        def pack_cells(cells: DataFrame) -> DataFrame:
            return rasters.pack_segments(
                self._by_city(cells).filter(isnotnull(value_column)),
                value_column,
                layer_key,
            )

        self._read(f"{name}_cells")
        grids = self.table(f"{name}_grids").select(*layer_key, *GEOREFERENCE_COLUMNS)
        grids, [n_projected] = checkpoint_and_sum(
            grids, f"int(width > 0 AND epsg IS DISTINCT FROM {WGS84})"
        )
        return Raster.stored(
            grids,
            f"{self.interim_dir}/{name}_cells",
            pack_cells,
            in_degrees=not n_projected,
        )

    @once
    def stations(self) -> DataFrame:
        return stations.get_usable_stations(self.table("stations"))

    @once
    def monthly_means(self) -> DataFrame:
        return monthly.compute_means(
            quality.drop_flagged(self.table("readings")), self.settings.min_completeness
        )

    @once
    def boundaries(self) -> DataFrame:
        return boundaries.parse(self.boundary_rows)

    @once
    def population_cells(self) -> DataFrame:
        return self.table("population_cells")

    @once
    def population(self) -> Raster:
        return self._raster("population", "people", ["city_id"])

    @once
    def satellite(self) -> Raster:
        return self._raster("satellite", "pm25", ["city_id", "month"])


class PackageInputs(StoredInputs):
    """Ingested tables filtered to the selected `packages`. The package name is used as `city_id`."""

    def __init__(
        self,
        interim_dir: str,
        features: DataFrame,
        packages: DataFrame,
        settings: Settings,
    ) -> None:
        self.packages = packages
        super().__init__(
            interim_dir,
            self._by_city(features).withColumnRenamed("feature_idx", "feature_id"),
            settings,
        )

    def _by_city(self, df: DataFrame) -> DataFrame:
        return df.join(self.packages, "package", "left_semi").withColumnRenamed(
            "package", "city_id"
        )

    def table(self, name: str) -> DataFrame:
        df = super().table(name)
        return (
            df.fillna(WGS84, "epsg") if name.endswith("_grids") else df
        )  # Default for files without a CRS

    @once
    def monthly_means(self) -> DataFrame:
        valid_readings = quality.drop_flagged(self.table("readings"))
        return monthly.compute_means(
            valid_readings, self.settings.min_completeness, within=["city_id"]
        )
