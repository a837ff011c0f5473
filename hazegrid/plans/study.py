"""Aligned intermediate datasets derived from a set of inputs and shared by all spatial jobs."""

from functools import partial
from operator import attrgetter
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from hazegrid.operators import (
    boundaries,
    calibration,
    exposure,
    grids,
    masks,
    population,
    sampling,
    station_months,
)
from hazegrid.operators.boundaries import FEATURE_KEY
from hazegrid.operators.overlaps import regrid_to_raster
from hazegrid.operators.patches import Patches, compute_source_windows
from hazegrid.operators.rasters import Raster
from hazegrid.operators.tiles import Tiles
from hazegrid.plans.inputs import Inputs, open_inputs
from hazegrid.session import once, run_concurrently
from hazegrid.settings import DEFAULTS, Settings
from hazegrid.storage import checkpoint, checkpoint_and_sum


class Study:
    """Grids, aligned rasters and station samples for all cities at once.

    Properties are built lazily. Small, widely reused datasets are checkpointed. Cell-level data never is: it is
    expanded from tiles on demand. The monthly means include the archive's own coordinates only when `ground_positions`
    is set, since those columns would needlessly widen the largest shuffle in most jobs.
    """

    def __init__(self, inputs: Inputs, ground_positions: bool = False) -> None:
        self.inputs = inputs
        self.ground_positions = ground_positions
        self.spark = inputs.spark
        self.settings = inputs.settings

    @classmethod
    def from_tables(
        cls, spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
    ) -> Self:
        return cls(open_inputs(spark, data_dir, settings))

    def together(self, *attr_names: str) -> list:
        """Evaluate the named attributes concurrently and return their values in order."""
        return run_concurrently(
            self.spark, *(partial(attrgetter(name), self) for name in attr_names)
        )

    # Grids

    @once
    def features(self) -> DataFrame:
        return boundaries.get_valid_features(self.inputs.boundaries)

    @once
    def vertices(self) -> DataFrame:
        return checkpoint(
            boundaries.vertices(
                self.features.select(*FEATURE_KEY, "source_epsg", "polygons")
            )
        )

    @once
    def envelopes(self) -> DataFrame:
        return boundaries.envelopes(self.vertices)

    @once
    def common_tiles(self) -> Tiles:
        common_grids = grids.common_grids(self.envelopes, self.settings)
        common_grids, [n_cells] = checkpoint_and_sum(
            common_grids, "bigint(width) * height"
        )
        return Tiles.over(
            common_grids, grids.estimate_tasks_for_cells(self.spark, n_cells)
        )

    @once
    def common_grids(self) -> DataFrame:
        return self.common_tiles.grids.select(grids.GRID_COLUMNS)

    @once
    def projected_vertices(self) -> DataFrame:
        return checkpoint(
            boundaries.project_vertices(
                self.vertices, self.envelopes.select("city_id", "epsg")
            )
        )

    @once
    def crop_windows(self) -> DataFrame:
        return checkpoint(
            grids.crop_windows(*self.together("projected_vertices", "common_grids"))
        )

    @once
    def clipped_grids(self) -> DataFrame:
        return grids.clipped_grids(self.crop_windows)

    @once
    def clipped_tiles(self) -> Tiles:
        return Tiles.over(self.clipped_grids, self.common_tiles.tasks)

    @once
    def padded_tiles(self) -> Tiles:
        """The cells of `common_tiles`, retiled to match `clipped_tiles` so that both can read the same patches."""
        return Tiles.over(
            grids.reindex_to_clipped_origin(self.crop_windows), self.common_tiles.tasks
        )

    @once
    def mask_words(self) -> DataFrame:
        return masks.rasterise(self.projected_vertices, self.clipped_grids)

    @once
    def city_tiles(self) -> Tiles:
        """The clipped grids, masked to the city boundaries."""
        return self.clipped_tiles.clip(
            checkpoint(masks.build_tile_masks(self.mask_words))
        )

    # Aligned rasters

    @once
    def months(self) -> DataFrame:
        """The months for which each city has a satellite layer."""
        return self.inputs.satellite.grids.select("city_id", "month")

    @once
    def satellite_patches(self) -> Patches:
        tiles, raster = self.together("clipped_tiles", "inputs.satellite")
        return tiles.patches(raster, "pm25")

    @once
    def satellite_tiles(self) -> Tiles:
        tiles, patches = self.together("city_tiles", "satellite_patches")
        return tiles.read(patches)

    @once
    def population_raster(self) -> Raster:
        """The source population raster, regridded by area onto the common grids if `population_by_area` is set."""
        if self.settings.population_by_area:
            return regrid_to_raster(*self.together("common_tiles", "inputs.population"))
        return self.inputs.population

    @once
    def footprint_windows(self) -> DataFrame:
        return checkpoint(
            population.footprint_windows(
                *self.together("common_grids", "population_raster")
            )
        )

    @once
    def population_windows(self) -> DataFrame:
        tiles, raster = self.together("padded_tiles", "population_raster")
        return checkpoint(compute_source_windows(tiles.grids, raster, tiles.tasks))

    @once
    def population_source(self) -> Raster:
        """The population raster cropped to the city windows, read once for both the footprints and the patches."""
        windows = self.together("footprint_windows", "population_windows")
        return self.population_raster.cut_out(*windows)

    @once
    def footprint_totals(self) -> DataFrame:
        source = self.population_source
        return checkpoint(
            population.compute_footprint_totals(
                self.footprint_windows, source, self.common_tiles.tasks
            )
        )

    @once
    def population_patches(self) -> Patches:
        source = self.population_source
        return Patches.gather(self.population_windows, source, "people", "bilinear")

    @once
    def resampled_totals(self) -> DataFrame:
        patches = self.population_patches
        return checkpoint(
            population.compute_resampled_totals(self.padded_tiles.read(patches).cells())
        )

    @once
    def population_scale(self) -> DataFrame:
        """Scale factors computed on the full common grid, so that clipping drops population outside the boundary."""
        return population.compute_scale_factors(
            *self.together("footprint_totals", "resampled_totals")
        )

    @once
    def population_tiles(self) -> Tiles:
        tiles, scale_factors, patches = self.together(
            "city_tiles", "population_scale", "population_patches"
        )
        return tiles.annotate(scale_factors).read(patches)

    @once
    def resident_tiles(self) -> Tiles:
        """Like `population_tiles`, but left-joined: cities without a population raster are kept with null `people`."""
        tiles, scale_factors, patches = self.together(
            "city_tiles", "population_scale", "population_patches"
        )
        return tiles.annotate(scale_factors).read(patches, "left")

    @once
    def exposure_tiles(self) -> Tiles:
        """Tiles with monthly `pm25` and rescaled `people`."""
        tiles, patches = self.together("resident_tiles", "satellite_patches")
        return tiles.read(patches)

    @once
    def weighted_tiles(self) -> Tiles:
        """Like `exposure_tiles`, but without rescaling `people`. Saves a pass and leaves weighted means unchanged."""
        tiles, patches = self.together("satellite_tiles", "population_patches")
        return tiles.read(patches, "left")

    @once
    def ward_masks(self) -> DataFrame:
        return checkpoint(masks.build_tile_ward_masks(self.mask_words))

    @once
    def ward_tiles(self) -> Tiles:
        """Like `exposure_tiles`, but each tile is repeated for every ward it intersects and masked to that ward."""
        ward_masks, pm25, people, scale_factors = self.together(
            "ward_masks", "satellite_patches", "population_patches", "population_scale"
        )
        return (
            self.clipped_tiles.annotate(scale_factors)
            .read(pm25)
            .read(people, "left")
            .join(ward_masks)
        )

    # Stations

    @once
    def stations(self) -> DataFrame:
        """The valid stations of aligned cities, with their position and cell indices on the clipped grid."""
        return checkpoint(
            sampling.with_cell_indices(
                sampling.place(self.inputs.stations, self.clipped_grids)
            )
        )

    @once
    def population_samples(self) -> DataFrame:
        """One row per station, with `population_at_station`."""
        tiles, stations = self.together("population_tiles", "stations")
        return checkpoint(
            sampling.sample(
                stations, tiles.cells_at(stations), "people", "population_at_station"
            )
        )

    @once
    def satellite_samples(self) -> DataFrame:
        """One row per station for each of its city's satellite months, with `satellite_pm25`."""
        tiles, stations = self.together("satellite_tiles", "stations")
        stations_by_month = sampling.expand_by_month(stations, self.months, "row_id")
        return sampling.sample(
            stations_by_month, tiles.cells_at(stations), "pm25", "satellite_pm25"
        )

    @once
    def monthly_means(self) -> DataFrame:
        means = self.inputs.monthly_means
        return checkpoint(
            means if self.ground_positions else means.drop("latitude", "longitude")
        )

    @once
    def station_months(self) -> DataFrame:
        """`satellite_samples` joined with the monthly ground measurements."""
        return checkpoint(
            station_months.join_ground(
                *self.together("satellite_samples", "monthly_means")
            )
        )

    @once
    def station_months_with_population(self) -> DataFrame:
        monthly_samples, population_samples = self.together(
            "station_months", "population_samples"
        )
        join_keys = ["city_id", "row_id"]
        return monthly_samples.join(
            population_samples.select(*join_keys, "population_at_station"), join_keys
        )

    @once
    def pairs(self) -> DataFrame:
        return calibration.pairs(self.station_months)

    # Cities

    @once
    def exposures(self) -> DataFrame:
        """Each city's `exposure_pm25` by month."""
        return checkpoint(
            exposure.compute_exposure(self.weighted_tiles.cells()).select(
                "city_id", "month", "exposure_pm25"
            )
        )

    @once
    def gaps(self) -> DataFrame:
        return exposure.network_gap(*self.together("exposures", "station_months"))
