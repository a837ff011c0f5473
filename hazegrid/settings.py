"""Thresholds and parameters for validation, reliability checks and alignment."""

from dataclasses import dataclass
from typing import NamedTuple

Range = tuple[float, float]


class Box(NamedTuple):
    """A bounding box in WGS84 degrees, with inclusive bounds."""

    lat_min: float
    lat_max: float
    lon_min: float
    lon_max: float


@dataclass(frozen=True)
class Settings:
    """Parameters shared by the jobs. The defaults are chosen for India; ranges are inclusive."""

    valid_box: Box = Box(lat_min=6.0, lat_max=37.5, lon_min=68.0, lon_max=97.5)
    pm25_range: Range = (0.0, 1000.0)  # µg/m³
    population_range: Range = (0.0, 50_000.0)  # people per source cell
    time_formats: tuple[
        str, ...
    ] = ()  # Spark datetime patterns for non-ISO timestamps, parsed as UTC
    min_completeness: float = (
        0.5  # minimum fraction of days reported for a monthly mean to be reliable
    )
    resolution_m: float = 100.0  # cell size of the city grids
    padding_cells: int = 2  # margin around a boundary's envelope
    grid_on_all_corners: bool = (
        False  # fit grids around all four corners of the envelope, not just two
    )
    low_match_share: float = (
        0.5  # flag a city if the fraction of its station-months with a ground value is below this
    )
    population_by_area: bool = (
        False  # use area-weighted regridding instead of interpolating and rescaling
    )
    raster_store: str = (
        ""  # directory of city rasters organised by location, so that jobs read only their windows
    )

    def __post_init__(self) -> None:
        if not self.resolution_m > 0:
            raise ValueError(f"resolution_m must be positive, got {self.resolution_m}")
        if not 0 <= self.min_completeness <= 1:
            raise ValueError(
                f"min_completeness must lie between 0 and 1, got {self.min_completeness}"
            )


DEFAULTS = Settings()
