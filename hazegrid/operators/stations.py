"""Parse and validate the station registry, and select the stations used for alignment.

`row_id` is the row's position in the registry. `within` lists the columns that identify each registry when one table
holds several independent ones.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from hazegrid.functions import flags, projection
from hazegrid.functions.parsing import parse_number
from hazegrid.operators import quality
from hazegrid.settings import DEFAULTS, Box, Settings

SOURCE = "CPCB"
COLUMNS = [
    "station_id",
    "station_name",
    "city",
    "state",
    "latitude",
    "longitude",
    "station_type",
]
FLAGS = [
    "_flag_missing_coords",
    "_flag_out_of_bbox",
    "_flag_duplicate_station",
    "_flag_duplicate_location",
]
_POSITION = ["latitude", "longitude"]
_UTM_BOUNDS = Box(lat_min=-80.0, lat_max=84.0, lon_min=-180.0, lon_max=180.0)


def parse(raw: DataFrame) -> DataFrame:
    """Parse the coordinates of a standardised registry and add the `source` column."""
    parsed_coords = {name: parse_number(col(name).cast("string")) for name in _POSITION}
    return raw.withColumns({**parsed_coords, "source": lit(SOURCE)})


def validate(
    stations: DataFrame, settings: Settings = DEFAULTS, within: Sequence[str] = ()
) -> DataFrame:
    """Add the four data quality flags to a parsed registry without dropping any rows."""
    flagged = stations.withColumns(
        {
            "_flag_missing_coords": flags.has_missing_values(_POSITION),
            "_flag_out_of_bbox": ~flags.in_bounding_box(settings.valid_box),
        }
    )
    for flag, key_columns in (
        ("_flag_duplicate_station", ["station_id"]),
        ("_flag_duplicate_location", _POSITION),
    ):
        key = [*within, *key_columns]
        flagged = quality.flag_duplicates(
            flagged, key, quality.find_duplicate_keys(stations, key), flag
        )
        flagged = flagged.withColumn(
            flag, col(flag) & flags.has_any_column(key_columns)
        )
    return flagged


def get_usable_stations(validated: DataFrame) -> DataFrame:
    """Keep the first row per station id, if it has coordinates, so that joins on the id cannot fan out.

    Out-of-bounds and co-located stations are retained; `strictly_clean` marks those with no flags set.
    """
    return (
        validated.filter(~col("_flag_missing_coords") & ~col("_flag_duplicate_station"))
        .withColumn("strictly_clean", ~flags.any_flag(FLAGS))
        .drop(*FLAGS)
    )


def project_to_utm(points: DataFrame) -> DataFrame:
    """Project each point to its UTM zone, adding `epsg`, `x` and `y` (null where UTM is undefined)."""
    epsg = projection.utm_epsg(col("longitude"), col("latitude"))
    points_with_epsg = points.withColumn(
        "epsg", when(flags.in_bounding_box(_UTM_BOUNDS), epsg)
    )
    return projection.from_degrees(points_with_epsg, "longitude", "latitude", "epsg")
