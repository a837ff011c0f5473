"""Standard columns for the station registry and readings archive, and the mapping from source headers."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from hazegrid.functions.flags import ABSENT_COLUMNS

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TableLayout:
    """A table's standard columns, each with its accepted aliases in priority order."""

    aliases: Mapping[str, Sequence[str]]
    required: Sequence[str]

    @property
    def columns(self) -> list[str]:
        return list(self.aliases)

    def positions(self, headers: Sequence[str | None]) -> list[int | None]:
        """Return the index of the matching header for each standard column, or None if there is no match.

        Headers are trimmed and lowercased before matching. If that leaves duplicates, the last one is used.
        """
        header_index = {
            header.strip().lower(): i
            for i, header in enumerate(headers)
            if header is not None
        }
        candidates = (
            [name.lower() for name in (column, *aliases)]
            for column, aliases in self.aliases.items()
        )
        return [
            next((header_index[name] for name in names if name in header_index), None)
            for names in candidates
        ]


# Known header aliases and required columns for station registries and readings archives.
STATION_LAYOUT = TableLayout(
    aliases={
        "station_id": ("station code", "stationid", "s.no", "sno", "id"),
        "station_name": ("station name", "monitoring station", "name"),
        "city": ("city/town/village/area", "location"),
        "state": (),
        "latitude": ("lat",),
        "longitude": ("long", "lon", "lng"),
        "station_type": ("type", "site type", "agency"),
    },
    required=("station_id", "city", "latitude", "longitude"),
)
READING_LAYOUT = TableLayout(
    aliases={
        "location_id": ("locationid", "location"),
        "city": (),
        "latitude": ("lat",),
        "longitude": ("lon", "lng"),
        "parameter": ("pollutant",),
        "value": ("measurement",),
        "unit": ("units",),
        "date": ("datetime", "date_utc", "date_local", "timestamp"),
    },
    required=("location_id", "latitude", "longitude", "parameter", "value", "date"),
)


def standardise_columns(df: DataFrame, layout: TableLayout) -> DataFrame:
    """Rename columns to their standard names. Unknown columns pass through.

    Missing standard columns are added as nulls and listed in `absent_columns`. A missing required column logs a
    warning rather than raising an error.
    """
    standard_names = {
        i: column
        for column, i in zip(layout.columns, layout.positions(df.columns))
        if i is not None
    }
    # Spark column names are case-insensitive, so suffix unselected headers that would collide with a standard name.
    suffixed_names = {
        i: f"{name}_{i}"
        for i, name in enumerate(df.columns)
        if name.lower() in layout.aliases
    }
    renamed_df = df.toDF(
        *(
            standard_names.get(i) or suffixed_names.get(i, name)
            for i, name in enumerate(df.columns)
        )
    )

    missing_cols = [
        column for column in layout.columns if column not in standard_names.values()
    ]
    if missing_required := [
        column for column in layout.required if column in missing_cols
    ]:
        log.warning("Required columns are absent: %s", ", ".join(missing_required))
    null_cols = {column: lit(None).cast("string") for column in missing_cols}
    return renamed_df.withColumns(
        {**null_cols, ABSENT_COLUMNS: lit(missing_cols).cast("array<string>")}
    )
