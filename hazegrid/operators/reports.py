"""Build the data-quality report in long format, with one row per source and metric.

Its columns are `source`, `source_type`, `position`, `metric`, `value`, `is_check`, `pct` and `note`. A *check* counts
bad records, and `pct` is their percentage. Functions take validated tables; `by` gives a separate report per group.
"""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, expr, isnotnull, max_by, min_by

from hazegrid.functions import calendar
from hazegrid.functions.flags import has_column
from hazegrid.functions.formulas import sum_or_zero
from hazegrid.operators import cubes, monthly, rasters, readings, stations
from hazegrid.settings import DEFAULTS
from hazegrid.sources.headers import READING_LAYOUT, STATION_LAYOUT, TableLayout

SATELLITE_SOURCE = "SatPM"
POPULATION_SOURCE = "WorldPop"
_LOW_COMPLETENESS = "station_months_below_completeness_threshold"

_PERCENT_OF_RECORDS_EXPRS = {
    "tabular": "round(try_divide(100D * {check}, records_in), 1)",
    "raster": "coalesce(round(try_divide(100D * {check}, n_cells), 3), 0D)",
}


def _unpivot_metrics(
    totals: DataFrame,
    by: Sequence[str],
    source: str,
    source_type: str,
    metrics: Sequence[str],
    checks: Sequence[str],
    notes: Mapping[str, str],
) -> DataFrame:
    structs = ", ".join(
        f"""struct({position} AS position, '{metric}' AS metric, double(`{metric}`) AS value,
                   {metric in checks} AS is_check,
                   {_PERCENT_OF_RECORDS_EXPRS[source_type].format(check=metric) if metric in checks else "double(NULL)"} AS pct,
                   string({notes.get(metric, "NULL")}) AS note)"""
        for position, metric in enumerate(metrics)
    )
    return totals.selectExpr(
        *by,
        f"'{source}' AS source",
        f"'{source_type}' AS source_type",
        f"inline(array({structs}))",
    )


def _row_count_exprs(flags: Sequence[str], layout: TableLayout) -> list[Column]:
    return [
        count("*").alias("records_in"),
        count("*").alias("records_out"),  # validation flags rows but never drops them
        *(count_if(flag).alias(flag) for flag in flags),
        *(
            count_if(~has_column(name)).alias(f"without_{name}")
            for name in layout.required
        ),
    ]


def _missing_columns_note_expr(layout: TableLayout) -> str:
    names = ", ".join(
        f"if(without_{name} > 0, '{name}', NULL)" for name in layout.required
    )
    return f"'Required columns are absent: ' || nullif(concat_ws(', ', {names}), '')"


def station_metrics(validated: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the station registry's row and flag counts, with notes on missing columns and duplicate coordinates."""
    totals = validated.groupBy(*by).agg(
        *_row_count_exprs(stations.FLAGS, STATION_LAYOUT)
    )
    notes = {
        "records_in": _missing_columns_note_expr(STATION_LAYOUT),
        "_flag_duplicate_location": """if(_flag_duplicate_location > 0,
            'Stations share coordinates: either they stand on one mast, or a position was entered twice.', NULL)""",
    }
    metrics = ["records_in", "records_out", *stations.FLAGS]
    return _unpivot_metrics(
        totals, by, stations.SOURCE, "tabular", metrics, stations.FLAGS, notes
    )


def reading_metrics(
    validated: DataFrame,
    by: Sequence[str] = (),
    min_completeness: float = DEFAULTS.min_completeness,
) -> DataFrame:
    """Return row counts, flag counts and station-month completeness metrics for the readings.

    Flags are pre-aggregated by location and month, so completeness needs no second pass over the archive.
    """
    months = (
        readings.with_calendar(validated)
        .groupBy(*by, *monthly.LOCATION_MONTH_KEY)
        .agg(
            *_row_count_exprs(readings.FLAGS, READING_LAYOUT),
            (
                calendar.count_distinct_days("day") / calendar.days_in_month("month")
            ).alias("completeness"),
        )
    )
    count_columns = [
        name
        for name in months.columns
        if name not in (*by, *monthly.LOCATION_MONTH_KEY, "completeness")
    ]
    is_station_month = isnotnull("location_id") & isnotnull("month")
    totals = months.groupBy(*by).agg(
        *(sum_or_zero(name).alias(name) for name in count_columns),
        count_if(is_station_month).alias("station_months"),
        count_if(is_station_month & (col("completeness") < min_completeness)).alias(
            _LOW_COMPLETENESS
        ),
    )
    notes = {
        "records_in": _missing_columns_note_expr(READING_LAYOUT),
        _LOW_COMPLETENESS: f"""if({_LOW_COMPLETENESS} > 0,
            'These months have readings on under {min_completeness:.0%} of their days. They are kept.', NULL)""",
    }
    metrics = [
        "records_in",
        "records_out",
        *readings.FLAGS,
        "station_months",
        _LOW_COMPLETENESS,
    ]
    return _unpivot_metrics(
        totals,
        by,
        readings.SOURCE,
        "tabular",
        metrics,
        [*readings.FLAGS, _LOW_COMPLETENESS],
        notes,
    )


def satellite_metrics(validated: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return masked cell counts and value statistics for the satellite cubes, with a note on their date range."""
    totals = cubes.profile(validated, by).withColumnRenamed("n_missing", "n_nan")
    checks = ["n_nan", "n_out_of_range"]
    notes = {
        "n_months": "'The layers run from ' || first_month || ' to ' || last_month || '.'"
    }
    metrics = ["n_cells", *checks, "min", "max", "mean", "n_months"]
    return _unpivot_metrics(
        totals, by, SATELLITE_SOURCE, "raster", metrics, checks, notes
    )


def population_metrics(validated: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return masked cell counts, the value range and the total for the population rasters."""
    renames = {"n_missing": "n_nodata", "total": "total_population_sum"}
    totals = rasters.profile(validated, "people", by).withColumnsRenamed(renames)
    checks = ["n_nodata", "n_out_of_range"]
    notes = {
        "total_population_sum": "'Compare this with the census figure for the area that the raster covers.'"
    }
    metrics = ["n_cells", *checks, "min", "max", "total_population_sum"]
    return _unpivot_metrics(
        totals, by, POPULATION_SOURCE, "raster", metrics, checks, notes
    )


def quality_report(
    validated: Mapping[str, DataFrame],
    min_completeness: float = DEFAULTS.min_completeness,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute and union the metrics for all tables in `validated`, which is keyed by source name."""
    metric_functions = {
        stations.SOURCE: station_metrics,
        readings.SOURCE: partial(reading_metrics, min_completeness=min_completeness),
        SATELLITE_SOURCE: satellite_metrics,
        POPULATION_SOURCE: population_metrics,
    }
    return reduce(
        DataFrame.union,
        (metric_functions[source](df, by) for source, df in validated.items()),
    )


def summarise_top_issues(report: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each source's record count and the check with the most failures. Ties go to the check listed first."""
    severity = expr("if(is_check, struct(value, -position), NULL)")
    return report.groupBy(*by, "source", "source_type").agg(
        min_by("value", "position").cast("bigint").alias("n_records"),
        max_by("metric", severity).alias("key_concern"),
        max_by("value", severity).cast("bigint").alias("concern_count"),
    )


def summarise_totals(report: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each source's record count and `n_flags`, its total number of masked cells or row flags."""
    return report.groupBy(*by, "source").agg(
        min_by("value", "position").cast("bigint").alias("n_records"),
        expr(
            f"bigint(sum(if(is_check AND metric != '{_LOW_COMPLETENESS}', value, 0))) AS n_flags"
        ),
    )
