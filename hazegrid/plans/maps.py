"""Map outputs for the aligned cities: overview pyramids and pollution hotspots.

If no output directory is given, jobs write to a new directory under `spark.checkpoint.dir`.
"""

from pyspark.sql import DataFrame, SparkSession

from hazegrid.operators import hotspots, pyramid
from hazegrid.plans.study import Study
from hazegrid.settings import DEFAULTS, Settings
from hazegrid.storage import new_scratch_path, save, temporary_snapshots

_EXPOSURE_MEASURES = {
    "n_valid": ("sum", "int(pm25 IS NOT NULL)"),
    "max_pm25": ("max", "pm25"),
    "population": ("sum", "coalesce(people, 0D)"),
    "covered_population": ("sum", "if(pm25 IS NULL, 0D, coalesce(people, 0D))"),
    "dose": ("sum", "pm25 * people"),
    "total_pm25": ("sum", "pm25"),
}


def exposure_map_pyramid(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write an overview pyramid of each city's monthly PM2.5 and population, with the grid of each zoom level.

    `output_dir/blocks` is partitioned by zoom level and month, so a dashboard reads only the resolution it displays.
    A city's coarsest level is a single block whose values match `city_exposure`.
    """
    study = Study.from_tables(spark, data_dir, settings)
    pyramid_dir = output_dir or new_scratch_path(spark, "pyramid")
    with temporary_snapshots(spark):
        blocks = pyramid.build_overviews(
            study.exposure_tiles.cells(), ["month"], _EXPOSURE_MEASURES
        ).selectExpr(
            "* EXCEPT (dose, total_pm25)",
            "try_divide(dose, covered_population) AS exposure_pm25",
            "try_divide(total_pm25, n_valid) AS area_pm25",
        )
        save(pyramid.build_level_grids(study.clipped_grids), f"{pyramid_dir}/grids")
        return save(blocks, f"{pyramid_dir}/blocks", partition_by=["zoom_out", "month"])


def unmonitored_hotspots(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find connected areas of above-average PM2.5 per city and month, with their population and monitor coverage."""
    study = Study.from_tables(spark, data_dir, settings)
    return hotspots.find_hotspots(
        *study.together("exposure_tiles", "exposures", "stations")
    )
