"""Readers for the national input tables: one Parquet file or directory per table, named `<table>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from hazegrid.session import clone_session
from hazegrid.sources.headers import READING_LAYOUT, STATION_LAYOUT, standardise_columns
from hazegrid.storage import require_path

_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
_SPLIT_BYTES = 16 * 2**20  # about 1.5 million readings in Parquet


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(
        require_path(spark, f"{data_dir}/{name}.parquet", f"the {name} table")
    )


def read_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the station registry as raw strings, with standard column names."""
    return standardise_columns(read_table(spark, data_dir, "stations"), STATION_LAYOUT)


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of all pollutants as raw strings, with standard column names.

    Input splits are kept small because a deduplication task holds an entry in memory for nearly every row it reads.
    """
    configured_bytes = (
        spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
            spark.conf.get(_MAX_PARTITION_BYTES_KEY)
        )
    )
    readings_df = read_table(
        clone_session(
            spark, {_MAX_PARTITION_BYTES_KEY: str(min(configured_bytes, _SPLIT_BYTES))}
        ),
        data_dir,
        "readings",
    )
    caller_session_df = (
        spark.createDataFrame([], readings_df.schema).limit(0).union(readings_df)
    )
    return standardise_columns(caller_session_df, READING_LAYOUT)
