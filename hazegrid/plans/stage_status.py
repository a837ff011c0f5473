"""Helpers for the `source_status` table, which records the outcome of ingestion for the alignment stage."""

from pyspark.sql import DataFrame, SparkSession

from hazegrid.storage import exists, is_write_complete, save


def _status_path(interim_dir: str) -> str:
    return f"{interim_dir}/source_status"


def mark_started(spark: SparkSession, interim_dir: str) -> None:
    """Invalidate any previous run's status, so that an interrupted run isn't mistaken for a finished one."""
    if exists(spark, _status_path(interim_dir)):
        save(
            spark.range(1).selectExpr("'running' AS status"), _status_path(interim_dir)
        )


def mark_finished(status: DataFrame, interim_dir: str) -> DataFrame:
    return save(status, _status_path(interim_dir))


def is_finished(spark: SparkSession, interim_dir: str) -> bool:
    return (
        is_write_complete(spark, _status_path(interim_dir))
        and "source" in spark.read.parquet(_status_path(interim_dir)).columns
    )


def read(spark: SparkSession, interim_dir: str) -> DataFrame:
    """Read the status table. Raises `RuntimeError` if ingestion never ran or did not finish."""
    if not is_finished(spark, interim_dir):
        raise RuntimeError(
            f"The ingestion stage has not finished in {interim_dir}; run it first."
        )
    return spark.read.parquet(_status_path(interim_dir))


def require_success(spark: SparkSession, interim_dir: str) -> None:
    """Raise if the status shows an unfinished run or a failed source, since either can leave stale tables behind."""
    if exists(spark, _status_path(interim_dir)) and (
        failed := read(spark, interim_dir).filter("status = 'failed'").first()
    ):
        raise RuntimeError(
            f"The ingestion stage could not load {failed.source}. {failed.reason}"
        )
