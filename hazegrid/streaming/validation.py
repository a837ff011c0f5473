"""Validated readings stored batch by batch, with duplicates flagged however late they arrive."""

from pyspark.sql import DataFrame, SparkSession

from hazegrid.operators import readings
from hazegrid.settings import DEFAULTS, Settings
from hazegrid.sorted_store import PrunedScan
from hazegrid.storage import read_or_empty, save, snapshot, temporary_snapshots
from hazegrid.streaming.history import HistoryTable

_VALIDATED_SCHEMA = """row_id BIGINT, location_id STRING, city STRING, latitude DOUBLE, longitude DOUBLE, parameter STRING,
                value DOUBLE, unit STRING, date TIMESTAMP_LTZ, source STRING, _flag_missing_core BOOLEAN,
                _flag_out_of_bbox BOOLEAN, _flag_out_of_range BOOLEAN, _flag_duplicate BOOLEAN"""
_FIRST_KEYS_SCHEMA = (
    "row_id BIGINT, location_id STRING, date TIMESTAMP_LTZ, parameter STRING"
)


class ValidatedStore:
    """Stores flagged `readings`, partitioned by batch, and the `history` of their measurement keys under `folder`."""

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings = DEFAULTS
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.settings = settings
        self.history = HistoryTable(spark, f"{folder}/history", _FIRST_KEYS_SCHEMA)

    def read(self) -> DataFrame:
        return read_or_empty(self.spark, f"{self.folder}/readings", _VALIDATED_SCHEMA)

    def apply(self, batch_id: int, raw_df: DataFrame) -> PrunedScan:
        """Validate and store a batch of standardised archive rows, and return the history scan used to flag duplicates.

        Batches must arrive in `row_id` order. Replaying a batch overwrites its partition.
        """
        with temporary_snapshots(self.spark):
            parsed = snapshot(readings.parse(raw_df, self.settings), "batch")
            history_scan = self.history.matching(parsed)
            validated = readings.validate(
                parsed, self.settings, earlier=history_scan.rows
            )
            flagged = validated.select("row_id", *readings.COLUMNS, *readings.FLAGS)
            stored = save(flagged, f"{self.folder}/readings/batch={batch_id}")
            self.history.append(stored.filter("NOT _flag_duplicate"))
        return history_scan
