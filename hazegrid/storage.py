"""Helpers for writing tables and persisting intermediate results so that they survive executor loss."""

import json
import tempfile
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager, suppress
from contextvars import ContextVar
from urllib.parse import urlparse

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast
from pyspark.sql.types import StructType

COMPRESSION_OPTIONS = {
    "compression": "zstd"
}  # `save` and `snapshot` options for tables that grow with the archive

_MAX_BROADCAST_ROWS = 50_000
_snapshots_in_scope: ContextVar[list[str]] = ContextVar("snapshots_in_scope")


def shared_root(spark: SparkSession) -> str:
    """The folder that every executor can reach: `spark.checkpoint.dir`, or a temporary one in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        root = tempfile.mkdtemp(prefix="hazegrid-")
    if urlparse(root).path.rstrip("/") not in (sc.getCheckpointDir() or ""):
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{shared_root(spark)}/hazegrid-{label}-{uuid.uuid4().hex}"


def save(
    table: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    options: Mapping | None = None,
) -> DataFrame:
    """Write a Parquet table in overwrite mode and return a DataFrame that reads it back."""
    writer = table.write.mode("overwrite").options(
        partitionOverwriteMode="static", **(options or {})
    )
    writer.partitionBy(*partition_by).parquet(path)
    saved_df = table.sparkSession.read.schema(table.schema).parquet(path)
    return saved_df.select(table.columns) if partition_by else saved_df


def empty_table(spark: SparkSession, schema_ddl: str) -> DataFrame:
    return (
        spark.range(0)
        .selectExpr(f"inline(CAST(NULL AS ARRAY<STRUCT<{schema_ddl}>>))")
        .limit(0)
    )


def read_or_empty(spark: SparkSession, path: str, schema_ddl: str) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if it is missing. `schema_ddl` includes partition columns."""
    if not exists(spark, path):
        return empty_table(spark, schema_ddl)
    return (
        spark.read.schema(schema_ddl)
        .parquet(path)
        .selectExpr(StructType.fromDDL(schema_ddl).names)
    )


def checkpoint(table: DataFrame) -> DataFrame:
    """Materialise a DataFrame for reuse, preserving its partitioning and truncating its lineage."""
    shared_root(table.sparkSession)
    return table.checkpoint()


def checkpoint_and_sum(table: DataFrame, *exprs: str) -> tuple[DataFrame, list[int]]:
    """Checkpoint a DataFrame and compute the sum of each SQL expression in the same pass."""
    observation = Observation()
    sum_exprs = [
        F.expr(f"coalesce(sum({expr}), 0) AS sum{i}") for i, expr in enumerate(exprs)
    ]
    return checkpoint(table.observe(observation, *sum_exprs)), [
        observation.get[f"sum{i}"] for i in range(len(exprs))
    ]


def snapshot(
    table: DataFrame,
    label: str,
    reader: SparkSession | None = None,
    options: Mapping | None = None,
) -> DataFrame:
    """Like `checkpoint`, but materialise as Parquet so that the planner knows the table's actual size.

    Joining a large table to a snapshot needs no shuffle while the snapshot is under Spark's broadcast threshold. Above
    it, Spark falls back to a shuffle join with adaptive skew handling. Pass `reader` to read the snapshot back in a
    different session.
    """
    path = new_scratch_path(table.sparkSession, label)
    _snapshots_in_scope.get([]).append(path)
    saved_df = save(table, path, options=options)
    return (
        saved_df
        if reader is None
        else reader.read.schema(saved_df.schema).parquet(path)
    )


def broadcast_if_small(
    saved_df: DataFrame, max_rows: int = _MAX_BROADCAST_ROWS
) -> DataFrame:
    """Add a broadcast hint to a materialised table with at most `max_rows` rows, to avoid a shuffle in joins.

    Spark decides based on file size, which is a poor estimate when a few rows are spread over many files.
    """
    return broadcast(saved_df) if saved_df.count() <= max_rows else saved_df


@contextmanager
def temporary_snapshots(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the snapshots created in this context. Results must be saved before it exits."""
    snapshot_paths: list[str] = []
    token = _snapshots_in_scope.set(snapshot_paths)
    try:
        yield
    finally:
        _snapshots_in_scope.reset(token)
        for path in snapshot_paths:
            filesystem, hadoop_path = _hadoop_path(spark, path)
            filesystem.delete(hadoop_path, True)


def _hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether `path` has the `_SUCCESS` marker of a completed write."""
    return exists(spark, f"{path}/_SUCCESS")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as an absolute URI."""
    filesystem, hadoop_path = _hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def require_path(spark: SparkSession, path: str, description: str) -> str:
    """Return `path` as an absolute URI, or raise FileNotFoundError with a `description` of the missing input."""
    if not exists(spark, path):
        raise FileNotFoundError(f"Cannot find {description}: {path} does not exist.")
    return qualify_path(spark, path)


class Bookmark:
    """A job's progress, persisted as a few values in `state_dir`.

    Writes alternate between two files, so an interrupted write leaves the previous state intact.
    """

    def __init__(self, spark: SparkSession, state_dir: str) -> None:
        self._files = [
            _hadoop_path(spark, f"{state_dir}/{name}.json") for name in ("even", "odd")
        ]

    def _latest(self) -> dict:
        states = [{"version": 0}]
        for filesystem, hadoop_path in self._files:
            if filesystem.exists(hadoop_path):
                with closing(filesystem.open(hadoop_path)) as stream, suppress(
                    json.JSONDecodeError
                ):
                    states.append(json.loads(stream.readAllBytes()))
        return max(states, key=lambda state: state["version"])

    def read(self, name: str, default):
        return self._latest().get(name, default)

    def write(self, **values) -> None:
        version = self._latest()["version"] + 1
        filesystem, hadoop_path = self._files[version % 2]
        with closing(filesystem.create(hadoop_path, True)) as stream:
            stream.write(json.dumps({**values, "version": version}).encode())
