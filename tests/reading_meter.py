"""Measure a local Spark session's actual I/O using file system statistics and query plan metrics."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_VECTORED_READS = "parquet.hadoop.vectored.io.enabled"  # Vectored reads bypass the file system's counters
_READ_AHEAD = "io.file.buffer.size"  # Spark's default of 64 KB after every seek would dominate reads of small tables


@contextmanager
def metered(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter filled on exit with bytes `read` and `written`, including footers, indexes and scratch tables."""
    hadoop_fs = spark._jvm.org.apache.hadoop.fs.FileSystem
    hadoop_conf = hadoop_fs.getLocal(spark._jsc.hadoopConfiguration()).getConf()

    def get_io_totals() -> Counter:
        stats = hadoop_fs.getGlobalStorageStatistics().get("file")
        return Counter(
            read=stats.getLong("bytesRead"), written=stats.getLong("bytesWritten")
        )

    baseline = get_io_totals()
    io_bytes = Counter()
    original_buffer_size = hadoop_conf.get(_READ_AHEAD)
    hadoop_conf.set(_READ_AHEAD, "512")
    spark.conf.set(_VECTORED_READS, "false")
    try:
        yield io_bytes
    finally:
        hadoop_conf.set(_READ_AHEAD, original_buffer_size)
        spark.conf.unset(_VECTORED_READS)
    io_bytes.update(get_io_totals() - baseline)


def count_scanned_rows(df: DataFrame) -> int:
    """Execute `df` and count the rows its file scans output before filtering. The plan must have no shuffles."""
    df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(i).metrics().apply("numOutputRows").value()
        for i in range(scans.size())
    )


def count_exchanged_rows(df: DataFrame) -> Counter:
    """Execute `df` and return its `broadcast` and `shuffled` row counts."""
    df.collect()
    exchange_metrics = {
        "BroadcastExchange": ("broadcast", "numOutputRows"),
        "Exchange": ("shuffled", "shuffleRecordsWritten"),
    }
    row_counts = Counter()
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        elif node.nodeName() in exchange_metrics:
            name, metric = exchange_metrics[node.nodeName()]
            row_counts[name] += node.metrics().apply(metric).value()
        nodes.extend(node.children().apply(i) for i in range(node.children().size()))
    return row_counts
