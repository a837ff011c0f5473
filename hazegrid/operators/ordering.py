"""Ranking and running totals that avoid shuffling a whole table or a large group into a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from hazegrid.storage import checkpoint, snapshot


def get_top_k_per_group(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `k` rows of each group, ranked from 1. Spark also applies the limit before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= k)


def with_running_total(
    df: DataFrame, order_by: Sequence[Column | str], amount: Column, output_col: str
) -> DataFrame:
    """Add the cumulative sum of `amount`, including the current row. `order_by` must have no ties.

    Each range partition is summed independently; only the totals, one row per partition, go through a single task.
    """
    running_window = Window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    partitioned = checkpoint(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )
    totals = partitioned.groupBy("_range").agg(F.sum(amount).alias("_total"))
    offsets = totals.select(
        "_range",
        (F.sum("_total").over(running_window.orderBy("_range")) - col("_total")).alias(
            "_start"
        ),
    )
    local_cumsum = F.sum(amount).over(
        running_window.partitionBy("_range").orderBy(*order_by)
    )
    return (
        partitioned.join(offsets, "_range")
        .withColumn(output_col, col("_start") + local_cumsum)
        .drop("_range", "_start")
    )


def with_group_position(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add each row's zero-based `position` in its group, and the `group_size`. The `by` columns must not be null.

    A large group is sorted across range partitions, and only their counts go through a single task. `df` is read
    twice. The sorted partitions are materialised, so tied rows keep their positions when a task is retried.
    """
    sorted_df = df.repartitionByRange(*by, *order_by).sortWithinPartitions(
        *by, *order_by
    )
    id_columns = {
        "_range": spark_partition_id(),
        "_serial": monotonically_increasing_id(),
    }
    partitioned = snapshot(sorted_df.withColumns(id_columns), "sorted-ranges")
    counts = partitioned.groupBy(*by, "_range").agg(
        count("*").alias("_count"), F.min("_serial").alias("_first")
    )
    group_window = Window.partitionBy(*by)
    preceding_count = F.sum("_count").over(group_window.orderBy("_range")) - col(
        "_count"
    )
    offsets = counts.select(
        *by,
        "_range",
        (preceding_count - col("_first")).alias("_shift"),
        F.sum("_count").over(group_window).alias("group_size")
    )
    with_offsets = partitioned.join(snapshot(offsets, "range-starts"), [*by, "_range"])
    return with_offsets.selectExpr(
        "* EXCEPT (_range, _serial, _shift)", "_serial + _shift AS position"
    )
