"""Distributed prefix sums over a whole table, without moving it to a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedloom.llm.runtime import get_shuffle_partitions, materialize


def with_prefix_sums(
    rows: DataFrame, order_by: Sequence[Column | str], /, **values: Column
) -> DataFrame:
    """Add the exclusive prefix sum (`<name>_before`) and grand total (`<name>_total`) of each named integer column.

    Rows are range-partitioned by `order_by`. Each partition adds its local prefix sums to the totals of the preceding
    partitions. There is one row of totals per shuffle partition, which bounds the global window and the broadcast.
    """
    partitioned = rows.repartitionByRange(
        get_shuffle_partitions(rows), *order_by
    ).withColumn("_range", F.spark_partition_id())
    # Spark samples the range boundaries, so materialize to ensure both consumers see the same partitioning.
    partitioned = materialize(partitioned, "ranges")
    preceding = (Window.unboundedPreceding, -1)
    global_window = Window.orderBy("_range")
    total_window = global_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    local_window = (
        Window.partitionBy("_range").orderBy(*order_by).rowsBetween(*preceding)
    )

    totals = partitioned.groupBy("_range").agg(
        *(F.sum(value).alias(name) for name, value in values.items())
    )
    offsets = totals.select(
        "_range",
        *(
            F.zeroifnull(F.sum(name).over(global_window.rowsBetween(*preceding))).alias(
                f"{name}_before"
            )
            for name in values
        ),
        *(F.sum(name).over(total_window).alias(f"{name}_total") for name in values),
    )
    prefix_sums = {
        f"{name}_before": F.col(f"{name}_before")
        + F.zeroifnull(F.sum(value).over(local_window))
        for name, value in values.items()
    }
    return (
        partitioned.join(F.broadcast(offsets), "_range")
        .withColumns(prefix_sums)
        .drop("_range")
    )
