"""Helpers for tuning Spark query execution. None of them affect query results."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from itertools import accumulate
from math import ceil
from typing import Any
from urllib.parse import unquote

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.model import REQUEST_KEY
from feedloom.sources.storage import Folder, get_checkpoint_folder, generate_folder_name

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so that it survives executor loss."""
    get_checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def with_known_size(df: DataFrame, **options: str | int) -> DataFrame:
    """Materialize a DataFrame as Parquet in shared storage, enabling size estimates and column pruning.

    Spark overestimates the size of join results and would shuffle response bodies to join even a few runs. With
    files, it broadcasts up to spark.sql.autoBroadcastJoinThreshold and shuffles only above that.
    """
    path = (
        get_checkpoint_folder(df.sparkSession)
        / "feedloom"
        / "intermediate"
        / generate_folder_name()
    ).path
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def get_broadcast_threshold(spark: SparkSession) -> int:
    """spark.sql.autoBroadcastJoinThreshold in bytes."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    amount, unit = re.fullmatch(r"(-?\d+)([kmgt]?)b?", setting.strip().lower()).groups()
    return int(amount) * 1024 ** " kmgt".index(unit)


def can_broadcast(df: DataFrame) -> bool:
    """Whether the files that a table is read from are within spark.sql.autoBroadcastJoinThreshold."""
    threshold = get_broadcast_threshold(df.sparkSession)
    file_sizes = (
        Folder(df.sparkSession, unquote(file)).size() for file in df.inputFiles()
    )
    return threshold > 0 and all(total <= threshold for total in accumulate(file_sizes))


def filter_to_range_of(
    df: DataFrame, reference_df: DataFrame, column: str
) -> DataFrame:
    """Filter `df` to rows where `column` is between its minimum and maximum in `reference_df`.

    Unlike a join, the literal bounds are pushed down to Parquet statistics, so files outside the range are skipped.
    """
    return df.filter(
        F.col(column).between(*reference_df.agg(F.min(column), F.max(column)).first())
    )


def prepare_for_skew_join(aggregated_df: DataFrame) -> DataFrame:
    """Rebalance an aggregate before joining it on its grouping keys to potentially skewed data.

    Spark splits a skewed join only if both sides come directly from a shuffle. Without the hint, it would reuse
    the aggregate's partitioning instead.
    """
    return aggregated_df.hint("rebalance")


def repartition_by_request(responses_df: DataFrame) -> DataFrame:
    """Distribute the response bodies of one pass evenly across tasks, however many there are.

    A pass is stored in few files, and a large run in a single non-splittable gzip file. Parsing a body costs far
    more than shuffling it, so the file layout should not determine parsing parallelism.
    """
    return responses_df.hint("rebalance", *REQUEST_KEY)


def task_count(spark: SparkSession, total_size: int, size_per_task: int) -> int:
    """Return a task count targeting `size_per_task` per task, or as little as 1/32 of that to use idle cores."""
    estimated_tasks = total_size / size_per_task
    return max(
        1,
        ceil(estimated_tasks),
        min(ceil(32 * estimated_tasks), spark.sparkContext.defaultParallelism),
    )


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as each query in the block finishes, instead of waiting for garbage collection."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, previous_value)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently, so that small Spark jobs can use the cores a large one leaves idle."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
