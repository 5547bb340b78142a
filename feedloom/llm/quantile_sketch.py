"""Mergeable quantile sketches with a relative error bound (DDSketch; Masson, Rim and Lee, 2019), as DataFrames.

A sketch counts non-negative values in logarithmically spaced buckets. Sketches merge by summing their counts, so
the result does not depend on partitioning and sketches from separate runs can be combined. A group has about a
hundred buckets per order of magnitude that its values span, regardless of the number of values.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.01
BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def sketch(rows: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Count values (`weight`) per group and `bucket`. Nulls are skipped, and zeros are counted in the null bucket."""
    bucket = F.ceil(F.ln(value_col) / math.log(BUCKET_GROWTH_FACTOR)).alias("bucket")
    return (
        rows.filter(F.col(value_col).isNotNull())
        .groupBy(*keys, bucket)
        .agg(F.count("*").alias("weight"))
    )


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches by `keys`. The result is the same as sketching all of a group's values at once."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("weight").alias("weight"))


def quantiles(
    sketches: DataFrame, keys: Sequence[str], **probabilities: float
) -> DataFrame:
    """Return each group's total `weight` and, for each named probability, the smallest value whose CDF reaches it."""
    group_window = Window.partitionBy(*keys)
    cumulative = sketches.select(
        *keys,
        F.coalesce(
            2 * F.pow(BUCKET_GROWTH_FACTOR, "bucket") / (BUCKET_GROWTH_FACTOR + 1),
            F.lit(0.0),
        ).alias("value"),
        F.sum("weight").over(group_window.orderBy("bucket")).alias("so_far"),
        F.sum("weight").over(group_window).alias("weight"),
    )
    conditions = {
        name: F.col("so_far") >= probability * F.col("weight")
        for name, probability in probabilities.items()
    }
    return cumulative.groupBy(*keys).agg(
        F.max("weight").alias("weight"),
        *(
            F.min(F.when(condition, F.col("value"))).alias(name)
            for name, condition in conditions.items()
        ),
    )
