"""Connected components by alternating star contractions (Kiveris et al., 2014).

The number of iterations is logarithmic in the length of the longest path, and no iteration needs to
collect all of a node's neighbours in one partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.execution import checkpoint
from feedloom.operators.skew import with_group_summary


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.explode(
        F.array(F.array("high", "low"), F.array("low", "high"))
    ).alias("ends")
    return edges.select(endpoints).select(
        F.col("ends")[0].alias("node"), F.col("ends")[1].alias("other")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and all its neighbours."""
    neighbours = with_group_summary(
        _symmetrize_edges(edges), ["node"], ["other"], F.min("other").alias("least")
    )
    larger_neighbours = neighbours.filter(F.col("other") > F.col("node"))
    return larger_neighbours.select(
        F.col("other").alias("high"), F.least("node", "least").alias("low")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    smaller_neighbours = with_group_summary(
        edges, ["high"], ["low"], F.min("low").alias("least")
    )
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return smaller_neighbours.select(
        new_high.alias("high"), F.col("least").alias("low")
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every component is a star centred on its minimum node."""
    node_stats = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.count("*").alias("degree"), F.min("other").alias("least"))
    )
    return node_stats.filter(
        (F.col("least") < F.col("node")) & (F.col("degree") > 1)
    ).isEmpty()


def component_roots(pairs: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to its `root`, the minimum node of its component.

    Root nodes are omitted from the result.
    """
    ordered_pairs = pairs.select(
        F.greatest(*pairs.columns).alias("high"), F.least(*pairs.columns).alias("low")
    )
    edges = checkpoint(ordered_pairs.filter(F.col("high") != F.col("low")).distinct())
    while not _has_converged(edges):
        edges = checkpoint(_small_star(_large_star(edges)))
    return edges.toDF("node", "root")
