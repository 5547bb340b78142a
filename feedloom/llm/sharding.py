"""Split a corpus into contiguous shards of roughly equal byte size using only built-in Spark functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.llm.prefix_sums import with_prefix_sums
from feedloom.llm.runtime import materialize

ROW_OVERHEAD_BYTES = 16


def _sort_key(overhead: int) -> Column:
    """Build the (`doc_id`, `text_crc32`, `size`) struct used to sort documents."""
    text_bytes = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.crc32(text_bytes).alias("text_crc32"),
        (F.length(text_bytes).cast("long") + overhead).alias("size"),
    )


def assign_shards(
    docs: DataFrame, num_shards: int, overhead: int = ROW_OVERHEAD_BYTES
) -> DataFrame:
    """Assign each document to a shard without shuffling its text.

    Returns `doc_id`, `size`, `text_crc32`, `shard`, and the zero-based `slot` and byte `offset` within the shard.

    A document's size is its text length in bytes plus `overhead`. Documents are sorted by `doc_id` (nulls first, ties
    broken by checksum) and their cumulative size is split into equal ranges. Each document goes to the range containing
    its midpoint, so a shard deviates from its target size by at most the largest document. Shards can be empty if there
    are fewer documents than shards or a document exceeds the target size. Duplicate rows each get their own slot.
    """
    if num_shards < 1 or overhead < 1:
        raise ValueError("shards and overhead must be positive")
    sizes_df = docs.select(_sort_key(overhead).alias("place")).select("place.*")
    cumulative_df = with_prefix_sums(
        sizes_df, sizes_df.columns, bytes=F.col("size"), rows=F.lit(1)
    )
    doubled_midpoint = (2 * F.col("bytes_before") + F.col("size")).cast("decimal(20,0)")
    shard = F.call_function(
        "div", doubled_midpoint * num_shards, 2 * F.col("bytes_total")
    ).cast("int")
    sharded_df = materialize(cumulative_df.withColumn("shard", shard), "shards")
    # One row per shard, so this is small enough to broadcast.
    starts_df = sharded_df.groupBy("shard").agg(
        F.min("rows_before").alias("row"), F.min("bytes_before").alias("byte")
    )
    return sharded_df.join(F.broadcast(starts_df), "shard").select(
        "doc_id",
        "size",
        "text_crc32",
        "shard",
        (F.col("rows_before") - F.col("row")).alias("slot"),
        (F.col("bytes_before") - F.col("byte")).alias("offset"),
    )


def _find_shard(sort_key: Column, bounds: Column, num_shards: int) -> Column:
    """Binary search sorted `bounds` for the last shard starting at or before `sort_key`. The first always qualifies."""

    def advance(index: Column, stride: Column) -> Column:
        return F.when(
            F.get(bounds, index + stride)["place"] <= sort_key, index + stride
        ).otherwise(index)

    strides = F.lit([1 << power for power in reversed(range(num_shards.bit_length()))])
    return F.get(bounds, F.aggregate(strides, F.lit(0), advance))["shard"]


def write_shards(
    docs: DataFrame, path: str, num_shards: int, overhead: int = ROW_OVERHEAD_BYTES
) -> None:
    """Write the sorted documents to the new directory `path` as Parquet, partitioned by `shard`.

    Shards are contiguous, so each document's shard is looked up from the shards' first sort keys and the text is
    shuffled only once. Duplicate rows that `assign_shards` would split across shards all go to the later shard.
    An existing `shard` column is replaced.
    """
    key_col = "_" * max(map(len, docs.columns)) + "place"
    min_key = F.min(F.struct("doc_id", "text_crc32", "size")).alias("place")
    bounds_df = (
        assign_shards(docs, num_shards, overhead)
        .groupBy("shard")
        .agg(min_key)
        .select(F.struct("place", "shard"))
    )
    bounds_json = bounds_df.agg(
        F.to_json(F.sort_array(F.collect_list(bounds_df[0])))
    ).first()[0]
    bounds = F.from_json(F.lit(bounds_json), f"array<{bounds_df.dtypes[0][1]}>")
    sharded_df = docs.withColumn(key_col, _sort_key(overhead)).withColumn(
        "shard", _find_shard(F.col(key_col), bounds, num_shards)
    )
    sorted_df = sharded_df.repartitionByRange("shard", key_col).sortWithinPartitions(
        "shard", key_col
    )
    sorted_df.drop(key_col).write.partitionBy("shard").parquet(path)
