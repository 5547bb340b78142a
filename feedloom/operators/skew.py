"""Grouped operations that stay parallel on skewed data.

A window partitioned by source, run or company would send all rows of a key to one task. These functions
split each group into blocks, process the blocks in parallel and exchange only per-block aggregates.
The `with_*` functions read their input twice, so checkpoint it first if it is expensive to compute.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedloom.execution import checkpoint, can_broadcast, with_known_size
from feedloom.functions.times import period_number
from feedloom.model import RUN_KEY

NUM_SALT_BUCKETS = 1024
BLOOM_FILTER_WORDS = 1 << 22
REQUESTS_PER_BLOCK = 4096
FOLD_CHUNK_SIZE = 32_768
FOLD_STRIDE = 128


def minute_bucket(timestamp: Column | str) -> Column:
    """Return the one-minute block for time-ordered rows. A group's time span bounds its number of blocks."""
    return period_number(timestamp, 60)


def _aggregate_preceding_rows(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    block: Column,
    output_col: str,
    aggregate: Callable[[Column | str], Column],
    value: Column,
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Aggregate the preceding rows within each block, then `combine` that with the aggregate of earlier blocks."""
    preceding_frame = (Window.unboundedPreceding, -1)
    in_block_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(*order_by)
        .rowsBetween(*preceding_frame)
    )
    cross_block_window = (
        Window.partitionBy(*keys).orderBy("_block").rowsBetween(*preceding_frame)
    )
    bucketed = rows.withColumn("_block", block)
    preceding_totals = (
        bucketed.groupBy(*keys, "_block")
        .agg(aggregate(value).alias("_total"))
        .select(
            *keys,
            "_block",
            aggregate("_total").over(cross_block_window).alias("_carried"),
        )
        .filter(F.col("_carried").isNotNull())
    )
    return (
        bucketed.withColumn("_inside", aggregate(value).over(in_block_window))
        .join(preceding_totals, [*keys, "_block"], "left")
        .withColumn(output_col, combine(F.col("_inside"), F.col("_carried")))
        .drop("_block", "_inside", "_carried")
    )


def with_preceding_max(
    rows: DataFrame,
    output_col: str,
    value: Column,
    keys: Sequence[str],
    order_by: Sequence[str],
    block: Column,
) -> DataFrame:
    """Add the maximum `value` over the group's preceding rows, or null. `block` must be non-decreasing in `order_by`."""
    return _aggregate_preceding_rows(
        rows, keys, order_by, block, output_col, F.max, value, F.greatest
    )


def with_preceding_sum(
    rows: DataFrame,
    output_col: str,
    value: Column,
    keys: Sequence[str],
    order_by: Sequence[str],
    block: Column,
) -> DataFrame:
    """Add the sum of `value` over the group's preceding rows, or 0. `block` must be non-decreasing in `order_by`."""

    def add(in_block_sum: Column, preceding_blocks_sum: Column) -> Column:
        return F.zeroifnull(in_block_sum) + F.zeroifnull(preceding_blocks_sum)

    return _aggregate_preceding_rows(
        rows, keys, order_by, block, output_col, F.sum, value, add
    )


def with_request_position(requests: DataFrame) -> DataFrame:
    """Add `place`, the consecutive 1-based row number of each request within its run, ordered by `seq`."""
    block = F.floor(F.col("seq") / REQUESTS_PER_BLOCK)
    numbered = with_preceding_sum(requests, "place", F.lit(1), RUN_KEY, ["seq"], block)
    return numbered.withColumn("place", (F.col("place") + 1).cast("int"))


def with_group_summary(
    rows: DataFrame, keys: Sequence[str], member: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to every row. The `member` columns identify a row within its group.

    The aggregates are joined back on a salted key and replicated only to the salts their group uses, so
    small groups add no overhead and large groups are spread across many tasks.
    """
    salted = rows.withColumn(
        "_salt", F.pmod(F.xxhash64(*member), F.lit(NUM_SALT_BUCKETS))
    )
    summaries = (
        salted.groupBy(*keys)
        .agg(*aggregates, F.collect_set("_salt").alias("_salt"))
        .withColumn("_salt", F.explode("_salt"))
    )
    return salted.join(summaries, [*keys, "_salt"]).drop("_salt")


def join_lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], member: Sequence[str]
) -> DataFrame:
    """Inner join large rows, identified by `member`, to a stored lookup table with one row per key.

    Spark broadcasts the table if its files are small enough. Otherwise the join is salted, so that the rows of a
    hot key do not all go to one task.
    """
    if can_broadcast(table):
        return rows.join(table, list(keys))
    salted = rows.withColumn(
        "_salt", F.pmod(F.xxhash64(*member), F.lit(NUM_SALT_BUCKETS))
    )
    salted_lookup = salted.select(*keys, "_salt").distinct().join(table, list(keys))
    return salted.join(salted_lookup, [*keys, "_salt"]).drop("_salt")


def split_by_bloom_filter(
    rows: DataFrame,
    key: Column,
    build_side: DataFrame,
    build_key: Column,
    words: int = BLOOM_FILTER_WORDS,
) -> tuple[DataFrame, DataFrame]:
    """Split `rows`, without shuffling them, into possible key matches in `build_side` and definite non-matches.

    Broadcasts a blocked Bloom filter of at most `words` 64-bit words, regardless of the size of `build_side`. The
    false positive rate is about 1% at four keys per word, and rises as the filter fills.
    """
    hash_col, word_col, bits_col = (
        "_" * max(map(len, rows.columns)) + name for name in ("digest", "word", "bits")
    )
    one = F.lit(1).cast("bigint")
    word_index = F.pmod(F.shiftright(hash_col, 18), F.lit(words))
    bit_masks = [
        F.call_function(
            "shiftleft", one, F.shiftright(hash_col, shift).bitwiseAND(63).cast("int")
        )
        for shift in (0, 6, 12)
    ]
    mask = reduce(lambda left, right: left.bitwiseOR(right), bit_masks)
    hashed = build_side.select(F.xxhash64(build_key).alias(hash_col))
    bloom_filter = F.broadcast(
        hashed.groupBy(word_index.alias(word_col)).agg(F.bit_or(mask).alias(bits_col))
    )
    probed = rows.withColumn(hash_col, F.xxhash64(key)).join(
        bloom_filter, word_index == F.col(word_col), "left"
    )
    missing_bits = F.bitwise_not(F.zeroifnull(bits_col)).bitwiseAND(mask)
    return probed.filter(missing_bits == 0).drop(
        hash_col, word_col, bits_col
    ), probed.filter(missing_bits != 0).drop(hash_col, word_col, bits_col)


def bloom_semi_join(
    rows: DataFrame,
    build_side: DataFrame,
    keys: Sequence[str],
    words: int = BLOOM_FILTER_WORDS,
) -> DataFrame:
    """Return all rows whose keys are in `build_side`, plus a few false positives, without shuffling `rows`."""
    return split_by_bloom_filter(
        rows, F.struct(*keys), build_side, F.struct(*keys), words
    )[0]


def _scan_states(
    ordered_rows: Column,
    initial_state: Column,
    transition: Callable[[Column, Column], Column],
) -> Column:
    """Return an array of `initial_state` followed by the state after each element of `ordered_rows`.

    Spark copies a fold's entire accumulator at every step, so the array is folded in short strides.
    """

    def append_state(states: Column, row: Column) -> Column:
        return F.concat(states, F.array(transition(row, F.element_at(states, -1))))

    def append_stride(states: Column, start: Column) -> Column:
        stride_states = F.aggregate(
            F.slice(ordered_rows, start, FOLD_STRIDE),
            F.slice(states, -1, 1),
            append_state,
        )
        return F.concat(states, F.slice(stride_states, 2, FOLD_STRIDE))

    return F.aggregate(
        F.sequence(F.lit(1), F.size(ordered_rows), F.lit(FOLD_STRIDE)),
        F.array(initial_state),
        append_stride,
    )


def scan_state_by_key(
    rows: DataFrame,
    key: str,
    order_by: Sequence[str],
    transition: Callable[[Column, Column], Column],
    weight: Column | None = None,
    chunk: int = FOLD_CHUNK_SIZE,
) -> DataFrame:
    """Run a stateful scan over each key's rows, for logic where a row depends on the state after the previous one.

    The `state` column holds the key's initial state in `rows`, and the state before each row in the result.
    `transition(row, state)` returns the state after a row. `order_by` must start with a timestamp column.

    Keys are folded in parallel. At most `chunk` rows per key, weighted by `weight`, are held at once:
    longer sequences are folded in batches, each starting from the final states of the previous batch.
    """
    # Make the state fields nullable: `aggregate` assumes that non-nullable fields of the initial state stay non-null.
    rows = rows.withColumn(
        "state", F.col("state").cast(rows.schema["state"].dataType.simpleString())
    )
    row_weight = F.lit(1) if weight is None else F.least(weight, F.lit(chunk))
    batched_rows = with_preceding_sum(
        rows, "_offset", row_weight, [key], order_by, minute_bucket(order_by[0])
    )
    batched_rows = checkpoint(
        batched_rows.withColumn("_wave", F.floor(F.col("_offset") / chunk))
    )
    last_batch_index = batched_rows.agg(F.max("_wave")).first()[0] or 0

    data_columns = [name for name in rows.columns if name != "state"]
    ordered_rows = F.array_sort(
        F.collect_list(F.struct("_offset", *data_columns)),
        lambda a, b: (a["_offset"] - b["_offset"]).cast("int"),
    )
    states = _scan_states(F.col("chain"), F.col("state"), transition)
    batches: list[DataFrame] = []
    for batch_index in range(last_batch_index + 1):
        if batch_index == 1:
            # Materialize in sorted order so that each later batch reads only its own rows.
            batched_rows = with_known_size(
                batched_rows.filter(F.col("_wave") > 0).orderBy("_wave", key)
            )
        batch = batched_rows.filter(F.col("_wave") == batch_index)
        batch = batch.groupBy(key).agg(
            ordered_rows.alias("chain"), F.first("state").alias("state")
        )
        if batches:
            previous_states = batches[-1].select(
                key, F.element_at("states", -1).alias("state")
            )
            batch = batch.drop("state").join(previous_states, key)
        batches.append(checkpoint(batch.select(key, "chain", states.alias("states"))))

    row_state_pairs = F.arrays_zip(
        "chain", F.slice("states", 1, F.size("chain")).alias("state")
    )
    return (
        reduce(DataFrame.union, batches)
        .select(F.inline(row_state_pairs))
        .select("chain.*", "state")
        .drop("_offset")
    )
