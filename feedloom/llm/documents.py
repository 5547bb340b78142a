"""Helpers for selecting document text and joining results back to the input rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.operators.skew import split_by_bloom_filter

NUM_SALT_BUCKETS = 256
# Join key from results back to input rows. The text hash distinguishes rows with duplicate or null ids.
ROW_KEY = ("doc_id", "text_key")


def body(text_col: str = "text") -> Column:
    """Return the text column as valid UTF-8, with nulls replaced by empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col(text_col).cast("string"), F.lit("")))


def select_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select only `doc_id`, `extra_cols` and `text`, to avoid name collisions with an operator's own columns."""
    return docs.select(F.col("doc_id").cast("long"), *extra_cols, body().alias("text"))


def select_keyed_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Like `select_texts`, but include all `ROW_KEY` columns."""
    return select_texts(docs, F.xxhash64("text").alias("text_key"), *extra_cols)


def _row_key(*also: str) -> Column:
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_key"),
        *also,
    )


def _join_on_row_key(
    docs: DataFrame, keys_df: DataFrame, also: Sequence[str], how: str
) -> DataFrame:
    key_col = "_" * max(map(len, docs.columns)) + "marked"
    return docs.join(
        keys_df.select(F.struct(*ROW_KEY, *also).alias(key_col)),
        _row_key(*also) == F.col(key_col),
        how,
    )


def anti_join_docs(
    docs: DataFrame, keys_df: DataFrame, also: Sequence[str] = ()
) -> DataFrame:
    """Return the documents with no match in `keys_df` on `ROW_KEY` and `also`, using null-safe equality.

    A Bloom filter limits the join to possible matches, so the text of retained documents is rarely shuffled.
    """
    candidates, unmatched = split_by_bloom_filter(
        docs, _row_key(), keys_df, F.struct(*ROW_KEY)
    )
    return unmatched.union(_join_on_row_key(candidates, keys_df, also, "left_anti"))


def semi_join_docs(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the documents with a match in `keys_df` on `ROW_KEY`, using null-safe equality."""
    candidates, _ = split_by_bloom_filter(docs, _row_key(), keys_df, F.struct(*ROW_KEY))
    return _join_on_row_key(candidates, keys_df, (), "left_semi")


def salted_left_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, salt_cols: Sequence[str]
) -> DataFrame:
    """Left join `df`, which may be heavily skewed on `join_key`, to a lookup table with one row per key.

    Rows are salted by a hash of `salt_cols`. Each lookup row is replicated only to the salt buckets its key uses.
    """
    salted_df = df.withColumn(
        "_salt", F.pmod(F.xxhash64(*salt_cols), F.lit(NUM_SALT_BUCKETS))
    )
    replicated_df = (
        salted_df.select(join_key, "_salt").distinct().join(lookup_df, join_key)
    )
    return salted_df.join(replicated_df, [join_key, "_salt"], "left").drop("_salt")
