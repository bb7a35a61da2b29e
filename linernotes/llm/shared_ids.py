"""Helpers for duplicate `doc_id` values (compared null-safely) and fully duplicate rows.

Operators partition their work by row hash, which would send all duplicates of a row to one task.
Shared ids are found without reading the text. Only their rows are aggregated, with a map-side
combine before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, least, lit, sequence, sha2, struct

from linernotes.llm.columns import text_or_empty
from linernotes.operators.joins import skew_join
from linernotes.session import shuffle_partitions
from linernotes.sources.scratch import stage

_COPIES_PER_RUN = 256


def split_by_id_uniqueness(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows with a unique `doc_id` and rows with a shared one."""
    return split_by_key_uniqueness(df, df.select("doc_id"))


def split_by_key_uniqueness(
    df: DataFrame, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows with a unique key and rows with a shared one.

    `keys_df` must contain only the key columns, with one row for each row of `df`.
    """
    key_counts = keys_df.groupBy(keys_df.columns).count()
    shared_keys = stage(key_counts.filter(F.col("count") > 1).select(keys_df.columns))
    if shared_keys.isEmpty():
        return df, df.filter(lit(False))
    key_cols = [F.col(name) for name in keys_df.columns]
    return filter_by_key(df, key_cols, shared_keys, "left_anti"), filter_by_key(
        df, key_cols, shared_keys
    )


def filter_by_key(
    df: DataFrame,
    key_cols: Sequence[Column],
    keys_df: DataFrame,
    how: str = "left_semi",
) -> DataFrame:
    """Return the rows whose `key_cols` match a row of `keys_df`, or the rest with `left_anti`.

    The comparison is null-safe, and `df` may have any column names.
    """
    aliased_cols = [
        col.alias(name) for col, name in zip(key_cols, keys_df.columns, strict=True)
    ]
    keyed_df = df.select(struct(*aliased_cols).alias("key"), struct("*").alias("row"))
    return skew_join(
        keyed_df, keys_df.select(struct("*").alias("key")), "key", how
    ).select("row.*")


def deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Deduplicate on `doc_id` and text, keeping all columns. Null text is treated as empty."""
    unique_id_df, shared_id_df = split_by_id_uniqueness(docs)
    digest = sha2(text_or_empty(), 256).alias("digest")
    keyed_df = shared_id_df.select("doc_id", digest, struct("*").alias("row"))
    return unique_id_df.union(
        keyed_df.dropDuplicates(["doc_id", "digest"]).select("row.*")
    )


def number_duplicates(df: DataFrame) -> DataFrame:
    """Add a zero-based `copy` index that distinguishes identical rows.

    Identical rows are aggregated into a count, then exploded back in batches of bounded size.
    """
    unique_id_df, shared_id_df = split_by_id_uniqueness(df)
    last_index = F.col("count") - 1
    run_starts = explode(sequence(lit(0), last_index, lit(_COPIES_PER_RUN))).alias(
        "first"
    )
    copy_indices = sequence(
        "first", least(F.col("first") + _COPIES_PER_RUN - 1, last_index)
    )
    numbered_df = (
        shared_id_df.groupBy(df.columns)
        .count()
        .select("*", run_starts)
        .repartition(shuffle_partitions(df.sparkSession), *df.columns, "first")
        .select(*df.columns, explode(copy_indices).alias("copy"))
    )
    return unique_id_df.withColumn("copy", lit(0).cast("long")).union(numbered_df)
