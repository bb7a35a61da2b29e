"""Order-dependent operators that scale to groups of any size.

A window function sorts each group in a single task, so one huge playlist or one frequently exported
entity would stall the job. These operators range-partition on the group keys and sort columns
together. This splits a large group into blocks handled by different tasks, and only one summary row
per block is needed to carry a result across block boundaries.

Group keys must not be null.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    greatest,
    inline,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)

from linernotes.operators.joins import skew_join
from linernotes.operators.sizing import estimate_partition_count, sample_with_sizes
from linernotes.session import shuffle_partitions
from linernotes.sources.scratch import stage

_BLOCK_COLUMN = "_block"
_PARTITIONS_PER_CORE = 8
_MAX_HOT_KEYS = 1000


def hash_prefixed_keys(keys: Sequence[str]) -> list[Column]:
    """Prefix the group keys with their hash, for windows and sort-based aggregations.

    The groups are unchanged, but the sort compares numbers instead of URIs with common prefixes.
    """
    return [xxhash64(*keys).alias("_hash"), *map(col, keys)]


def repartition_for_sort_aggregate(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by `keys` into small partitions ahead of a sort-based aggregation.

    A sort-based aggregation sorts a task's entire input before merging any rows, and a split of a
    compressed file is many times larger in memory. Keys are salted with the input partition ID,
    because a hot key's rows compress too well for adaptive query execution (AQE) to detect skew.
    """
    partition_key = F.hash(*keys, spark_partition_id())
    if df.isStreaming:
        # Stateful streaming queries have no AQE to size the partitions.
        n_cores = df.sparkSession.sparkContext.defaultParallelism
        n_partitions = max(
            shuffle_partitions(df.sparkSession), _PARTITIONS_PER_CORE * n_cores
        )
        # As a column, the hash would be shuffled with every row, and it does not compress.
        return df.repartition(n_partitions, partition_key)
    return (
        df.withColumn("_part", partition_key).hint("rebalance", "_part").drop("_part")
    )


def _prune_hot_key_versions(versions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop most superseded versions of hot keys, always keeping the latest version of every key.

    A sample identifies the hot keys and their highest sampled `_version`, which few rows exceed.
    It is also used to estimate how many partitions by `keys` are needed to keep each one small.
    """
    key_stats = stage(
        sample_with_sizes(versions)
        .groupBy(*keys)
        .agg(F.max("_version"), count("*"), F.sum("_bytes"))
        .toDF(*keys, "_leader", "_n_sampled", "_bytes")
    )
    # `hot_keys` is evaluated twice, so ties must be broken deterministically.
    hot_keys = (
        key_stats.orderBy(desc("_n_sampled"), *keys)
        .limit(_MAX_HOT_KEYS)
        .select(*keys, "_leader")
    )
    is_candidate = col("_leader").isNull() | (col("_version") > col("_leader"))
    pruned = versions.join(broadcast(hot_keys), list(keys), "left").filter(is_candidate)
    candidates = pruned.drop("_leader").union(hot_keys)
    n_partitions = estimate_partition_count(key_stats)
    if n_partitions > shuffle_partitions(versions.sparkSession):
        return candidates.repartition(n_partitions, *keys)
    # Omit the partition count so that AQE can coalesce the partitions of a small input.
    return candidates.repartition(*keys)


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row of each group according to `order`.

    Rows are sorted only after a shuffle, so no task holds a whole input split or a whole hot key.
    A larger table is sorted by more tasks rather than by larger ones.
    """
    version = struct(*order, *df.drop(*keys, *order).columns).alias("_version")
    if df.isStreaming:
        versions = repartition_for_sort_aggregate(df, keys).select(*keys, version)
    else:
        versions = _prune_hot_key_versions(df.select(*keys, version), keys)
    latest = versions.groupBy(hash_prefixed_keys(keys)).agg(
        F.max("_version").alias("_last")
    )
    return latest.select(*keys, "_last.*").select(df.columns)


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `limit` rows of each group, with a 1-based row number in `rank_col`.

    For limits up to 1000, Spark applies the group limit within each task before the shuffle.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, rank).filter(col(rank_col) <= limit)


def _stage_blocks(partitioned: DataFrame) -> DataFrame:
    # Range bounds are sampled, so materialize the block IDs before anything depends on them.
    return stage(partitioned.withColumn(_BLOCK_COLUMN, spark_partition_id()))


def number_rows(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a 0-based row number per group as `output_col`. Without keys, numbering is global."""
    blocks = _stage_blocks(
        df.repartitionByRange(*keys, *order)
        .sortWithinPartitions(*keys, *order)
        .withColumns({"_row": monotonically_increasing_id(), "_all": lit(0)})
    )
    group_keys = list(keys) or ["_all"]
    block_stats = blocks.groupBy(*group_keys, _BLOCK_COLUMN).agg(
        F.min("_row").alias("_first_row"), count("*").alias("_size")
    )
    running_count = F.sum("_size").over(
        Window.partitionBy(*group_keys).orderBy(_BLOCK_COLUMN)
    )
    offset = running_count - col("_size") - col("_first_row")
    offsets = block_stats.select(*group_keys, _BLOCK_COLUMN, offset.alias("_shift"))
    return skew_join(blocks, offsets, [*group_keys, _BLOCK_COLUMN]).select(
        *df.columns, (col("_row") + col("_shift")).alias(output_col)
    )


@dataclass(frozen=True)
class PrecedingAggregate:
    """An aggregate of a column over the preceding rows of a group."""

    column: str
    of_block: Callable[[Column, Column], Column]
    of_frame: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


def sum_before(column: str) -> PrecedingAggregate:
    """Build an aggregate for the sum of the preceding rows (0 for the first row)."""
    return PrecedingAggregate(
        column,
        of_block=lambda value, _: F.sum(value),
        of_frame=F.sum,
        merge=lambda prefix, local: zeroifnull(prefix) + zeroifnull(local),
    )


def max_before(column: str) -> PrecedingAggregate:
    """Build an aggregate for the maximum of the preceding rows (null for the first row)."""
    return PrecedingAggregate(
        column, of_block=lambda value, _: F.max(value), of_frame=F.max, merge=greatest
    )


def previous(column: str) -> PrecedingAggregate:
    """Build the equivalent of `lag(column)` (null for the first row). Values must not be null."""
    return PrecedingAggregate(
        column,
        of_block=max_by,
        of_frame=last,
        merge=lambda prefix, local: coalesce(local, prefix),
    )


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **aggregates: PrecedingAggregate,
) -> DataFrame:
    """Add one column per aggregate, computed over the group's preceding rows by ascending `order`.

    Rows of a group that tie on `order` must be duplicates. Without keys, all rows form one group.
    """
    blocks = _stage_blocks(
        df.repartitionByRange(*keys, *order).withColumn("_all", lit(0))
    )
    group_keys = list(keys) or ["_all"]
    block_keys = [*group_keys, _BLOCK_COLUMN]
    frame = (Window.unboundedPreceding, -1)
    preceding_blocks = (
        Window.partitionBy(*group_keys).orderBy(_BLOCK_COLUMN).rowsBetween(*frame)
    )
    preceding_rows = (
        Window.partitionBy(*hash_prefixed_keys(block_keys))
        .orderBy(*order)
        .rowsBetween(*frame)
    )

    block_aggs, prefix_aggs, merged_aggs = [], [], []
    for name, aggregate in aggregates.items():
        value = col(aggregate.column)
        prefix_col = f"_carried_{name}"
        block_aggs.append(aggregate.of_block(value, struct(*order)).alias(name))
        prefix_aggs.append(
            aggregate.of_frame(col(name)).over(preceding_blocks).alias(prefix_col)
        )
        local = aggregate.of_frame(value).over(preceding_rows)
        merged_aggs.append(aggregate.merge(col(prefix_col), local).alias(name))

    # Only the first and last groups of a block can cross its boundaries, so both broadcasts hold at
    # most two rows per shuffle partition.
    boundary_groups = array(
        F.min(struct(*group_keys)), F.max(struct(*group_keys))
    ).alias("groups")
    boundaries = (
        blocks.groupBy(_BLOCK_COLUMN)
        .agg(boundary_groups)
        .select(inline("groups"), _BLOCK_COLUMN)
    )
    prefixes = (
        blocks.join(broadcast(boundaries), block_keys, "left_semi")
        .groupBy(block_keys)
        .agg(*block_aggs)
        .select(*block_keys, *prefix_aggs)
    )
    return blocks.join(broadcast(prefixes), block_keys, "left").select(
        *df.columns, *merged_aggs
    )
