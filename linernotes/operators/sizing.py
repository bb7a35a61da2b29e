"""Scale the shuffle partition count with data size, even if the session's setting is low.

Adaptive query execution (AQE) coalesces small partitions but never splits uniformly large ones.
With a fixed partition count, the data each task reads and sorts grows with the input. Partition
sizing never affects results.
"""

from contextlib import AbstractContextManager
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, octet_length, struct, to_json

from linernotes.session import SHUFFLE_TASK_BYTES, shuffle_partitions, unless_set

_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_SAMPLE_FRACTION = 0.001
_TASK_BYTES = 2**27

# A task that writes to more partitions than this buffers all its rows, so partitions may grow to
# several times their target size before the count exceeds this threshold.
_UNBUFFERED_PARTITIONS = 200
_MAX_GROWTH = 4

# A key is hot if its size exceeds this fraction of an average partition.
_HOT_KEY_FRACTION = 0.125
_MAX_HOT_KEYS = 1000


def sample_with_sizes(df: DataFrame) -> DataFrame:
    """Sample rows and add `_bytes`, the estimated in-memory size of the rows each represents."""
    row_json = to_json(struct("*"), {"ignoreNullFields": "false"})
    sample = df.sample(_SAMPLE_FRACTION, seed=0)
    return sample.withColumn("_bytes", octet_length(row_json) / _SAMPLE_FRACTION)


def estimate_partition_count(sizes: DataFrame, n_bytes: Column | str = "_bytes") -> int:
    """Estimate the partition count for the sum of `n_bytes`, never below the session's setting."""
    spark = sizes.sparkSession
    total_bytes = sizes.select(F.sum(n_bytes)).first()[0] or 0
    target_count = total_bytes / int(
        spark.conf.get(SHUFFLE_TASK_BYTES, str(_TASK_BYTES))
    )
    adjusted_count = max(
        min(target_count, _UNBUFFERED_PARTITIONS), target_count / _MAX_GROWTH
    )
    return max(ceil(adjusted_count), shuffle_partitions(spark))


def find_hot_keys(sizes: DataFrame, key: str, n_partitions: int) -> DataFrame:
    """Return the keys whose `_bytes` would skew `n_partitions` partitions, capped for broadcast.

    Ties are broken by `key`, so the result is deterministic across evaluations.
    """
    avg_partition_bytes = sizes.select(F.sum("_bytes") / n_partitions).first()[0] or 0
    hot_keys = sizes.filter(col("_bytes") > _HOT_KEY_FRACTION * avg_partition_bytes)
    return hot_keys.orderBy(desc("_bytes"), key).limit(_MAX_HOT_KEYS).select(key)


def scaled_shuffle_partitions(df: DataFrame) -> AbstractContextManager[None]:
    """Return a context manager that sizes the initial shuffle partition count for `df`.

    It applies to queries executed inside the block and does not override an initial count already
    set on the session. `df` is read once and should be cheap to compute.
    """
    n_partitions = estimate_partition_count(sample_with_sizes(df))
    return unless_set(df.sparkSession, {_INITIAL_PARTITIONS: str(n_partitions)})
