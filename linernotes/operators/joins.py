"""Joins that keep partitions balanced when join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from linernotes.functions.numbers import ceil_div
from linernotes.session import shuffle_partitions


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can always split a hot key of `left`.

    Spark splits a skewed partition only if the join has its own shuffle on both sides. If the join
    shares a shuffle with an adjacent aggregation on the same key, the hot key ends up in one task.
    Adding the key's hash to the join key prevents that reuse, and lets the sort compare numbers
    instead of URIs with long common prefixes. No join hint is applied: a side is broadcast only if
    Spark measures it as small. Key types must match exactly.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    left_types, right_types = (dict(side.dtypes) for side in (left, right))
    for name in join_keys:
        if left_types[name] != right_types[name]:
            raise TypeError(
                f"key {name} is both {left_types[name]} and {right_types[name]}"
            )
    key_hash = xxhash64(*join_keys)
    left, right = (side.withColumn("_key_hash", key_hash) for side in (left, right))
    return left.join(right, ["_key_hash", *join_keys], how).drop("_key_hash")


def null_safe_anti_join(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return the `left` rows with no match in `right`, using null-safe equality on `on`."""
    key = struct(*on).alias("_key")
    return skew_join(
        left.select("*", key), right.select(key), "_key", "left_anti"
    ).drop("_key")


def tiled_join(
    left: DataFrame, right: DataFrame, on: str, tile_rows: int = 256
) -> DataFrame:
    """Perform a salted inner join for keys that have many rows on both sides.

    Such a key has a small join input but a large output, so AQE does not detect the skew. Its left
    rows are salted into tiles of about `tile_rows` rows, and its right rows are replicated for each
    tile. `left` is read twice and should be cheap to compute.
    """
    n_tiles = ceil_div(count("*"), tile_rows).alias("_tiles")
    hot_keys = left.groupBy(on).agg(n_tiles).filter(col("_tiles") > 1)
    tiles_per_key = coalesce("_tiles", lit(1))
    salted_left = skew_join(left, hot_keys, on, "left").select(
        *left.columns, pmod(xxhash64(*left.columns), tiles_per_key).alias("_tile")
    )
    replicated_right = skew_join(right, hot_keys, on, "left").select(
        *right.columns, explode(sequence(lit(0), tiles_per_key - 1)).alias("_tile")
    )
    partitioned_left = salted_left.repartition(
        shuffle_partitions(left.sparkSession), on, "_tile"
    )
    return partitioned_left.join(replicated_right, [on, "_tile"]).drop("_tile")
