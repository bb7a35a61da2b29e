"""Approximate aggregations that use fixed-size, mergeable sketches to avoid a full shuffle."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    trunc,
)

from linernotes.functions.records import kind_of
from linernotes.functions.times import utc_day
from linernotes.operators import entities
from linernotes.plans.ratings import ALL
from linernotes.sources.tables import read_table

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_HLL_BITS = 14

_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
_RANK_ERROR = 0.001

# Per-task sketches are first merged into this many groups so that no single task merges them all.
_MERGE_GROUPS = 256


def estimate_entity_counts(records: DataFrame) -> DataFrame:
    """Estimate the monthly and cumulative count of distinct URIs exported for each entity kind."""
    month = trunc(utc_day(col("exported_at")), "month")
    monthly_sketches = records.groupBy(
        month.alias("month_start"), kind_of().alias("kind")
    ).agg(
        count("*").alias("n_records"), hll_sketch_agg("uri", _HLL_BITS).alias("sketch")
    )
    cumulative_sketch = hll_union_agg("sketch").over(
        Window.partitionBy("kind").orderBy("month_start")
    )
    return monthly_sketches.select(
        "month_start",
        "kind",
        "n_records",
        hll_sketch_estimate("sketch").alias("approx_entities"),
        hll_sketch_estimate(cumulative_sketch).alias("approx_entities_to_date"),
    )


def estimate_rating_quantiles(snapshot: DataFrame) -> DataFrame:
    """Estimate rating quantiles per label, with quantiles across all rated reviews under `all`."""
    estimates = percentile_approx(
        "rating", list(_QUANTILES.values()), int(1 / _RANK_ERROR)
    )
    return (
        entities.with_release(entities.rated_reviews(snapshot), snapshot)
        .withColumn("label_uri", explode(array_union("labels", lit([ALL]))))
        .groupBy("label_uri")
        .agg(
            count("*").alias("n_reviews"),
            *(estimates[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )


def find_heavy_hitters(records: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return every URI with at least `min_share` of all rows, and none below half that share.

    A frequent-items sketch tracking `m` items has an error below `3 / m` of the total. It is sized
    to keep that error below `min_share / 6`, and the cutoff is midway between the two bounds.
    """
    max_items_tracked = lit(int(20 / min_share))
    top_k = lit(int(2 / min_share))
    partial_sketches = records.groupBy(spark_partition_id() % _MERGE_GROUPS).agg(
        call_function("approx_top_k_accumulate", "uri", max_items_tracked).alias(
            "sketch"
        ),
        count("*").alias("n_records"),
    )
    merged_sketch = call_function("approx_top_k_combine", "sketch", max_items_tracked)
    # Group by a constant so that empty input, which has no sketches to combine, produces no rows.
    top_items = partial_sketches.groupBy(lit(ALL)).agg(
        call_function("approx_top_k_estimate", merged_sketch, top_k).alias("heaviest"),
        F.sum("n_records").alias("total_records"),
    )
    estimates = top_items.select(
        inline("heaviest").alias("uri", "approx_records"), "total_records"
    )
    return estimates.filter(
        col("approx_records") >= 0.75 * min_share * col("total_records")
    )


def approx_entity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct entities exported per month and kind, and their running total."""
    return estimate_entity_counts(read_table(spark, data_dir, "entity_records"))


def approx_rating_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rating quantiles for each label and overall."""
    return estimate_rating_quantiles(
        entities.read_snapshot(spark, data_dir, entities.LABEL_JOIN_FIELDS)
    )


def approx_heavy_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequently exported entities that account for a large share of the stored records."""
    return find_heavy_hitters(read_table(spark, data_dir, "entity_records"))
