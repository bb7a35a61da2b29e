"""Cluster artists into career segments by review count, mean rating and rating range.

A single k-means run can converge to a poor local optimum, so many run together, in one aggregation
per iteration. Initial centroids are sampled by hashing the features. MLlib samples per task, which
would make the result depend on partitioning. Only the centroids are collected to the driver.
"""

import json
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    coalesce,
    col,
    count,
    from_json,
    lit,
    log,
    min_by,
    pmod,
    posexplode,
    stddev_pop,
    struct,
    transform,
    try_divide,
    xxhash64,
)

from linernotes.operators import entities
from linernotes.session import shuffle_partitions
from linernotes.sources.scratch import stage

Centroids = list[list[float]]

_CAREER_FEATURES = ["n_reviews", "mean_rating", "rating_range"]
_FEATURE_INDICES = range(len(_CAREER_FEATURES))
_CONVERGENCE_TOLERANCE = 1e-3


def _standardize_features(artist_stats: DataFrame) -> Column:
    """Return the feature vector with zero mean and unit variance. Constant features become 0."""
    features = [log("n_reviews"), col("mean_rating"), col("rating_range")]
    # Floating-point sums depend on summation order, so round to keep the clustering deterministic.
    moments = (
        array(F.round(avg(feature), 6), F.round(stddev_pop(feature), 6))
        for feature in features
    )
    scaled = (
        (feature - mean) / stddev if stddev else lit(0.0)
        for feature, (mean, stddev) in zip(
            features, artist_stats.select(*moments).first()
        )
    )
    return array(*scaled).alias("point")


def _assign_clusters(points: DataFrame, runs: list[Centroids]) -> DataFrame:
    """Find the nearest centroid (`segment`) and squared distance (`gap`) per point and `start`."""

    def score_centroid(centroid: Column, cluster_id: Column) -> Column:
        squared_distance = sum(
            (col("point")[i] - centroid[i]) ** 2 for i in _FEATURE_INDICES
        )
        return struct(squared_distance.alias("gap"), cluster_id.alias("segment"))

    runs_array = from_json(lit(json.dumps(runs)), "array<array<array<double>>>")
    nearest = array_min(transform("centres", score_centroid)).alias("nearest")
    points_by_run = points.select("*", posexplode(runs_array).alias("start", "centres"))
    return points_by_run.select(*points.columns, "start", nearest).select(
        "*", "nearest.*"
    )


def _init_centroids(points: DataFrame, n_segments: int, n_runs: int) -> list[Centroids]:
    """Initialize centroids with k-means++, sampling points in proportion to squared distance."""
    runs: list[Centroids] = [[] for _ in range(n_runs)]
    for step in range(n_segments):
        uniform = (
            pmod(xxhash64(*_CAREER_FEATURES, "start", lit(step)), lit(2**52)) + 1
        ) / 2**52
        sample_key = try_divide(-log(uniform), col("count") * coalesce("gap", lit(1.0)))
        sampled = (
            _assign_clusters(points, runs)
            .groupBy("start")
            .agg(min_by("point", sample_key))
        )
        for run_id, point in sampled.toDF("start", "point").dropna().collect():
            runs[run_id].append(point)
    return runs


def _best_centres(points: DataFrame, runs: list[Centroids]) -> Centroids:
    """Iterate Lloyd's algorithm until all runs converge and return the lowest-cost centroids."""

    def weighted_sum(value: Column) -> Column:
        return F.sum(col("count") * value)

    mean = array(
        *(
            F.round(weighted_sum(col("point")[i]) / F.sum("count"), 6)
            for i in _FEATURE_INDICES
        )
    )
    costs = [math.inf] * len(runs)
    while True:
        prev_costs, costs = costs, [0.0] * len(runs)
        clusters = _assign_clusters(points, runs).groupBy("start", "segment")
        cluster_stats = clusters.agg(
            mean, F.round(weighted_sum(col("gap")), 4)
        ).collect()
        for run_id, cluster_id, centroid, cost in sorted(cluster_stats):
            runs[run_id][cluster_id] = centroid
            costs[run_id] += cost
        if all(
            curr >= prev * (1 - _CONVERGENCE_TOLERANCE)
            for curr, prev in zip(costs, prev_costs)
        ):
            return runs[costs.index(min(costs))]


def segment_artists(
    snapshot: DataFrame, n_segments: int = 5, n_runs: int = 16
) -> DataFrame:
    """Return the career features and k-means `segment` of each artist with at least two reviews.

    Segments are numbered in ascending order of mean rating.
    """
    artist_stats = stage(
        entities.artist_reviews(snapshot)
        .groupBy("artist_uri")
        .agg(count("*"), avg("rating"), F.max("rating") - F.min("rating"))
        .toDF("artist_uri", *_CAREER_FEATURES)
        .filter(col("n_reviews") > 1)
    )
    features = _standardize_features(artist_stats)
    # Deduplicate identical feature vectors into one point, weighted by their count.
    weighted = artist_stats.groupBy(_CAREER_FEATURES).count().select("*", features)
    points = stage(
        weighted.repartition(
            shuffle_partitions(snapshot.sparkSession), *_CAREER_FEATURES
        )
    )
    centroids = _best_centres(points, _init_centroids(points, n_segments, n_runs))
    by_rating = sorted(
        centroids, key=lambda centroid: centroid[_CAREER_FEATURES.index("mean_rating")]
    )
    return _assign_clusters(artist_stats.select("*", features), [by_rating]).select(
        *artist_stats.columns, "segment"
    )


def artist_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the artists into five career segments."""
    return segment_artists(
        entities.read_snapshot(spark, data_dir, entities.ARTIST_JOIN_FIELDS)
    )
