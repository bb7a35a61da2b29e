"""Recommend artists to authors based on what similar authors have reviewed.

Community detection on the author-artist graph assigns each author to a hierarchy of communities,
from a few similar authors up to all authors. An artist's score for an author is its maximum share
of the reviews in any of that author's communities. Only each community's top-ranked artists can be
recommended, which avoids both pairwise author comparisons and an author-artist cross join.
"""

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    desc,
    explode,
    least,
    lit,
    sequence,
)

from linernotes.operators import entities, graphs
from linernotes.operators.joins import skew_join
from linernotes.operators.ordering import number_rows, top_n_per_group
from linernotes.sources.scratch import stage

HISTORY_END = date(2017, 1, 1)

_COMMUNITY_KEYS = ["level", "circle"]
_AUTHOR_ARTIST_KEYS = ["author_uri", "artist_uri"]


def _node_id(role: str) -> Column:
    return concat(lit(f"{role} "), f"{role}_uri")


def _assign_communities(review_counts: DataFrame) -> DataFrame:
    """Return each author `node`'s community (`circle`) per `level`. Level 0 holds all authors."""
    edges = review_counts.select(_node_id("author"), _node_id("artist"), "n").toDF(
        "src", "dst", "weight"
    )
    groups = edges.select(
        col("src").alias("node"), col("src").alias("group")
    ).distinct()
    assignments = [
        groups.select("node", lit(0).alias("level"), lit("").alias("circle"))
    ]
    for level, merges in enumerate(graphs.iter_community_levels(edges), start=1):
        groups = stage(graphs.merge_groups(groups, merges))
        assignments.append(groups.select("node", lit(level), "group"))
    return reduce(DataFrame.union, assignments)


def recommend_artists(reviews: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top-scoring artists each author has not yet reviewed, from `artist_reviews`."""
    review_counts = stage(
        reviews.withColumn("author_uri", explode("authors"))
        .groupBy(_AUTHOR_ARTIST_KEYS)
        .agg(count("*").alias("n"))
    )
    authors = review_counts.groupBy("author_uri").agg(count("*").alias("n_known"))
    memberships = stage(
        authors.withColumn("node", _node_id("author")).join(
            _assign_communities(review_counts), "node"
        )
    )
    artist_counts = (
        skew_join(review_counts, memberships, "author_uri")
        .groupBy(*_COMMUNITY_KEYS, "artist_uri")
        .agg(F.sum("n").alias("n"))
    )
    rankings = number_rows(
        artist_counts, _COMMUNITY_KEYS, [desc("n"), "artist_uri"], "place"
    )
    totals = rankings.groupBy(_COMMUNITY_KEYS).agg(
        count("*").alias("n_places"), F.sum("n").alias("total")
    )

    # The author has reviewed at most `n_known` artists in a ranking, so lower ranks can be skipped.
    n_candidates = least(col("n_known") + top_n, "n_places")
    candidate_ranks = skew_join(memberships, totals, _COMMUNITY_KEYS).withColumn(
        "place", explode(sequence(lit(0), n_candidates - 1))
    )
    candidates = (
        skew_join(candidate_ranks, rankings, [*_COMMUNITY_KEYS, "place"])
        .groupBy(_AUTHOR_ARTIST_KEYS)
        .agg(F.max(col("n") / col("total")).alias("score"))
        .join(review_counts, _AUTHOR_ARTIST_KEYS, "left_anti")
    )
    order_by = [desc("score"), "artist_uri"]
    recommendations = top_n_per_group(
        candidates, ["author_uri"], order_by, top_n, "rec_no"
    )
    return recommendations.select("author_uri", "rec_no", "artist_uri", "score")


def author_artist_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend to each author ten artists they have not reviewed, using reviews before 2017."""
    snapshot = entities.read_snapshot(
        spark, data_dir, [*entities.ARTIST_JOIN_FIELDS, "author"]
    )
    return recommend_artists(
        entities.artist_reviews(snapshot).filter(col("day") < HISTORY_END)
    )
