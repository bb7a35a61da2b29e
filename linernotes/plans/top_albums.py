"""Graph query that ranks albums with a review rating strictly above a stored threshold.

Follows SPARQL graph pattern semantics. The graph is a set and the result is a multiset: a missing
property yields no row, a multi-valued property multiplies rows, and results are not deduplicated.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bitwise_not,
    col,
    count,
    desc,
    explode,
    lit,
    sequence,
)

from linernotes.functions import rdf
from linernotes.operators import triples as graph
from linernotes.operators.joins import skew_join
from linernotes.operators.ordering import (
    number_rows,
    sum_before,
    with_preceding_aggregates,
)
from linernotes.plans.graph_store import export_turtle, store_triples
from linernotes.sources.scratch import scratch_path, stage
from linernotes.sources.tables import read_table, table_path
from linernotes.sources.turtle import read_turtle

DEFAULT_ARG_SET = "default"

_PREDICATES = (
    "schema:ratingValue",
    "schema:reviewRating",
    "schema:url",
    "schema:itemReviewed",
    "schema:releaseOf",
    "schema:name",
)


def _join_patterns(first: DataFrame, *patterns: DataFrame) -> DataFrame:
    """Join the pattern matches in order, using their shared variables as join keys."""
    solutions = first
    for matches in patterns:
        join_keys = [
            variable for variable in matches.columns if variable in solutions.columns
        ]
        solutions = skew_join(solutions, matches, join_keys)
    return solutions


def _star_join(subject: str, *patterns: DataFrame) -> DataFrame:
    """Join patterns that share a subject, reusing a single partitioning.

    Triples are unique, so subjects are never hot keys, unlike link targets.
    """
    return reduce(lambda acc, matches: acc.join(matches, subject), patterns)


def rank_albums(triples: DataFrame, threshold: Column | int) -> DataFrame:
    """Return solutions rated strictly above `threshold`, highest first and numbered in `pos`."""
    is_review = rdf.is_type_triple() & (col("o") == "schema:Review")
    subgraph = graph.stage_subgraph(triples, is_review | col("p").isin(*_PREDICATES))
    reviews = _star_join(
        "review",
        graph.match_types(subgraph, "review", "class"),
        graph.match_links(subgraph, "review", "schema:reviewRating", "rating"),
        graph.match_values(subgraph, "review", "schema:url", col("o").alias("url")),
        graph.match_links(subgraph, "review", "schema:itemReviewed", "release"),
    )
    solutions = _join_patterns(
        reviews,
        graph.match_ratings_above(subgraph, threshold),
        graph.match_links(subgraph, "release", "schema:releaseOf", "album"),
        graph.match_values(
            subgraph, "album", "schema:name", col("o").alias("album_name")
        ),
    )
    # Break ties by review so that rows with a very common rating can span several tasks.
    order_by = [desc("rating_value"), "review", "url", "album_name"]
    rows = solutions.select("review", "url", "album_name", "rating_value")
    ranked = number_rows(rows, [], order_by, "pos")
    return ranked.select("pos", "url", "album_name", "rating_value").orderBy("pos")


def _rank_qualifying_ratings(solutions: DataFrame, query_args: DataFrame) -> DataFrame:
    """For each `arg_set`, return every `rating_value` above its threshold with its `rating_rank`.

    Thresholds and distinct ratings are sorted together in descending order. A running sum counts
    the ratings above each threshold, turning the range join into an equi-join on rating position.
    """
    ratings = solutions.groupBy("rating_value").agg(
        count("*").alias("n_solutions"), lit(1).alias("is_rating")
    )
    thresholds = query_args.dropna().select(
        "arg_set", col("min_rating").alias("rating_value"), lit(0).alias("is_rating")
    )
    combined = ratings.unionByName(thresholds, allowMissingColumns=True)
    running_totals = with_preceding_aggregates(
        combined.withColumn("from_top", bitwise_not("rating_value")),
        [],
        ["from_top", "is_rating", "arg_set"],
        ratings_above=sum_before("is_rating"),
        solutions_above=sum_before("n_solutions"),
    )
    ranked_ratings = running_totals.filter(col("is_rating") == 1).select(
        (col("ratings_above") + 1).alias("rating_no"),
        "rating_value",
        (col("solutions_above") + 1).alias("rating_rank"),
    )
    eligible = running_totals.filter(
        (col("is_rating") == 0) & (col("ratings_above") > 0)
    ).select("arg_set", explode(sequence(lit(1), "ratings_above")).alias("rating_no"))
    return eligible.join(ranked_ratings, "rating_no").drop("rating_no")


def rank_albums_for_all(records: DataFrame, query_args: DataFrame) -> DataFrame:
    """Rank albums from entity records for all parameter sets at once."""

    def select_property(subject_col: str, field: str, value_col: str) -> DataFrame:
        return (
            records.select("uri", field)
            .dropna()
            .distinct()
            .toDF(subject_col, value_col)
        )

    min_threshold = query_args.select(F.min("min_rating")).scalar()
    reviews = records.filter(array_contains("type_names", "Review"))
    matches = _join_patterns(
        select_property("rating", "rating_value", "rating_value").filter(
            col("rating_value") > min_threshold
        ),
        select_property("review", "review_rating", "rating"),
        reviews.select(col("uri").alias("review")).distinct(),
        select_property("review", "url", "url"),
        select_property("review", "item_reviewed", "release"),
        select_property("release", "release_of", "album"),
        select_property("album", "name", "album_name"),
    )
    solutions = stage(matches.select("url", "album_name", "rating_value"))
    return skew_join(
        solutions, _rank_qualifying_ratings(solutions, query_args), "rating_value"
    ).select("arg_set", "url", "album_name", "rating_value", "rating_rank")


def _default_min_rating(spark: SparkSession, data_dir: str) -> Column:
    return graph.min_rating_subquery(
        read_table(spark, data_dir, "query_args"), DEFAULT_ARG_SET
    )


def top_albums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the albums in the triple graph that are rated above the default threshold."""
    triples = read_table(spark, data_dir, "graph_triples")
    return rank_albums(triples, _default_min_rating(spark, data_dir))


def lines_to_top_albums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load export files into a triple store and rank its albums in one run."""
    source = table_path(data_dir, "entity_lines")
    triple_store = store_triples(spark, source, scratch_path(spark, "graph"))
    return rank_albums(triple_store.read(), _default_min_rating(spark, data_dir))


def turtle_to_top_albums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the export files to Turtle, then rank albums using only the Turtle output."""
    folder = export_turtle(
        spark, table_path(data_dir, "entity_lines"), scratch_path(spark, "rdf")
    )
    return rank_albums(read_turtle(spark, folder), _default_min_rating(spark, data_dir))


def top_albums_by_arg_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the albums in the entity store for every stored parameter set."""
    records = read_table(spark, data_dir, "entity_records")
    return rank_albums_for_all(records, read_table(spark, data_dir, "query_args"))
