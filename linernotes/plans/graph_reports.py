"""Views and summaries of the RDF graph. All are computed over deduplicated triples."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    sort_array,
    struct,
    when,
)

from linernotes.functions import rdf
from linernotes.operators.joins import skew_join
from linernotes.operators.triples import match_types, stage_subgraph
from linernotes.sources.tables import read_table

# Maps each array column of the pivoted subject row to its source predicate.
_PROPERTY_LISTS = {
    "types": rdf.RDF_TYPE,
    "names": "schema:name",
    "urls": "schema:url",
    "dates_published": "schema:datePublished",
    "authors": "schema:author",
    "by_artist": "schema:byArtist",
    "record_label": "schema:recordLabel",
    "release_of": "schema:releaseOf",
    "item_reviewed": "schema:itemReviewed",
    "review_rating": "schema:reviewRating",
}


def pivot_subjects(triples: DataFrame) -> DataFrame:
    """Pivot to one row per subject, with the sorted distinct values of each review property.

    Triples are deduplicated before grouping, so a group is no larger than its output row.
    """

    def collect_values(predicate: str, value: Column) -> Column:
        return sort_array(collect_set(when(col("p") == predicate, value)))

    by_subject = triples.distinct().groupBy(col("s").alias("uri"))
    return by_subject.agg(
        *(
            collect_values(p, col("o")).alias(name)
            for name, p in _PROPERTY_LISTS.items()
        ),
        collect_values("schema:ratingValue", rdf.integer_object()).alias(
            "rating_values"
        ),
        count("*").alias("n_triples"),
    )


def profile_predicates(triples: DataFrame) -> DataFrame:
    """Profile each predicate's cardinality, multi-valued subjects and most frequent object."""
    # Grouping sets count by subject and by object in one shuffle; the ungrouped column is null.
    term_counts = (
        triples.distinct()
        .groupingSets([["p", "s"], ["p", "o"]], "p", "s", "o")
        .agg(
            count("*").alias("n"),
            count_if(col("o_kind") == "literal").alias("n_literals"),
        )
    )
    triples_per_subject = when(col("s").isNotNull(), col("n"))
    is_object = col("o").isNotNull()
    top_object = F.min(when(is_object, struct(-col("n"), "o", "n")))
    return term_counts.groupBy("p").agg(
        F.sum(triples_per_subject).alias("n_triples"),
        count("s").alias("n_subjects"),
        count("o").alias("n_objects"),
        F.sum(when(is_object, col("n_literals"))).alias("n_literals"),
        count_if(triples_per_subject > 1).alias("n_multi_valued"),
        F.max(triples_per_subject).alias("max_values"),
        top_object["o"].alias("top_object"),
        top_object["n"].alias("top_object_triples"),
    )


def count_class_links(triples: DataFrame) -> DataFrame:
    """Count links by predicate and by the asserted classes of their subject and object."""
    graph = stage_subgraph(triples, col("o_kind") == "iri")
    links = graph.filter(rdf.is_link()).select("s", "p", "o")
    for join_key, class_col in (("s", "subject_class"), ("o", "object_class")):
        links = skew_join(
            links, match_types(graph, join_key, class_col), join_key, "left"
        )
    return (
        links.fillna("untyped", ["subject_class", "object_class"])
        .groupBy("subject_class", "p", "object_class")
        .agg(
            count("*").alias("n_links"),
            count_distinct("s").alias("n_subjects"),
            count_distinct("o").alias("n_objects"),
        )
    )


def triples_to_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the RDF triples back into one wide row per subject."""
    return pivot_subjects(read_table(spark, data_dir, "graph_triples"))


def graph_predicate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each predicate in the RDF graph."""
    return profile_predicates(read_table(spark, data_dir, "graph_triples"))


def graph_class_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the links between classes as a schema overview for query authors."""
    return count_class_links(read_table(spark, data_dir, "graph_triples"))
