"""Build the RDF graph and match triple patterns against it.

A pattern returns one match per matching row. Dumps contain duplicate triples, so deduplicate them
with `stage_subgraph` before matching.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, posexplode, when

from linernotes.functions import rdf
from linernotes.sources.scratch import stage


def explode_statements(records: DataFrame) -> DataFrame:
    """Explode records into one `(uri, property_no, value)` row per type, value and list element."""
    return (
        records.select(
            "uri", posexplode(rdf.property_values()).alias("property_no", "values")
        )
        .select("uri", "property_no", explode("values").alias("value"))
        .filter(col("value").isNotNull())
    )


def build_distinct_triples(records: DataFrame) -> DataFrame:
    """Convert records to distinct triples in one scan and one shuffle."""
    return explode_statements(records).distinct().select(rdf.statement_triple())


def stage_subgraph(triples: DataFrame, condition: Column) -> DataFrame:
    """Filter, deduplicate and stage the triples for a query, in one scan for all its patterns.

    Partitions are sorted by predicate so that each pattern can skip the rows of other predicates.
    """
    # Only literals have a datatype. Null it for IRIs so a spurious one cannot break deduplication.
    o_type = when(col("o_kind") != "iri", col("o_type"))
    filtered = triples.filter(condition).withColumn("o_type", o_type)
    return stage(filtered.distinct().sortWithinPartitions("p"))


def match_types(triples: DataFrame, subject: str, class_iri: str) -> DataFrame:
    """Match the pattern `?subject a ?class_iri`."""
    types = triples.filter(rdf.is_type_triple())
    return types.select(col("s").alias(subject), col("o").alias(class_iri))


def match_links(
    triples: DataFrame, subject: str, predicate: str, target: str
) -> DataFrame:
    """Match the pattern `?subject predicate ?target` where the target is an entity."""
    links = triples.filter(rdf.is_link() & (col("p") == predicate))
    return links.select(col("s").alias(subject), col("o").alias(target))


def match_values(
    triples: DataFrame, subject: str, predicate: str, value: Column
) -> DataFrame:
    """Match the pattern `?subject predicate ?object`, with `value` computed from the object."""
    matches = triples.filter((col("p") == predicate) & value.isNotNull())
    return matches.select(col("s").alias(subject), value)


def match_ratings_above(triples: DataFrame, threshold: Column | int) -> DataFrame:
    """Return `(rating, rating_value)` rows whose integer value is strictly above `threshold`."""
    value = rdf.integer_object().alias("rating_value")
    ratings = match_values(triples, "rating", "schema:ratingValue", value)
    return ratings.filter(col("rating_value") > threshold)


def min_rating_subquery(query_args: DataFrame, arg_set: str) -> Column:
    """Return a parameter set's `min_rating` as a scalar subquery (null if the set is missing)."""
    return (
        query_args.filter(col("arg_set") == arg_set)
        .select(F.max("min_rating"))
        .scalar()
    )
