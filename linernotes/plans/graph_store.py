"""Build and maintain the RDF triple graph."""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_except,
    arrays_zip,
    bool_and,
    coalesce,
    col,
    explode,
    inline,
    lit,
    max_by,
    posexplode,
    struct,
    when,
)

from linernotes.functions import rdf
from linernotes.functions.lists import or_empty
from linernotes.functions.rdf import TRIPLE_COLUMNS
from linernotes.model import FIELD_NAMES, RECORD_ORDER
from linernotes.operators import triples as graph
from linernotes.operators.graphs import find_reachable_nodes
from linernotes.operators.joins import skew_join
from linernotes.operators.ordering import (
    hash_prefixed_keys,
    repartition_for_sort_aggregate,
)
from linernotes.sources.filesystem import publish_atomically, require_absent
from linernotes.sources.jsonld import load_records
from linernotes.sources.scratch import scratch_path, stage
from linernotes.sources.store import Table
from linernotes.sources.tables import read_table, table_path
from linernotes.sources.turtle import read_turtle, write_turtle

OLD_SNAPSHOT_TIME = datetime(2017, 1, 1, tzinfo=timezone.utc)
NEW_SNAPSHOT_TIME = datetime(2018, 1, 1, tzinfo=timezone.utc)


def export_turtle(spark: SparkSession, source: str, output: str) -> str:
    """Write the triples from all exports at `source` to a new `<output>/graph.ttl` directory."""
    output_dir = f"{output.rstrip('/')}/graph.ttl"
    require_absent(spark, output_dir)
    triples = graph.build_distinct_triples(load_records(spark, source, output))
    publish_atomically(
        spark, output_dir, lambda staging_path: write_turtle(triples, staging_path)
    )
    return output_dir


def store_triples(spark: SparkSession, source: str, output: str) -> Table:
    """Overwrite the graph table at `output` with the triples from all export files at `source`."""
    table = Table(spark, output)
    table.replace(graph.build_distinct_triples(load_records(spark, source, output)))
    return table


def open_graph(initial_triples: DataFrame, location: str) -> Table:
    """Open the graph table at `location`, seeding it with distinct `initial_triples` if missing."""
    table = Table(initial_triples.sparkSession, location)
    table.replace(initial_triples.distinct(), commit=0)
    return table


def merge_exports(spark: SparkSession, source: str, table: Table) -> DataFrame:
    """Insert triples from the export files at `source` that are not already in the graph.

    Returns the merged graph with each triple's `origin`: `stored`, `added` or `both`.
    """
    triple = struct(*TRIPLE_COLUMNS).alias("triple")
    incoming = graph.build_distinct_triples(
        load_records(spark, source, table.location)
    ).select(triple)
    existing = table.read().select(triple, lit("both").alias("origin"))
    origins = stage(
        incoming.join(existing, "triple", "left").fillna({"origin": "added"})
    )
    table.append(origins.filter(col("origin") == "added").select("triple.*"))
    merged = table.read().select(triple).join(origins, "triple", "left")
    return merged.select("triple.*", coalesce("origin", lit("stored")).alias("origin"))


def diff_snapshots(
    records: DataFrame, old_time: datetime, new_time: datetime
) -> DataFrame:
    """Return the triples to `delete` and `add` to update the graph from `old_time` to `new_time`.

    All triples of a record have its URI as their subject, so a single aggregation selects both
    versions of each URI. Comparing them within the row avoids shuffling individual triples.
    """

    def version_as_of(cutoff: datetime) -> Column:
        sort_key = when(col("exported_at") < cutoff, struct(*RECORD_ORDER))
        return max_by(struct("type_names", *FIELD_NAMES), sort_key)

    def diff_values(left_col: str, right_col: str, change_type: str) -> Column:
        values = array_except(left_col, or_empty(right_col))
        return struct(lit(change_type).alias("change"), values.alias("values"))

    changes = array(
        diff_values("old", "new", "delete"), diff_values("new", "old", "add")
    )
    return (
        repartition_for_sort_aggregate(
            records.filter(col("exported_at") < max(old_time, new_time)), ["uri"]
        )
        .groupBy(hash_prefixed_keys(["uri"]))
        .agg(version_as_of(old_time).alias("old"), version_as_of(new_time).alias("new"))
        .filter(~col("old").eqNullSafe(col("new")))
        .select("uri", "new", "old.*")
        .select("uri", rdf.property_values().alias("old"), "new")
        .select("uri", "old", "new.*")
        .select("uri", "old", rdf.property_values().alias("new"))
        .select(
            "uri", posexplode(arrays_zip("old", "new")).alias("property_no", "versions")
        )
        .select("uri", "property_no", "versions.*")
        .select("*", inline(changes))
        .withColumn("value", explode("values"))
        .filter(col("value").isNotNull())
        .select(*rdf.statement_triple(), "change")
    )


def export_changes(
    records: DataFrame, output: str, old_time: datetime, new_time: datetime
) -> DataFrame:
    """Write `changes_between` to the new folder `output`, as `change=delete` and `change=add`."""
    spark = records.sparkSession
    require_absent(spark, output)
    changes = diff_snapshots(records, old_time, new_time)
    publish_atomically(spark, output, changes.write.partitionBy("change").parquet)
    return spark.read.schema(changes.schema).parquet(output)


def _transitive_closure(class_parents: DataFrame) -> DataFrame:
    """Return all `(class, ancestor)` pairs. Each iteration doubles the depth covered."""
    closure = class_parents.dropna().select(
        rdf.class_iri(col("class_name")).alias("class"),
        rdf.class_iri(col("parent_name")).alias("ancestor"),
    )
    while True:
        candidates = skew_join(
            closure.toDF("class", "via"), closure.toDF("via", "ancestor"), "via"
        )
        new_pairs = stage(candidates.drop("via").subtract(closure))
        if new_pairs.isEmpty():
            return closure
        closure = closure.union(new_pairs)


def infer_types(triples: DataFrame, class_parents: DataFrame) -> DataFrame:
    """Return each subject's classes and their ancestors, flagging unasserted ones as `inferred`."""
    asserted_types = graph.match_types(triples, "s", "class")
    return (
        skew_join(asserted_types, _transitive_closure(class_parents), "class", "left")
        .withColumn("type_iri", explode(array("class", coalesce("ancestor", "class"))))
        .groupBy("s", "type_iri")
        .agg(bool_and(col("type_iri") != col("class")).alias("inferred"))
    )


def extract_subgraph(
    triples: DataFrame, query_args: DataFrame, arg_set: str
) -> DataFrame:
    """Return the subgraph reachable from reviews rated above the threshold stored for `arg_set`."""
    ratings = graph.match_ratings_above(
        triples, graph.min_rating_subquery(query_args, arg_set)
    )
    reviews = graph.match_links(triples, "node", "schema:reviewRating", "rating")
    seed_nodes = skew_join(reviews, ratings.distinct(), "rating", "left_semi").select(
        "node"
    )
    edges = triples.filter(rdf.is_link()).select("s", "o").toDF("src", "dst")
    return skew_join(
        triples, find_reachable_nodes(edges, seed_nodes).toDF("s", "depth"), "s"
    ).distinct()


def entity_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the typed entity store to distinct RDF triples."""
    return graph.build_distinct_triples(read_table(spark, data_dir, "entity_records"))


def turtle_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the distinct triples from the export files as Turtle and read the output back."""
    source = table_path(data_dir, "entity_lines")
    return read_turtle(
        spark, export_turtle(spark, source, scratch_path(spark, "turtle"))
    )


def graph_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the export files into the stored graph without introducing duplicate triples."""
    table = open_graph(
        read_table(spark, data_dir, "graph_triples"), scratch_path(spark, "graph")
    )
    return merge_exports(spark, table_path(data_dir, "entity_lines"), table)


def graph_change_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the triples to delete and add between two yearly snapshots of the graph."""
    records = read_table(spark, data_dir, "entity_records")
    return export_changes(
        records, scratch_path(spark, "changes"), OLD_SNAPSHOT_TIME, NEW_SNAPSHOT_TIME
    )


def graph_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add ancestor classes to each subject's types so that it can be queried by superclass."""
    triples = read_table(spark, data_dir, "graph_triples")
    return infer_types(triples, read_table(spark, data_dir, "class_parents"))


def graph_extract_acclaimed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the self-contained subgraph reachable from the acclaimed reviews."""
    triples = read_table(spark, data_dir, "graph_triples")
    return extract_subgraph(
        triples, read_table(spark, data_dir, "query_args"), "acclaimed"
    )
