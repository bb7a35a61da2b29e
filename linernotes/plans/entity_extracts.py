"""Self-contained extracts of the entity store: review documents, reachable records and samples."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    col,
    concat,
    count_distinct,
    lit,
    pmod,
    posexplode_outer,
    struct,
    transform,
    when,
    xxhash64,
)

from linernotes.functions.lists import collect_in_order, distinct_members
from linernotes.model import FIELD_NAMES
from linernotes.operators import entities
from linernotes.operators.graphs import find_reachable_nodes
from linernotes.operators.sizing import scaled_shuffle_partitions
from linernotes.sources import jsonld
from linernotes.sources.filesystem import publish_atomically, require_absent
from linernotes.sources.scratch import scratch_path, stage
from linernotes.sources.store import Table
from linernotes.sources.tables import read_table

_RECORD_COLUMNS = ("type_names", *FIELD_NAMES)

# Maps each name array in a review document to the link array it is resolved from.
_NAME_LISTS = {
    "author_names": "author",
    "artist_names": "artists",
    "label_names": "labels",
}

_SAMPLE_BUCKETS = 1_000_000


def assemble_documents(records: DataFrame) -> DataFrame:
    """Denormalize each current review, even if incomplete, to one row with names for its links."""

    def tag_credits(list_name: str) -> Column:
        return transform(
            distinct_members(_NAME_LISTS[list_name]),
            lambda uri: struct(lit(list_name).alias("list"), uri.alias("credit_uri")),
        )

    def collect_names(list_name: str) -> Column:
        name = when(col("list") == list_name, col("name"))
        return array_compact(collect_in_order(name, "credit_pos")).alias(list_name)

    snapshot = entities.build_snapshot(records, ["url", *entities.REVIEW_FIELDS])
    reviews = entities.select_reviews(
        snapshot, "url", "date_published", "author", "item_reviewed", "review_rating"
    )
    rated = entities.join_linked_records(
        reviews, "review_rating", snapshot, rating_value="rating_value"
    )
    review_cols = [
        "review_uri",
        "url",
        "date_published",
        "rating_value",
        "release_year",
        "album_name",
    ]
    # Explode the three arrays together so that a single join resolves them all.
    all_credits = concat(*map(tag_credits, _NAME_LISTS))
    review_credits = (
        entities.with_album(rated, snapshot)
        .withColumnRenamed("release_date", "release_year")
        .select(
            *review_cols, posexplode_outer(all_credits).alias("credit_pos", "credit")
        )
        .select(*review_cols, "credit_pos", "credit.*")
    )
    named_entities = snapshot.filter(col("name").isNotNull())
    resolved = entities.join_linked_records(
        review_credits, "credit_uri", named_entities, name="name"
    )
    return resolved.groupBy(review_cols).agg(*map(collect_names, _NAME_LISTS))


def export_documents(records: DataFrame, output: str) -> DataFrame:
    """Write the review documents as JSON lines to the new directory `output` and read them back."""
    spark = records.sparkSession
    require_absent(spark, output)
    documents = assemble_documents(records)
    publish_atomically(spark, output, documents.write.json)
    return spark.read.json(output, documents.schema, mode="FAILFAST")


def _with_hops(snapshot: DataFrame, is_seed: Column) -> DataFrame:
    """Add `hops`, the shortest path length from any seed record, or null if unreachable."""
    edges = (
        entities.explode_links(snapshot).select("uri", "target_uri").toDF("src", "dst")
    )
    reachable = find_reachable_nodes(
        edges, snapshot.filter(is_seed).select(col("uri").alias("node"))
    )
    return snapshot.join(reachable.withColumnRenamed("node", "uri"), "uri", "left")


def remove_orphans(records: DataFrame, output: str) -> DataFrame:
    """Overwrite the table at `output` with the reviews and all records reachable from them.

    Returns the remaining current records (orphans), each with the number of records linking to it.
    """
    snapshot = entities.build_snapshot(records, _RECORD_COLUMNS)
    with_hops = _with_hops(snapshot, col("kind") == "Review")
    is_reachable = col("hops").isNotNull()
    with scaled_shuffle_partitions(snapshot):
        Table(records.sparkSession, output).replace(
            with_hops.filter(is_reachable).drop("hops")
        )
        orphans = stage(with_hops.filter(~is_reachable))

    in_degrees = (
        entities.explode_links(orphans)
        .groupBy("target_uri")
        .agg(count_distinct("uri"))
        .toDF("uri", "n_linked_from")
    )
    return (
        orphans.select("uri", "kind", "name").join(in_degrees, "uri", "left").fillna(0)
    )


def sample_reviews(
    records: DataFrame, output: str, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Write a fraction of the reviews and their linked records to a new directory as JSON-LD lines.

    Reviews are selected by URI hash and flagged as `picked`, so sampling is deterministic and a
    review stays in the sample as the store grows.
    """
    require_absent(records.sparkSession, output)
    bucket = pmod(xxhash64("uri", lit(seed)), lit(_SAMPLE_BUCKETS))
    is_sampled = (col("kind") == "Review") & (bucket < fraction * _SAMPLE_BUCKETS)
    snapshot = entities.build_snapshot(records, _RECORD_COLUMNS)
    with_hops = _with_hops(snapshot, is_sampled)
    with scaled_shuffle_partitions(snapshot):
        sample = stage(with_hops.filter(col("hops").isNotNull()))
    publish_atomically(
        records.sparkSession, output, lambda path: jsonld.write_records(sample, path)
    )
    return sample.select("uri", "kind", "name", is_sampled.alias("picked"))


def review_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize the entity graph into one self-contained JSON document per review."""
    records = read_table(spark, data_dir, "entity_records")
    return export_documents(records, scratch_path(spark, "documents"))


def orphan_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the records unreachable from any review and write the store without them."""
    return remove_orphans(
        read_table(spark, data_dir, "entity_records"), scratch_path(spark, "live")
    )


def review_graph_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take a deterministic 10% sample of the reviews, with all records reachable from them."""
    records = read_table(spark, data_dir, "entity_records")
    return sample_reviews(records, scratch_path(spark, "sample"))
