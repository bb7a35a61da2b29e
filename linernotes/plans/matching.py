"""Entity resolution and similarity matching across different names and URIs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    explode,
    greatest,
    least,
    length,
    lit,
    when,
)

from linernotes.functions.lists import distinct_members
from linernotes.functions.text import search_form
from linernotes.operators import entities
from linernotes.operators.graphs import connected_components
from linernotes.operators.joins import skew_join, tiled_join
from linernotes.operators.similarity import (
    BOTH,
    LEFT,
    RIGHT,
    SimilarityJoin,
    find_similar_texts,
)
from linernotes.sources.album_lists import read_playlist_lines
from linernotes.sources.scratch import stage
from linernotes.sources.tables import read_table

NAME_SIMILARITY = 0.7


def cluster_albums(snapshot: DataFrame) -> DataFrame:
    """Assign each album a `canonical_uri`, clustering those that share a name and an artist.

    Albums are linked to the smallest URI for their normalized name and artist rather than pairwise.
    """
    albums = snapshot.filter(col("kind") == "MusicAlbum")
    album_keys = albums.select(
        col("uri").alias("src"),
        search_form("name").alias("form"),
        explode(distinct_members("by_artist")).alias("artist"),
    )
    min_uris = album_keys.groupBy("form", "artist").agg(F.min("src").alias("dst"))
    edges = skew_join(album_keys, min_uris, ["form", "artist"]).select("src", "dst")
    clusters = connected_components(albums.select(col("uri").alias("node")), edges)
    return clusters.toDF("album_uri", "canonical_uri", "cluster_size")


def suggest_catalog_names(
    lines: DataFrame, albums: DataFrame, threshold: float = NAME_SIMILARITY
) -> DataFrame:
    """Return all fuzzy catalog matches for each listed name that has no exact match."""
    listed_names = lines.select(col("form").alias("text"), lit(False).alias("is_known"))
    all_names = listed_names.union(
        albums.select(search_form("full_name"), lit(True))
    ).dropna()
    join_side = when(bool_or("is_known"), RIGHT).otherwise(LEFT)
    pairs = find_similar_texts(
        all_names.groupBy("text").agg(join_side.alias("side")), threshold
    )
    return pairs.toDF("listed_form", "catalog_form", "similarity")


def match_artists_by_name(
    snapshot: DataFrame, threshold: float = NAME_SIMILARITY
) -> DataFrame:
    """Return all artist pairs with equal or similar names, deduplicating names before matching."""
    artist_names = snapshot.filter(col("kind") == "MusicGroup").select(
        "uri", search_form("name")
    )
    artists = stage(artist_names.toDF("uri", "text").filter(length("text") >= 3))
    name_counts = artists.groupBy("text").count()
    fuzzy_pairs = find_similar_texts(
        name_counts.select("text", lit(BOTH).alias("side")), threshold
    )
    exact_pairs = name_counts.filter(col("count") > 1).select("text", "text", lit(1.0))
    left_matches = stage(
        skew_join(
            artists.toDF("a", "left_text"), fuzzy_pairs.union(exact_pairs), "left_text"
        )
    )
    return (
        tiled_join(left_matches, artists.toDF("b", "right_text"), "right_text")
        .filter((col("left_text") != col("right_text")) | (col("a") < col("b")))
        .select(least("a", "b"), greatest("a", "b"), "similarity")
        .toDF("artist_a", "artist_b", "similarity")
    )


def match_artists_by_profile(
    snapshot: DataFrame, threshold: float = 0.5, min_shared: int = 4
) -> DataFrame:
    """Return all artist pairs whose reviews have similar sets of authors and labels."""
    profiles = entities.artist_reviews(snapshot).select(
        col("artist_uri").alias("id"),
        lit(BOTH).alias("side"),
        explode(concat("authors", "labels")).alias("token"),
    )
    pairs = SimilarityJoin(threshold, min_shared).pairs(profiles.distinct())
    return pairs.withColumn("n_shared", col("n_shared").cast("int")).toDF(
        "artist_a", "artist_b", "n_shared", "similarity"
    )


def album_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster duplicate albums, which have multiple URIs because IDs derive from artwork links."""
    return cluster_albums(
        entities.read_snapshot(spark, data_dir, ["name", "by_artist"])
    )


def fuzzy_catalog_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest catalog names for listed albums unmatched due to spelling, accents or editions."""
    albums = read_table(spark, data_dir, "catalog_albums")
    return suggest_catalog_names(read_playlist_lines(spark, data_dir), albums)


def near_duplicate_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find artists with duplicate or near-duplicate names as candidates for merging."""
    return match_artists_by_name(entities.read_snapshot(spark, data_dir, ["name"]))


def similar_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find artists reviewed by the same authors and released on the same labels."""
    fields = [*entities.ARTIST_JOIN_FIELDS, "author", "record_label"]
    return match_artists_by_profile(entities.read_snapshot(spark, data_dir, fields))
