"""Artist collaboration graph, in which two artists are adjacent if a current album credits both.

An album's *lineup* is the set of artists it credits. For reachability and PageRank, each lineup is
modelled as a star with one edge per credit. Artist pairs are generated only when the result is
defined in terms of pairs, and then only once per distinct lineup.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    count,
    explode,
    expr,
    lit,
    posexplode,
    sequence,
    struct,
    zeroifnull,
)

from linernotes.functions.lists import as_set
from linernotes.functions.numbers import floor_div
from linernotes.operators import entities, graphs
from linernotes.session import shuffle_partitions
from linernotes.sources.scratch import stage

ACCLAIMED_RATING = 900

_ARTISTS_PER_TILE = 64


def _get_lineups(snapshot: DataFrame) -> DataFrame:
    albums = snapshot.select(
        col("uri").alias("album_uri"), as_set("by_artist").alias("artists")
    )
    return albums.filter(F.size("artists") > 0)


def _get_artist_nodes(snapshot: DataFrame) -> DataFrame:
    return _get_lineups(snapshot).select(explode("artists").alias("node")).distinct()


def _sum_columns(sum_cols: Sequence[str]) -> list[Column]:
    return [F.sum(column).alias(column) for column in ("weight", *sum_cols)]


def build_lineup_pairs(lineups: DataFrame, *sum_cols: str) -> DataFrame:
    """Return the artist pairs (`src < dst`) of each distinct lineup.

    `weight` is the lineup's album count, and `sum_cols` are summed over those albums.
    """
    size = F.size("artists")
    # Split large lineups into tiles across tasks; each task pairs its artists with all later ones.
    # Set the partition count explicitly, or Spark would coalesce the small tiles into one task.
    tile_starts = sequence(lit(1), size - 1, lit(_ARTISTS_PER_TILE))
    tile = F.slice("artists", col("start"), _ARTISTS_PER_TILE)
    return (
        lineups.filter(size > 1)
        .withColumn("weight", lit(1))
        .groupBy("artists")
        .agg(*_sum_columns(sum_cols))
        .withColumn("start", explode(tile_starts))
        .repartition(shuffle_partitions(lineups.sparkSession), "artists", "start")
        .select("*", posexplode(tile).alias("offset", "src"))
        .withColumn(
            "dst", explode(F.slice("artists", expr("start + offset + 1"), size))
        )
        .select("src", "dst", "weight", *sum_cols)
    )


def _build_collaboration_edges(lineups: DataFrame, *sum_cols: str) -> DataFrame:
    """Return each pair `src < dst` with its shared album count (`weight`) and summed `sum_cols`."""
    return (
        build_lineup_pairs(lineups, *sum_cols)
        .groupBy("src", "dst")
        .agg(*_sum_columns(sum_cols))
    )


def _with_degree(artists: DataFrame, edges: DataFrame) -> DataFrame:
    """Rename `node` to `artist_uri` and add its degree, `n_neighbours`, before other columns."""
    degrees = (
        graphs.symmetrize_edges(edges).groupBy("src").count().toDF("node", "degree")
    )
    return artists.join(degrees, "node", "left").select(
        col("node").alias("artist_uri"),
        zeroifnull("degree").alias("n_neighbours"),
        *artists.drop("node").columns,
    )


def list_collaborations(snapshot: DataFrame) -> DataFrame:
    """Return the shared album count, review count and mean rating for each collaborating pair."""
    review_stats = (
        entities.with_release(entities.rated_reviews(snapshot), snapshot)
        .groupBy(col("release_of").alias("album_uri"))
        .agg(
            count("*").alias("n_reviews"),
            F.sum(col("rating").cast("double")).alias("total"),
        )
    )
    albums = _get_lineups(snapshot).join(review_stats, "album_uri", "left")
    return _build_collaboration_edges(albums, "n_reviews", "total").select(
        col("src").alias("artist_a"),
        col("dst").alias("artist_b"),
        col("weight").alias("n_albums"),
        zeroifnull("n_reviews").alias("n_reviews"),
        (col("total") / col("n_reviews")).alias("mean_rating"),
    )


def find_components(snapshot: DataFrame) -> DataFrame:
    """Return each artist's connected component, labelled by its smallest URI, and its size."""
    star_edges = _get_lineups(snapshot).select(array_min("artists"), explode("artists"))
    components = graphs.connected_components(
        _get_artist_nodes(snapshot), star_edges.toDF("src", "dst")
    )
    return components.toDF("artist_uri", "component", "component_size")


def rank_artists(snapshot: DataFrame) -> DataFrame:
    """Return each artist's degree and PageRank, with edges weighted by shared album count."""
    cliques = (
        _get_lineups(snapshot).groupBy("artists").count().toDF("members", "weight")
    )
    scores = graphs.pagerank(_get_artist_nodes(snapshot), cliques)
    return _with_degree(scores, _build_collaboration_edges(_get_lineups(snapshot)))


def compute_hops_to_acclaimed(
    snapshot: DataFrame, min_rating: int = ACCLAIMED_RATING
) -> DataFrame:
    """Return each artist's hop count to the nearest acclaimed artist, or null if unreachable.

    An artist is acclaimed if they have a review rated at least `min_rating`.
    """

    def make_node(uri_col: str, is_artist: bool) -> Column:
        return struct(col(uri_col).alias("uri"), lit(is_artist).alias("is_artist"))

    # The search runs on a bipartite artist-album graph, so one collaboration takes two hops.
    shared_albums = _get_lineups(snapshot).filter(F.size("artists") > 1)
    distinct_lineups = shared_albums.groupBy("artists").agg(
        F.min("album_uri").alias("album_uri")
    )
    credit_edges = distinct_lineups.withColumn("artist_uri", explode("artists")).select(
        make_node("artist_uri", True).alias("src"),
        make_node("album_uri", False).alias("dst"),
    )
    acclaimed = entities.artist_reviews(snapshot).filter(col("rating") >= min_rating)
    seeds = acclaimed.select(make_node("artist_uri", True), "artist_uri").toDF(
        "node", "seed"
    )
    reachable = graphs.find_nearest_seeds(graphs.symmetrize_edges(credit_edges), seeds)
    distances = reachable.filter("node.is_artist").select(
        col("node.uri").alias("node"), floor_div(col("hops"), 2).cast("int"), "seed"
    )
    all_artists = _get_artist_nodes(snapshot).join(distances, "node", "left")
    return all_artists.toDF("artist_uri", "hops", "nearest_uri")


def detect_artist_communities(snapshot: DataFrame) -> DataFrame:
    """Return each artist's degree and community, labelled by the community's smallest URI."""
    edges = stage(
        _build_collaboration_edges(_get_lineups(snapshot)).withColumn("weight", lit(1))
    )
    communities = graphs.detect_communities(
        _get_artist_nodes(snapshot), edges
    ).selectExpr("node", "group AS community")
    return _with_degree(communities, edges)


def artist_collaborations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the artist pairs that share albums, with rating statistics for those albums."""
    return list_collaborations(
        entities.read_snapshot(spark, data_dir, entities.ARTIST_JOIN_FIELDS)
    )


def artist_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the artist collaboration graph."""
    return find_components(entities.read_snapshot(spark, data_dir, ["by_artist"]))


def artist_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank artists by PageRank centrality in the collaboration graph."""
    return rank_artists(entities.read_snapshot(spark, data_dir, ["by_artist"]))


def artist_hops_from_acclaimed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each artist's collaboration distance to the nearest acclaimed artist."""
    return compute_hops_to_acclaimed(
        entities.read_snapshot(spark, data_dir, entities.ARTIST_JOIN_FIELDS)
    )


def artist_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of artists who mostly collaborate with each other."""
    return detect_artist_communities(
        entities.read_snapshot(spark, data_dir, ["by_artist"])
    )
