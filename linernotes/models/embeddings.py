"""Graph embeddings for artists, albums, labels and authors. Related entities get similar vectors.

Each album has an edge to its artists, its labels and the authors who reviewed it (the `partner`
nodes). Partners are initialized with random sign vectors. Albums and partners are then alternately
updated to the normalized weighted sum of their neighbours. This truncated power iteration retains
only the components shared across a neighbourhood. It uses only joins and sums, so no vocabulary has
to fit on one machine.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    log,
    sequence,
    signum,
    size,
    sqrt,
    substring_index,
    transform,
    try_divide,
    xxhash64,
    zeroifnull,
    zip_with,
)

from linernotes.functions import rdf
from linernotes.operators import triples as graph
from linernotes.operators.joins import skew_join
from linernotes.sources.scratch import stage
from linernotes.sources.tables import read_table

# Entity kinds to embed. A node that matches several is assigned the first in this order.
_KINDS = ("MusicAlbum", "MusicGroup", "Organization", "Person")


def build_album_edges(triples: DataFrame) -> DataFrame:
    """Return distinct `(album, partner, kind)` edges from albums to artists, labels and authors."""
    albums = graph.match_links(triples, "release", "schema:releaseOf", "album")
    releases = graph.match_links(triples, "review", "schema:itemReviewed", "release")
    labels = graph.match_links(triples, "release", "schema:recordLabel", "partner")
    authors = graph.match_links(triples, "review", "schema:author", "partner")

    def to_edges(pairs: DataFrame, kind: str) -> DataFrame:
        return pairs.select("album", "partner", lit(kind).alias("kind"))

    return (
        to_edges(
            graph.match_links(triples, "album", "schema:byArtist", "partner"),
            "MusicGroup",
        )
        .union(to_edges(skew_join(labels, albums, "release"), "Organization"))
        .union(
            to_edges(
                skew_join(skew_join(authors, releases, "review"), albums, "release"),
                "Person",
            )
        )
        .distinct()
    )


def _l2_normalize(vector_col: str) -> Column:
    norm = sqrt(aggregate(vector_col, lit(0.0), lambda acc, x: acc + x * x))
    norms = array_repeat(norm, size(vector_col))
    return zip_with(
        vector_col, norms, lambda x, divisor: zeroifnull(try_divide(x, divisor))
    )


def _random_signs(uri_col: str, dimensions: int) -> Column:
    indices = sequence(lit(1), lit(dimensions))
    return transform(indices, lambda i: signum(xxhash64(uri_col, i)))


def _propagate_embeddings(
    edges: DataFrame, dimensions: int, n_iter: int
) -> tuple[DataFrame, DataFrame]:
    """Propagate vectors along the edges and return `(album, vector)` and `(partner, vector)`."""
    # Downweight partners that say little about album similarity: to almost zero if they have only
    # one album, and to a small weight if they have very many, as the placeholder artist does.
    n_albums = count("*")
    weight = (1.001 - 1 / n_albums) / log(2 + n_albums)
    weights = edges.groupBy("partner").agg(weight.alias("weight"))
    weighted_edges = stage(
        skew_join(edges.select("album", "partner"), weights, "partner")
    )
    sums_sql = ", ".join(f"sum(weight * vector[{i}])" for i in range(dimensions))
    vector_sum = expr(f"array({sums_sql}) AS total")
    unit_vector = _l2_normalize("total").cast("array<float>")

    def aggregate_neighbours(
        vectors: DataFrame, source_col: str, target_col: str
    ) -> DataFrame:
        totals = (
            skew_join(weighted_edges, vectors, source_col)
            .groupBy(target_col)
            .agg(vector_sum)
        )
        return stage(totals.select(target_col, unit_vector.alias("vector")))

    partners = weights.select(
        "partner", _random_signs("partner", dimensions).alias("vector")
    )
    albums = aggregate_neighbours(partners, "partner", "album")
    for _ in range(n_iter - 1):
        albums = aggregate_neighbours(
            aggregate_neighbours(albums, "album", "partner"), "partner", "album"
        )
    return albums, aggregate_neighbours(albums, "album", "partner")


def embed_entities(
    triples: DataFrame, dimensions: int = 64, n_iter: int = 4
) -> DataFrame:
    """Return `(uri, kind, embedding)` for each artist, album, label and author in the graph.

    Embeddings are L2-normalized. An entity with no edges gets a random one, unrelated to the rest.
    """
    has_kind = rdf.is_type_triple() & col("o").isin(
        [f"schema:{kind}" for kind in _KINDS]
    )
    subgraph = graph.stage_subgraph(triples, has_kind | rdf.is_link())
    edges = stage(build_album_edges(subgraph))
    albums, partners = _propagate_embeddings(edges, dimensions, n_iter)
    fallback_vector = _random_signs("uri", dimensions)
    return (
        graph.match_types(subgraph, "uri", "class")
        .select("uri", substring_index("class", ":", -1).alias("kind"))
        .union(edges.select("album", lit("MusicAlbum")))
        .union(edges.select("partner", "kind"))
        .groupBy("uri")
        .agg(F.min("kind").alias("kind"))
        .join(albums.toDF("uri", "as_album"), "uri", "left")
        .join(partners.toDF("uri", "as_partner"), "uri", "left")
        .withColumn("vector", coalesce("as_album", "as_partner", fallback_vector))
        .select(
            "uri",
            "kind",
            _l2_normalize("vector").cast("array<float>").alias("embedding"),
        )
    )


def find_similar_entities(
    embeddings: DataFrame, uri: str, kind: str, limit: int = 20
) -> DataFrame:
    """Return the nearest neighbours of `uri` of the given kind, ranked by cosine `similarity`."""
    query_vector = embeddings.filter(col("uri") == uri).select("embedding").scalar()
    products = zip_with("embedding", "anchor", lambda x, y: x * y)
    similarity = aggregate(products, lit(0.0), lambda acc, x: acc + x)
    return (
        embeddings.filter((col("kind") == kind) & (col("uri") != uri))
        .withColumn("anchor", query_vector)
        .select("uri", similarity.alias("similarity"))
        .dropna()
        .orderBy(desc("similarity"), "uri")
        .limit(limit)
    )


def entity_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an embedding for every artist, album, label and author from the review graph."""
    return embed_entities(read_table(spark, data_dir, "graph_triples"))
