"""Build snapshots of the entity store and query the reviews in them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, inline, lit, struct

from linernotes.functions.lists import distinct_members
from linernotes.functions.records import kind_of, values_of
from linernotes.functions.times import four_digit_year, leading_day
from linernotes.model import FIELD_NAMES, LINK_FIELDS, RECORD_ORDER
from linernotes.operators.joins import skew_join
from linernotes.operators.ordering import get_latest_rows
from linernotes.sources.scratch import stage
from linernotes.sources.tables import read_table

# Fields needed to join a review to its rating, and then to its labels, album or artists. The
# functions below add only the columns whose source fields are included in the snapshot.
RATING_JOIN_FIELDS = ("date_published", "review_rating", "rating_value")
LABEL_JOIN_FIELDS = (*RATING_JOIN_FIELDS, "item_reviewed", "record_label")
ALBUM_JOIN_FIELDS = (*RATING_JOIN_FIELDS, "item_reviewed", "release_of")
ARTIST_JOIN_FIELDS = (*ALBUM_JOIN_FIELDS, "by_artist")
REVIEW_FIELDS = (*ARTIST_JOIN_FIELDS, "name", "author", "record_label")


def current_records(
    records: DataFrame, columns: Sequence[str] = FIELD_NAMES
) -> DataFrame:
    """Return the latest record per URI, with its `kind`, export time and the given columns.

    Nulls in the latest record are not filled from older versions. Catalyst cannot prune columns
    through this deduplication, so request only those that are needed.
    """
    versions = records.select("uri", kind_of().alias("kind"), *RECORD_ORDER, *columns)
    return get_latest_rows(versions, ["uri"], RECORD_ORDER)


def build_snapshot(
    records: DataFrame, columns: Sequence[str] = REVIEW_FIELDS
) -> DataFrame:
    """Stage the current records for a job that reads them multiple times."""
    return stage(current_records(records, columns).drop(*RECORD_ORDER))


def read_snapshot(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = REVIEW_FIELDS
) -> DataFrame:
    """Read the entity records in `data_dir` and build a snapshot from them."""
    return build_snapshot(read_table(spark, data_dir, "entity_records"), columns)


def join_linked_records(
    df: DataFrame, join_key: str, snapshot: DataFrame, how: str = "left", **columns: str
) -> DataFrame:
    """Join the record that `join_key` references, adding columns given as `alias="source"`."""
    aliased_columns = (col(source).alias(alias) for alias, source in columns.items())
    return skew_join(
        df, snapshot.select(col("uri").alias(join_key), *aliased_columns), join_key, how
    )


def explode_links(records: DataFrame, *columns: str) -> DataFrame:
    """Return one `(uri, field, target_uri)` row per link in each record, with the given columns."""
    link_structs = (
        struct(lit(field.name).alias("field"), values_of(field).alias("targets"))
        for field in LINK_FIELDS
    )
    return (
        records.select("uri", *columns, inline(array(*link_structs)))
        .select("uri", *columns, "field", explode("targets").alias("target_uri"))
        .filter(col("target_uri").isNotNull())
    )


def select_reviews(snapshot: DataFrame, *columns: str) -> DataFrame:
    """Select `review_uri` and the given columns from the reviews in the snapshot."""
    reviews = snapshot.filter(col("kind") == "Review")
    return reviews.select(col("uri").alias("review_uri"), *columns)


def _get_available_columns(snapshot: DataFrame, **columns: str) -> dict[str, str]:
    return {
        alias: source for alias, source in columns.items() if source in snapshot.columns
    }


def _deduplicate_links(df: DataFrame, links_col: str) -> DataFrame:
    return (
        df.withColumn(links_col, distinct_members(links_col))
        if links_col in df.columns
        else df
    )


def rated_reviews(snapshot: DataFrame) -> DataFrame:
    """Return `review_uri`, `rating`, `day` and `authors` for current reviews that have a rating."""
    link_columns = _get_available_columns(
        snapshot, authors="author", item_reviewed="item_reviewed"
    )
    reviews = select_reviews(
        snapshot, "date_published", "review_rating", *link_columns.values()
    )
    ratings = snapshot.filter(col("rating_value").isNotNull())
    joined = join_linked_records(
        reviews, "review_rating", ratings, "inner", rating="rating_value"
    ).select(
        "review_uri",
        "rating",
        leading_day(col("date_published")).alias("day"),
        *(col(source).alias(alias) for alias, source in link_columns.items()),
    )
    return _deduplicate_links(joined, "authors")


def with_release(reviews: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Add each review's `release_uri`, `release_date`, `year` and `labels`, where available."""
    link_columns = _get_available_columns(
        snapshot, labels="record_label", release_of="release_of"
    )
    joined = join_linked_records(
        reviews,
        "item_reviewed",
        snapshot,
        release_uri="uri",
        release_date="date_published",
        **link_columns,
    )
    with_year = joined.withColumn("year", four_digit_year(col("release_date")))
    return _deduplicate_links(with_year, "labels")


def with_album(reviews: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Add the columns of `with_release`, and the release's `album_uri`, `album_name`, `artists`."""
    columns = _get_available_columns(
        snapshot, album_uri="uri", album_name="name", artists="by_artist"
    )
    joined = join_linked_records(
        with_release(reviews, snapshot), "release_of", snapshot, **columns
    )
    return _deduplicate_links(joined, "artists")


def get_rated_album_reviews(snapshot: DataFrame) -> DataFrame:
    """Return the rated reviews, enriched with the available release and album columns."""
    return with_album(rated_reviews(snapshot), snapshot)


def get_all_reviews(snapshot: DataFrame) -> DataFrame:
    """Return every current review, rated or not, with `authors` and the `with_album` columns."""
    reviews = select_reviews(snapshot, "author", "item_reviewed")
    return with_album(
        reviews.withColumn("authors", distinct_members("author")), snapshot
    )


def artist_reviews(snapshot: DataFrame) -> DataFrame:
    """Explode `get_rated_album_reviews` to one row per review and `artist_uri`."""
    return get_rated_album_reviews(snapshot).withColumn(
        "artist_uri", explode("artists")
    )
