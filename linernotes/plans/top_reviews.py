"""Top reviews of recent releases: the main export job, its backfill and a funnel report."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, explode, lit, transform, when
from pyspark.sql.types import DateType, StructField, StructType

from linernotes.functions.display import SEARCH_PREFIX, register_display_functions
from linernotes.functions.records import content, to_link
from linernotes.functions.times import year_at_least
from linernotes.operators import entities
from linernotes.operators.joins import skew_join
from linernotes.operators.top_reviews import (
    ALL_TIME,
    CURRENT_SEASON,
    ROLE_FIELDS,
    Criteria,
    find_top_reviews,
)
from linernotes.schemas import TOP_REVIEW_DOCUMENT
from linernotes.sources import jsonld
from linernotes.sources.filesystem import FileSystem, publish_atomically, require_absent
from linernotes.sources.scratch import scratch_path, stage
from linernotes.sources.tables import read_table, table_path

HALF_YEARS = (date(2016, 1, 1), date(2016, 7, 1), date(2017, 1, 1), date(2017, 7, 1))

# Adding the hash to the join key lets Spark split the skewed placeholder artist; see `skew_join`.
SEARCH_LINKS_QUERY = """
WITH albums AS (
    SELECT uri, name, credit['@id'] AS artist_uri
    FROM (SELECT DISTINCT uri, name, byArtist FROM objects)
        LATERAL VIEW explode(array_distinct(byArtist)) AS credit
),
artists AS (
    SELECT DISTINCT uri, name FROM objects
),
credits AS (
    SELECT DISTINCT
        albums.uri AS album_uri,
        artist_uri,
        fullReleaseName(artists.name, albums.name) AS full_album_name
    FROM albums JOIN artists
        ON xxhash64(artist_uri) = xxhash64(artists.uri) AND artist_uri = artists.uri
)
SELECT
    *,
    searchURL(full_album_name) AS search_url,
    link(searchURL(full_album_name), full_album_name) AS link_tag
FROM credits
"""


def date_partition_path(output_dir: str, start_date: date) -> str:
    """Return the output path for a start date. Spark reads `minDate` as a partition column."""
    return f"{output_dir.rstrip('/')}/minDate={start_date.isoformat()}"


def write_top_reviews(reviews: DataFrame, folder: str) -> None:
    """Write reviews as JSON lines with authors as links. The output is also a valid album list."""
    reviews.withColumn("author", transform("author", to_link)).write.json(folder)


def read_top_reviews(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read all partitions under `output_dir`, with each partition's start date in `minDate`."""
    schema = StructType([*TOP_REVIEW_DOCUMENT, StructField("minDate", DateType())])
    documents = spark.read.json(output_dir, schema, mode="FAILFAST")
    return documents.withColumn("author", col("author")["@id"])


def export_top_reviews(
    spark: SparkSession,
    source: str,
    output_dir: str,
    criteria: Criteria = ALL_TIME,
    pattern: str = jsonld.EXPORT_FILES,
    search_prefix: str = SEARCH_PREFIX,
) -> None:
    """Write the top reviews from the export files at `source` to `<output_dir>/minDate=<date>`.

    Raises `FileExistsError` instead of overwriting an existing partition.
    """
    partition_path = date_partition_path(output_dir, criteria.start_date)
    require_absent(spark, partition_path)
    records = jsonld.load_records(spark, source, output_dir, pattern, ROLE_FIELDS)
    reviews = find_top_reviews(records, criteria, search_prefix)
    publish_atomically(spark, partition_path, partial(write_top_reviews, reviews))


def backfill_top_reviews(
    records: DataFrame,
    output_dir: str,
    start_dates: Sequence[date],
    criteria: Criteria = ALL_TIME,
) -> None:
    """Write top reviews for each start date that has no partition under `output_dir` yet.

    Later partitions are subsets of earlier ones, so the join runs only once.
    """
    spark = records.sparkSession
    filesystem = FileSystem(spark, output_dir)
    pending_criteria = [
        replace(criteria, start_date=start_date)
        for start_date in sorted(start_dates)
        if not filesystem.exists(date_partition_path(output_dir, start_date))
    ]
    if not pending_criteria:
        return
    all_top_reviews = stage(find_top_reviews(records, pending_criteria[0]))
    for date_criteria in pending_criteria:
        reviews = all_top_reviews.filter(
            date_criteria.published_in_time(col("datePublished"))
        )
        publish_atomically(
            spark,
            date_partition_path(output_dir, date_criteria.start_date),
            partial(write_top_reviews, reviews),
        )


def register_sql(records: DataFrame) -> None:
    """Register the deduplicated records as the temp view `objects`, plus the display functions.

    The view matches the export file schema: JSON field names, and links as `@id` structs.
    """
    deduplicated = records.select(content()).distinct()
    deduplicated.select(jsonld.document_columns()).createOrReplaceTempView("objects")
    register_display_functions(records.sparkSession)


def explain_outcomes(records: DataFrame, criteria: Criteria) -> DataFrame:
    """Label each current review with its first exclusion reason, or `listed` if it qualifies."""
    snapshot = entities.build_snapshot(records, entities.ARTIST_JOIN_FIELDS)
    reviews = entities.select_reviews(
        snapshot, "date_published", "item_reviewed", "review_rating"
    )
    rated = entities.join_linked_records(
        reviews, "review_rating", snapshot, rating_value="rating_value"
    )
    credits = snapshot.select(
        col("uri").alias("album_uri"), explode("by_artist").alias("uri")
    )
    with_artist = (
        skew_join(credits, snapshot.select("uri"), "uri", "left_semi")
        .select("album_uri", lit(True).alias("has_artist"))
        .distinct()
    )
    in_date_range = coalesce(
        criteria.published_in_time(col("date_published")), lit(False)
    )
    is_recent = year_at_least(col("release_date"), criteria.min_year)
    outcome = (
        when(col("release_uri").isNull(), "no_release")
        .when(col("album_uri").isNull(), "no_album")
        .when(col("has_artist").isNull(), "no_artist")
        .when(col("rating_value").isNull(), "no_rating")
        .when(~in_date_range, "too_early")
        .when(col("rating_value") < criteria.min_rating, "low_rating")
        .when(is_recent.isNull(), "bad_year")
        .when(~is_recent, "old_release")
        .otherwise("listed")
    )
    return skew_join(
        entities.with_album(rated, snapshot), with_artist, "album_uri", "left"
    ).select("review_uri", outcome.alias("outcome"), "rating_value")


def top_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the highly rated recent releases in the typed entity store, with display links."""
    return find_top_reviews(read_table(spark, data_dir, "entity_records"), ALL_TIME)


def top_reviews_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job: read export files and write highly rated recent releases as JSON."""
    output_dir = scratch_path(spark, "top-reviews")
    export_top_reviews(spark, table_path(data_dir, "entity_lines"), output_dir)
    return read_top_reviews(spark, output_dir).drop("minDate")


def top_reviews_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a top reviews partition per half-year start date and read them as one table."""
    output_dir = scratch_path(spark, "top-reviews")
    backfill_top_reviews(
        read_table(spark, data_dir, "entity_records"), output_dir, HALF_YEARS
    )
    reviews = read_top_reviews(spark, output_dir).select(
        col("minDate").alias("min_date"),
        "review_uri",
        col("datePublished").alias("date_published"),
        col("ratingValue").alias("rating_value"),
        col("fullAlbumName").alias("full_album_name"),
    )
    return reviews.distinct()


def album_search_links_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a search link for every album credit using Spark SQL on the `objects` view."""
    register_sql(read_table(spark, data_dir, "entity_records"))
    return spark.sql(SEARCH_LINKS_QUERY)


def top_review_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why each review is included in or excluded from the current season's top reviews."""
    return explain_outcomes(
        read_table(spark, data_dir, "entity_records"), CURRENT_SEASON
    )
