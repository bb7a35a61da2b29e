"""Streaming jobs that process incoming feed data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    count_if,
    explode,
    max_by,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from linernotes.functions.times import millis_to_timestamp, utc_day
from linernotes.model import DEFAULT_SITE, TOP_RATING, Site
from linernotes.operators import feed
from linernotes.operators.joins import skew_join
from linernotes.plans.crawl import archive_results, count_exported
from linernotes.sources.crawl_archive import BAD_RESPONSES, CrawlArchive
from linernotes.sources.feed import get_bad_responses, get_valid_pages, parse_responses
from linernotes.sources.scratch import scratch_path
from linernotes.sources.store import Table
from linernotes.sources.tables import read_table_stream
from linernotes.streaming.runner import start_foreach_batch


def start_crawl_export(
    responses: DataFrame,
    output: str,
    interval: str | None = None,
    site: Site = DEFAULT_SITE,
) -> StreamingQuery:
    """Append records from incoming feed responses to the crawl archive at `output`."""
    archive = CrawlArchive(responses.sparkSession, output)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        results = feed.explode_results(get_valid_pages(batch_df))
        archive_results(
            archive,
            results,
            site,
            {BAD_RESPONSES: get_bad_responses(batch_df)},
            batch_id,
        )

    return start_foreach_batch(
        parse_responses(responses), output, write_batch, interval
    )


def start_daily_review_stats(
    pages: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain one row of statistics per day at `output`, using each review's latest valid version.

    A correction can lower a day's maximum or move a review to another day, so every day that a
    changed review has ever been assigned to is recomputed from the stored reviews.
    """
    stats_table = Table(pages.sparkSession, output)
    reviews_table = stats_table.beside("reviews", bucket_by="review_day")
    day = utc_day(millis_to_timestamp(col("result.timestamp")))
    latest_version = max_by(
        struct(day.alias("review_day"), "score"), struct(*feed.DEDUP_ORDER)
    )
    latest_reviews = (
        feed.get_valid_entries(feed.explode_results(pages))
        .groupBy("review_uri")
        .agg(latest_version.alias("last"), collect_set(day).alias("all_days"))
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        review_days = batch_df.select(
            "review_uri", explode("all_days").alias("review_day")
        )
        reviews_table.upsert(
            batch_df.select("review_uri", "last.*"),
            ["review_uri"],
            batch_id,
            review_days,
        )
        affected_days = review_days.select("review_day").distinct()
        daily_stats = (
            skew_join(
                reviews_table.read(near=affected_days),
                affected_days,
                "review_day",
                "left_semi",
            )
            .groupBy("review_day")
            .agg(
                count("*").alias("n_reviews"),
                count_if(col("score") >= TOP_RATING).alias("n_top"),
                avg("score").alias("mean_rating"),
                F.max("score").alias("max_rating"),
            )
        )
        stats_table.upsert(
            daily_stats, ["review_day"], batch_id, replaced=affected_days
        )

    return start_foreach_batch(latest_reviews, output, write_batch, interval)


def stream_crawl_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert incoming feed responses to JSON-LD lines, and count the lines per entity."""
    output = scratch_path(spark, "crawls")
    responses = read_table_stream(spark, data_dir, "feed_responses")
    start_crawl_export(responses, output).awaitTermination()
    return count_exported(CrawlArchive(spark, output))


def stream_daily_review_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily review counts and ratings, handling duplicates, late data and corrections."""
    output = scratch_path(spark, "days")
    pages = read_table_stream(spark, data_dir, "feed_pages")
    start_daily_review_stats(pages, output).awaitTermination()
    return Table(spark, output).read()
