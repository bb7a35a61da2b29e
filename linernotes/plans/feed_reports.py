"""Content and data quality reports for the landed feed."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_size,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from linernotes.functions.feed import (
    absolute_url,
    album_uri,
    artist_mentions,
    label_mentions,
    next_page_url,
    resolve_link,
)
from linernotes.functions.lists import or_empty
from linernotes.functions.times import millis_to_iso, millis_to_timestamp
from linernotes.model import DEFAULT_SITE, Site
from linernotes.operators import entities, feed
from linernotes.operators.joins import skew_join
from linernotes.operators.ordering import get_latest_rows
from linernotes.operators.top_reviews import CURRENT_SEASON
from linernotes.sources.feed import GOOD, parse_responses
from linernotes.sources.scratch import scratch_path
from linernotes.sources.store import quarantine_table
from linernotes.sources.tables import read_table


def audit_responses(responses: DataFrame) -> DataFrame:
    """Return each response's `verdict` and, if valid, its result and entry counts and next URL."""
    entry_counts = transform(
        "results.tombstone.albums", lambda albums: size(or_empty(albums))
    )
    return parse_responses(responses).select(
        "response_id",
        "verdict",
        array_size(array_compact("results")).alias("n_results"),
        aggregate(entry_counts, lit(0), lambda total, n: total + n).alias("n_entries"),
        "next_url",
    )


def find_pages_to_fetch(responses: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Return the requested or linked pages of each crawl that have no valid response.

    `last_verdict` is the status of the latest attempt, or null if the page was never requested.
    """
    attempt = struct("fetched_at", "response_id", "verdict")
    next_url = resolve_link(site, col("page_url"), col("next_url"))
    urls = posexplode(array("page_url", next_url)).alias("step", "url")
    return (
        parse_responses(responses)
        .select("crawl_id", attempt.alias("attempt"), urls)
        .filter(col("url").isNotNull())
        .withColumn("attempt", when(col("step") == 0, col("attempt")))
        .groupBy("crawl_id", col("url").alias("page_url"))
        .agg(
            count("attempt").alias("n_attempts"),
            F.max("attempt")["verdict"].alias("last_verdict"),
            count_if(col("attempt.verdict") == GOOD).alias("n_good"),
        )
        .filter(col("n_good") == 0)
        .drop("n_good")
    )


def flatten_reviews(pages: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Return one typed row per album review, using its latest valid feed entry."""

    def count_distinct_uris(mentions: Column) -> Column:
        return size(array_distinct(mentions["uri"]))

    entries = feed.get_valid_entries(feed.explode_results(pages), site).select(
        "review_uri",
        absolute_url(site, col("result.url")).alias("url"),
        millis_to_timestamp(col("result.timestamp")).alias("published_at"),
        album_uri(site, col("album_id")).alias("album_uri"),
        col("entry.album.display_name").alias("album_name"),
        col("score").alias("rating_value"),
        "release_year",
        count_distinct_uris(artist_mentions(site, col("entry"))).alias("n_artists"),
        count_distinct_uris(label_mentions(site, col("entry"))).alias("n_labels"),
        *feed.DEDUP_ORDER,
    )
    return get_latest_rows(entries, ["review_uri"], feed.DEDUP_ORDER).drop(
        *feed.DEDUP_ORDER
    )


def list_credits(pages: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Return the latest name and mention counts for each author, artist and label."""
    timestamped_name = when(col("name").isNotNull(), struct("fetched_at", "name"))
    mentions = feed.extract_credit_mentions(feed.explode_results(pages), site)
    return mentions.groupBy("kind", "uri").agg(
        F.max(timestamped_name)["name"].alias("name"),
        count_distinct("name").alias("n_names"),
        count("*").alias("n_mentions"),
        count_distinct("result.id").alias("n_articles"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
    )


def get_results_since(pages: DataFrame, cutoff: date) -> DataFrame:
    """Return the results published on or after `cutoff`.

    `after_stop` flags those that follow a pre-cutoff result in the same crawl.
    """
    results = feed.with_stop_flag(
        feed.explode_results(pages).withColumn("cutoff", lit(cutoff))
    )
    return results.filter(~feed.is_before_cutoff()).select(
        "page_id",
        "result_pos",
        "crawl_id",
        col("result.id").alias("result_id"),
        millis_to_iso(col("result.timestamp")).alias("date_published"),
        col("stopped").alias("after_stop"),
    )


def audit_crawls(pages: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Summarize each crawl's refetches, missing pages and unfollowed `next` links."""
    page_no = col("page_no")
    next_url = next_page_url(site, "next_url")
    expected_pages = greatest(F.max(page_no).cast("bigint") + 1, lit(0))
    fetch_stats = (
        pages.groupBy("crawl_id", "page_no")
        .agg(count("*").alias("n_fetches"), bool_or(next_url.isNull()).alias("is_last"))
        .groupBy("crawl_id")
        .agg(
            F.sum("n_fetches").alias("n_fetches"),
            count("*").alias("n_pages"),
            (expected_pages - count_if(page_no >= 0)).alias("n_missing"),
            bool_or("is_last").alias("reached_end"),
        )
    )
    links = pages.filter(next_url.isNotNull()).select(
        "crawl_id", next_url.alias("page_url")
    )
    fetched_urls = pages.select("crawl_id", "page_url").distinct()
    unfollowed_link_counts = (
        skew_join(links.distinct(), fetched_urls, ["crawl_id", "page_url"], "left_anti")
        .groupBy("crawl_id")
        .agg(count("*").alias("n_open_links"))
    )
    result_counts = (
        feed.explode_results(pages)
        .groupBy("crawl_id")
        .agg(
            count("*").alias("n_results"),
            count_distinct("result.id").alias("n_articles"),
        )
    )
    return (
        fetch_stats.join(unfollowed_link_counts, "crawl_id", "left")
        .join(result_counts, "crawl_id", "left")
        .fillna(0)
        .select(
            "crawl_id",
            "n_fetches",
            "n_pages",
            "n_missing",
            "n_open_links",
            "reached_end",
            "n_results",
            "n_articles",
        )
    )


def reconcile_reviews(
    pages: DataFrame, records: DataFrame, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Check whether each feed review exists in the entity store with the same rating."""
    entries = feed.get_valid_entries(feed.explode_results(pages), site)
    feed_ratings = entries.select(
        "review_uri", col("score").alias("feed_rating"), *feed.DEDUP_ORDER
    )
    snapshot = entities.build_snapshot(records, ["review_rating", "rating_value"])
    reviews = entities.join_linked_records(
        get_latest_rows(feed_ratings, ["review_uri"], feed.DEDUP_ORDER),
        "review_uri",
        snapshot,
        kind="kind",
        review_rating="review_rating",
    )
    rated = entities.join_linked_records(
        reviews, "review_rating", snapshot, rating="rating_value"
    )
    stored_rating = when(col("kind") == "Review", col("rating"))
    status = (
        when(col("kind").isNull(), "missing")
        .when(stored_rating.isNull(), "unrated")
        .when(stored_rating != col("feed_rating"), "differs")
        .otherwise("same")
    )
    return rated.select(
        "review_uri",
        "feed_rating",
        stored_rating.alias("stored_rating"),
        status.alias("verdict"),
    )


def feed_response_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every fetched response against the feed schema and report failure reasons."""
    return audit_responses(read_table(spark, data_dir, "feed_responses"))


def crawl_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pages that the crawler must still fetch or retry to complete each crawl."""
    return find_pages_to_fetch(read_table(spark, data_dir, "feed_responses"))


def feed_entry_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid album entries and list them with all their rejection reasons."""
    results = feed.explode_results(read_table(spark, data_dir, "feed_pages"))
    quarantine = quarantine_table(spark, scratch_path(spark, "feed"), "entries")
    quarantine.replace(feed.get_rejected_entries(results))
    return quarantine.read().select(
        "page_id", "result_pos", "entry_pos", "result_id", "reasons"
    )


def feed_review_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the nested feed into one current row per album review."""
    return flatten_reviews(read_table(spark, data_dir, "feed_pages"))


def feed_credit_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all authors, artists and labels mentioned in the feed."""
    return list_credits(read_table(spark, data_dir, "feed_pages"))


def feed_cutoff_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """List this season's results, flagging those missed by stopping at the first older result."""
    return get_results_since(
        read_table(spark, data_dir, "feed_pages"), CURRENT_SEASON.start_date
    )


def crawl_page_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report page completeness for each crawl."""
    return audit_crawls(read_table(spark, data_dir, "feed_pages"))


def feed_store_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the feed with the entity store to find missing reviews and rating mismatches."""
    pages = read_table(spark, data_dir, "feed_pages")
    return reconcile_reviews(pages, read_table(spark, data_dir, "entity_records"))
