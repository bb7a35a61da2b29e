"""Export crawls of the review feed as linked entity records."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from linernotes.functions.records import kind_of
from linernotes.model import DEFAULT_SITE, RECORD_COLUMNS, Site
from linernotes.operators import feed
from linernotes.operators.joins import skew_join
from linernotes.session import shuffle_partitions
from linernotes.sources import jsonld
from linernotes.sources.crawl_archive import (
    BAD_RESPONSES,
    CRAWLS,
    INVALID_ENTRIES,
    RESPONSES,
    CrawlArchive,
)
from linernotes.sources.feed import (
    get_bad_responses,
    get_valid_pages,
    parse_responses,
    read_responses,
)
from linernotes.sources.scratch import scratch_path, stage
from linernotes.sources.tables import is_table, read_table, scan_table, table_path


def archive_results(
    archive: CrawlArchive,
    results: DataFrame,
    site: Site,
    tables: Mapping[str, DataFrame],
    run: int | None = None,
) -> None:
    """Archive the entity records from feed results as one run, and quarantine invalid entries."""
    # Range partitioning keeps a small crawl in one file while spreading a large one across tasks.
    num_partitions = shuffle_partitions(results.sparkSession)
    partitioned = results.repartitionByRange(num_partitions, "crawl_id", "page_id")
    lines = feed.entity_records(partitioned, site).select(
        col("crawl_id").cast("string").alias("export_name"), jsonld.to_jsonld_line()
    )
    archive.add(
        lines, {**tables, INVALID_ENTRIES: feed.get_rejected_entries(results)}, run
    )


def export_crawls(
    spark: SparkSession, source: str, output: str, site: Site = DEFAULT_SITE
) -> CrawlArchive:
    """Export the responses at `source` that are not yet in the archive at `output`.

    Idempotent: the next run adds late-arriving pages and retries to their crawl without duplicates.
    """
    archive = CrawlArchive(spark, output)
    new_responses = archive.unlisted(
        read_responses(spark, source), RESPONSES, "response_id"
    )
    responses = stage(parse_responses(new_responses))
    tables = {
        RESPONSES: responses.select("response_id"),
        BAD_RESPONSES: get_bad_responses(responses),
    }
    archive_results(
        archive, feed.explode_results(get_valid_pages(responses)), site, tables
    )
    return archive


def export_recent_reviews(
    spark: SparkSession,
    source: str,
    output: str,
    cutoff: date | None = None,
    site: Site = DEFAULT_SITE,
) -> CrawlArchive:
    """Export each crawl in a `feed_pages` table, or in fetched files, up to the cutoff.

    The feed is sorted newest first, so a crawl stops at its first result older than `cutoff`, which
    defaults to two days before the crawl started. Crawls that are already archived are skipped.
    """
    archive = CrawlArchive(spark, output)
    tables = {}
    if is_table(source):
        pages = archive.unlisted(
            scan_table(spark, source, "feed_pages"), CRAWLS, "crawl_id"
        )
    else:
        new_responses = archive.unlisted(
            read_responses(spark, source), CRAWLS, "crawl_id"
        )
        responses = stage(
            parse_responses(
                archive.unlisted(new_responses, BAD_RESPONSES, "response_id")
            )
        )
        pages, tables[BAD_RESPONSES] = get_valid_pages(responses), get_bad_responses(
            responses
        )
    crawls = feed.compute_lookback_cutoffs(pages)
    tables[CRAWLS] = stage(
        crawls if cutoff is None else crawls.withColumn("cutoff", lit(cutoff))
    )
    results = feed.with_stop_flag(
        feed.explode_results(skew_join(pages, tables[CRAWLS], "crawl_id"))
    )
    recent = results.filter(~col("stopped")).select(
        "crawl_id", "page_id", "result_pos", "result"
    )
    archive_results(archive, stage(recent), site, tables)
    return archive


def count_exported(archive: CrawlArchive) -> DataFrame:
    """Count the archived records per crawl and entity."""
    by_entity = archive.read_records().groupBy(
        "crawl_id", kind_of().alias("kind"), "uri"
    )
    return by_entity.agg(count("*").alias("n_records"))


def crawl_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the fetched feed responses as JSON-LD lines and read all records back."""
    source = table_path(data_dir, "feed_responses")
    return export_crawls(spark, source, scratch_path(spark, "crawls")).read_records()


def incremental_crawl_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each crawl with a two-day lookback window and count the records per entity."""
    source = table_path(data_dir, "feed_pages")
    archive = export_recent_reviews(spark, source, scratch_path(spark, "crawls"))
    counts = skew_join(count_exported(archive), archive.read_table(CRAWLS), "crawl_id")
    return counts.select("crawl_id", "kind", "uri", "cutoff", "n_records")


def feed_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract entity records from all landed feed pages without an intermediate export."""
    results = feed.explode_results(read_table(spark, data_dir, "feed_pages"))
    return feed.entity_records(results).select("crawl_id", "page_id", *RECORD_COLUMNS)
