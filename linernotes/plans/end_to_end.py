"""Restartable end-to-end pipeline: feed pages -> entity records -> top reviews -> playlist."""

from pyspark.sql import DataFrame, SparkSession

from linernotes.functions.text import search_form
from linernotes.model import DEFAULT_SITE, Site
from linernotes.operators import feed
from linernotes.operators.playlists import Catalog, build_playlists, to_batches
from linernotes.operators.top_reviews import (
    CURRENT_SEASON,
    ROLE_FIELDS,
    Criteria,
    find_top_reviews,
)
from linernotes.plans.top_reviews import (
    date_partition_path,
    read_top_reviews,
    write_top_reviews,
)
from linernotes.session import run_concurrently
from linernotes.sources import jsonld
from linernotes.sources.filesystem import publish_atomically
from linernotes.sources.scratch import scratch_path, stage
from linernotes.sources.store import Table, quarantine_table
from linernotes.sources.tables import read_table


def run_pipeline(
    pages: DataFrame,
    catalog: Catalog,
    output: str,
    criteria: Criteria = CURRENT_SEASON,
    site: Site = DEFAULT_SITE,
) -> Table:
    """Overwrite the batches in `<output>/playlist` with the tracks of the feed's top reviews.

    Each stage publishes its output under `<output>/runs/<n>` for the next stage to read. Run `n`
    completes with playlist commit `n`, so an interrupted run resumes after its last completed
    stage. Once a run has completed, the next call starts a new one.
    """
    spark, output = pages.sparkSession, output.rstrip("/")
    playlist = Table(spark, f"{output}/playlist")
    run_id = playlist.next_commit()
    entities_dir, top_reviews_dir = (
        f"{output}/runs/{run_id}/{name}" for name in ("entities", "top")
    )

    def run_entities_stage(path: str) -> None:
        results = feed.explode_results(pages)
        quarantine = quarantine_table(spark, output, "entries")
        run_concurrently(
            spark,
            lambda: quarantine.append_missing(feed.get_rejected_entries(results)),
            lambda: jsonld.write_records(feed.entity_records(results, site), path),
        )

    def run_top_reviews_stage(path: str) -> None:
        records = stage(
            jsonld.read_written_records(spark, entities_dir).select(*ROLE_FIELDS)
        )
        write_top_reviews(find_top_reviews(records, criteria), path)

    publish_atomically(spark, entities_dir, run_entities_stage)
    partition_dir = date_partition_path(top_reviews_dir, criteria.start_date)
    publish_atomically(spark, partition_dir, run_top_reviews_stage)

    order_cols = ["review_uri", "fullAlbumName"]
    top_reviews = read_top_reviews(spark, partition_dir).select(order_cols).distinct()
    album_names = top_reviews.withColumn("form", search_form("fullAlbumName"))
    playlist.replace(
        to_batches(build_playlists(album_names, catalog, [], order_cols), []),
        commit=run_id,
    )
    return playlist


def feed_to_playlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one batched playlist of the current season's top reviews from the landed feed."""
    pages = read_table(spark, data_dir, "feed_pages")
    return run_pipeline(
        pages, Catalog.read(spark, data_dir), scratch_path(spark, "chain")
    ).read()
