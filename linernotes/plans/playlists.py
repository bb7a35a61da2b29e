"""Jobs that build playlists and sync stored playlists with their album lists."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, explode, lit, struct, to_json, trunc

from linernotes.functions.display import full_release_name
from linernotes.functions.text import search_form
from linernotes.model import RECENT_YEAR, TOP_RATING
from linernotes.operators import entities
from linernotes.operators.joins import skew_join
from linernotes.operators.ordering import number_rows
from linernotes.operators.playlists import (
    Catalog,
    batch_no,
    build_playlists,
    to_batches,
)
from linernotes.session import run_concurrently
from linernotes.sources.album_lists import (
    LINE_ORDER,
    nameless_lines,
    read_playlist_lines,
)
from linernotes.sources.scratch import scratch_path, stage
from linernotes.sources.store import Table, quarantine_table
from linernotes.sources.tables import read_table

PLAYLIST_KEY = ["playlist_id"]
_WEEK_KEY = ["week_start"]


def resolve_lines(lines: DataFrame, catalog: Catalog) -> DataFrame:
    """Resolve parsed album lines to `(playlist_id, slot, track_uri)` rows."""
    album_names = lines.select(*PLAYLIST_KEY, *LINE_ORDER, "form")
    return build_playlists(album_names, catalog, PLAYLIST_KEY, LINE_ORDER)


def open_playlists(stored_tracks: DataFrame, location: str) -> Table:
    """Open the playlist table at `location`, seeding it with `stored_tracks` if missing."""
    table = Table(stored_tracks.sparkSession, location, bucket_by="playlist_id")
    table.replace(stored_tracks, commit=0)
    return table


def sync_playlists(lines: DataFrame, catalog: Catalog, table: Table) -> DataFrame:
    """Overwrite each playlist in the parsed album `lines` with its resolved tracks in one commit.

    Playlists whose lines resolve to no tracks are emptied; those absent from `lines` are unchanged.
    Returns the full updated table with a `replaced` flag on each row.
    """
    quarantine = quarantine_table(lines.sparkSession, table.location, "lines")
    _, playlist_ids, tracks = run_concurrently(
        lines.sparkSession,
        lambda: quarantine.append_missing(nameless_lines(lines)),
        lambda: stage(lines.select(PLAYLIST_KEY).distinct()),
        lambda: resolve_lines(lines, catalog),
    )
    table.upsert(tracks, PLAYLIST_KEY, replaced=playlist_ids)
    replaced_flags = playlist_ids.withColumn("replaced", lit(True))
    return skew_join(table.read(), replaced_flags, PLAYLIST_KEY, "left").fillna(
        {"replaced": False}
    )


def build_service_requests(lines: DataFrame, tracks: DataFrame) -> DataFrame:
    """Build streaming service requests that overwrite each playlist in `lines` with its `tracks`.

    Request 0 clears the playlist, and each subsequent request appends one batch.
    """
    append_requests = to_batches(tracks, PLAYLIST_KEY).select(
        "playlist_id",
        (col("batch_no") + 1).alias("request_no"),
        lit("POST").alias("method"),
        col("track_uris").alias("uris"),
    )
    clear_requests = lines.select("playlist_id", lit(0), lit("PUT"), array()).distinct()
    return (
        append_requests.union(clear_requests)
        .withColumn("body", to_json(struct("uris")))
        .drop("uris")
    )


def build_deduplicated_playlists(lines: DataFrame, catalog: Catalog) -> DataFrame:
    """Build playlists from each line's best match, keeping only each track's first occurrence."""
    first_lines = lines.groupBy("playlist_id", "form").agg(
        F.min(struct(*LINE_ORDER)).alias("line")
    )
    first_occurrences = (
        catalog.best_hits_only()
        .tracks_of(first_lines)
        .groupBy("playlist_id", "track_uri")
        .agg(F.min(struct("line.*", "track_pos", "album_id")).alias("first"))
        .select("playlist_id", "track_uri", "first.*")
    )
    numbered_tracks = number_rows(
        first_occurrences, PLAYLIST_KEY, [*LINE_ORDER, "track_pos"], "slot"
    )
    return numbered_tracks.select(
        "playlist_id", "slot", "track_uri", "album_id", batch_no()
    )


def get_weekly_album_names(records: DataFrame) -> DataFrame:
    """Return the `name` and maximum `rating` of each top-rated recent release per `week_start`."""
    snapshot = entities.build_snapshot(records, [*entities.ARTIST_JOIN_FIELDS, "name"])
    reviews = entities.artist_reviews(snapshot).filter(
        col("day").isNotNull()
        & (col("rating") >= TOP_RATING)
        & (col("year") >= RECENT_YEAR)
    )
    enriched_reviews = entities.join_linked_records(
        reviews, "artist_uri", snapshot, "inner", artist_name="name"
    )
    return enriched_reviews.groupBy(
        trunc("day", "week").alias("week_start"),
        full_release_name("artist_name", "album_name").alias("name"),
    ).agg(F.max("rating").alias("rating"))


def publish_weekly_playlists(
    records: DataFrame, catalog: Catalog, output: str, days: Sequence[date] = ()
) -> Table:
    """Write each week's track batches to the table at `output`, highest-rated albums first.

    If `days` is given, only the weekly partitions containing those dates are rebuilt.
    """
    spark = records.sparkSession
    week_starts = [day - timedelta(days=day.weekday()) for day in days]
    album_names = get_weekly_album_names(records).withColumn(
        "form", search_form("name")
    )
    if week_starts:
        album_names = album_names.filter(col("week_start").isin(week_starts))
    batches = to_batches(
        build_playlists(album_names, catalog, _WEEK_KEY, [desc("rating"), "name"]),
        _WEEK_KEY,
    )
    table = Table(spark, output, partition_by="week_start")
    if week_starts:
        target_weeks = spark.range(1).select(
            explode(lit(week_starts)).alias("week_start")
        )
        table.upsert(batches, _WEEK_KEY, replaced=target_weeks)
    else:
        table.replace(batches)
    return table


def playlist_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the stored playlists and return their updated contents, one row per track."""
    stored_tracks = read_table(spark, data_dir, "playlist_tracks")
    location = scratch_path(spark, "playlists")
    table, lines = run_concurrently(
        spark,
        lambda: open_playlists(stored_tracks, location),
        lambda: read_playlist_lines(spark, data_dir),
    )
    return sync_playlists(lines, Catalog.read(spark, data_dir), table)


def playlist_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite each listed playlist with its albums' tracks and return them in batches of 100."""
    return to_batches(
        playlist_replace(spark, data_dir).filter("replaced"), PLAYLIST_KEY
    )


def playlist_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the clear and append requests that bring the service's playlists up to date."""
    lines = read_playlist_lines(spark, data_dir)
    return build_service_requests(
        lines, resolve_lines(lines, Catalog.read(spark, data_dir))
    )


def playlist_unique_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each playlist from the best catalog match per album, deduplicating tracks."""
    return build_deduplicated_playlists(
        read_playlist_lines(spark, data_dir), Catalog.read(spark, data_dir)
    )


def weekly_top_playlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a batched playlist for every week from its top-rated recent releases."""
    records = read_table(spark, data_dir, "entity_records")
    output = scratch_path(spark, "weekly")
    return publish_weekly_playlists(
        records, Catalog.read(spark, data_dir), output
    ).read()
