"""Match, diff and coverage reports for a playlist sync, built from parsed album lines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    struct,
    when,
    zeroifnull,
)

from linernotes.functions.numbers import ceil_div
from linernotes.model import BATCH_SIZE
from linernotes.operators.joins import skew_join
from linernotes.operators.ordering import number_rows
from linernotes.operators.playlists import HIT_ORDER, Catalog, album_hits
from linernotes.sources.album_lists import LINE_ORDER, read_playlist_lines
from linernotes.sources.tables import read_table


def list_catalog_matches(lines: DataFrame, albums: DataFrame) -> DataFrame:
    """Left join lines to catalog albums, returning one row per match or unmatched line."""
    names = lines.select("playlist_id", *LINE_ORDER, "listed_name", "form")
    numbered_lines = number_rows(names, ["playlist_id"], LINE_ORDER, "line_pos")
    numbered_hits = number_rows(album_hits(albums), ["form"], HIT_ORDER, "hit_no")
    return skew_join(numbered_lines, numbered_hits, "form", "left").select(
        "playlist_id", "line_pos", col("hit_no").cast("int"), "listed_name", "album_id"
    )


def preview_sync(
    lines: DataFrame, catalog: Catalog, stored_tracks: DataFrame
) -> DataFrame:
    """Return the tracks a sync would add, remove or change the count of for playlists in `lines`."""
    line_counts = lines.groupBy("playlist_id", "form").agg(count("*").alias("n_new"))
    new_tracks = catalog.tracks_of(line_counts).select(
        "playlist_id", "track_uri", "n_new"
    )
    playlist_ids = lines.select("playlist_id").distinct()
    old_tracks = skew_join(
        stored_tracks, playlist_ids, "playlist_id", "left_semi"
    ).select("playlist_id", "track_uri", lit(1).alias("n_old"))
    change_type = when(col("n_old") == 0, "added").when(col("n_new") == 0, "removed")
    return (
        old_tracks.unionByName(new_tracks, allowMissingColumns=True)
        .groupBy("playlist_id", "track_uri")
        .agg(
            *(
                zeroifnull(F.sum(count_col)).alias(count_col)
                for count_col in ("n_old", "n_new")
            )
        )
        .filter(col("n_old") != col("n_new"))
        .withColumn("change", change_type.otherwise("recounted"))
    )


def measure_coverage(lines: DataFrame, catalog: Catalog) -> DataFrame:
    """Count each playlist's lines by match status, along with the resulting tracks and batches.

    Track counts are pre-aggregated by album and name to avoid joining individual tracks to lines.
    """
    album_track_counts = catalog.tracks.groupBy("album_id").agg(
        count("*").alias("length")
    )
    name_track_counts = (
        skew_join(catalog.hits, album_track_counts, "album_id", "left")
        .groupBy("form")
        .agg(zeroifnull(F.sum("length")).alias("length"))
    )
    has_name = col("is_named")
    track_count = col("length")
    line_counts = lines.groupBy(
        "playlist_id", col("listed_name").isNotNull().alias("is_named"), "form"
    ).agg(count("*").alias("n"))

    def count_lines_if(condition: Column) -> Column:
        return F.sum(when(condition, col("n")).otherwise(0))

    total_tracks = zeroifnull(F.sum(col("n") * track_count))
    return (
        skew_join(line_counts, name_track_counts, "form", "left")
        .groupBy("playlist_id")
        .agg(
            F.sum("n").alias("n_lines"),
            count_lines_if(~has_name).alias("n_unreadable"),
            count_lines_if(has_name & track_count.isNull()).alias("n_unmatched"),
            count_lines_if(track_count == 0).alias("n_unplayable"),
            count_lines_if(track_count > 0).alias("n_playable"),
            total_tracks.alias("n_tracks"),
            ceil_div(total_tracks, BATCH_SIZE).alias("n_batches"),
        )
    )


def find_unmatched_lines(lines: DataFrame, albums: DataFrame) -> DataFrame:
    """Return lines whose normalized name is non-null and has no catalog match."""
    catalog_names = album_hits(albums).select("form").distinct()
    return skew_join(
        lines.filter(col("form").isNotNull()), catalog_names, "form", "left_anti"
    )


def summarize_unmatched(lines: DataFrame, albums: DataFrame) -> DataFrame:
    """Return each unmatched normalized name's most common spelling and line and playlist counts."""
    unmatched = find_unmatched_lines(lines, albums).withColumnRenamed(
        "form", "search_form"
    )
    most_common_name = F.min(struct(-col("n"), "listed_name"))["listed_name"]
    name_stats = (
        unmatched.groupBy("search_form", "listed_name")
        .agg(count("*").alias("n"))
        .groupBy("search_form")
        .agg(most_common_name.alias("common_name"), F.sum("n").alias("n_lines"))
    )
    playlist_counts = unmatched.groupBy("search_form").agg(
        count_distinct("playlist_id").alias("n_playlists")
    )
    return name_stats.join(playlist_counts, "search_form")


def playlist_album_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every playlist line to its catalog albums, keeping unmatched lines."""
    albums = read_table(spark, data_dir, "catalog_albums")
    return list_catalog_matches(read_playlist_lines(spark, data_dir), albums)


def playlist_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the tracks that a sync would add to or remove from each playlist."""
    lines = read_playlist_lines(spark, data_dir)
    catalog = Catalog.read(spark, data_dir)
    return preview_sync(lines, catalog, read_table(spark, data_dir, "playlist_tracks"))


def playlist_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per playlist how many lines are playable and how many batches a sync needs."""
    return measure_coverage(
        read_playlist_lines(spark, data_dir), Catalog.read(spark, data_dir)
    )


def unmatched_album_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List album names that appear in playlists but are missing from the catalog."""
    albums = read_table(spark, data_dir, "catalog_albums")
    return summarize_unmatched(read_playlist_lines(spark, data_dir), albums)
