"""Streaming job that updates playlist batches as album lists arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from linernotes.operators.joins import skew_join
from linernotes.operators.playlists import Catalog, to_batches
from linernotes.plans.playlists import PLAYLIST_KEY, resolve_lines
from linernotes.sources.album_lists import LINE_ORDER, nameless_lines, parse_album_lines
from linernotes.sources.scratch import scratch_path
from linernotes.sources.store import Table, quarantine_table
from linernotes.sources.tables import read_table_stream
from linernotes.streaming.runner import start_foreach_batch


def start_playlist_sync(
    lines: DataFrame, output: str, interval: str | None = None, *, catalog: Catalog
) -> StreamingQuery:
    """Maintain each playlist's batches in the table at `output`, ordered by file and line.

    A late-arriving line shifts all subsequent tracks, so each affected playlist is rebuilt from all
    its stored lines. Other playlists are unchanged. The catalog is read once, at startup.
    """
    batches_table = Table(lines.sparkSession, output, bucket_by="playlist_id")
    lines_table = batches_table.beside("lines", bucket_by="playlist_id")
    quarantine = quarantine_table(lines.sparkSession, output, "lines")
    catalog = catalog.staged()

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        quarantine.append(nameless_lines(batch_df), batch_id)
        lines_table.append(
            batch_df.select(*PLAYLIST_KEY, *LINE_ORDER, "form").dropna(), batch_id
        )
        affected_keys = batch_df.select(PLAYLIST_KEY).distinct()
        playlist_lines = skew_join(
            lines_table.read(near=affected_keys),
            affected_keys,
            PLAYLIST_KEY,
            "left_semi",
        )
        rebuilt_batches = to_batches(
            resolve_lines(playlist_lines, catalog), PLAYLIST_KEY
        )
        batches_table.upsert(
            rebuilt_batches, PLAYLIST_KEY, batch_id, replaced=affected_keys
        )

    return start_foreach_batch(parse_album_lines(lines), output, write_batch, interval)


def stream_playlist_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update playlist batches from incoming album lists, even when files arrive out of order."""
    output = scratch_path(spark, "playlists")
    lines = read_table_stream(spark, data_dir, "playlist_lines")
    start_playlist_sync(
        lines, output, catalog=Catalog.read(spark, data_dir)
    ).awaitTermination()
    return Table(spark, output).read()
