"""Test that streaming results are independent of arrival order, batching and restarts."""

import json
import random
import re

import pytest
from pyspark.sql import DataFrameWriter
from linernotes.plans.crawl import count_exported
from linernotes.sources import jsonld
from linernotes.sources.filesystem import FileSystem
from linernotes.sources.store import Table
from linernotes.sources.tables import read_table_stream, stream_table
from linernotes.streaming import entities, feed, playlists, reviews
from tests.support import (
    make_feed_entry,
    make_feed_page,
    make_feed_result,
    with_line_numbers,
    make_record,
    make_review_records,
    collect_sorted_values,
    write_parquet,
)

# Query name -> (start function, input table, successful renames before the simulated crash).
STREAMS = {
    "stream_crawl_export": (feed.start_crawl_export, "feed_responses", 3),
    "stream_daily_review_stats": (feed.start_daily_review_stats, "feed_pages", 1),
    "stream_entity_dedup": (entities.start_entity_dedup, "entity_records", 0),
    "stream_entity_upsert": (entities.start_entity_upsert, "entity_records", 0),
    "stream_graph_append": (entities.start_graph_append, "entity_lines", 1),
    "stream_top_reviews": (reviews.start_top_reviews, "entity_records", 1),
    "stream_incomplete_reviews": (
        reviews.start_incomplete_reviews,
        "entity_records",
        1,
    ),
    "stream_playlist_sync": (playlists.start_playlist_sync, "playlist_lines", 2),
}


class StreamingJobHarness:
    """Run a streaming job against files written to a landing directory."""

    def __init__(self, spark, base_dir, start, table_name):
        self.output = f"{base_dir}/out"
        self._landing = base_dir / "landing.parquet"
        self._spark = spark
        self._start = start
        self._table = table_name

    def land(self, rows):
        n_files = len(list(self._landing.glob("*")))
        write_parquet(self._landing / f"{n_files}.parquet", self._table, rows)

    def run(self):
        if self._table == "entity_lines":
            stream_df = jsonld.stream_lines(
                self._spark, str(self._landing), files_per_batch=1
            )
        else:
            stream_df = stream_table(
                self._spark, str(self._landing), self._table, files_per_batch=1
            )
        self._start(stream_df, self.output).awaitTermination()

    def after(self, *rows):
        self.land(list(rows))
        self.run()
        return Table(self._spark, self.output).read()


def test_stream_rejects_output_with_commits_from_another_writer(spark, tmp_path):
    job = StreamingJobHarness(
        spark, tmp_path, entities.start_entity_dedup, "entity_records"
    )
    Table(spark, job.output).replace(spark.range(1))
    with pytest.raises(FileExistsError, match="did not write"):
        job.after(make_record("artist", "MusicGroup"))


def test_top_review_is_emitted_when_its_last_record_arrives(spark, tmp_path):
    job = StreamingJobHarness(
        spark, tmp_path, reviews.start_top_reviews, "entity_records"
    )
    assert job.after(*with_line_numbers(make_review_records("review"))).isEmpty()
    artist = make_record("artist", "MusicGroup", name="Ada")
    assert collect_sorted_values(job.after(artist), "artist_name") == ["Ada"]
    assert collect_sorted_values(
        job.after(artist, artist | {"name": "Bea"}), "artist_name"
    ) == ["Ada", "Bea"]


def test_alert_is_retracted_only_when_target_is_exported_within_window(spark, tmp_path):
    job = StreamingJobHarness(
        spark, tmp_path, reviews.start_incomplete_reviews, "entity_records"
    )
    review = make_record(
        "review", "Review", hours=7, item_reviewed="release", review_rating="rating"
    )
    assert collect_sorted_values(job.after(review), "target_uri") == [
        "rating",
        "release",
    ]
    targets = [
        make_record("rating", "Rating", hours=31),
        make_record("release", "MusicRelease", hours=-18),
    ]
    assert collect_sorted_values(job.after(*targets), "target_uri") == ["release"]


def test_corrected_review_is_removed_from_original_day_stats(spark, tmp_path):
    def ingest_and_get_stats(page):
        daily_stats = collect_sorted_values(job.after(page), "review_day", "max_rating")
        return [(day.isoformat(), rating) for day, rating in daily_stats]

    job = StreamingJobHarness(
        spark, tmp_path, feed.start_daily_review_stats, "feed_pages"
    )
    original = make_feed_result("a")
    corrected = make_feed_result("a", make_feed_entry(rating="5"), hours=24)
    assert ingest_and_get_stats(make_feed_page(1, original, hours=30)) == [
        ("2016-10-09", 700)
    ]
    assert ingest_and_get_stats(make_feed_page(2, corrected, hours=50)) == [
        ("2016-10-10", 500)
    ]
    assert ingest_and_get_stats(make_feed_page(3, original, hours=40)) == [
        ("2016-10-10", 500)
    ]


def make_artist_records(artist_ids, hours):
    return with_line_numbers(
        make_record(f"artist/{n}", "MusicGroup", hours) for n in artist_ids
    )


def test_current_records_are_written_without_extra_shuffle(
    spark, tmp_path, monkeypatch, capsys
):
    original_parquet = DataFrameWriter.parquet
    plans = []

    def spy_parquet(writer, path):
        if str(tmp_path) in path:
            writer._df.explain()
            plans.append(capsys.readouterr().out)
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    job = StreamingJobHarness(
        spark, tmp_path, entities.start_entity_upsert, "entity_records"
    )
    assert job.after(*make_artist_records(range(200), 0)).count() == 200
    assert [plan.count("Exchange") for plan in plans] == [0]
    assert len(list(tmp_path.glob("out/commit=*/bucket=*/part-*"))) == 8


def test_upserts_preserve_null_uris_and_keep_file_count_bounded(
    spark, settings, tmp_path
):
    job = StreamingJobHarness(
        spark, tmp_path, entities.start_entity_upsert, "entity_records"
    )
    job.after(
        *make_artist_records(range(200), 1) * 2,
        make_record(None, "Thing", 1, name="old"),
    )
    settings({"spark.sql.shuffle.partitions": "5"})
    job.after(*make_artist_records(range(150), 2), make_record(None, "Thing", 3))
    output_df = job.after(
        *make_artist_records(range(100), 3),
        *make_artist_records(range(200), 0),
        make_record(None, "Thing", 2),
    )
    assert collect_sorted_values(output_df, "run_id") == [1] * 50 + [2] * 50 + [3] * 101
    assert collect_sorted_values(output_df.filter("uri IS NULL"), "run_id", "name") == [
        (3, None)
    ]
    assert len(list(tmp_path.glob("out/commit=*/bucket=*/part-*"))) <= 2 * 8


def test_stream_resumes_on_table_with_ungrouped_buckets(spark, tmp_path, monkeypatch):
    original_write_text = FileSystem.write_text

    def write_without_grouped_key(fs, path, text):
        metadata = {
            key: value for key, value in json.loads(text).items() if key != "grouped"
        }
        original_write_text(fs, path, json.dumps(metadata))

    job = StreamingJobHarness(
        spark, tmp_path, entities.start_entity_upsert, "entity_records"
    )
    with monkeypatch.context() as patch:
        patch.setattr(
            entities, "Table", lambda *args, **_: Table(*args, bucket_by="uri")
        )
        patch.setattr(FileSystem, "write_text", write_without_grouped_key)
        job.after(*make_artist_records(range(200), 0))
    assert (
        collect_sorted_values(job.after(*make_artist_records([7, 8], 1)), "run_id")
        == [0] * 198 + [1] * 2
    )


def test_incoming_records_are_shuffled_without_hash_column(
    spark, awkward_data, tmp_path, capsys
):
    records_df = read_table_stream(spark, awkward_data, "entity_records")
    query = entities.start_entity_upsert(records_df, str(tmp_path))
    query.awaitTermination()
    query.explain()
    # The exchange computes the hash itself instead of reading it from a column.
    assert re.search(
        r"hashpartitioning\(hash\(uri.*REPARTITION_BY_NUM", capsys.readouterr().out
    )
