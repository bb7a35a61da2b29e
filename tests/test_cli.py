"""CLI tests: end-to-end runs from raw files to a playlist, and smoke tests for the other commands."""

import json
import shlex

import pytest

from linernotes.cli import main
from linernotes.sources.store import Table
from tests.support import (
    make_feed_entry,
    make_feed_result,
    with_line_numbers,
    make_review_records,
    query_sql_term,
    collect_sorted_values,
    write_tables,
)

# Maps each command to where it writes part files, as a glob relative to its output path.
COMMANDS = {
    "export-recent {data}/feed_pages.parquet {out} --cutoff 2015-01-01": "v=1/*/data.jsonlines",
    "backfill {records} {out} 2016-01-01 2017-01-01 --min-year 2017": "minDate=2017-01-01",
    "export-turtle {lines} {out}": "graph.ttl",
    "top-albums {lines} {out} --query-args {data}/query_args.parquet": "ranking/commit=0",
    "weekly-playlists {records} {out} --catalog {data}": "commit=0/week_start=*",
    "feed-to-playlist 2016-01-01 {out} --input {data}/feed_pages.parquet --catalog {data}": (
        "playlist/commit=0"
    ),
    "load-lines {lines} {out}": "commit=0",
    "migrate-exports {lines} {out}": "v=1/*/data.jsonlines",
    "compact {records} {out}": "commit=0",
    "publish-current {records} {out}": "commit=0/kind=Review",
    "merge-pages {data}/feed_pages.parquet {out}": "commit=1",
    "export-documents {records} {out}": ".",
    "sweep-orphans {records} {out}": "commit=0",
    "sample {records} {out} --share 0.5": ".",
    "merge-graph {lines} {out} --start-from {data}/graph_triples.parquet": "commit=1",
    "graph-changes {records} {out} 2016-01-01 2017-01-01": "change=add",
    "stream graph-append {lines} {out}": "commit=0",
    "stream playlist-sync {data}/playlist_lines.parquet {out} --catalog {data}": "commit=0/*",
    "sql {records} 'SELECT searchURL(name) AS url FROM objects' --output {out}": ".",
    "query dangling_links {data} --output {out}": ".",
}

pytestmark = pytest.mark.usefixtures("spark", "log")


@pytest.fixture
def log(caplog):
    """Capture command logs. Any log level a command sets is reverted after the test."""
    caplog.set_level("INFO", "linernotes")
    return caplog


def run(command):
    main(shlex.split(command))


def test_end_to_end_from_fetched_files_to_playlist(spark, tmp_path, log):
    pages = [
        make_feed_result(
            "1",
            make_feed_entry(1, "Blue Hours", "8.0"),
            make_feed_entry(2, "Filler", "3.0"),
        ),
        make_feed_result("2", make_feed_entry(3, "Not in the catalogue", "9.0")),
    ]
    (tmp_path / "fetched/42").mkdir(parents=True)
    for page_no, result in enumerate(pages):
        document = json.dumps({"results": [result]}, indent=2)
        (tmp_path / f"fetched/42/{page_no}.json").write_text(document)
    catalog_dir = write_tables(
        tmp_path / "catalog",
        catalog_albums=[
            {"album_id": "blue", "full_name": "ARTIST 1 - blue hours", "album_pos": 0},
            {"album_id": "filler", "full_name": "Artist 1 - Filler", "album_pos": 0},
        ],
        catalog_tracks=[
            {"album_id": album, "track_pos": pos, "track_uri": f"{album}:{pos}"}
            for album in ("blue", "filler")
            for pos in (1, 0)
        ],
    )

    run(
        f"export-crawls {tmp_path}/fetched {tmp_path}/crawls --site-url https://other.example/"
    )
    top_reviews_command = (
        f"top-reviews 2016-10-01 {tmp_path}/top --input {tmp_path}/crawls"
    )
    run(f"{top_reviews_command} --search-prefix other://find%3F")
    album_list_path = f"{tmp_path}/top/minDate=2016-10-01"
    target_path = f"{tmp_path}/lists"
    requests_path = f"{tmp_path}/calls"
    output_args = f"--target {target_path} --requests {requests_path}"
    run(
        f"sync-playlists {album_list_path} --playlist-id 7 --catalog {catalog_dir} {output_args}"
    )
    run(f"show {requests_path} --output {requests_path}.parquet")

    tracks = collect_sorted_values(
        Table(spark, target_path).read(), "playlist_id", "slot", "track_uri"
    )
    assert tracks == [(7, 0, "blue:0"), (7, 1, "blue:1")]
    assert f"wrote 2 rows for {target_path}" in log.messages
    assert collect_sorted_values(
        spark.read.parquet(f"{requests_path}.parquet"), "request_no", "method", "body"
    ) == [
        (0, "PUT", '{"uris":[]}'),
        (1, "POST", '{"uris":["blue:0","blue:1"]}'),
    ]
    assert (
        collect_sorted_values(spark.read.json(album_list_path), "url")[0]
        == "https://other.example/reviews/1/"
    )
    search_tag = collect_sorted_values(
        spark.read.json(album_list_path), "search_a_tag"
    )[0]
    assert 'href="other://find%3FArtist+1+-+Blue+Hours"' in search_tag
    with pytest.raises(SystemExit, match="exists already"):
        run(top_reviews_command)


def test_end_to_end_from_daily_export_to_sql_and_backfill(spark, tmp_path):
    pages = {
        "1/0.json": make_feed_result(
            "new", make_feed_entry(1, "Blue Hours", "8.0"), hours=24
        ),
        "1/1.json": make_feed_result("old", make_feed_entry(2, "Red Days", "9.0")),
        "2/0.json": make_feed_result(
            "new", make_feed_entry(1, "Blue Hours", "8.0"), hours=24
        ),
    }
    store_path = f"{tmp_path}/store"
    for page_path, result in pages.items():
        (tmp_path / "fetched" / page_path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "fetched" / page_path).write_text(json.dumps({"results": [result]}))
        if page_path != "1/0.json":
            run(
                f"export-recent {tmp_path}/fetched {tmp_path}/crawls --cutoff 2016-10-10"
            )
            run(f"store-exports {tmp_path}/crawls {store_path}")
    run(
        f"sql {store_path} 'SELECT name FROM objects WHERE size(byArtist) > 0' --output {tmp_path}/sql"
    )
    run(f"backfill {store_path} {tmp_path}/top 2016-10-10")
    run(f"compact {store_path} {tmp_path}/distinct")

    assert collect_sorted_values(spark.read.parquet(f"{tmp_path}/sql"), "name") == [
        "Blue Hours"
    ]
    top_reviews_df = spark.read.json(f"{tmp_path}/top")
    assert collect_sorted_values(top_reviews_df, "fullAlbumName") == [
        "Artist 1 - Blue Hours"
    ]
    assert (
        collect_sorted_values(spark.read.parquet(f"{tmp_path}/distinct"), "n_copies")
        == [2] * 7
    )


@pytest.mark.parametrize(
    "command", COMMANDS, ids=lambda command: command.partition(" {")[0]
)
def test_command_writes_its_output(small_data, tmp_path, command):
    records_path = f"{small_data}/entity_records.parquet"
    lines_path = f"{small_data}/entity_lines.parquet"
    run(
        command.format(
            data=small_data,
            records=records_path,
            lines=lines_path,
            out=tmp_path / "out",
        )
    )
    assert list(tmp_path.glob(f"out/{COMMANDS[command]}/part-*"))


def test_albums_are_ranked_from_exported_turtle(spark, small_data, tmp_path):
    run(f"export-turtle {small_data}/entity_lines.parquet {tmp_path}")
    run(f"top-albums {tmp_path}/graph.ttl {tmp_path} --above 800")
    ratings = (
        row["rating_value"] for row in query_sql_term(small_data, "lines_to_top_albums")
    )
    actual = collect_sorted_values(
        Table(spark, f"{tmp_path}/ranking").read(), "rating_value"
    )
    assert actual and actual == sorted(rating for rating in ratings if rating > 800)


def test_trained_model_scores_unrated_review(spark, small_data, tmp_path):
    unrated_dir = write_tables(
        tmp_path,
        entity_records=with_line_numbers(make_review_records("new", rating=None)),
    )
    run(f"train rating {small_data}/entity_records.parquet {tmp_path}/model")
    run(
        f"score rating {unrated_dir}/entity_records.parquet {tmp_path}/model --output {tmp_path}/out"
    )
    ((review_uri, rating),) = spark.read.parquet(f"{tmp_path}/out").collect()
    assert review_uri == "new" and 500 < rating < 900


def test_help_includes_query_descriptions(capsys):
    with pytest.raises(SystemExit):
        run("query --help")
    assert (
        "dangling_links\n      List the links whose target" in capsys.readouterr().out
    )


def test_rejects_invalid_start_date(capsys):
    with pytest.raises(SystemExit):
        main(["top-reviews", "2016' OR '1", "out", "--input", "in"])
    assert "start_date" in capsys.readouterr().err
