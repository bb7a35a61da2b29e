"""Tests for write jobs: output layout, quarantine, idempotency and crash recovery."""

import json
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col
from linernotes.operators.top_reviews import Criteria, find_top_reviews
from linernotes.plans import (
    crawl,
    entity_extracts,
    entity_store,
    graph_store,
    top_reviews,
)
from linernotes.queries import QUERIES
from linernotes.sources import jsonld
from linernotes.sources.crawl_archive import BAD_RESPONSES, INVALID_ENTRIES
from linernotes.sources.store import Table, quarantine_table
from linernotes.sources.tables import read_table, table_path
from tests.support import (
    SimulatedCrash,
    assert_same_table,
    timestamp_at,
    make_feed_entry,
    make_feed_page,
    make_feed_result,
    with_line_numbers,
    make_record,
    make_review_records,
    collect_dicts,
    read_table_rows,
    query_sql_term,
    collect_sorted_values,
    write_parquet,
    write_tables,
)


def get_file_mtimes(directory, pattern="**/part-*"):
    return {path: path.stat().st_mtime_ns for path in Path(directory).glob(pattern)}


def test_top_reviews_thresholds_are_inclusive(spark, tmp_path):
    records = [
        *make_review_records(
            "on every bound", rating=650, year="2016", artists=["one", "namesake"]
        ),
        *make_review_records("renamed artist", artists=["renamed"]),
        *make_review_records("rated lower", rating=649, artists=["one"]),
        *make_review_records("released earlier", year="2015", artists=["one"]),
        *make_review_records(
            "reviewed earlier", date="2016-10-08T23:59:59Z", artists=["one"]
        ),
        *make_review_records("artist without record"),
        make_record("one", "MusicGroup", name="Ada"),
        make_record("namesake", "MusicGroup", name="Ada"),
        make_record("renamed", "MusicGroup", name="Old"),
        make_record("renamed", "Person", hours=1),
    ]
    data_dir = write_tables(tmp_path, entity_records=with_line_numbers(records))
    records_df = read_table(spark, data_dir, "entity_records")
    top_reviews_df = find_top_reviews(records_df, Criteria(date(2016, 10, 9)))
    expected = ["Ada - on every bound", "Old - renamed artist", "null - renamed artist"]
    assert collect_sorted_values(top_reviews_df, "fullAlbumName") == expected


@pytest.mark.parametrize("name", ["top_albums", "lines_to_top_albums"])
def test_top_albums_exceed_threshold_and_sort_by_rating_descending(
    spark, as_if_large, awkward_data, name
):
    rows = QUERIES[name](spark, awkward_data).collect()
    ratings = [row.rating_value for row in rows]
    assert [row.pos for row in rows] == list(range(len(rows)))
    assert ratings == sorted(ratings, reverse=True) and ratings[-1] > 650


def test_each_crawl_is_exported_once_to_its_own_directory(
    spark, awkward_data, tmp_path
):
    source = table_path(awkward_data, "feed_responses")
    crawl.export_crawls(spark, source, str(tmp_path))
    initial_mtimes = get_file_mtimes(tmp_path, "v=1/*/data.jsonlines/part-*")
    archive = crawl.export_crawls(spark, source, str(tmp_path))

    assert {path.parts[-3] for path in initial_mtimes} == set("12345678")
    assert get_file_mtimes(tmp_path / "v=1") == initial_mtimes
    responses = query_sql_term(awkward_data, "judged_responses")
    assert collect_sorted_values(
        archive.read_table(BAD_RESPONSES), "response_id", "verdict"
    ) == sorted(
        (row["response_id"], row["verdict"])
        for row in responses
        if row["verdict"] != "good"
    )
    all_entries = query_sql_term(awkward_data, "feed_entries")
    entries = [row for row in all_entries if row["origin"] == "response"]
    assert collect_sorted_values(
        archive.read_table(INVALID_ENTRIES), "page_id", "reasons"
    ) == sorted((row["page_id"], row["reasons"]) for row in entries if row["reasons"])


@pytest.mark.parametrize("renames", [0, 1, 3])
def test_daily_export_resumes_after_crash(
    spark, small_data, tmp_path, stop_after, renames
):
    source = table_path(small_data, "feed_pages")
    with stop_after(renames), pytest.raises(SimulatedCrash):
        crawl.export_recent_reviews(spark, source, str(tmp_path))
    archive = crawl.export_recent_reviews(spark, source, str(tmp_path))

    columns = ("crawl_id", "kind", "uri", "n_records")
    expected = query_sql_term(small_data, "incremental_crawl_export")
    assert collect_sorted_values(crawl.count_exported(archive), *columns) == sorted(
        tuple(row[column] for column in columns) for row in expected
    )


def test_rerun_adds_retried_and_late_pages_and_quarantines_bad_files(spark, tmp_path):
    def write_response(name, body):
        (tmp_path / "fetched" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "fetched" / name).write_text(body)

    def make_page_json(result_id):
        return json.dumps({"results": [make_feed_result(result_id)]})

    def run_export(output):
        archive = crawl.export_crawls(
            spark, f"{tmp_path}/fetched", f"{tmp_path}/{output}"
        )
        return archive, collect_sorted_values(archive.read_records(), "crawl_id", "uri")

    write_response("1/0.json", make_page_json("a"))
    write_response("1/1.json", "Service Unavailable")
    write_response("1/2.json", "Service Unavailable")
    write_response("2016-10-09/0.json", make_page_json("misfiled"))
    assert len(run_export("an archive")[1]) == 7
    write_response("1/1-retry.json", make_page_json("b"))
    write_response("1/2.json", make_page_json("c"))
    fresh_run, rerun, (archive, final_records) = (
        run_export(name) for name in ("fresh", *["an archive"] * 2)
    )
    assert fresh_run[1] == rerun[1] == final_records and len(final_records) == 21
    verdicts = collect_sorted_values(archive.read_table(BAD_RESPONSES), "verdict")
    assert verdicts == ["bad_file_name", "malformed", "malformed"]


def test_rerun_completes_file_moves_after_task_failure(spark, tmp_path):
    pages = [make_feed_page(i, make_feed_result("a"), crawl_id=i) for i in range(5)]
    source = write_parquet(tmp_path / "pages.parquet", "feed_pages", pages)
    conflicting_file = tmp_path / "out/v=1/3"
    conflicting_file.parent.mkdir(parents=True)
    conflicting_file.touch()
    with pytest.raises(PythonException):
        crawl.export_recent_reviews(spark, source, f"{tmp_path}/out")
    conflicting_file.unlink()
    archive = crawl.export_recent_reviews(spark, source, f"{tmp_path}/out")
    assert collect_sorted_values(archive.read_records(), "crawl_id") == sorted(
        [*range(5)] * 7
    )


def test_frontier_includes_failed_and_unfetched_pages_but_not_successful_retries(
    spark, tmp_path
):
    fetches = [("a", 200, "/b"), ("b", 503, "/unread"), ("b", 200, "/c")]
    fetches += [("d", 503, None), ("d", None, None)]
    responses = [
        {
            "response_id": i,
            "crawl_id": 1,
            "fetched_at": timestamp_at(i),
            "page_url": f"http://reviews.example/{page}",
            "http_status": status,
            "body": json.dumps({"next": next_url, "results": []}),
        }
        for i, (page, status, next_url) in enumerate(fetches)
    ]
    frontier_df = QUERIES["crawl_frontier"](
        spark, write_tables(tmp_path, feed_responses=responses)
    )
    assert sorted(frontier_df.collect()) == [
        (1, "http://reviews.example/c", 0, None),
        (1, "http://reviews.example/d", 2, "no_answer"),
    ]


def test_crawl_stops_at_first_review_before_fixed_cutoff(spark, tmp_path):
    invalid_entry = make_feed_entry(rating="N/A")
    pages = [
        make_feed_page(
            0,
            make_feed_result("new", make_feed_entry(), invalid_entry),
            make_feed_result("old", hours=-1),
        ),
        make_feed_page(
            1,
            make_feed_result(
                "new but behind", make_feed_entry(), invalid_entry, hours=5
            ),
        ),
    ]
    source = write_parquet(tmp_path / "pages.parquet", "feed_pages", pages)
    archive = crawl.export_recent_reviews(
        spark, source, f"{tmp_path}/out", date(2016, 10, 9)
    )
    reviews_df = archive.read_records().filter(col("review_rating").isNotNull())
    assert collect_sorted_values(reviews_df, "url") == [
        "http://reviews.example/reviews/new/"
    ]
    (rejected_row,) = collect_dicts(archive.read_table(INVALID_ENTRIES))
    assert (rejected_row["result_id"], rejected_row["entry"]) == ("new", invalid_entry)


def test_restarted_backfill_skips_completed_partitions(
    spark, small_data, tmp_path, stop_after
):
    records_df = read_table(spark, small_data, "entity_records")
    with stop_after(2), pytest.raises(SimulatedCrash):
        top_reviews.backfill_top_reviews(
            records_df, str(tmp_path), top_reviews.HALF_YEARS
        )
    completed_mtimes = get_file_mtimes(tmp_path, "minDate=*/part-*")
    top_reviews.backfill_top_reviews(records_df, str(tmp_path), top_reviews.HALF_YEARS)

    assert len({path.parent for path in completed_mtimes}) == 2
    assert completed_mtimes.items() < get_file_mtimes(tmp_path).items()
    top_reviews_df = top_reviews.read_top_reviews(spark, str(tmp_path))
    expected = query_sql_term(small_data, "top_reviews_backfill")
    assert set(collect_sorted_values(top_reviews_df, "minDate", "review_uri")) == {
        (row["min_date"], row["review_uri"]) for row in expected
    }


def test_files_are_loaded_exactly_once(spark, awkward_data, tmp_path, stop_after):
    source = table_path(awkward_data, "entity_lines")
    output = str(tmp_path)
    entity_store.load_export_files(spark, source, output, "v=1/a/data.jsonlines")
    with stop_after(0), pytest.raises(SimulatedCrash):
        entity_store.load_export_files(spark, source, output)
    entity_store.load_export_files(spark, source, output)
    records_df = entity_store.load_export_files(spark, source, output).read()
    audit_df = entity_store.audit_loaded_lines(spark, output)

    expected = query_sql_term(awkward_data, "entity_lines_load")
    assert collect_sorted_values(audit_df, "line_no") == sorted(
        row["line_no"] for row in expected
    )
    text_by_line_no = {
        row["line_no"]: row["line_text"]
        for row in read_table_rows(awkward_data, "entity_lines")
    }
    quarantined = collect_sorted_values(
        audit_df.filter("verdict <> 'loaded'"), "line_no", "line_text"
    )
    assert quarantined and set(quarantined) <= text_by_line_no.items()
    assert records_df.filter("uri IS NULL").isEmpty()
    assert "blank" not in collect_sorted_values(
        quarantine_table(spark, output, "lines").read(), "verdict"
    )


def test_incremental_load_preserves_raw_file_line_numbers(
    spark, as_if_large, export_files, tmp_path
):
    entity_store.load_export_files(
        spark, export_files, str(tmp_path), "v=1/a/data.jsonlines"
    )
    entity_store.load_export_files(spark, export_files, str(tmp_path))
    full_load_df = jsonld.stage_lines(spark, export_files, jsonld.EXPORT_FILES)
    incremental_df = entity_store.audit_loaded_lines(spark, str(tmp_path)).select(
        full_load_df.columns
    )
    assert_same_table(incremental_df.toArrow(), full_load_df.toArrow())


def test_merge_pages_is_atomic_and_idempotent(
    spark, awkward_data, tmp_path, stop_after
):
    records_df = read_table(spark, awkward_data, "entity_records")
    pages_df = read_table(spark, awkward_data, "feed_pages")
    store = entity_store.open_store(records_df, str(tmp_path))
    before_merge = store.read().toArrow()
    with stop_after(1), pytest.raises(SimulatedCrash):
        entity_store.merge_pages(store, pages_df)
    assert_same_table(store.read().toArrow(), before_merge)

    actions = collect_sorted_values(entity_store.merge_pages(store, pages_df), "action")
    assert set(actions) == {"inserted", "replaced", "stale"}
    after_merge = store.read().toArrow()
    store = entity_store.open_store(records_df, str(tmp_path))
    assert set(
        collect_sorted_values(entity_store.merge_pages(store, pages_df), "action")
    ) == {"stale"}
    assert_same_table(store.read().toArrow(), after_merge)

    entity_store.merge_pages(store, pages_df.limit(0))
    assert spark.read.parquet(str(tmp_path)).count() == after_merge.num_rows
    n_rejects = len(query_sql_term(awkward_data, "feed_entry_rejects"))
    assert quarantine_table(spark, str(tmp_path), "entries").read().count() == n_rejects


def test_exported_changes_are_partitioned_by_change_type(spark, awkward_data, tmp_path):
    records_df = read_table(spark, awkward_data, "entity_records")
    snapshot_times = (graph_store.OLD_SNAPSHOT_TIME, graph_store.NEW_SNAPSHOT_TIME)
    graph_store.export_changes(records_df, f"{tmp_path}/out", *snapshot_times)
    assert {path.parent.name for path in get_file_mtimes(tmp_path)} == {
        "change=delete",
        "change=add",
    }


def test_remove_orphans_retains_all_other_entities(spark, awkward_data, tmp_path):
    records_df = read_table(spark, awkward_data, "entity_records")
    orphan_uris = collect_sorted_values(
        entity_extracts.remove_orphans(records_df, str(tmp_path)), "uri"
    )
    retained_uris = collect_sorted_values(Table(spark, str(tmp_path)).read(), "uri")
    assert sorted(retained_uris + orphan_uris) == sorted(
        set(collect_sorted_values(records_df, "uri"))
    )
