"""Tests for loading exports into the entity store and migrating legacy ones. All data is synthetic."""

import json
from datetime import date, datetime, timezone
from decimal import Decimal
from urllib.parse import urldefrag, urljoin

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from linernotes.functions.feed import resolve_link
from linernotes.model import DEFAULT_SITE, RECORD_COLUMNS
from linernotes.plans import entity_store, migration
from linernotes.queries import QUERIES
from linernotes.schemas import ENTITY_DOCUMENT
from linernotes.sources import jsonld
from linernotes.sources.crawl_archive import BAD_LINES
from linernotes.sources.store import quarantine_table
from tests.support import (
    SimulatedCrash,
    as_links,
    collect_dicts,
    read_table_rows,
    query_sql_term,
    collect_sorted_values,
    write_parquet,
)
from tests.test_formats import reference_json_problem


def write_lines_table(path, lines_by_file):
    rows = [
        {"file_path": file_path, "line_no": line_no, "line_text": text}
        for file_path, texts in lines_by_file.items()
        for line_no, text in enumerate(texts)
    ]
    return write_parquet(path, "entity_lines", rows)


def test_store_contains_all_valid_export_lines(spark, awkward_data):
    actual = collect_dicts(QUERIES["export_files_to_store"](spark, awkward_data))
    expected = [
        line
        for line in query_sql_term(awkward_data, "line_records")
        if line["is_export"]
    ]

    def index_by_line(rows):
        return {
            (r["file_path"], r["line_no"]): [r[name] for name in RECORD_COLUMNS]
            for r in rows
        }

    assert len(actual) == len(expected)
    assert index_by_line(actual) == index_by_line(
        r | {"type_names": r["type_names"] or []} for r in expected
    )


def test_incremental_loads_preserve_run_ids_and_timestamps(spark, tmp_path, stop_after):
    files = {
        "v=1/2016-10-09-a/data.jsonlines": ['{"uri": "a"}', "cut {", '{"uri": "a"}']
    }
    first_source = write_lines_table(tmp_path / "first.parquet", files)
    files = {
        "v=1/2017-02-30/data.jsonlines": ['{"uri": "b", "author": [{"@id": "a"}]}', ""]
    }
    second_source = write_lines_table(tmp_path / "second.parquet", files)

    def load(source):
        store = entity_store.store_export_files(
            spark, source, f"{tmp_path}/out", date(2020, 5, 6)
        )
        return collect_sorted_values(
            store.read(), "uri", "line_no", "exported_at", "run_id"
        )

    before = load(first_source)
    with stop_after(1), pytest.raises(SimulatedCrash):
        load(second_source)
    after = load(second_source)
    assert load(first_source) == after and after[:2] == before
    path_ts, load_ts = (
        datetime(*day, tzinfo=timezone.utc) for day in [(2016, 10, 9), (2020, 5, 6)]
    )
    assert [row[:3] for row in after] == [
        ("a", 0, path_ts),
        ("a", 2, path_ts),
        ("b", 0, load_ts),
    ]
    assert after[0][3] == after[1][3] != after[2][3]
    quarantined_df = quarantine_table(spark, f"{tmp_path}/out", "lines").read()
    assert collect_sorted_values(quarantined_df, "line_text") == ["", "cut {"]
    objects_df = spark.sql("SELECT uri, author[0]['@id'] FROM objects ORDER BY uri")
    assert objects_df.collect() == [("a", None), ("b", "a")]


def test_ratings_convert_to_hundredths_without_float_error(spark):
    numbers = "8.29 7 0 -0.001 -8.297 0.07 10.0 829e-2 8.29E+1 1e-999 0e999".split()
    numbers += ["8.28" + "9" * 50]
    numbers_df = spark.createDataFrame([(number,) for number in numbers], ["number"])
    result_df = numbers_df.select("number", migration.to_hundredths(col("number")))
    assert dict(result_df.collect()) == {
        number: str(int(Decimal(number[:20]) * 100)) for number in numbers
    }


def test_migration_rewrites_only_top_level_links_and_ratings(spark, tmp_path):
    unchanged_fields = {
        "name": 'a "releaseOf": "b", {[',
        "other": {"releaseOf": "x", "ratingValue": 1.5},
    }
    legacy_record = {
        "uri": "a",
        **unchanged_fields,
        "@context": {"x": ["y"]},
        "releaseOf": "r",
        "ratingValue": 8.29,
    }
    legacy_record |= {
        "bestRating": 10,
        "byArtist": ["p", None, {"@id": "q"}, "p"],
        "publisher": {"@id": "s"},
    }
    escaped_line = ' {"\\u0072atingValue" : 7, "uri": "b"} '
    invalid_lines = [
        '{"uri": "a", "author": "bare"}',
        '{"uri": "a", "bestRating": 10.0}',
        '{"uri": "cut',
        "",
    ]
    invalid_lines += [
        '{"uri": "a", "ratingValue": "7"}',
        '{"uri": "a", "ratingValue": 1e30}',
        "{}",
    ]
    files = {
        "v=0/run/data.jsonlines": [
            json.dumps(legacy_record),
            escaped_line,
            *invalid_lines,
        ]
    }
    files["v=0/data.jsonlines"] = ['{"uri": "stray"}']
    source = write_lines_table(tmp_path / "lines.parquet", files)
    migration.migrate_exports(spark, source, f"{tmp_path}/out")
    archive = migration.migrate_exports(spark, source, f"{tmp_path}/out")

    part_files = sorted(tmp_path.glob("out/v=1/run/data.jsonlines/part-*"))
    artists = [{"@id": "p"}, None, {"@id": "q"}, {"@id": "p"}]
    changes = {"releaseOf": {"@id": "r"}, "ratingValue": 829, "byArtist": artists}
    assert [
        json.loads(line)
        for part in part_files
        for line in part.read_text().splitlines()
    ] == [
        legacy_record | changes | {"@context": jsonld.CONTEXT},
        {"@context": jsonld.CONTEXT, "uri": "b", "ratingValue": 700},
    ]
    rejected_lines = collect_sorted_values(
        archive.read_table(BAD_LINES), "line_no", "line_text"
    )
    assert rejected_lines == list(enumerate(invalid_lines, start=2))
    reloaded_df = jsonld.load_records(
        spark, f"{tmp_path}/out", f"{tmp_path}/top", jsonld.EXPORT_FILES
    )
    assert collect_sorted_values(reloaded_df, "rating_value") == [700, 829]


def test_special_run_names_round_trip_without_path_traversal(spark, tmp_path):
    names = ["", "..", "_hidden", "a b+c é", "12:30", "100%", "a=b", "{x}*"]
    files = {
        f"v=0/{name}/data.jsonlines": [json.dumps({"uri": name})] for name in names
    }
    source = write_lines_table(tmp_path / "lines.parquet", files)
    exports_df = migration.migrate_exports(
        spark, source, f"{tmp_path}/out"
    ).read_exports()
    assert collect_sorted_values(exports_df, "export_name", "uri") == sorted(
        zip(names, names)
    )


def test_migration_matches_python_reference(spark, medium_data):
    expected = []
    for line in read_table_rows(medium_data, "entity_lines"):
        text = line["line_text"]
        if line["file_path"].startswith("v=0/") and not reference_json_problem(
            text, StructType(), ()
        ):
            record = json.loads(text, parse_float=Decimal)
            for name in ("publisher", "releaseOf", "itemReviewed", "reviewRating"):
                record[name] = as_links(record.get(name))
            if type(record.get("ratingValue")) in (int, Decimal):
                record["ratingValue"] = int(record["ratingValue"] * 100)
            if record.get("uri") and not reference_json_problem(
                json.dumps(record), ENTITY_DOCUMENT, ()
            ):
                album_uri = (record["releaseOf"] or {}).get("@id")
                expected.append(
                    (
                        record["uri"],
                        record.get("ratingValue"),
                        album_uri,
                        record.get("name"),
                    )
                )
    migrated_df = QUERIES["legacy_export_migration"](spark, medium_data)
    actual = map(
        tuple, migrated_df.select("uri", "rating_value", "release_of", "name").collect()
    )
    assert expected and sorted(actual, key=repr) == sorted(expected, key=repr)


def test_pagination_link_resolution_matches_urljoin(spark):
    pages = [
        "https://a.example/api/v2/feed?at=0#top",
        "http://a.example",
        "http://a.example/x/",
    ]
    links = "?offset=20 /root?x=/.. next ../up/./x?a=../b ../../../.. //b.example/c . more/#end"
    cases = [
        (page, link)
        for page in pages
        for link in [*links.split(), "http://c.example/d"]
    ]
    resolved_df = spark.createDataFrame(cases, ["page", "link"]).withColumn(
        "url", resolve_link(DEFAULT_SITE, col("page"), col("link"))
    )
    assert collect_sorted_values(resolved_df, "page", "link", "url") == sorted(
        (page, link, urldefrag(urljoin(page, link)).url) for page, link in cases
    )
