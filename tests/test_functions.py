"""Edge-case tests for column expressions."""

from datetime import date

import pytest
from pyspark.sql.functions import col

from linernotes.functions import display, feed, lists, numbers, records, text, times
from linernotes.sources.tables import read_table
from tests.support import (
    timestamp_at,
    to_epoch_millis,
    make_record,
    collect_dicts,
    write_tables,
)


@pytest.fixture
def check(spark):
    """Assert that an expression maps each input of the given type to its expected value."""

    def assert_results(expression, data_type, cases):
        input_df = spark.createDataFrame(
            [(value,) for value, _ in cases], f"value {data_type}"
        )
        results = collect_dicts(
            input_df.select(expression(col("value")).alias("result"))
        )
        assert [
            (value, row["result"]) for (value, _), row in zip(cases, results)
        ] == list(cases)

    return assert_results


def test_score_is_parsed_exactly_and_truncated(check):
    valid_cases = {
        "8.29": 829,
        "8.557": 855,
        "10.0": 1000,
        "0": 0,
        "11": 1100,
        "999.999": 99999,
    }
    invalid_cases = dict.fromkeys(
        ["N/A", "7,5", "7.", ".5", "-1", "1000", " 7", "7\n", "７", "", None]
    )
    check(
        feed.score,
        "string",
        (valid_cases | invalid_cases | {"6.4" + "9" * 60: 649}).items(),
    )


def test_album_id_uses_last_match_with_nonempty_prefix(check):
    cases = {
        "http://c/albums/1/albums/22/a.jpg": "22",
        "http://c/albums/007x/albums/none": "007",
        "\n/albums/5": "5",
        "/albums/3": None,
        "http://c/cover.jpg": None,
        None: None,
    }
    check(feed.album_id, "string", cases.items())


def test_release_year_is_lexicographic_minimum(check):
    cases = [
        ([("2015/2016",), ("2017",)], "2015"),
        ([("999",), ("2016",)], "2016"),
        ([(None,), ("TBA",)], "None"),
        ([None], "None"),
        ([], None),
        (None, None),
    ]
    check(feed.release_year, "array<struct<year:string>>", cases)


def test_millis_to_iso_uses_utc_and_drops_milliseconds(check):
    cases = {
        1475971200500: "2016-10-09T00:00:00Z",
        1474770600000: "2016-09-25T02:30:00Z",
        0: "1970-01-01T00:00:00Z",
        -1: "1969-12-31T23:59:59Z",
        2**63 - 1: None,
        None: None,
    }
    check(times.millis_to_iso, "bigint", cases.items())


def test_day_conversions_use_utc(check):
    check(
        times.utc_day,
        "timestamp",
        [(timestamp_at(23), date(2016, 10, 9)), (timestamp_at(-1), date(2016, 10, 8))],
    )
    check(
        times.day_start_millis,
        "date",
        [(date(2016, 10, 9), to_epoch_millis(timestamp_at(0)))],
    )


def test_leading_day_requires_valid_date(check):
    cases = {
        "2016-02-29T10:00:00Z": date(2016, 2, 29),
        "2017-02-29": None,
        "2016-2-9": None,
    }
    check(
        times.leading_day, "string", (cases | dict.fromkeys(["2016", "", None])).items()
    )


def test_year_at_least_handles_malformed_input(check):
    cases = {"2016": True, "02016": True, "9" * 400: True, "2015": False, "999": False}
    invalid_cases = dict.fromkeys(
        ["2016-10-09T00:00:00Z", "None", "2016\n", "+2016", "2e9", "", None]
    )
    check(
        lambda value: times.year_at_least(value, 2016),
        "string",
        (cases | invalid_cases).items(),
    )


def test_integer_division_is_exact_beyond_double_precision(check):
    cases = {0: 0, 99: 0, 100: 1, -1: -1, -100: -1, 2**63 - 1: (2**63 - 1) // 100}
    check(lambda value: numbers.floor_div(value, 100), "bigint", cases.items())
    check(
        lambda value: numbers.ceil_div(value, 100),
        "bigint",
        [(0, 0), (100, 1), (101, 2)],
    )


def test_search_form_normalizes_only_case_and_whitespace(check):
    cases = {
        " A\t\r\n B ": "a b",
        "ÉCOLE": "école",
        "a\xa0b": "a\xa0b",
        " \t": None,
        None: None,
    }
    check(text.search_form, "string", cases.items())


def test_trigrams_use_code_points(check):
    cases = {
        "aaaa": ["aaa"],
        "a 🎶b": ["a 🎶", " 🎶b"],
        "a\nb": ["a\nb"],
        "ab": [],
        "": [],
    }
    check(text.trigrams, "string", (cases | {"🎶🎶🎶🎵": ["🎶🎶🎶", "🎶🎶🎵"]}).items())


def test_distinct_words_after_accent_folding(check):
    cases = {
        "béa - bea (vol. 2)": ["bea", "vol", "2"],
        "歌 & ñ": ["歌", "n"],
        "...": [],
    }
    check(
        lambda value: text.distinct_words(text.fold_accents(value)),
        "string",
        cases.items(),
    )


def test_distinct_members_preserves_first_occurrence_order(check):
    cases = [(["b", None, "a", "b"], ["b", "a"]), ([None], []), (None, [])]
    check(lists.distinct_members, "array<string>", cases)


def test_kind_of_returns_most_specific_kind(check):
    cases = [
        (["Organization", None, "MusicGroup"], "MusicGroup"),
        (["Thing", "Organization"], "Organization"),
        (["Thing"], "Other"),
        (None, "Other"),
    ]
    check(records.kind_of, "array<string>", cases)


def test_fields_digest_distinguishes_null_positions(spark, tmp_path):
    author_lists = [None, [], [None], ["a"], ["a", None], [None, "a"], ["a", "a"]]
    variants = [
        {"name": "a"},
        {"url": "a"},
        {"name": "url"},
        {"by_artist": ["a"]},
        {"name": ""},
    ]
    variants += [{"author": authors} for authors in author_lists]
    input_records = [
        make_record("uri", kind, **fields)
        for fields in variants
        for kind in ("Thing", "Person")
    ]
    records_df = read_table(
        spark, write_tables(tmp_path, entity_records=input_records), "entity_records"
    )
    assert records_df.select(records.fields_digest()).distinct().count() == len(
        variants
    )


def test_search_url_is_form_encoded(check):
    cases = {"Béa - A&B c*~.-_/+": "player://search:B%C3%A9a+-+A%26B+c*%7E.-_%2F%2B"}
    check(display.search_url, "string", cases.items())


def test_display_text_is_unescaped_and_shows_null(check):
    cases = {
        '<"&%s>': '%html <a href="<"&%s>" target="_blank"><"&%s> - <"&%s></a>',
        None: '%html <a href="null" target="_blank">null - null</a>',
    }
    check(
        lambda v: display.link(v, display.full_release_name(v, v)),
        "string",
        cases.items(),
    )


def test_sql_functions_match_column_expressions(spark):
    display.register_display_functions(spark)
    names_df = spark.createDataFrame(
        [("Béa ~", "100% <b>"), (None, ""), ("'", None)], ["a", "b"]
    )
    sql_df = names_df.selectExpr("fullReleaseName(a, b)", "searchURL(a)", "link(a, b)")
    column_api_df = names_df.select(
        display.full_release_name("a", "b"),
        display.search_url("a"),
        display.link("a", "b"),
    )
    assert sql_df.collect() == column_api_df.collect()
